"""Runnable jobs: each reads its tables from a directory, composes operators and returns the result.

A job that also writes files takes an ``output_dir``. If it is omitted, the job writes to a new directory under the
session's ``spark.checkpoint.dir``.
"""
