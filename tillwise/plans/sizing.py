"""Scale a job's task count with its input so that task size stays bounded.

Spark assigns a task up to 128 MB of file input or 64 MB of shuffle data, and more if there are too few shuffle
partitions. That much compressed data is millions of rows, and an aggregation holds a group for a large share of them.
Repartitioning first would also bound task size, but would shuffle every row without partial aggregation and send all
rows of a hot key to one task. Only configuration can size both the partial and the final aggregation, so a large job
runs in its own session and leaves the caller's session unchanged.
"""

import math
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from tillwise.operators.joins import get_input_bytes_per_task
from tillwise.session import get_shuffle_partitions
from tillwise.sources.inputs import PURCHASES, Source, get_input_size
from tillwise.sources.storage import materialize

_INITIAL_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
# Shuffle data can be larger than the input files. If it isn't, AQE coalesces the extra partitions.
_PARTITIONS_PER_TASK = 2
_SMALL_FILES_PER_TASK = 32


def sized_by_purchases(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Wrap a ``job(spark, input_dir, ...)`` in ``run_with_task_sizing``, using the size of its transaction files."""

    @wraps(job)
    def wrapper(spark: SparkSession, input_dir: Source, *args, **kwargs) -> DataFrame:
        purchase_bytes = get_input_size(spark, input_dir, PURCHASES.table)
        return run_with_task_sizing(
            spark,
            purchase_bytes,
            lambda session: job(session, input_dir, *args, **kwargs),
        )

    return wrapper


def run_with_task_sizing(
    spark: SparkSession, input_bytes: int, job: Callable[[SparkSession], DataFrame]
) -> DataFrame:
    """What ``work`` returns, with a task for every ``spark.tillwise.inputBytesPerTask`` of its scans and shuffles.

    Spark already cuts an input of under one such task per core finely enough. The result of a larger one is stored,
    so that it belongs to ``spark`` either way.
    """
    bytes_per_task = get_input_bytes_per_task(spark)
    num_tasks = math.ceil(input_bytes / bytes_per_task)
    if num_tasks <= min(
        spark.sparkContext.defaultParallelism, get_shuffle_partitions(spark)
    ):
        return job(spark)
    return materialize(job(_get_sized_session(spark, num_tasks, bytes_per_task)), spark)


def _get_sized_session(
    spark: SparkSession, num_tasks: int, bytes_per_task: int
) -> SparkSession:
    """Create a session with the settings of ``spark``, overriding those that would allow fewer or larger tasks."""
    session = spark.newSession()
    for key, value in spark.conf.getAll.items() - session.conf.getAll.items():
        session.conf.set(key, value)
    size_limits = {
        "spark.sql.files.maxPartitionBytes": bytes_per_task,
        "spark.sql.files.openCostInBytes": bytes_per_task // _SMALL_FILES_PER_TASK,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": bytes_per_task,
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": bytes_per_task,
    }
    parse_bytes = getattr(
        spark._jvm, "org.apache.spark.network.util.JavaUtils"
    ).byteStringAsBytes
    for key, max_bytes in size_limits.items():
        session.conf.set(key, min(parse_bytes(spark.conf.get(key)), max_bytes))
    num_partitions = int(
        spark.conf.get(_INITIAL_PARTITIONS_KEY, None)
        or spark.conf.get("spark.sql.shuffle.partitions")
    )
    session.conf.set(
        _INITIAL_PARTITIONS_KEY, max(num_partitions, _PARTITIONS_PER_TASK * num_tasks)
    )
    return session
