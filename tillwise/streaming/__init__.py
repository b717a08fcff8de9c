"""Structured Streaming jobs that update tables incrementally, with no cutoff for late-arriving data."""
