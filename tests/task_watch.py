"""Helpers for inspecting partition skew in a job's intermediate DataFrames."""

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def max_partition_share(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition."""
    counts = [
        count for _, count in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(counts) / sum(counts)


def capture_results(
    monkeypatch: pytest.MonkeyPatch, target, name: str
) -> list[DataFrame]:
    """Patch the named function with a spy and return the list that collects its return values."""
    original, results = getattr(target, name), []

    def spy(*args, **kwargs):
        results.append(result := original(*args, **kwargs))
        return result

    monkeypatch.setattr(target, name, spy)
    return results
