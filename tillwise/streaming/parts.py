"""Partition expressions for the streaming tables, and predicates that prune reads to the partitions a batch touches."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

_DAYS_PER_WEEK = 7
# Stored rows are never rebucketed, so this must not change for an existing output folder.
_NUM_BUCKETS = 16

WEEK_PARTITION_EXPR = f"floor(day_no / {_DAYS_PER_WEEK})"


def bucket_partition_expr(key: str) -> str:
    return f"pmod(xxhash64({key}), {_NUM_BUCKETS})"


def build_days_predicate(
    df: DataFrame, day_column: str = "day_no", before: int = 0, after: int = 0
) -> str:
    """Build a predicate matching each day in ``df``, plus the ``before`` preceding and ``after`` following days.

    For tables partitioned by ``WEEK_PARTITION_EXPR``. The calendar bounds the number of days collected to the driver.
    """
    day_rows = df.select(day_column).dropna().distinct().collect()
    days = {day + offset for (day,) in day_rows for offset in range(-before, after + 1)}
    return f"{_build_in_predicate('part', {day // _DAYS_PER_WEEK for day in days})} AND {_build_in_predicate('day_no', days)}"


def build_day_range_predicate(first_day: int, last_day: int) -> str:
    week_predicate = (
        f"part BETWEEN {first_day // _DAYS_PER_WEEK} AND {last_day // _DAYS_PER_WEEK}"
    )
    return (
        f"{week_predicate} AND day_no BETWEEN {first_day} AND {last_day}"
        if first_day <= last_day
        else "false"
    )


def build_bucket_predicate(df: DataFrame, key: str) -> str:
    """Build a predicate matching the buckets of the keys in ``df``, for tables partitioned by ``bucket_partition_expr``."""
    return _build_in_predicate(
        "part",
        (
            bucket
            for (bucket,) in df.selectExpr(bucket_partition_expr(key))
            .distinct()
            .collect()
        ),
    )


def _build_in_predicate(column: str, values: Iterable[int]) -> str:
    in_list = ", ".join(map(str, sorted(values)))
    return f"{column} IN ({in_list})" if in_list else "false"
