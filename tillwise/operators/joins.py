"""Skew-aware joins and partition sizing helpers."""

import json
import math
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.session import get_shuffle_partitions
from tillwise.sources.storage import materialize

_PROBE_FRACTION = 0.01
# Salt buckets are hash-partitioned, so a hot key needs many buckets per task to distribute evenly.
_SPLITS_PER_TASK = 32
_SALT_COLUMNS = 3
# Typical ratio of in-memory size to compressed file size.
_PACKING_FACTOR = 8
_INPUT_BYTES_PER_TASK = 8 << 20
_ROWS_PER_TASK = 500_000


def lookup(
    facts: DataFrame,
    dimension: DataFrame,
    join_keys: str | Sequence[str],
    how: str = "inner",
    key_counts: DataFrame | None = None,
    sizes_tasks: bool = False,
) -> DataFrame:
    """Join ``facts`` to a ``dimension`` with few rows per key. Supports inner, left, semi and anti joins.

    The dimension is broadcast if it is within the session's broadcast threshold. Otherwise a shuffle join is used,
    salting the fact rows of each hot key and replicating that key's dimension rows to every salt bucket.

    Hot keys are detected from ``key_counts``, a materialized DataFrame of keys with a ``count`` proportional to their
    fact rows. If it is omitted, ``facts`` is sampled, which evaluates it one extra time. Inaccurate counts affect
    only partition balance, never the result.

    Set ``sizes_tasks`` to shuffle with ``repartition_by_input_size`` when facts are much larger in memory than on disk.
    """
    join_keys = [join_keys] if isinstance(join_keys, str) else list(join_keys)
    if fits_broadcast(dimension):
        return facts.join(F.broadcast(dimension), join_keys, how)

    # Cast join keys to the same types before hashing so that both sides identify the same hot keys.
    fact_dtypes = dict(facts.dtypes)
    key_hash = F.xxhash64(*(F.col(key).cast(fact_dtypes[key]) for key in join_keys))
    hot_keys = _find_skewed_key_splits(facts, key_hash, key_counts)

    def shuffle_join(left: DataFrame, right: DataFrame, on: list[str]) -> DataFrame:
        if sizes_tasks:
            left, right = repartition_by_input_size(
                left, *on
            ), repartition_by_input_size(right, *on, like=left)
        return left.join(right, on, how)

    if not hot_keys:
        return shuffle_join(facts, dimension, join_keys)

    hot_keys_array = F.from_json(
        F.lit(json.dumps(hot_keys)), "array<struct<hot_key: long, pieces: int>>"
    )
    hot_keys_df = F.broadcast(
        facts.sparkSession.range(1, numPartitions=1).select(F.inline(hot_keys_array))
    )

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        return (
            df.join(hot_keys_df, key_hash == F.col("hot_key"), "left")
            .withColumn("salt", salt)
            .drop(*hot_keys_df.columns)
        )

    # Non-key ID columns vary the salt within an input partition; the partition ID varies it for identical rows.
    # The salt is deterministic, so task retries produce the same values.
    id_cols = [
        name
        for name, dtype in fact_dtypes.items()
        if dtype in ("bigint", "int") and name not in join_keys
    ][:_SALT_COLUMNS]
    num_buckets = F.coalesce("pieces", F.lit(1))
    salted_facts = with_salt(
        facts, F.pmod(F.hash(F.spark_partition_id(), *id_cols), num_buckets)
    )
    replicated_dimension = with_salt(
        dimension, F.explode(F.sequence(F.lit(0), num_buckets - 1))
    )
    return shuffle_join(salted_facts, replicated_dimension, [*join_keys, "salt"]).drop(
        "salt"
    )


def reusable_lookup(
    facts: DataFrame, dimension: DataFrame, join_keys: str | Sequence[str]
) -> DataFrame:
    """Run ``lookup`` and materialize the result for reuse, unless it is a broadcast join that is cheap to recompute."""
    joined = lookup(facts, dimension, join_keys)
    return joined if fits_broadcast(dimension) else materialize(joined)


def prune_by_batch_keys(existing: DataFrame, batch: DataFrame, *keys: str) -> DataFrame:
    """Filter ``existing`` to the keys in ``batch`` to reduce shuffle. No-op if the keys are too large to broadcast."""
    batch_keys = batch.select(*keys).distinct()
    return (
        existing.join(F.broadcast(batch_keys), list(keys), "left_semi")
        if fits_broadcast(batch_keys)
        else existing
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Whether the frame is within ``spark.sql.autoBroadcastJoinThreshold``.

    Spark's estimate counts compressed bytes, so unless that is far below the threshold, the rows are measured too.
    """
    threshold = df.sparkSession._jconf.autoBroadcastJoinThreshold()
    estimated_bytes = int(
        str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    if estimated_bytes > threshold or _PACKING_FACTOR * estimated_bytes <= threshold:
        return estimated_bytes <= threshold
    var_width_cols = [
        name
        for name, dtype in df.dtypes
        if dtype.startswith(("string", "binary", "array", "map", "struct"))
    ]
    row_bytes = " + ".join(
        [
            str(8 * len(df.columns)),
            *(f"nvl(octet_length(string({name})), 0)" for name in var_width_cols),
        ]
    )
    return (
        df.selectExpr(f"nvl(sum({row_bytes}), 0)").first()[0]
        <= _PACKING_FACTOR * threshold
    )


def repartition_without_coalescing(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys`` and prevent AQE coalescing, for rows that are small but expensive to process."""
    # With the default partition count, Spark would remove this repartition as redundant after a shuffle on the
    # same keys, and then coalesce that shuffle.
    return df.repartition(2 * get_shuffle_partitions(df.sparkSession), *keys)


def repartition_by_input_size(
    df: DataFrame, *keys: str, like: DataFrame | None = None, weight: int = 1
) -> DataFrame:
    """Partition by ``keys`` into a task for every ``spark.tillwise.inputBytesPerTask`` of the files behind the frame.

    Spark merges partitions by their compressed bytes, which can leave one task millions of rows to sort or to group.
    Here the tasks grow in number and not in size. A frame of tiny or unknown size is left to Spark.

    A join keeps the number of tasks only if its other side is sized ``like`` the first. Files that hold more groups
    to a byte than purchases do count ``weight`` times.
    """
    spark = df.sparkSession
    bytes_per_task = get_input_bytes_per_task(spark)
    leaf_nodes = (
        (df if like is None else like)._jdf.queryExecution().analyzed().collectLeaves()
    )
    scans = (
        node
        for node in map(leaf_nodes.apply, range(leaf_nodes.size()))
        if node.nodeName() == "LogicalRelation"
    )
    scan_sizes = (int(str(scan.stats().sizeInBytes())) for scan in scans)
    input_bytes = sum(
        size for size in scan_sizes if size < spark._jconf.defaultSizeInBytes()
    )
    if _PACKING_FACTOR * input_bytes <= bytes_per_task:
        return df.repartition(*keys)
    num_partitions = math.ceil(weight * input_bytes / bytes_per_task)
    return df.repartition(
        max(num_partitions, spark.sparkContext.defaultParallelism), *keys
    )


def get_input_bytes_per_task(spark: SparkSession) -> int:
    return int(
        spark.conf.get("spark.tillwise.inputBytesPerTask", str(_INPUT_BYTES_PER_TASK))
    )


def get_rows_per_task(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.tillwise.rowsPerTask", str(_ROWS_PER_TASK)))


def compute_task_count(spark: SparkSession, row_count: int) -> int:
    """Enough tasks for none to hold over ``spark.tillwise.rowsPerTask`` rows, and smaller ones while cores are idle."""
    min_tasks = row_count / get_rows_per_task(spark)
    return math.ceil(
        max(
            min_tasks,
            min(_SPLITS_PER_TASK * min_tasks, spark.sparkContext.defaultParallelism),
            1,
        )
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def _find_skewed_key_splits(
    facts: DataFrame, key_hash: Column, key_counts: DataFrame | None
) -> list[dict[str, int]]:
    """Return the hash and salt bucket count of each key with too many rows for one bucket.

    The result is bounded: there are always fewer hot keys than total buckets.
    """
    total_buckets = _SPLITS_PER_TASK * get_shuffle_partitions(facts.sparkSession)
    if key_counts is None:
        sampled_keys = facts.select(key_hash.alias("key")).sample(
            _PROBE_FRACTION, seed=0
        )
        counts_by_key = dict(
            sampled_keys.rollup("key")
            .count()
            .orderBy(F.desc("count"))
            .take(total_buckets + 1)
        )
        rows_per_bucket = max(counts_by_key.pop(None, 0) / total_buckets, 1)
    else:
        rows_per_bucket = max(
            (key_counts.agg(F.sum("count")).first()[0] or 0) / total_buckets, 1
        )
        counts_by_key = dict(
            key_counts.filter(F.col("count") > rows_per_bucket)
            .select(key_hash, "count")
            .collect()
        )
    return [
        {"hot_key": key, "pieces": math.ceil(row_count / rows_per_bucket)}
        for key, row_count in counts_by_key.items()
        if row_count > rows_per_bucket
    ]
