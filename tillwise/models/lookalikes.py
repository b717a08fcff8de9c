"""Match households that don't use coupons to coupon users by the Jaccard similarity of their commodity sets."""

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwise.operators.joins import lookup, compute_task_count
from tillwise.sources.storage import materialize

USERS_PER_BUCKET = 256
_QUERIES_PER_TASK = 2048
_BITS_PER_BATCH = 1 << 22
_BUCKET_KEY = ["tree", "cell"]
_SORT_KEY = ["signature", "size", "set_id"]


def find_lookalike_households(
    item_sets: DataFrame, users: DataFrame, users_per_bucket: int = USERS_PER_BUCKET
) -> DataFrame:
    """Match each non-user household from ``collect_household_items`` to a similar household in ``users``.

    Runs an approximate nearest neighbour search with a MinHash LSH forest (Bawa, Condie and Ganesan, 2005). Each
    tree sorts the sets by signature, where similar sets tend to share a prefix, and splits them into buckets with
    equal user counts. A query (non-user) is compared only with the users in its bucket of each tree, which bounds
    the work per household however similar the households are. Reported similarities are exact.
    """
    flagged_sets = materialize(
        item_sets.join(
            users.selectExpr("household_key", "true AS is_user"),
            "household_key",
            "left",
        ).fillna(False)
    )
    # Deduplicate identical sets so each is searched once, using the lowest household key as its ID.
    distinct_sets = materialize(
        flagged_sets.groupBy("items", "is_user").agg(
            F.min("household_key").alias("set_id")
        )
    )
    set_count, user_count = distinct_sets.selectExpr(
        "count(*)", "count_if(is_user)"
    ).first()
    num_trees = 3 * math.ceil(math.log2(2 + user_count / users_per_bucket))
    num_partitions = compute_task_count(item_sets.sparkSession, set_count * num_trees)
    bucketed = _assign_buckets(
        _compute_signatures(distinct_sets, num_trees), num_partitions, users_per_bucket
    )

    best_matches = (
        _find_best_bucket_matches(bucketed, num_partitions)
        .groupBy("set_id")
        .agg(F.expr("max((similarity, similar_household)) AS best"))
    )
    matches = materialize(
        distinct_sets.where("NOT is_user")
        .join(best_matches, "set_id")
        .select("items", "best.*")
    )
    return lookup(
        flagged_sets.where("NOT is_user"), matches, "items", "left"
    ).selectExpr(
        "household_key", "size(items) AS item_count", "similar_household", "similarity"
    )


def _compute_signatures(distinct_sets: DataFrame, num_trees: int) -> DataFrame:
    """Encode each set per ``tree`` as a ``signature`` and ``size`` that sort like its ascending item hashes.

    The signature has one bit per commodity, in the tree's hash order. A bit is 1 if the set lacks that commodity but
    contains a later one. The first ``size`` zero bits identify the items, so the item array need not be shuffled.
    """
    hashes = F.expr(
        f"transform(sequence(1, {num_trees}), tree -> hash(tree, item)) AS hashes"
    )
    commodities = sorted(
        distinct_sets.select(F.explode("items").alias("item"))
        .distinct()
        .select("item", hashes)
        .collect()
    )
    vocabulary = np.array([row.item for row in commodities])
    permutations = (
        np.array([row.hashes for row in commodities])
        .reshape(-1, num_trees)
        .T.argsort(axis=1)
    )
    chunk_size = max(_BITS_PER_BATCH // max(len(vocabulary), 1), 1)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch.slice(start, chunk_size)
            for batch in batches
            for start in range(0, len(batch), chunk_size)
        ):
            sizes = chunk["items"].value_lengths()
            item_mask = np.zeros((len(chunk), len(vocabulary)), bool)
            item_mask[
                np.repeat(np.arange(len(chunk)), sizes),
                np.searchsorted(vocabulary, chunk["items"].flatten()),
            ] = True
            for tree, permutation in enumerate(permutations, 1):
                permuted = item_mask.take(permutation, axis=1)
                bits = np.packbits(
                    ~permuted
                    & np.logical_or.accumulate(permuted[:, ::-1], axis=1)[:, ::-1],
                    axis=1,
                )
                buffers = [None, pa.py_buffer(bits.tobytes())]
                yield pa.record_batch(
                    {
                        "tree": np.full(len(chunk), tree, np.int32),
                        "signature": pa.Array.from_buffers(
                            pa.binary(bits.shape[1]), len(chunk), buffers
                        ).cast("binary"),
                        "size": sizes,
                        "set_id": chunk["set_id"],
                        "is_user": chunk["is_user"],
                    }
                )

    non_empty_sets = distinct_sets.where("size(items) > 0").withColumn(
        "set_id", F.col("set_id").cast("long")
    )
    return non_empty_sets.mapInArrow(
        encode_batches,
        "tree int, signature binary, size int, set_id long, is_user boolean",
    )


def _assign_buckets(
    signatures: DataFrame, num_partitions: int, users_per_bucket: int
) -> DataFrame:
    """Add each signature's bucket (``cell``) and the number of ``tasks`` needed for that bucket's queries.

    Running user counts are computed within each range partition, so only per-partition subtotals are reshuffled.
    """

    def add_running_user_count(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        users_seen = 0
        for batch in batches:
            is_user = batch["is_user"].to_numpy(zero_copy_only=False)
            yield batch.append_column(
                "users", pa.array(users_seen + np.cumsum(is_user, dtype=np.int64))
            )
            users_seen += is_user.sum()

    partitioned = materialize(
        signatures.repartitionByRange(num_partitions, "tree", *_SORT_KEY)
        .sortWithinPartitions("tree", *_SORT_KEY)
        .mapInArrow(add_running_user_count, f"{signatures.schema.toDDL()}, users long")
        .withColumn("range_no", F.spark_partition_id())
    )
    cumulative_window = Window.partitionBy("tree").orderBy("range_no")
    offsets = materialize(
        partitioned.groupBy("tree", "range_no")
        .agg(F.count_if("is_user").alias("own"), F.max("users").alias("last"))
        .select(
            "tree",
            "range_no",
            (F.sum("own").over(cumulative_window) - F.col("last")).alias("offset"),
        )
    )
    bucket_expr = f"greatest(users + offset - 1, 0) div {users_per_bucket} AS cell"
    bucketed = lookup(partitioned, offsets, ["tree", "range_no"]).selectExpr(
        *signatures.columns, bucket_expr
    )
    task_counts = (
        bucketed.where("NOT is_user")
        .groupBy(*_BUCKET_KEY)
        .agg(F.expr(f"ceil(count(*) / {_QUERIES_PER_TASK}) AS tasks"))
    )
    return lookup(
        bucketed, materialize(task_counts.where("tasks > 1")), _BUCKET_KEY, "left"
    ).fillna(1, ["tasks"])


def _find_best_bucket_matches(bucketed: DataFrame, num_partitions: int) -> DataFrame:
    """Find each query's most similar user in each of its buckets. Skewed buckets are salted across tasks."""
    salted = bucketed.withColumn(
        "task",
        F.expr(
            "explode(IF(is_user, sequence(0L, tasks - 1), array(pmod(xxhash64(set_id), tasks))))"
        ),
    )

    def match_bucket(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(_SORT_KEY)
        is_user = group["is_user"].to_numpy()
        set_ids = group["set_id"].to_numpy()
        if is_user.all() or not is_user.any():
            return pd.DataFrame()
        sizes = group["size"].to_numpy()
        is_zero = (
            np.unpackbits(
                np.frombuffer(b"".join(group["signature"]), np.uint8)
            ).reshape(len(group), -1)
            == 0
        )
        item_matrix = (
            is_zero & (is_zero.cumsum(axis=1, dtype=np.int32) <= sizes[:, None])
        ).astype(np.float32)

        intersections = item_matrix[~is_user] @ item_matrix[is_user].T
        query_sizes = sizes[~is_user]
        user_sizes = sizes[is_user]
        # Intersection size divided by the sum of set sizes gives the same ranking as Jaccard similarity.
        best_indices = (
            intersections / np.add.outer(query_sizes, user_sizes, dtype=np.float32)
        ).argmax(axis=1)
        best_intersections = intersections[
            np.arange(len(best_indices)), best_indices
        ].astype(float)
        matches = pd.DataFrame(
            {
                "set_id": set_ids[~is_user],
                "similar_household": set_ids[is_user][best_indices],
                "similarity": best_intersections
                / (query_sizes + user_sizes[best_indices] - best_intersections),
            }
        )
        return matches[best_intersections > 0]

    return (
        salted.drop("tasks")
        .repartition(num_partitions, *_BUCKET_KEY, "task")
        .groupBy(*_BUCKET_KEY, "task")
        .applyInPandas(
            match_bucket, "set_id long, similar_household long, similarity double"
        )
    )
