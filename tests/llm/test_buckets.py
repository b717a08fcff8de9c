import random

import numpy as np
from pyspark.sql import functions as F

from tests.llm.support import brute_force_components
from tillwise.llm.buckets import find_candidate_buckets, find_verified_components


def compute_components(
    spark, values: list[int], reach: int, block_size: int
) -> tuple[set[frozenset], int]:
    """Return the connected components and comparison count for one bucket, linking values at most ``reach`` apart."""
    num_comparisons = spark.sparkContext.accumulator(0)

    def are_close(probes, targets):
        num_comparisons.add(len(probes) * len(targets))
        return np.abs(np.subtract.outer(probes, targets)) <= reach

    candidates_df = find_candidate_buckets(
        spark.createDataFrame(
            [(0, value) for value in values], "bucket long, node long"
        )
    )
    components_df = find_verified_components(
        candidates_df.withColumn("content", F.col("node")), are_close, block_size
    )
    return {
        frozenset(row[1])
        for row in components_df.groupBy("component")
        .agg(F.collect_list("node"))
        .collect()
    }, num_comparisons.value


def test_preserves_edges_across_blocks_of_large_bucket(spark):
    values = random.Random(2).sample(range(3000), 300)
    labels = brute_force_components(values, lambda a, b: abs(a - b) <= 8)
    groups = {
        frozenset(value for value, label in zip(values, labels) if label == group_id)
        for group_id in labels
    }
    assert compute_components(spark, values, reach=8, block_size=16)[0] == {
        group for group in groups if len(group) > 1
    }


def test_large_near_duplicate_group_avoids_all_pairs_comparison(spark):
    groups, num_comparisons = compute_components(
        spark, list(range(3000)), reach=3000, block_size=16
    )
    assert groups == {frozenset(range(3000))}
    assert num_comparisons < 3000 * 40
