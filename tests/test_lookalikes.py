"""Tests for the compact commodity-set signatures used in lookalike search."""

import random

import numpy as np

from tillwise.models import lookalikes


def test_signatures_use_one_bit_per_commodity_and_are_bucketed_in_hash_order(spark):
    rng = random.Random(0)
    num_trees = 3
    users_per_bucket = 4
    rows = [
        (sorted(rng.sample(range(12), rng.randint(1, 12))), rng.random() < 0.4, set_id)
        for set_id in range(150)
    ]
    item_sets_df = spark.createDataFrame(
        rows, "items array<int>, is_user boolean, set_id long"
    ).coalesce(1)
    assignments = lookalikes._assign_buckets(
        lookalikes._compute_signatures(item_sets_df, num_trees), 5, users_per_bucket
    ).collect()
    assert len(assignments) == num_trees * len(rows) and {
        len(row.signature) for row in assignments
    } == {2}

    for tree in range(1, num_trees + 1):
        hashes_expr = f"sort_array(transform(items, item -> hash({tree}, item)))"
        _, set_ids, is_user = zip(
            *sorted(item_sets_df.selectExpr(hashes_expr, "set_id", "is_user").collect())
        )
        expected_buckets = np.maximum(np.cumsum(is_user) - 1, 0) // users_per_bucket
        assert {
            row.set_id: row.cell for row in assignments if row.tree == tree
        } == dict(zip(set_ids, expected_buckets))
