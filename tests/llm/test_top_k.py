import math
import random

import duckdb
import pytest
from pyspark.sql import functions as F

from tillwise.llm.jobs import NEAREST_VECTORS_SQL, nearest_vectors
from tillwise.llm.top_k import quantize_vector, top_k_inner_products


def make_vectors_df(spark, rows):
    df = spark.createDataFrame(list(rows), "vec_id long, vector array<long>")
    return df.withColumns(
        {name: F.lit(name) for name in ("score", "rank", "wanted", "bin")}
    )


def brute_force_top_k(queries: dict, candidates: dict, k: int) -> list[tuple]:
    expected = []
    for query_id, query in queries.items():
        neg_scores = [
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in candidates.items()
            if vec_id != query_id
        ]
        expected += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(sorted(neg_scores)[:k], 1)
        ]
    return sorted(expected)


def search(spark, queries: dict, candidates: dict, k: int, **options) -> list[tuple]:
    result_df = top_k_inner_products(
        make_vectors_df(spark, queries.items()),
        make_vectors_df(spark, candidates.items()),
        k,
        **options,
    )
    return sorted(map(tuple, result_df.collect()))


@pytest.mark.parametrize("largest", [3, 10**9])
def test_refinement_matches_brute_force_with_many_blocks_and_ties(spark, largest):
    rng = random.Random(1)
    candidates = {
        vec_id: [rng.randint(-largest, largest) for _ in range(4)]
        for vec_id in range(-100, 200)
    }
    candidates |= {vec_id: [largest] * 4 for vec_id in range(-99, 200, 3)} | {
        50: [0] * 4
    }
    queries = {
        vec_id: vector for vec_id, vector in candidates.items() if vec_id % 5 == 0
    }
    assert search(
        spark, queries, candidates, 7, block_rows=40, spare_rows=0
    ) == brute_force_top_k(queries, candidates, 7)


def test_breaks_ties_between_int64_boundary_ids(spark):
    candidates = {
        vec_id: [1] for vec_id in (-(2**63), -(2**63) + 1, -1, 0, 2**63 - 2, 2**63 - 1)
    }
    assert search(
        spark, candidates, candidates, 4, bin_bits=16, spare_rows=0
    ) == brute_force_top_k(candidates, candidates, 4)


def test_handles_invalid_duplicate_and_ragged_rows(spark):
    valid_vectors = {1: [1, 2], 2: [3], 3: [], 4: [1, 1, 9], 7: [2**40]}
    rows = [
        *valid_vectors.items(),
        (1, [1, 2]),
        (2, [4]),
        (None, [5]),
        (5, None),
        (6, [1, None]),
    ]
    result_df = top_k_inner_products(
        make_vectors_df(spark, rows), make_vectors_df(spark, rows), k=10
    )
    assert sorted(map(tuple, result_df.collect())) == brute_force_top_k(
        valid_vectors, valid_vectors, 10
    )


def test_clamps_scores_on_int64_overflow(spark):
    result = search(spark, {0: [2**40]}, {1: [-(2**40)], 2: [2**22], 3: [2**40 + 1]}, 3)
    assert result == [(0, 1, 3, 2**63 - 1), (0, 2, 2, 2**62), (0, 3, 1, 1 - 2**63)]


def test_empty_queries_or_candidates_return_no_rows(spark):
    assert search(spark, {}, {1: [1]}, 3) == search(spark, {1: [1]}, {}, 3) == []


def test_quantization_rounds_down_and_returns_null_for_non_finite_input(spark):
    rows = [[0.5, -0.0001], [math.nan], [1.0, -math.inf], [None], None]
    df = spark.createDataFrame([(row,) for row in rows], "embedding array<float>")
    assert [
        row[0] for row in df.select(quantize_vector("embedding", 1024)).collect()
    ] == [[512, -1], *[None] * 4]


def test_job_matches_reference_sql(spark, sample_dir):
    connection = duckdb.connect()
    connection.read_parquet(f"{sample_dir}/embeddings.parquet").create_view(
        "embeddings"
    )
    expected = connection.sql(NEAREST_VECTORS_SQL).fetchall()
    assert sorted(map(tuple, nearest_vectors(spark, sample_dir).collect())) == sorted(
        expected
    )
