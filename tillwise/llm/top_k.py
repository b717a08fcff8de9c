"""Exact top-k search by inner product, selecting with global score histograms instead of sorting the scores."""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tillwise.llm.corpus import stored
from tillwise.operators.joins import union_by_name

_SCORES_PER_BATCH = 2**20
_MAX_EXACT_DOUBLE_INT = 2**53
_MAX_SCORE = 2**63 - 1

# Maps (query columns, candidate ids, cost matrix) to the output columns.
Reducer = Callable[
    [dict[str, np.ndarray], np.ndarray, np.ndarray], tuple[np.ndarray, ...]
]


def quantize_vector(vector: Column | str, scale: int) -> Column:
    """Multiply each component by ``scale`` and round down.

    Returns null if the vector is null or has a null or non-finite component.
    """
    is_finite = F.forall(vector, lambda x: F.abs(x) < math.inf)
    return F.when(
        is_finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    )


def top_k_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    block_rows: int = 4096,
    bin_bits: int = 12,
    spare_rows: int = 32,
) -> DataFrame:
    """Return each query's top ``k`` candidates as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs have ``vec_id`` and an integer ``vector``. Self-matches are excluded and ties are broken by ascending
    id. A query with fewer than ``k`` candidates returns all of them.

    Query blocks are scored against candidate blocks, and tasks emit histograms instead of raw scores. Each pass merges
    a query's histograms, finds the bin containing its k-th candidate and narrows the next histogram to that bin. Once
    the bin is a single score, later passes search the ids tied on that score. A query is resolved when its bin has at
    most ``spare_rows`` excess candidates, so the final pass ranks few rows regardless of the number of ties.

    Rows with a null id, vector or component are dropped. Shorter vectors are zero-padded, and scores that overflow 64
    bits are clamped. Rows are deduplicated by id, keeping the smallest vector. Other columns are ignored, and an empty
    input produces an empty result.
    """
    queries = _clean_vectors(queries)
    candidates = _clean_vectors(candidates)
    query_count, max_query_norm, _ = _compute_vector_stats(queries)
    candidate_count, max_candidate_norm, id_bits = _compute_vector_stats(candidates)
    # Candidates are ordered by ascending cost (the negated score), then by id.
    cost_bits = min(
        math.ceil(1.001 * max_query_norm * max_candidate_norm), _MAX_SCORE
    ).bit_length()
    scan = _build_block_scanner(
        candidates,
        candidate_count,
        block_rows,
        fits_doubles=2**cost_bits <= _MAX_EXACT_DOUBLE_INT,
    )

    axis_bits = {"cost": cost_bits, "id": id_bits}
    initial_bounds = {
        f"{side}_{axis}": F.lit(bound).cast("long")
        for axis in axis_bits
        for side, bound in (
            ("low", -(2 ** axis_bits[axis])),
            ("high", 2 ** axis_bits[axis] - 1),
        )
    }
    pending_df = queries.withColumns(
        {**initial_bounds, "wanted": F.lit(k).cast("long")}
    )
    resolved_dfs = []
    for axis, remaining_bits in [
        (axis, bits)
        for axis in axis_bits
        for bits in range(axis_bits[axis] + 1, 0, -bin_bits)
    ]:
        if not query_count:
            break
        shift = max(remaining_bits - bin_bits, 0)
        histograms = scan(
            pending_df,
            query_count,
            _build_histogram_reducer(axis, shift, bin_bits),
            ["vec_id", "bin", "count"],
        )
        narrowed_df = stored(
            _narrow_search_bounds(pending_df, histograms, axis, shift, spare_rows)
        )
        resolved_dfs.append(narrowed_df.where("is_settled").drop("is_settled"))
        pending_df = narrowed_df.where("NOT is_settled").drop("is_settled")
        query_count = pending_df.count()

    top_candidates = scan(
        union_by_name([*resolved_dfs, pending_df]),
        queries.count(),
        _select_top_candidates,
        ["query_id", "vec_id", "score"],
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return top_candidates.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).where(F.col("rank") <= k)


def _squared_norm() -> Column:
    return F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x)


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    typed_df = vectors.select(
        F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")
    )
    valid_df = typed_df.where(
        F.col("vec_id").isNotNull() & F.forall("vector", F.isnotnull)
    )
    return stored(valid_df.groupBy("vec_id").agg(F.min("vector").alias("vector")))


def _compute_vector_stats(vectors: DataFrame) -> tuple[int, float, int]:
    """Return the vector count, the maximum L2 norm, and the bit width of the ids excluding the sign bit."""
    id_magnitude = F.greatest("vec_id", F.bitwise_not("vec_id"))
    count, max_squared_norm, max_id_magnitude = vectors.agg(
        F.count("*"), F.max(_squared_norm()), F.max(id_magnitude)
    ).first()
    return count, math.sqrt(max_squared_norm or 0), (max_id_magnitude or 0).bit_length()


def _build_block_scanner(
    candidates: DataFrame, candidate_count: int, block_rows: int, fits_doubles: bool
) -> Callable:
    """Build a function that scores queries against all candidates, one block pair at a time, and reduces the costs."""

    def group_by_tile(
        vectors: DataFrame,
        block_col: str,
        row_count: int,
        other_block_col: str,
        other_row_count: int,
    ):
        block_count, other_block_count = (
            max(math.ceil(count / block_rows), 1)
            for count in (row_count, other_row_count)
        )
        return (
            vectors.withColumn(block_col, F.pmod(F.hash("vec_id"), F.lit(block_count)))
            .withColumn(
                other_block_col,
                F.explode(F.sequence(F.lit(0), F.lit(other_block_count - 1))),
            )
            .groupBy("query_block", "candidate_block")
        )

    def scan(
        queries: DataFrame, query_count: int, reducer: Reducer, output_cols: list[str]
    ) -> DataFrame:
        schema = pa.schema({name: pa.int64() for name in output_cols})

        def score_tile(query_block: pa.Table, candidate_block: pa.Table) -> pa.Table:
            left, right = (
                _to_matrix(block["vector"], np.float64 if fits_doubles else np.int64)
                for block in (query_block, candidate_block)
            )
            dim = min(left.shape[1], right.shape[1])
            ids = candidate_block["vec_id"].to_numpy()
            query_state = {
                name: query_block[name].to_numpy()[:, None]
                for name in query_block.drop_columns("vector").column_names
            }
            batch_size = max(_SCORES_PER_BATCH // max(len(ids), block_rows), 1)
            batches = []
            for rows in (
                slice(start, start + batch_size)
                for start in range(0, len(left), batch_size)
            ):
                costs = -_inner_products(left[rows, :dim], right[:, :dim])
                columns = reducer(
                    {name: values[rows] for name, values in query_state.items()},
                    ids,
                    costs,
                )
                batches.append(pa.record_batch(list(columns), schema=schema))
            return pa.Table.from_batches(batches, schema)

        grouped_queries = group_by_tile(
            queries, "query_block", query_count, "candidate_block", candidate_count
        )
        grouped_candidates = group_by_tile(
            candidates, "candidate_block", candidate_count, "query_block", query_count
        )
        return grouped_queries.cogroup(grouped_candidates).applyInArrow(
            score_tile, from_arrow_schema(schema)
        )

    return scan


def _to_matrix(vectors: pa.ChunkedArray, dtype: type) -> np.ndarray:
    vectors = vectors.combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=0)), dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix


def _inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    scores = left @ right.T
    if scores.dtype == np.float64:
        return scores.astype(np.int64)
    # Integer products wrap around on overflow, so detect it by comparing against a floating-point approximation.
    approx_scores = left.astype(np.float64) @ right.T
    has_overflow = np.abs(approx_scores - scores) > _MAX_SCORE
    return np.where(
        has_overflow,
        np.sign(approx_scores).astype(np.int64) * _MAX_SCORE,
        scores.clip(-_MAX_SCORE),
    )


def _build_histogram_reducer(axis: str, shift: int, bin_bits: int) -> Reducer:
    def compute_histograms(
        query: dict[str, np.ndarray], ids: np.ndarray, costs: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        in_bounds = (
            (costs >= query["low_cost"])
            & (costs <= query["high_cost"])
            & (ids != query["vec_id"])
        )
        in_bounds &= (ids >= query["low_id"]) & (ids <= query["high_id"])
        first_bin = query[f"low_{axis}"] >> shift
        flat_indices = (
            ((costs if axis == "cost" else ids) >> shift)
            - first_bin
            + (np.arange(len(costs))[:, None] << bin_bits)
        )
        counts = np.bincount(
            flat_indices[in_bounds], minlength=len(costs) << bin_bits
        ).reshape(len(costs), -1)
        # Prune bins after this block's cumulative count reaches `wanted`; they cannot contain the k-th candidate.
        rows, bins = np.nonzero(
            (counts > 0) & (counts.cumsum(axis=1) - counts < query["wanted"])
        )
        return query["vec_id"][rows, 0], first_bin[rows, 0] + bins, counts[rows, bins]

    return compute_histograms


def _narrow_search_bounds(
    queries: DataFrame, histograms: DataFrame, axis: str, shift: int, spare_rows: int
) -> DataFrame:
    """Narrow each query's search bounds to the bin containing its k-th candidate.

    A query with too few candidates is marked as resolved and keeps its current bounds.
    """
    preceding_bins = (
        Window.partitionBy("query_id")
        .orderBy("bin")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    bins = (
        histograms.groupBy(F.col("vec_id").alias("query_id"), "bin")
        .agg(F.sum("count").alias("count"))
        .withColumn("ahead", F.zeroifnull(F.sum("count").over(preceding_bins)))
    )
    contains_kth = F.expr(
        "vec_id = query_id AND wanted BETWEEN ahead + 1 AND ahead + count"
    )
    lower_bound = F.shiftleft("bin", shift)
    updates = {
        "is_settled": F.expr(f"bin IS NULL OR ahead + count <= wanted + {spare_rows}"),
        f"low_{axis}": F.coalesce(lower_bound, f"low_{axis}"),
        f"high_{axis}": F.coalesce(lower_bound + (2**shift - 1), f"high_{axis}"),
        "wanted": F.col("wanted") - F.zeroifnull("ahead"),
    }
    return (
        queries.join(bins, contains_kth, "left")
        .withColumns(updates)
        .drop(*bins.columns)
    )


def _select_top_candidates(
    query: dict[str, np.ndarray], ids: np.ndarray, costs: np.ndarray
) -> tuple[np.ndarray, ...]:
    within_cutoff = (costs < query["high_cost"]) | (
        (costs == query["high_cost"]) & (ids <= query["high_id"])
    )
    rows, columns = np.nonzero(within_cutoff & (ids != query["vec_id"]))
    return query["vec_id"][rows, 0], ids[columns], -costs[rows, columns]
