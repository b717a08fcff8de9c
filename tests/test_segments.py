import math

import numpy as np
import pytest

from tests.support import (
    assert_same_rows,
    make_input_df,
    make_purchase,
    run_duckdb_query,
    run_reference_query,
)
from tillwise.operators import sketches
from tillwise.operators.segmentation import (
    METRICS,
    SCORES,
    segment_households,
    with_segment,
)
from tillwise.plans import segments
from tillwise.plans.statements import load_statement
from tillwise.sources.outputs import read_partitions, read_published


def quintile(rank: int, num_households: int) -> int:
    return max(1, math.ceil(5 * (rank - 1) / max(num_households - 1, 1)))


@pytest.mark.parametrize(
    "expected", [[], [1], [1, 5], [1, 3, 5], [1, 2, 3, 4, 5], [1, 1, 2, 3, 4, 5, 5]]
)
def test_rfm_ties_are_broken_by_household_key(spark, expected):
    purchases_df = make_input_df(
        spark,
        "transaction_data",
        [make_purchase(key, key, 1) for key in range(len(expected))],
    )
    scored_rows = segment_households(purchases_df).orderBy("household_key").collect()
    assert [row.rfm_score for row in scored_rows] == [
        str(score) * 3 for score in expected
    ]


def test_all_score_combinations_map_to_expected_segment(spark, messy_dir):
    _, expected = run_duckdb_query(messy_dir, load_statement("score_segments"))
    scores_df = spark.createDataFrame([row[:3] for row in expected], list(SCORES))
    assert_same_rows(with_segment(scores_df).collect(), expected)


def test_snapshot_rerun_replaces_only_its_partition(
    spark, messy_dir, sample_dir, tmp_path
):
    initial_df = segments.rfm_snapshots(spark, messy_dir, str(tmp_path), [200, 300])
    rerun_df = segments.rfm_snapshots(spark, sample_dir, str(tmp_path), [300])
    history_df = read_partitions(spark, str(tmp_path), "rfm_history").select(
        *initial_df.columns
    )
    assert_same_rows(
        history_df.collect(),
        initial_df.where("as_of_day = 200").collect() + rerun_df.collect(),
    )


def test_panel_weights_match_household_level_raking(spark, messy_dir):
    buyers = run_reference_query(messy_dir, "household_segments")
    surveyed_keys = [
        key
        for (key,) in run_duckdb_query(
            messy_dir, "SELECT household_key FROM hh_demographic"
        )[1]
    ]
    panel = buyers[buyers["household_key"].isin(surveyed_keys)].assign(weight=1.0)
    for score in SCORES * 20:
        for value in panel[score].unique():
            mask = panel[score] == value
            panel.loc[mask, "weight"] *= (buyers[score] == value).sum() / panel.loc[
                mask, "weight"
            ].sum()
    expected = panel[["household_key", "segment", "weight"]].itertuples(index=False)
    assert_same_rows(
        segments.demographic_panel_weights(spark, messy_dir).collect(), expected
    )


def test_approximate_quantiles_are_within_rank_error_bound(spark, sample_dir):
    households = run_reference_query(sample_dir, "household_segments")
    rows = segments.approx_segment_quantiles(spark, sample_dir).collect()
    assert len(rows) == households["segment"].nunique() * 18
    for row in rows:
        values = np.sort(
            households.loc[households["segment"] == row.segment, row.metric]
        )
        ranks = np.flatnonzero(values == row.value) + 1
        assert row.households == len(values)
        assert (
            np.abs(ranks - len(values) * row.percentile / 100).min()
            <= 0.001 * len(values) + 1
        )


def test_approximate_scores_are_monotonic_in_value_and_within_tolerance(
    spark, sample_dir, tmp_path
):
    scored = segments.approx_rfm_scores(spark, sample_dir, str(tmp_path)).toPandas()
    assert read_published(spark, str(tmp_path), "rfm_cut_points").count() == 12
    size = len(scored)
    rank_tolerance = int(0.01 * size + 1)
    for metric, score in zip(METRICS, SCORES):
        sort_key = -scored[metric] if metric == "recency_days" else scored[metric]
        scores_by_value = scored.groupby(sort_key)[score]
        assert (
            scores_by_value.nunique() == 1
        ).all() and scores_by_value.first().is_monotonic_increasing
        min_scores = (
            (sort_key.rank(method="min") - rank_tolerance)
            .clip(1, size)
            .map(lambda rank: quintile(rank, size))
        )
        max_scores = (
            (sort_key.rank(method="max") + rank_tolerance)
            .clip(1, size)
            .map(lambda rank: quintile(rank, size))
        )
        assert scored[score].between(min_scores, max_scores).all()


@pytest.mark.parametrize("size", [1, 2, 3, 7])
def test_cut_points_are_exact_for_small_inputs(spark, size):
    df = spark.range(size).selectExpr(
        "-id AS recency_days", "id AS frequency_baskets", "id / 2 AS monetary_sales"
    )
    scored_rows = sketches.score_by_cut_points(
        df, sketches.estimate_quintile_cut_points(df)
    ).collect()
    assert [row.rfm_score for row in scored_rows] == [
        str(quintile(rank, size)) * 3 for rank in range(1, size + 1)
    ]


def test_rolling_scope_is_within_tolerance_of_exact_distinct_counts(spark, sample_dir):
    _, exact = run_duckdb_query(
        sample_dir,
        f"""
        WITH sold AS (SELECT *, floor((day_no - 1) / 7)::INT + 1 AS week_no FROM ({load_statement("item_lines")}))
        SELECT
            w.department, w.week_no, coalesce(sum(sales_value), 0)::DOUBLE,
            count(DISTINCT household_key), count(DISTINCT basket_id), count(DISTINCT product_id)
        FROM (SELECT DISTINCT department, week_no FROM sold) w
        JOIN sold ON sold.department = w.department AND sold.week_no BETWEEN w.week_no - 12 AND w.week_no
        GROUP BY 1, 2
        """,
    )
    estimated, exact = sorted(
        map(tuple, segments.approx_rolling_scope(spark, sample_dir).collect())
    ), sorted(exact)
    assert [row[:3] for row in estimated] == [row[:3] for row in exact]
    exact_counts = np.array([row[3:] for row in exact])
    errors = np.abs(np.array([row[3:] for row in estimated]) - exact_counts)
    assert (errors <= np.maximum(0.05 * exact_counts, 2)).all()
