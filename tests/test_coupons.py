import math

import pytest

from tests.support import (
    assert_same_rows,
    make_purchase,
    make_redemption,
    run_duckdb_query,
    run_reference_query,
    read_table_rows,
    write_tables,
)
from tillwise.functions.rules import first_match
from tillwise.operators import coupons as rules
from tillwise.plans import coupons
from tillwise.plans.statements import load_statement
from tillwise.sources.outputs import read_published


def evaluate_decisions(
    spark, defaults: dict, cases: list[tuple[dict, str]], decision
) -> list[str]:
    return [
        row[0]
        for row in spark.createDataFrame([defaults | case for case, _ in cases])
        .select(decision)
        .collect()
    ]


def test_window_boundaries_around_first_redemption(spark, tmp_path):
    days = (9, 10, 99, 100, 101, 130, 131, 160, 161, 190, 191)
    input_dir = write_tables(
        tmp_path,
        transaction_data=[make_purchase(1, day, day) for day in days],
        coupon_redempt=[make_redemption(1, 100)],
    )
    (row,) = coupons.coupon_household_scores(spark, input_dir).collect()
    assert (
        row.pre_90d_sales,
        row.post_30d_sales,
        row.post_60d_sales,
        row.post_90d_sales,
    ) == (20, 20, 40, 60)
    assert (row.post_30d_baskets, row.post_60d_baskets, row.post_90d_baskets) == (
        2,
        4,
        6,
    )
    assert (
        row.available_post_days,
        row.subsidy_efficiency,
        row.deal_strategy_recommendation,
    ) == (91, 0, "Keep Deal")


def test_household_strategy_rule_boundaries(spark):
    defaults = {
        "coupon_user_flag": True,
        "segment": "Champions",
        "available_post_days": 30,
        "post_90d_baskets": 1,
        "full_price_after_coupon_flag": True,
        "deal_only_after_coupon_flag": False,
        "pre_90d_cents": 100,
        "post_90d_cents": 100,
        "coupon_dependency_ratio": 0.5,
        "deal_dependency_ratio": 0.79,
    }
    cases = [
        ({"coupon_user_flag": False, "segment": "Hibernating"}, "Winback Test"),
        ({"coupon_user_flag": False}, "No Deal Needed"),
        ({"available_post_days": 29}, "Insufficient Post Window"),
        ({"post_90d_baskets": 0}, "Stop Subsidy"),
        ({}, "Keep Deal"),
        ({"coupon_dependency_ratio": 0.51}, "Reduce Deal"),
        (
            {
                "full_price_after_coupon_flag": False,
                "deal_only_after_coupon_flag": True,
            },
            "Reduce Deal",
        ),
        ({"post_90d_cents": 10, "deal_dependency_ratio": 4 / 5}, "Reduce Deal"),
        ({"post_90d_cents": 49}, "Stop Subsidy"),
        ({"post_90d_cents": 50}, "Test Smaller Deal"),
    ]
    decision = first_match(
        rules.HOUSEHOLD_STRATEGY_RULES, rules.DEFAULT_HOUSEHOLD_STRATEGY
    )
    assert evaluate_decisions(spark, defaults, cases, decision) == [
        expected for _, expected in cases
    ]


def test_segment_strategy_rule_boundaries(spark):
    defaults = {"households": 200, "coupon_households": 180, "winback_test": 69}
    defaults |= {
        "stop_subsidy": 62,
        "keep_deal": 62,
        "reduce_deal": 31,
        "test_smaller_deal": 31,
    }
    cases = [
        ({"winback_test": 70}, "Run controlled winback test"),
        ({"coupon_households": 0}, "No coupon readout yet"),
        ({"stop_subsidy": 63}, "Reduce or stop broad couponing"),
        ({"keep_deal": 63}, "Continue targeted deals"),
        ({"reduce_deal": 32}, "Use smaller or less frequent deals"),
        ({}, "Maintain selective testing"),
    ]
    decision = first_match(rules.SEGMENT_STRATEGY_RULES, rules.DEFAULT_SEGMENT_STRATEGY)
    assert evaluate_decisions(spark, defaults, cases, decision) == [
        expected for _, expected in cases
    ]


def test_refresh_matches_full_recompute_and_is_idempotent(spark, messy_dir, tmp_path):
    baseline_tables = {
        name: [
            row
            for row in read_table_rows(messy_dir, name)
            if row["load_day"] <= 400 - 200
        ]
        for name in ("transaction_data", "coupon_redempt")
    }
    baseline = run_reference_query(
        write_tables(tmp_path / "earlier", **baseline_tables), "coupon_household_scores"
    )
    previous_labels = {
        row.household_key: (row.segment, row.deal_strategy_recommendation)
        for row in baseline.itertuples()
    }
    columns = "household_key, segment, total_sales, first_coupon_day, deal_strategy_recommendation"
    expected = []
    for row in run_duckdb_query(
        messy_dir,
        f"SELECT {columns} FROM ({load_statement('coupon_household_scores')})",
    )[1]:
        labels = previous_labels.get(row[0])
        change_type = (
            "inserted"
            if labels is None
            else "same_labels" if labels == (row[1], row[4]) else "relabelled"
        )
        expected.append((*row, *(labels or (None, None)), change_type))
    assert {row[-1] for row in expected} == {"inserted", "same_labels", "relabelled"}

    output_dir = tmp_path / "output"
    assert_same_rows(
        coupons.coupon_scores_refresh(spark, messy_dir, str(output_dir), 200).collect(),
        expected,
    )
    paths_before = sorted(output_dir.rglob("*"))
    rerun_rows = coupons.coupon_scores_refresh(
        spark, messy_dir, str(output_dir)
    ).collect()
    assert {row.change_type for row in rerun_rows} == {"same_labels"}
    assert sorted(output_dir.rglob("*")) == paths_before


def test_winback_assignment_is_unbiased_and_reproducible_with_one_offer_per_pair(
    spark, shuffling_spark, sample_dir, tmp_path
):
    assignment_df = coupons.winback_test_assignment(
        spark, sample_dir, str(tmp_path), seed=3
    )
    rerun_df = coupons.winback_test_assignment(shuffling_spark, sample_dir, seed=3)
    assert_same_rows(assignment_df.collect(), rerun_df.collect())
    assert read_published(spark, str(tmp_path), "winback_assignment").first().seed == 3

    sorted_pdf = assignment_df.toPandas().sort_values(
        ["total_sales", "household_key"], ascending=[False, True]
    )
    pairs = [
        arms
        for arms in sorted_pdf.groupby(["segment", "pair_no"])["arm"].agg(tuple)
        if len(arms) == 2
    ]
    assert set(pairs) == {("offer", "holdout"), ("holdout", "offer")}
    assert pairs.count(("offer", "holdout")) == pytest.approx(
        len(pairs) / 2, abs=2.5 * math.sqrt(len(pairs))
    )


def test_invalid_redemptions_are_quarantined(spark, messy_dir, tmp_path):
    audited = coupons.redemption_audit(spark, messy_dir, str(tmp_path)).collect()
    assert len({row.verdict for row in audited}) == 8
    quarantined = read_published(
        spark, str(tmp_path), "redemption_quarantine"
    ).collect()
    assert_same_rows(quarantined, [row for row in audited if row.verdict != "valid"])


def test_refresh_detects_corrections_reassigned_baskets_and_late_arriving_rows(
    spark, tmp_path
):
    unchanged_lines = [make_purchase(1, 1, 100), make_purchase(4, 4, 90)]
    snapshots = [
        [make_purchase(2, 2, 10), make_purchase(3, 3, 20)],
        [make_purchase(2, 2, 10, sales=99), make_purchase(3, 3, 20)],
        [make_purchase(2, 2, 10, sales=99), make_purchase(5, 3, 20)],
        [
            make_purchase(2, 2, 10, sales=99),
            make_purchase(5, 3, 20),
            make_purchase(6, 6, 100),
            make_purchase(1, 1, 100),
        ],
    ]
    columns = [
        "household_key",
        "segment",
        "total_sales",
        "first_coupon_day",
        "deal_strategy_recommendation",
    ]
    for index, lines in enumerate(snapshots):
        input_dir = write_tables(
            tmp_path / str(index),
            transaction_data=unchanged_lines + lines,
            coupon_redempt=[make_redemption(2, 5)],
        )
        refreshed_df = coupons.coupon_scores_refresh(
            spark, input_dir, str(tmp_path / "output"), baseline_days_ago=0
        )
        _, expected = run_duckdb_query(
            input_dir,
            f"SELECT {', '.join(columns)} FROM ({load_statement('coupon_household_scores')})",
        )
        assert_same_rows(refreshed_df.select(*columns).collect(), expected)
