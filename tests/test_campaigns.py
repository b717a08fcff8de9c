from pathlib import Path

import numpy as np
import pytest

from tests.plan_watch import check_plan, recorded_plans
from tests.support import (
    make_purchase,
    make_redemption,
    run_reference_query,
    write_tables,
)
from tillwise.functions.rules import first_match
from tillwise.operators.incrementality import STRENGTH_RULES
from tillwise.plans import campaigns
from tillwise.sources.outputs import get_published_path


@pytest.fixture(scope="module")
def one_campaign_dir(tmp_path_factory) -> str:
    """Write one campaign that exposes households 1 and 2 on days 6 to 15, with a pre-period of only five days."""
    return write_tables(
        tmp_path_factory.mktemp("one_campaign"),
        transaction_data=[
            make_purchase(1, 1, 1, 100, 5),
            make_purchase(1, 2, 6, 100, 30, retail=-2, coupon=-1),
            make_purchase(2, 3, 15, 100, 10, retail=-1),
            make_purchase(3, 4, 5, 100, 2),
            make_purchase(3, 5, 10, 100, 10),
            make_purchase(4, 6, 20, 200, 7),
        ],
        campaign_desc=[(1, "Booklet", 6, 15)],
        campaign_table=[(1, 1), (1, 2), (1, 2), (1, 99)],
        coupon=[(100, 1), (100, 1)],
        coupon_redempt=[make_redemption(1, 6), make_redemption(3, 10)],
    )


def test_promotion_roi_matches_hand_computed_values(spark, one_campaign_dir):
    (row,) = campaigns.promotion_roi(spark, one_campaign_dir).collect()
    expected = {
        "pre_start_day": 1,
        "pre_end_day": 5,
        "exposed_households": 2,
        "control_households": 2,
        "treatment_revenue_per_household": 20,
        "control_revenue_per_household": 5,
        "treatment_pre_revenue_per_household_scaled": 5,
        "control_pre_revenue_per_household_scaled": 2,
        "treatment_buyer_rate": 1,
        "control_buyer_rate": 0.5,
        "incremental_revenue": 24,
        "lift_pct": 300,
        "discount_investment": 4,
        "observed_roi": 6,
        "coupon_redemption_rate": 0.5,
        "true_incremental_flag": True,
    }
    assert {name: row[name] for name in expected} == expected


def test_min_exposed_households_is_inclusive(spark, messy_dir):
    sizes = run_reference_query(messy_dir, "targeting_recommendation")[
        "exposed_households"
    ]
    result_df = campaigns.targeting_recommendation(
        spark, messy_dir, min_exposed_households=int(sizes.max())
    )
    assert result_df.count() == (sizes == sizes.max()).sum()


def test_high_strength_requires_over_twenty_percent_lift_and_a_redemption(spark):
    cases = [
        (True, 20.1, 0.1, "High"),
        (True, 20.0, 0.1, "Medium"),
        (True, 90.0, 0.0, "Medium"),
        (False, 90.0, 0.1, "Low"),
    ]
    df = spark.createDataFrame(
        cases, ["pays_off", "lift_pct", "coupon_redemption_rate", "expected"]
    )
    assert df.where(first_match(STRENGTH_RULES, "Low") != df["expected"]).isEmpty()


def test_campaign_audience_replaces_previous_mailing_lists(
    spark, messy_dir, sample_dir, tmp_path
):
    assert not campaigns.campaign_audience(spark, messy_dir, str(tmp_path)).isEmpty()
    audience = campaigns.campaign_audience(spark, sample_dir, str(tmp_path)).toPandas()
    output_dir = Path(get_published_path(spark, str(tmp_path), "mailing_lists"))
    partitions = {path.name for path in output_dir.glob("promotion_type=*")}
    assert partitions == {
        f"promotion_type={name}" for name in audience["promotion_type"]
    }


def test_bootstrap_matches_per_cohort_resampling(spark, shuffling_spark, sample_dir):
    intervals = sorted(campaigns.campaign_lift_bootstrap(spark, sample_dir).collect())
    assert intervals == sorted(
        campaigns.campaign_lift_bootstrap(shuffling_spark, sample_dir).collect()
    )

    buyers = run_reference_query(
        sample_dir, "campaign_buyers", "campaign, exposed, change"
    )
    assert len(intervals) == buyers["campaign"].nunique()
    rng = np.random.default_rng(0)
    for row in intervals:
        cohorts = buyers[buyers["campaign"] == row.campaign]
        exposed, control = (
            cohorts.loc[cohorts["exposed"] == flag, "change"].to_numpy()
            for flag in (True, False)
        )
        assert row.incremental_revenue == pytest.approx(
            (exposed.mean() - control.mean()) * len(exposed)
        )

        exposed_means, control_means = (
            rng.choice(arm, (4000, len(arm))).mean(axis=1) for arm in (exposed, control)
        )
        resampled = (exposed_means - control_means) * len(exposed)
        assert row.std_error == pytest.approx(resampled.std(), rel=0.25)
        assert (
            np.percentile(resampled, 0.5) <= row.ci_low <= np.percentile(resampled, 7)
        )
        assert (
            np.percentile(resampled, 93)
            <= row.ci_high
            <= np.percentile(resampled, 99.5)
        )


def test_bootstrap_matches_exact_distribution_for_two_households_per_cohort(
    spark, one_campaign_dir
):
    """Revenue changes are 20 and 10 (exposed) vs. 6 and 0 (control), so the estimator variance is 4 * (25 + 9) / 2."""
    (row,) = campaigns.campaign_lift_bootstrap(
        spark, one_campaign_dir, resamples=20_000
    ).collect()
    assert (row.incremental_revenue, row.ci_low, row.ci_high) == (24, 8, 40)
    assert row.std_error == pytest.approx(68**0.5, rel=0.02)


def test_campaign_day_range_is_pushed_down_to_purchase_scan(spark, tmp_path):
    input_dir = write_tables(
        tmp_path,
        transaction_data=[make_purchase(1, day, day) for day in (1, 500, 900)],
        campaign_desc=[(1, "Booklet", 501, 510), (2, "Booklet", 601, 610)],
        coupon=[(1, 1), (1, 2)],
    )
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")
    (study,) = campaigns.read_study(session, input_dir)
    with recorded_plans() as plans:
        check_plan(study.promoted_lines())
    assert "GreaterThanOrEqual(day_no,491), LessThanOrEqual(day_no,610)" in plans[-1]
