"""Evaluate randomised experiments, whose arms need no correction for selection bias."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.functions.arithmetic import from_cents, safe_divide, total
from tillwise.operators.campaign_inference import (
    Z_95,
    compute_lift_confidence_intervals,
)
from tillwise.operators.campaigns import MEMBER_KEY, CampaignStudy
from tillwise.operators.coupons import HORIZONS
from tillwise.operators.households import aggregate_daily_totals
from tillwise.operators.joins import lookup
from tillwise.operators.lines import with_amounts
from tillwise.sources.storage import materialize

ARMS = ("offer", "holdout")
_PAIR_KEY = ["segment", "pair_no"]
_RECOMMENDATION_KEY = ["segment", "promotion_type"]
_COMPARISON_DAYS = 30


def validate_pairs(assignment: DataFrame) -> DataFrame:
    """Deduplicate a winback assignment. ``is_paired`` flags pairs with one member per arm, assigned on the same day."""
    members = materialize(assignment.distinct())
    has_one_per_arm = " AND ".join(f"count_if(arm = '{arm}') = 1" for arm in ARMS)
    pairs = members.groupBy(*_PAIR_KEY).agg(
        F.expr(
            f"count(*) = 2 AND {has_one_per_arm} AND min(assigned_day) = max(assigned_day) AS is_paired"
        )
    )
    return lookup(members, pairs, _PAIR_KEY).select(*assignment.columns, "is_paired")


def evaluate_winback_test(
    members: DataFrame, lines: DataFrame, horizons: Sequence[int] = HORIZONS
) -> DataFrame:
    """Compare return rate and spend between the offer and holdout arms of paired ``members``, per segment and window.

    A pair is included in a window only if the purchase data covers the entire window.
    """
    daily_totals = materialize(
        aggregate_daily_totals(with_amounts(lines), "sales_cents", "net_discount_cents")
    )
    complete_windows = members.withColumn(
        "window_days", F.explode(F.lit(list(horizons)))
    ).filter(
        F.expr("bigint(assigned_day) + window_days")
        <= daily_totals.agg(F.max("day_no")).first()[0]
    )
    arm_filters = {
        arm: f"arm = '{arm}' AND bigint(day_no) - assigned_day BETWEEN 1 AND window_days"
        for arm in ARMS
    }
    pairs = (
        complete_windows.join(daily_totals, "household_key", "left")
        .groupBy(*_PAIR_KEY, "window_days")
        .agg(
            *(
                F.expr(f"int(count_if({condition}) > 0) AS {arm}_returned")
                for arm, condition in arm_filters.items()
            ),
            *(
                total("sales_cents", condition).alias(f"{arm}_cents")
                for arm, condition in arm_filters.items()
            ),
            total("net_discount_cents", arm_filters["offer"]).alias("discount_cents"),
        )
        .withColumn("gain_cents", F.expr("offer_cents - holdout_cents"))
    )
    mean_lift = from_cents(total("gain_cents")) / F.count("*")
    std_error = from_cents(F.stddev_samp("gain_cents")) / F.sqrt(F.count("*"))
    return pairs.groupBy("segment", "window_days").agg(
        F.count("*").alias("pairs"),
        *(F.avg(f"{arm}_returned").alias(f"{arm}_return_rate") for arm in ARMS),
        *(
            (from_cents(total(f"{arm}_cents")) / F.count("*")).alias(f"{arm}_sales")
            for arm in ARMS
        ),
        mean_lift.alias("incremental_per_household"),
        from_cents(total("gain_cents")).alias("incremental_revenue"),
        std_error.alias("std_error"),
        (F.abs(mean_lift) > Z_95 * std_error).alias("significant_flag"),
        from_cents(total("discount_cents")).alias("discount_investment"),
        safe_divide(total("gain_cents"), total("discount_cents")).alias("observed_roi"),
    )


def evaluate_holdout_tests(study: CampaignStudy, holdouts: DataFrame) -> DataFrame:
    """Estimate each campaign's effect from its holdout test, and check if the observational estimate is in its CI.

    Households are analysed in their assigned arm (intention-to-treat). ``crossed_households`` counts those whose
    exposure did not match their assignment.
    """
    changes = materialize(study.changes())
    offer_mean, holdout_mean = (
        F.expr(f"avg(change) FILTER (WHERE arm = '{arm}')") for arm in ARMS
    )
    offer_variance, holdout_variance = (
        F.expr(
            f"try_divide(var_samp(change) FILTER (WHERE arm = '{arm}'), count_if(arm = '{arm}'))"
        )
        for arm in ARMS
    )
    experimental = (
        _get_experiment_members(study, holdouts, changes)
        .groupBy("campaign")
        .agg(
            *(
                F.count_if(F.col("arm") == arm).alias(f"{arm}_households")
                for arm in ARMS
            ),
            F.expr("count_if(exposed = (arm = 'holdout')) AS crossed_households"),
            (offer_mean - holdout_mean).alias("test_per_household"),
            F.sqrt(offer_variance + holdout_variance).alias("std_error"),
        )
    )
    observational = compute_lift_confidence_intervals(study, changes).select(
        "campaign", "incremental_per_household"
    )
    return experimental.join(observational, "campaign").selectExpr(
        "campaign",
        "offer_households",
        "holdout_households",
        "crossed_households",
        "incremental_per_household AS observational_per_household",
        "test_per_household",
        "std_error",
        f"test_per_household - {Z_95}D * std_error AS ci_low",
        f"test_per_household + {Z_95}D * std_error AS ci_high",
        "ci_low > 0 OR ci_high < 0 AS significant_flag",
        "incremental_per_household >= ci_low AND incremental_per_household <= ci_high AS agrees_flag",
    )


def targeting_backtest(
    recommendations: DataFrame,
    segments: DataFrame,
    study: CampaignStudy,
    holdouts: DataFrame,
    cutoff_day: int,
) -> DataFrame:
    """Compare expected lift with the lift measured in tests after ``cutoff_day``, per segment and promotion type.

    ``recommendations`` is the output of ``measure_group_lift`` by segment, and ``segments`` maps households to
    segments. Both are as of the cutoff.
    """
    period_scale = f"{_COMPARISON_DAYS} / window_days"
    expected = (
        recommendations.filter("window_days > 0")
        .groupBy(*_RECOMMENDATION_KEY)
        .agg(
            F.count("*").alias("past_campaigns"),
            F.count_if("targeting_opportunity_flag").alias("flagged_campaigns"),
            F.expr(
                f"sum(incremental_revenue * {period_scale}) / sum(exposed_households) AS expected_30d_sales"
            ),
        )
    )
    post_cutoff_study = replace(
        study, windows=study.windows.filter(F.col("start_day") > cutoff_day)
    )
    offer_mean, holdout_mean = (
        F.expr(f"avg(change * {period_scale}) FILTER (WHERE arm = '{arm}')")
        for arm in ARMS
    )
    arm_sizes = {f"{arm}_members": F.count_if(F.col("arm") == arm) for arm in ARMS}
    realized = (
        _get_experiment_members(
            post_cutoff_study, holdouts, post_cutoff_study.changes()
        )
        .join(segments.select("household_key", "segment"), "household_key")
        .groupBy(*_RECOMMENDATION_KEY)
        .agg(
            *(size.alias(name) for name, size in arm_sizes.items()),
            (offer_mean - holdout_mean).alias("realized_30d_sales"),
        )
    )
    return (
        expected.join(realized, _RECOMMENDATION_KEY, "left")
        .fillna(0, list(arm_sizes))
        .withColumn(
            "confirmed_flag",
            F.expr("(expected_30d_sales > 0) = (realized_30d_sales > 0)"),
        )
    )


def _get_experiment_members(
    study: CampaignStudy, holdouts: DataFrame, changes: DataFrame
) -> DataFrame:
    """Return buyers assigned to exactly one ``arm`` of a measurable campaign, with ``exposed`` and ``change``."""
    campaigns = materialize(study.scope.filter("window_days > 0"))
    members = (
        holdouts.groupBy(*MEMBER_KEY)
        .agg(
            F.min("holdout_flag").alias("always_held"),
            F.max("holdout_flag").alias("ever_held"),
        )
        .filter("always_held = ever_held")
        .selectExpr(*MEMBER_KEY, "IF(ever_held, 'holdout', 'offer') AS arm")
        .join(changes, MEMBER_KEY, "left")
        .fillna({"exposed": False, "change": 0.0})
        .join(study.buyers, "household_key")
    )
    sizes = campaigns.selectExpr("campaign", "exposed_households AS count")
    return lookup(
        members,
        campaigns.select("campaign", "promotion_type", "window_days"),
        "campaign",
        key_counts=sizes,
    )
