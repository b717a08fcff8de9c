"""Estimate incremental revenue with difference-in-differences, per campaign or per household group in a campaign.

The treatment cohort's change in spend on promoted products, from the pre-period to the campaign period, is compared
with the control cohort's change. Campaign assignment is not randomized, so the estimate is observational.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.functions.arithmetic import safe_divide, round_doubles, sum_columns
from tillwise.functions.rules import first_match
from tillwise.operators.campaigns import CampaignStudy
from tillwise.operators.segment_profiles import unpivot_household_attributes
from tillwise.sources.extracts import PROMOTION_ROI, TARGETING_RECOMMENDATION

MIN_EXPOSED_HOUSEHOLDS = 15

# Study arm -> (filter condition, cohort size column).
_ARMS = {
    "treatment": ("exposed", "exposed_households"),
    "control": ("NOT exposed", "control_households"),
}

STRENGTH_RULES = (
    ("pays_off AND lift_pct > 20 AND coupon_redemption_rate > 0", "High"),
    ("pays_off", "Medium"),
)


def arm_totals() -> list[Column]:
    """Return the aggregate expressions ``with_lift`` requires, for input with the ``CampaignStudy.activity`` schema."""
    return [
        *(
            F.expr(
                f"sum({period}_cents) FILTER (WHERE {condition}) AS {arm}_{period}_cents"
            )
            for arm, (condition, _) in _ARMS.items()
            for period in ("pre", "during")
        ),
        F.expr("sum(discount_cents) FILTER (WHERE exposed) AS investment_cents"),
    ]


def with_lift(response_df: DataFrame) -> DataFrame:
    """Add revenue, lift and ROI columns to a DataFrame containing ``arm_totals``, cohort sizes and ``pre_scale``.

    Revenue per household is averaged over the whole cohort, including households with no purchases. ``lift_pct``
    compares the campaign period only, so its sign can differ from that of the incremental revenue.
    """
    revenue_exprs = ["nvl(investment_cents, 0) / 100 AS discount_investment"]
    for arm, (_, size_col) in _ARMS.items():
        during_revenue = f"nvl({arm}_during_cents, 0) / 100"
        pre_revenue = f"nvl({arm}_pre_cents, 0) / 100"
        revenue_exprs += [
            f"{during_revenue} AS {arm}_revenue",
            f"{during_revenue} / greatest({size_col}, 1) AS {arm}_revenue_per_household",
            f"{pre_revenue} / greatest({size_col}, 1) * pre_scale AS {arm}_pre_revenue_per_household_scaled",
        ]

    treatment, control = (F.col(f"{arm}_revenue_per_household") for arm in _ARMS)
    treatment_pre, control_pre = (
        F.col(f"{arm}_pre_revenue_per_household_scaled") for arm in _ARMS
    )
    incremental_per_household = treatment - treatment_pre - (control - control_pre)
    incremental_revenue = incremental_per_household * F.col("exposed_households")
    return response_df.selectExpr("*", *revenue_exprs).withColumns(
        {
            "lift_pct": F.when(
                control > 0, 100 * (treatment - control) / control
            ).otherwise(0.0),
            "incremental_per_household": incremental_per_household,
            "incremental_revenue": incremental_revenue,
            "observed_roi": safe_divide(incremental_revenue, "discount_investment"),
        }
    )


def aggregate_campaign_response(
    activity: DataFrame, buyers: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Aggregate ``CampaignStudy.activity`` by campaign and the ``group_cols`` joined from ``buyers``.

    All metrics are additive, so a campaign's segment-level rows roll up to its overall totals.
    """
    count_conditions = {"exposed_households": "exposed"}
    count_conditions |= {
        f"{arm}_buyers": f"{condition} AND during_lines > 0"
        for arm, (condition, _) in _ARMS.items()
    }
    if "redeemed" in activity.columns:
        count_conditions["coupon_redeeming_households"] = "exposed AND redeemed"
    return (
        activity.join(buyers.select("household_key", *group_cols), "household_key")
        .groupBy("campaign", *group_cols)
        .agg(
            *arm_totals(),
            *(
                F.expr(f"count_if({condition}) AS {name}")
                for name, condition in count_conditions.items()
            ),
        )
    )


def measure_lift(study: CampaignStudy, response_df: DataFrame) -> DataFrame:
    """Compute lift and buyer rates for the measurable rows of ``aggregate_campaign_response``.

    The redemption rate is added when redemption counts are present. ``pays_off`` is true when incremental revenue
    and lift are both positive and the treatment buyer rate is at least the control buyer rate.
    """
    rates = {
        f"{arm}_buyer_rate": safe_divide(f"{arm}_buyers", size_col)
        for arm, (_, size_col) in _ARMS.items()
    }
    if "coupon_redeeming_households" in response_df.columns:
        rates["coupon_redemption_rate"] = safe_divide(
            "coupon_redeeming_households", "exposed_households"
        )
    pays_off_expr = "incremental_revenue > 0 AND lift_pct > 0 AND treatment_buyer_rate >= control_buyer_rate"
    return (
        with_lift(study.with_scope(response_df))
        .withColumns(rates)
        .withColumn("pays_off", F.expr(pays_off_expr))
    )


def measure_group_lift(
    study: CampaignStudy,
    response_df: DataFrame,
    buyers: DataFrame,
    group_cols: Sequence[str],
    min_exposed_households: int = MIN_EXPOSED_HOUSEHOLDS,
) -> DataFrame:
    """Apply ``measure_lift`` per group, keeping groups with enough exposed households and at least one control."""
    group_sizes = buyers.groupBy(*group_cols).agg(F.count("*").alias("all_households"))
    return (
        measure_lift(study, response_df.join(group_sizes, list(group_cols)))
        .filter(
            f"exposed_households >= {min_exposed_households} AND control_households > 0"
        )
        .selectExpr(
            "*",
            "incremental_revenue AS estimated_incremental_revenue",
            "pays_off AS targeting_opportunity_flag",
        )
    )


def promotion_roi(study: CampaignStudy, response_df: DataFrame) -> DataFrame:
    """Compute incremental revenue, lift, ROI and redemption rate per campaign from campaign or segment aggregates."""
    campaign_totals = response_df.groupBy("campaign").agg(
        *sum_columns(*response_df.drop("campaign", "segment").columns)
    )
    lift_df = measure_lift(study, campaign_totals).withColumnRenamed(
        "pays_off", "true_incremental_flag"
    )
    return round_doubles(lift_df.select(*PROMOTION_ROI.columns), 6)


def targeting_recommendation(
    study: CampaignStudy,
    response_df: DataFrame,
    households: DataFrame,
    min_exposed_households: int = MIN_EXPOSED_HOUSEHOLDS,
) -> DataFrame:
    """Recommend whether to target each segment with each campaign's promotion type.

    ``response_df`` is the output of ``aggregate_campaign_response`` grouped by segment.
    """
    template = first_match(
        [("pays_off", "Target %s with %s style offers")],
        "Do not prioritize %s for %s style offers",
    )
    recommendations = measure_group_lift(
        study, response_df, households, ["segment"], min_exposed_households
    ).withColumns(
        {
            "segment_households": F.col("all_households"),
            "recommendation_strength": first_match(STRENGTH_RULES, "Low"),
            "targeting_recommendation": F.printf(template, "segment", "promotion_type"),
        }
    )
    return round_doubles(recommendations.select(*TARGETING_RECOMMENDATION.columns), 6)


def compute_lift_by_demographic(
    study: CampaignStudy,
    demographics: DataFrame,
    min_exposed_households: int = MIN_EXPOSED_HOUSEHOLDS,
) -> DataFrame:
    """Compute lift per campaign, demographic attribute and attribute value."""
    group_cols = ["attribute", "attribute_value"]
    buyers = unpivot_household_attributes(study.buyers, demographics)
    response_df = aggregate_campaign_response(study.activity(), buyers, group_cols)
    return measure_group_lift(
        study, response_df, buyers, group_cols, min_exposed_households
    ).select(
        "campaign",
        *group_cols,
        "exposed_households",
        "control_households",
        "lift_pct",
        "incremental_per_household",
        "estimated_incremental_revenue",
        "targeting_opportunity_flag",
    )
