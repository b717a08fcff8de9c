"""Campaign measurement and targeting jobs."""

from pyspark.sql import DataFrame, SparkSession

from tillwise.operators import (
    audiences,
    campaign_effects,
    campaign_inference,
    campaign_rivalry,
    campaigns,
    incrementality,
    margins,
)
from tillwise.operators.campaigns import COHORT_COLUMNS, WINDOW_COLUMNS, CampaignStudy
from tillwise.operators.coupons import build_coupon_history, select_household_scores
from tillwise.operators.incrementality import (
    MIN_EXPOSED_HOUSEHOLDS,
    aggregate_campaign_response,
)
from tillwise.operators.segmentation import score_households, segment_households
from tillwise.plans.sizing import sized_by_purchases
from tillwise.sources.extracts import (
    PROMOTION_ROI,
    TARGETING_RECOMMENDATION,
    publish_extract,
)
from tillwise.sources.inputs import (
    CAMPAIGN_REDEEMERS,
    COMMODITIES,
    COUPON_CODES,
    DAILY_SALES,
    DEPARTMENTS,
    DISCOUNTS,
    PURCHASES,
    Projection,
    Source,
    read_inputs,
)
from tillwise.sources.outputs import publish_table
from tillwise.sources.storage import materialize

CAMPAIGN_TABLES = ("campaign_desc", "campaign_table", "coupon")
PRODUCT_SALES = DAILY_SALES.plus("product_id")
_PURCHASE_DAYS = PURCHASES.plus("household_key", "day_no")
_DETAILED_LINES = PRODUCT_SALES.plus("basket_id", *DISCOUNTS)


def read_study(
    spark: SparkSession,
    input_dir: Source,
    *other_inputs: str | Projection,
    lines: Projection = PRODUCT_SALES,
) -> tuple[CampaignStudy, *tuple[DataFrame, ...]]:
    """Return a campaign study built from the ``lines`` projection, followed by a DataFrame per additional input."""
    purchases, descriptions, mailings, coupons, *other_tables = read_inputs(
        spark, input_dir, lines, *CAMPAIGN_TABLES, *other_inputs
    )
    return CampaignStudy.of(purchases, descriptions, mailings, coupons), *other_tables


@sized_by_purchases
def promotion_roi(
    spark: SparkSession, input_dir: Source, output_dir: str | None = None
) -> DataFrame:
    """Publish each campaign's incremental revenue, lift, return on discounts and redemption rate."""
    study, redemptions = read_study(
        spark, input_dir, CAMPAIGN_REDEEMERS, lines=PRODUCT_SALES.plus(*DISCOUNTS)
    )
    result = incrementality.promotion_roi(
        study,
        aggregate_campaign_response(
            study.activity(redemptions=redemptions), study.buyers
        ),
    )
    return publish_extract(result, PROMOTION_ROI, output_dir)


@sized_by_purchases
def targeting_recommendation(
    spark: SparkSession,
    input_dir: Source,
    output_dir: str | None = None,
    min_exposed_households: int = MIN_EXPOSED_HOUSEHOLDS,
) -> DataFrame:
    """Publish campaign lift by segment, with targeting recommendations for each promotion type."""
    result = incrementality.targeting_recommendation(
        *_build_study_by_segment(spark, input_dir), min_exposed_households
    )
    return publish_extract(result, TARGETING_RECOMMENDATION, output_dir)


def discount_margin(
    spark: SparkSession, input_dir: Source, output_dir: str | None = None
) -> DataFrame:
    """Publish incremental margin per campaign and coupon, flagging unprofitable revenue gains."""
    purchases = PRODUCT_SALES.plus("quantity", "coupon_disc")
    lines, descriptions, mailings, coupons, costs = read_inputs(
        spark,
        input_dir,
        purchases,
        "campaign_desc",
        "campaign_table",
        COUPON_CODES,
        "product_cost",
    )
    result = margins.compute_discount_margin(
        CampaignStudy.of(lines, descriptions, mailings, coupons), lines, coupons, costs
    )
    return publish_table(result, output_dir, "discount_margin")


@sized_by_purchases
def campaign_audience(
    spark: SparkSession, input_dir: Source, output_dir: str | None = None
) -> DataFrame:
    """Write one mailing list per promotion type, based on targeting recommendations and coupon strategies."""
    lines, descriptions, mailings, coupons, redemptions = read_inputs(
        spark, input_dir, _DETAILED_LINES, *CAMPAIGN_TABLES, "coupon_redempt"
    )
    households = score_households(build_coupon_history(lines, redemptions))
    study = CampaignStudy.of(lines, descriptions, mailings, coupons, households)
    response_aggregates = aggregate_campaign_response(
        study.activity(redemptions=redemptions), households, ["segment"]
    )
    recommendations = incrementality.targeting_recommendation(
        study, response_aggregates, households
    )
    audience = materialize(
        audiences.build_campaign_audience(
            select_household_scores(households), recommendations, mailings
        )
    )
    publish_table(audience, output_dir, "mailing_lists", partition_by="promotion_type")
    return audience


def campaign_windows(spark: SparkSession, input_dir: Source) -> DataFrame:
    """Return the active and comparison windows of every campaign that has started, measurable or not."""
    lines, descriptions = read_inputs(
        spark, input_dir, PURCHASES.plus("day_no"), "campaign_desc"
    )
    first_day, last_day = lines.selectExpr(
        "nvl(min(day_no), 0)", "nvl(max(day_no), 0)"
    ).first()
    return campaigns.build_campaign_windows(descriptions, first_day, last_day).select(
        *WINDOW_COLUMNS
    )


def campaign_scope(spark: SparkSession, input_dir: Source) -> DataFrame:
    """Return the measurable campaigns with their windows, cohort sizes and product counts."""
    (study,) = read_study(spark, input_dir, lines=_PURCHASE_DAYS)
    return study.scope.select(*WINDOW_COLUMNS, *COHORT_COLUMNS)


def campaign_lines(spark: SparkSession, input_dir: Source) -> DataFrame:
    """Return every purchase of a promoted product, tagged with its campaign, arm and period."""
    return campaigns.campaign_lines(
        *read_study(spark, input_dir, lines=_DETAILED_LINES)
    )


def campaign_period_metrics(spark: SparkSession, input_dir: Source) -> DataFrame:
    """Aggregate revenue, buyers, baskets and discounts per arm, before and during each campaign."""
    return campaigns.compute_period_metrics(
        *read_study(spark, input_dir, lines=_DETAILED_LINES)
    )


@sized_by_purchases
def campaign_lift(spark: SparkSession, input_dir: Source) -> DataFrame:
    """Compute each campaign's unrounded difference-in-differences estimate and lift over the control group."""
    (study,) = read_study(spark, input_dir)
    lift = incrementality.measure_lift(
        study, aggregate_campaign_response(study.activity(), study.buyers)
    )
    return lift.select(
        "campaign", "lift_pct", "incremental_per_household", "incremental_revenue"
    )


def redemption_rate(spark: SparkSession, input_dir: Source) -> DataFrame:
    """Compute the share of each campaign's exposed households that redeemed one of its coupons."""
    return campaigns.compute_redemption_rates(
        *read_study(spark, input_dir, CAMPAIGN_REDEEMERS, lines=_PURCHASE_DAYS)
    )


@sized_by_purchases
def segment_campaign_lift(spark: SparkSession, input_dir: Source) -> DataFrame:
    """Compute cohort sizes and unrounded campaign lift for each segment that meets the minimum sample size."""
    return incrementality.measure_group_lift(
        *_build_study_by_segment(spark, input_dir), ["segment"]
    ).select(
        "segment",
        "campaign",
        "exposed_households",
        "control_households",
        "lift_pct",
        "incremental_per_household",
        "coupon_redemption_rate",
    )


@sized_by_purchases
def campaign_lift_by_demographic(spark: SparkSession, input_dir: Source) -> DataFrame:
    """Compute each campaign's lift by demographic group."""
    return incrementality.compute_lift_by_demographic(
        *read_study(spark, input_dir, "hh_demographic")
    )


def campaign_lift_by_department(spark: SparkSession, input_dir: Source) -> DataFrame:
    """Compute each campaign's incremental revenue and discount cost by department."""
    study, products = read_study(
        spark, input_dir, DEPARTMENTS, lines=PRODUCT_SALES.plus(*DISCOUNTS)
    )
    return campaign_effects.compute_lift_by_department(study, products)


def campaign_weekly_gap(spark: SparkSession, input_dir: Source) -> DataFrame:
    """Compute the weekly spend gap between exposed and control households around each campaign."""
    return campaign_effects.compute_weekly_spend_gap(*read_study(spark, input_dir))


def campaign_halo_effect(spark: SparkSession, input_dir: Source) -> DataFrame:
    """Estimate each campaign's cannibalization of similar products and halo effect on the rest of the store."""
    return campaign_effects.estimate_halo_effect(
        *read_study(spark, input_dir, COMMODITIES)
    )


@sized_by_purchases
def campaign_after_effect(spark: SparkSession, input_dir: Source) -> DataFrame:
    """Estimate the post-campaign change in demand for promoted products and each campaign's net effect."""
    return campaign_effects.estimate_post_campaign_effect(*read_study(spark, input_dir))


def campaign_overlap(spark: SparkSession, input_dir: Source) -> DataFrame:
    """Compute the overlap in households, products and sales between concurrent campaigns."""
    return campaign_rivalry.compute_campaign_overlap(*read_study(spark, input_dir))


def campaign_sales_attribution(spark: SparkSession, input_dir: Source) -> DataFrame:
    """Attribute sales across overlapping campaigns to avoid double-counting revenue."""
    return campaign_rivalry.attribute_sales(*read_study(spark, input_dir))


@sized_by_purchases
def campaign_clean_control_lift(spark: SparkSession, input_dir: Source) -> DataFrame:
    """Estimate each campaign's lift, excluding control households exposed to a competing campaign."""
    return campaign_rivalry.estimate_clean_control_lift(*read_study(spark, input_dir))


@sized_by_purchases
def campaign_lift_confidence(spark: SparkSession, input_dir: Source) -> DataFrame:
    """Compute the standard error and 95% confidence interval of each campaign's effect per household."""
    (study,) = read_study(spark, input_dir)
    return campaign_inference.compute_lift_confidence_intervals(study, study.changes())


@sized_by_purchases
def campaign_lift_bootstrap(
    spark: SparkSession, input_dir: Source, resamples: int = 500, seed: int = 0
) -> DataFrame:
    """Compute a 95% bootstrap confidence interval for each campaign's incremental revenue."""
    return campaign_inference.bootstrap_lift(
        *read_study(spark, input_dir), resamples, seed
    )


@sized_by_purchases
def campaign_matched_lift(spark: SparkSession, input_dir: Source) -> DataFrame:
    """Estimate each campaign's lift against controls matched on pre-campaign spend."""
    return campaign_inference.estimate_matched_lift(*read_study(spark, input_dir))


def _build_study_by_segment(
    spark: SparkSession, input_dir: Source
) -> tuple[CampaignStudy, DataFrame, DataFrame]:
    """Return the campaign study, its response aggregated by segment, and the segmented households."""
    lines, *campaign_tables, redemptions = read_inputs(
        spark,
        input_dir,
        PRODUCT_SALES.plus("basket_id"),
        *CAMPAIGN_TABLES,
        CAMPAIGN_REDEEMERS,
    )
    households = segment_households(lines)
    study = CampaignStudy.of(lines, *campaign_tables, households)
    return (
        study,
        aggregate_campaign_response(
            study.activity(redemptions=redemptions), households, ["segment"]
        ),
        households,
    )
