"""Coupon dependency, retention and redemption jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.operators import audiences, coupons, redemptions, retention, score_refresh
from tillwise.operators.households import get_buying_households, with_as_of_day
from tillwise.operators.joins import union_by_name
from tillwise.operators.lines import compute_deal_flags, last_day, with_amounts
from tillwise.operators.segmentation import score_households, segment_households
from tillwise.plans.sizing import sized_by_purchases
from tillwise.session import run_concurrently
from tillwise.sources.builds import new_build
from tillwise.sources.extracts import (
    COUPON_DEPENDENCY,
    COUPON_HOUSEHOLD_SCORES,
    publish_extract,
    write_extract,
)
from tillwise.sources.inputs import (
    COMMODITIES,
    COUPON_CODES,
    COUPON_USES,
    DAILY_SALES,
    DISCOUNTS,
    PURCHASES,
    SALES,
    Source,
    read_input,
    read_inputs,
)
from tillwise.sources.outputs import publish_table
from tillwise.sources.storage import join_path, materialize, resolve_output_folder
from tillwise.sources.tables import VersionedTable

_DEAL_SALES = SALES.plus(*DISCOUNTS)
_PRODUCT_DEALS = DAILY_SALES.plus("product_id", *DISCOUNTS)
_COUPON_INPUTS = (_DEAL_SALES, "coupon_redempt")


@sized_by_purchases
def coupon_household_scores(
    spark: SparkSession, input_dir: Source, output_dir: str | None = None
) -> DataFrame:
    """Publish each household's deal dependency, spend around its first redemption, and deal strategy."""
    return publish_extract(
        _compute_household_scores(spark, input_dir), COUPON_HOUSEHOLD_SCORES, output_dir
    )


@sized_by_purchases
def coupon_dependency(
    spark: SparkSession, input_dir: Source, output_dir: str | None = None
) -> DataFrame:
    """Publish each segment's post-coupon retention and coupon strategy, along with the household scores."""
    scores = _compute_household_scores(spark, input_dir)
    with new_build(spark, output_dir) as build:
        segments, _ = run_concurrently(
            spark,
            lambda: write_extract(
                coupons.compute_segment_dependency(scores), COUPON_DEPENDENCY, build
            ),
            lambda: write_extract(scores, COUPON_HOUSEHOLD_SCORES, build),
        )
    return segments


@sized_by_purchases
def strategy_mix(spark: SparkSession, input_dir: Source) -> DataFrame:
    """Count households by segment and deal strategy."""
    return coupons.compute_strategy_mix(_compute_household_scores(spark, input_dir))


@sized_by_purchases
def coupon_scores_refresh(
    spark: SparkSession,
    input_dir: Source,
    output_dir: str | None = None,
    baseline_days_ago: int = 28,
) -> DataFrame:
    """Refresh stored household scores from new and corrected rows, and return segment and strategy changes.

    The table's maximum ``load_day`` is its high-water mark. To provide a baseline for comparison, a new table is
    initialized from the rows loaded at least ``baseline_days_ago`` days before the last purchase.
    """
    lines, coupon_redemptions = read_inputs(spark, input_dir, *_COUPON_INPUTS)
    table_path = join_path(resolve_output_folder(spark, output_dir), "coupon_scores")
    table = VersionedTable(
        spark,
        table_path,
        score_refresh.get_stored_schema(lines, coupon_redemptions),
        ["household_key"],
    )

    def refresh_scores(load_day: int, stored_scores: DataFrame | None) -> None:
        if changes := score_refresh.compute_score_changes(
            stored_scores, lines, coupon_redemptions, load_day
        ):
            table.write(changes[0], removed=changes[1])

    if table.latest_version() is None:
        refresh_scores(last_day(lines) - baseline_days_ago, None)
    previous_scores = table.read()
    refresh_scores(
        union_by_name(df.select("load_day") for df in (lines, coupon_redemptions))
        .agg(F.max("load_day"))
        .first()[0]
        or 0,
        previous_scores,
    )
    return score_refresh.compare_labels(previous_scores, table.read())


@sized_by_purchases
def coupon_payback(
    spark: SparkSession, input_dir: Source, last_offset: int | None = None
) -> DataFrame:
    """Compute if and when each coupon user's incremental spend covers its subsidy, up to ``last_offset`` days if set."""
    lines, coupon_redemptions = read_inputs(spark, input_dir, _DEAL_SALES, COUPON_USES)
    return retention.coupon_payback(
        lines, coupon_redemptions, last_day(lines), last_offset
    )


def line_deal_flags(spark: SparkSession, input_dir: Source) -> DataFrame:
    """Classify every purchase line as coupon, deal or full price."""
    return compute_deal_flags(
        read_input(spark, input_dir, _DEAL_SALES.plus("product_id"))
    )


def redemption_profile(spark: SparkSession, input_dir: Source) -> DataFrame:
    """Return each redeeming household's first and last redemption day, redemption count and campaign count."""
    return coupons.redemption_profile(read_input(spark, input_dir, "coupon_redempt"))


@sized_by_purchases
def household_deal_profile(spark: SparkSession, input_dir: Source) -> DataFrame:
    """Return each household's lifetime coupon and deal dependency, with its redemption history."""
    history = coupons.build_coupon_history(
        *read_inputs(spark, input_dir, *_COUPON_INPUTS)
    )
    return coupons.with_deal_profile(history).select(
        "household_key", *coupons.DEAL_PROFILE_COLUMNS
    )


@sized_by_purchases
def coupon_windows(spark: SparkSession, input_dir: Source) -> DataFrame:
    """Aggregate each coupon user's sales and baskets in the windows around its first redemption."""
    lines, coupon_redemptions = read_inputs(spark, input_dir, _DEAL_SALES, COUPON_USES)
    windows = coupons.aggregate_coupon_windows(
        with_amounts(lines), coupons.get_coupon_users(coupon_redemptions)
    )
    return windows.select("household_key", "first_coupon_day", *coupons.WINDOW_COLUMNS)


@sized_by_purchases
def post_coupon_retention(spark: SparkSession, input_dir: Source) -> DataFrame:
    """Compare each household's spend and trips after its first redemption with the preceding 90 days."""
    history = materialize(
        coupons.build_coupon_history(*read_inputs(spark, input_dir, *_COUPON_INPUTS))
    )
    return coupons.with_retention(with_as_of_day(history)).select(
        "household_key", *coupons.RETENTION_COLUMNS
    )


def coupon_cohort_retention(spark: SparkSession, input_dir: Source) -> DataFrame:
    """Build the retention triangle for monthly cohorts of first-time coupon users."""
    lines, coupon_redemptions = read_inputs(
        spark, input_dir, DAILY_SALES.plus(*DISCOUNTS), COUPON_USES
    )
    return retention.compute_cohort_retention(
        lines, coupon_redemptions, last_day(lines)
    )


def redemption_day_windows(spark: SparkSession, input_dir: Source) -> DataFrame:
    """Compute spend before and after every redemption day to detect diminishing returns from later coupons."""
    lines, coupon_redemptions = read_inputs(spark, input_dir, SALES, COUPON_USES)
    return retention.redemption_day_windows(
        lines, coupon_redemptions, materialize(get_buying_households(lines))
    )


def full_price_return_curve(spark: SparkSession, input_dir: Source) -> DataFrame:
    """Measure how long each segment's coupon users take to pay full price again."""
    lines, coupon_redemptions = read_inputs(spark, input_dir, _DEAL_SALES, COUPON_USES)
    return retention.full_price_return_curve(
        lines, coupon_redemptions, segment_households(lines)
    )


def commodity_deal_dependency(spark: SparkSession, input_dir: Source) -> DataFrame:
    """Measure each commodity's deal dependency and conversion from discounted trial to full-price repurchase."""
    return retention.commodity_deal_dependency(
        *read_inputs(spark, input_dir, _PRODUCT_DEALS, COMMODITIES)
    )


def coupon_performance(spark: SparkSession, input_dir: Source) -> DataFrame:
    """Compute redemption rate, sales and cost per campaign and coupon."""
    tables = read_inputs(
        spark,
        input_dir,
        _PRODUCT_DEALS,
        "campaign_table",
        COUPON_CODES,
        "coupon_redempt",
    )
    return redemptions.coupon_performance(*tables)


def redemption_audit(
    spark: SparkSession, input_dir: Source, output_dir: str | None = None
) -> DataFrame:
    """Validate redemptions against campaigns and purchases, and quarantine invalid records."""
    lines = PURCHASES.plus("household_key", "day_no", "product_id")
    tables = read_inputs(
        spark,
        input_dir,
        lines,
        "campaign_desc",
        "campaign_table",
        COUPON_CODES,
        "coupon_redempt",
    )
    audited = materialize(redemptions.audit_redemptions(*tables))
    publish_table(
        audited.filter("verdict != 'valid'"), output_dir, "redemption_quarantine"
    )
    return audited


def winback_test_assignment(
    spark: SparkSession, input_dir: Source, output_dir: str | None = None, seed: int = 0
) -> DataFrame:
    """Assign winback households to balanced offer and holdout arms, and publish the assignment with its seed."""
    lines, coupon_redemptions = read_inputs(spark, input_dir, SALES, COUPON_USES)
    assignment = audiences.winback_assignment(
        segment_households(lines), coupon_redemptions, seed
    )
    assignment_with_seed = assignment.withColumn("seed", F.lit(seed).cast("long"))
    return publish_table(assignment_with_seed, output_dir, "winback_assignment").drop(
        "seed"
    )


def _compute_household_scores(spark: SparkSession, input_dir: Source) -> DataFrame:
    history = coupons.build_coupon_history(
        *read_inputs(spark, input_dir, *_COUPON_INPUTS)
    )
    return coupons.select_household_scores(score_households(history))
