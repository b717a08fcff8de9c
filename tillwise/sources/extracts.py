"""Definitions of the six published result tables, and their CSV extracts (with headers) for BI tools."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.sources import storage
from tillwise.sources.builds import get_current_build_dir, new_build
from tillwise.sources.schemas import DEMOGRAPHIC_ATTRIBUTES

# Maps each household count column to its strategy label, which is used as the CSV header.
STRATEGY_COUNTS = {
    "insufficient_post_window": "Insufficient Post Window",
    "keep_deal": "Keep Deal",
    "no_deal_needed": "No Deal Needed",
    "reduce_deal": "Reduce Deal",
    "stop_subsidy": "Stop Subsidy",
    "test_smaller_deal": "Test Smaller Deal",
    "winback_test": "Winback Test",
}

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# A null marker that never matches preserves quoted empty strings. Unquoted empty fields are null regardless.
_UNUSED_NULL_MARKER = "\0null\0"


@dataclass(frozen=True)
class Extract:
    """A result table definition: unique ``key``, descending sort columns (``ranked_by``) and schema."""

    name: str
    key: tuple[str, ...]
    ranked_by: tuple[str, ...]
    schema: str

    @cached_property
    def columns(self) -> tuple[str, ...]:
        return tuple(declaration.split()[0] for declaration in self.schema.split(","))

    def span(self, first: str, last: str) -> tuple[str, ...]:
        """Return the column names from ``first`` to ``last``, inclusive."""
        return self.columns[self.columns.index(first) : self.columns.index(last) + 1]

    def order(self, ranked_by: tuple[str, ...] | None = None) -> list[Column]:
        """Return the sort order: ranking columns descending, then the key ascending to break ties."""
        return [*map(F.desc, ranked_by or self.ranked_by), *map(F.asc, self.key)]


RFM_SEGMENTS = Extract(
    name="rfm_segments",
    key=("segment",),
    ranked_by=("total_sales", "households"),
    schema="""
        segment string, households bigint, avg_recency_days double, median_recency_days double,
        avg_frequency_baskets double, median_frequency_baskets double, avg_monetary_sales double,
        median_monetary_sales double, total_sales double, avg_basket_value double,
        avg_discount_to_sales double, household_share_pct double,
    """
    + ", ".join(
        f"top_{attribute}_distribution string" for attribute in DEMOGRAPHIC_ATTRIBUTES
    ),
)

PROMOTION_ROI = Extract(
    name="promotion_roi",
    key=("campaign",),
    ranked_by=("incremental_revenue",),
    schema="""
        campaign bigint, promotion_type string, start_day int, end_day int, window_days int,
        pre_start_day int, pre_end_day int, all_households bigint, exposed_households bigint,
        control_households bigint, campaign_products bigint, treatment_revenue double, control_revenue double,
        treatment_revenue_per_household double, control_revenue_per_household double,
        treatment_buyer_rate double, control_buyer_rate double,
        treatment_pre_revenue_per_household_scaled double, control_pre_revenue_per_household_scaled double,
        lift_pct double, incremental_revenue double, discount_investment double, observed_roi double,
        coupon_redeeming_households bigint, coupon_redemption_rate double, true_incremental_flag boolean
    """,
)

TARGETING_RECOMMENDATION = Extract(
    name="targeting_recommendation",
    key=("segment", "campaign"),
    ranked_by=(
        "targeting_opportunity_flag",
        "estimated_incremental_revenue",
        "lift_pct",
    ),
    schema="""
        segment string, campaign bigint, promotion_type string, segment_households bigint,
        exposed_households bigint, control_households bigint, campaign_products bigint,
        treatment_revenue_per_household double, control_revenue_per_household double,
        treatment_pre_revenue_per_household_scaled double, control_pre_revenue_per_household_scaled double,
        treatment_buyer_rate double, control_buyer_rate double, lift_pct double,
        incremental_per_household double, estimated_incremental_revenue double, coupon_redemption_rate double,
        targeting_opportunity_flag boolean, recommendation_strength string, targeting_recommendation string
    """,
)

COUPON_HOUSEHOLD_SCORES = Extract(
    name="coupon_household_scores",
    key=("household_key",),
    ranked_by=("coupon_user_flag", "post_90d_incremental_vs_pre_90d", "total_sales"),
    schema="""
        household_key bigint, total_sales double, total_baskets bigint, total_purchase_days bigint,
        first_purchase_day int, last_purchase_day int, coupon_discount_abs double, deal_discount_abs double,
        coupon_sales double, deal_sales double, coupon_baskets bigint, deal_baskets bigint,
        first_coupon_day int, last_coupon_day int, coupon_redemptions bigint, redeemed_campaigns bigint,
        coupon_user_flag boolean, coupon_dependency_ratio double, deal_dependency_ratio double,
        pre_90d_sales double, post_30d_sales double, post_30d_baskets bigint, post_60d_sales double,
        post_60d_baskets bigint, post_90d_sales double, post_90d_baskets bigint,
        full_price_post_90d_sales double, deal_post_90d_sales double, available_post_days int,
        post_coupon_repeat_flag boolean, full_price_after_coupon_flag boolean,
        deal_only_after_coupon_flag boolean, post_90d_incremental_vs_pre_90d double,
        subsidy_efficiency double, segment string, recency_days int, frequency_baskets bigint,
        monetary_sales double, avg_basket_value double, deal_strategy_recommendation string
    """,
)

COUPON_DEPENDENCY = Extract(
    name="coupon_dependency",
    key=("segment",),
    ranked_by=("total_post_90d_incremental_vs_pre_90d", "coupon_households"),
    schema="""
        segment string, households bigint, coupon_households bigint, avg_total_sales double,
        avg_coupon_dependency_ratio double, avg_deal_dependency_ratio double, avg_coupon_discount_abs double,
        avg_pre_90d_sales double, avg_post_30d_sales double, avg_post_60d_sales double,
        avg_post_90d_sales double, post_30d_repeat_households bigint, post_60d_repeat_households bigint,
        post_90d_repeat_households bigint, full_price_post_90d_households bigint,
        deal_only_after_coupon_households bigint, avg_post_90d_incremental_vs_pre_90d double,
        total_post_90d_incremental_vs_pre_90d double, avg_subsidy_efficiency double, coupon_user_rate double,
        post_30d_repeat_rate_among_coupon_users double, post_60d_repeat_rate_among_coupon_users double,
        post_90d_repeat_rate_among_coupon_users double, full_price_post_90d_rate_among_coupon_users double,
        deal_only_after_coupon_rate double, coupon_user_share double, insufficient_post_window bigint,
        keep_deal bigint, no_deal_needed bigint, reduce_deal bigint, stop_subsidy bigint,
        test_smaller_deal bigint, winback_test bigint, segment_coupon_strategy string
    """,
)

BASKET_AFFINITY = Extract(
    name="basket_affinity",
    key=("item_a", "item_b"),
    ranked_by=("lift", "pair_basket_count"),
    schema="""
        item_a string, item_b string, department_a string, department_b string, basket_count bigint,
        pair_basket_count bigint, support double, confidence_a_to_b double, confidence_b_to_a double,
        lift double, category_affinity string, anchor_item string, recommended_item string,
        recommendation_confidence double, cross_sell_opportunity string
    """,
)

SUMMARY_EXTRACTS = (
    RFM_SEGMENTS,
    PROMOTION_ROI,
    BASKET_AFFINITY,
    TARGETING_RECOMMENDATION,
    COUPON_DEPENDENCY,
)
EXTRACTS = (*SUMMARY_EXTRACTS, COUPON_HOUSEHOLD_SCORES)

Results = dict[Extract, DataFrame]


def publish_extract(
    result: DataFrame, extract: Extract, output_dir: str | None
) -> DataFrame:
    """Publish one extract in its own build and read it back. Reports continue to use the last full build."""
    with new_build(result.sparkSession, output_dir) as build:
        return write_extract(result, extract, build)


def write_extract(result: DataFrame, extract: Extract, build: str) -> DataFrame:
    """Write the sorted result to a build directory and read it back.

    Summaries have one row per segment, campaign or top item pair regardless of input size, so each is a single file.
    The household extract is globally sorted across as many part files as needed.
    """
    if extract in SUMMARY_EXTRACTS:
        # Use ``repartition`` because ``coalesce`` would also run the final aggregation in a single task.
        sorted_df = result.repartition(1).sortWithinPartitions(*extract.order())
    else:
        sorted_df = result.orderBy(*extract.order())
    output_df = sorted_df.selectExpr(
        *(f"{name} AS `{STRATEGY_COUNTS.get(name, name)}`" for name in extract.columns)
    )
    storage.writer_with_success_marker(output_df).csv(
        storage.join_path(build, extract.name), **_CSV_OPTIONS
    )
    return _read_extract(result.sparkSession, build, extract)


def read_extracts(
    spark: SparkSession, published_dir: str, extracts: tuple[Extract, ...] = EXTRACTS
) -> Results:
    """Read extracts with their declared schemas from the latest build containing all of them.

    Raises an error naming any missing extracts.
    """
    build = get_current_build_dir(
        spark, published_dir, [extract.name for extract in extracts]
    )
    return {extract: _read_extract(spark, build, extract) for extract in extracts}


def read_extract(
    spark: SparkSession, published_dir: str, extract: Extract, verify: bool = True
) -> DataFrame:
    """Read the latest version of an extract. Pass ``verify=False`` to read it even if its files were modified."""
    return _read_extract(
        spark,
        get_current_build_dir(spark, published_dir, [extract.name], verify),
        extract,
    )


def _read_extract(spark: SparkSession, build: str, extract: Extract) -> DataFrame:
    return spark.read.csv(
        storage.join_path(build, extract.name),
        schema=extract.schema,
        multiLine=True,
        nullValue=_UNUSED_NULL_MARKER,
        mode="FAILFAST",
        **_CSV_OPTIONS,
    )
