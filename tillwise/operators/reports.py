"""Build the reporting tables for the dashboard, the workbook charts and the memo."""

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.functions.arithmetic import total, sum_rounded
from tillwise.functions.formatting import to_json_with_nulls
from tillwise.operators.evidence import get_top_rows, ranked_records
from tillwise.operators.insights import format_subject
from tillwise.operators.joins import union_by_name
from tillwise.sources import extracts, packet
from tillwise.sources.extracts import STRATEGY_COUNTS, Extract, Results
from tillwise.sources.packet import RecordList


@dataclass(frozen=True)
class View:
    """A detail table definition. The memo shows a packet list's first rows; the dashboard ranks that list's extract."""

    section: str
    memo_list: RecordList
    memo_columns: str
    dashboard_ranked_by: tuple[str, ...]
    dashboard_columns: str
    dashboard_rows: int = 10
    memo_rows: int = 10


_SEGMENT_COLUMNS = """
    segment households household_share_pct avg_recency_days avg_frequency_baskets avg_monetary_sales total_sales
"""
_RULE_COLUMNS = """
    item_a item_b pair_basket_count support confidence_a_to_b confidence_b_to_a lift cross_sell_opportunity
"""

# The columns that each report shows, in display order.
VIEWS = (
    View(
        "segments", packet.SEGMENTS, _SEGMENT_COLUMNS, ("households",), _SEGMENT_COLUMNS
    ),
    View(
        section="campaigns",
        memo_list=packet.TOP_CAMPAIGNS,
        memo_columns="""
            campaign promotion_type exposed_households lift_pct incremental_revenue coupon_redemption_rate
            true_incremental_flag
        """,
        dashboard_ranked_by=("incremental_revenue",),
        dashboard_columns="""
            campaign promotion_type exposed_households lift_pct incremental_revenue observed_roi
            coupon_redemption_rate true_incremental_flag
        """,
        dashboard_rows=12,
    ),
    View(
        "basket_rules",
        packet.TOP_RULES_BY_LIFT,
        _RULE_COLUMNS,
        ("lift",),
        _RULE_COLUMNS,
    ),
    View(
        section="targets",
        memo_list=packet.TOP_TARGETS,
        memo_columns="""
            segment campaign promotion_type exposed_households lift_pct estimated_incremental_revenue
            coupon_redemption_rate recommendation_strength
        """,
        dashboard_ranked_by=(
            "targeting_opportunity_flag",
            "estimated_incremental_revenue",
        ),
        dashboard_columns="""
            segment campaign promotion_type lift_pct estimated_incremental_revenue coupon_redemption_rate
            recommendation_strength targeting_recommendation
        """,
    ),
    View(
        section="coupon_segments",
        memo_list=packet.TOP_COUPON_SEGMENTS,
        memo_columns="""
            segment coupon_households coupon_user_rate avg_coupon_dependency_ratio avg_deal_dependency_ratio
            post_90d_repeat_rate_among_coupon_users full_price_post_90d_rate_among_coupon_users
            total_post_90d_incremental_vs_pre_90d segment_coupon_strategy
        """,
        dashboard_ranked_by=("total_post_90d_incremental_vs_pre_90d",),
        dashboard_columns="""
            segment households coupon_households coupon_user_rate avg_coupon_dependency_ratio
            avg_deal_dependency_ratio post_90d_repeat_rate_among_coupon_users
            full_price_post_90d_rate_among_coupon_users total_post_90d_incremental_vs_pre_90d
            keep_deal reduce_deal stop_subsidy winback_test segment_coupon_strategy
        """,
    ),
)

# The workbook's charts: sheet, extract, label column and measure column.
CHARTS = (
    ("RFM Segment Distribution", extracts.RFM_SEGMENTS, "segment", "households"),
    (
        "Promotion ROI Ranking",
        extracts.PROMOTION_ROI,
        "campaign",
        "incremental_revenue",
    ),
    ("Basket Affinity Lift", extracts.BASKET_AFFINITY, "category_affinity", "lift"),
    (
        "Targeting Recommendation Revenue",
        extracts.TARGETING_RECOMMENDATION,
        "segment",
        "estimated_incremental_revenue",
    ),
    ("Coupon Strategy Mix", extracts.COUPON_DEPENDENCY, "segment", "coupon_households"),
)


def build_top_lists(results: Results) -> DataFrame:
    """Return one row per entry in the packet's six top-N lists."""
    return union_by_name(
        _get_top_entries(results, top_list).select(
            F.lit(top_list.name).alias("list_name"), "position", "subject", "measure"
        )
        for top_list in packet.TOP_LISTS
    )


def build_dashboard_views(published: Results) -> DataFrame:
    """Build the rows of the dashboard's five detail tables from the extracts."""

    def build_view_rows(view: View) -> DataFrame:
        ranked_by = view.dashboard_ranked_by
        record_list = replace(
            view.memo_list,
            measure=ranked_by[-1],
            length=view.dashboard_rows,
            ranked_by=ranked_by,
        )
        return _format_view_rows(
            _get_top_entries(published, record_list),
            "dashboard",
            view.section,
            view.dashboard_columns,
        )

    return union_by_name(map(build_view_rows, VIEWS))


def memo_views(packet_df: DataFrame) -> DataFrame:
    """Build the rows of the memo's five detail tables from the packet."""

    def build_view_rows(view: View) -> DataFrame:
        entries = _explode_entries(
            packet_df,
            F.slice(view.memo_list.records, 1, view.memo_rows),
            view.memo_list,
        )
        return _format_view_rows(entries, "memo", view.section, view.memo_columns)

    return union_by_name(map(build_view_rows, VIEWS))


def dashboard_kpis(packet_df: DataFrame, published: Results) -> DataFrame:
    """Compute the dashboard's six KPIs."""

    def aggregate_to_scalar(extract: Extract, agg_expr: Column) -> Column:
        return published[extract].agg(agg_expr).scalar()

    scope = F.col("metadata.analysis_scope")
    return packet_df.select(
        scope["households_in_transactions"].alias("households"),
        scope["baskets"].alias("baskets"),
        scope["total_sales_value"].alias("total_sales"),
        aggregate_to_scalar(
            extracts.PROMOTION_ROI, F.count_if("true_incremental_flag")
        ).alias("positive_campaigns"),
        aggregate_to_scalar(
            extracts.TARGETING_RECOMMENDATION, F.count_if("targeting_opportunity_flag")
        ).alias("targeting_opportunities"),
        aggregate_to_scalar(extracts.COUPON_DEPENDENCY, total("stop_subsidy")).alias(
            "stop_subsidy_households"
        ),
    )


def chart_aggregates(published: Results) -> DataFrame:
    """Aggregate the extracts to one row per bar in the five workbook charts."""
    return union_by_name(
        published[extract]
        .groupBy(
            F.lit(sheet).alias("sheet"), F.col(label).cast("string").alias("label")
        )
        .agg(sum_rounded(measure).alias("value"))
        for sheet, extract, label, measure in CHARTS
    )


def _get_top_entries(results: Results, record_list: RecordList) -> DataFrame:
    top_records = get_top_rows(results[record_list.extract], record_list).agg(
        ranked_records(record_list).alias("records")
    )
    return _explode_entries(top_records, F.col("records"), record_list)


def _explode_entries(
    df: DataFrame, records: Column, record_list: RecordList
) -> DataFrame:
    record = F.col("record")
    return df.select(F.posexplode(records).alias("index", "record")).select(
        F.expr("index + 1 AS position"),
        format_subject(record, record_list.extract).alias("subject"),
        record[record_list.measure].cast("double").alias("measure"),
        record,
    )


def _format_view_rows(
    entries: DataFrame, report: str, section: str, columns: str
) -> DataFrame:
    cells = [
        F.expr(f"record.{name} AS `{STRATEGY_COUNTS.get(name, name)}`")
        for name in columns.split()
    ]
    return entries.select(
        F.lit(report).alias("report"),
        F.lit(section).alias("section"),
        "position",
        "subject",
        "measure",
        to_json_with_nulls(F.struct(*cells)).alias("cells"),
    )
