"""Schema and I/O for the evidence packet, the single JSON document that all reports draw on."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.sources import storage
from tillwise.sources.builds import get_current_build_dir
from tillwise.sources.extracts import (
    BASKET_AFFINITY,
    COUPON_DEPENDENCY,
    COUPON_HOUSEHOLD_SCORES,
    PROMOTION_ROI,
    RFM_SEGMENTS,
    TARGETING_RECOMMENDATION,
    Extract,
)

PACKET_NAME = "evidence_packet"

SEGMENT_SECTION = "customer_segmentation"
CAMPAIGN_SECTION = "promotion_roi_analysis"
BASKET_SECTION = "basket_analysis"
TARGET_SECTION = "campaign_targeting_feasibility"
COUPON_SECTION = "coupon_dependency_analysis"


@dataclass(frozen=True)
class RecordList:
    """The extract rows to include in a packet section. Defaults to all rows, in the extract's sort order."""

    section: str
    name: str
    extract: Extract
    measure: str
    length: int | None = None
    ranked_by: tuple[str, ...] | None = None
    where: str = "true"

    @property
    def records(self) -> Column:
        """The packet's array column for this list, or an empty array if its section is missing."""
        return F.coalesce(F.col(f"{self.section}.{self.name}"), F.array())


def _make_top_list(
    section: str,
    name: str,
    extract: Extract,
    measure: str,
    limit: int,
    where: str = "true",
) -> RecordList:
    return RecordList(section, name, extract, measure, limit, (measure,), where)


_SPEND_CHANGE_COLUMN = "total_post_90d_incremental_vs_pre_90d"
_TARGET_REVENUE_COLUMN = "estimated_incremental_revenue"

SEGMENTS = RecordList(SEGMENT_SECTION, "segments", RFM_SEGMENTS, "total_sales")
CAMPAIGNS = RecordList(
    CAMPAIGN_SECTION, "campaign_metrics", PROMOTION_ROI, "incremental_revenue"
)
TARGETS = RecordList(
    TARGET_SECTION, "recommendations", TARGETING_RECOMMENDATION, _TARGET_REVENUE_COLUMN
)
COUPON_SEGMENTS = RecordList(
    COUPON_SECTION, "segment_coupon_metrics", COUPON_DEPENDENCY, _SPEND_CHANGE_COLUMN
)

TOP_CAMPAIGNS = _make_top_list(
    CAMPAIGN_SECTION,
    "top_campaigns_by_incremental_revenue",
    PROMOTION_ROI,
    "incremental_revenue",
    10,
)
TOP_RULES_BY_LIFT = _make_top_list(
    BASKET_SECTION, "top_rules_by_lift", BASKET_AFFINITY, "lift", 25
)
TOP_RULES_BY_SUPPORT = _make_top_list(
    BASKET_SECTION, "top_rules_by_support", BASKET_AFFINITY, "support", 25
)
TOP_TARGETS = RecordList(
    TARGET_SECTION,
    "top_recommendations",
    TARGETING_RECOMMENDATION,
    _TARGET_REVENUE_COLUMN,
    25,
)
TOP_COUPON_SEGMENTS = _make_top_list(
    COUPON_SECTION,
    "top_segments_by_post_coupon_incremental",
    COUPON_DEPENDENCY,
    _SPEND_CHANGE_COLUMN,
    10,
)
TOP_COUPON_HOUSEHOLDS = _make_top_list(
    COUPON_SECTION,
    "top_households_by_post_coupon_incremental",
    COUPON_HOUSEHOLD_SCORES,
    "post_90d_incremental_vs_pre_90d",
    25,
    where="coupon_user_flag",
)

TOP_LISTS = (
    TOP_CAMPAIGNS,
    TOP_RULES_BY_LIFT,
    TOP_RULES_BY_SUPPORT,
    TOP_TARGETS,
    TOP_COUPON_SEGMENTS,
    TOP_COUPON_HOUSEHOLDS,
)
RECORD_LISTS = (*TOP_LISTS, SEGMENTS, CAMPAIGNS, TARGETS, COUPON_SEGMENTS)

_METADATA_FIELDS = """
    generated_at_utc string,
    build string,
    data_inventory array<struct<table_name string, columns array<string>>>,
    analysis_scope struct<
        households_in_transactions bigint, baskets bigint, products_purchased bigint,
        min_day int, max_day int, total_sales_value double
    >,
    methodology_notes array<string>
"""
_SECTION_SCALARS = {
    SEGMENT_SECTION: "segment_count bigint, household_count bigint",
    CAMPAIGN_SECTION: """
        campaigns_analyzed bigint, campaigns_with_positive_incremental_flag bigint,
        total_estimated_incremental_revenue double, positive_incremental_revenue double
    """,
    BASKET_SECTION: "rules_generated bigint",
    TARGET_SECTION: """
        segment_campaign_pairs_analyzed bigint, positive_segment_campaign_pairs bigint,
        estimated_incremental_revenue_positive_pairs double
    """,
    COUPON_SECTION: """
        coupon_households bigint, households_recommended_keep_or_reduce_deal bigint,
        households_recommended_stop_subsidy bigint, segment_count bigint
    """,
}
SCALAR_NAMES = {
    section: [declaration.split()[0] for declaration in scalars.split(",")]
    for section, scalars in _SECTION_SCALARS.items()
}


def get_section_lists(section: str) -> list[RecordList]:
    return [
        record_list for record_list in RECORD_LISTS if record_list.section == section
    ]


def build_packet_schema() -> str:
    fields = [f"metadata struct<{_METADATA_FIELDS}>"]
    for section, scalars in _SECTION_SCALARS.items():
        array_fields = [
            f"{spec.name} array<struct<{spec.extract.schema}>>"
            for spec in get_section_lists(section)
        ]
        fields.append(f"{section} struct<{', '.join([scalars, *array_fields])}>")
    return ", ".join(fields)


def write_packet(packet: DataFrame, build: str) -> None:
    """Write the single-row packet to a build directory as indented UTF-8 JSON with explicit nulls.

    The build ID is recorded in the metadata so that any copy can be traced back to its source extracts.
    """
    tagged_packet = packet.withColumn(
        "metadata",
        F.col("metadata").withField("build", F.lit(build.rpartition("/")[2])),
    )
    writer = storage.writer_with_success_marker(tagged_packet).option("pretty", True)
    writer.json(
        storage.join_path(build, PACKET_NAME), encoding="UTF-8", ignoreNullFields=False
    )


def read_packet(spark: SparkSession, published_dir: str) -> DataFrame:
    """Read the packet from the latest full build as a single row. Missing sections are null."""
    path = storage.join_path(
        get_current_build_dir(spark, published_dir, [PACKET_NAME]), PACKET_NAME
    )
    return spark.read.json(
        path, schema=build_packet_schema(), multiLine=True, mode="FAILFAST"
    )
