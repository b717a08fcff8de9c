"""Assemble analysis results into the evidence packet, and reconcile published metrics against the inputs."""

from collections.abc import Mapping
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.functions.arithmetic import (
    to_cents,
    from_cents,
    round_doubles,
    total,
    sum_rounded,
)
from tillwise.functions.arrays import string_array_literal
from tillwise.operators.coupons import get_coupon_users
from tillwise.operators.joins import union_by_name
from tillwise.sources import extracts, packet
from tillwise.sources.extracts import Extract, Results
from tillwise.sources.packet import RecordList

METHOD_NOTES = (
    "Households get exact quintile scores for days since their last purchase, distinct baskets and sales.",
    "A campaign's treatment cohort is the buyers on its mailing list; every other buyer is a control.",
    "Incremental revenue is the treatment cohort's change in promoted spend beyond the controls' change.",
    "Mailing was not randomised, so campaign and coupon figures show association rather than cause.",
    "Basket rules cover pairs of leading commodities, in baskets that are neither single-item nor very large.",
    "Coupon retention sets the 90 days after a household's first redemption against the 90 days before.",
)

_RECONCILIATION_TOLERANCE = 0.005


def compute_analysis_scope(
    households: DataFrame, baskets: DataFrame, products: DataFrame
) -> DataFrame:
    """Summarise the coverage of the purchase data from household totals and distinct baskets and products."""
    return households.agg(
        F.count("*").alias("households_in_transactions"),
        baskets.agg(F.count("*")).scalar().alias("baskets"),
        products.agg(F.count("product_id")).scalar().alias("products_purchased"),
        F.min("first_purchase_day").alias("min_day"),
        F.max("last_purchase_day").alias("max_day"),
        from_cents(total("sales_cents")).alias("total_sales_value"),
    )


def get_top_rows(df: DataFrame, spec: RecordList) -> DataFrame:
    """Return the top N rows for a record list without a full sort."""
    return (
        df.filter(spec.where)
        .orderBy(*spec.extract.order(spec.ranked_by))
        .limit(spec.length)
    )


def ranked_records(spec: RecordList) -> Column:
    """Build an aggregate that collects summary rows, or the output of ``get_top_rows``, into a ranked array."""
    extract = spec.extract
    descending_keys = [
        f"-double({name})" for name in spec.ranked_by or extract.ranked_by
    ]
    struct_fields = ", ".join(
        [
            *descending_keys,
            *extract.key,
            f"struct({', '.join(extract.columns)}) AS record",
        ]
    )
    records = F.expr(f"sort_array(collect_list(struct({struct_fields}))).record")
    return records if spec.length is None else F.slice(records, 1, spec.length)


def build_packet_sections(results: Results) -> dict[str, DataFrame]:
    """Build one row of totals and record lists per section. Empty results produce zeros and empty lists."""
    sections = {}
    for section, (summary, metrics) in _section_totals().items():
        list_cols = [
            (
                ranked_records(spec).alias(spec.name)
                if spec.extract is summary
                else get_top_rows(results[spec.extract], spec)
                .agg(ranked_records(spec))
                .scalar()
                .alias(spec.name)
            )
            for spec in packet.get_section_lists(section)
        ]
        metric_cols = [metric.alias(name) for name, metric in metrics.items()]
        sections[section] = round_doubles(
            results[summary].agg(*metric_cols, *list_cols), 4
        )
    return sections


def _section_totals() -> dict[str, tuple[Extract, dict[str, Column]]]:
    """Map each section to its summary extract and the aggregates to compute over it."""
    row_count = F.count("*")
    return {
        packet.SEGMENT_SECTION: (
            extracts.RFM_SEGMENTS,
            {"segment_count": row_count, "household_count": total("households")},
        ),
        packet.CAMPAIGN_SECTION: (
            extracts.PROMOTION_ROI,
            {
                "campaigns_analyzed": row_count,
                "campaigns_with_positive_incremental_flag": F.count_if(
                    "true_incremental_flag"
                ),
                "total_estimated_incremental_revenue": sum_rounded(
                    "incremental_revenue"
                ),
                "positive_incremental_revenue": sum_rounded(
                    "incremental_revenue", "true_incremental_flag"
                ),
            },
        ),
        packet.BASKET_SECTION: (
            extracts.BASKET_AFFINITY,
            {"rules_generated": row_count},
        ),
        packet.TARGET_SECTION: (
            extracts.TARGETING_RECOMMENDATION,
            {
                "segment_campaign_pairs_analyzed": row_count,
                "positive_segment_campaign_pairs": F.count_if(
                    "targeting_opportunity_flag"
                ),
                "estimated_incremental_revenue_positive_pairs": sum_rounded(
                    "estimated_incremental_revenue", "targeting_opportunity_flag"
                ),
            },
        ),
        packet.COUPON_SECTION: (
            extracts.COUPON_DEPENDENCY,
            {
                "coupon_households": total("coupon_households"),
                "households_recommended_keep_or_reduce_deal": total(
                    "keep_deal + reduce_deal"
                ),
                "households_recommended_stop_subsidy": total("stop_subsidy"),
                "segment_count": row_count,
            },
        ),
    }


def assemble_packet(
    results: Results,
    scope: DataFrame,
    input_columns: Mapping[str, list[str]],
    generated_at: datetime | None = None,
) -> DataFrame:
    """Assemble the packet as a single row with metadata and one section of totals and record lists per analysis."""
    inventory = [
        F.struct(
            F.lit(name).alias("table_name"),
            string_array_literal(columns).alias("columns"),
        )
        for name, columns in input_columns.items()
    ]
    metadata = F.struct(
        F.lit((generated_at or datetime.now(UTC)).astimezone(UTC).isoformat()).alias(
            "generated_at_utc"
        ),
        F.array(*inventory).alias("data_inventory"),
        F.struct(*scope.columns).alias("analysis_scope"),
        F.lit(list(METHOD_NOTES)).alias("methodology_notes"),
    )
    sections = [
        df.select(F.struct("*")).scalar().alias(name)
        for name, df in build_packet_sections(results).items()
    ]
    return scope.select(metadata.alias("metadata"), *sections)


def flatten_packet_scalars(packet_df: DataFrame) -> DataFrame:
    """Flatten the packet's timestamp, scope and section totals into a single row."""
    alias_overrides = {f"{packet.COUPON_SECTION}.segment_count": "coupon_segment_count"}
    aliases = {
        f"{section}.{name}": name
        for section, names in packet.SCALAR_NAMES.items()
        for name in names
    }
    return packet_df.selectExpr(
        "metadata.generated_at_utc",
        "metadata.analysis_scope.*",
        *(f"{path} AS {name}" for path, name in (aliases | alias_overrides).items()),
    )


def compare_build_metrics(previous: DataFrame, current: DataFrame) -> DataFrame:
    """Compare the ``flatten_packet_scalars`` metrics of two builds, flagging changes of half a cent or more."""
    metrics = current.drop("generated_at_utc").columns
    builds = previous.withColumn("is_current", F.lit(False)).unionByName(
        current.withColumn("is_current", F.lit(True))
    )
    has_changed = "abs(CAST(current_value AS DECIMAL(28, 6)) - CAST(previous_value AS DECIMAL(28, 6))) >= 0.005"
    return (
        builds.unpivot("is_current", metrics, "metric", "value")
        .groupBy("metric")
        .agg(
            F.expr("max(value) FILTER (WHERE NOT is_current) AS previous_value"),
            F.expr("max(value) FILTER (WHERE is_current) AS current_value"),
        )
        .withColumn(
            "changed_flag",
            F.expr(f"nvl({has_changed}, NOT previous_value <=> current_value)"),
        )
    )


def reconcile_totals(
    lines: DataFrame, redemptions: DataFrame, published: Results
) -> DataFrame:
    """Reconcile three published extracts against household, sales and coupon user totals recomputed from the inputs."""
    source_totals = (
        lines.groupBy("household_key")
        .agg(F.sum(to_cents("sales_value")).alias("sales_cents"))
        .join(get_coupon_users(redemptions), "household_key", "left")
        .selectExpr(
            "map('households', count(*), 'sales', nvl(sum(sales_cents), 0) / 100, 'users', count(first_coupon_day))"
        )
    )
    strategy_households = total(" + ".join(extracts.STRATEGY_COUNTS))
    checks = (
        (
            "segment_households",
            "households",
            extracts.RFM_SEGMENTS,
            total("households"),
        ),
        (
            "score_households",
            "households",
            extracts.COUPON_HOUSEHOLD_SCORES,
            F.count("*"),
        ),
        (
            "strategy_households",
            "households",
            extracts.COUPON_DEPENDENCY,
            strategy_households,
        ),
        ("segment_sales", "sales", extracts.RFM_SEGMENTS, sum_rounded("total_sales")),
        (
            "score_sales",
            "sales",
            extracts.COUPON_HOUSEHOLD_SCORES,
            sum_rounded("total_sales"),
        ),
        (
            "coupon_users",
            "users",
            extracts.COUPON_DEPENDENCY,
            total("coupon_households"),
        ),
    )
    published_totals = union_by_name(
        published[extract].agg(
            F.lit(check_name).alias("check_name"),
            F.lit(metric_name).alias("quantity"),
            aggregate.cast("double").alias("published_value"),
        )
        for check_name, metric_name, extract, aggregate in checks
    )
    return published_totals.select(
        "check_name",
        source_totals.scalar()[F.col("quantity")].alias("source_value"),
        "published_value",
    ).withColumn(
        "match_flag",
        F.expr("abs(source_value - published_value)") < _RECONCILIATION_TOLERANCE,
    )
