"""Customer segmentation jobs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillwise.operators import (
    cube,
    segment_history,
    segment_profiles,
    segmentation,
    sketches,
)
from tillwise.operators.households import aggregate_household_totals, with_as_of_day
from tillwise.operators.lines import last_day, with_amounts
from tillwise.operators.segmentation import METRICS, SCORES, segment_households
from tillwise.sources.extracts import RFM_SEGMENTS, publish_extract
from tillwise.sources.inputs import (
    DEPARTMENTS,
    DISCOUNTS,
    SALES,
    Source,
    read_input,
    read_inputs,
)
from tillwise.sources.outputs import publish_partitions, publish_table
from tillwise.sources.storage import materialize


def rfm_segments(
    spark: SparkSession, input_dir: Source, output_dir: str | None = None
) -> DataFrame:
    """Publish each segment's size, value and demographic profile."""
    lines, demographics = read_inputs(
        spark, input_dir, SALES.plus(*DISCOUNTS), "hh_demographic"
    )
    households = segmentation.score_households(
        segmentation.compute_customer_totals(lines)
    )
    summary = segment_profiles.summarize_segments(households, demographics)
    return publish_extract(summary, RFM_SEGMENTS, output_dir)


def rfm_metrics(spark: SparkSession, input_dir: Source) -> DataFrame:
    """Compute each household's recency, frequency, spend, tenure and discounts, before scoring."""
    totals = materialize(
        segmentation.compute_customer_totals(
            read_input(spark, input_dir, "transaction_data")
        )
    )
    metrics = segmentation.with_customer_metrics(
        segmentation.with_metrics(with_as_of_day(totals))
    )
    return metrics.select("household_key", *segmentation.CUSTOMER_METRICS)


def household_segments(spark: SparkSession, input_dir: Source) -> DataFrame:
    """Compute each household's exact quintile scores and segment."""
    households = segment_households(read_input(spark, input_dir, SALES))
    return households.select("household_key", *METRICS, *SCORES, "rfm_score", "segment")


def household_rfm(spark: SparkSession, input_dir: Source) -> DataFrame:
    """Build the full customer table: purchase totals, scores, segment and demographics."""
    lines, demographics = read_inputs(
        spark, input_dir, "transaction_data", "hh_demographic"
    )
    households = segmentation.score_households(
        segmentation.compute_customer_totals(lines)
    )
    return segmentation.build_customer_table(households, demographics)


def segment_demographics(spark: SparkSession, input_dir: Source) -> DataFrame:
    """Return the three most frequent values of each demographic attribute per segment."""
    lines, demographics = read_inputs(spark, input_dir, SALES, "hh_demographic")
    return segment_profiles.segment_demographics(
        segment_households(lines), demographics
    )


def demographic_panel_weights(spark: SparkSession, input_dir: Source) -> DataFrame:
    """Compute weights that make the surveyed households representative of all purchasing households."""
    lines, demographics = read_inputs(spark, input_dir, SALES, "hh_demographic")
    return segment_profiles.compute_panel_weights(
        segment_households(lines), demographics
    )


def rfm_snapshots(
    spark: SparkSession,
    input_dir: Source,
    output_dir: str | None = None,
    as_of_days: Sequence[int] = (),
) -> DataFrame:
    """Backfill the segment history for ``as_of_days``, by default the last six quarter ends.

    Only the partitions for those days are overwritten, in a single atomic commit.
    """
    lines = read_input(spark, input_dir, SALES)
    snapshot_days = as_of_days or segment_history.get_quarter_end_days(last_day(lines))
    snapshots = segment_history.build_segment_snapshots(lines, snapshot_days).select(
        "as_of_day", "household_key", *METRICS, "rfm_score", "segment"
    )
    publish_partitions(snapshots, output_dir, "rfm_history", "as_of_day", snapshot_days)
    return snapshots


def segment_migration(spark: SparkSession, input_dir: Source) -> DataFrame:
    """Compute household segment transitions between consecutive quarter ends, with the spend in each interval."""
    lines = read_input(spark, input_dir, SALES)
    snapshot_days = segment_history.get_quarter_end_days(last_day(lines))
    return segment_history.segment_migration(
        segment_history.build_segment_snapshots(lines, snapshot_days), snapshot_days[0]
    )


def segment_sales_cube(spark: SparkSession, input_dir: Source) -> DataFrame:
    """Aggregate sales, households and baskets by segment, department and four-week period, with all subtotals."""
    lines, products = read_inputs(
        spark, input_dir, SALES.plus("product_id", *DISCOUNTS), DEPARTMENTS
    )
    return cube.segment_sales_cube(lines, products, segment_households(lines))


def approx_rfm_scores(
    spark: SparkSession, input_dir: Source, output_dir: str | None = None
) -> DataFrame:
    """Score households by approximate quintile cut points, and publish the cut points for scoring new households."""
    lines = read_input(spark, input_dir, SALES)
    metrics = segmentation.with_metrics(
        with_as_of_day(materialize(aggregate_household_totals(with_amounts(lines))))
    )
    cut_points = publish_table(
        sketches.estimate_quintile_cut_points(metrics), output_dir, "rfm_cut_points"
    )
    return sketches.score_by_cut_points(metrics, cut_points).select(
        "household_key", *METRICS, *SCORES, "segment"
    )


def approx_segment_quantiles(spark: SparkSession, input_dir: Source) -> DataFrame:
    """Compute approximate percentiles of recency, frequency and spend per segment."""
    return sketches.estimate_segment_quantiles(
        segment_households(read_input(spark, input_dir, SALES))
    )


def approx_rolling_scope(spark: SparkSession, input_dir: Source) -> DataFrame:
    """Compute rolling 13-week sales and approximate distinct household, basket and product counts per department."""
    return sketches.compute_rolling_department_metrics(
        *read_inputs(spark, input_dir, SALES.plus("product_id"), DEPARTMENTS)
    )
