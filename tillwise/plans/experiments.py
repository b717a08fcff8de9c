"""Jobs that evaluate randomized experiments."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.operators import experiments
from tillwise.operators.campaigns import CampaignStudy
from tillwise.operators.incrementality import (
    measure_group_lift,
    aggregate_campaign_response,
)
from tillwise.operators.segmentation import segment_households
from tillwise.plans.campaigns import CAMPAIGN_TABLES, read_study
from tillwise.plans.sizing import sized_by_purchases
from tillwise.sources.inputs import (
    DAILY_SALES,
    DISCOUNTS,
    SALES,
    Projection,
    Source,
    read_inputs,
)
from tillwise.sources.outputs import publish_table, publish_tables
from tillwise.sources.storage import materialize


def winback_test_readout(
    spark: SparkSession,
    input_dir: Source,
    output_dir: str | None = None,
    assigned_day: int | None = None,
) -> DataFrame:
    """Compare the winback offer and holdout arms after 30, 60 and 90 days, and report whether the offer paid off.

    ``winback_pairs`` may also be the output of ``winback_test_assignment``; in that case, set ``assigned_day`` to
    the day the offers were sent. Unpaired rows are quarantined.
    """
    undated_projection = Projection(
        "winback_pairs", ("household_key", "segment", "pair_no", "arm")
    )
    followup_projection = Projection(
        "followup_purchases", (*DAILY_SALES.columns, *DISCOUNTS)
    )
    assignment, lines = read_inputs(
        spark,
        input_dir,
        "winback_pairs" if assigned_day is None else undated_projection,
        followup_projection,
    )
    dated_assignment = assignment.withColumn(
        "assigned_day", F.coalesce(F.lit(assigned_day), "assigned_day")
    )
    participants = materialize(experiments.validate_pairs(dated_assignment))
    readout, _ = publish_tables(
        spark,
        output_dir,
        winback_readout=experiments.evaluate_winback_test(
            participants.filter("is_paired"), lines
        ),
        winback_quarantine=participants.filter("NOT is_paired").drop("is_paired"),
    )
    return readout


@sized_by_purchases
def campaign_holdout_readout(
    spark: SparkSession, input_dir: Source, output_dir: str | None = None
) -> DataFrame:
    """Measure each campaign against its randomized holdout and compare the result with the observational estimate."""
    readout = experiments.evaluate_holdout_tests(
        *read_study(spark, input_dir, "campaign_holdout")
    )
    return publish_table(readout, output_dir, "holdout_readout")


@sized_by_purchases
def targeting_backtest(
    spark: SparkSession, input_dir: Source, held_back_days: int = 180
) -> DataFrame:
    """Backtest segment targeting recommendations as of ``held_back_days`` days ago against later randomized tests."""
    lines, *campaign_tables, holdouts = read_inputs(
        spark, input_dir, SALES.plus("product_id"), *CAMPAIGN_TABLES, "campaign_holdout"
    )
    study = CampaignStudy.of(lines, *campaign_tables)
    cutoff = study.last_day - held_back_days
    training_lines = lines.filter(F.col("day_no") <= cutoff)
    segments = segment_households(training_lines)
    training_study = CampaignStudy.of(training_lines, *campaign_tables, segments)
    segment_lift = measure_group_lift(
        training_study,
        aggregate_campaign_response(training_study.activity(), segments, ["segment"]),
        segments,
        ["segment"],
    )
    return experiments.targeting_backtest(
        segment_lift, segments, study, holdouts, cutoff
    )
