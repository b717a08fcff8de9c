"""Report jobs, which read the published evidence packet and extracts rather than the transactions.

Each takes the ``published_dir`` written by ``evidence_packet``. If it is omitted, the job first runs that build on
``input_dir``. A report reads everything from the latest complete build, so it can safely run during a rebuild.
"""

import itertools
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.operators import insights, questions, reports
from tillwise.operators.joins import union_by_name
from tillwise.operators.revisions import changed_rows
from tillwise.plans.evidence import evidence_packet
from tillwise.plans.sizing import run_with_task_sizing
from tillwise.sources.builds import (
    HISTORY_SCHEMA,
    Build,
    get_current_build_dir,
    get_output_history,
    iter_available_builds,
)
from tillwise.sources.extracts import (
    EXTRACTS,
    SUMMARY_EXTRACTS,
    Extract,
    Results,
    read_extract,
    read_extracts,
)
from tillwise.sources.inputs import InputError, Source, read_input
from tillwise.sources.outputs import publish_table, publish_tables
from tillwise.sources.packet import PACKET_NAME, read_packet
from tillwise.sources.storage import new_scratch_folder


def insight_ranking(
    spark: SparkSession,
    input_dir: Source | None = None,
    published_dir: str | None = None,
    output_dir: str | None = None,
    report_length: int = insights.REPORT_LENGTH,
) -> DataFrame:
    """Rank the findings of all five analyses by score, and publish the top ``report_length`` as the report."""
    ranked = insights.rank_insights(
        read_packet(spark, _resolve_published_dir(spark, input_dir, published_dir)),
        report_length,
    )
    publish_table(
        ranked.orderBy("position").limit(report_length), output_dir, "insight_ranking"
    )
    return ranked


def insight_candidates(
    spark: SparkSession,
    input_dir: Source | None = None,
    published_dir: str | None = None,
) -> DataFrame:
    """Return every finding in the evidence packet with its score, before ranking."""
    return insights.insight_candidates(
        read_packet(spark, _resolve_published_dir(spark, input_dir, published_dir))
    )


def memo_findings(
    spark: SparkSession,
    input_dir: Source | None = None,
    published_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish the memo's five headline findings and its five detail tables."""
    packet = read_packet(spark, _resolve_published_dir(spark, input_dir, published_dir))
    findings, _ = publish_tables(
        spark,
        output_dir,
        memo_findings=insights.get_headline_findings(packet),
        memo_views=reports.memo_views(packet),
    )
    return findings


def dashboard_kpis(
    spark: SparkSession,
    input_dir: Source | None = None,
    published_dir: str | None = None,
) -> DataFrame:
    """Compute the six dashboard KPIs."""
    return reports.dashboard_kpis(
        *_read_packet_and_summaries(
            spark, _resolve_published_dir(spark, input_dir, published_dir)
        )
    )


def report_views(
    spark: SparkSession,
    input_dir: Source | None = None,
    published_dir: str | None = None,
) -> DataFrame:
    """Build the ten sorted, row-limited detail tables for the dashboard and the memo."""
    packet, summaries = _read_packet_and_summaries(
        spark, _resolve_published_dir(spark, input_dir, published_dir)
    )
    return reports.build_dashboard_views(summaries).unionByName(
        reports.memo_views(packet)
    )


def chart_aggregates(
    spark: SparkSession,
    input_dir: Source | None = None,
    published_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Check that all six extracts exist, and publish the aggregates for the five workbook charts."""
    chart_data = reports.chart_aggregates(
        read_extracts(spark, _resolve_published_dir(spark, input_dir, published_dir))
    )
    return publish_table(chart_data, output_dir, "chart_data")


def question_routing(spark: SparkSession, input_dir: Source) -> DataFrame:
    """Assign every logged question to a report topic by its keywords."""
    return questions.route_questions(read_input(spark, input_dir, "questions"))


def question_answers(
    spark: SparkSession, input_dir: Source, published_dir: str | None = None
) -> DataFrame:
    """Answer every logged question from the evidence packet, including the supporting records."""
    question_log = read_input(spark, input_dir, "questions")
    return questions.answer_questions(
        question_log,
        read_packet(spark, _resolve_published_dir(spark, input_dir, published_dir)),
    )


def published_outputs(
    spark: SparkSession,
    input_dir: Source | None = None,
    published_dir: str | None = None,
) -> DataFrame:
    """List every build's outputs with their status, size and path, plus row counts for the current extracts and packet.

    BI tools use this to locate the files to load, and operators to find builds that are unfinished or can be deleted.
    """
    folder = _resolve_published_dir(spark, input_dir, published_dir)
    history = get_output_history(spark, folder)
    current_names = {name for _, name, status, *_ in history if status == "current"}
    current_outputs = {
        extract.name: read_extract(spark, folder, extract)
        for extract in EXTRACTS
        if extract.name in current_names
    }
    if PACKET_NAME in current_names:
        current_outputs[PACKET_NAME] = read_packet(spark, folder)
    count_exprs = (
        F.when(F.col("output") == name, df.agg(F.count("*")).scalar())
        for name, df in current_outputs.items()
    )
    row_count = F.when(
        F.col("status") == "current", F.coalesce(*count_exprs, F.lit(None).cast("long"))
    )
    return spark.createDataFrame(history, HISTORY_SCHEMA).withColumn(
        "row_count", row_count
    )


def extract_changes(
    spark: SparkSession,
    input_dir: Source | None = None,
    published_dir: str | None = None,
) -> DataFrame:
    """Diff each published extract against its previous version. If there is none, all rows are reported as added."""
    folder = _resolve_published_dir(spark, input_dir, published_dir)
    changes = []
    for extract in EXTRACTS:
        builds_with_extract = (
            build
            for build in iter_available_builds(spark, folder)
            if extract.name in build.sizes
        )
        if builds := list(itertools.islice(builds_with_extract, 2)):
            extract_bytes = sum(build.sizes[extract.name][1] for build in builds)
            changes.append(
                run_with_task_sizing(
                    spark,
                    extract_bytes,
                    partial(_diff_builds, extract=extract, builds=builds),
                )
            )
    if not changes:
        raise InputError(f"{folder} has no extracts; run evidence_packet first")
    return union_by_name(changes)


def _diff_builds(
    spark: SparkSession, extract: Extract, builds: list[Build]
) -> DataFrame:
    versions = [read_extract(spark, build.folder, extract) for build in builds]
    after, before, *_ = *versions, versions[0].limit(0)
    return changed_rows(extract, before, after)


def _read_packet_and_summaries(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, Results]:
    build_dir = get_current_build_dir(
        spark, folder, [PACKET_NAME, *(extract.name for extract in SUMMARY_EXTRACTS)]
    )
    return read_packet(spark, build_dir), read_extracts(
        spark, build_dir, SUMMARY_EXTRACTS
    )


def _resolve_published_dir(
    spark: SparkSession, input_dir: Source | None, published_dir: str | None
) -> str:
    if published_dir is not None:
        return published_dir
    if input_dir is None:
        raise InputError(
            "A report needs either a published_dir or an input_dir to build one from"
        )
    folder = new_scratch_folder(spark)
    evidence_packet(spark, input_dir, folder)
    return folder
