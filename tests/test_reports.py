import json
import re
import shutil
from datetime import UTC, datetime

import pytest

from tests.support import make_purchase, read_table_rows, write_tables
from tillwise.plans import evidence, reports
from tillwise.sources.extracts import EXTRACTS, PROMOTION_ROI, read_extracts
from tillwise.sources.inputs import InputError
from tillwise.sources.outputs import read_published
from tillwise.sources.packet import COUPON_SECTION
from tillwise.sources.schemas import ANALYSIS_INPUTS

GENERATED_AT = datetime(2024, 5, 6, 7, 8, 9, tzinfo=UTC)


@pytest.fixture(scope="module")
def published(spark, messy_dir, tmp_path_factory):
    """Publish a build to a directory containing partial output from an interrupted build."""
    output_dir = tmp_path_factory.mktemp("published")
    for name in ("evidence_packet", "promotion_roi"):
        (partial_dir := output_dir / "builds" / "000001-abc" / name).mkdir(parents=True)
        (partial_dir / "part-left-over").write_text("cut off")
    evidence.evidence_packet(spark, messy_dir, str(output_dir), GENERATED_AT)
    return output_dir


@pytest.fixture
def packet(published) -> dict:
    (part_file,) = published.glob("builds/000002-*/evidence_packet/part-*")
    return json.loads(part_file.read_text(encoding="utf-8"))


def test_packet_contains_metadata_and_extract_rows_with_explicit_nulls(
    spark, published, packet
):
    metadata = packet["metadata"]
    assert metadata["generated_at_utc"] == "2024-05-06T07:08:09+00:00"
    assert [table["table_name"] for table in metadata["data_inventory"]] == list(
        ANALYSIS_INPUTS
    )
    assert metadata["methodology_notes"] and len(packet) == 6
    assert (published / "builds" / metadata["build"] / "manifest.json").exists()

    campaigns = packet["promotion_roi_analysis"]["campaign_metrics"]
    assert campaigns == [
        row.asDict()
        for row in read_extracts(spark, str(published))[PROMOTION_ROI].collect()
    ]
    assert any(campaign["pre_start_day"] is None for campaign in campaigns)
    households = packet[COUPON_SECTION]["top_households_by_post_coupon_incremental"]
    assert len(households) == 25 and all(
        household["coupon_user_flag"] for household in households
    )


def test_insight_report_contains_top_findings_in_rank_order(spark, published, tmp_path):
    ranked_df = reports.insight_ranking(
        spark, published_dir=str(published), output_dir=str(tmp_path), report_length=7
    )
    findings = ranked_df.collect()
    assert (
        read_published(spark, str(tmp_path), "insight_ranking").collect()
        == findings[:7]
    )
    assert [finding.in_report for finding in findings[6:8]] == [True, False]
    assert all(
        finding.subject in finding.title and "null" not in finding.detail
        for finding in findings
    )
    assert re.search(r"\$[0-9,]+\.[0-9]{2}\b", findings[0].title)


def test_memo_writes_findings_and_views_matching_packet(
    spark, published, packet, tmp_path
):
    findings = reports.memo_findings(
        spark, published_dir=str(published), output_dir=str(tmp_path)
    ).collect()
    assert all(
        row.subject in row.sentence and f"${row.amount:,.2f}" in row.sentence
        for row in findings
    )

    views_df = read_published(spark, str(tmp_path), "memo_views")
    assert views_df.select("section").distinct().count() == 5
    cells = json.loads(
        views_df.filter("section = 'campaigns' AND position = 1").first().cells
    )
    assert (
        len(cells) == 7
        and cells.items()
        <= packet["promotion_roi_analysis"]["campaign_metrics"][0].items()
    )


def test_answers_include_supporting_evidence(spark, messy_dir, published, packet):
    answers = {
        row.title: row
        for row in reports.question_answers(spark, messy_dir, str(published)).collect()
    }
    assert len(answers) == 6
    assert (
        json.loads(answers["Basket Analysis"].evidence)
        == packet["basket_analysis"]["top_rules_by_lift"]
    )
    for row in answers.values():
        assert len(json.loads(row.evidence)) == row.evidence_rows
        assert row.subject in row.answer and f"{row.figure:,.2f}" in row.answer


def test_reports_accept_packet_without_coupon_section(
    spark, messy_dir, packet, tmp_path
):
    del packet[COUPON_SECTION]
    (tmp_path / "evidence_packet").write_text(json.dumps(packet, indent=2))
    published_dir = str(tmp_path)

    sources = {
        row.source
        for row in reports.insight_ranking(spark, published_dir=published_dir).collect()
    }
    assert len(sources) == 4 and "Coupon Dependency" not in sources
    finding = (
        reports.memo_findings(spark, published_dir=published_dir)
        .filter("topic = 'coupon'")
        .first()
    )
    assert finding[1:6] == ("N/A", None, 0, 0, None)
    answer = (
        reports.question_answers(spark, messy_dir, published_dir)
        .filter("title = 'Coupon Dependency'")
        .first()
    )
    assert (answer.subject, answer.figure, answer.evidence_rows, answer.evidence) == (
        "N/A",
        0,
        0,
        "[]",
    )


def test_report_errors_list_unpublished_inputs(spark, published, tmp_path):
    shutil.copytree(
        *published.glob("builds/000002-*/promotion_roi"), tmp_path / "promotion_roi"
    )
    with pytest.raises(InputError, match="no evidence_packet"):
        reports.dashboard_kpis(spark, published_dir=str(tmp_path))
    missing_extracts = ", ".join(
        extract.name for extract in EXTRACTS if extract is not PROMOTION_ROI
    )
    with pytest.raises(InputError, match=missing_extracts):
        reports.chart_aggregates(spark, published_dir=str(tmp_path))


def test_reconciliation_passes_fresh_extracts_and_flags_stale_extracts(
    spark, messy_dir, published, tmp_path
):
    fresh_checks = evidence.evidence_reconciliation(spark, messy_dir).collect()
    assert len(fresh_checks) == 6 and all(
        row.match_flag and row.source_value > 0 for row in fresh_checks
    )

    transactions = read_table_rows(messy_dir, "transaction_data")
    updated_dir = write_tables(
        tmp_path,
        transaction_data=[
            *transactions,
            make_purchase(transactions[0]["household_key"], 1, 1, sales=0.01),
        ],
        coupon_redempt=read_table_rows(messy_dir, "coupon_redempt"),
    )
    mismatches = (
        evidence.evidence_reconciliation(spark, updated_dir, str(published))
        .filter("NOT match_flag")
        .collect()
    )
    assert {row.check_name for row in mismatches} == {"segment_sales", "score_sales"}


def test_questions_route_to_first_topic_with_keyword_substring_match(spark, tmp_path):
    # Synthetic test questions.
    expected = {
        "Show the RFM groups": ("Customer Segmentation", "rfm"),
        "Target which segment?": ("Customer Segmentation", "segment"),
        "A coupon's effect on retention?": ("Coupon Dependency", "retention"),
        "post\xa0coupon spend": ("Promotion ROI", "coupon"),
        "Any heroic results?": ("Promotion ROI", "roi"),
        "x" * 50_000 + " to SELL in a basket": ("Basket Analysis", "basket"),
        "有什么推荐": ("Campaign Targeting", "推荐"),
        "ＲＯＩ": ("Evidence Packet Summary", None),
        None: ("Evidence Packet Summary", None),
    }
    routed_df = reports.question_routing(
        spark, write_tables(tmp_path, questions=list(enumerate(expected)) * 2)
    )
    assert [row[1:] for row in routed_df.orderBy("question_id").collect()] == list(
        expected.values()
    )
