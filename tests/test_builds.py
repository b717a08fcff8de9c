"""Test build atomicity: readers see one complete build, even when a rebuild fails or runs concurrently."""

import shutil
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from tests.support import assert_same_rows, make_purchase, write_tables
from tillwise import cli
from tillwise.plans import evidence, reports, segments
from tillwise.sources import storage
from tillwise.sources.builds import get_current_build_dir, new_build, get_output_history
from tillwise.sources.extracts import (
    EXTRACTS,
    RFM_SEGMENTS,
    read_extract,
    read_extracts,
)
from tillwise.sources.inputs import InputError
from tillwise.sources.packet import PACKET_NAME, read_packet

OUTPUTS = [*(extract.name for extract in EXTRACTS), PACKET_NAME]
OLD_LINES = [make_purchase(1, 1, 1), make_purchase(2, 2, 5)]
NEW_LINES = [
    make_purchase(2, 2, 5, sales=12),
    make_purchase(3, 3, 5),
    make_purchase(4, 4, 5),
]


class SimulatedFailure(Exception):
    pass


@pytest.fixture(scope="module")
def first_build(spark, tmp_path_factory) -> Path:
    base_dir = tmp_path_factory.mktemp("first")
    evidence.evidence_packet(
        spark,
        write_tables(base_dir / "input", transaction_data=OLD_LINES),
        str(base_dir / "output"),
    )
    return base_dir / "output"


@pytest.fixture
def published(first_build, tmp_path) -> str:
    return str(shutil.copytree(first_build, tmp_path / "published"))


@pytest.fixture
def new_input(tmp_path) -> str:
    return write_tables(tmp_path / "input", transaction_data=NEW_LINES)


def count_published_households(spark, published_dir: str) -> tuple[int, int]:
    """Return the household counts from the evidence packet and the RFM segment extract."""
    build = get_current_build_dir(spark, published_dir, OUTPUTS)
    extract_count = sum(
        row.households for row in read_extracts(spark, build)[RFM_SEGMENTS].collect()
    )
    return (
        read_packet(spark, build)
        .select("customer_segmentation.household_count")
        .first()[0],
        extract_count,
    )


def get_build_statuses(spark, published_dir: str) -> set[tuple[int, str]]:
    return {
        (build_no, status)
        for build_no, _, status, *_ in get_output_history(spark, published_dir)
    }


def write_note(spark, build: str, name: str) -> None:
    storage.write_text(spark, storage.join_path(build, name), build)


@pytest.mark.parametrize("last_write", [*OUTPUTS, "manifest.json"])
def test_any_write_failure_keeps_previous_build_current(
    spark, published, new_input, monkeypatch, last_write
):
    def inject_failure(write_fn, get_path):
        def wrapper(*args, **kwargs):
            path = get_path(*args, **kwargs)
            if path.startswith(published) and path.endswith(f"/{last_write}"):
                Path(
                    f"{path}.unfinished" if write_fn is write_text else path
                ).write_text("cut off")
                raise SimulatedFailure
            return write_fn(*args, **kwargs)

        return wrapper

    write_text = storage.write_text
    for module, name, get_path in (
        (
            evidence,
            "write_extract",
            lambda _, extract, build: f"{build}/{extract.name}",
        ),
        (evidence, "write_packet", lambda _, build: f"{build}/{PACKET_NAME}"),
        (storage, "write_text", lambda _, path, text: path),
    ):
        monkeypatch.setattr(
            module, name, inject_failure(getattr(module, name), get_path)
        )
    with pytest.raises(SimulatedFailure):
        evidence.evidence_packet(spark, new_input, published)
    assert count_published_households(spark, published) == (2, 2)
    assert (
        reports.dashboard_kpis(spark, published_dir=published).first().total_sales == 20
    )
    assert get_build_statuses(spark, published) == {(1, "current"), (2, "unfinished")}


def test_rebuild_is_atomic_for_concurrent_readers(spark, published, new_input):
    old_kpis_df = reports.dashboard_kpis(spark, published_dir=published)
    observed_counts = []
    with ThreadPoolExecutor(1) as pool:
        rebuild = pool.submit(evidence.evidence_packet, spark, new_input, published)
        while not rebuild.done():
            observed_counts.append(count_published_households(spark, published))
    assert rebuild.result().first().household_count == 3
    observed_counts.append(count_published_households(spark, published))
    assert observed_counts == sorted(observed_counts) and set(observed_counts) == {
        (2, 2),
        (3, 3),
    }
    assert old_kpis_df.first().total_sales == 20
    assert (
        reports.dashboard_kpis(spark, published_dir=published).first().total_sales == 32
    )

    changes_df = reports.extract_changes(spark, published_dir=published).filter(
        "extract = 'coupon_household_scores'"
    )
    by_household = {row.row_key: row for row in changes_df.collect()}
    assert [by_household[key].change_type for key in "1234"] == [
        "removed",
        "changed",
        "added",
        "added",
    ]
    assert (
        by_household["2"].changed_columns
        == "total_sales,segment,monetary_sales,avg_basket_value"
    )


def test_single_analysis_replaces_its_extract_while_reports_use_complete_build(
    spark, published, new_input
):
    segments.rfm_segments(spark, new_input, published)
    assert (
        sum(
            row.households
            for row in read_extract(spark, published, RFM_SEGMENTS).collect()
        )
        == 3
    )
    assert count_published_households(spark, published) == (2, 2)
    charts_df = reports.chart_aggregates(spark, published_dir=published).filter(
        "sheet = 'RFM Segment Distribution'"
    )
    assert sum(row.value for row in charts_df.collect()) == 2

    outputs_df = reports.published_outputs(spark, published_dir=published).filter(
        "output = 'rfm_segments'"
    )
    row_count = read_extract(spark, published, RFM_SEGMENTS).count()
    expected = [(2, "current", row_count), (1, "superseded", None)]
    assert_same_rows(
        outputs_df.select("build_no", "status", "row_count").collect(), expected
    )


def test_withdraw_build_rolls_back_to_previous_build(spark, published, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    with new_build(spark, published) as bad_build:
        for name in OUTPUTS:
            write_note(spark, bad_build, name)
    assert get_current_build_dir(spark, published, OUTPUTS) == bad_build
    cli.main(["withdraw_build", "--published-dir", published, "--number", "2"])
    assert count_published_households(spark, published) == (2, 2)
    assert get_build_statuses(spark, published) == {(1, "current"), (2, "withdrawn")}
    with pytest.raises(SystemExit, match="no build 3"):
        cli.main(["withdraw_build", "--published-dir", published, "--number", "3"])


def test_last_started_concurrent_build_becomes_current(spark, tmp_path):
    with new_build(spark, str(tmp_path)) as earlier_build:
        with new_build(spark, str(tmp_path)) as later_build:
            write_note(spark, later_build, "note")
        write_note(spark, earlier_build, "note")
    assert get_current_build_dir(spark, str(tmp_path), ["note"]) == later_build


def test_outputs_of_different_builds_are_never_combined(spark, tmp_path):
    for name in OUTPUTS:
        with new_build(spark, str(tmp_path)) as build:
            write_note(spark, build, name)
    for report in (
        reports.dashboard_kpis,
        reports.report_views,
        reports.chart_aggregates,
    ):
        with pytest.raises(InputError, match="different builds"):
            report(spark, published_dir=str(tmp_path))


def test_truncated_extract_is_rejected_by_reports_and_fails_reconciliation(
    spark, first_build, published
):
    (part_file,) = Path(published).glob("builds/*/rfm_segments/part-*")
    truncated_lines = storage.read_text(spark, str(part_file)).splitlines(
        keepends=True
    )[:-1]
    part_file.unlink()
    storage.write_text(spark, str(part_file), "".join(truncated_lines))
    with pytest.raises(InputError, match="no longer holds rfm_segments"):
        reports.chart_aggregates(spark, published_dir=published)
    assert get_build_statuses(spark, published) == {(1, "current"), (1, "damaged")}
    checks_df = evidence.evidence_reconciliation(
        spark, str(first_build.parent / "input"), published
    )
    assert {row.check_name for row in checks_df.collect() if not row.match_flag} == {
        "segment_households",
        "segment_sales",
    }
