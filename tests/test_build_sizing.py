"""Test that partitioning scales with input size for the build and the reports that trigger it."""

import pytest

from tests.support import (
    assert_matches_reference_query,
    assert_same_rows,
    make_purchase,
    session_with_tasks,
    write_tables,
)
from tests.task_watch import max_partition_share, capture_results
from tillwise.operators import baskets
from tillwise.operators.campaigns import CampaignStudy, mailing_lists
from tillwise.plans import evidence, reports
from tillwise.plans.catalog import JOBS
from tillwise.sources.builds import new_build
from tillwise.sources.extracts import COUPON_HOUSEHOLD_SCORES, write_extract
from tillwise.sources.inputs import read_input

BUILDING_JOBS = (
    "dashboard_kpis",
    "evidence_top_lists",
    "extract_changes",
    "insight_candidates",
    "insight_ranking",
    "memo_findings",
    "published_outputs",
    "question_answers",
    "report_views",
    "chart_aggregates",
)


@pytest.fixture(scope="module")
def store(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("store"),
        transaction_data=[
            make_purchase(household, household, 1 + household % 20)
            for household in range(3000)
        ],
        campaign_desc=[(1, "Booklet", 11, 20)],
        campaign_table=[
            {"campaign": 1, "household_key": household}
            for household in range(0, 3000, 3)
        ],
        coupon=[(1, 1)],
    )


@pytest.fixture
def session(spark, store):
    return session_with_tasks(spark, f"{store}/transaction_data.parquet", 12)


@pytest.mark.parametrize("name", BUILDING_JOBS)
def test_build_jobs_group_purchases_in_small_partitions(
    session, store, monkeypatch, name
):
    def raise_with_partition_share(spark, tables, finish):
        raise InterruptedError(
            max_partition_share(
                baskets.collect_basket_items(
                    tables["transaction_data"], tables["product"]
                )
            )
        )

    monkeypatch.setattr(evidence, "_analyse", raise_with_partition_share)
    with pytest.raises(InterruptedError) as exc_info:
        JOBS[name](session, store)
    assert exc_info.value.args[0] < 0.3


def test_exposed_households_use_more_partitions_per_byte_than_purchases(spark, store):
    session = session_with_tasks(spark, f"{store}/campaign_table.parquet", 12)
    assert (
        max_partition_share(mailing_lists(read_input(session, store, "campaign_table")))
        < 1 / 24
    )


@pytest.mark.parametrize("name", ["evidence_packet", "promotion_roi"])
def test_campaign_households_are_aggregated_in_small_partitions(
    session, store, monkeypatch, name
):
    activity_dfs = capture_results(monkeypatch, CampaignStudy, "activity")
    assert_matches_reference_query(JOBS[name](session, store), store, name)
    assert max_partition_share(activity_dfs[0]) < 0.3


def test_large_extracts_are_diffed_in_small_partitions(
    spark, session, tmp_path, monkeypatch
):
    empty_df = spark.createDataFrame([], COUPON_HOUSEHOLD_SCORES.schema)
    for start, sales_expr in ((0, "1D"), (1, "IF(id = 7, 2D, 1D)")):
        scores_df = spark.range(start, start + 3000).selectExpr(
            "id AS household_key", f"{sales_expr} AS total_sales"
        )
        with new_build(spark, str(tmp_path)) as build:
            write_extract(
                empty_df.unionByName(scores_df, allowMissingColumns=True),
                COUPON_HOUSEHOLD_SCORES,
                build,
            )
    diff_dfs = capture_results(monkeypatch, reports, "changed_rows")
    changes_df = reports.extract_changes(session, published_dir=str(tmp_path)).drop(
        "extract"
    )
    assert_same_rows(
        changes_df.collect(),
        [("0", "removed", ""), ("7", "changed", "total_sales"), ("3000", "added", "")],
    )
    assert diff_dfs[0].rdd.getNumPartitions() > 8
