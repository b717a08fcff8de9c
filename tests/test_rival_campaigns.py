"""Scaling tests for clean-control campaign lift as mailing lists grow."""

import re

from tests.plan_watch import check_plan, recorded_plans
from tests.support import assert_matches_reference_query, session_with_tasks
from tillwise.operators.campaigns import mailing_lists
from tillwise.plans.campaigns import campaign_clean_control_lift
from tillwise.sources.inputs import read_input


def test_partition_count_scales_with_mailing_list_size(spark, messy_dir):
    session = session_with_tasks(spark, f"{messy_dir}/campaign_table.parquet", 12)
    assert (
        mailing_lists(
            read_input(session, messy_dir, "campaign_table")
        ).rdd.getNumPartitions()
        >= 12
    )


def test_households_in_competing_campaigns_are_repartitioned_before_aggregation(
    spark, messy_dir
):
    session = session_with_tasks(spark, f"{messy_dir}/transaction_data.parquet", 2)
    result_df = campaign_clean_control_lift(session, messy_dir)
    with recorded_plans() as plans:
        check_plan(result_df)
    assert re.search(
        r"Exchange hashpartitioning\(campaign.*household_key.*REPARTITION_BY_NUM.*\n.*Union",
        plans[0],
    )
    assert_matches_reference_query(result_df, messy_dir, "campaign_clean_control_lift")
