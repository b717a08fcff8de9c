"""End-to-end job tests: results match the reference SQL, where available, and query plans scale."""

import re

import pytest
from pyspark.sql import functions as F

from tests.messy_store import HOUSE_CARD
from tests.plan_watch import check_plan, recorded_plans
from tillwise.operators.coupons import build_coupon_history
from tillwise.operators.households import aggregate_shopping_days
from tillwise.plans.catalog import JOBS
from tillwise.sources.inputs import read_inputs


@pytest.mark.parametrize(
    "name, scans",
    [("evidence_packet", 4), ("coupon_household_scores", 1), ("redemption_rate", 1)],
)
def test_transaction_scan_count_with_auto_broadcast_disabled(
    spark, messy_dir, name, scans
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")
    with recorded_plans() as plans:
        check_plan(JOBS[name](session, messy_dir))
    assert (
        len(re.findall(r"FileScan .*/transaction_data\.parquet", "\n".join(plans)))
        == scans
    )


def test_coupon_scores_shuffle_purchases_three_times_and_distribute_hot_key(
    shuffling_spark, messy_dir
):
    purchases_df, redemptions_df = read_inputs(
        shuffling_spark, messy_dir, "transaction_data", "coupon_redempt"
    )
    with recorded_plans() as plans:
        check_plan(build_coupon_history(purchases_df, redemptions_df))
    plan_above_purchase_scan, *other_scans = plans[0].split("FileScan")
    assert plan_above_purchase_scan.count("Exchange") == 3 and len(other_scans) == 2

    hot_key_df = aggregate_shopping_days(purchases_df, {"units": "quantity"}).filter(
        f"household_key = {HOUSE_CARD}"
    )
    rows_per_partition = [
        count
        for _, count in hot_key_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert len(rows_per_partition) == 3 and max(rows_per_partition) < 0.7 * sum(
        rows_per_partition
    )
