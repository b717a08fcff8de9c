"""Tests that household-level aggregation scales with transaction volume."""

from tests.support import assert_same_rows, session_with_tasks
from tillwise.operators.coupons import build_coupon_history
from tillwise.operators.households import aggregate_shopping_days
from tillwise.sources.inputs import read_inputs


def test_partition_count_scales_with_input_without_changing_history(spark, messy_dir):
    session = session_with_tasks(spark, f"{messy_dir}/transaction_data.parquet", 12)
    tables = ("transaction_data", "coupon_redempt")
    transactions_df, redemptions_df = read_inputs(session, messy_dir, *tables)
    history_df = build_coupon_history(transactions_df, redemptions_df)
    assert (
        aggregate_shopping_days(
            transactions_df, {"units": "quantity"}
        ).rdd.getNumPartitions()
        >= 12
    )
    assert history_df.rdd.getNumPartitions() >= 12
    assert_same_rows(
        history_df.collect(),
        build_coupon_history(*read_inputs(spark, messy_dir, *tables)).collect(),
    )
