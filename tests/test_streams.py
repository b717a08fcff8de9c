"""Each streaming job matches its batch result despite out-of-order rows, a crash and two restarts."""

import itertools
import os
import random
import time
from collections import Counter
from dataclasses import replace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.plan_watch import scanned_files
from tests.support import (
    make_arrow_table,
    assert_matches_reference_query,
    make_input_df,
    make_purchase,
    make_redemption,
    read_table_rows,
    write_tables,
)
from tillwise.plans import streams
from tillwise.sources.inputs import InputError, read_input
from tillwise.sources.tables import VersionedTable
from tillwise.streaming.baskets import CommodityPairs
from tillwise.streaming.coupons import PostCouponRetention, RedemptionMatch
from tillwise.streaming.daily import CampaignMonitor, DailySales
from tillwise.streaming.feeds import open_feed, replay
from tillwise.streaming.households import HouseholdRfm
from tillwise.streaming.landing import TransactionLanding
from tillwise.streaming.lapses import LapseAlerts

PURCHASES = ["transaction_data"]
BOTH_FEEDS = ["transaction_data", "coupon_redempt"]

# Reference query name -> (job class, static tables, streaming feeds).
STREAM_JOBS = {
    "stream_transaction_landing": (TransactionLanding, [], PURCHASES),
    "stream_daily_sales": (DailySales, ["product"], PURCHASES),
    "stream_household_rfm": (HouseholdRfm, [], PURCHASES),
    "stream_campaign_monitor": (
        CampaignMonitor,
        ["campaign_desc", "campaign_table", "coupon"],
        PURCHASES,
    ),
    "stream_redemption_match": (RedemptionMatch, ["coupon"], BOTH_FEEDS),
    "stream_post_coupon_retention": (PostCouponRetention, [], BOTH_FEEDS),
    "stream_commodity_pairs": (CommodityPairs, ["product"], PURCHASES),
    "stream_lapse_alerts": (LapseAlerts, [], PURCHASES),
}


def append_to_feed(spark, base_dir, table: str, rows: list[dict], days_old: int = 0):
    """Write the rows to a new file in the table's feed directory and return the streaming DataFrame."""
    feed_dir = base_dir / table
    feed_dir.mkdir(exist_ok=True)
    file = feed_dir / f"{len(list(feed_dir.iterdir()))}.parquet"
    pq.write_table(make_arrow_table(table, rows), file)
    os.utime(file, (time.time() - 86_400 * days_old,) * 2)
    return open_feed(spark, str(feed_dir), table)


@pytest.mark.parametrize("name", STREAM_JOBS)
def test_matches_batch_after_out_of_order_rows_crash_snapshot_and_backdated_file(
    spark, messy_dir, tmp_path, name
):
    job_class, static_tables, feeds = STREAM_JOBS[name]
    rows = {table: read_table_rows(messy_dir, table) for table in feeds}
    for table in feeds:
        random.Random(1).shuffle(rows[table])

    class FailingJob(job_class):
        def apply(self, batch_df, batch_id):
            super().apply(batch_df, batch_id)
            raise RuntimeError("stopped before the checkpoint")

    def make_job(cls):
        return cls(
            spark,
            str(tmp_path / "job"),
            *(read_input(spark, messy_dir, table) for table in static_tables),
        )

    def append_chunk(index: int, days_old: int = 0):
        return [
            append_to_feed(spark, tmp_path, table, rows[table][index::3], days_old)
            for table in feeds
        ]

    make_job(job_class).catch_up(*append_chunk(0))
    with pytest.raises(StreamingQueryException, match="stopped before the checkpoint"):
        make_job(FailingJob).catch_up(*append_chunk(1))
    make_job(job_class).snapshot()
    assert_matches_reference_query(
        make_job(job_class).catch_up(*append_chunk(2, days_old=365)), messy_dir, name
    )


@pytest.mark.parametrize(
    "name", ["stream_lapse_alerts", "stream_post_coupon_retention"]
)
def test_bounded_lookback_matches_batch_result(spark, messy_dir, tmp_path, name):
    job_class, _, feeds = STREAM_JOBS[name]
    job = job_class(spark, str(tmp_path / "job"))
    for start_day, end_day in itertools.pairwise([-100, 40, 150, 250, 260, 380, 600]):
        feed_dfs = []
        for table in feeds:
            batch_rows = [
                row
                for row in read_table_rows(messy_dir, table)
                if start_day <= row["load_day"] < end_day
            ]
            feed_dfs.append(append_to_feed(spark, tmp_path, table, batch_rows))
        job.catch_up(*feed_dfs)
    assert_matches_reference_query(job.result(), messy_dir, name)


def test_replay_produces_multiple_batches_and_preserves_session_config(
    spark, messy_dir, tmp_path
):
    original_conf = spark.conf.getAll
    feed_df = replay(
        read_input(spark, messy_dir, "transaction_data"),
        "transaction_data",
        str(tmp_path / "feed"),
    )
    query = HouseholdRfm(spark, str(tmp_path)).start(feed_df)
    query.awaitTermination()
    assert [progress.batchId for progress in query.recentProgress] == [0, 1, 2]
    assert any(
        "rocksdb" in metric
        for metric in query.lastProgress.stateOperators[0].customMetrics
    )
    assert spark.conf.getAll == original_conf


def test_replay_is_idempotent(spark, messy_dir, tmp_path):
    for _ in range(2):
        result_df = streams.stream_daily_sales(spark, messy_dir, str(tmp_path))
    assert_matches_reference_query(result_df, messy_dir, "stream_daily_sales")


def test_replay_ingests_appended_rows_and_rejects_source_deletes(spark, tmp_path):
    def run_daily_sales(*transactions: dict) -> dict:
        input_dir = write_tables(
            tmp_path / f"input {len(transactions)}", transaction_data=transactions
        )
        return {
            row.day_no: row.total_sales
            for row in streams.stream_daily_sales(
                spark, input_dir, str(tmp_path)
            ).collect()
        }

    assert run_daily_sales(make_purchase(1, 1, 1)) == {1: 10}
    assert run_daily_sales(
        make_purchase(1, 1, 1), make_purchase(1, 1, 1), make_purchase(2, 2, 2)
    ) == {1: 20, 2: 10}
    with pytest.raises(InputError, match="lost or changed rows"):
        run_daily_sales(make_purchase(1, 1, 1), make_purchase(2, 2, 2))


def test_replay_distributes_heavily_duplicated_row_across_tasks(spark, tmp_path):
    def make_duplicates(count: int):
        return spark.range(count).selectExpr("1L AS household_key")

    for count in (1, 500_002):
        replay(make_duplicates(count), "transaction_data", str(tmp_path))
    assert spark.read.parquet(f"{tmp_path}/rows-1").count() == 500_001
    assert len({file.name.split("-")[1] for file in tmp_path.glob("rows-1/part-*")}) > 2


def test_replay_respects_max_batch_rows(spark, tmp_path):
    df = make_input_df(
        spark, "transaction_data", [make_purchase(key, key, 1) for key in range(2000)]
    ).coalesce(1)
    feed_df = replay(df, "transaction_data", str(tmp_path / "feed"), max_batch_rows=400)
    query = (
        feed_df.writeStream.format("noop")
        .trigger(availableNow=True)
        .start(checkpointLocation=str(tmp_path / "checkpoint"))
    )
    query.awaitTermination()
    batch_sizes = [progress.numInputRows for progress in query.recentProgress]
    assert sum(batch_sizes) == 2000 and max(batch_sizes) <= 400


@pytest.mark.parametrize(
    "name, second_table",
    [("stream_daily_sales", "days"), ("stream_lapse_alerts", "alerts")],
)
def test_output_is_exactly_once_after_crash_between_table_writes(
    spark, messy_dir, tmp_path, name, second_table
):
    job_class, static_tables, _ = STREAM_JOBS[name]
    rows = read_table_rows(messy_dir, "transaction_data")

    class FailingTable(VersionedTable):
        def write(self, *args):
            raise RuntimeError("stopped between two tables")

    healthy_job, failing_job = (
        job_class(
            spark,
            str(tmp_path / "job"),
            *(read_input(spark, messy_dir, table) for table in static_tables),
        )
        for _ in range(2)
    )
    setattr(
        failing_job,
        second_table,
        FailingTable(**vars(getattr(healthy_job, second_table))),
    )
    healthy_job.catch_up(append_to_feed(spark, tmp_path, "transaction_data", rows[::2]))
    feed_df = append_to_feed(spark, tmp_path, "transaction_data", rows[1::2])
    with pytest.raises(StreamingQueryException, match="stopped between two tables"):
        failing_job.catch_up(feed_df)
    assert_matches_reference_query(healthy_job.catch_up(feed_df), messy_dir, name)


def count_last_batch_scanned_rows(
    spark, messy_dir, base_dir, name: str, *batches: dict[str, list[dict]]
) -> Counter:
    """Count the stored rows the last batch scans after partition pruning, by table and partition."""
    job_class, static_tables, feeds = STREAM_JOBS[name]
    recorded_reads = []

    class RecordingTable(VersionedTable):
        def read(self, before=None, where="true"):
            recorded_reads.append(
                replace(VersionedTable(**vars(self)), key=()).read(before, where)
            )
            return super().read(before, where)

    class RecordingJob(job_class):
        def table(self, *args, **kwargs):
            return RecordingTable(**vars(super().table(*args, **kwargs)))

    base_dir.mkdir(exist_ok=True)
    job = RecordingJob(
        spark,
        str(base_dir / "job"),
        *(read_input(spark, messy_dir, table) for table in static_tables),
    )
    for batch in batches:
        recorded_reads.clear()
        job.start(
            *(
                append_to_feed(spark, base_dir, table, batch.get(table, []))
                for table in feeds
            )
        ).awaitTermination()
    row_counts = Counter()
    for file in set().union(*map(scanned_files, recorded_reads)):
        table, _, *partition, _ = file.relative_to(base_dir / "job").parts
        row_counts[table, *partition] += pq.read_metadata(file).num_rows
    return row_counts


@pytest.mark.parametrize(
    "name",
    ["stream_daily_sales", "stream_lapse_alerts", "stream_post_coupon_retention"],
)
def test_rows_scanned_per_batch_do_not_grow_with_history(
    spark, messy_dir, tmp_path, name
):
    def count_scanned_rows(history_days: int) -> Counter:
        batches = (
            {
                "transaction_data": [
                    make_purchase(key, 10 * day + key, day)
                    for key in range(10)
                    for day in days
                ],
                "coupon_redempt": [
                    make_redemption(key, day)
                    for key in range(10)
                    for day in days
                    if key < 5 or day > -50
                ],
            }
            for days in (range(-history_days, -200, 50), range(-200, 0, 10), [0])
        )
        return count_last_batch_scanned_rows(
            spark, messy_dir, tmp_path / str(history_days), name, *batches
        )

    assert count_scanned_rows(3000) == count_scanned_rows(300)


def test_late_row_scans_only_its_week_partition_and_restates_only_its_day(
    spark, messy_dir, tmp_path
):
    history = [make_purchase(1, day, day) for day in range(1, 367, 5)]
    new_rows = [make_purchase(2, 1000, 1), make_purchase(2, 1001, 366)]
    batches = ({"transaction_data": rows} for rows in (history, new_rows))
    row_counts = count_last_batch_scanned_rows(
        spark, messy_dir, tmp_path, "stream_daily_sales", *batches
    )
    assert set(row_counts) == set(
        itertools.product(["counted", "days"], ["part=0", "part=52"])
    )
    (restated_dir,) = tmp_path.glob("job/days/version=1-*")
    assert sorted(pq.read_table(restated_dir)["day_no"].to_pylist()) == [1, 366]


@pytest.mark.parametrize(
    "name, table",
    [
        ("stream_lapse_alerts", "spells"),
        ("stream_post_coupon_retention", "households"),
        ("stream_commodity_pairs", "baskets"),
    ],
)
def test_single_household_batch_scans_one_bucket(
    spark, messy_dir, tmp_path, name, table
):
    batches = (
        {"transaction_data": rows}
        for rows in (
            [make_purchase(key, key, 1) for key in range(2000)],
            [make_purchase(5, 5, 2)],
        )
    )
    row_counts = count_last_batch_scanned_rows(
        spark, messy_dir, tmp_path, name, *batches
    )
    assert [scanned_table for scanned_table, *_ in row_counts].count(
        table
    ) == 1 and row_counts.total() < 200


def test_job_incrementally_ingests_new_rows_since_last_run(spark, messy_dir, tmp_path):
    row_counts = []
    for rows in (
        [make_purchase(1, 1, 1, sales=None)],
        [],
        [
            make_purchase(1, 1, 1, sales=None, load_day=90),
            make_purchase(1, 1, 1, sales=0),
        ],
    ):
        append_to_feed(spark, tmp_path, "transaction_data", rows)
        row_counts.append(
            streams.stream_transaction_landing(
                spark, messy_dir, str(tmp_path), str(tmp_path)
            ).count()
        )
    assert row_counts == [1, 1, 2]


def test_lapse_alert_is_raised_closed_and_withdrawn(spark, tmp_path):
    job = LapseAlerts(spark, str(tmp_path / "job"))

    def ingest_and_get_statuses(*rows: dict) -> list[str]:
        job.catch_up(append_to_feed(spark, tmp_path, "transaction_data", rows))
        return [alert.status for alert in job.alerts.read().collect()]

    assert (
        ingest_and_get_statuses(make_purchase(1, 1, 10), make_purchase(2, 2, 99)) == []
    )
    assert ingest_and_get_statuses(make_purchase(2, 3, 100)) == ["raised"]
    assert ingest_and_get_statuses(make_purchase(1, 4, 101)) == ["closed"]
    assert ingest_and_get_statuses(make_purchase(1, 5, 100)) == ["withdrawn"]


def test_pairs_are_retracted_when_basket_exceeds_item_limit(spark, tmp_path):
    products_df = make_input_df(
        spark, "product", [(key, "PANTRY", name) for key, name in enumerate("ABC")]
    )
    job = CommodityPairs(
        spark, str(tmp_path / "job"), products_df, min_pair_count=1, max_basket_items=2
    )
    pair_counts = [
        job.catch_up(
            append_to_feed(
                spark,
                tmp_path,
                "transaction_data",
                [make_purchase(1, 1, 1, product_id)],
            )
        ).count()
        for product_id in range(3)
    ]
    assert pair_counts == [0, 1, 0]
