"""Streaming jobs, each of which runs until it has processed all available input.

A job streams the Parquet files in ``feed_dir/TABLE/``, or replays the tables in ``input_dir`` if ``feed_dir`` is unset.
Its checkpoint and tables are stored in ``output_dir``; rerunning with the same folder resumes from the checkpoint.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tillwise.session import run_concurrently
from tillwise.sources.inputs import (
    COMMODITIES,
    COUPON_CODES,
    DEPARTMENTS,
    DISCOUNTS,
    Projection,
    Source,
    read_input,
    read_inputs,
)
from tillwise.sources.storage import join_path, resolve_output_folder
from tillwise.streaming.baskets import CommodityPairs
from tillwise.streaming.coupons import PostCouponRetention, RedemptionMatch
from tillwise.streaming.daily import CampaignMonitor, DailySales
from tillwise.streaming.feeds import open_feed, replay
from tillwise.streaming.households import HouseholdRfm
from tillwise.streaming.landing import TransactionLanding
from tillwise.streaming.lapses import LapseAlerts

_SALE_COLUMNS = ("household_key", "day_no", "sales_value")


def stream_transaction_landing(
    spark: SparkSession,
    input_dir: Source,
    output_dir: str | None = None,
    feed_dir: str | None = None,
) -> DataFrame:
    """Write the purchase stream to a landing table, deduplicating redelivered lines."""
    feeds = _Feeds.of("transaction_landing", spark, input_dir, output_dir, feed_dir)
    return TransactionLanding(spark, feeds.job_folder).catch_up(feeds.purchases())


def stream_daily_sales(
    spark: SparkSession,
    input_dir: Source,
    output_dir: str | None = None,
    feed_dir: str | None = None,
) -> DataFrame:
    """Incrementally update sales, household counts and basket counts per day and department."""
    feeds = _Feeds.of("daily_sales", spark, input_dir, output_dir, feed_dir)
    job = DailySales(spark, feeds.job_folder, read_input(spark, input_dir, DEPARTMENTS))
    return job.catch_up(
        feeds.purchases(
            *_SALE_COLUMNS, *DISCOUNTS, "basket_id", "product_id", "load_day"
        )
    )


def stream_household_rfm(
    spark: SparkSession,
    input_dir: Source,
    output_dir: str | None = None,
    feed_dir: str | None = None,
) -> DataFrame:
    """Incrementally update each household's recency, frequency and spend, and assign segments from them."""
    feeds = _Feeds.of("household_totals", spark, input_dir, output_dir, feed_dir)
    return HouseholdRfm(spark, feeds.job_folder).catch_up(
        feeds.purchases(*_SALE_COLUMNS, "basket_id")
    )


def stream_campaign_monitor(
    spark: SparkSession,
    input_dir: Source,
    output_dir: str | None = None,
    feed_dir: str | None = None,
) -> DataFrame:
    """Track daily metrics for active campaigns."""
    feeds = _Feeds.of("campaign_monitor", spark, input_dir, output_dir, feed_dir)
    campaign_tables = read_inputs(
        spark, input_dir, "campaign_desc", "campaign_table", "coupon"
    )
    job, purchases = run_concurrently(
        spark,
        lambda: CampaignMonitor(spark, feeds.job_folder, *campaign_tables),
        lambda: feeds.purchases(*_SALE_COLUMNS, *DISCOUNTS, "product_id"),
    )
    return job.catch_up(purchases)


def stream_redemption_match(
    spark: SparkSession,
    input_dir: Source,
    output_dir: str | None = None,
    feed_dir: str | None = None,
) -> DataFrame:
    """Match the redemption stream to the purchase stream."""
    feeds = _Feeds.of("redemption_match", spark, input_dir, output_dir, feed_dir)
    job = RedemptionMatch(
        spark, feeds.job_folder, read_input(spark, input_dir, COUPON_CODES)
    )
    return job.catch_up(*feeds.purchases_and_redemptions(*_SALE_COLUMNS, "product_id"))


def stream_post_coupon_retention(
    spark: SparkSession,
    input_dir: Source,
    output_dir: str | None = None,
    feed_dir: str | None = None,
) -> DataFrame:
    """Incrementally update each coupon user's spend before and after their first redemption."""
    feeds = _Feeds.of("coupon_retention", spark, input_dir, output_dir, feed_dir)
    job = PostCouponRetention(spark, feeds.job_folder)
    return job.catch_up(
        *feeds.purchases_and_redemptions(*_SALE_COLUMNS, *DISCOUNTS, "basket_id")
    )


def stream_commodity_pairs(
    spark: SparkSession,
    input_dir: Source,
    output_dir: str | None = None,
    feed_dir: str | None = None,
) -> DataFrame:
    """Incrementally update commodity pair counts and lift."""
    feeds = _Feeds.of("commodity_pairs", spark, input_dir, output_dir, feed_dir)
    job = CommodityPairs(
        spark, feeds.job_folder, read_input(spark, input_dir, COMMODITIES)
    )
    return job.catch_up(feeds.purchases("basket_id", "product_id"))


def stream_lapse_alerts(
    spark: SparkSession,
    input_dir: Source,
    output_dir: str | None = None,
    feed_dir: str | None = None,
) -> DataFrame:
    """Raise an alert when a household makes no purchase for 90 days, and close it on the next purchase."""
    feeds = _Feeds.of("lapse_alerts", spark, input_dir, output_dir, feed_dir)
    return LapseAlerts(spark, feeds.job_folder).catch_up(
        feeds.purchases(*_SALE_COLUMNS)
    )


@dataclass(frozen=True)
class _Feeds:
    spark: SparkSession
    input_dir: Source
    job_folder: str
    feed_dir: str | None

    @classmethod
    def of(
        cls,
        job: str,
        spark: SparkSession,
        input_dir: Source,
        output_dir: str | None,
        feed_dir: str | None,
    ):
        return cls(
            spark,
            input_dir,
            join_path(resolve_output_folder(spark, output_dir), job),
            feed_dir,
        )

    def purchases(self, *columns: str) -> DataFrame:
        return self._open("transaction_data", *columns)

    def purchases_and_redemptions(self, *purchase_columns: str) -> list[DataFrame]:
        return run_concurrently(
            self.spark,
            lambda: self.purchases(*purchase_columns),
            lambda: self._open("coupon_redempt"),
        )

    def _open(self, table: str, *columns: str) -> DataFrame:
        if self.feed_dir:
            return open_feed(self.spark, join_path(self.feed_dir, table), table)
        projection = Projection(table, columns) if columns else table
        df = read_input(self.spark, self.input_dir, projection).select(
            *columns or ["*"]
        )
        return replay(df, table, join_path(self.job_folder, "replay", table))
