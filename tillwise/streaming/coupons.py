"""Jobs that join the purchase and redemption streams, where either side may arrive first.

A late redemption can match old purchases, so these are stored in a compact Parquet table instead of stream-stream
join state. Each micro-batch recomputes only the affected keys, using the batch operators.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.functions.arithmetic import from_cents, total, sum_columns
from tillwise.operators.coupons import HORIZONS, aggregate_coupon_windows
from tillwise.operators.joins import prune_by_batch_keys, union_by_name
from tillwise.operators.lines import with_amounts
from tillwise.operators.redemptions import (
    COUPON_KEYS,
    REDEMPTION_KEYS,
    match_purchases_to_redemptions,
)
from tillwise.session import run_concurrently
from tillwise.sources.storage import materialize
from tillwise.streaming.job import StreamJob
from tillwise.streaming.parts import (
    WEEK_PARTITION_EXPR,
    bucket_partition_expr,
    build_bucket_predicate,
    build_days_predicate,
)

_MAX_HORIZON_DAYS = max(HORIZONS)
_VISIT_KEYS = ("household_key", "basket_id", "day_no")
_VISIT_AMOUNTS = ("sales_cents", "full_price_sales_cents", "deal_sales_cents")


class _PurchasesAndRedemptions(StreamJob):
    """Base class that unions the purchase and redemption streams. Redemption rows have a null ``is_purchase``."""

    purchase_columns: tuple[str, ...]

    def transform(self, lines_df: DataFrame, redemptions_df: DataFrame) -> DataFrame:
        purchases_df = with_amounts(lines_df).withColumn("is_purchase", F.lit(True))
        return union_by_name(
            [
                purchases_df.select("is_purchase", *self.purchase_columns),
                redemptions_df.select(*REDEMPTION_KEYS),
            ]
        )


class RedemptionMatch(_PurchasesAndRedemptions):
    """Matches each distinct redemption to qualifying purchases on the same day or up to ``days_back`` days earlier."""

    purchase_columns = ("household_key", "day_no", "product_id", "sales_cents")

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        coupons_df: DataFrame,
        days_back: int = 3,
    ):
        super().__init__(spark, folder)
        self.coupons = coupons_df
        self.days_back = days_back
        self.purchases = self.table(
            "purchases",
            "household_key bigint, day_no int, product_id bigint, lines bigint, sales_cents bigint",
            partitioned_by=WEEK_PARTITION_EXPR,
        )
        self.matches = self.table(
            "matches",
            """household_key bigint, day_no int, coupon_upc bigint, campaign bigint, matched_lines bigint,
            matched_sales double, purchase_day int""",
            REDEMPTION_KEYS,
            partitioned_by=WEEK_PARTITION_EXPR,
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        new_purchases_df = batch_df.filter("is_purchase AND product_id IS NOT NULL")
        purchase_totals_df = new_purchases_df.groupBy(
            "household_key", "day_no", "product_id"
        ).agg(F.count("*").alias("lines"), *sum_columns("sales_cents"))
        affected_days_df = new_purchases_df.selectExpr(
            "household_key",
            f"explode(sequence(day_no, day_no + {self.days_back})) AS day_no",
        ).distinct()
        candidate_matches_df = self.matches.read(
            before=batch_id,
            where=build_days_predicate(new_purchases_df, after=self.days_back),
        )
        stale_matches_df = candidate_matches_df.join(
            affected_days_df, affected_days_df.columns, "left_semi"
        )
        new_redemptions_df = batch_df.filter("is_purchase IS NULL").dropna(
            subset=COUPON_KEYS
        )
        affected_keys_df, _ = run_concurrently(
            self.spark,
            lambda: materialize(
                union_by_name(
                    df.select(*REDEMPTION_KEYS)
                    for df in (stale_matches_df, new_redemptions_df)
                ).distinct()
            ),
            lambda: self.purchases.write(purchase_totals_df, batch_id),
        )

        purchases_df = self.purchases.read(
            where=build_days_predicate(affected_keys_df, before=self.days_back)
        )
        matched_df = (
            match_purchases_to_redemptions(
                purchases_df, affected_keys_df, self.coupons, self.days_back
            )
            .groupBy(*REDEMPTION_KEYS)
            .agg(
                total("lines").alias("matched_lines"),
                from_cents(total("sales_cents")).alias("matched_sales"),
                F.max("purchase_day").alias("purchase_day"),
            )
        )
        updates_df = affected_keys_df.join(matched_df, REDEMPTION_KEYS, "left").fillna(
            0, ["matched_lines", "matched_sales"]
        )
        self.matches.write(updates_df, batch_id)

    def result(self) -> DataFrame:
        return self.matches.read()


class PostCouponRetention(_PurchasesAndRedemptions):
    """Tracks each coupon user's spend before and after their first redemption. Late data can move that day earlier."""

    purchase_columns = (*_VISIT_KEYS, *_VISIT_AMOUNTS)

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.households = self.table(
            "households",
            "household_key bigint, first_coupon_day int, is_user boolean, is_buyer boolean",
            ["household_key"],
            bucket_partition_expr("household_key"),
        )
        self.visits = self.table(
            "visits",
            """household_key bigint, basket_id bigint, day_no int, sales_cents bigint,
            full_price_sales_cents bigint, deal_sales_cents bigint""",
            partitioned_by=WEEK_PARTITION_EXPR,
        )
        self.retention = self.table(
            "retention",
            """household_key bigint, first_coupon_day int, pre_90d_sales double, post_30d_sales double,
            post_60d_sales double, post_90d_sales double, post_90d_baskets bigint,
            full_price_post_90d_sales double, deal_only_after_coupon_flag boolean""",
            ["household_key"],
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        households_df, _ = run_concurrently(
            self.spark,
            lambda: materialize(self._touched_households(batch_df, batch_id)),
            lambda: self.visits.write(
                batch_df.filter("is_purchase")
                .groupBy(*_VISIT_KEYS)
                .agg(*sum_columns(*_VISIT_AMOUNTS)),
                batch_id,
            ),
        )
        within_horizon = f"first_coupon_day BETWEEN first_day - {_MAX_HORIZON_DAYS} AND last_day + {_MAX_HORIZON_DAYS}"
        affected_df = households_df.filter(
            f"is_user AND is_buyer AND (has_changed OR {within_horizon})"
        )
        visits_df = self.visits.read(
            where=build_days_predicate(
                affected_df, "first_coupon_day", _MAX_HORIZON_DAYS, _MAX_HORIZON_DAYS
            )
        )
        # Add a placeholder row per household to retain users with no purchases in the date range.
        affected_visits_df = union_by_name(
            [
                prune_by_batch_keys(visits_df, affected_df, "household_key"),
                affected_df.select("household_key"),
            ]
        )
        retention_df = aggregate_coupon_windows(
            affected_visits_df, affected_df.select("household_key", "first_coupon_day")
        )
        run_concurrently(
            self.spark,
            lambda: self.households.write(
                households_df.filter("has_changed"), batch_id
            ),
            lambda: self.retention.write(retention_df, batch_id),
        )

    def result(self) -> DataFrame:
        return self.retention.read()

    def _touched_households(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Return the batch's households with their updated state, ``has_changed`` flag and day range in the batch."""
        existing_df = self.households.read(
            before=batch_id, where=build_bucket_predicate(batch_df, "household_key")
        )
        previous_state_df = prune_by_batch_keys(existing_df, batch_df, "household_key")
        state_expr = "struct(first_coupon_day, is_user, is_buyer)"
        return (
            batch_df.groupBy("household_key")
            .agg(
                F.min("day_no").alias("first_day"),
                F.max("day_no").alias("last_day"),
                F.expr("min(day_no) FILTER (WHERE is_purchase IS NULL) AS redeemed_on"),
                F.expr("count(coupon_upc) > 0 AS named_coupon"),
                F.expr("count(is_purchase) > 0 AS bought"),
            )
            .join(
                previous_state_df.selectExpr("household_key", f"{state_expr} AS known"),
                "household_key",
                "left",
            )
            .selectExpr(
                "*",
                "least(redeemed_on, known.first_coupon_day) AS first_coupon_day",
                "named_coupon OR known.is_user IS TRUE AS is_user",
                "bought OR known.is_buyer IS TRUE AS is_buyer",
            )
            .withColumn("has_changed", F.expr(f"NOT known <=> {state_expr}"))
        )
