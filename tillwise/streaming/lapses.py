"""Winback alerts for households that stop buying.

Each household's purchase history is sessionized into spells: runs of purchase days with no lapse between them. New
days, even late-arriving ones, can only add, extend or merge spells, so a batch never rereads earlier purchases. Each
lapse after a spell produces an alert. Spell end days are also stored, to find newly lapsed households without a full
scan of the spells table.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwise.functions.arithmetic import from_cents, sum_columns
from tillwise.operators.households import aggregate_daily_totals
from tillwise.operators.joins import union_by_name
from tillwise.operators.lines import with_amounts
from tillwise.session import run_concurrently
from tillwise.sources.storage import materialize
from tillwise.streaming.job import StreamJob
from tillwise.streaming.parts import (
    WEEK_PARTITION_EXPR,
    bucket_partition_expr,
    build_bucket_predicate,
    build_day_range_predicate,
)

LAPSE_DAYS = 90
_ALERT_KEYS = ["household_key", "last_purchase_day"]


class LapseAlerts(StreamJob):
    """Track alerts: ``raised`` on inactivity, ``closed`` on a new purchase, ``withdrawn`` if invalidated by late data."""

    def __init__(self, spark: SparkSession, folder: str, lapse_days: int = LAPSE_DAYS):
        super().__init__(spark, folder)
        self.lapse_days = lapse_days
        self.spells = self.table(
            "spells",
            "household_key bigint, first_day int, last_day int, sales_cents bigint",
            ["household_key"],
            bucket_partition_expr("household_key"),
        )
        self.spell_ends = self.table(
            "spell_ends",
            "household_key bigint, day_no int",
            partitioned_by=WEEK_PARTITION_EXPR,
        )
        self.clock = self.table("clock", "today int")
        self.alerts = self.table(
            "alerts",
            "household_key bigint, last_purchase_day int, return_day int, sales_to_date double, status string",
            _ALERT_KEYS,
        )

    def transform(self, lines: DataFrame) -> DataFrame:
        return with_amounts(lines).select("household_key", "day_no", "sales_cents")

    def apply(self, batch: DataFrame, batch_no: int) -> None:
        daily_totals, (previous_max_day,) = run_concurrently(
            self.spark,
            lambda: materialize(aggregate_daily_totals(batch, "sales_cents")),
            self.clock.read(before=batch_no).selectExpr("max(today)").first,
        )
        (batch_max_day,) = daily_totals.selectExpr("max(day_no)").first()
        if batch_max_day is None:
            return
        previous_max_day = (
            batch_max_day if previous_max_day is None else previous_max_day
        )
        current_max_day = max(previous_max_day, batch_max_day)

        # Only households in this batch and those that just crossed the lapse threshold can change.
        newly_lapsed_predicate = build_day_range_predicate(
            previous_max_day - self.lapse_days + 1, current_max_day - self.lapse_days
        )
        lapse_candidates = self.spell_ends.read(
            before=batch_no, where=newly_lapsed_predicate
        )
        affected_households = union_by_name(
            df.select("household_key") for df in (daily_totals, lapse_candidates)
        ).distinct()
        stored_spells = self.spells.read(
            before=batch_no,
            where=build_bucket_predicate(affected_households, "household_key"),
        )
        old_spells = materialize(
            stored_spells.join(affected_households, "household_key", "left_semi")
        )
        single_day_spells = daily_totals.selectExpr(
            "household_key", "day_no AS first_day", "day_no AS last_day", "sales_cents"
        )
        new_spells = self.spells.write(
            self._merged(old_spells.unionByName(single_day_spells)), batch_no
        )

        alert_values_expr = "struct(return_day, sales_to_date)"
        changed_alerts = (
            self._alerts(new_spells, current_max_day)
            .withColumn("status", F.expr("IF(return_day IS NULL, 'raised', 'closed')"))
            .join(
                self._alerts(old_spells, previous_max_day).selectExpr(
                    *_ALERT_KEYS, f"{alert_values_expr} AS stored"
                ),
                _ALERT_KEYS,
                "full",
            )
            .filter(f"NOT stored <=> {alert_values_expr}")
        )
        active_spell_ends = new_spells.selectExpr(
            "household_key", "last_day AS day_no"
        ).filter(f"day_no > {current_max_day - self.lapse_days}")
        run_concurrently(
            self.spark,
            lambda: self.alerts.write(
                changed_alerts.fillna("withdrawn", ["status"]), batch_no
            ),
            lambda: self.spell_ends.write(
                active_spell_ends.join(
                    daily_totals, active_spell_ends.columns, "left_semi"
                ),
                batch_no,
            ),
            lambda: self.clock.replace(
                self.spark.range(1, numPartitions=1).selectExpr(
                    f"{current_max_day} AS today"
                ),
                batch_no,
            ),
        )

    def result(self) -> DataFrame:
        return (
            self.alerts.read()
            .filter("status != 'withdrawn'")
            .selectExpr(
                *_ALERT_KEYS,
                f"last_purchase_day + {self.lapse_days} AS alert_day",
                "return_day",
                "sales_to_date",
            )
        )

    def _merged(self, spells: DataFrame) -> DataFrame:
        household_window = Window.partitionBy("household_key").orderBy(
            "first_day", "last_day"
        )
        max_preceding_day = F.max("last_day").over(
            household_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        return (
            spells.withColumn(
                "follows_lapse",
                F.col("first_day") - self.lapse_days > max_preceding_day,
            )
            .withColumn("spell_no", F.count_if("follows_lapse").over(household_window))
            .groupBy("household_key", "spell_no")
            .agg(
                F.min("first_day").alias("first_day"),
                F.max("last_day").alias("last_day"),
                *sum_columns("sales_cents"),
            )
        )

    def _alerts(self, spells: DataFrame, as_of_day: int) -> DataFrame:
        household_window = Window.partitionBy("household_key").orderBy("first_day")
        return spells.select(
            "household_key",
            F.col("last_day").alias("last_purchase_day"),
            F.lead("first_day").over(household_window).alias("return_day"),
            from_cents(F.sum("sales_cents").over(household_window)).alias(
                "sales_to_date"
            ),
        ).filter(F.col("last_purchase_day") <= as_of_day - self.lapse_days)
