"""Daily dashboard metrics with exact distinct counts. Late-arriving rows update the totals for their event day."""

from abc import abstractmethod
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.functions.arithmetic import from_cents, sum_columns
from tillwise.operators.campaigns import (
    MEMBER_KEY,
    deduplicate_campaigns,
    mailing_lists,
    get_promoted_products,
)
from tillwise.operators.joins import lookup, union_by_name
from tillwise.operators.lines import IS_LATE, LINE_KEYS, with_amounts, with_categories
from tillwise.sources.storage import materialize
from tillwise.streaming.job import StreamJob
from tillwise.streaming.landing import append_new_rows
from tillwise.streaming.parts import WEEK_PARTITION_EXPR, build_days_predicate


class _DailyAggregates(StreamJob):
    """Base class that aggregates line expressions into ``sums`` and ``distinct`` counts by day and ``group``."""

    group: tuple[str, str]
    sums: Mapping[str, str]
    distinct: Mapping[str, str]

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.key = ["day_no", self.group[0]]
        key_schema = f"day_no int, {' '.join(self.group)}"
        metrics_schema = ", ".join(
            f"{name} bigint" for name in (*self.sums, *self.distinct)
        )
        self.counted = self.table(
            "counted",
            f"{key_schema}, figure_no int, member bigint",
            partitioned_by=WEEK_PARTITION_EXPR,
        )
        self.days = self.table(
            "days",
            f"{key_schema}, {metrics_schema}",
            self.key,
            partitioned_by=WEEK_PARTITION_EXPR,
        )

    @abstractmethod
    def with_group(self, lines_df: DataFrame) -> DataFrame:
        """Add the grouping column, including each line once per group it belongs to."""

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        lines_df = self.with_group(batch_df)
        days_predicate = build_days_predicate(batch_df)
        members_df = lines_df.selectExpr(
            *self.key,
            f"posexplode(array({', '.join(self.distinct.values())})) AS (figure_no, member)",
        ).dropna(subset="member")
        count_deltas_df = append_new_rows(
            self.counted, members_df, batch_id, days_predicate, "member"
        ).selectExpr(
            *self.key,
            *(
                f"int(figure_no = {index}) AS {name}"
                for index, name in enumerate(self.distinct)
            ),
        )
        sum_deltas_df = lines_df.selectExpr(
            *self.key, *(f"{expr} AS {name}" for name, expr in self.sums.items())
        )
        previous_df = self.days.read(before=batch_id, where=days_predicate)
        updates_df = (
            union_by_name([previous_df, sum_deltas_df, count_deltas_df])
            .groupBy(*self.key)
            .agg(*sum_columns(*self.sums, *self.distinct))
        )
        self.days.write(updates_df, batch_id)


class DailySales(_DailyAggregates):
    """Tracks sales, deal sales and distinct household and basket counts by day and department."""

    group = ("department", "string")
    sums = {
        "sales_cents": "sales_cents",
        "deal_sales_cents": "deal_sales_cents",
        "late_lines": f"int({IS_LATE})",
    }
    distinct = {"households": "household_key", "baskets": "basket_id"}

    def __init__(self, spark: SparkSession, folder: str, products: DataFrame):
        super().__init__(spark, folder)
        self.products = products

    def transform(self, lines_df: DataFrame) -> DataFrame:
        return with_amounts(lines_df).select(
            *LINE_KEYS, "sales_cents", "deal_sales_cents", "load_day"
        )

    def with_group(self, lines_df: DataFrame) -> DataFrame:
        return with_categories(lines_df, self.products)

    def result(self) -> DataFrame:
        return self.days.read().select(
            *self.key,
            *self.distinct,
            from_cents("sales_cents").alias("total_sales"),
            from_cents("deal_sales_cents").alias("deal_sales"),
            "late_lines",
        )


class CampaignMonitor(_DailyAggregates):
    """Tracks treatment and control revenue from promoted products, and discount spend, by active campaign and day."""

    group = ("campaign", "bigint")
    sums = {
        "treatment_cents": "IF(exposed, sales_cents, 0)",
        "control_cents": "IF(exposed, 0, sales_cents)",
        "investment_cents": "IF(exposed, net_discount_cents, 0)",
    }
    distinct = {"treatment_buyers": "IF(exposed, household_key, NULL)"}

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        campaigns_df: DataFrame,
        mailings_df: DataFrame,
        coupons_df: DataFrame,
    ):
        super().__init__(spark, folder)
        # Materialize once to avoid repeating the deduplication in every batch.
        self.offers = materialize(
            get_promoted_products(coupons_df).join(
                deduplicate_campaigns(campaigns_df), "campaign"
            )
        )
        self.mailed = materialize(mailing_lists(mailings_df))

    def transform(self, lines_df: DataFrame) -> DataFrame:
        return with_amounts(lines_df).select(
            "household_key", "day_no", "product_id", "sales_cents", "net_discount_cents"
        )

    def with_group(self, lines_df: DataFrame) -> DataFrame:
        promoted_df = lookup(lines_df, self.offers, "product_id").filter(
            "day_no BETWEEN start_day AND end_day"
        )
        with_exposure_df = lookup(promoted_df, self.mailed, MEMBER_KEY, "left")
        # Control households contribute only to sums, so pre-aggregate them before the batch is read twice.
        return materialize(
            with_exposure_df.withColumn(
                "household_key", F.expr("IF(exposed, household_key, NULL)")
            )
            .groupBy(*self.key, "household_key", "exposed")
            .agg(*sum_columns("sales_cents", "net_discount_cents"))
        )

    def result(self) -> DataFrame:
        return self.days.read().select(
            "campaign",
            "day_no",
            from_cents("treatment_cents").alias("treatment_revenue"),
            from_cents("control_cents").alias("control_revenue"),
            "treatment_buyers",
            from_cents("investment_cents").alias("discount_investment"),
        )
