"""Running purchase totals per household, kept in Spark's state store to avoid rescanning history in each batch."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.functions.arithmetic import sum_columns
from tillwise.operators.joins import union_by_name
from tillwise.operators.lines import with_amounts
from tillwise.operators.segmentation import METRICS, score_households
from tillwise.streaming.job import StreamJob


class HouseholdRfm(StreamJob):
    """Upserts household totals in each batch. RFM scores depend on all households, so they are computed on read."""

    uses_state_store = True

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.households = self.table(
            "households",
            """household_key bigint, first_purchase_day int, last_purchase_day int, frequency_baskets bigint,
            sales_cents bigint""",
            ["household_key"],
        )

    def transform(self, lines_df: DataFrame) -> DataFrame:
        # Streaming aggregations don't support distinct counts, so emit one row per basket when it is first seen.
        new_baskets_df = _deduplicate_within_batches(
            lines_df.select("household_key", "basket_id")
        ).dropDuplicates()
        return (
            union_by_name(
                [
                    with_amounts(lines_df).select(
                        "household_key", "day_no", "sales_cents"
                    ),
                    new_baskets_df,
                ]
            )
            .groupBy("household_key")
            .agg(
                F.min("day_no").alias("first_purchase_day"),
                F.max("day_no").alias("last_purchase_day"),
                F.count("basket_id").alias("frequency_baskets"),
                *sum_columns("sales_cents"),
            )
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.households.write(batch_df, batch_id)

    def result(self) -> DataFrame:
        return score_households(self.households.read()).select(
            "household_key",
            "first_purchase_day",
            "last_purchase_day",
            *METRICS,
            "rfm_score",
            "segment",
        )


def _deduplicate_within_batches(df: DataFrame) -> DataFrame:
    """Deduplicate each Arrow batch to limit skew, as streaming deduplication shuffles a row's duplicates to one task."""

    def deduplicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.schema.names, use_threads=False
            ).aggregate([]).to_batches()

    return df.mapInArrow(deduplicate, df.schema)
