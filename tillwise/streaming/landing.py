"""Ingest the purchase stream into a landing table, dropping duplicate lines sent by point-of-sale systems.

Deduplicating against the full history needs state as large as the data, so the landing table is used instead of
the state store. Duplicates share the original's day, so each batch reads only the days it contains.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.functions.arithmetic import total
from tillwise.operators.joins import (
    fits_broadcast,
    get_rows_per_task,
    union_by_name,
    compute_task_count,
)
from tillwise.sources.schemas import INPUTS, as_ddl
from tillwise.sources.storage import materialize
from tillwise.sources.tables import VersionedTable
from tillwise.streaming.job import StreamJob
from tillwise.streaming.parts import WEEK_PARTITION_EXPR, build_days_predicate

_LINE_COLUMNS = {
    name: data_type
    for name, data_type in INPUTS["transaction_data"].columns.items()
    if name != "load_day"
}


class TransactionLanding(StreamJob):
    """Appends the first occurrence of each line. Duplicates may differ in ``load_day`` and arrive in any later batch."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.lines = self.table(
            "lines", as_ddl(_LINE_COLUMNS), partitioned_by=WEEK_PARTITION_EXPR
        )

    def transform(self, lines_df: DataFrame) -> DataFrame:
        return lines_df.select(*_LINE_COLUMNS)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        append_new_rows(
            self.lines, batch_df, batch_id, build_days_predicate(batch_df), "basket_id"
        )

    def result(self) -> DataFrame:
        return self.lines.read()


def append_new_rows(
    table: VersionedTable,
    df: DataFrame,
    batch_id: int,
    days_predicate: str,
    selective_col: str,
) -> DataFrame:
    """Append and return the distinct rows not already stored within ``days_predicate``, using null-safe equality.

    ``selective_col`` must be a non-null column that, together with the day, distinguishes most rows. Existing rows are
    prefiltered on these two columns to reduce shuffle volume. A single range repartition by day then both co-locates
    duplicates and clusters the rows for writing.
    """
    spark = df.sparkSession
    key_cols = ["day_no", selective_col]
    existing_df = table.read(before=batch_id, where=days_predicate)
    key_counts_df = materialize(
        union_by_name(
            [
                df.select(*key_cols),
                existing_df.selectExpr(*key_cols, "true AS is_stored"),
            ]
        )
        .groupBy(*key_cols)
        .agg(
            F.count_if(F.isnull("is_stored")).alias("arrived"),
            F.count("is_stored").alias("held"),
        )
    )
    incoming_count, existing_count, overlap_count, max_rows_per_key = key_counts_df.agg(
        total("arrived"),
        total("held"),
        total("held", "arrived > 0"),
        F.zeroifnull(F.max("arrived")),
    ).first()
    if not overlap_count:
        existing_df = existing_df.limit(0)
        existing_count = 0
    elif fits_broadcast(
        shared_keys_df := materialize(
            key_counts_df.filter("arrived > 0 AND held > 0").select(
                F.hash(*key_cols).alias("key")
            )
        )
    ):
        existing_df = existing_df.join(
            F.broadcast(shared_keys_df),
            F.hash(*key_cols) == shared_keys_df["key"],
            "left_semi",
        )
        existing_count = overlap_count
    if max_rows_per_key > get_rows_per_task(spark):
        # A skewed key may consist entirely of identical rows, which range partitioning cannot split.
        df = df.distinct()
    new_rows_df = (
        union_by_name([df, existing_df.withColumn("is_stored", F.lit(True))])
        .repartitionByRange(
            compute_task_count(spark, incoming_count + existing_count),
            *key_cols,
            *df.drop(*key_cols).columns,
        )
        .groupBy(*df.columns)
        .agg(F.count("is_stored").alias("stored_copies"))
        .filter("stored_copies = 0")
    )
    return table.write(
        new_rows_df, batch_id, is_clustered=table.partitioned_by == WEEK_PARTITION_EXPR
    )
