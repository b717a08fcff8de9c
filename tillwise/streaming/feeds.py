"""Streaming sources that watch a folder for new files or replay a table."""

import math
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.operators.joins import repartition_without_coalescing
from tillwise.sources import storage
from tillwise.sources.inputs import InputError
from tillwise.sources.schemas import INPUTS, as_ddl

# Spark ignores files older than maxFileAge (one week by default), measured from the newest file it has seen.
_MAX_FILE_AGE = "1000000d"
_DUPLICATES_PER_CHUNK = 100_000


def open_feed(
    spark: SparkSession, folder: str, table_name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream Parquet files from a folder using the table's declared schema, regardless of file age."""
    reader = spark.readStream.schema(as_ddl(INPUTS[table_name].columns))
    return reader.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge=_MAX_FILE_AGE
    ).parquet(str(folder))


def replay(
    df: DataFrame,
    table_name: str,
    folder: str,
    min_batches: int = 3,
    max_batch_rows: int = 200_000_000,
) -> DataFrame:
    """Replay an input table in size-limited micro-batches to backfill a streaming job.

    Rows are staged in ``folder`` so that a restarted job sees the same files. A rerun stages only newly added rows
    and raises ``InputError`` if any were removed or changed. Columns missing from ``df`` are read as null.
    """
    spark = df.sparkSession
    staged_glob = storage.join_path(folder, "rows-*")
    load_count = sum(
        name.startswith("rows-") for name in storage.list_names(spark, folder)
    )
    if load_count:
        df = _get_added_rows(
            df, spark.read.schema(df.schema).parquet(staged_glob), table_name
        )

    files_per_batch = spark.sparkContext.defaultParallelism
    row_count = df.count()
    if row_count or not load_count:
        rows_per_file = min(
            math.ceil(row_count / min_batches / files_per_batch),
            max_batch_rows // files_per_batch,
        )
        temp_path = storage.join_path(folder, f"unfinished-{uuid.uuid4().hex}")
        df.write.option("maxRecordsPerFile", max(rows_per_file, 1)).parquet(temp_path)
        storage.rename(
            spark, temp_path, storage.join_path(folder, f"rows-{load_count}")
        )
    return open_feed(spark, staged_glob, table_name, files_per_batch)


def _get_added_rows(df: DataFrame, staged_df: DataFrame, table_name: str) -> DataFrame:
    signed_df = df.withColumn("copies", F.lit(1)).union(
        staged_df.withColumn("copies", F.lit(-1))
    )
    count_deltas_df = storage.materialize(
        signed_df.groupBy(*df.columns)
        .agg(F.sum("copies").alias("copies"))
        .filter("copies != 0")
    )
    if not count_deltas_df.filter("copies < 0").isEmpty():
        raise InputError(
            f"{table_name} has lost or changed rows since it was replayed; use a new output folder"
        )
    # Generate each row's duplicates in chunks spread across tasks to avoid skew.
    chunks_df = count_deltas_df.withColumn(
        "run_start", F.expr(f"explode(sequence(1L, copies, {_DUPLICATES_PER_CHUNK}L))")
    )
    copy_index = F.expr(
        f"explode(sequence(run_start, least(run_start + {_DUPLICATES_PER_CHUNK - 1}, copies)))"
    )
    return (
        repartition_without_coalescing(chunks_df, *chunks_df.columns)
        .withColumn("copy_no", copy_index)
        .select(*df.columns)
    )
