"""Publish Parquet results as builds. Reruns replace them atomically, and interrupted runs leave them unchanged."""

import json
from collections.abc import Iterable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillwise.operators.joins import union_by_name
from tillwise.session import run_concurrently
from tillwise.sources import storage
from tillwise.sources.builds import (
    get_current_build_dir,
    get_current_partitions,
    new_build,
)

# Partitioned tables need a schema file: data files omit the partition column, and an empty table has no data files.
_SCHEMA_FILE = "_schema.json"


def publish_table(
    frame: DataFrame, output_dir: str | None, name: str, partition_by: str | None = None
) -> DataFrame:
    """Overwrite a table and read it back. With ``partition_by``, write one partition directory per value."""
    with new_build(frame.sparkSession, output_dir) as build:
        return _write_and_read_back(frame, storage.join_path(build, name), partition_by)


def publish_tables(
    spark: SparkSession, output_dir: str | None, **tables: DataFrame
) -> list[DataFrame]:
    """Atomically overwrite a group of related tables and read them back."""
    with new_build(spark, output_dir) as build:
        return run_concurrently(
            spark,
            *(
                partial(
                    _write_and_read_back, tables[name], storage.join_path(build, name)
                )
                for name in tables
            ),
        )


def publish_partitions(
    frame: DataFrame,
    output_dir: str | None,
    name: str,
    column: str,
    values: Iterable[int],
) -> None:
    """Atomically overwrite the partitions where ``column`` is in ``values``, preserving all others.

    A listed partition with no rows in ``frame`` becomes empty. Other partitions are neither read nor copied.
    """
    with new_build(frame.sparkSession, output_dir, by_partition=[name]) as build:
        _write_and_read_back(frame, storage.join_path(build, name), column)
        for value in values:
            storage.make_folder(
                frame.sparkSession, storage.join_path(build, name, f"{column}={value}")
            )


def get_published_path(spark: SparkSession, published_dir: str, name: str) -> str:
    """Return the path of a table's current full snapshot. Its files are immutable and unaffected by later builds."""
    return storage.join_path(get_current_build_dir(spark, published_dir, [name]), name)


def read_published(spark: SparkSession, published_dir: str, name: str) -> DataFrame:
    """Read the current version of a table published as a full snapshot."""
    return _read(spark, get_published_path(spark, published_dir, name))


def read_partitions(spark: SparkSession, published_dir: str, name: str) -> DataFrame:
    """Read the current version of every partition of a table. Supports partition pruning."""
    return union_by_name(
        _read(
            spark,
            storage.join_path(build, name),
            [storage.join_path(build, partition) for partition in partitions],
        )
        for build, partitions in get_current_partitions(
            spark, published_dir, name
        ).items()
    )


def _write_and_read_back(
    frame: DataFrame, path: str, partition_by: str | None = None
) -> DataFrame:
    frame.write.parquet(path, partitionBy=partition_by)
    if partition_by:
        storage.write_text(
            frame.sparkSession,
            storage.join_path(path, _SCHEMA_FILE),
            frame.schema.json(),
        )
    return (
        frame.sparkSession.read.schema(frame.schema)
        .parquet(path)
        .select(*frame.columns)
    )


def _read(
    spark: SparkSession, path: str, partition_paths: Sequence[str] = ()
) -> DataFrame:
    reader = spark.read.option("basePath", path)
    paths = partition_paths or [path]
    if not storage.exists(spark, storage.join_path(path, _SCHEMA_FILE)):
        return reader.parquet(*paths)
    schema = StructType.fromJson(
        json.loads(storage.read_text(spark, storage.join_path(path, _SCHEMA_FILE)))
    )
    return reader.schema(schema).parquet(*paths).select(*schema.names)
