"""Parquet outputs are replaced atomically, and reruns never delete or modify existing files."""

from pathlib import Path

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.plan_watch import scanned_files
from tests.support import assert_same_rows, make_purchase, write_tables
from tillwise.plans import segments
from tillwise.sources.builds import get_output_history, withdraw_build
from tillwise.sources.inputs import InputError
from tillwise.sources.outputs import (
    publish_partitions,
    publish_table,
    publish_tables,
    read_partitions,
    read_published,
)


def rows(spark, version: str, *days: int) -> DataFrame:
    day_col = F.explode(F.lit(list(days)).cast("array<int>"))
    return spark.range(1, numPartitions=1).select(
        day_col.alias("day"), F.lit(version).alias("version")
    )


def inject_failure(df: DataFrame) -> DataFrame:
    return df.filter("assert_true(day < 3, 'stopped') IS NULL")


def publish_days(df: DataFrame, output_dir: Path, *days: int) -> None:
    publish_partitions(df, str(output_dir), "history", "day", days)


def read_history(spark, output_dir: Path) -> list[tuple]:
    return sorted(
        map(tuple, read_partitions(spark, str(output_dir), "history").collect())
    )


def snapshot_files(directory: Path) -> dict[Path, bytes]:
    return {path: path.read_bytes() for path in directory.rglob("*") if path.is_file()}


def test_rerun_replaces_table_without_affecting_existing_readers_or_files(
    spark, tmp_path
):
    publish_table(rows(spark, "old", 1, 2), str(tmp_path), "lists", partition_by="day")
    old_df = read_published(spark, str(tmp_path), "lists")
    files_before = snapshot_files(tmp_path)
    new_df = publish_table(
        rows(spark, "new", 2), str(tmp_path), "lists", partition_by="day"
    )
    assert (
        read_published(spark, str(tmp_path), "lists").collect()
        == new_df.collect()
        == [(2, "new")]
    )
    assert_same_rows(old_df.collect(), [(1, "old"), (2, "old")])
    assert snapshot_files(tmp_path).items() > files_before.items()


def test_multi_table_publish_is_atomic(spark, tmp_path):
    publish_tables(
        spark,
        str(tmp_path),
        findings=rows(spark, "old", 1),
        views=rows(spark, "old", 1),
    )
    with pytest.raises(Exception, match="stopped"):
        publish_tables(
            spark,
            str(tmp_path),
            findings=rows(spark, "new", 1),
            views=inject_failure(rows(spark, "new", 3)),
        )
    for name in ("findings", "views"):
        assert read_published(spark, str(tmp_path), name).collect() == [(1, "old")]


@pytest.mark.parametrize("partition_by", [None, "day"])
def test_empty_table_preserves_schema(spark, tmp_path, partition_by):
    publish_table(rows(spark, "none"), str(tmp_path), "lists", partition_by)
    df = read_published(spark, str(tmp_path), "lists")
    assert df.dtypes == [("day", "int"), ("version", "string")] and df.isEmpty()


def test_each_partition_is_read_from_its_latest_complete_build(spark, tmp_path):
    publish_days(rows(spark, "old", -1, 1, 2), tmp_path, -1, 1, 2)
    publish_days(rows(spark, "new", 2, 3), tmp_path, 1, 2, 3)
    with pytest.raises(Exception, match="stopped"):
        publish_days(inject_failure(rows(spark, "stopped", 2, 3)), tmp_path, 2, 3)
    assert read_history(spark, tmp_path) == [(-1, "old"), (2, "new"), (3, "new")]

    statuses = {
        (build_no, name): status
        for build_no, name, status, *_ in get_output_history(spark, str(tmp_path))
    }
    assert [statuses[1, f"history/day={day}"] for day in (-1, 1, 2)] == [
        "current",
        "superseded",
        "superseded",
    ]
    withdraw_build(spark, str(tmp_path), 2)
    assert read_history(spark, tmp_path) == [(-1, "old"), (1, "old"), (2, "old")]
    single_day_df = read_partitions(spark, str(tmp_path), "history").filter("day = 2")
    assert {file.parent.name for file in scanned_files(single_day_df)} == {"day=2"}


def test_unversioned_partitioned_table_is_treated_as_oldest_version(spark, tmp_path):
    with pytest.raises(InputError, match="has no history"):
        read_history(spark, tmp_path)
    rows(spark, "plain", 1, 2).write.parquet(
        str(tmp_path / "history"), partitionBy="day"
    )
    publish_days(rows(spark, "new", 2), tmp_path, 2)
    assert read_history(spark, tmp_path) == [(1, "plain"), (2, "new")]


def test_partition_with_missing_file_raises_instead_of_falling_back(spark, tmp_path):
    for version in ("old", "new"):
        publish_days(rows(spark, version, 1), tmp_path, 1)
    max(tmp_path.glob("builds/*/history/day=1/part-*")).unlink()
    with pytest.raises(InputError, match="no longer holds history/day=1"):
        read_history(spark, tmp_path)


def test_snapshot_is_empty_after_correction_removes_its_purchases(spark, tmp_path):
    output_dir = str(tmp_path / "output")
    for version, first_day in enumerate([5, 15]):
        input_dir = write_tables(
            tmp_path / f"input{version}",
            transaction_data=[make_purchase(1, 1, first_day)],
        )
        segments.rfm_snapshots(spark, input_dir, output_dir, [10, 20])
    assert [
        row.as_of_day
        for row in read_partitions(spark, output_dir, "rfm_history").collect()
    ] == [20]
