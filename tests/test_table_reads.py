"""Tests for reading a versioned table whose change set is too large to broadcast."""

from pyspark.sql import functions as F

from tests.support import session_with_tasks
from tillwise.sources.tables import VersionedTable


def test_merge_on_read_parallelism_scales_with_table_size(spark, tmp_path):
    table_args = (str(tmp_path), "id bigint, amount bigint", ["id"])
    table = VersionedTable(spark, *table_args)
    table.write(spark.range(3000).selectExpr("id", "1 AS amount"))
    table.write(
        spark.range(0, 3000, 3).selectExpr("id", "2 AS amount"),
        removed=spark.range(1, 2),
    )

    merged_df = VersionedTable(
        session_with_tasks(spark, tmp_path, 20), *table_args
    ).read()
    rows = merged_df.withColumn("task", F.spark_partition_id()).toPandas()
    expected = [(key, 1 if key % 3 else 2) for key in range(3000) if key != 1]
    assert sorted(zip(rows["id"], rows["amount"])) == expected
    assert rows["task"].value_counts().max() < 250
