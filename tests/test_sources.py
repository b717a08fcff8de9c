"""Tests for inputs, extracts, versioned tables, scratch storage and the CLI."""

import csv
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyarrow.csv import write_csv
from pyspark.sql import functions as F

from tests.support import (
    assert_matches_reference_query,
    assert_same_rows,
    make_purchase,
    write_tables,
)
from tillwise import cli
from tillwise.plans import baskets, coupons, evidence, segments
from tillwise.session import run_concurrently
from tillwise.sources import extracts, storage
from tillwise.sources.inputs import (
    COUPON_CODES,
    InputError,
    get_present_columns,
    read_input,
    read_inputs,
)
from tillwise.sources.schemas import ANALYSIS_INPUTS
from tillwise.sources.tables import VersionedTable


def read_csv_rows(published_dir, name: str) -> list[dict]:
    rows = []
    for part_file in sorted(
        max(published_dir.glob(f"builds/*/{name}")).glob("part-*.csv")
    ):
        with part_file.open(newline="", encoding="utf-8") as csv_file:
            rows += csv.DictReader(csv_file)
    return rows


def test_csv_columns_are_resolved_by_name_and_cast_to_schema(spark, tmp_path):
    (tmp_path / "transaction_data.csv").write_text(
        "\ufeffNOTE,DAY,household_key,BASKET_ID,PRODUCT_ID,QUANTITY,"
        "COUPON_MATCH_DISC,COUPON_DISC,RETAIL_DISC,SALES_VALUE\r\n"
        '"a, ""b""",3,1,2,NA,4,0,,-0.6,"1.39"\r\n',
        encoding="utf-8",
    )
    assert [
        tuple(row)
        for row in read_input(spark, str(tmp_path), "transaction_data").collect()
    ] == [(1, 2, 3, None, 4, Decimal("1.39"), Decimal("-0.60"), None, 0, None, None, 3)]


def test_packet_built_from_csv_matches_reference(spark, sample_dir, tmp_path):
    for name in ANALYSIS_INPUTS:
        write_csv(
            pq.read_table(f"{sample_dir}/{name}.parquet"), tmp_path / f"{name}.csv"
        )
    assert_matches_reference_query(
        evidence.evidence_packet(spark, str(tmp_path)), sample_dir, "evidence_packet"
    )


def test_input_errors_list_missing_tables_and_columns(spark, tmp_path):
    (tmp_path / "product.csv").write_text("product_id\n1\n")
    with pytest.raises(InputError, match="coupon, campaign_desc"):
        read_inputs(spark, str(tmp_path), "coupon", "product", "campaign_desc")
    with pytest.raises(InputError, match="department, commodity_desc"):
        read_input(spark, str(tmp_path), "product")

    (tmp_path / "coupon.csv").write_text("product_id,campaign\n1,1\n")
    assert get_present_columns(read_input(spark, str(tmp_path), "coupon")) == [
        "product_id",
        "campaign",
    ]
    with pytest.raises(InputError, match="coupon_upc"):
        read_input(spark, str(tmp_path), COUPON_CODES)


# These CSV rows are intentionally malformed.
@pytest.mark.parametrize(
    "broken, error",
    [
        ("3,3", "MALFORMED"),
        ("3,3,3,3,3,3", "MALFORMED"),
        ("NA,3,3,3,x", "has no household_key"),
    ],
)
def test_malformed_csv_row_fails_job(spark, tmp_path, broken, error):
    (tmp_path / "transaction_data.csv").write_text(
        f"household_key,basket_id,day,sales_value,note\n1,1,1,2.50,x\n{broken}\n"
    )
    with pytest.raises(Exception, match=error):
        segments.household_segments(spark, str(tmp_path))


def test_job_accepts_per_table_paths_and_requires_only_columns_it_uses(spark, tmp_path):
    (tmp_path / "tills.csv").write_text("basket_id,product_id\n1,1\n2,1\n")
    warehouse_dir = write_tables(tmp_path / "warehouse", product=[(1, "DAIRY", "MILK")])
    table_paths = {
        "transaction_data": f"{tmp_path}/tills.csv",
        "product": f"{warehouse_dir}/product.parquet",
    }
    assert_same_rows(baskets.top_items(spark, table_paths).collect(), [("MILK", 2)])
    with pytest.raises(
        InputError,
        match="transaction_data lacks required column.s.: household_key, day_no, sales_value$",
    ):
        segments.household_segments(spark, table_paths)


def test_extracts_round_trip_strings_and_nulls(spark, tmp_path):
    # Synthetic strings chosen to cover CSV edge cases.
    texts = [None, "", " ", " padded ", 'a,"b"', "two\nlines", "cr\r\nlf", "cr\r"]
    texts += ["back\\slash\\", "茶😀", "#1", "NA", '"']
    rows = [
        (*[text] * 4, 1, 2, 1e-6, 0.5, None, 1e9, *[text] * 3, 0.25, text)
        for text in texts
    ]
    df = spark.createDataFrame(rows, extracts.BASKET_AFFINITY.schema)
    assert_same_rows(
        extracts.publish_extract(df, extracts.BASKET_AFFINITY, str(tmp_path)).collect(),
        rows,
    )
    assert {row["item_a"] for row in read_csv_rows(tmp_path, "basket_affinity")} == set(
        texts
    ) - {None}


def test_extracts_are_sorted_with_headers_and_replaced_on_rerun(
    shuffling_spark, sample_dir, messy_dir, tmp_path
):
    for input_dir in (sample_dir, messy_dir):
        segments_df = coupons.coupon_dependency(
            shuffling_spark, input_dir, str(tmp_path)
        )
    num_households = sum(row.households for row in segments_df.collect())
    scores = read_csv_rows(tmp_path, "coupon_household_scores")
    sort_keys = [
        (
            row["coupon_user_flag"] != "true",
            -float(row["post_90d_incremental_vs_pre_90d"]),
            -float(row["total_sales"]),
            int(row["household_key"]),
        )
        for row in scores
    ]
    assert len(sort_keys) == num_households and sort_keys == sorted(sort_keys)
    assert set(extracts.STRATEGY_COUNTS.values()) < set(
        read_csv_rows(tmp_path, "coupon_dependency")[0]
    )


def test_versioned_table_upsert_replaces_all_rows_per_key_across_snapshots(
    spark, tmp_path
):
    table = VersionedTable(
        spark, str(tmp_path), "key int, value int", ["key"], "key % 2"
    )
    assert table.read().collect() == []
    expected, history = {}, []
    for version, upserts in enumerate(
        [{1: [1, 1], 2: [2]}, {2: [3, 4]}, {}, {1: [5]}, {1: [6], 3: [7]}, {3: [8]}]
    ):
        rows = [(key, value) for key, values in upserts.items() for value in values]
        table.write(spark.createDataFrame(rows, table.schema), version)
        expected |= upserts
        history.append(
            [(key, value) for key, values in expected.items() for value in values]
        )
        if version % 2:
            table.snapshot()
        assert table.latest_version() == version
    for version, rows in enumerate(history):
        assert_same_rows(table.read(before=version + 1).collect(), rows)


@pytest.mark.parametrize("key", [[], ["id"]])
def test_versioned_table_writes_do_not_rewrite_unchanged_rows(spark, tmp_path, key):
    table = VersionedTable(spark, str(tmp_path), "id bigint, batch int", key)
    table.write(spark.range(0, 50, numPartitions=1).withColumn("batch", F.lit(0)))
    for batch in range(1, 101):
        table.write(
            spark.range(0, 10, numPartitions=1).selectExpr(
                f"IF(id = 0, -{batch}, id) AS id", f"{batch} AS batch"
            )
        )
        if batch in (35, 100):
            versions = [
                pq.read_table(version_dir) for version_dir in tmp_path.glob("v*")
            ]
            assert sum(rows["batch"].to_pylist().count(0) for rows in versions) == 50
            assert sum(map(len, versions)) == 50 + 10 * batch
            assert table.read().count() == 50 + (batch if key else 10 * batch)
    table.snapshot()
    assert (
        table.read().count() == 50 + (100 if key else 1000)
        and len(table.read().inputFiles()) < 50
    )


def test_deleted_keys_stay_deleted_after_snapshot(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), "id bigint", ["id"])
    table.write(spark.range(20))
    table.write(spark.range(1, 5), removed=spark.range(1))
    table.snapshot()
    table.write(spark.range(1, 5))
    assert sorted(row.id for row in table.read().collect()) == list(range(1, 20))


def test_versioned_table_writes_are_atomic_and_idempotent(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), "id bigint")
    for version in (0, 0, 1, 1):
        table.write(spark.range(version, version + 1), version)
    with pytest.raises(Exception, match="stopped midway"):
        table.write(
            spark.range(100).select(
                F.expr("IF(id < 99, id, raise_error('stopped midway')) AS id")
            )
        )
    assert_same_rows(table.read().collect(), [(0,), (1,)])


def test_legacy_table_layout_raises_instead_of_reading_as_empty(spark, tmp_path):
    (tmp_path / "_v0-abc.1.0.0.added").touch()
    with pytest.raises(OSError, match="earlier release"):
        VersionedTable(spark, str(tmp_path), "id bigint").read()


def test_scratch_files_are_written_under_checkpoint_dir(spark):
    (scratch_file,) = storage.materialize(
        spark.range(0, 1, numPartitions=1)
    ).inputFiles()
    assert (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()[5:]
    ) in scratch_file


def test_scratch_context_cleans_up_only_its_own_files(spark):
    def write_scratch_file() -> str:
        return storage.materialize(spark.range(1)).inputFiles()[0]

    outer_file = write_scratch_file()
    with storage.own_scratch(spark):
        (inner_file,) = run_concurrently(spark, write_scratch_file)
    assert storage.exists(spark, outer_file) and not storage.exists(spark, inner_file)


def test_cli_runs_job_with_options(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    input_dir = write_tables(
        tmp_path / "input",
        transaction_data=[
            make_purchase(1, 1, 1, 1),
            make_purchase(1, 2, 1, 1),
            make_purchase(1, 2, 1, 2),
        ],
        product=[(1, "DAIRY", "MILK"), (2, "PANTRY", "JAM")],
    )
    cli.main(
        [
            "top_items",
            "--input-dir",
            input_dir,
            "--top-n-items",
            "1",
            "--result-dir",
            str(tmp_path / "result"),
        ]
    )
    assert [
        tuple(row) for row in spark.read.parquet(str(tmp_path / "result")).collect()
    ] == [("MILK", 2)]
    cli.main(
        [
            "top_items",
            "--input-dir",
            input_dir,
            "--table",
            f"product={input_dir}/product.parquet",
        ]
    )
    with pytest.raises(SystemExit, match="product"):
        cli.main(
            [
                "top_items",
                "--table",
                f"transaction_data={input_dir}/transaction_data.parquet",
            ]
        )
    with pytest.raises(SystemExit, match="transaction_data"):
        cli.main(["top_items", "--input-dir", str(tmp_path / "nowhere")])
    assert "rfm_segments" in cli.build_parser().format_help()
