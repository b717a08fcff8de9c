"""Tests for reading multiline CSV across byte-range splits, validated against Python's csv module."""

import csv
import gzip
import io
import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_matches_reference_query,
    assert_same_rows,
    read_table_rows,
)
from tillwise import cli
from tillwise.plans import reports
from tillwise.sources import csv_records
from tillwise.sources.csv_records import read_multiline_csv
from tillwise.sources.inputs import read_input
from tillwise.sources.storage import materialize


@pytest.fixture
def splitting_spark(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "97")
    session.conf.set("spark.sql.files.maxPartitionNum", "8")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


def generate_edge_case_csv(seed: int, line_ending: str, num_records: int = 300) -> str:
    """Generate synthetic CSV text with edge cases, including fields that look like complete records."""
    rng = random.Random(seed)

    def make_field() -> str:
        if rng.random() < 0.4:
            return rng.choice(
                ["", "plain", '12" pizza', " padded ", 'a""b', "茶😀", "#1", "back\\"]
            )
        parts = [
            "\n",
            "\n\n",
            "\r\n",
            ",",
            '""',
            '""""',
            '\n1,""a"",b\n',
            "id,a,b",
            "é",
            "\n".join("x" * 90),
        ]
        return '"' + "".join(rng.choices(parts, k=rng.randrange(5))) + '"'

    records = [
        f"{i},{make_field()},{make_field()}{line_ending * rng.choice([1, 1, 1, 3])}"
        for i in range(num_records)
    ]
    return "".join(
        [
            line_ending * 120 * (seed % 2),
            'id,"a\nA",b',
            line_ending,
            *records,
            'last,has,"no\nline end"',
        ]
    )


def parse_csv_records(text: str) -> list[list[str | None]]:
    records = [record for record in csv.reader(io.StringIO(text, newline="")) if record]
    return [[field or None for field in record] for record in records[1:]]


def read_records_with_spark(spark, path) -> list[list[str | None]]:
    return [
        [field or None for field in row]
        for row in read_multiline_csv(spark, str(path)).collect()
    ]


@pytest.mark.parametrize(
    "split_bytes, batch_lines", [(53, 10_000), (397, 10_000), (3000, 7)]
)
def test_reads_records_across_split_boundaries(
    splitting_spark, tmp_path, split_bytes, batch_lines
):
    splitting_spark.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    splitting_spark.conf.set(
        "spark.sql.execution.arrow.maxRecordsPerBatch", batch_lines
    )
    texts = [
        generate_edge_case_csv(seed, line_ending)
        for seed, line_ending in enumerate(["\n", "\n", "\r\n", "\r\n"])
    ]
    for i, text in enumerate(texts):
        (tmp_path / f"{i}.csv").write_bytes(("﻿" * (i == 2) + text).encode())
    texts.append(generate_edge_case_csv(4, "\r", 20))
    (tmp_path / "packed.csv.gz").write_bytes(gzip.compress(texts[-1].encode()))
    (tmp_path / "only a header.csv").write_text('ID,"a\nA",b')
    (tmp_path / "empty.csv").touch()
    expected = [record for text in texts for record in parse_csv_records(text)]
    assert_same_rows(read_records_with_spark(splitting_spark, tmp_path), expected)


def test_large_file_is_read_in_parallel_and_matches_spark_csv_reader(
    spark, sample_dir, tmp_path
):
    with (tmp_path / "questions.csv").open("w", newline="", encoding="utf-8") as file:
        writer = csv.DictWriter(
            file, ["question", "asked_at", "question_id"], lineterminator="\n"
        )
        writer.writeheader()
        writer.writerows(read_table_rows(sample_dir, "questions"))
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "8k")

    questions_df = read_input(session, str(tmp_path), "questions")
    partition_counts = questions_df.groupBy(F.spark_partition_id()).count().collect()
    assert (
        len(partition_counts) >= 8
        and max(row["count"] for row in partition_counts) < questions_df.count() / 4
    )
    single_task_df = spark.read.csv(
        str(tmp_path), header=True, multiLine=True, escape='"'
    )
    assert_same_rows(
        read_records_with_spark(session, tmp_path), single_task_df.collect()
    )
    assert_matches_reference_query(
        reports.question_routing(session, str(tmp_path)), sample_dir, "question_routing"
    )


@pytest.mark.parametrize("note", ["no quote anywhere", '"two\nlines"'])
def test_records_are_materialized_in_blocks_regardless_of_quote_state_convergence(
    spark, tmp_path, monkeypatch, note
):
    text = "id,note\n" + "".join(f"{i},{note}\n" for i in range(20_000))
    (tmp_path / "notes.csv").write_text(text)
    session, materialized_dfs = spark.newSession(), []
    session.conf.set("spark.sql.files.maxPartitionBytes", "50001")

    def materialize_spy(df):
        materialized_dfs.append(materialize(df))
        return materialized_dfs[-1]

    monkeypatch.setattr(csv_records, "materialize", materialize_spy)
    assert_same_rows(
        read_records_with_spark(session, tmp_path), parse_csv_records(text)
    )
    assert sum(df.count() for df in materialized_dfs) < 200


def test_skips_blank_lines_and_decodes_bom_and_invalid_utf8_like_spark(spark, tmp_path):
    # Synthetic input with a byte order mark inside the data and an invalid UTF-8 byte.
    (tmp_path / "odd.csv").write_bytes(
        b'a,b\n\xef\xbb\xbfmark,""\n   \n\ncaf\xe9,"NA\n"\n'
    )
    rows = read_multiline_csv(spark, str(tmp_path)).collect()
    assert_same_rows(rows, [("\ufeffmark", None), ("caf\ufffd", "NA\n")])


# These files are intentionally malformed.
@pytest.mark.parametrize(
    "broken, error",
    [
        ('id,text\n1,"never\nclosed\n2,b\n', "b.csv ends inside a quoted field"),
        ('id,text\n1,"two\nlines",extra\n', "MALFORMED"),
        ("id,text\n1\n", "MALFORMED"),
        ("text,id\na,1\n", "has another header"),
    ],
)
def test_malformed_file_fails_job(splitting_spark, tmp_path, broken, error):
    (tmp_path / "a.csv").write_text("id,text\n" + "1,fine\n" * 50)
    (tmp_path / "b.csv").write_text(broken)
    with pytest.raises(Exception, match=error):
        read_multiline_csv(splitting_spark, str(tmp_path)).select("id").collect()


def test_multiline_option_applies_to_any_table(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    (tmp_path / "coupon_redempt.csv").write_text(
        'household_key,note,day,coupon_upc,campaign\n1,"torn,\nkept",3,7,1\n'
    )
    result_dir = str(tmp_path / "result")
    cli.main(
        [
            "redemption_profile",
            f"--input-dir={tmp_path}",
            "--multiline=coupon_redempt",
            f"--result-dir={result_dir}",
        ]
    )
    assert_same_rows(spark.read.parquet(result_dir).collect(), [(1, 3, 3, 1, 1)])


def test_large_batch_is_parsed_in_bounded_chunks(monkeypatch):
    notes = [b"%d\n" % i * 1000 for i in range(2000)]
    records = [b'%d,"%s"' % entry for entry in enumerate(notes)]
    original_read_csv = csv_records.csv.read_csv
    chunk_sizes = []

    def read_csv_spy(chunk, *options):
        chunk_sizes.append(len(chunk))
        return original_read_csv(chunk, *options)

    monkeypatch.setattr(csv_records.csv, "read_csv", read_csv_spy)
    schema = pa.schema({"number": pa.binary(), "note": pa.binary()})
    parsed = pa.Table.from_batches(
        csv_records._parse_record_blocks(schema, [pa.record_batch({"record": records})])
    )
    assert parsed["note"].to_pylist() == notes
    assert sum(chunk_sizes) > 8_000_000 and max(chunk_sizes) < 1_100_000
