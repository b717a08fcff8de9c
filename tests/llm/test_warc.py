import gzip
import hashlib

import duckdb
import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from tests.llm.support import generate_text
from tillwise.llm.jobs import ARCHIVED_PAGES_SQL, archived_pages
from tillwise.llm.warc import read_archives, write_archives


def make_pages_df(spark, rows):
    df = spark.createDataFrame(
        rows, "page_id long, url string, html string"
    ).repartition(2)
    return df.withColumns(
        {name: F.lit(name) for name in ("digest", "original", "refers_to")}
    )


def make_resource_record(block: bytes) -> bytes:
    return (
        b"WARC/1.0\r\nWARC-Type: resource\r\nContent-Length: %d\r\n\r\n%s\r\n\r\n"
        % (len(block), block)
    )


@pytest.mark.parametrize("compressed", [False, True])
def test_round_trip_with_revisits_and_edge_case_rows(
    shuffling_spark, tmp_path, compressed
):
    duplicate_html, small_html = "é" * 50, "x" * 99
    htmls = [
        generate_text(1, 30),
        duplicate_html,
        duplicate_html,
        small_html,
        small_html,
        None,
        "",
        generate_text(2, 30_000),
        make_resource_record(b"inner").decode() * 90,
    ]
    # The last page's URL simulates a header injection.
    rows = [
        (page_id, f"http://example.com/{page_id}", html)
        for page_id, html in enumerate(htmls)
    ]
    rows += [
        rows[2],
        (None, None, duplicate_html),
        (-1, "http://example.com/\r\nWARC-Type: revisit", htmls[0]),
    ]
    write_archives(make_pages_df(shuffling_spark, rows), str(tmp_path), compressed)
    records = read_archives(
        shuffling_spark, str(tmp_path), range_bytes=40_000
    ).collect()

    revisit_targets = {2: 1, 0: -1}
    expected = [
        (
            page_id,
            len(payload),
            hashlib.sha256(payload).hexdigest(),
            revisit_targets.get(page_id),
            None if page_id in revisit_targets else payload,
        )
        for page_id, payload in (
            (page_id, (html or "").encode()) for page_id, _, html in rows
        )
    ]
    actual = [
        (row.page_id, row.payload_bytes, row.payload_digest, row.refers_to, row.payload)
        for row in records
    ]
    assert sorted(actual, key=str) == sorted(expected, key=str)
    assert all(
        row.record_type == ("revisit" if row.page_id in revisit_targets else "response")
        for row in records
    )


@pytest.mark.parametrize("name", ["crawl.warc", "crawl.warc.gz"])
def test_ignores_records_nested_in_payloads(spark, tmp_path, name):
    def encode_record(block: bytes) -> bytes:
        return (
            gzip.compress(make_resource_record(block), compresslevel=0)
            if name.endswith(".gz")
            else make_resource_record(block)
        )

    # Nesting whole archives in payloads creates chains of valid candidate records that span several byte ranges.
    payloads = [encode_record(b"inner") * count for count in (0, 40, 1, 0, 25, 3)]
    (tmp_path / name).write_bytes(b"".join(map(encode_record, payloads)))
    records = (
        read_archives(spark, str(tmp_path), range_bytes=700).orderBy("offset").collect()
    )
    assert [row.payload for row in records] == payloads


def test_corrupt_archive_raises_instead_of_dropping_records(spark, tmp_path):
    record = make_resource_record(b"x" * 100)
    # Corrupt the second record exactly at the start of a byte range.
    (tmp_path / "crawl.warc").write_bytes(record + b"?" + record)
    with pytest.raises(
        PythonException, match=f"crawl.warc is damaged at byte {len(record)}"
    ):
        read_archives(spark, str(tmp_path), range_bytes=len(record)).collect()


def test_parses_folded_header_fields(spark, tmp_path):
    folded_headers = (
        b"WARC-Target-URI:\r\n http://example.com/a\r\nNote: one\r\n\ttwo\r\nWARC-Type"
    )
    (tmp_path / "crawl.warc").write_bytes(
        make_resource_record(b"x").replace(b"WARC-Type", folded_headers)
    )
    (row,) = read_archives(spark, str(tmp_path)).collect()
    assert (row.url, row.record_type, row.payload) == (
        "http://example.com/a",
        "resource",
        b"x",
    )


def test_reads_entire_range_that_decompresses_to_multiple_batches(spark, tmp_path):
    (tmp_path / "crawl.warc.gz").write_bytes(
        gzip.compress(make_resource_record(bytes(2**22))) * 9
    )
    assert (
        read_archives(spark, str(tmp_path)).select("payload_bytes").collect()
        == [(2**22,)] * 9
    )


def test_rejects_directory_with_missing_archives(spark, tmp_path):
    pages_df = make_pages_df(
        spark, [(page_id, None, f"page {page_id}") for page_id in range(20)]
    )
    write_archives(pages_df, str(tmp_path))
    (tmp_path / "part-000001.warc.gz").write_bytes(b"")
    with pytest.raises(FileNotFoundError, match="has lost part-000001.warc.gz"):
        read_archives(spark, str(tmp_path))


def test_rejects_directory_from_interrupted_write(spark, tmp_path):
    (tmp_path / "_manifest" / "_temporary").mkdir(parents=True)
    (tmp_path / "part-000000.warc").write_bytes(make_resource_record(b"x"))
    with pytest.raises(FileNotFoundError, match="not all written"):
        read_archives(spark, str(tmp_path))


def test_empty_input_round_trips_and_output_cannot_be_overwritten(spark, tmp_path):
    write_archives(make_pages_df(spark, []), str(tmp_path))
    assert read_archives(spark, str(tmp_path)).collect() == []
    with pytest.raises(FileExistsError):
        write_archives(make_pages_df(spark, []), str(tmp_path))


def test_job_matches_reference_sql(spark, sample_dir):
    connection = duckdb.connect()
    connection.read_parquet(f"{sample_dir}/pages.parquet").create_view("pages")
    expected = connection.sql(ARCHIVED_PAGES_SQL).fetchall()
    assert sorted(map(tuple, archived_pages(spark, sample_dir).collect())) == sorted(
        expected
    )


@pytest.mark.parametrize("keeps_size", [False, True])
def test_rejects_archive_truncated_at_record_boundary(spark, tmp_path, keeps_size):
    pages_df = make_pages_df(
        spark, [(page_id, None, f"page {page_id}") for page_id in range(100)]
    ).coalesce(1)
    write_archives(pages_df, str(tmp_path), compressed=False)
    (archive,) = tmp_path.glob("*.warc")
    original = archive.read_bytes()
    # Truncate the archive exactly at a record boundary.
    truncated = original[: original.index(b"WARC/1.", len(original) // 2)]
    archive.write_bytes(truncated.ljust(len(original) * keeps_size, b"\0"))
    with pytest.raises(OSError, match="was written with 100 records"):
        read_archives(spark, str(tmp_path), range_bytes=5000)
