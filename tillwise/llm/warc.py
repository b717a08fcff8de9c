"""Write web pages to WARC archives, and read archives in parallel by byte range.

Tasks access the archives through ``pyarrow.fs``, so the folder must be on a shared mount, HDFS, S3 or GCS.
"""

import contextlib
import hashlib
import io
import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tillwise.llm.corpus import stored, to_utf8_bytes
from tillwise.llm.warc_records import (
    BLANK_LINE,
    GZIP_MAGIC,
    PLAIN_MAGIC,
    MalformedRecordError,
    format_record,
    read_record,
    skip_record,
)
from tillwise.operators.joins import lookup
from tillwise.sources.storage import (
    join_path,
    exists,
    get_qualified_uri,
    is_complete,
    list_names,
    writer_with_success_marker,
)

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_MANIFEST = "_manifest"
_MANIFEST_SCHEMA = "file string, records long, bytes long"
_PAGES_PER_BATCH = 256
_PAYLOAD_BYTES_PER_BATCH = 2**24
_RANGES_PER_TASK = 64
_READ_BUFFER_BYTES = 2**20
_LINKS_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "target": pa.int64(),
        "hops": pa.int64(),
    }
)
_RECORDS_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "record_type": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "refers_to": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)


def write_archives(
    pages: DataFrame,
    folder: str,
    compressed: bool = True,
    min_revisit_bytes: int = 100,
    captured_at: datetime | None = None,
) -> None:
    """Write one record per row of ``page_id``, ``url`` and ``html`` to archives in a new or empty ``folder``.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id becomes a response
    record and the others become revisit records. Each task writes one archive to a temporary file and renames it on
    completion, so task retries are idempotent. ``_manifest`` lists the archives and is written last.

    A null html is written as an empty payload, a null url is omitted, and whitespace and control characters in a url
    are percent-encoded. A page without an id is always a response, and no record refers to it. Duplicate rows each get
    a record. Other columns are ignored, and an empty input produces a folder that reads back as empty.
    """
    spark = pages.sparkSession
    if list_names(spark, folder):
        raise FileExistsError(
            f"{folder} is not empty; its files would be read along with the new archives."
        )
    uri = get_qualified_uri(spark, folder)
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_archive(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, directory = _resolve_filesystem(uri)
        file_name = f"part-{TaskContext.get().partitionId():06}.warc" + (
            ".gz" if compressed else ""
        )
        temp_path = f"{directory}/_{uuid.uuid4().hex}"
        record_count = 0
        with fs.open_output_stream(temp_path, compression=None) as archive:
            for batch in batches:
                record_count += len(batch)
                for chunk_start in range(0, len(batch), _PAGES_PER_BATCH):
                    chunk = batch.slice(chunk_start, _PAGES_PER_BATCH).to_pylist()
                    archive.write(
                        b"".join(
                            _format_page_record(page, date, compressed)
                            for page in chunk
                        )
                    )
            file_bytes = archive.tell()
        fs.move(temp_path, f"{directory}/{file_name}")
        yield pa.record_batch(
            {"file": [file_name], "records": [record_count], "bytes": [file_bytes]}
        )

    hashed_pages = pages.select(
        F.col("page_id").cast("long"),
        F.make_valid_utf8("url").alias("url"),
        to_utf8_bytes("html"),
    ).withColumn("digest", F.sha2("html", 256))
    canonical_pages = stored(
        hashed_pages.where(F.octet_length("html") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.count("*").alias("count"), F.min("page_id").alias("original"))
        .where("count > 1")
    )
    records = lookup(
        hashed_pages,
        canonical_pages.drop("count"),
        "digest",
        "left",
        key_counts=canonical_pages,
    ).selectExpr(
        "page_id",
        "url",
        "html",
        "digest",
        "IF(page_id != original, original, NULL) AS refers_to",
    )
    writer_with_success_marker(
        records.mapInArrow(write_archive, _MANIFEST_SCHEMA)
    ).parquet(join_path(folder, _MANIFEST))


def read_archives(
    spark: SparkSession, folder: str, range_bytes: int = 2**21
) -> DataFrame:
    """Read all records from the ``.warc`` and ``.warc.gz`` files in a folder, regardless of file size.

    Each row has the record's ``file``, ``offset``, ``record_type``, ``url`` and ``payload`` (without HTTP headers),
    plus ``payload_bytes`` and the SHA-256 ``payload_digest``. A revisit record has no payload, so its size and digest
    come from its headers. ``page_id`` and ``refers_to`` are null unless ``write_archives`` wrote the record.

    A task can't tell whether magic bytes in its range start a record or occur inside a payload, so for each candidate
    offset it emits where the chain of successors exits the range. Pointer jumping then keeps only the offsets
    reachable from the start of the file. A corrupt or truncated archive raises an error giving the location. So does
    an incomplete ``write_archives`` output, or an archive whose record count or size doesn't match the manifest.
    """
    uri = get_qualified_uri(spark, folder)

    def scan_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for byte_range in batch.to_pylist():
                yield pa.RecordBatch.from_pylist(
                    list(_scan_candidate_links(uri, **byte_range)), _LINKS_SCHEMA
                )

    def read_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for byte_range in batch.to_pylist():
                yield from _batch_records(_read_records(uri, **byte_range))

    listing = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.{warc,warc.gz}")
        .load(folder)
    )
    files = listing.selectExpr(
        "substring_index(path, '/', -1) AS file", "length AS file_bytes"
    ).where("file_bytes > 0")
    manifest = _read_manifest(spark, folder)
    if missing := manifest.join(files, "file", "left_anti").first():
        raise FileNotFoundError(f"{folder} has lost {missing.file}.")
    range_count = F.ceil(F.col("file_bytes") / range_bytes)
    total_ranges, max_ranges_per_file = files.agg(
        F.zeroifnull(F.sum(range_count)), F.max(range_count)
    ).first()
    num_partitions = max(
        total_ranges // _RANGES_PER_TASK,
        min(total_ranges, 2 * spark.sparkContext.defaultParallelism),
        1,
    )
    range_end = F.expr(
        f"least((start div {range_bytes} + 1) * {range_bytes}, file_bytes)"
    ).alias("end")

    ranges = files.withColumn(
        "start", F.expr(f"explode(sequence(0L, file_bytes - 1, {range_bytes}L))")
    )
    links = (
        ranges.select("*", range_end)
        .repartition(num_partitions)
        .mapInArrow(scan_ranges, from_arrow_schema(_LINKS_SCHEMA))
    )
    links = stored(links)
    reachable_offsets = _find_reachable_offsets(
        files.selectExpr("file", "0L AS offset"),
        links.drop("hops"),
        max_ranges_per_file or 1,
    )
    record_counts = (
        reachable_offsets.join(links, ["file", "offset"])
        .groupBy("file")
        .agg(F.sum("hops").alias("found"))
    )
    reconciliation = (
        manifest.join(files, "file").join(record_counts, "file", "left").fillna(0)
    )
    if mismatch := reconciliation.where(
        "found != records OR file_bytes != bytes"
    ).first():
        raise OSError(
            f"{mismatch.file} was written with {mismatch.records} records in {mismatch.bytes} bytes,"
            f" but {mismatch.found} can be reached in its {mismatch.file_bytes} bytes."
        )
    valid_starts = (
        reachable_offsets.withColumnRenamed("offset", "start")
        .join(files, "file")
        .where("start < file_bytes")
    )
    return (
        valid_starts.select("file", "start", range_end)
        .repartition(num_partitions)
        .mapInArrow(read_ranges, from_arrow_schema(_RECORDS_SCHEMA))
    )


def _read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read the manifest of expected archives. Folders written by other tools have none, so the result is empty."""
    manifest_path = join_path(folder, _MANIFEST)
    if not exists(spark, manifest_path):
        return spark.createDataFrame([], _MANIFEST_SCHEMA).limit(0)
    if not is_complete(spark, manifest_path):
        raise FileNotFoundError(f"The archives in {folder} were not all written.")
    return (
        spark.read.schema(_MANIFEST_SCHEMA)
        .parquet(join_path(manifest_path, "*.parquet"))
        .where("records > 0")
    )


def _find_reachable_offsets(
    starts: DataFrame, links: DataFrame, max_chain_length: int
) -> DataFrame:
    """Find the offsets reachable from ``starts`` by pointer jumping, doubling the distance covered each iteration."""
    join_keys = ["file", "offset"]
    candidate_offsets = (
        links.selectExpr("file", "target AS offset").union(starts).distinct()
    )
    reachable = starts
    links = links.join(candidate_offsets, join_keys, "left_semi")
    for _ in range((max_chain_length - 1).bit_length()):
        links = stored(links)
        reachable = stored(
            reachable.union(reachable.join(links, join_keys).select("file", "target"))
        )
        next_links = links.selectExpr("file", "offset AS target", "target AS beyond")
        links = links.join(next_links, ["file", "target"]).selectExpr(
            *join_keys, "beyond AS target"
        )
    return reachable


def _scan_candidate_links(
    uri: str, file: str, file_bytes: int, start: int, end: int
) -> Iterator[dict]:
    """Yield a link and hop count from each candidate record in the range to its first successor at or after ``end``."""
    compressed = file.endswith(".gz")
    magic = GZIP_MAGIC if compressed else PLAIN_MAGIC
    successors, targets = {}, {}
    with _open_archive(uri, file, start) as archive:
        for match in re.finditer(
            re.escape(magic), archive.read(end - start + len(magic) - 1)
        ):
            offset = archive.seek(start + match.start())
            with contextlib.suppress(MalformedRecordError):
                skip_record(archive, compressed, file_bytes)
                successors[offset] = archive.tell()
    for offset, successor in reversed(successors.items()):
        if successor >= end or successor in targets:
            target, hops = targets.get(successor, (successor, 0))
            targets[offset] = target, hops + 1
            yield {"file": file, "offset": offset, "target": target, "hops": hops + 1}


def _read_records(uri: str, file: str, start: int, end: int) -> Iterator[dict]:
    with _open_archive(uri, file, start) as archive:
        while (offset := archive.tell()) < end:
            try:
                fields, block = read_record(archive, file.endswith(".gz"))
            except MalformedRecordError as error:
                raise ValueError(
                    f"{file} is damaged at byte {offset}: {error}."
                ) from None
            yield {"file": file, "offset": offset, **_parse_record(fields, block)}


def _batch_records(records: Iterator[dict]) -> Iterator[pa.RecordBatch]:
    """Group records into size-bounded batches, since a compressed range can expand to 1000x its size."""
    batch, batch_bytes = [], 0
    for record in records:
        batch.append(record)
        batch_bytes += len(record.get("payload", b""))
        if batch_bytes >= _PAYLOAD_BYTES_PER_BATCH:
            yield pa.RecordBatch.from_pylist(batch, _RECORDS_SCHEMA)
            batch, batch_bytes = [], 0
    if batch:
        yield pa.RecordBatch.from_pylist(batch, _RECORDS_SCHEMA)


def _parse_record(fields: dict[str, str], block: bytes) -> dict:
    http_header, payload = b"", block
    if fields.get("content-type", "").startswith("application/http"):
        http_header, _, payload = block.partition(BLANK_LINE)
    ids = {
        "page_id": fields.get("page-id"),
        "refers_to": fields.get("refers-to-page-id"),
    }
    row = {name: int(value) for name, value in ids.items() if value}
    row |= {
        "record_type": fields.get("warc-type"),
        "url": fields.get("warc-target-uri"),
    }
    if row["record_type"] != "revisit":
        return row | {
            "payload": payload,
            "payload_bytes": len(payload),
            "payload_digest": hashlib.sha256(payload).hexdigest(),
        }
    content_length_match = re.search(rb"(?im)^content-length: *(\d+)", http_header)
    algorithm, _, digest = fields.get("warc-payload-digest", "").partition(":")
    return row | {
        "payload_bytes": content_length_match and int(content_length_match[1]),
        "payload_digest": digest if algorithm == "sha256" else None,
    }


def _format_page_record(page: dict, date: str, compressed: bool) -> bytes:
    def build_record_id(page_id: int | None) -> str:
        name = f"{page['url'] if page_id is None else page_id}/{page['digest']}"
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"

    is_revisit = page["refers_to"] is not None
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": build_record_id(page["page_id"]),
        "WARC-Date": date,
        "WARC-Target-URI": page["url"]
        and re.sub(r"[\s\x00-\x1f\x7f]", lambda match: quote(match[0]), page["url"]),
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "Content-Type": "application/http;msgtype=response",
        "Page-ID": page["page_id"],
    }
    http_header = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
        % len(page["html"])
    )
    if not is_revisit:
        return format_record(
            fields, http_header + BLANK_LINE + page["html"], compressed
        )
    fields |= {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": build_record_id(page["refers_to"]),
        "Refers-To-Page-ID": page["refers_to"],
    }
    return format_record(fields, http_header + BLANK_LINE, compressed)


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(re.sub("^s3a:", "s3:", uri))


def _open_archive(uri: str, file: str, offset: int) -> BinaryIO:
    fs, directory = _resolve_filesystem(uri)
    archive = io.BufferedReader(
        fs.open_input_file(f"{directory}/{file}"), _READ_BUFFER_BYTES
    )
    archive.seek(offset)
    return archive
