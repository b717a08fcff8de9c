"""Read delivered CSV files awaiting ingestion."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwise.functions.csv_text import split_lines
from tillwise.sources.inputs import InputError, Locations, Source, find_input
from tillwise.sources.storage import materialize

_LINES_PER_PART = 4096


def read_inbox(spark: SparkSession, source: Source) -> DataFrame:
    """Read delivered files from the ``source_files`` table, falling back to ``TABLE/*.csv`` in the input directory.

    Each row is a chunk of a file, with its ``lines`` and their offset, ``lines_before``. It also carries file-level
    metadata: ``file_id``, ``source_table``, ``file_name``, ``delivered_at``, ``size_bytes``, ``filled_lines`` (the
    non-empty line count), ``header`` (the first non-empty line) and ``header_line_no``.
    """
    if (source_files := find_input(spark, source, "source_files")) is not None:
        files = source_files.withColumns(
            {"lines": split_lines(F.col("csv_text")), "lines_before": F.lit(0)}
        )
        return _with_line_summary(
            files.withColumn(
                "size_bytes", F.expr("bigint(nvl(octet_length(csv_text), 0))")
            )
        )
    if (input_dir := Locations.of(source).folder) is None:
        raise InputError(
            "There is neither a source_files table nor a folder of delivered files"
        )
    return _read_raw_csv_files(spark, input_dir)


def _with_line_summary(chunks: DataFrame) -> DataFrame:
    """Add each chunk's candidate header, its position within the chunk, and the non-empty line count."""
    return (
        chunks.withColumn("filled", F.array_remove("lines", ""))
        .selectExpr(
            "* EXCEPT (filled)",
            "get(filled, 0) AS header",
            "bigint(size(filled)) AS filled_lines",
        )
        .withColumn("header_line_no", F.expr("array_position(lines, header)"))
    )


def _read_raw_csv_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read CSV files as chunks of lines, splitting large files across tasks.

    Files are identified by name and modification time, so a resent file counts as a new delivery.
    Zero-byte files are omitted, and a carriage return at the end of a file counts as a line terminator.
    """
    lines = spark.read.text(
        input_dir, lineSep="\n", pathGlobFilter="*.csv", recursiveFileLookup=True
    ).selectExpr(
        "url_decode(replace(substring_index(_metadata.file_path, '/', -2), '+', '%2B')) AS file_name",
        "xxhash64(file_name, _metadata.file_modification_time) AS file_id",
        "CAST(_metadata.file_modification_time AS TIMESTAMP_NTZ) AS delivered_at",
        "_metadata.file_size AS size_bytes",
        "_metadata.file_block_start AS split_start",
        "monotonically_increasing_id() AS place",
        r"regexp_replace(value, '\\r\\z', '') AS line",
    )
    chunk_key = ["file_id", "split_start", "part_no"]
    chunks = materialize(
        _with_line_summary(
            lines.withColumn("part_no", F.expr(f"place div {_LINES_PER_PART}"))
            .groupBy(*chunk_key, "file_name", "delivered_at", "size_bytes")
            .agg(F.expr("sort_array(collect_list(struct(place, line))).line AS lines"))
        )
    )
    file_window = Window.partitionBy("file_id")
    preceding_chunks = file_window.orderBy("split_start", "part_no").rowsBetween(
        Window.unboundedPreceding, -1
    )
    first_non_empty_line_no = F.col("lines_before") + F.col("header_line_no")
    chunk_metadata = (
        chunks.select(
            *chunk_key,
            "header",
            "header_line_no",
            "filled_lines",
            F.size("lines").alias("size"),
        )
        .withColumn(
            "lines_before",
            F.zeroifnull(F.sum("size").over(preceding_chunks)).cast("int"),
        )
        .select(
            *chunk_key,
            "lines_before",
            F.min_by("header", first_non_empty_line_no)
            .over(file_window)
            .alias("header"),
            F.min(first_non_empty_line_no).over(file_window).alias("header_line_no"),
            F.sum("filled_lines").over(file_window).alias("filled_lines"),
        )
    )
    enriched_chunks = chunks.drop("header", "header_line_no", "filled_lines").join(
        chunk_metadata, chunk_key
    )
    return enriched_chunks.withColumn(
        "source_table", F.substring_index("file_name", "/", 1)
    )
