"""Parallel reader for multiline CSV files, where quoted fields can contain line breaks.

Spark's built-in reader uses one task per multiline file, because a split can't tell whether it starts inside a quoted
field. This reader scans each split once and speculatively tracks both initial quote states, which converge quickly.
Chaining the splits' end states in file order resolves the actual states, and fragmented records are then reassembled.
Records that are complete under both states are batched into blocks and only expanded into rows when parsed.
"""

import itertools
import sys
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import csv
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tillwise.operators.joins import lookup
from tillwise.sources.storage import materialize

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_CSV_OPTIONS = {"escape": '"', "mode": "FAILFAST"}
_LINE_FEED, _RETURN = b"\n\r"
# Only a leading quote opens a quoted field, so the inch mark in 12" PIZZA is a literal.
_UNCLOSED_QUOTE_PATTERN = r'^(?:(?:"(?:[^"]|"")*")?(?:[^",][^,]*)?,)*"(?:[^"]|"")*$'
_BEFORE_SPLIT = -1
# Keep blocks small because Spark reads thousands of rows per batch.
_BLOCK_BYTES = 4096
# Parsing uses many times the input size in memory, so each batch is parsed in slices.
_SLICE_BYTES = 1 << 20

# A fragment is a run of lines that holds either complete records or part of one, for each initial state of its split:
# outside quotes (0) or inside (1). ``continues`` marks a continuation of a record, ``opened`` is that record's first
# line, and ``open`` means it extends past the fragment. Rows with a non-null ``file`` are split summaries instead.
_FRAGMENT_SCHEMA = pa.schema(
    {
        **dict.fromkeys(["split", "line", "opened_0", "opened_1"], pa.int64()),
        **dict.fromkeys(["open_0", "open_1", "continues_0", "continues_1"], pa.bool_()),
        **dict.fromkeys(["text", "line_end"], pa.binary()),
        "file": pa.string(),
        **dict.fromkeys(["split_start", "first_filled"], pa.int64()),
    }
)


def read_multiline_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV file or directory with headers into string columns, preserving line breaks within fields.

    Files are read eagerly and materialized to scratch storage. Blank lines are skipped. The job fails on a record
    with the wrong number of fields, mismatched headers across files, or an unterminated quoted field.
    """
    reader = spark.read.options(multiLine=True, **_CSV_OPTIONS)
    header = reader.csv(path).first().asDict()
    column_names = reader.csv(path, header=True).columns
    lines = spark.read.text(path, lineSep="\n").select(
        "_metadata.file_path",
        "_metadata.file_block_start",
        F.concat("value", F.lit("\n")).cast("binary"),
    )
    fragments = materialize(
        lines.mapInArrow(_split_into_fragments, from_arrow_schema(_FRAGMENT_SCHEMA))
    )
    splits = materialize(_resolve_split_states(fragments.where("file IS NOT NULL")))
    text_fragments = fragments.where("file IS NULL").drop("file", "split_start")
    records = _assemble_records(
        lookup(text_fragments, splits, "split", key_counts=splits)
    )

    fields = F.from_csv(
        "record", ", ".join(f"{name} string" for name in header), _CSV_OPTIONS
    )
    expected_header = F.struct(
        *(F.lit(name).cast("string") for name in header.values())
    )
    is_match = F.lower(fields.cast("string")) == F.lower(expected_header.cast("string"))
    header_check = F.assert_true(
        is_match,
        F.concat("file", F.lit(" has another header than the rest of its table")),
    )
    blocks = records.where(
        F.when(F.col("is_header"), header_check.isNotNull()).otherwise(True)
    )
    schema = pa.schema(dict.fromkeys(header, pa.binary()))
    rows = blocks.select(F.col("record").cast("binary")).mapInArrow(
        partial(_parse_record_blocks, schema), from_arrow_schema(schema)
    )
    return rows.select(*map(F.make_valid_utf8, header)).toDF(*column_names)


def _parse_record_blocks(
    schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Parse blocks of complete records into columns. Empty fields become null, as in Spark's reader."""

    def handle_invalid_row(row: csv.InvalidRow) -> str:
        return "error" if row.text.strip() else "skip"

    parse_options = csv.ParseOptions(
        newlines_in_values=True, invalid_row_handler=handle_invalid_row
    )
    convert_options = csv.ConvertOptions(
        column_types=schema, null_values=[""], strings_can_be_null=True
    )
    for blocks in _iter_block_slices(batches):
        text = b"\n".join([b"", *blocks, b""])
        read_options = csv.ReadOptions(
            column_names=schema.names, use_threads=False, block_size=len(text)
        )
        try:
            table = csv.read_csv(
                pa.py_buffer(text), read_options, parse_options, convert_options
            )
        except pa.ArrowInvalid as error:
            raise ValueError(f"[MALFORMED_CSV_RECORD] {error}") from error
        yield from table.to_batches()


def _iter_block_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[list[bytes]]:
    """Yield blocks in order, in slices that exceed ``_SLICE_BYTES`` by at most one block."""
    for batch in batches:
        end_offsets = np.cumsum(pc.binary_length(batch[0]).to_numpy(), dtype=np.int64)
        boundaries = np.flatnonzero(np.diff(end_offsets // _SLICE_BYTES)) + 1
        for start, end in itertools.pairwise([0, *boundaries, len(end_offsets)]):
            yield batch[0][start:end].to_pylist()


def _split_into_fragments(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def iter_chunks(
        batch: pa.RecordBatch,
    ) -> Iterator[tuple[tuple[str, int], pa.Scalar]]:
        files, starts, lines = batch.columns
        file_changed = pc.not_equal(files[:-1], files[1:]).to_numpy(
            zero_copy_only=False
        )
        first_rows = np.flatnonzero(
            np.append(True, file_changed | (np.diff(starts) != 0))
        )
        chunks = pc.binary_join(
            pa.ListArray.from_arrays(np.append(first_rows, len(lines)), lines), b""
        )
        return zip(
            zip(
                files.take(first_rows).to_pylist(), starts.take(first_rows).to_pylist()
            ),
            chunks,
        )

    by_split = itertools.groupby(
        itertools.chain.from_iterable(map(iter_chunks, batches)), lambda chunk: chunk[0]
    )
    for split_id, ((file, start), split_chunks) in enumerate(
        by_split, TaskContext.get().partitionId() << 32
    ):
        scanner = _SplitScanner(split_id)
        yield from (scanner.pieces(text.as_buffer()) for _, text in split_chunks)
        yield scanner.outcome(file, start)


class _SplitScanner:
    """Tracks quote state through one split. State arrays have one row per initial state (outside, inside)."""

    def __init__(self, number: int) -> None:
        self.number = number
        self.lines = 0
        self.first_filled = None
        self.is_open = np.array([[False], [True]])
        self.opened = np.full((2, 1), _BEFORE_SPLIT)

    def pieces(self, text: pa.Buffer) -> pa.RecordBatch:
        """Scan the split's next chunk of lines and return its fragments."""
        text_ends, line_ends = _find_line_ends(np.frombuffer(text, np.uint8))
        is_open = _compute_quote_states(
            _split_at_offsets(text, line_ends), self.is_open
        )
        line_numbers = self.lines + np.arange(len(line_ends))
        continues = np.hstack([self.is_open, is_open[:, :-1]])
        record_starts = np.maximum.accumulate(
            np.where(continues, self.opened, line_numbers), axis=1
        )
        self.lines, self.is_open, self.opened = (
            self.lines + len(line_numbers),
            is_open[:, -1:],
            record_starts[:, -1:],
        )

        end_idx = np.flatnonzero(np.append(~is_open[:, :-1].all(axis=0), True))
        may_be_header = np.zeros(len(end_idx), bool)
        is_non_empty = text_ends[end_idx] > np.append(0, line_ends[end_idx[:-1]])
        if self.first_filled is None and is_non_empty.any():
            may_be_header[is_non_empty.argmax()] = True
            self.first_filled = line_numbers[end_idx[is_non_empty.argmax()]]
        end_idx = end_idx[
            _is_fragment_end(
                continues[:, _get_start_indices(end_idx)],
                is_open[:, end_idx],
                may_be_header,
                line_ends[end_idx],
            )
        ]

        parts = _split_at_offsets(
            text, np.column_stack([text_ends[end_idx], line_ends[end_idx]]).ravel()
        )
        states = (
            *record_starts[:, end_idx],
            *is_open[:, end_idx],
            *continues[:, _get_start_indices(end_idx)],
        )
        return self._rows(
            line_numbers[end_idx], *states, text=parts[::2], line_end=parts[1::2]
        )

    def outcome(self, file: str, start: int) -> pa.RecordBatch:
        split_metadata = {
            "file": [file],
            "split_start": [start],
            "first_filled": [self.first_filled],
        }
        return self._rows(
            np.array([self.lines]), *self.opened, *self.is_open, **split_metadata
        )

    def _rows(
        self, lines: np.ndarray, *states: np.ndarray, **extra_columns
    ) -> pa.RecordBatch:
        columns = (
            dict(
                zip(
                    _FRAGMENT_SCHEMA.names,
                    [np.full(len(lines), self.number), lines, *states],
                )
            )
            | extra_columns
        )
        null_columns = {
            field.name: pa.nulls(len(lines), field.type)
            for field in _FRAGMENT_SCHEMA
            if field.name not in columns
        }
        return pa.record_batch(columns | null_columns, schema=_FRAGMENT_SCHEMA)


def _find_line_ends(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each line's end offset, first excluding and then including its terminator (LF, CR or CRLF)."""
    breaks = np.flatnonzero((data == _LINE_FEED) | (data == _RETURN))
    is_crlf = (
        (np.diff(breaks) == 1)
        & (data[breaks[:-1]] == _RETURN)
        & (data[breaks[1:]] == _LINE_FEED)
    )
    return breaks[~np.append(False, is_crlf)], breaks[~np.append(is_crlf, False)] + 1


def _get_start_indices(end_idx: np.ndarray) -> np.ndarray:
    return np.append(0, end_idx[:-1] + 1)


def _is_fragment_end(
    continues: np.ndarray,
    is_open: np.ndarray,
    is_standalone: np.ndarray,
    ends: np.ndarray,
) -> np.ndarray:
    """Flag the runs of lines that end a fragment: around partial records and standalone runs, or at a full block."""
    closes = (continues & ~is_open).any(axis=0)
    opens = (~continues & is_open).any(axis=0)
    is_block_full = np.diff(ends // _BLOCK_BYTES) > 0
    return np.append(
        (closes | is_standalone)[:-1] | (opens | is_standalone)[1:] | is_block_full,
        True,
    )


def _split_at_offsets(text: pa.Buffer, ends: np.ndarray) -> pa.Array:
    offsets = np.append(0, ends).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(), len(ends), [None, pa.py_buffer(offsets), text]
    )


def _compute_quote_states(lines: pa.Array, was_open: np.ndarray) -> np.ndarray:
    """Return whether a quoted field is open after each line, for each initial state.

    A line either resets the state (both input states give the same result), preserves it or toggles it. A field is
    therefore open if the last reset's result plus the number of toggles since then is odd.
    """
    has_quote = pc.match_substring(lines, '"').to_numpy(zero_copy_only=False)
    from_outside = np.zeros(len(lines), bool)
    from_inside = np.ones(len(lines), bool)
    quoted_lines = lines.filter(has_quote)
    from_outside[has_quote] = pc.match_substring_regex(
        quoted_lines, _UNCLOSED_QUOTE_PATTERN
    )
    from_inside[has_quote] = pc.match_substring_regex(
        pc.binary_join_element_wise(b'"', quoted_lines, b""), _UNCLOSED_QUOTE_PATTERN
    )

    is_reset = from_outside == from_inside
    toggles = np.cumsum(from_outside)
    toggles_before_reset = np.maximum.accumulate(
        np.where(is_reset, toggles - from_outside, 0)
    )
    return ((toggles - toggles_before_reset) % 2 == 1) ^ (
        was_open & ~np.logical_or.accumulate(is_reset)
    )


def _resolve_split_states(split_summaries: DataFrame) -> DataFrame:
    """Use toggle parity to resolve whether each split ``starts_inside`` quotes, and where the open record began."""
    file_window = Window.partitionBy("file").orderBy("split_start")
    reset_window = Window.partitionBy("file", "settled").orderBy("split_start")
    preceding_splits = file_window.rowsBetween(Window.unboundedPreceding, -1)
    is_closed = ~F.col("ends_inside") | F.lead("split").over(file_window).isNotNull()
    return (
        split_summaries.withColumn(
            "settled", F.count_if(F.expr("open_0 = open_1")).over(file_window)
        )
        .withColumn("ends_inside", F.count_if("open_0").over(reset_window) % 2 == 1)
        .withColumns(
            {
                "starts_inside": F.lag("ends_inside", default=False).over(file_window),
                "is_closed": is_closed,
            }
        )
        .withColumn(
            "carried",
            F.last(F.expr(_record_start_expr("NULL")), ignorenulls=True).over(
                preceding_splits
            ),
        )
        .withColumn(
            "header_line",
            F.when(
                F.count("first_filled").over(preceding_splits) == 0,
                F.col("first_filled"),
            ),
        )
        .where("assert_true(is_closed, file || ' ends inside a quoted field') IS NULL")
        .selectExpr(
            "split",
            "file",
            "split_start",
            "starts_inside",
            "carried",
            "header_line",
            "line AS count",
        )
    )


def _record_start_expr(before_split_expr: str) -> str:
    """Build a SQL expression for the split and line where a fragment's record starts."""
    start_line = "IF(starts_inside, opened_1, opened_0)"
    return f"IF({start_line} = {_BEFORE_SPLIT}, {before_split_expr}, array(split, {start_line}))"


def _assemble_records(pieces: DataFrame) -> DataFrame:
    """Reassemble fragments into ``file``, ``is_header`` and ``record`` (one record or a block, no final newline)."""
    flagged_fragments = pieces.selectExpr(
        "*",
        "line <=> header_line AS is_header",
        "IF(starts_inside, open_1, open_0) AS is_open",
        "is_open OR IF(starts_inside, continues_1, continues_0) AS is_cut",
    )
    reassembled_records = (
        flagged_fragments.where("is_cut")
        .withColumn("text", F.expr("string(IF(is_open, text || line_end, text))"))
        .groupBy("file", F.expr(_record_start_expr("carried")))
        .agg(
            F.bool_or("is_header").alias("is_header"),
            F.expr(
                "array_join(sort_array(collect_list((split_start, line, text))).text, '') AS record"
            ),
        )
    )
    complete_records = flagged_fragments.where("NOT is_cut").selectExpr(
        "file", "is_header", "string(text) AS record"
    )
    return complete_records.union(reassembled_records.select(*complete_records.columns))
