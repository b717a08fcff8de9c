"""Deduplicate runs of lines across the corpus with content-defined chunking, using only Spark SQL functions."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.llm.corpus import (
    DOCUMENT_KEY_COLUMNS,
    annotate,
    document_key_exprs,
    join_findings,
    optimizer_barrier,
    stored,
)
from tillwise.operators.joins import lookup

_OCCURRENCE_COLUMNS = [*DOCUMENT_KEY_COLUMNS, "first", "end"]


def remove_repeated_chunks(docs: DataFrame, chunk_lines: int = 2) -> DataFrame:
    """Remove duplicate chunks from each row's ``text`` and add a ``removed_lines`` count.

    Text is split on line feeds. A rolling hash is computed over each window of ``chunk_lines`` line hashes. A window
    becomes a chunk if its hash is the minimum of ``chunk_lines`` consecutive ones (winnowing), or if it is at either
    end of the document. Chunks therefore cover every line, and a run of lines is chunked the same way wherever it
    appears. Blank lines are neither counted nor compared, and are kept or removed with the preceding line.

    Hashes only identify candidates, which are also extended over their neighbouring lines. Among byte-identical
    candidates, the first by id and line number is kept. A duplicate run of at least ``2 * chunk_lines - 1`` lines
    always contains a chunk, so it is removed entirely. A run of ``chunk_lines`` usually is, and shorter runs are kept.

    Null, empty and single-line texts are unchanged. Duplicate rows count as one document, so they aren't deduplicated
    against each other, and null ids sort last. Other columns pass through, except one named ``removed_lines``. Empty
    input gives an empty result.
    """
    chunks = stored(_chunks(docs, chunk_lines))
    duplicate_digests = stored(chunks.groupBy("digest").count().filter("count > 1"))
    candidates = (
        lookup(
            chunks,
            duplicate_digests.select("digest"),
            "digest",
            "left_semi",
            key_counts=duplicate_digests,
        )
        .selectExpr(
            *DOCUMENT_KEY_COLUMNS,
            f"explode(sequence(start - {chunk_lines - 1}, start + {chunk_lines - 1})) AS start",
        )
        .groupBy(*DOCUMENT_KEY_COLUMNS)
        .agg(F.collect_set("start").alias("starts"))
    )
    contents = stored(
        _extract_chunk_contents(
            join_findings(docs.select(*document_key_exprs(), "text"), candidates),
            chunk_lines,
        )
    )
    # A candidate with unique content is the first occurrence in its own group, so it is kept.
    first_occurrences = (
        contents.groupBy("content")
        .agg(F.min(F.struct(*_OCCURRENCE_COLUMNS)).alias("kept"))
        .select("kept.*")
    )
    removals = stored(
        _group_chunks_by_document(
            contents.select(*_OCCURRENCE_COLUMNS)
            .distinct()
            .join(first_occurrences, _OCCURRENCE_COLUMNS, "left_anti")
        )
    )

    # Retained lines lie between the end of one removed chunk and the first line of the next.
    gaps = F.arrays_zip(
        F.array_prepend("chunks.end", 0).alias("first"),
        F.array_append("chunks.first", F.lit(None).cast("int")).alias("end"),
    )
    removed_lines = F.aggregate(
        F.zip_with(
            "chunks",
            "gaps",
            lambda chunk, gap: chunk.end - F.greatest(chunk.first, gap.first),
        ),
        F.lit(0),
        lambda total, lines: total + F.zeroifnull(lines),
    )
    deduplicated_text = F.transform(
        F.array(F.split("row.text", "\n")), _join_retained_lines
    )[0]
    text = F.when(F.col("chunks").isNull(), F.col("row.text")).otherwise(
        deduplicated_text
    )
    return annotate(
        docs,
        removals.withColumn("gaps", gaps),
        {"text": text, "removed_lines": F.zeroifnull(removed_lines)},
    )


def _with_lines(texts: DataFrame) -> DataFrame:
    """Replace ``text`` with its ``lines`` and with ``filled``, the indices of the non-blank lines."""
    line_indices = F.sequence(F.lit(0), F.size("lines") - 1)
    lines_df = texts.withColumn("lines", optimizer_barrier(F.split("text", "\n"))).drop(
        "text"
    )
    return lines_df.withColumn(
        "filled",
        optimizer_barrier(
            F.filter(line_indices, lambda index: F.get("lines", index).rlike(r"\S"))
        ),
    )


def _chunks(docs: DataFrame, chunk_lines: int) -> DataFrame:
    """Return each chunk's ``start`` index among the non-blank lines, and its ``digest``."""

    def rolling_hash(start: Column) -> Column:
        window = (
            _rotate_left(F.get("hashes", start + offset), offset)
            for offset in range(chunk_lines)
        )
        return reduce(lambda left, right: left.bitwiseXOR(right), window)

    def find_min_hash_index(_: Column, start: Column) -> Column:
        window_hashes = F.slice("rolling", start + 1, chunk_lines)
        return (
            start
            + F.array_position(window_hashes, F.array_min(window_hashes)).cast("int")
            - 1
        )

    def build_chunk(start: Column) -> Column:
        return F.struct(start.alias("start"), F.get("rolling", start).alias("digest"))

    starts = F.array_union(
        F.array(F.lit(0)), F.transform("rolling", find_min_hash_index)
    )
    return (
        _with_lines(docs.select(*document_key_exprs(), "text"))
        .filter(F.size("filled") >= chunk_lines)
        .withColumn(
            "hashes",
            optimizer_barrier(
                F.transform("filled", lambda index: F.xxhash64(F.get("lines", index)))
            ),
        )
        .withColumn(
            "rolling",
            optimizer_barrier(
                F.transform(
                    F.sequence(F.lit(0), F.size("hashes") - chunk_lines), rolling_hash
                )
            ),
        )
        .select(*DOCUMENT_KEY_COLUMNS, F.inline(F.transform(starts, build_chunk)))
    )


def _extract_chunk_contents(candidates: DataFrame, chunk_lines: int) -> DataFrame:
    """Return the ``first`` line, exclusive ``end`` line and ``content`` of the chunk at each of a text's ``starts``."""

    def extract_chunk(start: Column) -> Column:
        lines = (
            F.get("lines", F.get("filled", start + offset))
            for offset in range(chunk_lines)
        )
        return F.struct(
            F.get("filled", start).alias("first"),
            F.coalesce(F.get("filled", start + chunk_lines), F.size("lines")).alias(
                "end"
            ),
            F.concat_ws("\n", *lines).cast("binary").alias("content"),
        )

    valid_starts = F.filter(
        "starts", lambda start: start.between(0, F.size("filled") - chunk_lines)
    )
    return _with_lines(candidates).select(
        *DOCUMENT_KEY_COLUMNS, F.inline(F.transform(valid_starts, extract_chunk))
    )


def _rotate_left(value: Column, bits: int) -> Column:
    return F.shiftleft(value, bits).bitwiseOR(F.shiftrightunsigned(value, 64 - bits))


def _join_retained_lines(lines: Column) -> Column:
    def slice_gap(gap: Column) -> Column:
        return F.slice(
            lines,
            gap.first + 1,
            F.greatest(F.coalesce(gap.end, F.size(lines)) - gap.first, F.lit(0)),
        )

    return F.array_join(F.flatten(F.transform("gaps", slice_gap)), "\n")


def _group_chunks_by_document(occurrences: DataFrame) -> DataFrame:
    return occurrences.groupBy(*DOCUMENT_KEY_COLUMNS).agg(
        F.sort_array(F.collect_set(F.struct("first", "end"))).alias("chunks")
    )
