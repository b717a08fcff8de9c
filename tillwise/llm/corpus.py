"""Shared helpers for the corpus operators: document keys, materialization, sharding and Arrow batching.

A document is identified by its ``doc_id`` together with a hash of its ``text``. Rows that match on both are one
document and get the same findings; rows that share only the id are different documents. Null ids sort last, and null
text is treated as empty.
"""

import math
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.sources.storage import join_path, materialize

DOCUMENT_KEY_COLUMNS = ["doc_key", "text_hash"]
TEXTS_PER_SLICE = 4096

_NULL_ID_SENTINEL = 2**63 - 1
_MEGABYTE = 2**20
_LARGEST_SHARD_MEGABYTES = 256
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(join_path(input_dir, f"{name}.parquet"))


def to_utf8_bytes(name: str = "text") -> Column:
    """Cast a text column to binary, treating null as empty."""
    return F.coalesce(name, F.lit("")).cast("binary").alias(name)


def doc_key() -> Column:
    """Return ``doc_id`` as a long, replacing null with the largest possible id."""
    return F.coalesce(F.col("doc_id").cast("long"), F.lit(_NULL_ID_SENTINEL))


def doc_key_to_id(key_col: str) -> Column:
    return F.nullif(F.col(key_col), F.lit(_NULL_ID_SENTINEL))


def document_key_exprs() -> list[Column]:
    """Return the expressions that derive ``DOCUMENT_KEY_COLUMNS`` from ``doc_id`` and ``text``."""
    return [doc_key().alias("doc_key"), F.xxhash64("text").alias("text_hash")]


def optimizer_barrier(value: Column) -> Column:
    """Wrap an expression so that the optimizer can't inline it into a filter or a lambda and recompute it."""
    return F.explode(F.array(value))


def join_findings(
    docs: DataFrame, findings: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join full-text rows to narrow per-document findings on ``DOCUMENT_KEY_COLUMNS``.

    Findings grow with the corpus, so they are never broadcast. A shuffle hash join avoids sorting the texts.
    """
    return docs.join(findings.hint("shuffle_hash"), DOCUMENT_KEY_COLUMNS, how)


def annotate(
    docs: DataFrame, findings: DataFrame, columns: Mapping[str, Column]
) -> DataFrame:
    """Add the given columns to every row of ``docs``, replacing existing columns of the same name.

    ``findings`` has at most one row per document key. The expressions can reference its columns, which are null for
    unmatched documents. The document's own columns are nested in the ``row`` struct to avoid name collisions.
    """
    joined = join_findings(
        docs.select(*document_key_exprs(), F.struct("*").alias("row")), findings, "left"
    )
    original_columns = {
        name.lower(): F.col("row")[name].alias(name) for name in docs.columns
    }
    return joined.select(
        *(
            original_columns
            | {name: column.alias(name) for name, column in columns.items()}
        ).values()
    )


def stored(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame in the shared scratch folder and clean up the shuffle files used to compute it."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def estimate_shard_count(docs: DataFrame) -> int:
    """Estimate the shard count from the total text size. Shard count and size both grow, up to 256 MB per shard."""
    megabytes = (docs.agg(F.sum(F.octet_length("text"))).first()[0] or 1) / _MEGABYTE
    return math.ceil(max(math.sqrt(megabytes), megabytes / _LARGEST_SHARD_MEGABYTES))


def iter_slices(
    texts: pa.Array, max_bytes: int = _MEGABYTE, max_rows: int = TEXTS_PER_SLICE
) -> Iterator[slice]:
    """Yield row slices of about ``max_bytes`` each to keep a kernel's arrays small. No text is split."""
    end_offsets = np.cumsum(
        pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64
    )
    start = 0
    while start < len(texts):
        stop = min(
            int(np.searchsorted(end_offsets, end_offsets[start] + max_bytes)),
            start + max_rows,
        )
        yield slice(start, stop)
        start = stop
    # Workers are reused across tasks, and Arrow's memory pool would otherwise retain its peak allocation.
    pa.default_memory_pool().release_unused()


def split_batches(
    batches: Iterator[pa.RecordBatch],
    max_bytes: int = _MEGABYTE,
    max_rows: int = TEXTS_PER_SLICE,
) -> Iterator[pa.RecordBatch]:
    """Split record batches into smaller ones by applying ``iter_slices`` to their ``text`` column."""
    for batch in batches:
        for row_slice in iter_slices(batch["text"], max_bytes, max_rows):
            yield batch[row_slice]
