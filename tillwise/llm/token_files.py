"""Read and write token ids as ORC files, in document order.

``ids/`` has one file per shard and one row per document. ORC stores the ids with integer run-length encoding, in
stripes that can be read in parallel. Row indexes and Bloom filters on ``doc_id`` let a filtered read skip files,
stripes and row groups. ``shards/`` holds each shard's global token offset; it is written last, so its absence
indicates an incomplete write.
"""

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwise.llm.corpus import (
    doc_key,
    estimate_shard_count,
    iter_slices,
    to_utf8_bytes,
)
from tillwise.llm.tokens import TokenEncoder, unpack_token_ids
from tillwise.operators.joins import lookup
from tillwise.sources.storage import join_path

_IDS_SCHEMA = "doc_id long, shard int, shard_offset long, n_tokens long, ids array<int>"
_SHARDS_SCHEMA = "shard int, documents long, shard_start long"
_ORC_OPTIONS = {
    "compression": "zstd",
    "orc.write.format": "0.12",
    "orc.create.index": "true",
    "orc.row.index.stride": "1000",
    "orc.bloom.filter.columns": "doc_id",
    "orc.bloom.filter.fpp": "0.01",
    # Rows are large, so the writer must check the stripe size more often than the default.
    "orc.rows.between.memory.checks": "1000",
}


def write_token_files(
    docs: DataFrame,
    output_dir: str,
    tokenizer_path: str,
    eos_id: int,
    shards: int | None = None,
    stripe_bytes: int = 2**24,
) -> None:
    """Tokenize each row's full ``text``, append ``eos_id``, and write the token ids to a new ``output_dir``.

    Rows are written in ascending ``doc_id`` order, nulls last. A null or empty text yields only the EOS token.
    Duplicates are preserved; rows that share an id are ordered by a hash of their text. Other columns are ignored,
    and an empty input produces a readable, empty dataset.

    If ``shards`` is not set and the input partitions have disjoint ``doc_id`` ranges, each partition is written as a
    shard without a shuffle.
    """

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens_written = 0
        for batch in TokenEncoder(tokenizer_path, eos_id).encode_batches(batches):
            for rows in iter_slices(batch["ids"]):
                ids = unpack_token_ids(batch["ids"][rows])
                offsets = tokens_written + ids.offsets.to_numpy().astype(np.int64)
                yield pa.record_batch(
                    [
                        batch["doc_id"][rows],
                        batch["shard"][rows],
                        offsets[:-1],
                        np.diff(offsets),
                        ids,
                    ],
                    ["doc_id", "shard", "shard_offset", "n_tokens", "ids"],
                )
                tokens_written = offsets[-1]

    def write_shards(partitioned_df: DataFrame, mode: str) -> DataFrame:
        sorted_df = partitioned_df.sortWithinPartitions(*sort_keys).withColumn(
            "shard", F.spark_partition_id()
        )
        writer = sorted_df.mapInArrow(encode_partition, _IDS_SCHEMA).write.options(
            **_ORC_OPTIONS
        )
        writer.option("orc.stripe.size", stripe_bytes).orc(
            join_path(output_dir, "ids"), mode
        )
        return _summarize_shards(_read_ids(docs.sparkSession, output_dir))

    sort_keys = [F.asc_nulls_last("doc_id"), F.xxhash64("text")]
    texts = docs.select(F.col("doc_id").cast("long"), to_utf8_bytes())
    partition_stats = _summarize_shards(
        texts.select(
            "doc_id", F.spark_partition_id().alias("shard"), F.lit(0).alias("n_tokens")
        )
    )
    shard_stats = (
        write_shards(texts, "error")
        if shards is None and _are_disjoint(partition_stats)
        else None
    )
    # Spark may partition a derived DataFrame differently on each evaluation, so recheck the written shards.
    if shard_stats is None or not _are_disjoint(shard_stats):
        # Range-partition before tokenizing, because sampling the range boundaries evaluates the input a second time.
        repartitioned_df = texts.repartitionByRange(
            shards or estimate_shard_count(docs), *sort_keys
        )
        shard_stats = write_shards(
            repartitioned_df, "error" if shard_stats is None else "overwrite"
        )
    shard_stats.drop("overlaps").write.orc(join_path(output_dir, "shards"))


def read_token_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` (its global token offset), ``n_tokens`` and ``ids``.

    Filters on ``doc_id`` are pushed down to the ORC indexes.
    """
    shards = spark.read.schema(_SHARDS_SCHEMA).orc(join_path(input_dir, "shards"))
    doc_counts = shards.selectExpr("shard", "documents AS count")
    joined_df = lookup(
        _read_ids(spark, input_dir),
        shards.select("shard", "shard_start"),
        "shard",
        key_counts=doc_counts,
    )
    return joined_df.selectExpr(
        "doc_id", "shard_start + shard_offset AS start", "n_tokens", "ids"
    )


def ids_crc32(ids: Column | str) -> Column:
    """Compute the unsigned CRC-32 of an array of token ids, serialized as little-endian uint32."""

    def compute_checksums(id_lists: pa.Array) -> pa.Array:
        values = id_lists.values.to_numpy().astype("<i4", copy=False)
        offsets = id_lists.offsets.to_pylist()
        return pa.array(
            [zlib.crc32(values[start:end]) for start, end in zip(offsets, offsets[1:])],
            pa.int64(),
        )

    return F.arrow_udf(compute_checksums, "long")(ids)


def _read_ids(spark: SparkSession, input_dir: str) -> DataFrame:
    return spark.read.schema(_IDS_SCHEMA).orc(join_path(input_dir, "ids"))


def _summarize_shards(df: DataFrame) -> DataFrame:
    """Compute each shard's key range, size and global token offset, and whether it ``overlaps`` a preceding shard."""
    preceding_shards = Window.orderBy("first_key", "last_key", "shard").rowsBetween(
        Window.unboundedPreceding, -1
    )
    return (
        df.groupBy("shard")
        .agg(
            F.min(doc_key()).alias("first_key"),
            F.max(doc_key()).alias("last_key"),
            F.count("*").alias("documents"),
            F.sum("n_tokens").alias("shard_tokens"),
        )
        .withColumn(
            "shard_start", F.zeroifnull(F.sum("shard_tokens").over(preceding_shards))
        )
        .withColumn(
            "overlaps", F.max("last_key").over(preceding_shards) >= F.col("first_key")
        )
    )


def _are_disjoint(shards: DataFrame) -> bool:
    return shards.filter("overlaps").isEmpty()
