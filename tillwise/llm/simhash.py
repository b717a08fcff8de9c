"""SimHash near-duplicate detection, using covering locality-sensitive hashing (LSH) to avoid false negatives."""

import itertools
import random
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.llm.buckets import find_candidate_buckets, find_verified_components
from tillwise.llm.corpus import (
    DOCUMENT_KEY_COLUMNS,
    doc_key_to_id,
    document_key_exprs,
    join_findings,
    split_batches,
    stored,
    to_utf8_bytes,
)
from tillwise.operators.joins import lookup

_BITS = 64
_HASH_SEED = 42
_SHINGLES_PER_BATCH = 2**15


def compute_simhash(text: bytes, shingle_words: int) -> int:
    """Return the SimHash fingerprint as a signed integer: the bits set in over half of the XXH64 shingle hashes.

    Words are split on ASCII whitespace, and only A-Z are lowercased. A text shorter than a shingle is treated as one
    shingle, and a text with no words has fingerprint zero.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, itertools.repeat(_HASH_SEED)), "<u8"
    )
    bit_counts = np.zeros(_BITS, np.int64)
    for offset in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bits = np.unpackbits(
            hashes[offset : offset + _SHINGLES_PER_BATCH].view(np.uint8)
        )
        bit_counts += bits.reshape(-1, _BITS).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)), "little", signed=True
    )


def build_covering_masks(max_distance: int) -> list[int]:
    """Build signed bitmasks such that any set of ``max_distance`` bits is fully excluded by at least one mask.

    Each bit is assigned a non-zero vector over GF(2) with ``max_distance + 1`` dimensions. Each non-zero vector v
    defines a mask of the bits whose vector isn't orthogonal to v, and some v is orthogonal to any ``max_distance``
    vectors (Pagh, "Locality-sensitive hashing without false negatives", 2016). Each mask keeps about half of the bits.
    """
    vectors = range(1, 2 ** (max_distance + 1))
    bit_vectors = list(
        itertools.islice(
            itertools.cycle(random.Random(0).sample(vectors, len(vectors))), _BITS
        )
    )
    mask_bits = (
        [(vector & bit_vector).bit_count() % 2 for bit_vector in bit_vectors]
        for vector in vectors
    )
    return [
        int.from_bytes(np.packbits(bits), "little", signed=True) for bits in mask_bits
    ]


def simhash_components(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    block_size: int = 1024,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    Documents are connected, directly or transitively, by fingerprints within Hamming distance ``max_distance``.
    Null, empty and blank texts have fingerprint zero and are clustered normally. Duplicate rows each get a result row.
    ``component_id`` is null only if every id in the component is null. Other columns are ignored. Empty input returns
    an empty result.
    """
    fingerprints, clusters = _cluster_fingerprints(
        docs, shingle_words, max_distance, block_size
    )
    component_ids = clusters.select(
        "fingerprint", doc_key_to_id("first.doc_key").alias("component_id")
    )
    return lookup(
        fingerprints, component_ids, "fingerprint", key_counts=clusters
    ).select(doc_key_to_id("doc_key").alias("doc_id"), "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    block_size: int = 1024,
) -> DataFrame:
    """Deduplicate to one row per ``simhash_components`` component, keeping the smallest id and all input columns."""
    _, clusters = _cluster_fingerprints(docs, shingle_words, max_distance, block_size)
    representatives = clusters.filter("first = own_first").select("first.*")
    unique_docs = docs.select(
        *document_key_exprs(), F.struct("*").alias("row")
    ).dropDuplicates(DOCUMENT_KEY_COLUMNS)
    return join_findings(unique_docs, representatives, "left_semi").select("row.*")


def _cluster_fingerprints(
    docs: DataFrame, shingle_words: int, max_distance: int, block_size: int
) -> tuple[DataFrame, DataFrame]:
    """Return the per-row fingerprints and the cluster assignment of each distinct fingerprint.

    Each assignment has the fingerprint's row ``count``, its smallest document key (``own_first``) and the smallest
    document key in its component (``first``).
    """

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            values = [
                compute_simhash(text, shingle_words)
                for text in batch["text"].to_pylist()
            ]
            yield batch.select(DOCUMENT_KEY_COLUMNS).append_column(
                "fingerprint", pa.array(values, pa.int64())
            )

    def is_within_distance(probes: list[int], targets: list[int]) -> np.ndarray:
        differing_bits = np.bitwise_xor.outer(
            np.array(probes, np.int64), np.array(targets, np.int64)
        )
        return np.bitwise_count(differing_bits.view(np.uint64)) <= max_distance

    schema = "doc_key long, text_hash long, fingerprint long"
    fingerprints = stored(
        docs.select(*document_key_exprs(), to_utf8_bytes()).mapInArrow(
            fingerprint_batches, schema
        )
    )
    # Collapse identical fingerprints into one node, so duplicates add no work downstream.
    nodes = stored(
        fingerprints.groupBy(F.col("fingerprint").alias("node")).agg(
            F.count("*").alias("count"),
            F.min(F.struct(*DOCUMENT_KEY_COLUMNS)).alias("own_first"),
        )
    )
    bucket_keys = [
        F.xxhash64(F.lit(mask_index), F.col("node").bitwiseAND(mask))
        for mask_index, mask in enumerate(build_covering_masks(max_distance))
    ]
    bucket_members = find_candidate_buckets(
        nodes.select("node", F.explode(F.array(*bucket_keys)).alias("bucket"))
    )
    components = find_verified_components(
        bucket_members.withColumn("content", F.col("node")),
        is_within_distance,
        block_size,
    )

    nodes_by_component = nodes.join(components, "node").groupBy("component")
    representatives = stored(
        nodes_by_component.agg(
            F.count("*").alias("count"), F.min("own_first").alias("first")
        )
    )
    node_representatives = lookup(
        components,
        representatives.drop("count"),
        "component",
        key_counts=representatives,
    )
    clusters = nodes.join(node_representatives, "node", "left").selectExpr(
        "node AS fingerprint",
        "count",
        "own_first",
        "coalesce(first, own_first) AS first",
    )
    return fingerprints, stored(clusters)
