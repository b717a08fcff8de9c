"""Pack tokenized documents into training sequences of several context sizes, grouped into balanced steps."""

import bisect
import itertools
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tillwise.llm.corpus import estimate_shard_count, to_utf8_bytes
from tillwise.llm.tokens import ID_BYTES, TokenEncoder

_PIECE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "length": pa.int64(),
        "ids": pa.binary(),
        "doc_tokens": pa.int64(),
        "sequence_id": pa.int64(),
        "offset": pa.int64(),
        "tier": pa.int32(),
        "step_id": pa.int64(),
    }
)
_IDS_PER_SHARD = 2**32


class Piece(NamedTuple):
    """A slice of ``length`` token ids from a document, beginning at ``start``."""

    doc_id: int | None
    encoded: bytes
    start: int
    length: int

    def cut(self, length: int) -> tuple["Piece", "Piece"]:
        return self._replace(length=length), self._replace(
            start=self.start + length, length=self.length - length
        )


class PackedSequence(NamedTuple):
    tier: int
    pieces: list[Piece]

    def attention_cost(self) -> int:
        return sum(piece.length**2 for piece in self.pieces)


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    eos_token_id: int,
    tiers: Sequence[int] = (256, 512, 1024, 2048),
    step_tokens: int = 2**16,
    pool_tokens: int = 2**22,
    shards: int | None = None,
) -> DataFrame:
    """Tokenize and pack documents, returning one row per piece. Every token belongs to exactly one piece.

    A piece has its ``doc_id``, its ``start`` and ``length`` within the document's ``doc_tokens``, its token ``ids`` as
    little-endian unsigned 32-bit integers, and its ``offset`` in sequence ``sequence_id`` of context size ``tier``.
    Sequences with the same ``step_id`` share a tier and total ``step_tokens`` tokens.

    Documents are hash-partitioned into shards, so the result doesn't depend on input partitioning or order. Each shard
    is packed in pools of about ``pool_tokens``. Only the last sequence of a pool can be shorter than its tier, and only
    the last step of each tier in a shard can have fewer than ``step_tokens`` tokens.

    A null or empty text is packed as a single ``eos_token_id``. Rows with a null or duplicate id are packed
    independently, like any other row. Other columns are ignored, and empty input produces no pieces.
    """
    tiers = sorted(tiers)
    if any(step_tokens % tier for tier in tiers):
        raise ValueError(
            f"A step of {step_tokens} tokens can't be made of whole sequences of each of {tiers}."
        )

    def pack_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_id = TaskContext.get().partitionId() * _IDS_PER_SHARD
        sequence_ids = itertools.count(first_id)
        pools = _iter_pools(
            TokenEncoder(tokenizer_path, eos_token_id).encode_batches(batches),
            pool_tokens,
        )
        steps = build_balanced_steps(
            (pack_pool(pool, tiers) for pool in pools), step_tokens
        )
        for step_id, step in enumerate(steps, first_id):
            rows = [
                row
                for sequence in step
                for row in _rows(sequence, next(sequence_ids), step_id)
            ]
            yield pa.record_batch(list(zip(*rows)), schema=_PIECE_SCHEMA)

    texts = docs.select(F.col("doc_id").cast("long"), to_utf8_bytes()).withColumn(
        "draw", F.xxhash64("doc_id", "text")
    )
    shuffled = texts.repartition(
        shards or estimate_shard_count(docs), "draw"
    ).sortWithinPartitions("draw", "doc_id")
    return shuffled.mapInArrow(pack_shard, from_arrow_schema(_PIECE_SCHEMA))


def pack_pool(
    documents: Iterable[Piece], tiers: Sequence[int]
) -> Iterator[PackedSequence]:
    """Bin-pack whole documents into sequences, largest tier first. ``tiers`` must be in ascending order.

    A long document is first split into full sequences of the largest tier. The remainder of each document starts a
    sequence in the smallest tier that fits it. The remaining capacity is filled with the longest pieces that fit,
    taken from smaller tiers; if none fits, the shortest piece is split.
    """
    pending = []
    for remainder in documents:
        while remainder.length > tiers[-1]:
            full_piece, remainder = remainder.cut(tiers[-1])
            yield PackedSequence(tiers[-1], [full_piece])
        pending.append(remainder)
    pending.sort(key=_piece_length)
    remaining_tokens = sum(map(_piece_length, pending))

    while pending:
        min_fitting_idx = bisect.bisect_left(tiers, pending[-1].length)
        max_fillable_idx = max(bisect.bisect_right(tiers, remaining_tokens) - 1, 0)
        tier = capacity = tiers[min(min_fitting_idx, max_fillable_idx)]
        pieces = []
        while capacity and pending:
            piece = pending.pop(
                max(bisect.bisect_right(pending, capacity, key=_piece_length) - 1, 0)
            )
            if piece.length > capacity:
                piece, remainder = piece.cut(capacity)
                pending.insert(0, remainder)
            pieces.append(piece)
            capacity -= piece.length
        remaining_tokens -= tier - capacity
        yield PackedSequence(tier, pieces)


def build_balanced_steps(
    pools: Iterable[Iterable[PackedSequence]], step_tokens: int
) -> Iterator[list[PackedSequence]]:
    """Group sequences of the same tier into training steps of ``step_tokens`` tokens.

    A step takes as long as its slowest sequence, so sequences with similar attention cost are grouped together.
    Leftover sequences carry over to the next pool.
    """
    pending_by_tier: dict[int, list[PackedSequence]] = {}
    for pool in pools:
        for sequence in pool:
            pending_by_tier.setdefault(sequence.tier, []).append(sequence)
        for tier, sequences in pending_by_tier.items():
            sequences.sort(key=PackedSequence.attention_cost)
            sequences_per_step = step_tokens // tier
            while len(sequences) >= sequences_per_step:
                yield sequences[-sequences_per_step:]
                del sequences[-sequences_per_step:]
    yield from filter(None, pending_by_tier.values())


def _iter_pools(
    batches: Iterator[pa.RecordBatch], pool_tokens: int
) -> Iterator[list[Piece]]:
    pool, token_count = [], 0
    for batch in batches:
        for doc_id, ids in zip(batch["doc_id"].to_pylist(), batch["ids"].to_pylist()):
            pool.append(Piece(doc_id, ids, 0, len(ids) // ID_BYTES))
            token_count += pool[-1].length
            if token_count >= pool_tokens:
                yield pool
                pool, token_count = [], 0
    yield pool


def _rows(sequence: PackedSequence, sequence_id: int, step_id: int) -> Iterator[tuple]:
    offset = 0
    for doc_id, encoded, start, length in sequence.pieces:
        ids = encoded[start * ID_BYTES : (start + length) * ID_BYTES]
        yield doc_id, start, length, ids, len(
            encoded
        ) // ID_BYTES, sequence_id, offset, sequence.tier, step_id
        offset += length


def _piece_length(piece: Piece) -> int:
    return piece.length
