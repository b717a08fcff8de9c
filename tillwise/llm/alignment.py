"""Token alignment between two tokenizers, A and B, for cross-tokenizer distillation.

Shared token boundaries (byte offsets where both tokenizers end a token) split a text into groups, and every A token
is linked to every B token in its group. Groups are found by divide and conquer, and links are then counted over the
corpus.
"""

import itertools
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from tillwise.llm.corpus import iter_slices, stored, to_utf8_bytes
from tillwise.llm.token_bytes import ByteTokenizer, pretokenize

SIZE_FIELDS = ("n_a", "n_b", "n_groups", "n_links")

_LINK_TYPE = pa.struct({"a_id": pa.int32(), "b_id": pa.int32(), "times": pa.int64()})
_ALIGNMENT_TYPE = pa.struct(
    {
        **dict.fromkeys(SIZE_FIELDS, pa.int64()),
        "groups": pa.string(),
        "links": pa.list_(_LINK_TYPE),
    }
)
_ID_BITS = 20
_ID_MASK = 2**_ID_BITS - 1
_BATCH_BYTES = 2**24
_WINDOW_BYTES = 2**18
# Delimiters in serialized groups: between ids of one side, between the A and B sides, and between groups.
_DELIMITERS = ",|;"


def align_tokens(docs_df: DataFrame, a_path: str, b_path: str) -> DataFrame:
    """Add an ``alignment`` column that aligns two tokenizations of each row's full ``text``.

    Both tokenizer files must be available on every executor.

    The struct holds the ``SIZE_FIELDS``, the token ids of its ``groups`` serialized like ``a1,a2|b1;a3|b2,b3``, and
    the distinct ``links`` with their occurrence counts in ``times``. A long span without a shared boundary therefore
    costs only the product of its distinct id counts. Long texts are aligned in windows of words, or of lines if there
    are no spaces. Memory use is about 16 times the input size for prose, and higher for scripts with nearly one token
    per byte.

    A text that is null or empty, or that either tokenizer can't encode losslessly, has no tokens: its sizes are zero
    and its groups are empty. Document ids, ties and duplicate rows don't affect the result. Other columns pass
    through, but an existing ``alignment`` column is replaced. Empty input returns an empty result.
    """

    def align_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        aligner = None
        for texts in batches:
            aligner = aligner or _Aligner(ByteTokenizer(a_path), ByteTokenizer(b_path))
            for row_slice in iter_slices(texts, _BATCH_BYTES, max_rows=len(texts)):
                yield from aligner.align(texts[row_slice])

    return docs_df.withColumn(
        "alignment",
        F.arrow_udf(align_batches, from_arrow_type(_ALIGNMENT_TYPE))(to_utf8_bytes()),
    )


def count_links(aligned_df: DataFrame, links_col: str = "alignment.links") -> DataFrame:
    """Count the ``documents`` (rows) that link each (``a_id``, ``b_id``) pair.

    ``is_best`` flags the pairs with the highest count for their A id, including ties. The result has at most one row
    per id pair.
    """
    counts_df = (
        aligned_df.select(F.inline(links_col))
        .groupBy("a_id", "b_id")
        .agg(F.count("*").alias("documents"))
    )
    return counts_df.withColumn(
        "is_best",
        F.col("documents") == F.max("documents").over(Window.partitionBy("a_id")),
    )


def with_link_scores(
    aligned_df: DataFrame,
    links_col: str = "alignment.links",
    broadcast_pairs: int = 2**19,
) -> DataFrame:
    """Score each row's links against corpus-wide link counts.

    Adds ``n_best``, the number of its links flagged ``is_best``, and ``count_sum``, the sum of its links' document
    counts. Up to ``broadcast_pairs`` of the most frequent pairs use a broadcast join, which keeps hot keys out of the
    shuffle join used for the rest. Duplicate rows are counted separately, and rows without links get zeros. Other
    columns pass through, but existing ``n_best`` and ``count_sum`` columns are replaced.
    """
    indexed_df = stored(
        aligned_df.select(
            F.monotonically_increasing_id().alias("row_no"), F.struct("*").alias("row")
        )
    )
    pair_key = F.expr(f"shiftleft(bigint(a_id), {_ID_BITS}) + b_id AS pair")
    counts_df = stored(
        count_links(indexed_df, f"row.{links_col}").select(
            pair_key, "documents", "is_best"
        )
    )
    links_df = indexed_df.select("row_no", F.inline(f"row.{links_col}")).select(
        "row_no", pair_key, "times"
    )

    threshold = _broadcast_count_threshold(counts_df, broadcast_pairs)
    frequent_df = F.broadcast(counts_df.where(F.col("documents") >= threshold))
    joined_df = links_df.join(frequent_df, "pair")
    if threshold > 1:
        rare_df = counts_df.where(F.col("documents") < threshold)
        joined_df = joined_df.union(
            links_df.join(frequent_df, "pair", "left_anti").join(rare_df, "pair")
        )
    scores_df = joined_df.groupBy("row_no").agg(
        F.expr("sum(times) FILTER (WHERE is_best) AS n_best"),
        F.expr("sum(times * documents) AS count_sum"),
    )
    input_cols = {
        name.lower(): F.col("row")[name].alias(name) for name in aligned_df.columns
    }
    score_cols = {
        name: F.zeroifnull(name).alias(name) for name in ("n_best", "count_sum")
    }
    return indexed_df.join(scores_df, "row_no", "left").select(
        *(input_cols | score_cols).values()
    )


def _broadcast_count_threshold(counts_df: DataFrame, max_pairs: int) -> int:
    """Return the smallest power of two such that at most ``max_pairs`` pairs have a count at or above it."""
    histogram = counts_df.groupBy(F.length(F.bin("documents"))).count().collect()
    for bit_length, pair_count in sorted(histogram, reverse=True):
        max_pairs -= pair_count
        if max_pairs < 0:
            return 2**bit_length
    return 1


def find_shared_boundaries(
    a_ends: np.ndarray, b_ends: np.ndarray, text_last_tokens: np.ndarray
) -> np.ndarray:
    """Return the indices of the A tokens that end a group.

    ``a_ends`` and ``b_ends`` are token end offsets in bytes, and ``text_last_tokens`` indexes each text's last A token.
    An interval spans tokens ``first`` to ``last`` and has a shared boundary at both ends. It is split at a shared
    boundary near its midpoint, or forms a group if it contains none. All intervals at the same depth are split in one
    vectorized step.
    """
    is_boundary = np.zeros(len(a_ends), bool)
    is_boundary[text_last_tokens] = True
    first = np.append(0, text_last_tokens[:-1] + 1)
    last = text_last_tokens
    while len(splittable := np.flatnonzero(first < last)):
        first, last = first[splittable], last[splittable]
        boundary = _find_boundary_near_midpoint(a_ends, b_ends, first, last)
        found = np.flatnonzero(boundary >= 0)
        first = first[found]
        boundary = boundary[found]
        last = last[found]
        is_boundary[boundary] = True
        first = np.column_stack([first, boundary + 1]).ravel()
        last = np.column_stack([boundary, last]).ravel()
    return np.flatnonzero(is_boundary)


def _find_boundary_near_midpoint(
    a_ends: np.ndarray, b_ends: np.ndarray, first: np.ndarray, last: np.ndarray
) -> np.ndarray:
    """For each interval, return the index of an A token before ``last`` that ends at a shared boundary, or -1.

    The search expands outward from the midpoint, looking up each candidate in ``b_ends`` by binary search.
    """
    midpoint = (first + last) // 2
    boundary = np.full(len(first), -1)
    pending = intervals = np.arange(len(first))
    probes, radius = midpoint, 0
    while len(pending):
        ends = a_ends[probes]
        hits = np.flatnonzero(b_ends[np.searchsorted(b_ends, ends)] == ends)
        boundary[intervals[hits]] = probes[hits]
        pending = pending[
            (boundary[pending] < 0) & (midpoint[pending] - radius > first[pending])
        ]
        radius = 2 * radius + 1
        low = np.maximum(midpoint[pending] - radius, first[pending])
        intervals, probes = _expand_ranges(
            low, np.minimum(midpoint[pending] + radius + 1, last[pending]) - low
        )
        intervals = pending[intervals]
    return boundary


def _expand_ranges(
    starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Flatten the ranges into parallel arrays of range indices and values."""
    range_indices = np.repeat(np.arange(len(starts)), lengths)
    return (
        range_indices,
        np.arange(len(range_indices))
        + (starts + lengths - np.cumsum(lengths))[range_indices],
    )


class _Side(NamedTuple):
    """One tokenizer's token ``ids`` in a window, each token's group index, and each group's last token index."""

    ids: np.ndarray
    groups: np.ndarray
    lasts: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray, last_tokens: np.ndarray) -> "_Side":
        return cls(
            ids,
            np.repeat(np.arange(len(last_tokens)), np.diff(last_tokens, prepend=-1)),
            last_tokens,
        )

    def distinct(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the group index, token id and count of each distinct (group, id) pair."""
        keys, counts = np.unique(self.groups << _ID_BITS | self.ids, return_counts=True)
        return keys >> _ID_BITS, keys & _ID_MASK, counts


class _PartialAlignment(NamedTuple):
    """Alignment results for one window.

    For each text, ``sizes`` holds the ``SIZE_FIELDS`` followed by the byte length of its ``groups``. Link keys include
    the text index.
    """

    sizes: np.ndarray
    groups: pa.Buffer
    links: np.ndarray
    times: np.ndarray


class _Aligner:
    def __init__(self, a: ByteTokenizer, b: ByteTokenizer) -> None:
        self._tokenizers = (a, b)
        self._openers = a.word_openers & b.word_openers
        ids = range(max(len(a.token_bytes), len(b.token_bytes)))
        if len(ids) > 2**_ID_BITS:
            raise ValueError(f"A vocabulary can have at most {2**_ID_BITS} ids.")
        self._written = pa.array(
            [f"{token_id}{delimiter}" for token_id in ids for delimiter in _DELIMITERS]
        )

    def align(self, texts: pa.Array) -> Iterator[pa.Array]:
        words, word_to_text = pretokenize(texts, self._openers)
        words = words.dictionary_encode()
        (a_ids, a_lossless), (b_ids, b_lossless) = (
            tokenizer.encode(words.dictionary) for tokenizer in self._tokenizers
        )
        word_ids = words.indices.to_numpy()
        word_lengths = pc.binary_length(words.dictionary).to_numpy()
        is_lossless = np.ones(len(texts), bool)
        is_lossless[word_to_text[~(a_lossless & b_lossless)[word_ids]]] = False
        word_ids = word_ids[is_lossless[word_to_text]]
        word_to_text = word_to_text[is_lossless[word_to_text]]

        for row_slice in iter_slices(texts):
            word_slice = slice(
                *np.searchsorted(
                    word_to_text,
                    np.array([row_slice.start, row_slice.stop], word_to_text.dtype),
                )
            )
            text_count = row_slice.stop - row_slice.start
            partials = []
            for window in _split_windows(
                word_slice, word_lengths[word_ids[word_slice]]
            ):
                a_words = a_ids.take(word_ids[window])
                b_words = b_ids.take(word_ids[window])
                partials.append(
                    self._align_window(
                        a_words,
                        b_words,
                        word_to_text[window] - row_slice.start,
                        text_count,
                    )
                )
            yield _merge_partial_alignments(partials, text_count)

    def _align_window(
        self,
        a_words: pa.Array,
        b_words: pa.Array,
        word_to_text: np.ndarray,
        text_count: int,
    ) -> _PartialAlignment:
        ids = a_words.values.to_numpy(), b_words.values.to_numpy()
        a_ends, b_ends = (
            np.cumsum(tokenizer.token_bytes[side_ids])
            for tokenizer, side_ids in zip(self._tokenizers, ids)
        )
        last_words = np.flatnonzero(np.diff(word_to_text, append=-1))
        text_indices = word_to_text[last_words].astype(np.int64)
        text_last_tokens = a_words.offsets.to_numpy()[last_words + 1] - 1

        boundaries = find_shared_boundaries(a_ends, b_ends, text_last_tokens)
        a = _Side.of(ids[0], boundaries)
        b = _Side.of(ids[1], np.searchsorted(b_ends, a_ends[boundaries]))
        serialized = self._as_text(a, b)
        serialized_ends = np.frombuffer(serialized.buffers()[1], np.int32)[
            1 : len(serialized) + 1
        ]

        last_groups = a.groups[text_last_tokens]
        cum_a_tokens = a.lasts[last_groups] + 1
        cum_b_tokens = b.lasts[last_groups] + 1
        cum_links = np.cumsum(
            np.diff(a.lasts, prepend=-1) * np.diff(b.lasts, prepend=-1)
        )[last_groups]
        cum_sizes = [
            cum_a_tokens,
            cum_b_tokens,
            last_groups + 1,
            cum_links,
            serialized_ends[cum_a_tokens + cum_b_tokens - 1],
        ]
        sizes = np.zeros((len(cum_sizes), text_count), np.int64)
        sizes[:, text_indices] = np.diff(cum_sizes, prepend=0)
        links = _count_window_links(
            a, b, np.repeat(text_indices, np.diff(last_groups, prepend=-1))
        )
        return _PartialAlignment(
            sizes, serialized.buffers()[2][: serialized_ends[-1]], *links
        )

    def _as_text(self, a: _Side, b: _Side) -> pa.Array:
        """Serialize each group as its A ids followed by its B ids, each with a trailing delimiter."""
        lookup_indices = np.empty(len(a.ids) + len(b.ids), np.int32)
        for delimiter_index, side, other_side_offsets in (
            (1, a, np.append(0, b.lasts + 1)),
            (2, b, a.lasts + 1),
        ):
            side_indices = side.ids * len(_DELIMITERS)
            side_indices[side.lasts] += delimiter_index
            lookup_indices[
                np.arange(len(side_indices)) + other_side_offsets[side.groups]
            ] = side_indices
        return self._written.take(lookup_indices)


def _split_windows(word_slice: slice, word_lengths: np.ndarray) -> Iterator[slice]:
    """Split a slice of words into windows of about ``_WINDOW_BYTES``, given each word's byte length."""
    ends = np.cumsum(word_lengths, dtype=np.int32)
    byte_offsets = np.arange(0, ends.max(initial=0), _WINDOW_BYTES, dtype=np.int32)
    window_starts = word_slice.start + np.unique(np.searchsorted(ends, byte_offsets))
    return itertools.starmap(
        slice, itertools.pairwise([*window_starts, word_slice.stop])
    )


def _count_window_links(
    a: _Side, b: _Side, group_to_text: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct bit-packed (text index, A id, B id) keys and their link counts."""
    (a_groups, a_ids, a_counts), (b_groups, b_ids, b_counts) = (
        a.distinct(),
        b.distinct(),
    )
    b_sizes = np.bincount(b_groups)
    a_indices, b_indices = _expand_ranges(
        (np.cumsum(b_sizes) - b_sizes)[a_groups], b_sizes[a_groups]
    )
    keys = ((group_to_text[a_groups] << _ID_BITS | a_ids) << _ID_BITS)[
        a_indices
    ] | b_ids[b_indices]
    return _sum_by_key(keys, a_counts[a_indices] * b_counts[b_indices])


def _sum_by_key(keys: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    encoded_keys = pa.array(keys).dictionary_encode()
    sums = np.zeros(len(encoded_keys.dictionary), np.int64)
    np.add.at(sums, encoded_keys.indices.to_numpy(), weights)
    distinct_keys = encoded_keys.dictionary.to_numpy()
    order = np.argsort(distinct_keys)
    return distinct_keys[order], sums[order]


def _merge_partial_alignments(
    partials: list[_PartialAlignment], text_count: int
) -> pa.Array:
    empty_array = np.empty(0, np.int64)
    empty_partial = _PartialAlignment(
        np.zeros((len(SIZE_FIELDS) + 1, text_count), np.int64),
        pa.py_buffer(b""),
        empty_array,
        empty_array,
    )
    sizes, groups, links, counts = zip(empty_partial, *partials)
    *sizes, group_bytes = sum(sizes)
    group_offsets = pa.array(np.cumsum([0, *group_bytes]), pa.int32())
    group_strings = pa.StringArray.from_buffers(
        text_count, group_offsets.buffers()[1], pa.py_buffer(b"".join(groups))
    )

    links, counts = _sum_by_key(np.concatenate(links), np.concatenate(counts))
    ids = ((links >> shift & _ID_MASK).astype(np.int32) for shift in (_ID_BITS, 0))
    link_offsets = np.searchsorted(
        links >> 2 * _ID_BITS, np.arange(text_count + 1)
    ).astype(np.int32)
    link_lists = pa.ListArray.from_arrays(
        link_offsets,
        pa.StructArray.from_arrays([*ids, counts], fields=list(_LINK_TYPE)),
    )
    return pa.StructArray.from_arrays(
        [*sizes, pc.ascii_rtrim(group_strings, _DELIMITERS), link_lists],
        fields=list(_ALIGNMENT_TYPE),
    )
