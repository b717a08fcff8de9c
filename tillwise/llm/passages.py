"""Deduplicate passages across a corpus: near-duplicate paragraphs, and exact duplicate spans within paragraphs.

Paragraphs are matched by MinHash LSH, verified by exact Jaccard similarity and clustered into connected components.
Paragraph matching misses a passage pasted into the middle of a line, so texts are also split into spans
(``stretches``) around content-defined anchors, or minimizers. Hashes only identify candidates, whose words are then
fetched and compared directly or by a 128-bit SHA-256 fingerprint (``seal``). Positions are zero-based word offsets.
"""

import hashlib
import itertools
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from tillwise.llm.buckets import find_candidate_buckets, find_verified_components
from tillwise.llm.corpus import (
    DOCUMENT_KEY_COLUMNS,
    annotate,
    doc_key_to_id,
    document_key_exprs,
    join_findings,
    iter_slices,
    split_batches,
    stored,
    to_utf8_bytes,
)
from tillwise.llm.words import WordBatch, WordSplitter, mix_hash
from tillwise.operators.joins import lookup, union_by_name

_SPAN_COLUMNS = [*DOCUMENT_KEY_COLUMNS, "first", "end"]
# Overlapping paragraphs in the same document are similar, but don't count as duplicates of each other.
_HAS_DISJOINT_SPANS = "min(doc_key) < max(doc_key) OR min(text_hash) < max(text_hash) OR min(end) <= max(first)"
# What to extract from a span: its fingerprint, a fingerprint for each n-gram of min_words in it, or its words.
_WHOLE, _EACH_RUN, _WORDS = range(3)
_DIGEST_BYTES = 16
_SHINGLES_PER_BATCH = 4096
_WORD_SPANS_TYPE = pa.list_(pa.struct({"first": pa.int32(), "end": pa.int32()}))
_CHARACTER_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
_EDIT_RESULT_TYPE = pa.struct(
    {"text": pa.string(), "spans": _CHARACTER_SPANS_TYPE, "words": pa.int64()}
)


@dataclass(frozen=True)
class PassageRule:
    """Thresholds for detecting duplicate passages.

    A passage has at least ``min_words`` words. Any span of that length that occurred earlier is a duplicate, wherever
    it starts and ends; it is found by its anchor, an n-gram of ``excerpt_words`` words. Shorter repeats are kept.

    A paragraph is a line of at least ``min_words`` words, or a group of consecutive shorter lines. Two paragraphs are
    near-duplicates if their sets of ``shingle_words``-word shingles have a Jaccard similarity of at least
    ``similarity``; LSH finds such a pair with probability at least ``recall``. A near-duplicate is removed along with
    its minor edits, except for any span that adds ``shingle_words`` or more new words.
    """

    min_words: int = 50
    excerpt_words: int = 32
    shingle_words: int = 5
    similarity: float = 0.8
    recall: float = 0.99
    max_hashes: int = 64

    def __post_init__(self) -> None:
        if not 0 < max(self.shingle_words, self.excerpt_words) <= self.min_words:
            raise ValueError("Shingles and excerpts must fit into min_words.")

    def banding(self) -> tuple[int, int]:
        """Return the most selective LSH (bands, rows per band) that reaches ``recall`` within ``max_hashes``."""
        for rows_per_band in range(self.max_hashes, 0, -1):
            for num_bands in range(1, self.max_hashes // rows_per_band + 1):
                if 1 - (1 - self.similarity**rows_per_band) ** num_bands >= self.recall:
                    return num_bands, rows_per_band
        raise ValueError(
            f"{self.max_hashes} hashes can't reach a recall of {self.recall}."
        )


def remove_repeated_passages(
    docs: DataFrame, rule: PassageRule = PassageRule(), block_size: int = 1024
) -> DataFrame:
    """Remove duplicate passages from each row's ``text``, keeping the first occurrence by id and position.

    ``removed_words`` counts the removed words, ``removed_spans`` gives their character ranges in the original text, and
    ``source_doc_ids`` lists documents with earlier occurrences. Matching ignores case, punctuation and whitespace.

    Null, empty and short texts are unchanged. Long texts are read in windows and need about ten times their size in
    memory. Duplicate rows are treated as one document, so they aren't deduplicated against each other, and a null id
    sorts last. Other columns pass through unless they share a name with a new one. Empty input gives an empty result.
    """
    sketches = stored(_compute_sketches(docs, rule))
    paragraphs, anchor_spans = (
        sketches.select(*DOCUMENT_KEY_COLUMNS, F.inline(name))
        for name in ("paragraphs", "stretches")
    )
    # Identical paragraphs are bucketed and verified only once, using their first occurrence.
    distinct = stored(
        paragraphs.groupBy(F.col("digest").alias("node"))
        .agg(_first_span(), F.first("bands").alias("bands"))
        .select("node", "source.*", "bands")
    )
    members = find_candidate_buckets(
        distinct.withColumn("bucket", F.explode("bands")).drop("bands"),
        _HAS_DISJOINT_SPANS,
    )
    lsh_candidates = distinct.join(members, "node", "left_semi").selectExpr(
        *_SPAN_COLUMNS, "node AS digest", f"{_WORDS} AS role"
    )

    passages = union_by_name([paragraphs.drop("bands"), anchor_spans])
    duplicate_digests = stored(passages.groupBy("digest").count().where("count > 1"))
    candidates = stored(
        lookup(
            passages,
            duplicate_digests,
            "digest",
            "left_semi",
            key_counts=duplicate_digests,
        )
    )
    requested_spans = (
        union_by_name(
            [
                candidates.withColumn("role", F.lit(_WHOLE)),
                _find_anchor_conflicts(candidates),
                lsh_candidates,
            ]
        )
        .groupBy(*DOCUMENT_KEY_COLUMNS)
        .agg(F.collect_set(F.struct("first", "end", "digest", "role")).alias("wanted"))
    )
    contents = stored(
        _extract_span_contents(
            join_findings(
                docs.select(*document_key_exprs(), to_utf8_bytes()), requested_spans
            ),
            rule,
        )
    )

    near_duplicates = _find_near_duplicates(
        contents.where("words IS NOT NULL").dropDuplicates(["digest"]),
        members,
        rule,
        block_size,
    )
    removals = (
        union_by_name(
            [
                _find_exact_duplicates(
                    contents.where("seal IS NOT NULL"), near_duplicates
                ),
                near_duplicates.select("*", F.inline("spans")),
            ]
        )
        .groupBy(*DOCUMENT_KEY_COLUMNS)
        .agg(
            F.expr(
                "sort_array(collect_list(shiftleft(bigint(first), 32) + end)) AS spans"
            ),
            F.array_union(
                *(F.collect_set(doc_key_to_id(key)) for key in ("copied", "origin"))
            ).alias("sources"),
        )
    )

    edited = _remove_spans(
        F.when(F.col("spans").isNotNull(), F.col("row.text").cast("binary")),
        F.col("spans"),
    )
    columns = {
        "text": F.coalesce(edited.text, "row.text"),
        "removed_words": edited.words,
        "removed_spans": edited.spans,
        "source_doc_ids": F.coalesce(F.sort_array("sources"), F.array()),
    }
    return annotate(docs, stored(removals), columns)


def _first_span() -> Column:
    """Return an aggregate that selects the earliest span, preferring the longest on ties."""
    return F.min_by(
        F.struct(*_SPAN_COLUMNS),
        F.struct(*DOCUMENT_KEY_COLUMNS, "first", -F.col("end")),
    ).alias("source")


def _find_anchor_conflicts(candidates: DataFrame) -> DataFrame:
    """Return the first span of each text variant sharing an anchor with another, as happens where a duplicate ends."""
    variants = stored(
        candidates.where("wording IS NOT NULL")
        .groupBy("digest", "wording")
        .agg(_first_span())
    )
    shared_anchors = stored(variants.groupBy("digest").count().where("count > 1"))
    conflicts = lookup(
        variants, shared_anchors, "digest", "left_semi", key_counts=shared_anchors
    )
    return conflicts.selectExpr("source.*", f"{_EACH_RUN} AS role")


def _find_exact_duplicates(
    fingerprints: DataFrame, near_duplicates: DataFrame
) -> DataFrame:
    """Return all but the first span with each fingerprint.

    ``copied`` is the first occurrence's document. If that occurrence is a near-duplicate, ``origin`` is its source.
    """
    digest = F.expr("nvl(max(digest), xxhash64(seal)) AS digest")
    groups = fingerprints.groupBy("seal").agg(
        F.count("*").alias("count"), _first_span(), digest
    )
    first_spans = stored(
        groups.where("count > 1")
        .join(near_duplicates.select("digest", "origin"), "digest", "left")
        .drop("digest")
    )
    return (
        lookup(
            fingerprints.select(*_SPAN_COLUMNS, "seal"),
            first_spans.drop("count"),
            "seal",
            key_counts=first_spans,
        )
        .where(F.struct(*_SPAN_COLUMNS) != F.col("source"))
        .selectExpr(*_SPAN_COLUMNS, "source.doc_key AS copied", "origin")
    )


def _find_near_duplicates(
    candidates: DataFrame, members: DataFrame, rule: PassageRule, block_size: int
) -> DataFrame:
    """Return the ``spans`` each paragraph duplicates from the first in its component, whose document is ``origin``."""
    nodes = candidates.selectExpr(*_SPAN_COLUMNS, "digest AS node", "words AS content")
    components = find_verified_components(
        members.join(nodes.select("node", "content"), "node"),
        lambda probes, targets: _are_similar(probes, targets, rule),
        block_size,
    )
    clustered = stored(nodes.join(components, "node"))
    first_spans = stored(
        clustered.groupBy("component").agg(F.count("*").alias("count"), _first_span())
    )
    originals = first_spans.join(
        clustered.select(
            F.struct(*_SPAN_COLUMNS).alias("source"), F.col("content").alias("theirs")
        ),
        "source",
    )

    def compute_spans(
        starts: pa.Array, duplicates: pa.Array, sources: pa.Array
    ) -> pa.Array:
        rows = zip(starts.to_pylist(), duplicates.to_pylist(), sources.to_pylist())
        return pa.array(
            [_near_duplicate_spans(*row, rule) for row in rows], _WORD_SPANS_TYPE
        )

    spans = F.arrow_udf(compute_spans, from_arrow_type(_WORD_SPANS_TYPE))(
        "first", "content", "theirs"
    ).alias("spans")
    duplicates = lookup(
        clustered, originals.drop("count"), "component", key_counts=first_spans
    ).where(
        "doc_key != source.doc_key OR text_hash != source.text_hash OR first >= source.end"
    )
    removals = duplicates.select(
        *DOCUMENT_KEY_COLUMNS,
        F.col("node").alias("digest"),
        F.col("source.doc_key").alias("origin"),
        spans,
    )
    return stored(removals).where("size(spans) > 0")


def _shingles(words: list[str], rule: PassageRule) -> Iterator[tuple[str, ...]]:
    return zip(*(words[offset:] for offset in range(rule.shingle_words)))


def _near_duplicate_spans(
    offset: int, duplicate: str, original: str, rule: PassageRule
) -> list[tuple[int, int]]:
    """Return the word spans to remove from a near-duplicate starting at ``offset``, excluding its new content."""

    def unmatched_mask(words: list[str], other_words: list[str]) -> np.ndarray:
        known = set(_shingles(other_words, rule))
        return (
            np.convolve(
                [shingle in known for shingle in _shingles(words, rule)],
                np.ones(rule.shingle_words),
            )
            == 0
        )

    duplicate_words = duplicate.split(" ")
    original_words = original.split(" ")
    replaced = Counter(
        itertools.compress(
            original_words, unmatched_mask(original_words, duplicate_words)
        )
    )
    gaps = (
        np.flatnonzero(
            np.diff(
                unmatched_mask(duplicate_words, original_words),
                prepend=False,
                append=False,
            )
        )
        .reshape(-1, 2)
        .tolist()
    )
    additions = [
        gap
        for gap in gaps
        if (Counter(duplicate_words[slice(*gap)]) - replaced).total()
        >= rule.shingle_words
    ]
    bounds = [0, *itertools.chain.from_iterable(additions), len(duplicate_words)]
    return [
        (offset + start, offset + end)
        for start, end in zip(bounds[::2], bounds[1::2])
        if start < end
    ]


def _compute_sketches(docs: DataFrame, rule: PassageRule) -> DataFrame:
    """Return ``paragraphs`` with LSH band keys and minimizer spans (``stretches``) for each text or text window."""
    num_bands, rows_per_band = rule.banding()

    def group_by_text(
        words: WordBatch,
        starts: np.ndarray,
        ends: np.ndarray,
        digests: np.ndarray,
        **extra_fields: pa.Array,
    ) -> pa.Array:
        fields = {
            "first": words.place_in_text(starts),
            "end": words.place_in_text(ends - 1) + 1,
        }
        fields |= {"digest": digests.view(np.int64), **extra_fields}
        entries = pa.StructArray.from_arrays(list(fields.values()), list(fields))
        return pa.ListArray.from_arrays(
            np.searchsorted(starts, words.text_bounds).astype(np.int32), entries
        )

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        splitter = WordSplitter()
        for batch in split_batches(batches):
            for words in splitter.windows(
                batch["text"].to_pylist(), rule.min_words - 1
            ):
                hash_words = splitter.span_hash(words.hashes)
                shingles = hash_words(
                    slice(-rule.shingle_words), slice(rule.shingle_words, None)
                )
                starts, ends = _paragraph_spans(words, shingles, rule)
                keys = _compute_band_keys(
                    shingles,
                    starts,
                    ends - rule.shingle_words + 1,
                    num_bands,
                    rows_per_band,
                )
                keys = pa.ListArray.from_arrays(
                    np.arange(len(starts) + 1, dtype=np.int32) * num_bands, keys.ravel()
                )
                paragraphs = group_by_text(
                    words, starts, ends, hash_words(starts, ends), bands=keys
                )
                ngram_hashes = hash_words(
                    slice(-rule.excerpt_words), slice(rule.excerpt_words, None)
                )
                starts, ends, anchors = _minimizer_spans(ngram_hashes, words, rule)
                anchor_spans = group_by_text(
                    words,
                    starts,
                    ends,
                    anchors,
                    wording=hash_words(starts, ends).astype(np.int32),
                )
                doc_keys = batch.select(DOCUMENT_KEY_COLUMNS).take(words.rows)
                yield doc_keys.append_column("paragraphs", paragraphs).append_column(
                    "stretches", anchor_spans
                )

    return docs.select(*document_key_exprs(), to_utf8_bytes()).mapInArrow(
        sketch_batches,
        """doc_key long, text_hash long,
        paragraphs array<struct<first: int, end: int, digest: long, bands: array<long>>>,
        stretches array<struct<first: int, end: int, digest: long, wording: int>>""",
    )


def _paragraph_spans(
    words: WordBatch, shingles: np.ndarray, rule: PassageRule
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end word offsets of each paragraph, in order.

    Consecutive short lines are merged up to the next blank line, then across blank lines if still too short. Within a
    block, each line also starts a paragraph of just enough lines to reach ``min_words``, so that duplicates surrounded
    by other lines are found. If lines start within a shingle of each other, the lowest shingle hash is selected.
    """
    lines, line_breaks = np.unique(words.line_bounds, return_counts=True)
    blocks = lines
    for boundaries in (
        np.append(words.text_bounds, lines[line_breaks > 1]),
        words.text_bounds,
    ):
        is_long = np.diff(blocks) >= rule.min_words
        blocks = blocks[
            np.isin(blocks, boundaries)
            | np.append(is_long, False)
            | np.append(False, is_long)
        ]
    long_block_indices = np.flatnonzero(np.diff(blocks) >= rule.min_words)

    line_starts = lines[:-1][
        lines[:-1] + rule.min_words
        <= blocks[np.searchsorted(blocks, lines[:-1], "right")]
    ]
    is_selected = np.ones(len(line_starts), bool)
    for lag in range(1, rule.shingle_words + 1):
        are_close = line_starts[lag:] - line_starts[:-lag] <= rule.shingle_words
        is_later_smaller = shingles[line_starts[lag:]] < shingles[line_starts[:-lag]]
        is_selected[:-lag] &= ~(are_close & is_later_smaller)
        is_selected[lag:] &= ~(are_close & ~is_later_smaller)
    line_starts = line_starts[is_selected]
    starts = np.append(blocks[long_block_indices], line_starts)
    ends = np.append(
        blocks[long_block_indices + 1],
        lines[np.searchsorted(lines, line_starts + rule.min_words)],
    )
    return np.divmod(np.unique(starts * (lines[-1] + 1) + ends), lines[-1] + 1)


def _compute_band_keys(
    shingles: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    num_bands: int,
    rows_per_band: int,
) -> np.ndarray:
    """Return one LSH key per band of the MinHash signature for each range of shingles."""
    keys = np.tile(np.arange(1, num_bands + 1, dtype=np.uint64), (len(starts), 1))
    values = np.append(shingles.astype(np.uint32), np.uint32(0))
    bounds = np.column_stack([starts, ends]).ravel()
    factors = mix_hash(
        mix_hash(np.arange(1, num_bands * rows_per_band + 1, dtype=np.uint64))
    ).astype(np.uint32) | np.uint32(1)
    for band, factor in zip(itertools.cycle(range(num_bands)), factors):
        keys[:, band] = (
            mix_hash(keys[:, band]) + np.minimum.reduceat(values * factor, bounds)[::2]
        )
    return keys.view(np.int64)


def _minimizer_spans(
    ngram_hashes: np.ndarray, words: WordBatch, rule: PassageRule
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start, end and anchor hash of each span of consecutive ``min_words`` windows sharing a minimizer."""
    position_mask = np.uint64(2**32 - 1)
    ngrams_per_window = rule.min_words - rule.excerpt_words + 1
    minimizers = (ngram_hashes & ~position_mask) | np.arange(
        len(ngram_hashes), dtype=np.uint64
    )
    covered = 1
    while covered < ngrams_per_window:
        step = min(covered, ngrams_per_window - covered)
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        covered = covered + step
    window_starts = words.in_one_text(np.arange(len(minimizers)), rule.min_words)
    anchors = (minimizers[window_starts] & position_mask).view(np.int64)
    is_start = np.diff(anchors, prepend=-1) != 0
    is_end = np.diff(anchors, append=-1) != 0
    return (
        window_starts[is_start],
        window_starts[is_end] + rule.min_words,
        ngram_hashes[anchors[is_start]],
    )


def _extract_span_contents(texts: DataFrame, rule: PassageRule) -> DataFrame:
    """Return fingerprint (``seal``) rows or a single ``words`` row for each span in ``wanted``, based on its role."""

    def extract_window(batch: pa.RecordBatch, words: WordBatch) -> pa.RecordBatch:
        requested = batch["wanted"].take(words.rows)
        text_indices, (starts, ends, digests, roles) = (
            requested.value_parent_indices().to_numpy(),
            requested.flatten().flatten(),
        )
        starts = starts.to_numpy()
        ends = ends.to_numpy()
        roles = roles.to_numpy()
        offsets = words.text_bounds[text_indices] - words.words_before
        lengths = np.where(roles == _EACH_RUN, rule.min_words, ends - starts)
        counts = (ends - starts - lengths + 1) * (
            (starts + offsets >= 0) & (ends + offsets <= len(words.hashes))
        )
        span_ids = np.repeat(np.arange(len(counts)), counts)
        starts = (
            np.arange(len(span_ids)) + (starts + counts - counts.cumsum())[span_ids]
        ).astype(np.int32)
        ends = starts + lengths[span_ids]

        fingerprints, contents = [], []
        span_texts = map(
            words.speller(),
            (starts + offsets[span_ids]).tolist(),
            (ends + offsets[span_ids]).tolist(),
        )
        for text, needs_fingerprint in zip(
            span_texts, (roles[span_ids] != _WORDS).tolist()
        ):
            fingerprints.append(
                hashlib.sha256(text.encode()).digest()[:_DIGEST_BYTES]
                if needs_fingerprint
                else None
            )
            contents.append(None if needs_fingerprint else text)
        columns = [
            *batch.select(DOCUMENT_KEY_COLUMNS)
            .take(words.rows[text_indices[span_ids]])
            .columns,
            starts,
            ends,
            digests.take(span_ids),
        ]
        columns += [
            pa.array(fingerprints, pa.binary()),
            pa.array(contents, pa.string()),
        ]
        return pa.record_batch(columns, [*_SPAN_COLUMNS, "digest", "seal", "words"])

    def extract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        splitter = WordSplitter()
        for batch in split_batches(batches):
            for words in splitter.windows(
                batch["text"].to_pylist(), rule.min_words - 1
            ):
                yield extract_window(batch, words)

    return texts.mapInArrow(
        extract_batches,
        "doc_key long, text_hash long, first int, end int, digest long, seal binary, words string",
    )


def _are_similar(
    probes: list[str], targets: list[str], rule: PassageRule
) -> np.ndarray:
    """Return a boolean matrix marking the (probe, target) pairs whose shingle sets meet the Jaccard threshold."""
    vocabulary = {}
    shingle_sets = {
        text: {
            vocabulary.setdefault(shingle, len(vocabulary))
            for shingle in _shingles(text.split(" "), rule)
        }
        for text in {*probes, *targets}
    }
    sizes = np.array([len(shingle_sets[text]) for text in probes + targets])
    text_indices = np.repeat(np.arange(len(sizes)), sizes)
    shingle_ids = np.fromiter(
        itertools.chain.from_iterable(map(shingle_sets.get, probes + targets)), np.int64
    )
    # Only shingles present in both probes and targets can contribute to an intersection.
    present_by_side = np.zeros((2, shingle_ids.max() + 1), bool)
    present_by_side[(text_indices >= len(probes)).view(np.uint8), shingle_ids] = True
    is_common = present_by_side.all(axis=0)
    text_indices = text_indices[is_common[shingle_ids]]
    shingle_ids = (is_common.cumsum() - 1)[shingle_ids[is_common[shingle_ids]]]

    overlaps = np.zeros((len(probes), len(targets)))
    num_common = np.count_nonzero(is_common)
    for start in range(0, num_common, _SHINGLES_PER_BATCH):
        in_batch = (shingle_ids >= start) & (shingle_ids < start + _SHINGLES_PER_BATCH)
        incidence = np.zeros(
            (len(sizes), min(_SHINGLES_PER_BATCH, num_common - start)), np.float32
        )
        incidence[text_indices[in_batch], shingle_ids[in_batch] - start] = 1
        overlaps += incidence[: len(probes)] @ incidence[len(probes) :].T
    return (
        overlaps / (sizes[: len(probes), None] + sizes[len(probes) :] - overlaps)
        >= rule.similarity
    )


def _remove_spans(text: Column, spans: Column) -> Column:
    """Remove word spans, returning the edited ``text``, the removed character ``spans`` and their count of ``words``.

    Input spans must be sorted, each packed into a long: the start offset in the upper 32 bits and the end in the lower.
    """

    def edit_text(text: bytes, spans: np.ndarray, bounds: list[np.ndarray]) -> dict:
        max_ends = np.maximum.accumulate(spans & (2**32 - 1))
        follows_gap = (spans >> 32)[1:] > max_ends[:-1]
        merged = list(
            zip(
                (spans >> 32)[np.append(True, follows_gap)],
                max_ends[np.append(follows_gap, True)],
            )
        )
        starts, ends = np.hstack(bounds)
        original = text.decode(errors="replace")
        removed_spans = [
            _extend_span_to_next_word(
                original, int(starts[first]), int(ends[end - 1]), starts[end:]
            )
            for first, end in merged
        ]
        bounds = [0, *itertools.chain.from_iterable(removed_spans), len(original)]
        edited_text = "".join(
            original[start:end] for start, end in zip(bounds[::2], bounds[1::2])
        )
        return {
            "text": edited_text,
            "spans": removed_spans,
            "words": sum(end - first for first, end in merged),
        }

    def edit_slice(
        texts: list[bytes], spans: pa.Array, splitter: WordSplitter
    ) -> pa.Array:
        bounds = {row: [] for row, text in enumerate(texts) if text}
        rows = list(bounds)
        for words in splitter.windows([texts[row] for row in rows]):
            for text_idx, offset, *word_range in zip(
                words.rows, words.text_offsets, words.text_bounds, words.text_bounds[1:]
            ):
                char_bounds = np.array(
                    [words.starts[slice(*word_range)], words.ends[slice(*word_range)]]
                )
                bounds[rows[text_idx]].append(
                    (char_bounds + words.characters_before - offset).astype(np.int32)
                )
        edits = {
            row: edit_text(texts[row], spans[row].values.to_numpy(), bounds[row])
            for row in rows
        }
        return pa.array(
            [edits.get(row, {"spans": [], "words": 0}) for row in range(len(texts))],
            _EDIT_RESULT_TYPE,
        )

    def edit_batches(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        splitter = WordSplitter()
        for texts, spans in batches:
            for rows in iter_slices(texts):
                yield edit_slice(texts[rows].to_pylist(), spans[rows], splitter)

    return F.arrow_udf(edit_batches, from_arrow_type(_EDIT_RESULT_TYPE))(text, spans)


def _extend_span_to_next_word(
    text: str, start: int, end: int, next_word_starts: np.ndarray
) -> tuple[int, int]:
    """Extend a span to the next word or line break. The line break is included only if the span starts its line."""
    next_word = int(next_word_starts[0]) if len(next_word_starts) else len(text)
    line_break = text.find("\n", end, next_word)
    if line_break < 0:
        return start, next_word
    return start, line_break + (start == 0 or text[start - 1] == "\n")
