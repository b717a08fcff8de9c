"""Detect benchmark contamination in training documents using spaced seeds, which tolerate a few substituted words."""

import itertools
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.functions.arrays import nested_literal
from tillwise.llm.corpus import (
    DOCUMENT_KEY_COLUMNS,
    annotate,
    document_key_exprs,
    join_findings,
    split_batches,
    stored,
    to_utf8_bytes,
)
from tillwise.llm.words import WordBatch, WordSplitter, mix_hash
from tillwise.operators.joins import lookup

_FILTER_BITS_PER_SEED = 256
_LARGEST_FILTER_BITS = 2**28
_PROBE_SHIFTS = (0, 32)
# Maximum number of benchmark contexts a hit is compared with; above this, a key join finds the same overlaps.
_CONTEXTS_PER_SEED = 16


def _mask_offsets(mask: str) -> list[int]:
    return [offset for offset, digit in enumerate(mask) if digit == "1"]


@dataclass(frozen=True)
class OverlapRule:
    """Two texts overlap where ``window`` aligned words differ in at most ``substitutions`` positions.

    A mask hashes the words at its 1 positions and ignores those at its 0 positions. The masks must be lossless: for
    any placement of the substitutions, some mask must fit in the window with no substitution at a 1 position.
    """

    window: int = 13
    substitutions: int = 2
    masks: Sequence[str] = ("1111111", "1110010111", "10101110011")

    def __post_init__(self) -> None:
        seed_placements = [
            {shift + offset for offset in _mask_offsets(mask)}
            for mask in self.masks
            for shift in range(self.window - len(mask) + 1)
        ]
        for substituted in itertools.combinations(
            range(self.window), self.substitutions
        ):
            if not any(seed.isdisjoint(substituted) for seed in seed_placements):
                raise ValueError(
                    f"The masks miss a window whose words {substituted} are substituted."
                )

    @property
    def reach(self) -> int:
        """The maximum number of words by which a window can start before the seed it contains."""
        return self.window - min(map(len, self.masks))

    @property
    def needed(self) -> int:
        """The minimum number of matching words in a window."""
        return self.window - self.substitutions

    def completions(self, mask: str) -> list[dict[str, int]]:
        """List every way to extend a seed to an overlap, as a window ``shift`` and a bitmask of ``agreeing`` words."""
        seed = {self.reach + offset for offset in _mask_offsets(mask)}
        windows = (
            (shift, set(range(shift, shift + self.window)))
            for shift in range(self.reach + 1)
        )
        return [
            {
                "shift": shift,
                "agreeing": sum(
                    1 << offset for offset in window.difference(substituted)
                ),
            }
            for shift, window in windows
            if seed <= window
            for substituted in itertools.combinations(window - seed, self.substitutions)
        ]


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Add a ``contaminated`` flag, the smallest overlapping ``item_id`` and ``overlap_starts`` to every row.

    ``benchmark`` has ``item_id`` and ``text``. Case, punctuation and whitespace are ignored. The starts are the
    zero-based word positions of the overlapping windows; where a window extends beyond a text, the missing words count
    as substitutions. An item with fewer than ``rule.needed`` words must match in full, and its start is the position
    of that match. There is no minimum item length, so exclude items that are just common phrases from the benchmark.

    Long texts are processed in windows and use about five times their size in memory. Null and empty texts never
    match. Null ids and duplicate rows, on either side, are matched like any other. Other columns pass through unless
    they share a name with one of the three output columns. With an empty benchmark nothing is flagged.
    """
    findings = (
        _find_overlaps(docs, benchmark, rule)
        .groupBy(*DOCUMENT_KEY_COLUMNS)
        .agg(
            F.min("item_id").alias("item_id"),
            F.sort_array(F.collect_set("start")).alias("starts"),
        )
    )
    columns = {
        "contaminated": F.col("starts").isNotNull(),
        "item_id": F.col("item_id"),
        "overlap_starts": F.coalesce("starts", F.array()),
    }
    return annotate(docs, stored(findings), columns)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Drop the rows that ``flag_contaminated`` would flag, preserving all columns."""
    contaminated = stored(
        _find_overlaps(docs, benchmark, rule).select(*DOCUMENT_KEY_COLUMNS).distinct()
    )
    keyed_docs = docs.select(*document_key_exprs(), F.struct("*").alias("row"))
    return join_findings(keyed_docs, contaminated, "left_anti").select("row.*")


def _find_overlaps(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule
) -> DataFrame:
    """Return the ``start`` and an ``item_id`` for each document's overlapping windows, once per matching seed."""
    items = benchmark.select(F.col("item_id").cast("long"), to_utf8_bytes())
    # A short item has a single seed that covers all its words.
    short_item_masks = ["1" * num_words for num_words in range(1, rule.needed)]
    covers_short_item = F.when(
        F.col("words") < rule.needed, F.col("mask") == F.repeat(F.lit("1"), "words")
    )
    # Items generated from one template share long spans; deduplicate them so each is verified only once.
    item_seeds = stored(
        _extract_seeds(items, rule, [*rule.masks, *short_item_masks])
        .filter(covers_short_item.otherwise(F.col("mask").isin(*rule.masks)))
        .groupBy(
            "seed",
            "mask",
            "context",
            F.least("words", F.lit(rule.needed)).alias("needed"),
        )
        .agg(F.min("item_id").alias("item_id"))
    )
    masks = [mask for (mask,) in item_seeds.select("mask").distinct().collect()]
    bloom_filter = docs.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(item_seeds)
    )
    hits = stored(
        _extract_seeds(
            docs.select(*document_key_exprs(), to_utf8_bytes()),
            rule,
            masks,
            bloom_filter,
        )
    )

    spaced_seeds, short_item_seeds = (
        item_seeds.filter(f"needed {operator} {rule.needed}") for operator in "=<"
    )
    hot_seeds = stored(
        spaced_seeds.groupBy("seed").count().filter(F.col("count") > _CONTEXTS_PER_SEED)
    )
    if hot_seeds.isEmpty():
        overlaps = _verify_hits_by_comparison(hits, item_seeds, rule)
    else:
        common, rare = (
            lookup(spaced_seeds, hot_seeds, "seed", how, key_counts=hot_seeds)
            for how in ("left_semi", "left_anti")
        )
        overlaps = _verify_hits_by_comparison(
            hits, rare.unionByName(short_item_seeds), rule
        ).union(
            _verify_hits_by_key_join(
                lookup(hits, hot_seeds, "seed", "left_semi"), common, rule
            )
        )
    return overlaps.selectExpr(
        *DOCUMENT_KEY_COLUMNS,
        "item_id",
        f"greatest(position - {rule.reach} + shift, 0) AS start",
    )


def _verify_hits_by_comparison(
    hits: DataFrame, item_seeds: DataFrame, rule: OverlapRule
) -> DataFrame:
    """Verify each hit word by word against each of the few contexts that its seed has in the benchmark."""
    contexts = item_seeds.selectExpr(
        "seed", "context AS item_context", "needed", "item_id"
    )
    width = rule.reach + rule.window
    match_bits_sql = " + ".join(
        f"IF(context[{offset}] = item_context[{offset}], {1 << offset}L, 0)"
        for offset in range(width)
    )
    return (
        lookup(hits, contexts, "seed")
        .withColumn("agreeing", F.expr(match_bits_sql))
        .withColumn(
            "shift",
            F.expr(
                f"explode(sequence(IF(needed < {rule.needed}, {rule.reach}, 0), {rule.reach}))"
            ),
        )
        .filter(
            f"bit_count(shiftright(agreeing, shift) & {2**rule.window - 1}L) >= needed"
        )
        .select(*DOCUMENT_KEY_COLUMNS, "item_id", "position", "shift")
    )


def _verify_hits_by_key_join(
    hits: DataFrame, item_seeds: DataFrame, rule: OverlapRule
) -> DataFrame:
    """Verify hits on seeds that many items share, such as a question stem, without pairing each hit with each item.

    Both sides derive a join key from each set of additional words that would extend the seed to an overlap. The
    benchmark side then has one row per key, so the join grows only with the number of hits.
    """
    completions_by_mask = nested_literal(
        {mask: rule.completions(mask) for mask in rule.masks},
        "map<string, array<struct<shift int, agreeing bigint>>>",
    )
    offsets = range(rule.reach + rule.window)
    present_bits_sql = " + ".join(
        f"IF(context[{offset}] IS NULL, 0, {1 << offset}L)" for offset in offsets
    )
    words = ", ".join(
        f"IF(getbit(agreeing, {offset}) = 1, context[{offset}], NULL)"
        for offset in offsets
    )

    def with_join_keys(seeds: DataFrame) -> DataFrame:
        expanded = seeds.withColumn("present", F.expr(present_bits_sql)).select(
            "*", F.inline(completions_by_mask[F.col("mask")])
        )
        return expanded.filter("present & agreeing = agreeing").selectExpr(
            "*", f"xxhash64(agreeing, {words}) AS key"
        )

    join_keys = ["seed", "shift", "key"]
    items = stored(
        with_join_keys(item_seeds)
        .groupBy(*join_keys)
        .agg(F.min("item_id").alias("item_id"))
    )
    return lookup(
        with_join_keys(hits).select(*DOCUMENT_KEY_COLUMNS, "position", *join_keys),
        items,
        join_keys,
    ).select(*DOCUMENT_KEY_COLUMNS, "item_id", "position", "shift")


def _extract_seeds(
    texts: DataFrame,
    rule: OverlapRule,
    masks: Sequence[str],
    bloom_filter: Broadcast | None = None,
) -> DataFrame:
    """Return the seeds that pass the optional Bloom filter, with their text's id columns, position and context."""
    id_columns = texts.drop("text").columns

    def build_seed_batch(
        batch: pa.RecordBatch, words: WordBatch, mask: str
    ) -> pa.RecordBatch:
        seeds = _masked_hashes(words.hashes, mask)
        candidates = (
            np.arange(len(seeds))
            if bloom_filter is None
            else _probe_bloom_filter(seeds, bloom_filter.value)
        )
        positions = words.in_one_text(candidates, len(mask))
        text_indices = words.text_no[positions]
        return pa.record_batch(
            {
                **{
                    name: batch[name].take(words.rows[text_indices])
                    for name in id_columns
                },
                "seed": seeds[positions].view(np.int64),
                "mask": pa.repeat(mask, len(positions)),
                "position": words.place_in_text(positions),
                "words": np.diff(words.text_bounds)[text_indices].astype(np.int32),
                "context": _extract_contexts(words, positions, rule),
            }
        )

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        splitter = WordSplitter()
        for batch in split_batches(batches):
            for words in splitter.windows(
                batch["text"].to_pylist(), overlap=rule.window
            ):
                yield from (
                    build_seed_batch(batch, words, mask) for mask in sorted(set(masks))
                )

    key_schema = ", ".join(f"{name} long" for name in (*id_columns, "seed"))
    return texts.mapInArrow(
        hash_batches,
        f"{key_schema}, mask string, position int, words int, context array<long>",
    )


def _masked_hashes(hashes: np.ndarray, mask: str) -> np.ndarray:
    seeds = np.zeros(max(len(hashes) - len(mask) + 1, 0), np.uint64)
    multipliers = mix_hash(
        np.arange(len(mask), dtype=np.uint64) + np.uint64(int(mask, 2) << 8)
    ) | np.uint64(1)
    for offset in _mask_offsets(mask):
        seeds += hashes[offset : offset + len(seeds)] * multipliers[offset]
    return seeds


def _extract_contexts(
    words: WordBatch, positions: np.ndarray, rule: OverlapRule
) -> pa.Array:
    """Return the word hashes that windows around each position can span, padded with nulls outside the text."""
    context_positions = positions[:, None] + np.arange(-rule.reach, rule.window)
    text_indices = words.text_no[positions, None]
    out_of_bounds = (context_positions < words.text_bounds[text_indices]) | (
        context_positions >= words.text_bounds[text_indices + 1]
    )
    hashes = pa.array(
        words.hashes.take(context_positions.ravel(), mode="clip").view(np.int64),
        mask=out_of_bounds.ravel(),
    )
    return pa.ListArray.from_arrays(
        np.arange(len(positions) + 1, dtype=np.int32) * context_positions.shape[1],
        hashes,
    )


def _build_bloom_filter(item_seeds: DataFrame) -> np.ndarray:
    """Build a Bloom filter of the benchmark seeds, at most 32 MB. It only prunes non-matching seeds before the join."""
    num_bits = min(
        2 ** (item_seeds.count() * _FILTER_BITS_PER_SEED + 64).bit_length(),
        _LARGEST_FILTER_BITS,
    )
    probes = F.array(
        *(
            F.shiftrightunsigned("seed", shift).bitwiseAND(num_bits - 1)
            for shift in _PROBE_SHIFTS
        )
    )
    cells = (
        item_seeds.select(F.explode(probes).alias("bit"))
        .groupBy(F.expr("int(bit div 64) AS cell"))
        .agg(F.expr("bit_or(shiftleft(1L, int(bit % 64))) AS bits"))
        .toArrow()
    )
    bloom_filter = np.zeros(num_bits // 64, np.int64)
    bloom_filter[cells["cell"].to_numpy()] = cells["bits"].to_numpy()
    return bloom_filter


def _probe_bloom_filter(seeds: np.ndarray, bloom_filter: np.ndarray) -> np.ndarray:
    positions = np.arange(len(seeds))
    seeds = seeds.view(np.int64)
    for shift in _PROBE_SHIFTS:
        bit_indices = (seeds >> shift) & (64 * len(bloom_filter) - 1)
        passed = np.flatnonzero(
            (bloom_filter[bit_indices >> 6] >> (bit_indices & 63)) & 1 != 0
        )
        positions = positions[passed]
        seeds = seeds[passed]
    return positions
