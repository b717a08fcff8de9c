"""Build connected components of verified near-duplicates from locality-sensitive hashing (LSH) buckets.

Candidate pairs are never materialized as rows. Each bucket is split into tiles of bounded size; a task compares the
members of a tile and emits only enough edges to connect them. Every bucket is fully verified, regardless of its size.
"""

import itertools
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.llm.corpus import stored
from tillwise.operators.graphs import connected_components
from tillwise.operators.joins import lookup
from tillwise.session import get_shuffle_partitions

# Takes two lists of contents and returns a boolean matrix of which items in the first match which in the second.
Matcher = Callable[[list, list], np.ndarray]

_ROWS_PER_BATCH = 2048


def find_candidate_buckets(
    assignments: DataFrame, bucket_condition: str = "true"
) -> DataFrame:
    """Return the distinct (``bucket``, ``node``) assignments in multi-member buckets, with the bucket's ``size``.

    Near-duplicates collide in many hash tables, so buckets with the same nodes are merged. ``bucket_condition`` is an
    additional SQL predicate on aggregates of a bucket's assignments.
    """
    bucket_signatures = stored(
        assignments.groupBy("bucket")
        .agg(
            F.count("*").alias("count"),
            F.expr(f"IF({bucket_condition}, bit_xor(xxhash64(node)), NULL) AS roster"),
        )
        .filter("count > 1 AND roster IS NOT NULL")
    )
    members = lookup(
        assignments, bucket_signatures, "bucket", key_counts=bucket_signatures
    )
    return stored(
        members.selectExpr(
            "xxhash64(roster, count) AS bucket", "node", "count AS size"
        ).distinct()
    )


def find_verified_components(
    members: DataFrame, matcher: Matcher, block_size: int
) -> DataFrame:
    """Return the ``component`` of each ``node`` that matches another node in one of its buckets.

    ``members`` is the output of ``find_candidate_buckets`` plus each node's ``content``. A bucket larger than
    ``block_size`` is first compared only within random blocks, in two rounds, which connects a large cluster of
    near-duplicates in linear time. Then only the members outside the bucket's largest component are compared with the
    whole bucket.
    """
    num_blocks = F.ceil(F.col("size") / block_size)
    members = members.withColumn("draw", F.xxhash64("bucket", "node"))
    members_by_round = members.withColumn(
        "deal", _explode_block_ids(F.least(num_blocks, F.lit(2)))
    )
    block_tiles = _assign_tiles(
        members_by_round,
        F.pmod(F.xxhash64("draw", "deal"), num_blocks),
        F.col("deal"),
        is_probe=True,
        is_target=True,
    )
    components = connected_components(_find_edges(block_tiles, matcher))

    large_buckets = members.filter(F.col("size") > block_size)
    if large_buckets.isEmpty():
        return components
    large_buckets = stored(
        large_buckets.join(components, "node", "left").withColumn(
            "node", F.coalesce("component", "node")
        )
    )
    largest_components = stored(
        large_buckets.groupBy("bucket", "node")
        .count()
        .groupBy("bucket")
        .agg(
            F.expr("max_by(node, (count, node)) AS core"),
            F.expr("sum(count) - max(count) AS strays"),
        )
        .filter("strays > 0")
    )
    unresolved = lookup(large_buckets, largest_components, "bucket")
    num_probe_blocks = F.ceil(F.col("strays") / block_size)
    probes = _assign_tiles(
        unresolved.filter("node != core"),
        _explode_block_ids(num_blocks),
        F.pmod("draw", num_probe_blocks),
        True,
        False,
    )
    targets = _assign_tiles(
        unresolved,
        F.pmod("draw", num_blocks),
        _explode_block_ids(num_probe_blocks),
        False,
        True,
    )
    remaining_edges = _find_edges(probes.unionByName(targets), matcher)
    return connected_components(
        remaining_edges.union(components.select("node", "component"))
    )


def _explode_block_ids(num_blocks: Column) -> Column:
    return F.explode(F.sequence(F.lit(0), num_blocks - 1))


def _assign_tiles(
    members: DataFrame,
    block_id: Column,
    probe_block_id: Column,
    is_probe: bool,
    is_target: bool,
) -> DataFrame:
    return (
        members.withColumn("block", block_id)
        .withColumn("stray_block", probe_block_id)
        .select(
            F.xxhash64("bucket", "block", "stray_block").alias("tile"),
            F.lit(is_probe).alias("is_probe"),
            F.lit(is_target).alias("is_target"),
            "node",
            "content",
        )
    )


def _find_edges(tiles: DataFrame, matcher: Matcher) -> DataFrame:
    """Return edges that preserve the connectivity of the matching probe-target pairs in each tile."""

    def iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            for offset in range(0, len(batch), _ROWS_PER_BATCH):
                yield from batch.slice(offset, _ROWS_PER_BATCH).to_pylist()

    def iter_tile_edges(tile: list[dict]) -> Iterator[tuple[int, int]]:
        probes, targets = (
            [row for row in tile if row[role]] for role in ("is_probe", "is_target")
        )
        if probes and targets:
            matches = matcher(
                [row["content"] for row in probes], [row["content"] for row in targets]
            )
            node_pairs = (
                (probes[probe]["node"], targets[target]["node"])
                for probe, target in _spanning_forest_edges(matches)
            )
            yield from {
                (min(pair), max(pair)) for pair in node_pairs if pair[0] != pair[1]
            }

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        by_tile = itertools.groupby(iter_rows(batches), lambda row: row["tile"])
        edges = (edge for _, tile in by_tile for edge in iter_tile_edges(list(tile)))
        while edge_batch := list(itertools.islice(edges, _ROWS_PER_BATCH)):
            yield pa.record_batch(
                list(np.array(edge_batch, np.int64).T), ["source", "target"]
            )

    partitioned = tiles.repartition(
        get_shuffle_partitions(tiles.sparkSession), "tile"
    ).sortWithinPartitions("tile")
    return partitioned.mapInArrow(process_partition, "source long, target long")


def _spanning_forest_edges(matches: np.ndarray) -> Iterator[tuple[int, int]]:
    """Yield at most rows + columns true cells that preserve the connectivity of the bipartite match matrix."""
    if np.count_nonzero(matches) <= sum(matches.shape):
        yield from zip(*np.nonzero(matches))
        return
    roots = np.arange(matches.shape[1])
    for row, row_matches in enumerate(matches):
        matched_roots = list(set(roots[row_matches].tolist()))
        yield from ((row, column) for column in matched_roots)
        for root in matched_roots[1:]:
            roots[roots == root] = matched_roots[0]
