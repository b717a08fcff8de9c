"""Recommend commodities using sparse item-to-item affinities, stored as rows to scale to any number of items.

A candidate's score is its popularity plus its affinity with the household's purchased items. Each item contributes to
all its neighbours: the items its buyers purchase more often than their overall purchase variety would predict.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwise.models.tastes import (
    build_item_index,
    collect_household_items,
    get_purchased_items,
)
from tillwise.operators.joins import lookup, repartition_without_coalescing
from tillwise.operators.pairs import count_co_occurrences
from tillwise.session import get_shuffle_partitions
from tillwise.sources.storage import materialize

_POPULARITY_WEIGHT = 0.4
# Pseudo-count added to each item's buyer count to shrink its affinities towards zero.
_DAMPING_BUYERS = 10
# Tile size only affects how work is distributed, not the result.
_TILE_HOUSEHOLDS = 4096
_TILE_CANDIDATES = 256


def recommend_commodities(
    lines: DataFrame, products: DataFrame, cutoff: int, top_n: int = 10
) -> DataFrame:
    """Recommend ``top_n`` new items per household from purchases up to ``cutoff``, flagging those bought later."""
    history = materialize(
        get_purchased_items(lines.filter(F.col("day_no") <= cutoff), products)
    )
    item_index = build_item_index(history)
    candidates = _select_top_candidates(
        materialize(collect_household_items(history, item_index)), item_index, top_n
    )
    rank_window = Window.partitionBy("household_key").orderBy(
        F.desc("score"), "item_no"
    )
    later_purchases = get_purchased_items(
        lines.filter(F.col("day_no") > cutoff), products
    )
    return (
        lookup(candidates, item_index, "item_no", key_counts=item_index)
        .withColumn("position", F.row_number().over(rank_window))
        .filter(F.col("position") <= top_n)
        .join(
            later_purchases.withColumn("bought_later_flag", F.lit(True)),
            ["household_key", "item"],
            "left",
        )
        .select("household_key", "position", "item", "score", "bought_later_flag")
        .fillna(False, ["bought_later_flag"])
    )


def _select_top_candidates(
    item_sets: DataFrame, item_index: DataFrame, top_n: int
) -> DataFrame:
    """Return each household's ``top_n`` items by ``score`` per candidate block, a superset of its overall top items.

    A tile pairs a group of households with a block of candidates. Affinities are summed in memory within each
    tile, which avoids creating a row per household, purchased item and candidate.
    """
    household_count = max(item_sets.count(), 1)
    num_blocks = max(math.ceil(item_index.count() / _TILE_CANDIDATES), 1)
    num_groups = math.ceil(
        max(
            household_count / _TILE_HOUSEHOLDS,
            get_shuffle_partitions(item_sets.sparkSession) / num_blocks,
        )
    )
    # Encode popularity as the affinities of a sentinel item (-1) that sorts first.
    popularity = item_index.select(
        F.lit(-1), "item_no", _POPULARITY_WEIGHT * F.col("count") / household_count
    )
    affinities = (
        _compute_item_affinities(
            item_sets.select("household_key", F.explode("items")), item_index
        )
        .union(popularity)
        .groupBy("item_no", F.expr(f"int(neighbour div {_TILE_CANDIDATES}) AS block"))
        .agg(F.expr("sort_array(collect_list(struct(neighbour, weight))) AS votes"))
        .selectExpr(
            "block",
            "item_no",
            "votes.neighbour AS neighbours",
            "votes.weight AS weights",
        )
    )

    def score_tile(households: pa.Table, affinities: pa.Table) -> pa.Table:
        affinities, items = (
            affinities.sort_by("item_no"),
            households["items"].combine_chunks(),
        )
        candidates, popularity = (
            affinities[name][0].values.to_numpy() for name in ("neighbours", "weights")
        )
        item_order = np.argsort(items.flatten().to_numpy())
        purchased, buyer_rows = (
            column.to_numpy()[item_order]
            for column in (items.flatten(), items.value_parent_indices())
        )
        starts, ends = (
            np.searchsorted(purchased, affinities["item_no"].to_numpy(), side)
            for side in ("left", "right")
        )

        affinity_sums = np.zeros((len(households), len(candidates)))
        for row in np.flatnonzero(starts < ends):
            weights = np.zeros(len(candidates))
            weights[affinities["neighbours"][row].values.to_numpy() - candidates[0]] = (
                affinities["weights"][row].values
            )
            affinity_sums[buyer_rows[starts[row] : ends[row]]] += weights
        scores = (
            affinity_sums.round(9) / np.sqrt(items.value_lengths().to_numpy())[:, None]
            + popularity
        )
        in_block = (purchased >= candidates[0]) & (purchased <= candidates[-1])
        scores[buyer_rows[in_block], purchased[in_block] - candidates[0]] = -np.inf

        top_indices = np.argsort(-scores, axis=1, kind="stable")[:, :top_n]
        rows, ranks = np.nonzero(
            np.isfinite(np.take_along_axis(scores, top_indices, axis=1))
        )
        keys = households["household_key"].take(rows)
        columns = top_indices[rows, ranks]
        return pa.table(
            {
                "household_key": keys,
                "item_no": candidates[columns],
                "score": scores[rows, columns],
            }
        )

    tile_key = ("group", "block")
    households = item_sets.selectExpr(
        "*",
        f"pmod(hash(household_key), {num_groups}) AS group",
        f"explode(sequence(0, {num_blocks} - 1)) AS block",
    )
    replicated_affinities = affinities.selectExpr(
        "*", f"explode(sequence(0, {num_groups} - 1)) AS group"
    )
    tiles = (
        repartition_without_coalescing(households, *tile_key)
        .groupBy(*tile_key)
        .cogroup(
            repartition_without_coalescing(replicated_affinities, *tile_key).groupBy(
                *tile_key
            )
        )
    )
    return tiles.applyInArrow(
        score_tile, "household_key long, item_no int, score double"
    )


def _compute_item_affinities(purchases: DataFrame, item_index: DataFrame) -> DataFrame:
    """Compute a ``weight`` per item and ``neighbour``: the share of the item's buyers who buy both, above chance."""
    pair_counts = materialize(count_co_occurrences(purchases)).selectExpr(
        "stack(2, first, second, second, first) AS (item_no, neighbour)",
        "count AS together",
    )
    marginals = materialize(
        pair_counts.groupBy("item_no")
        .agg(F.sum("together").alias("pairs"))
        .join(item_index, "item_no")
    )
    total_pairs = marginals.agg(F.sum("pairs")).first()[0] or 1
    neighbour_stats = marginals.selectExpr(
        "item_no AS neighbour", f"pairs / {total_pairs} AS chance", "count"
    )
    pair_stats = lookup(
        pair_counts,
        neighbour_stats.drop("count"),
        "neighbour",
        key_counts=neighbour_stats,
    )
    return (
        lookup(pair_stats, marginals, "item_no", key_counts=marginals)
        .selectExpr(
            "item_no",
            "neighbour",
            f"(together - pairs * chance) / (count + {_DAMPING_BUYERS}) AS weight",
        )
        .filter("weight > 0")
    )
