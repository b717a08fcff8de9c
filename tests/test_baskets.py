import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from tests.support import (
    assert_same_rows,
    make_purchase,
    run_reference_query,
    write_tables,
)
from tillwise.operators import graphs
from tillwise.plans import baskets


def write_baskets(input_dir, contents: list[str]) -> str:
    """Write input tables with one basket per string and one commodity per character."""
    lines = [
        make_purchase(1, basket, 1, ord(item))
        for basket, items in enumerate(contents)
        for item in items
    ]
    products = [(ord(item), "PANTRY", item) for item in set("".join(contents))]
    return write_tables(input_dir, transaction_data=lines, product=products)


def components_by_search(edges) -> list[set]:
    neighbours = defaultdict(set)
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    components = []
    while neighbours:
        component = set()
        frontier = {next(iter(neighbours))}
        while frontier:
            component |= frontier
            frontier = set().union(*map(neighbours.pop, frontier)) - component
        components.append(component)
    return components


def pagerank_by_power_iteration(edges) -> dict:
    sources, targets, weights = map(np.array, zip(*edges))
    nodes = np.unique(sources)
    sources = np.searchsorted(nodes, sources)
    targets = np.searchsorted(nodes, targets)
    transition_probs = weights / np.bincount(sources, weights)[sources]
    scores = np.zeros(len(nodes))
    for _ in range(300):
        scores = 0.15 / len(nodes) + 0.85 * np.bincount(
            targets, scores[sources] * transition_probs
        )
    return dict(zip(nodes.tolist(), scores))


def test_cross_sell_rules_match_hand_computed_values(spark, tmp_path):
    rules_df = baskets.basket_affinity(
        spark, write_baskets(tmp_path, ["AB", "ABC", "AC", "B", "AA"]), min_pair_count=2
    )
    assert [tuple(row)[4:] for row in rules_df.collect()] == [
        (
            3,
            2,
            0.666667,
            0.666667,
            1,
            1,
            f"A + {item}",
            item,
            "A",
            1,
            f"Recommend A to baskets containing {item}",
        )
        for item in "BC"
    ]


def test_basket_size_limit_applies_after_top_n_filter_with_name_tiebreak(
    spark, tmp_path
):
    input_dir = write_baskets(tmp_path, ["ABC", "ABD", "AC", "BD"])
    rules = baskets.basket_affinity(
        spark, input_dir, top_n_items=3, min_pair_count=1, max_basket_items=2
    ).collect()
    assert [(row.category_affinity, row.basket_count) for row in rules] == [
        ("A + B", 2),
        ("A + C", 2),
    ]


def test_frequent_itemsets_have_no_size_limit(spark, tmp_path):
    itemsets = baskets.frequent_commodity_sets(
        spark, write_baskets(tmp_path, ["ABCDEFGH"] * 10 + ["AZ"] * 9)
    ).collect()
    assert len(itemsets) == 2**8 - 1
    assert max(row.item_count for row in itemsets) == 8


def test_connected_components_match_bfs_on_chain_star_and_random_edges(shuffling_spark):
    rng = random.Random(3)
    edges = [(node, node + 1) for node in range(1500)] + [
        (2**62, -leaf) for leaf in range(1, 500)
    ]
    edges += [
        (rng.randrange(5000, 6000), rng.randrange(6000, 7000)) for _ in range(900)
    ]
    rng.shuffle(edges)
    components = defaultdict(set)
    edges_df = shuffling_spark.createDataFrame(edges, ["source", "target"])
    for row in graphs.connected_components(edges_df, edges_per_task=500).collect():
        components[row.component].add(row.node)
    assert sorted(map(sorted, components.values())) == sorted(
        map(sorted, components_by_search(edges))
    )


def test_affinity_groups_match_connected_components_of_strong_links(spark, sample_dir):
    links = run_reference_query(sample_dir, "product_links").query(
        "50 * shared >= baskets + companion_baskets - shared"
    )
    degrees = Counter(links["product_id"])
    expected = [
        (product, min(group), len(group), degrees[product])
        for group in components_by_search(
            zip(links["product_id"], links["companion_id"])
        )
        for product in group
    ]
    assert_same_rows(
        baskets.product_affinity_groups(spark, sample_dir).collect(), expected
    )


def test_pagerank_converges_within_tolerance_on_slowly_mixing_graphs(shuffling_spark):
    edges = [(node, node + 1, 1 + node % 7) for node in range(60)] + [
        (100, leaf, 1000) for leaf in range(101, 160)
    ]
    directed_edges = edges + [(b, a, weight) for a, b, weight in edges]
    ranked = graphs.pagerank(
        shuffling_spark.createDataFrame(directed_edges, ["source", "target", "weight"])
    ).collect()
    assert {row.node: row.score for row in ranked} == pytest.approx(
        pagerank_by_power_iteration(directed_edges), rel=0.001
    )


def test_anchor_rank_matches_pagerank_of_product_links(spark, sample_dir):
    links = run_reference_query(
        sample_dir, "product_links", "product_id, companion_id, shared"
    )
    ranked = baskets.anchor_product_rank(spark, sample_dir).collect()
    expected = pagerank_by_power_iteration(links.itertuples(index=False))
    assert {row.product_id: row.score for row in ranked} == pytest.approx(
        expected, rel=0.001
    )
    totals = links.groupby("product_id")["shared"].agg(["count", "sum"])
    assert_same_rows([row[:3] for row in ranked], totals.itertuples())
