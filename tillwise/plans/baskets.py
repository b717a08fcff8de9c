"""Basket affinity, bundle and co-purchase network jobs."""

from pyspark.sql import DataFrame, SparkSession

from tillwise.operators import baskets, bundles, cross_sell, product_network
from tillwise.operators.baskets import MAX_BASKET_ITEMS, MIN_PAIR_COUNT, TOP_N_ITEMS
from tillwise.operators.lines import LINE_KEYS, with_categories
from tillwise.operators.segmentation import segment_households
from tillwise.plans.sizing import sized_by_purchases
from tillwise.session import run_concurrently
from tillwise.sources.extracts import BASKET_AFFINITY, publish_extract
from tillwise.sources.inputs import (
    COMMODITIES,
    PURCHASES,
    SALES,
    Source,
    read_input,
    read_inputs,
)
from tillwise.sources.storage import materialize

_BASKET_LINES = PURCHASES.plus("basket_id", "product_id")
_BASKET_INPUTS = (_BASKET_LINES, COMMODITIES)


@sized_by_purchases
def basket_affinity(
    spark: SparkSession,
    input_dir: Source,
    output_dir: str | None = None,
    top_n_items: int = TOP_N_ITEMS,
    min_pair_count: int = MIN_PAIR_COUNT,
    max_basket_items: int = MAX_BASKET_ITEMS,
) -> DataFrame:
    """Publish frequent commodity pairs with their support, confidence, lift and cross-sell direction."""
    lines, products = read_inputs(spark, input_dir, _BASKET_LINES, "product")
    itemsets = _build_itemsets(lines, products, top_n_items, max_basket_items)
    rules = baskets.basket_affinity(
        baskets.compute_association_metrics(itemsets, min_pair_count),
        _get_item_departments(lines, products),
    )
    return publish_extract(rules, BASKET_AFFINITY, output_dir)


def categorized_lines(spark: SparkSession, input_dir: Source) -> DataFrame:
    """Return every purchase line with its commodity and department."""
    return with_categories(
        *read_inputs(spark, input_dir, PURCHASES.plus(*LINE_KEYS), "product")
    ).select(*LINE_KEYS, "item", "department")


@sized_by_purchases
def top_items(
    spark: SparkSession, input_dir: Source, top_n_items: int = TOP_N_ITEMS
) -> DataFrame:
    """Return the top commodities by basket count."""
    return baskets.top_items(
        baskets.collect_basket_items(*read_inputs(spark, input_dir, *_BASKET_INPUTS)),
        top_n_items,
    )


def item_department(spark: SparkSession, input_dir: Source) -> DataFrame:
    """Return the department with the most purchase lines for each commodity."""
    return _get_item_departments(
        *read_inputs(spark, input_dir, PURCHASES.plus("product_id"), "product")
    )


@sized_by_purchases
def commodity_ranking(spark: SparkSession, input_dir: Source) -> DataFrame:
    """Rank all commodities by basket count and add each one's most frequent department."""
    lines, products = read_inputs(spark, input_dir, _BASKET_LINES, "product")
    basket_counts = baskets.count_item_baskets(
        baskets.collect_basket_items(lines, products)
    )
    return baskets.rank_commodities(
        basket_counts, _get_item_departments(lines, products)
    )


@sized_by_purchases
def basket_itemsets(spark: SparkSession, input_dir: Source) -> DataFrame:
    """Build a sorted itemset of top commodities per basket for association rule mining."""
    itemsets = _build_itemsets(*read_inputs(spark, input_dir, *_BASKET_INPUTS))
    return itemsets.selectExpr("basket_id", "items", "size(items) AS item_count")


@sized_by_purchases
def pair_counts(spark: SparkSession, input_dir: Source) -> DataFrame:
    """Count the baskets containing each pair of top commodities, with no minimum support."""
    return baskets.count_item_pairs(
        _build_itemsets(*read_inputs(spark, input_dir, *_BASKET_INPUTS))
    )


@sized_by_purchases
def association_metrics(spark: SparkSession, input_dir: Source) -> DataFrame:
    """Compute unrounded support, confidence and lift for frequent commodity pairs."""
    metrics = baskets.compute_association_metrics(
        _build_itemsets(*read_inputs(spark, input_dir, *_BASKET_INPUTS))
    )
    return metrics.select(
        "item_a", "item_b", *BASKET_AFFINITY.span("basket_count", "lift")
    )


@sized_by_purchases
def segment_basket_affinity(spark: SparkSession, input_dir: Source) -> DataFrame:
    """Return frequent commodity pairs per segment, with their overall lift for comparison."""
    lines, products = read_inputs(
        spark, input_dir, SALES.plus("product_id"), COMMODITIES
    )
    itemsets, households = run_concurrently(
        spark,
        lambda: _build_itemsets(lines, products),
        lambda: segment_households(lines),
    )
    return baskets.compute_segment_affinity(itemsets, households)


@sized_by_purchases
def household_cross_sell(spark: SparkSession, input_dir: Source) -> DataFrame:
    """Recommend up to three commodities that each household has never bought, using association rules."""
    lines, products = read_inputs(
        spark, input_dir, _BASKET_LINES.plus("household_key"), "product"
    )
    all_baskets = materialize(baskets.collect_basket_items(lines, products))
    top_item_names = baskets.get_top_item_names(all_baskets)
    associations = baskets.compute_association_metrics(
        baskets.build_itemsets(all_baskets, top_item_names)
    )
    rules = baskets.basket_affinity(
        associations, _get_item_departments(lines, products)
    )
    return cross_sell.household_cross_sell(lines, products, rules, top_item_names)


@sized_by_purchases
def next_trip_affinity(spark: SparkSession, input_dir: Source) -> DataFrame:
    """Compute the affinity between commodities bought on a household's consecutive shopping days."""
    lines, products = read_inputs(
        spark, input_dir, _BASKET_LINES.plus("household_key", "day_no"), COMMODITIES
    )
    return cross_sell.next_trip_affinity(
        lines,
        products,
        baskets.get_top_item_names(baskets.collect_basket_items(lines, products)),
    )


@sized_by_purchases
def frequent_commodity_sets(spark: SparkSession, input_dir: Source) -> DataFrame:
    """Mine frequent commodity itemsets of any size."""
    return _mine_frequent_itemsets(spark, input_dir).drop("basket_count")


@sized_by_purchases
def bundle_rules(spark: SparkSession, input_dir: Source) -> DataFrame:
    """Build cross-sell rules with multi-item antecedents, excluding those made redundant by a simpler rule."""
    return bundles.bundle_rules(_mine_frequent_itemsets(spark, input_dir))


@sized_by_purchases
def product_companions(spark: SparkSession, input_dir: Source) -> DataFrame:
    """Return the ten most frequently co-purchased products for each product."""
    return product_network.product_companions(
        _materialize_product_sets(spark, input_dir)
    )


@sized_by_purchases
def product_affinity_groups(spark: SparkSession, input_dir: Source) -> DataFrame:
    """Find connected components of products linked by strong co-purchase affinity."""
    return product_network.affinity_groups(_materialize_product_sets(spark, input_dir))


@sized_by_purchases
def anchor_product_rank(spark: SparkSession, input_dir: Source) -> DataFrame:
    """Compute each product's centrality in the co-purchase network."""
    return product_network.anchor_rank(_materialize_product_sets(spark, input_dir))


def approx_frequent_product_pairs(spark: SparkSession, input_dir: Source) -> DataFrame:
    """Find the most frequent pairs across all products, with no limit on basket size."""
    return product_network.frequent_pairs(read_input(spark, input_dir, _BASKET_LINES))


def _build_itemsets(
    lines: DataFrame,
    products: DataFrame,
    top_n: int = TOP_N_ITEMS,
    max_items: int = MAX_BASKET_ITEMS,
) -> DataFrame:
    all_baskets = materialize(baskets.collect_basket_items(lines, products))
    return baskets.build_itemsets(
        all_baskets, baskets.get_top_item_names(all_baskets, top_n), max_items
    )


def _get_item_departments(lines: DataFrame, products: DataFrame) -> DataFrame:
    return baskets.get_item_departments(baskets.count_product_lines(lines), products)


def _mine_frequent_itemsets(spark: SparkSession, input_dir: Source) -> DataFrame:
    lines, products = read_inputs(spark, input_dir, *_BASKET_INPUTS)
    return bundles.mine_frequent_itemsets(
        lines,
        products,
        baskets.get_top_item_names(baskets.collect_basket_items(lines, products)),
    )


def _materialize_product_sets(spark: SparkSession, input_dir: Source) -> DataFrame:
    return materialize(
        product_network.product_sets(read_input(spark, input_dir, _BASKET_LINES))
    )
