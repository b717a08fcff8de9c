"""Market basket analysis of commodity pairs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions.arithmetic import round_doubles, sum_columns
from tillwise.functions.arrays import explode_pairs
from tillwise.operators.joins import reusable_lookup
from tillwise.operators.lines import with_categories
from tillwise.operators.ordering import with_position
from tillwise.sources.extracts import BASKET_AFFINITY

TOP_N_ITEMS = 120
MAX_BASKET_ITEMS = 40
MIN_PAIR_COUNT = 75


def collect_basket_items(
    lines: DataFrame, products: DataFrame, product_counts: DataFrame | None = None
) -> DataFrame:
    """Return each basket's sorted distinct ``items`` and its lowest household key.

    The array size is bounded by the number of commodities, regardless of the basket's line count.
    """
    return (
        with_categories(lines, products, product_counts)
        .groupBy("basket_id")
        .agg(
            F.min("household_key").alias("household_key"),
            F.sort_array(F.collect_set("item")).alias("items"),
        )
    )


def count_item_baskets(baskets: DataFrame, groups: Sequence[str] = ()) -> DataFrame:
    """Count the ``baskets`` containing each item."""
    items = baskets.select(*groups, F.explode("items").alias("item"))
    return items.groupBy(*groups, "item").agg(F.count("*").alias("baskets"))


def top_items(baskets: DataFrame, top_n: int = TOP_N_ITEMS) -> DataFrame:
    """Return the ``top_n`` items by basket count."""
    return count_item_baskets(baskets).orderBy(*_basket_count_ordering()).limit(top_n)


def get_top_item_names(baskets: DataFrame, top_n: int = TOP_N_ITEMS) -> list[str]:
    """Return the item names from ``top_items``, most frequent first."""
    return [row.item for row in top_items(baskets, top_n).collect()]


def count_product_lines(lines: DataFrame) -> DataFrame:
    return lines.groupBy("product_id").agg(F.count("*").alias("line_count"))


def get_item_departments(line_counts: DataFrame, products: DataFrame) -> DataFrame:
    """Return each sold item's line count and most frequent department, given ``count_product_lines`` output."""
    return (
        with_categories(line_counts, products)
        .groupBy("item", "department")
        .agg(*sum_columns("line_count"))
        .groupBy("item")
        .agg(
            F.expr("min_by(department, (-line_count, department)) AS department"),
            *sum_columns("line_count"),
        )
    )


def rank_commodities(
    item_counts: DataFrame, departments: DataFrame, top_n: int = TOP_N_ITEMS
) -> DataFrame:
    """Rank all items from ``count_item_baskets`` by basket count and flag the ``top_n``."""
    return (
        with_position(item_counts, _basket_count_ordering())
        .join(departments, "item")
        .selectExpr(
            "item",
            "department",
            "baskets",
            "line_count",
            "int(position) AS position",
            f"position <= {top_n} AS top_item_flag",
        )
    )


def build_itemsets(
    baskets: DataFrame, top_items: Sequence[str], max_items: int = MAX_BASKET_ITEMS
) -> DataFrame:
    """Restrict each basket to ``top_items`` and keep the baskets with 2 to ``max_items`` items remaining.

    Single-item baskets produce no pairs, and very large baskets produce many uninformative ones.
    """
    filtered_items = F.filter("items", lambda item: item.isin(list(top_items)))
    # Explode a one-element array so Spark doesn't re-evaluate the filter for every reference to the column.
    return baskets.withColumn("items", F.explode(F.array(filtered_items))).filter(
        F.size("items").between(2, max_items)
    )


def count_item_pairs(itemsets: DataFrame, groups: Sequence[str] = ()) -> DataFrame:
    """Count the ``itemsets`` containing each pair, with ``item_a < item_b``."""
    pairs = explode_pairs(
        itemsets.select(*groups, "items"), "items", "item_a", "item_b"
    )
    return pairs.groupBy(*groups, "item_a", "item_b").agg(
        F.count("*").alias("pair_basket_count")
    )


def lift(
    pair_count: Column, count_a: Column, count_b: Column, basket_count: Column
) -> Column:
    """Return the ratio of observed co-occurrence to that expected under independence."""
    return pair_count.cast("double") * basket_count / (count_a.cast("double") * count_b)


def compute_association_metrics(
    itemsets: DataFrame, min_pair_count: int = MIN_PAIR_COUNT
) -> DataFrame:
    """Compute support, confidence in both directions and lift for pairs in at least ``min_pair_count`` itemsets."""
    pairs = count_item_pairs(itemsets).filter(
        F.col("pair_basket_count") >= min_pair_count
    )
    pair_stats = join_item_attributes(pairs, count_item_baskets(itemsets), "baskets")
    return _with_association_metrics(
        pair_stats.withColumn("basket_count", itemsets.agg(F.count("*")).scalar())
    )


def basket_affinity(associations: DataFrame, departments: DataFrame) -> DataFrame:
    """Convert each pair into a cross-sell rule in the direction with the higher confidence."""
    a_is_anchor = "confidence_a_to_b >= confidence_b_to_a"
    rules = (
        join_item_attributes(associations, departments, "department")
        .selectExpr(
            "*",
            "concat(item_a, ' + ', item_b) AS category_affinity",
            f"IF({a_is_anchor}, item_a, item_b) AS anchor_item",
            f"IF({a_is_anchor}, item_b, item_a) AS recommended_item",
            "greatest(confidence_a_to_b, confidence_b_to_a) AS recommendation_confidence",
        )
        .withColumn(
            "cross_sell_opportunity",
            F.format_string(
                "Recommend %s to baskets containing %s",
                "recommended_item",
                "anchor_item",
            ),
        )
    )
    return round_doubles(rules.select(*BASKET_AFFINITY.columns), 6)


def compute_segment_affinity(
    itemsets: DataFrame, households: DataFrame, min_pair_count: int = MIN_PAIR_COUNT
) -> DataFrame:
    """Compute association metrics per segment, along with each pair's lift across all baskets."""
    segmented = reusable_lookup(
        itemsets, households.select("household_key", "segment"), "household_key"
    )
    items = count_item_baskets(segmented, ["segment"]).withColumn(
        "overall", F.sum("baskets").over(Window.partitionBy("item"))
    )
    pairs = (
        count_item_pairs(segmented, ["segment"])
        .withColumn(
            "overall",
            F.sum("pair_basket_count").over(Window.partitionBy("item_a", "item_b")),
        )
        .filter(F.col("pair_basket_count") >= min_pair_count)
        .join(
            segmented.groupBy("segment").agg(F.count("*").alias("basket_count")),
            "segment",
        )
    )
    total_baskets = itemsets.agg(F.count("*")).scalar()
    return _with_association_metrics(
        join_item_attributes(pairs, items, "baskets", "overall", groups=["segment"])
    ).select(
        "segment",
        "item_a",
        "item_b",
        *BASKET_AFFINITY.span("basket_count", "lift"),
        lift(
            F.col("overall"), F.col("overall_a"), F.col("overall_b"), total_baskets
        ).alias("overall_lift"),
    )


def _basket_count_ordering() -> list[Column]:
    return [F.desc("baskets"), F.asc("item")]


def join_item_attributes(
    pairs: DataFrame, items: DataFrame, *columns: str, groups: Sequence[str] = ()
) -> DataFrame:
    """Join the given ``columns`` of ``items`` to both sides of each pair, with ``_a`` and ``_b`` suffixes."""
    for side in ("a", "b"):
        renamed = items.selectExpr(
            *groups, *(f"{name} AS {name}_{side}" for name in ("item", *columns))
        )
        pairs = pairs.join(renamed, [*groups, f"item_{side}"])
    return pairs


def _with_association_metrics(pairs: DataFrame) -> DataFrame:
    pair_count, count_a, count_b, basket_count = map(
        F.col, ("pair_basket_count", "baskets_a", "baskets_b", "basket_count")
    )
    return pairs.withColumns(
        {
            "support": pair_count / basket_count,
            "confidence_a_to_b": pair_count / count_a,
            "confidence_b_to_a": pair_count / count_b,
            "lift": lift(pair_count, count_a, count_b, basket_count),
        }
    )
