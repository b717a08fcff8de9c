"""Mine frequent commodity itemsets of any size and derive association rules from them."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.functions.arrays import string_array_literal
from tillwise.operators.baskets import MAX_BASKET_ITEMS
from tillwise.operators.joins import (
    lookup,
    repartition_without_coalescing,
    union_by_name,
)
from tillwise.operators.lines import with_item_number
from tillwise.sources.storage import materialize

MIN_SET_BASKETS = 10
MIN_SET_SUPPORT = Fraction(1, 500)


def mine_frequent_itemsets(
    lines: DataFrame,
    products: DataFrame,
    top_items: list[str],
    min_baskets: int = MIN_SET_BASKETS,
    min_support: Fraction = MIN_SET_SUPPORT,
) -> DataFrame:
    """Find all frequent itemsets of ``top_items``, using the same basket filter as ``build_itemsets``.

    Itemsets grow by one item per pass. Each pass extends only the frequent itemsets within each basket and
    shuffles only partial counts. FP-growth would instead send all of an item's baskets to a single task.
    """
    # Order rare items first: itemsets are only extended by later items, so the most frequent get the fewest extensions.
    item_names = top_items[::-1]
    baskets = (
        with_item_number(lines, products, item_names)
        .groupBy("basket_id")
        .agg(F.expr("sort_array(collect_set(item_no - 1)) AS later_items"))
        .filter(F.size("later_items").between(2, MAX_BASKET_ITEMS))
    )
    baskets = materialize(
        repartition_without_coalescing(baskets, "basket_id").drop("basket_id")
    )
    basket_count = baskets.count()
    threshold = max(min_baskets, math.ceil(min_support * basket_count))

    # An extension encodes a frequent itemset's ID and one additional item as a single integer.
    base = len(item_names) or 1
    added_item = F.get(
        string_array_literal(item_names), F.expr(f"int(extension % {base})")
    )
    occurrences = baskets.withColumn("set_id", F.lit(0).cast("long"))
    level = lines.sparkSession.range(1).select(
        F.col("id").alias("set_id"), F.array().cast("array<string>").alias("items")
    )
    levels = []
    while True:
        candidates = occurrences.selectExpr(
            "*", "posexplode(later_items) AS (index, item_no)"
        ).selectExpr(f"set_id * {base} + item_no AS extension", "later_items", "index")
        level = materialize(
            candidates.groupBy("extension")
            .agg(F.count("*").alias("set_basket_count"))
            .filter(F.col("set_basket_count") >= threshold)
            .join(
                level.select("set_id", "items"),
                F.expr(f"set_id = extension div {base}"),
            )
            .withColumn("items", F.array_append("items", added_item))
            .withColumn("set_id", F.monotonically_increasing_id())
        )
        levels.append(level)
        # Apriori property: a frequent (k + 1)-itemset requires at least k + 1 frequent k-itemsets.
        if level.count() <= len(levels):
            break
        extensible = candidates.filter("index + 1 < size(later_items)")
        counts = level.selectExpr("extension", "set_basket_count AS count")
        occurrences = materialize(
            lookup(
                extensible,
                level.select("extension", "set_id"),
                "extension",
                key_counts=counts,
            ).selectExpr(
                "set_id",
                "slice(later_items, index + 2, size(later_items)) AS later_items",
            )
        )
    return union_by_name(levels).selectExpr(
        "sort_array(items) AS items",
        "size(items) AS item_count",
        "set_basket_count",
        f"set_basket_count / {basket_count} AS support",
        f"{basket_count}L AS basket_count",
    )


def bundle_rules(
    frequent_itemsets: DataFrame, min_confidence: float = 0.5
) -> DataFrame:
    """Build rules from two or more anchor items to one item, where confidence exceeds that of every anchor subset."""
    anchors = frequent_itemsets.selectExpr(
        "items AS anchor_items", "set_basket_count AS anchor_baskets"
    )
    rules = (
        frequent_itemsets.withColumn("recommended_item", F.explode("items"))
        .withColumn("anchor_items", F.expr("array_remove(items, recommended_item)"))
        .join(anchors, "anchor_items", "left")
        .withColumn("anchor_baskets", F.coalesce("anchor_baskets", "basket_count"))
        .withColumn("confidence", F.expr("set_basket_count / anchor_baskets"))
    )
    subset_rules = rules.selectExpr(
        "anchor_items AS part",
        "recommended_item",
        "set_basket_count AS part_hits",
        "anchor_baskets AS part_baskets",
    )
    # Enumerate the anchor's proper subsets as bitmasks, excluding the all-ones mask.
    anchor_subsets = (
        rules.filter(
            (F.col("item_count") >= 3) & (F.col("confidence") >= min_confidence)
        )
        .withColumn(
            "bits",
            F.expr("explode(sequence(0L, shiftleft(1L, size(anchor_items)) - 2))"),
        )
        .withColumn(
            "part",
            F.expr("filter(anchor_items, (item, index) -> bit_get(bits, index) = 1)"),
        )
    )
    improves_confidence = "CAST(set_basket_count AS DECIMAL(18)) * part_baskets > CAST(part_hits AS DECIMAL(18)) * anchor_baskets"
    return (
        anchor_subsets.join(subset_rules, ["part", "recommended_item"])
        .groupBy("anchor_items", "recommended_item", "set_basket_count", "confidence")
        .agg(
            F.expr(f"bool_and({improves_confidence}) AS beats_all_parts"),
            F.expr(
                "max(confidence * part_baskets / part_hits) FILTER (WHERE bits = 0) AS lift"
            ),
        )
        .filter("beats_all_parts")
        .drop("beats_all_parts")
    )
