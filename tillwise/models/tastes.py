"""Index commodities so that each household's purchases can be stored as a compact integer array."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.operators.joins import lookup, repartition_without_coalescing
from tillwise.operators.lines import with_categories
from tillwise.operators.ordering import with_position
from tillwise.sources.storage import materialize


def get_purchased_items(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Return one row per household and purchased ``item``."""
    return with_categories(lines, products).select("household_key", "item").distinct()


def build_item_index(purchases: DataFrame) -> DataFrame:
    """Assign each item from ``get_purchased_items`` a zero-based ``item_no`` by descending buyer ``count``."""
    ranked = with_position(purchases.groupBy("item").count(), [F.desc("count"), "item"])
    return materialize(
        ranked.selectExpr("item", "count", "int(position - 1) AS item_no")
    )


def collect_household_items(purchases: DataFrame, item_index: DataFrame) -> DataFrame:
    """Collect each household's ``items`` as a sorted array of indices from ``build_item_index``."""
    indexed = lookup(purchases, item_index, "item", key_counts=item_index).select(
        "household_key", "item_no"
    )
    return (
        repartition_without_coalescing(indexed, "household_key")
        .groupBy("household_key")
        .agg(F.sort_array(F.collect_list("item_no")).alias("items"))
    )
