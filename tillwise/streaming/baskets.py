"""Incremental commodity pair counts that handle baskets split across micro-batches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.functions.arithmetic import total, sum_columns
from tillwise.functions.arrays import explode_pairs
from tillwise.operators.baskets import (
    MAX_BASKET_ITEMS,
    MIN_PAIR_COUNT,
    collect_basket_items,
    join_item_attributes,
    lift,
)
from tillwise.operators.joins import prune_by_batch_keys
from tillwise.session import run_concurrently
from tillwise.sources.tables import VersionedTable
from tillwise.streaming.job import StreamJob
from tillwise.streaming.parts import bucket_partition_expr, build_bucket_predicate


class CommodityPairs(StreamJob):
    """Tracks each basket's items. When they change, retracts the basket's previous counts and adds the new ones."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        products: DataFrame,
        min_pair_count: int = MIN_PAIR_COUNT,
        max_basket_items: int = MAX_BASKET_ITEMS,
    ):
        super().__init__(spark, folder)
        self.products = products
        self.min_pair_count = min_pair_count
        self.max_basket_items = max_basket_items
        self.baskets = self.table(
            "baskets",
            "basket_id bigint, items array<string>, previous_items array<string>",
            ["basket_id"],
            bucket_partition_expr("basket_id"),
        )
        self.sizes = self.table(
            "sizes", "item_count int, baskets bigint", ["item_count"]
        )
        self.items = self.table("items", "item string, baskets bigint", ["item"])
        self.pairs = self.table(
            "pairs",
            "item_a string, item_b string, baskets bigint",
            ["item_a", "item_b"],
        )

    def transform(self, lines_df: DataFrame) -> DataFrame:
        return lines_df.select("household_key", "basket_id", "product_id")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        # If IDs increase over time, pushing down the lower bound lets Parquet skip most older data in each bucket.
        (min_basket_id,) = batch_df.selectExpr("nvl(min(basket_id), 0)").first()
        predicate = f"{build_bucket_predicate(batch_df, 'basket_id')} AND basket_id >= {min_basket_id}"
        existing_df = prune_by_batch_keys(
            self.baskets.read(before=batch_id, where=predicate), batch_df, "basket_id"
        )
        previous_items_df = existing_df.selectExpr(
            "basket_id", "items AS previous_items"
        )
        changed_baskets_df = self.baskets.write(
            collect_basket_items(batch_df, self.products)
            .join(previous_items_df, "basket_id", "left")
            .withColumn(
                "items",
                F.expr("sort_array(array_union(items, nvl(previous_items, array())))"),
            )
            .filter("items IS DISTINCT FROM previous_items"),
            batch_id,
        )
        deltas_df = changed_baskets_df.selectExpr(
            "stack(2, previous_items, -1L, items, 1L) AS (items, baskets)"
        ).filter(F.size("items").between(2, self.max_basket_items))
        run_concurrently(
            self.spark,
            lambda: _apply_count_deltas(
                self.sizes,
                deltas_df.withColumn("item_count", F.size("items")),
                batch_id,
            ),
            lambda: _apply_count_deltas(
                self.items, deltas_df.withColumn("item", F.explode("items")), batch_id
            ),
            lambda: _apply_count_deltas(
                self.pairs,
                explode_pairs(deltas_df, "items", "item_a", "item_b"),
                batch_id,
            ),
        )

    def result(self) -> DataFrame:
        tables = (self.pairs, self.items, self.sizes)
        # An in-progress batch may have committed to only some tables, so read their latest common version.
        versions = [table.latest_version() for table in tables]
        pairs_df, items_df, sizes_df = (
            table.read(before=0 if None in versions else min(versions) + 1)
            for table in tables
        )
        frequent_pairs_df = pairs_df.filter(F.col("baskets") >= self.min_pair_count)
        total_baskets = sizes_df.agg(total("baskets")).scalar()
        return join_item_attributes(frequent_pairs_df, items_df, "baskets").select(
            "item_a",
            "item_b",
            F.col("baskets").alias("pair_basket_count"),
            "baskets_a",
            "baskets_b",
            lift(
                F.col("baskets"), F.col("baskets_a"), F.col("baskets_b"), total_baskets
            ).alias("lift"),
        )


def _apply_count_deltas(
    table: VersionedTable, deltas_df: DataFrame, batch_id: int
) -> None:
    """Add the deltas to the stored counts.

    Table size is bounded by the product catalogue, so each batch writes a full snapshot and the next reads only that.
    """
    previous_df = table.read(before=batch_id)
    table.replace(
        previous_df.union(deltas_df.select(*previous_df.columns))
        .groupBy(*table.key)
        .agg(*sum_columns("baskets")),
        batch_id,
    )
