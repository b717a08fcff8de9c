"""Cross-sell recommendations from association rules, and item affinity between consecutive shopping trips."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions.arrays import string_array_literal
from tillwise.operators.baskets import MIN_PAIR_COUNT, lift
from tillwise.operators.joins import repartition_without_coalescing
from tillwise.operators.lines import with_item_number
from tillwise.sources.storage import materialize

_RULE_COLUMNS = ("recommended_item", "anchor_item", "recommendation_confidence", "lift")


def household_cross_sell(
    lines: DataFrame,
    products: DataFrame,
    rules: DataFrame,
    top_items: list[str],
    top_n: int = 3,
) -> DataFrame:
    """Recommend up to ``top_n`` commodities each household has never bought, using rules whose anchor it has bought.

    ``rules`` only contains pairs of ``top_items``, so its size is bounded by that list regardless of data volume.
    """
    sort_keys = "-recommendation_confidence, -lift, recommended_item, anchor_item"
    item_names = string_array_literal(top_items)
    ranked_rules = materialize(
        rules.filter("lift > 1")
        .agg(
            F.expr(
                f"collect_list(struct({sort_keys}, struct({', '.join(_RULE_COLUMNS)}) AS rule)) AS rules"
            )
        )
        .selectExpr("posexplode(sort_array(rules).rule) AS (rule_no, rule)")
        .select(
            "rule_no",
            "rule.*",
            F.array_position(item_names, F.col("rule.anchor_item"))
            .cast("int")
            .alias("anchor_no"),
            F.array_position(item_names, F.col("rule.recommended_item"))
            .cast("int")
            .alias("recommended_no"),
        )
    )
    purchased_items = (
        with_item_number(lines, products, top_items)
        .groupBy("household_key")
        .agg(F.collect_set("item_no").alias("items"))
    )
    return (
        repartition_without_coalescing(purchased_items, "household_key")
        .withColumn("anchor_no", F.explode("items"))
        .join(F.broadcast(ranked_rules), "anchor_no")
        .filter("NOT array_contains(items, recommended_no)")
        .groupBy("household_key", "recommended_no")
        .agg(F.min("rule_no").alias("rule_no"))
        .withColumn(
            "position",
            F.row_number().over(Window.partitionBy("household_key").orderBy("rule_no")),
        )
        .filter(F.col("position") <= top_n)
        .join(F.broadcast(ranked_rules.select("rule_no", *_RULE_COLUMNS)), "rule_no")
        .select("household_key", "position", *_RULE_COLUMNS)
    )


def next_trip_affinity(
    lines: DataFrame,
    products: DataFrame,
    top_items: list[str],
    min_transitions: int = MIN_PAIR_COUNT,
) -> DataFrame:
    """Compute how often one item follows another on a household's next shopping day, for pairs of ``top_items``."""
    item_names = string_array_literal(top_items)
    household_window = Window.partitionBy("household_key").orderBy("day_no")
    trips = (
        with_item_number(lines, products, top_items)
        .groupBy("household_key", "day_no")
        .agg(F.collect_set("item_no").alias("first_items"))
    )
    transitions = materialize(
        repartition_without_coalescing(trips, "household_key")
        .select(
            "first_items",
            F.lead("first_items").over(household_window).alias("next_items"),
            (F.lead("day_no").over(household_window) - F.col("day_no")).alias(
                "gap_days"
            ),
        )
        .filter("gap_days IS NOT NULL")
    )
    pairs = (
        transitions.withColumn("first_no", F.explode("first_items"))
        .withColumn("next_no", F.explode("next_items"))
        .groupBy("first_no", "next_no")
        .agg(F.count("*").alias("step_count"), F.avg("gap_days").alias("avg_gap_days"))
        .filter(F.col("step_count") >= min_transitions)
    )
    for side in ("first", "next"):
        item_counts = (
            transitions.select(F.explode(f"{side}_items").alias(f"{side}_no"))
            .groupBy(f"{side}_no")
            .count()
        )
        pairs = pairs.join(
            item_counts.withColumnRenamed("count", f"{side}_steps"), f"{side}_no"
        )
    pair_count, first_count, next_count = map(
        F.col, ("step_count", "first_steps", "next_steps")
    )
    return pairs.select(
        F.element_at(item_names, F.col("first_no")).alias("first_item"),
        F.element_at(item_names, F.col("next_no")).alias("next_item"),
        "step_count",
        "avg_gap_days",
        (pair_count / first_count).alias("confidence"),
        lift(
            pair_count, first_count, next_count, transitions.agg(F.count("*")).scalar()
        ).alias("lift"),
    )
