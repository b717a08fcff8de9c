"""Incrementally refresh stored coupon scores, recomputing history only for households whose rows changed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.functions.rules import first_match
from tillwise.operators.coupons import build_coupon_history, with_coupon_scores
from tillwise.operators.joins import lookup, union_by_name
from tillwise.operators.segmentation import score_households
from tillwise.sources.extracts import COUPON_HOUSEHOLD_SCORES
from tillwise.sources.storage import materialize


def get_stored_schema(lines: DataFrame, redemptions: DataFrame) -> str:
    """Return the DDL schema for the scores, their exact source ``history`` and the last load day covered at write time."""
    lines = lines.limit(0)
    redemptions = redemptions.limit(0)
    history = build_coupon_history(lines, redemptions).join(
        _compute_input_digests(lines, redemptions), "household_key"
    )
    return f"{COUPON_HOUSEHOLD_SCORES.schema}, history {history.schema.simpleString()}, load_day int"


def compute_score_changes(
    stored: DataFrame | None, lines: DataFrame, redemptions: DataFrame, load_day: int
) -> tuple[DataFrame, DataFrame | None] | None:
    """Return the rows to upsert and the households to delete so the scores cover all loads up to ``load_day``.

    A household's history is recomputed if its row count or hash differs from the stored digest, which detects late,
    updated, reassigned and deleted rows. All households are then rescored from their totals alone, because
    ranks and the as-of day shift globally. Return None if no household changed.
    """
    lines, redemptions = (
        df.filter(f"(load_day > {load_day}) IS NOT TRUE") for df in (lines, redemptions)
    )
    digests = _compute_input_digests(lines, redemptions)
    if stored is None:
        return (
            _score_history(
                build_coupon_history(lines, redemptions).join(digests, "household_key"),
                load_day,
            ),
            None,
        )

    stored_digests = stored.selectExpr("household_key", "history.digest AS stored")
    changed_households = materialize(
        digests.join(stored_digests, "household_key", "full")
        .filter("NOT digest <=> stored")
        .drop("stored")
    )
    if changed_households.isEmpty():
        return None
    row_counts = changed_households.select("household_key", "digest.count")
    affected_lines = lookup(
        lines,
        changed_households.select("household_key"),
        "household_key",
        "left_semi",
        key_counts=row_counts,
    )
    recomputed_history = build_coupon_history(affected_lines, redemptions).join(
        changed_households, "household_key"
    )
    unchanged_history = stored.select("history.*").join(
        changed_households, "household_key", "left_anti"
    )
    # All other scores are derived from these three columns.
    score_inputs = "struct(history, segment, recency_days)"
    upserts = (
        _score_history(recomputed_history.unionByName(unchanged_history), load_day)
        .join(
            stored.selectExpr("household_key", f"{score_inputs} AS stored"),
            "household_key",
            "left",
        )
        .filter(f"NOT stored <=> {score_inputs}")
    )
    return upserts.drop("stored"), changed_households.filter("digest IS NULL").select(
        "household_key"
    )


def _compute_input_digests(lines: DataFrame, redemptions: DataFrame) -> DataFrame:
    """Compute each buyer's ``digest``: the count of its purchase and redemption rows, and the sum of their hashes."""

    def hash_rows(df: DataFrame, is_purchase: bool) -> DataFrame:
        # xxhash64 skips nulls, so include a null indicator for each column.
        hash_args = ", ".join(
            f"{name}, {name} IS NULL" for name in df.drop("load_day").columns
        )
        return df.selectExpr(
            "household_key",
            f"{is_purchase} AS is_purchase",
            f"xxhash64({hash_args}) AS hash",
        )

    return (
        union_by_name([hash_rows(lines, True), hash_rows(redemptions, False)])
        .groupBy("household_key")
        .agg(
            F.bool_or("is_purchase").alias("is_buyer"),
            F.expr(
                "struct(count(*) AS count, sum(CAST(hash AS DECIMAL(19))) AS hash) AS digest"
            ),
        )
        .filter("is_buyer")
        .drop("is_buyer")
    )


def _score_history(history: DataFrame, load_day: int) -> DataFrame:
    return with_coupon_scores(score_households(history)).selectExpr(
        *COUPON_HOUSEHOLD_SCORES.columns,
        f"struct({', '.join(history.columns)}) AS history",
        f"{load_day} AS load_day",
    )


def compare_labels(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare each household's segment and strategy before and after a refresh."""
    previous = before.selectExpr(
        "household_key",
        "segment AS previous_segment",
        "deal_strategy_recommendation AS previous_strategy",
    )
    labels_match = "segment = previous_segment AND deal_strategy_recommendation = previous_strategy"
    return (
        after.select(
            "household_key",
            "segment",
            "total_sales",
            "first_coupon_day",
            "deal_strategy_recommendation",
        )
        .join(previous, "household_key", "left")
        .withColumn(
            "change_type",
            first_match(
                [
                    ("previous_segment IS NULL", "inserted"),
                    (labels_match, "same_labels"),
                ],
                "relabelled",
            ),
        )
    )
