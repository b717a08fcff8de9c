"""Join redemptions to their coupons, mailings and purchases."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.functions.arithmetic import from_cents, safe_divide, total
from tillwise.functions.rules import first_match
from tillwise.operators.campaigns import (
    MEMBER_KEY,
    deduplicate_campaigns,
    mailing_lists,
)
from tillwise.operators.joins import lookup, repartition_without_coalescing
from tillwise.operators.lines import with_amounts
from tillwise.sources.storage import materialize

COUPON_KEYS = ["campaign", "coupon_upc"]
REDEMPTION_KEYS = ["household_key", "day_no", "coupon_upc", "campaign"]
PURCHASE_KEYS = ["household_key", "day_no", "product_id"]

_DUPLICATES_PER_TASK = 100_000


def get_coupon_products(coupons: DataFrame) -> DataFrame:
    """Return the distinct products for each campaign and coupon code."""
    return (
        coupons.filter("coupon_upc IS NOT NULL")
        .select(*COUPON_KEYS, "product_id")
        .distinct()
    )


def match_purchases_to_redemptions(
    purchases: DataFrame,
    redemptions: DataFrame,
    coupons: DataFrame,
    lookback_days: int = 0,
) -> DataFrame:
    """Return one row per purchase and distinct matching redemption, with the purchase's day as ``purchase_day``.

    A purchase matches if its household redeemed a coupon for the product up to ``lookback_days`` days later.
    Joining on the coupon code avoids a cross product of purchases and redemptions for high-volume households.
    """
    redemption_days = (
        redemptions.dropna(subset=COUPON_KEYS)
        .select(*REDEMPTION_KEYS)
        .distinct()
        .withColumn(
            "purchase_day",
            F.expr(f"explode(sequence(day_no - {lookback_days}, day_no))"),
        )
    )
    visit_keys = ["household_key", "purchase_day"]
    dated_purchases = purchases.withColumnRenamed("day_no", "purchase_day")
    candidates = materialize(
        lookup(
            dated_purchases,
            redemption_days.select(*visit_keys).distinct(),
            visit_keys,
            "left_semi",
        )
    )
    return lookup(
        lookup(candidates, get_coupon_products(coupons), "product_id"),
        redemption_days,
        [*visit_keys, *COUPON_KEYS],
    )


def coupon_performance(
    lines: DataFrame, mailings: DataFrame, coupons: DataFrame, redemptions: DataFrame
) -> DataFrame:
    """Compute reach, redemptions, sales and cost per campaign and coupon code, including unredeemed coupons."""
    exposed = mailing_lists(mailings).join(
        lines.select("household_key").distinct(), "household_key"
    )
    reach = exposed.groupBy("campaign").agg(F.count("*").alias("exposed_households"))
    redemption_counts = (
        redemptions.groupBy(*COUPON_KEYS, "household_key")
        .count()
        .join(exposed, MEMBER_KEY, "left")
        .groupBy(*COUPON_KEYS)
        .agg(
            F.sum("count").alias("redemptions"),
            F.count("exposed").alias("redeeming_households"),
        )
    )
    purchases = with_amounts(lines).select(
        *PURCHASE_KEYS, "sales_cents", "coupon_discount_cents"
    )
    sales = (
        match_purchases_to_redemptions(purchases, redemptions, coupons)
        .groupBy(*COUPON_KEYS)
        .agg(
            from_cents(total("sales_cents")).alias("redeemed_sales"),
            from_cents(total("coupon_discount_cents")).alias("coupon_cost"),
        )
    )
    return (
        get_coupon_products(coupons)
        .groupBy(*COUPON_KEYS)
        .agg(F.count("*").alias("products"))
        .join(reach, "campaign", "left")
        .join(redemption_counts, COUPON_KEYS, "left")
        .withColumn(
            "redemption_rate", safe_divide("redeeming_households", "exposed_households")
        )
        .join(sales, COUPON_KEYS, "left")
        .fillna(0)
    )


def audit_redemptions(
    lines: DataFrame,
    descriptions: DataFrame,
    mailings: DataFrame,
    coupons: DataFrame,
    redemptions: DataFrame,
) -> DataFrame:
    """Assign a ``verdict`` to every redemption row. Among identical valid rows, all but one are ``duplicate``."""
    issued_coupons = (
        get_coupon_products(coupons)
        .selectExpr(*COUPON_KEYS, "true AS is_issued")
        .distinct()
    )
    matches = match_purchases_to_redemptions(
        lines.select(*PURCHASE_KEYS), redemptions, coupons
    )
    deduped = redemptions.groupBy(*REDEMPTION_KEYS).agg(F.count("*").alias("copies"))
    deduped = lookup(deduped, deduplicate_campaigns(descriptions), "campaign", "left")
    deduped = lookup(deduped, issued_coupons, COUPON_KEYS, "left")
    deduped = lookup(deduped, mailing_lists(mailings), MEMBER_KEY, "left")
    deduped = deduped.join(
        matches.selectExpr(*REDEMPTION_KEYS, "true AS is_backed").distinct(),
        REDEMPTION_KEYS,
        "left",
    )

    verdict = first_match(
        [
            ("coupon_upc IS NULL OR campaign IS NULL", "incomplete"),
            ("start_day IS NULL", "unknown_campaign"),
            ("is_issued IS NULL", "wrong_coupon"),
            ("exposed IS NULL", "not_mailed"),
            ("day_no NOT BETWEEN start_day AND end_day", "outside_window"),
            ("is_backed IS NULL", "no_purchase"),
            ("copy_no > 1", "duplicate"),
        ],
        "valid",
    )
    return _explode_duplicates(deduped).select(
        *REDEMPTION_KEYS, verdict.alias("verdict")
    )


def _explode_duplicates(redemption_counts: DataFrame) -> DataFrame:
    """Explode each redemption into ``copies`` rows numbered by ``copy_no``, splitting skewed keys across tasks."""
    chunks = redemption_counts.withColumn(
        "run_start", F.expr(f"explode(sequence(1L, copies, {_DUPLICATES_PER_TASK}))")
    )
    chunk_end = f"least(run_start + {_DUPLICATES_PER_TASK - 1}, copies)"
    return repartition_without_coalescing(
        chunks, *REDEMPTION_KEYS, "run_start"
    ).withColumn("copy_no", F.expr(f"explode(sequence(run_start, {chunk_end}))"))
