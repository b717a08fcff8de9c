"""Household coupon and deal dependency, and retention after the first coupon redemption."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.functions.arithmetic import (
    from_cents,
    safe_divide,
    round_doubles,
    total,
    sum_rounded,
    sum_columns,
)
from tillwise.functions.rules import first_match
from tillwise.operators.households import aggregate_shopping_days
from tillwise.operators.joins import repartition_by_input_size
from tillwise.operators.lines import with_amounts
from tillwise.sources.extracts import (
    COUPON_DEPENDENCY,
    COUPON_HOUSEHOLD_SCORES,
    STRATEGY_COUNTS,
)

HORIZONS = (30, 60, 90)
NEEDS_WINBACK = (
    "NOT coupon_user_flag AND segment IN ('Hibernating', 'At Risk High Value')"
)

# Household strategy rules; the first matching rule applies.
_SPEND_RETAINED = "full_price_after_coupon_flag AND post_90d_cents >= pre_90d_cents"
HOUSEHOLD_STRATEGY_RULES = (
    (NEEDS_WINBACK, "Winback Test"),
    ("NOT coupon_user_flag", "No Deal Needed"),
    ("available_post_days < 30", "Insufficient Post Window"),
    ("post_90d_baskets = 0", "Stop Subsidy"),
    (f"{_SPEND_RETAINED} AND coupon_dependency_ratio <= 0.5", "Keep Deal"),
    (
        f"{_SPEND_RETAINED} OR deal_only_after_coupon_flag OR deal_dependency_ratio >= 0.8",
        "Reduce Deal",
    ),
    ("2 * post_90d_cents < pre_90d_cents", "Stop Subsidy"),
)
DEFAULT_HOUSEHOLD_STRATEGY = "Test Smaller Deal"

# Segment strategy rules; a household strategy determines the segment's once its share reaches 35%.
SEGMENT_STRATEGY_RULES = (
    ("winback_test >= 0.35 * households", "Run controlled winback test"),
    ("coupon_households = 0", "No coupon readout yet"),
    ("stop_subsidy >= 0.35 * coupon_households", "Reduce or stop broad couponing"),
    ("keep_deal >= 0.35 * coupon_households", "Continue targeted deals"),
    (
        "reduce_deal + test_smaller_deal >= 0.35 * coupon_households",
        "Use smaller or less frequent deals",
    ),
)
DEFAULT_SEGMENT_STRATEGY = "Maintain selective testing"

DEAL_PROFILE_COLUMNS = COUPON_HOUSEHOLD_SCORES.span(
    "total_sales", "deal_dependency_ratio"
)
WINDOW_COLUMNS = COUPON_HOUSEHOLD_SCORES.span("pre_90d_sales", "deal_post_90d_sales")
RETENTION_COLUMNS = COUPON_HOUSEHOLD_SCORES.span("pre_90d_sales", "subsidy_efficiency")

_LIFETIME_SUMS = {
    **{
        name: name
        for name in ("sales_cents", "coupon_discount_cents", "deal_discount_cents")
    },
    **{name: name for name in ("coupon_sales_cents", "deal_sales_cents")},
}
_LIFETIME_BASKETS = {"coupon_baskets": "is_coupon_line", "deal_baskets": "is_deal_line"}

# (amount column, start offset, end offset) per window, in days from the first redemption. Day 0 is always excluded.
_WINDOW_SUMS = {
    "pre_90d_cents": ("sales_cents", -90, -1),
    **{f"post_{days}d_cents": ("sales_cents", 1, days) for days in HORIZONS},
    "full_price_post_90d_cents": ("full_price_sales_cents", 1, 90),
    "deal_post_90d_cents": ("deal_sales_cents", 1, 90),
}
_WINDOW_AMOUNTS = {amount: amount for amount, *_ in _WINDOW_SUMS.values()}

# Maps each segment-level household count to its SQL predicate and the column name for its rate among coupon users.
_RETAINED_HOUSEHOLDS = {
    **{
        f"post_{days}d_repeat_households": (
            f"post_{days}d_baskets > 0",
            f"post_{days}d_repeat_rate_among_coupon_users",
        )
        for days in HORIZONS
    },
    "full_price_post_90d_households": (
        "full_price_after_coupon_flag",
        "full_price_post_90d_rate_among_coupon_users",
    ),
    "deal_only_after_coupon_households": (
        "deal_only_after_coupon_flag",
        "deal_only_after_coupon_rate",
    ),
}


def redemption_profile(redemptions: DataFrame) -> DataFrame:
    """Aggregate redemptions per household: first and last day, non-null coupon UPC count and distinct campaigns."""
    return redemptions.groupBy("household_key").agg(
        F.min("day_no").alias("first_coupon_day"),
        F.max("day_no").alias("last_coupon_day"),
        F.count("coupon_upc").alias("coupon_redemptions"),
        F.count_distinct("campaign").alias("redeemed_campaigns"),
    )


def get_coupon_users(redemptions: DataFrame) -> DataFrame:
    """Return households that redeemed a non-null coupon UPC, with the day of their first redemption of any kind."""
    users = redemption_profile(redemptions).filter("coupon_redemptions > 0")
    return users.select("household_key", "first_coupon_day")


def with_redemption_profile(households: DataFrame, redemptions: DataFrame) -> DataFrame:
    """Add the redemption profile and ``coupon_user_flag``. Coupon amounts on purchase lines don't set the flag."""
    return _with_user_flag(
        households.join(redemption_profile(redemptions), "household_key", "left")
    )


def with_days_since_first_redemption(
    shopping_days: DataFrame, users: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add ``days_after``, the days since the household's first redemption, to ``aggregate_shopping_days`` output."""
    return shopping_days.join(users, "household_key", how).withColumn(
        "days_after", F.expr("bigint(day_no) - first_coupon_day")
    )


def window_total(
    amount: str, start_offset: int, end_offset: int | None = None
) -> Column:
    """Sum ``amount`` over an inclusive range of ``days_after``. The range is open-ended if ``end_offset`` is None."""
    return total(
        amount,
        (
            f"days_after >= {start_offset}"
            if end_offset is None
            else f"days_after BETWEEN {start_offset} AND {end_offset}"
        ),
    )


def window_baskets(start_offset: int, end_offset: int | None = None) -> Column:
    """Count distinct baskets over a range of ``days_after``, with the same bounds as ``window_total``."""
    return window_total(
        f"IF(bigint(previous_day) - first_coupon_day >= {start_offset}, 0, baskets)",
        start_offset,
        end_offset,
    )


def aggregate_coupon_windows(line_amounts: DataFrame, users: DataFrame) -> DataFrame:
    """Aggregate ``with_amounts`` rows into sales and baskets around each purchasing user's first redemption."""
    shopping_days = with_days_since_first_redemption(
        aggregate_shopping_days(line_amounts, _WINDOW_AMOUNTS), users
    )
    return _with_window_metrics(
        shopping_days.groupBy("household_key", "first_coupon_day").agg(
            *_window_totals()
        )
    )


def build_coupon_history(
    lines: DataFrame, redemptions: DataFrame, sum_exprs: Mapping[str, str] | None = None
) -> DataFrame:
    """Compute exact totals per buying household for segmentation and coupon scoring, plus any extra ``sum_exprs``.

    Each row depends only on that household's purchases and redemptions, so it can be refreshed incrementally. Both
    tables are scanned once. Purchases are shuffled three times (by visit, bucket and household) and joined to
    redemptions only in the last shuffle, when rows per household are bounded by the number of days and buckets.
    """
    sum_exprs = {**_LIFETIME_SUMS, **(sum_exprs or {})}
    shopping_days = repartition_by_input_size(
        aggregate_shopping_days(
            with_amounts(lines), sum_exprs | _WINDOW_AMOUNTS, _LIFETIME_BASKETS
        ),
        "household_key",
    )
    # Windows apply only to households that redeemed a non-null coupon UPC, but any first redemption is reported.
    profiles = redemption_profile(redemptions).withColumnRenamed(
        "first_coupon_day", "first_redemption_day"
    )
    anchored_profiles = profiles.selectExpr(
        "*",
        "IF(coupon_redemptions > 0, first_redemption_day, NULL) AS first_coupon_day",
    )
    households = (
        with_days_since_first_redemption(
            shopping_days,
            repartition_by_input_size(
                anchored_profiles, "household_key", like=shopping_days
            ),
            "left",
        )
        .groupBy("household_key")
        .agg(
            F.min("day_no").alias("first_purchase_day"),
            F.max("day_no").alias("last_purchase_day"),
            total("baskets", "previous_day IS NULL").alias("frequency_baskets"),
            F.count_distinct("day_no").alias("total_purchase_days"),
            *sum_columns(*sum_exprs, *_LIFETIME_BASKETS),
            *_window_totals(),
            *(F.expr(f"max({name}) AS {name}") for name in profiles.columns[1:]),
        )
    )
    return _with_user_flag(
        households.withColumnRenamed("first_redemption_day", "first_coupon_day")
    )


def with_deal_profile(history: DataFrame) -> DataFrame:
    """Add lifetime sales, discounts, and coupon and deal shares of sales to ``build_coupon_history`` output."""
    return history.withColumns(
        {
            "total_sales": from_cents("sales_cents"),
            "total_baskets": F.col("frequency_baskets"),
            "coupon_discount_abs": from_cents("coupon_discount_cents"),
            "deal_discount_abs": from_cents("deal_discount_cents"),
            "coupon_sales": from_cents("coupon_sales_cents"),
            "deal_sales": from_cents("deal_sales_cents"),
            "coupon_dependency_ratio": safe_divide("coupon_sales_cents", "sales_cents"),
            "deal_dependency_ratio": safe_divide("deal_sales_cents", "sales_cents"),
        }
    )


def with_retention(history: DataFrame) -> DataFrame:
    """Add the spend change after the first coupon to ``build_coupon_history`` output. Requires a ``today`` column.

    ``subsidy_efficiency`` is that change divided by the household's lifetime coupon discount.
    """
    incremental_cents = "post_90d_cents - pre_90d_cents"
    return _with_window_metrics(history).withColumns(
        {
            "available_post_days": F.expr(
                "IF(coupon_user_flag, today - first_coupon_day, 0)"
            ),
            "post_90d_incremental_vs_pre_90d": from_cents(incremental_cents),
            "subsidy_efficiency": safe_divide(
                incremental_cents, "coupon_discount_cents"
            ),
        }
    )


def with_coupon_scores(households: DataFrame) -> DataFrame:
    """Add all coupon metrics and the deal strategy to scored ``build_coupon_history`` output.

    Strategy rules are evaluated on unrounded values; ratios are then rounded to six decimal places.
    """
    strategy = first_match(HOUSEHOLD_STRATEGY_RULES, DEFAULT_HOUSEHOLD_STRATEGY)
    metrics = with_deal_profile(with_retention(households))
    ratio_columns = (
        "coupon_dependency_ratio",
        "deal_dependency_ratio",
        "subsidy_efficiency",
        "avg_basket_value",
    )
    return round_doubles(
        metrics.withColumn("deal_strategy_recommendation", strategy), 6, ratio_columns
    )


def select_household_scores(households: DataFrame) -> DataFrame:
    """Apply ``with_coupon_scores`` and select the published columns."""
    return with_coupon_scores(households).select(*COUPON_HOUSEHOLD_SCORES.columns)


def compute_strategy_mix(scores: DataFrame) -> DataFrame:
    """Count households per strategy in each segment of the ``select_household_scores`` output."""
    return scores.groupBy("segment").agg(*_strategy_counts())


def compute_segment_dependency(scores: DataFrame) -> DataFrame:
    """Aggregate ``select_household_scores`` output by segment, with strategy counts and a recommended strategy.

    Means cover all of a segment's households; retention rates cover its coupon users.
    """
    avg_columns = [
        name.removeprefix("avg_")
        for name in COUPON_DEPENDENCY.columns
        if name.startswith("avg_")
    ]
    segments = scores.groupBy("segment").agg(
        F.count("*").alias("households"),
        F.count_if("coupon_user_flag").alias("coupon_households"),
        sum_rounded("post_90d_incremental_vs_pre_90d").alias(
            "total_post_90d_incremental_vs_pre_90d"
        ),
        *(
            (sum_rounded(name) / F.count("*")).alias(f"avg_{name}")
            for name in avg_columns
        ),
        *(
            F.expr(f"count_if({condition}) AS {name}")
            for name, (condition, _) in _RETAINED_HOUSEHOLDS.items()
        ),
        *_strategy_counts(),
    )
    total_coupon_users = scores.agg(F.count_if("coupon_user_flag")).scalar()
    segment_metrics = segments.withColumns(
        {
            "coupon_user_rate": safe_divide("coupon_households", "households"),
            "coupon_user_share": safe_divide("coupon_households", total_coupon_users),
            **{
                rate: safe_divide(name, "coupon_households")
                for name, (_, rate) in _RETAINED_HOUSEHOLDS.items()
            },
            "segment_coupon_strategy": first_match(
                SEGMENT_STRATEGY_RULES, DEFAULT_SEGMENT_STRATEGY
            ),
        }
    )
    return round_doubles(segment_metrics.select(*COUPON_DEPENDENCY.columns), 6)


def _with_user_flag(households: DataFrame) -> DataFrame:
    filled = households.fillna(0, ["coupon_redemptions", "redeemed_campaigns"])
    return filled.withColumn("coupon_user_flag", F.col("coupon_redemptions") > 0)


def _strategy_counts() -> list[Column]:
    return [
        F.expr(f"count_if(deal_strategy_recommendation = '{strategy}') AS {name}")
        for name, strategy in STRATEGY_COUNTS.items()
    ]


def _window_totals() -> list[Column]:
    return [
        *(window_total(*window).alias(name) for name, window in _WINDOW_SUMS.items()),
        *(window_baskets(1, days).alias(f"post_{days}d_baskets") for days in HORIZONS),
    ]


def _with_window_metrics(households: DataFrame) -> DataFrame:
    has_repeat_purchase = "post_90d_baskets > 0"
    has_full_price_sales = "full_price_post_90d_cents > 0"
    return households.withColumns(
        {
            **{
                name.replace("_cents", "_sales"): from_cents(name)
                for name in _WINDOW_SUMS
            },
            "post_coupon_repeat_flag": F.expr(has_repeat_purchase),
            "full_price_after_coupon_flag": F.expr(has_full_price_sales),
            "deal_only_after_coupon_flag": F.expr(
                f"{has_repeat_purchase} AND NOT {has_full_price_sales} AND deal_post_90d_cents > 0"
            ),
        }
    )
