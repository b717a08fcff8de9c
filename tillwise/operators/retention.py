"""Retention and spend after coupons and deals, by cohort, redemption, segment and commodity."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions.arithmetic import (
    from_cents,
    day_to_period,
    safe_divide,
    total,
    sum_columns,
)
from tillwise.functions.arrays import integers
from tillwise.operators.coupons import (
    get_coupon_users,
    window_baskets,
    window_total,
    with_days_since_first_redemption,
)
from tillwise.operators.households import (
    aggregate_shopping_days,
    with_as_of_day,
    with_prior_totals,
)
from tillwise.operators.joins import lookup
from tillwise.operators.lines import with_amounts, with_categories
from tillwise.sources.storage import materialize

MONTH_DAYS = 30
WINDOW_DAYS = 90


def compute_cohort_retention(
    lines: DataFrame, redemptions: DataFrame, as_of_day: int
) -> DataFrame:
    """Compute retention for monthly cohorts of first-time coupon users in each fully observed subsequent month."""
    group_keys = ["cohort_no", "period_no"]
    period = F.greatest(
        day_to_period("day_no - first_coupon_day", MONTH_DAYS), F.lit(0)
    )
    monthly_sales = materialize(
        lookup(with_amounts(lines), get_coupon_users(redemptions), "household_key")
        .groupBy("household_key", "first_coupon_day", period.alias("period_no"))
        .agg(*sum_columns("sales_cents", "full_price_sales_cents"))
        .withColumn("cohort_no", day_to_period("first_coupon_day", MONTH_DAYS))
        .withColumn(
            "observed_periods",
            F.expr(f"int(({as_of_day} - first_coupon_day) div {MONTH_DAYS})"),
        )
    )
    observed = (
        monthly_sales.groupBy("cohort_no", "observed_periods")
        .agg(F.count_distinct("household_key").alias("observed_households"))
        .withColumn("period_no", F.explode(integers("1", "observed_periods")))
        .groupBy(*group_keys)
        .agg(*sum_columns("observed_households"))
    )
    active = (
        monthly_sales.filter("period_no BETWEEN 1 AND observed_periods")
        .groupBy(*group_keys)
        .agg(
            F.count("*").alias("repeat_households"),
            F.expr("count_if(full_price_sales_cents > 0) AS full_price_households"),
            from_cents(total("sales_cents")).alias("period_sales"),
        )
    )
    return (
        observed.join(active, group_keys, "left")
        .fillna(0)
        .selectExpr(
            *group_keys,
            "observed_households",
            "repeat_households",
            "full_price_households",
            "repeat_households / observed_households AS repeat_rate",
            "period_sales",
        )
    )


def redemption_day_windows(
    lines: DataFrame, redemptions: DataFrame, buyers: DataFrame
) -> DataFrame:
    """Compute spend in the 90 days before, and spend and baskets in the 90 days after, each buyer's redemption days.

    Each purchase day emits a positive delta when it enters a sliding window and a negative delta when it leaves.
    Cumulative sums of these deltas give every window without a range join between purchases and redemptions.
    """
    redemption_days = (
        redemptions.filter("coupon_upc IS NOT NULL")
        .selectExpr("household_key", "day_no AS redemption_day")
        .distinct()
    )
    # Count a multi-day basket once, on its first day after the redemption.
    previous_day = F.lag("day_no").over(
        Window.partitionBy("household_key", "basket_id").orderBy("day_no")
    )
    daily_totals = (
        lookup(
            with_amounts(lines),
            redemption_days.select("household_key").distinct(),
            "household_key",
            "left_semi",
        )
        .groupBy("household_key", "basket_id", "day_no")
        .agg(*sum_columns("sales_cents"))
        .withColumn(
            "counted_from", F.greatest(previous_day, F.col("day_no") - WINDOW_DAYS)
        )
        .groupBy("household_key", F.col("day_no").alias("day"), "counted_from")
        .agg(total("sales_cents").alias("sales"), F.count("*").alias("baskets"))
    )
    deltas = daily_totals.selectExpr(
        "household_key",
        f"""stack(5,
            day - {WINDOW_DAYS} - 1, 0L, sales, 0L,
            counted_from - 1, 0L, 0L, baskets,
            day - 1, 0L, -sales, -baskets,
            day, sales, 0L, 0L,
            day + {WINDOW_DAYS}, -sales, 0L, 0L
        ) AS (day_no, pre_cents, post_cents, post_90d_baskets)""",
    )
    household_window = Window.partitionBy("household_key").orderBy("redemption_day")
    buyer_redemption_days = redemption_days.join(
        with_as_of_day(buyers).select("household_key", "today"), "household_key"
    )
    return with_prior_totals(buyer_redemption_days, "redemption_day", deltas).select(
        "household_key",
        "redemption_day",
        F.row_number().over(household_window).alias("redemption_no"),
        (
            F.col("redemption_day") - F.lag("redemption_day").over(household_window)
        ).alias("days_since_previous"),
        from_cents("pre_cents").alias("pre_90d_sales"),
        from_cents("post_cents").alias("post_90d_sales"),
        "post_90d_baskets",
        F.expr(f"redemption_day + {WINDOW_DAYS} <= today AS full_window_flag"),
    )


def full_price_return_curve(
    lines: DataFrame, redemptions: DataFrame, households: DataFrame
) -> DataFrame:
    """Compute each segment's Kaplan-Meier curve of days from first redemption to the next full-price purchase."""
    coupon_users = get_coupon_users(redemptions)
    return_days = (
        lookup(
            with_amounts(lines).filter("is_full_price_line AND sales_value > 0"),
            coupon_users,
            "household_key",
        )
        .filter("day_no > first_coupon_day")
        .groupBy("household_key")
        .agg(F.min("day_no").alias("return_day"))
    )
    durations = (
        households.select("household_key", "segment", "today")
        .join(coupon_users, "household_key")
        .filter("first_coupon_day < today")
        .join(return_days, "household_key", "left")
        .groupBy(
            "segment", F.expr("nvl(return_day, today) - first_coupon_day AS days_after")
        )
        .agg(
            F.count("return_day").alias("returned"),
            F.expr("count_if(return_day IS NULL) AS censored"),
        )
    )
    segment_window = Window.partitionBy("segment")
    at_risk = F.expr("sum(returned + censored)").over(
        segment_window.orderBy(F.desc("days_after"))
    )
    survival_probability = F.product(F.expr("1 - returned / at_risk")).over(
        segment_window.orderBy("days_after")
    )
    return durations.select(
        "segment", "days_after", at_risk.alias("at_risk"), "returned", "censored"
    ).withColumn("not_returned_share", survival_probability)


def coupon_payback(
    lines: DataFrame,
    redemptions: DataFrame,
    as_of_day: int,
    max_days: int | None = None,
) -> DataFrame:
    """Compute whether and when each coupon user's incremental spend since first redemption covered its subsidy.

    Incremental spend is measured against the household's daily rate in the prior 90 days. The window runs to
    ``as_of_day``, capped at ``max_days`` days. The subsidy includes the redemption day; the spend excludes it.
    """
    daily_totals = aggregate_shopping_days(
        with_amounts(lines),
        {name: name for name in ("sales_cents", "coupon_discount_cents")},
    )
    observed_days = F.least(
        as_of_day - F.col("first_coupon_day").cast("long"), F.lit(max_days).cast("long")
    )
    household_window = Window.partitionBy("household_key")
    cumulative_window = household_window.orderBy("days_after")

    def build_incremental_sql(sales: str, offset: str) -> str:
        """Return SQL for incremental cents, scaled by 90 to keep the result an integer."""
        return f"{WINDOW_DAYS} * CAST({sales} AS DECIMAL(19)) - {offset} * CAST(pre_cents AS DECIMAL(19))"

    def build_break_even_sql(sales: str, subsidy: str, offset: str) -> str:
        return f"{subsidy} > 0 AND {build_incremental_sql(sales, offset)} >= {WINDOW_DAYS} * CAST({subsidy} AS DECIMAL(19))"

    payback_condition = f"days_after >= 1 AND {build_break_even_sql('sales_so_far', 'subsidy_so_far', 'days_after')}"
    return (
        with_days_since_first_redemption(daily_totals, get_coupon_users(redemptions))
        .withColumn("window_days", F.greatest(observed_days, F.lit(0)).cast("int"))
        .withColumn(
            "days_after", F.expr("IF(days_after <= window_days, days_after, NULL)")
        )
        .withColumns(
            {
                "pre_cents": F.expr(
                    f"sum(IF(days_after BETWEEN -{WINDOW_DAYS} AND -1, sales_cents, 0))"
                ).over(household_window),
                "sales_so_far": F.expr("sum(IF(days_after >= 1, sales_cents, 0))").over(
                    cumulative_window
                ),
                "subsidy_so_far": F.expr(
                    "sum(IF(days_after >= 0, coupon_discount_cents, 0))"
                ).over(cumulative_window),
            }
        )
        .groupBy("household_key", "first_coupon_day", "pre_cents", "window_days")
        .agg(
            window_total("sales_cents", 1).alias("window_cents"),
            window_baskets(1).alias("window_baskets"),
            window_total("coupon_discount_cents", 0).alias("subsidy_cents"),
            F.expr(
                f"int(min(days_after) FILTER (WHERE {payback_condition})) AS payback_days"
            ),
        )
        .selectExpr(
            "household_key",
            "first_coupon_day",
            "pre_cents / 100 AS pre_90d_sales",
            "window_days",
            "window_cents / 100 AS window_sales",
            "window_baskets",
            f"double({build_incremental_sql('window_cents', 'window_days')}) / {100 * WINDOW_DAYS} AS extra_sales",
            "subsidy_cents / 100 AS subsidy",
            f"{build_break_even_sql('window_cents', 'subsidy_cents', 'window_days')} AS ahead_flag",
            "payback_days",
        )
    )


def commodity_deal_dependency(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Compute each commodity's share of sales on deal and count buyers who converted from deal to full price."""
    buyers = (
        with_categories(with_amounts(lines), products)
        .groupBy("item", "household_key")
        .agg(
            *sum_columns("sales_cents", "coupon_sales_cents", "deal_sales_cents"),
            F.min("day_no").alias("first_day"),
            F.expr(
                "min(day_no) FILTER (WHERE NOT is_deal_line) AS first_day_without_deal"
            ),
            F.expr(
                "max(day_no) FILTER (WHERE is_full_price_line) AS last_full_price_day"
            ),
        )
        .withColumn(
            "began_on_deal", F.expr("first_day_without_deal IS DISTINCT FROM first_day")
        )
    )
    sales = total("sales_cents")
    return buyers.groupBy("item").agg(
        from_cents(sales).alias("total_sales"),
        safe_divide(total("coupon_sales_cents"), sales).alias(
            "coupon_dependency_ratio"
        ),
        safe_divide(total("deal_sales_cents"), sales).alias("deal_dependency_ratio"),
        F.count("*").alias("buyers"),
        F.expr("count_if(first_day_without_deal IS NULL) AS deal_only_buyers"),
        F.count_if("began_on_deal").alias("deal_first_buyers"),
        F.expr(
            "count_if(began_on_deal AND last_full_price_day > first_day) AS converted_buyers"
        ),
    )
