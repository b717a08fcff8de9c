"""Allocate a promotion budget to maximize incremental sales, with at most one offer per household.

This is the multiple-choice knapsack problem. The greedy algorithm (Sinha and Zoltners, 1979) applies offer upgrades in
descending order of marginal return until the budget is exhausted. The optimality gap is less than the value of one
offer.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions.arithmetic import from_cents, total, sum_columns
from tillwise.operators.campaigns import CampaignStudy
from tillwise.operators.joins import lookup
from tillwise.operators.ordering import with_running_totals
from tillwise.sources.storage import materialize

MAILING_COST = 0.5

_OFFER_KEY = ["household_key", "promotion_type"]
_DEFAULT_BUDGET_SHARE = 0.1
# Sum costs as decimals so the allocation doesn't depend on how the rows are partitioned.
_DECIMAL_TYPE = "DECIMAL(28, 12)"


def with_expected_cost(
    offers: DataFrame, study: CampaignStudy, days: int, mailing_cost: float
) -> DataFrame:
    """Add ``expected_cost``: the mailing cost plus ``days`` of discounts at the household's historical daily rate.

    The rate uses past campaigns of the same type whose effect can be estimated: with a pre-window and both cohorts.
    """
    past_campaigns = materialize(
        study.scope.filter("pre_scale > 0 AND control_households > 0")
    )
    durations = past_campaigns.groupBy("promotion_type").agg(
        total("window_days").alias("campaign_days")
    )
    discounts = (
        lookup(
            study.promoted_lines(
                past_campaigns.withColumn("from_day", F.col("start_day"))
            ),
            past_campaigns,
            "campaign",
        )
        .groupBy(*_OFFER_KEY)
        .agg(*sum_columns("net_discount_cents"))
    )
    expected_discounts = lookup(
        materialize(discounts), durations, "promotion_type"
    ).select(
        *_OFFER_KEY,
        (days * from_cents("net_discount_cents") / F.col("campaign_days")).alias(
            "discount"
        ),
    )
    return offers.join(expected_discounts, _OFFER_KEY, "left").select(
        *offers.columns,
        (mailing_cost + F.zeroifnull("discount")).alias("expected_cost"),
    )


def plan_offers(
    offers: DataFrame, value_column: str, budget: float | None = None
) -> DataFrame:
    """Add ``budget`` (default: 10% of total ``expected_cost``) and a ``chosen_flag`` for offers selected within it."""
    offers = materialize(offers)
    if budget is None:
        budget = _DEFAULT_BUDGET_SHARE * float(
            offers.agg(total(f"CAST(expected_cost AS {_DECIMAL_TYPE})")).first()[0]
        )
    candidates = offers.filter(F.col(value_column) > 0).selectExpr(
        *_OFFER_KEY,
        f"{value_column} AS worth",
        f"CAST(expected_cost AS {_DECIMAL_TYPE}) AS cost",
    )
    running_spend = with_running_totals(
        _get_convex_hull_offers(candidates),
        [F.desc("return"), *_OFFER_KEY],
        {"spent": F.col("extra_cost")},
    )
    chosen = (
        running_spend.filter(F.col("spent") <= budget)
        .groupBy("household_key")
        .agg(
            F.max_by("promotion_type", "cost").alias("promotion_type"),
            F.lit(True).alias("is_chosen"),
        )
    )
    return offers.join(chosen, _OFFER_KEY, "left").select(
        *offers.columns,
        F.lit(float(budget)).alias("budget"),
        F.col("is_chosen").isNotNull().alias("chosen_flag"),
    )


def _get_convex_hull_offers(offers: DataFrame) -> DataFrame:
    """Return the offers on each household's convex hull, with their marginal cost (``extra_cost``) and ``return``."""
    cost_window = Window.partitionBy("household_key").orderBy(
        "cost", F.desc("worth"), "promotion_type"
    )
    slope = "nvl(try_divide(worth - other.worth, cost - other.cost), 0)"
    min_return = f"array_min(transform(cheaper, other -> {slope}) || array(try_divide(worth, cost), double('inf')))"
    preceding_window = cost_window.rowsBetween(Window.unboundedPreceding, -1)
    following_window = cost_window.rowsBetween(1, Window.unboundedFollowing)
    return (
        offers.withColumn(
            "cheaper", F.collect_list(F.struct("worth", "cost")).over(preceding_window)
        )
        .withColumn("return", F.expr(min_return))
        .withColumn("dearer_return", F.max("return").over(following_window))
        .filter("return > greatest(dearer_return, 0)")
        .withColumn(
            "extra_cost", F.col("cost") - F.lag("cost", default=0).over(cost_window)
        )
        .select(*_OFFER_KEY, "cost", "return", F.col("extra_cost").cast(_DECIMAL_TYPE))
    )
