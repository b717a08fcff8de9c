"""Aggregate purchase lines to household level.

A single loyalty card can account for a large share of all lines, so to avoid skew, lines are never partitioned by
household alone. They are pre-aggregated by basket, which distributes evenly, or by day, which limits each household
to one row per calendar day.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillwise.functions.arithmetic import sum_columns
from tillwise.operators.joins import repartition_by_input_size, union_by_name
from tillwise.session import get_shuffle_partitions

_BUCKETS_PER_TASK = 4
_MAX_BUCKETS = 4096


def aggregate_household_totals(
    lines: DataFrame, sum_exprs: Mapping[str, str] | None = None
) -> DataFrame:
    """Compute each household's first and last purchase day, distinct basket count and ``sales_cents``.

    ``lines`` is the output of ``with_amounts``. ``sum_exprs`` maps extra output columns to line expressions to sum.
    """
    sum_exprs = {"sales_cents": "sales_cents", **(sum_exprs or {})}
    baskets = lines.groupBy("household_key", "basket_id").agg(
        F.min("day_no").alias("first_day"),
        F.max("day_no").alias("last_day"),
        *(F.expr(f"sum({expr}) AS {name}") for name, expr in sum_exprs.items()),
    )
    return baskets.groupBy("household_key").agg(
        F.min("first_day").alias("first_purchase_day"),
        F.max("last_day").alias("last_purchase_day"),
        F.count("*").alias("frequency_baskets"),
        *sum_columns(*sum_exprs),
    )


def aggregate_shopping_days(
    lines: DataFrame,
    sum_exprs: Mapping[str, str],
    basket_conditions: Mapping[str, str] | None = None,
) -> DataFrame:
    """Aggregate ``sum_exprs`` and ``baskets`` by household and day, supporting distinct basket counts over any range.

    A basket can span days, so each day's baskets are grouped by ``previous_day``, which is null on a basket's first
    day. To count distinct baskets in a day range, sum its rows whose previous day is not in the range.
    ``basket_conditions`` maps output columns to line predicates; a basket with a matching line counts on its first day.

    Each household's baskets are salted into a bounded number of buckets, and callers must sum a day's rows across
    buckets. One shuffle then serves both the basket window and the daily aggregation, while still spreading a hot key
    over many tasks.
    """
    basket_conditions = basket_conditions or {}
    basket_days = lines.groupBy("household_key", "basket_id", "day_no").agg(
        *(F.expr(f"sum({expr}) AS {name}") for name, expr in sum_exprs.items()),
        *(
            F.expr(f"bool_or({condition}) AS {name}")
            for name, condition in basket_conditions.items()
        ),
    )
    salted_key = ["household_key", "lot"]
    basket_window = Window.partitionBy(*salted_key, "basket_id").orderBy("day_no")
    full_basket_window = basket_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    num_buckets = min(
        _BUCKETS_PER_TASK * get_shuffle_partitions(lines.sparkSession), _MAX_BUCKETS
    )
    return (
        repartition_by_input_size(
            basket_days.withColumn("lot", F.pmod(F.xxhash64("basket_id"), num_buckets)),
            *salted_key,
        )
        .withColumns(
            {
                "previous_day": F.lag("day_no").over(basket_window),
                **{
                    name: F.bool_or(name).over(full_basket_window)
                    for name in basket_conditions
                },
            }
        )
        .groupBy(*salted_key, "day_no", "previous_day")
        .agg(
            F.count("*").alias("baskets"),
            *sum_columns(*sum_exprs),
            *(
                F.expr(f"count_if({name} AND previous_day IS NULL) AS {name}")
                for name in basket_conditions
            ),
        )
        .drop("lot")
    )


def get_buying_households(lines: DataFrame) -> DataFrame:
    """Return every household that made a purchase, with its first and last purchase day."""
    return lines.groupBy("household_key").agg(
        F.min("day_no").alias("first_purchase_day"),
        F.max("day_no").alias("last_purchase_day"),
    )


def with_as_of_day(households: DataFrame) -> DataFrame:
    """Add ``today``, the latest purchase day across all households."""
    return households.withColumn(
        "today", households.agg(F.max("last_purchase_day")).scalar()
    )


def aggregate_daily_totals(lines: DataFrame, *measures: str) -> DataFrame:
    """Sum ``measures`` by household and day."""
    return lines.groupBy("household_key", "day_no").agg(*sum_columns(*measures))


def lookback_window(lookback_days: int | None = None) -> WindowSpec:
    """Return a household window over the preceding ``lookback_days`` (unbounded if None), excluding the current day."""
    range_start = Window.unboundedPreceding if lookback_days is None else -lookback_days
    return (
        Window.partitionBy("household_key")
        .orderBy("day_no")
        .rangeBetween(range_start, -1)
    )


def with_point_in_time_aggregates(
    events: DataFrame, day_col: str, daily: DataFrame, aggregates: Mapping[str, Column]
) -> DataFrame:
    """Add ``aggregates`` of ``daily``, defined over ``lookback_window``, as of each event's ``day_col``.

    ``daily`` must have a bounded number of rows per ``household_key`` and ``day_no``. Events and daily rows are
    unioned into one timeline, so the cost scales with the sum of their row counts rather than the product.
    """
    timeline = union_by_name(
        [events.withColumns({"day_no": F.col(day_col), "is_mark": F.lit(True)}), daily]
    )
    return (
        timeline.withColumns(dict(aggregates))
        .filter("is_mark")
        .select(*events.columns, *aggregates)
    )


def with_prior_totals(events: DataFrame, day_col: str, daily: DataFrame) -> DataFrame:
    """Add the household's cumulative ``daily`` measures strictly before each event's ``day_col``."""
    measures = daily.drop("household_key", "day_no").columns
    return with_point_in_time_aggregates(
        events,
        day_col,
        daily,
        {name: F.zeroifnull(F.sum(name).over(lookback_window())) for name in measures},
    )
