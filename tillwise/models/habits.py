"""Point-in-time household behavior features, computed only from data before a given day to prevent leakage."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillwise.functions.arithmetic import from_cents
from tillwise.operators.households import (
    aggregate_daily_totals,
    lookback_window,
    with_point_in_time_aggregates,
)
from tillwise.operators.joins import union_by_name
from tillwise.operators.lines import with_amounts

HORIZON_DAYS = 90
_TRIP_DAY = "IF(lines > 0, day_no, NULL)"
_MEASURES = ("sales_cents", "lines", "deal_lines", "coupon_lines", "redemptions")


def aggregate_household_days(lines: DataFrame, redemptions: DataFrame) -> DataFrame:
    """Aggregate sales, lines, deal lines, coupon lines and redemptions by household and day."""
    purchases = with_amounts(lines).selectExpr(
        "household_key",
        "day_no",
        "sales_cents",
        "1 AS lines",
        "int(is_deal_line) AS deal_lines",
        "int(is_coupon_line) AS coupon_lines",
    )
    events = union_by_name(
        [
            purchases,
            redemptions.selectExpr("household_key", "day_no", "1 AS redemptions"),
        ]
    )
    return aggregate_daily_totals(events, *events.columns[2:])


def with_behavior_features(
    observations: DataFrame, as_of_col: str, daily_totals: DataFrame
) -> DataFrame:
    """Add features to each observation from its household's ``aggregate_household_days`` rows before ``as_of_col``.

    Rates and shares are smoothed towards typical values, so short histories don't produce extreme estimates.
    """
    recent_window = lookback_window(HORIZON_DAYS)
    recent_totals = {
        "recent_trips": F.count(F.expr(_TRIP_DAY)).over(recent_window),
        "recent_sales": from_cents(
            F.zeroifnull(F.sum("sales_cents").over(recent_window))
        ),
    }
    return _with_rates(
        with_point_in_time_aggregates(
            observations,
            as_of_col,
            daily_totals,
            _running_totals(lookback_window()) | recent_totals,
        ),
        as_of_col,
    )


def build_behavior_history(daily_totals: DataFrame) -> DataFrame:
    """Collect end-of-day running totals of ``aggregate_household_days`` rows into one ``record`` array per household."""
    running_totals = _running_totals(
        Window.partitionBy("household_key").orderBy("day_no")
    )
    history = F.sort_array(F.collect_list(F.struct("day_no", *running_totals)))
    return (
        daily_totals.withColumns(running_totals)
        .groupBy("household_key")
        .agg(history.alias("record"))
    )


def with_features_from_history(observations: DataFrame, as_of_col: str) -> DataFrame:
    """Add the ``with_behavior_features`` columns from each row's ``record`` array, avoiding a shuffle and a sort."""

    def get_totals_before(end_day: str) -> str:
        return f"get(record, size(record) - size(filter(record.day_no, other -> other >= {end_day})) - 1)"

    history = observations.selectExpr(
        "* EXCEPT (record)",
        f"{get_totals_before(as_of_col)} AS ever",
        f"{get_totals_before(f'{as_of_col} - {HORIZON_DAYS}')} AS earlier",
    ).selectExpr(
        "* EXCEPT (ever, earlier)",
        "ever.first_trip",
        "ever.last_trip",
        *(
            f"nvl(ever.{name}, 0) AS {name}"
            for name in ("trips", *(f"prior_{name}" for name in _MEASURES))
        ),
        "nvl(ever.trips, 0) - nvl(earlier.trips, 0) AS recent_trips",
        "(nvl(ever.prior_sales_cents, 0) - nvl(earlier.prior_sales_cents, 0)) / 100 AS recent_sales",
    )
    return _with_rates(history, as_of_col)


def _running_totals(window: WindowSpec) -> dict[str, Column]:
    trip_day = F.expr(_TRIP_DAY)
    return {
        "first_trip": F.min(trip_day).over(window),
        "last_trip": F.max(trip_day).over(window),
        "trips": F.count(trip_day).over(window),
        **{
            f"prior_{name}": F.zeroifnull(F.sum(name).over(window))
            for name in _MEASURES
        },
    }


def _with_rates(history: DataFrame, as_of_col: str) -> DataFrame:
    tenure_days = f"nvl({as_of_col} - first_trip, 0)"
    recency_days = f"nvl({as_of_col} - 1 - last_trip, 0)"
    return history.selectExpr(
        "*",
        f"{recency_days} AS recency_days",
        f"{HORIZON_DAYS} * trips / ({tenure_days} + 30) AS usual_trips",
        f"{HORIZON_DAYS} * greatest(prior_sales_cents, 0) / 100 / ({tenure_days} + 15) AS usual_sales",
        f"{HORIZON_DAYS} * prior_redemptions / ({tenure_days} + 30) AS usual_redemptions",
        f"{recency_days} * trips / (nvl(last_trip - first_trip, 0) + 30) AS missed_trips",
        "(prior_deal_lines + 3) / (prior_lines + 10) AS deal_share",
        "(prior_coupon_lines + 0.2D) / (prior_lines + 10) AS coupon_share",
    )
