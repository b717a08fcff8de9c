"""Forecast each household's lapse (churn) probability and spend over the next 90 days.

Both models are trained on labels from the 90 days ending at the cutoff, with features computed before that period.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.functions.arithmetic import from_cents, total
from tillwise.models.habits import HORIZON_DAYS, with_behavior_features
from tillwise.models.regression import fit_linear, fit_logistic
from tillwise.sources.storage import materialize

_LAPSE_FEATURES = (
    "log1p(recency_days)",
    "log1p(missed_trips)",
    "ln(usual_trips)",
    "log1p(recent_trips)",
    "log1p(usual_redemptions)",
)
_STILL_ACTIVE = "exp(-missed_trips / 3)"
_SPEND_FEATURES = (
    "usual_sales",
    f"usual_sales * {_STILL_ACTIVE}",
    f"usual_trips * {_STILL_ACTIVE}",
    "greatest(recent_sales, 0)",
    "recent_trips",
)
_IRLS_ITERATIONS = 2


def predict_lapse(daily_totals: DataFrame, cutoff: int) -> DataFrame:
    """Return each household's probability of no purchases in the 90 days after ``cutoff``, with the actual outcome."""
    training_set, scoring_set = _build_training_and_scoring_sets(daily_totals, cutoff)
    probability = fit_logistic(training_set, _LAPSE_FEATURES, "lapsed_flag")
    return scoring_set.select(
        "household_key", "recency_days", "lapsed_flag", probability.alias("probability")
    )


def forecast_spend(daily_totals: DataFrame, cutoff: int) -> DataFrame:
    """Return each household's predicted spend in the 90 days after ``cutoff``, with its prior and actual spend.

    Iteratively reweighted least squares (IRLS) moves the fit from the mean towards the median, which minimizes
    absolute error. Weights also decrease with baseline spend, so that no single household dominates the coefficients.
    """
    training_set, scoring_set = _build_training_and_scoring_sets(daily_totals, cutoff)
    forecast = F.col("usual_sales")
    median_sales = training_set.agg(F.percentile_approx("usual_sales", 0.5)).first()[0]
    if median_sales is not None:
        scale = max(median_sales, 1.0)
        relative_sales = F.col("usual_sales") / scale
        weight = 1 / (relative_sales + 0.25) ** 2
        for _ in range(1 + _IRLS_ITERATIONS):
            forecast = fit_linear(training_set, _SPEND_FEATURES, "actual_sales", weight)
            weight = (
                1
                / F.greatest(
                    F.abs(forecast - F.col("actual_sales")) / scale, F.lit(0.1)
                )
                / (1 + relative_sales / 20)
            )
    return scoring_set.select(
        "household_key",
        F.col("recent_sales").alias("prior_90d_sales"),
        "actual_sales",
        F.greatest(forecast, F.lit(0.0)).alias("predicted_sales"),
    )


def _build_training_and_scoring_sets(
    daily_totals: DataFrame, cutoff: int
) -> tuple[DataFrame, DataFrame]:
    """Build features and 90-day labels for existing buyers as of ``cutoff - 90`` (training) and ``cutoff`` (scoring)."""
    training_start = cutoff + 1 - HORIZON_DAYS
    scoring_start = cutoff + 1
    daily_totals = materialize(daily_totals)
    periods = daily_totals.groupBy("household_key").agg(
        F.array(_outcome(training_start), _outcome(scoring_start)).alias("periods")
    )
    observations = periods.select("household_key", F.inline("periods"))
    examples = materialize(
        with_behavior_features(observations, "start_day", daily_totals).filter(
            "trips > 0"
        )
    )
    return examples.filter(F.col("start_day") == training_start), examples.filter(
        F.col("start_day") == scoring_start
    )


def _outcome(start_day: int) -> Column:
    in_period = f"day_no BETWEEN {start_day} AND {start_day + HORIZON_DAYS - 1}"
    return F.struct(
        F.lit(start_day).alias("start_day"),
        from_cents(total("sales_cents", in_period)).alias("actual_sales"),
        (total("lines", in_period) == 0).alias("lapsed_flag"),
    )
