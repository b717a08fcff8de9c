"""Fit MLlib regressions and return them as column expressions, so scoring needs no vectors or UDFs."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.functions.arithmetic import Expression, as_column

# A small L2 penalty keeps coefficients stable under collinearity or perfect separation.
_RIDGE_PENALTY = 1e-3


def fit_logistic(examples: DataFrame, features: Sequence[str], label: str) -> Column:
    """Fit a logistic regression and return the probability of ``label``, or a constant if either class is absent."""
    training = _build_training_set(examples, features, label)
    row_count, positive_count = training.selectExpr(
        "count(*)", "count_if(label = 1)"
    ).first()
    if positive_count in (0, row_count):
        return F.lit((positive_count + 1) / (row_count + 2))
    model = LogisticRegression(regParam=_RIDGE_PENALTY, tol=1e-4).fit(training)
    return 1 / (
        1 + F.exp(-_linear_predictor(features, model.coefficients, model.intercept))
    )


def fit_linear(
    examples: DataFrame,
    features: Sequence[str],
    label: Expression,
    weight: Expression = "1",
) -> Column:
    """Fit a weighted least-squares model and return its prediction of ``label``. Requires at least one example."""
    training = _build_training_set(examples, features, label, weight)
    model = LinearRegression(
        regParam=_RIDGE_PENALTY, solver="normal", weightCol="weight"
    ).fit(training)
    return _linear_predictor(features, model.coefficients, model.intercept)


def _build_training_set(
    examples: DataFrame,
    features: Sequence[str],
    label: Expression,
    weight: Expression = "1",
) -> DataFrame:
    return examples.select(
        array_to_vector(
            F.array(*(F.expr(f"double({feature})") for feature in features))
        ).alias("features"),
        as_column(label).cast("double").alias("label"),
        as_column(weight).cast("double").alias("weight"),
    )


def _linear_predictor(
    features: Sequence[str], coefficients: Sequence[float], intercept: float
) -> Column:
    terms = (
        f"{float(coefficient)!r}D * ({feature})"
        for feature, coefficient in zip(features, coefficients)
    )
    return F.expr(" + ".join([f"{intercept!r}D", *terms]))
