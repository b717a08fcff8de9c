"""Impute a demographic attribute from household purchase history."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions.arithmetic import sum_columns
from tillwise.operators.joins import lookup
from tillwise.operators.lines import with_categories
from tillwise.operators.segment_profiles import UNKNOWN_ATTRIBUTE
from tillwise.sources.storage import materialize

FOLDS = 5
_NULL_FOLD = -1

# A household's lines are highly correlated, so cap their total weight at this effective sample size.
_EFFECTIVE_LINES = 20
# Pseudo-count, in lines, that shrinks each class's item distribution towards the overall distribution.
_SMOOTHING_LINES = 500


def impute_attribute(
    lines: DataFrame,
    products: DataFrame,
    demographics: DataFrame,
    attribute: str = "kid_category_desc",
) -> DataFrame:
    """Predict ``attribute`` for each household using multinomial naive Bayes over its purchased commodities.

    Predictions are out-of-fold, so the known values can be used to measure accuracy without leakage.
    The model's statistics are additive, so a single aggregation provides them for all folds.
    """
    labels = demographics.select(
        "household_key",
        F.nullif(F.col(attribute), F.lit(UNKNOWN_ATTRIBUTE)).alias("known_value"),
    )
    features = materialize(
        _compute_item_weights(lines, products)
        .join(labels, "household_key", "left")
        .withColumn("fold_no", F.expr(f"int(pmod(household_key, {FOLDS}))"))
    )
    training = materialize(
        features.filter("known_value IS NOT NULL")
        .groupBy("fold_no", "known_value", "item")
        .agg(*sum_columns("weight", "households"))
        .withColumn(
            "held_out",
            F.expr(
                f"explode(array_remove(sequence({_NULL_FOLD}, {FOLDS - 1}), fold_no))"
            ),
        )
    )
    # If all labels fall in one fold, that fold is the only training data for its unlabeled households.
    needs_own_fold = F.isnull("known_value") & F.lit(
        training.select("fold_no").distinct().count() == 1
    )
    features = features.withColumn(
        "held_out", F.when(needs_own_fold, _NULL_FOLD).otherwise(F.col("fold_no"))
    )
    counts = materialize(features.groupBy("held_out", "item").count())

    household_columns = ["household_key", "fold_no", "known_value"]
    return (
        lookup(
            features,
            _fit_naive_bayes(training, counts.drop("count")),
            ["held_out", "item"],
            "left",
            key_counts=counts,
        )
        .groupBy(*household_columns, "value")
        .agg(F.expr("-sum(weight * evidence + households * prior) AS surprise"))
        .groupBy(*household_columns)
        .agg(
            F.min(F.struct("surprise", "value")).alias("best"),
            F.collect_list("surprise").alias("surprises"),
        )
        .selectExpr(
            *household_columns,
            "best.value AS predicted_value",
            "try_divide(1, aggregate(surprises, 0D, (sum, each) -> sum + exp(best.surprise - each))) AS confidence",
        )
    )


def _compute_item_weights(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Compute a damped line count (``weight``) per household and item. ``households`` sums to one per household."""
    household_window = Window.partitionBy("household_key")
    return (
        with_categories(lines, products)
        .groupBy("household_key", "item")
        .count()
        .select(
            "household_key",
            "item",
            (
                F.col("count")
                / (1 + F.sum("count").over(household_window) / _EFFECTIVE_LINES)
            ).alias("weight"),
            (1 / F.count("*").over(household_window)).alias("households"),
        )
    )


def _fit_naive_bayes(training: DataFrame, items: DataFrame) -> DataFrame:
    """Compute the unnormalized log prior and the log-likelihood ratio per held-out fold, item and ``value``."""
    training = training.withColumnRenamed("known_value", "value")

    def sum_weights(alias: str, *keys: str) -> DataFrame:
        return training.groupBy("held_out", *keys).agg(F.sum("weight").alias(alias))

    class_stats = training.groupBy("held_out", "value").agg(
        F.sum("weight").alias("of_value"), F.ln(F.sum("households")).alias("prior")
    )
    likelihood_ratio = f"(nvl(of_both, 0) * of_all / of_item + {_SMOOTHING_LINES}) / (of_value + {_SMOOTHING_LINES})"
    return materialize(
        lookup(
            items,
            materialize(class_stats.join(sum_weights("of_all"), "held_out")),
            "held_out",
        )
        .join(sum_weights("of_item", "item"), ["held_out", "item"], "left")
        .join(
            sum_weights("of_both", "item", "value"),
            ["held_out", "item", "value"],
            "left",
        )
        .selectExpr(
            "held_out",
            "item",
            "value",
            "prior",
            f"nvl(ln({likelihood_ratio}), 0) AS evidence",
        )
    )
