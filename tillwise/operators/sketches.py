"""Approximate counts, quantiles and scores from mergeable sketches, for datasets too large to sort."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.functions.arithmetic import from_cents, day_to_period, total, sum_columns
from tillwise.operators.lines import with_amounts, with_categories
from tillwise.operators.segmentation import METRICS, SCORES, TOP_SCORE, with_segment

PERCENTILES = (10, 25, 50, 75, 90, 99)

# 2^13 registers estimate a distinct count with a standard error of about 1.1%.
_HLL_LOG_REGISTERS = 13
# The relative rank error of percentile_approx is at most 1 / _RANK_ACCURACY.
_RANK_ACCURACY = 10_000
_GRID_STEPS = 1000


def compute_rolling_department_metrics(
    lines: DataFrame, products: DataFrame, weeks: int = 13
) -> DataFrame:
    """Compute exact rolling sales and approximate distinct counts for each department and week with sales.

    HyperLogLog sketches are built once per week, then merged over the trailing ``weeks`` weeks.
    """
    distinct_count_keys = {
        "households": "household_key",
        "baskets": "basket_id",
        "products": "product_id",
    }
    weekly = (
        with_categories(with_amounts(lines), products)
        .groupBy("department", day_to_period("day_no", 7).alias("sold_in"))
        .agg(
            *sum_columns("sales_cents"),
            *(
                F.hll_sketch_agg(key, _HLL_LOG_REGISTERS).alias(name)
                for name, key in distinct_count_keys.items()
            ),
        )
    )
    return (
        weekly.withColumn(
            "week_no", F.expr(f"explode(sequence(sold_in, sold_in + {weeks - 1}))")
        )
        .groupBy("department", "week_no")
        .agg(
            F.max("sold_in").alias("last_sold_in"),
            from_cents(total("sales_cents")).alias("total_sales"),
            *(
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in distinct_count_keys
            ),
        )
        .filter("last_sold_in = week_no")
        .drop("last_sold_in")
    )


def estimate_segment_quantiles(households: DataFrame) -> DataFrame:
    """Estimate percentiles of the RFM metrics per segment, using observed values without interpolation."""
    probabilities = [percentile / 100 for percentile in PERCENTILES]
    return (
        households.unpivot("segment", list(METRICS), "metric", "value")
        .groupBy("segment", "metric")
        .agg(
            F.count("*").alias("households"),
            F.map_from_arrays(
                F.lit(list(PERCENTILES)),
                F.percentile_approx("value", probabilities, _RANK_ACCURACY),
            ).alias("quantiles"),
        )
        .select("*", F.explode("quantiles").alias("percentile", "value"))
        .select("segment", "metric", "percentile", "households", "value")
    )


def estimate_quintile_cut_points(metrics: DataFrame) -> DataFrame:
    """Estimate four quintile cut points per metric, numbered from the worst value to the best.

    Each cut point is read from a fine quantile grid at the rank where the exact score increases, so it stays
    accurate even with very few households.
    """
    sign_expr = "IF(metric = 'recency_days', -1, 1)"
    probabilities = ", ".join(
        f"{step / _GRID_STEPS}D" for step in range(_GRID_STEPS + 1)
    )
    boundary_rank_expr = f"cut_no * (households - 1) div {TOP_SCORE}"
    return (
        metrics.unpivot([], list(METRICS), "metric", "value")
        .groupBy("metric")
        .agg(
            F.count("*").alias("households"),
            F.expr(
                f"percentile_approx({sign_expr} * value, array({probabilities}), {_RANK_ACCURACY}) AS grid"
            ),
        )
        .selectExpr("*", f"explode(sequence(1, {TOP_SCORE - 1})) AS cut_no")
        .selectExpr(
            "metric",
            "cut_no",
            f"{sign_expr} * grid[int(round({_GRID_STEPS} * ({boundary_rank_expr} + 0.5D) / households))] + 0D AS cut_point",
        )
    )


def score_by_cut_points(metrics: DataFrame, cut_points: DataFrame) -> DataFrame:
    """Score and segment new or existing households using the twelve rows from ``estimate_quintile_cut_points``."""
    cut_point_rows = cut_points.collect()

    def build_score_expr(metric: str) -> str:
        comparison_op = "<" if metric == "recency_days" else ">"
        indicators = [
            f"int({metric} {comparison_op} {row.cut_point!r}D)"
            for row in cut_point_rows
            if row.metric == metric
        ]
        return " + ".join(["1", *indicators])

    return with_segment(
        metrics.withColumns(
            {
                name: F.expr(build_score_expr(metric))
                for name, metric in zip(SCORES, METRICS)
            }
        )
    )
