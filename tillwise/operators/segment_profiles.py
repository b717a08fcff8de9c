"""Profile each segment by size, value and demographics."""

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions.arithmetic import from_cents, round_doubles, total
from tillwise.functions.arrays import nested_literal
from tillwise.functions.formatting import quote_json_string
from tillwise.operators.ordering import exact_quantiles
from tillwise.operators.segmentation import SCORES, with_customer_metrics
from tillwise.sources.schemas import DEMOGRAPHIC_ATTRIBUTES

UNKNOWN_ATTRIBUTE = "Unknown"


def unpivot_household_attributes(
    households: DataFrame, demographics: DataFrame
) -> DataFrame:
    """Unpivot to one row per household and ``attribute``. ``attribute_value`` is ``Unknown`` if not surveyed."""
    return (
        households.join(demographics, "household_key", "left")
        .unpivot(
            households.columns,
            list(DEMOGRAPHIC_ATTRIBUTES),
            "attribute",
            "attribute_value",
        )
        .fillna(UNKNOWN_ATTRIBUTE, ["attribute_value"])
    )


def segment_demographics(
    households: DataFrame, demographics: DataFrame, top_n: int = 3
) -> DataFrame:
    """Return the most frequent values per segment and attribute, with their percentage of the whole segment."""
    attribute_window = Window.partitionBy("segment", "attribute")
    rank_window = attribute_window.orderBy(F.desc("households"), "attribute_value")
    # Divide last so that an exact midpoint, such as 12.35%, is still a tie when rounded.
    per_mille = 1000 * F.col("households") / F.sum("households").over(attribute_window)
    return (
        unpivot_household_attributes(
            households.select("household_key", "segment"), demographics
        )
        .groupBy("segment", "attribute", "attribute_value")
        .agg(F.count("*").alias("households"))
        .select(
            "segment",
            "attribute",
            F.row_number().over(rank_window).alias("position"),
            "attribute_value",
            "households",
            (F.rint(per_mille) / 10).alias("share_pct"),
        )
        .where(F.col("position") <= top_n)
    )


def summarize_segments(households: DataFrame, demographics: DataFrame) -> DataFrame:
    """Aggregate scored ``compute_customer_totals`` output to one row per segment, rounded to four decimal places."""
    means = (
        with_customer_metrics(households)
        .groupBy("segment")
        .agg(
            F.count("*").alias("households"),
            F.avg("recency_days").alias("avg_recency_days"),
            F.avg("frequency_baskets").alias("avg_frequency_baskets"),
            from_cents(total("sales_cents")).alias("total_sales"),
            F.avg("avg_basket_value").alias("avg_basket_value"),
            F.avg("discount_to_sales").alias("avg_discount_to_sales"),
        )
    )
    total_households = households.agg(F.count("*")).scalar()
    distributions = _format_distributions_as_json(
        segment_demographics(households, demographics)
    )
    # Safe to broadcast: each side has one row per segment.
    summary = means.join(
        F.broadcast(_compute_segment_medians(households)), "segment"
    ).join(F.broadcast(distributions), "segment")
    return round_doubles(
        summary.select(
            "segment",
            "households",
            "avg_recency_days",
            "median_recency_days",
            "avg_frequency_baskets",
            "median_frequency_baskets",
            F.expr("total_sales / households AS avg_monetary_sales"),
            from_cents("median_sales_cents").alias("median_monetary_sales"),
            "total_sales",
            "avg_basket_value",
            "avg_discount_to_sales",
            (100 * F.col("households") / total_households).alias("household_share_pct"),
            *distributions.columns[1:],
        ),
        4,
    )


def compute_panel_weights(
    households: DataFrame, demographics: DataFrame, num_iterations: int = 20
) -> DataFrame:
    """Weight the surveyed households so that each score's weighted count matches its count among all buyers.

    This is raking (iterative proportional fitting). Households with the same three scores share a weight, so
    Spark counts the score cells (at most 125) once and the iterations run on those counts on the driver.
    """
    surveyed = demographics.selectExpr("household_key", "true AS surveyed")
    flagged = households.join(surveyed, "household_key", "left")
    cell_counts = (
        flagged.groupBy("rfm_score", *SCORES)
        .agg(F.count("*").alias("buyers"), F.count("surveyed").alias("surveyed"))
        .toPandas()
    )
    panel = cell_counts[cell_counts["surveyed"] > 0].assign(weight=1.0)
    targets = {
        score: panel[score].map(cell_counts.groupby(score)["buyers"].sum())
        for score in SCORES
    }
    for _ in range(num_iterations):
        for score in SCORES:
            weighted_counts = (
                (panel["weight"] * panel["surveyed"])
                .groupby(panel[score])
                .transform("sum")
            )
            panel["weight"] *= targets[score] / weighted_counts
    weights = nested_literal(
        dict(zip(panel["rfm_score"], panel["weight"])), "map<string, double>"
    )
    return flagged.where("surveyed").select(
        "household_key", "segment", weights[F.col("rfm_score")].alias("weight")
    )


def _compute_segment_medians(households: DataFrame) -> DataFrame:
    metrics = ["recency_days", "frequency_baskets", "sales_cents"]
    unpivoted = households.unpivot("segment", metrics, "metric", "value")
    median_bounds = exact_quantiles(
        unpivoted, ["segment", "metric"], "value", [Fraction(1, 2)]
    )
    return median_bounds.groupBy("segment").agg(
        *(
            F.expr(f"avg(value) FILTER (WHERE metric = '{name}') AS median_{name}")
            for name in metrics
        )
    )


def _format_distributions_as_json(top_values: DataFrame) -> DataFrame:
    """Format each attribute's top values per segment as a JSON string, such as ``{"Unknown": 60.0, "Owns": 20.5}``."""
    entry = F.concat(
        quote_json_string(F.col("attribute_value")),
        F.lit(": "),
        F.col("share_pct").cast("string"),
    )
    entries = F.sort_array(F.collect_list(F.struct("position", entry.alias("entry"))))[
        "entry"
    ]
    json_distributions = top_values.groupBy("segment", "attribute").agg(
        F.concat(F.lit("{"), F.array_join(entries, ", "), F.lit("}")).alias("text")
    )
    return json_distributions.groupBy("segment").agg(
        *(
            F.expr(
                f"max(text) FILTER (WHERE attribute = '{name}') AS top_{name}_distribution"
            )
            for name in DEMOGRAPHIC_ATTRIBUTES
        )
    )
