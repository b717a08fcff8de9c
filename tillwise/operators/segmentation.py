"""Recency, frequency and monetary (RFM) scores, and the eight segments derived from them."""

from collections import defaultdict
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tillwise.functions.arithmetic import from_cents
from tillwise.functions.arrays import nested_literal
from tillwise.functions.rules import first_match
from tillwise.operators.households import aggregate_household_totals
from tillwise.operators.lines import with_amounts
from tillwise.operators.ordering import exact_quantiles
from tillwise.sources.schemas import DEMOGRAPHIC_ATTRIBUTES
from tillwise.sources.storage import materialize

METRICS = ("recency_days", "frequency_baskets", "monetary_sales")
SCORES = ("r_score", "f_score", "m_score")
TOP_SCORE = 5
QUINTILE_ENDS = tuple(Fraction(score, TOP_SCORE) for score in range(1, TOP_SCORE + 1))

# Segment definitions; the first matching rule applies.
SEGMENT_RULES = (
    ("r_score >= 4 AND f_score >= 4 AND m_score >= 4", "Champions"),
    ("r_score >= 3 AND f_score >= 4", "Loyal Customers"),
    ("r_score >= 4 AND f_score IN (2, 3)", "Potential Loyalists"),
    ("r_score = 5 AND f_score <= 2", "New or Recent"),
    ("m_score = 5 AND f_score <= 3", "Big Spenders"),
    ("r_score <= 2 AND (f_score >= 4 OR m_score >= 4)", "At Risk High Value"),
    ("r_score <= 2 AND f_score <= 2", "Hibernating"),
)
OTHER_SEGMENT = "Needs Attention"
SEGMENTS = (*(segment for _, segment in SEGMENT_RULES), OTHER_SEGMENT)

# Columns summed for the full customer table, in addition to sales.
CUSTOMER_SUM_COLUMNS = {
    "total_units": "quantity",
    "retail_cents": "retail_cents",
    "coupon_cents": "coupon_cents",
    "match_cents": "match_cents",
}
CUSTOMER_METRICS = (
    "last_purchase_day",
    "first_purchase_day",
    "frequency_baskets",
    "monetary_sales",
    "total_units",
    "retail_discount",
    "coupon_discount",
    "coupon_match_discount",
    "recency_days",
    "customer_tenure_days",
    "avg_basket_value",
    "total_discount_abs",
    "discount_to_sales",
)

# The exact-valued column that each score is ranked by; higher is better.
_SCORE_RANK_COLUMNS = {
    "r_score": "last_purchase_day",
    "f_score": "frequency_baskets",
    "m_score": "sales_cents",
}


def segment_households(lines: DataFrame) -> DataFrame:
    """Compute totals, RFM metrics, scores and segment for every household with a purchase."""
    return score_households(aggregate_household_totals(with_amounts(lines)))


def compute_customer_totals(lines: DataFrame) -> DataFrame:
    """Aggregate household totals, including units and discounts, as input for ``with_customer_metrics``."""
    return aggregate_household_totals(with_amounts(lines), CUSTOMER_SUM_COLUMNS)


def score_households(totals: DataFrame, as_of: str | None = None) -> DataFrame:
    """Add ``today``, the metrics, exact quintile scores and segment to ``aggregate_household_totals`` output.

    Ties are broken by ascending household key, so equal values can score differently. Only the few households on
    the quintile boundaries are collected; the rest are scored against them, which avoids a global sort.
    The totals are materialized, so the result is cheap to reuse.

    ``as_of`` names a day column that groups the rows into a few snapshots, each ranked independently.
    """
    materialized = materialize(totals)
    snapshot_expr = as_of or "0"
    boundaries = _collect_quintile_boundaries(materialized, snapshot_expr)
    today = as_of or max(
        (row.value for row in boundaries if row.score == "r_score"), default=0
    )
    scored = materialized.withColumns(
        {
            "today": F.expr(str(today)),
            **_build_quintile_score_columns(boundaries, snapshot_expr),
        }
    )
    return with_segment(with_metrics(scored))


def with_metrics(totals: DataFrame) -> DataFrame:
    """Add recency, spend and basket value to household totals. Requires a ``today`` column."""
    return totals.withColumns(
        {
            "recency_days": F.expr("today - last_purchase_day"),
            "monetary_sales": from_cents("sales_cents"),
            "avg_basket_value": from_cents("sales_cents") / F.col("frequency_baskets"),
        }
    )


def with_segment(scores: DataFrame) -> DataFrame:
    """Add the three-digit ``rfm_score`` and the ``segment`` to rows that have the three scores."""
    return scores.withColumns(
        {
            "rfm_score": F.concat_ws("", *SCORES),
            "segment": first_match(SEGMENT_RULES, OTHER_SEGMENT),
        }
    )


def with_customer_metrics(totals: DataFrame) -> DataFrame:
    """Add tenure and discount metrics. ``discount_to_sales`` is null for households with zero total sales."""
    discount_cents = F.expr("abs(retail_cents + coupon_cents + match_cents)")
    return totals.withColumns(
        {
            "retail_discount": from_cents("retail_cents"),
            "coupon_discount": from_cents("coupon_cents"),
            "coupon_match_discount": from_cents("match_cents"),
            "customer_tenure_days": F.expr(
                "last_purchase_day - first_purchase_day + 1"
            ),
            "total_discount_abs": from_cents(discount_cents),
            "discount_to_sales": F.try_divide(discount_cents, "sales_cents"),
        }
    )


def build_customer_table(households: DataFrame, demographics: DataFrame) -> DataFrame:
    """Join scored ``compute_customer_totals`` output to demographics, which are null for unsurveyed households."""
    return (
        with_customer_metrics(households)
        .join(demographics, "household_key", "left")
        .select(
            "household_key",
            *CUSTOMER_METRICS,
            *SCORES,
            "rfm_score",
            "segment",
            *DEMOGRAPHIC_ATTRIBUTES,
        )
    )


def _collect_quintile_boundaries(totals: DataFrame, snapshot_expr: str) -> list[Row]:
    """Collect the highest-ranked household in each quintile, per snapshot and score."""
    measures = ", ".join(
        f"'{score}', bigint({measure})"
        for score, measure in _SCORE_RANK_COLUMNS.items()
    )
    unpivoted = totals.selectExpr(
        f"{snapshot_expr} AS snapshot",
        "household_key",
        f"stack({len(SCORES)}, {measures}) AS (score, measure)",
    )
    quantiles = exact_quantiles(
        unpivoted, ["snapshot", "score"], "measure", QUINTILE_ENDS, "household_key"
    )
    return quantiles.filter("is_lower").collect()


def _build_quintile_score_columns(
    boundaries: list[Row], snapshot_expr: str
) -> dict[str, Column]:
    """Build each score column as one plus the number of quintile boundaries a household exceeds in its snapshot."""

    def build_score_column(score: str) -> Column:
        by_snapshot = defaultdict(list)
        for row in boundaries:
            if row.score == score:
                by_snapshot[row.snapshot].append(
                    {"value": row.value, "key": row.tiebreak}
                )
        cutoffs = nested_literal(
            by_snapshot, "map<string, array<struct<value bigint, key bigint>>>"
        )
        sort_key = F.expr(
            f"struct(bigint({_SCORE_RANK_COLUMNS[score]}) AS value, household_key AS key)"
        )
        return 1 + F.size(
            F.filter(
                cutoffs[F.expr(f"string({snapshot_expr})")],
                lambda cutoff: sort_key > cutoff,
            )
        )

    return {score: build_score_column(score) for score in SCORES}
