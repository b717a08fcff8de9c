"""Compute campaign and coupon margins after cost of goods sold."""

from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions.arithmetic import total, sum_columns
from tillwise.operators.campaigns import PERIODS, CampaignStudy
from tillwise.operators.joins import lookup

ALL_COUPONS = "ALL"

_MARGIN = "sales_value - quantity * unit_cost"
_AMOUNTS = {"revenue": "sales_value", "margin": _MARGIN, "coupon_cost": "-coupon_disc"}
_ARMS = {"treatment": "exposed", "control": "NOT exposed"}


def build_cost_periods(products: DataFrame, costs: DataFrame) -> DataFrame:
    """Build the validity intervals ``[cost_from, cost_until)`` of each product's ``unit_cost``.

    Null bounds are unbounded. The intervals cover all days, and the first has a null cost. If several costs start
    on the same day, the highest is used.
    """
    valid_costs = costs.filter("unit_cost IS NOT NULL").selectExpr(
        "product_id", "from_day AS cost_from", "unit_cost"
    )
    return (
        valid_costs.unionByName(products.select("product_id"), allowMissingColumns=True)
        .groupBy("product_id", "cost_from")
        .agg(F.max("unit_cost").alias("unit_cost"))
        .withColumn(
            "cost_until",
            F.lead("cost_from").over(
                Window.partitionBy("product_id").orderBy("cost_from")
            ),
        )
    )


def compute_discount_margin(
    study: CampaignStudy, lines: DataFrame, coupons: DataFrame, costs: DataFrame
) -> DataFrame:
    """Compute each campaign's incremental revenue, margin and gain net of coupon cost, overall and per coupon.

    Lines with null sales, quantity or cost have no margin and are counted in ``uncosted_lines``. Costs are joined to
    promoted products rather than transactions, and transactions are aggregated by product before the coupon join.
    """
    promoted_costs = lookup(
        study.promoted.join(build_cost_periods(study.promoted, costs), "product_id"),
        study.windows,
        "campaign",
    )
    window_costs = promoted_costs.filter(
        _cost_period_overlaps("from_day", "to_day")
    ).drop(*study.windows.columns[1:])
    promoted_lines = replace(study, lines=lines, promoted=window_costs).promoted_lines()
    lines_with_exposure = study.with_exposure(
        promoted_lines.filter(_cost_period_overlaps("day_no", "day_no"))
    )
    agg_exprs = {
        f"{arm}_{period}_{metric}": total(
            amount_expr, f"{arm_condition} AND {period_condition}"
        )
        for metric, amount_expr in _AMOUNTS.items()
        for arm, arm_condition in _ARMS.items()
        for period, period_condition in PERIODS.items()
    } | {"uncosted_lines": F.count_if(F.expr(_MARGIN).isNull())}
    product_totals = lines_with_exposure.groupBy("campaign", "product_id").agg(
        *(expr.alias(name) for name, expr in agg_exprs.items())
    )
    coupon_code_expr = f"explode(array_compact(array('{ALL_COUPONS}', string(coupon_upc)))) AS coupon_code"
    coupon_totals = (
        coupons.selectExpr("campaign", "product_id", coupon_code_expr)
        .distinct()
        .join(product_totals, ["campaign", "product_id"], "left")
        .groupBy("campaign", "coupon_code")
        .agg(*sum_columns(*agg_exprs))
    )
    return coupon_totals.join(study.scope, "campaign").selectExpr(
        "campaign",
        "coupon_code",
        "uncosted_lines",
        "double(treatment_during_margin) AS treatment_margin",
        *(
            f"{_diff_in_diff_expr(metric)} AS incremental_{metric}"
            for metric in _AMOUNTS
        ),
        "incremental_margin - incremental_coupon_cost AS net_gain",
        "rint(incremental_revenue * 1e6) > 0 AND rint(net_gain * 1e6) < 0 AS costly_growth_flag",
    )


def _cost_period_overlaps(start_col: str, end_col: str) -> str:
    return f"(cost_from > {end_col} OR cost_until <= {start_col}) IS NOT TRUE"


def _diff_in_diff_expr(metric: str) -> str:
    """Build the difference-in-differences SQL expression for a metric over the campaign's full cohorts."""
    treatment_delta, control_delta = (
        f"(double({arm}_during_{metric}) / {cohort_size} - double({arm}_pre_{metric}) / {cohort_size} * pre_scale)"
        for arm, cohort_size in zip(
            _ARMS, ("exposed_households", "greatest(control_households, 1)")
        )
    )
    return f"({treatment_delta} - {control_delta}) * exposed_households"
