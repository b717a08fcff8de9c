"""Estimate the price elasticity of purchase quantity from shelf discounts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.operators.lines import with_amounts, with_categories


def estimate_discount_elasticity(
    lines: DataFrame, products: DataFrame, min_lines: int = 30
) -> DataFrame:
    """Fit a log-log OLS regression of quantity on the ratio of paid price to shelf price for each commodity.

    Returns, voids, surcharges and coupon lines are excluded.
    """
    eligible_lines = lines.filter(
        "quantity > 0 AND sales_value > 0 AND retail_disc <= 0 AND coupon_disc = 0 AND coupon_match_disc = 0"
    )
    observations = with_categories(with_amounts(eligible_lines), products).selectExpr(
        "*",
        "ln(sales_cents / (sales_cents - retail_cents)) AS price",
        "ln(quantity) AS units",
    )
    is_constant_quantity = "min(quantity) = max(quantity)"
    slope = f"IF({is_constant_quantity}, 0, try_divide(covar_pop(units, price), var_pop(price)))"
    return (
        observations.groupBy("item")
        .agg(
            F.count("*").alias("line_count"),
            F.expr("count_if(retail_cents < 0) AS discounted_lines"),
            F.expr(f"{slope} AS elasticity"),
            F.expr(f"avg(units) - {slope} * avg(price) AS intercept"),
            F.expr(
                f"IF({is_constant_quantity}, NULL, try_divide({slope} * covar_pop(units, price), var_pop(units))) AS r_squared"
            ),
        )
        .filter(
            f"line_count >= {min_lines} AND discounted_lines BETWEEN 1 AND line_count - 1"
        )
    )
