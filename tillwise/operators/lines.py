"""Derived transaction line columns shared by all analyses: amounts, deal flags and categories."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.functions.arithmetic import to_cents, from_cents
from tillwise.functions.arrays import string_array_literal
from tillwise.operators.joins import lookup
from tillwise.operators.ordering import with_position
from tillwise.sources.storage import materialize

UNKNOWN = "UNKNOWN"
LINE_KEYS = ("household_key", "basket_id", "day_no", "product_id")
IS_LATE = "bigint(load_day) - day_no > 1"

_CATALOGUE_COLUMNS = {"item": "commodity_desc", "department": "department"}


def with_amounts(lines: DataFrame) -> DataFrame:
    """Add amounts in cents and deal flags to each line. Spark prunes any columns that a query does not use.

    Source discounts are negative. Three discount measures are derived from them:

    - ``net_discount_cents``: the campaign cost, or the absolute net of the three discounts with nulls treated as 0.
    - ``coupon_discount_cents``: the sum of the absolute coupon and coupon match discounts.
    - ``deal_discount_cents``: the absolute sum of the negative discounts only.

    The last two are null if any of their inputs is null, and such a line is neither a deal nor full price.
    """
    cents_df = lines.withColumns(
        {
            "sales_cents": to_cents("sales_value"),
            "retail_cents": to_cents("retail_disc"),
            "coupon_cents": to_cents("coupon_disc"),
            "match_cents": to_cents("coupon_match_disc"),
        }
    )
    discounts_df = cents_df.selectExpr(
        "*",
        "abs(nvl(retail_cents, 0) + nvl(coupon_cents, 0) + nvl(match_cents, 0)) AS net_discount_cents",
        "abs(coupon_cents) + abs(match_cents) AS coupon_discount_cents",
        """IF(retail_cents > 0, 0, -retail_cents) + IF(coupon_cents > 0, 0, -coupon_cents)
            + IF(match_cents > 0, 0, -match_cents) AS deal_discount_cents""",
    )
    flagged_df = discounts_df.selectExpr(
        "*",
        "(coupon_discount_cents > 0) IS TRUE AS is_coupon_line",
        "(deal_discount_cents > 0) IS TRUE AS is_deal_line",
        "(deal_discount_cents = 0) IS TRUE AS is_full_price_line",
    )
    return flagged_df.selectExpr(
        "*",
        "IF(is_coupon_line, sales_cents, 0) AS coupon_sales_cents",
        "IF(is_deal_line, sales_cents, 0) AS deal_sales_cents",
        "IF(is_full_price_line, sales_cents, 0) AS full_price_sales_cents",
    )


def compute_deal_flags(lines: DataFrame) -> DataFrame:
    """Return each line with its discount amounts and its coupon, deal and full-price flags."""
    return with_amounts(lines).select(
        *LINE_KEYS,
        from_cents("sales_cents").alias("sales_value"),
        from_cents("coupon_discount_cents").alias("coupon_discount_abs"),
        from_cents("deal_discount_cents").alias("deal_discount_abs"),
        "is_coupon_line",
        "is_deal_line",
        "is_full_price_line",
    )


def with_categories(
    lines: DataFrame, products: DataFrame, product_counts: DataFrame | None = None
) -> DataFrame:
    """Add ``item`` (the product's commodity) and ``department`` from the catalogue, defaulting to ``UNKNOWN``."""
    catalogue = products.select("product_id", *_CATALOGUE_COLUMNS.values()).toDF(
        "product_id", *_CATALOGUE_COLUMNS
    )
    joined = lookup(lines, catalogue, "product_id", "left", key_counts=product_counts)
    return joined.fillna(UNKNOWN, list(_CATALOGUE_COLUMNS))


def with_item_number(
    lines: DataFrame, products: DataFrame, item_names: Sequence[str]
) -> DataFrame:
    """Add ``item_no``, the 1-based index of the line's item in the short list ``item_names``, or null if absent.

    Integers are much cheaper than strings to collect into sets and pair up. The index is computed once per product.
    """
    item_index = F.array_position(
        string_array_literal(item_names), F.coalesce("commodity_desc", F.lit(UNKNOWN))
    ).cast("int")
    unknown_index = item_names.index(UNKNOWN) + 1 if UNKNOWN in item_names else 0
    indexed_lines = lookup(
        lines,
        products.select("product_id", item_index.alias("item_no")),
        "product_id",
        "left",
    )
    return indexed_lines.withColumn(
        "item_no", F.expr(f"nullif(nvl(item_no, {unknown_index}), 0)")
    )


def build_department_index(products: DataFrame) -> DataFrame:
    """Map each distinct ``department``, including ``UNKNOWN``, to a 1-based ``department_no`` in sorted order."""
    unknown_df = products.sparkSession.range(1).select(F.lit(UNKNOWN))
    departments = products.select("department").dropna().union(unknown_df).distinct()
    return materialize(
        with_position(departments, ["department"]).selectExpr(
            "department", "int(position) AS department_no"
        )
    )


def with_department_number(
    lines: DataFrame, products: DataFrame, department_index: DataFrame
) -> DataFrame:
    """Add each line's ``department_no`` using the mapping from ``build_department_index``."""
    unknown_department_no = (
        department_index.filter(F.col("department") == UNKNOWN).first().department_no
    )
    catalogue = materialize(
        lookup(products, department_index, "department").select(
            "product_id", "department_no"
        )
    )
    return lookup(lines, catalogue, "product_id", "left").fillna(
        unknown_department_no, ["department_no"]
    )


def last_day(lines: DataFrame) -> int:
    """Return the latest purchase day, used as the as-of day for the analyses, or 0 if there are no purchases."""
    return lines.agg(F.max("day_no")).first()[0] or 0
