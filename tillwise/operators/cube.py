"""Sales cube by segment, department and four-week period, with all subtotals and exact distinct counts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.functions.arithmetic import from_cents, day_to_period, total, sum_columns
from tillwise.functions.arrays import string_array_literal
from tillwise.operators.joins import reusable_lookup, union_by_name
from tillwise.operators.lines import (
    build_department_index,
    with_amounts,
    with_department_number,
)
from tillwise.operators.segmentation import SEGMENTS

PERIOD_DAYS = 28

# Bit offset and width of each dimension in the packed cell key. A field value of zero means ALL.
_BIT_FIELDS = {"segment_no": (0, 4), "department_no": (4, 26), "period_code": (30, 32)}
_PERIOD_OFFSET = 2**31
_SALES_MEASURES = {
    "total_sales": "sales_cents",
    "deal_sales": "deal_sales_cents",
    "coupon_sales": "coupon_sales_cents",
}


def segment_sales_cube(
    lines: DataFrame, products: DataFrame, households: DataFrame
) -> DataFrame:
    """Build the cube with one row per observed combination in each grouping set of the three dimensions.

    ``cube`` with two distinct counts would shuffle every line 24 times. Instead, collect the distinct cell keys once
    per household and per basket, and derive the subtotals they contribute to from those small arrays.
    """
    departments = build_department_index(products)
    segments = households.select(
        "household_key",
        F.array_position(string_array_literal(SEGMENTS), F.col("segment")).alias(
            "segment_no"
        ),
    )
    cell_key_expr = " | ".join(
        f"shiftleft(bigint({name}), {shift})"
        for name, (shift, _) in _BIT_FIELDS.items()
    )
    indexed_lines = with_department_number(
        with_amounts(lines), products, departments
    ).select(
        "household_key",
        "basket_id",
        "day_no",
        "department_no",
        *_SALES_MEASURES.values(),
    )
    facts = (
        reusable_lookup(indexed_lines, segments, "household_key")
        .withColumn(
            "period_code", day_to_period("day_no", PERIOD_DAYS) + _PERIOD_OFFSET
        )
        .withColumn("cell", F.expr(cell_key_expr))
    )
    partial_aggs = [
        facts.groupBy("cell").agg(
            F.array("cell").alias("cells"), *sum_columns(*_SALES_MEASURES.values())
        )
    ]
    for count_col, key in (("households", "household_key"), ("baskets", "basket_id")):
        partial_aggs.append(
            facts.groupBy(key).agg(
                F.collect_set("cell").alias("cells"), F.lit(1).alias(count_col)
            )
        )

    subtotal_keys = ", ".join(
        f"transform(cells, part -> part & {mask})" for mask in _subtotal_masks()
    )
    sales_aggs = [
        from_cents(total(cents_col)).alias(name)
        for name, cents_col in _SALES_MEASURES.items()
    ]
    segment, department, period = map(_extract_bit_field, _BIT_FIELDS)
    grouping_label = F.concat_ws(
        "",
        F.when(segment > 0, "S"),
        F.when(department > 0, "D"),
        F.when(period > 0, "P"),
    )
    return (
        union_by_name(partial_aggs)
        .withColumn("subtotals", F.expr(f"array_distinct(concat({subtotal_keys}))"))
        .withColumn("cell", F.explode_outer("subtotals"))
        .groupBy("cell")
        .agg(*sum_columns("households", "baskets"), *sales_aggs)
        .join(departments, department == F.col("department_no"), "left")
        .select(
            F.when(grouping_label == "", "TOTAL")
            .otherwise(grouping_label)
            .alias("grouped_by"),
            F.get(string_array_literal(["ALL", *SEGMENTS]), segment.cast("int")).alias(
                "segment"
            ),
            F.coalesce("department", F.lit("ALL")).alias("department"),
            F.when(period > 0, period - _PERIOD_OFFSET)
            .otherwise(0)
            .cast("int")
            .alias("period_no"),
            "households",
            "baskets",
            *_SALES_MEASURES,
        )
    )


def _extract_bit_field(name: str) -> Column:
    shift, width = _BIT_FIELDS[name]
    return F.expr(f"shiftright(cell, {shift}) & {2**width - 1}")


def _subtotal_masks() -> list[int]:
    """Return one bitmask per grouping set, selecting the bits of its dimensions."""
    masks = [0]
    for shift, width in _BIT_FIELDS.values():
        masks += [mask | (2**width - 1) << shift for mask in masks]
    return masks
