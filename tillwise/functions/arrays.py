"""Array helpers."""

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def nested_literal(value: Sequence | Mapping, data_type: str) -> Column:
    """Build an array or map literal from a single JSON string to avoid one JVM call per element."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def string_array_literal(values: Sequence[str]) -> Column:
    return nested_literal(values, "array<string>")


def integers(start: str, end: str) -> Column:
    """Return the integers from ``start`` to ``end``, inclusive.

    The result is null if ``end < start``, whereas ``sequence`` would count down.
    """
    return F.expr(f"CASE WHEN {start} <= {end} THEN sequence({start}, {end}) END")


def explode_pairs(
    df: DataFrame, array_col: str, first_col: str, second_col: str
) -> DataFrame:
    """Explode ``array_col`` into one row per pair of elements, with the earlier element in ``first_col``.

    The output is quadratic in the array length, so callers must bound that length.
    """
    return (
        df.select("*", F.posexplode(array_col).alias("member_no", first_col))
        .withColumn(
            second_col,
            F.explode(F.expr(f"slice({array_col}, member_no + 2, size({array_col}))")),
        )
        .drop(array_col, "member_no")
    )
