"""Ordered decision rules."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillwise.functions.arithmetic import Expression, as_column


def first_match(
    rules: Sequence[tuple[Expression, str]], otherwise: str | None = None
) -> Column:
    """Build a CASE WHEN expression that returns the label of the first matching rule, or ``otherwise``."""
    (condition, label), *remaining_rules = rules
    case_expr = F.when(as_column(condition), label)
    for condition, label in remaining_rules:
        case_expr = case_expr.when(as_column(condition), label)
    return case_expr.otherwise(otherwise)
