"""Column expressions for monetary amounts, sums, ratios and rounding.

Amounts are summed as integer cents. These sums are exact, so no rank or threshold depends on how the rows were
partitioned, and they are about twice as fast as decimal sums. A ``str`` argument is a SQL expression.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Expression = Column | str


def as_column(expr: Expression) -> Column:
    return F.expr(expr) if isinstance(expr, str) else expr


def to_cents(amount: str) -> Column:
    """Convert a decimal column with scale 2 to integer cents, preserving nulls."""
    return F.expr(f"CAST({amount} * 100 AS BIGINT)")


def from_cents(amount_cents: Expression) -> Column:
    """Convert cents to a currency amount."""
    return as_column(amount_cents) / 100


def total(expr: str, where: str | None = None) -> Column:
    """Sum ``expr`` over the rows matching ``where``, returning 0 if there are no non-null values."""
    return F.expr(
        f"coalesce(sum({expr if where is None else f'IF({where}, {expr}, NULL)'}), 0)"
    )


def sum_columns(*columns: str) -> list[Column]:
    """Return the ``total`` of each column, aliased to the original column name."""
    return [F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in columns]


def safe_divide(numerator: Expression, denominator: Expression) -> Column:
    """Return the quotient, or 0 if the denominator is zero or either operand is null."""
    return F.coalesce(
        F.try_divide(as_column(numerator), as_column(denominator)), F.lit(0.0)
    )


def round_doubles(
    df: DataFrame, digits: int, columns: Collection[str] = ()
) -> DataFrame:
    """Round ``columns`` (default: all double columns) half to even. Adding zero normalizes -0.0 to 0.0."""
    columns = columns or [name for name, dtype in df.dtypes if dtype == "double"]
    round_template = f"rint({{0}} * 1e{digits}) / 1e{digits} + 0D AS {{0}}"
    return df.selectExpr(
        *(
            round_template.format(name) if name in columns else name
            for name in df.columns
        )
    )


def sum_rounded(expr: str, where: str | None = None) -> Column:
    """Return the exact, order-independent sum of doubles already rounded to at most six decimal places."""
    return total(f"CAST({expr} AS DECIMAL(28, 6))", where).cast("double")


def day_to_period(day: Expression, period_days: int) -> Column:
    """Return the 1-based period number of ``day``, for periods of ``period_days`` days starting on day 1."""
    return (F.floor((as_column(day) - 1) / period_days) + 1).cast("int")
