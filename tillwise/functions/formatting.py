"""Number and string formatting for reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def format_number(value: Column, digits: int = 0) -> Column:
    """Format a number as ``1,234`` or ``1,234.5``, treating null as zero."""
    return F.format_number(F.zeroifnull(value), digits)


def format_money(value: Column) -> Column:
    """Format an amount as ``$1,234.50`` or ``$-4.20``."""
    return F.concat(F.lit("$"), format_number(value, 2))


def format_percent(percentage: Column) -> Column:
    """Format a percentage as ``12.3%``, without thousands separators."""
    return F.concat(F.translate(format_number(percentage, 1), ",", ""), F.lit("%"))


def quote_json_string(text: Column) -> Column:
    """Return ``text`` as a quoted and escaped JSON string."""
    json_array = F.to_json(F.array(text))
    return F.substring(json_array, 2, F.length(json_array) - 2)


def to_json_with_nulls(value: Column) -> Column:
    """Serialize a struct or array to JSON, keeping null fields."""
    return F.to_json(value, {"ignoreNullFields": "false"})
