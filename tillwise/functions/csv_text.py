"""Strict CSV parsing. Spark's built-in reader repairs malformed quoting and numbers instead of reporting them."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillwise.sources.schemas import MONEY_TYPE

# Possessive quantifiers prevent backtracking and regex stack overflows on very long lines.
_FIELD = r'"(?:[^"]++|"")*+"|[^",]*+'
_WELL_FORMED_LINE = rf"\A(?:{_FIELD})(?:,(?:{_FIELD}))*+\z"
_INTEGER = r"\A-?[0-9]++\z"
_AMOUNT = r"\A-?[0-9]++(?:\.[0-9]{1,2})?\z"
_NUMBER_PATTERNS = {"int": _INTEGER, "bigint": _INTEGER, MONEY_TYPE: _AMOUNT}


def split_lines(text: Column) -> Column:
    """Split file contents into lines, keeping empty lines and stripping the byte order mark and line endings."""
    without_bom = F.regexp_replace(F.coalesce(text, F.lit("")), "\\A\ufeff", "")
    return F.split(without_bom, r"\r?\n")


def split_fields(line: Column) -> Column:
    """Split a CSV line into unquoted fields, or return null if its quoting is malformed."""

    def unquote(field: Column) -> Column:
        unescaped = F.replace(
            F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
        )
        return F.when(field.startswith('"'), unescaped).otherwise(field)

    fields = F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(f"({_FIELD}),"))
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        line.rlike(_WELL_FORMED_LINE), F.transform(fields, unquote)
    )


def is_bad_number(field: Column, kind: Column) -> Column:
    """Return whether ``field`` is malformed or out of range for the numeric type named by ``kind``.

    The result is null for null fields and non-numeric types.
    """
    type_checks = [
        F.when(kind == dtype, ~field.rlike(pattern) | field.try_cast(dtype).isNull())
        for dtype, pattern in _NUMBER_PATTERNS.items()
    ]
    return F.when(field.isNotNull(), F.coalesce(*type_checks))
