"""Row-level diffs of the published extracts before and after a rebuild."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.functions.rules import first_match
from tillwise.sources.extracts import Extract


def changed_rows(extract: Extract, before: DataFrame, after: DataFrame) -> DataFrame:
    """Return each ``added``, ``removed`` or ``changed`` row's key as a string, along with its changed columns.

    Value comparisons are null-safe. Added and removed rows list no changed columns, since all are affected.
    """
    value_columns = [name for name in extract.columns if name not in extract.key]
    old, new = (
        df.select(*extract.key, F.struct(*value_columns).alias(side))
        for side, df in (("old", before), ("new", after))
    )
    change_type = first_match(
        [("old IS NULL", "added"), ("new IS NULL", "removed")], "changed"
    )
    diff_sql = ", ".join(
        f"IF(old.{name} <=> new.{name}, NULL, '{name}')" for name in value_columns
    )
    return (
        old.join(new, list(extract.key), "full")
        .filter("NOT old <=> new")
        .select(
            F.lit(extract.name).alias("extract"),
            F.concat_ws(" | ", *extract.key).alias("row_key"),
            change_type.alias("change_type"),
            F.expr(
                f"IF(old IS NULL OR new IS NULL, '', concat_ws(',', {diff_sql})) AS changed_columns"
            ),
        )
    )
