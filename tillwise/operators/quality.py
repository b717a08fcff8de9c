"""Data quality checks on the seven input tables: duplicates, orphaned keys and values that may distort the analyses."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.functions.arithmetic import total
from tillwise.operators.joins import union_by_name
from tillwise.operators.lines import IS_LATE

# Row-level checks: table -> {check name: failure condition}.
_ROW_CHECKS = {
    "transaction_data": {
        "null_amount": """
            sales_value IS NULL OR retail_disc IS NULL OR coupon_disc IS NULL OR coupon_match_disc IS NULL
        """,
        "positive_discount": "retail_disc > 0 OR coupon_disc > 0 OR coupon_match_disc > 0",
        "negative_sales": "sales_value < 0",
        "late_row": IS_LATE,
    },
    "product": {"blank_commodity": "nvl(trim(commodity_desc), '') = ''"},
    "campaign_desc": {"reversed_days": "end_day < start_day"},
}

# Consistency checks: check name -> (table, key, columns that must have a single value per key).
_CONSISTENCY_CHECKS = {
    "split_basket": ("transaction_data", "basket_id", ("household_key", "day_no")),
    "conflicting_entry": (
        "campaign_desc",
        "campaign",
        ("description", "start_day", "end_day"),
    ),
}

# Referential integrity checks: check name -> (key, parent table, child tables).
_FOREIGN_KEY_CHECKS = {
    "unknown_product": ("product_id", "product", ("transaction_data", "coupon")),
    "never_bought": (
        "household_key",
        "transaction_data",
        ("hh_demographic", "campaign_table", "coupon_redempt"),
    ),
    "unknown_campaign": (
        "campaign",
        "campaign_desc",
        ("campaign_table", "coupon", "coupon_redempt"),
    ),
}


def audit_inputs(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Run all checks and return one row per table and check, with the checked and failed row counts."""
    results = []
    for table_name, df in tables.items():
        row_counts = df.groupBy(*df.drop("load_day").columns).count()
        results.append(
            _aggregate_check_failures(
                row_counts, table_name, {"repeated_row": "count - 1"}
            )
        )

    for table_name, checks in _ROW_CHECKS.items():
        failure_exprs = {
            check: f"int({condition})" for check, condition in checks.items()
        }
        results.append(
            _aggregate_check_failures(
                tables[table_name].withColumn("count", F.lit(1)),
                table_name,
                failure_exprs,
            )
        )

    for check, (table_name, key, columns) in _CONSISTENCY_CHECKS.items():
        has_conflict = " OR ".join(
            f"min({column}) != max({column})" for column in columns
        )
        grouped = (
            tables[table_name]
            .groupBy(key)
            .agg(F.count("*").alias("count"), F.expr(has_conflict).alias("differs"))
        )
        results.append(
            _aggregate_check_failures(
                grouped, table_name, {check: "IF(differs, count, 0)"}
            )
        )

    for check, (key, parent_table, child_tables) in _FOREIGN_KEY_CHECKS.items():
        parent_keys = tables[parent_table].selectExpr(key, "true AS known").distinct()
        for table_name in child_tables:
            key_counts = (
                tables[table_name].groupBy(key).count().join(parent_keys, key, "left")
            )
            results.append(
                _aggregate_check_failures(
                    key_counts, table_name, {check: "IF(known, 0, count)"}
                )
            )
    return union_by_name(results)


def _aggregate_check_failures(
    counts_df: DataFrame, table_name: str, failure_exprs: Mapping[str, str]
) -> DataFrame:
    """Sum the checked and failed row counts for each check.

    Each input row represents ``count`` source rows. ``failure_exprs`` maps each check name to a SQL expression
    for how many of those rows fail.
    """
    failure_totals = [total(expr).alias(check) for check, expr in failure_exprs.items()]
    return (
        counts_df.agg(total("count").alias("rows_checked"), *failure_totals)
        .unpivot("rows_checked", list(failure_exprs), "check_name", "rows_failed")
        .select(
            F.lit(table_name).alias("table_name"),
            "check_name",
            "rows_checked",
            "rows_failed",
        )
    )
