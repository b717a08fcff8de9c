"""Inspect, validate and parse delivered CSV files, and compute the changes to apply to a stored table."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.functions.csv_text import is_bad_number, split_fields
from tillwise.functions.rules import first_match
from tillwise.operators.joins import (
    lookup,
    repartition_without_coalescing,
    union_by_name,
)
from tillwise.sources.schemas import (
    ANALYSIS_INPUTS,
    NULL_TOKENS,
    LINEAGE_COLUMNS,
    TableSchema,
)

REJECTION_COLUMNS = ("file_id", "line_no", "source_table", "reason", "raw_line")

_LINES_PER_TASK = 1000
_DAY_COLUMNS = ("day_no", "start_day", "end_day")
# Window lengths and recency are differences between days, which must not overflow an integer either.
_MAX_ABS_DAY = 2**29


def inspect_files(files: DataFrame) -> DataFrame:
    """Add each file's header, required and missing columns, and ``status`` to the chunks from ``read_inbox``."""
    required_columns = _lookup_schema_attribute(lambda schema: list(schema.required))
    status = first_match(
        [
            ("required_columns IS NULL", "unknown_source"),
            ("filled_lines = 0", "empty"),
            ("size(missing_columns) > 0", "missing_columns"),
        ],
        "ok",
    )
    return (
        files.withColumn("required_columns", required_columns)
        .withColumn(
            "header_columns", F.coalesce(split_fields(F.col("header")), F.array())
        )
        .withColumn(
            "missing_columns",
            F.expr(
                "nvl(sort_array(array_except(required_columns, header_columns)), array())"
            ),
        )
        .withColumn("status", status)
    )


def build_file_inventory(files: DataFrame) -> DataFrame:
    """List each file's size and columns, and whether it has the columns required by the analyses."""
    return inspect_files(files.filter("lines_before = 0")).selectExpr(
        "file_id",
        "source_table",
        "file_name",
        "size_bytes",
        "header_columns",
        "missing_columns",
        "greatest(filled_lines - 1, 0) AS data_lines",
        "status",
    )


def validate_files(files: DataFrame) -> DataFrame:
    """Return one row per file (null ``line_no``) and per data line of a valid file, with any rejection ``reason``.

    Accepted lines have a null reason, and ``values`` holds their required fields as strings in schema order.
    """
    # Entry 0 is a placeholder for the file-level result, which also makes line numbers 1-based.
    entries = (
        inspect_files(files)
        .selectExpr(
            "file_id",
            "delivered_at",
            "source_table",
            "status",
            "header_line_no",
            "lines_before",
            "size(header_columns) AS field_count",
            "transform(required_columns, name -> int(array_position(header_columns, name))) AS field_numbers",
            "concat(array(NULL), IF(status = 'ok', lines, array())) AS entries",
        )
        .selectExpr(
            "* EXCEPT (entries)", "posexplode_outer(entries) AS (entry_no, raw_line)"
        )
        .withColumn("line_no", F.expr("lines_before + entry_no"))
        .filter("line_no = 0 OR line_no > header_line_no AND raw_line != ''")
        .withColumn("stretch", F.expr(f"line_no div {_LINES_PER_TASK}"))
    )
    field_expr = "element_at(fields, field_no)"
    values_expr = f"transform(field_numbers, field_no -> IF({field_expr} IN {NULL_TOKENS}, NULL, {field_expr}))"
    data_types = _lookup_schema_attribute(lambda schema: list(schema.required.values()))
    not_null_flags = _lookup_schema_attribute(
        lambda schema: [name in schema.filled for name in schema.required]
    )
    line_error = first_match(
        [
            ("values IS NULL", "bad_shape"),
            (
                F.array_max(F.zip_with("values", data_types, is_bad_number)),
                "bad_number",
            ),
            (
                F.array_max(
                    F.zip_with(
                        "values", not_null_flags, lambda x, flag: flag & x.isNull()
                    )
                ),
                "missing_value",
            ),
        ]
    )
    reason = F.when(F.col("line_no") == 0, F.expr("nullif(status, 'ok')")).otherwise(
        line_error
    )
    # Repartition by line range so that a single very large file is validated across many tasks.
    return (
        repartition_without_coalescing(entries, "file_id", "stretch")
        .withColumn("fields", split_fields(F.col("raw_line")))
        .withColumn(
            "values", F.expr(f"IF(size(fields) = field_count, {values_expr}, NULL)")
        )
        .withColumn("reason", reason)
        .selectExpr(
            "file_id",
            "delivered_at",
            "source_table",
            "nullif(line_no, 0) AS line_no",
            "reason",
            "IF(reason IS NULL, NULL, raw_line) AS raw_line",
            "IF(reason IS NULL, values, NULL) AS values",
        )
    )


def _lookup_schema_attribute(getter: Callable[[TableSchema], list]) -> Column:
    """Return the array ``getter`` extracts from the schema of each row's ``source_table``, or null if unknown."""
    table = F.col("source_table")
    return F.coalesce(
        *(
            F.when(table == name, F.lit(getter(schema)))
            for name, schema in ANALYSIS_INPUTS.items()
        )
    )


def reject_out_of_range_days(validated: DataFrame) -> DataFrame:
    """Reject previously accepted lines as ``day_out_of_range`` if a day's magnitude could cause an overflow."""
    day_flags = _lookup_schema_attribute(
        lambda schema: [name in _DAY_COLUMNS for name in schema.required]
    )
    abs_days = F.zip_with(
        "values",
        day_flags,
        lambda value, is_day: F.when(is_day, F.abs(value.cast("long"))),
    )
    return validated.withColumn(
        "is_far", F.array_max(abs_days) > _MAX_ABS_DAY
    ).selectExpr(
        "* EXCEPT (reason, raw_line, values, is_far)",
        "IF(is_far, 'day_out_of_range', reason) AS reason",
        "IF(is_far, array_join(values, ',', ''), raw_line) AS raw_line",
        "IF(is_far, NULL, values) AS values",
    )


def get_rejections(validated: DataFrame) -> DataFrame:
    """Return the rejected files (null ``line_no``) and rejected lines."""
    return validated.filter("reason IS NOT NULL").select(*REJECTION_COLUMNS)


def count_file_lines(validated: DataFrame) -> DataFrame:
    """Return each file's status and its accepted and rejected line counts."""
    return validated.groupBy("file_id", "source_table").agg(
        F.expr("nvl(max(reason) FILTER (WHERE line_no IS NULL), 'ok') AS status"),
        F.expr("count(line_no) FILTER (WHERE reason IS NULL) AS accepted_lines"),
        F.expr("count(line_no) FILTER (WHERE reason IS NOT NULL) AS rejected_lines"),
    )


def parse_accepted_rows(validated: DataFrame, table: str) -> DataFrame:
    """Parse the accepted lines for ``table`` into typed rows with lineage columns."""
    required_fields = enumerate(ANALYSIS_INPUTS[table].required.items())
    return validated.filter(
        (F.col("source_table") == table) & F.col("values").isNotNull()
    ).selectExpr(
        "file_id",
        "line_no",
        *(
            f"TRY_CAST(get(values, {index}) AS {data_type}) AS {name}"
            for index, (name, data_type) in required_fields
        ),
        "delivered_at",
    )


def get_rows_to_upsert(existing: DataFrame, incoming: DataFrame, key: str) -> DataFrame:
    """Return the latest incoming row per key, unless the same or a newer version is already stored.

    Columns missing from the incoming data keep their existing values.
    """
    update_cols = [*LINEAGE_COLUMNS, *incoming.drop(key, *LINEAGE_COLUMNS).columns]
    is_newer = F.struct(*(f"latest.{name}" for name in LINEAGE_COLUMNS)) > F.struct(
        *LINEAGE_COLUMNS
    )
    return (
        incoming.groupBy(key)
        .agg(F.max(F.struct(*update_cols)).alias("latest"))
        .join(existing, key, "left")
        .filter(F.isnull("file_id") | is_newer)
        .select(
            *(
                f"latest.{name}" if name in update_cols else name
                for name in existing.columns
            )
        )
        .dropDuplicates([key])
    )


def get_rows_to_append(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the deduplicated incoming rows that match no existing row on the incoming data columns."""
    value_cols = incoming.drop(*LINEAGE_COLUMNS).columns
    new_rows = (
        union_by_name([incoming, existing.select(*value_cols)])
        .groupBy(*value_cols)
        .agg(F.min(F.struct(*LINEAGE_COLUMNS)).alias("first"))
        .filter("first.file_id IS NOT NULL")
    )
    return union_by_name([existing.limit(0), new_rows.select(*value_cols, "first.*")])


def compute_table_changes(
    table: str, existing: DataFrame, incoming: DataFrame
) -> DataFrame:
    """Compute the rows to write to the stored copy of an analysis input, given its incoming rows."""
    if table == "transaction_data":
        return get_basket_replacements(existing, incoming)
    key = ANALYSIS_INPUTS[table].upsert_key
    return (
        get_rows_to_upsert(existing, incoming, key)
        if key
        else get_rows_to_append(existing, incoming)
    )


def compute_table_digest(df: DataFrame) -> str:
    """Compute an order-independent checksum from the row count and the sum of the row hashes."""
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    hash_inputs = ", ".join(f"{name}, {name} IS NULL" for name in df.columns)
    return df.selectExpr(
        f"concat_ws(' ', count(*), sum(CAST(xxhash64({hash_inputs}) AS DECIMAL(19))))"
    ).first()[0]


def rebase_table(table: str, existing: DataFrame, base_rows: DataFrame) -> DataFrame:
    """Rebuild a stored table by replaying its delivered rows on top of ``base_rows``."""
    schema = ANALYSIS_INPUTS[table]
    base = union_by_name([existing.limit(0), base_rows])
    delivered = existing.filter("file_id IS NOT NULL").select(
        *schema.required, *LINEAGE_COLUMNS
    )
    if delivered.isEmpty():
        return base
    changes = compute_table_changes(table, base, delivered)
    if key := schema.upsert_key:
        base = lookup(base, delivered.select(key).distinct(), key, "left_anti")
    return union_by_name([base, changes])


def classify_upsert_changes(
    before: DataFrame, after: DataFrame, key: str, value_cols: Sequence[str]
) -> DataFrame:
    """Return each key's final ``value_cols`` and whether it was inserted, updated or unchanged."""
    row_expr = f"struct({', '.join(value_cols)})"
    change_type = first_match(
        [("previous IS NULL", "inserted"), (f"previous <=> {row_expr}", "unchanged")],
        "updated",
    )
    return after.join(
        before.selectExpr(key, f"{row_expr} AS previous"), key, "left"
    ).select(key, *value_cols, "file_id", change_type.alias("change_type"))


def get_basket_replacements(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return each basket's lines from its latest incoming file, unless that file or a newer one is already applied.

    Incoming rows only have the required columns. ``load_day`` is set to ``day_no`` and the rest are null.
    """
    version_cols = ["basket_id", "delivered_at", "file_id"]
    applied_versions = existing.filter("file_id IS NOT NULL").selectExpr(
        *version_cols, "true AS is_applied"
    )
    pending_versions = (
        union_by_name(
            [
                incoming.selectExpr(*version_cols, "false AS is_applied"),
                applied_versions,
            ]
        )
        .groupBy("basket_id")
        .agg(F.expr("max(struct(delivered_at, file_id, is_applied)) AS latest"))
        .filter("NOT latest.is_applied")
        .select("basket_id", "latest.file_id")
    )
    lines = lookup(
        incoming, pending_versions, ["basket_id", "file_id"], "left_semi"
    ).withColumn("load_day", F.col("day_no"))
    return lines.withColumns(
        {name: F.lit(None) for name in existing.columns if name not in lines.columns}
    )
