"""Jobs that validate the inputs and load delivered CSV files into stored tables.

When ``output_dir`` is the input folder, the upsert and merge jobs maintain the stored copies that all other jobs read.
"""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.operators import deliveries, quality
from tillwise.operators.joins import lookup
from tillwise.session import run_concurrently
from tillwise.sources.inbox import read_inbox
from tillwise.sources.inputs import (
    Source,
    exclude_stored_copies,
    read_input,
    read_inputs,
    open_stored_input,
)
from tillwise.sources.outputs import publish_tables
from tillwise.sources.schemas import ANALYSIS_INPUTS, as_ddl
from tillwise.sources.storage import join_path, materialize, resolve_output_folder
from tillwise.sources.tables import VersionedTable


def input_quality_audit(spark: SparkSession, input_dir: Source) -> DataFrame:
    """Count duplicate rows, key violations and anomalous values in the seven input tables."""
    return quality.audit_inputs(
        dict(zip(ANALYSIS_INPUTS, read_inputs(spark, input_dir, *ANALYSIS_INPUTS)))
    )


def source_file_inventory(spark: SparkSession, input_dir: Source) -> DataFrame:
    """List every delivered file with its size and columns, and whether it can be loaded."""
    return deliveries.build_file_inventory(read_inbox(spark, input_dir))


def source_line_validation(
    spark: SparkSession, input_dir: Source, output_dir: str | None = None
) -> DataFrame:
    """Validate every delivered line, and publish the rejected lines and per-file line counts."""
    validated = materialize(
        deliveries.validate_files(read_inbox(spark, input_dir)).drop("values")
    )
    rejected, _ = publish_tables(
        spark,
        output_dir,
        line_quarantine=deliveries.get_rejections(validated).filter(
            "line_no IS NOT NULL"
        ),
        file_line_counts=deliveries.count_file_lines(validated),
    )
    return rejected


def transaction_csv_ingest(
    spark: SparkSession, input_dir: Source, output_dir: str | None = None
) -> DataFrame:
    """Append valid lines from transaction files to a typed table, skipping files that are already loaded."""
    folder = resolve_output_folder(spark, output_dir)
    accepted = _validate_and_quarantine(
        read_inbox(spark, input_dir), "transaction_data", folder
    ).drop("delivered_at")
    return _append_new_files(accepted, join_path(folder, "delivered_transactions"))


def product_catalog_upsert(
    spark: SparkSession,
    input_dir: Source,
    output_dir: str | None = None,
    inbox_dir: str | None = None,
) -> DataFrame:
    """Upsert the delivered product files into a stored copy of the catalog, and report the changes."""
    return _upsert("product", spark, input_dir, output_dir, inbox_dir)


def demographic_upsert(
    spark: SparkSession,
    input_dir: Source,
    output_dir: str | None = None,
    inbox_dir: str | None = None,
) -> DataFrame:
    """Upsert the delivered demographic files into a stored copy of the demographics, and report the changes."""
    return _upsert("hh_demographic", spark, input_dir, output_dir, inbox_dir)


def basket_corrections_merge(
    spark: SparkSession,
    input_dir: Source,
    output_dir: str | None = None,
    inbox_dir: str | None = None,
) -> DataFrame:
    """Merge the delivered baskets into a stored copy of the transactions, replacing existing baskets in full."""
    purchases, delivered = _load_stored_and_delivered(
        "transaction_data", spark, input_dir, output_dir, inbox_dir
    )
    purchases.write(deliveries.get_basket_replacements(purchases.read(), delivered))
    return purchases.read().select(
        *ANALYSIS_INPUTS["transaction_data"].required, "file_id"
    )


def load_deliveries(
    files: DataFrame, inputs: Mapping[str, DataFrame], folder: str
) -> None:
    """Apply the delivered files to stored copies of the ``inputs``, and quarantine invalid files and lines.

    The load is idempotent: only missing changes are applied, so a rerun, even after a failure, neither loses nor
    duplicates rows. Lines with an out-of-range day are also quarantined, as they would fail every later build.
    """
    validated = materialize(
        deliveries.reject_out_of_range_days(deliveries.validate_files(files))
    )

    def load_table(name: str) -> None:
        table = _sync_stored_copy(inputs[name], name, folder)
        table.write(
            deliveries.compute_table_changes(
                name, table.read(), deliveries.parse_accepted_rows(validated, name)
            )
        )

    quarantine = partial(
        _append_new_files,
        deliveries.get_rejections(validated),
        join_path(folder, "inbox_quarantine"),
    )
    run_concurrently(
        files.sparkSession, *(partial(load_table, name) for name in inputs), quarantine
    )


def _upsert(
    name: str,
    spark: SparkSession,
    input_dir: Source,
    output_dir: str | None,
    inbox_dir: str | None,
) -> DataFrame:
    table, delivered = _load_stored_and_delivered(
        name, spark, input_dir, output_dir, inbox_dir
    )
    key_column, *value_columns = ANALYSIS_INPUTS[name].required
    before = table.read()
    table.write(deliveries.get_rows_to_upsert(before, delivered, key_column))
    return deliveries.classify_upsert_changes(
        before, table.read(), key_column, value_columns
    )


def _load_stored_and_delivered(
    name: str,
    spark: SparkSession,
    input_dir: Source,
    output_dir: str | None,
    inbox_dir: str | None,
) -> tuple[VersionedTable, DataFrame]:
    """Return an input table's stored copy and the valid rows delivered for it."""
    folder = resolve_output_folder(spark, output_dir)
    rows = read_input(spark, exclude_stored_copies(spark, input_dir, folder), name)
    table, delivered = run_concurrently(
        spark,
        lambda: _sync_stored_copy(rows, name, folder),
        lambda: _validate_and_quarantine(
            read_inbox(spark, inbox_dir or input_dir), name, folder
        ),
    )
    return table, delivered


def _sync_stored_copy(rows: DataFrame, name: str, folder: str) -> VersionedTable:
    """Return the stored copy of an input. If the input has changed, reapply earlier deliveries on top of ``rows``."""
    table = open_stored_input(rows.sparkSession, folder, name)
    digest_table = VersionedTable(
        table.spark, join_path(table.folder, "_input"), "digest string"
    )
    digest = deliveries.compute_table_digest(rows)
    if digest_table.read().filter(F.col("digest") == digest).isEmpty():
        table.replace(deliveries.rebase_table(name, table.read(), rows))
        digest_table.replace(
            table.spark.range(1, numPartitions=1).select(F.lit(digest).alias("digest"))
        )
    return table


def _validate_and_quarantine(files: DataFrame, table: str, folder: str) -> DataFrame:
    """Validate a table's delivered files, quarantine rejected files and lines, and return the valid, typed rows."""
    validated = materialize(
        deliveries.validate_files(files.filter(F.col("source_table") == table))
    )
    _append_new_files(
        deliveries.get_rejections(validated), join_path(folder, f"{table}_quarantine")
    )
    return deliveries.parse_accepted_rows(validated, table)


def _append_new_files(rows: DataFrame, folder: str) -> DataFrame:
    """Atomically append the rows whose ``file_id`` is not yet in the table, and return the full table."""
    table = VersionedTable(rows.sparkSession, folder, as_ddl(dict(rows.dtypes)))
    table.write(
        lookup(rows, table.read().select("file_id").distinct(), "file_id", "left_anti")
    )
    return table.read()
