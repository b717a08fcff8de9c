"""Read input tables from a shared directory or from per-table paths.

Within a directory, the first existing path is used: the ``stored_NAME`` copy maintained by the loaders, then
``NAME.parquet``, then ``NAME.csv`` (with a header). The last two may be files or directories.
"""

import re
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillwise.session import run_concurrently
from tillwise.sources import storage
from tillwise.sources.csv_records import read_multiline_csv
from tillwise.sources.schemas import (
    ANALYSIS_INPUTS,
    INPUTS,
    NULL_TOKENS,
    LINEAGE_COLUMNS,
    as_ddl,
)
from tillwise.sources.tables import VersionedTable

# Point-of-sale exports name the day number column ``DAY``. Other column names are matched case-insensitively.
_COLUMN_ALIASES = {"day": "day_no"}
_ABSENT_COLUMN_MARKER = "absent_from_input"


class InputError(ValueError):
    """Raised when a required table, column or published file is missing or unusable."""


@dataclass(frozen=True)
class Locations:
    """Input locations: ``tables`` maps table names to paths, and all other tables are looked up in ``folder``.

    A path is read as a stored table, as CSV if it ends in ``.csv`` or ``.csv.gz``, or otherwise as Parquet. Free-text
    tables allow multiline CSV fields; ``multiline`` enables this for other tables, e.g. one with a notes column.
    """

    folder: str | None = None
    tables: Mapping[str, str] = field(default_factory=dict)
    multiline: Collection[str] = ()
    skips_copies: bool = False

    @classmethod
    def of(cls, source: "Source") -> "Locations":
        if isinstance(source, Locations):
            return source
        return cls(tables=source) if isinstance(source, Mapping) else cls(str(source))

    def candidates(self, name: str) -> list[str]:
        if name in self.tables:
            return [str(self.tables[name])]
        raw_entries = (f"{name}.parquet", f"{name}.csv")
        entries = raw_entries if self.skips_copies else (f"stored_{name}", *raw_entries)
        return (
            []
            if self.folder is None
            else [storage.join_path(self.folder, entry) for entry in entries]
        )


# A job's input source: a directory, a mapping of table names to paths, or both.
Source = str | Mapping[str, str] | Locations


@dataclass(frozen=True)
class Projection:
    """The columns a job requires from a table. Other columns are optional, and null unless ``keeps_others`` is set."""

    table: str
    columns: Sequence[str]
    keeps_others: bool = False

    def plus(self, *columns: str) -> "Projection":
        return replace(self, columns=(*self.columns, *columns))


DISCOUNTS = ("retail_disc", "coupon_disc", "coupon_match_disc")
PURCHASES = Projection("transaction_data", ())
DAILY_SALES = PURCHASES.plus("household_key", "day_no", "sales_value")
SALES = DAILY_SALES.plus("basket_id")
COMMODITIES = Projection("product", ("product_id", "commodity_desc"))
DEPARTMENTS = Projection("product", ("product_id", "department"))
COUPON_CODES = Projection("coupon", ("product_id", "campaign", "coupon_upc"))
CAMPAIGN_REDEEMERS = Projection("coupon_redempt", ("household_key", "campaign"))
REDEMPTION_DAYS = Projection("coupon_redempt", ("household_key", "day_no"))
COUPON_USES = REDEMPTION_DAYS.plus("coupon_upc")


def read_inputs(
    spark: SparkSession, source: Source, *specs: str | Projection
) -> list[DataFrame]:
    """Validate and read several tables, reporting all validation errors together before processing any data."""

    def try_get_reader(
        spec: str | Projection,
    ) -> Callable[[], DataFrame] | InputError | None:
        try:
            return _get_validated_reader(spark, source, spec)
        except InputError as error:
            return error

    results = run_concurrently(
        spark, *(partial(try_get_reader, spec) for spec in specs)
    )
    errors = [str(result) for result in results if isinstance(result, InputError)]
    if missing := [
        _get_table_name(spec) for spec, result in zip(specs, results) if result is None
    ]:
        errors.append(
            f"{source} has no .parquet or .csv for input table(s): {', '.join(missing)}"
        )
    if errors:
        raise InputError("\n".join(errors))
    return [reader() for reader in results]


def read_input(
    spark: SparkSession, source: Source, spec: str | Projection
) -> DataFrame:
    return read_inputs(spark, source, spec)[0]


def find_input(
    spark: SparkSession, source: Source, spec: str | Projection
) -> DataFrame | None:
    """Read a table with its declared schema, or return None if it doesn't exist. Undeclared columns are ignored.

    Missing optional columns are null, except ``load_day``, which defaults to ``day_no``. The job fails on a CSV row
    with the wrong number of fields, an invalid number or a null in a non-nullable column.
    """
    reader = _get_validated_reader(spark, source, spec)
    return reader and reader()


def get_input_size(spark: SparkSession, source: Source, name: str) -> int:
    """Return a table's size in bytes, including all versions of a stored copy, or 0 if it doesn't exist."""
    sizes = (
        storage.get_data_size(spark, path)[1]
        for path in Locations.of(source).candidates(name)
    )
    return next(filter(None, sizes), 0)


def open_stored_input(spark: SparkSession, base_dir: str, name: str) -> VersionedTable:
    """Open an input table's stored copy in ``base_dir``. Its lineage columns record each row's source delivery."""
    return _open_stored_table(
        spark, storage.join_path(base_dir, f"stored_{name}"), name
    )


def exclude_stored_copies(
    spark: SparkSession, source: Source, base_dir: str
) -> Locations:
    """Return input locations that skip the stored copies in ``base_dir``, so a loader doesn't read its own output."""
    locations = Locations.of(source)
    is_same_dir = locations.folder and storage.get_qualified_uri(
        spark, locations.folder
    ) == storage.get_qualified_uri(spark, base_dir)
    return replace(locations, skips_copies=bool(is_same_dir))


def get_present_columns(df: DataFrame) -> list[str]:
    """Return the declared columns that were present in the source data."""
    return [
        column.name
        for column in df.schema
        if _ABSENT_COLUMN_MARKER not in column.metadata
    ]


def _get_validated_reader(
    spark: SparkSession, source: Source, spec: str | Projection
) -> Callable[[], DataFrame] | None:
    """Validate a table's columns without scanning its rows. Return a reader function, or None if it doesn't exist."""
    name = _get_table_name(spec)
    locations = Locations.of(source)
    for path in filter(partial(storage.exists, spark), locations.candidates(name)):
        may_be_stored = name in ANALYSIS_INPUTS and not path.endswith(".parquet")
        if re.search(r"\.csv(\.gz)?/?$", path):
            is_multiline = INPUTS[name].free_text or name in locations.multiline
            options = {
                "escape": '"',
                "multiLine": is_multiline,
                "enforceSchema": False,
                "mode": "FAILFAST",
            }
            # Disable column pruning so the parser validates each row's field count.
            raw_df = spark.read.options(columnPruning=False, **options).csv(
                path, header=True
            )
            df = _conform_to_schema(raw_df, spec, is_text=True)
            if is_multiline:
                return lambda: _conform_to_schema(
                    read_multiline_csv(spark, path), spec, is_text=True
                )
        elif (
            may_be_stored
            and (stored_table := _open_stored_table(spark, path, name)).latest_version()
            is not None
        ):
            df = _conform_to_schema(stored_table.read(), spec)
        elif path.rstrip("/").endswith(f"stored_{name}"):
            continue
        else:
            df = _conform_to_schema(spark.read.parquet(path), spec)
        return lambda: df
    return None


def _open_stored_table(spark: SparkSession, path: str, name: str) -> VersionedTable:
    schema = INPUTS[name]
    key_columns = [schema.upsert_key] if schema.upsert_key else []
    return VersionedTable(
        spark, path, as_ddl(schema.columns | LINEAGE_COLUMNS), key_columns
    )


def _get_table_name(spec: str | Projection) -> str:
    return spec if isinstance(spec, str) else spec.table


def _conform_to_schema(
    raw_df: DataFrame, spec: str | Projection, is_text: bool = False
) -> DataFrame:
    name = _get_table_name(spec)
    schema = INPUTS[name]
    spec = (
        Projection(name, list(schema.required), keeps_others=True)
        if isinstance(spec, str)
        else spec
    )
    selected_columns = (
        schema.columns if spec.keeps_others else (*spec.columns, "load_day")
    )
    raw_exprs = {column.lower(): f"`{column}`" for column in raw_df.columns}
    raw_exprs = {
        column: raw_exprs[alias]
        for alias, column in _COLUMN_ALIASES.items()
        if alias in raw_exprs
    } | raw_exprs
    unresolved_columns = set(spec.columns) - {*raw_exprs, "load_day"}
    if missing := [column for column in schema.columns if column in unresolved_columns]:
        raise InputError(
            f"Input table {name} lacks required column(s): {', '.join(missing)}"
        )

    if is_text:
        raw_exprs = {
            column: f"IF({expr} IN {NULL_TOKENS}, NULL, {expr})"
            for column, expr in raw_exprs.items()
        }
        for column in raw_exprs.keys() & set(schema.filled):
            raw_exprs[column] = (
                f"nvl({raw_exprs[column]}, raise_error('A line of input table {name} has no {column}'))"
            )
    available_exprs = {"load_day": raw_exprs.get("day_no", "NULL")} | raw_exprs
    select_exprs = {
        column: expr
        for column, expr in available_exprs.items()
        if column in selected_columns
    }
    df = raw_df.selectExpr(
        *(
            f"CAST({select_exprs.get(column, 'NULL')} AS {dtype}) AS {column}"
            for column, dtype in schema.columns.items()
        )
    )
    for column in schema.columns.keys() - raw_exprs.keys():
        df = df.withMetadata(column, {_ABSENT_COLUMN_MARKER: True})
    return df
