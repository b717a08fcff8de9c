"""Helpers for building small tables and comparing results."""

import math
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tillwise.plans.statements import load_statement
from tillwise.sources.schemas import INPUTS, MONEY_TYPE, UNIT_COST_TYPE

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
    MONEY_TYPE: pa.decimal128(18, 2),
    UNIT_COST_TYPE: pa.decimal128(18, 6),
}


def make_purchase(
    household,
    basket,
    day,
    product=1,
    sales=10,
    retail=0,
    coupon=0,
    match=0,
    **overrides,
) -> dict:
    """Build a purchase line, defaulting to one unit at full price, loaded on the purchase day."""
    amounts = {
        "sales_value": sales,
        "retail_disc": retail,
        "coupon_disc": coupon,
        "coupon_match_disc": match,
    }
    return (
        {
            "household_key": household,
            "basket_id": basket,
            "day_no": day,
            "product_id": product,
        }
        | {
            name: None if amount is None else Decimal(f"{amount:.2f}")
            for name, amount in amounts.items()
        }
        | {"quantity": 1, "load_day": day}
        | overrides
    )


def make_redemption(household, day, code=7, campaign=1, **overrides) -> dict:
    return (
        dict(
            household_key=household,
            day_no=day,
            coupon_upc=code,
            campaign=campaign,
            load_day=day,
        )
        | overrides
    )


def make_delivery(file_id: int, table: str, text: str | None, hour: int = 0) -> tuple:
    return file_id, table, f"{table}/{file_id}.csv", datetime(2024, 1, 1, hour), text


def make_arrow_table(name: str, rows: Iterable[Mapping | Sequence]) -> pa.Table:
    """Build an Arrow input table from mappings or sequences in schema order. Missing columns are null."""
    columns = INPUTS[name].columns
    records = [
        row if isinstance(row, Mapping) else dict(zip(columns, row)) for row in rows
    ]
    return pa.Table.from_pylist(
        records,
        pa.schema({column: _ARROW_TYPES[dtype] for column, dtype in columns.items()}),
    )


def make_input_df(
    spark: SparkSession, name: str, rows: Iterable[Mapping | Sequence]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(name, rows))


def write_tables(input_dir: Path, **tables: Iterable[Mapping | Sequence]) -> str:
    """Write all input tables to ``input_dir`` as Parquet. Unspecified tables are written empty."""
    input_dir.mkdir(parents=True, exist_ok=True)
    for name in INPUTS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), input_dir / f"{name}.parquet"
        )
    return str(input_dir)


def session_with_tasks(
    spark: SparkSession, path: str | Path, num_tasks: int
) -> SparkSession:
    """Create a session with auto-broadcast disabled, sized to use ``num_tasks`` tasks for the Parquet at ``path``."""
    files = [Path(path)] if Path(path).is_file() else Path(path).rglob("*.parquet")
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.tillwise.inputBytesPerTask",
        sum(file.stat().st_size for file in files) // num_tasks,
    )
    return session


def read_table_rows(input_dir: str, name: str) -> list[dict]:
    return pq.read_table(Path(input_dir) / f"{name}.parquet").to_pylist()


def run_reference_query(input_dir: str, name: str, select: str = "*"):
    """Run the named SQL statement, aliased as ``b``, and return the selected columns as a pandas DataFrame."""
    with _connect(input_dir) as connection:
        return connection.sql(f"SELECT {select} FROM ({load_statement(name)}) b").df()


def assert_matches_reference_query(
    result_df: DataFrame, input_dir: str, name: str
) -> None:
    """Assert that ``result_df`` matches the named SQL statement on the columns that statement returns."""
    columns, expected = run_duckdb_query(input_dir, load_statement(name))
    assert columns == [column for column in result_df.columns if column in columns]
    assert_same_rows(result_df.select(*columns).collect(), expected)


def run_duckdb_query(input_dir: str | Path, sql: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` in DuckDB against the tables in ``input_dir`` and return the column names and rows."""
    with _connect(input_dir) as connection:
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def assert_same_rows(
    actual: Iterable[Sequence], expected: Iterable[Sequence], tolerance: float = 1e-9
) -> None:
    """Assert that rows match in any order, comparing floats within a relative or absolute ``tolerance``."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for row, expected_row in zip(actual, expected):
        matches = row == expected_row or all(
            _is_close(a, b, tolerance) for a, b in zip(row, expected_row, strict=True)
        )
        assert matches, f"got {row}, expected {expected_row}"


def _connect(input_dir: str | Path) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for name in INPUTS:
        connection.execute(f"CREATE VIEW {name} AS FROM '{input_dir}/{name}.parquet'")
    return connection


def _is_close(a, b, tolerance: float) -> bool:
    if isinstance(a, float) and isinstance(b, int | float):
        return math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance)
    return a == b


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return (
        non_floats,
        [value is None for value in row],
        [value for value in row if isinstance(value, float)],
    )
