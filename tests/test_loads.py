"""Tests for loading delivered CSV files, validated against a character-by-character reference parser."""

import itertools
import random
from collections import Counter
from decimal import Decimal

import pytest

from tests.support import (
    assert_same_rows,
    make_delivery,
    make_purchase,
    run_reference_query,
    read_table_rows,
    write_tables,
)
from tillwise.plans import baskets, evidence, loads, reports
from tillwise.sources.inbox import read_inbox
from tillwise.sources.inputs import read_input
from tillwise.sources.outputs import read_published
from tillwise.sources.schemas import ANALYSIS_INPUTS, MONEY_TYPE, NULL_TOKENS

PURCHASE_COLUMNS = list(ANALYSIS_INPUTS["transaction_data"].required)
PURCHASE_HEADER = ",".join(PURCHASE_COLUMNS)
PRODUCT_HEADER = "product_id,department,commodity_desc"


def parse_fields(line: str) -> list[str] | None:
    fields, state = [""], "start"
    for char in line:
        if char == "," and state != "quoted":
            fields, state = [*fields, ""], "start"
        elif char == '"' and state != "bare":
            fields[-1] += '"' * (state == "closed")
            state = "closed" if state == "quoted" else "quoted"
        elif char == '"' or state == "closed":
            return None
        else:
            fields[-1] += char
            state = "bare" if state == "start" else state
    return None if state == "quoted" else fields


def cast_field(field: str, dtype: str):
    if field in NULL_TOKENS:
        return None
    if dtype == "string":
        return field
    integer_part, point, fraction = field.removeprefix("-").partition(".")
    digits = [integer_part, fraction] if point else [integer_part]
    if not all(part.isascii() and part.isdigit() for part in digits) or len(
        fraction
    ) > (2 if dtype == MONEY_TYPE else 0):
        raise ValueError(field)
    limit = {"int": 2**31, "bigint": 2**63, MONEY_TYPE: 10**16}[dtype]
    if not -limit + (dtype == MONEY_TYPE) * Decimal("0.01") <= Decimal(field) < limit:
        raise ValueError(field)
    return Decimal(field) if dtype == MONEY_TYPE else int(field)


class ReferenceLoad:
    """Expected file inventory, rejected lines and accepted rows for the source files in an input directory."""

    def __init__(self, input_dir: str):
        self.inventory = []
        self.rejected = []
        self.accepted = []
        for file in read_table_rows(input_dir, "source_files"):
            self._read(file)

    def rows_of(self, table: str) -> list[dict]:
        rows = [row for row in self.accepted if row["source_table"] == table]
        return sorted(
            rows, key=lambda row: (row["delivered_at"], row["file_id"], row["line_no"])
        )

    def _read(self, file: dict) -> None:
        text = file["csv_text"] or ""
        schema = ANALYSIS_INPUTS.get(file["source_table"])
        numbered_lines = enumerate(
            text.removeprefix("\ufeff").replace("\r\n", "\n").split("\n"), start=1
        )
        lines = [
            (line_no, raw_line) for line_no, raw_line in numbered_lines if raw_line
        ]
        header = lines and parse_fields(lines[0][1]) or []
        missing = sorted(set(schema.required if schema else ()) - set(header))
        status = (
            "unknown_source"
            if not schema
            else "empty" if not lines else "missing_columns" if missing else "ok"
        )
        file_metadata = (file["file_id"], file["source_table"], file["file_name"])
        self.inventory.append(
            (
                *file_metadata,
                len(text.encode()),
                header,
                missing,
                len(lines[1:]),
                status,
            )
        )
        for line_no, raw_line in lines[1:] if status == "ok" else ():
            row_or_error = self._judge(parse_fields(raw_line), header, schema)
            if isinstance(row_or_error, str):
                self.rejected.append(
                    (
                        file["file_id"],
                        line_no,
                        file["source_table"],
                        row_or_error,
                        raw_line,
                    )
                )
            else:
                self.accepted.append(file | row_or_error | {"line_no": line_no})

    @staticmethod
    def _judge(fields, header, schema) -> dict | str:
        if fields is None or len(fields) != len(header):
            return "bad_shape"
        try:
            values = {
                name: cast_field(fields[header.index(name)], dtype)
                for name, dtype in schema.required.items()
            }
        except ValueError:
            return "bad_number"
        return (
            "missing_value"
            if any(values[name] is None for name in schema.filled)
            else values
        )


def make_corrupted_files() -> list[tuple]:
    """Generate synthetic, intentionally malformed CSV files."""
    rng = random.Random(5)
    edge_case_fields = [
        *NULL_TOKENS,
        *'"3" "" "NA" "a,b" "a""b" "open a"b "a"b 1. .5 1.5 1.234 +1 -0 007 1e3 ٣ 2147483648 -2147483648'.split(),
        *(
            " 1",
            "1 ",
            "1\r",
            "1\u2028",
            "9" * 16,
            "1" + "0" * 16,
            "9" * 19,
            "0" * 60 + "1",
            '"' + 'x""' * 20_000 + '"',
        ),
    ]
    texts = [None, "", "\ufeff", "\n\r\n", PRODUCT_HEADER]
    texts += [f'"{PRODUCT_HEADER}\n1,a,b', f"{PRODUCT_HEADER.upper()}\n1,a,b"]
    files = [("product", text) for text in texts] + [
        ("Product", f"{PRODUCT_HEADER}\n1,a,b"),
        ("other", None),
    ]
    for table in [*ANALYSIS_INPUTS, "transaction_data", "product"] * 4:
        header = [
            *ANALYSIS_INPUTS[table].required,
            *rng.choice([[], ["note"], ["product_id"]]),
        ]
        rng.shuffle(header)
        lines = [
            *rng.choice([[], [""]]),
            ",".join(rng.choice([name, f'"{name}"']) for name in header),
        ]
        for _ in range(40):
            num_fields = len(header) + rng.choice([0] * 12 + [-1, 1, -len(header)])
            lines.append(
                ",".join(
                    rng.choice(edge_case_fields if rng.random() < 0.1 else "123")
                    for _ in range(num_fields)
                )
            )
        files.append(
            (table, rng.choice(["", "\ufeff"]) + rng.choice(["\n", "\r\n"]).join(lines))
        )
    return [
        make_delivery(file_id, table, text, rng.randrange(3))
        for file_id, (table, text) in enumerate(files)
    ]


@pytest.fixture(scope="module", params=["sample", "corrupted"])
def inbox(request, sample_dir, tmp_path_factory) -> tuple[str, ReferenceLoad]:
    input_dir = sample_dir
    if request.param == "corrupted":
        input_dir = write_tables(
            tmp_path_factory.mktemp("corrupted"),
            source_files=make_corrupted_files(),
            product=[(1, "1", None), (50, None, None)],
            transaction_data=[
                make_purchase(1, 1, 1),
                make_purchase(2, 1, 2),
                make_purchase(1, 50, 1),
                make_purchase(1, 50, 1),
            ],
            campaign_desc=[
                (1, "Old", 1, 2),
                (1, "Old", 1, 3),
                (50, "Old", 1, 2),
                (50, "Old", 1, 2),
            ],
            campaign_table=[(1, 1), (1, 1)],
            coupon_redempt=[(1, 1, None, 1, 1)],
        )
    return input_dir, ReferenceLoad(input_dir)


def test_inventory(spark, inbox):
    input_dir, reference = inbox
    assert_same_rows(
        loads.source_file_inventory(spark, input_dir).collect(), reference.inventory
    )


def test_validation_quarantines_bad_lines_and_counts_per_file(spark, inbox, tmp_path):
    input_dir, reference = inbox
    assert_same_rows(
        loads.source_line_validation(spark, input_dir, str(tmp_path)).collect(),
        reference.rejected,
    )
    accepted = Counter(row["file_id"] for row in reference.accepted)
    rejected = Counter(file_id for file_id, *_ in reference.rejected)
    expected = [
        (file_id, table, status, accepted[file_id], rejected[file_id])
        for file_id, table, *_, status in reference.inventory
    ]
    assert_same_rows(
        read_published(spark, str(tmp_path), "file_line_counts").collect(), expected
    )


def test_ingest_is_idempotent(spark, inbox, tmp_path):
    input_dir, reference = inbox
    columns = ["file_id", "line_no", *PURCHASE_COLUMNS]
    expected = [
        [row[name] for name in columns] for row in reference.rows_of("transaction_data")
    ]
    for _ in range(2):
        assert_same_rows(
            loads.transaction_csv_ingest(spark, input_dir, str(tmp_path)).collect(),
            expected,
        )

    rejected_files = [
        (file_id, None, table, status, None)
        for file_id, table, *_, status in reference.inventory
        if status != "ok"
    ]
    quarantine_df = spark.read.parquet(
        *map(str, (tmp_path / "transaction_data_quarantine").glob("v*"))
    ).drop("is_removed")
    assert_same_rows(
        quarantine_df.collect(),
        [
            row
            for row in rejected_files + reference.rejected
            if row[2] == "transaction_data"
        ],
    )


@pytest.mark.parametrize(
    "table, job",
    [
        ("product", loads.product_catalog_upsert),
        ("hh_demographic", loads.demographic_upsert),
    ],
)
def test_upsert_keeps_latest_record_per_key(spark, inbox, table, job):
    input_dir, reference = inbox
    key_col, *columns = ANALYSIS_INPUTS[table].required
    stored = {
        row[key_col]: [row[name] for name in columns]
        for row in read_table_rows(input_dir, table)
    }
    expected = {
        key: (key, *values, None, "unchanged") for key, values in stored.items()
    }
    for row in reference.rows_of(table):
        values = [row[name] for name in columns]
        change_type = (
            "inserted"
            if row[key_col] not in stored
            else "unchanged" if stored[row[key_col]] == values else "updated"
        )
        expected[row[key_col]] = (row[key_col], *values, row["file_id"], change_type)
    assert_same_rows(job(spark, input_dir).collect(), expected.values())


def test_analyses_read_stored_tables_from_input_dir(spark, tmp_path):
    files = [
        make_delivery(1, "product", f"{PRODUCT_HEADER}\n2,DAIRY,NEW"),
        make_delivery(
            2, "transaction_data", f"{PURCHASE_HEADER}\n1,1,1,2,1,2.50,0,0,0"
        ),
    ]
    input_dir = write_tables(
        tmp_path,
        source_files=files,
        product=[(1, "DAIRY", "OLD")],
        transaction_data=[make_purchase(1, 1, 1), make_purchase(1, 2, 1)],
    )
    loads.product_catalog_upsert(spark, input_dir, input_dir)
    loads.basket_corrections_merge(spark, input_dir, input_dir)
    assert_same_rows(
        baskets.top_items(spark, input_dir).collect(), [("NEW", 1), ("OLD", 1)]
    )


def test_delivered_baskets_fully_replace_stored_baskets(spark, inbox, tmp_path):
    input_dir, reference = inbox
    delivered = reference.rows_of("transaction_data")
    latest_file_by_basket = {row["basket_id"]: row["file_id"] for row in delivered}
    expected = [
        [row.get(name) for name in (*PURCHASE_COLUMNS, "file_id")]
        for row in read_table_rows(input_dir, "transaction_data") + delivered
        if row.get("file_id") == latest_file_by_basket.get(row["basket_id"])
    ]
    for _ in range(2):
        assert_same_rows(
            loads.basket_corrections_merge(spark, input_dir, str(tmp_path)).collect(),
            expected,
        )


def test_out_of_order_file_does_not_overwrite_newer_data(spark, tmp_path):
    output_dir = str(tmp_path / "output")
    for hour in (9, 5):
        files = [
            make_delivery(
                hour, "product", f"{PRODUCT_HEADER}\n1,DAIRY,HOUR {hour}", hour
            ),
            make_delivery(
                hour + 1,
                "transaction_data",
                f"{PURCHASE_HEADER}\n1,1,{hour},1,1,2.50,0,0,0",
                hour,
            ),
        ]
        input_dir = write_tables(
            tmp_path / str(hour),
            source_files=files,
            product=[(1, "OLD", "OLD", 77)],
            transaction_data=[make_purchase(1, 1, 1)],
        )
        assert (
            loads.product_catalog_upsert(spark, input_dir, output_dir)
            .first()
            .commodity_desc
            == "HOUR 9"
        )
        assert [
            row.day_no
            for row in loads.basket_corrections_merge(
                spark, input_dir, output_dir
            ).collect()
        ] == [9]
    versions_df = spark.read.parquet(
        *map(str, (tmp_path / "output" / "stored_product").glob("v*"))
    )
    assert {row.manufacturer for row in versions_df.collect()} == {77}


def test_ingest_loads_raw_csv_files_from_directory(spark, tmp_path):
    table_dir = tmp_path / "inbox" / "transaction_data"
    table_dir.mkdir(parents=True)
    for day in (1, 2):
        (table_dir / f"day {day}.csv").write_bytes(
            f"\ufeff{PURCHASE_HEADER}\r\n1,1,{day},1,1,2.50,0,0,0\r\n".encode()
        )
        loaded = loads.transaction_csv_ingest(
            spark, str(table_dir.parent), str(tmp_path / "output")
        ).collect()
    assert sorted((row.line_no, row.day_no) for row in loaded) == [(2, 1), (2, 2)]


def test_validation_of_raw_files_across_splits_matches_source_files_table(
    spark, tmp_path
):
    files = [
        (*metadata, f"{text}\n")
        for *metadata, text in make_corrupted_files()
        if text and metadata[1] != "Product"
    ]
    for _, table, name, _, text in files:
        (tmp_path / "inbox" / table).mkdir(parents=True, exist_ok=True)
        (tmp_path / "inbox" / name).write_bytes(text.encode())
    session = spark.newSession()
    inbox_dir = str(tmp_path / "inbox")
    session.conf.set("spark.sql.files.maxPartitionBytes", "300")
    session.conf.set("spark.sql.files.maxPartitionNum", "8")
    reference = ReferenceLoad(write_tables(tmp_path / "table", source_files=files))

    assert_same_rows(
        [row[1:] for row in loads.source_file_inventory(session, inbox_dir).collect()],
        [row[1:] for row in reference.inventory],
    )
    assert_same_rows(
        [row[1:] for row in loads.source_line_validation(session, inbox_dir).collect()],
        [row[1:] for row in reference.rejected],
    )


def apply_delivered_rows(
    table: str, stored: list[dict], delivered: list[dict]
) -> list[tuple]:
    """Merge delivered rows (sorted in delivery order) into stored rows and return the required columns."""
    schema = ANALYSIS_INPUTS[table]
    existing, incoming = (
        [tuple(row[name] for name in schema.required) for row in rows]
        for rows in (stored, delivered)
    )
    if not (key := schema.upsert_key):
        return existing + list(set(incoming) - set(existing))
    latest = {row[key]: row for row in delivered}
    is_latest = [
        row is latest[row[key]]
        or key == "basket_id"
        and row["file_id"] == latest[row[key]]["file_id"]
        for row in delivered
    ]
    return [
        values for values, row in zip(existing, stored) if row[key] not in latest
    ] + list(itertools.compress(incoming, is_latest))


def test_rebuild_loads_all_inputs_once_and_reports_changed_metrics(
    spark, inbox, tmp_path
):
    (input_dir, reference), output_dir = inbox, str(tmp_path / "output")

    def is_day_out_of_range(row: dict) -> bool:
        return any(
            abs(row.get(day_col, 0)) > 2**29
            for day_col in ("day_no", "start_day", "end_day")
        )

    updated_tables = {
        name: apply_delivered_rows(
            name,
            read_table_rows(input_dir, name),
            [row for row in reference.rows_of(name) if not is_day_out_of_range(row)],
        )
        for name in ANALYSIS_INPUTS
    }
    before, after = (
        run_reference_query(data_dir, "evidence_packet").iloc[0]
        for data_dir in (
            input_dir,
            write_tables(tmp_path / "updated", **updated_tables),
        )
    )
    expected = [
        (
            name,
            float(before[name]),
            float(after[name]),
            bool(before[name] != after[name]),
        )
        for name in after.index
    ]

    # Simulate an earlier run that was interrupted after loading the tables.
    inputs = {
        name: read_input(spark, input_dir, name)
        for name in ("transaction_data", "campaign_desc", "coupon_redempt")
    }
    loads.load_deliveries(read_inbox(spark, input_dir), inputs, output_dir)
    assert_same_rows(
        evidence.inbox_rebuild(spark, input_dir, output_dir).collect(), expected
    )
    assert len(expected) == 20 and any(row[-1] for row in expected)
    for name, rows in updated_tables.items():
        assert_same_rows(
            read_input(spark, output_dir, name)
            .select(*ANALYSIS_INPUTS[name].required)
            .collect(),
            rows,
        )
    assert reports.dashboard_kpis(spark, published_dir=output_dir).count() > 0
    quarantine_df = spark.read.parquet(f"{output_dir}/inbox_quarantine").filter(
        "reason = 'day_out_of_range'"
    )
    out_of_range_lines = [
        (row["file_id"], row["line_no"])
        for row in filter(is_day_out_of_range, reference.accepted)
    ]
    assert_same_rows(
        quarantine_df.select("file_id", "line_no").collect(), out_of_range_lines
    )


@pytest.mark.parametrize("output_name", ["input", "output"])
def test_reloading_changed_input_preserves_earlier_corrections(
    spark, tmp_path, output_name
):
    def run_merge(transactions: list[dict], files: list[tuple]) -> list[tuple]:
        input_dir = write_tables(
            tmp_path / "input", transaction_data=transactions, source_files=files
        )
        rows = loads.basket_corrections_merge(
            spark, input_dir, str(tmp_path / output_name)
        ).collect()
        return sorted((row.basket_id, row.day_no, row.file_id) for row in rows)

    correction = make_delivery(
        7, "transaction_data", f"{PURCHASE_HEADER}\n1,2,9,1,1,2.50,0,0,0"
    )
    assert run_merge([make_purchase(1, 1, 1)], [correction]) == [
        (1, 1, None),
        (2, 9, 7),
    ]
    for _ in range(2):
        assert run_merge(
            [make_purchase(1, 2, 2), make_purchase(1, 3, 3), make_purchase(1, 3, 3)], []
        ) == [(2, 9, 7), (3, 3, None), (3, 3, None)]
    assert (
        len(list((tmp_path / output_name / "stored_transaction_data").glob("_*.whole")))
        == 2
    )


def test_upsert_and_append_tables_refresh_when_input_changes(spark, tmp_path):
    files = [
        make_delivery(1, "product", f"{PRODUCT_HEADER}\n1,DAIRY,DELIVERED"),
        make_delivery(2, "campaign_table", "campaign,household_key\n1,5\n1,6"),
    ]
    output_dir = str(tmp_path / "output")
    for tables, inbox_files in (
        ({"product": [(1, "OLD", "OLD", 77)], "campaign_table": [(1, 1)]}, files),
        (
            {
                "product": [(1, "NEW", "NEW", 78), (2, "NEW", "NEW", 79)],
                "campaign_table": [(1, 2), (1, 5)],
            },
            [],
        ),
    ):
        input_dir = write_tables(
            tmp_path / str(len(inbox_files)), source_files=inbox_files, **tables
        )
        inputs = {name: read_input(spark, input_dir, name) for name in tables}
        loads.load_deliveries(read_inbox(spark, input_dir), inputs, output_dir)
    products = [row[:4] for row in read_input(spark, output_dir, "product").collect()]
    assert_same_rows(products, [(1, "DAIRY", "DELIVERED", 78), (2, "NEW", "NEW", 79)])
    assert sorted(
        row.household_key
        for row in read_input(spark, output_dir, "campaign_table").collect()
    ) == [2, 5, 6]
