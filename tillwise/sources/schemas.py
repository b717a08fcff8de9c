"""Schema definitions for all input tables."""

from dataclasses import dataclass, field

MONEY_TYPE = "decimal(18,2)"
UNIT_COST_TYPE = "decimal(18,6)"

# CSV field values that are parsed as null.
NULL_TOKENS = ("", "NA", "N/A", "NULL", "null", "NaN", "None")

DEMOGRAPHIC_ATTRIBUTES = (
    "classification_1",
    "classification_2",
    "classification_3",
    "classification_4",
    "classification_5",
    "homeowner_desc",
    "kid_category_desc",
)

# Source file and line of a stored row; sorting ascending puts the latest last. Null for rows from the initial load.
LINEAGE_COLUMNS = {
    "delivered_at": "timestamp_ntz",
    "file_id": "bigint",
    "line_no": "int",
}


def as_ddl(columns: dict[str, str]) -> str:
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())


@dataclass(frozen=True)
class TableSchema:
    """Column names and data types of an input table.

    ``filled`` lists the non-nullable columns, and ``free_text`` allows multiline values. Incoming rows replace
    existing rows with the same ``upsert_key``.
    """

    required: dict[str, str]
    filled: tuple[str, ...]
    optional: dict[str, str] = field(default_factory=dict)
    free_text: bool = False
    upsert_key: str | None = None

    @property
    def columns(self) -> dict[str, str]:
        return self.required | self.optional


ANALYSIS_INPUTS = {
    "transaction_data": TableSchema(
        required={
            "household_key": "bigint",
            "basket_id": "bigint",
            "day_no": "int",
            "product_id": "bigint",
            "quantity": "bigint",
            "sales_value": MONEY_TYPE,
            "retail_disc": MONEY_TYPE,
            "coupon_disc": MONEY_TYPE,
            "coupon_match_disc": MONEY_TYPE,
        },
        optional={"store_id": "bigint", "trans_time": "int", "load_day": "int"},
        filled=("household_key", "basket_id", "day_no"),
        upsert_key="basket_id",
    ),
    "product": TableSchema(
        required={
            "product_id": "bigint",
            "department": "string",
            "commodity_desc": "string",
        },
        optional={
            "manufacturer": "bigint",
            "brand": "string",
            "sub_commodity_desc": "string",
            "pack_size": "string",
        },
        filled=("product_id",),
        free_text=True,
        upsert_key="product_id",
    ),
    "hh_demographic": TableSchema(
        required={"household_key": "bigint"}
        | dict.fromkeys(DEMOGRAPHIC_ATTRIBUTES, "string"),
        filled=("household_key",),
        upsert_key="household_key",
    ),
    "campaign_desc": TableSchema(
        required={
            "campaign": "bigint",
            "description": "string",
            "start_day": "int",
            "end_day": "int",
        },
        filled=("campaign", "description", "start_day", "end_day"),
        upsert_key="campaign",
    ),
    "campaign_table": TableSchema(
        required={"campaign": "bigint", "household_key": "bigint"},
        optional={"description": "string"},
        filled=("campaign", "household_key"),
    ),
    "coupon": TableSchema(
        required={"product_id": "bigint", "campaign": "bigint"},
        optional={"coupon_upc": "bigint"},
        filled=("product_id", "campaign"),
    ),
    "coupon_redempt": TableSchema(
        required={
            "household_key": "bigint",
            "day_no": "int",
            "coupon_upc": "bigint",
            "campaign": "bigint",
        },
        optional={"load_day": "int"},
        filled=("household_key", "day_no"),
    ),
}

INPUTS = ANALYSIS_INPUTS | {
    "followup_purchases": ANALYSIS_INPUTS["transaction_data"],
    "campaign_holdout": TableSchema(
        required={
            "campaign": "bigint",
            "household_key": "bigint",
            "holdout_flag": "boolean",
        },
        filled=("campaign", "household_key"),
    ),
    "winback_pairs": TableSchema(
        required={
            "household_key": "bigint",
            "segment": "string",
            "pair_no": "bigint",
            "arm": "string",
            "assigned_day": "int",
        },
        filled=("household_key", "segment", "pair_no", "assigned_day"),
    ),
    "product_cost": TableSchema(
        required={
            "product_id": "bigint",
            "from_day": "int",
            "unit_cost": UNIT_COST_TYPE,
        },
        filled=("product_id", "from_day"),
    ),
    "questions": TableSchema(
        required={"question_id": "bigint", "question": "string"},
        optional={"asked_at": "timestamp_ntz"},
        filled=("question_id",),
        free_text=True,
    ),
    "source_files": TableSchema(
        required={
            "file_id": "bigint",
            "source_table": "string",
            "file_name": "string",
            "delivered_at": "timestamp_ntz",
            "csv_text": "string",
        },
        filled=("file_id", "source_table", "file_name", "delivered_at"),
        free_text=True,
    ),
}
