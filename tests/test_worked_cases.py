"""Test jobs on small datasets with hand-computed expected values, independent of the SQL statements."""

import math
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from tests.support import assert_same_rows, make_purchase, make_redemption, write_tables
from tillwise.plans.catalog import JOBS
from tillwise.sources.outputs import get_published_path, read_published

PRODUCTS = [
    (1, "DAIRY", "MILK"),
    (2, "DAIRY", "MILK"),
    (3, "PANTRY", "JAM"),
    (4, "HOME", "SOAP"),
]
NEW = "Not Yet Buying"


def make_basket_tables(*baskets: tuple[int, int, str]) -> dict:
    """Build transaction and product tables from (household, day, items) tuples, with one letter per commodity."""
    lines = [
        make_purchase(key, basket, day, ord(item))
        for basket, (key, day, items) in enumerate(baskets)
        for item in items
    ]
    return {
        "transaction_data": lines,
        "product": [(ord(item), "PANTRY", item) for item in "ABCD"],
    }


# Household k has k baskets, and ranks k-th of five in recency, frequency and spend.
FIVE_HOUSEHOLDS = {
    "transaction_data": [
        make_purchase(
            key, day, day, sales=20 if key == 5 else 10, retail=-2 * (key == 5)
        )
        for key, days in enumerate(
            [
                [10],
                [20, 30],
                [40, 50, 120],
                [130, 140, 150, 190],
                [60, 70, 80, 100, 200],
            ],
            1,
        )
        for day in days
    ],
    "hh_demographic": [
        {"household_key": key, "homeowner_desc": homeowner_desc}
        for key, homeowner_desc in {1: "Unknown", 4: "Owns", 99: "Rents"}.items()
    ],
}
SPLIT_BASKET = {
    "transaction_data": [
        make_purchase(1, 1, 28, 1, 5, retail=-1),
        make_purchase(1, 1, 29, 9, 3, coupon=-1),
        make_purchase(2, 2, 29, 1, 10),
    ],
    "product": PRODUCTS,
}
# In campaign 1, households 1 and 2 change their promoted spend by 8 and 14, and the controls 3 and 4 by 2 and 0.
TWO_CAMPAIGNS = {
    "transaction_data": [
        *(
            make_purchase(1, 1, 1, 4, 4),
            make_purchase(1, 2, 10, 1, 2),
            make_purchase(1, 3, 16, 1, 10, retail=-1),
            make_purchase(1, 4, 23, 1, 3),
        ),
        *(
            make_purchase(2, 5, 9, 2, 5),
            make_purchase(2, 6, 20, 1, 8, retail=-2),
            make_purchase(2, 6, 20, 3, 6),
        ),
        *(make_purchase(3, 7, 8, 1, 1), make_purchase(3, 8, 21, 1, 3)),
        *(
            make_purchase(4, 9, 2, 4, 8),
            make_purchase(4, 10, 17, 2, 2),
            make_purchase(4, 11, 35, 4, 1),
        ),
    ],
    "product": PRODUCTS,
    "campaign_desc": [(1, "Booklet", 15, 21), (2, "Bonus", 19, 25)],
    "campaign_table": [(1, 1), (1, 2), (2, 2), (2, 3)],
    "coupon": [(1, 1), (3, 1), (1, 2)],
    "campaign_holdout": [
        (1, 1, False),
        (1, 3, False),
        (1, 3, None),
        (1, 2, True),
        (1, 4, True),
        (1, 99, True),
    ],
}
# Households 1 to 20 are Hibernating and 31 to 50 are Champions. Fifteen per segment are mailed; the controls spend 4.
FIFTY_HOUSEHOLDS = {
    "transaction_data": [
        make_purchase(key, 100 * key + day, day, product, sales)
        for key in range(1, 51)
        for day, product, sales in (
            (1, 1, 2),
            (11, 1, 3 if key <= 15 else 10 if key > 35 else 4),
            (20, 2, 1),
        )
    ],
    "hh_demographic": [
        {"household_key": key, "homeowner_desc": "Owns"} for key in range(31, 51)
    ],
    "campaign_desc": [(1, "Booklet", 11, 20), (2, "Booklet", 101, 110)],
    "campaign_table": [(1, key) for key in (*range(1, 16), *range(36, 51))] + [(2, 31)],
    "coupon": [(1, 1), (1, 2)],
    "coupon_redempt": [make_redemption(key, 11) for key in (31, 36, 37, 38)],
    "campaign_holdout": [
        (2, 31, False),
        (2, 32, False),
        (2, 33, True),
        (2, 1, False),
        (2, 99, True),
        (1, 34, True),
    ],
}
FIFTY_HOUSEHOLDS_SIX_MONTHS_LATER = FIFTY_HOUSEHOLDS | {
    "transaction_data": [
        *FIFTY_HOUSEHOLDS["transaction_data"],
        make_purchase(31, 1, 105, 1, 4),
        make_purchase(99, 2, 200, 2),
    ]
}
TWO_COUPON_USERS = {
    "transaction_data": [
        *(
            make_purchase(1, 1, 5, 1, 9),
            make_purchase(1, 2, 10, 1, 4, coupon=-2),
            make_purchase(1, 3, 15, 1, 6, retail=-1),
            make_purchase(1, 4, 45, 1, 8),
        ),
        *(make_purchase(2, 5, 30, 1, 5, coupon=-1), make_purchase(3, 6, 100, 1, 7)),
    ],
    "product": PRODUCTS,
    "campaign_table": [(1, 1), (1, 3), (1, 99)],
    "coupon": [(1, 1, 7), (2, 1, 7), (2, 1, 8)],
    "coupon_redempt": [
        make_redemption(1, 10),
        make_redemption(1, 10),
        make_redemption(1, 40),
        make_redemption(2, 30),
    ],
}
WINBACK_TEST = {
    "winback_pairs": [
        (key, "Quiet", (key + 1) // 2, "offer" if key % 2 else "holdout", 10)
        for key in (1, 1, 2, 3, 4, 5)
    ],
    "followup_purchases": [
        *(
            make_purchase(1, 1, 11, sales=10, coupon=-2),
            make_purchase(2, 2, 10, sales=50),
            make_purchase(2, 3, 41, sales=99),
        ),
        *(
            make_purchase(3, 4, 40, sales=6),
            make_purchase(4, 5, 20, sales=2),
            make_purchase(5, 6, 20, sales=77),
        ),
    ],
}
TWO_SHOPPERS = make_basket_tables(
    *[(1, 1, "AB")] * 75, *[(1, 1, "BC")] * 25, *[(1, 1, "CD")] * 50, (2, 1, "AD")
)
INVALID_TABLES = {
    "transaction_data": [
        make_purchase(1, 1, 1),
        make_purchase(1, 1, 1, load_day=3),
        make_purchase(1, 2, 1, 9, -1, retail=1),
        make_purchase(2, 2, 1, sales=None),
    ],
    "product": [(1, "DAIRY", "  ")],
    "hh_demographic": [(1,), (3,)],
    "campaign_desc": [(1, "Bonus", 5, 4), (1, "Bonus", 5, 6)],
    "campaign_table": [(2, 1), (2, 1)],
    "coupon_redempt": [make_redemption(3, 1, campaign=None)],
}

# Job name -> (input tables, row filter, expected leading columns of the filtered rows).
CASES = {
    "rfm_segments": (
        FIVE_HOUSEHOLDS,
        "true",
        [
            (
                "Champions",
                2,
                5.0,
                5.0,
                4.5,
                4.5,
                70.0,
                70.0,
                140.0,
                15.0,
                0.05,
                40.0,
                '{"Unknown": 100.0}',
            ),
            (
                "Hibernating",
                2,
                180.0,
                180.0,
                1.5,
                1.5,
                15.0,
                15.0,
                30.0,
                10.0,
                0.0,
                40.0,
                '{"Unknown": 100.0}',
            ),
            (
                "Needs Attention",
                1,
                80.0,
                80.0,
                3.0,
                3.0,
                30.0,
                30.0,
                30.0,
                10.0,
                0.0,
                20.0,
                '{"Unknown": 100.0}',
            ),
        ],
    ),
    "segment_demographics": (
        FIVE_HOUSEHOLDS,
        "attribute = 'homeowner_desc'",
        [
            ("Champions", "homeowner_desc", 1, "Owns", 1, 50.0),
            ("Champions", "homeowner_desc", 2, "Unknown", 1, 50.0),
            ("Hibernating", "homeowner_desc", 1, "Unknown", 2, 100.0),
            ("Needs Attention", "homeowner_desc", 1, "Unknown", 1, 100.0),
        ],
    ),
    "segment_migration": (
        FIVE_HOUSEHOLDS,
        "true",
        [
            (20, NEW, "Hibernating", 1, 0.5, 10.0),
            (20, NEW, "Champions", 1, 0.5, 10.0),
            (110, "Hibernating", "Hibernating", 1, 1.0, 0.0),
            (110, "Champions", "Hibernating", 1, 1.0, 10.0),
            (110, NEW, "Champions", 2, 1.0, 100.0),
            (200, "Hibernating", "Hibernating", 2, 1.0, 0.0),
            (200, "Champions", "Needs Attention", 1, 0.5, 10.0),
            (200, "Champions", "Champions", 1, 0.5, 20.0),
            (200, NEW, "Champions", 1, 1.0, 40.0),
        ],
    ),
    "segment_sales_cube": (
        SPLIT_BASKET,
        "grouped_by IN ('TOTAL', 'S', 'P', 'SD')",
        [
            ("TOTAL", "ALL", "ALL", 0, 2, 2, 18.0, 8.0, 3.0),
            ("S", "Hibernating", "ALL", 0, 1, 1, 8.0, 8.0, 3.0),
            ("S", "Champions", "ALL", 0, 1, 1, 10.0, 0.0, 0.0),
            ("P", "ALL", "ALL", 1, 1, 1, 5.0, 5.0, 0.0),
            ("P", "ALL", "ALL", 2, 2, 2, 13.0, 3.0, 3.0),
            ("SD", "Hibernating", "DAIRY", 0, 1, 1, 5.0, 5.0, 0.0),
            ("SD", "Hibernating", "UNKNOWN", 0, 1, 1, 3.0, 3.0, 3.0),
            ("SD", "Champions", "DAIRY", 0, 1, 1, 10.0, 0.0, 0.0),
        ],
    ),
    "targeting_recommendation": (
        FIFTY_HOUSEHOLDS,
        "true",
        [
            (
                "Champions",
                1,
                "Booklet",
                20,
                15,
                5,
                1,
                10.0,
                4.0,
                2.0,
                2.0,
                1.0,
                1.0,
                150.0,
                6.0,
                90.0,
                0.2,
                True,
            )
            + ("High", "Target Champions with Booklet style offers"),
            (
                "Hibernating",
                1,
                "Booklet",
                20,
                15,
                5,
                1,
                3.0,
                4.0,
                2.0,
                2.0,
                1.0,
                1.0,
                -25.0,
                -1.0,
                -15.0,
                0.0,
                False,
            )
            + ("Low", "Do not prioritize Hibernating for Booklet style offers"),
        ],
    ),
    "campaign_lift_by_demographic": (
        FIFTY_HOUSEHOLDS,
        "attribute = 'homeowner_desc'",
        [
            (1, "homeowner_desc", "Owns", 15, 5, 150.0, 6.0, 90.0, True),
            (1, "homeowner_desc", "Unknown", 15, 15, -25.0, -1.0, -15.0, False),
        ],
    ),
    "targeting_backtest": (
        FIFTY_HOUSEHOLDS_SIX_MONTHS_LATER,
        "true",
        [
            ("Champions", "Booklet", 1, 1, 18.0, 2, 1, 6.0, True),
            ("Hibernating", "Booklet", 1, 0, -3.0, 1, 0, None, None),
        ],
    ),
    "campaign_lift_confidence": (
        TWO_CAMPAIGNS,
        "campaign = 1",
        [
            (
                1,
                2,
                2,
                10.0,
                math.sqrt(10),
                10 - 1.96 * math.sqrt(10),
                10 + 1.96 * math.sqrt(10),
                True,
            )
        ],
    ),
    "campaign_holdout_readout": (
        TWO_CAMPAIGNS,
        "true",
        [
            (
                1,
                2,
                2,
                2,
                10.0,
                -2.0,
                math.sqrt(58),
                -2 - 1.96 * math.sqrt(58),
                -2 + 1.96 * math.sqrt(58),
                False,
                True,
            )
        ],
    ),
    "campaign_lift_by_department": (
        TWO_CAMPAIGNS,
        "campaign = 1",
        [
            (1, "DAIRY", 18.0, 3.0, 500.0, 14.0, 3.0, 14 / 3),
            (1, "PANTRY", 6.0, 0.0, 0.0, 6.0, 0.0, 0.0),
        ],
    ),
    "campaign_halo_effect": (
        TWO_CAMPAIGNS,
        "campaign = 1",
        [
            (1, "promoted", 24.0, 3.0, 20.0),
            (1, "same_commodity", 0.0, 2.0, -7.0),
            (1, "rest_of_store", 0.0, 0.0, 0.0),
        ],
    ),
    "campaign_after_effect": (
        TWO_CAMPAIGNS,
        "campaign = 1",
        [(1, 7, 20.0, 2.0, 22.0, 2, 1)],
    ),
    "campaign_weekly_gap": (
        TWO_CAMPAIGNS,
        "campaign = 1",
        [
            (1, -2, 7, 0.0, 0.0, 0.0),
            (1, -1, 7, 1.0, 0.5, 0.5),
            (1, 0, 7, 12.0, 1.5, 10.5),
            (1, 1, 7, 1.5, 0.0, 1.5),
            (1, 2, 7, 0.0, 0.0, 0.0),
        ],
    ),
    "campaign_overlap": (TWO_CAMPAIGNS, "true", [(1, 2, 3, 1, 1, 1, 8.0)]),
    "campaign_sales_attribution": (
        TWO_CAMPAIGNS,
        "true",
        [(1, 3, 24.0, 16.0, 20.0, 16.0), (2, 2, 11.0, 3.0, 7.0, 11.0)],
    ),
    "campaign_clean_control_lift": (
        TWO_CAMPAIGNS,
        "campaign = 1",
        [(1, 2, 2, 1, 1, 20.0, 22.0, 0.0)],
    ),
    "campaign_matched_lift": (
        TWO_CAMPAIGNS,
        "campaign = 1",
        [(1, 2, 1, 2.5, 11.0, 22.0)],
    ),
    "coupon_cohort_retention": (
        TWO_COUPON_USERS,
        "true",
        [
            (1, 1, 2, 1, 0, 0.5, 6.0),
            (1, 2, 2, 1, 1, 0.5, 8.0),
            (1, 3, 1, 0, 0, 0.0, 0.0),
        ],
    ),
    "redemption_day_windows": (
        TWO_COUPON_USERS,
        "true",
        [
            (1, 10, 1, None, 9.0, 14.0, 2, True),
            (1, 40, 2, 30, 19.0, 8.0, 1, False),
            (2, 30, 1, None, 0.0, 0.0, 0, False),
        ],
    ),
    "full_price_return_curve": (
        TWO_COUPON_USERS,
        "true",
        [("Loyal Customers", 35, 1, 1, 0, 0.0), ("Hibernating", 70, 1, 0, 1, 1.0)],
    ),
    "commodity_deal_dependency": (
        TWO_COUPON_USERS,
        "true",
        [("MILK", 39.0, 9 / 39, 15 / 39, 3, 1, 1, 0)],
    ),
    "coupon_performance": (
        TWO_COUPON_USERS,
        "true",
        [(1, 7, 2, 2, 4, 1, 0.5, 9.0, 3.0), (1, 8, 1, 2, 0, 0, 0.0, 0.0, 0.0)],
    ),
    "coupon_payback": (
        TWO_COUPON_USERS,
        "true",
        [
            (1, 10, 9.0, 90, 14.0, 2, 5.0, 2.0, True, 5),
            (2, 30, 0.0, 70, 0.0, 0, 0.0, 1.0, False, None),
        ],
    ),
    "winback_test_readout": (
        WINBACK_TEST,
        "true",
        [("Quiet", 30, 2, 1.0, 0.5, 8.0, 1.0, 7.0, 14.0, 3.0, True, 2.0, 7.0)],
    ),
    "bundle_rules": (
        make_basket_tables(*[(1, 1, "ABC"), (1, 1, "AD"), (1, 1, "BD")] * 10),
        "true",
        [(["A", "B"], "C", 10, 1.0, 3.0)],
    ),
    "household_cross_sell": (
        TWO_SHOPPERS,
        "true",
        [(2, 1, "B", "A", 0.986842, 1.490132)],
    ),
    "segment_basket_affinity": (
        TWO_SHOPPERS,
        "true",
        [
            (
                "At Risk High Value",
                "A",
                "B",
                150,
                75,
                0.5,
                1.0,
                0.75,
                1.5,
                75 * 151 / 7600,
            )
        ],
    ),
    "next_trip_affinity": (
        make_basket_tables(
            *((key, 1, "A" if key < 100 else "C") for key in range(150)),
            *((key, 3, "B") if key < 75 else (key, 9, "C") for key in range(150)),
        ),
        "true",
        [("A", "B", 75, 2.0, 0.75, 1.5)],
    ),
    "product_companions": (
        make_basket_tables(
            *[(1, 1, "AB")] * 3, *[(1, 1, "AC")] * 4, *[(1, 1, "BC")] * 2, (1, 1, "A")
        ),
        "true",
        [
            (65, 1, 67, 4, 4 / 7, 6 / 7),
            (65, 2, 66, 3, 3 / 7, 27 / 35),
            (66, 1, 65, 3, 0.6, 27 / 35),
            (67, 1, 65, 4, 2 / 3, 6 / 7),
        ],
    ),
    "input_quality_audit": (
        INVALID_TABLES,
        "rows_failed > 0",
        [
            *(
                ("transaction_data", check, 4, 1)
                for check in ("repeated_row", "null_amount", "positive_discount")
            ),
            *(
                ("transaction_data", check, 4, 1)
                for check in ("negative_sales", "late_row", "unknown_product")
            ),
            ("transaction_data", "split_basket", 4, 2),
            ("product", "blank_commodity", 1, 1),
            ("hh_demographic", "never_bought", 2, 1),
            ("campaign_desc", "reversed_days", 2, 1),
            ("campaign_desc", "conflicting_entry", 2, 2),
            ("campaign_table", "repeated_row", 2, 1),
            ("campaign_table", "unknown_campaign", 2, 2),
            ("coupon_redempt", "never_bought", 1, 1),
            ("coupon_redempt", "unknown_campaign", 1, 1),
        ],
    ),
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    """Yield result futures keyed by job name. The jobs run concurrently because each leaves most cores idle."""

    def run_case(name: str, input_dir: Path) -> list:
        tables, row_filter, _ = CASES[name]
        return (
            JOBS[name](spark, write_tables(input_dir, **tables))
            .filter(row_filter)
            .collect()
        )

    with ThreadPoolExecutor(4) as pool:
        yield {
            name: pool.submit(run_case, name, tmp_path_factory.mktemp(name))
            for name in CASES
        }


@pytest.mark.parametrize("name", CASES)
def test_job_matches_hand_computed_results(results, name):
    rows = results[name].result()
    expected = CASES[name][-1]
    assert_same_rows([row[: len(expected[0])] for row in rows], expected)


@pytest.mark.parametrize(
    "last_offset, expected",
    [(4, (4, 0.0, 0, -0.4, 2.0, False, None)), (30, (30, 6.0, 1, 3.0, 2.0, True, 5))],
)
def test_coupon_payback_supports_custom_window_end(
    spark, tmp_path, last_offset, expected
):
    payback_df = JOBS["coupon_payback"](
        spark, write_tables(tmp_path, **TWO_COUPON_USERS), last_offset
    ).filter("household_key = 1")
    assert_same_rows([payback_df.first()[3:]], [expected])


def test_winback_readout_reads_published_assignment_and_quarantines_unpaired_household(
    spark, tmp_path
):
    input_dir = write_tables(tmp_path / "input", **WINBACK_TEST)
    output_dir = tmp_path / "output"
    # Households 1 to 5 are in the Hibernating segment.
    lines = [make_purchase(key, key, key) for key in range(1, 13)]
    JOBS["winback_test_assignment"](
        spark,
        write_tables(tmp_path / "earlier", transaction_data=lines),
        str(output_dir),
    )
    table_paths = {
        "winback_pairs": get_published_path(
            spark, str(output_dir), "winback_assignment"
        ),
        "followup_purchases": f"{input_dir}/followup_purchases.parquet",
    }
    (row,) = JOBS["winback_test_readout"](
        spark, table_paths, str(output_dir), assigned_day=10
    ).collect()
    assert (
        row.segment,
        row.window_days,
        row.pairs,
        row.offer_sales + row.holdout_sales,
    ) == ("Hibernating", 30, 2, 9)
    assert [
        unpaired.household_key
        for unpaired in read_published(
            spark, str(output_dir), "winback_quarantine"
        ).collect()
    ] == [5]
