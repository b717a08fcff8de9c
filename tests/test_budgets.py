"""Test margins and budget plans against hand-computed values and an exact solver."""

import random
from decimal import Decimal

import pytest

from tests.support import (
    assert_same_rows,
    make_purchase,
    run_duckdb_query,
    write_tables,
)
from tillwise.operators.budgets import plan_offers
from tillwise.plans import campaigns, predictions
from tillwise.plans.statements import load_statement
from tillwise.sources.builds import get_current_build_dir

OFFERS_SCHEMA = (
    "household_key bigint, promotion_type string, uplift double, expected_cost double"
)


def test_discount_margin_flags_unprofitable_growth(spark, tmp_path):
    lines = [
        make_purchase(1, 1, 1),
        make_purchase(1, 2, 11, coupon=-1),
        make_purchase(1, 3, 20, sales=20, quantity=2),
        make_purchase(2, 4, 12, product=2),
    ]
    input_dir = write_tables(
        tmp_path,
        transaction_data=lines,
        campaign_desc=[(1, "Booklet", 11, 20)],
        campaign_table=[(1, 1)],
        coupon=[(1, 1, 70), (1, 1, 70), (2, 1, None), (3, 1, 71)],
        product_cost=[
            (1, 1, Decimal(4)),
            (1, 11, Decimal(8)),
            (1, 11, Decimal(9)),
            (1, 15, None),
            (2, 13, Decimal(1)),
        ],
    )
    assert_same_rows(
        campaigns.discount_margin(spark, input_dir).collect(),
        [
            (1, "ALL", 1, 3.0, 10.0, -3.0, 1.0, -4.0, True),
            (1, "70", 0, 3.0, 20.0, -3.0, 1.0, -4.0, True),
            (1, "71", 0, 0.0, 0.0, 0.0, 0.0, 0.0, False),
        ],
    )


def solve_knapsack(offers: list[tuple], budget: int) -> float:
    """Solve the multiple-choice knapsack problem by dynamic programming over integer costs."""
    best = [0.0] * (budget + 1)
    for household in {key for key, *_ in offers}:
        options = [
            (0, 0),
            *((value, int(cost)) for key, _, value, cost in offers if key == household),
        ]
        best = [
            max(
                best[capacity - cost] + value
                for value, cost in options
                if cost <= capacity
            )
            for capacity in range(budget + 1)
        ]
    return best[budget]


@pytest.mark.parametrize("budget", [0, 150, 600, 2000])
def test_plan_respects_budget_and_is_within_one_offer_of_optimal(
    shuffling_spark, budget
):
    rng = random.Random(3)
    offers = [
        (key, promotion_type, float(rng.randint(-3, 9)), float(rng.randint(0, 8)))
        for key in range(200)
        for promotion_type in "ABCD"
    ]
    plan = plan_offers(
        shuffling_spark.createDataFrame(offers, OFFERS_SCHEMA), "uplift", budget
    ).collect()
    assert_same_rows([row[:4] for row in plan], offers)
    chosen = [row for row in plan if row.chosen_flag]
    assert len({row.household_key for row in chosen}) == len(chosen) and all(
        row.uplift > 0 for row in chosen
    )
    assert sum(row.expected_cost for row in chosen) <= budget
    assert sum(row.uplift for row in chosen) > solve_knapsack(offers, budget) - 9


def test_budget_plan_estimates_all_costs_and_publishes_chosen_offers(
    spark, messy_dir, tmp_path
):
    plan = predictions.offer_budget_plan(
        spark, messy_dir, str(tmp_path), mailing_cost=0.25
    ).collect()
    _, daily_discounts = run_duckdb_query(
        messy_dir,
        f"""WITH past AS (
            SELECT *, sum(window_days) OVER (PARTITION BY promotion_type) AS campaign_days
            FROM ({load_statement("campaign_scope")}) WHERE pre_scale > 0 AND control_households > 0
        )
        SELECT (household_key, promotion_type), sum(discount_abs / campaign_days)
        FROM ({load_statement("campaign_lines")}) JOIN past USING (campaign) WHERE period = 'during' GROUP BY ALL""",
    )
    costs = [0.25 + 30 * dict(daily_discounts).get(row[:2], 0) for row in plan]
    assert [row.expected_cost for row in plan] == pytest.approx(costs)
    assert [row.budget for row in plan] == pytest.approx([sum(costs) / 10] * len(plan))

    chosen = [row for row in plan if row.chosen_flag]
    assert 0 < sum(row.expected_cost for row in chosen) <= plan[0].budget
    offer_lists_df = spark.read.parquet(
        f"{get_current_build_dir(spark, str(tmp_path), ['offer_lists'])}/offer_lists"
    )
    assert_same_rows(
        offer_lists_df.select("household_key", "promotion_type").collect(),
        [row[:2] for row in chosen],
    )
