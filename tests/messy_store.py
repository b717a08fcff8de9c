"""A small synthetic retail dataset with edge-case rows, skewed towards one loyalty card, basket and product."""

import random
from datetime import datetime
from decimal import Decimal

from tests.support import make_delivery, make_purchase, make_redemption

HOUSE_CARD = -5

# Synthetic values chosen to exercise string edge cases.
COMMODITIES = [
    "MILK",
    "milk",
    "MILK ",
    " ",
    "",
    'JAM, "FINE"',
    "茶",
    "😀",
    "ＡＢ",
    "a\\b",
    "two\nlines",
    "UNKNOWN",
    None,
]
DEPARTMENTS = ["FRESH", "fresh", "ALL", "O'NEIL", "", None]
DEMOGRAPHIC_VALUES = ["Owns", "owns ", "Unknown", 'Says "no"', "Größe 😀", None]


def generate_messy_tables(seed: int = 7) -> dict[str, list]:
    rng = random.Random(seed)
    purchases = _generate_purchases(rng)
    campaigns = [
        (1, "Broad", -20, 15),
        (2, "Narrow", -12, 40),
        (3, "Broad", 100, 160),
        (3, "Broad", 100, 160),
        (3, "Narrow", 100, 170),
        (4, "Narrow/Odd", 130, 200),
        (5, "Broad", 130, 150),
        (6, "Narrow", 260, 240),
        (7, "Broad", 300, 370),
        (8, "Narrow", 380, 450),
        (9, "Broad", 500, 520),
        (10, "Broad", 50, 60),
        (11, "Broad", 50, 60),
        (12, "Narrow", 160, 190),
    ]
    mailings = [
        (campaign, household)
        for campaign in (*range(1, 11), 99)
        for household in range(-5, 230)
        if rng.random() < 0.6
    ]
    mailings += [(12, household) for household in range(-5, 230)]
    coupons = [
        (product, campaign, rng.choice([product % 4, 9, None]))
        for campaign in (*range(1, 10), 11, 12, 99)
        for product in rng.choices(range(1, 65), k=25)
    ]
    redemptions = [
        make_redemption(
            rng.choice([purchase["household_key"]] * 9 + [999]),
            purchase["day_no"] + rng.choice([0, 0, 0, 2, 4]),
            rng.choice([0, 1, 2, 3, 9, 55, None]),
            rng.choice([2, 3, 3, 4, 4, 7, 7, 99, None]),
            load_day=purchase["day_no"] + rng.choice([0, 0, 70]),
        )
        for purchase in rng.sample(purchases, 400)
    ]
    # Add one fully valid redemption and an exact duplicate of it.
    purchases.append(make_purchase(1, 7000, 110, product=2))
    mailings.append((3, 1))
    coupons.append((2, 3, 9))
    redemptions += [make_redemption(1, 110, code=9, campaign=3)] * 2
    questions = [
        "RFM?",
        "Any HEROIC results",
        "post  coupon",
        "Deal only",
        "补贴有效吗",
        "cross-sell",
        "推荐",
        "",
        None,
        "LİFT",
    ]
    return {
        "transaction_data": purchases,
        "product": [
            (product, rng.choice(DEPARTMENTS), COMMODITIES[product % len(COMMODITIES)])
            for product in range(1, 60)
        ],
        "hh_demographic": [
            (household, *rng.choices(DEMOGRAPHIC_VALUES, k=7))
            for household in range(0, 240, 2)
        ],
        "campaign_desc": campaigns,
        "campaign_table": mailings + mailings[:40],
        "coupon": coupons,
        "coupon_redempt": redemptions + redemptions[:60],
        "questions": [
            (question_id, text, datetime(2024, 1, 1))
            for question_id, text in enumerate(questions)
        ]
        * 2,
        "source_files": [
            make_delivery(
                1, "product", "product_id,department,commodity_desc\n1,A,B\nx,A,B\n"
            ),
            make_delivery(2, "transaction_data", None),
        ],
        "campaign_holdout": [
            (
                rng.choice([1, 2, 3, 3, 4, 6, 7, 7, 8, 9, 10, 12, 99]),
                rng.randrange(230),
                rng.choice([True, False] * 9 + [None]),
            )
            for _ in range(1500)
        ]
        + [(5, 1, True), (5, 2, False), (5, 3, False)],
        "winback_pairs": _generate_winback_pairs(rng),
        "followup_purchases": purchases[::2],
        "product_cost": [
            (
                rng.randint(1, 55),
                rng.randrange(-30, 400, 20),
                rng.choice([Decimal(rng.randrange(10**7)) / 10**6, None]),
            )
            for _ in range(400)
        ],
    }


def _generate_winback_pairs(rng: random.Random) -> list[tuple]:
    rows = []
    for household in range(220):
        pair_no = household // 2 + (rng.random() < 0.05)
        arm = rng.choice(
            [("offer", "holdout")[household % 2]] * 20 + ["offer", "Offer", None]
        )
        day = (100, 310, 345)[pair_no % 3] + (rng.random() < 0.03)
        rows.append(
            (household, "Quiet" if pair_no % 2 else "quiet ", pair_no, arm, day)
        )
    return [
        *rows,
        *rows[:9],
        (HOUSE_CARD, "Alone", 1, "offer", 100),
        (999, "Alone", 1, "holdout", 100),
    ]


def _generate_purchases(rng: random.Random) -> list[dict]:
    def generate_purchase(household: int, basket: int, day: int) -> dict:
        sign = rng.choice([1] * 18 + [0, -1])
        return make_purchase(
            household,
            basket,
            day,
            (
                rng.choice([1, rng.randint(1, 62), rng.randint(1, 62)])
                if rng.random() > 0.02
                else None
            ),
            sign * rng.randint(1, 12) / 2 if rng.random() > 0.03 else None,
            rng.choice([0, 0, 0, -0.4, -1.1, -1.1, 0.2, None]),
            rng.choice([0] * 9 + [-0.5, 0.5, None]),
            rng.choice([0] * 20 + [-0.25, None]),
            quantity=rng.choice([sign, sign, 2 * sign, 5, None]),
            load_day=day + rng.choice([0] * 6 + [1, 2, 60]),
        )

    purchases = []
    for basket in range(1500):
        household = HOUSE_CARD if basket % 3 == 0 else rng.randrange(200)
        day = rng.randint(-20, 400)
        for _ in range(rng.randint(1, 8)):
            is_inconsistent = rng.random() < 0.04
            purchases.append(
                generate_purchase(
                    household + is_inconsistent * rng.randrange(2),
                    basket,
                    min(day + is_inconsistent * 45, 400),
                )
            )
    purchases += [
        generate_purchase(rng.randrange(50), 5000, rng.randint(1, 400))
        for _ in range(1500)
    ]
    purchases += [
        make_purchase(210, 6000, 30, sales=4),
        make_purchase(210, 6001, 31, sales=-4),
        make_purchase(211, 6002, 30, sales=None),
    ]
    return purchases + purchases[:200] + [purchases[7]] * 300
