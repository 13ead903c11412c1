"""Small input tables with a high proportion of edge cases.

All data is synthetic, including the malformed strings. Values are sampled from short lists,
so ids, timestamps, barcodes and prices collide frequently.
"""

from __future__ import annotations

import random
from datetime import date, timedelta

from tests.builders import listing, price

HOT_ID = "7"

_VENDORS = ["Alder", " alder", "BIRCH", "birch ", "Cedar", "Érable"] * 3
_EDGE_CASE_VENDORS = [
    None,
    "",
    " ",
    "Unknown",
    "alder|express",
    "https://shop.example/1",
    "09:41",
]
_NAMES = [
    "Mild Oat Milk",
    "milk, oat (mild)",
    "Mild Oat Milk Plus",
    "Cre\u0300me Fra\u0302iche",
    "CRÈME FRÂICHE",
    "Dark Rye Bread Sliced Thin",
    "Dark Rye Bread Sliced",
    '"Quoted"\tTea\nBags',
]
_UNITS = [
    "500g",
    "450 G",
    "1.5 L",
    "6 x 355 ml",
    "12 oz",
    "8ea",
    "0g",
    "1,5 L",
    "",
    None,
]
_BARCODES = [
    "036000291452",
    "0036000291452",
    "4006381333931",
    "40063813339319",
    "4006381333932",
]
_EDGE_CASE_BARCODES = ["000000000000", "12,34", " ", None, None, None]
_PRICES = ["1.99", "$1.99", "2.49", "2.495", "$ 2.99", "3.00", "4.5", ".75", "2e1"] * 3
_EDGE_CASE_PRICES = [
    *("0", "-1.00", "199", "999.99", "1000", "1,299.00", "123456789.00", "", None),
    *(
        "2.99/lb",
        "$0.88/100g",
        "4/$5.00",
        "2 for 5",
        "3.50 avg",
        "1.50/ea",
        "see store",
    ),
]
_OLD_PRICES = [None] * 8 + ["3.49", "$9.99", "25", "1.99", "0", "was 4.29", " "]
_NOTES = [None] * 5 + ["", "Out of Stock", "out of  stock", " SALE "]
_TIME_SUFFIXES = [
    " 09:00:00",
    "T09:00",
    " 09:00:00.000Z",
    " 09:30:00",
    " 10:00:01-04:00",
    " 23:45",
    "",
]
_EDGE_CASE_TIMESTAMPS = [
    None,
    "",
    "pending",
    "1719830460",
    "09:41",
    "2024",
    "2025-02-30",
    "1970-01-01",
]
# Falls in the hour skipped by daylight saving time in the test session's time zone.
_DST_GAP_TIMESTAMP = "2024-03-10 02:30:00"

# An explicit shrinkflation case (smaller pack, same price), which random data would rarely produce.
_SHRINKFLATION_LISTINGS = [
    listing("50", "Cedar", units="500g", sku="shrinks"),
    listing("51", "Cedar", units="450g", sku="shrinks"),
]
_SHRINKFLATION_PRICES = [
    price("50", "2024-03-01", "3.00"),
    price("51", "2025-03-01", "3.00"),
]


def tables() -> dict[str, list[tuple]]:
    rng = random.Random(0)
    spring_2024 = _date_range(date(2024, 2, 20), 25)
    spring_2025 = _date_range(date(2025, 2, 20), 25)
    summer_2024 = _date_range(date(2024, 5, 25), 12)
    prices = _generate_price_rows(rng, spring_2024 + summer_2024 + spring_2025, 2500)
    # Duplicate one observation enough times for sampling to detect its id as a hot key.
    prices += [(HOT_ID, "2024-03-01 09:00:00", "1.99", None, None, None)] * 3000
    feed = [
        (day, *row)
        for day in _date_range(date(2025, 3, 15), 5)
        for row in _generate_price_rows(rng, _date_range(day - timedelta(5), 7), 120)
        + rng.sample(prices, 40)
    ]
    snapshot_dates = [
        date(2024, 2, 25),
        date(2024, 3, 5),
        date(2024, 5, 30),
        date(2025, 3, 1),
    ]
    shared_products = _generate_product_rows(rng, 30)
    return {
        "raw_product": [
            *shared_products,
            *_generate_product_rows(rng, 25),
            *_SHRINKFLATION_LISTINGS,
        ],
        "raw_price": prices + _SHRINKFLATION_PRICES,
        "prior_product": [*shared_products[:20], *_generate_product_rows(rng, 15)],
        "prior_price": [
            row
            for row in _generate_price_rows(rng, spring_2024, 600)
            if row[0] is not None
        ],
        "product_snapshots": [
            (day, *row)
            for day in snapshot_dates
            for row in rng.sample(shared_products, 22)
        ],
        "price_feed": feed,
        "known_retailers": [("alder", "Alder"), ("birch", "Birch"), ("hazel", "Hazel")],
    }


def _date_range(start_date: date, num_days: int) -> list[date]:
    return [start_date + timedelta(offset) for offset in range(num_days)]


def _random_daily_id(rng: random.Random) -> str | None:
    if rng.random() < 0.08:
        return rng.choice([None, "", " ", " 7 ", "07", "7.0"])
    return str(rng.randrange(3, 43))


def _generate_product_rows(rng: random.Random, count: int) -> list[tuple]:
    rows = [(HOT_ID, "Alder", "Mild Oat Milk", "Acme", "500g", "1", _BARCODES[0], None)]
    rows += [
        (
            _random_daily_id(rng),
            rng.choice(_VENDORS + _EDGE_CASE_VENDORS),
            rng.choice([*_NAMES, " ", None]),
            rng.choice(["Acme", "ACME", "Own Label", "", None]),
            rng.choice(_UNITS),
            rng.choice(["1", "2", " 2", "x", "", None]),
            rng.choice(_BARCODES + _EDGE_CASE_BARCODES),
            rng.choice([" https://shop.example/p ", "", None]),
        )
        for _ in range(count)
    ]
    return rows + rows[:3]


def _generate_price_rows(
    rng: random.Random, dates: list[date], count: int
) -> list[tuple]:
    def generate_timestamp() -> str | None:
        if rng.random() < 0.04:
            return rng.choice([*_EDGE_CASE_TIMESTAMPS, _DST_GAP_TIMESTAMP])
        return f"{rng.choice(dates)}{rng.choice(_TIME_SUFFIXES)}"

    rows = [
        (
            HOT_ID if rng.random() < 1 / 3 else _random_daily_id(rng),
            generate_timestamp(),
            rng.choice(_PRICES * 2 + _EDGE_CASE_PRICES),
            rng.choice(_OLD_PRICES),
            rng.choice(["$0.40/100g", "$3.98 / 1KG", "$1/ea", "", None]),
            rng.choice(_NOTES),
        )
        for _ in range(count)
    ]
    return rows + rows[: count // 20]
