"""Boundary tests for each rule, with hand-computed results. All products and prices are synthetic."""

from __future__ import annotations

import hashlib
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from shelfledger.catalog import named_queries
from tests.builders import listing, price, write_tables
from tests.support import assert_same_rows

BARCODES = ("4006381333931", "0036000291452", "5901234123457")


def day(offset: int) -> date:
    return date(2024, 3, 1) + timedelta(offset)


def iso_date(offset: int) -> str:
    return day(offset).isoformat()


@pytest.fixture
def query(spark, tmp_path):
    def run_query(name, options=None, **tables):
        return named_queries()[name](
            spark, write_tables(tmp_path, **tables), **(options or {})
        )

    return run_query


def test_drift_separates_lost_from_mismatched_and_excludes_rows_at_watermark(query):
    result = query(
        "referential_drift",
        prior_product=[
            listing("1", sku="A"),
            listing("2", sku="B"),
            listing("3", sku="C"),
        ],
        prior_price=[price(daily_id, "2024-03-31") for daily_id in "1234"],
        raw_product=[
            listing("1", sku="A"),
            listing("2", sku="C"),
            listing("4", sku="B"),
        ],
        raw_price=[
            price("9", "2024-03-31"),
            price("2", "2024-04-01"),
            price("3", "2024-04-01"),
        ],
    )
    assert_same_rows(
        result, [(day(0), 4, 3, 0.75, 1, 1), (date(2024, 4, 1), 2, 1, 0.5, 0, 0)]
    )


def test_sale_episode_splits_when_gap_exceeds_seven_days(query):
    sales = [
        price("1", iso_date(n), amount, "9")
        for n, amount in ((1, "4"), (8, "3"), (16, "2"))
    ]
    prices = [
        price("1", iso_date(0), "5"),
        *sales,
        price("1", iso_date(17), "6"),
        price("1", iso_date(18), "1", "6"),
    ]
    result = query("sale_episodes", raw_product=[listing("1")], raw_price=prices)
    assert_same_rows(
        result.drop("product_key", "vendor"),
        [
            (day(1), day(8), 2, Decimal("3.00"), Decimal("5.00"), Decimal("6.00")),
            (day(16), day(16), 1, Decimal("2.00"), Decimal("5.00"), Decimal("6.00")),
            (day(18), day(18), 1, Decimal("1.00"), Decimal("6.00"), None),
        ],
    )


def test_price_followers_require_lag_of_one_to_fourteen_days(query):
    products, prices = [], []
    for barcode, lag_days in zip(BARCODES, (0, 14, 15), strict=True):
        for vendor, increase_day in (("alder", 1), ("birch", 1 + lag_days)):
            products.append(listing(vendor + barcode, vendor, upc=barcode))
            prices += [
                price(vendor + barcode, iso_date(0), "1"),
                price(vendor + barcode, iso_date(increase_day), "2"),
            ]
    assert_same_rows(
        query("price_followers", raw_product=products, raw_price=prices),
        [("alder", "birch", 3, 1, 1 / 3, 14.0), ("birch", "alder", 3, 0, 0.0, None)],
    )


def test_price_movers_returns_top_ten_and_breaks_ties_by_key(query):
    product_ids = [str(n) for n in range(1, 12)]
    prices = [price(n, "2024-03-31", f"{int(n) / 10}") for n in product_ids]
    prices += [price(n, "2025-03-01", f"{int(n) * 3 / 10}") for n in product_ids]
    prices += [price("same", "2024-03-01"), price("same", "2025-03-01")]
    products = [listing(n, sku=n) for n in [*product_ids, "same"]]
    keys = sorted(
        hashlib.md5(f"shop|sku|{n}".encode()).hexdigest() for n in product_ids
    )
    result = query("yearly_price_movers", raw_product=products, raw_price=prices)
    assert_same_rows(
        result.select("direction", "place", "product_key", "ratio"),
        [("up", rank, key, 3.0) for rank, key in enumerate(keys[:10], 1)],
    )


def test_scrape_gap_requires_product_count_below_half_of_baseline(query):
    daily_counts = (4, 4, 2, 1, 0, 4)
    prices = [
        price(str(n), iso_date(d))
        for d, count in enumerate(daily_counts)
        for n in range(count)
    ]
    products = [listing(str(n), sku=str(n)) for n in range(4)]
    assert_same_rows(
        query("scrape_gaps", raw_product=products, raw_price=prices),
        [("shop", day(3), 1, 4.0), ("shop", day(4), 0, 3.0)],
    )


def test_quarantine_includes_exact_duplicates_of_retained_row(query):
    prices = [price("1", iso_date(0), amount) for amount in ("2", "2", "3")] + [
        price("1", " junk ")
    ] * 2
    result = query(
        "quarantine_prices", raw_price=[*prices, price("1", iso_date(1), "2")]
    )
    duplicates = [(amount, "duplicate", None, Decimal("2.00")) for amount in "23"]
    assert_same_rows(
        result.select("current_price_raw", "reason", "bad_nowtime", "kept_price"),
        duplicates + [("1.00", "bad_time", " junk ", None)] * 2,
    )


def test_restatements_include_rows_through_latest_prior_timestamp(query):
    result = query(
        "snapshot_restatements",
        prior_product=[listing("1", sku="A")],
        prior_price=[price("1", iso_date(n)) for n in range(3)]
        + [price("orphan", iso_date(3))],
        raw_product=[listing("2", sku="A")],
        raw_price=[price("2", iso_date(2), "1.01")]
        + [
            price("2", time)
            for time in (iso_date(0), iso_date(3), f"{iso_date(3)} 00:00:01")
        ],
    )
    assert_same_rows(
        result.drop("product_key"),
        [
            (datetime(2024, 3, 2), "removed", 1, None),
            (datetime(2024, 3, 3), "repriced", 1, Decimal("1.01")),
            (datetime(2024, 3, 4), "added", None, 1),
        ],
    )


_SNAPSHOTS = [
    (day(n), *listing("1", name=name, sku=sku))
    for n, name, sku in (
        (10, "Tea", "A"),
        (20, "Tea", "A"),
        (30, "tea", "A"),
        (40, "Rice", "B"),
        (50, "tea", "A"),
    )
]


def test_case_change_and_relisting_each_create_new_version(query):
    result = query("product_versions", product_snapshots=_SNAPSHOTS).filter("sku = 'A'")
    assert_same_rows(
        result.select("version", "valid_from", "valid_to", "is_current"),
        [
            (1, day(10), day(30), False),
            (2, day(30), day(40), False),
            (3, day(50), None, True),
        ],
    )


def test_version_interval_includes_valid_from_and_excludes_valid_to(query):
    versions = {
        f"{iso_date(9)} 23:59": None,
        iso_date(10): 1,
        f"{iso_date(29)} 23:59": 1,
        iso_date(30): 2,
        iso_date(40): None,
    }
    result = query(
        "prices_at_product_version",
        product_snapshots=_SNAPSHOTS,
        raw_product=[listing("7", sku="A")],
        raw_price=[price("7", time) for time in versions],
    )
    expected = [
        (datetime.fromisoformat(time), version) for time, version in versions.items()
    ]
    assert_same_rows(result.select("observed_at", "version"), expected)


def test_shrinkflation_excludes_smaller_pack_at_same_unit_price(query):
    sizes = ("300g", "70g")
    products = [
        listing(sku + size, sku=sku, units=size) for sku in "AB" for size in sizes
    ]
    prices = [price(sku + "300g", iso_date(0), "3.00") for sku in "AB"]
    prices += [price("A70g", iso_date(1), "0.70"), price("B70g", iso_date(1), "0.71")]
    result = query("shrinkflation", raw_product=products, raw_price=prices)
    assert_same_rows(
        result.select("price_after", "unit_price_ratio"), [(Decimal("0.71"), 71 / 70)]
    )


def test_rollup_computes_yearly_median_from_rows_and_splits_quarters_at_midnight(query):
    price_by_time = {
        "2024-01-31": "7",
        "2024-03-01": "1",
        "2024-03-31 23:59": "2",
        "2024-04-01": "9",
    }
    prices = [price("1", time, amount) for time, amount in price_by_time.items()]
    result = query("calendar_rollup", raw_product=[listing("1")], raw_price=prices)
    assert_same_rows(
        result.filter("vendor IS NULL").select(
            "period", "observations", "median_price"
        ),
        [(period, 2, 1.5) for period in ("2024-03", "2024-Q1")]
        + [(period, 1, 9.0) for period in ("2024-04", "2024-Q2")]
        + [(period, 3, 2.0) for period in ("2024", "all")],
    )


def test_price_bridge_separates_exit_price_mix_and_entry_effects(query):
    march_prices = [
        price("a", iso_date(0), "2"),
        price("b", iso_date(30), "4"),
        price("gone", iso_date(0), "9"),
    ]
    april_prices = [
        price("a", iso_date(31), "3"),
        price("a2", iso_date(32), "3"),
        price("b", iso_date(31), "6"),
    ]
    result = query(
        "price_trend_bridge",
        raw_product=[
            listing(name, sku=name[0]) for name in ("a", "a2", "b", "gone", "new")
        ],
        raw_price=[
            *march_prices,
            *april_prices,
            price("new", iso_date(31), "8"),
            price("a", "2024-06-01"),
        ],
    )
    assert_same_rows(result, [("shop", day(31), 2, 5.0, 3.0, 4.5, 4.0, 5.0)])


def test_freshness_ignores_outlier_dates_and_detects_stale_feed(query):
    last_seen = {"alder": 9, "aspen": 9, "birch": 6, "cedar": 5}
    tables = {
        "raw_product": [listing(vendor, vendor) for vendor in last_seen],
        "raw_price": [price(vendor, iso_date(n)) for vendor, n in last_seen.items()]
        + [price("orphan", "2099-01-01"), price("cedar", "2098-01-01")],
        "known_retailers": [("elm", "Elm")],
    }
    assert_same_rows(
        query("retailer_freshness", **tables).select("days_behind", "status"),
        [(0, "fresh"), (0, "fresh"), (3, "fresh"), (4, "stale"), (None, "missing")],
    )
    later_result = query("retailer_freshness", {"as_of": day(13)}, **tables)
    assert_same_rows(later_result.select("status"), [("stale",)] * 4 + [("missing",)])
