"""Tests for the star schema's business rules, using small hand-written inputs."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal
from hashlib import md5

import pytest

from shelfledger.models import queries
from shelfledger.models.calendar import calendar_dimension
from shelfledger.models.facts import IntegrityError
from shelfledger.models.marts import compute_price_trends
from shelfledger.models.products import ProductCatalog
from shelfledger.models.staging import clean_prices, clean_products
from shelfledger.models.star import StarSchema
from tests.builders import create_input_df, listing, price, snapshot, write_tables
from tests.support import assert_same_rows, column

NINE_AM_TIMESTAMP = "2024-05-01 09:00:00"


def _build_catalog(spark, *rows):
    return ProductCatalog.from_raw(create_input_df(spark, "raw_product", rows))


def test_drops_rows_with_shifted_columns_and_keeps_new_vendors(spark):
    rows = [
        *(listing("0", vendor) for vendor in (None, "https://shop.example", "09:41")),
        listing(None),
        listing(" 1 ", " ÉPICERIE "),
        listing("", ""),
    ]
    cleaned_df = clean_products(create_input_df(spark, "raw_product", rows))
    assert_same_rows(
        cleaned_df.select("product_daily_id", "vendor"), [("1", "épicerie"), ("", "")]
    )


def test_deduplication_keeps_lowest_price_regardless_of_input_order(spark):
    rows = [
        price("1", NINE_AM_TIMESTAMP, "see store"),
        price("1", "2024-05-01T09:00", "3.00"),
        price(" 1", NINE_AM_TIMESTAMP + "Z", "2.00", note="second"),
        price("1 ", NINE_AM_TIMESTAMP, "2.00", note="first"),
        price(None, NINE_AM_TIMESTAMP, "0", note="no id"),
        price(None, NINE_AM_TIMESTAMP, "5.00"),
        price("", NINE_AM_TIMESTAMP, None, note="empty id"),
        price("1", "yesterday", "0.01"),
    ]
    for ordered_rows in (rows, rows[::-1]):
        history_df = clean_prices(create_input_df(spark, "raw_price", ordered_rows))
        assert column(history_df, "status_note") == ["empty id", "first", "no id"]


def test_any_non_blank_old_price_sets_sale_flag(spark):
    rows = [
        price("1", NINE_AM_TIMESTAMP, old="was 4.29"),
        price("2", NINE_AM_TIMESTAMP, old=" "),
    ]
    history_df = clean_prices(create_input_df(spark, "raw_price", rows))
    assert_same_rows(
        history_df.select("old_price", "is_on_sale"), [(None, True), (None, False)]
    )


def test_stable_product_id_prefers_upc_then_sku_then_name_hash(spark):
    catalog = _build_catalog(
        spark,
        listing("1", upc="036000291452", sku="A"),
        listing("2", upc="0036000291452"),
        listing("3", upc=" ", sku="A"),
        listing("4", name="Tea"),
    )
    assert column(catalog.dimension, "stable_product_id") == [
        f"shop|hash|{md5(b'Tea|').hexdigest()}",
        "shop|sku|A",
        "shop|upc|0036000291452",
        "unknown",
    ]


def test_product_attributes_come_from_lexicographically_greatest_id(spark):
    catalog = _build_catalog(
        spark, listing("99", name="A", sku="1"), listing("100", name="B", sku="1")
    )
    assert column(catalog.dimension, "product_name") == ["A", "Unknown Product"]


def test_fact_join_avoids_fan_out_on_duplicate_ids_and_keeps_orphans(spark):
    products = [listing("1", sku="A"), listing("1", sku="B")]
    prices = [
        price("1", NINE_AM_TIMESTAMP),
        price("01", NINE_AM_TIMESTAMP, "0"),
        price(None, NINE_AM_TIMESTAMP, "2/$5"),
    ]
    min_product_key = min(
        md5(text).hexdigest() for text in (b"shop|sku|A", b"shop|sku|B")
    )
    assert_same_rows(
        StarSchema(snapshot(spark, products, prices)).fact.select(
            "product_key", "is_valid_price"
        ),
        [(min_product_key, True), ("-1", False), ("-1", False)],
    )


def test_fact_table_is_not_published_after_join_fan_out(
    spark, target, tmp_path, monkeypatch
):
    data_dir = write_tables(
        tmp_path,
        raw_product=[listing("1")] * 2,
        raw_price=[price("1", NINE_AM_TIMESTAMP)],
    )
    monkeypatch.setattr(
        "shelfledger.models.products.keys_by_daily_id",
        lambda listings_df: listings_df.select("product_daily_id", "product_key"),
    )
    with pytest.raises(IntegrityError):
        queries.fct_prices(spark, data_dir, target.root)
    assert target.latest().tables == []


def test_calendar_covers_every_day_through_as_of_date(spark):
    days = {
        row.date_key: row
        for row in calendar_dimension(spark, date(2026, 8, 10)).collect()
    }
    assert len(days) == 922
    assert days[20241230][2:] == (2024, 4, 12, "Dec", 30, "Mon", 1, False)
    assert days[20240302].is_weekend
    assert calendar_dimension(spark, date(2024, 1, 31)).isEmpty()


def test_mart_counts_only_valid_prices_and_rounds_half_up(spark):
    price_texts = ["1.67"] * 8 + ["1.68"] * 7 + ["999.99", "1000.00", "0", "2.99/lb"]
    prices = [
        price("1", f"2024-05-{day:02}", text, "9.99" if day == 1 else None)
        for day, text in enumerate(price_texts, 1)
    ]
    products = [listing("1"), listing("2", "Unknown")]
    star = StarSchema(
        snapshot(
            spark,
            products,
            [*prices, price("2", NINE_AM_TIMESTAMP), price("3", NINE_AM_TIMESTAMP)],
        )
    )
    min_price = Decimal("1.67")
    max_price = Decimal("999.99")
    assert_same_rows(
        compute_price_trends(star.valid_prices),
        [
            (
                "shop",
                datetime(2024, 5, 1),
                16,
                1.675,
                1025.11 / 16,
                min_price,
                max_price,
                1,
                6.3,
            )
        ],
    )


def test_daily_closing_price_uses_latest_row_with_lowest_price_tiebreak(spark):
    prices = [
        price("1", "2024-05-01 08:00", "1.00"),
        price("1", NINE_AM_TIMESTAMP, "3.00"),
        price("2", NINE_AM_TIMESTAMP, "2.00"),
        price("3", NINE_AM_TIMESTAMP, "2.00", "was 4"),
        price("4", NINE_AM_TIMESTAMP, "2.00", "5.00"),
        price("1", "2024-01-31"),
    ]
    products = [listing(daily_id, sku="A") for daily_id in "1234"]
    (daily_row,) = StarSchema(snapshot(spark, products, prices)).daily_prices.collect()
    assert daily_row[4:] == (2, 5, True, 1, 3, 5)
