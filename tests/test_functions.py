"""Test column functions on hand-picked and generated strings. All inputs are synthetic."""

from __future__ import annotations

import hashlib
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfledger.functions.identity import barcode_verdict, normalize_upc, surrogate_key
from shelfledger.functions.packs import pack_size
from shelfledger.functions.prices import effective_price, parse_price, price_format
from shelfledger.functions.text import blank_to_null, words_of
from shelfledger.functions.times import calendar_periods, date_key, parse_scrape_time
from tests.support import evaluate_column_function


def test_plain_prices_round_to_cents(spark):
    expected = {
        "$3.99": "3.99",
        "$ 4.00": "4",
        "\t5.10\n": "5.10",
        "1,299.00": "1299",
        "3,49": "349",
        "2.995": "3",
        "-2.995": "-3",
        ".75": "0.75",
        "6.": "6",
        "2e1": "20",
        "1e-999999999": "0",
        "99999999.99": "99999999.99",
    }
    parsed = evaluate_column_function(spark, parse_price, expected)
    assert parsed == {text: Decimal(number) for text, number in expected.items()}


def test_invalid_prices_parse_to_null(spark):
    texts = [
        "99999999.995",
        "1e999999999",
        "5.00 CAD",
        "NaN",
        "Infinity",
        "1d",
        "٣",
        ".",
        "",
        None,
    ]
    assert evaluate_column_function(spark, parse_price, texts) == dict.fromkeys(texts)


@settings(max_examples=10, deadline=None, derandomize=True, database=None)
@given(st.lists(st.text("0123456789.,$-e ", max_size=9), min_size=100, max_size=200))
def test_price_parsing_matches_python_decimal(spark, texts):
    def parse_with_decimal(text):
        try:
            number = Decimal(text.replace("$", "").replace(",", ""))
            rounded = number.quantize(Decimal("0.01"), ROUND_HALF_UP)
        except InvalidOperation:
            return None
        return rounded if abs(rounded) < 10**8 else None

    assert evaluate_column_function(spark, parse_price, texts) == {
        text: parse_with_decimal(text) for text in texts
    }


def test_price_format_returns_first_match(spark):
    expected = {
        "3.99": "plain_price",
        "2.99/LB": "unit_price",
        "0.88/100g": "unit_price",
        "3/$5.00 bag": "unit_price",
        "1/\nkg": "unit_price",
        "4/$5.00": "multi_buy",
        "2 FOR 5.00 each": "multi_buy",
        "3.50 avg": "estimated",
        "Clearance 1.99": "estimated",
        "1.50 per lb": "other",
        "2/5.00": "other",
        None: "other",
    }
    assert (
        evaluate_column_function(
            spark, lambda text: price_format(text, parse_price(text)), expected
        )
        == expected
    )


def test_effective_price_is_per_item_or_kilogram(spark):
    expected = {
        "4/$5.00": (1.25, "each"),
        "2 for $5": (2.5, "each"),
        "$0.88/100g": (pytest.approx(8.8), "kg"),
        "4.5359237/LB": (pytest.approx(10), "kg"),
        "3.50 avg/ea": (3.5, "each"),
        "0/$5.00": None,
        "2/$9.00 bag": None,
    }
    assert evaluate_column_function(spark, effective_price, expected) == expected


def test_parse_scrape_time_preserves_wall_clock_time(spark):
    base_time = datetime(2024, 5, 1, 9, 30)
    expected = {
        " 2024-05-01 09:30:00 ": base_time,
        "2024-05-01T09:30": base_time,
        "2024-05-01 09:30:00Z": base_time,
        "2024-05-01 09:30:00+18:00": base_time,
        "2024-05-01 09:30:00.25-04:00": base_time.replace(microsecond=250_000),
        "2024-02-29": datetime(2024, 2, 29),
        "2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30),
    }
    assert evaluate_column_function(spark, parse_scrape_time, expected) == expected


def test_invalid_timestamps_parse_to_null(spark):
    texts = [
        *("2024", "2024-05", "09:41", "1719830460", "2024-5-1", "31/05/2024", "", None),
        *("2023-02-29", "0000-01-01", "2024-05-01 24:00", "2024-05-01 09:30:60"),
        *(
            "2024-05-01 09:30Z",
            "2024-05-01 09:30:00+18:01",
            "2024-05-01 09:30:00.1234567",
        ),
        *("2024-05-01 09:30:00 UTC", "2024-05-01\n", "\t2024-05-01"),
    ]
    assert evaluate_column_function(spark, parse_scrape_time, texts) == dict.fromkeys(
        texts
    )


def test_calendar_keys(spark):
    day = "2024-12-30"
    assert evaluate_column_function(
        spark, lambda text: date_key(text.cast("date")), [day]
    ) == {day: 20241230}
    periods = evaluate_column_function(
        spark, lambda text: calendar_periods(text.cast("date")), [day]
    )
    assert periods[day] == ["2024-12", "2024-Q4", "2024", "all"]


def test_pack_sizes_are_converted_to_base_units(spark):
    expected = {
        "454g": ("g", Decimal(454)),
        "1.5 L": ("ml", Decimal(1500)),
        "6 x 355 ml": ("ml", Decimal(2130)),
        "12 oz": ("g", Decimal("340.194")),
        "0.0005g": ("g", Decimal("0.001")),
        "8 ea": ("ea", Decimal(8)),
        "10000000000000x0.00001g": ("g", Decimal(100_000_000)),
        "1000000000000x0.0000000000000009kg": ("g", Decimal("0.9")),
        f"1{'0' * 60}x0.{'0' * 59}2lb": ("g", Decimal("907.185")),
        f"3x0.0001{'6' * 60}7g": ("g", Decimal("0.001")),
        f"3x0.0001{'6' * 60}g": None,
        f"{'0' * 50}999999999.9994ml": ("ml", Decimal("999999999.999")),
        "999999999.9995ml": None,
        **dict.fromkeys(
            ["1,5 L", "approx. 300g", "0g", "1000000kg", "9" * 50 + "g", None]
        ),
    }
    assert evaluate_column_function(spark, pack_size, expected) == expected


def test_barcodes_are_padded_or_truncated_to_thirteen_characters(spark):
    expected = {
        "036000291452": "0036000291452",
        "40063813339319": "4006381333931",
        None: None,
    }
    assert evaluate_column_function(spark, normalize_upc, expected) == expected


def test_barcode_validation_returns_first_matching_status(spark):
    expected = {
        None: "missing",
        "12,34": "not_digits",
        "0" * 14: "all_zeros",
        "40063813339319": "too_long",
        "4006381333932": "bad_check_digit",
        "036000291452": "valid",
    }
    assert evaluate_column_function(spark, barcode_verdict, expected) == expected


def test_surrogate_keys_use_md5_and_distinguish_null_from_empty(spark):
    keys = evaluate_column_function(spark, surrogate_key, ["café", "", None])
    assert keys["café"] == hashlib.md5("café".encode()).hexdigest()
    assert len(set(keys.values())) == 3


def test_only_ascii_spaces_are_trimmed(spark):
    expected = {" a ": "a", "  ": None, "\ta\xa0": "\ta\xa0"}
    assert evaluate_column_function(spark, blank_to_null, expected) == expected


def test_tokenization_ignores_case_punctuation_and_unicode_form(spark):
    expected = {"CRE\u0300ME, 2%-Fat": ["crème", "2", "fat"], "--": [], None: []}
    assert evaluate_column_function(spark, words_of, expected) == expected
