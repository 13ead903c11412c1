"""Parse and classify raw price strings such as ``$3.49``, ``2.99/lb``, ``4/$5.00``, ``3.50 avg``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, lower, regexp_extract, struct, when

from shelfledger.functions.text import without

MONEY_TYPE = "decimal(10,2)"
PLAIN_PRICE = "plain_price"
OTHER_PRICE = "other"

# The regex for each flagged format, matched case-insensitively anywhere in the string.
# The first matching format takes precedence.
FORMAT_MARKERS = {
    "unit_price": r"/lb|/.*g",
    "multi_buy": r"/\$|for",
    "estimated": r"avg|ea",
}
PRICE_FORMATS = (PLAIN_PRICE, *FORMAT_MARKERS, OTHER_PRICE)

KILOGRAMS_PER_POUND = 0.45359237

_SIGNED_NUMBER_PATTERN = r"\A\s*+[+-]?+(?:\d++\.?+\d*+|\.\d++)"
_AMOUNT_PATTERN = r"(\d+(?:\.\d+)?)"
_MULTI_BUY_PATTERN = rf"\A(0*+[1-9]\d*)(?:/\$|for\$?){_AMOUNT_PATTERN}\z"
_UNIT_PRICE_PATTERN = rf"\A\$?{_AMOUNT_PATTERN}(/kg|/100g|/lb|avg|ea|/ea|avg/ea)\z"


def parse_price(text: Column) -> Column:
    """Parse a plain price string, rounded to cents; return null for any other format.

    Dollar signs and commas are ignored. Only ASCII digits are accepted, although Spark's cast
    would also parse other Unicode digits.
    """
    cleaned = without(text, "$,")
    decimal_price = cleaned.try_cast(MONEY_TYPE)
    # Rounding 1e-999999999 as a decimal would stall a task for hours.
    is_near_zero = F.abs(cleaned.try_cast("double")) < 0.001
    return when(cleaned.rlike(_SIGNED_NUMBER_PATTERN + r"\s*+\z"), decimal_price).when(
        cleaned.rlike(_SIGNED_NUMBER_PATTERN + r"[eE][+-]?\d+\s*\z"),
        when(is_near_zero, lit(0).cast(MONEY_TYPE)).otherwise(decimal_price),
    )


def price_format(text: Column, parsed_price: Column) -> Column:
    """Classify a price string as one of ``PRICE_FORMATS``, given its ``parse_price`` result.

    A parseable string contains no format marker, so the common case skips the regex checks.
    """
    label = when(parsed_price.isNotNull(), PLAIN_PRICE)
    for name, marker in FORMAT_MARKERS.items():
        label = label.when(text.rlike(f"(?is){marker}"), name)
    return label.otherwise(OTHER_PRICE)


def effective_price(text: Column) -> Column:
    """Parse a flagged price into a struct of ``effective_price`` and ``basis`` ('each' or 'kg').

    Returns null unless the entire string, ignoring spaces and commas, matches a known format.
    """
    cleaned = without(lower(text), " ,")
    item_count = regexp_extract(cleaned, _MULTI_BUY_PATTERN, 1).try_cast("double")
    total = regexp_extract(cleaned, _MULTI_BUY_PATTERN, 2).try_cast("double")
    amount = regexp_extract(cleaned, _UNIT_PRICE_PATTERN, 1).try_cast("double")
    unit = regexp_extract(cleaned, _UNIT_PRICE_PATTERN, 2)

    def to_price_struct(value: Column, basis: str) -> Column:
        return struct(value.alias("effective_price"), lit(basis).alias("basis"))

    return (
        when(item_count.isNotNull(), to_price_struct(total / item_count, "each"))
        .when(unit == "/kg", to_price_struct(amount, "kg"))
        .when(unit == "/100g", to_price_struct(amount * 10, "kg"))
        .when(unit == "/lb", to_price_struct(amount / KILOGRAMS_PER_POUND, "kg"))
        .when(amount.isNotNull(), to_price_struct(amount, "each"))
    )
