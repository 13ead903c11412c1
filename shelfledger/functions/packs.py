"""Parse pack sizes such as ``6 x 355 ml`` and unit price labels such as ``$0.77/100g``."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    coalesce,
    concat,
    concat_ws,
    get,
    greatest,
    length,
    lit,
    lower,
    map_from_arrays,
    regexp_extract,
    reverse,
    sequence,
    split,
    struct,
    transform,
    try_add,
    try_multiply,
    when,
)

from shelfledger.functions.text import without

# Maps each unit to its base unit and conversion factor.
UNITS = {
    "g": ("g", Decimal(1)),
    "kg": ("g", Decimal(1000)),
    "lb": ("g", Decimal("453.59237")),
    "oz": ("g", Decimal("28.349523125")),
    "ml": ("ml", Decimal(1)),
    "l": ("ml", Decimal(1000)),
    "ea": ("ea", Decimal(1)),
}

# Maps each label unit to its base unit and its size as a multiple of 100 g, 100 ml or one item.
LABEL_UNITS = {
    "100g": ("g", 1),
    "kg": ("g", 10),
    "1kg": ("g", 10),
    "100ml": ("ml", 1),
    "l": ("ml", 10),
    "1l": ("ml", 10),
    "ea": ("ea", 1),
    "1ea": ("ea", 1),
}

_LABEL_PATTERN = r"\A(\d++(?:\.\d++)?)/(\w+)\z"
_PACK_SIZE_PATTERN = rf"\A(?:(\d++)x)?(\d++)(?:\.(\d++))?({'|'.join(UNITS)})\z"
# Scaling by this many decimal places makes every conversion factor an integer.
_FACTOR_DECIMALS = 9


def pack_size(units: Column | str) -> Column:
    """Parse a pack size into a struct of ``base_unit`` ('g', 'ml' or 'ea') and ``quantity``.

    The quantity is rounded to three decimals. Returns null for unparseable text, and for a
    quantity of zero or at least one billion.
    """
    cleaned = without(lower(units), " ")
    count, whole, fraction, unit = (
        regexp_extract(cleaned, _PACK_SIZE_PATTERN, n) for n in (1, 2, 3, 4)
    )
    unit_names = lit(list(UNITS))
    base_units = map_from_arrays(unit_names, lit([base for base, _ in UNITS.values()]))
    factors = lit(
        [int(factor.scaleb(_FACTOR_DECIMALS)) for _, factor in UNITS.values()]
    )
    parts = struct(
        _reversed_digits(when(count == "", "1").otherwise(count)).alias("count"),
        _reversed_digits(concat(whole, fraction)).alias("number"),
        map_from_arrays(unit_names, factors)[unit].alias("factor"),
        (length(fraction) + _FACTOR_DECIMALS).alias("decimals"),
    )

    def to_size_struct(quantity: Column) -> Column:
        size = struct(base_units[unit].alias("base_unit"), quantity.alias("quantity"))
        return when(quantity > 0, size)

    # Single-element arrays let each step reuse the previous result without recomputing it.
    return when(
        unit != "",
        transform(transform(array(parts), _compute_quantity), to_size_struct)[0],
    )


def _reversed_digits(number: Column) -> Column:
    """Split a number into an array of digits, least significant first."""
    return split(reverse(number), "").cast("array<long>")


def _compute_quantity(parts: Column) -> Column:
    """Compute count * number * factor, rounded half up; null if one billion or more.

    Long multiplication stays exact for any number of digits, unlike fixed-precision decimals.
    """

    def sum_partial_products(position: Column) -> Column:
        partial_products = transform(
            parts["count"],
            lambda digit, i: digit * coalesce(get(parts.number, position - i), zero),
        )
        return try_multiply(
            aggregate(partial_products, zero, lambda acc, x: acc + x), parts.factor
        )

    zero = lit(0).cast("long")
    fourth_decimal_pos = parts.decimals - 4
    max_pos = greatest(
        F.size(parts["count"]) + F.size(parts.number), fourth_decimal_pos
    )
    carry = aggregate(
        sequence(lit(0), fourth_decimal_pos - 1),
        zero,
        lambda acc, pos: call_function(
            "div", try_add(acc, sum_partial_products(pos)), lit(10)
        ),
    )
    high_order_sum = aggregate(
        sequence(max_pos, fourth_decimal_pos),
        zero,
        lambda acc, pos: try_add(try_multiply(acc, lit(10)), sum_partial_products(pos)),
    )
    return (try_add(high_order_sum, carry) * lit(Decimal("0.0001"))).try_cast(
        "decimal(12,3)"
    )


def parse_unit_price_label(label: Column | str, base_unit: Column) -> Column:
    """Parse a label into a price per 100 g, 100 ml or item; null unless it is in ``base_unit``."""
    cleaned = without(lower(label), " $,")
    amount, unit = (regexp_extract(cleaned, _LABEL_PATTERN, group) for group in (1, 2))
    multiples = map_from_arrays(
        lit([f"{name} {base}" for name, (base, _) in LABEL_UNITS.items()]),
        lit([multiple for _, multiple in LABEL_UNITS.values()]),
    )
    return amount.try_cast("double") / multiples[concat_ws(" ", unit, base_unit)]
