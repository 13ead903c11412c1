"""Barcode normalization and validation, stable product IDs and surrogate keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    length,
    lit,
    lpad,
    md5,
    nvl,
    substring,
    when,
)

BARCODE_LENGTH = 13
PLACEHOLDER_BARCODE = "0" * BARCODE_LENGTH


def normalize_upc(upc: Column | str) -> Column:
    """Left-pad a barcode with zeros to 13 characters, so UPC-A and EAN-13 forms compare equal.

    Longer values are truncated to their first 13 characters.
    """
    return lpad(upc, BARCODE_LENGTH, "0")


def is_real_barcode(upc_normalized: Column) -> Column:
    """Return whether a barcode is usable as a cross-retailer join key: non-null, not all zeros."""
    return upc_normalized.isNotNull() & (upc_normalized != PLACEHOLDER_BARCODE)


def barcode_verdict(upc: Column) -> Column:
    """Validate a barcode and return 'valid' or the first failure reason."""
    digits = normalize_upc(upc)
    checksum = sum(
        substring(digits, position + 1, 1).try_cast("int") * (3 if position % 2 else 1)
        for position in range(BARCODE_LENGTH)
    )
    return (
        when(upc.isNull(), "missing")
        .when(upc.rlike(r"\D"), "not_digits")
        .when(~upc.rlike("[1-9]"), "all_zeros")
        .when(length(upc) > BARCODE_LENGTH, "too_long")
        .when(checksum % 10 != 0, "bad_check_digit")
        .otherwise("valid")
    )


def stable_product_id(
    vendor: Column, upc: Column, sku: Column, product_name: Column, units: Column
) -> Column:
    """Build a ``vendor|tier|value`` ID from a listing's best available identifier.

    The tiers, in priority order, are barcode, retailer SKU, and a hash of name and pack size.
    """
    description = concat_ws("|", nvl(product_name, lit("")), nvl(units, lit("")))
    tiers = {"upc": normalize_upc(upc), "sku": sku, "hash": md5(description)}
    suffix = coalesce(
        *(concat(lit(f"|{tier}|"), value) for tier, value in tiers.items())
    )
    return concat(vendor, suffix)


def surrogate_key(*parts: Column) -> Column:
    """Hash natural key columns into 32 hex digits; nulls and empty strings hash differently."""
    return md5(
        concat_ws("-", *(nvl(part.cast("string"), lit("<null>")) for part in parts))
    )
