"""The price fact table and the valid-price extract used for analysis."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, nvl

from shelfledger.functions.times import date_key
from shelfledger.models.products import UNKNOWN, ProductCatalog

# Prices at or above this cap are treated as scraping errors and excluded from trend analysis.
PRICE_CAP = 1000


class IntegrityError(RuntimeError):
    """A table violated one of the job's invariants and was not published."""


def select_fact_columns(observations: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Select the fact columns from cleaned observations that already have a ``product_key``."""
    # current_price is null unless the price format is plain.
    is_valid_price = nvl(col("current_price") > 0, lit(False))
    return observations.select(
        *keep,
        "product_key",
        date_key("observed_at").alias("date_key"),
        "observed_at",
        "price_format",
        "current_price",
        "old_price",
        "is_on_sale",
        is_valid_price.alias("is_valid_price"),
    )


def price_fact(history: DataFrame, identified: DataFrame) -> DataFrame:
    """Build the fact table, with exactly one row per row of the stored price history."""
    return select_fact_columns(ProductCatalog(identified).with_keys(history))


def verify_fact_rows(fact: DataFrame, history: DataFrame) -> None:
    """Raise ``IntegrityError`` if the product key lookup changed the row count."""
    fact_count = fact.count()
    history_count = history.count()
    if fact_count != history_count:
        raise IntegrityError(
            f"the fact has {fact_count} rows for {history_count} observations"
        )


def has_usable_price() -> Column:
    """Check whether an observation has a plain price above zero and below the cap."""
    return (col("current_price") > 0) & (col("current_price") < PRICE_CAP)


def has_known_vendor() -> Column:
    """Check for a known vendor; false for orphan facts and any vendor literally named 'unknown'."""
    return col("vendor") != UNKNOWN


def filter_valid_prices(observations: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return usable prices from known retailers, with barcodes, as input to all trend analysis."""
    return observations.filter(has_usable_price() & has_known_vendor()).select(
        *keep,
        "product_key",
        "vendor",
        "upc_normalized",
        "observed_at",
        "current_price",
        "old_price",
        "is_on_sale",
    )
