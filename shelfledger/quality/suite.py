"""Data quality checks for the star schema.

Uniqueness and referential integrity are checked only on stable keys. On daily ids these checks
would produce false positives.
"""

from __future__ import annotations

from functools import cache

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from shelfledger.functions.prices import PRICE_FORMATS
from shelfledger.models.products import KEY_TIERS, UNKNOWN
from shelfledger.quality.checks import (
    WARN,
    Check,
    CheckReport,
    TableReader,
    accepted_values,
    not_null,
    relationships,
    run_checks,
    unique,
    values_not_in,
)
from shelfledger.sources.target import Target, Version


def _find_unexpected_vendors(values: DataFrame, read: TableReader) -> DataFrame:
    vendors_df = values.filter(col("bad_value") != UNKNOWN)
    return values_not_in(vendors_df, read("known_retailers").select("vendor"))


# Warn only: a new retailer is worth reporting but is not a data error.
KNOWN_VENDORS_CHECK = Check(
    "stg_products", "vendor", "known_vendors", _find_unexpected_vendors, severity=WARN
)

STAR_SCHEMA_CHECKS = (
    not_null("stg_products", "product_daily_id"),
    KNOWN_VENDORS_CHECK,
    not_null("stg_prices", "product_daily_id"),
    not_null("stg_prices", "observed_at"),
    not_null("stg_prices", "is_on_sale"),
    accepted_values("stg_prices", "price_format", PRICE_FORMATS),
    not_null("dim_date", "date_key"),
    not_null("dim_date", "full_date"),
    unique("dim_date", "date_key"),
    not_null("dim_products", "product_key"),
    not_null("dim_products", "vendor"),
    unique("dim_products", "product_key"),
    accepted_values("dim_products", "key_tier", KEY_TIERS),
    not_null("fct_prices", "product_key"),
    not_null("fct_prices", "date_key"),
    not_null("fct_prices", "is_valid_price"),
    relationships("fct_prices", "product_key", "dim_products"),
    relationships("fct_prices", "date_key", "dim_date"),
)


def make_suite_reader(version: Version, known_retailers: DataFrame) -> TableReader:
    """Return a memoized reader for a target version's models and the known retailers table."""
    return cache(
        lambda name: (
            known_retailers if name == "known_retailers" else version.read(name)
        )
    )


def check_target(target: Target, known_retailers: DataFrame) -> CheckReport:
    """Run all checks against the latest version of a target without modifying it."""
    read = make_suite_reader(target.latest(), known_retailers)
    report = CheckReport(run_checks(STAR_SCHEMA_CHECKS, read))
    report.log_summary()
    return report
