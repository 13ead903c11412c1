"""Data quality reports on the input tables in ``data_dir``."""

from __future__ import annotations

from datetime import date

import logging

from pyspark.sql import DataFrame, SparkSession

from shelfledger.functions.times import month_start
from shelfledger.models.staging import clean_products, get_observation_keys
from shelfledger.models.star import StarSchema
from shelfledger.quality import integrity, profile, quarantine, scrapes
from shelfledger.quality.checks import find_failing_values
from shelfledger.quality.suite import KNOWN_VENDORS_CHECK
from shelfledger.sources.inputs import current_snapshot, prior_snapshot, read_input
from shelfledger.sources.target import Target

log = logging.getLogger(__name__)


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report row, null, blank, padded and distinct counts and max length per raw column."""
    snapshot = current_snapshot(spark, data_dir)
    return profile.profile_columns(
        {"raw_product": snapshot.products, "raw_price": snapshot.prices}
    )


def unparsed_price_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report unparsable price strings by pattern to help prioritize new parsers."""
    return profile.profile_unparsed_prices(read_input(spark, data_dir, "raw_price"))


def frequent_price_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report unusually frequent ids in the price file, a sign of runaway scraping and data skew."""
    return profile.find_frequent_ids(read_input(spark, data_dir, "raw_price"))


def quarantine_products(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write product rows dropped during cleaning to a quarantine table for auditing."""
    dropped_df = quarantine.find_dropped_listings(
        read_input(spark, data_dir, "raw_product")
    )
    return Target(spark, target).replace("quarantine_products", dropped_df)


def quarantine_prices(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write price rows dropped for invalid timestamps or as duplicates to a quarantine table."""
    dropped_df = quarantine.find_dropped_prices(
        read_input(spark, data_dir, "raw_price")
    )
    return Target(spark, target).replace("quarantine_prices", dropped_df)


def row_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile raw price row counts with the fact table and the mart."""
    return quarantine.reconcile_rows(StarSchema.from_folder(spark, data_dir))


def unknown_vendors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report unexpected retailers in the product file and log a warning if there are any."""
    tables = {
        "stg_products": clean_products(read_input(spark, data_dir, "raw_product")),
        "known_retailers": read_input(spark, data_dir, "known_retailers"),
    }
    failures_df = find_failing_values([KNOWN_VENDORS_CHECK], tables.__getitem__)
    if vendor_count := failures_df.count():
        log.warning("the product file has %d unexpected vendors", vendor_count)
    return failures_df.select(failures_df["bad_value"].alias("vendor"), "row_count")


def match_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the monthly share of fact rows that match a known product."""
    fact_df = StarSchema.from_folder(spark, data_dir).fact_keys
    return integrity.compute_match_rates(
        fact_df, month_start("observed_at").alias("price_month")
    )


def repeated_daily_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate daily ids and the extra fact rows that join fan-out would add."""
    star = StarSchema.from_folder(spark, data_dir)
    return integrity.find_duplicate_ids(
        star.catalog.identified, get_observation_keys(star.raw.prices)
    )


def orphan_price_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report ids whose prices map to the product dimension's unknown member, with the cause."""
    snapshot = current_snapshot(spark, data_dir)
    return integrity.find_orphan_ids(
        snapshot.products, get_observation_keys(snapshot.prices)
    )


def referential_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report broken product references in appended history after product ids are reissued."""
    return integrity.measure_append_drift(
        prior_snapshot(spark, data_dir), current_snapshot(spark, data_dir)
    )


def incremental_missed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report days where a high-water-mark load misses late-arriving or deleted rows."""
    return integrity.find_rows_missed_by_append(
        read_input(spark, data_dir, "prior_price"),
        read_input(spark, data_dir, "raw_price"),
    )


def price_format_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the share of each price format per retailer and month."""
    star = StarSchema.from_folder(spark, data_dir)
    return scrapes.compute_format_distribution(star.with_products(star.history))


def scrape_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report days on which a retailer's scrape is missing or far smaller than usual."""
    return scrapes.find_low_coverage_days(
        StarSchema.from_folder(spark, data_dir).sightings
    )


def retailer_freshness(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Report each retailer's latest scrape to detect stale or missing data."""
    sightings = StarSchema.from_folder(spark, data_dir).sightings
    return scrapes.compute_freshness(
        sightings, read_input(spark, data_dir, "known_retailers"), as_of
    )


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report likely scraping errors below the price cap, such as a missing decimal point."""
    return scrapes.find_price_outliers(
        StarSchema.from_folder(spark, data_dir).valid_prices
    )


def snapshot_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report history that the publisher added, removed or repriced since the prior snapshot."""
    return scrapes.find_restated_observations(
        StarSchema(prior_snapshot(spark, data_dir)),
        StarSchema.from_folder(spark, data_dir),
    )
