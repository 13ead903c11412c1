"""Queries that ingest the downloaded archives and uploaded files in ``data_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfledger.sources import archives, uploads
from shelfledger.sources.inputs import read_input
from shelfledger.sources.target import Target


def validate_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each archive's product and price member names and its validation status."""
    inspected = archives.validate(read_input(spark, data_dir, "source_archives"))
    return inspected.select(
        "archive_id", "product_member", "price_member", "status", "detail"
    )


def read_product_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the product records of every loadable archive as string columns."""
    return archives.read_loadable(
        read_input(spark, data_dir, "source_archives"), "product"
    )


def read_price_csv(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load the price records of every loadable archive into a raw table of string columns."""
    prices = archives.read_loadable(
        read_input(spark, data_dir, "source_archives"), "price"
    )
    return Target(spark, target).replace("archived_prices", prices)


def csv_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each file's header with the expected columns and with the source's previous file."""
    source_archives = read_input(spark, data_dir, "source_archives")
    return archives.detect_header_drift(
        source_archives, archives.validate(source_archives)
    )


def load_staged_csv(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Bulk-load the uploaded price files, quarantining malformed records."""
    with Target(spark, target).change() as draft:
        accepted, _ = uploads.load_uploads(
            draft, read_input(spark, data_dir, "staged_files")
        )
    return accepted
