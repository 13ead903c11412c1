"""Star schema models, computed from the input tables in ``data_dir``.

Functions that take a ``target`` overwrite their table there and return the stored result. If no
target is given, they write to a scratch folder.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shelfledger.functions.times import month_key
from shelfledger.models import calendar, marts, products, staging
from shelfledger.models.star import StarSchema
from shelfledger.models.stored import DIMENSION, MART, write_fact
from shelfledger.sources.inputs import read_input
from shelfledger.sources.target import Target


def stg_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned product listings, excluding malformed rows with shifted columns."""
    return staging.clean_products(read_input(spark, data_dir, "raw_product"))


def typed_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all raw price rows with strings trimmed and the scrape timestamp parsed."""
    return staging.parse_raw_prices(read_input(spark, data_dir, "raw_price"))


def classified_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all raw price rows with their price format, parsed prices and sale flag."""
    return staging.classify_prices(typed_prices(spark, data_dir))


def stg_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price history deduplicated by daily id and timestamp, keeping the lowest price."""
    return staging.clean_prices(read_input(spark, data_dir, "raw_price"))


def int_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing with its stable id and product key."""
    return products.identify_products(stg_products(spark, data_dir))


def dim_products(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the product dimension, with an unknown member for orphan facts."""
    dimension = products.product_dimension(int_products(spark, data_dir))
    return Target(spark, target).replace(DIMENSION, dimension)


def dim_date(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    as_of: date | None = None,
) -> DataFrame:
    """Write the calendar dimension through ``as_of`` (default: the latest observation date)."""
    end_date = as_of or calendar.get_latest_date(typed_prices(spark, data_dir))
    return Target(spark, target).replace(
        "dim_date", calendar.calendar_dimension(spark, end_date)
    )


def fct_prices(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the price fact table, publishing it only if it has exactly one row per observation."""
    return write_fact(Target(spark, target), StarSchema.from_folder(spark, data_dir))


def valid_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid plain-format prices with their retailer and barcode."""
    return StarSchema.from_folder(spark, data_dir).valid_prices


def mart_price_trends(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the price median, mean and range and the percent on sale per retailer and month."""
    trends = marts.compute_price_trends(valid_prices(spark, data_dir))
    with Target(spark, target).change() as txn:
        mart = txn.replace(MART, trends, month_key("price_month"), clustered=True)
    return mart.orderBy(*marts.TREND_KEY)


def daily_prices(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write each product's daily closing, low and high prices."""
    daily = StarSchema.from_folder(spark, data_dir).daily_prices
    with Target(spark, target).change() as txn:
        return txn.replace(
            "daily_prices", daily, month_key("price_date"), clustered=True
        )
