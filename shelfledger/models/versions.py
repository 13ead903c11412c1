"""Product attribute history as a type 2 slowly changing dimension (SCD2)."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    collect_list,
    get,
    isnull,
    lag,
    lit,
    max_by,
    struct,
)

from shelfledger.models.facts import filter_valid_prices
from shelfledger.models.products import build_product_dimension, identify_products
from shelfledger.models.staging import clean_products
from shelfledger.models.star import StarSchema
from shelfledger.operators.ranking import number_runs

TRACKED_COLUMNS = ("product_name", "units", "sku")


def build_snapshot_intervals(snapshots: DataFrame, dates: Sequence[date]) -> DataFrame:
    """Return each snapshot's products, valid from its date to the next in the sorted ``dates``."""
    partition_cols = ["snapshot_date"]
    products = identify_products(
        clean_products(snapshots, partition_cols), partition_cols
    )
    date_array = lit(list(dates)).cast("array<date>")
    next_date = get(
        date_array, array_position(date_array, col("snapshot_date")).cast("int")
    )
    return build_product_dimension(products, partition_cols).select(
        "product_key",
        *TRACKED_COLUMNS,
        col("snapshot_date").alias("valid_from"),
        next_date.alias("valid_to"),
    )


def merge_into_versions(intervals: DataFrame) -> DataFrame:
    """Merge a product's contiguous intervals with unchanged attributes into numbered versions.

    A gap ends a version even if the product reappears unchanged. ``valid_to`` is exclusive.
    """
    product_window = Window.partitionBy("product_key").orderBy("valid_from")
    attributes = struct(*TRACKED_COLUMNS)
    is_same_version = (lag("valid_to").over(product_window) == col("valid_from")) & (
        lag(attributes).over(product_window) == attributes
    )
    return (
        number_runs(intervals, product_window, is_same_version, "version")
        .groupBy(
            "product_key", col("version").cast("int").alias("version"), *TRACKED_COLUMNS
        )
        .agg(
            F.min("valid_from").alias("valid_from"),
            max_by("valid_to", "valid_from").alias("valid_to"),
        )
        .withColumn("is_current", isnull("valid_to"))
    )


def join_prices_to_versions(star: StarSchema, versions: DataFrame) -> DataFrame:
    """As-of join each valid price to the product version in effect on that day, if any.

    A product has at most one version per snapshot, so its versions fit in a small array. Adding
    that array to the existing product join avoids any fan-out of price rows.
    """
    version = struct("valid_from", "valid_to", "version", "product_name", "units")
    timelines = versions.groupBy("product_key").agg(
        collect_list(version).alias("timeline")
    )
    prices = star.catalog.with_details(star.history, timelines, star.hot_ids)
    day = col("observed_at").cast("date")
    effective_versions = F.filter(
        "timeline",
        lambda v: (v["valid_from"] <= day)
        & (v["valid_to"].isNull() | (day < v["valid_to"])),
    )
    return (
        filter_valid_prices(prices, keep=["timeline"])
        .withColumn("held", get(effective_versions, 0))
        .select("product_key", "observed_at", "current_price", "held.*")
        .drop("valid_from", "valid_to")
    )
