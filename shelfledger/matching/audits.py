"""Data quality audits for the tiered product key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    greatest,
    isnull,
    lit,
    lower,
    ltrim,
    nullif,
    when,
)

from shelfledger.functions.identity import barcode_verdict
from shelfledger.functions.text import without
from shelfledger.models.products import build_product_dimension, keys_by_daily_id
from shelfledger.operators.lookup import join_lookup
from shelfledger.operators.ranking import share_of_group
from shelfledger.operators.skew import HotKeys


def compute_tier_coverage(identified: DataFrame) -> DataFrame:
    """Count products and the daily ids that map to them, per retailer and key tier."""
    products = build_product_dimension(identified).select(
        "product_key", "vendor", "key_tier"
    )
    ids = identified.select("product_key", "product_daily_id").distinct()
    hot_keys = HotKeys(identified, "product_key")
    return (
        join_lookup(
            ids, products, "product_key", spread_by=["product_daily_id"], hot=hot_keys
        )
        .groupBy("vendor", "key_tier")
        .agg(
            count_distinct("product_key").alias("products"),
            count_distinct("product_daily_id").alias("daily_ids"),
        )
        .withColumn("product_share", share_of_group("products", "vendor"))
    )


def find_conflicting_keys(identified: DataFrame) -> DataFrame:
    """Return product keys whose listings differ in name, pack size, SKU or barcode."""
    attributes = {
        "names": nullif(lower("product_name"), lit("")),
        "unit_texts": without(lower("units"), " "),
        "skus": col("sku"),
        "barcodes": ltrim("upc", lit("0")),
    }
    return (
        identified.groupBy("product_key", "stable_product_id")
        .agg(
            count_distinct("product_daily_id").alias("daily_ids"),
            *(count_distinct(expr).alias(name) for name, expr in attributes.items()),
        )
        .filter(greatest(*attributes) > 1)
    )


def summarize_barcode_validity(listings: DataFrame) -> DataFrame:
    """Count listings per retailer and barcode validation result."""
    return (
        listings.groupBy("vendor", barcode_verdict(col("upc")).alias("verdict"))
        .agg(count("*").alias("listings"))
        .withColumn("share", share_of_group("listings", "vendor"))
    )


def build_id_crosswalk(prior: DataFrame, current: DataFrame) -> DataFrame:
    """Map each daily id in the prior snapshot to its product's current id.

    ``id_status`` marks the prior id as 'kept', 'reused' for another product, or 'retired'.
    """
    current_keys = keys_by_daily_id(current)
    current_ids = current_keys.groupBy("product_key").agg(
        F.max("product_daily_id").alias("current_id")
    )
    status = (
        when(isnull("key_now"), "retired")
        .when(col("key_now") == col("product_key"), "kept")
        .otherwise("reused")
    )
    prior_ids = (
        keys_by_daily_id(prior)
        .toDF("prior_id", "product_key")
        .join(current_keys.toDF("prior_id", "key_now"), "prior_id", "left")
    )
    hot_keys = HotKeys(prior, "product_key")
    mapped = join_lookup(
        prior_ids,
        current_ids,
        "product_key",
        "left",
        spread_by=["prior_id"],
        hot=hot_keys,
    )
    return mapped.select(
        "prior_id", "product_key", "current_id", status.alias("id_status")
    )
