"""Cross-retailer price comparisons on products matched by barcode.

A barcode identifies one product per retailer. Joins on barcode therefore match at most one row per
retailer, regardless of how often the barcode is listed or scraped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    avg,
    col,
    collect_list,
    count,
    count_if,
    exp,
    explode,
    lag,
    log,
    min_by,
    struct,
    unix_date,
    when,
)

from shelfledger.functions.identity import is_real_barcode
from shelfledger.functions.times import month_start
from shelfledger.operators.fixed_effects import fit_level_effects
from shelfledger.operators.medians import median_price, value_counts
from shelfledger.operators.rows import total
from shelfledger.sources.scratch import materialize

FOLLOW_WINDOW_DAYS = 14

_BARCODE_MONTH_KEYS = ("upc_normalized", "price_month")


def barcode_month_prices(valid_prices: DataFrame) -> DataFrame:
    """Compute the median ``price`` per retailer for barcode-months with at least two retailers."""
    keys = [*_BARCODE_MONTH_KEYS, "vendor"]
    prices = _filter_real_barcodes(valid_prices).withColumn(
        "price_month", month_start("observed_at")
    )
    return (
        value_counts(prices, keys, "current_price")
        .repartition(*_BARCODE_MONTH_KEYS)
        .groupBy(*keys)
        .agg(median_price("current_price").alias("price"))
        .withColumn(
            "vendors", count("*").over(Window.partitionBy(*_BARCODE_MONTH_KEYS))
        )
        .filter(col("vendors") >= 2)
    )


def compute_barcode_spreads(valid_prices: DataFrame) -> DataFrame:
    """Return the cheapest and most expensive retailer and the spread per barcode and month."""
    return (
        barcode_month_prices(valid_prices)
        .groupBy(*_BARCODE_MONTH_KEYS, "vendors")
        .agg(
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
            (F.max("price") - F.min("price")).cast("decimal(11,3)").alias("spread"),
            min_by("vendor", struct("price", "vendor")).alias("cheapest_vendor"),
            min_by("vendor", struct(-col("price"), "vendor")).alias("dearest_vendor"),
        )
    )


def compute_price_levels(valid_prices: DataFrame) -> DataFrame:
    """Estimate each retailer's price level, controlling for assortment differences.

    Levels are normalized to a geometric mean of 100 within each ``vendor_set``, a connected
    component of retailers linked by shared barcodes.
    """
    panel = barcode_month_prices(valid_prices).withColumn("log_price", log("price"))
    return fit_level_effects(panel, _BARCODE_MONTH_KEYS, "vendor", "log_price").select(
        "vendor",
        "cells",
        (100 * exp("effect")).alias("price_level"),
        col("first_level").alias("vendor_set"),
    )


def compare_retailer_pairs(daily_prices: DataFrame) -> DataFrame:
    """Compare prices for each pair of retailers, matched on barcode and date.

    The result shows how often each retailer was cheaper, and the geometric mean price ratio.
    """
    keys = ["upc_normalized", "price_date"]
    offers = (
        _filter_real_barcodes(daily_prices)
        .select(*keys, "vendor", "price")
        .repartition(*keys)
    )
    offers_a, offers_b = (
        offers.toDF(*keys, f"vendor_{side}", f"price_{side}") for side in "ab"
    )
    price_a = col("price_a")
    price_b = col("price_b")
    barcode_stats = (
        offers_a.join(offers_b, keys)
        .filter(col("vendor_a") < col("vendor_b"))
        .groupBy("vendor_a", "vendor_b", "upc_normalized")
        .agg(
            count("*").alias("days"),
            count_if(price_a < price_b).alias("a_cheaper"),
            count_if(price_b < price_a).alias("b_cheaper"),
            count_if(price_a == price_b).alias("same_price"),
            F.sum(log(price_a) - log(price_b)).alias("log_ratio"),
        )
    )
    return barcode_stats.groupBy("vendor_a", "vendor_b").agg(
        total("days").alias("comparisons"),
        count("*").alias("barcodes"),
        *(total(name).alias(name) for name in ("a_cheaper", "b_cheaper", "same_price")),
        exp(F.sum("log_ratio") / total("days")).alias("price_ratio"),
    )


def compute_price_leadership(daily_prices: DataFrame) -> DataFrame:
    """Count regular price increases followed within 14 days, with mean lag, per retailer pair.

    Increase dates are first collected into one array per barcode and retailer, with at most one
    element per day.
    """
    keys = ["upc_normalized", "vendor"]
    window = Window.partitionBy(*keys).orderBy("price_date")
    regular_price = when(~col("is_on_sale"), col("price"))
    rise_day = when(
        regular_price > lag(regular_price).over(window), unix_date("price_date")
    )
    vendor_rises = materialize(
        _filter_real_barcodes(daily_prices)
        .withColumn("rise", rise_day)
        .groupBy(*keys)
        .agg(collect_list("rise").alias("rises"))
    )
    leader_rises = vendor_rises.select(
        "upc_normalized", col("vendor").alias("leader"), explode("rises").alias("day")
    )
    lag_days = array_min(F.filter("rises", lambda day: day > col("day"))) - col("day")
    return (
        leader_rises.join(
            vendor_rises.withColumnRenamed("vendor", "follower"), "upc_normalized"
        )
        .filter(col("leader") != col("follower"))
        .withColumn("wait", lag_days)
        .withColumn("lag", when(col("wait") <= FOLLOW_WINDOW_DAYS, col("wait")))
        .groupBy("leader", "follower")
        .agg(
            count("*").alias("leader_rises"),
            count("lag").alias("followed"),
            (count("lag") / count("*")).alias("follow_share"),
            avg("lag").alias("mean_lag_days"),
        )
    )


def _filter_real_barcodes(prices: DataFrame) -> DataFrame:
    return prices.filter(is_real_barcode(col("upc_normalized")))
