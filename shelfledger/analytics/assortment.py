"""Retailer assortment analytics: churn, availability and brands."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    lag,
    lit,
    lower,
    nvl,
    when,
)

from shelfledger.functions.times import month_start
from shelfledger.models.calendar import is_in_calendar
from shelfledger.models.facts import has_known_vendor
from shelfledger.models.products import identify_products
from shelfledger.operators.medians import median_price, value_counts

OUT_OF_STOCK = "out of stock"


def compute_assortment_churn(observations: DataFrame) -> DataFrame:
    """Count new, continued, returned and dropped products per retailer and month."""
    previous_month = add_months("price_month", -1)
    last_seen_month = col("seen_before")
    product_window = Window.partitionBy("product_key").orderBy("price_month")
    vendor_window = Window.partitionBy("vendor").orderBy("price_month")
    previous_month_count = when(
        lag("price_month").over(vendor_window) == previous_month,
        lag("products").over(vendor_window),
    ).otherwise(0)
    return (
        observations.filter(has_known_vendor() & is_in_calendar())
        .select(
            "vendor", "product_key", month_start("observed_at").alias("price_month")
        )
        .distinct()
        .withColumn("seen_before", lag("price_month").over(product_window))
        .groupBy("vendor", "price_month")
        .agg(
            count("*").alias("products"),
            count_if(last_seen_month.isNull()).alias("new_products"),
            count_if(last_seen_month == previous_month).alias("continued"),
            count_if(last_seen_month < previous_month).alias("returned"),
        )
        .withColumn("dropped", previous_month_count - col("continued"))
    )


def flag_out_of_stock(history: DataFrame) -> DataFrame:
    """Add ``is_out``, which is true when the status note marks the product as out of stock."""
    is_out_of_stock = lower("status_note").contains(OUT_OF_STOCK)
    return history.withColumn("is_out", nvl(is_out_of_stock, lit(False)))


def summarize_stockouts(flagged_observations: DataFrame) -> DataFrame:
    """Count product-days that were out of stock, on sale, or both, per retailer and month."""
    is_out_of_stock = col("is_out")
    is_on_sale = col("is_on_sale")
    return (
        flagged_observations.filter(has_known_vendor())
        .groupBy(
            "vendor", "product_key", col("observed_at").cast("date").alias("price_date")
        )
        .agg(
            bool_or(is_out_of_stock).alias("is_out"),
            bool_or(is_on_sale).alias("is_on_sale"),
        )
        .groupBy("vendor", month_start("price_date").alias("price_month"))
        .agg(
            count("*").alias("product_days"),
            count_if(is_out_of_stock).alias("out_days"),
            count_if(is_on_sale).alias("sale_days"),
            count_if(is_out_of_stock & is_on_sale).alias("sale_out_days"),
            (count_if(is_out_of_stock) / count("*")).alias("out_rate"),
        )
    )


def summarize_brands(daily_prices: DataFrame, listings: DataFrame) -> DataFrame:
    """Compute product and retailer counts, median price and share of days on sale per brand.

    ``exclusive_vendor`` is set for brands sold by a single retailer, such as store brands.
    """
    product_brands = (
        identify_products(listings.filter(isnotnull("brand")), keep=["brand"])
        .groupBy("product_key")
        .agg(F.min(lower("brand")).alias("brand"))
    )
    # Count each product only at its minimum price, so a sum gives the distinct product count.
    is_min_price = col("price") == F.min("price").over(
        Window.partitionBy("product_key")
    )
    price_counts = (
        value_counts(
            daily_prices,
            ["product_key", "vendor"],
            "price",
            count_if("is_on_sale").alias("sales"),
        )
        .withColumn("products", is_min_price.cast("long"))
        .join(product_brands, "product_key")
        .groupBy("brand", "vendor", "price")
        .agg(*(F.sum(name).alias(name) for name in ("products", "rows", "sales")))
    )
    return price_counts.groupBy("brand").agg(
        F.sum("products").alias("products"),
        count_distinct("vendor").alias("vendors"),
        when(F.min("vendor") == F.max("vendor"), F.min("vendor")).alias(
            "exclusive_vendor"
        ),
        F.sum("rows").alias("product_days"),
        median_price("price").alias("median_price"),
        (F.sum("sales") / F.sum("rows")).alias("sale_share"),
    )
