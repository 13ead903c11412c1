"""Matched-product inflation indices that control for assortment changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    exp,
    first,
    lag,
    lit,
    log,
    nvl,
    try_divide,
    unix_date,
    when,
)

from shelfledger.functions.times import month_start
from shelfledger.operators.fixed_effects import fit_level_effects
from shelfledger.operators.medians import median_price_by
from shelfledger.operators.ranking import rows_through_current
from shelfledger.operators.rows import total


def monthly_prices(daily_prices: DataFrame, per: str = "vendor") -> DataFrame:
    """Compute each product's median ``price`` per month.

    No shuffle is needed if the input is already partitioned by product.
    """
    prices_with_month = daily_prices.withColumn(
        "price_month", month_start("price_date")
    )
    return median_price_by(
        prices_with_month, ["product_key", "price_month", per], "price"
    )


def compute_chained_index(daily_prices: DataFrame, per: str = "vendor") -> DataFrame:
    """Compute a chained Jevons index by retailer, or by the product attribute named in ``per``.

    The index is 100 in the first month. A month's ``link`` is the geometric mean price ratio of
    the products that were also priced in the series' previous month.
    """
    product_window = Window.partitionBy("product_key").orderBy("price_month")
    series_window = Window.partitionBy(per).orderBy(unix_date("price_month"))
    log_ratios = (
        monthly_prices(daily_prices, per)
        .withColumn("from_month", lag("price_month").over(product_window))
        .withColumn("step", log("price") - log(lag("price").over(product_window)))
        .groupBy(per, "price_month", "from_month")
        .agg(count("*").alias("products"), F.sum("step").alias("step"))
    )
    prior_months_window = series_window.rangeBetween(Window.unboundedPreceding, -1)
    matched = col("from_month") == col("series_month_before")
    mean_log_ratio = try_divide(
        F.sum(when(matched, col("step"))), total("products", matched)
    )
    return (
        log_ratios.withColumn(
            "series_month_before", F.max("price_month").over(prior_months_window)
        )
        .groupBy(per, "price_month")
        .agg(
            total("products", matched).alias("matched_products"),
            nvl(mean_log_ratio, lit(0.0)).alias("step"),
        )
        .withColumn("link", exp("step"))
        .withColumn(
            "price_index",
            100 * exp(F.sum("step").over(rows_through_current(series_window))),
        )
        .drop("step")
    )


def compute_time_product_dummy_index(daily_prices: DataFrame) -> DataFrame:
    """Compute a time-product-dummy index per retailer.

    All months are fitted jointly, which avoids chain drift. The index is null for months that are
    not connected to the retailer's first month through a chain of shared products.
    """
    panel = monthly_prices(daily_prices).withColumn("log_price", log("price"))
    effects = fit_level_effects(
        panel, ["product_key"], "price_month", "log_price", ["vendor"]
    )
    vendor_window = Window.partitionBy("vendor").orderBy("price_month")
    is_connected = col("first_level") == first("price_month").over(vendor_window)
    price_index = 100 * exp(col("effect") - first("effect").over(vendor_window))
    return effects.select(
        "vendor",
        "price_month",
        col("cells").alias("products"),
        when(is_connected, price_index).alias("price_index"),
    )
