"""Aggregate tables that dashboards and analyses query instead of the fact table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count_if, lit, struct, when

from shelfledger.functions.times import month_start
from shelfledger.models.calendar import is_in_calendar
from shelfledger.models.facts import has_known_vendor, has_usable_price
from shelfledger.operators.lookup import fits_broadcast
from shelfledger.operators.medians import median_price, value_counts
from shelfledger.operators.rows import total
from shelfledger.operators.skew import HotKeys

TREND_KEY = ("vendor", "price_month")
DAILY_AGG_COLUMNS = ("low_price", "high_price", "observations")


def mean_price(price_col: str) -> Column:
    """Aggregate ``value_counts`` output into a weighted mean price, summing exact decimals."""
    weight = when(col(price_col).isNotNull(), col("rows"))
    return F.sum(col(price_col) * weight).cast("double") / F.sum(weight)


def compute_price_trends(valid_prices: DataFrame) -> DataFrame:
    """Compute the price median, mean and range and the percent on sale per retailer and month."""
    return trends_from_counts(count_monthly_prices(valid_prices))


def trends_from_fact(fact: DataFrame, dimension: DataFrame) -> DataFrame:
    """Compute trends from a stored fact table, pre-aggregating before joining a large dimension."""
    usable_prices = fact.filter(has_usable_price())
    vendors = dimension.filter(has_known_vendor()).select("product_key", "vendor")
    if fits_broadcast(vendors):
        return compute_price_trends(
            usable_prices.join(broadcast(vendors), "product_key")
        )
    product_counts = count_monthly_prices(usable_prices, "product_key")
    partial_counts = HotKeys(fact, "product_key").join(
        product_counts, vendors, "inner", ["current_price"]
    )
    return trends_from_counts(merge_price_counts(partial_counts))


def count_monthly_prices(
    valid_prices: DataFrame, group_col: str = "vendor"
) -> DataFrame:
    """Count all ``rows`` and on-sale rows (``sales``) per ``group_col``, month and price.

    Grouping by price distributes even the largest retailer across many tasks. Unlike medians,
    the counts can also be added and subtracted.
    """
    monthly = valid_prices.withColumn(
        "price_month", month_start("observed_at").cast("timestamp_ntz")
    )
    on_sale_count = count_if("is_on_sale").alias("sales")
    return value_counts(
        monthly, [group_col, "price_month"], "current_price", on_sale_count
    )


def merge_price_counts(partial_counts: DataFrame) -> DataFrame:
    """Sum partial ``count_monthly_prices`` results, keeping prices with a positive net count."""
    return (
        partial_counts.groupBy(*TREND_KEY, "current_price")
        .agg(F.sum("rows").alias("rows"), F.sum("sales").alias("sales"))
        .filter(col("rows") > 0)
    )


def trends_from_counts(counts: DataFrame) -> DataFrame:
    """Compute price trends from the output of ``count_monthly_prices``."""
    pct_on_sale = F.sum("sales").cast("decimal(20,0)") * 100 / F.sum("rows")
    return counts.groupBy(*TREND_KEY).agg(
        F.sum("rows").alias("observations"),
        median_price("current_price").cast("double").alias("median_price"),
        mean_price("current_price").alias("avg_price"),
        F.min("current_price").alias("min_price"),
        F.max("current_price").alias("max_price"),
        F.sum("sales").alias("on_sale_count"),
        F.round(pct_on_sale, 1).cast("double").alias("pct_on_sale"),
    )


def compute_closing_prices(
    history: DataFrame, listing_keys: Sequence[str]
) -> DataFrame:
    """Compute the closing usable price and ``DAILY_AGG_COLUMNS`` per listing and ``price_date``."""
    price = col("current_price")
    observations = history.filter(has_usable_price()).withColumns(
        {"low_price": price, "high_price": price, "observations": lit(1)}
    )
    return _aggregate_daily_prices(observations, listing_keys)


def build_daily_snapshot(
    closing_prices: DataFrame, num_partitions: int, is_skewed: bool = False
) -> DataFrame:
    """Roll up valid ``compute_closing_prices`` rows to each product's daily close, low and high.

    Analyses use this grain so that frequently scraped products do not dominate. It also limits
    each product to one row per calendar day, which makes per-product windows safe.
    The output is partitioned by product and sorted by date, so they need no shuffle or sort.
    Set ``is_skewed`` if a product has many listings, to pre-aggregate by day before repartitioning.

    The closing row is the day's latest. Ties are broken by lowest price, then on-sale rows first,
    then lowest old price.
    """

    def aggregate_by_day(df: DataFrame) -> DataFrame:
        dated = df.withColumn("price_date", col("observed_at").cast("date"))
        return _aggregate_daily_prices(
            dated, ["product_key"], ["vendor", "upc_normalized"]
        )

    prices = closing_prices.filter(is_in_calendar())
    daily = aggregate_by_day(
        (aggregate_by_day(prices) if is_skewed else prices).repartition(
            num_partitions, "product_key"
        )
    )
    return daily.drop("observed_at").withColumnRenamed("current_price", "price")


def _aggregate_daily_prices(
    df: DataFrame, keys: Sequence[str], attribute_cols: Sequence[str] = ()
) -> DataFrame:
    """Aggregate prices per key and day. ``attribute_cols`` must depend only on the key."""
    closing_row = F.max(
        struct(
            "observed_at",
            (-col("current_price")).alias("cheapness"),
            "is_on_sale",
            (-col("old_price")).alias("old_cheapness"),
        )
    )
    return df.groupBy(*keys, "price_date").agg(
        *(F.min(name).alias(name) for name in attribute_cols),
        closing_row["observed_at"].alias("observed_at"),
        (-closing_row["cheapness"]).alias("current_price"),
        (-closing_row["old_cheapness"]).alias("old_price"),
        closing_row["is_on_sale"].alias("is_on_sale"),
        F.min("low_price").alias("low_price"),
        F.max("high_price").alias("high_price"),
        total("observations").alias("observations"),
    )
