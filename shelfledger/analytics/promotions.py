"""Promotion analytics: sale episodes, discount depth and inflated reference prices."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    desc,
    greatest,
    last,
    try_divide,
    unix_date,
    when,
)

from shelfledger.analytics.history import product_days, with_previous_observation
from shelfledger.functions.times import month_start
from shelfledger.operators.medians import median_of_counts, value_counts
from shelfledger.operators.ranking import rows_before_current, number_runs
from shelfledger.operators.rows import total
from shelfledger.sources.scratch import materialize

MAX_SALE_GAP_DAYS = 7
REFERENCE_PRICE_LOOKBACK_DAYS = 30


def find_sale_episodes(daily_prices: DataFrame) -> DataFrame:
    """Group consecutive on-sale observations at most a week apart into episodes.

    Each episode includes the regular price before and after it.
    """
    regular_price = last(when(~col("is_on_sale"), col("price")), ignorenulls=True)
    reverse_window = Window.partitionBy("product_key").orderBy(desc("price_date"))
    gap_days = datediff("price_date", "previous_date")
    same_sale = col("was_on_sale") & (gap_days <= MAX_SALE_GAP_DAYS)
    return (
        number_runs(
            with_previous_observation(daily_prices),
            product_days(),
            same_sale,
            "episode",
        )
        .withColumn(
            "price_before", regular_price.over(rows_before_current(product_days()))
        )
        .withColumn(
            "price_after", regular_price.over(rows_before_current(reverse_window))
        )
        .filter("is_on_sale")
        .groupBy("product_key", "episode", "vendor", "price_before", "price_after")
        .agg(
            F.min("price_date").alias("start_date"),
            F.max("price_date").alias("end_date"),
            count("*").alias("days_observed"),
            F.min("price").alias("lowest_price"),
        )
        .select(
            "product_key",
            "start_date",
            "vendor",
            "end_date",
            "days_observed",
            "lowest_price",
            "price_before",
            "price_after",
        )
    )


def summarize_discounts(valid_prices: DataFrame) -> DataFrame:
    """Compute mean and median discounts and count undiscounted sales per retailer and month."""
    keys = ["vendor", "price_month"]
    old = col("old_price")
    price = col("current_price")
    depth = col("depth")
    sale_prices = valid_prices.filter("is_on_sale").withColumns(
        {
            "price_month": month_start("observed_at"),
            "depth": when(
                old > price, (old - price).cast("double") / old.cast("double")
            ),
        }
    )
    counts = materialize(
        value_counts(sale_prices, keys, "depth", count(old).alias("parsed"))
    )
    discounted_count = total("rows", depth.isNotNull())
    summary = counts.groupBy(*keys).agg(
        total("rows").alias("sale_rows"),
        (total("rows") - total("parsed")).alias("unparsed"),
        (total("parsed") - discounted_count).alias("no_saving"),
        discounted_count.alias("discounted"),
        try_divide(F.sum(depth * col("rows")), discounted_count).alias("mean_depth"),
    )
    return summary.join(
        median_of_counts(counts, keys, "depth", "median_depth"), keys, "left"
    )


def find_inflated_discounts(daily_prices: DataFrame) -> DataFrame:
    """Return sales whose ``old_price`` exceeds every price charged in the preceding 30 days.

    The lookback window must include at least one non-sale day to provide a regular price baseline.
    """
    lookback_window = (
        Window.partitionBy("product_key")
        .orderBy(unix_date("price_date"))
        .rangeBetween(-REFERENCE_PRICE_LOOKBACK_DAYS, -1)
    )
    return (
        daily_prices.select(
            "product_key",
            "price_date",
            "vendor",
            "price",
            "old_price",
            F.max("high_price").over(lookback_window).alias("highest_charged"),
            count_if(~col("is_on_sale")).over(lookback_window).alias("regular_days"),
        )
        .filter(col("regular_days") >= 1)
        .filter(col("old_price") > greatest("price", "highest_charged"))
    )
