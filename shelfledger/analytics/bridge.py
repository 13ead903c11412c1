"""Decompose the month-over-month change in a retailer's average price.

An average of scraped prices also changes with product exits, entries and scrape frequency. The
bridge isolates these effects with a sequence of five means, changing one factor at a time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, col, count_if, explode, lit, struct, when

from shelfledger.functions.times import month_start


def compute_price_bridge(valid_prices: DataFrame) -> DataFrame:
    """Compute the average price bridge per retailer and pair of consecutive months with prices.

    Starting from ``avg_before``, removing exited products gives ``after_exits``, applying current
    prices gives ``after_repricing``, applying the current scrape mix gives ``after_mix``, and
    adding new products gives ``avg_price``. The three intermediate values are null if no product
    appears in both months.
    """
    grouped = valid_prices.groupBy(
        "vendor", "product_key", month_start("observed_at").alias("month")
    )
    totals = struct(F.count("*").alias("rows"), F.sum("current_price").alias("total"))
    month_offset = col("shift")
    month_pairs = (
        grouped.agg(totals.alias("sums"))
        .withColumn("shift", explode(lit([0, 1])))
        .groupBy(
            "vendor",
            "product_key",
            add_months("month", month_offset).alias("price_month"),
        )
        .agg(
            F.max(when(month_offset == 1, col("sums"))).alias("before"),
            F.max(when(month_offset == 0, col("sums"))).alias("now"),
        )
    )
    previous, current = col("before"), col("now")
    in_both_months = previous.isNotNull() & current.isNotNull()

    def mean_if(total: Column, count: Column, condition: Column) -> Column:
        return F.sum(when(condition, total)).cast("double") / F.sum(
            when(condition, count)
        )

    repriced_total = previous.rows * current.total.cast("double") / current.rows
    return (
        month_pairs.groupBy("vendor", "price_month")
        .agg(
            count_if(in_both_months).alias("kept_products"),
            mean_if(previous.total, previous.rows, lit(True)).alias("avg_before"),
            mean_if(previous.total, previous.rows, in_both_months).alias("after_exits"),
            mean_if(repriced_total, previous.rows, in_both_months).alias(
                "after_repricing"
            ),
            mean_if(current.total, current.rows, in_both_months).alias("after_mix"),
            mean_if(current.total, current.rows, lit(True)).alias("avg_price"),
        )
        .dropna(subset=["avg_before", "avg_price"])
    )
