"""Frequency, size and timing of retailer price changes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    dayname,
    isnotnull,
    month,
    when,
    year,
)

from shelfledger.analytics.history import with_previous_observation
from shelfledger.analytics.indices import monthly_prices
from shelfledger.functions.times import month_start
from shelfledger.models.calendar import WEEKEND_DAYS
from shelfledger.operators.medians import median_of_counts, value_counts
from shelfledger.operators.ranking import top_n_by
from shelfledger.operators.rows import total
from shelfledger.sources.scratch import materialize

TOP_MOVERS = 10


def price_ratio(new_col: str, old_col: str) -> Column:
    """Return the ratio of two prices or medians as a double that sorts like the exact fraction.

    Both values are scaled to integer thousandths, which are exact as doubles below a million.
    Equal fractions therefore round to the same quotient, and unequal ones differ by enough to
    remain distinct after rounding.
    """
    return (col(new_col) * 1000).cast("long") / (col(old_col) * 1000).cast("long")


def compute_price_rigidity(daily_prices: DataFrame) -> DataFrame:
    """Count regular price increases and decreases, with median ratios, per retailer and month."""
    keys = ["vendor", "price_month"]
    ratio = col("ratio")
    price_pairs = (
        with_previous_observation(daily_prices.filter(~col("is_on_sale")))
        .filter(isnotnull("previous_price"))
        .withColumn("price_month", month_start("price_date"))
        .withColumn("ratio", price_ratio("price", "previous_price"))
    )
    ratio_counts = materialize(value_counts(price_pairs, keys, "ratio"))
    change_counts = ratio_counts.filter(ratio != 1).withColumn("rose", ratio > 1)
    medians = (
        median_of_counts(change_counts, [*keys, "rose"], "ratio", "median")
        .groupBy(*keys)
        .agg(
            F.max(when(col("rose"), col("median"))).alias("median_rise"),
            F.max(when(~col("rose"), col("median"))).alias("median_cut"),
        )
    )
    summary = ratio_counts.groupBy(*keys).agg(
        total("rows").alias("pairs"),
        total("rows", ratio > 1).alias("rises"),
        total("rows", ratio < 1).alias("cuts"),
        (total("rows", ratio != 1) / total("rows")).alias("change_share"),
    )
    return summary.join(medians, keys, "left")


def summarize_changes_by_weekday(daily_prices: DataFrame) -> DataFrame:
    """Count day-over-day price changes, sale starts and sale ends per retailer and weekday."""
    is_on_sale = col("is_on_sale")
    was_on_sale = col("was_on_sale")
    change_count = count_if(col("price") != col("previous_price"))
    day_name = dayname("price_date")
    return (
        with_previous_observation(daily_prices)
        .filter(datediff("price_date", "previous_date") == 1)
        .groupBy(
            "vendor",
            day_name.alias("day_name"),
            day_name.isin(*WEEKEND_DAYS).alias("is_weekend"),
        )
        .agg(
            count("*").alias("pairs"),
            change_count.alias("changes"),
            count_if(is_on_sale & ~was_on_sale).alias("sale_starts"),
            count_if(was_on_sale & ~is_on_sale).alias("sale_ends"),
            (change_count / count("*")).alias("change_share"),
        )
    )


def rank_year_on_year_movers(
    daily_prices: DataFrame, top_n: int = TOP_MOVERS
) -> DataFrame:
    """Rank the largest year-on-year regular price changes per retailer, month and direction."""
    month_number = year("price_month") * 12 + month("price_month")
    year_ago_window = (
        Window.partitionBy("product_key").orderBy(month_number).rangeBetween(-12, -12)
    )
    ratio = col("ratio")
    yoy_changes = (
        monthly_prices(daily_prices.filter(~col("is_on_sale")))
        .withColumn("year_ago_price", F.max("price").over(year_ago_window))
        .withColumn("ratio", price_ratio("price", "year_ago_price"))
        .filter(ratio != 1)
        .withColumn("direction", when(ratio > 1, "up").otherwise("down"))
    )
    keys = ["vendor", "price_month", "direction"]
    sort_key = when(ratio > 1, -ratio).otherwise(ratio)
    return top_n_by(
        yoy_changes, keys, [sort_key, "product_key"], top_n, "place"
    ).select(*keys, "place", "product_key", "year_ago_price", "price", "ratio")
