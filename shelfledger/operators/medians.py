"""Exact medians computed without collecting all of a group's rows in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, log2, percentile

from shelfledger.operators.ranking import rows_through_current

_BANDS_PER_DOUBLING = 1024


def value_counts(
    df: DataFrame,
    keys: Sequence[Column | str],
    value_col: Column | str,
    *aggregates: Column,
) -> DataFrame:
    """Return one row per group and distinct value, with its count in ``rows``."""
    return df.groupBy(*keys, value_col).agg(count("*").alias("rows"), *aggregates)


def median_price(price_col: str) -> Column:
    """Aggregate the ``value_counts`` of a price to its exact median, as decimal(11,3).

    Valid prices are whole cents below 1000, so the aggregation buffer holds at most 99,999
    counters regardless of the input row count.
    """
    return percentile(price_col, 0.5, col("rows")).cast("decimal(11,3)")


def median_price_by(
    df: DataFrame, keys: Sequence[str], price_col: str, alias: str = "price"
) -> DataFrame:
    """Return one row per group with its exact median price in the column ``alias``."""
    return (
        value_counts(df, keys, price_col)
        .groupBy(*keys)
        .agg(median_price(price_col).alias(alias))
    )


def median_of_counts(
    df: DataFrame, keys: Sequence[str], value_col: str, alias: str
) -> DataFrame:
    """Compute exact medians from the ``value_counts`` of a positive double of any cardinality.

    Values are bucketed into narrow logarithmic bands. Cumulative band counts locate the one or
    two bands containing the middle ranks, and only those are sorted. ``df`` is read twice. Keys
    must not be null; null values are ignored.
    """
    banded = df.filter(col(value_col).isNotNull()).select(
        *keys,
        value_col,
        "rows",
        floor(log2(value_col) * _BANDS_PER_DOUBLING).alias("band"),
    )
    window = Window.partitionBy(*keys)
    # The rank range (through - rows, through] has a middle rank if its bounds enclose or equal half.
    half = col("total") / 2
    contains_median = (col("through") - col("rows") <= half) & (col("through") >= half)

    median_bands = (
        banded.groupBy(*keys, "band")
        .agg(F.sum("rows").alias("rows"))
        .withColumn(
            "through", F.sum("rows").over(rows_through_current(window.orderBy("band")))
        )
        .withColumn("total", F.sum("rows").over(window))
        .filter(contains_median)
        .select(*keys, "band", "total", (col("through") - col("rows")).alias("below"))
    )
    band_window = rows_through_current(
        Window.partitionBy(*keys, "band").orderBy(value_col)
    )
    return (
        banded.join(median_bands, [*keys, "band"])
        .withColumn("through", col("below") + F.sum("rows").over(band_window))
        .filter(contains_median)
        .groupBy(*keys)
        .agg(((F.min(value_col) + F.max(value_col)) / 2).alias(alias))
    )
