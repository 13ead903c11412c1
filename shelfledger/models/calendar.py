"""The calendar dimension."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    dayname,
    dayofmonth,
    lit,
    month,
    monthname,
    quarter,
    weekofyear,
    year,
)

from shelfledger.functions.times import date_key

COLLECTION_START = date(2024, 2, 1)
WEEKEND_DAYS = ("Sat", "Sun")


def is_in_calendar() -> Column:
    """Check whether ``observed_at`` is on or after the collection start date."""
    return col("observed_at").cast("date") >= COLLECTION_START


def get_latest_date(observations: DataFrame) -> date | None:
    """Return the date of the latest ``observed_at``, used as the default as-of date."""
    return observations.agg(F.max("observed_at").cast("date")).first()[0]


def build_date_spine(spark: SparkSession, start: date, end: date | None) -> DataFrame:
    """Return one ``full_date`` per day, inclusive; empty if ``end`` is None or before ``start``."""
    num_days = max(0, (end - start).days + 1) if end else 0
    return spark.range(0, num_days, numPartitions=1).select(
        date_add(lit(start), col("id").cast("int")).alias("full_date")
    )


def calendar_dimension(
    spark: SparkSession, as_of: date | None, start: date = COLLECTION_START
) -> DataFrame:
    """Build the calendar dimension from ``start`` through ``as_of``, with ISO week numbers."""
    day = col("full_date")
    return build_date_spine(spark, start, as_of).select(
        date_key(day).alias("date_key"),
        day,
        year(day).alias("year"),
        quarter(day).alias("quarter"),
        month(day).alias("month"),
        monthname(day).alias("month_name"),
        dayofmonth(day).alias("day_of_month"),
        dayname(day).alias("day_name"),
        weekofyear(day).alias("week_of_year"),
        dayname(day).isin(*WEEKEND_DAYS).alias("is_weekend"),
    )
