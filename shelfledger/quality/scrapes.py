"""Detect scraper and publisher anomalies: coverage gaps, price outliers and restated history."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    col,
    count,
    count_distinct,
    date_add,
    datediff,
    explode,
    isnotnull,
    lead,
    lit,
    nvl,
    percentile,
    sequence,
    when,
)

from shelfledger.functions.times import month_start, time_literal
from shelfledger.models.calendar import is_in_calendar
from shelfledger.models.facts import has_known_vendor
from shelfledger.models.products import UNKNOWN_KEY
from shelfledger.models.staging import get_latest_scrape_time
from shelfledger.models.star import StarSchema
from shelfledger.operators.lookup import join_lookup
from shelfledger.operators.medians import median_price, value_counts
from shelfledger.operators.ranking import share_of_group
from shelfledger.operators.rows import union_all
from shelfledger.sources.scratch import materialize

BASELINE_DAYS = 28
FRESHNESS_THRESHOLD_DAYS = 3
OUTLIER_FACTOR = 4
OUTLIER_MIN_ROWS = 5


def compute_format_distribution(observations: DataFrame) -> DataFrame:
    """Compute the share of each price format per retailer and month."""
    return (
        observations.groupBy(
            "vendor", month_start("observed_at").alias("price_month"), "price_format"
        )
        .agg(count("*").alias("observations"))
        .withColumn("share", share_of_group("observations", "vendor", "price_month"))
    )


def find_low_coverage_days(sightings: DataFrame) -> DataFrame:
    """Find days when a retailer has no products, or under half its trailing 28-day median."""
    day = col("price_date")
    daily_counts_df = (
        sightings.withColumn("price_date", col("observed_at").cast("date"))
        .filter(has_known_vendor() & is_in_calendar())
        .groupBy("vendor", "price_date")
        .agg(count_distinct("product_key").alias("products"))
    )
    vendor_window = Window.partitionBy("vendor").orderBy("price_date")
    days_to_next = nvl(datediff(lead(day).over(vendor_window), day), lit(1))
    gap_filled_df = (
        daily_counts_df.withColumn("days", days_to_next)
        .withColumn("later", explode(sequence(lit(0), col("days") - 1)))
        .select(
            "vendor",
            date_add(day, "later").alias("price_date"),
            when(col("later") == 0, col("products")).otherwise(0).alias("products"),
        )
    )
    rolling_median = percentile("products", 0.5).over(
        vendor_window.rowsBetween(-BASELINE_DAYS, -1)
    )
    return gap_filled_df.withColumn("usual_products", rolling_median).filter(
        (col("products") == 0) | (col("products") < col("usual_products") / 2)
    )


def compute_freshness(
    sightings: DataFrame, known_retailers: DataFrame, as_of: date | None = None
) -> DataFrame:
    """Compute the days from each retailer's last scrape to ``as_of``, ignoring later scrapes.

    Gap detection only looks between scrapes, so it misses retailers that have stopped reporting.
    The ``status`` is 'fresh', 'stale' if over three days behind, or 'missing' without any scrape.

    For monitoring, pass today's date to also detect an outage of all scrapers. The default is the
    snapshot's last active day, which is robust to outlier dates.
    """
    daily_counts_df = materialize(
        sightings.groupBy("vendor", col("observed_at").cast("date").alias("day")).agg(
            F.max("observed_at").alias("last_seen"), count("*").alias("scrapes")
        )
    )
    reference_date = lit(as_of or _get_last_active_day(daily_counts_df)).cast("date")
    history_df = daily_counts_df.filter(col("day") <= reference_date)
    last_seen_df = history_df.groupBy("vendor").agg(
        F.max("last_seen").alias("last_seen")
    )
    days_behind = datediff(reference_date, "last_seen")
    status = when(days_behind <= FRESHNESS_THRESHOLD_DAYS, "fresh").when(
        isnotnull("last_seen"), "stale"
    )
    return (
        last_seen_df.join(known_retailers, "vendor", "full")
        .filter(has_known_vendor())
        .select(
            "vendor",
            isnotnull("display_name").alias("is_expected"),
            "last_seen",
            days_behind.alias("days_behind"),
            status.otherwise("missing").alias("status"),
        )
    )


def _get_last_active_day(daily_counts_df: DataFrame) -> date | None:
    """Return the latest day with at least two scrapes and at least 10% of the daily average.

    Falls back to the latest day if none qualifies, or None if there is no data.
    """
    scrapes_by_day = dict(
        daily_counts_df.groupBy("day").agg(F.sum("scrapes")).collect()
    )
    min_scrapes = max(2, sum(scrapes_by_day.values()) / (10 * len(scrapes_by_day) or 1))
    active_days = [
        day for day, scrapes in scrapes_by_day.items() if scrapes >= min_scrapes
    ]
    return max(active_days or scrapes_by_day, default=None)


def find_price_outliers(valid_df: DataFrame) -> DataFrame:
    """Find prices over four times, or under a quarter of, the product's monthly median.

    Only product-months containing an outlier are joined back, so the lookup is usually small.
    """
    keys = ["product_key", "price_month"]
    prices_df = materialize(
        valid_df.select("product_key", "vendor", "observed_at", "current_price")
    )
    prices_df = prices_df.withColumn("price_month", month_start("observed_at"))

    def classify_outlier(price_column: str) -> Column:
        median = col("median_price")
        return when(col(price_column) > median * OUTLIER_FACTOR, "high").when(
            col(price_column) * OUTLIER_FACTOR < median, "low"
        )

    outlier_months_df = materialize(
        value_counts(prices_df, keys, "current_price")
        .groupBy(*keys)
        .agg(
            F.sum("rows").alias("rows"),
            median_price("current_price").alias("median_price"),
            F.min("current_price").alias("lowest"),
            F.max("current_price").alias("highest"),
        )
        .filter(col("rows") >= OUTLIER_MIN_ROWS)
        .filter(
            classify_outlier("lowest").isNotNull()
            | classify_outlier("highest").isNotNull()
        )
        .select(*keys, "median_price")
    )
    return (
        join_lookup(prices_df, outlier_months_df, keys, spread_by=["observed_at"])
        .withColumn("direction", classify_outlier("current_price"))
        .filter(isnotnull("direction"))
        .drop("price_month")
    )


def find_restated_observations(prior: StarSchema, current: StarSchema) -> DataFrame:
    """Find observations added, removed or repriced in the period covered by both snapshots.

    Snapshots are compared by product key because daily ids change between them.
    """
    high_water_mark = time_literal(get_latest_scrape_time(prior.raw.prices))
    is_prior = col("is_prior")
    price = col("current_price")
    combined_df = union_all(
        star.fact.withColumn("is_prior", lit(flag))
        for star, flag in ((prior, True), (current, False))
    )
    prior_price = F.min(when(is_prior, price))
    current_price = F.min(when(~is_prior, price))
    change_type = (
        when(~bool_or(is_prior), "added")
        .when(bool_and(is_prior), "removed")
        .when(~prior_price.eqNullSafe(current_price), "repriced")
    )
    return (
        combined_df.filter(
            (col("observed_at") <= high_water_mark)
            & (col("product_key") != UNKNOWN_KEY)
        )
        .groupBy("product_key", "observed_at")
        .agg(
            change_type.alias("difference"),
            prior_price.alias("prior_value"),
            current_price.alias("current_value"),
        )
        .filter(isnotnull("difference"))
    )
