"""Referential integrity between prices and products: orphans, duplicate ids and snapshot drift.

In this module, ``observations`` is the cleaned price history, or just its ids and timestamps.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    isnull,
    lit,
    trim,
    try_divide,
    when,
)

from shelfledger.functions.times import month_start, time_literal
from shelfledger.models.products import UNKNOWN_KEY, ProductCatalog, keys_by_daily_id
from shelfledger.models.staging import (
    is_valid_listing,
    get_latest_scrape_time,
    get_observation_keys,
    filter_scraped_after,
    parse_timestamped_prices,
)
from shelfledger.operators.rows import total, union_all
from shelfledger.sources.inputs import RawSnapshot


def compute_match_rates(fact_df: DataFrame, *group_by: Column | str) -> DataFrame:
    """Compute the share of fact rows that match a known product, overall or per group."""
    matched_count = count_if(col("product_key") != UNKNOWN_KEY)
    return fact_df.groupBy(*group_by).agg(
        count("*").alias("observations"),
        matched_count.alias("matched"),
        try_divide(matched_count, count("*")).alias("match_rate"),
    )


def find_duplicate_ids(listings_df: DataFrame, observations: DataFrame) -> DataFrame:
    """Find duplicate listing ids and count the extra fact rows that join fan-out would add."""
    duplicates_df = (
        listings_df.groupBy("product_daily_id")
        .agg(
            count("*").alias("listing_rows"),
            count_distinct("product_key").alias("product_keys"),
        )
        .filter(col("listing_rows") > 1)
    )
    counts_df = observations.groupBy("product_daily_id").agg(
        count("*").alias("observations")
    )
    return (
        duplicates_df.join(counts_df, "product_daily_id", "left")
        .fillna({"observations": 0})
        .withColumn("extra_fact_rows", col("observations") * (col("listing_rows") - 1))
    )


def find_orphan_ids(raw_product: DataFrame, observations: DataFrame) -> DataFrame:
    """Find ids with prices but no valid listing. ``cause`` is 'quarantined' or 'unlisted'."""
    observed_ids_df = (
        observations.filter(isnotnull("product_daily_id"))
        .groupBy("product_daily_id")
        .agg(
            count("*").alias("observations"),
            F.min("observed_at").alias("first_seen"),
            F.max("observed_at").alias("last_seen"),
        )
    )
    listed_ids_df = raw_product.groupBy(trim("id").alias("product_daily_id")).agg(
        bool_or(is_valid_listing()).alias("intact")
    )
    return (
        observed_ids_df.join(listed_ids_df, "product_daily_id", "left")
        .filter(~col("intact").eqNullSafe(True))
        .withColumn(
            "cause", when(isnull("intact"), "unlisted").otherwise("quarantined")
        )
        .drop("intact")
    )


def measure_append_drift(prior: RawSnapshot, current: RawSnapshot) -> DataFrame:
    """Measure the monthly referential drift that a high-water-mark load would cause.

    Such a load keeps the prior prices but overwrites the product file. Among stored observations,
    ``lost`` counts those that no longer match a product and ``mismatched`` those matching another.
    """
    incoming_df = get_observation_keys(
        filter_scraped_after(current.prices, get_latest_scrape_time(prior.prices))
    )
    stored_df = get_observation_keys(prior.prices).withColumn("was_stored", lit(True))

    def build_key_lookup(snapshot: RawSnapshot, key_column: str) -> DataFrame:
        listings_df = ProductCatalog.from_raw(snapshot.products).identified
        return keys_by_daily_id(listings_df).withColumnRenamed(
            "product_key", key_column
        )

    current_key = col("key_now")
    prior_key = when(col("was_stored"), col("key_then"))
    matched_count = total("rows", current_key.isNotNull())
    return (
        union_all([stored_df, incoming_df])
        .groupBy(
            "product_daily_id",
            month_start("observed_at").alias("price_month"),
            "was_stored",
        )
        .agg(count("*").alias("rows"))
        .join(build_key_lookup(current, "key_now"), "product_daily_id", "left")
        .join(build_key_lookup(prior, "key_then"), "product_daily_id", "left")
        .groupBy("price_month")
        .agg(
            total("rows").alias("observations"),
            matched_count.alias("matched"),
            (matched_count / total("rows")).alias("match_rate"),
            total("rows", prior_key.isNotNull() & current_key.isNull()).alias("lost"),
            total("rows", prior_key != current_key).alias("mismatched"),
        )
    )


def find_rows_missed_by_append(stored_df: DataFrame, source_df: DataFrame) -> DataFrame:
    """Find days up to the high-water mark where source and stored row counts differ."""
    high_water_mark = time_literal(get_latest_scrape_time(stored_df))
    is_stored = col("is_stored")
    timestamps_df = union_all(
        parse_timestamped_prices(df).select("observed_at", lit(flag).alias("is_stored"))
        for df, flag in ((stored_df, True), (source_df, False))
    )
    return (
        timestamps_df.filter(col("observed_at") <= high_water_mark)
        .groupBy(col("observed_at").cast("date").alias("price_date"))
        .agg(
            count_if(is_stored).alias("stored_rows"),
            count_if(~is_stored).alias("source_rows"),
        )
        .withColumn("missed_rows", col("source_rows") - col("stored_rows"))
        .filter(col("missed_rows") != 0)
    )
