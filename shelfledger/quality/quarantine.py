"""Quarantine of rows dropped in staging, and row count reconciliation for raw prices."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    spark_partition_id,
    when,
    xxhash64,
)

from shelfledger.models.facts import PRICE_CAP, has_known_vendor
from shelfledger.models.products import UNKNOWN_KEY
from shelfledger.models.staging import (
    OBSERVATION_KEY,
    DEDUP_ORDER,
    classify_prices,
    find_hot_daily_ids,
    is_valid_listing,
    deduplicate_prices,
    observation,
    parse_timestamped_prices,
    parse_raw_prices,
)
from shelfledger.models.star import StarSchema
from shelfledger.operators.lookup import join_lookup, fits_broadcast
from shelfledger.operators.ranking import nulls_last_key
from shelfledger.operators.rows import repeat_rows, total
from shelfledger.sources.scratch import materialize

_TEXT_COLUMNS = (
    "current_price_raw",
    "old_price_raw",
    "price_per_unit_raw",
    "status_note",
)


def find_dropped_listings(raw_product: DataFrame) -> DataFrame:
    """Return the raw product rows dropped during cleaning, with a ``reason`` column."""
    reason = (
        when(isnull("id"), "null_id")
        .when(isnull("vendor"), "null_vendor")
        .when(col("vendor").contains("://"), "url_in_vendor")
        .otherwise("time_in_vendor")
    )
    return raw_product.filter(~is_valid_listing()).withColumn("reason", reason)


def find_dropped_prices(raw_price: DataFrame) -> DataFrame:
    """Return price rows dropped for invalid timestamps or as duplicates, with the retained price.

    Ranking every row of a heavily duplicated observation would overload one task. Instead,
    identical rows are aggregated into a count, which is decremented for the retained row.
    """
    candidates_df = materialize(_find_quarantine_candidates(raw_price))
    sort_key = nulls_last_key(DEDUP_ORDER)
    has_invalid_time = isnull("observed_at")
    retained_df = deduplicate_prices(candidates_df.filter(~has_invalid_time)).select(
        "observation", sort_key.alias("winner")
    )
    dropped_df = join_lookup(
        candidates_df, retained_df, "observation", "left", spread_by=_TEXT_COLUMNS
    ).select(
        "product_daily_id",
        "observed_at",
        *_TEXT_COLUMNS,
        when(has_invalid_time, "bad_time").otherwise("duplicate").alias("reason"),
        "bad_nowtime",
        col("winner.current_price").alias("kept_price"),
        (col("rows") - sort_key.eqNullSafe(col("winner")).cast("int")).alias("copies"),
    )
    return repeat_rows(dropped_df, "copies")


def _find_quarantine_candidates(raw_price: DataFrame) -> DataFrame:
    """Classify distinct rows with a duplicate key or no timestamp, with their count in ``rows``.

    The join uses hashed observation keys so that far more of them fit in a broadcast. Collisions
    are harmless: a row included by one is retained as the only row of its own observation.
    """
    key = observation().alias("observation")
    has_invalid_time = isnull("observed_at")
    key_hash = xxhash64(*OBSERVATION_KEY).alias("fingerprint")
    keys_df = parse_timestamped_prices(raw_price).select(
        *OBSERVATION_KEY, lit(1).alias("rows")
    )
    counts_df = find_hot_daily_ids(raw_price).add_up(keys_df, "rows")
    duplicate_hashes_df = materialize(
        counts_df.filter(col("rows") > 1).select(key_hash).distinct()
    )
    lookup_df = duplicate_hashes_df.withColumn("is_contested", lit(True))
    can_broadcast = fits_broadcast(duplicate_hashes_df)
    # Exact duplicates match on every column, so salt the join with the input partition id.
    partition_id = spark_partition_id().alias("split")
    parsed_df = parse_raw_prices(raw_price, keep=["nowtime"]).select(
        "*",
        key_hash,
        partition_id,
        when(has_invalid_time, col("nowtime")).alias("bad_nowtime"),
    )
    return classify_prices(
        join_lookup(
            parsed_df,
            lookup_df,
            "fingerprint",
            "left",
            spread_by=["split"],
            small=can_broadcast,
        )
        .filter(has_invalid_time | col("is_contested"))
        .groupBy(*OBSERVATION_KEY, *_TEXT_COLUMNS, "bad_nowtime")
        .agg(count("*").alias("rows"))
        .select("*", key)
    )


def reconcile_rows(star: StarSchema) -> DataFrame:
    """Return a single-row reconciliation of row counts from raw prices to the mart."""
    price = col("current_price")
    has_timestamp = isnotnull("observed_at")
    observations = (
        classify_prices(parse_raw_prices(star.raw.prices))
        .groupBy(*OBSERVATION_KEY)
        .agg(count("*").alias("rows"), F.min(price).alias("current_price"))
    )
    # Order matters: each fact row is counted under the first matching condition.
    outcome_conditions = {
        "orphans": col("product_key") == UNKNOWN_KEY,
        "unknown_vendor": ~has_known_vendor(),
        "not_plain": price.isNull(),
        "not_positive": price <= 0,
        "over_cap": price >= PRICE_CAP,
        "mart_observations": lit(True),
    }
    outcome = coalesce(
        *(
            when(has_timestamp & condition, name)
            for name, condition in outcome_conditions.items()
        )
    )
    return (
        star.with_products(observations)
        .withColumn("fate", outcome)
        .agg(
            total("rows").alias("raw_rows"),
            total("rows", ~has_timestamp).alias("bad_time"),
            total(col("rows") - 1, has_timestamp).alias("duplicates"),
            count_if(has_timestamp).alias("fact_rows"),
            *(count_if(col("fate") == name).alias(name) for name in outcome_conditions),
        )
    )
