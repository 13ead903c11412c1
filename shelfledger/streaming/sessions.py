"""Sessionize the feed by observation timestamp to reconstruct scrape runs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    explode,
    expr,
    floor,
    hour,
    isnull,
    lit,
    make_dt_interval,
    minute,
    sequence,
    unix_date,
    when,
)

from shelfledger.functions.times import month_key, month_start
from shelfledger.models.facts import has_known_vendor
from shelfledger.models.products import ProductCatalog
from shelfledger.models.staging import (
    OBSERVATION_KEY,
    find_hot_daily_ids,
    get_observation_keys,
    parse_timestamped_prices,
)
from shelfledger.operators.lookup import join_lookup
from shelfledger.operators.partitioning import list_partitions
from shelfledger.operators.ranking import rows_before_current, number_runs
from shelfledger.sources.scratch import materialize, staging_folder
from shelfledger.sources.target import Draft
from shelfledger.streaming.memory import append_new_observations

SCRAPE_SESSIONS = "scrape_sessions"
SESSION_GAP_MINUTES = 30

_SESSION_FACTS = "scrape_session_facts"


def update_sessions(draft: Draft, batch: DataFrame, catalog: ProductCatalog) -> None:
    """Extend, merge and add each retailer's scrape sessions, allowing gaps of up to 30 minutes.

    Facts in the same 30-minute bucket always share a session. Sessions are therefore built from
    buckets, which limits a retailer's window partition to 48 rows per day regardless of the
    number of facts. Counts are recomputed only for sessions that contain new facts.
    """
    facts_df = catalog.with_products(
        get_observation_keys(batch), find_hot_daily_ids(batch)
    )
    facts_df = facts_df.filter(has_known_vendor()).select(
        *OBSERVATION_KEY, "vendor", "product_key"
    )
    new_facts_df = append_new_observations(
        draft, _SESSION_FACTS, facts_df, parse_timestamped_prices(batch)
    )
    new_buckets_df = (
        new_facts_df.groupBy("vendor", _time_bucket("observed_at"))
        .agg(
            F.min("observed_at").alias("session_start"),
            F.max("observed_at").alias("session_end"),
        )
        .select("vendor", "session_start", "session_end")
        .withColumns(
            {name: lit(None).cast("long") for name in ("observations", "products")}
        )
    )
    existing_df = draft.read(SCRAPE_SESSIONS, like=new_buckets_df)
    needs_recount = isnull("observations")
    with staging_folder(batch.sparkSession) as staging_dir:
        sessions_df = materialize(
            _merge_intervals(existing_df.union(new_buckets_df)), staging_dir
        )
        recounted_df = _compute_session_counts(draft, sessions_df.filter(needs_recount))
        draft.replace(
            SCRAPE_SESSIONS,
            sessions_df.filter(~needs_recount).unionByName(recounted_df),
        )


def _time_bucket(timestamp_col: str) -> Column:
    day_start_minutes = unix_date(col(timestamp_col).cast("date")).cast("long") * 1440
    return floor(
        (day_start_minutes + hour(timestamp_col) * 60 + minute(timestamp_col))
        / SESSION_GAP_MINUTES
    )


def _merge_intervals(intervals_df: DataFrame) -> DataFrame:
    """Merge intervals within the session gap, resetting the counts of merged sessions to null."""
    vendor_window = Window.partitionBy("vendor").orderBy(
        "session_start", "session_end", "observations"
    )
    gap = make_dt_interval(mins=lit(SESSION_GAP_MINUTES))
    is_within_gap = (
        col("session_start")
        <= F.max("session_end").over(rows_before_current(vendor_window)) + gap
    )
    is_single_interval = count("*") == 1
    return (
        number_runs(intervals_df, vendor_window, is_within_gap, "session")
        .groupBy("vendor", "session")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            when(is_single_interval, F.max("observations")).alias("observations"),
            when(is_single_interval, F.max("products")).alias("products"),
        )
        .drop("session")
    )


def _compute_session_counts(draft: Draft, sessions_df: DataFrame) -> DataFrame:
    session_cols = ["vendor", "session_start", "session_end"]
    session_months = sequence(
        month_start("session_start"),
        month_start("session_end"),
        expr("interval 1 month"),
    )
    months = list_partitions(
        sessions_df.select(explode(session_months).alias("month")), month_key("month")
    )
    buckets_df = sessions_df.select(
        *session_cols,
        explode(
            sequence(_time_bucket("session_start"), _time_bucket("session_end"))
        ).alias("slot"),
    )
    facts_df = draft.read(_SESSION_FACTS, months).withColumn(
        "slot", _time_bucket("observed_at")
    )
    return (
        join_lookup(facts_df, buckets_df, ["vendor", "slot"], spread_by=OBSERVATION_KEY)
        .groupBy(*session_cols)
        .agg(
            count("*").alias("observations"),
            count_distinct("product_key").alias("products"),
        )
    )
