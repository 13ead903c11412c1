"""Entry points that run the streaming jobs on the deliveries and uploads stored in ``data_dir``.

Each job writes to ``target`` (a scratch directory by default) and returns its output table.
Rerunning a job with the same target resumes from its checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shelfledger.models.products import ProductCatalog
from shelfledger.models.staging import find_hot_daily_ids
from shelfledger.sources.inputs import read_input
from shelfledger.sources.target import Target
from shelfledger.streaming import alerts, facts, loads, monitors, sessions, weekly
from shelfledger.streaming.replay import replay_feed, get_replay_inbox, replay_uploads


def stream_staged_files(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load every arriving price file exactly once, and return the load history."""
    store = Target(spark, target)
    uploads_df = read_input(spark, data_dir, "staged_files")
    job = partial(
        loads.load_files,
        inbox=get_replay_inbox(store, loads.LOAD_HISTORY),
        register=uploads_df,
    )
    replay_uploads(uploads_df, store, loads.LOAD_HISTORY, job)
    return store.read(loads.LOAD_HISTORY)


def stream_high_water_append(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Build the raw price table, appending only each delivery's rows above the high-water mark."""
    store = Target(spark, target)
    feed_df = read_input(spark, data_dir, "price_feed")
    replay_feed(feed_df, store, loads.DELIVERED_PRICES, loads.append_deliveries)
    return store.read(loads.DELIVERED_PRICES)


def stream_fact_upsert(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Upsert the feed into the price fact table, merging late and duplicate rows."""
    facts_df = _replay_and_read_table(
        spark, data_dir, target, facts.FEED_FACTS, facts.upsert_facts
    )
    return facts_df.drop(*facts.WORKING_COLUMNS)


def stream_price_trends(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Maintain the monthly trends mart, updating past months when late rows arrive."""
    return _replay_and_read_table(
        spark, data_dir, target, facts.FEED_TRENDS, facts.update_trends
    )


def stream_cheapest_offers(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Track the retailer with the lowest last known price for each barcode."""
    return _replay_and_read_table(
        spark, data_dir, target, facts.CHEAPEST_OFFERS, facts.update_cheapest_offers
    )


def stream_price_drop_alerts(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Emit an alert whenever a delivery lowers a product's price by at least 10%."""
    return _replay_and_read_table(
        spark, data_dir, target, alerts.ALERTS_TABLE, alerts.alert_on_drops
    )


def stream_daily_coverage(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Count observations per retailer and scrape date, accepting rows up to three days late."""
    return _replay_and_read_table(
        spark, data_dir, target, monitors.DAILY_COVERAGE, monitors.count_coverage
    )


def stream_scrape_sessions(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Build each retailer's scrape sessions with time bounds and observation and product counts."""
    return _replay_and_read_table(
        spark, data_dir, target, sessions.SCRAPE_SESSIONS, sessions.update_sessions
    )


def stream_delivery_checks(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Report bad timestamps, null ids, non-plain prices, resends and match rate per delivery."""
    return _replay_and_read_table(
        spark, data_dir, target, monitors.DELIVERY_CHECKS, monitors.check_deliveries
    )


def stream_weekly_health(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Count rows, bad timestamps, non-plain prices and sales per retailer and delivery week."""
    store = Target(spark, target)
    feed_df = read_input(spark, data_dir, "price_feed")
    aggregate_weekly = partial(
        weekly.weekly_health,
        catalog=_load_catalog(spark, data_dir),
        hot_ids=find_hot_daily_ids(feed_df),
    )
    replay_feed(
        feed_df,
        store,
        weekly.WEEKLY_HEALTH,
        weekly.store_weeks,
        transform=aggregate_weekly,
    )
    return store.read(weekly.WEEKLY_HEALTH)


def _load_catalog(spark: SparkSession, data_dir: str) -> ProductCatalog:
    return ProductCatalog.from_raw(
        read_input(spark, data_dir, "raw_product")
    ).prepare_for_reuse()


def _replay_and_read_table(
    spark: SparkSession,
    data_dir: str,
    target: str | None,
    table: str,
    job: Callable[..., object],
) -> DataFrame:
    store = Target(spark, target)
    feed_df = read_input(spark, data_dir, "price_feed")
    replay_feed(
        feed_df, store, table, partial(job, catalog=_load_catalog(spark, data_dir))
    )
    return store.read(table)
