"""Entry points that run the load and build jobs on the input tables in ``data_dir``.

Each job writes to ``target`` (a new scratch directory by default) and returns a report or the
stored data. Jobs that update existing tables seed their initial state first.
"""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, nvl, when

from shelfledger.functions.times import month_key
from shelfledger.models import versions
from shelfledger.models.calendar import COLLECTION_START
from shelfledger.models.marts import TREND_KEY
from shelfledger.models.products import ProductCatalog
from shelfledger.models.star import StarSchema
from shelfledger.models.stored import DIMENSION, FACT, HISTORY, MART
from shelfledger.operators.rows import create_report_df, union_all
from shelfledger.plans import merges, product_history, raw_loads
from shelfledger.plans.build import build, build_with_quality_gates
from shelfledger.plans.candidate import get_named_target, evaluate_candidate
from shelfledger.plans.concurrency import run_concurrently
from shelfledger.plans.daily import run_daily
from shelfledger.plans.ingest import ingest_archives
from shelfledger.plans.publish import publish_results
from shelfledger.plans.reclaim import reclaim_storage, count_rows_on_disk
from shelfledger.quality.checks import find_failing_values
from shelfledger.quality.suite import (
    STAR_SCHEMA_CHECKS,
    check_target,
    make_suite_reader,
)
from shelfledger.sources.inputs import (
    RawSnapshot,
    current_snapshot,
    prior_snapshot,
    read_input,
)
from shelfledger.sources.scratch import materialize, create_scratch_folder
from shelfledger.sources.target import Target


def ingest_snapshots(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load each source's changed archives and return the outcome of each fetch."""
    report = ingest_archives(
        Target(spark, target), read_input(spark, data_dir, "source_archives")
    )
    return report.fetches.drop("fetched_at", "run")


def ingest_archives_incremental(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Append new prices from each source's changed archives and return per-fetch load metrics."""
    archives = read_input(spark, data_dir, "source_archives")
    report = ingest_archives(Target(spark, target), archives, incremental=True)
    count_cols = ("added_rows", "dropped_rows", "product_rows", "price_rows")
    return report.fetches.select(
        "archive_id", "source_id", "action", *count_cols, "mark"
    )


def ingest_incremental(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Append the current snapshot to the prior one and return the raw price table."""
    store = Target(spark, target)
    raw_loads.replace_snapshot(store, prior_snapshot(spark, data_dir))
    base_version = store.latest().number
    raw_loads.append_past_mark(store, current_snapshot(spark, data_dir))
    return store.latest().read_marking_new(raw_loads.RAW_PRICE, since=base_version)


def publish_snapshot(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Try to publish the prior snapshot, a mix of both and the current one; report each outcome."""
    store = Target(spark, target)
    prior = prior_snapshot(spark, data_dir)
    current = current_snapshot(spark, data_dir)
    mixed = RawSnapshot(current.products, prior.prices)
    rows = []
    for name, snapshot in {"prior": prior, "mixed": mixed, "current": current}.items():
        outcome = raw_loads.publish_if_consistent(store, snapshot)
        rows.append((name, outcome.match_rate, outcome.published, *outcome.live))
    return create_report_df(
        spark,
        rows,
        "candidate string, match_rate double, published boolean,"
        " live_product_rows bigint, live_price_rows bigint",
    )


def build_star_schema(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    as_of: date | None = None,
    models: Collection[str] | None = None,
) -> DataFrame:
    """Build the models and return their row counts."""
    raw = current_snapshot(spark, data_dir)
    return build(Target(spark, target), raw, as_of=as_of, models=models).models_frame(
        spark
    )


def check_star_schema(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Build the models and return each check's failure count and status."""
    store = _build_checked_models(spark, data_dir, target)
    return check_target(store, read_input(spark, data_dir, "known_retailers")).to_frame(
        spark
    )


def failed_check_values(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Build the models and return the values that caused check failures or warnings."""
    store = _build_checked_models(spark, data_dir, target)
    reader = make_suite_reader(
        store.latest(), read_input(spark, data_dir, "known_retailers")
    )
    return find_failing_values(STAR_SCHEMA_CHECKS, reader)


def build_gated(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Build the prior and current snapshots with quality gates and return each node's result."""
    warehouse = warehouse or create_scratch_folder(spark)
    retailers = read_input(spark, data_dir, "known_retailers")
    loaders = {"prior": prior_snapshot, "current": current_snapshot}

    def build_snapshot(name: str) -> DataFrame:
        target = get_named_target(spark, warehouse, name)
        report = build_with_quality_gates(
            target, loaders[name](spark, data_dir), retailers
        )
        return report.nodes_frame(spark).select(lit(name).alias("snapshot"), "*")

    return union_all(run_concurrently(spark, build_snapshot, loaders))


def build_isolated_target(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Compare production, built from the prior snapshot, with a candidate from the current one."""
    warehouse = warehouse or create_scratch_folder(spark)
    production = get_named_target(spark, warehouse)
    build(production, prior_snapshot(spark, data_dir))
    _, differences = evaluate_candidate(
        production,
        get_named_target(spark, warehouse, "candidate"),
        current_snapshot(spark, data_dir),
        read_input(spark, data_dir, "known_retailers"),
    )
    return differences


def daily_refresh(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Run the daily pipeline for the latest fetch date and return the monthly mart."""
    store = Target(spark, target)
    archives = read_input(spark, data_dir, "source_archives")
    run_date = (
        archives.agg(F.max("fetched_at").cast("date")).first()[0] or COLLECTION_START
    )
    run_daily(store, archives, read_input(spark, data_dir, "known_retailers"), run_date)
    return store.read(MART).orderBy(*TREND_KEY)


def upsert_dim_products(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Upsert the current products into the prior snapshot's dimension and return the result."""
    store = Target(spark, target)
    prior, current = (
        ProductCatalog.from_raw(read_input(spark, data_dir, table)).dimension
        for table in ("prior_product", "raw_product")
    )
    store.replace(DIMENSION, prior)
    with store.change() as draft:
        actions = merges.upsert_dimension(draft, current)
    return store.read(DIMENSION).join(actions, "product_key")


def append_facts_stable_keys(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Append the current snapshot's newer facts to the prior fact table and return the result."""
    store = Target(spark, target)
    merges.append_facts(store, prior_snapshot(spark, data_dir))
    base_version = store.latest().number
    merges.append_facts(store, current_snapshot(spark, data_dir))
    return store.latest().read_marking_new(FACT, since=base_version)


def merge_price_feed(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Merge the feed into the cleaned price history and return each observation's merge action."""
    store = Target(spark, target)
    build(store, current_snapshot(spark, data_dir), models=[HISTORY])
    return merges.merge_feed(store, read_input(spark, data_dir, "price_feed"))


def refresh_touched_months(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Rebuild the months affected by the feed and return the monthly mart."""
    store = Target(spark, target)
    build(store, current_snapshot(spark, data_dir))
    months = merges.refresh_months(store, read_input(spark, data_dir, "price_feed"))
    mart = store.read(MART)
    return mart.withColumn("refreshed", month_key("price_month").isin(months))


def reclaim_replaced_storage(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Build, rebuild and refresh a target, delete superseded files, and count the rows on disk."""
    store = Target(spark, target)
    runs = (
        lambda: build(store, prior_snapshot(spark, data_dir)),
        lambda: build(store, current_snapshot(spark, data_dir)),
        lambda: merges.refresh_months(store, read_input(spark, data_dir, "price_feed")),
    )
    written_paths: dict[tuple[str, int], set[str]] = {}
    for run_id, run in enumerate(runs, 1):
        run()
        for model in (FACT, MART):
            written_paths[model, run_id] = set(store.latest().paths(model)).difference(
                *written_paths.values()
            )

    def count_rows_by_run(count_col: str) -> DataFrame:
        return union_all(
            count_rows_on_disk(store, model, paths)
            .select(lit(model), lit(run_id), "*")
            .toDF(*join_keys, count_col)
            for (model, run_id), paths in written_paths.items()
        )

    join_keys = ["model", "run", "price_month"]
    written_counts = materialize(count_rows_by_run("written_rows"))
    reclaim_storage(store)
    stored_rows = nvl("stored_rows", lit(0))
    return written_counts.join(
        count_rows_by_run("stored_rows"), join_keys, "left"
    ).select(
        *written_counts.columns,
        when(stored_rows > 0, "live").otherwise("freed").alias("state"),
        stored_rows.alias("stored_rows"),
    )


def publish_analytics(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    results: Collection[str] | None = None,
) -> DataFrame:
    """Publish quarantine tables, daily prices, price intervals, crosswalk, sketches and model."""
    return publish_results(Target(spark, target), data_dir, results)


def product_versions(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Backfill the earlier snapshots, apply the latest one and return the product versions."""
    store = Target(spark, target)
    snapshots = read_input(spark, data_dir, "product_snapshots")
    latest = snapshots.agg(F.max("snapshot_date")).first()[0]
    product_history.apply_snapshots(
        store, snapshots.filter(col("snapshot_date") < lit(latest))
    )
    return product_history.apply_snapshots(store, snapshots)


def prices_at_product_version(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Return each valid price with its point-in-time product name and pack size."""
    snapshots = read_input(spark, data_dir, "product_snapshots")
    history = product_history.apply_snapshots(Target(spark, target), snapshots)
    return versions.join_prices_to_versions(
        StarSchema.from_folder(spark, data_dir), history
    )


def _build_checked_models(
    spark: SparkSession, data_dir: str, target: str | None
) -> Target:
    store = Target(spark, target)
    checked_models = {model for check in STAR_SCHEMA_CHECKS for model in check.models}
    build(
        store,
        current_snapshot(spark, data_dir),
        models=checked_models | {"int_products"},
    )
    return store
