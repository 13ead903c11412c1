"""Load each source's changed archive into the raw tables, in full or past its high-water mark.

A fetch's ``stamp`` is its ETag, falling back to its Last-Modified header. A source's ``marker``
is the last stamp it loaded. A fetch is 'skipped' if its stamp equals the marker. Otherwise it is
'loaded', or 'failed' if its archive is unreadable.

The window functions in this module operate only on fetch metadata (one small row per download),
never on archive contents.
"""

from __future__ import annotations

from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    greatest,
    isnotnull,
    isnull,
    last,
    lit,
    nullif,
    nvl,
    when,
)

from shelfledger.functions.times import parse_scrape_time
from shelfledger.models.staging import get_latest_scrape_time, filter_scraped_after
from shelfledger.operators.lookup import join_lookup, broadcast_if_small
from shelfledger.operators.partitioning import list_partitions
from shelfledger.operators.ranking import (
    rows_before_current,
    top_one_by,
    rows_through_current,
)
from shelfledger.operators.rows import prevent_filter_pushdown, create_report_df
from shelfledger.plans.raw_loads import (
    FETCH_LOG,
    RAW_PRICE,
    RAW_PRODUCT,
    MixedLoadError,
    RawCounts,
    summarize_load,
)
from shelfledger.sources.archives import (
    OK,
    inspect_archives,
    read_member,
    stage_archives,
)
from shelfledger.sources.inputs import RawSnapshot
from shelfledger.sources.scratch import materialize, staging_folder
from shelfledger.sources.target import Draft, Target

_FETCH_COLUMNS = ("archive_id", "source_id", "fetched_at")
# Stored with every raw row.
_LINEAGE_COLUMNS = ("archive_id", "source_id", "run")
_SOURCE_STATE_TYPES = {
    "marker": "string",
    "product_rows": "bigint",
    "price_rows": "bigint",
}
_LOG_SCHEMA = (
    "archive_id bigint, source_id bigint, fetched_at timestamp_ntz, action string,"
    " marker string, product_rows bigint, price_rows bigint, run int"
)


class IngestReport(NamedTuple):
    """This run's fetch log entries and the raw table row counts after the load."""

    fetches: DataFrame
    stored: RawCounts


def ingest_archives(
    target: Target,
    archives: DataFrame,
    until: date | None = None,
    incremental: bool = False,
) -> IngestReport:
    """Ingest all unprocessed fetches up to and including ``until``.

    By default, a loaded archive overwrites its source's products and prices. With ``incremental``,
    products are still overwritten but only newer prices are appended, and the report also includes
    ``added_rows``, ``dropped_rows`` and the source's high-water ``mark``. Full and incremental
    runs can be mixed in any order.

    The fetch log records each fetch's action and its source's resulting marker and row counts.
    It is written last and committed atomically with both raw tables, so an interrupted run is
    retried in full and a completed run is never reprocessed.
    """
    if until:
        archives = archives.filter(col("fetched_at").cast("date") <= until)
    with target.change() as draft, staging_folder(target.spark) as staging_dir:
        _require_source_tracking(draft)
        pending = materialize(_get_pending_fetches(draft, archives), staging_dir)
        blocks, inspected = _unpack_changed_archives(archives, pending, staging_dir)
        actions = materialize(_assign_fetch_actions(pending, inspected), staging_dir)
        actions = actions.withColumn("run", lit(draft.number))
        loaded = actions.filter(col("action") == "loaded")
        latest = top_one_by(loaded, ["source_id"], _latest_first()).select(
            *_LINEAGE_COLUMNS
        )
        _replace_sources(
            draft, RAW_PRODUCT, read_member(blocks, "product", latest), latest
        )
        if incremental:
            report = _append_prices(draft, blocks, actions, staging_dir)
            draft.append(FETCH_LOG, report.select(actions.columns))
        else:
            _replace_sources(
                draft, RAW_PRICE, read_member(blocks, "price", latest), latest
            )
            report = draft.append(FETCH_LOG, actions)
    return IngestReport(report, summarize_load(draft))


def load_source(
    target: Target, snapshot: RawSnapshot, source_id: int, incremental: bool = False
) -> RawCounts:
    """Load a snapshot for one source without a fetch, e.g. for a backfill.

    The source's rows are overwritten or appended to as for a fetched archive; other sources are
    unaffected. The fetch log entry has no archive or marker, so the source's next fetch is
    loaded regardless of its stamp.
    """
    products, prices = snapshot.checked()
    source = create_report_df(target.spark, [(source_id,)], "source_id bigint")
    with target.change() as draft:
        _require_source_tracking(draft)
        id_cols = [lit(None).cast("long"), lit(source_id).cast("long")]

        def add_lineage(df: DataFrame) -> DataFrame:
            return df.select(*id_cols, lit(draft.number), "*").toDF(
                *_LINEAGE_COLUMNS, *df.columns
            )

        def read_source_rows(table: str) -> DataFrame:
            return draft.read(table).filter(col("source_id") == source_id)

        can_append = incremental and RAW_PRICE in draft.tables
        high_water_mark = (
            get_latest_scrape_time(read_source_rows(RAW_PRICE)) if can_append else None
        )
        new_prices = add_lineage(filter_scraped_after(prices, high_water_mark))
        overwrite = not incremental or (
            high_water_mark is None and not prices.isEmpty()
        )
        _replace_sources(draft, RAW_PRODUCT, add_lineage(products), source)
        _replace_sources(
            draft, RAW_PRICE, new_prices, source if overwrite else source.limit(0)
        )

        counts = (read_source_rows(table).count() for table in (RAW_PRODUCT, RAW_PRICE))
        log_entry = (None, source_id, None, "loaded", None, *counts, draft.number)
        draft.append(
            FETCH_LOG, create_report_df(target.spark, [log_entry], _LOG_SCHEMA)
        )
    return summarize_load(draft)


def _require_source_tracking(draft: Draft) -> None:
    if RAW_PRODUCT in draft.tables and FETCH_LOG not in draft.tables:
        raise MixedLoadError(
            "the target's raw rows were loaded without a source; use a new target"
        )


def _fetch_order_window() -> WindowSpec:
    return Window.partitionBy("source_id").orderBy("fetched_at", "archive_id")


def _latest_first() -> list[Column]:
    return [desc("fetched_at"), desc("archive_id")]


def _get_pending_fetches(draft: Draft, archives: DataFrame) -> DataFrame:
    """Return unprocessed fetches with their source's stored state and a repeated-stamp flag."""
    stamp = coalesce(
        *(nullif(col(name), lit("")) for name in ("etag", "last_modified"))
    )
    pending = archives.select(*_FETCH_COLUMNS, stamp.alias("stamp"))
    if FETCH_LOG in draft.tables:
        fetch_log = draft.read(FETCH_LOG)
        state = top_one_by(
            fetch_log, ["source_id"], [desc("run"), *_latest_first()]
        ).select(
            "source_id",
            *(col(name).alias(f"stored_{name}") for name in _SOURCE_STATE_TYPES),
        )
        pending = pending.join(fetch_log, "archive_id", "left_anti").join(
            state, "source_id", "left"
        )
    else:
        pending = pending.withColumns(
            {
                f"stored_{name}": lit(None).cast(dtype)
                for name, dtype in _SOURCE_STATE_TYPES.items()
            }
        )
    prev_stamp = last("stamp", ignorenulls=True).over(
        rows_before_current(_fetch_order_window())
    )
    is_repeat = col("stamp") == coalesce(prev_stamp, "stored_marker")
    return pending.withColumn("repeats", nvl(is_repeat, lit(False)))


def _unpack_changed_archives(
    archives: DataFrame, pending: DataFrame, staging_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Unpack and inspect the archives that may need loading.

    Fetches with a new stamp go first. Repeated stamps are unpacked only if the first attempt failed.
    """

    def unpack_and_inspect(fetches: DataFrame) -> tuple[DataFrame, DataFrame]:
        archive_ids = broadcast_if_small(fetches.select("archive_id"))
        blocks = stage_archives(
            archives.join(archive_ids, "archive_id", "left_semi"), staging_dir
        )
        return blocks, materialize(inspect_archives(blocks), staging_dir)

    blocks, inspected = unpack_and_inspect(pending.filter(~col("repeats")))
    first_try_status = last(when(isnotnull("stamp"), col("status")), ignorenulls=True)
    retries = (
        pending.join(inspected, "archive_id", "left")
        .withColumn(
            "first_try",
            first_try_status.over(rows_before_current(_fetch_order_window())),
        )
        .filter(col("repeats") & (col("first_try") != OK))
    )
    if retries.isEmpty():
        return blocks, inspected
    retry_blocks, retry_inspected = unpack_and_inspect(retries)
    return blocks.union(retry_blocks), inspected.union(retry_inspected)


def _assign_fetch_actions(pending: DataFrame, inspected: DataFrame) -> DataFrame:
    """Determine each fetch's action and its source's resulting marker and row counts.

    A readable fetch's stamp becomes the marker whether it is loaded or skipped, so the marker
    can be derived from the statuses alone, without iterating over the fetches.
    """
    is_readable = col("status") == OK
    is_loaded = col("action") == "loaded"
    preceding = rows_before_current(_fetch_order_window())
    cumulative = rows_through_current(_fetch_order_window())

    def last_marker(window: WindowSpec) -> Column:
        latest = last(when(is_readable, col("stamp")), ignorenulls=True).over(window)
        return coalesce(latest, "stored_marker")

    def last_count(col_name: str) -> Column:
        latest = last(when(is_loaded, col(col_name)), ignorenulls=True).over(cumulative)
        return coalesce(latest, f"stored_{col_name}", lit(0)).alias(col_name)

    action = (
        when(col("stamp") == last_marker(preceding), "skipped")
        .when(is_readable, "loaded")
        .otherwise("failed")
    )
    return (
        pending.join(inspected, "archive_id", "left")
        .withColumns({"action": action, "marker": last_marker(cumulative)})
        .select(
            *_FETCH_COLUMNS,
            "action",
            "marker",
            last_count("product_rows"),
            last_count("price_rows"),
        )
    )


def _append_prices(
    draft: Draft, blocks: DataFrame, actions: DataFrame, staging_dir: str
) -> DataFrame:
    """Append loaded prices past each source's high-water mark and return per-fetch load metrics.

    If a source has no high-water mark yet, an archive with any prices overwrites its stored prices.
    """
    loaded = actions.filter(col("action") == "loaded").select(*_LINEAGE_COLUMNS)
    prices = read_member(blocks, "price", loaded)
    parsed_prices = prices.withColumn(
        "scraped_at", prevent_filter_pushdown(parse_scrape_time("nowtime"))
    )
    parsed_prices = materialize(parsed_prices, staging_dir)
    fetches = materialize(
        _add_high_water_marks(
            actions, parsed_prices, draft.read(RAW_PRICE, like=prices)
        ),
        staging_dir,
    )

    high_water_marks = fetches.select("archive_id", "mark_before")
    has_no_mark = isnull("mark_before")
    joined = join_lookup(
        parsed_prices, high_water_marks, "archive_id", spread_by=prices.columns
    )
    new_prices = joined.filter(has_no_mark | (col("scraped_at") > col("mark_before")))
    metrics = materialize(_add_load_counts(fetches, new_prices))

    overwrites = top_one_by(metrics.filter("replaces"), ["source_id"], _latest_first())
    retained_ids = metrics.filter(~has_no_mark).union(overwrites).select("archive_id")
    if (
        RAW_PRICE not in draft.tables
        or not metrics.filter(col("added_rows") > 0).isEmpty()
    ):
        to_write = join_lookup(
            new_prices, retained_ids, "archive_id", "semi", spread_by=prices.columns
        )
        _replace_sources(draft, RAW_PRICE, to_write.select(prices.columns), overwrites)
    return metrics.select(*actions.columns, "added_rows", "dropped_rows", "mark")


def _add_high_water_marks(
    actions: DataFrame, incoming: DataFrame, existing: DataFrame
) -> DataFrame:
    """Add the high-water mark before and after each fetch, plus incoming and existing row counts."""
    incoming_stats = incoming.groupBy("archive_id").agg(
        count("*").alias("offered_rows"), F.max("scraped_at").alias("newest")
    )
    existing_stats = existing.groupBy("source_id").agg(
        count("*").alias("held_rows"),
        F.max(parse_scrape_time("nowtime")).alias("held_mark"),
    )
    windows = {
        "mark_before": rows_before_current(_fetch_order_window()),
        "mark": rows_through_current(_fetch_order_window()),
    }
    mark_cols = {
        name: greatest(F.max("newest").over(w), "held_mark")
        for name, w in windows.items()
    }
    joined = actions.join(incoming_stats, "archive_id", "left").join(
        existing_stats, "source_id", "left"
    )
    return joined.fillna(0, ["offered_rows", "held_rows"]).withColumns(mark_cols)


def _add_load_counts(fetches: DataFrame, new_prices: DataFrame) -> DataFrame:
    """Add each fetch's added and dropped row counts and its source's resulting price row count."""
    added = col("added_rows")
    is_overwrite = col("replaces")
    cumulative = rows_through_current(_fetch_order_window())
    base_count = coalesce(
        last(when(is_overwrite, added), ignorenulls=True).over(cumulative), "held_rows"
    )
    appended_count = F.sum(when(is_overwrite, 0).otherwise(added)).over(cumulative)
    counts = new_prices.groupBy("archive_id").agg(count("*").alias("added_rows"))
    return (
        fetches.join(counts, "archive_id", "left")
        .fillna(0, ["added_rows"])
        .withColumn("replaces", isnull("mark_before") & (added > 0))
        .withColumn("dropped_rows", col("offered_rows") - added)
        .withColumn("price_rows", base_count + appended_count)
    )


def _replace_sources(
    draft: Draft, table: str, df: DataFrame, replaced_sources: DataFrame
) -> None:
    """Delete a raw table's rows for each ``source_id`` in ``replaced_sources`` and insert ``df``.

    Raw tables are partitioned by load run, and only partitions containing a replaced source are
    rewritten. Sources that rarely change therefore end up in partitions that are left untouched.
    """
    source_ids = replaced_sources.select("source_id")
    run_col = col("run")
    stale_runs = []
    if FETCH_LOG in draft.tables:
        source_runs = draft.read(table).select("source_id", run_col).distinct()
        stale_runs = list_partitions(source_runs.join(source_ids, "source_id"), run_col)
    if stale_runs:
        existing = draft.read(table, stale_runs)
        retained = join_lookup(
            existing, source_ids, "source_id", "left_anti", spread_by=existing.columns
        )
        df = df.unionByName(retained)
    draft.replace(table, df, run_col, only=stale_runs, clustered=True)
