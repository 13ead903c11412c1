"""Micro-batch jobs that ingest raw rows."""

from __future__ import annotations

import logging
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, lit, map_from_arrays

from shelfledger.functions.times import parse_scrape_time, time_literal
from shelfledger.operators.rows import create_report_df, total, union_all
from shelfledger.sources.target import Draft
from shelfledger.sources.uploads import load_uploads
from shelfledger.streaming.runner import list_empty_uploads

log = logging.getLogger(__name__)

DELIVERED_PRICES = "delivered_prices"
DELIVERY_LOG = "delivery_log"
LOAD_HISTORY = "load_history"

_HIGH_WATER_MARK_KEY = "high_water_mark"


def load_files(
    draft: Draft, batch: DataFrame, inbox: str, register: DataFrame | None = None
) -> None:
    """Load a batch of uploads and add a history row per ``inbox`` file, including empty files.

    ``register`` maps each ``file_id`` to the upload's original ``file_name``.
    """
    accepted_df, rejected_df = load_uploads(draft, batch)
    empty_files_df = list_empty_uploads(batch.sparkSession, inbox)
    unrecorded_df = empty_files_df.join(
        draft.read(LOAD_HISTORY, like=empty_files_df), "file_id", "anti"
    )
    files_df = batch.select("file_id", "file_name").union(unrecorded_df)
    if register is not None:
        file_names_df = register.select("file_id", col("file_name").alias("registered"))
        files_df = files_df.join(file_names_df, "file_id", "left").select(
            "file_id", coalesce("registered", "file_name").alias("file_name")
        )
    input_dfs = [
        files_df,
        accepted_df.select("file_id", lit(1).alias("loaded")),
        rejected_df.select("file_id", lit(1).alias("rejected")),
    ]
    history_df = (
        union_all(input_dfs)
        .groupBy("file_id")
        .agg(
            F.max("file_name").alias("file_name"),
            total("loaded").alias("loaded_rows"),
            total("rejected").alias("rejected_rows"),
        )
    )
    draft.append(LOAD_HISTORY, history_df)


def append_deliveries(draft: Draft, batch: DataFrame) -> None:
    """Append each delivery's rows that are newer than the high-water mark of earlier deliveries.

    Until a high-water mark exists, each delivery overwrites the table. Only the latest timestamp
    per delivery is collected to the driver; all deliveries are then written in one pass.
    """
    scraped_at = parse_scrape_time("nowtime")
    delivered_on = col("delivered_on")
    max_timestamps = sorted(
        batch.groupBy("delivered_on").agg(F.max(scraped_at)).collect()
    )

    high_water_mark = (
        datetime.fromisoformat(draft.state[_HIGH_WATER_MARK_KEY])
        if _HIGH_WATER_MARK_KEY in draft.state
        else None
    )
    cutoffs_by_date: dict[date, datetime] = {}
    overwrite_date = None
    for delivery_date, max_timestamp in max_timestamps:
        if high_water_mark:
            cutoffs_by_date[delivery_date] = high_water_mark
        else:
            overwrite_date = delivery_date
        high_water_mark = max(
            filter(None, (high_water_mark, max_timestamp)), default=None
        )

    cutoff = map_from_arrays(
        lit(list(cutoffs_by_date)).cast("array<date>"),
        array(*map(time_literal, cutoffs_by_date.values())),
    )[delivered_on]
    new_rows_df = batch.filter(
        (delivered_on == lit(overwrite_date)) | (scraped_at > cutoff)
    )
    written_df = (draft.replace if overwrite_date else draft.append)(
        DELIVERED_PRICES, new_rows_df
    )
    if high_water_mark:
        draft.state[_HIGH_WATER_MARK_KEY] = high_water_mark.isoformat()

    added_counts = dict(written_df.groupBy("delivered_on").count().collect())
    report_rows = [
        (delivery_date, added_counts.get(delivery_date, 0))
        for delivery_date, _ in max_timestamps
    ]
    log.info("rows added per delivery: %s", report_rows)
    schema = "delivered_on date, rows_added bigint"
    draft.append(
        DELIVERY_LOG,
        create_report_df(batch.sparkSession, report_rows, schema).coalesce(1),
    )
