"""Upsert price rows into a stored table of observations, keeping the lowest price.

An incoming batch is much smaller than the stored history, so reads are pruned to the batch's months
and shuffles to its days. If the batch keys fit in a broadcast, only matching rows are shuffled.
New observations are appended and clustered by day, so later corrections to one day do not touch
other days' files. Only files containing updated rows are rewritten, preserving their row order.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    input_file_name,
    struct,
    when,
    xxhash64,
)

from shelfledger.functions.times import date_key, month_key
from shelfledger.models.staging import (
    DEDUP_ORDER,
    clean_prices,
    observation,
    parse_timestamped_prices,
)
from shelfledger.operators.lookup import fits_broadcast
from shelfledger.operators.partitioning import list_partitions
from shelfledger.operators.ranking import nulls_last_key
from shelfledger.sources.scratch import materialize
from shelfledger.sources.target import Draft

INSERTED = "inserted"
UPDATED = "updated"
UNCHANGED = "unchanged"


@dataclass(frozen=True)
class MergeResult:
    """The affected partitions and change log of an upsert.

    Attributes:
        months: The month partitions (yyyyMM) covered by the incoming batch.
        log: One row per incoming observation, with its ``merge_action``, the stored row
            ``before`` and ``after`` as structs, and the ``file`` that previously contained it.
    """

    months: list[int]
    log: DataFrame

    @property
    def added(self) -> DataFrame:
        """Inserted rows and the new versions of updated rows."""
        return self.log.filter(col("merge_action") != UNCHANGED).select("after.*")

    @property
    def displaced(self) -> DataFrame:
        """The previous versions of updated rows."""
        return self.log.filter(col("merge_action") == UPDATED).select("before.*")


def upsert_observations(
    draft: Draft,
    table: str,
    raw_price: DataFrame,
    scratch_dir: str | None = None,
    clean_fn: Callable[[DataFrame], DataFrame] = clean_prices,
) -> MergeResult:
    """Upsert raw price rows into a table partitioned by month.

    Args:
        scratch_dir: Directory for the returned change log, which is valid only while it exists.
        clean_fn: Transforms raw rows to the table's schema, with one row per observation.
    """
    month = month_key("observed_at")
    day = date_key("observed_at")
    parsed_df = parse_timestamped_prices(raw_price)
    incoming_df = clean_fn(raw_price)
    days = list_partitions(parsed_df, day)
    months = sorted({day_key // 100 for day_key in days})

    stored_df = draft.read(table, months, like=incoming_df)
    candidates_df = stored_df.filter(day.isin(days)).withColumn(
        "file", input_file_name()
    )
    keys_df = parsed_df.select(observation().alias("other"))
    if fits_broadcast(keys_df):
        candidates_df = candidates_df.join(
            broadcast(keys_df), observation() == keys_df.other, "semi"
        )
    result = MergeResult(
        months, materialize(_build_change_log(candidates_df, incoming_df), scratch_dir)
    )

    output_df = result.added.repartitionByRange(day, xxhash64(observation()))
    updates_df = result.log.filter(col("merge_action") == UPDATED)
    if files := [row.file for row in updates_df.select("file").distinct().collect()]:
        affected_df = output_df.sparkSession.read.schema(output_df.schema).parquet(
            *map(unquote, files)
        )
        output_df = output_df.unionByName(
            _remove_displaced_rows(affected_df, result.displaced)
        )
        draft.retire(table, files)
    draft.replace(table, output_df, month, only=[], clustered=True)
    return result


def _remove_displaced_rows(stored_df: DataFrame, displaced_df: DataFrame) -> DataFrame:
    """Remove displaced observations with an anti join, shuffling at most the affected days."""
    keys_df = displaced_df.select(observation().alias("other"))
    is_displaced = observation() == keys_df.other
    if fits_broadcast(keys_df):
        return stored_df.join(broadcast(keys_df), is_displaced, "anti")
    day = date_key("observed_at")
    is_affected = day.isin(list_partitions(displaced_df, day))
    return stored_df.filter(~is_affected).union(
        stored_df.filter(is_affected).join(keys_df, is_displaced, "anti")
    )


def _build_change_log(stored_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    def prepare_join_side(df: DataFrame, name: str, *extra_columns: str) -> DataFrame:
        return df.select(
            observation().alias("observation"),
            struct(*incoming_df.columns).alias(name),
            nulls_last_key(DEDUP_ORDER).alias(f"{name}_rank"),
            *extra_columns,
        )

    before = col("before")
    keep_stored = col("before_rank") <= col("offered_rank")
    action = (
        when(before.isNull(), INSERTED).when(keep_stored, UNCHANGED).otherwise(UPDATED)
    )
    return (
        prepare_join_side(incoming_df, "offered")
        .join(prepare_join_side(stored_df, "before", "file"), "observation", "left")
        .select(
            action.alias("merge_action"),
            before,
            when(keep_stored, before).otherwise(col("offered")).alias("after"),
            "file",
        )
    )
