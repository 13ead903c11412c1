"""Maintain the product versions table (SCD Type 2) from dated product snapshots."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from shelfledger.models.versions import merge_into_versions, build_snapshot_intervals
from shelfledger.sources.target import Target

log = logging.getLogger(__name__)

VERSIONS_TABLE = "product_versions"

_APPLIED_THROUGH_KEY = "product_versions_through"


def list_snapshot_dates(snapshots: DataFrame) -> list[date]:
    """Return the distinct ``snapshot_date`` values in ascending order."""
    return sorted(
        row[0] for row in snapshots.select("snapshot_date").distinct().collect()
    )


def apply_snapshots(target: Target, snapshots: DataFrame) -> DataFrame:
    """Apply snapshots newer than the last applied date and return the updated versions table.

    The result is the same whether snapshots are applied one at a time or in bulk. Those on or
    before the last applied date are skipped with a warning; to backfill one, apply all snapshots
    to a new target.
    """
    with target.change() as draft:
        if last_applied := draft.state.get(_APPLIED_THROUGH_KEY):
            is_new = col("snapshot_date") > date.fromisoformat(last_applied)
            if skipped := [
                str(day) for day in list_snapshot_dates(snapshots.filter(~is_new))
            ]:
                log.warning(
                    "versions reach %s; the snapshots of %s are left out",
                    last_applied,
                    skipped,
                )
            snapshots = snapshots.filter(is_new)
        dates = list_snapshot_dates(snapshots)
        intervals = build_snapshot_intervals(snapshots, dates)
        if VERSIONS_TABLE in draft.tables:
            if not dates:
                return draft.read(VERSIONS_TABLE)
            # Close open versions at the first new snapshot; unchanged ones are then merged with it.
            existing = draft.read(VERSIONS_TABLE).withColumn(
                "valid_to", coalesce("valid_to", lit(dates[0]))
            )
            intervals = intervals.union(existing.select(*intervals.columns))
        if dates:
            draft.state[_APPLIED_THROUGH_KEY] = dates[-1].isoformat()
        return draft.replace(VERSIONS_TABLE, merge_into_versions(intervals))
