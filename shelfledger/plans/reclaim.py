"""Reclaim storage from overwritten tables and month partitions.

A job deletes only files that it wrote and later superseded. Files left by earlier jobs are
reported but never deleted: other sessions may still be reading them, and only the target's owner
knows how long they must be retained.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame

from shelfledger.functions.times import month_start
from shelfledger.plans.build import MODELS
from shelfledger.sources.target import Target

log = logging.getLogger(__name__)


class TableStorage(NamedTuple):
    """Bytes freed and kept for a table. ``unused_bytes`` is the unreferenced part of those kept."""

    table: str
    freed_bytes: int
    kept_bytes: int
    unused_bytes: int


def reclaim_storage(target: Target, list_only: bool = False) -> list[TableStorage]:
    """Delete superseded files written by this ``Target`` instance and report storage per table.

    Live data is never modified, so every table stays readable if the cleanup is interrupted.
    """
    files = target.files
    tables = target.latest().tables
    bytes_before = {table: files.size(f"{target.root}/{table}") for table in tables}
    if not list_only:
        target.free_own_unused()
    unused_paths = target.unused_folders()

    def measure_storage(table: str) -> TableStorage:
        table_dir = f"{target.root}/{table}"
        kept_bytes = files.size(table_dir)
        unused_bytes = sum(
            files.size(p) for p in unused_paths if p.startswith(f"{table_dir}/")
        )
        return TableStorage(
            table, bytes_before[table] - kept_bytes, kept_bytes, unused_bytes
        )

    report = [measure_storage(table) for table in tables]
    log.info("storage of %s: %s", target.root, report)
    return report


def count_rows_on_disk(target: Target, model: str, paths: Iterable[str]) -> DataFrame:
    """Count a model's rows per ``price_month`` across the ``paths`` that still exist."""
    df = target.read(model).limit(0)
    if existing_paths := [path for path in paths if target.files.exists(path)]:
        df = target.spark.read.schema(df.schema).parquet(*existing_paths)
    return df.groupBy(month_start(MODELS[model].month_of).alias("price_month")).count()
