"""Stream sources, and a sink that applies each batch to a target exactly once."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    lower,
    regexp_extract,
    substr,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery

from shelfledger.operators.rows import create_report_df
from shelfledger.sources.files import FileSystem
from shelfledger.sources.inputs import PRICE_COLUMNS
from shelfledger.sources.target import Draft, Target

log = logging.getLogger(__name__)

FEED_SCHEMA = ", ".join(
    ["delivered_on date", *(f"{name} string" for name in PRICE_COLUMNS)]
)

BatchJob = Callable[[Draft, DataFrame], object]

_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"
_REPORT_INTERVAL_SECONDS = 60
_UPLOAD_OPEN_COST_BYTES = 256 * 1024


def read_delivery_stream(spark: SparkSession, inbox: str) -> DataFrame:
    """Read the price feed as a stream.

    Each delivery is a directory of Parquet files, moved into ``inbox`` atomically in date order.
    A micro-batch reads all new files, so it contains one or more complete deliveries.
    """
    return spark.readStream.schema(FEED_SCHEMA).parquet(inbox, recursiveFileLookup=True)


def read_upload_stream(spark: SparkSession, inbox: str) -> DataFrame:
    """Read CSV files under ``inbox`` as a stream of ``file_id``, ``file_name`` and ``content``.

    ``file_name`` is the path relative to the inbox. Top-level files named ``<number>.csv`` use
    that number as their id; all others use a hash of the name. See also ``list_empty_uploads``.
    """
    files_df = spark.readStream.load(
        inbox,
        "binaryFile",
        _FILE_SCHEMA,
        recursiveFileLookup=True,
        pathGlobFilter="*.[cC][sS][vV]",
    )
    file_name = substr("path", lit(len(FileSystem(spark, inbox).prefix_of(inbox)) + 1))
    return files_df.select(
        *_file_identity_columns(file_name), col("content").cast("string")
    )


@contextmanager
def many_small_files(spark: SparkSession) -> Iterator[None]:
    """Temporarily configure Spark to list and read hundreds of small files per task.

    By default, Spark uses one listing task per new stream file and one read task per 32 files.
    Settings already configured on the session are not overridden.
    """
    parallelism = spark.sparkContext.defaultParallelism
    settings = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": parallelism,
        "spark.sql.files.openCostInBytes": _UPLOAD_OPEN_COST_BYTES,
    }
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def list_empty_uploads(spark: SparkSession, inbox: str) -> DataFrame:
    """Return the ``file_id`` and ``file_name`` of zero-byte uploads, which Spark's readers skip."""
    empty_files = FileSystem(spark, inbox).empty_files(inbox)
    file_name = col("name")
    files_df = create_report_df(spark, [(path,) for path in empty_files], "name string")
    is_upload = lower(file_name).endswith(".csv") & ~file_name.rlike(r"(\A|/)[_.]")
    return files_df.filter(is_upload).select(*_file_identity_columns(file_name))


def _file_identity_columns(file_name: Column) -> list[Column]:
    parsed_id = regexp_extract(file_name, r"\A(0|-?[1-9]\d*)\.csv\z", 1).try_cast(
        "long"
    )
    return [
        coalesce(parsed_id, xxhash64(file_name)).alias("file_id"),
        file_name.alias("file_name"),
    ]


def run_job(
    stream_df: DataFrame,
    target: Target,
    job_name: str,
    job: BatchJob,
    trigger_interval: str | None = None,
) -> None:
    """Call ``start_job`` and await termination, warning when the watermark drops late rows."""
    query = start_job(stream_df, target, job_name, job, trigger_interval)
    last_reported_batch_id = -1
    terminated = False
    while not terminated:
        terminated = query.awaitTermination(_REPORT_INTERVAL_SECONDS)
        for progress in query.recentProgress:
            dropped_count = sum(
                op.numRowsDroppedByWatermark for op in progress.stateOperators
            )
            if dropped_count and progress.batchId > last_reported_batch_id:
                log.warning(
                    "%s left out %d totals for windows that had closed",
                    job_name,
                    dropped_count,
                )
                last_reported_batch_id = progress.batchId


def start_job(
    stream_df: DataFrame,
    target: Target,
    job_name: str,
    job: BatchJob,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a streaming query that applies ``job`` to each micro-batch.

    The query runs every ``trigger_interval`` if given; otherwise it stops once the available data
    is processed. The batch id is committed together with the tables, so a batch replayed after a
    restart is skipped. For aggregations, each batch contains only the updated rows.
    """
    last_batch_key = f"last_batch_of_{job_name}"

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with target.change() as draft:
            if batch_id > draft.state.get(last_batch_key, -1):
                job(draft, batch)
                draft.state[last_batch_key] = batch_id
            else:
                # Spark saves an aggregation's state only if the batch is computed.
                batch.write.format("noop").mode("append").save()

    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        stream_df.writeStream.foreachBatch(process_batch)
        .outputMode("update")
        .option("checkpointLocation", f"{target.root}/_streams/{job_name}")
        .trigger(**trigger)
        .start()
    )
