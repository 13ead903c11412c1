"""Backfill by replaying stored deliveries or uploads through a streaming job.

Files are added to an inbox over several rounds. After each round the job processes the available
data and stops, as a scheduled daily run would. The inbox is stored in the target, like the job's
checkpoint, so replays are idempotent: a restart adds only missing files and creates no duplicates.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from itertools import batched
from uuid import uuid4

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, pmod

from shelfledger.sources.scratch import staging_folder
from shelfledger.sources.target import Target
from shelfledger.streaming.runner import (
    BatchJob,
    many_small_files,
    run_job,
    read_delivery_stream,
    read_upload_stream,
)

REPLAY_ROUNDS = 3

_INBOXES_DIR = "inboxes"


def replay_feed(
    feed_df: DataFrame,
    target: Target,
    job_name: str,
    job: BatchJob,
    waves: int = REPLAY_ROUNDS,
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> None:
    """Replay a table of deliveries in date order through ``transform`` and then ``job``."""
    fs = target.files
    inbox = get_replay_inbox(target, job_name)
    existing_dates = [dir_name.removeprefix("day=") for dir_name in fs.names(inbox)]
    stream_df = transform(read_delivery_stream(target.spark, inbox))
    if existing_dates:
        run_job(stream_df, target, job_name, job)

    delivery_date = col("delivered_on").cast("string")
    pending_df = (
        feed_df.filter(~delivery_date.isin(existing_dates))
        .withColumn("day", delivery_date)
        .hint("rebalance", "day")
    )
    # Stage next to the inbox, because directories cannot be moved across file systems.
    with staging_folder(target.spark, f"{target.root}/{_INBOXES_DIR}") as staging_dir:
        pending_df.write.partitionBy("day").parquet(f"{staging_dir}/days")
        pending_dirs = [
            name for name in fs.names(f"{staging_dir}/days") if name.startswith("day=")
        ]
        if not pending_dirs and not existing_dates:
            feed_df.write.parquet(f"{staging_dir}/days/none")
            pending_dirs = ["none"]
        for round_dirs in batched(
            pending_dirs, math.ceil(len(pending_dirs) / waves) or 1
        ):
            for delivery_dir in round_dirs:
                fs.move(f"{staging_dir}/days/{delivery_dir}", f"{inbox}/{delivery_dir}")
            run_job(stream_df, target, job_name, job)


def replay_uploads(
    uploads_df: DataFrame,
    target: Target,
    job_name: str,
    job: BatchJob,
    waves: int = REPLAY_ROUNDS,
) -> None:
    """Write each upload to ``<file_id>.csv`` and replay the files through ``job``."""
    inbox = get_replay_inbox(target, job_name)
    stream_df = read_upload_stream(target.spark, inbox)
    for round_index in range(waves):
        _export_uploads(
            uploads_df.filter(pmod("file_id", waves) == round_index),
            target.files.qualified(inbox),
        )
        with many_small_files(target.spark):
            run_job(stream_df, target, job_name, job)
    if not target.latest().tables:
        with target.change() as draft:
            job(draft, uploads_df.limit(0))


def get_replay_inbox(target: Target, job_name: str) -> str:
    """Return the job's replay inbox directory, creating it if needed."""
    inbox = f"{target.root}/{_INBOXES_DIR}/{job_name}"
    target.files.make_folder(inbox)
    return inbox


def _export_uploads(uploads_df: DataFrame, inbox_uri: str) -> None:
    """Atomically write each upload to the inbox, skipping files that already exist."""

    def write_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, inbox = pyarrow.fs.FileSystem.from_uri(inbox_uri)
        for batch in batches:
            file_ids = batch["file_id"].to_pylist()
            for file_id, content in zip(file_ids, batch["content"], strict=True):
                path = f"{inbox}/{file_id}.csv"
                temp_path = f"{inbox}/.{uuid4().hex}"
                if not fs.get_file_info(path).is_file:
                    with fs.open_output_stream(temp_path) as file:
                        file.write(content.as_buffer())
                    fs.move(temp_path, path)
            yield batch.select(["file_id"])

    contents_df = uploads_df.select("file_id", "content").fillna("")
    contents_df.mapInArrow(write_files, "file_id bigint").write.format("noop").mode(
        "append"
    ).save()
