"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``.

What is written there survives the loss of any executor.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from shelfledger.sources.files import FileSystem

# Small row groups allow parallel reads of a file that a single task wrote.
_ROW_GROUP_BYTES = 16 * 1024 * 1024


def create_scratch_folder(spark: SparkSession, parent: str | None = None) -> str:
    """Create an empty folder that is deleted when the application exits."""
    folder = f"{parent or _get_shared_root(spark)}/shelfledger-{uuid4().hex}"
    fs = FileSystem(spark, folder)
    fs.make_folder(folder)
    fs.remove_at_exit(folder)
    return folder


@contextmanager
def staging_folder(spark: SparkSession, parent: str | None = None) -> Iterator[str]:
    """Yield a temporary folder that is deleted when the context exits, even on failure."""
    folder = create_scratch_folder(spark, parent)
    try:
        yield folder
    finally:
        FileSystem(spark, folder).remove(folder)


def materialize(df: DataFrame, folder: str | None = None) -> DataFrame:
    """Write a DataFrame to Parquet and read it back to avoid recomputing it.

    Use this for results that several steps read. Unlike a checkpoint, the copy is columnar and
    has a known size, which enables column pruning and better join planning downstream.
    """
    spark = df.sparkSession
    path = f"{folder or create_scratch_folder(spark)}/{uuid4().hex}"
    df.write.option("parquet.block.size", _ROW_GROUP_BYTES).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def _get_shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    # In local mode, executors run as driver threads and share the driver's temporary folder.
    return f"file://{tempfile.gettempdir()}"
