"""Spark session setup for the CLI. The library itself works with any session."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    # Recording the Python call site of every column expression costs more than planning it.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A build runs several hundred small stages, many of them with the same generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def start_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("shelfledger").config(map=SETTINGS)
    builder = builder.config(map=dict(settings or {}))
    return (builder.master(master) if master else builder).getOrCreate()
