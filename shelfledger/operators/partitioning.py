"""Helpers for partitioning rows across tasks and output files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame


def cluster_by(df: DataFrame, key: Column) -> DataFrame:
    """Rebalance rows by ``key`` so that a write produces few, evenly sized files."""
    return df.withColumn("_cluster", key).hint("rebalance", "_cluster").drop("_cluster")


def list_partitions(df: DataFrame, partition_by: Column) -> list[int]:
    """Collect the sorted, distinct values of a low-cardinality date partition key, e.g. month."""
    return sorted(row[0] for row in df.select(partition_by).distinct().collect())
