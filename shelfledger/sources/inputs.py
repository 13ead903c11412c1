"""Readers for the input tables: Parquet datasets named ``<table>.parquet`` in one folder."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

# The columns of the publisher's two files. All are strings.
PRODUCT_COLUMNS = (
    "id",
    "vendor",
    "product_name",
    "brand",
    "units",
    "sku",
    "upc",
    "detail_url",
)
PRICE_COLUMNS = (
    "product_id",
    "nowtime",
    "current_price",
    "old_price",
    "price_per_unit",
    "other",
)


class MissingColumnsError(ValueError):
    """Raised when an input table is missing required columns."""


class RawSnapshot(NamedTuple):
    """A raw product table and the price table that references its IDs."""

    products: DataFrame
    prices: DataFrame

    def checked(self) -> RawSnapshot:
        """Select exactly the expected columns from both tables, raising if any are missing."""
        return RawSnapshot(
            require_columns(self.products, PRODUCT_COLUMNS, "the raw product table"),
            require_columns(self.prices, PRICE_COLUMNS, "the raw price table"),
        )


def read_input(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def current_snapshot(spark: SparkSession, data_dir: str) -> RawSnapshot:
    """Read the current snapshot from ``raw_product`` and ``raw_price``."""
    return RawSnapshot(
        read_input(spark, data_dir, "raw_product"),
        read_input(spark, data_dir, "raw_price"),
    )


def prior_snapshot(spark: SparkSession, data_dir: str) -> RawSnapshot:
    """Read the previous load's snapshot from ``prior_product`` and ``prior_price``."""
    return RawSnapshot(
        read_input(spark, data_dir, "prior_product"),
        read_input(spark, data_dir, "prior_price"),
    )


def require_columns(df: DataFrame, columns: Sequence[str], label: str) -> DataFrame:
    """Select ``columns`` case-insensitively, or raise an error listing all missing columns."""
    actual_names = {name.lower(): name for name in df.columns}
    missing = [name for name in columns if name not in actual_names]
    if missing:
        raise MissingColumnsError(f"{label} has no column {', '.join(missing)}")
    return df.select(*(actual_names[name] for name in columns)).toDF(*columns)
