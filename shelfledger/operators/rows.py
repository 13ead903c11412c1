"""Helpers for unioning, replicating and comparing rows."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, least, lit, nvl, sequence, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfledger.operators.skew import HotKeys

_COPIES_PER_SLICE = 10_000


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def create_report_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame for a job report, using Arrow so no Python workers are needed."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def prevent_filter_pushdown(expression: Column) -> Column:
    """Prevent downstream filters from being pushed below an expensive expression.

    Catalyst pushes a filter through a projection by inlining the projected expression, which
    evaluates it twice for every matching row. It does not push through a generator.
    """
    return explode(array(expression))


def repeat_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Replicate each row the number of times given in ``count_col``, then drop that column.

    Large counts are split into slices so that they are exploded across multiple tasks.
    """
    count = col(count_col)
    slices = df.where(count > 0).withColumn(
        "_done", explode(sequence(lit(0), count - 1, lit(_COPIES_PER_SLICE)))
    )
    slice_size = least(count - col("_done"), lit(_COPIES_PER_SLICE))
    return (
        slices.repartition(*slices.columns)
        .withColumn("_copy", explode(sequence(lit(1), slice_size)))
        .drop(count_col, "_done", "_copy")
    )


def count_differences(
    left: DataFrame, right: DataFrame, cluster_col: str | None = None
) -> DataFrame:
    """Return one row of counts: ``left_rows``, ``right_rows``, ``only_left`` and ``only_right``.

    Rows are compared as multisets with null-safe equality. Floating-point columns are excluded
    because their last digits depend on the order of summation.

    ``cluster_col`` names a column that the data is already clustered by. Shuffling on it keeps
    those rows together, which compresses far better than hash partitioning on all columns.
    """
    columns = [name for name, dtype in left.dtypes if dtype not in ("double", "float")]
    tagged = union_all(
        df.select(
            *columns, lit(is_left).alias("_left"), lit(1 - is_left).alias("_right")
        )
        for df, is_left in ((left, 1), (right, 0))
    )
    if cluster_col:
        counts = HotKeys(tagged, cluster_col).add_up(tagged, "_left", "_right")
    else:
        counts = tagged.groupBy(*columns).agg(
            *(F.sum(c).alias(c) for c in ("_left", "_right"))
        )
    matched_count = least("_left", "_right")
    return counts.agg(
        total("_left").alias("left_rows"),
        total("_right").alias("right_rows"),
        total(col("_left") - matched_count).alias("only_left"),
        total(col("_right") - matched_count).alias("only_right"),
    )


def total(count_col: Column | str, condition: Column | None = None) -> Column:
    """Sum ``count_col`` over the rows matching ``condition``, returning 0 if there are none."""
    value = col(count_col) if isinstance(count_col, str) else count_col
    return nvl(F.sum(value if condition is None else when(condition, value)), lit(0))
