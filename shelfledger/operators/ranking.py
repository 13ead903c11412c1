"""Window helpers for ranking and selecting rows within groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, isnull, struct, when


def top_n_by(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1 in ``rank_col``.

    Spark applies the limit in every map task before the shuffle, so a skewed group shuffles ``n``
    rows per task rather than all of its rows.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= n)


def top_one_by(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row of each group with all its columns. Null keys form their own group."""
    return top_n_by(df, keys, order_by, 1, "_place").drop("_place")


def nulls_last(columns: Sequence[str]) -> list[Column]:
    """Return ascending, nulls-last sort expressions for ``columns``."""
    return [asc_nulls_last(column) for column in columns]


def nulls_last_key(columns: Sequence[str]) -> Column:
    """Build a sort key with the same ordering as ``nulls_last``, for ``min`` and ``min_by``."""
    return struct(*(field for name in columns for field in (isnull(name), col(name))))


def rows_through_current(window: WindowSpec) -> WindowSpec:
    """Set the window frame to all preceding rows and the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def rows_before_current(window: WindowSpec) -> WindowSpec:
    """Set the window frame to all preceding rows, excluding the current row."""
    return window.rowsBetween(Window.unboundedPreceding, -1)


def number_runs(
    df: DataFrame, window: WindowSpec, is_same_run: Column, run_col: str
) -> DataFrame:
    """Number each group's runs from 1. A row starts a new run unless ``is_same_run`` is true."""
    flagged_df = df.withColumn(run_col, when(is_same_run, 0).otherwise(1))
    return flagged_df.withColumn(
        run_col, F.sum(run_col).over(rows_through_current(window))
    )


def share_of_group(value_col: str, *keys: str) -> Column:
    """Return each row's share of its group total. Meant for aggregates with few rows per group."""
    return col(value_col) / F.sum(value_col).over(Window.partitionBy(*keys))
