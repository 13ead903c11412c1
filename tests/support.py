"""Shared helpers for querying inputs with DuckDB, comparing results and simulating job failures."""

from __future__ import annotations

import io
import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager, redirect_stdout
from pathlib import Path
from unittest.mock import patch

import duckdb
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import Column, DataFrame, SparkSession

from shelfledger.operators.rows import create_report_df
from shelfledger.sources.target import Draft
from shelfledger.sql_text import statement

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def run_sql(data_dir: str, sql: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run a DuckDB query and return its schema, using Spark type names, and its rows."""
    with duckdb.connect() as connection:
        for file in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {file.stem} AS SELECT * FROM '{file}'")
        result = connection.execute(sql)
        schema = [
            (name, _SPARK_TYPES.get(str(dtype), str(dtype).lower()))
            for name, dtype, *_ in result.description
        ]
        return schema, result.fetchall()


def run_named_sql(
    data_dir: str, name: str, columns: str = "*", where: str = "true"
) -> list[tuple]:
    """Run one of the library's named SQL statements in DuckDB and return its rows."""
    return run_sql(
        data_dir, f"SELECT {columns} FROM ({statement(name)}) WHERE {where}"
    )[1]


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that rows match in any order, counting duplicates and tolerating float rounding."""
    actual_rows = _sort_rows(
        actual.collect() if isinstance(actual, DataFrame) else actual
    )
    expected_rows = _sort_rows(expected)
    for left, right in zip(actual_rows, expected_rows, strict=False):
        assert len(left) == len(right) and all(
            map(_values_match, left, right)
        ), f"{left} != {right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def _sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        non_float_keys = [
            (value is None, str(value)) for value in row if not isinstance(value, float)
        ]
        return non_float_keys, [value for value in row if isinstance(value, float)]

    return sorted(map(tuple, rows), key=sort_key)


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def evaluate_column_function(
    spark: SparkSession, function: Callable[[Column], Column], texts: Iterable
) -> dict:
    """Apply a column function to each string and return a mapping from input to output."""
    df = create_report_df(spark, [(text,) for text in texts], "text string")
    return dict(df.select("text", function(df["text"])).collect())


def column(df: DataFrame, name: str) -> list:
    """Collect the values of one column, sorted with nulls last."""
    return sorted(
        (row[0] for row in df.select(name).collect()), key=lambda v: (v is None, v)
    )


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


class SimulatedJobFailure(RuntimeError):
    """Injected error that simulates a job terminating early."""


@contextmanager
def stopping_at(table: str) -> Iterator[None]:
    """Inject a failure right after the files of ``table`` are written and expect it to propagate."""
    original_write = Draft._write

    def write_then_fail(draft, name, *args):
        result = original_write(draft, name, *args)
        if name == table:
            raise SimulatedJobFailure(f"stopped at {table}")
        return result

    with patch.object(Draft, "_write", write_then_fail):
        with pytest.raises(
            (SimulatedJobFailure, StreamingQueryException), match="stopped at"
        ):
            yield
