"""Tests that every query with a reference SQL statement matches DuckDB's result for it."""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from shelfledger.catalog import named_queries
from shelfledger.plans.publish import RESULTS
from shelfledger.sql_text import has_statement, statement
from tests.support import assert_same_rows, run_sql

QUERIES = named_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if has_statement(name)]

# Maps each test name to its Spark session fixture and input data fixture.
FIXTURES_BY_TEST = {
    "test_on_sample_tables": ("spark", "small_dir"),
    "test_on_awkward_tables_planned_at_scale": ("spark_at_scale", "awkward_dir"),
    "test_on_empty_tables": ("spark", "empty_dir"),
}


def _assert_query_matches_sql(spark, data_dir: str, name: str) -> int:
    result_df = QUERIES[name](spark, data_dir)
    rows = result_df.collect()
    if has_statement(name):
        expected_dtypes, expected_rows = run_sql(data_dir, statement(name))
        assert result_df.dtypes == expected_dtypes
        assert_same_rows(rows, expected_rows)
    return len(rows)


@pytest.fixture(scope="module")
def comparisons(request) -> Iterator[dict[str, Future]]:
    """Run the selected comparisons concurrently, since one small query cannot use all cores."""
    tests = [item for item in request.session.items if item.module is request.module]
    args_by_test = {
        name: tuple(map(request.getfixturevalue, fixture_names))
        for name, fixture_names in FIXTURES_BY_TEST.items()
    }
    pool = ThreadPoolExecutor(max_workers=6)
    yield {
        test.name: pool.submit(
            _assert_query_matches_sql,
            *args_by_test[test.originalname],
            test.callspec.params["name"],
        )
        for test in tests
    }
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def comparison(request, comparisons) -> Future:
    return comparisons[request.node.name]


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_on_sample_tables(name, comparison):
    comparison.result()


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_on_awkward_tables_planned_at_scale(name, comparison):
    assert comparison.result() > 0, f"the awkward tables give {name} nothing to do"


@pytest.mark.parametrize("name", QUERIES)
def test_on_empty_tables(name, comparison):
    row_count = comparison.result()
    assert name in QUERIES_WITH_SQL or row_count == (
        len(RESULTS) if name == "publish_analytics" else 0
    )
