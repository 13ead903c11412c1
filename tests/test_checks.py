"""Test that each type of data quality check detects and counts injected violations."""

from __future__ import annotations

import logging

from shelfledger.operators.rows import create_report_df
from shelfledger.quality import queries
from shelfledger.quality.checks import (
    CheckReport,
    CheckResult,
    accepted_values,
    not_null,
    relationships,
    run_checks,
    unique,
)
from shelfledger.quality.suite import KNOWN_VENDORS_CHECK
from tests.builders import listing, write_tables
from tests.support import assert_same_rows


def test_checks_count_failing_rows_or_distinct_values(spark):
    keys = ["a", "b", "b", "b", "z", "z", "z", "z", None, None, None]
    tables = {
        "child": create_report_df(spark, [(key,) for key in keys], "key string"),
        "parent": create_report_df(
            spark, [("a",), ("b",), (None,), (None,)], "key string"
        ),
    }
    expected = {
        not_null("child", "key"): 3,
        unique("child", "key"): 2,
        accepted_values("child", "key", ["a", "b"]): 1,
        relationships("child", "key", "parent"): 4,
        unique("parent", "key"): 0,
        relationships("parent", "key", "child"): 0,
    }
    assert dict(run_checks(list(expected), tables.__getitem__)) == expected


def test_report_fails_on_errors_but_not_warnings():
    error_check = not_null("model", "key")
    results = [
        CheckResult(KNOWN_VENDORS_CHECK, 2),
        CheckResult(error_check, 0),
        CheckResult(error_check, None),
    ]
    assert CheckReport(results).totals == {"PASS": 1, "WARN": 1, "ERROR": 0, "SKIP": 1}
    assert not CheckReport(results).failed
    assert CheckReport([*results, CheckResult(error_check, 1)]).failed


def test_unknown_vendor_logs_warning(spark, tmp_path, caplog):
    vendors = ["Shop ", "UNKNOWN", "Newcomer", "newcomer", " "]
    data_dir = write_tables(
        tmp_path,
        raw_product=[listing("1", vendor) for vendor in vendors],
        known_retailers=[("shop", "Shop")],
    )
    assert_same_rows(
        queries.unknown_vendors(spark, data_dir), [("newcomer", 2), ("", 1)]
    )
    assert [record.levelno for record in caplog.records] == [logging.WARNING]
