"""Declarative data quality checks that run together as a single Spark query."""

from __future__ import annotations

import logging
from collections import Counter
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, isnull, lit

from shelfledger.operators.rows import create_report_df, union_all

log = logging.getLogger(__name__)

PASS = "PASS"
WARN = "WARN"
ERROR = "ERROR"
SKIP = "SKIP"

TableReader = Callable[[str], DataFrame]


@dataclass(frozen=True)
class Check:
    """A validation rule for one column of a model.

    Attributes:
        offenders: Filters the column's values to those that violate the rule. Takes and returns a
            DataFrame of ``bad_value`` and ``row_count``, and may read other tables by name.
        counts_rows: Whether to count failures per row rather than per distinct value.
        also_reads: The other models that ``offenders`` reads.
    """

    model: str
    column: str
    name: str
    offenders: Callable[[DataFrame, TableReader], DataFrame]
    counts_rows: bool = False
    severity: str = ERROR
    also_reads: tuple[str, ...] = ()

    @property
    def key(self) -> tuple[str, str, str]:
        return self.model, self.column, self.name

    @property
    def models(self) -> set[str]:
        return {self.model, *self.also_reads}


class CheckResult(NamedTuple):
    """The result of one check. ``failures`` is None if the check was skipped."""

    check: Check
    failures: int | None

    @property
    def status(self) -> str:
        if self.failures is None:
            return SKIP
        return self.check.severity if self.failures else PASS


@dataclass(frozen=True)
class CheckReport:
    results: Sequence[CheckResult]

    @property
    def failed(self) -> bool:
        """Whether any check has ERROR status. Warnings never fail a run."""
        return any(result.status == ERROR for result in self.results)

    @property
    def totals(self) -> dict[str, int]:
        counts = Counter(result.status for result in self.results)
        return {status: counts[status] for status in (PASS, WARN, ERROR, SKIP)}

    def log_summary(self) -> None:
        for result in self.results:
            if result.failures:
                log.warning(
                    "%s %s: %d",
                    result.status,
                    ".".join(result.check.key),
                    result.failures,
                )
        level = logging.ERROR if self.failed else logging.INFO
        log.log(
            level, "checks %s: %s", "failed" if self.failed else "passed", self.totals
        )

    def to_frame(self, spark: SparkSession) -> DataFrame:
        return create_report_df(
            spark,
            [
                (*result.check.key, result.failures, result.status)
                for result in self.results
            ],
            "model string, column_name string, check_name string, failures bigint, status string",
        )


def not_null(model: str, column: str) -> Check:
    """Build a check that fails once per null. Parquet statistics can avoid a column scan."""
    return Check(
        model,
        column,
        "not_null",
        lambda values, _: values.filter(isnull("bad_value")),
        True,
    )


def unique(model: str, column: str) -> Check:
    """Build a check that fails once per duplicated non-null value."""
    return Check(
        model,
        column,
        "unique",
        lambda values, _: _count_by_value(values).filter(col("row_count") > 1),
    )


def accepted_values(model: str, column: str, accepted: Sequence[str]) -> Check:
    """Build a check that fails once per distinct non-null value not in ``accepted``."""

    def find_violations(values: DataFrame, _: TableReader) -> DataFrame:
        return values.filter(~col("bad_value").isin(*accepted))

    return Check(model, column, "accepted_values", find_violations)


def relationships(
    model: str, column: str, parent: str, parent_column: str | None = None
) -> Check:
    """Build a check that fails once per row whose non-null foreign key is not in ``parent``."""

    def find_violations(values: DataFrame, read: TableReader) -> DataFrame:
        return values_not_in(values, read(parent).select(parent_column or column))

    return Check(
        model, column, "relationships", find_violations, True, also_reads=(parent,)
    )


def values_not_in(values: DataFrame, allowed_df: DataFrame) -> DataFrame:
    """Return the non-null values missing from the single-column ``allowed_df``.

    Values are aggregated before the join to avoid skew.
    """
    return _count_by_value(values).join(
        allowed_df.toDF("bad_value"), "bad_value", "left_anti"
    )


def find_failing_values(checks: Iterable[Check], read: TableReader) -> DataFrame:
    """Return one row per check and failing value, with its row count."""

    def apply_check(check: Check) -> DataFrame:
        values = read(check.model).select(
            col(check.column).alias("bad_value"), lit(1).cast("long").alias("row_count")
        )
        return check.offenders(values, read).select(
            lit(check.model).alias("model"),
            lit(check.column).alias("column_name"),
            lit(check.name).alias("check_name"),
            col("bad_value").cast("string"),
            "row_count",
        )

    return (
        union_all(map(apply_check, checks))
        .groupBy("model", "column_name", "check_name", "bad_value")
        .agg(F.sum("row_count").alias("row_count"))
    )


def run_checks(checks: Sequence[Check], read: TableReader) -> list[CheckResult]:
    """Run all checks without stopping on failure. Collects at most one row per check."""
    if not checks:
        return []
    counts_df = (
        find_failing_values(checks, read)
        .groupBy("model", "column_name", "check_name")
        .agg(F.sum("row_count").alias("rows"), count("*").alias("values"))
    )
    counts_by_check = {tuple(row[:3]): row for row in counts_df.collect()}

    def get_failure_count(check: Check) -> int:
        if check.key not in counts_by_check:
            return 0
        return counts_by_check[check.key]["rows" if check.counts_rows else "values"]

    return [CheckResult(check, get_failure_count(check)) for check in checks]


def _count_by_value(values: DataFrame) -> DataFrame:
    non_null_df = values.filter(isnotnull("bad_value"))
    return non_null_df.groupBy("bad_value").agg(F.sum("row_count").alias("row_count"))
