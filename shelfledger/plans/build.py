"""Build the star schema into a target, optionally with data quality gates between models."""

from __future__ import annotations

import logging
from collections import Counter
from collections.abc import Callable, Collection, Iterable, Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shelfledger.functions.times import month_key
from shelfledger.models.calendar import calendar_dimension, get_latest_date
from shelfledger.models.facts import price_fact, verify_fact_rows
from shelfledger.models.marts import trends_from_fact
from shelfledger.models.products import identify_products, product_dimension
from shelfledger.models.staging import clean_products, parse_raw_prices
from shelfledger.models.stored import history_to_store
from shelfledger.operators.rows import create_report_df
from shelfledger.plans.concurrency import run_concurrently
from shelfledger.quality.checks import (
    ERROR,
    SKIP,
    Check,
    CheckReport,
    CheckResult,
    run_checks,
)
from shelfledger.quality.suite import STAR_SCHEMA_CHECKS, make_suite_reader
from shelfledger.sources.inputs import RawSnapshot
from shelfledger.sources.target import Draft, Target

log = logging.getLogger(__name__)

STATUS_BUILT = "OK"


@dataclass(frozen=True)
class Model:
    """The definition of a star schema table.

    Attributes:
        inputs: The arguments of ``derive``: other models, raw tables, or 'spark' and 'as_of'.
        month_of: The column used to partition the table by month, if any. Each task writes its
            rows directly to their month partitions, so no extra shuffle is needed.
    """

    layer: str
    derive: Callable[..., DataFrame]
    inputs: tuple[str, ...]
    month_of: str | None = None


# Listed in topological order: each model follows its dependencies.
MODELS = {
    "stg_products": Model("staging", clean_products, ("raw_product",)),
    "stg_prices": Model("staging", history_to_store, ("raw_price",), "observed_at"),
    "int_products": Model("intermediate", identify_products, ("stg_products",)),
    "dim_products": Model("marts", product_dimension, ("int_products",)),
    "dim_date": Model("marts", calendar_dimension, ("spark", "as_of")),
    "fct_prices": Model(
        "marts", price_fact, ("stg_prices", "int_products"), "observed_at"
    ),
    "mart_price_trends": Model(
        "marts", trends_from_fact, ("fct_prices", "dim_products"), "price_month"
    ),
}

# An ungated build has two steps. Model chains within a step are independent and run concurrently.
_BUILD_STEPS = (
    (("stg_prices",), ("stg_products", "int_products", "dim_products")),
    (("fct_prices", "mart_price_trends"), ("dim_date",)),
)


@dataclass(frozen=True)
class BuildReport:
    """The row count of each model (None if skipped) and the data quality check results."""

    rows: Mapping[str, int | None]
    checks: CheckReport = CheckReport(())

    @property
    def failed(self) -> bool:
        return self.checks.failed

    @property
    def nodes(self) -> list[tuple[str, str, int | None]]:
        """The name, status and row or failure count of every model and check."""
        models = [
            (name, SKIP if n is None else STATUS_BUILT, n)
            for name, n in self.rows.items()
        ]
        return models + [
            (".".join(r.check.key), r.status, r.failures) for r in self.checks.results
        ]

    @property
    def totals(self) -> dict[str, int]:
        return dict(Counter(status for _, status, _ in self.nodes))

    def models_frame(self, spark: SparkSession) -> DataFrame:
        models = [
            (name, MODELS[name].layer, row_count)
            for name, row_count in self.rows.items()
        ]
        return create_report_df(
            spark, models, "model string, layer string, row_count bigint"
        )

    def nodes_frame(self, spark: SparkSession) -> DataFrame:
        return create_report_df(
            spark, self.nodes, "node string, status string, row_count bigint"
        )


def ancestors(name: str) -> set[str]:
    """Return the upstream models that a model depends on, directly or transitively."""
    parents = [parent for parent in MODELS[name].inputs if parent in MODELS]
    return set(parents).union(*map(ancestors, parents))


def build(
    target: Target,
    raw: RawSnapshot,
    *,
    as_of: date | None = None,
    models: Collection[str] | None = None,
) -> BuildReport:
    """Rebuild all or selected models and publish them together, without data quality gates.

    Unselected upstream models are read from the target, or built if they do not exist yet.
    ``as_of`` is the end date of the date dimension and defaults to the latest observation date.
    """
    selected = set(MODELS if models is None else models)
    if unknown := selected - set(MODELS):
        raise ValueError(f"no such model: {', '.join(sorted(unknown))}")
    with target.change() as draft:
        builder = _Builder(draft, raw, as_of)
        selected |= set().union(*map(ancestors, selected)) - set(draft.tables)
        for step in _BUILD_STEPS:
            chains = [[name for name in chain if name in selected] for chain in step]
            run_concurrently(target.spark, builder.write, chains)
    report = BuildReport(
        draft.row_counts(*(name for name in MODELS if name in selected))
    )
    log.info("built %s", report.rows)
    return report


def build_with_quality_gates(
    target: Target,
    raw: RawSnapshot,
    known_retailers: DataFrame,
    *,
    as_of: date | None = None,
) -> BuildReport:
    """Build the models with data quality checks that stop bad data from propagating downstream.

    A model is skipped, keeping its existing table, if a check that reads only its upstream models
    has an error status. Checks that read a skipped model are also skipped.
    """
    results: dict[Check, CheckResult] = {}
    with target.change() as draft:
        builder = _Builder(draft, raw, as_of)
        read_table = make_suite_reader(draft, known_retailers)

        def passes_checks(models: set[str]) -> bool:
            runnable = [
                c
                for c in STAR_SCHEMA_CHECKS
                if c.models <= models & set(builder.written)
            ]
            pending = [check for check in runnable if check not in results]
            results.update(zip(pending, run_checks(pending, read_table), strict=True))
            return all(results[check].status != ERROR for check in runnable)

        for name in MODELS:
            if passes_checks(ancestors(name)):
                builder.write([name])
        passes_checks(set(MODELS))

    report = BuildReport(
        dict.fromkeys(MODELS) | draft.row_counts(*builder.written),
        CheckReport([results.get(c, CheckResult(c, None)) for c in STAR_SCHEMA_CHECKS]),
    )
    report.checks.log_summary()
    log.info("gated build: %s", report.totals)
    return report


def rebuild_months(draft: Draft, months: Collection[int]) -> None:
    """Rebuild the given month partitions (yyyyMM) of the fact and mart from the stored history."""
    for name in ("fct_prices", "mart_price_trends"):
        inputs = (
            draft.read(parent, months if MODELS[parent].month_of else None)
            for parent in MODELS[name].inputs
        )
        _write_model(draft, name, MODELS[name].derive(*inputs), months)


class _Builder:
    """Writes models to a draft, reading their upstream models from the same draft."""

    def __init__(self, draft: Draft, raw: RawSnapshot, as_of: date | None) -> None:
        self.written: list[str] = []
        self._draft = draft
        self._raw = raw.checked()
        self._as_of = as_of

    def write(self, names: Iterable[str]) -> None:
        for name in names:
            model = MODELS[name]
            _write_model(
                self._draft, name, model.derive(*map(self._input, model.inputs))
            )
            self.written.append(name)

    def _input(self, name: str) -> object:
        match name:
            case "raw_product":
                return self._raw.products
            case "raw_price":
                return self._raw.prices
            case "spark":
                return self._raw.prices.sparkSession
            case "as_of" if "stg_prices" in self.written:
                return self._as_of or get_latest_date(
                    self._draft.read_last_partition("stg_prices")
                )
            case "as_of":
                return self._as_of or get_latest_date(
                    parse_raw_prices(self._raw.prices)
                )
        return self._draft.read(name)


def _write_model(
    draft: Draft, name: str, df: DataFrame, months: Collection[int] | None = None
) -> None:
    model = MODELS[name]
    partition_by = month_key(model.month_of) if model.month_of else None
    written_df = draft.replace(name, df, partition_by, only=months, clustered=True)
    if name == "fct_prices":
        verify_fact_rows(written_df, draft.read("stg_prices", months))
