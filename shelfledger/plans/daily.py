"""Daily pipeline: ingest downloaded archives, rebuild the models and run data quality checks."""

from __future__ import annotations

import logging
from datetime import date, timedelta

from pyspark.sql import DataFrame

from shelfledger.plans.build import build
from shelfledger.plans.ingest import ingest_archives
from shelfledger.plans.lease import DEFAULT_LEASE, exclusive_run
from shelfledger.plans.raw_loads import read_stored_snapshot
from shelfledger.quality.checks import CheckReport
from shelfledger.quality.suite import check_target
from shelfledger.sources.target import Target

log = logging.getLogger(__name__)

CHECK_RESULTS = "check_results"

_PROGRESS_KEY = "daily_run"


def run_daily(
    target: Target,
    archives: DataFrame,
    known_retailers: DataFrame,
    run_date: date,
    lease: timedelta = DEFAULT_LEASE,
) -> CheckReport:
    """Update a target through ``run_date``, then store and return its check results.

    Missed days need no separate backfill. If a stage raises, later stages do not run, and the
    next run for the same date resumes from that stage. Failed checks do not trigger a rollback.
    """
    stages = {
        "ingest": lambda: ingest_archives(target, archives, until=run_date),
        "build": lambda: build(
            target, read_stored_snapshot(target.latest()), as_of=run_date
        ),
    }
    with exclusive_run(target, lease):
        completed = (
            target.latest().state.get(_PROGRESS_KEY, {}).get(run_date.isoformat(), [])
        )
        for stage, run_stage in stages.items():
            if stage in completed:
                log.info("%s for %s is already done", stage, run_date)
                continue
            run_stage()
            completed.append(stage)
            with target.change() as draft:
                draft.state[_PROGRESS_KEY] = {run_date.isoformat(): completed}

        report = check_target(target, known_retailers)
        with target.change() as draft:
            draft.replace(CHECK_RESULTS, report.to_frame(target.spark).coalesce(1))
            del draft.state[_PROGRESS_KEY]
    return report
