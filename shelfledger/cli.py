"""The command line.

It exits with 1 if a check ends in an error or a snapshot is refused, and with 2 if the job could
not run because its input is missing, unreadable or unfit for the target, or another job holds that.
"""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shelfledger.catalog import named_queries
from shelfledger.models.products import ProductCatalog
from shelfledger.operators.skew import HotKeys
from shelfledger.plans.build import MODELS, build, build_with_quality_gates
from shelfledger.plans.candidate import PRODUCTION, compare_marts, get_named_target
from shelfledger.plans.daily import run_daily
from shelfledger.plans.ingest import ingest_archives, load_source
from shelfledger.plans.lease import DEFAULT_LEASE
from shelfledger.plans.merges import refresh_months
from shelfledger.plans.publish import RESULTS, publish_results
from shelfledger.plans.raw_loads import (
    MixedLoadError,
    append_past_mark,
    publish_if_consistent,
    replace_snapshot,
    read_stored_snapshot,
)
from shelfledger.plans.reclaim import reclaim_storage
from shelfledger.quality.suite import check_target
from shelfledger.session import start_session
from shelfledger.sources.archives import (
    BadArchiveError,
    archived_snapshot,
    list_archives,
)
from shelfledger.sources.inputs import MissingColumnsError, current_snapshot
from shelfledger.sources.target import ConcurrentWriteError, MissingTableError, Target
from shelfledger.streaming import alerts, facts, loads, monitors, sessions, weekly
from shelfledger.streaming.runner import (
    BatchJob,
    many_small_files,
    run_job,
    read_delivery_stream,
    read_upload_stream,
)

log = logging.getLogger(__name__)

Arguments = argparse.Namespace
# A command returns whether it failed.
Command = Callable[[SparkSession, Arguments], bool | None]

_MAX_DISPLAY_ROWS = 50
_EXPECTED_ERRORS = (
    BadArchiveError,
    ConcurrentWriteError,
    MissingColumnsError,
    MissingTableError,
    MixedLoadError,
)
_PRODUCT_STREAMS = {
    "facts": facts.upsert_facts,
    "trends": facts.update_trends,
    "offers": facts.update_cheapest_offers,
    "alerts": alerts.alert_on_drops,
    "checks": monitors.check_deliveries,
    "coverage": monitors.count_coverage,
    "sessions": sessions.update_sessions,
}


def main(argv: Sequence[str] | None = None) -> int:
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("shelfledger").setLevel(logging.INFO)
    try:
        failed = arguments.run(start_session(arguments.master), arguments)
    except _EXPECTED_ERRORS as error:
        log.error("%s", error)
        return 2
    return 1 if failed else 0


def _ingest(spark: SparkSession, args: Arguments) -> None:
    """Load each source's changed archive into the raw tables."""
    archives = _read_archives(spark, args.archives)
    report = ingest_archives(
        _target(spark, args), archives, incremental=args.incremental
    )
    _show(report.fetches.groupBy("action").count())


def _load(spark: SparkSession, args: Arguments) -> bool:
    """Load a snapshot from one zip archive or from Parquet into the raw tables."""
    read = (
        archived_snapshot if args.source.lower().endswith(".zip") else current_snapshot
    )
    target = _target(spark, args)
    snapshot = read(spark, args.source)
    refresh = replace_snapshot
    append = append_past_mark
    if args.source_id is not None:
        refresh = partial(load_source, source_id=args.source_id)
        append = partial(refresh, incremental=True)
    if args.incremental:
        append(target, snapshot)
        return False
    return not publish_if_consistent(target, snapshot, refresh=refresh).published


def _build(spark: SparkSession, args: Arguments) -> bool:
    """Build the star schema from the raw tables."""
    target = _target(spark, args)
    raw = (
        current_snapshot(spark, args.data)
        if args.data
        else read_stored_snapshot(target.latest())
    )
    if args.gate_with:
        report = build_with_quality_gates(
            target, raw, spark.read.parquet(args.gate_with), as_of=args.as_of
        )
    else:
        report = build(target, raw, as_of=args.as_of, models=args.models)
    _show(report.nodes_frame(spark))
    return report.failed


def _check(spark: SparkSession, args: Arguments) -> bool:
    """Run the data checks on a built target."""
    report = check_target(_target(spark, args), spark.read.parquet(args.retailers))
    _show(report.to_frame(spark))
    return report.failed


def _compare(spark: SparkSession, args: Arguments) -> None:
    """Show how a target's marts differ from those in production."""
    _show(compare_marts(get_named_target(spark, args.warehouse), _target(spark, args)))


def _daily(spark: SparkSession, args: Arguments) -> bool:
    """Ingest, build and check."""
    archives = _read_archives(spark, args.archives)
    retailers = spark.read.parquet(args.retailers)
    report = run_daily(
        _target(spark, args), archives, retailers, args.date, args.lease_hours
    )
    _show(report.to_frame(spark))
    return report.failed


def _refresh(spark: SparkSession, args: Arguments) -> None:
    """Merge new and late price rows into a built target, month by month."""
    refresh_months(_target(spark, args), spark.read.parquet(args.feed))


def _stream(spark: SparkSession, args: Arguments) -> None:
    """Run a streaming job on the files that arrive in a folder."""
    stream, job = _create_stream_and_job(
        get_named_target(spark, args.warehouse), args.job, args.inbox
    )
    with many_small_files(spark):
        run_job(stream, _target(spark, args), args.job, job, args.every)


def _create_stream_and_job(
    production: Target, name: str, inbox: str
) -> tuple[DataFrame, BatchJob]:
    if name == "uploads":
        return read_upload_stream(production.spark, inbox), partial(
            loads.load_files, inbox=inbox
        )
    deliveries = read_delivery_stream(production.spark, inbox)
    if name == "deliveries":
        return deliveries, loads.append_deliveries
    catalog = ProductCatalog(production.read("int_products")).prepare_for_reuse()
    if name in _PRODUCT_STREAMS:
        return deliveries, partial(_PRODUCT_STREAMS[name], catalog=catalog)
    hot_ids = HotKeys(production.read("stg_prices"), "product_daily_id")
    return weekly.weekly_health(deliveries, catalog, hot_ids), weekly.store_weeks


def _query(spark: SparkSession, args: Arguments) -> None:
    """Run a named query on a folder of input tables."""
    query = named_queries()[args.name]
    if args.target:
        if "target" not in inspect.signature(query).parameters:
            raise SystemExit(
                f"{args.name} stores no tables; keep its result with --output"
            )
        query = partial(query, target=args.target)
    _write_or_show(query(spark, args.data_dir), args.output)


def _publish(spark: SparkSession, args: Arguments) -> None:
    """Store analyses of a folder of input tables in a target, for later sessions."""
    _show(publish_results(_target(spark, args), args.data_dir, args.results))


def _unused(spark: SparkSession, args: Arguments) -> None:
    """List the superseded folders and files of a target, for a retention policy to clear."""
    target = _target(spark, args)
    reclaim_storage(target, list_only=True)
    for path in target.unused_folders():
        print(path)


def _sql(spark: SparkSession, args: Arguments) -> None:
    """Run Spark SQL on the tables of a target."""
    _target(spark, args).latest().register_views()
    _write_or_show(spark.sql(args.statement), args.output)


def _target(spark: SparkSession, args: Arguments) -> Target:
    return get_named_target(spark, args.warehouse, args.target)


def _read_archives(spark: SparkSession, path: str) -> DataFrame:
    return (
        spark.read.parquet(path)
        if path.endswith(".parquet")
        else list_archives(spark, path)
    )


def _write_or_show(frame: DataFrame, output: str | None) -> None:
    if output:
        frame.write.parquet(output)
    else:
        _show(frame)


def _show(frame: DataFrame) -> None:
    frame.show(_MAX_DISPLAY_ROWS, truncate=60)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="shelfledger", description=__doc__)
    parser.add_argument("--master", help="Spark master, unless spark-submit names one")
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(run: Command, own_target: bool = False) -> argparse.ArgumentParser:
        options = commands.add_parser(run.__name__.lstrip("_"), help=run.__doc__)
        options.set_defaults(run=run)
        options.add_argument("warehouse", help="folder that holds the targets")
        options.add_argument("--target", default=PRODUCTION, required=own_target)
        return options

    archives_help = "folder of zip files, or a .parquet table of fetches"
    retailers_help = "Parquet table of the expected retailers"
    output_help = "write the result to this new Parquet folder"

    options = command(_ingest)
    options.add_argument("archives", help=archives_help)
    options.add_argument(
        "--incremental", action="store_true", help="append only newer prices"
    )

    options = command(_load)
    options.add_argument(
        "source", help="zip file, or folder with raw_product and raw_price"
    )
    options.add_argument(
        "--incremental", action="store_true", help="append only newer prices"
    )
    options.add_argument(
        "--source-id", type=int, help="load as this source, beside ingested ones"
    )

    options = command(_build)
    options.add_argument(
        "--data", help="read the raw tables from this folder, not the target"
    )
    options.add_argument(
        "--as-of", type=date.fromisoformat, help="last day of the calendar"
    )
    mode = options.add_mutually_exclusive_group()
    mode.add_argument("--models", nargs="+", choices=MODELS, metavar="MODEL")
    mode.add_argument(
        "--gate-with", metavar="RETAILERS", help="check between the models"
    )

    command(_check).add_argument("retailers", help=retailers_help)
    command(_compare, own_target=True)
    command(_unused)

    options = command(_daily)
    options.add_argument("archives", help=archives_help)
    options.add_argument("retailers", help=retailers_help)
    options.add_argument("--date", type=date.fromisoformat, default=date.today())
    options.add_argument(
        "--lease-minutes",
        type=lambda minutes: timedelta(minutes=float(minutes)),
        default=DEFAULT_LEASE,
        help="take over from a run that has shown no sign of life for this long",
    )

    command(_refresh).add_argument("feed", help="Parquet table of raw price rows")

    options = command(_stream, own_target=True)
    options.add_argument(
        "job", choices=["uploads", "deliveries", *_PRODUCT_STREAMS, "weekly"]
    )
    options.add_argument("inbox")
    options.add_argument(
        "--every", help="keep running at this interval, such as '5 minutes'"
    )

    options = command(_publish)
    options.add_argument("data_dir")
    options.add_argument("--results", nargs="+", choices=RESULTS, metavar="RESULT")

    options = command(_sql)
    options.add_argument("statement")
    options.add_argument("--output", help=output_help)

    queries = named_queries()
    options = commands.add_parser(
        "query",
        help=_query.__doc__,
        epilog="\n".join(f"{name}: {query.__doc__}" for name, query in queries.items()),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    options.set_defaults(run=_query)
    options.add_argument("name", choices=queries, metavar="NAME")
    options.add_argument("data_dir")
    options.add_argument(
        "--target", help="keep the tables that the query stores in this folder"
    )
    options.add_argument("--output", help=output_help)
    return parser
