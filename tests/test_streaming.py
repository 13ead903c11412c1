"""Tests for streaming jobs under restarts, batch replays and late-arriving data."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal
from functools import partial
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException

from shelfledger.models.products import ProductCatalog
from shelfledger.models.staging import find_hot_daily_ids
from shelfledger.sources.target import Draft, Target
from shelfledger.sources.uploads import ACCEPTED_TABLE
from shelfledger.sql_text import has_statement
from shelfledger.streaming import (
    alerts,
    facts,
    loads,
    monitors,
    queries,
    sessions,
    weekly,
)
from shelfledger.streaming.runner import (
    run_job,
    read_delivery_stream,
    read_upload_stream,
)
from tests.builders import PRICE_HEADER, create_input_df, listing, price, write_table
from tests.plain_csv import read_upload
from tests.support import (
    SimulatedJobFailure,
    assert_same_rows,
    column,
    run_sql,
    run_named_sql,
    stopping_at,
)

BARCODE = "4006381333931"


class StreamingJobHarness:
    """Write deliveries to an inbox directory and restart the streaming job on each run."""

    def __init__(self, target: Target, inbox: Path) -> None:
        self.target, self.inbox = target, inbox

    def deliver(self, day: int, *rows: tuple) -> None:
        dated_rows = [(date(2025, 7, day), *row) for row in rows]
        write_table(self.inbox / str(day) / "rows.parquet", "price_feed", dated_rows)

    def run(self, job, transform=lambda stream_df: stream_df) -> None:
        stream_df = transform(read_delivery_stream(self.target.spark, str(self.inbox)))
        run_job(stream_df, self.target, "job", job)

    def run_and_stop_after_publishing(self, *args) -> None:
        """Fail after the target commit but before the checkpoint commit, forcing a batch replay."""

        def commit_then_fail(*file_args, commit=self.target.files.create_text):
            commit(*file_args)
            raise SimulatedJobFailure("stopped after publishing")

        with patch.object(self.target.files, "create_text", commit_then_fail):
            with pytest.raises(
                StreamingQueryException, match="stopped after publishing"
            ):
                self.run(*args)


@pytest.fixture
def feed(target, tmp_path) -> StreamingJobHarness:
    return StreamingJobHarness(target, tmp_path / "inbox")


@pytest.fixture(scope="module")
def catalog(spark) -> ProductCatalog:
    products = [listing("1", "alder", upc=BARCODE), listing("2", "birch", upc=BARCODE)]
    return ProductCatalog.from_raw(
        create_input_df(spark, "raw_product", products)
    ).prepare_for_reuse()


def test_batch_is_applied_exactly_once_on_failure_before_or_after_commit(feed, target):
    feed.deliver(2, price("1", "2025-07-01"))
    with stopping_at(loads.DELIVERY_LOG):
        feed.run(loads.append_deliveries)
    assert target.latest().tables == []

    feed.run_and_stop_after_publishing(loads.append_deliveries)
    feed.deliver(3, price("1", "2025-07-01"), price("1", "junk"))
    feed.deliver(4, price("1", "2025-07-03"), price("1", "2025-07-02"))
    feed.run(loads.append_deliveries)
    assert column(target.read(loads.DELIVERY_LOG), "rows_added") == [0, 1, 2]
    assert target.read(loads.DELIVERED_PRICES).count() == 3


def test_deliveries_overwrite_table_until_watermark_exists(feed, target):
    feed.deliver(2, price("first", "junk"))
    feed.run(loads.append_deliveries)
    feed.deliver(3, price("second", "junk"), price("second", "2025-07-02"))
    feed.run(loads.append_deliveries)
    assert column(target.read(loads.DELIVERED_PRICES), "product_id") == [
        "second",
        "second",
    ]


def test_late_superseding_row_retracts_price_from_mart(feed, target, catalog):
    job = partial(facts.update_trends, catalog=catalog)
    feed.deliver(
        2, price("1", "2025-03-01", "4.00"), price("1", "2025-07-01", "5.00", "6.00")
    )
    feed.run(job)
    feed.deliver(3, price("1", "2025-03-01", "0"), price("1", "2025-07-01", "3.00"))
    with stopping_at(facts.FEED_TRENDS):
        feed.run(job)
    feed.run(job)
    mart_df = target.read(facts.FEED_TRENDS)
    assert_same_rows(
        mart_df.select("observations", "median_price", "on_sale_count"), [(1, 3.0, 0)]
    )


def test_retracted_offer_falls_back_to_previous_offer(feed, target, catalog):
    job = partial(facts.update_cheapest_offers, catalog=catalog)
    feed.deliver(2, price("1", "2025-05-01", "9.00"), price("1", "2025-07-01", "1.00"))
    feed.run(job)
    feed.deliver(3, price("1", "2025-07-01", "0"), price("2", "2025-07-02", "2.00"))
    feed.run(job)
    assert_same_rows(
        target.read(facts.CHEAPEST_OFFERS),
        [(BARCODE, 2, "birch", 2, datetime(2025, 7, 2), 9)],
    )


def test_known_prices_persist_across_restarts_and_ignore_older_rows(
    feed, target, catalog
):
    job = partial(alerts.alert_on_drops, catalog=catalog)
    feed.deliver(
        2, price("1", "2025-07-01", "10.00"), price("2", "2025-07-01", "10.00")
    )
    feed.run(job)
    feed.deliver(3, price("1", "2025-06-01", "1.00"))
    feed.deliver(4, price("1", "2025-07-03", "9.00"), price("2", "2025-07-03", "9.01"))
    with stopping_at(alerts.KNOWN_PRICES):
        feed.run(job)
    feed.run(job)
    alerts_df = target.read(alerts.ALERTS_TABLE).select(
        "vendor", "price", "previous_price"
    )
    assert_same_rows(alerts_df, [("alder", Decimal(9), Decimal(10))])


def test_late_row_merges_two_sessions_across_month_boundary(feed, target, catalog):
    job = partial(sessions.update_sessions, catalog=catalog)
    feed.deliver(2, price("1", "2025-06-30 23:20"), price("1", "2025-07-01 00:20"))
    feed.run(job)
    assert target.read(sessions.SCRAPE_SESSIONS).count() == 2
    feed.deliver(3, price("1", "2025-06-30 23:50"), price("1", "2025-06-30 23:20"))
    feed.run(job)
    start = datetime(2025, 6, 30, 23, 20)
    end = datetime(2025, 7, 1, 0, 20)
    assert_same_rows(
        target.read(sessions.SCRAPE_SESSIONS), [("alder", start, end, 3, 1)]
    )


def test_future_timestamp_does_not_close_daily_windows_and_late_rows_are_stored(
    feed, target, catalog
):
    job = partial(monitors.count_coverage, catalog=catalog)
    feed.deliver(2, price("1", "2025-07-01"), price("1", "2099-01-01"))
    feed.run(job)
    feed.deliver(4, price("1", "2025-07-01"), price("1", "2025-07-01 08:00"))
    feed.deliver(5, price("1", "2025-07-01 09:00"))
    feed.run(job)
    assert_same_rows(
        target.read(monitors.DAILY_COVERAGE).select(
            "price_date", "received_rows", "observations"
        ),
        [(date(2025, 7, 1), 3, 2), (date(2099, 1, 1), 1, 1)],
    )
    assert column(target.read(monitors.LATE_ROWS), "delivered_on") == [date(2025, 7, 5)]


def test_weekly_totals_are_correct_after_batch_replay(spark, feed, target, catalog):
    hot_ids = find_hot_daily_ids(create_input_df(spark, "price_feed"))
    aggregate_weekly = partial(weekly.weekly_health, catalog=catalog, hot_ids=hot_ids)
    feed.deliver(5, price("1", "2099-01-01"))
    feed.run_and_stop_after_publishing(weekly.store_weeks, aggregate_weekly)
    feed.deliver(6, price("1", "junk"))
    feed.deliver(7, price("1", "2025-07-06"))
    feed.run(weekly.store_weeks, aggregate_weekly)
    assert_same_rows(
        target.read(weekly.WEEKLY_HEALTH).select(
            "week_start", "received_rows", "bad_time"
        ),
        [(date(2025, 6, 30), 2, 1), (date(2025, 7, 7), 1, 0)],
    )


def test_late_delivery_for_closed_weekly_window_is_logged(spark, feed, catalog, caplog):
    hot_ids = find_hot_daily_ids(create_input_df(spark, "price_feed"))
    aggregate_weekly = partial(weekly.weekly_health, catalog=catalog, hot_ids=hot_ids)
    for day in (30, 1):
        feed.deliver(day, price("1", "2025-07-01"))
        feed.run(weekly.store_weeks, aggregate_weekly)
    assert "left out 1 totals" in caplog.text


def test_uploads_are_recorded_once_including_empty_files_and_duplicate_names(
    spark, target, tmp_path
):
    inbox = tmp_path / "the inbox"
    content = PRICE_HEADER + "1,2025-07-01,2.00,,,\ntoo,short\n"
    for new_files in (
        {"a/1.csv": content, "b/1.csv": content, "b/no rows.csv": ""},
        {"2.csv": ""},
    ):
        for name, text in new_files.items():
            (inbox / name).parent.mkdir(parents=True, exist_ok=True)
            (inbox / name).write_text(text)
        job = partial(loads.load_files, inbox=str(inbox))
        run_job(read_upload_stream(spark, str(inbox)), target, "uploads", job)
    history_df = target.read(loads.LOAD_HISTORY)
    assert_same_rows(
        history_df.drop("file_id"),
        [
            ("a/1.csv", 1, 1),
            ("b/1.csv", 1, 1),
            ("b/no rows.csv", 0, 0),
            ("2.csv", 0, 0),
        ],
    )
    loaded_file_ids = column(history_df.filter("loaded_rows > 0"), "file_id")
    assert column(target.read(ACCEPTED_TABLE), "file_id") == loaded_file_ids


@pytest.mark.parametrize(
    "name", [name for name in vars(queries) if name.startswith("stream_")]
)
def test_query_resumes_after_failure_in_second_batch(spark, small_dir, target, name):
    query = getattr(queries, name)
    original_write = Draft._write

    def fail_on_second_batch(draft, *args):
        if draft.number == 2:
            raise SimulatedJobFailure("stopped in the second batch")
        return original_write(draft, *args)

    with patch.object(Draft, "_write", fail_on_second_batch):
        with pytest.raises(StreamingQueryException, match="second batch"):
            query(spark, small_dir, target.root)
    sql_result = run_named_sql(small_dir, name) if has_statement(name) else None
    expected = sql_result or query(spark, small_dir).collect()
    assert_same_rows(query(spark, small_dir, target.root), expected)


def test_streamed_uploads_match_reference_parser(spark, medium_dir, target):
    _, files = run_sql(medium_dir, "FROM staged_files")
    reference = [
        (file_id, name, *read_upload(content)) for file_id, name, content in files
    ]
    assert_same_rows(
        queries.stream_staged_files(spark, medium_dir, target.root),
        [
            (file_id, name, len(rows), rejected_count)
            for file_id, name, rows, rejected_count in reference
        ],
    )
    accepted_rows = [
        (file_id, *row) for file_id, _, rows, _ in reference for row in rows
    ]
    assert_same_rows(target.read(ACCEPTED_TABLE), accepted_rows)
