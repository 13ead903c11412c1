"""Tests for raw table ingestion and the daily pipeline built on it."""

from __future__ import annotations

import os
import random
import time
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql.functions import raise_error

from shelfledger.plans import queries
from shelfledger.plans.daily import CHECK_RESULTS, run_daily
from shelfledger.plans.ingest import ingest_archives
from shelfledger.plans.lease import exclusive_run
from shelfledger.plans.raw_loads import (
    FETCH_LOG,
    RAW_PRICE,
    RAW_PRODUCT,
    append_past_mark,
    publish_if_consistent,
    read_stored_snapshot,
)
from shelfledger.sources.target import ConcurrentWriteError, Target
from tests.builders import (
    make_fetch_row,
    create_input_df,
    listing,
    price,
    retailers,
    snapshot,
    build_snapshot_zip,
    write_tables,
)
from tests.plain_csv import read_archive
from tests.support import assert_same_rows, column, run_sql, run_named_sql, stopping_at


def _ingest_sequentially(fetches) -> tuple[list, list, list]:
    """Return the expected fetch log and both raw tables by processing fetches in order."""
    change_markers, tables_by_source, log = {}, {}, []
    for archive_id, source, _, etag, last_modified, content in sorted(
        fetches, key=lambda f: (f[2], f[0])
    ):
        marker = etag or last_modified
        status, *archive_tables = read_archive(content)
        if marker and marker == change_markers.get(source):
            action = "skipped"
        elif status == "ok":
            action, tables_by_source[source], change_markers[source] = (
                "loaded",
                archive_tables,
                marker or change_markers.get(source),
            )
        else:
            action = "failed"
        row_counts = map(len, tables_by_source.get(source, ([], [])))
        log.append(
            (archive_id, source, action, change_markers.get(source), *row_counts)
        )
    return log, *(
        [row for tables in tables_by_source.values() for row in tables[i]]
        for i in (0, 1)
    )


def _assert_stored_tables_match(target, log, products, prices):
    stored = read_stored_snapshot(target.latest()).checked()
    assert_same_rows(target.read(FETCH_LOG).drop("fetched_at", "run"), log)
    assert_same_rows(stored.products, products)
    assert_same_rows(stored.prices, prices)


def test_multi_run_ingest_matches_sequential_reference(spark, target):
    rng = random.Random(6)
    # About a third of the synthetic downloads are corrupt, and change markers often repeat.
    fetches = [
        make_fetch_row(
            archive_id,
            rng.choice(
                [
                    b"junk",
                    build_snapshot_zip(),
                    build_snapshot_zip(f"{archive_id},shop\n", "1\n2\n"),
                ]
            ),
            source=rng.randrange(40),
            day=rng.randint(1, 6),
            etag=rng.choice(["a", "a", "b", "", None]),
            last_modified=rng.choice(["a", "", None]),
        )
        for archive_id in range(400)
    ]
    archives_df = create_input_df(spark, "source_archives", fetches)
    ingest_archives(target, archives_df, until=date(2024, 3, 3))
    with stopping_at(RAW_PRICE):
        ingest_archives(target, archives_df)
    _assert_stored_tables_match(
        target, *_ingest_sequentially(f for f in fetches if f[2].day <= 3)
    )

    log, products, prices = _ingest_sequentially(fetches)
    assert ingest_archives(target, archives_df).stored == (len(products), len(prices))
    _assert_stored_tables_match(target, log, products, prices)


def test_incremental_ingest_matches_sequential_reference(spark, target):
    rng = random.Random(7)
    timestamps = ["junk", "junk", "2024-03-01", "2024-03-02", "2024-03-03"]
    batches = [rng.choices(timestamps, k=rng.randrange(3)) for _ in range(240)]
    csv_texts = [
        "".join(f"{n},{ts}\n" for ts in batch) for n, batch in enumerate(batches)
    ]
    fetches = [
        make_fetch_row(
            n, build_snapshot_zip(prices=csv_text), source=n % 40, day=1 + n // 40
        )
        for n, csv_text in enumerate(csv_texts)
    ]

    def get_watermark(rows):
        return max((ts for _, ts in rows if ts != "junk"), default=None)

    rows_by_source, expected = {}, []
    for archive_id, batch in enumerate(batches):
        stored, rows = rows_by_source.get(archive_id % 40, []), [
            (str(archive_id), ts) for ts in batch
        ]
        if watermark := get_watermark(stored):
            rows = [row for row in rows if "junk" != row[1] > watermark]
        stored = rows_by_source[archive_id % 40] = (
            stored + rows if watermark else rows or stored
        )
        new_watermark = get_watermark(stored) and datetime.fromisoformat(
            get_watermark(stored)
        )
        expected.append(
            (archive_id, len(rows), len(batch) - len(rows), len(stored), new_watermark)
        )

    archives_df = create_input_df(spark, "source_archives", fetches)
    first_run_df = ingest_archives(
        target, archives_df, date(2024, 3, 2), incremental=True
    ).fetches
    second_run_df = ingest_archives(target, archives_df, incremental=True).fetches
    columns = ("archive_id", "added_rows", "dropped_rows", "price_rows", "mark")
    assert_same_rows(first_run_df.union(second_run_df).select(*columns), expected)
    prices_df = target.read(RAW_PRICE).select("product_id", "nowtime")
    assert_same_rows(
        prices_df, [row for rows in rows_by_source.values() for row in rows]
    )


def test_full_and_incremental_ingests_can_alternate(spark, target):
    def ingest(fetch_day, *price_days, incremental):
        content = build_snapshot_zip(
            prices="".join(f"{fetch_day},2024-03-0{day}\n" for day in price_days)
        )
        archives_df = create_input_df(
            spark,
            "source_archives",
            [make_fetch_row(fetch_day, content, day=fetch_day)],
        )
        ingest_archives(target, archives_df, incremental=incremental)
        return column(target.read(RAW_PRICE), "product_id")

    assert ingest(1, 1, incremental=False) == ["1"]
    (initial_path,) = target.latest().paths(RAW_PRICE)
    assert ingest(2, 1, 2, incremental=True) == ["1", "2"]
    assert initial_path in target.latest().paths(RAW_PRICE)
    assert ingest(3, 1, incremental=False) == ["3"]


def test_reloading_source_preserves_files_of_earlier_source(spark, target):
    fetches = [
        make_fetch_row(
            day, build_snapshot_zip(prices=f"{day}\n"), source=source, day=day
        )
        for day, source in ((1, 1), (2, 2), (3, 2))
    ]
    archives_df = create_input_df(spark, "source_archives", fetches)
    ingest_archives(target, archives_df, until=date(2024, 3, 1))
    (initial_path,) = target.latest().paths(RAW_PRICE)
    for day in (2, 3):
        ingest_archives(target, archives_df, until=date(2024, 3, day))
    assert initial_path in target.latest().paths(RAW_PRICE)
    assert column(target.read(RAW_PRICE), "product_id") == ["1", "3"]


def test_daily_mart_matches_sequential_reference(spark, medium_dir, target, tmp_path):
    log, products, prices = _ingest_sequentially(
        run_sql(medium_dir, "FROM source_archives")[1]
    )
    reference_dir = write_tables(
        tmp_path / "loaded", raw_product=products, raw_price=prices
    )
    mart_df = queries.daily_refresh(spark, medium_dir, target.root)
    assert_same_rows(mart_df, run_named_sql(reference_dir, "mart_price_trends"))
    _assert_stored_tables_match(target, log, products, prices)
    assert target.read(CHECK_RESULTS).count() == 18


def test_daily_run_resumes_after_failure_and_rebuilds_without_new_data(spark, target):
    archives_df = create_input_df(
        spark,
        "source_archives",
        [make_fetch_row(1, build_snapshot_zip("1,shop\n", "1,2024-02-29,2.00\n"))],
    )
    retailers_df = retailers(spark, "shop")
    with stopping_at("stg_products"):
        run_daily(target, archives_df, retailers_df, date(2024, 3, 1))
    assert target.latest().tables == [FETCH_LOG, RAW_PRICE, RAW_PRODUCT]

    unreadable_df = archives_df.withColumn(
        "archive_id", raise_error("ingest ran again").cast("long")
    )
    assert not run_daily(target, unreadable_df, retailers_df, date(2024, 3, 1)).failed
    raw_paths = target.latest().paths(RAW_PRICE)

    run_daily(target, archives_df, retailers_df, date(2024, 3, 5))
    assert target.latest().paths(RAW_PRICE) == raw_paths
    assert max(column(target.read("dim_date"), "date_key")) == 20240305
    assert column(target.read("mart_price_trends"), "observations") == [1]


def test_active_run_renews_lease_and_releases_it_on_exit(spark, target):
    lease_duration = timedelta(seconds=2)
    concurrent_target = Target(spark, target.root)
    with exclusive_run(target, lease_duration):
        time.sleep(3)
        with pytest.raises(ConcurrentWriteError), exclusive_run(
            concurrent_target, lease_duration
        ):
            pass
        target.replace("a", spark.range(1))
    with exclusive_run(concurrent_target):
        pass


def test_run_cannot_publish_after_expired_lease_is_taken_over(spark, target):
    with exclusive_run(target):
        three_minutes_ago = time.time() - 180
        os.utime(f"{target.root}/_leases/1", (three_minutes_ago, three_minutes_ago))
        with exclusive_run(Target(spark, target.root)):
            pass
        with pytest.raises(ConcurrentWriteError, match="taken over"):
            target.replace("a", spark.range(1))
    assert target.latest().tables == []


def test_appends_only_rows_after_watermark(spark, target):
    def load(*timestamps):
        return append_past_mark(
            target, snapshot(spark, [], [price("1", ts) for ts in timestamps])
        )

    assert load("junk").rows_added == 1
    assert load().stored.price_rows == 1
    assert load("2024-02-01 10:00", None).stored.price_rows == 2

    timestamps = ["2024-01-31", "2024-02-01T10:00:00", " 2024-02-01 10:01", "junk"]
    with stopping_at(RAW_PRICE):
        load(*timestamps)
    assert load(*timestamps).rows_added == 1
    paths = target.latest().paths(RAW_PRICE)
    assert load(*timestamps) == (0, (0, 3))
    assert target.latest().paths(RAW_PRICE) == paths


def test_snapshot_is_published_atomically_and_only_if_enough_prices_match_products(
    spark, target
):
    prices = [price("1", "2024-05-01"), price("2", "2024-05-01")]
    half_matched_result = publish_if_consistent(
        target, snapshot(spark, [listing("1")], prices)
    )
    assert half_matched_result == (0.5, True, (1, 2))
    unmatched_result = publish_if_consistent(
        target, snapshot(spark, [listing("3")] * 2, prices)
    )
    assert unmatched_result == (0.0, False, (1, 2))
    with stopping_at(RAW_PRICE):
        publish_if_consistent(target, snapshot(spark, [listing("2")], prices))
    assert column(target.read(RAW_PRODUCT), "id") == ["1"]
