"""Tests for manual snapshot loads into a target that also ingests fetched archives."""

from __future__ import annotations

import pytest

from shelfledger.plans.ingest import ingest_archives, load_source
from shelfledger.plans.raw_loads import (
    RAW_PRICE,
    RAW_PRODUCT,
    MixedLoadError,
    append_past_mark,
    replace_snapshot,
)
from tests.builders import (
    make_fetch_row,
    create_input_df,
    listing,
    price,
    snapshot,
    build_snapshot_zip,
)
from tests.support import assert_same_rows


def _build_product_snapshot(spark, product_id: str, *days: str):
    return snapshot(
        spark, [listing(product_id)], [price(product_id, day) for day in days]
    )


def _read_raw_prices(target):
    return target.read(RAW_PRICE).select("source_id", "product_id", "nowtime")


def test_incremental_ingest_resumes_after_backfill_and_full_reload(spark, target):
    def ingest(*fetches):
        report = ingest_archives(
            target, create_input_df(spark, "source_archives", fetches), incremental=True
        )
        return report.fetches.select("archive_id", "action", "price_rows")

    archive = build_snapshot_zip("b,shop\n", "b,2024-02-02\nb,2024-02-03\n")
    other_source_rows = [(2, "b", "2024-02-02"), (2, "b", "2024-02-03")]

    load_source(
        target, _build_product_snapshot(spark, "a", "2024-02-01", "2024-02-02"), 1
    )
    first_report_df = ingest(
        make_fetch_row(1, archive, etag="x"), make_fetch_row(2, archive, source=2)
    )
    assert_same_rows(first_report_df, [(1, "loaded", 3), (2, "loaded", 2)])
    backfilled_rows = [
        (1, "a", "2024-02-01"),
        (1, "a", "2024-02-02"),
        (1, "b", "2024-02-03"),
    ]
    assert_same_rows(_read_raw_prices(target), backfilled_rows + other_source_rows)

    load_source(target, _build_product_snapshot(spark, "c", "2024-02-01"), 1)
    assert_same_rows(
        _read_raw_prices(target), [(1, "c", "2024-02-01"), *other_source_rows]
    )
    assert_same_rows(
        target.read(RAW_PRODUCT).select("source_id", "id"), [(1, "c"), (2, "b")]
    )
    assert_same_rows(
        ingest(make_fetch_row(3, archive, day=2, etag="x")), [(3, "loaded", 3)]
    )


def test_incremental_load_tracks_watermark_per_source_and_is_idempotent(spark, target):
    def append(source_id: int, product_id: str, *days: str) -> None:
        load_source(
            target,
            _build_product_snapshot(spark, product_id, *days),
            source_id,
            incremental=True,
        )

    append(2, "z", "2024-12-31")
    append(1, "a", "no time")
    append(1, "a")
    assert_same_rows(
        _read_raw_prices(target), [(1, "a", "no time"), (2, "z", "2024-12-31")]
    )
    append(1, "b", "2024-02-01")
    for _ in range(2):
        append(1, "c", "2024-02-01", "2024-02-02")
    expected = [(1, "b", "2024-02-01"), (1, "c", "2024-02-02"), (2, "z", "2024-12-31")]
    assert_same_rows(_read_raw_prices(target), expected)


def test_load_without_source_id_is_rejected_when_target_has_source_ids(spark, target):
    load_source(target, _build_product_snapshot(spark, "a", "2024-02-01"), 1)
    for load in (replace_snapshot, append_past_mark):
        with pytest.raises(MixedLoadError, match="name the snapshot's source"):
            load(target, _build_product_snapshot(spark, "b", "2024-02-02"))
    assert_same_rows(_read_raw_prices(target), [(1, "a", "2024-02-01")])


def test_load_with_source_id_is_rejected_when_target_lacks_source_ids(spark, target):
    replace_snapshot(target, _build_product_snapshot(spark, "a", "2024-02-01"))
    with pytest.raises(MixedLoadError, match="without a source"):
        ingest_archives(
            target,
            create_input_df(
                spark, "source_archives", [make_fetch_row(1, build_snapshot_zip())]
            ),
        )
    with pytest.raises(MixedLoadError, match="without a source"):
        load_source(target, _build_product_snapshot(spark, "b"), 1)
