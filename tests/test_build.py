"""Test building the star schema in a target and updating it incrementally."""

from __future__ import annotations

import shutil
from datetime import date

import pytest

from shelfledger.models.stored import DIMENSION, FACT, HISTORY, MART, read_valid_prices
from shelfledger.plans import merges
from shelfledger.plans.build import build, build_with_quality_gates
from shelfledger.plans.candidate import (
    compare_marts,
    get_named_target,
    evaluate_candidate,
)
from shelfledger.quality.suite import check_target
from shelfledger.sources.inputs import current_snapshot, read_input
from shelfledger.sources.target import Target
from tests.builders import create_input_df, listing, price, retailers, snapshot
from tests.support import assert_same_rows, column, run_named_sql, stopping_at

PRODUCTS = [listing("1", sku="A")]
PRICES = [price("1", "2024-04-30", "4.00"), price("1", "2024-05-01", "5.00")]


@pytest.fixture(scope="module")
def built_once(spark, tmp_path_factory) -> str:
    root = str(tmp_path_factory.mktemp("built"))
    build(Target(spark, root), snapshot(spark, PRODUCTS, PRICES))
    return root


@pytest.fixture
def built(built_once, target) -> Target:
    shutil.copytree(built_once, target.root)
    return target


def _get_partition_files(target, table, month):
    return set(target.latest().read(table, [month]).inputFiles())


def test_interrupted_build_and_checks_leave_target_unchanged(spark, built):
    version = built.latest().number
    with stopping_at("int_products"):
        build(built, snapshot(spark))
    assert check_target(built, retailers(spark, "shop")).totals["PASS"] == 18
    assert built.latest().number == version
    assert built.read("stg_prices").count() == 2


def test_read_valid_prices_prunes_month_partitions(built):
    may_df = read_valid_prices(built.latest(), [202405])
    assert_same_rows(may_df.select("vendor", "current_price"), [("shop", 5)])
    assert _get_partition_files(built, FACT, 202404).isdisjoint(may_df.inputFiles())


def test_builds_only_selected_models_and_missing_dependencies(spark, target):
    raw = snapshot(spark, PRODUCTS, PRICES)
    first_report = build(target, raw, models=["dim_products"])
    assert first_report.rows == {
        "stg_products": 1,
        "int_products": 1,
        "dim_products": 2,
    }
    second_report = build(
        target, raw, models=["dim_products", "dim_date"], as_of=date(2024, 2, 10)
    )
    assert second_report.rows == {"dim_products": 2, "dim_date": 10}
    with pytest.raises(ValueError, match="no such model"):
        build(target, raw, models=["dim_shops"])


def test_failed_check_skips_downstream_models(spark, built):
    raw = snapshot(spark, PRODUCTS, [price(None, "2024-05-01")])
    report = build_with_quality_gates(built, raw, retailers(spark, "shop"))
    assert report.failed
    assert [name for name, row_count in report.rows.items() if row_count is None] == [
        "fct_prices",
        MART,
    ]
    assert report.totals == {"OK": 5, "PASS": 12, "ERROR": 1, "SKIP": 7}
    assert built.read("fct_prices").count() == 2


def test_warning_and_out_of_range_date_do_not_block_mart(spark, target):
    raw = snapshot(spark, PRODUCTS, [*PRICES, price("1", "1970-01-01")])
    report = build_with_quality_gates(target, raw, retailers(spark))
    assert report.totals == {"OK": 7, "PASS": 16, "WARN": 1, "ERROR": 1}
    assert report.rows[MART] == 3


def test_candidate_build_is_isolated_from_production(spark, built, tmp_path):
    version = built.latest().number
    known_retailers = retailers(spark, "shop")
    raw = snapshot(spark, PRODUCTS, [PRICES[0], price("1", "2024-05-01", "6.00")])
    checks, diff_df = evaluate_candidate(
        built, get_named_target(spark, str(tmp_path), "ci"), raw, known_retailers
    )
    assert not checks.failed
    assert ("fct_prices", 2, 2, 1, 1) in diff_df.collect()
    assert built.latest().number == version
    with pytest.raises(ValueError, match="of its own"):
        evaluate_candidate(built, built, raw, known_retailers)


def test_missing_candidate_marts_are_treated_as_empty(spark, built):
    assert ("fct_prices", 2, 0, 2, 0) in compare_marts(built, Target(spark)).collect()


def test_refresh_rewrites_only_affected_month_partitions(spark, built):
    tables = ("stg_prices", "fct_prices", MART)
    april_files = [_get_partition_files(built, table, 202404) for table in tables]
    feed_df = create_input_df(
        spark, "raw_price", [price("1", "2024-05-01", "0"), price("1", "2024-06-01")]
    )
    for _ in range(2):
        assert merges.refresh_months(built, feed_df) == [202405, 202406]
        # The zero price replaces May's only observation, so May is excluded from the mart.
        assert column(built.read(MART), "median_price") == [1.0, 4.0]
    assert [
        _get_partition_files(built, table, 202404) for table in tables
    ] == april_files


def test_merging_new_and_higher_priced_rows_preserves_existing_files(spark, target):
    build(target, snapshot(spark, PRODUCTS, PRICES), models=[HISTORY])
    may_files = _get_partition_files(target, HISTORY, 202405)
    feed_df = create_input_df(
        spark, "raw_price", [price("1", "2024-05-01", "9.00"), price("1", "2024-05-02")]
    )
    assert column(merges.merge_feed(target, feed_df), "merge_action") == [
        "inserted",
        "unchanged",
    ]
    assert may_files < _get_partition_files(target, HISTORY, 202405)


def test_single_row_update_rewrites_only_affected_file(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    target = Target(session, str(tmp_path / "a target 100%"))
    may_prices = [
        price(str(n), f"2024-05-{day:02}", "5.00")
        for n in range(9)
        for day in range(1, 25)
    ]
    merges.merge_feed(target, create_input_df(session, "raw_price", may_prices))
    files_before = _get_partition_files(target, HISTORY, 202405)

    merges.merge_feed(
        target,
        create_input_df(session, "raw_price", [price("3", "2024-05-10", "4.00")]),
    )
    assert (
        len(files_before) == 8
        and len(files_before - _get_partition_files(target, HISTORY, 202405)) == 1
    )
    (superseded_dir,) = target.unused_folders()
    assert (
        session.read.parquet(superseded_dir).select("observed_at").distinct().count()
        <= 4
    )
    assert column(target.read(HISTORY), "current_price") == [4] + [5] * (
        len(may_prices) - 1
    )


def test_incrementally_merged_history_matches_full_rebuild(spark, awkward_dir, target):
    build(target, current_snapshot(spark, awkward_dir), models=[HISTORY])
    feed_df = read_input(spark, awkward_dir, "price_feed")
    merges.merge_feed(target, feed_df.filter("day(delivered_on) > 17"))
    with stopping_at(HISTORY):
        merges.merge_feed(target, feed_df)
    merges.merge_feed(target, feed_df)
    history_df = target.read(HISTORY)
    columns = ", ".join(history_df.columns)
    assert_same_rows(
        history_df,
        run_named_sql(awkward_dir, "facts_by_history", columns, "history = 'merged'"),
    )


def test_append_facts_preserves_product_mapping_when_id_is_reused(spark, target):
    merges.append_facts(target, snapshot(spark, PRODUCTS, PRICES[:1]))
    for _ in range(2):
        merges.append_facts(target, snapshot(spark, [listing("1", sku="B")], PRICES))
    facts_df = target.read(FACT).join(target.read(DIMENSION), "product_key")
    assert_same_rows(
        facts_df.select("date_key", "sku"), [(20240430, "A"), (20240501, "B")]
    )
