"""Tests for publishing analytics to a target and reclaiming storage from superseded writes."""

from __future__ import annotations

from datetime import date

from shelfledger.models.stored import FACT, MART
from shelfledger.plans import queries
from shelfledger.plans.reclaim import reclaim_storage
from shelfledger.sources.target import Target
from tests.builders import listing, price, write_tables
from tests.support import assert_same_rows, column


def test_reclaim_deletes_own_superseded_writes_and_only_lists_those_of_other_jobs(
    spark, target
):
    Target(spark, target.root).replace("a", spark.range(1))
    other_job_paths = target.latest().paths("a")
    for row_count in (2, 3):
        target.replace("a", spark.range(row_count))

    (dry_run_report,) = reclaim_storage(target, list_only=True)
    assert dry_run_report.freed_bytes == 0 and len(target.unused_folders()) == 2
    (report,) = reclaim_storage(target)
    assert 0 < report.freed_bytes == dry_run_report.unused_bytes - report.unused_bytes
    assert target.unused_folders() == other_job_paths
    assert reclaim_storage(target)[0].freed_bytes == 0
    assert column(target.read("a"), "id") == [0, 1, 2]


def test_reclaim_deletes_superseded_builds_and_month_partitions(spark, tmp_path):
    products = [listing("1")]
    april = date(2024, 4, 1)
    may = date(2024, 5, 1)
    data_dir = write_tables(
        tmp_path,
        prior_product=products,
        prior_price=[price("1", "2024-04-01")],
        raw_product=products,
        raw_price=[price("1", "2024-04-01"), price("1", "2024-05-01")],
        price_feed=[(date(2024, 5, 2), *price("1", "2024-05-01"))],
    )
    partition_states = [
        (1, april, "freed"),
        (2, april, "live"),
        (2, may, "freed"),
        (3, may, "live"),
    ]
    assert_same_rows(
        queries.reclaim_replaced_storage(spark, data_dir),
        [
            (model, run, month, 1, state, int(state == "live"))
            for model in (FACT, MART)
            for run, month, state in partition_states
        ],
    )


def test_publish_analytics_overwrites_results_and_preserves_other_tables(
    spark, tmp_path, target
):
    products = [listing(name, name=name) for name in ("tea", "rice", "oats")]
    prices = [
        price(row[0], f"2024-0{month}-01", str(amount))
        for amount, row in enumerate(products, 1)
        for month in (3, 4)
    ]
    data_dir = write_tables(
        tmp_path,
        raw_product=[*products, listing(None)],
        raw_price=[*prices, price("tea", "junk")],
    )
    target.replace("other", spark.range(1))
    counts = dict(
        queries.publish_analytics(spark, data_dir, target.root).drop("kind").collect()
    )
    assert len(counts) == 7
    assert (counts["quarantine_products"], counts["quarantine_prices"]) == (1, 1)
    assert (counts["approx_distinct_products"], counts["price_from_description"]) == (
        6,
        3,
    )

    rerun_df = queries.publish_analytics(spark, data_dir, target.root, ["daily_prices"])
    assert_same_rows(rerun_df, [("daily_prices", "table", 6)])
    latest_version = Target(spark.newSession(), target.root).latest()
    assert latest_version.read("daily_prices", [202404]).count() == 3
    assert latest_version.read("other").count() == 1
