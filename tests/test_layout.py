"""Tests that prices are shuffled and stored by listing.

Results must not depend on partitioning or join strategy. All test data is synthetic.
"""

from __future__ import annotations

import re
from datetime import date, datetime, timedelta
from decimal import Decimal
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    input_file_name,
    lit,
    spark_partition_id,
)

from shelfledger.catalog import named_queries
from shelfledger.learning.forecast import _build_weekly_history
from shelfledger.models.staging import clean_prices
from shelfledger.models.star import StarSchema
from shelfledger.plans import candidate
from shelfledger.plans.merges import merge_feed
from shelfledger.sources.inputs import current_snapshot
from shelfledger.sources.target import Target
from tests.builders import create_input_df, listing, price, write_tables
from tests.support import assert_same_rows, get_query_plan, run_named_sql

QUERIES = named_queries()
NOON_TIMESTAMP = "2024-03-02 12:00:00"


@pytest.fixture(scope="module")
def hot_dir(tmp_path_factory) -> str:
    """Write skewed tables: ID 1 is a hot key sharing a product with ID 2; other IDs have ties."""
    start = datetime(2024, 3, 1)
    prices = [
        price("1", str(start + timedelta(minutes=n)), f"{n % 7 + 1}")
        for n in range(4000)
    ]
    prices += [price("1", NOON_TIMESTAMP, "0.50")] * 2000 + [
        price("2", "2024-03-01 23:59:30", "9.00")
    ]
    prices += [
        price("3", NOON_TIMESTAMP, "0"),
        price("3", NOON_TIMESTAMP, "2.00"),
        price("3", "2024-03-03", "2.00"),
    ]
    prices += [
        price("4", NOON_TIMESTAMP, "$2.00"),
        price("4", NOON_TIMESTAMP, "2.00", "was 3"),
        price(None, NOON_TIMESTAMP),
    ]
    prices += [
        price("4", "never"),
        price("4", "2024-04-01"),
        price("unlisted", NOON_TIMESTAMP),
    ]
    products = [
        listing(str(n), name="Oats", brand="Mill", sku=str(max(n, 2)))
        for n in range(1, 5)
    ]
    feed = [
        price("4", NOON_TIMESTAMP, "1.00"),
        price(None, NOON_TIMESTAMP, "0.10"),
        price("3", "2024-04-09"),
    ]
    return write_tables(
        tmp_path_factory.mktemp("hot"),
        raw_product=products,
        raw_price=prices,
        price_feed=[(date(2024, 4, 10), *row) for row in feed],
    )


def get_shuffle_keys(plan: str) -> list[list[str]]:
    """Return the hash partitioning columns of each shuffle in a query plan."""
    shuffles = re.findall(r"Arguments: hashpartitioning\((.*)", plan)
    return [re.findall(r"(\w+)#\d+", keys) for keys in shuffles]


def run_with_plans(spark, data_dir, query_name):
    """Run a query and return its result, plus the plans of all Parquet writes and the result."""
    plans = []
    original_write = DataFrameWriter.parquet

    def record_plan_and_write(writer, *args):
        plans.append(get_query_plan(writer._df))
        original_write(writer, *args)

    with patch.object(DataFrameWriter, "parquet", record_plan_and_write):
        result_df = QUERIES[query_name](spark, data_dir)
    return result_df, "\n".join([*plans, get_query_plan(result_df)])


@pytest.mark.parametrize("session", ["spark", "spark_at_scale"])
def test_daily_prices_are_partitioned_by_listing_then_product(
    request, hot_dir, session
):
    daily_df, plans = run_with_plans(
        request.getfixturevalue(session), hot_dir, "daily_prices"
    )
    assert "_salt" in plans
    assert not any(
        {"price_date", "_cluster"} & set(keys) for keys in get_shuffle_keys(plans)
    )
    assert_same_rows(daily_df, run_named_sql(hot_dir, "daily_prices"))
    assert daily_df.agg(F.min("low_price")).first()[0] == Decimal("0.50")


def test_product_with_many_listings_is_preaggregated_by_day(spark, hot_dir):
    with patch("shelfledger.models.products._CROWDED_LISTINGS", 1):
        daily_df = StarSchema.from_folder(spark, hot_dir).daily_prices
    assert ["product_key", "price_date"] in get_shuffle_keys(get_query_plan(daily_df))
    assert_same_rows(daily_df, run_named_sql(hot_dir, "daily_prices"))


def test_conflicting_prices_are_detected_by_listing_and_joined_by_hash(
    spark_at_scale, hot_dir
):
    quarantined_df, plans = run_with_plans(spark_at_scale, hot_dir, "quarantine_prices")
    assert {"product_daily_id", "fingerprint"} <= {
        keys[0] for keys in get_shuffle_keys(plans)
    }
    assert_same_rows(quarantined_df, run_named_sql(hot_dir, "quarantine_prices"))


def test_each_listing_month_is_written_to_single_file(spark, tmp_path, target):
    prices = [
        price(str(n), f"2024-03-{day:02}") for n in range(20) for day in range(1, 11)
    ]
    data_dir = write_tables(tmp_path / "tables", raw_price=prices)
    # Disable AQE partition coalescing so this small input uses multiple tasks, like a large table.
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    QUERIES["build_star_schema"](session, data_dir, target.root, models=["stg_prices"])
    listing_files = (
        target.read("stg_prices")
        .select("product_daily_id", input_file_name())
        .collect()
    )
    assert (len(listing_files), len(set(listing_files))) == (200, 20)
    assert len({file for _, file in listing_files}) > 1


def test_fact_comparison_shuffles_by_salted_product_key(spark, hot_dir, tmp_path):
    fact_df = StarSchema.from_folder(spark, hot_dir).fact
    low_price_df = fact_df.filter("current_price < 1")
    facts_by_target = {
        "production": fact_df.union(low_price_df),
        "candidate": fact_df.filter("current_price != 9"),
    }
    targets = [
        candidate.get_named_target(spark, str(tmp_path), name)
        for name in facts_by_target
    ]
    for target, df in zip(targets, facts_by_target.values(), strict=True):
        target.replace("fct_prices", df)
    with patch.object(
        candidate, "MODELS", {"fct_prices": candidate.MODELS["fct_prices"]}
    ):
        diff_df = candidate.compare_marts(*targets)
    product_col, salt_col = get_shuffle_keys(get_query_plan(diff_df))[-1]
    assert product_col == "product_key" and salt_col.startswith("_salt")
    assert_same_rows(diff_df, [("fct_prices", 4009, 4006, 3, 0)])


def test_upsert_does_not_reshuffle_unchanged_rows(spark, target):
    prices = [price("1", f"2024-03-{day:02}", "2.00") for day in range(1, 29)]
    history_df = clean_prices(create_input_df(spark, "raw_price", prices))
    target.replace("stg_prices", history_df, lit(202403))
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    correction_df = create_input_df(session, "raw_price", [price("1", "2024-03-05")])
    merge_feed(Target(session, target.root), correction_df)
    merged_rows = (
        target.read("stg_prices").select("current_price", input_file_name()).collect()
    )
    assert sorted(amount for amount, _ in merged_rows) == [1] + [2] * 27
    assert len({file for amount, file in merged_rows if amount == 2}) == 1


DAILY_ANALYSES = [
    "price_changes",
    "filled_daily_prices",
    "forecast_prices",
    "inflated_old_prices",
    "price_from_description",
    "latest_prices",
    "sale_episodes",
    "weekday_patterns",
    "chained_price_index",
    "fixed_effects_price_index",
    "brand_price_summary",
]


@pytest.mark.parametrize("name", DAILY_ANALYSES)
def test_analysis_partitions_by_product_without_date(spark, hot_dir, name):
    shuffle_keys = get_shuffle_keys(run_with_plans(spark, hot_dir, name)[1])
    assert ["product_key"] in shuffle_keys
    assert not any({"product_key", "price_date"} <= set(keys) for keys in shuffle_keys)


def test_large_feed_merge_filters_history_to_feed_dates(spark_at_scale, hot_dir):
    merged_df, plans = run_with_plans(spark_at_scale, hot_dir, "merge_price_feed")
    assert "IN (20240302,20240409)" in plans
    assert_same_rows(merged_df, run_named_sql(hot_dir, "merge_price_feed"))


def test_observation_partition_size_is_bounded(spark, tmp_path):
    prices = [
        price(str(n), f"2024-03-{day:02}")
        for n in range(2000)
        for day in (1, 2, 2, 3, 4)
    ]
    star = StarSchema.from_folder(spark, write_tables(tmp_path, raw_price=prices))
    with patch("shelfledger.operators.skew._ROWS_PER_TASK", 300):
        partition_sizes = [
            n for _, n in star.sightings.groupBy(spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 8000
    assert max(partition_sizes) < 600


def test_churn_partitions_observations_by_salted_listing_key(spark, hot_dir):
    churn_df, plans = run_with_plans(spark, hot_dir, "assortment_churn")
    assert any(keys[-1].startswith("_salt") for keys in get_shuffle_keys(plans))
    assert_same_rows(churn_df, run_named_sql(hot_dir, "assortment_churn"))


def test_gap_filling_adds_no_shuffle(spark, hot_dir):
    filled_df = QUERIES["filled_daily_prices"](spark, hot_dir)
    assert get_shuffle_keys(get_query_plan(filled_df)) == []
    assert_same_rows(filled_df, run_named_sql(hot_dir, "filled_daily_prices"))


def test_forecast_history_partition_size_is_bounded(spark):
    daily_df = spark.range(10_000).select(
        (col("id") % 2000).cast("string").alias("product_key"),
        date_add(lit(date(2024, 3, 1)), (col("id") / 2000).cast("int") * 30).alias(
            "price_date"
        ),
        lit(Decimal("2.00")).alias("price"),
        lit(Decimal("3.00")).alias("old_price"),
    )
    with patch("shelfledger.operators.skew._ROWS_PER_TASK", 300):
        weekly_df = _build_weekly_history(daily_df)
    partition_sizes = [
        n for _, n in weekly_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 8000
    assert max(partition_sizes) < 600


SPLIT_DEDUP_KEYS = ["observed_at", "product_daily_id", "_split"]


def with_duplicate_prices(spark, data_dir) -> StarSchema:
    """Build a star schema in which every raw price is duplicated in another input split."""
    raw = current_snapshot(spark, data_dir)
    return StarSchema(raw._replace(prices=raw.prices.union(raw.prices)))


def test_hot_key_observations_are_repartitioned_before_deduplication(spark, hot_dir):
    observations_df = with_duplicate_prices(spark, hot_dir).observations
    assert SPLIT_DEDUP_KEYS in get_shuffle_keys(get_query_plan(observations_df))
    expected = run_named_sql(hot_dir, "stg_prices", "observed_at, product_daily_id")
    assert_same_rows(observations_df, expected)


@pytest.mark.parametrize("session", ["spark", "spark_at_scale"])
def test_hot_key_prices_are_repartitioned_before_deduplication(
    request, hot_dir, session
):
    daily_df = with_duplicate_prices(
        request.getfixturevalue(session), hot_dir
    ).daily_prices
    assert SPLIT_DEDUP_KEYS in get_shuffle_keys(get_query_plan(daily_df))
    assert_same_rows(daily_df, run_named_sql(hot_dir, "daily_prices"))


BOUNDED_ANALYSES = [
    "inflated_old_prices",
    "price_changes",
    "price_from_description",
    "latest_prices",
    "sale_episodes",
    "weekday_patterns",
    "chained_price_index",
    "fixed_effects_price_index",
    "brand_price_summary",
]


@pytest.mark.parametrize("name", BOUNDED_ANALYSES)
def test_analysis_sorts_prices_only_in_bounded_partitions(spark, hot_dir, name):
    # Use a different partition count: if they match, Spark optimizes away the shuffle under test.
    session = spark.newSession()
    session.conf.set(
        "spark.sql.shuffle.partitions", spark.sparkContext.defaultParallelism + 1
    )
    plans = run_with_plans(session, hot_dir, name)[1]
    assert SPLIT_DEDUP_KEYS in get_shuffle_keys(plans)
    assert "REPARTITION_BY_COL" not in plans
