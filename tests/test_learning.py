"""Tests for ML model accuracy on held-out data and for data leakage."""

from __future__ import annotations

import math
from collections import Counter
from datetime import timedelta
from statistics import fmean

import numpy as np
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, lower, nullif, trim, when

from shelfledger.learning import queries
from shelfledger.learning.barcodes import _generate_candidates, propose_barcodes
from shelfledger.learning.categories import categorise
from shelfledger.learning.expected_price import (
    predict_listing_prices,
    train_price_model,
)
from shelfledger.learning.forecast import backtest_forecasts
from shelfledger.learning.pricing_styles import cluster_styles, compute_pricing_features
from shelfledger.learning.sale_odds import backtest_sale_probability
from shelfledger.learning.training import is_held_out
from shelfledger.models.star import StarSchema
from shelfledger.operators.rows import create_report_df
from shelfledger.operators.set_similarity import set_id
from shelfledger.sources.scratch import materialize
from tests.builders import listing, price, snapshot, write_tables
from tests.support import assert_same_rows


@pytest.fixture(scope="module")
def daily(spark, medium_dir) -> DataFrame:
    return materialize(StarSchema.from_folder(spark, medium_dir).daily_prices)


@pytest.fixture(scope="module")
def dimension(spark, medium_dir) -> DataFrame:
    return materialize(StarSchema.from_folder(spark, medium_dir).catalog.dimension)


def _by_key(rows, value_col: str, *key_cols: str) -> dict:
    return {
        tuple(row[name] for name in ("product_key", *key_cols)): row[value_col]
        for row in rows
    }


def test_forecasts_beat_last_price_baseline_without_leakage(daily):
    rows = backtest_forecasts(daily).predictions.collect()
    observed_rows = [row for row in rows if row.actual_price]

    def compute_clipped_log_mse(prediction_col):
        ratios = (
            float(row[prediction_col]) / row.actual_price for row in observed_rows
        )
        return fmean(min(abs(math.log(ratio)), 0.5) ** 2 for ratio in ratios)

    assert compute_clipped_log_mse("forecast_price") <= 0.9 * compute_clipped_log_mse(
        "last_price"
    )

    daily_rows = sorted(daily.select("price_date", "product_key", "price").collect())
    cutoff = daily_rows[-1].price_date - timedelta(28)
    last_prices = {
        key: amount
        for day, key, amount in daily_rows
        if cutoff - timedelta(56) < day <= cutoff
    }
    assert _by_key(rows, "last_price", "week_ahead") == {
        (key, week): amount
        for key, amount in last_prices.items()
        for week in (1, 2, 3, 4)
    }

    future_multiplier = when(col("price_date") > cutoff, 2).otherwise(1)
    rerun_df = backtest_forecasts(
        daily.withColumn("price", col("price") * future_multiplier)
    ).predictions
    assert _by_key(rerun_df.collect(), "forecast_price", "week_ahead") == pytest.approx(
        _by_key(rows, "forecast_price", "week_ahead")
    )


def test_sale_probability_beats_base_rate_without_leakage(daily):
    predictions_df, metrics = backtest_sale_probability(daily)
    rows = predictions_df.collect()
    assert len({row.week_start for row in rows}) == 8
    assert metrics["error"] == pytest.approx(
        fmean((r.probability - r.on_sale) ** 2 for r in rows)
    )
    assert metrics["error"] <= 0.8 * metrics["baseline_error"]

    in_last_week = col("price_date") >= max(row.week_start for row in rows)
    flipped_df = daily.withColumn("is_on_sale", col("is_on_sale") != in_last_week)
    rerun_rows = backtest_sale_probability(flipped_df).predictions.collect()
    assert _by_key(rerun_rows, "probability", "week_start") == pytest.approx(
        _by_key(rows, "probability", "week_start")
    )


def test_descriptions_predict_held_out_prices(spark, daily, dimension, target):
    # Corrupting held-out prices must not affect the model, since they are excluded from training.
    corrupted_df = daily.withColumn(
        "price", col("price") * when(is_held_out(), 100).otherwise(1)
    )
    rows = train_price_model(corrupted_df, dimension, target).predictions.collect()
    train_mean = fmean(math.log(row.typical_price) for row in rows if not row.held_out)
    test_pairs = [
        (math.log(r.typical_price / 100), r.predicted_price) for r in rows if r.held_out
    ]
    mse = fmean(
        (math.log(predicted) - log_actual) ** 2 for log_actual, predicted in test_pairs
    )
    assert mse <= 0.5 * fmean(
        (train_mean - log_actual) ** 2 for log_actual, _ in test_pairs
    )

    unseen_df = create_report_df(
        spark, [("new", "")], "product_key string, vendor string"
    )
    listings_df = dimension.unionByName(unseen_df, allowMissingColumns=True)
    saved_model_predictions = _by_key(
        predict_listing_prices(listings_df, target).collect(), "predicted_price"
    )
    assert saved_model_predictions.items() >= _by_key(rows, "predicted_price").items()
    assert saved_model_predictions["new",] > 0


def test_descriptions_alone_predict_held_out_barcodes(dimension):
    barcode = nullif(col("upc_normalized"), lit("0" * 13))
    actual_upcs = dict(
        dimension.filter("vendor != 'unknown'").select("product_key", barcode).collect()
    )
    masked_barcode = when(is_held_out() & barcode.isNotNull(), "hidden").otherwise(
        barcode
    )
    rows = propose_barcodes(
        dimension.withColumn("upc_normalized", masked_barcode)
    ).predictions.collect()

    train_upcs = {
        key: upc for key, upc in actual_upcs.items() if upc and key[0] not in "012"
    }
    assert sorted(row.product_key for row in rows) == sorted(
        actual_upcs.keys() - train_upcs.keys()
    )
    assert all((row.score is None) == (row.predicted_upc is None) for row in rows)
    test_pairs = [
        (actual_upcs[row.product_key], row.predicted_upc)
        for row in rows
        if row.held_out
    ]
    correct_count = sum(actual == predicted for actual, predicted in test_pairs)
    assert (
        correct_count
        >= 0.75 * sum(actual in train_upcs.values() for actual, _ in test_pairs)
        > 0
    )
    assert correct_count >= 0.75 * sum(
        predicted is not None for _, predicted in test_pairs
    )


def test_all_training_rows_vote_when_retailer_barcodes_share_description(spark):
    vendors_by_upc = {"1": "ab", "2": "abc", "3": "ab", None: "z"}
    rows = [
        (vendor, upc, "", ["tea"])
        for upc, vendors in vendors_by_upc.items()
        for vendor in vendors
    ]
    schema = "vendor string, upc string, pack string, words array<string>"
    descriptions_df = create_report_df(spark, rows, schema).withColumn(
        "set_id", set_id("words")
    )
    candidates_df = _generate_candidates(
        descriptions_df, descriptions_df.dropna()
    ).filter("vendor = 'z'")
    # Barcode 3 is pruned: at best it ties with barcode 1, which wins the tie-break.
    assert sorted(candidates_df.select("predicted_upc", "votes").collect()) == [
        ("1", 2),
        ("2", 3),
    ]


def test_pricing_style_clusters_are_compact(daily):
    rows = cluster_styles(daily).collect()
    points = np.array([row[1:4] for row in rows])
    labels = np.array([row[4] for row in rows])
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(4)])
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(rows)), labels]
    assert (assigned_distances <= distances.min(axis=1) + 0.02).all()
    assert (assigned_distances**2).sum() <= 0.35 * (
        (points - points.mean(axis=0)) ** 2
    ).sum()


def test_pricing_features_require_ten_days_of_history(spark):
    prices = [price("1", f"2024-05-{day}", "2.00") for day in range(10, 18)]
    prices += [price("1", f"2024-05-{day}", "1.50", "2.00") for day in (18, 19)]
    prices += [price("2", f"2024-05-{day}") for day in range(10, 19)]
    star = StarSchema(
        snapshot(spark, [listing("1", sku="1"), listing("2", sku="2")], prices)
    )
    assert_same_rows(
        compute_pricing_features(star.daily_prices).drop("product_key"),
        [(0.2, 1 / 9, 0.2)],
    )


def test_product_category_is_consistent_across_retailers(dimension):
    barcodes_df = dimension.select("product_key", "upc_normalized")
    rows = categorise(dimension).join(barcodes_df, "product_key").collect()
    assert len(rows) == dimension.count() - 1
    category_sizes = Counter(row.category for row in rows)
    assert len(category_sizes) < len(rows) / 4
    assert max(category_sizes.values()) < len(rows) / 10

    vendor_counts = Counter(row.upc_normalized for row in rows if row.upc_normalized)
    shared_upcs = [upc for upc, count in vendor_counts.items() if count > 1]
    is_consistent = [
        len({r.category for r in rows if r.upc_normalized == upc}) == 1
        for upc in shared_upcs
    ]
    assert fmean(is_consistent) >= 0.8


def test_learned_categories_have_high_purity_against_analyst_labels(
    spark, medium_dir, dimension
):
    labels_df = spark.read.parquet(f"{medium_dir}/category_labels.parquet").select(
        trim("product_id").alias("product_daily_id"),
        lower(trim("category")).alias("aisle"),
    )
    listings_df = StarSchema.from_folder(spark, medium_dir).catalog.identified
    labelled_df = labels_df.join(listings_df, "product_daily_id").join(
        categorise(dimension), "product_key"
    )
    pair_counts = Counter(labelled_df.select("category", "aisle").collect())
    majority_counts = {
        category: count for (category, _), count in reversed(pair_counts.most_common())
    }
    assert sum(majority_counts.values()) >= 0.8 * pair_counts.total()


def test_category_index_tracks_product_prices(spark, tmp_path):
    names = [
        "Green Tea 50g",
        "Tea, Green",
        "Black Tea",
        "Rye Bread",
        "Bread, Black Rye",
        "Bread",
    ]
    data_dir = write_tables(
        tmp_path,
        raw_product=[listing(name, name=name) for name in names],
        raw_price=[price(name, "2024-03-01", "2.00") for name in names]
        + [
            price(name, "2024-04-01", "3.00" if "Tea" in name else "2.00")
            for name in names
        ],
    )
    april_df = queries.category_price_index(spark, data_dir).filter(
        "matched_products > 0"
    )
    assert_same_rows(
        april_df.select("category", "matched_products", "price_index"),
        [("bread", 3, 100.0), ("tea", 3, 150.0)],
    )
