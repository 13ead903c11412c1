"""Named queries that train and evaluate models on the input tables in ``data_dir``.

Models evaluated on held-out data log their metrics.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfledger.analytics.indices import compute_chained_index
from shelfledger.learning import (
    barcodes,
    categories,
    expected_price,
    forecast,
    pricing_styles,
    sale_odds,
)
from shelfledger.models.products import ProductCatalog
from shelfledger.models.star import StarSchema
from shelfledger.sources.inputs import read_input
from shelfledger.sources.target import Target


def learn_barcode_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict barcodes for products that lack one and for a held-out test set."""
    catalog = ProductCatalog.from_raw(read_input(spark, data_dir, "raw_product"))
    return barcodes.propose_barcodes(catalog.dimension).predictions


def product_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each product's category from the names of all products."""
    catalog = ProductCatalog.from_raw(read_input(spark, data_dir, "raw_product"))
    return categories.categorise(catalog.dimension)


def category_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a chained inflation index per inferred category across all retailers."""
    star = StarSchema.from_folder(spark, data_dir)
    categories_df = categories.categorise(star.catalog.dimension).select(
        "product_key", "category"
    )
    return compute_chained_index(
        star.daily_prices.join(categories_df, "product_key"), per="category"
    )


def forecast_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest forecasts of each product's weekly average price over the last four weeks."""
    daily_df = StarSchema.from_folder(spark, data_dir).daily_prices
    return forecast.backtest_forecasts(daily_df).predictions


def predict_next_week_sale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each product's sale probability for each of the last eight weeks from its history."""
    daily_df = StarSchema.from_folder(spark, data_dir).daily_prices
    return sale_odds.backtest_sale_probability(daily_df).predictions


def price_from_description(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Predict each product's price from its description and save the model to ``target``."""
    star = StarSchema.from_folder(spark, data_dir)
    return expected_price.train_price_model(
        star.daily_prices, star.catalog.dimension, Target(spark, target)
    ).predictions


def cluster_pricing_styles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster products by pricing and promotion behaviour."""
    return pricing_styles.cluster_styles(
        StarSchema.from_folder(spark, data_dir).daily_prices
    )
