"""Predict a product's expected price from its name, pack size and retailer.

Fits a ridge regression of log price on hashed words and log pack quantity.
Feature hashing keeps the model size fixed regardless of vocabulary size.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_repeat,
    avg,
    col,
    concat,
    concat_ws,
    count,
    exp,
    greatest,
    least,
    lit,
    log,
    log2,
    map_from_arrays,
    nvl,
    when,
)

from shelfledger.analytics.unit_pricing import with_pack_size
from shelfledger.functions.text import words_of
from shelfledger.learning.training import EvaluationResult, is_held_out, compute_metrics
from shelfledger.models.facts import PRICE_CAP
from shelfledger.operators.medians import median_price_by
from shelfledger.sources.scratch import materialize
from shelfledger.sources.target import Target

_MODEL_NAME = "price_from_description"
_HASH_BUCKETS = 1 << 16
# L2 penalty on each weight, in units of one training example's squared error.
_RIDGE_PENALTY = 0.3
# Typical pack quantity per base unit. Sizes are relative to it, so missing sizes default to it.
_REFERENCE_QUANTITY = {"g": 500, "ml": 750, "ea": 8}
_STEPS_PER_DOUBLING = 8
_MIN_PRICE = 0.01


def train_price_model(
    daily_df: DataFrame, dim_product_df: DataFrame, target: Target
) -> EvaluationResult:
    """Fit on the training split, save the model, and predict for all products."""
    median_prices_df = median_price_by(
        daily_df, ["product_key"], "price", "typical_price"
    )
    products_df = materialize(
        _with_terms(
            dim_product_df.select("product_key", "vendor", "product_name", "units")
        )
        .join(median_prices_df, "product_key")
        .withColumns({"held_out": is_held_out(), "label": log("typical_price")})
    )
    train_df = products_df.filter(~col("held_out"))
    train_count, mean_label = train_df.agg(count("*"), avg("label")).first()
    model = _build_pipeline(train_count).fit(train_df) if train_count else None
    _save_model(model, target)
    predictions_df = _predict(model, products_df)

    metrics = {
        "error": avg((log("predicted_price") - col("label")) ** 2),
        "baseline_error": avg((lit(mean_label) - col("label")) ** 2),
    }
    return EvaluationResult(
        predictions_df.select(
            "product_key", "vendor", "held_out", "typical_price", "predicted_price"
        ),
        compute_metrics(
            "price from description", predictions_df.filter("held_out"), metrics
        ),
    )


def predict_listing_prices(listings_df: DataFrame, target: Target) -> DataFrame:
    """Add ``predicted_price`` from the saved model to rows with vendor, product_name and units."""
    model_dir = target.latest().state[_MODEL_NAME]
    model = PipelineModel.load(f"{target.root}/{model_dir}") if model_dir else None
    return _predict(model, _with_terms(listings_df)).select(
        *listings_df.columns, "predicted_price"
    )


def _with_terms(products_df: DataFrame) -> DataFrame:
    """Add a ``terms`` column with tokens for the name, retailer, base unit and pack size.

    Pack size is encoded as one term, repeated once per step above or below the reference quantity.
    Its term frequency, and therefore its effect, is linear in log quantity.
    """
    categorical_terms = (
        concat_ws("=", lit(name), name) for name in ("vendor", "base_unit")
    )
    reference_map = map_from_arrays(
        lit(list(_REFERENCE_QUANTITY)), lit(list(_REFERENCE_QUANTITY.values()))
    )
    log2_ratio = log2(col("quantity").cast("double") / reference_map[col("base_unit")])
    steps = nvl(F.round(log2_ratio * _STEPS_PER_DOUBLING).cast("int"), lit(0))
    size_term = concat_ws(
        "=", when(steps > 0, "larger").otherwise("smaller"), "base_unit"
    )
    words = array_distinct(words_of("product_name"))
    terms = concat(
        words, array(*categorical_terms), array_repeat(size_term, F.abs(steps))
    )
    return with_pack_size(products_df).withColumn("terms", terms)


def _build_pipeline(train_count: int) -> Pipeline:
    return Pipeline(
        stages=[
            HashingTF(
                inputCol="terms", outputCol="features", numFeatures=_HASH_BUCKETS
            ),
            LinearRegression(
                regParam=_RIDGE_PENALTY / train_count, standardization=False, tol=1e-4
            ),
        ]
    )


def _predict(model: PipelineModel | None, terms_df: DataFrame) -> DataFrame:
    """Add a clipped ``predicted_price``, or 1.0 if there is no model (empty training set)."""
    if model is None:
        return terms_df.withColumn("predicted_price", lit(1.0))
    price = greatest(least(exp("prediction"), lit(PRICE_CAP)), lit(_MIN_PRICE))
    return model.transform(terms_df).withColumn("predicted_price", price)


def _save_model(model: PipelineModel | None, target: Target) -> None:
    with target.change() as txn:
        txn.state[_MODEL_NAME] = f"_models/{uuid4().hex}" if model else None
        if model:
            model.save(f"{target.root}/{txn.state[_MODEL_NAME]}")
