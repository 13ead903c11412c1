"""Shared model training utilities: holdout split, model fitting and evaluation metrics."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, exp, lit, nvl

log = logging.getLogger(__name__)


class EvaluationResult(NamedTuple):
    """Model predictions and evaluation metrics on held-out data."""

    predictions: DataFrame
    metrics: dict[str, float | None]


def is_held_out() -> Column:
    """Flag 3/16 of products as the holdout set. Hashed keys make the split random but stable."""
    return col("product_key").rlike("^[012]")


def compute_metrics(
    model_name: str, scored_df: DataFrame, metrics: Mapping[str, Column]
) -> dict[str, float | None]:
    """Aggregate and log a model's metrics."""
    values = (
        scored_df.agg(*(expr.alias(name) for name, expr in metrics.items()))
        .first()
        .asDict()
    )
    log.info("%s: %s", model_name, values)
    return values


def fit_linear(
    examples_df: DataFrame, features: Sequence[Column], label: Column
) -> Column:
    """Fit least squares in one pass and return the prediction expression (0 for empty input)."""
    train_df = _assemble_training_data(examples_df, features, label)
    if train_df.isEmpty():
        return lit(0.0)
    model = LinearRegression(solver="normal", regParam=1e-6).fit(train_df)
    return _weighted_sum(features, model.coefficients, model.intercept)


def fit_logistic(
    examples_df: DataFrame, features: Sequence[Column], label: Column
) -> Column:
    """Fit a logistic regression and return the probability expression (0.5 for empty input)."""
    train_df = _assemble_training_data(examples_df, features, label)
    if train_df.isEmpty():
        return lit(0.5)
    model = LogisticRegression(family="binomial", regParam=1e-3, tol=1e-4).fit(train_df)
    return 1 / (1 + exp(-_weighted_sum(features, model.coefficients, model.intercept)))


def _to_numeric(feature: Column) -> Column:
    return nvl(feature.cast("double"), lit(0.0))


def _assemble_training_data(
    examples_df: DataFrame, features: Sequence[Column], label: Column
) -> DataFrame:
    vector = array_to_vector(array(*map(_to_numeric, features)))
    return examples_df.select(
        vector.alias("features"), label.cast("double").alias("label")
    )


def _weighted_sum(
    features: Sequence[Column], weights: Sequence[float], intercept: float
) -> Column:
    terms = (
        _to_numeric(feature) * float(weights[index])
        for index, feature in enumerate(features)
    )
    return sum(terms, lit(float(intercept)))
