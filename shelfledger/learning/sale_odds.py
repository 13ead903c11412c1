"""Predict from a product's promotion history whether it will be on sale next week."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    count_if,
    datediff,
    exp,
    lag,
    lit,
    log,
    max_by,
    trunc,
    try_divide,
    when,
)

from shelfledger.learning.training import (
    EvaluationResult,
    fit_logistic,
    compute_metrics,
)
from shelfledger.operators.ranking import rows_before_current
from shelfledger.sources.scratch import materialize

TEST_WEEKS = 8


def backtest_sale_probability(daily_df: DataFrame) -> EvaluationResult:
    """Predict each product's sale probability for the last eight weeks, training on earlier weeks.

    Errors are Brier scores. The baseline always predicts the sale rate of the training set.
    """
    examples_df = materialize(_build_examples(daily_df))
    latest_week = lit(examples_df.agg(F.max("week_start")).first()[0])
    examples_df = examples_df.filter("follows_on")
    is_test = datediff(latest_week, "week_start") < 7 * TEST_WEEKS
    train_df = examples_df.filter(~is_test)
    label = col("on_sale").cast("double")

    probability = fit_logistic(train_df, _build_features(), label)
    predictions_df = examples_df.filter(is_test).select(
        "product_key", "week_start", "on_sale", probability.alias("probability")
    )
    base_rate = lit(train_df.agg(avg(label)).first()[0])
    metrics = {
        "error": avg((col("probability") - label) ** 2),
        "baseline_error": avg((base_rate - label) ** 2),
    }
    return EvaluationResult(
        predictions_df, compute_metrics("sale prediction", predictions_df, metrics)
    )


def _build_examples(daily_df: DataFrame) -> DataFrame:
    """Build one row per product and week, with features computed from prior weeks only."""
    product_window = Window.partitionBy("product_key").orderBy("week_start")
    prior_weeks = rows_before_current(product_window)
    sale_start = when(col("on_sale") & ~col("last_week"), col("week_start"))
    weekly_df = (
        daily_df.repartition("product_key")
        .groupBy("product_key", trunc("price_date", "week").alias("week_start"))
        .agg(
            bool_or("is_on_sale").alias("on_sale"),
            max_by("is_on_sale", "price_date").alias("closed_on_sale"),
        )
        .withColumn("last_week", lag("on_sale").over(product_window))
    )
    avg_sale_interval = try_divide(
        datediff(
            F.max(sale_start).over(prior_weeks), F.min(sale_start).over(prior_weeks)
        ),
        count(sale_start).over(prior_weeks) - 1,
    )
    days_since_sale_start = datediff("week_start", F.max(sale_start).over(prior_weeks))
    return weekly_df.withColumns(
        {
            "follows_on": datediff("week_start", lag("week_start").over(product_window))
            == 7,
            "running": lag("closed_on_sale").over(product_window),
            "was_running": lag("closed_on_sale", 2, False).over(product_window),
            # Additive smoothing (0.5 sales in 2 weeks) avoids rates of 0 or 1 for short histories.
            "habit": (count_if("on_sale").over(prior_weeks) + 0.5)
            / (count("*").over(prior_weeks) + 2),
            "cycle_position": days_since_sale_start / avg_sale_interval,
        }
    )


def _build_features() -> list[Column]:
    """Build interaction features so that continuing and new sales get separate weights."""
    is_sale_active = col("running")
    sale_log_odds = log(col("habit") / (1 - col("habit")))
    due_score = exp(-8 * (col("cycle_position") - 1.1) ** 2)
    return [
        is_sale_active,
        *(
            when(is_sale_active, feature)
            for feature in (sale_log_odds, col("was_running"))
        ),
        *(
            when(~is_sale_active, feature)
            for feature in (
                sale_log_odds,
                col("last_week"),
                due_score,
                due_score * sale_log_odds,
            )
        ),
    ]
