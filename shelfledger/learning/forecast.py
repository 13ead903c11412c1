"""Forecast each product's average shelf price for the next four weeks.

A shelf price is treated as a slowly changing regular price minus a temporary discount. The forecast
uses the recent regular price as its baseline, and a linear model learns weights for the product's
current and historical average discounts at each horizon. Prices and discounts are on a log scale.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    col,
    count,
    datediff,
    exp,
    explode,
    floor,
    get,
    greatest,
    isnotnull,
    lead,
    least,
    lit,
    log,
    map_from_entries,
    max_by,
    nvl,
    sequence,
    size,
    sort_array,
    struct,
    when,
)

from shelfledger.learning.training import EvaluationResult, fit_linear, compute_metrics
from shelfledger.operators.ranking import rows_through_current
from shelfledger.operators.skew import estimate_num_tasks
from shelfledger.sources.scratch import materialize

WEEKS_AHEAD = 4
ACTIVE_WEEKS = 8
# Clip log ratios so that an outlier (a missing decimal point) weighs no more than a deep discount.
MAX_LOG_ERROR = 0.5

_ANCHOR_WEEKS = 3
_MAX_DISCOUNT = 1.0


def backtest_forecasts(daily_df: DataFrame) -> EvaluationResult:
    """Forecast the last four weeks from earlier prices and evaluate against the actuals."""
    history_df = materialize(_build_weekly_history(daily_df))
    week, horizon = col("week"), col("week_ahead")
    horizons = explode(sequence(lit(1), lit(WEEKS_AHEAD)))

    train_df = (
        history_df.withColumn("week_ahead", horizons)
        .filter(week + horizon <= 0)
        .withColumn("actual_price", _mean_price_for_week(week + horizon))
        .filter(isnotnull("actual_price"))
    )
    log_offset = fit_linear(
        train_df,
        _build_features(),
        _clip_log_ratio(log("actual_price") - col("anchor")),
    )

    forecasts_df = (
        history_df.filter(col("is_last_known") & (week > -ACTIVE_WEEKS))
        .withColumn("week_ahead", horizons)
        .select(
            "product_key",
            "week_ahead",
            "last_price",
            _mean_price_for_week(horizon).alias("actual_price"),
            exp(col("anchor") + _clip_log_ratio(log_offset)).alias("forecast_price"),
        )
    )
    metrics = {
        f"{name}_error": avg(_clip_log_ratio(log(name) - log("actual_price")) ** 2)
        for name in ("forecast_price", "last_price")
    }
    test_df = forecasts_df.filter(isnotnull("actual_price"))
    return EvaluationResult(
        forecasts_df, compute_metrics("price forecast", test_df, metrics)
    )


def _build_weekly_history(daily_df: DataFrame) -> DataFrame:
    """Aggregate by product and week. Week 0 ends at the cutoff; only ``coming`` has future prices."""
    prices_df = materialize(
        daily_df.select("product_key", "price_date", "price", "old_price")
    )
    days_to_end = datediff(prices_df.agg(F.max("price_date")).scalar(), "price_date")
    log_discount = log("old_price") - log("price")
    weekly_df = (
        prices_df.repartition(
            estimate_num_tasks(daily_df.sparkSession, prices_df.count()), "product_key"
        )
        .withColumn("week", WEEKS_AHEAD - floor(days_to_end / 7))
        .withColumn(
            "discount",
            when(log_discount.between(0, _MAX_DISCOUNT), log_discount).otherwise(0),
        )
        .groupBy("product_key", "week")
        .agg(
            (F.sum("price").cast("double") / count("*")).alias("mean_price"),
            avg("discount").alias("mean_discount"),
            max_by("price", "price_date").alias("last_price"),
            max_by("discount", "price_date").alias("last_discount"),
        )
        .withColumn("regular", log("last_price") + col("last_discount"))
    )
    product_window = Window.partitionBy("product_key").orderBy("week")
    recent_prices = array_compact(
        array(
            *(
                F.lag("regular", lag).over(product_window)
                for lag in range(_ANCHOR_WEEKS)
            )
        )
    )
    weekly_price = struct("week", "mean_price")
    future_prices = (
        lead(weekly_price, i + 1).over(product_window) for i in range(WEEKS_AHEAD)
    )
    return weekly_df.withColumns(
        {
            "anchor": get(
                sort_array(recent_prices), ((size(recent_prices) - 1) / 2).cast("int")
            ),
            "usual_discount": avg("mean_discount").over(
                rows_through_current(product_window)
            ),
            "discount_before": F.lag("mean_discount").over(product_window),
            "is_last_known": nvl(lead("week").over(product_window) > 0, lit(True)),
            "coming": map_from_entries(array_compact(array(*future_prices))),
        }
    ).filter(col("week") <= 0)


def _build_features() -> list[Column]:
    base_features = [
        col("last_discount"),
        col("mean_discount"),
        col("discount_before"),
        col("usual_discount"),
        _clip_log_ratio(col("regular") - col("anchor")),
    ]
    return [
        when(col("week_ahead") == horizon, feature)
        for horizon in range(1, WEEKS_AHEAD + 1)
        for feature in base_features
    ]


def _mean_price_for_week(week: Column) -> Column:
    return col("coming")[week.cast("long")]


def _clip_log_ratio(log_ratio: Column) -> Column:
    return greatest(least(log_ratio, lit(MAX_LOG_ERROR)), lit(-MAX_LOG_ERROR))
