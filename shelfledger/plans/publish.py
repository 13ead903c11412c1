"""Materialize analytics results so later sessions can read them by name without recomputing."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame

from shelfledger.analytics import queries as analytics
from shelfledger.analytics.history import build_price_intervals
from shelfledger.learning.expected_price import (
    predict_listing_prices,
    train_price_model,
)
from shelfledger.matching import queries as matching
from shelfledger.models import queries as models
from shelfledger.models.star import StarSchema
from shelfledger.operators.rows import create_report_df
from shelfledger.quality import queries as quality
from shelfledger.sources.target import Target

# Maps each result to its artifact type. Daily prices must precede the results derived from them.
RESULTS = {
    "quarantine_products": "table",
    "quarantine_prices": "table",
    "daily_prices": "table",
    "price_spells": "table",
    "daily_id_crosswalk": "table",
    "approx_distinct_products": "summaries",
    "price_from_description": "model",
}

_MATERIALIZING_QUERIES = {
    "quarantine_products": quality.quarantine_products,
    "quarantine_prices": quality.quarantine_prices,
    "daily_prices": models.daily_prices,
    "daily_id_crosswalk": matching.daily_id_crosswalk,
    "approx_distinct_products": analytics.approx_distinct_products,
}


def publish_results(
    target: Target, data_dir: str, results: Collection[str] | None = None
) -> DataFrame:
    """Fully overwrite the selected ``RESULTS`` (default: all) and return their output row counts.

    Other tables in the target are unaffected.
    """
    selected = set(RESULTS if results is None else results)
    if unknown := selected - set(RESULTS):
        raise ValueError(f"no such result: {', '.join(sorted(unknown))}")
    star = StarSchema.from_folder(target.spark, data_dir)

    def publish(name: str) -> DataFrame:
        if name in _MATERIALIZING_QUERIES:
            return _MATERIALIZING_QUERIES[name](target.spark, data_dir, target.root)
        daily_df = (
            target.read("daily_prices")
            if "daily_prices" in selected
            else star.daily_prices
        )
        if name == "price_spells":
            return target.replace(name, build_price_intervals(daily_df))
        train_price_model(daily_df, star.catalog.dimension, target)
        products = star.catalog.dimension.join(daily_df, "product_key", "semi")
        return predict_listing_prices(products, target).dropna(
            subset=["predicted_price"]
        )

    rows = [
        (name, kind, publish(name).count())
        for name, kind in RESULTS.items()
        if name in selected
    ]
    return create_report_df(
        target.spark, rows, "result string, kind string, row_count bigint"
    )
