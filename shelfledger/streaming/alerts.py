"""Alerts on price drops."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, lead, lit, nvl

from shelfledger.models.facts import filter_valid_prices
from shelfledger.models.products import ProductCatalog
from shelfledger.models.staging import clean_prices, find_hot_daily_ids
from shelfledger.operators.ranking import rows_before_current, top_one_by
from shelfledger.sources.scratch import materialize, staging_folder
from shelfledger.sources.target import Draft
from shelfledger.streaming.facts import newest_then_cheapest

KNOWN_PRICES = "known_prices"
ALERTS_TABLE = "price_drop_alerts"
ALERT_MAX_PRICE_RATIO = Decimal("0.9")


def alert_on_drops(draft: Draft, batch: DataFrame, catalog: ProductCatalog) -> None:
    """Append an alert when a delivered price is at least 10% below the product's last known price.

    A delivery's latest price for a product replaces the known price only if it was observed later.
    Each window partition holds one row per delivery in the batch, plus the previously known price.
    """
    delivery_cols = ["delivered_on"]
    enriched_df = catalog.with_products(
        clean_prices(batch, delivery_cols), find_hot_daily_ids(batch)
    )
    valid_df = filter_valid_prices(enriched_df, delivery_cols)
    candidates_df = top_one_by(
        valid_df, ["product_key", *delivery_cols], newest_then_cheapest()
    ).select(
        "product_key",
        *delivery_cols,
        "vendor",
        "observed_at",
        col("current_price").alias("price"),
    )
    product_window = Window.partitionBy("product_key").orderBy("is_new", *delivery_cols)
    prev_max_observed_at = F.max("observed_at").over(
        rows_before_current(product_window)
    )
    accepted_df = (
        draft.read(KNOWN_PRICES, like=candidates_df)
        .withColumn("is_new", lit(False))
        .union(candidates_df.withColumn("is_new", lit(True)))
        .withColumn(
            "is_later", nvl(col("observed_at") > prev_max_observed_at, lit(True))
        )
        .filter("is_later")
        .withColumn("previous_at", lag("observed_at").over(product_window))
        .withColumn("previous_price", lag("price").over(product_window))
        .withColumn("is_known", lead("price").over(product_window).isNull())
    )
    with staging_folder(batch.sparkSession) as staging_dir:
        accepted_df = materialize(accepted_df, staging_dir)
        drops_df = accepted_df.filter(
            col("price") <= col("previous_price") * ALERT_MAX_PRICE_RATIO
        )
        draft.append(
            ALERTS_TABLE,
            drops_df.select(*candidates_df.columns, "previous_at", "previous_price"),
        )
        draft.replace(
            KNOWN_PRICES, accepted_df.filter("is_known").select(*candidates_df.columns)
        )
