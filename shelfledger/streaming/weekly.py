"""Weekly feed health metrics, computed as a windowed aggregation in Spark's state store.

Unlike scrape timestamps, the delivery date is a reliable event time. A watermark can therefore
evict old weeks, which limits the state to a few rows per retailer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_from_unix_date,
    desc,
    isnull,
    spark_partition_id,
    timestamp_seconds,
    unix_date,
    unix_seconds,
    window,
)

from shelfledger.functions.prices import PLAIN_PRICE
from shelfledger.models.products import ProductCatalog
from shelfledger.models.staging import classify_prices, parse_raw_prices
from shelfledger.operators.ranking import top_one_by
from shelfledger.operators.skew import HotKeys
from shelfledger.sources.target import Draft

WEEKLY_HEALTH = "weekly_feed_health"

_SECONDS_PER_DAY = 86_400
# Windows align to the Unix epoch (a Thursday), so offset them to start on Monday.
_WEEK_START_OFFSET = "4 days"


def weekly_health(
    deliveries: DataFrame, catalog: ProductCatalog, hot_ids: HotKeys
) -> DataFrame:
    """Aggregate the stream by retailer and delivery week, for use with the 'update' output mode.

    A stream cannot be sampled, so ``hot_ids`` must be computed from stored prices.
    """
    delivered_at = timestamp_seconds(
        unix_date("delivered_on").cast("long") * _SECONDS_PER_DAY
    )
    week_start = date_from_unix_date(
        (unix_seconds("window.start") / _SECONDS_PER_DAY).cast("int")
    )
    prices_df = classify_prices(parse_raw_prices(deliveries, keep=["delivered_on"]))
    # Exact duplicates match on every column, so include the input partition id in the salt.
    salted_df = hot_ids.deal(prices_df, ["observed_at", spark_partition_id()])
    return (
        catalog.with_products(salted_df, hot_ids)
        .withColumn("delivered_at", delivered_at)
        .withWatermark("delivered_at", "7 days")
        .groupBy(
            "vendor", window("delivered_at", "7 days", startTime=_WEEK_START_OFFSET)
        )
        .agg(
            count("*").alias("received_rows"),
            count_if(isnull("observed_at")).alias("bad_time"),
            count_if(col("price_format") != PLAIN_PRICE).alias("not_plain"),
            count_if("is_on_sale").alias("on_sale"),
            F.max("delivered_on").alias("last_delivery"),
        )
        .select(week_start.alias("week_start"), "*")
        .drop("window")
    )


def store_weeks(draft: Draft, updated: DataFrame) -> None:
    """Upsert the updated weekly totals. Totals only increase, so the largest is the latest."""
    combined_df = draft.read(WEEKLY_HEALTH, like=updated).unionByName(updated)
    latest_df = top_one_by(
        combined_df, ["week_start", "vendor"], [desc("received_rows")]
    )
    draft.replace(WEEKLY_HEALTH, latest_df)
