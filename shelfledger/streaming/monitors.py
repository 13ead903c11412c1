"""Micro-batch jobs that monitor the data quality and coverage of feed deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    isnotnull,
    isnull,
    lit,
    nvl,
)

from shelfledger.functions.prices import PLAIN_PRICE
from shelfledger.models.products import UNKNOWN_KEY, ProductCatalog
from shelfledger.models.staging import (
    OBSERVATION_KEY,
    classify_prices,
    find_hot_daily_ids,
    parse_timestamped_prices,
    parse_raw_prices,
)
from shelfledger.operators.ranking import top_one_by
from shelfledger.operators.rows import total, union_all
from shelfledger.sources.target import Draft
from shelfledger.streaming.memory import append_new_observations

DELIVERY_CHECKS = "delivery_checks"
DAILY_COVERAGE = "daily_coverage"
LATE_ROWS = "late_rows"

ALLOWED_LATENESS_DAYS = 3

_DELIVERED = "delivered_observations"
_COVERED = "covered_observations"


def check_deliveries(draft: Draft, batch: DataFrame, catalog: ProductCatalog) -> None:
    """Append one row of data quality metrics per delivery.

    A row with an id and a timestamp counts as ``resent`` if its observation first arrived in an
    earlier delivery.
    """
    counts_df = (
        classify_prices(parse_raw_prices(batch, keep=["delivered_on"]))
        .groupBy(*OBSERVATION_KEY, "delivered_on")
        .agg(
            count("*").alias("rows"),
            count_if(col("price_format") != PLAIN_PRICE).alias("not_plain"),
        )
    )
    has_complete_key = isnotnull("observed_at") & isnotnull("product_daily_id")
    earliest_df = top_one_by(
        counts_df.filter(has_complete_key), OBSERVATION_KEY, ["delivered_on"]
    )
    first_sent_df = (
        append_new_observations(
            draft,
            _DELIVERED,
            earliest_df.drop("not_plain"),
            parse_timestamped_prices(batch),
        )
        .groupBy("delivered_on")
        .agg(F.sum("rows").alias("first_sent"))
    )
    matched_count = total("rows", col("product_key") != UNKNOWN_KEY)
    report_df = (
        catalog.with_products(counts_df, find_hot_daily_ids(batch))
        .groupBy("delivered_on")
        .agg(
            total("rows").alias("received_rows"),
            total("rows", isnull("observed_at")).alias("bad_time"),
            total("rows", isnull("product_daily_id")).alias("null_id"),
            total("not_plain").alias("not_plain"),
            matched_count.alias("matched"),
            (matched_count / total("rows")).alias("match_rate"),
            total("rows", has_complete_key).alias("complete"),
        )
        .join(first_sent_df, "delivered_on", "left")
        .withColumn("resent", col("complete") - nvl("first_sent", lit(0)))
        .drop("complete", "first_sent")
    )
    draft.append(DELIVERY_CHECKS, report_df)


def count_coverage(draft: Draft, batch: DataFrame, catalog: ProductCatalog) -> None:
    """Update the counts per retailer and scrape date, routing late rows to a separate table.

    Lateness is based on each row's own delivery date, so other rows cannot close a day early.
    """
    scrape_date = col("observed_at").cast("date")
    prices_df = parse_timestamped_prices(batch, keep=["delivered_on"])
    is_late = datediff("delivered_on", scrape_date) > ALLOWED_LATENESS_DAYS
    draft.append(LATE_ROWS, prices_df.filter(is_late))

    on_time_df = prices_df.filter(~is_late)
    counts_df = on_time_df.groupBy(*OBSERVATION_KEY).agg(
        count("*").alias("received_rows")
    )
    received_df = catalog.with_products(counts_df, find_hot_daily_ids(batch))
    new_df = append_new_observations(
        draft, _COVERED, received_df.select(*OBSERVATION_KEY, "vendor"), on_time_df
    )
    increments_df = union_all(
        [received_df, new_df.withColumn("observations", lit(1))]
    ).select(
        "vendor",
        scrape_date.alias("price_date"),
        "received_rows",
        "observations",
        col("observed_at").alias("first_seen"),
        col("observed_at").alias("last_seen"),
    )
    coverage_df = (
        increments_df.unionByName(draft.read(DAILY_COVERAGE, like=increments_df))
        .groupBy("vendor", "price_date")
        .agg(
            total("received_rows").alias("received_rows"),
            total("observations").alias("observations"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
    )
    draft.replace(DAILY_COVERAGE, coverage_df)
