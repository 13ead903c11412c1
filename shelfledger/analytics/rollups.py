"""Exact and sketch-based aggregates for dashboards."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    count,
    count_if,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    percentile_approx,
)

from shelfledger.functions.times import calendar_periods, month_start
from shelfledger.models.calendar import is_in_calendar
from shelfledger.models.facts import has_known_vendor
from shelfledger.models.marts import mean_price
from shelfledger.operators.medians import median_price
from shelfledger.operators.rows import total

PERCENTILES = (10, 25, 50, 75, 90)
# The relative rank error of each percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2000
# 2**14 registers: at most 16 KB per sketch, with a standard error of 0.8%.
SKETCH_BITS = 14


def aggregate_by_period(valid_prices: DataFrame) -> DataFrame:
    """Compute exact aggregates per retailer by month, quarter, year and overall.

    Rows with a null ``vendor`` cover all retailers. Medians and distinct counts are not additive,
    so a single pass pre-aggregates the rows into price counts and product lists. Only those are
    rolled up the calendar hierarchy.
    """
    price_keys = ["vendor", "price_month", "current_price"]
    product_keys = ["vendor", "price_month", "product_key"]
    is_price_row = isnotnull("current_price")
    return (
        valid_prices.filter(is_in_calendar())
        .withColumn("price_month", month_start("observed_at"))
        .groupingSets([price_keys, product_keys], *price_keys, "product_key")
        .agg(count("*").alias("rows"), count_if("is_on_sale").alias("sales"))
        .withColumn("period", explode(calendar_periods("price_month")))
        .withColumn("vendor", explode(array("vendor", lit(None))))
        .groupBy("vendor", "period", "current_price", "product_key")
        .agg(F.sum("rows").alias("rows"), F.sum("sales").alias("sales"))
        .groupBy("vendor", "period")
        .agg(
            total("rows", is_price_row).alias("observations"),
            count("product_key").alias("products"),
            total("sales", is_price_row).alias("on_sale_count"),
            mean_price("current_price").alias("avg_price"),
            median_price("current_price").cast("double").alias("median_price"),
        )
    )


def estimate_price_percentiles(valid_prices: DataFrame) -> DataFrame:
    """Estimate price percentiles per retailer and month. Each estimate is an observed price."""
    estimates = percentile_approx(
        "current_price", [percent / 100 for percent in PERCENTILES], PERCENTILE_ACCURACY
    )
    return valid_prices.groupBy(
        "vendor", month_start("observed_at").alias("price_month")
    ).agg(
        count("*").alias("observations"),
        *(
            estimates[index].alias(f"p{percent}")
            for index, percent in enumerate(PERCENTILES)
        ),
    )


def build_product_sketches(facts: DataFrame) -> DataFrame:
    """Count fact rows and build a HyperLogLog sketch of products per retailer and month."""
    return (
        facts.filter(has_known_vendor() & is_in_calendar())
        .groupBy("vendor", month_start("observed_at").alias("price_month"))
        .agg(
            count("*").alias("observations"),
            hll_sketch_agg("product_key", SKETCH_BITS).alias("sketch"),
        )
    )


def estimate_distinct_products(sketches: DataFrame) -> DataFrame:
    """Merge the sketches to estimate distinct products by month, quarter, year and overall."""
    return (
        sketches.withColumn("period", explode(calendar_periods("price_month")))
        .groupBy("vendor", "period")
        .agg(
            F.sum("observations").alias("observations"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("products"),
        )
    )
