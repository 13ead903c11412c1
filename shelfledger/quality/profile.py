"""Data profiling for the raw tables, before any cleaning."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    get,
    length,
    lit,
    lower,
    posexplode,
    regexp_replace,
    trim,
    when,
)

from shelfledger.functions.prices import PLAIN_PRICE, parse_price, price_format
from shelfledger.functions.text import blank_to_null
from shelfledger.operators.medians import value_counts
from shelfledger.operators.rows import total, union_all

# Minimum share of price rows for an id to be reported as a hot key.
FREQUENT_ID_MIN_SHARE = 0.0015


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute row, null, blank, padded and distinct counts and max length per string column.

    Each table is scanned once. Rows are aggregated by value before the metrics are computed.
    """
    return union_all(
        _profile_table(df).select(lit(table).alias("table_name"), "*")
        for table, df in tables.items()
    )


def _profile_table(df: DataFrame) -> DataFrame:
    exploded_values = posexplode(array(*df.columns)).alias("position", "value")
    counts_df = value_counts(df.select(exploded_values), ["position"], "value")
    # Add a placeholder row with no count per column so empty tables still appear in the report.
    positions_df = df.sparkSession.range(0, len(df.columns), numPartitions=1).toDF(
        "position"
    )
    column_names = lit([name.lower() for name in df.columns])
    value, trimmed = col("value"), trim("value")
    return (
        union_all([counts_df, positions_df])
        .groupBy(get(column_names, col("position").cast("int")).alias("column_name"))
        .agg(
            total("rows").alias("row_count"),
            total("rows", value.isNull()).alias("null_count"),
            total("rows", trimmed == "").alias("blank_count"),
            total("rows", (trimmed != "") & (trimmed != value)).alias("padded_count"),
            count(value).alias("distinct_count"),
            F.max(length(value)).alias("max_length"),
        )
    )


def profile_unparsed_prices(raw_price: DataFrame) -> DataFrame:
    """Group unparsable price strings by pattern, e.g. ``12.49/LB`` becomes ``9.9/lb``.

    Price strings have low cardinality, so only the distinct values are classified.
    """
    text = col("text")
    return (
        raw_price.groupBy(blank_to_null("current_price").alias("text"))
        .agg(count("*").alias("rows"))
        .withColumn("price_format", price_format(text, parse_price(text)))
        # Filter via the count: Spark would push a text-only predicate below the aggregation.
        .withColumn("rows", when(col("price_format") != PLAIN_PRICE, col("rows")))
        .dropna()
        .groupBy(
            "price_format", regexp_replace(lower(text), r"\d+", "9").alias("shape")
        )
        .agg(
            F.sum("rows").alias("row_count"),
            count("*").alias("distinct_texts"),
            F.min(text).alias("example"),
        )
    )


def find_frequent_ids(
    raw_price: DataFrame, min_share: float = FREQUENT_ID_MIN_SHARE
) -> DataFrame:
    """Find ids that account for at least ``min_share`` of the rows with an id. Counts are exact."""
    ids_df = raw_price.select(
        blank_to_null("product_id").alias("product_daily_id")
    ).dropna()
    return (
        ids_df.groupBy("product_daily_id")
        .agg(count("*").alias("estimated_rows"))
        .withColumn("total_rows", ids_df.agg(count("*")).scalar())
        .filter(col("estimated_rows") >= min_share * col("total_rows"))
    )
