"""Staging layer: clean, cast and deduplicate the publisher's raw string data."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, lit, lower, spark_partition_id, struct, trim

from shelfledger.functions.prices import parse_price, price_format
from shelfledger.functions.text import blank_to_null
from shelfledger.functions.times import parse_scrape_time, time_literal
from shelfledger.operators.ranking import nulls_last, top_one_by
from shelfledger.operators.rows import prevent_filter_pushdown
from shelfledger.operators.skew import HotKeys

# The timestamp comes first because it sorts faster than a string and leaves rows in time order.
OBSERVATION_KEY = ("observed_at", "product_daily_id")

# Deduplication keeps the lowest price per observation. The other columns break ties, so the
# result is deterministic regardless of input order.
DEDUP_ORDER = (
    "current_price",
    "old_price",
    "price_format",
    "current_price_raw",
    "old_price_raw",
    "price_per_unit_raw",
    "status_note",
)

_SPLIT_COLUMN = "_split"


def observation() -> Column:
    """Return the observation's timestamp and id as a struct, for use as a null-safe join key."""
    return struct(*OBSERVATION_KEY)


def is_valid_listing() -> Column:
    """Check whether a raw product row has an id, a vendor and no shifted columns.

    A colon in the vendor indicates a URL or timestamp from an adjacent column. Checking the format
    instead of an allowlist lets new retailers through, to be reported by a downstream check.
    """
    vendor = col("vendor")
    return col("id").isNotNull() & vendor.isNotNull() & ~vendor.contains(":")


def clean_products(raw_product: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return valid listings with strings trimmed and vendors lowercased. Duplicates are kept."""
    return raw_product.filter(is_valid_listing()).select(
        *keep,
        trim("id").alias("product_daily_id"),
        lower(trim("vendor")).alias("vendor"),
        trim("product_name").alias("product_name"),
        *(blank_to_null(name).alias(name) for name in ("brand", "units", "sku", "upc")),
        trim("detail_url").alias("detail_url"),
    )


def parse_raw_prices(raw_price: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Trim the raw price columns and parse the scrape timestamp, which is null if invalid."""
    return raw_price.select(
        *keep,
        trim("product_id").alias("product_daily_id"),
        prevent_filter_pushdown(parse_scrape_time("nowtime")).alias("observed_at"),
        blank_to_null("current_price").alias("current_price_raw"),
        blank_to_null("old_price").alias("old_price_raw"),
        blank_to_null("price_per_unit").alias("price_per_unit_raw"),
        blank_to_null("other").alias("status_note"),
    )


def parse_timestamped_prices(
    raw_price: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Return the ``parse_raw_prices`` rows that have a valid scrape timestamp."""
    return parse_raw_prices(raw_price, keep).filter(col("observed_at").isNotNull())


def classify_prices(prices: DataFrame) -> DataFrame:
    """Add the price format, both prices as decimals and the sale flag.

    Any old (strikethrough) price text marks a sale, even if unparseable, such as ``was 4.29``.
    """
    current_raw = col("current_price_raw")
    old_raw = col("old_price_raw")
    return prices.withColumn("current_price", parse_price(current_raw)).select(
        *prices.columns,
        price_format(current_raw, col("current_price")).alias("price_format"),
        "current_price",
        parse_price(old_raw).alias("old_price"),
        old_raw.isNotNull().alias("is_on_sale"),
    )


def deduplicate_prices(classified: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Keep one whole row per daily id and timestamp in each ``within`` group."""
    return top_one_by(classified, [*OBSERVATION_KEY, *within], nulls_last(DEDUP_ORDER))


def blank_free_text_columns(raw_price: DataFrame) -> DataFrame:
    """Null out the two free-text columns to avoid scanning and shuffling the widest strings.

    They only break ties between otherwise identical rows, so the other columns of the cleaned
    history are unaffected.
    """
    null_string = lit(None).cast("string")
    return raw_price.withColumns({"price_per_unit": null_string, "other": null_string})


def find_hot_daily_ids(raw_price: DataFrame) -> HotKeys:
    """Return ``HotKeys`` for a price file's skewed daily ids, sampling only the raw id column."""
    ids = raw_price.select(trim("product_id").alias("product_daily_id"))
    return HotKeys(ids, "product_daily_id")


def clean_prices(raw_price: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Parse, classify and deduplicate the price history in a single shuffle.

    Shuffling by timestamp and id distributes frequently scraped ids across all tasks, and
    duplicates are dropped map-side before the shuffle.
    """
    return deduplicate_prices(
        classify_prices(parse_timestamped_prices(raw_price, within)), within
    )


def clean_prices_by_listing(raw_price: DataFrame, hot_ids: HotKeys) -> DataFrame:
    """Like ``clean_prices``, but add ``price_date``, partition with ``hot_ids`` and sort by time.

    Adjacent rows then share an id and usually their prices, so downstream shuffles and writes
    compress much better. Hot ids are salted by day.
    """

    def deduplicate_hot_rows(df: DataFrame) -> DataFrame:
        return deduplicate_prices(
            classify_prices(_repartition_hot_rows(df, hot_ids)), [_SPLIT_COLUMN]
        )

    day = col("observed_at").cast("date")
    partitioned = hot_ids.gather(
        parse_timestamped_prices(raw_price), [day], deduplicate_hot_rows
    )
    return top_one_by(
        classify_prices(partitioned).withColumn("price_date", day),
        [*hot_ids.group, "price_date", "observed_at"],
        nulls_last(DEDUP_ORDER),
    )


def get_observation_keys(raw_price: DataFrame) -> DataFrame:
    """Return the ids and timestamps of ``clean_prices`` without parsing or ranking prices."""
    return parse_timestamped_prices(raw_price).select(*OBSERVATION_KEY).distinct()


def get_observation_keys_by_listing(
    raw_price: DataFrame, hot_ids: HotKeys
) -> DataFrame:
    """Like ``get_observation_keys``, but partition with ``hot_ids`` and sort by time.

    Nearly all keys are distinct, so hash aggregation would hold a whole input split and remove
    very few rows. Instead, deduplicate by comparing adjacent rows after a bounded-size sort.
    """

    def deduplicate_hot_rows(df: DataFrame) -> DataFrame:
        return _repartition_hot_rows(df, hot_ids).distinct()

    timestamp = col("observed_at")
    keys = parse_timestamped_prices(raw_price).select(*OBSERVATION_KEY)
    prev_timestamp = lag(timestamp).over(
        Window.partitionBy(*hot_ids.group).orderBy(timestamp)
    )
    return (
        hot_ids.gather(keys, [timestamp.cast("date")], deduplicate_hot_rows)
        .withColumn("is_copy", timestamp.eqNullSafe(prev_timestamp))
        .filter(~col("is_copy"))
        .drop("is_copy")
    )


def get_latest_scrape_time(raw_price: DataFrame) -> datetime | None:
    """Return the high-water mark of a raw price table, or None if it has no valid timestamp."""
    return raw_price.agg(F.max(parse_scrape_time("nowtime"))).first()[0]


def filter_scraped_after(raw_price: DataFrame, watermark: datetime | None) -> DataFrame:
    """Return raw rows with a valid timestamp strictly after ``watermark``, or all if it is None.

    Valid timestamps start with the date, so a string comparison skips parsing most of a snapshot.
    """
    if watermark is None:
        return raw_price
    is_recent = trim("nowtime") >= watermark.date().isoformat()
    return raw_price.filter(
        is_recent & (parse_scrape_time("nowtime") > time_literal(watermark))
    )


def _repartition_hot_rows(hot_rows: DataFrame, hot_ids: HotKeys) -> DataFrame:
    """Repartition hot-id rows into bounded partitions, co-locating duplicates per input split.

    A hot id can fill a whole split, which is too large to sort or hash in the task that reads it.
    Splits are deduplicated before being combined, so no task receives all of a hot id's raw rows.
    """
    with_split_id = hot_rows.withColumn(_SPLIT_COLUMN, spark_partition_id())
    return with_split_id.repartition(hot_ids.hot_tasks, *OBSERVATION_KEY, _SPLIT_COLUMN)
