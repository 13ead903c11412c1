"""Price normalization across pack sizes and price formats."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, lag, when

from shelfledger.functions.identity import PLACEHOLDER_BARCODE
from shelfledger.functions.packs import parse_unit_price_label, pack_size
from shelfledger.functions.prices import FORMAT_MARKERS, effective_price
from shelfledger.models.facts import has_known_vendor, has_usable_price
from shelfledger.operators.lookup import join_lookup
from shelfledger.operators.medians import median_price, value_counts
from shelfledger.operators.ranking import nulls_last, top_one_by
from shelfledger.operators.rows import prevent_filter_pushdown
from shelfledger.operators.skew import HotKeys

LABEL_TOLERANCE = 0.05


def compute_comparable_prices(history: DataFrame) -> DataFrame:
    """Return per-weight, multi-buy and estimated prices, normalized per piece or kilogram."""
    return (
        history.filter(col("price_format").isin(*FORMAT_MARKERS))
        .withColumn(
            "effective",
            prevent_filter_pushdown(effective_price(col("current_price_raw"))),
        )
        .select(
            "product_daily_id",
            "observed_at",
            "price_format",
            "current_price_raw",
            "effective.*",
        )
    )


def with_pack_size(df: DataFrame) -> DataFrame:
    """Add ``base_unit`` and ``quantity`` parsed from ``units``, or nulls if it is unparseable."""
    parsed = df.withColumn("pack", prevent_filter_pushdown(pack_size("units")))
    return parsed.select(*df.columns, "pack.*")


def summarize_pack_sizes(listings: DataFrame) -> DataFrame:
    """Return each distinct pack size string with its listing count and parsed size."""
    grouped = listings.filter(isnotnull("units")).groupBy("units")
    return with_pack_size(grouped.agg(count("*").alias("listings")))


def compute_unit_prices(
    history: DataFrame,
    identified_listings: DataFrame,
    hot_ids: HotKeys | None = None,
    extra_cols: Sequence[str] = (),
) -> DataFrame:
    """Normalize each usable price per 100 g, 100 ml or piece, using its listing's pack size.

    The product dimension is unsuitable because it stores one size per product, and sizes change
    over time.
    """
    deduped_listings = top_one_by(
        identified_listings,
        ["product_daily_id"],
        nulls_last(["product_key", "units", "vendor"]),
    )
    sizes = (
        with_pack_size(deduped_listings.filter(has_known_vendor()))
        .filter(isnotnull("quantity"))
        .select("product_daily_id", "product_key", "vendor", "base_unit", "quantity")
    )
    prices = history.filter(has_usable_price())
    scale = when(col("base_unit") == "ea", 1).otherwise(100)
    return join_lookup(
        prices, sizes, "product_daily_id", spread_by=["observed_at"], hot=hot_ids
    ).select(
        "product_daily_id",
        "observed_at",
        "product_key",
        "vendor",
        "current_price",
        "base_unit",
        "quantity",
        (col("current_price").cast("double") * scale / col("quantity")).alias(
            "unit_price"
        ),
        *extra_cols,
    )


def find_unit_price_mismatches(unit_prices: DataFrame) -> DataFrame:
    """Return observations whose ``price_per_unit_raw`` label differs from the computed unit price.

    The tolerance is 5% plus one cent. A mismatch means that the recorded pack size is stale, or
    that the price or label was scraped incorrectly.
    """
    label_price = parse_unit_price_label("price_per_unit_raw", col("base_unit"))
    computed_price = col("unit_price")
    excess = (
        F.abs(col("shown_unit_price") - computed_price)
        - LABEL_TOLERANCE * computed_price
    )
    return unit_prices.withColumn(
        "shown_unit_price", prevent_filter_pushdown(label_price)
    ).filter(F.round(excess, 6) > 0.01)


def detect_shrinkflation(unit_prices: DataFrame, product_dim: DataFrame) -> DataFrame:
    """Find pack size reductions that came with a higher unit price for the same product.

    Products with the placeholder barcode are excluded because it is shared by unrelated items.
    """
    size_keys = ["product_key", "base_unit", "quantity"]
    placeholder_products = product_dim.filter(
        col("upc_normalized") == PLACEHOLDER_BARCODE
    )
    first_seen = F.min("observed_at").alias("first_seen")
    sizes = (
        value_counts(unit_prices, [*size_keys, "vendor"], "current_price", first_seen)
        .groupBy(*size_keys)
        .agg(
            F.min("vendor").alias("vendor"),
            F.min("first_seen").alias("first_seen"),
            median_price("current_price").alias("price_after"),
        )
        .join(placeholder_products, "product_key", "left_anti")
    )
    size_window = Window.partitionBy("product_key", "base_unit").orderBy(
        "first_seen", "quantity"
    )
    # Cross-multiply to compare the two unit prices exactly, avoiding rounding from division.
    scaled_after = col("price_after") * col("old_quantity")
    scaled_before = col("price_before") * col("quantity")
    return (
        sizes.withColumn("old_quantity", lag("quantity").over(size_window))
        .withColumn("price_before", lag("price_after").over(size_window))
        .filter(
            (col("quantity") < col("old_quantity")) & (scaled_after > scaled_before)
        )
        .select(
            "product_key",
            "base_unit",
            col("quantity").alias("new_quantity"),
            "vendor",
            "old_quantity",
            "price_before",
            "price_after",
            "first_seen",
            (scaled_after.cast("double") / scaled_before.cast("double")).alias(
                "unit_price_ratio"
            ),
        )
    )
