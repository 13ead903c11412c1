"""Price analytics queries over the input tables in ``data_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfledger.analytics import (
    assortment,
    bridge,
    history,
    indices,
    promotions,
    repricing,
    retailers,
    rollups,
    unit_pricing,
)
from shelfledger.models.staging import (
    clean_prices,
    clean_products,
    blank_free_text_columns,
)
from shelfledger.models.star import StarSchema
from shelfledger.sources.inputs import read_input
from shelfledger.sources.target import Target


def latest_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's latest price, its age, and the range over the preceding 90 days."""
    star = StarSchema.from_folder(spark, data_dir)
    return history.get_latest_prices(star.daily_prices, star.catalog.dimension)


def filled_daily_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a daily price panel, forward-filling missed scrapes for up to a week."""
    return history.forward_fill_prices(
        StarSchema.from_folder(spark, data_dir).daily_prices
    )


def price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all price changes, tracking each product across its changing daily ids."""
    return history.get_price_changes(
        StarSchema.from_folder(spark, data_dir).daily_prices
    )


def price_spells(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the daily price history as intervals of constant price."""
    intervals = history.build_price_intervals(
        StarSchema.from_folder(spark, data_dir).daily_prices
    )
    return Target(spark, target).replace("price_spells", intervals)


def sale_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each promotion's duration, lowest price, and regular price before and after."""
    return promotions.find_sale_episodes(
        StarSchema.from_folder(spark, data_dir).daily_prices
    )


def discount_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize advertised discount depth per retailer and month."""
    return promotions.summarize_discounts(
        StarSchema.from_folder(spark, data_dir).valid_prices
    )


def inflated_old_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sales whose reference price exceeds every price charged in the preceding 30 days."""
    return promotions.find_inflated_discounts(
        StarSchema.from_folder(spark, data_dir).daily_prices
    )


def regular_price_rigidity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the frequency and size of regular price changes per retailer."""
    return repricing.compute_price_rigidity(
        StarSchema.from_folder(spark, data_dir).daily_prices
    )


def weekday_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count price changes, sale starts and sale ends per retailer and weekday."""
    return repricing.summarize_changes_by_weekday(
        StarSchema.from_folder(spark, data_dir).daily_prices
    )


def yearly_price_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top ten year-on-year price increases and decreases per retailer and month."""
    return repricing.rank_year_on_year_movers(
        StarSchema.from_folder(spark, data_dir).daily_prices
    )


def chained_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a monthly chained inflation index per retailer from matched products."""
    return indices.compute_chained_index(
        StarSchema.from_folder(spark, data_dir).daily_prices
    )


def fixed_effects_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an inflation index per retailer, fitted jointly over all months."""
    return indices.compute_time_product_dummy_index(
        StarSchema.from_folder(spark, data_dir).daily_prices
    )


def cross_vendor_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cheapest retailer and the price spread per barcode and month."""
    return retailers.compute_barcode_spreads(
        StarSchema.from_folder(spark, data_dir).valid_prices
    )


def vendor_price_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare retailer price levels, controlling for assortment differences."""
    return retailers.compute_price_levels(
        StarSchema.from_folder(spark, data_dir).valid_prices
    )


def vendor_pair_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare prices for each pair of retailers, matched on barcode and date."""
    return retailers.compare_retailer_pairs(
        StarSchema.from_folder(spark, data_dir).daily_prices
    )


def price_followers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often and how quickly retailers follow each other's price increases."""
    return retailers.compute_price_leadership(
        StarSchema.from_folder(spark, data_dir).daily_prices
    )


def assortment_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, continued, returned and dropped products per retailer and month."""
    return assortment.compute_assortment_churn(
        StarSchema.from_folder(spark, data_dir).sightings
    )


def stockout_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute out-of-stock rates per retailer and month."""
    star = StarSchema.from_folder(spark, data_dir)
    flagged_observations = assortment.flag_out_of_stock(star.history_with_notes)
    return assortment.summarize_stockouts(star.with_products(flagged_observations))


def brand_price_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute product and retailer counts, median price and share of days on sale per brand."""
    star = StarSchema.from_folder(spark, data_dir)
    return assortment.summarize_brands(
        star.daily_prices, clean_products(star.raw.products)
    )


def effective_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse per-weight, multi-buy and estimated price strings into comparable prices."""
    raw_price = blank_free_text_columns(read_input(spark, data_dir, "raw_price"))
    return unit_pricing.compute_comparable_prices(clean_prices(raw_price))


def pack_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse pack size strings into quantities in grams, millilitres or pieces."""
    return unit_pricing.summarize_pack_sizes(
        clean_products(read_input(spark, data_dir, "raw_product"))
    )


def unit_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each observation's price per 100 g, 100 ml or piece."""
    star = StarSchema.from_folder(spark, data_dir)
    return unit_pricing.compute_unit_prices(
        star.history, star.catalog.identified, star.hot_ids
    )


def unit_price_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find observations whose advertised unit price is inconsistent with price and pack size."""
    star = StarSchema.from_folder(spark, data_dir)
    unit_prices_df = unit_pricing.compute_unit_prices(
        star.history_with_notes,
        star.catalog.identified,
        star.hot_ids,
        ["price_per_unit_raw"],
    )
    return unit_pricing.find_unit_price_mismatches(unit_prices_df)


def price_trend_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose monthly average price changes into exit, repricing, mix and entry effects."""
    return bridge.compute_price_bridge(
        StarSchema.from_folder(spark, data_dir).valid_prices
    )


def shrinkflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products whose pack size decreased while the unit price increased."""
    star = StarSchema.from_folder(spark, data_dir)
    unit_prices_df = unit_pricing.compute_unit_prices(
        star.history, star.catalog.identified, star.hot_ids
    )
    return unit_pricing.detect_shrinkflation(unit_prices_df, star.catalog.dimension)


def calendar_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate prices at every calendar level, per retailer and across all retailers."""
    return rollups.aggregate_by_period(
        StarSchema.from_folder(spark, data_dir).valid_prices
    )


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate price percentiles per retailer and month."""
    return rollups.estimate_price_percentiles(
        StarSchema.from_folder(spark, data_dir).valid_prices
    )


def approx_distinct_products(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write HLL sketches per retailer and month, then estimate distinct products per period."""
    star = StarSchema.from_folder(spark, data_dir)
    sketches = rollups.build_product_sketches(star.sightings)
    stored_sketches = Target(spark, target).replace(
        "approx_distinct_products", sketches
    )
    return rollups.estimate_distinct_products(stored_sketches)
