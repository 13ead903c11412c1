"""Micro-batch jobs that incrementally update the price fact table and its derived tables."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, count, desc, struct

from shelfledger.functions.identity import is_real_barcode
from shelfledger.functions.times import month_key
from shelfledger.models.facts import select_fact_columns, filter_valid_prices
from shelfledger.models.marts import (
    merge_price_counts,
    count_monthly_prices,
    trends_from_counts,
)
from shelfledger.models.products import ProductCatalog
from shelfledger.models.staging import clean_prices, find_hot_daily_ids
from shelfledger.operators.lookup import join_lookup
from shelfledger.operators.partitioning import list_partitions
from shelfledger.operators.ranking import top_one_by
from shelfledger.operators.rows import union_all
from shelfledger.plans.upserts import UPDATED, MergeResult, upsert_observations
from shelfledger.sources.scratch import staging_folder
from shelfledger.sources.target import Draft

FEED_FACTS = "feed_facts"
FEED_PRICE_COUNTS = "feed_price_counts"
FEED_TRENDS = "feed_price_trends"
MONTHLY_OFFERS = "monthly_offers"
CHEAPEST_OFFERS = "cheapest_offers"

_OFFER_KEY = ("upc_normalized", "vendor")

# Extra columns stored in the fact table: the raw strings used to break ties with future rows,
# and two denormalized product attributes that avoid a downstream join.
WORKING_COLUMNS = (
    "current_price_raw",
    "old_price_raw",
    "price_per_unit_raw",
    "status_note",
    "vendor",
    "upc_normalized",
)


def newest_then_cheapest() -> list[Column]:
    """Return a sort order with the latest observation first, breaking ties by lowest price."""
    return [desc("observed_at"), asc("current_price")]


def upsert_facts(draft: Draft, batch: DataFrame, catalog: ProductCatalog) -> list[int]:
    """Upsert facts, keeping the cheapest row per observation, and return the affected months."""
    with _upsert_batch(draft, batch, catalog) as changes:
        return changes.months


def update_trends(draft: Draft, batch: DataFrame, catalog: ProductCatalog) -> None:
    """Upsert a batch into the fact table and refresh the affected months of the trends mart.

    The mart is derived from stored counts per price. Upserted rows are added to the counts and the
    rows they replace are subtracted, which keeps medians exact without re-aggregating old facts.
    """
    month = month_key("price_month")
    with _upsert_batch(draft, batch, catalog) as changes:
        added_counts_df = count_monthly_prices(filter_valid_prices(changes.added))
        removed_counts_df = count_monthly_prices(filter_valid_prices(changes.displaced))
        count_dfs = [
            draft.read(FEED_PRICE_COUNTS, changes.months, like=added_counts_df),
            added_counts_df,
            removed_counts_df.withColumns(
                {"rows": -col("rows"), "sales": -col("sales")}
            ),
        ]
        counts_df = merge_price_counts(union_all(count_dfs))
        counts_df = draft.replace(
            FEED_PRICE_COUNTS, counts_df, month, only=changes.months
        )
    trends_df = trends_from_counts(counts_df)
    draft.replace(FEED_TRENDS, trends_df, month, only=changes.months, clustered=True)


def update_cheapest_offers(
    draft: Draft, batch: DataFrame, catalog: ProductCatalog
) -> None:
    """Upsert a batch into the fact table and refresh the cheapest offer per affected barcode."""
    with _upsert_batch(draft, batch, catalog) as changes:
        _update_monthly_offers(draft, changes)
        barcodes_df = _get_distinct_barcodes(changes.added.union(changes.displaced))
        updated_df = _compute_cheapest_offers(
            _join_on_barcode(draft.read(MONTHLY_OFFERS), barcodes_df, "semi")
        )
        unchanged_df = _join_on_barcode(
            draft.read(CHEAPEST_OFFERS, like=updated_df), barcodes_df, "anti"
        )
        draft.replace(CHEAPEST_OFFERS, unchanged_df.unionByName(updated_df))


def _update_monthly_offers(draft: Draft, changes: MergeResult) -> None:
    """Maintain the latest offer per retailer, barcode and month.

    New facts are compared only with the stored offer. A barcode's facts for a month are reread
    only when an observation is updated to a non-positive price, which invalidates its offer.
    """
    added_df = _extract_offers(changes.added)
    candidates_df = draft.read(
        MONTHLY_OFFERS, changes.months, like=added_df
    ).unionByName(added_df)
    is_invalidated = (col("merge_action") == UPDATED) & (
        col("after.current_price") <= 0
    )
    invalidated_df = _extract_offers(
        changes.log.filter(is_invalidated).select("before.*")
    )
    if months := list_partitions(invalidated_df, col("month")):
        stale_keys_df = invalidated_df.select("upc_normalized", "month").distinct()
        reloaded_df = _join_on_barcode(
            _extract_offers(draft.read(FEED_FACTS, months)), stale_keys_df, "semi"
        )
        candidates_df = _join_on_barcode(
            candidates_df, stale_keys_df, "anti"
        ).unionByName(reloaded_df)
    latest_df = top_one_by(
        candidates_df, [*_OFFER_KEY, "month"], newest_then_cheapest()
    )
    draft.replace(
        MONTHLY_OFFERS,
        latest_df.select(added_df.columns),
        col("month"),
        only=changes.months,
    )


def _extract_offers(facts_df: DataFrame) -> DataFrame:
    return (
        filter_valid_prices(facts_df)
        .filter(is_real_barcode(col("upc_normalized")))
        .select(
            *_OFFER_KEY,
            month_key("observed_at").alias("month"),
            "observed_at",
            "current_price",
        )
    )


def _get_distinct_barcodes(facts_df: DataFrame) -> DataFrame:
    return _extract_offers(facts_df).select("upc_normalized").distinct()


def _join_on_barcode(df: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
    return join_lookup(df, keys_df, keys_df.columns, how, spread_by=["observed_at"])


def _compute_cheapest_offers(offers_df: DataFrame) -> DataFrame:
    best_offer = F.min(struct("current_price", "vendor", "observed_at"))
    return (
        top_one_by(offers_df, _OFFER_KEY, newest_then_cheapest())
        .groupBy("upc_normalized")
        .agg(
            count("*").alias("vendors"),
            best_offer["vendor"].alias("best_vendor"),
            best_offer["current_price"].alias("best_price"),
            best_offer["observed_at"].alias("observed_at"),
            F.max("current_price").alias("highest_price"),
        )
    )


@contextmanager
def _upsert_batch(
    draft: Draft, batch: DataFrame, catalog: ProductCatalog
) -> Iterator[MergeResult]:
    def build_facts(raw_price_df: DataFrame) -> DataFrame:
        enriched_df = catalog.with_products(
            clean_prices(raw_price_df), find_hot_daily_ids(raw_price_df)
        )
        return select_fact_columns(
            enriched_df, keep=["product_daily_id", *WORKING_COLUMNS]
        )

    with staging_folder(batch.sparkSession) as staging_dir:
        yield upsert_observations(draft, FEED_FACTS, batch, staging_dir, build_facts)
