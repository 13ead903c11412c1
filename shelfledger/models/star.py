"""Lazy star schema models for one snapshot, for queries that run directly on the raw tables."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from shelfledger.models.facts import select_fact_columns, filter_valid_prices
from shelfledger.models.marts import (
    DAILY_AGG_COLUMNS,
    build_daily_snapshot,
    compute_closing_prices,
)
from shelfledger.models.products import ProductCatalog
from shelfledger.models.staging import (
    clean_prices,
    clean_prices_by_listing,
    find_hot_daily_ids,
    get_observation_keys_by_listing,
    blank_free_text_columns,
)
from shelfledger.operators.skew import HotKeys
from shelfledger.sources.inputs import RawSnapshot, current_snapshot


class StarSchema:
    """Derives each model from a raw snapshot on first access, without persisting it.

    The fact table needs one scan of the prices and one shuffle to deduplicate them. A second,
    salted shuffle is needed only if the product table is too large to broadcast. Daily prices and
    sightings are deduplicated by listing instead, and reuse that shuffle for the product join.
    """

    def __init__(self, raw: RawSnapshot) -> None:
        self.raw = raw
        self.catalog = ProductCatalog.from_raw(raw.products)

    @classmethod
    def from_folder(cls, spark: SparkSession, data_dir: str) -> StarSchema:
        return cls(current_snapshot(spark, data_dir))

    @cached_property
    def hot_ids(self) -> HotKeys:
        return find_hot_daily_ids(self.raw.prices)

    @cached_property
    def history(self) -> DataFrame:
        """The cleaned price history without its two free-text columns."""
        cleaned = clean_prices(blank_free_text_columns(self.raw.prices))
        return cleaned.drop("price_per_unit_raw", "status_note")

    @cached_property
    def history_with_notes(self) -> DataFrame:
        """The cleaned price history, including the free-text columns."""
        return clean_prices(self.raw.prices)

    @cached_property
    def observations(self) -> DataFrame:
        """The ids and timestamps of the price history, for counts that do not need prices."""
        return self.hot_ids.unsalted(self._observations_by_listing)

    @cached_property
    def fact(self) -> DataFrame:
        return select_fact_columns(self.with_keys(self.history))

    @cached_property
    def fact_keys(self) -> DataFrame:
        """The daily id, timestamp and product key of every fact row."""
        return self.hot_ids.unsalted(self.with_keys(self._observations_by_listing))

    @cached_property
    def sightings(self) -> DataFrame:
        """Observations joined to products, for queries that only need when a product was seen."""
        return self.hot_ids.unsalted(self.with_products(self._observations_by_listing))

    @cached_property
    def valid_prices(self) -> DataFrame:
        return filter_valid_prices(self.with_products(self.history))

    @cached_property
    def daily_prices(self) -> DataFrame:
        """Valid prices by product and day. Listings are reduced to closing prices before joining."""
        history = clean_prices_by_listing(
            blank_free_text_columns(self.raw.prices), self.hot_ids
        )
        closing_prices = self.with_products(
            compute_closing_prices(history, self.hot_ids.group)
        )
        valid_prices = filter_valid_prices(closing_prices, DAILY_AGG_COLUMNS)
        return build_daily_snapshot(
            valid_prices, self.hot_ids.tasks, self.catalog.is_crowded
        )

    def with_keys(self, observations: DataFrame) -> DataFrame:
        """Add the product key to rows derived from this snapshot's prices."""
        return self.catalog.with_keys(observations, self.hot_ids)

    def with_products(self, observations: DataFrame) -> DataFrame:
        """Add product key, vendor and barcode to rows derived from this snapshot's prices."""
        return self.catalog.with_products(observations, self.hot_ids)

    @cached_property
    def _observations_by_listing(self) -> DataFrame:
        return get_observation_keys_by_listing(self.raw.prices, self.hot_ids)
