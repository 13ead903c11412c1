"""Map the publisher's ids, which are reassigned in every snapshot, to stable product keys."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, split_part

from shelfledger.functions.identity import (
    normalize_upc,
    stable_product_id,
    surrogate_key,
)
from shelfledger.models.staging import clean_products
from shelfledger.operators.lookup import join_lookup, fits_broadcast
from shelfledger.operators.ranking import nulls_last, top_one_by
from shelfledger.operators.skew import HotKeys
from shelfledger.sources.scratch import materialize

UNKNOWN_KEY = "-1"
UNKNOWN = "unknown"
KEY_TIERS = ("upc", "sku", "hash", UNKNOWN)

# Dimension row referenced by facts with no matching listing. Its other columns are null.
UNKNOWN_MEMBER = {
    "product_key": UNKNOWN_KEY,
    "stable_product_id": UNKNOWN,
    "vendor": UNKNOWN,
    "product_name": "Unknown Product",
    "key_tier": UNKNOWN,
}

_DESCRIPTION_COLUMNS = ("product_name", "units", "sku", "upc")
# Skew threshold: at one row per listing per day, such a product fills a partition within a year.
_CROWDED_LISTINGS = 3000


def identify_products(listings: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Assign a stable id and surrogate product key to each cleaned listing."""
    stable_id = stable_product_id(
        *map(col, ("vendor", "upc", "sku", "product_name", "units"))
    )
    return listings.withColumn("stable_product_id", stable_id).select(
        *keep,
        surrogate_key(col("stable_product_id")).alias("product_key"),
        "product_daily_id",
        "stable_product_id",
        normalize_upc("upc").alias("upc_normalized"),
        "vendor",
        *_DESCRIPTION_COLUMNS,
    )


def build_product_dimension(
    identified: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate listings by product key, keeping the lexicographically greatest daily id."""
    order_by = [
        desc("product_daily_id"),
        *nulls_last([*_DESCRIPTION_COLUMNS, "vendor"]),
    ]
    return top_one_by(identified, ["product_key", *group_cols], order_by).select(
        *group_cols,
        "product_key",
        "stable_product_id",
        "vendor",
        *_DESCRIPTION_COLUMNS,
        "upc_normalized",
        split_part("stable_product_id", lit("|"), lit(2)).alias("key_tier"),
    )


def product_dimension(identified: DataFrame) -> DataFrame:
    """Build the product dimension, including the unknown member."""
    products = build_product_dimension(identified)
    unknown_member = (
        lit(UNKNOWN_MEMBER.get(name)).cast("string") for name in products.columns
    )
    return products.union(
        products.sparkSession.range(0, 1, numPartitions=1).select(*unknown_member)
    )


def keys_by_daily_id(identified: DataFrame) -> DataFrame:
    """Map each daily id to its minimum product key to prevent fan-out when joining to prices."""
    return identified.groupBy("product_daily_id").agg(
        F.min("product_key").alias("product_key")
    )


class ProductCatalog:
    """The identified listings from one product file, with lookup joins for enriching prices.

    Each lookup has at most one row per listing, so a single size check on the listings
    determines whether all of them can be broadcast.
    """

    def __init__(self, identified: DataFrame) -> None:
        self.identified = identified

    @classmethod
    def from_raw(cls, raw_product: DataFrame) -> ProductCatalog:
        return cls(identify_products(clean_products(raw_product)))

    @cached_property
    def dimension(self) -> DataFrame:
        return product_dimension(self.identified)

    @cached_property
    def is_small(self) -> bool:
        """Whether the lookups are small enough to broadcast."""
        return fits_broadcast(
            self.identified.select(
                "product_daily_id", "product_key", "vendor", "upc_normalized"
            )
        )

    @cached_property
    def is_crowded(self) -> bool:
        """Whether any product has enough listings to cause skew, e.g. via a placeholder barcode."""
        listing_counts = self.identified.groupBy("stable_product_id").count()
        return not listing_counts.filter(col("count") > _CROWDED_LISTINGS).isEmpty()

    def with_keys(
        self, observations: DataFrame, hot_ids: HotKeys | None = None
    ) -> DataFrame:
        """Add ``product_key``, mapping null or unmatched ids to the unknown member."""
        return _resolve_products(
            observations, keys_by_daily_id(self.identified), self.is_small, hot_ids
        )

    def with_products(
        self, observations: DataFrame, hot_ids: HotKeys | None = None
    ) -> DataFrame:
        """Like ``with_keys``, but also add the dimension's ``vendor`` and ``upc_normalized``.

        The two product tables are joined to each other first, so the prices are joined only once.
        """
        return _resolve_products(
            observations, self._products_by_id, self.is_small, hot_ids
        )

    def with_details(
        self,
        observations: DataFrame,
        details: DataFrame,
        hot_ids: HotKeys | None = None,
    ) -> DataFrame:
        """Like ``with_products``, but also join ``details``, which has one row per product key."""
        lookup = materialize(self._by_key(self._products_by_id, details, None))
        return _resolve_products(observations, lookup, None, hot_ids)

    def prepare_for_reuse(self) -> ProductCatalog:
        """Materialize the ``with_products`` lookup for reuse across streaming micro-batches."""
        self._products_by_id = materialize(self._products_by_id)
        return self

    @cached_property
    def _products_by_id(self) -> DataFrame:
        products = build_product_dimension(self.identified)
        attributes = products.select("product_key", "vendor", "upc_normalized")
        return self._by_key(
            keys_by_daily_id(self.identified), attributes, self.is_small
        )

    def _by_key(
        self, ids: DataFrame, products: DataFrame, can_broadcast: bool | None
    ) -> DataFrame:
        return join_lookup(
            ids,
            products,
            "product_key",
            "left",
            spread_by=["product_daily_id"],
            small=can_broadcast,
            hot=HotKeys(self.identified, "product_key"),
        )


def _resolve_products(
    observations: DataFrame,
    lookup: DataFrame,
    can_broadcast: bool | None,
    hot_ids: HotKeys | None,
) -> DataFrame:
    joined = join_lookup(
        observations,
        lookup,
        "product_daily_id",
        "left",
        spread_by=["observed_at"],
        small=can_broadcast,
        hot=hot_ids,
    )
    return joined.fillna(
        {k: v for k, v in UNKNOWN_MEMBER.items() if k in lookup.columns}
    )
