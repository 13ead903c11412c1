"""Group product keys that refer to the same product, within and across retailers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_distinct,
    explode,
    isnotnull,
    sha2,
    struct,
    to_json,
    unhex,
    when,
)

from shelfledger.functions.identity import is_real_barcode
from shelfledger.operators.components import find_connected_components
from shelfledger.operators.lookup import join_lookup
from shelfledger.operators.skew import HotKeys
from shelfledger.sources.scratch import materialize


def build_identity_groups(identified: DataFrame) -> DataFrame:
    """Return each product key with its group's minimum key, size and vendor count.

    A group is a connected component of keys that share a barcode or, within a retailer, share
    a SKU or a name and pack size.
    """
    components = find_connected_components(_links(identified)).toDF(
        "product_key", "root"
    )
    members = materialize(
        identified.select("product_key", "vendor")
        .distinct()
        .join(components, "product_key", "left")
        .select(
            "product_key", "vendor", coalesce("root", "product_key").alias("group_key")
        )
    )
    group_stats = members.groupBy("group_key").agg(
        count_distinct("product_key").alias("group_size"),
        count_distinct("vendor").alias("vendors"),
    )
    keys = members.select("product_key", "group_key").distinct()
    hot_keys = HotKeys(members, "group_key")
    return join_lookup(
        keys, group_stats, "group_key", spread_by=["product_key"], hot=hot_keys
    ).select("product_key", "group_key", "group_size", "vendors")


def _links(identified: DataFrame) -> DataFrame:
    """Build edges to the minimum product key per match key (a star graph, to avoid all pairs)."""

    def build_match_key(condition: Column, *columns: str) -> Column:
        return when(condition, unhex(sha2(to_json(struct(*columns)), 256)))

    match_keys = array(
        build_match_key(is_real_barcode(col("upc_normalized")), "upc_normalized"),
        build_match_key(isnotnull("sku"), "vendor", "sku"),
        build_match_key(col("product_name") != "", "vendor", "product_name", "units"),
    )
    exploded = materialize(
        identified.select("product_key", explode(match_keys).alias("trait"))
        .dropna()
        .distinct()
    )
    shared_keys = (
        exploded.groupBy("trait")
        .agg(F.min("product_key").alias("hub"), F.max("product_key").alias("last"))
        .filter(col("hub") != col("last"))
        .drop("last")
    )
    return join_lookup(
        exploded, shared_keys, "trait", spread_by=["product_key"]
    ).select("product_key", "hub")
