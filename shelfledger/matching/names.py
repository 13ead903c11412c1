"""Match products across retailers by the token-set similarity of their names."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    greatest,
    least,
    lit,
    size,
    struct,
    when,
)

from shelfledger.functions.text import words_of
from shelfledger.models.facts import has_known_vendor
from shelfledger.operators.lookup import join_lookup
from shelfledger.operators.set_similarity import set_id, find_similar_sets
from shelfledger.sources.scratch import materialize

MIN_SIMILARITY = Fraction(7, 10)


def find_similar_names(
    dimension: DataFrame, threshold: Fraction = MIN_SIMILARITY
) -> DataFrame:
    """Return all cross-retailer product pairs whose name similarity meets ``threshold``.

    Distinct token sets are matched first, then expanded to retailer pairs and finally to product
    pairs, so no product pair is generated only to be filtered out.
    """
    products = materialize(
        dimension.filter(has_known_vendor())
        .select(
            "product_key",
            "vendor",
            array_distinct(words_of("product_name")).alias("words"),
        )
        .withColumn("set_id", set_id("words"))
    ).filter(size("words") > 0)

    exact_matches = products.select("set_id", "set_id", lit(1.0)).distinct()
    set_pairs = find_similar_sets(products, threshold).union(exact_matches)
    keys = products.select("set_id", "vendor", "product_key")
    join_keys_a = ["set_a", "vendor_a"]
    join_keys_b = ["set_b", "vendor_b"]
    vendor_pairs = materialize(_expand_vendor_pairs(set_pairs, products))
    products_a = materialize(
        join_lookup(
            keys.toDF(*join_keys_a, "key_a"),
            vendor_pairs,
            join_keys_a,
            spread_by=["key_a"],
        )
    )
    # Skewed names are on side a. The semi join keeps them from needlessly inflating the lookup.
    products_b = join_lookup(
        keys.toDF(*join_keys_b, "key_b"),
        vendor_pairs[join_keys_b],
        join_keys_b,
        "semi",
        spread_by=["key_b"],
    )
    pairs = join_lookup(
        products_a.repartition("key_a"), products_b, join_keys_b, spread_by=["key_a"]
    )
    in_order = col("key_a") < col("key_b")
    vendor_a = col("vendor_a")
    vendor_b = col("vendor_b")
    return pairs.select(
        least("key_a", "key_b").alias("key_a"),
        greatest("key_a", "key_b").alias("key_b"),
        when(in_order, vendor_a).otherwise(vendor_b).alias("vendor_a"),
        when(in_order, vendor_b).otherwise(vendor_a).alias("vendor_b"),
        "similarity",
    )


def _expand_vendor_pairs(set_pairs: DataFrame, products: DataFrame) -> DataFrame:
    """Expand each pair of token sets to all pairs of different retailers that use them.

    The side with more products becomes side a, because that side is distributed across tasks.
    """
    vendor_counts = products.groupBy("set_id", "vendor").agg(
        count("*").alias("products")
    )
    vendor_counts = vendor_counts.select(
        "set_id", struct("products", "set_id", "vendor")
    )
    first, second = col("first"), col("second")
    larger = greatest(first, second)
    smaller = least(first, second)
    return (
        set_pairs.join(vendor_counts.toDF("set_a", "first"), "set_a")
        .join(vendor_counts.toDF("set_b", "second"), "set_b")
        .filter(first["vendor"] != second["vendor"])
        .filter((col("set_a") != col("set_b")) | (first < second))
        .select(
            larger["set_id"],
            larger["vendor"],
            smaller["set_id"],
            smaller["vendor"],
            "similarity",
        )
        .toDF("set_a", "vendor_a", "set_b", "vendor_b", "similarity")
    )
