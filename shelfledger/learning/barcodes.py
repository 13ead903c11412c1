"""Predict missing barcodes, using products with known barcodes as training data.

1. Products that share a barcode are compared to find and drop vendor-specific words, such as
   slogans, abbreviations and sizes.
2. Candidate barcodes come from similarly named products at other retailers.
3. A logistic regression, trained on products with known barcodes, scores the candidates.

Candidates are generated and scored once per distinct description rather than per product.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_or,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count,
    count_if,
    desc,
    explode,
    inline,
    isnotnull,
    isnull,
    lit,
    log,
    size,
    sort_array,
    struct,
    try_divide,
    when,
)

from shelfledger.analytics.unit_pricing import with_pack_size
from shelfledger.functions.identity import is_real_barcode
from shelfledger.functions.text import words_of
from shelfledger.learning.training import (
    EvaluationResult,
    fit_logistic,
    is_held_out,
    compute_metrics,
)
from shelfledger.models.facts import has_known_vendor
from shelfledger.operators.lookup import join_lookup
from shelfledger.operators.ranking import top_one_by
from shelfledger.operators.set_similarity import set_id, find_similar_sets
from shelfledger.sources.scratch import materialize

MIN_SIMILARITY = Fraction(3, 5)
MIN_SCORE = 0.4

_DESCRIPTION_COLUMNS = ("set_id", "pack", "vendor")
_ANY_PACK = "any"
# A word is vendor-specific if other retailers use it for the same product at a rate below this.
_MIN_AGREEMENT = 0.3


def propose_barcodes(dim_product_df: DataFrame) -> EvaluationResult:
    """Predict a barcode and score (null if unmatched) for each unlabeled or held-out product."""
    barcode = when(is_real_barcode(col("upc_normalized")), col("upc_normalized"))
    products_df = materialize(
        with_pack_size(dim_product_df.filter(has_known_vendor())).select(
            "product_key",
            "vendor",
            array_distinct(words_of("product_name")).alias("words"),
            concat_ws(" ", F.round("quantity"), "base_unit").alias("pack"),
            when(~is_held_out(), barcode).alias("upc"),
            when(is_held_out(), barcode).alias("held_out_upc"),
        )
    )
    cleaned_df = materialize(
        _remove_vendor_specific_words(products_df.drop("held_out_upc"))
    )
    labeled_df = cleaned_df.filter(isnotnull("upc"))
    candidates_df = materialize(_generate_candidates(cleaned_df, labeled_df))

    train_df = join_lookup(
        labeled_df, candidates_df, _DESCRIPTION_COLUMNS, spread_by=["product_key"]
    )
    score = fit_logistic(
        train_df, _build_features(), col("predicted_upc") == col("upc")
    )
    scored_df = candidates_df.select(
        *_DESCRIPTION_COLUMNS, "predicted_upc", score.alias("score")
    )
    eligible_df = scored_df.filter(col("score") >= MIN_SCORE)
    best_df = top_one_by(
        eligible_df, _DESCRIPTION_COLUMNS, [desc("score"), "predicted_upc"]
    )
    unlabeled_df = cleaned_df.filter(isnull("upc"))
    matches_df = join_lookup(
        unlabeled_df, best_df, _DESCRIPTION_COLUMNS, spread_by=["product_key"]
    )
    held_out = isnotnull("held_out_upc").alias("held_out")
    predictions_df = materialize(
        products_df.filter(isnull("upc"))
        .select("product_key", "vendor", held_out, "held_out_upc")
        .join(
            matches_df.select("product_key", "predicted_upc", "score"),
            "product_key",
            "left",
        )
    )
    return EvaluationResult(
        predictions_df.drop("held_out_upc"),
        _compute_precision_recall(predictions_df, products_df),
    )


def _remove_vendor_specific_words(products_df: DataFrame) -> DataFrame:
    """Drop vendor-specific words from each product and add a ``set_id`` for the remaining words."""
    # A barcode has at most one product per retailer, so these groups are small.
    word_counts_df = (
        products_df.filter(isnotnull("upc"))
        .withColumn("sellers", count("*").over(Window.partitionBy("upc")))
        .select("upc", "sellers", explode("words").alias("word"))
        .groupBy("upc", "sellers", "word")
        .agg(count("*").alias("users"))
    )
    word_count = col("users")
    # Add-one smoothing retains words that were never compared across retailers.
    agreement = (F.sum(word_count * (word_count - 1)) + 1) / (
        F.sum(word_count * (col("sellers") - 1)) + 1
    )
    vendor_words_df = materialize(
        word_counts_df.groupBy("word")
        .agg(agreement.alias("agreement"))
        .filter(col("agreement") < _MIN_AGREEMENT)
    )
    words_df = products_df.withColumn("word", explode("words")).drop("words")
    return (
        join_lookup(
            words_df, vendor_words_df, "word", "left_anti", spread_by=["product_key"]
        )
        .groupBy("product_key", "vendor", "pack", "upc")
        .agg(collect_list("word").alias("words"))
        .withColumn("set_id", set_id("words"))
    )


def _generate_candidates(products_df: DataFrame, labeled_df: DataFrame) -> DataFrame:
    """Return candidate barcodes per description, with similarity, pack match and vendor votes."""
    pairs_df = find_similar_sets(products_df, MIN_SIMILARITY)
    symmetric_pairs = array(array("set_a", "set_b"), array("set_b", "set_a"))
    neighbours_df = (
        pairs_df.withColumn("ends", explode(symmetric_pairs))
        .select(
            col("ends")[0].alias("set_id"),
            col("ends")[1].alias("near_set"),
            "similarity",
        )
        .union(labeled_df.select("set_id", "set_id", lit(1.0)).distinct())
    )
    pack_join_key = explode(array("pack", lit(_ANY_PACK)))
    barcode_lookup_df = _deduplicate_known_barcodes(labeled_df).select(
        col("set_id").alias("near_set"),
        pack_join_key.alias("near_pack"),
        col("vendor").alias("near_vendor"),
        col("upc").alias("predicted_upc"),
    )
    return (
        products_df.select(*_DESCRIPTION_COLUMNS)
        .distinct()
        .join(neighbours_df, "set_id")
        .withColumn("near_pack", pack_join_key)
        .join(barcode_lookup_df, ["near_set", "near_pack"])
        .filter(col("vendor") != col("near_vendor"))
        .groupBy(*_DESCRIPTION_COLUMNS, "predicted_upc")
        .agg(
            F.max("similarity").alias("similarity"),
            bool_or(~col("near_pack").isin(_ANY_PACK, "")).alias("same_pack"),
            size(collect_set("near_vendor")).alias("votes"),
        )
    )


def _deduplicate_known_barcodes(labeled_df: DataFrame) -> DataFrame:
    """Keep the smallest barcode for each distinct set of descriptions, one row per description.

    Barcodes with identical descriptions at every retailer always score the same, and ties go to
    the smallest. Dropping the others limits common product names to a few rows.
    """
    # A barcode has at most one product per retailer.
    profile = sort_array(collect_set(struct(*_DESCRIPTION_COLUMNS))).alias("profile")
    profiles_df = (
        labeled_df.groupBy("upc")
        .agg(profile)
        .groupBy("profile")
        .agg(F.min("upc").alias("upc"))
    )
    return profiles_df.select("upc", inline("profile"))


def _build_features() -> list[Column]:
    similarity = col("similarity")
    return [
        similarity,
        similarity >= 0.7,
        col("same_pack"),
        col("pack") == "",
        log("votes"),
    ]


def _compute_precision_recall(
    predictions_df: DataFrame, products_df: DataFrame
) -> dict[str, float | None]:
    # Barcodes are unique within a retailer, so any matching training product is from another one.
    train_upcs_df = products_df.select(
        col("upc").alias("held_out_upc"), lit(True).alias("findable")
    )
    test_df = predictions_df.filter("held_out").join(
        train_upcs_df.distinct(), "held_out_upc", "left"
    )
    true_positives = count_if(col("predicted_upc") == col("held_out_upc"))
    metrics = {
        "findable": count("findable"),
        "precision": try_divide(true_positives, count("predicted_upc")),
        "recall": try_divide(true_positives, count("findable")),
    }
    return compute_metrics("barcode match", test_df, metrics)
