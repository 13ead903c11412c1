"""Infer product categories from product names, since the source data has no categories.

A name is a noun phrase whose head noun gives the product type: "Dark Ginger *Barley*", or at
another retailer "*Barley*, Dark Ginger". Head nouns are detected as words that tend to end a phrase
across the catalogue. Clustering the names would be just as likely to group by flavour or brand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    lit,
    lower,
    nvl,
    posexplode,
    regexp_extract_all,
    size,
    split,
    struct,
    when,
)

from shelfledger.functions.text import normalize_nfc
from shelfledger.models.products import UNKNOWN_KEY
from shelfledger.operators.lookup import join_lookup
from shelfledger.operators.ranking import top_one_by
from shelfledger.sources.scratch import materialize

UNCATEGORISED = "uncategorised"
MIN_PHRASE_END_SHARE = 0.5

_PHRASE_DELIMITER_PATTERN = r"[,;:()/\n\t]| - "
# Skip tokens that contain digits, since those are sizes and counts.
_WORD_PATTERN = r"(?<![\p{L}\p{N}])\p{L}{2,}+(?!\p{N})"


def categorise(dim_product_df: DataFrame) -> DataFrame:
    """Assign each product a ``category`` and a ``confidence`` (how often that word ends a phrase).

    The category is the first head noun, because later ones are suffixes such as "Value Pack".
    Without a head noun, the highest-confidence word is used. Names with no words are uncategorised.
    """
    products_df = dim_product_df.filter(col("product_key") != UNKNOWN_KEY)
    phrases = split(lower(normalize_nfc("product_name")), _PHRASE_DELIMITER_PATTERN)
    words_df = materialize(
        products_df.select("product_key", posexplode(phrases).alias("phrase", "text"))
        .withColumn("words", regexp_extract_all("text", lit(_WORD_PATTERN), 0))
        .select("*", posexplode("words").alias("position", "word"))
        .withColumn("closes", col("position") == size("words") - 1)
        .drop("text", "words")
    )
    # Add one to the denominator so that a word seen only once cannot qualify as a head noun.
    word_scores_df = words_df.groupBy("word").agg(
        (count_if("closes") / (count("*") + 1)).alias("confidence")
    )
    is_head_noun = col("confidence") > MIN_PHRASE_END_SHARE
    head_position = when(is_head_noun, struct("phrase", "position"))
    head_nouns_df = top_one_by(
        join_lookup(words_df, word_scores_df, "word", spread_by=["product_key"]),
        ["product_key"],
        [head_position.asc_nulls_last(), desc("confidence"), "word"],
    )
    return products_df.join(head_nouns_df, "product_key", "left").select(
        "product_key",
        "vendor",
        "product_name",
        nvl("word", lit(UNCATEGORISED)).alias("category"),
        nvl("confidence", lit(0.0)).alias("confidence"),
    )
