"""An exact Jaccard similarity join that uses prefix filtering to avoid comparing all pairs.

With words sorted by ascending frequency, two sets that share ``o`` words share at least ``k``
among the first ``size - o + k`` of each (Wang, Li and Feng, "Can We Beat the Prefix Filtering?",
2012). Sets are therefore joined on combinations of ``k`` prefix words. Product names use a small
vocabulary, where any single word appears in a fixed fraction of all names, but combinations of
three or four words are shared almost only by true matches. There are no false negatives.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    ceil,
    coalesce,
    col,
    collect_list,
    element_at,
    explode,
    least,
    lit,
    md5,
    nvl,
    pmod,
    sequence,
    sort_array,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from shelfledger.operators.lookup import join_lookup, fits_broadcast
from shelfledger.sources.scratch import materialize

# Maps the smaller set's maximum size to the signature length in words. Larger sets have more
# combinations and rarer words, so they use shorter signatures. Above the last size, the length is 1.
_SIGNATURE_WORDS = {12: 4, 24: 3, 64: 2}

_SETS_PER_BLOCK = 500
_SET_SAMPLING_INTERVAL = 16


def set_id(words: Column | str) -> Column:
    """Return an order-independent hash of a set of words. Words must not contain spaces."""
    return unhex(md5(array_join(sort_array(words), " ")))


def find_similar_sets(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Find all pairs of distinct sets in ``words`` with Jaccard similarity at least ``threshold``.

    Returns ``set_a`` and ``set_b`` (see ``set_id``) and ``similarity``, one row per pair. Sets are
    deduplicated first, so a name shared by thousands of products is processed as one row.
    """
    sorted_sets = materialize(_sort_words_by_frequency(sets))
    size = F.size("words")
    min_match_size = _ceil(size, threshold)

    # The smaller set of a pair determines the signature length, so the larger set generates
    # signatures of every length that a match could use.
    min_overlap_with_larger = _ceil(size, 2 * threshold / (1 + threshold))
    smaller_set_signatures = _generate_signatures(
        sorted_sets.withColumn("length", _signature_length(size, threshold)),
        min_overlap_with_larger,
    )
    lengths = transform(
        sequence(min_match_size, size), lambda n: _signature_length(n, threshold)
    )
    larger_set_signatures = _generate_signatures(
        sorted_sets.withColumn("length", explode(array_distinct(lengths))),
        min_match_size,
    )

    size_a, size_b = col("size_a"), col("size_b")
    candidates = (
        join_on_signature(smaller_set_signatures, larger_set_signatures)
        .filter(
            (size_a < size_b) | ((size_a == size_b) & (col("set_a") < col("set_b")))
        )
        .filter(size_a >= _ceil(size_b, threshold))
        .select("set_a", "set_b")
        .distinct()
    )
    intersection_size = col("shared")
    union_size = F.size("words_a") + F.size("words_b") - intersection_size
    return (
        candidates.join(sorted_sets.toDF("set_a", "words_a"), "set_a")
        .join(sorted_sets.toDF("set_b", "words_b"), "set_b")
        .withColumn("shared", F.size(array_intersect("words_a", "words_b")))
        .filter(
            intersection_size * threshold.denominator
            >= union_size * threshold.numerator
        )
        .select("set_a", "set_b", (intersection_size / union_size).alias("similarity"))
    )


def join_on_signature(left: DataFrame, right: DataFrame) -> DataFrame:
    """Join two (signature, set, size) DataFrames, returning set_a, size_a, set_b and size_b.

    Sets with a hot signature are split into blocks, and each pair of blocks is joined separately.
    Frequencies are estimated from a sample of ``right``, which affects only load balancing.
    """
    left = left.toDF("signature", "set_a", "size_a")
    right = right.toDF("signature", "set_b", "size_b")
    sampled = right.filter(pmod(F.hash("set_b"), lit(_SET_SAMPLING_INTERVAL)) == 0)
    block_count = ceil(F.count("*") * _SET_SAMPLING_INTERVAL / _SETS_PER_BLOCK).alias(
        "blocks"
    )
    hot_keys = materialize(
        sampled.groupBy("signature").agg(block_count).filter(col("blocks") > 1)
    )
    is_small = fits_broadcast(hot_keys)
    keys = ["signature", "block_a", "block_b"]
    # Set the partition count explicitly, because AQE sizes by join input and ignores the fan-out.
    num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def add_salt(df: DataFrame, side: str, other_side: str) -> DataFrame:
        num_blocks = nvl("blocks", lit(1))
        return (
            join_lookup(
                df,
                hot_keys,
                "signature",
                "left",
                spread_by=[f"set_{side}"],
                small=is_small,
            )
            .withColumn(f"block_{side}", pmod(xxhash64(f"set_{side}"), num_blocks))
            .withColumn(
                f"block_{other_side}", explode(sequence(lit(0), num_blocks - 1))
            )
            .drop("blocks")
            .repartition(num_partitions, *keys)
        )

    return (
        add_salt(left, "a", "b")
        .join(add_salt(right, "b", "a").hint("merge"), keys)
        .drop(*keys)
    )


def _sort_words_by_frequency(sets: DataFrame) -> DataFrame:
    """Return distinct non-empty sets as ``set_id`` and ``words``, globally rarest word first."""
    set_words = materialize(
        sets.select(set_id("words").alias("set_id"), "words")
        .select("set_id", explode("words").alias("word"))
        .distinct()
    )
    frequencies = set_words.groupBy("word").agg(F.count("*").alias("sets"))
    return (
        join_lookup(set_words, frequencies, "word", spread_by=["set_id"])
        .groupBy("set_id")
        .agg(sort_array(collect_list(struct("sets", "word")))["word"].alias("words"))
    )


def _generate_signatures(sets: DataFrame, overlap: Column) -> DataFrame:
    """Hash every ``length``-word combination of a set's first ``size - overlap + length`` words."""
    signatures = sets.withColumns(
        {
            "spare": F.size("words") - overlap,
            "last": lit(0),
            "signature": xxhash64("length"),
        }
    )
    for step in range(1, max(_SIGNATURE_WORDS.values()) + 1):
        positions = when(
            step <= col("length"), sequence(col("last") + 1, col("spare") + step)
        ).otherwise(array("last"))
        signatures = (
            signatures.withColumn("last", explode(positions))
            .filter(col("last") <= F.size("words"))
            .withColumn(
                "signature", xxhash64("signature", element_at("words", col("last")))
            )
        )
    return signatures.select("signature", "set_id", F.size("words"))


def _signature_length(size: Column, threshold: Fraction) -> Column:
    lengths = (
        when(size <= max_size, length) for max_size, length in _SIGNATURE_WORDS.items()
    )
    return least(
        coalesce(*lengths, lit(1)), _ceil(size, 2 * threshold / (1 + threshold))
    )


def _ceil(count: Column, factor: Fraction) -> Column:
    return ceil(count.cast("long") * factor.numerator / factor.denominator).cast("int")
