"""Detect benchmark contamination in training documents using winnowing.

Based on Schleimer, Wilkerson and Aiken, "Winnowing: Local Algorithms for Document Fingerprinting"
(2003). A text's fingerprints are the minimum k-gram hashes of its sliding windows. Equal windows
have equal minima, so every shared window yields a shared fingerprint, although only about a fifth
of the k-grams take part in the join. Each fingerprint match is expanded to the windows that
selected its k-gram, and these candidates are compared with the benchmark word for word. Hash
collisions therefore do not affect the result.

Both lookup tables are unique on their join key, so a phrase shared by many documents and items
causes no join fan-out. Only built-in Spark functions are used.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_set,
    explode,
    flatten,
    get,
    inline,
    least,
    lit,
    nvl,
    posexplode_outer,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from shelfledger.llm import columns
from shelfledger.llm.columns import map_sliding_windows, text_key
from shelfledger.operators.lookup import join_lookup
from shelfledger.sources.scratch import materialize

# Matches ASCII letters, digits and all non-ASCII characters. Java tests the ranges in order.
_WORD_PATTERN = r"[a-z\x{80}-\x{10FFFF}A-Z0-9]+"


def flag_contamination(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    *,
    window: int = 13,
    gram: int = 5,
    percent: int = 5,
) -> DataFrame:
    """Flag the words in each ``text`` that match a passage of ``benchmark_df`` (item_id, text).

    A passage is ``window`` consecutive words of an item, or the entire item if it is shorter. Adds
    ``n_words``, ``n_hit``, ``hit_spans`` (merged spans of zero-based word offsets), ``item_ids``
    (sorted) and ``contaminated``, which is true if the document has matches and they cover at
    least ``percent`` percent of its words.

    Null or empty text has no words, in both documents and items. Item IDs are deduplicated; an
    item with a null ID still matches but is not listed. An empty benchmark produces no matches.
    ``gram``, the number of words per hash, only affects performance.
    """
    key_col, matches_col = (
        columns.temp_column_prefix(docs_df) + name for name in ("key", "hits")
    )
    matches_df = _find_matches_by_text(docs_df, benchmark_df, window, gram).toDF(
        key_col, matches_col
    )
    keyed_df = docs_df.withColumn(key_col, text_key("text"))
    matches = col(matches_col)
    n_hit = nvl(columns.total_span_length(matches.spans), lit(0))
    return (
        join_lookup(keyed_df, matches_df, key_col, "left", spread_by=["doc_id"])
        .withColumns(
            {
                "n_words": nvl(
                    matches.n_words, F.size(columns.words("text", _WORD_PATTERN))
                ).cast("long"),
                "n_hit": n_hit,
                "hit_spans": nvl(matches.spans, array()),
                "item_ids": nvl(matches.item_ids, array()),
                "contaminated": matches.isNotNull()
                & (100 * n_hit >= percent * matches.n_words),
            }
        )
        .drop(key_col, matches_col)
    )


def drop_contaminated(
    docs_df: DataFrame, benchmark_df: DataFrame, **options: int
) -> DataFrame:
    """Drop the rows that ``flag_contamination`` marks contaminated, leaving the rest unchanged."""
    packed_df = docs_df.select("doc_id", "text", struct("*").alias("row"))
    flagged_df = flag_contamination(packed_df, benchmark_df, **options)
    return flagged_df.filter(~col("contaminated")).select("row.*")


def _find_matches_by_text(
    docs_df: DataFrame, benchmark_df: DataFrame, window: int, gram: int
) -> DataFrame:
    """Return the key, word count, matched spans and item IDs of each distinct text with a match."""
    tiers = _select_window_tiers(benchmark_df, window)
    passages_df = materialize(_build_passage_index(benchmark_df, window, gram, tiers))
    fingerprint_lookup_df = passages_df.groupBy("fingerprint").agg(
        collect_set("length").alias("lengths"), F.max("reach").alias("reach")
    )
    passage_lookup_df = passages_df.select("passage", "length", "item_ids")

    position_cols = ["key", "start"]
    hits_df = join_lookup(
        _compute_fingerprints(docs_df, window, gram, tiers),
        fingerprint_lookup_df,
        "fingerprint",
        spread_by=position_cols,
    )
    verified_df = join_lookup(
        _expand_candidate_passages(hits_df),
        passage_lookup_df,
        "passage",
        spread_by=position_cols,
    )

    match_span = columns.span(col("start"), col("start") + col("length"))
    matches_df = verified_df.groupBy("key", "n_words").agg(
        collect_set(match_span).alias("spans"),
        collect_set("item_ids").alias("item_ids"),
    )
    summary = struct(
        col("n_words").cast("long").alias("n_words"),
        columns.merge_spans(col("spans"), col("n_words")).alias("spans"),
        sort_array(array_distinct(flatten("item_ids"))).alias("item_ids"),
    )
    return materialize(matches_df.select("key", summary.alias("hits")))


def _select_window_tiers(benchmark_df: DataFrame, window: int) -> list[int]:
    """Return the winnowing window sizes in descending order.

    Winnowing can miss passages shorter than its window. Short items therefore use successively
    halved window sizes, so that a few passes cover every length.
    """
    sizes = [window >> shift for shift in range(window.bit_length())]
    lengths = (
        benchmark_df.select(least(F.size(_tokenize("text")), lit(window)))
        .distinct()
        .collect()
    )
    required_sizes = {
        max(size for size in sizes if size <= length) for (length,) in lengths if length
    }
    return sorted(required_sizes or {window}, reverse=True)


def _build_passage_index(
    benchmark_df: DataFrame, window: int, gram: int, tiers: list[int]
) -> DataFrame:
    """Return each distinct ``passage`` with ``length``, ``fingerprint``, ``reach`` and ``item_ids``.

    ``reach`` is the number of consecutive windows in which one k-gram can be the minimum.
    """
    tokens = col("tokens")
    windows = map_sliding_windows(tokens, window, array)
    passages = when(F.size(tokens) < window, array(tokens)).otherwise(windows)

    def compute_fingerprint(tier: int) -> Column:
        kgram_hashes = _hash_kgrams(
            [xxhash64(get(tokens, i)) for i in range(tier)], min(gram, tier)
        )
        fingerprint = struct(
            _least(kgram_hashes).alias("fingerprint"),
            lit(len(kgram_hashes)).alias("reach"),
        )
        return when(F.size(tokens) >= tier, fingerprint)

    return (
        benchmark_df.select("item_id", _tokenize("text").alias("tokens"))
        .select("item_id", explode(passages).alias("tokens"))
        .filter(F.size(tokens) > 0)
        .groupBy("tokens")
        .agg(sort_array(collect_set("item_id")).alias("item_ids"))
        .select(
            array_join(tokens, " ").alias("passage"),
            F.size(tokens).alias("length"),
            "item_ids",
            inline(array(coalesce(*map(compute_fingerprint, tiers)))),
        )
    )


def _compute_fingerprints(
    docs_df: DataFrame, window: int, gram: int, tiers: list[int]
) -> DataFrame:
    """Fingerprint each window that has a new minimum, with its ``start`` and the words from there.

    Exploding to one row per word is cheap here, since the rows stay within whole-stage codegen.
    """
    tokens, start = col("tokens"), col("start")
    # Hashes of the word preceding the window and of each word in it.
    word_hashes = {
        f"word_{i}": get("hashes", start + (i - 1)) for i in range(window + 1)
    }

    def detect_new_minimum(tier: int) -> Column:
        outgoing_hash, *kgram_hashes = _hash_kgrams(
            list(word_hashes)[: tier + 1], min(gram, tier)
        )
        min_hash = _least(kgram_hashes)
        return when(
            (start == 0) | (outgoing_hash <= min_hash) | (kgram_hashes[-1] == min_hash),
            min_hash,
        )

    minima = {f"minimum_{tier}": detect_new_minimum(tier) for tier in tiers}
    return (
        docs_df.select(text_key("text").alias("key"), _tokenize("text").alias("tokens"))
        .withColumn("hashes", transform(tokens, lambda word: xxhash64(word)))
        # A non-outer posexplode would make Spark recompute the hashes to check for an empty array.
        .select("*", posexplode_outer("hashes").alias("start", "hash"))
        .withColumns(word_hashes)
        .withColumns(minima)
        .withColumn("fingerprint", explode(array(*minima)))
        .select(
            "key",
            F.size(tokens).alias("n_words"),
            "fingerprint",
            "start",
            F.slice(tokens, start + 1, 2 * window - min(gram, window)).alias("context"),
        )
    )


def _expand_candidate_passages(hits_df: DataFrame) -> DataFrame:
    """Expand each fingerprint match to one candidate per offset in ``reach`` and passage length."""
    offset = col("offset")
    return (
        hits_df.withColumn("offset", explode(sequence(lit(0), col("reach") - 1)))
        .withColumn("length", explode("lengths"))
        .select(
            "key",
            "n_words",
            (col("start") + offset).alias("start"),
            array_join(F.slice("context", offset + 1, col("length")), " ").alias(
                "passage"
            ),
        )
    )


def _tokenize(text_col: str) -> Column:
    return columns.words(columns.ascii_lower(text_col), _WORD_PATTERN)


def _hash_kgrams(word_hashes: Sequence[Column | str], gram: int) -> list[Column]:
    starts = range(len(word_hashes) - gram + 1)
    return [xxhash64(*word_hashes[start : start + gram]) for start in starts]


def _least(values: Sequence[Column]) -> Column:
    return least(*values) if len(values) > 1 else values[0]
