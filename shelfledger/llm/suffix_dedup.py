"""Exact substring deduplication: remove long repeated byte strings with a distributed suffix sort.

Based on Lee et al., "Deduplicating Training Data Makes Language Models Better" (2022). Finding
duplicates does not need a global sort, only that suffixes with a long common prefix are sorted
together. Suffixes are therefore partitioned into buckets by their anchor (see ``fragments``):

1. Count anchors across the corpus and prune suffixes whose anchor is unique.
2. Shuffle the rest as text fragments, deduplicating identical fragments into one row with a count.
3. In each task, run the difference-cover algorithm on its buckets (sort the sampled triples,
   recurse on their ranks, merge the remaining suffixes) and compare adjacent prefixes.
4. Repartition skewed buckets, such as a common line in many different contexts, by longer n-grams
   and finally by whole windows. Identical windows always share a bucket.

Hashes only determine where a suffix is sorted; duplicates are confirmed by comparing bytes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    collect_list,
    first,
    lit,
    nvl,
    struct,
    substring,
    transform,
)

from shelfledger.llm import columns, fragments
from shelfledger.operators.lookup import join_lookup
from shelfledger.sources.scratch import materialize, staging_folder

_MAX_WINDOW_LENGTH = 2**16
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def remove_duplicate_substrings(
    docs: DataFrame, length: int = 200, bucket_bytes: int = 2**18
) -> DataFrame:
    """Remove every byte of ``text`` covered by a ``length``-byte substring that occurs twice or more.

    All occurrences are removed, including the first. They may be in the same document and may
    overlap, but never cross document boundaries. Adds ``removed_spans``, the maximal removed ranges
    of UTF-8 bytes, and ``kept_bytes``, which is binary because a range may end mid-character.

    Each row is a document, so identical rows are duplicates of each other. Null text is treated as
    empty. ``bucket_bytes`` limits the data a task receives per anchor and does not affect the result.
    """
    if not 2 <= length <= _MAX_WINDOW_LENGTH:
        raise ValueError(f"length must be from 2 to {_MAX_WINDOW_LENGTH}")
    content = columns.null_to_empty("text").cast("binary")
    texts = docs.filter(F.length(content) >= length).select(
        columns.text_key("text").alias("key"),
        content.alias("data"),
        lit(1).cast("long").alias("copies"),
    )
    reach = length - length // 3
    key_col, spans_col = (
        columns.temp_column_prefix(docs) + name for name in ("key", "spans")
    )
    with staging_folder(docs.sparkSession) as staging_dir, _shuffle_cleanup_enabled(
        docs.sparkSession
    ):
        duplicates = _find_duplicate_spans(
            texts, length, (reach, math.isqrt(reach), 1), bucket_bytes, staging_dir
        )
        spans_by_text = duplicates.groupBy("key").agg(
            collect_list(struct("start", "end")).alias("spans"),
            F.max("end").alias("last"),
        )
        merged_spans = columns.merge_spans(col("spans"), col("last"))
        removed_spans = materialize(
            spans_by_text.select("key", merged_spans).toDF(key_col, spans_col)
        )

    keyed_docs = docs.withColumn(key_col, columns.text_key("text"))
    return (
        join_lookup(keyed_docs, removed_spans, key_col, "left", spread_by=["doc_id"])
        .withColumn("removed_spans", nvl(col(spans_col), array()))
        .withColumn("kept_bytes", _remove_spans(content, col("removed_spans")))
        .drop(key_col, spans_col)
    )


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Temporarily configure Spark to delete each step's shuffle files once its output is written.

    Otherwise they accumulate until garbage collection runs on the driver.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def _find_duplicate_spans(
    texts: DataFrame,
    length: int,
    reaches: Sequence[int],
    bucket_bytes: int,
    staging_dir: str,
) -> DataFrame:
    """Given texts (key, data, copies), return spans (key, start, end) exactly covering duplicates."""
    reach, *next_reaches = reaches
    occurrences = materialize(
        _find_candidate_fragments(texts, length, reach), staging_dir
    )
    fragments_df = occurrences.select(
        col("piece").alias("key"), "anchor", "data", "copies"
    )

    skewed_anchors = (
        materialize(_find_skewed_anchors(occurrences, bucket_bytes), staging_dir)
        if next_reaches
        else None
    )
    if skewed_anchors is None or skewed_anchors.isEmpty():
        spans = _sort_and_compare(fragments_df, length)
    else:
        skewed, unskewed = (
            join_lookup(fragments_df, skewed_anchors, "anchor", how, spread_by=["key"])
            for how in ("semi", "anti")
        )
        spans = _sort_and_compare(unskewed, length).union(
            _find_duplicate_spans(
                _deduplicate_fragments(skewed).drop("anchor"),
                length,
                next_reaches,
                bucket_bytes,
                staging_dir,
            )
        )

    fragment_spans = materialize(spans, staging_dir).toDF("piece", "first", "after")
    fragment_offsets = occurrences.select("key", "start", "piece")
    return join_lookup(
        fragment_offsets,
        fragment_spans,
        "piece",
        spread_by=["key", "start"],
        small=False,
    ).select(
        "key",
        (col("start") + col("first")).alias("start"),
        (col("start") + col("after")).alias("end"),
    )


def _find_candidate_fragments(texts: DataFrame, length: int, reach: int) -> DataFrame:
    """Return the fragments of distinct texts whose anchor is not unique, identified by ``piece``.

    The aggregation that counts anchors also yields the source text of each unique one, which
    avoids a potentially skewed join on anchors.
    """
    window_params = {"length": length, "reach": reach}
    first_occurrence = (first(name).alias(name) for name in ("key", "start", "windows"))
    unique_by_text = (
        texts.mapInArrow(
            partial(fragments.list_cuts, **window_params), fragments.CUT_SCHEMA
        )
        .groupBy("anchor")
        .agg(F.sum("uses").alias("uses"), *first_occurrence)
        .filter(col("uses") == 1)
        .groupBy("key")
        .agg(
            collect_list("start").alias("settled"),
            F.sum("windows").alias("settled_windows"),
        )
    )
    return (
        texts.groupBy("key")
        .agg(first("data").alias("data"), F.sum("copies").alias("copies"))
        .join(unique_by_text, "key", "left")
        .filter(~col("settled_windows").eqNullSafe(F.length("data") - length + 1))
        .mapInArrow(
            partial(fragments.cut_fragments, **window_params), fragments.FRAGMENT_SCHEMA
        )
        .withColumn("piece", columns.bytes_key(col("data")))
    )


def _find_skewed_anchors(occurrences: DataFrame, bucket_bytes: int) -> DataFrame:
    fragment_sizes = occurrences.select(
        "anchor", F.hash("piece"), F.length("data").alias("size")
    )
    bucket_sizes = (
        fragment_sizes.distinct().groupBy("anchor").agg(F.sum("size").alias("size"))
    )
    return bucket_sizes.filter(col("size") > bucket_bytes).select("anchor")


def _deduplicate_fragments(fragments_df: DataFrame) -> DataFrame:
    return fragments_df.groupBy("key", "anchor", "data").agg(
        F.sum("copies").alias("copies")
    )


def _sort_and_compare(fragments_df: DataFrame, length: int) -> DataFrame:
    return (
        _deduplicate_fragments(fragments_df)
        .repartition("anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(
            partial(fragments.repeated_spans, length=length), fragments.SPAN_SCHEMA
        )
    )


def _remove_spans(content: Column, spans: Column) -> Column:
    def concat_remaining_bytes(data: Column) -> Column:
        # Casts between binary and string preserve the bytes, even if they are not valid UTF-8.
        segments = transform(
            columns.complement_spans(spans, F.length(data)),
            lambda gap: substring(data, gap.start + 1, gap.end - gap.start).cast(
                "string"
            ),
        )
        return array_join(segments, "").cast("binary")

    return columns.let(content, concat_remaining_bytes)
