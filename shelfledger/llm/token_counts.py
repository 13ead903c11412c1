"""Token totals, quantiles and truncation losses from an exact histogram of document lengths.

The corpus is encoded and aggregated once. The histogram is always small: n distinct lengths require
at least n(n-1)/2 tokens, so even 30 trillion tokens produce fewer than 8 million rows. Suffix sums
over those rows give exact results for all downstream statistics, for any context limit.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, lit, nvl, when

from shelfledger.operators.ranking import rows_through_current


def length_histogram(docs: DataFrame, length: Column) -> DataFrame:
    """Build a histogram with one row per value of ``length``, e.g. ``token_count("text", model)``.

    Columns: ``n_tokens`` (the length), ``n_docs``, the suffix sums ``docs_at_least`` and
    ``tokens_at_least``, ``total_docs``, ``total_tokens``, ``quantile`` (the fraction of documents up
    to this length) and ``truncated_tokens`` (the total after truncating all documents to this length).

    Every row of ``docs`` is counted, including duplicates; a null length counts as 0. Empty input
    yields no rows, both here and in the functions that read the histogram.
    """
    n_tokens = col("n_tokens")
    n_docs = col("n_docs")
    longest_first = Window.orderBy(n_tokens.desc())
    suffix_window = rows_through_current(longest_first)
    full_window = longest_first.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        docs.select(nvl(length.cast("long"), lit(0)).alias("n_tokens"))
        .groupBy("n_tokens")
        .agg(count("*").alias("n_docs"))
        .select(
            "*",
            F.sum(n_docs).over(suffix_window).alias("docs_at_least"),
            F.sum(n_docs * n_tokens).over(suffix_window).alias("tokens_at_least"),
            F.sum(n_docs).over(full_window).alias("total_docs"),
            F.sum(n_docs * n_tokens).over(full_window).alias("total_tokens"),
        )
        .select(
            "*",
            (_docs_at_most() / col("total_docs")).alias("quantile"),
            (col("total_tokens") - _truncated_tokens(n_tokens)).alias(
                "truncated_tokens"
            ),
        )
    )


def length_quantiles(histogram: DataFrame, probabilities: Sequence[float]) -> DataFrame:
    """For each ``share``, return the smallest ``n_tokens`` covering at least that fraction of documents."""
    # Use decimals, because 0.07 * 100 is greater than 7 in floating point.
    decimal_probs = array(*(lit(Decimal(str(p))) for p in probabilities)).cast(
        "array<decimal(13,12)>"
    )
    return (
        histogram.withColumn("share", explode(decimal_probs))
        .filter(_docs_at_most() >= col("share") * col("total_docs"))
        .groupBy(col("share").cast("double").alias("share"))
        .agg(F.min("n_tokens").alias("n_tokens"))
    )


def truncation_report(histogram: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Return ``docs_cut``, ``tokens_lost`` and ``tokens_kept`` for each ``context_limit``."""
    limit = col("context_limit")

    def max_above_limit(value: Column) -> Column:
        """Return ``value`` at the shortest length above the limit, where both metrics are largest."""
        return F.max(when(col("n_tokens") > limit, value).otherwise(0))

    tokens_lost = max_above_limit(_truncated_tokens(limit))
    return (
        histogram.withColumn(
            "context_limit", explode(lit(list(limits)).cast("array<long>"))
        )
        .groupBy("context_limit")
        .agg(
            max_above_limit(col("docs_at_least")).alias("docs_cut"),
            tokens_lost.alias("tokens_lost"),
            (F.max("total_tokens") - tokens_lost).alias("tokens_kept"),
        )
    )


def _docs_at_most() -> Column:
    return col("total_docs") - col("docs_at_least") + col("n_docs")


def _truncated_tokens(limit: Column) -> Column:
    """Count the tokens lost by truncating documents of at least this row's length to ``limit``."""
    return col("tokens_at_least") - limit * col("docs_at_least")
