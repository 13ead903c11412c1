"""Queries that run each corpus operator on a full table and return auditable counts and digests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    greatest,
    length,
    lit,
    octet_length,
    sha2,
    size,
    sort_array,
    transform,
)

from shelfledger.llm.columns import joined_sha256, null_to_empty, total_span_length
from shelfledger.llm.decontamination import flag_contamination
from shelfledger.llm.html_extraction import extract_main_text, label_by_content
from shelfledger.llm.markov import generate_training_samples, train_model
from shelfledger.llm.minhash import SimilarityConfig
from shelfledger.llm.near_dedup import group_near_duplicates
from shelfledger.llm.piece_model import load_piece_model
from shelfledger.llm.quality_rules import BASE_RULES, evaluate_quality
from shelfledger.llm.secret_scan import PATTERN_DETECTORS, RANDOM_KIND, find_secrets
from shelfledger.llm.sentence_pieces import round_trip, token_count
from shelfledger.llm.sharding import assign_shards
from shelfledger.llm.suffix_dedup import remove_duplicate_substrings
from shelfledger.llm.token_counts import length_histogram
from shelfledger.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlRule,
    filter_urls,
    learn_templates,
)
from shelfledger.sources.inputs import read_input

URL_RULES = (
    UrlRule(BLOCK, "net", "/"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "example.com", "/de/"),
    UrlRule(ALLOW, "org", "/fr/"),
)
SHARDS = 8


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's main text and its length in code points."""
    texts = extract_main_text(read_input(spark, data_dir, "pages"))
    return texts.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap benchmark passages, and summarise matched items."""
    docs, benchmark = (
        read_input(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return flag_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        joined_sha256(sort_array(col("item_ids").cast("array<string>"))).alias(
            "items_sha256"
        ),
        "contaminated",
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic measures, base rule failure flag and overall quality result."""
    measures = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    failures = (rule.rejects(*map(col, rule.needs)) for rule in BASE_RULES)
    evaluated = evaluate_quality(
        read_input(spark, data_dir, "documents"), report=measures
    )
    return evaluated.select(
        "doc_id", *measures, greatest(*failures).alias("base_failed"), "kept"
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    docs = read_input(spark, data_dir, "documents").select("doc_id", "text")
    return round_trip(docs, load_piece_model()).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        joined_sha256(col("token_ids")).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def token_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count documents by length in tokens, with totals, quantile and truncated total per length."""
    docs = read_input(spark, data_dir, "documents")
    return length_histogram(docs, token_count("text", load_piece_model()))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, with counts and a digest of the pattern matches."""
    docs = read_input(spark, data_dir, "documents")
    scanned = find_secrets(
        docs, train_model(generate_training_samples(docs)), whole_matches=True
    )

    def count_secrets(kind: str) -> Column:
        return size(F.filter("secrets", lambda secret: secret.kind == kind)).cast(
            "long"
        )

    def format_spans(secrets: Column) -> Column:
        return transform(
            secrets,
            lambda secret: concat_ws(":", secret.kind, secret.start, secret.end),
        )

    pattern_matches = F.filter("secrets", lambda secret: secret.kind != RANDOM_KIND)
    return scanned.select(
        "doc_id",
        *(
            count_secrets(detector.kind).alias(f"n_{detector.kind}")
            for detector in PATTERN_DETECTORS
        ),
        joined_sha256(format_spans(pattern_matches)).alias("base_sha256"),
        array_join(format_spans(col("secrets")), ",").alias("spans"),
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 200-byte substrings and return per-document removal counts and output digests."""
    return remove_duplicate_substrings(
        read_input(spark, data_dir, "documents"), length=200
    ).select(
        "doc_id",
        octet_length(null_to_empty("text")).cast("long").alias("n_bytes"),
        total_span_length(col("removed_spans")).alias("n_removed"),
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using three-word shingles and an 85% Jaccard threshold."""
    docs = read_input(spark, data_dir, "documents")
    return group_near_duplicates(docs, SimilarityConfig(shingle_words=3, percent=85))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL using explicit rules or the quality of pages with similar paths."""
    pages = read_input(spark, data_dir, "pages")
    classified = filter_urls(
        pages, learn_templates(pages, label_by_content(pages)), URL_RULES
    )
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "template", "purity"
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot.

    The balancing strategy (``law``) is ``rows``: shard row counts differ by at most one.
    """
    content = null_to_empty("text").cast("binary")
    manifest = read_input(spark, data_dir, "documents").select(
        "doc_id",
        (length(content).cast("long") + 1).alias("size"),
        crc32(content).alias("text_crc32"),
        lit("rows").alias("law"),
    )
    assigned = assign_shards(manifest, "doc_id", SHARDS)
    return assigned.withColumn("grown_shard", lit(None).cast("int"))
