"""Convert raw documents to token ids: filter, deduplicate, decontaminate, redact and tokenize.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. Every
stage except the last preserves the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, size

from shelfledger.llm.decontamination import drop_contaminated
from shelfledger.llm.markov import generate_training_samples, train_model
from shelfledger.llm.near_dedup import drop_near_duplicates
from shelfledger.llm.piece_model import load_piece_model
from shelfledger.llm.quality_rules import drop_low_quality
from shelfledger.llm.secret_scan import redact_secrets
from shelfledger.llm.sentence_pieces import encode_texts
from shelfledger.sources.inputs import read_input
from shelfledger.sources.scratch import materialize, staging_folder


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including those with null or empty text."""
    return drop_low_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates, keeping one row with the smallest id per cluster.

    Texts are clustered by five-word shingles at an 80% similarity threshold. Texts without words
    never match and are deduplicated by id only.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% of their words in passages from the ``benchmark`` table.

    Null and empty texts are kept. Duplicate rows are either all kept or all dropped.
    """
    return drop_contaminated(docs, read_input(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute ``n_chars``. No rows are dropped, and null text stays null."""
    redacted = redact_secrets(docs, train_model(generate_training_samples(docs)))
    return redacted.withColumn("n_chars", length("text").cast("long"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``token_ids`` and ``n_tokens`` to every row. Null or empty text yields no tokens."""
    encoded = encode_texts(docs, load_piece_model())
    return encoded.withColumn("n_tokens", size("token_ids").cast("long"))


STAGES = [
    ("quality_rules", filter_quality),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("secret_scan", redact),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each output as Parquet."""
    docs = read_input(spark, sf_dir, "documents")
    *upstream_stages, (_, final_stage) = STAGES
    with staging_folder(spark) as staging_dir:
        for _, stage in upstream_stages:
            docs = materialize(stage(spark, docs, sf_dir), staging_dir)
        return materialize(final_stage(spark, docs, sf_dir))
