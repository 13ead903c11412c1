"""Test the pipeline end to end on a synthetic corpus with one case per stage."""

import pytest
from pyspark.sql.functions import length, lit

import corpus_pipeline
from shelfledger.llm.piece_model import load_piece_model
from shelfledger.llm.sentence_pieces import decode_texts
from shelfledger.operators.rows import create_report_df
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    create_docs_df,
    text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows

QUESTION = text("question", 20)
RETAINED_DOCS = [
    (1, text(1, 200)),
    (2, text(2, 100)),
    (None, text(3, 100)),
    (4, f"{text(4, 20_000)} {QUESTION}"),
]
DROPPED_DOCS = [
    (10, None),
    (11, ""),
    (12, "spam " * 100),
    (13, text(1, 200)),
    (14, text(1, 190)),
    (2, text(2, 100)),
    (15, f"{text(5, 100)} {QUESTION}"),
]


@pytest.fixture
def corpus_dir(spark, tmp_path):
    def write_corpus(docs):
        docs_df = create_docs_df(spark, docs).withColumns(
            {"lang": lit(None).cast("string"), "n_chars": length("text").cast("long")}
        )
        with_conflicting_columns(docs_df).write.parquet(f"{tmp_path}/documents.parquet")
        benchmark_df = create_report_df(
            spark, [(1, QUESTION)], "item_id long, text string"
        )
        benchmark_df.write.parquet(f"{tmp_path}/benchmark.parquet")
        return str(tmp_path)

    return write_corpus


def test_applies_all_stages(spark, corpus_dir):
    secret_prefix = f"{text(6, 100)} password = "
    result_df = corpus_pipeline.run(
        spark,
        corpus_dir([*RETAINED_DOCS, *DROPPED_DOCS, (5, secret_prefix + "made-up")]),
    )
    rows = decode_texts(result_df, load_piece_model()).collect()
    assert_conflicting_columns_preserved(rows)
    assert_same_rows(
        [(r.doc_id, r.decoded) for r in rows],
        [*RETAINED_DOCS, (5, secret_prefix + "[SECRET]")],
    )
    assert all((r.n_chars, r.n_tokens) == (len(r.text), len(r.token_ids)) for r in rows)


def test_downstream_stages_preserve_schema_and_null_or_empty_text(spark, corpus_dir):
    input_dir = corpus_dir(DROPPED_DOCS[:2])
    docs_df = spark.read.parquet(f"{input_dir}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[1:]:
        result_df = stage(spark, docs_df, input_dir).drop("token_ids", "n_tokens")
        assert result_df.dtypes == docs_df.dtypes
        assert_same_rows(result_df, docs_df.collect())


def test_handles_empty_corpus(spark, corpus_dir):
    assert corpus_pipeline.run(spark, corpus_dir([])).isEmpty()
