"""Test the corpus queries on the sample tables against SQL or Python reference implementations."""

import hashlib
import html
import re
import zlib
from collections import Counter

import pytest

from shelfledger.llm import __main__ as command
from shelfledger.llm import queries
from shelfledger.sql_text import statement
from tests.llm import (
    test_near_dedup,
    test_secret_scan,
    test_sentence_pieces,
    test_sharding,
)
from tests.llm.corpus import create_docs_df
from tests.support import assert_same_rows, run_sql


@pytest.fixture(scope="module")
def docs(small_dir):
    return run_sql(small_dir, "SELECT doc_id, text FROM documents")[1]


def sha256(content):
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


@pytest.mark.parametrize("query", [queries.document_quality, queries.benchmark_overlap])
def test_query_matches_reference_sql(spark, medium_dir, query):
    columns, rows = run_sql(medium_dir, statement(query.__name__))
    result_df = query(spark, medium_dir)
    assert result_df.dtypes == columns
    assert {row[-1] for row in rows} == {True, False}
    assert_same_rows(result_df, rows)


def test_quality_rules_match_labels_for_documents_meeting_min_length(medium_dir):
    from_clause = f"({statement('document_quality')}) JOIN labels USING (doc_id) WHERE n_words >= 50"
    pass_rates = dict(
        run_sql(
            medium_dir, f"SELECT quality, avg(kept::INT) FROM {from_clause} GROUP BY 1"
        )[1]
    )
    assert pass_rates[1] > 0.99 and pass_rates[0] < 0.05


def test_page_texts_match_article_blocks(spark, medium_dir):
    def build_expected_row(page_id, url, page):
        article = re.search("(?s)<article>(.*)</article>", page)[1].replace("<b>", "")
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        )
        content = "\n".join(filter(None, blocks))
        return page_id, url, content, len(content)

    pages = run_sql(medium_dir, "SELECT page_id, url, html FROM pages")[1]
    assert_same_rows(
        queries.page_texts(spark, medium_dir),
        [build_expected_row(*page) for page in pages],
    )


def test_token_digests_and_histogram_match_reference(spark, small_dir, docs):
    tokenizer = test_sentence_pieces.REFERENCE_TOKENIZER
    encoded = [(doc_id, tokenizer.encode(content)) for doc_id, content in docs]
    expected = [
        (
            doc_id,
            len(ids),
            sha256(",".join(map(str, ids))),
            sha256(tokenizer.decode(ids)),
        )
        for doc_id, ids in encoded
    ]
    assert_same_rows(queries.token_digests(spark, small_dir), expected)
    histogram_df = queries.token_length_histogram(spark, small_dir).select(
        "n_tokens", "n_docs"
    )
    assert_same_rows(histogram_df, Counter(len(ids) for _, ids in encoded).items())


def test_document_secrets_has_no_false_positives_on_prose(spark, small_dir, docs):
    def build_expected_row(doc_id, content):
        spans = test_secret_scan.find_secrets_with_regex(content, whole_matches=True)
        counts = Counter(kind for kind, _, _ in spans)
        digest = sha256(",".join("{}:{}:{}".format(*span) for span in spans))
        return (
            doc_id,
            counts["assign"],
            counts["access"],
            counts["hex"],
            digest,
            bool(spans),
        )

    result_df = queries.document_secrets(spark, small_dir)
    assert_same_rows(
        result_df.withColumn("spans", result_df.spans != ""),
        [build_expected_row(*d) for d in docs],
    )


def test_document_secrets_assignment_span_starts_at_keyword(spark, tmp_path):
    # These are fake credentials for testing.
    content = f'😀 Token = "{test_secret_scan.HEX_SECRET}" passwd=12345 api_key:AKIA{"X" * 16}'
    create_docs_df(spark, [(1, content), (2, None)]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    spans = "assign:2:35,hex:11:35,assign:50:78,access:58:78"
    assert_same_rows(
        queries.document_secrets(spark, str(tmp_path)).drop("spans"),
        [(1, 2, 1, 1, sha256(spans)), (2, 0, 0, 0, sha256(""))],
    )


def test_repeated_bytes(spark, small_dir, docs):
    texts = {doc_id: content.encode() for doc_id, content in docs}
    window_counts = Counter(
        t[i : i + 200] for t in texts.values() for i in range(len(t) - 199)
    )

    def build_expected_row(doc_id, data):
        # 0xFF never occurs in valid UTF-8, so it is a safe sentinel for removed bytes.
        marked = bytearray(data)
        for i in range(len(data) - 199):
            if window_counts[data[i : i + 200]] > 1:
                marked[i : i + 200] = b"\xff" * 200
        deduplicated, n_spans = re.subn(b"\xff+", b"", marked)
        return (
            doc_id,
            len(data),
            len(data) - len(deduplicated),
            n_spans,
            sha256(deduplicated),
        )

    result_df = queries.repeated_bytes(spark, small_dir)
    assert_same_rows(result_df, [build_expected_row(*doc) for doc in texts.items()])


def test_near_duplicate_groups(spark, small_dir, docs):
    expected = test_near_dedup.brute_force_clusters(
        docs, test_near_dedup.TRIGRAM_SIMILARITY
    )
    assert_same_rows(queries.near_duplicate_groups(spark, small_dir), expected)


def test_cli_writes_verdict_for_every_url(spark, small_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(command, "start_session", lambda master: spark)
    command.main(["url_verdicts", small_dir, f"{tmp_path}/verdicts"])
    output_df = spark.read.parquet(f"{tmp_path}/verdicts")
    assert_same_rows(
        output_df.select("page_id"), run_sql(small_dir, "SELECT page_id FROM pages")[1]
    )
    assert_same_rows(output_df.select("verdict").distinct(), [("allow",), ("block",)])


def test_document_shards(spark, small_dir, docs):
    rows = queries.document_shards(spark, small_dir).collect()
    test_sharding.assert_shards_balanced_and_contiguous(rows, queries.SHARDS)
    expected = [
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()))
        for doc_id, text in docs
    ]
    assert_same_rows([row[:3] for row in rows], expected)
