"""Test encoding, decoding and token counting against the SentencePiece library."""

import math
import os
from fractions import Fraction
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from shelfledger.llm.merge_rounds import decode, encode
from shelfledger.llm.piece_model import (
    DEFAULT_MODEL_FILE,
    UnsupportedModelError,
    load_piece_model,
)
from shelfledger.llm.sentence_pieces import decode_texts, encode_texts, token_count
from shelfledger.llm.token_counts import (
    length_histogram,
    length_quantiles,
    truncation_report,
)
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    create_docs_df,
    text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows

MODEL_FILE = Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL_FILE)
REFERENCE_TOKENIZER = SentencePieceProcessor(model_file=str(MODEL_FILE))
MODEL = load_piece_model()

EDGE_CASE_DOCS = [
    (1, None),
    (2, ""),
    (None, " "),
    (3, "  two  spaces ▁marked\r\n\ttabs\x00 <s> <0x41> �"),
    (3, "日本語のテキスト 🦜🦜 𝔘𝔫𝔦 é"),
    (4, "again"),
    (4, "again"),
    (5, text(0, 40_000)),
    (6, "a" * 30_001 + " " * 20_003 + "".join(text(1, 3000).split())),
]

_FRAGMENT_STRATEGY = st.sampled_from(
    [" ", "  ", "▁", "a", "aa", "the", "in", "=", "-", "\n", "\r", "é", "🦜"]
)
_TEXT_STRATEGY = st.text() | st.lists(
    st.tuples(_FRAGMENT_STRATEGY, st.sampled_from([1, 1, 2, 17, 300]))
).map(lambda runs: "".join(part * count for part, count in runs))


@settings(max_examples=150, deadline=None, database=None)
@given(st.lists(_TEXT_STRATEGY, min_size=1, max_size=5))
def test_batch_encode_and_decode_match_reference(texts):
    ids = encode(MODEL, pa.array(["sliced off", *texts])[1:])
    assert ids.to_pylist() == [REFERENCE_TOKENIZER.encode(content) for content in texts]
    assert decode(MODEL, ids).to_pylist() == [
        REFERENCE_TOKENIZER.decode(row) for row in ids.to_pylist()
    ]


@settings(max_examples=150, deadline=None, database=None)
@given(
    st.lists(st.just(0) | st.integers(3, 300) | st.integers(3, 31_999)), st.booleans()
)
def test_decode_matches_reference_for_arbitrary_ids(ids, add_bos_eos):
    ids = [1, *ids, 2] if add_bos_eos else ids
    assert decode(MODEL, pa.array([ids], pa.list_(pa.int32()))).to_pylist() == [
        REFERENCE_TOKENIZER.decode(ids)
    ]


def test_rejects_out_of_range_ids_and_unsupported_models(tmp_path):
    with pytest.raises(ValueError, match="token ids"):
        decode(MODEL, pa.array([[32_000]], pa.list_(pa.int32())))
    proto = ModelProto.FromString(MODEL_FILE.read_bytes())
    proto.normalizer_spec.remove_extra_whitespaces = True
    (tmp_path / "other.model").write_bytes(proto.SerializeToString())
    with pytest.raises(UnsupportedModelError, match="collapses white space"):
        load_piece_model(str(tmp_path / "other.model"))


def test_edge_case_rows_round_trip_on_spark(spark):
    docs_df = with_conflicting_columns(create_docs_df(spark, EDGE_CASE_DOCS))
    rows = decode_texts(encode_texts(docs_df, MODEL), MODEL).collect()
    assert len(rows) == len(EDGE_CASE_DOCS)
    assert_conflicting_columns_preserved(rows)
    for row in rows:
        assert row.token_ids == REFERENCE_TOKENIZER.encode(row.text or "")
        assert row.decoded == (row.text or "").replace("▁", " ")


def test_invalid_utf8_replacement_matches_reference(spark):
    # Intentionally malformed UTF-8.
    invalid_utf8 = b"caf\xc3 \xe2\x82 ok"
    docs_df = spark.range(1).select(lit(invalid_utf8).cast("string").alias("text"))
    assert encode_texts(docs_df, MODEL).select("token_ids").first()[
        0
    ] == REFERENCE_TOKENIZER.encode(invalid_utf8)


def test_handles_null_token_ids_and_empty_input(spark):
    null_ids_df = spark.range(1).select(lit(None).cast("array<int>").alias("token_ids"))
    assert decode_texts(null_ids_df, MODEL).first().decoded == ""
    empty_df = create_docs_df(spark, [])
    assert encode_texts(empty_df, MODEL).isEmpty()
    histogram_df = length_histogram(empty_df, token_count("text", MODEL))
    assert length_quantiles(histogram_df, [0.5]).isEmpty()
    assert truncation_report(histogram_df, [8]).isEmpty()


def test_histogram_statistics_match_raw_token_lengths(spark):
    docs = EDGE_CASE_DOCS[:8] + [(n, text(n, n % 13)) for n in range(92)]
    lengths = sorted(
        len(REFERENCE_TOKENIZER.encode(content or "")) for _, content in docs
    )
    docs_df = with_conflicting_columns(create_docs_df(spark, docs)).withColumn(
        "n_docs", lit(5)
    )
    histogram_df = length_histogram(docs_df, token_count("text", MODEL))

    def count_retained_tokens(limit):
        return sum(min(length, limit) for length in lengths)

    def build_expected_row(n):
        tail = [length for length in lengths if length >= n]
        cdf = sum(length <= n for length in lengths) / 100
        return (
            n,
            lengths.count(n),
            len(tail),
            sum(tail),
            100,
            sum(lengths),
            cdf,
            count_retained_tokens(n),
        )

    assert_same_rows(histogram_df, map(build_expected_row, set(lengths)))

    probabilities = [0.0, 0.07, 0.5, 0.99, 0.991, 1.0]
    ranks = [max(math.ceil(Fraction(str(p)) * 100), 1) for p in probabilities]
    quantiles = zip(probabilities, (lengths[rank - 1] for rank in ranks), strict=True)
    assert_same_rows(length_quantiles(histogram_df, probabilities), quantiles)

    limits = [0, 1, lengths[50], 2048, 10**9]
    expected_report = [
        (
            n,
            sum(x > n for x in lengths),
            sum(lengths) - count_retained_tokens(n),
            count_retained_tokens(n),
        )
        for n in limits
    ]
    assert_same_rows(truncation_report(histogram_df, limits), expected_report)
