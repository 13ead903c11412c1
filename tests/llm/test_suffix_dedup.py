"""Test suffix sorting against ``sorted`` and deduplication against a brute-force window count."""

import random
from collections import Counter
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfledger.llm.difference_cover import build_suffix_array
from shelfledger.llm.fragments import split_into_fragments
from shelfledger.llm.suffix_dedup import remove_duplicate_substrings
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    create_docs_df,
    text,
    with_conflicting_columns,
)

PASSAGE = "".join(random.Random(0).choices("abcdefgh ", k=200))
EDGE_CASE_DOCS = [
    (1, None),
    (2, ""),
    (3, f"1{PASSAGE}2"),
    (None, f"{text(1, 50)}3{PASSAGE}"),
    (4, PASSAGE[:199] + "4" + text(2, 50)),
    (5, "5" + PASSAGE[:100]),
    (5, PASSAGE[100:] + "5"),
    (6, "z" * 200),
    (7, "y" * 201),
    (8, text(3, 80)),
    (8, text(3, 80)),
    (9, f"é{text(4, 60)}é | ©{text(4, 60)}è"),
    (10, f"{text(5, 25_000)} {text(6, 100)} {text(7, 9000)} {text(6, 100)}"),
    (11, "tick tock " * 9000),
]


def assert_matches_brute_force(rows, docs, length):
    texts = [(content or "").encode() for _, content in docs]
    window_counts = Counter(
        t[i : i + length] for t in texts for i in range(len(t) - length + 1)
    )
    assert Counter((row.doc_id, row.text) for row in rows) == Counter(docs)
    for row in rows:
        data = (row.text or "").encode()
        removed_mask = np.zeros(len(data), bool)
        for i in range(len(data) - length + 1):
            if window_counts[data[i : i + length]] > 1:
                removed_mask[i : i + length] = True
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(data)), removed_mask.item)
            if is_removed
        ]
        assert row.removed_spans == [(run[0], run[-1] + 1) for run in runs]
        assert row.kept_bytes == np.frombuffer(data, np.uint8)[~removed_mask].tobytes()


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.integers(1, 3), max_size=40), st.integers(1, 9))
def test_suffix_array_is_sorted(pattern, repeats):
    symbols = pattern * repeats
    expected = sorted(range(len(symbols)), key=lambda start: symbols[start:])
    assert build_suffix_array(np.array(symbols, np.int64)).tolist() == expected


@settings(max_examples=100, deadline=None, database=None)
@given(st.text("ab", min_size=12, max_size=200), st.integers(1, 12))
def test_fragments_cover_all_windows_and_equal_windows_share_anchor(content, radius):
    fragments = split_into_fragments(
        np.frombuffer(content.encode(), np.uint8), 12, radius
    )
    anchors = np.repeat(fragments.anchors, fragments.windows)
    assert len(anchors) == len(content) - 11 and fragments.windows.max() <= 2 * radius
    anchor_by_window = {}
    assert all(
        anchor_by_window.setdefault(content[i : i + 12], a) == a
        for i, a in enumerate(anchors)
    )


def test_edge_case_documents_match_brute_force(spark):
    rows = remove_duplicate_substrings(
        with_conflicting_columns(create_docs_df(spark, EDGE_CASE_DOCS))
    ).collect()
    assert_conflicting_columns_preserved(rows)
    assert_matches_brute_force(rows, EDGE_CASE_DOCS, 200)


def test_oversized_buckets_are_repartitioned_without_data_loss(spark_at_scale):
    rng = random.Random(2)

    def generate_noise():
        return "".join(rng.choices("ab", k=rng.randrange(40)))

    docs = [
        (n, f"{generate_noise()}a very common line{generate_noise()}")
        for n in range(300)
    ]
    rows = remove_duplicate_substrings(
        create_docs_df(spark_at_scale, docs), length=24, bucket_bytes=150
    ).collect()
    assert_matches_brute_force(rows, docs, 24)


def test_handles_empty_input_and_rejects_invalid_length(spark):
    assert remove_duplicate_substrings(create_docs_df(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="length"):
        remove_duplicate_substrings(create_docs_df(spark, []), length=0)
