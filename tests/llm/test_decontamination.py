"""Test winnowing-based decontamination against a brute-force n-gram search."""

import random
import re

import pytest

from shelfledger.llm.decontamination import drop_contaminated, flag_contamination
from shelfledger.operators.rows import create_report_df
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    create_docs_df,
    generate_words,
    text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
ITEM_WORDS = generate_words("item", 30)
BENCHMARK_ITEMS = [
    (10, " ".join(ITEM_WORDS)),
    (9, " ".join(ITEM_WORDS[10:] + generate_words("more", 5))),
    (9, "Élan vital"),
    (None, text("nameless", 14)),
    (3, None),
    (4, "?!"),
    (5, "la " * 20),
    *((100 + length, text(("short", length), length)) for length in range(1, 14)),
]
DOCS = [
    (1, " ".join(generate_words(1, 40) + ITEM_WORDS[3:16] + generate_words(2, 40))),
    (2, " ".join(ITEM_WORDS[3:15])),
    (3, ",\n".join(word.capitalize() for word in ITEM_WORDS)),
    (3, "ÉLAN VITAL, élan vital"),
    (
        3,
        "".join(
            f"{chr(code_point)}x " for code_point in (*range(0x82), 0x1F600, 0x10FFFF)
        ),
    ),
    (3, " ".join(map(chr, (*range(0x82), 0x1F600, 0x10FFFF)))),
    (4, None),
    (5, ""),
    (None, text("nameless", 14)),
    (6, "la " * 500),
    (6, "la " * 500),
    (7, text("long", 30_000) + " " + " ".join(ITEM_WORDS[-13:])),
    *(
        (n, f"{text(n, n % 3)} {text(('short', n), n)} {text(-n, n % 2)}")
        for n in range(1, 14)
    ),
]


def tokenize_words(content):
    return re.findall(WORD_PATTERN, (content or "").encode().lower().decode())


def brute_force_contamination(docs, items, ngram_size=13):
    ngram_index = {}
    for item_id, content in items:
        words = tokenize_words(content)
        for start in range(max(len(words) - ngram_size + 1, bool(words))):
            ngram_index.setdefault(tuple(words[start : start + ngram_size]), set()).add(
                item_id
            )
    for doc_id, content in docs:
        words = tokenize_words(content)
        hits = set()
        ids = set()
        for length in set(map(len, ngram_index)):
            for start in range(len(words) - length + 1):
                if matched_ids := ngram_index.get(tuple(words[start : start + length])):
                    hits.update(range(start, start + length))
                    ids |= matched_ids - {None}
        yield doc_id, len(words), len(hits), sorted(ids), bool(hits) and 20 * len(
            hits
        ) >= len(words)


def create_items_df(spark, items):
    return create_report_df(spark, items, "item_id long, text string")


def run_contamination_check(spark, docs, items):
    result_df = flag_contamination(
        create_docs_df(spark, docs), create_items_df(spark, items)
    )
    return result_df.select("doc_id", "n_words", "n_hit", "item_ids", "contaminated")


@pytest.mark.parametrize("session", ["spark", "spark_at_scale"])
def test_matches_brute_force_for_edge_cases_and_all_item_lengths(request, session):
    spark = request.getfixturevalue(session)
    assert_same_rows(
        run_contamination_check(spark, DOCS, BENCHMARK_ITEMS),
        brute_force_contamination(DOCS, BENCHMARK_ITEMS),
    )


def test_finds_all_matches_with_frequent_hash_ties(spark):
    rng = random.Random(1)
    docs = [(n, " ".join(rng.choices("ab", k=rng.randrange(300)))) for n in range(60)]
    items = [
        (n, " ".join(rng.choices("ab", k=rng.randrange(9, 22)))) for n in range(12)
    ]
    assert_same_rows(
        run_contamination_check(spark, docs, items),
        brute_force_contamination(docs, items),
    )


def test_drops_documents_at_five_percent_overlap_threshold(spark):
    docs = [
        (size, " ".join(ITEM_WORDS[:13] + generate_words(0, size - 13)))
        for size in (260, 261)
    ]
    docs_df = with_conflicting_columns(create_docs_df(spark, docs))
    clean_df = drop_contaminated(docs_df, create_items_df(spark, BENCHMARK_ITEMS[:1]))
    assert clean_df.columns == docs_df.columns
    assert [row.doc_id for row in clean_df.collect()] == [261]


def test_reports_hit_spans_and_preserves_input_columns(spark):
    docs_df = with_conflicting_columns(create_docs_df(spark, DOCS[:1]))
    rows = flag_contamination(
        docs_df, with_conflicting_columns(create_items_df(spark, BENCHMARK_ITEMS[:1]))
    ).collect()
    assert_conflicting_columns_preserved(rows)
    assert rows[0].hit_spans == [(40, 53)]


def test_handles_empty_inputs(spark):
    assert run_contamination_check(spark, [], BENCHMARK_ITEMS[:1]).isEmpty()
    assert_same_rows(
        run_contamination_check(spark, DOCS[:2], []),
        brute_force_contamination(DOCS[:2], []),
    )
