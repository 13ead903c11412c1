"""Test secret detection against a Python regex reference and on held-out strings.

All keys and passwords in this file are fake test data.
"""

import random
import re
import string

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, size

from shelfledger.llm.markov import generate_training_samples, train_model
from shelfledger.llm.secret_scan import find_secrets, redact_secrets
from shelfledger.operators.rows import create_report_df
from shelfledger.sources.inputs import read_input
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    create_docs_df,
    text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows

HEX_SECRET = "0123456789abcdef01234567"
PATTERNS = (
    (
        "assign",
        r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    ("access", "(AKIA[A-Z0-9]+)", 20),
    ("hex", "([0-9a-f]+)", 24),
)
EDGE_CASE_DOCS = [
    (1, None),
    (2, ""),
    (None, f'😀é Token = "{HEX_SECRET}" and API_KEY:abc.def'),
    (3, "token=token : abcdefgh, passwd=12345, passwd=123456, toKen=123456"),
    (3, f"{HEX_SECRET[:-1]} {HEX_SECRET} AKIA{'X' * 15} xAKIA{'X' * 16}"),
    (4, HEX_SECRET),
    (4, HEX_SECRET),
    (5, "".join(f"ñ{n} secret='made-up-{n}' {text(n, 5)}\n" for n in range(5000))),
]


@pytest.fixture(scope="module")
def model(spark, small_dir):
    return train_model(
        generate_training_samples(read_input(spark, small_dir, "documents"))
    )


def find_secrets_with_regex(content, whole_matches=False):
    matches = sorted(
        (match.start(0 if whole_matches else 1), rank, kind, match.end(1))
        for rank, (kind, pattern, min_length) in enumerate(PATTERNS)
        for match in re.finditer(pattern, content or "")
        if len(match[1]) >= min_length
    )
    return [(kind, start, end) for start, _, kind, end in matches]


def test_pattern_spans_match_reference_for_edge_cases(spark, model):
    rows = find_secrets(
        with_conflicting_columns(create_docs_df(spark, EDGE_CASE_DOCS)), model
    ).collect()
    assert len(rows) == len(EDGE_CASE_DOCS)
    assert_conflicting_columns_preserved(rows)
    for row in rows:
        assert [
            span for span in row.secrets if span.kind != "random"
        ] == find_secrets_with_regex(row.text)


def test_detects_held_out_keys_but_not_identifiers(spark, model):
    rng = random.Random(0)
    alphabets = (
        string.ascii_letters + string.digits,
        string.ascii_uppercase + string.digits,
    )
    keys = [
        "".join(rng.choices(alphabets[n % 2], k=rng.randint(32, 48)))
        for n in range(300)
    ]
    names = [
        name
        for name in dir(F) + dir(spark.sparkContext) + dir(pytest)
        if len(name) >= 20
    ]
    names += [
        "SPDX-License-Identifier",
        "org/licenses/LICENSE-2",
        "AbstractSingletonProxyFactory",
    ]

    def compute_detection_rate(tokens):
        docs_df = create_docs_df(spark, [(0, f"see {token}.") for token in tokens])
        return find_secrets(docs_df, model).filter(size("secrets") > 0).count() / len(
            tokens
        )

    assert compute_detection_rate(keys) >= 0.97
    assert compute_detection_rate(names) <= 0.03


def test_redacts_short_keys_but_not_short_identifiers(spark, model):
    rng = random.Random(0)
    alphabets = (
        string.ascii_letters + string.digits,
        string.ascii_uppercase + string.digits,
    )
    keys = [
        "".join(rng.choices(alphabets[n % 2], k=rng.randint(12, 19)))
        for n in range(300)
    ]
    names = [
        n for n in dir(F) + dir(spark.sparkContext) + dir(pytest) if 12 <= len(n) < 20
    ]

    def compute_redaction_rate(tokens):
        redacted_df = redact_secrets(
            create_docs_df(spark, [(0, f"see {t}.") for t in tokens]), model
        )
        return sum(row.text == "see [SECRET]." for row in redacted_df.collect()) / len(
            tokens
        )

    assert compute_redaction_rate(["q7ZxK2vB9wLm"]) == 1
    assert compute_redaction_rate(keys) >= 0.9
    assert compute_redaction_rate(names) <= 0.03


def test_model_scores_reflect_training_labels(spark):
    samples = [
        ("abab" * 9, True),
        ("aabb" * 9, False),
        (None, True),
        ("zz", None),
        ("", False),
    ]
    model = train_model(
        create_report_df(spark, samples, "token string, is_random boolean")
    )
    scores_df = spark.range(1).select(
        *(model.score(lit(t)) for t in ("ababab", "aaabbb", ""))
    )
    alternating_score, repeated_score, empty_score = scores_df.first()
    assert alternating_score > empty_score == 0 > repeated_score


def test_redaction_merges_overlapping_spans_and_preserves_other_text(spark, model):
    cases = [
        (None, None),
        ("", ""),
        ("nothing to hide", "nothing to hide"),
        (HEX_SECRET, "[SECRET]"),
        (
            f'😀 token = "{HEX_SECRET}", é secret=hunter22',
            '😀 token = "[SECRET]", é secret=[SECRET]',
        ),
        ("use q7ZxK2vB9wLm4TjY8cRf1NpX6dHs== now", "use [SECRET] now"),
        (f"{HEX_SECRET} é " * 5000, "[SECRET] é " * 5000),
    ]
    docs_df = create_docs_df(spark, enumerate(content for content, _ in cases))
    assert_same_rows(
        redact_secrets(docs_df, model), enumerate(expected for _, expected in cases)
    )


def test_empty_corpus_yields_neutral_model_and_no_rows(spark):
    empty_df = create_docs_df(spark, [])
    neutral_model = train_model(generate_training_samples(empty_df))
    assert not any(neutral_model.log_ratios)
    assert find_secrets(empty_df, neutral_model).isEmpty()
