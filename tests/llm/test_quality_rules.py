"""Test quality metrics (against a Python reference), rule thresholds and rule ordering."""

from collections import Counter

from pyspark.sql.functions import assert_true, length, lit

from shelfledger.llm.quality_rules import (
    DEFAULT_RULES,
    Rule,
    RuleProfile,
    apply_rules,
    drop_low_quality,
    evaluate_quality,
    order_rules,
    profile_rules,
)
from shelfledger.llm.text_measures import MEASURES, Measure
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    create_docs_df,
    generate_words,
    text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows

METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
EDGE_CASE_DOCS = [
    (1, None),
    (2, ""),
    (None, " \t\r\n\x0b\x0c"),
    (3, "a a a"),
    (3, "x".join(map(chr, (*range(0xA1), 0x2028, 0x10FFFF)))),
    (3, "a a a a"),
    (4, "x y\nx y\n\n\n \n \nx y\r\n😀\xa0<b> #"),
    (4, "x y\nx y\n\n\n \n \nx y\r\n😀\xa0<b> #"),
    (5, "ab c d, a bc d, one two three 1 one two three 2 one two three"),
    (6, f"{text(1, 20_000)}\n{text(2, 5)}\n" * 2 + text(3, 9)),
]


def compute_expected_metrics(content):
    content = content or ""
    words = [word.decode() for word in content.encode().split()]
    lines = [line for line in content.split("\n") if line.encode().split()]
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    counts = Counter(trigrams)
    repeated = {
        i + k
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for k in range(3)
    }
    symbols = sum(character in "#*$%&|<>" for character in content)
    return (
        len(words),
        len("".join(words)),
        symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def test_metrics_match_reference_for_edge_cases(spark):
    result_df = evaluate_quality(
        create_docs_df(spark, EDGE_CASE_DOCS), report=METRIC_COLUMNS
    ).select("doc_id", *METRIC_COLUMNS, "kept")
    assert_same_rows(
        result_df,
        [
            (doc_id, *compute_expected_metrics(content), False)
            for doc_id, content in EDGE_CASE_DOCS
        ],
    )


def test_rule_threshold_boundaries(spark):
    lines = [text(n, 12) for n in range(6)]
    cases = [
        (text(0, 50), None),
        (text(0, 49), "too_short"),
        (
            " ".join(
                generate_words(1, 25) + generate_words(2, 50) + generate_words(1, 25)
            ),
            None,
        ),
        (
            " ".join(
                generate_words(1, 25) + generate_words(2, 49) + generate_words(1, 25)
            ),
            "repeated_phrases",
        ),
        (text(0, 100) + "#" * 10, None),
        (text(0, 100) + "#" * 11, "symbols"),
        (" ".join(f"{n:03}" for n in range(60)), None),
        (" ".join(f"{n:03}" for n in range(60))[1:], "word_length"),
        (" ".join(f"{n:010}" for n in range(60)) + "0", "word_length"),
        ("\n".join(lines + ["again"] * 4), None),
        ("\n".join(lines + ["again"] * 5), "repeated_lines"),
        (text(0, 60).title(), None),
        (text(0, 60).upper(), "shouting"),
    ]
    docs_df = create_docs_df(spark, enumerate(content for content, _ in cases))
    assert_same_rows(
        apply_rules(docs_df, DEFAULT_RULES).select("text", "rejected_by"), cases
    )
    reverse_order_df = apply_rules(docs_df, DEFAULT_RULES[::-1]).select("text", "kept")
    assert_same_rows(
        reverse_order_df, [(content, rule is None) for content, rule in cases]
    )


def test_evaluation_short_circuits_after_rejection(spark, monkeypatch):
    raising_measure = Measure(
        "text", lambda content: assert_true(length(content) > 10).isNotNull()
    )
    monkeypatch.setitem(MEASURES, "trap", raising_measure)
    rules = [DEFAULT_RULES[0], Rule("never", ("trap",), lambda value: value)]
    result_df = apply_rules(
        create_docs_df(spark, [(1, "short"), (2, text(0, 50))]), rules
    )
    assert [row.doc_id for row in result_df.filter("kept").collect()] == [2]


def test_rules_are_ordered_by_marginal_rejections_per_marginal_cost():
    rules = [rule for rule in DEFAULT_RULES if "n_words" in rule.needs]
    nanos = dict(
        words=1000, n_words=0, n_repeat_words=9000, n_symbols=300, word_chars=500
    )
    outcomes = {
        ("too_short", "symbols"): 40,
        ("too_short",): 10,
        ("word_length",): 5,
        ("repeated_phrases",): 60,
    }
    profile = RuleProfile(
        nanos, Counter({frozenset(key): n for key, n in outcomes.items()})
    )
    names = [rule.name for rule in order_rules(rules, profile)]
    assert names == ["too_short", "word_length", "repeated_phrases", "symbols"]
    assert (
        order_rules(rules, profile, known=["n_repeat_words"])[0].name
        == "repeated_phrases"
    )


def test_profile_records_outcome_counts_and_metric_timings(spark):
    docs_df = create_docs_df(
        spark, [(n, text(n, 5 if n < 10 else 3000)) for n in range(30)]
    )
    profile = profile_rules(docs_df, DEFAULT_RULES, 100)
    assert profile.outcomes == {frozenset(): 20, frozenset(["too_short"]): 10}
    assert profile.nanos["n_repeat_words"] > profile.nanos["n_lines"] > 0


def test_preserves_passing_rows_and_handles_empty_input(spark):
    docs_df = with_conflicting_columns(
        create_docs_df(spark, [(None, text(0, 60))] * 2 + EDGE_CASE_DOCS[:3])
    )
    docs_df = docs_df.withColumn("kept", lit("theirs"))
    rows = drop_low_quality(docs_df).collect()
    assert [row.kept for row in rows] == ["theirs"] * 2
    assert_conflicting_columns_preserved(rows)
    assert_conflicting_columns_preserved(apply_rules(docs_df, DEFAULT_RULES).collect())
    assert drop_low_quality(create_docs_df(spark, [])).isEmpty()
