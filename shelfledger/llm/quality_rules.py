"""Quality rules as a short-circuit cascade.

A document leaves at the first rule that rejects it, and a measure is computed only for documents
that reach a rule which needs it. A sample tells what each measure costs and which documents each
rule rejects; the rules are then ordered by rejections per cost. The order decides the work and
which rule is blamed, never whether a document is kept. Only built-in functions are used.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    isnull,
    lit,
    reflect,
    struct,
    when,
)

from shelfledger.llm.columns import null_to_empty, temp_column_prefix
from shelfledger.llm.sampling import bounded_sample
from shelfledger.llm.text_measures import MEASURES, resolve_dependencies
from shelfledger.operators.rows import prevent_filter_pushdown

# What a rule costs per document when its measures are known already.
_COMPARISON_NANOS = 10


class Rule(NamedTuple):
    """``rejects`` takes the columns of the measures named in ``needs``. A null answer keeps."""

    name: str
    needs: tuple[str, ...]
    rejects: Callable[..., Column]


BASE_RULES = (
    Rule("too_short", ("n_words",), lambda n: n < 50),
    Rule(
        "repeated_phrases",
        ("n_repeat_words", "n_words"),
        lambda part, n: 100 * part > 50 * n,
    ),
)

# The limits on symbols, word length and lines are those of Rae et al., "Scaling Language Models"
# (2021), appendix A.
DEFAULT_RULES = (
    *BASE_RULES,
    Rule("symbols", ("n_symbols", "n_words"), lambda part, n: 100 * part > 10 * n),
    Rule(
        "word_length",
        ("word_chars", "n_words"),
        lambda chars, n: ~chars.between(3 * n, 10 * n),
    ),
    Rule(
        "repeated_lines",
        ("n_dup_lines", "n_lines"),
        lambda part, n: 100 * part > 30 * n,
    ),
    Rule("shouting", ("n_capitals", "word_chars"), lambda part, n: 100 * part > 50 * n),
)


class RuleProfile(NamedTuple):
    """What a sample showed."""

    # Mean nanoseconds per document of each measure, its source being given.
    nanos: dict[str, float]
    # Documents by the set of rules that reject them.
    outcomes: Counter[frozenset[str]]


def evaluate_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    *,
    report: Sequence[str] = (),
    sample_size: int = 1000,
) -> DataFrame:
    """Profile the rules on at most ``sample_size`` texts, order them, and apply them to all.

    See ``apply_rules`` for the result.
    """
    profile = profile_rules(docs, rules, sample_size)
    return apply_rules(docs, order_rules(rules, profile, known=report), report=report)


def drop_low_quality(
    docs: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES
) -> DataFrame:
    """The rows of ``docs``, unchanged, that no rule rejects."""
    packed = docs.select("text", struct("*").alias("row"))
    return evaluate_quality(packed, rules).filter("kept").select("row.*")


def profile_rules(
    docs: DataFrame, rules: Sequence[Rule], sample_size: int
) -> RuleProfile:
    """Run every measure and rule on a sample, reading the JVM's clock around each measure."""
    clock = reflect(lit("java.lang.System"), lit("nanoTime")).cast("long")
    names = resolve_dependencies(name for rule in rules for name in rule.needs)

    def value(name: str) -> Column:
        return col(name if name == "text" else f"{name}.value")

    sample = bounded_sample(
        docs.select(null_to_empty("text").alias("text")), sample_size
    )
    for name in names:
        computed = MEASURES[name].compute(value(MEASURES[name].source))
        timed = struct(
            clock.alias("began"), computed.alias("value"), clock.alias("ended")
        )
        sample = sample.withColumn(name, timed)

    blames = (when(rule.rejects(*map(value, rule.needs)), rule.name) for rule in rules)
    spent = (
        F.sum(col(f"{name}.ended") - col(f"{name}.began")).alias(name) for name in names
    )
    groups = (
        sample.groupBy(
            array_compact(array(*blames).cast("array<string>")).alias("rules")
        )
        .agg(count("*").alias("docs"), *spent)
        .collect()
    )
    outcomes = Counter({frozenset(group.rules): group.docs for group in groups})
    size = max(outcomes.total(), 1)
    return RuleProfile(
        {name: sum(g[name] for g in groups) / size for name in names}, outcomes
    )


def order_rules(
    rules: Sequence[Rule], profile: RuleProfile, known: Sequence[str] = ()
) -> list[Rule]:
    """Order greedily by rejections per cost; ties keep the given order.

    Both are marginal: a rule earns nothing for documents that earlier rules reject, and pays
    nothing for measures that they computed or that are ``known`` anyway.
    """
    waiting, ordered = list(rules), []
    paid, alive = set(resolve_dependencies(known)), dict(profile.outcomes)

    def merit(rule: Rule) -> float:
        rejected = sum(docs for blamed, docs in alive.items() if rule.name in blamed)
        cost = sum(
            profile.nanos[name]
            for name in resolve_dependencies(rule.needs)
            if name not in paid
        )
        # Half a rejection, so that rules which the sample never saw fire are ordered by cost.
        return (rejected + 0.5) / (cost + _COMPARISON_NANOS)

    while waiting:
        best = max(waiting, key=merit)
        waiting.remove(best)
        ordered.append(best)
        paid.update(resolve_dependencies(best.needs))
        alive = {
            blamed: docs for blamed, docs in alive.items() if best.name not in blamed
        }
    return ordered


def apply_rules(
    docs: DataFrame, rules: Sequence[Rule], *, report: Sequence[str] = ()
) -> DataFrame:
    """Run the rules in the given order on each whole ``text``, without a shuffle.

    Adds ``rejected_by`` (the first rule that rejects, else null), ``kept``, and the measures named
    in ``report``, which are computed for every document. A null text counts as empty, and all its
    counts are 0.
    """
    prefix = temp_column_prefix(docs)

    def value(name: str) -> Column:
        return col(prefix + name)

    def add_measures(rows: DataFrame, names: Sequence[str], where: Column) -> DataFrame:
        for name in resolve_dependencies(names):
            if prefix + name not in rows.columns:
                computed = MEASURES[name].compute(value(MEASURES[name].source))
                rows = rows.withColumn(prefix + name, when(where, computed))
        return rows

    blamed = prefix + "blamed"
    rows = docs.withColumns(
        {prefix + "text": null_to_empty("text"), blamed: lit(None).cast("string")}
    )
    rows = add_measures(rows, report, lit(True))
    for rule in rules:
        rows = add_measures(rows, rule.needs, isnull(blamed))
        rejects = rule.rejects(*map(value, rule.needs))
        rows = rows.withColumn(blamed, coalesce(blamed, when(rejects, rule.name)))

    results = {name: value(name) for name in report}
    results |= {"rejected_by": col(blamed), "kept": isnull(blamed)}
    rows = rows.withColumn(blamed, prevent_filter_pushdown(col(blamed))).withColumns(
        results
    )
    return rows.drop(*(name for name in rows.columns if name.startswith(prefix)))
