"""Text measures used by quality rules, computed with built-in functions only."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    concat_ws,
    flatten,
    length,
    lit,
    regexp_count,
    size,
    sort_array,
    split,
    transform,
    xxhash64,
)

from shelfledger.llm.columns import (
    WHITESPACE_TOKEN_PATTERN,
    index_range,
    let,
    map_sliding_windows,
    words,
)

_PHRASE_WORDS = 3


class Measure(NamedTuple):
    """A value computed from ``source``, which is another measure or the non-null ``text``."""

    source: str
    compute: Callable[[Column], Column]


def _make_match_counter(pattern: str) -> Callable[[Column], Column]:
    return lambda text: regexp_count(text, lit(pattern)).cast("long")


def _size(values: Column) -> Column:
    return size(values).cast("long")


def _lines_with_words(text: Column) -> Column:
    return F.filter(
        split(text, "\n"), lambda line: line.rlike(WHITESPACE_TOKEN_PATTERN)
    )


def _count_repeated_phrase_words(tokens: Column) -> Column:
    """Count the words in repeated n-grams, sorting by 64-bit hash to make duplicates adjacent."""

    def sort_by_hash(hashes: Column) -> Column:
        starts = index_range(lit(0), size(hashes))
        return sort_array(arrays_zip(hashes.alias("hash"), starts.alias("start")))

    def count_repeated_words(ngrams: Column) -> Column:
        duplicate_indices = F.filter(
            index_range(lit(1), size(ngrams)),
            lambda i: ngrams[i].hash == ngrams[i - 1].hash,
        )
        word_positions = transform(
            duplicate_indices,
            lambda i: array(
                *(ngrams[j].start + k for j in (i - 1, i) for k in range(_PHRASE_WORDS))
            ),
        )
        return _size(array_distinct(flatten(word_positions)))

    return let(
        let(map_sliding_windows(tokens, _PHRASE_WORDS, xxhash64), sort_by_hash),
        count_repeated_words,
    )


MEASURES = {
    "words": Measure("text", words),
    "n_words": Measure("words", _size),
    # Total length of all words, in code points.
    "word_chars": Measure(
        "words", lambda tokens: length(concat_ws("", tokens)).cast("long")
    ),
    # Number of words covered by a repeated trigram, including its first occurrence.
    "n_repeat_words": Measure("words", _count_repeated_phrase_words),
    "lines": Measure("text", _lines_with_words),
    "n_lines": Measure("lines", _size),
    # Number of non-blank lines that duplicate an earlier line.
    "n_dup_lines": Measure(
        "lines", lambda lines: _size(lines) - _size(array_distinct(lines))
    ),
    "n_symbols": Measure("text", _make_match_counter("[#*$%&|<>]")),
    "n_capitals": Measure("text", _make_match_counter(r"\p{Lu}")),
}


def resolve_dependencies(names: Iterable[str]) -> list[str]:
    """Return the named measures and their transitive dependencies in topological order."""
    chains = (
        [*resolve_dependencies([MEASURES[name].source]), name]
        for name in names
        if name != "text"
    )
    return list(dict.fromkeys(name for chain in chains for name in chain))
