"""Telling random strings from ordinary identifiers with two character Markov models.

Each model gives the probability of a character after the one before it. A string's score is the
logarithm of how much likelier the model of random strings makes it than the ordinary one. Training
and scoring use built-in functions only.
"""

from __future__ import annotations

import math
import string
from collections import Counter
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    col,
    concat,
    concat_ws,
    explode,
    greatest,
    initcap,
    inline,
    lit,
    lower,
    position,
    sequence,
    sha2,
    size,
    split,
    struct,
    transform,
    translate,
    unhex,
    upper,
)

from shelfledger.llm import columns
from shelfledger.llm.sampling import bounded_sample

_CHARACTER_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    "+/_-",
)
ALPHABET = "".join(_CHARACTER_CLASSES)
# State 0 is the start of a string and any character outside the alphabet; the others follow it.
_CLASS_OF_STATE = (
    0,
    *(kind for kind, members in enumerate(_CHARACTER_CLASSES, 1) for _ in members),
)
_NUM_STATES = len(_CLASS_OF_STATE)

# The weight of the transitions between classes of characters. It keeps words of a language that
# the samples lack from looking random for their unseen letter pairs.
_CLASS_WEIGHT = 0.4
_SAMPLES_PER_TEXT = 8


@dataclass(frozen=True)
class RandomnessModel:
    """The log-likelihood ratio of each transition, row by row."""

    log_ratios: tuple[float, ...]

    def score(self, token: Column) -> Column:
        """The log-likelihood ratio in nats: positive for a random-looking string, 0 for none."""
        table = columns.constant_array(self.log_ratios, "double")
        return aggregate(
            _transitions(token), lit(0.0), lambda sum_, step: sum_ + table[step]
        )


def train_model(samples: DataFrame) -> RandomnessModel:
    """Fit both models to rows of ``token`` and ``is_random``. Rows with a null are ignored.

    Only the transition counts, two tables of 67 by 67, reach the driver. Without samples the
    models are equal and every score is 0.
    """
    counts = {True: Counter(), False: Counter()}
    steps = samples.dropna(subset=["token", "is_random"]).select(
        col("is_random").cast("boolean"),
        explode(_transitions(col("token"))).alias("step"),
    )
    for is_random, step, count in steps.groupBy("is_random", "step").count().collect():
        counts[is_random][divmod(step, _NUM_STATES)] = count
    pairs = zip(
        _estimate_transition_probabilities(counts[True]),
        _estimate_transition_probabilities(counts[False]),
        strict=True,
    )
    return RandomnessModel(
        tuple(round(math.log(random / usual), 3) for random, usual in pairs)
    )


def generate_training_samples(docs: DataFrame, most_texts: int = 2000) -> DataFrame:
    """Training rows for a corpus that has no hand-labelled secrets.

    From each of at most ``most_texts`` texts, runs of its own words spelled as programmers spell
    names are labelled ordinary, and digests in the encodings that keys come in are labelled random.
    Fewer texts give more rows each, or smoothing would flatten the scores and hide short keys.
    """
    texts = bounded_sample(
        docs.select(columns.null_to_empty("text").alias("text")), most_texts
    )
    per_text = _SAMPLES_PER_TEXT * max(most_texts // max(texts.count(), 1), 1)
    draws = texts.select(
        columns.text_key("text").alias("key"),
        columns.words(columns.ascii_lower("text"), "[a-z]+").alias("words"),
    ).withColumn("draw", explode(sequence(lit(1), lit(per_text))))

    chance = F.abs(F.hash("key", "draw").cast("long"))
    first_word = (1 + chance % greatest(size("words"), lit(1))).cast("int")
    drawn = draws.select(
        F.slice("words", first_word, 2 + col("draw") % 3).alias("words"),
        (chance % 10_000).cast("string").alias("number"),
        sha2(concat(F.hex("key"), col("draw").cast("string")), 256).alias("digest"),
    )
    labelled = [
        struct(token.alias("token"), lit(is_random).alias("is_random"))
        for is_random, tokens in (
            (False, _identifier_variants(col("words"), col("number"))),
            (True, _key_encodings(col("digest"))),
        )
        for token in tokens
    ]
    return drawn.select(inline(array(*labelled)))


def _identifier_variants(words: Column, number: Column) -> list[Column]:
    capitalised = transform(words, lambda word: initcap(word))
    return [
        array_join(words, ""),
        array_join(words, "_"),
        concat(lit("__"), array_join(words, "_"), lit("__")),
        upper(array_join(words, "_")),
        array_join(capitalised, ""),
        array_join(capitalised, "-"),
        concat_ws("-", words, number),
        concat_ws("/", number, words),
    ]


def _key_encodings(hex_digest: Column) -> list[Column]:
    base64 = F.base64(unhex(hex_digest))
    return [
        hex_digest,
        translate(base64, "=", ""),
        translate(base64, "+/=", "-_"),
        upper(translate(base64, "+/=", "")),
        lower(translate(base64, "+/=", "")),
    ]


def _transitions(token: Column) -> Column:
    """The steps of a string, each as ``previous state * states + state``."""
    states = transform(
        split(concat(lit(" "), columns.null_to_empty(token)), ""),
        lambda character: position(character, lit(ALPHABET)),
    )
    return columns.map_sliding_windows(
        states, 2, lambda before, state: before * _NUM_STATES + state
    )


def _estimate_transition_probabilities(counts: Counter[tuple[int, int]]) -> list[float]:
    """Add-one estimates per state, blended with the same estimates per class of characters."""
    kind = _CLASS_OF_STATE
    class_size = Counter(_CLASS_OF_STATE)
    from_state = Counter()
    from_class = Counter()
    between_classes = Counter()
    for (before, state), count in counts.items():
        from_state[before] += count
        from_class[kind[before]] += count
        between_classes[kind[before], kind[state]] += count

    def probability(before: int, state: int) -> float:
        exact = (counts[before, state] + 1) / (from_state[before] + _NUM_STATES)
        to_class = between_classes[kind[before], kind[state]] + 1
        by_class = (
            to_class
            / (from_class[kind[before]] + len(class_size))
            / class_size[kind[state]]
        )
        return (1 - _CLASS_WEIGHT) * exact + _CLASS_WEIGHT * by_class

    return [
        probability(before, state)
        for before in range(_NUM_STATES)
        for state in range(_NUM_STATES)
    ]
