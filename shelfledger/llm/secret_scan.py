"""Detect and redact secrets using regex patterns for known formats and a randomness score otherwise.

A scan is a single projection of built-in functions and requires no shuffle.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    concat,
    lit,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
    zip_with,
)

from shelfledger.llm import columns
from shelfledger.llm.columns import let
from shelfledger.llm.markov import RandomnessModel

RANDOM_KIND = "random"
# Runs of the model's alphabet, with optional base64 padding. In shorter runs a few rare transitions
# dominate the score, causing false positives on ordinary terms such as "i18n" or "H2SO4".
_CANDIDATE_KEY_PATTERN = r"[A-Za-z0-9+/_-]{12,}={0,2}"


class Detector(NamedTuple):
    """A rule that flags ``group`` of each leftmost non-overlapping match if it passes ``accepts``.

    The capture group must end where the match ends.
    """

    kind: str
    pattern: str
    group: int = 0
    accepts: Callable[[Column], Column] = lambda secret: lit(True)


PATTERN_DETECTORS = (
    Detector(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        accepts=lambda value: F.length(value) >= 6,
    ),
    Detector("access", r"AKIA[A-Z0-9]{16,}"),
    Detector("hex", r"[0-9a-f]{24,}"),
)


def find_secrets(
    docs: DataFrame,
    model: RandomnessModel,
    min_score: float = 10.0,
    whole_matches: bool = False,
) -> DataFrame:
    """Add a ``secrets`` column with the ``kind``, ``start`` and ``end`` of every secret in ``text``.

    Offsets are zero-based code points, with an exclusive end. The kinds are those in
    ``PATTERN_DETECTORS``, plus ``random`` for strings of 12 or more characters that ``model``
    scores at ``min_score`` or above. Spans of different kinds may overlap; they are sorted by
    start, then by kind in the order listed here. Null or empty text yields an empty array.

    An assignment's span covers only its value, or starts at its keyword if ``whole_matches`` is set.
    """
    text = columns.null_to_empty("text")
    return docs.withColumn(
        "secrets", _detect_all_secrets(text, model, min_score, whole_matches)
    )


def redact_secrets(
    docs: DataFrame,
    model: RandomnessModel,
    min_score: float = 10.0,
    mask: str = "[SECRET]",
) -> DataFrame:
    """Replace only the spans of ``text`` that ``find_secrets`` detects with ``mask``.

    Overlapping or adjacent spans are replaced by a single mask. Null text stays null.
    """
    text = col("text")
    redacted = let(
        _detect_all_secrets(columns.null_to_empty(text), model, min_score),
        lambda secrets: when(
            size(secrets) > 0, _mask_secrets(text, secrets, mask)
        ).otherwise(text),
    )
    return docs.withColumn("text", redacted)


def _detect_all_secrets(
    text: Column, model: RandomnessModel, min_score: float, whole_matches: bool = False
) -> Column:
    def looks_random(token: Column) -> Column:
        return model.score(translate(token, "=", "")) >= min_score

    detectors = [
        *PATTERN_DETECTORS,
        Detector(RANDOM_KIND, _CANDIDATE_KEY_PATTERN, accepts=looks_random),
    ]
    kinds = array(*(lit(detector.kind) for detector in detectors))
    spans = concat(
        *(
            _run_detector(text, detector, rank, whole_matches)
            for rank, detector in enumerate(detectors)
        )
    )
    return transform(
        sort_array(spans),
        lambda span: struct(
            kinds[span.rank].alias("kind"),
            span.start.alias("start"),
            span.end.alias("end"),
        ),
    )


def _run_detector(
    text: Column, detector: Detector, rank: int, whole_matches: bool
) -> Column:
    """Return the ``start``, ``rank`` and ``end`` of each secret found by one detector.

    No built-in function returns the offsets of all matches, so they are computed as prefix sums of
    the match and gap lengths. This only runs for the few texts that contain a match.
    """
    pattern = lit(detector.pattern)

    def build_span(match: Column, end: Column) -> Column:
        secret = match
        if detector.group:
            secret = regexp_extract(match, detector.pattern, detector.group)
        start = end - F.length(match if whole_matches else secret)
        span = struct(start.alias("start"), lit(rank).alias("rank"), end.alias("end"))
        return when(detector.accepts(secret), span)

    def locate_matches(matches: Column) -> Column:
        offset_deltas = zip_with(
            F.slice(split(text, detector.pattern), 1, size(matches)),
            matches,
            lambda gap, match: F.length(gap) + F.length(match),
        )
        spans = zip_with(matches, columns.prefix_sums(offset_deltas), build_span)
        accepted = F.filter(spans, lambda span: span.isNotNull())
        return when(size(matches) > 0, accepted).otherwise(array())

    return let(regexp_extract_all(text, pattern, 0), locate_matches)


def _mask_secrets(text: Column, secrets: Column, mask: str) -> Column:
    """Join the text segments before, between and after the secrets, with ``mask`` as separator."""
    length = F.length(text)

    def join_segments(characters: Column, merged_spans: Column) -> Column:
        segments = zip_with(
            concat(array(lit(0)), merged_spans.getField("end")),
            concat(merged_spans.getField("start"), array(length)),
            lambda start, end: array_join(
                transform(columns.index_range(start, end), lambda i: characters[i]), ""
            ),
        )
        return array_join(segments, mask)

    return let(
        columns.merge_spans(secrets, length),
        lambda spans: let(
            split(text, ""), lambda characters: join_segments(characters, spans)
        ),
    )
