"""Shared column expressions for strings and arrays.

All expressions run in O(n) or O(n log n) time in the array length. In particular, none calls
``slice`` or a string ``substring`` per element, since each such call scans the whole value.
"""

from __future__ import annotations

import string
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_repeat,
    ceil,
    coalesce,
    concat,
    lit,
    log2,
    regexp_extract_all,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    translate,
    unhex,
    when,
    zip_with,
)

# Matches tokens delimited by ASCII whitespace. A negated character class is slower in Java.
WHITESPACE_TOKEN_PATTERN = r"[\x21-\x{10FFFF}\x00-\x08\x0E-\x1F]+"


def temp_column_prefix(df: DataFrame) -> str:
    """Return a prefix for temporary columns that does not collide with any column of ``df``."""
    prefix = "_w"
    while any(name.lower().startswith(prefix) for name in df.columns):
        prefix += "w"
    return prefix + "_"


def null_to_empty(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters only."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def words(text: Column | str, pattern: str = WHITESPACE_TOKEN_PATTERN) -> Column:
    """Return all matches of ``pattern``, or an empty array if ``text`` is null."""
    return regexp_extract_all(null_to_empty(text), lit(pattern), 0)


def bytes_key(data: Column) -> Column:
    """Return the first 128 bits of the SHA-256 hash, for use as a join key."""
    return substring(unhex(sha2(data, 256)), 1, 16)


def text_key(text: Column | str) -> Column:
    """Return a content hash to use as the document key, since IDs may be null or duplicated."""
    return bytes_key(null_to_empty(text))


def joined_sha256(values: Column) -> Column:
    """Return the lowercase hex SHA-256 digest of an array's comma-joined values."""
    return sha2(array_join(values.cast("array<string>"), ","), 256)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often it is referenced."""
    return transform(array(value), lambda x: body(x))[0]


def constant_array(numbers: Iterable[float], element_type: str) -> Column:
    """Build a large numeric array from one query plan literal. ``numbers`` must not be empty."""
    return split(lit(",".join(map(str, numbers))), ",").cast(f"array<{element_type}>")


def index_range(start: Column, end: Column) -> Column:
    """Return the integers in ``[start, end)`` if ``start < end``, otherwise an empty array."""
    return when(start < end, sequence(start, end - 1)).otherwise(array())


def map_sliding_windows(
    values: Column, width: int, combine: Callable[..., Column]
) -> Column:
    """Apply ``combine`` to each window of ``width`` values. Shorter input gives an empty array."""
    return let(
        values,
        lambda arr: transform(
            index_range(lit(0), size(arr) - (width - 1)),
            lambda i: combine(arr[i], *(arr[i + offset] for offset in range(1, width))),
        ),
    )


def prefix_sums(values: Column) -> Column:
    """Compute the inclusive prefix sums of an integer array with a Hillis-Steele scan."""

    def add_shifted(sums: Column, exponent: Column) -> Column:
        shift = F.pow(2, exponent).cast("int")
        shifted = concat(
            array_repeat(lit(0), shift), F.slice(sums, 1, size(sums) - shift)
        )
        return zip_with(sums, shifted, lambda x, y: x + y)

    def scan(arr: Column) -> Column:
        exponents = index_range(lit(0), ceil(log2(size(arr))).cast("int"))
        return aggregate(exponents, arr, add_shifted)

    return let(values.cast("array<int>"), scan)


def span(start: Column, end: Column) -> Column:
    """Build a struct for the zero-based, half-open interval ``[start, end)``."""
    return struct(start.alias("start"), end.alias("end"))


def total_span_length(spans: Column) -> Column:
    """Return the sum of the span lengths."""
    return aggregate(spans, lit(0).cast("long"), lambda acc, x: acc + x.end - x.start)


def complement_spans(spans: Column, length: Column) -> Column:
    """Return the maximal spans in ``[0, length)`` not covered by ``spans``, in sorted order.

    A position is uncovered when as many spans have ended as have started, so the gaps lie
    between the n-th smallest end and the (n+1)-th smallest start.
    """
    ends = concat(array(lit(0)), sort_array(spans.getField("end")))
    starts = concat(sort_array(spans.getField("start")), array(length))
    return F.filter(zip_with(ends, starts, span), lambda gap: gap.start < gap.end)


def merge_spans(spans: Column, length: Column) -> Column:
    """Merge overlapping and adjacent spans and return them in sorted order."""
    return let(
        complement_spans(spans, length), lambda gaps: complement_spans(gaps, length)
    )
