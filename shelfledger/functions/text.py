"""Text cleaning."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    lower,
    nullif,
    nvl,
    pandas_udf,
    regexp_extract_all,
    replace,
    trim,
    when,
)


def blank_to_null(text: Column | str) -> Column:
    """Trim plain spaces (not tabs or no-break spaces) and convert an empty result to null."""
    return nullif(trim(text), lit(""))


def null_if_any(text: Column, null_values: Sequence[str]) -> Column:
    """Replace exact matches of any of ``null_values`` with null."""
    return when(~text.isin(*null_values), text)


def without(text: Column, characters: str) -> Column:
    """Remove all occurrences of each character in ``characters``."""
    for character in characters:
        text = replace(text, lit(character))
    return text


def normalize_nfc(text: Column | str) -> Column:
    """Normalize text to Unicode NFC with a pandas UDF, since Spark has no built-in for this."""
    return pandas_udf(
        lambda series: series.astype("string").str.normalize("NFC"), "string"
    )(text)


def words_of(text: Column | str) -> Column:
    """Split text into lowercase alphanumeric tokens, in order; null yields an empty array."""
    normalized = lower(nvl(normalize_nfc(text), lit("")))
    return regexp_extract_all(normalized, lit(r"[\p{L}\p{Nd}]+"), 0)
