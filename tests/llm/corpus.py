"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from shelfledger.operators.rows import create_report_df

_SYLLABLES = "ka lo mi re tun sha be dor vi en al pu é ño schü".split()

# Column names that collide with the operators' internal columns or require quoting.
CONFLICTING_COLUMN_NAMES = (
    "key",
    "row",
    "node",
    "start",
    "words",
    "_w_key",
    "_W_text",
    "a.b",
    "a b",
)


def generate_words(seed: object, count: int) -> list[str]:
    """Generate deterministic random words. Different seeds share no long word sequences."""
    rng = random.Random(str(seed))
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4))) for _ in range(count)]


def text(seed: object, count: int) -> str:
    return " ".join(generate_words(seed, count))


def create_docs_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a (doc_id, text) DataFrame with at most two partitions."""
    return create_report_df(spark, rows, "doc_id long, text string").coalesce(2)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit(name) for name in CONFLICTING_COLUMN_NAMES})


def assert_conflicting_columns_preserved(rows: list) -> None:
    assert rows and all(
        row[name] == name for row in rows for name in CONFLICTING_COLUMN_NAMES
    )
