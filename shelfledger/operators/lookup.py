"""Join a large fact table to a lookup table that also grows with the data.

The lookup's size is measured first. A small lookup is broadcast. A large one uses a shuffle join
that salts each hot key's fact rows across all partitions and replicates its lookup rows per salt.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, nvl, octet_length

from shelfledger.operators.skew import HotKeys

BROADCAST_BYTES_SETTING = "spark.shelfledger.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 100 * 1024 * 1024

_FIELD_BYTES = 16


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether a DataFrame is within the broadcast limit, scanning it to measure its size."""
    max_bytes = _get_broadcast_limit(df.sparkSession)
    if max_bytes <= 0:
        return False
    row_bytes = lit(_FIELD_BYTES * len(df.columns)).cast("long")
    for name, dtype in df.dtypes:
        if dtype.startswith(("string", "binary", "array", "map", "struct")):
            row_bytes += nvl(octet_length(col(name).cast("string")), lit(0))
    return (df.agg(F.sum(row_bytes)).first()[0] or 0) <= max_bytes


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``df`` fits the limit. Use when the join key is unique on both sides."""
    return broadcast(df) if fits_broadcast(df) else df


def join_lookup(
    facts: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    *,
    spread_by: Sequence[str],
    small: bool | None = None,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Perform a skew-safe ``facts.join(lookup, on, how)`` for an inner, left, semi or anti join.

    Args:
        spread_by: Fact columns hashed to compute the salt. They should vary within a join key.
        small: The precomputed result of ``fits_broadcast(lookup)``, if available.
        hot: The hot keys, if already known or cheaper to detect from a source other than ``facts``.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    if fits_broadcast(lookup) if small is None else small:
        return facts.join(broadcast(lookup), join_keys, how)
    return (hot or HotKeys(facts, *join_keys)).join(facts, lookup, how, spread_by)


def _get_broadcast_limit(spark: SparkSession) -> int:
    if spark.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-"):
        return 0
    return int(spark.conf.get(BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES)))
