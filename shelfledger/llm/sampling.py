"""Bounded sampling for model fitting and estimation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, xxhash64

from shelfledger.sources.scratch import materialize

_HASH_RANGE = 2**48


def bounded_sample(df: DataFrame, max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` distinct rows by hash, independently of input partitioning."""
    row_hash = pmod(xxhash64(*df.columns), lit(_HASH_RANGE))
    threshold = _HASH_RANGE * max_rows // max(df.count(), max_rows, 1)
    sample = materialize(df.filter(row_hash < threshold).distinct())
    # The sample may slightly exceed max_rows. Trimming it gathers only hashes, not full rows.
    lowest_hashes = (
        sample.select(row_hash.alias("draw")).orderBy("draw").limit(max_rows)
    )
    return sample.filter(row_hash <= lit(lowest_hashes.agg(F.max("draw")).first()[0]))
