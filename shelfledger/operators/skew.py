"""Mitigate data skew by salting hot keys across all partitions. Other keys are not split."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from functools import cached_property
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

_SAMPLE_FRACTION = 0.01
_MIN_SAMPLED_ROWS = 20
# Any key beyond this limit accounts for less than 0.1% of the rows and is not salted.
_MAX_SALTED_KEYS = 1000
# Use more salt values than partitions, because hash partitioning distributes them unevenly.
_SALTS_PER_PARTITION = 4
# Small enough to sort in memory. Shuffle size is a poor proxy, since rows compress tenfold.
_ROWS_PER_TASK = 1_000_000


def estimate_num_tasks(spark: SparkSession, num_rows: float) -> int:
    """Estimate the task count needed to use all cores and bound the rows per task."""
    return max(
        spark.sparkContext.defaultParallelism, math.ceil(num_rows / _ROWS_PER_TASK)
    )


class HotKeys:
    """Detects and salts hot keys: values of ``keys`` that would each fill half a partition or more.

    Hot keys are detected lazily from a sample of ``source``. The source only needs the same key
    distribution as the rows joined later, so it can be a cheaper upstream table.
    Sampling affects only load balancing, never the result.
    """

    def __init__(self, source: DataFrame, *keys: str) -> None:
        self._source, self._keys = source, list(keys)
        self._partitions = int(
            source.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        # Use a unique column name, because salts from another sample would not match in the join.
        self._salt = f"_salt_{uuid4().hex[:8]}"

    def deal(self, facts: DataFrame, spread_by: Sequence[Column | str]) -> DataFrame:
        """Add the salt column by hashing ``spread_by``, whose values should vary within a key."""
        return facts.withColumn(
            self._salt, pmod(xxhash64(*spread_by), self._salt_count())
        )

    @property
    def tasks(self) -> int:
        """The task count needed to use all cores and bound the source rows per task."""
        estimated_rows = max(self._sampled.values(), default=0) / _SAMPLE_FRACTION
        return estimate_num_tasks(self._source.sparkSession, estimated_rows)

    @property
    def hot_tasks(self) -> int:
        """Like ``tasks``, but counting only rows with hot keys."""
        estimated_rows = (
            sum(self._sampled[key] for key in self._hashes) / _SAMPLE_FRACTION
        )
        return estimate_num_tasks(self._source.sparkSession, estimated_rows)

    @property
    def group(self) -> list[str]:
        """The columns that ``gather`` partitions by: the keys, and the salt if any key is hot."""
        return [*self._keys, self._salt] if self._hashes else list(self._keys)

    def gather(
        self,
        facts: DataFrame,
        spread_by: Sequence[Column | str],
        deduplicate: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Repartition by key, salting hot keys with a hash of ``spread_by``.

        Later windows and aggregations over ``group``, and ``join``, can reuse this partitioning.
        Salting cannot split up duplicates, so rows with hot keys go through ``deduplicate`` first.
        """
        if self._hashes:
            deduplicated = deduplicate(facts.filter(self._is_hot())).select(
                *facts.columns
            )
            facts = self.deal(
                facts.filter(~self._is_hot()).union(deduplicated), spread_by
            )
        return facts.repartition(self.tasks, *self.group)

    def add_up(self, facts: DataFrame, *sum_cols: str) -> DataFrame:
        """Repartition with ``gather`` and sum ``sum_cols``, grouping by all other columns."""

        def sum_by_group(df: DataFrame) -> DataFrame:
            sums = (F.sum(name).alias(name) for name in sum_cols)
            return df.groupBy(*df.drop(*sum_cols).columns).agg(*sums)

        return sum_by_group(
            self.gather(facts, facts.drop(*sum_cols).columns, sum_by_group)
        )

    def unsalted(self, facts: DataFrame) -> DataFrame:
        """Drop the salt column if present."""
        return facts.drop(self._salt)

    def join(
        self, facts: DataFrame, lookup: DataFrame, how: str, spread_by: Sequence[str]
    ) -> DataFrame:
        """Perform a salted shuffle join, replicating each hot key's lookup rows per salt value.

        Facts already salted by this instance keep their existing salt.
        """
        if not self._hashes:
            return facts.join(lookup, self._keys, how)
        salted_facts = (
            facts if self._salt in facts.columns else self.deal(facts, spread_by)
        )
        salt_values = explode(sequence(lit(0), self._salt_count() - 1))
        replicated_lookup = lookup.withColumn(self._salt, salt_values)
        return salted_facts.join(
            replicated_lookup, [*self._keys, self._salt], how
        ).drop(self._salt)

    def _is_hot(self) -> Column:
        return xxhash64(*self._keys).isin(self._hashes)

    def _salt_count(self) -> Column:
        num_salts = _SALTS_PER_PARTITION * self._partitions
        return when(self._is_hot(), num_salts).otherwise(1).cast("long")

    @cached_property
    def _hashes(self) -> list[int]:
        sample_size = max(self._sampled.values(), default=0)
        threshold = max(_MIN_SAMPLED_ROWS, sample_size / (2 * self._partitions))
        return [
            key
            for key, n in self._sampled.items()
            if key is not None and n >= threshold
        ]

    @cached_property
    def _sampled(self) -> dict[int | None, int]:
        """Sampled row counts of the most frequent keys by key hash, with the total under None."""
        counts = (
            self._source.select(*self._keys)
            .sample(_SAMPLE_FRACTION, seed=0)
            .select(xxhash64(*self._keys).alias("key"))
            .rollup("key")
            .agg(count("*").alias("rows"))
            .orderBy(desc("rows"))
            .take(_MAX_SALTED_KEYS + 1)
        )
        return dict(counts)
