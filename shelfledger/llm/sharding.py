"""Sharding by consistent hashing with bounded loads.

Based on Mirrokni, Thorup and Zadimoghaddam, "Consistent Hashing with Bounded Loads" (2018). Each
shard has many virtual nodes on a hash ring. A row is assigned to the first node clockwise of its
key's hash whose shard is not yet full. No shard exceeds its capacity, and adding a shard moves few
rows besides those assigned to it.

Sequential insertion is only simulated. Rows are bucketed into a fixed number of cells, keyed by
ring arc and by lane (a salt hashed from the row's content), and only the per-cell counts are
collected. The driver runs the insertion on those counts to map each cell's rank ranges to shards.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterable, Iterator, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    explode,
    get,
    least,
    lit,
    pmod,
    sequence,
    struct,
    to_json,
    when,
    xxhash64,
)

from shelfledger.llm.columns import constant_array
from shelfledger.operators.ranking import rows_through_current
from shelfledger.operators.rows import create_report_df
from shelfledger.sources.scratch import materialize

# To limit skew, identical rows are shuffled as counts of at most this size, each salted separately.
_COPIES_PER_BATCH = 1000
_PLAN_SCHEMA = (
    "lane int, arc int, first_rank long, rows long, shard int, first_slot long"
)


def assign_shards(
    df: DataFrame,
    key: str,
    num_shards: int,
    *,
    slack: float = 0.0,
    virtual_nodes: int = 128,
    lanes: int = 32,
) -> DataFrame:
    """Add a zero-based ``shard`` id and ``slot``, a consecutive zero-based index within the shard.

    Without ``slack``, shard row counts differ by at most one. With it, a shard may exceed the mean
    by that fraction, and fewer rows move when the data or the number of shards changes.

    Null keys are hashed like any other value. Rows sharing a key, including exact duplicates, get
    distinct slots and are salted across ``lanes``, which also bounds the largest group a task sorts.
    The result is independent of row order and partitioning. The driver collects and broadcasts at
    most about ``num_shards * virtual_nodes * lanes`` counts.
    """
    if min(num_shards, virtual_nodes, lanes) < 1 or slack < 0:
        raise ValueError(
            "shards, virtual_nodes and lanes must be positive, and slack not negative"
        )
    ring_positions, node_shards = build_hash_ring(num_shards, virtual_nodes)
    entries = materialize(_build_ring_entries(df, key, ring_positions, lanes))

    cell_counts = sorted(entries.groupBy("lane", "arc").agg(F.sum("copies")).collect())
    capacities = compute_shard_capacities(
        sum(count for *_, count in cell_counts), num_shards, slack
    )
    plan = create_report_df(
        df.sparkSession,
        _allocate_cells(cell_counts, node_shards, capacities),
        _PLAN_SCHEMA,
    )

    cell_window = rows_through_current(
        Window.partitionBy("lane", "arc").orderBy("draw")
    )
    offset = col("rank") - col("first_rank")
    data_cols = [name for name in df.columns if name.lower() not in ("shard", "slot")]
    return (
        entries.withColumn("end", F.sum("copies").over(cell_window))
        .withColumn(
            "rank", explode(sequence(col("end") - col("copies"), col("end") - 1))
        )
        .join(broadcast(plan), ["lane", "arc"])
        .filter((offset >= 0) & (offset < col("rows")))
        .select(
            *(col("row").getField(name).alias(name) for name in data_cols),
            "shard",
            (col("first_slot") + offset).alias("slot"),
        )
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write Parquet partitioned by shard to a new ``path``. File names sort in slot order."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def build_hash_ring(
    num_shards: int, virtual_nodes: int
) -> tuple[Sequence[int], Sequence[int]]:
    """Return the sorted 64-bit positions of all virtual nodes and the shard that owns each."""

    def hash_node(shard: int, node: int) -> int:
        return int.from_bytes(
            hashlib.sha256(f"{shard}/{node}".encode()).digest()[:8], signed=True
        )

    nodes = [
        (hash_node(s, node), s)
        for s in range(num_shards)
        for node in range(virtual_nodes)
    ]
    ring_positions, node_shards = zip(*sorted(nodes), strict=True)
    return ring_positions, node_shards


def compute_shard_capacities(
    total_rows: int, num_shards: int, slack: float
) -> list[int]:
    """Return the maximum number of rows each shard may hold, given ``total_rows``."""
    if slack:
        return [math.ceil(total_rows * (1 + slack) / num_shards)] * num_shards
    return [
        total_rows // num_shards + (shard < total_rows % num_shards)
        for shard in range(num_shards)
    ]


def _build_ring_entries(
    df: DataFrame, key: str, ring_positions: Sequence[int], lanes: int
) -> DataFrame:
    """Return each distinct ``row`` with its ``copies``, cell and within-cell sort key, ``draw``."""
    total = col("total")
    batch_offset = col("done")
    batch_hash = xxhash64(to_json("row"), batch_offset)
    return (
        df.select(xxhash64(key).alias("position"), struct("*").alias("row"))
        .groupBy("position", "row")
        .agg(F.count("*").alias("total"))
        .withColumn(
            "done", explode(sequence(lit(0), total - 1, lit(_COPIES_PER_BATCH)))
        )
        .select(
            pmod(batch_hash, lit(lanes)).cast("int").alias("lane"),
            _next_node(col("position"), ring_positions).alias("arc"),
            batch_hash.alias("draw"),
            least(total - batch_offset, lit(_COPIES_PER_BATCH)).alias("copies"),
            "row",
        )
    )


def _next_node(position: Column, ring_positions: Sequence[int]) -> Column:
    """Binary search for the index of the first node at or clockwise of ``position``."""
    ring = constant_array(ring_positions, "long")
    steps = lit([1 << bit for bit in reversed(range(len(ring_positions).bit_length()))])
    insertion_index = aggregate(
        steps,
        lit(0),
        lambda acc, step: acc
        + when(get(ring, acc + step - 1) < position, step).otherwise(0),
    )
    return insertion_index % len(ring_positions)


def _allocate_cells(
    cell_counts: Iterable[tuple[int, int, int]],
    node_shards: Sequence[int],
    capacities: Sequence[int],
) -> Iterator[tuple[int, ...]]:
    """Allocate each cell's rows in order, overflowing clockwise when a shard is at capacity."""
    loads = [0] * len(capacities)
    for lane, arc, count in cell_counts:
        assigned, node = 0, arc
        while assigned < count:
            shard = node_shards[node % len(node_shards)]
            if num_rows := min(count - assigned, capacities[shard] - loads[shard]):
                yield lane, arc, assigned, num_rows, shard, loads[shard]
                assigned += num_rows
                loads[shard] += num_rows
            node += 1
