"""Test consistent-hash sharding for load balance, contiguous slots and limited reassignment."""

from bisect import bisect_left
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit, xxhash64

from shelfledger.llm.sharding import assign_shards, build_hash_ring, write_shards
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    create_docs_df,
    text,
    with_conflicting_columns,
)


def assert_shards_balanced_and_contiguous(rows, n_shards):
    slots = [
        sorted(row.slot for row in rows if row.shard == shard)
        for shard in range(n_shards)
    ]
    assert all(shard_slots == list(range(len(shard_slots))) for shard_slots in slots)
    assert sum(map(len, slots)) == len(rows)
    assert max(map(len, slots)) - min(map(len, slots)) <= 1


def test_assigns_unique_slots_with_edge_cases_and_skewed_keys(spark):
    docs = [(7, "same")] * 2501 + [(None, str(n)) for n in range(300)]
    docs += [(1, None), (2, ""), (3, text(0, 30_000))]
    docs_df = with_conflicting_columns(create_docs_df(spark, docs)).withColumn(
        "shard", lit("theirs")
    )
    rows = assign_shards(docs_df, "doc_id", 8).collect()
    assert Counter((row.doc_id, row.text) for row in rows) == Counter(docs)
    assert_conflicting_columns_preserved(rows)
    assert_shards_balanced_and_contiguous(rows, 8)


def test_hash_ring_lookup_skips_only_full_shards(spark):
    sharded_df = assign_shards(spark.range(2000), "id", 5, slack=0.02, virtual_nodes=4)
    assignments = sharded_df.select(xxhash64("id"), "shard").collect()
    loads, (node_hashes, owners) = Counter(
        shard for _, shard in assignments
    ), build_hash_ring(5, 4)
    assert max(loads.values()) == 408 > min(loads.values())
    for key_hash, shard in assignments:
        node = bisect_left(node_hashes, key_hash)
        while (owner := owners[node % len(owners)]) != shard:
            assert loads[owner] == 408
            node += 1


def test_assignment_ignores_partitioning_and_adding_shard_moves_few_rows(spark):
    def get_assignments(n_shards, n_partitions):
        rows = assign_shards(
            spark.range(0, 20_000, 1, n_partitions), "id", n_shards
        ).collect()
        assert_shards_balanced_and_contiguous(rows, n_shards)
        return sorted(rows)

    baseline = get_assignments(8, 1)
    resharded = get_assignments(9, 3)
    assert baseline == get_assignments(8, 5)
    n_moved = sum(a.shard != b.shard for a, b in zip(baseline, resharded, strict=True))
    assert n_moved < 0.2 * len(baseline)


def test_shards_are_written_in_slot_order(spark, tmp_path):
    write_shards(assign_shards(spark.range(100), "id", 2), str(tmp_path / "shards"))
    files = sorted((tmp_path / "shards" / "shard=1").glob("*.parquet"))
    assert [
        slot for f in files for slot in pq.read_table(f)["slot"].to_pylist()
    ] == list(range(50))


def test_handles_empty_input_and_rejects_zero_shards(spark):
    assert assign_shards(create_docs_df(spark, []), "doc_id", 8).isEmpty()
    with pytest.raises(ValueError, match="positive"):
        assign_shards(create_docs_df(spark, []), "doc_id", 0)
