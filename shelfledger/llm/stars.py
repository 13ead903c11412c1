"""Verify star-shaped candidate edges against full shingle sets while preserving connectivity.

A star contains all members of every bucket its centre belongs to. Members are compared with the
centre, and those that do not match are still compared with each other. This runs in one task, which
emits only enough edges to span each component. Oversized stars need three more steps:

1. Split the star into blocks. Compare each block with the centre and the *hub*, the member with
   the fewest unique shingles, which is the original if the others are edited copies of it.
2. Prune members with too many unique shingles to match anything, such as pages that share only a
   template.
3. Compare the remaining members outside the star's largest component with every block.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    explode,
    first,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from shelfledger.llm import minhash
from shelfledger.llm.minhash import SimilarityConfig
from shelfledger.operators.components import find_connected_components
from shelfledger.operators.lookup import join_lookup
from shelfledger.sources.scratch import materialize


@dataclass(frozen=True)
class BlockSize:
    """Upper limits on the average block size. A task compares at most two blocks at a time."""

    texts: int = 250
    text_bytes: int = 8 * 1024 * 1024

    def count(self, texts: Column, text_bytes: Column) -> Column:
        return ceil(greatest(texts / self.texts, text_bytes / self.text_bytes))


def connect_stars(
    members: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    block: BlockSize,
    staging_dir: str,
) -> DataFrame:
    """Return the component ``root`` of each ``node`` connected to a smaller one by verified edges.

    Args:
        members: The candidate edges: ``star``, ``node``, and the node's ``text_bytes`` and
            ``n_shingles``.
        texts: The binary ``text`` of every ``node`` at either end of a candidate edge.
    """
    num_blocks = block.count(F.count("*"), F.sum("text_bytes")).alias("blocks")
    stars = materialize(members.groupBy("star").agg(num_blocks), staging_dir)
    leaves = join_lookup(members, stars, "star", spread_by=["node"], small=False)
    cells = leaves.select("star", _member_block_id(col("blocks")).alias("cell"), "node")
    cells = cells.union(_replicate_across_blocks(stars, "star"))

    def compute_components(cells: DataFrame) -> DataFrame:
        singletons = cells.withColumn("root", col("node"))
        return find_connected_components(_links(singletons, texts, similarity))

    is_large = col("blocks") > 1
    if stars.filter(is_large).isEmpty():
        return compute_components(cells)

    large_star_members = join_lookup(
        members, stars.filter(is_large), "star", spread_by=["node"]
    )
    large_star_members = materialize(
        _with_unique_shingle_count(large_star_members, texts, similarity), staging_dir
    )
    star_stats = large_star_members.groupBy("star", "blocks").agg(
        F.min(struct("own_shingles", "n_shingles", "node")).node.alias("hub"),
        F.min("n_shingles").alias("fewest_shingles"),
    )
    roots = compute_components(cells.union(_replicate_across_blocks(star_stats, "hub")))

    candidates = join_lookup(
        large_star_members, star_stats.drop("blocks"), "star", spread_by=["node"]
    )
    clustered = materialize(
        with_roots(candidates.filter(_can_meet_threshold(similarity)), roots),
        staging_dir,
    )
    block_pairs = _build_cross_group_block_pairs(clustered, block, staging_dir)
    return find_connected_components(
        roots.union(_links(block_pairs, texts, similarity))
    )


def with_roots(rows: DataFrame, roots: DataFrame) -> DataFrame:
    """Add the component ``root`` of each row's ``node``, defaulting to the node itself."""
    return rows.join(roots, "node", "left").withColumn("root", coalesce("root", "node"))


def _member_block_id(num_blocks: Column) -> Column:
    return pmod(xxhash64("star", "node"), num_blocks)


def _replicate_across_blocks(stars: DataFrame, node_col: str) -> DataFrame:
    return stars.select("star", explode(sequence(lit(0), col("blocks") - 1)), node_col)


def _with_unique_shingle_count(
    members: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Add ``own_shingles``, the number of a member's shingles found in no other of ``members``."""

    @arrow_udf("array<long>")
    def shingles(batch: pa.Array) -> pa.Array:
        shingle_sets = (
            minhash.hash_shingles(text.as_py(), similarity.shingle_words)
            for text in batch
        )
        return pa.array(
            [hashes.view(np.int64) for hashes in shingle_sets], pa.list_(pa.int64())
        )

    unique_counts = (
        join_lookup(texts, members.select("node"), "node", "semi", spread_by=["node"])
        .select("node", explode(shingles("text")).alias("shingle"))
        .groupBy("shingle")
        .agg(F.count("*").alias("holders"), first("node").alias("node"))
        .filter(col("holders") == 1)
        .groupBy("node")
        .agg(F.count("*").alias("own_shingles"))
    )
    return members.join(unique_counts, "node", "left").fillna(0, ["own_shingles"])


def _can_meet_threshold(similarity: SimilarityConfig) -> Column:
    """Check whether a member would match if the star's smallest set had all its shared shingles."""
    size = col("n_shingles")
    min_size = col("fewest_shingles")
    shared = size - col("own_shingles")
    return 100 * shared >= similarity.percent * (
        size + greatest(min_size - shared, lit(0))
    )


def _build_cross_group_block_pairs(
    members: DataFrame, block: BlockSize, staging_dir: str
) -> DataFrame:
    """Pair each block outside a star's largest component with every block of that star.

    The outside blocks are numbered first, and each ``cell`` encodes a pair of block ids.
    """
    component_sizes = members.groupBy("star", "root").agg(
        F.count("*").alias("texts"), F.sum("text_bytes").alias("text_bytes")
    )
    largest = F.max(struct("texts", "text_bytes", "root"))
    outside_totals = (F.sum(name) - largest[name] for name in ("texts", "text_bytes"))
    layout = component_sizes.groupBy("star").agg(
        largest.root.alias("main_root"),
        block.count(largest.texts, largest.text_bytes).alias("inside"),
        block.count(*outside_totals).alias("outside"),
    )
    num_inside, num_outside, own_block, other_block = map(
        col, ("inside", "outside", "own", "other")
    )
    is_inside = col("root") == col("main_root")
    block_id = when(is_inside, num_outside + _member_block_id(num_inside)).otherwise(
        _member_block_id(num_outside)
    )
    return (
        join_lookup(
            members,
            materialize(layout.filter(num_outside > 0), staging_dir),
            "star",
            spread_by=["node"],
        )
        .withColumn("own", block_id)
        .withColumn(
            "partners", when(is_inside, num_outside).otherwise(num_outside + num_inside)
        )
        .withColumn("other", explode(sequence(lit(0), col("partners") - 1)))
        .withColumn(
            "cell",
            greatest(own_block, other_block) * num_outside
            + least(own_block, other_block),
        )
        .select("star", "cell", "node", "root")
    )


def _links(
    cells: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Given cells (star, cell, node, root), return spanning edges between roots of similar texts."""

    def find_spanning_edges(cell: pa.Table) -> pa.Table:
        cell = cell.sort_by("node")
        shingle_sets = [
            minhash.hash_shingles(text.as_py(), similarity.shingle_words)
            for text in cell["text"]
        ]
        roots = cell["root"].combine_chunks().dictionary_encode()
        old_labels = roots.indices.to_numpy()
        new_labels = minhash.merge_similar(shingle_sets, old_labels, similarity.percent)
        endpoints = np.unique(
            np.stack([old_labels, new_labels])[:, old_labels != new_labels], axis=1
        )
        return pa.table(
            [roots.dictionary.take(indices) for indices in endpoints], ["node", "root"]
        )

    cells_with_text = join_lookup(
        cells, texts, "node", spread_by=["star", "cell"], small=False
    )
    return cells_with_text.groupBy("star", "cell").applyInArrow(
        find_spanning_edges, "node binary, root binary"
    )
