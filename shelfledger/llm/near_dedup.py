"""Group near-duplicate documents using MinHash locality-sensitive hashing (LSH).

Each distinct text is sketched and assigned to one bucket per band. Instead of generating all pairs,
a bucket emits an edge from each member to its smallest one, so a text emits at most one edge per
band. Edges that share a centre form a star, which ``stars`` verifies against the full shingle sets.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    asc_nulls_last,
    col,
    count,
    explode,
    inline,
    isnull,
    length,
    sha2,
    struct,
    unhex,
    when,
    xxhash64,
)

from shelfledger.llm import columns, minhash
from shelfledger.llm.minhash import SimilarityConfig
from shelfledger.llm.stars import BlockSize, connect_stars, with_roots
from shelfledger.operators.lookup import join_lookup
from shelfledger.operators.ranking import top_one_by
from shelfledger.sources.scratch import materialize, staging_folder


def group_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_size: BlockSize = BlockSize(),
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row of ``docs``.

    Text is split on ASCII whitespace, with A-Z lowercased. ``component_id`` is the smallest id in
    the connected component, and ``kept`` is true when it equals the row's id. Null or blank texts
    never match. Rows that share an id are evaluated on their own texts, and identical rows get
    identical results. ``component_id`` is null only if the component has no non-null id.
    """
    sketches, components = _find_connected_components(docs, similarity, block_size)
    component_id = col("component_id")
    return join_lookup(
        sketches, components, "node", spread_by=["doc_id"], small=False
    ).select(
        "doc_id",
        "n_shingles",
        component_id,
        col("doc_id").eqNullSafe(component_id).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_size: BlockSize = BlockSize(),
) -> DataFrame:
    """Deduplicate ``docs`` to exactly one unchanged row per ``group_near_duplicates`` group.

    The row with the smallest id is kept, with ties broken by row hash.
    """
    _, components = _find_connected_components(docs, similarity, block_size)
    packed = docs.select(_node_key().alias("node"), "doc_id", struct("*").alias("row"))
    order_by = [asc_nulls_last("doc_id"), xxhash64(col("row").cast("string"))]
    representatives = components.filter("represents").select("node")
    return (
        top_one_by(packed, ["node"], order_by)
        .join(representatives, "node")
        .select("row.*")
    )


def _find_connected_components(
    docs: DataFrame, similarity: SimilarityConfig, block_size: BlockSize
) -> tuple[DataFrame, ...]:
    """Return each row's sketch, and each node's ``component_id`` and ``represents`` flag."""
    sketches = materialize(_compute_sketches(docs, similarity))
    with staging_folder(docs.sparkSession) as staging_dir:
        edges = materialize(_build_candidate_edges(sketches, staging_dir), staging_dir)
        texts = materialize(_get_member_texts(edges, docs), staging_dir)
        roots = connect_stars(edges, texts, similarity, block_size, staging_dir)
    return sketches, _assign_component_ids(sketches, roots)


def _node_key() -> Column:
    """Build the node key: identical texts share one, but null or blank texts are keyed by id."""
    has_word = columns.null_to_empty("text").rlike(columns.WHITESPACE_TOKEN_PATTERN)
    # Id keys and text keys have different lengths, so they cannot collide.
    id_key = unhex(sha2(columns.null_to_empty(col("doc_id").cast("string")), 256))
    return when(has_word, columns.text_key("text")).otherwise(id_key)


def _compute_sketches(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    shingle_words = similarity.shingle_words
    band_rows = similarity.band_rows

    @arrow_udf("struct<n_shingles:long,buckets:array<long>>")
    def sketch(texts: pa.Array) -> pa.Array:
        probes = minhash.probe_orders()
        shingle_counts = []
        buckets = []
        for text in texts:
            shingles = minhash.hash_shingles(text.as_py(), shingle_words)
            shingle_counts.append(len(shingles))
            min_hashes = minhash.signature(shingles, probes) if len(shingles) else None
            buckets.append(
                None
                if min_hashes is None
                else minhash.band_buckets(min_hashes, band_rows)
            )
        fields = pa.array(shingle_counts, pa.int64()), pa.array(
            buckets, pa.list_(pa.int64())
        )
        return pa.StructArray.from_arrays(fields, ["n_shingles", "buckets"])

    content = columns.null_to_empty("text").cast("binary")
    return docs.select(
        "doc_id",
        _node_key().alias("node"),
        length(content).alias("text_bytes"),
        inline(array(sketch(content))),
    )


def _build_candidate_edges(sketches: DataFrame, staging_dir: str) -> DataFrame:
    """Link each ``node`` to the smallest node (``star``) in each of its buckets, without self-loops."""
    nodes = sketches.dropDuplicates(["node"])
    entries = nodes.select(
        "node", "text_bytes", "n_shingles", explode("buckets").alias("bucket")
    )
    buckets = entries.groupBy("bucket").agg(
        F.min("node").alias("star"), count("*").alias("size")
    )
    centres = materialize(buckets.filter(col("size") > 1).drop("size"), staging_dir)
    return (
        join_lookup(entries, centres, "bucket", spread_by=["node"], small=False)
        .filter(col("node") != col("star"))
        .drop("bucket")
        .distinct()
    )


def _get_member_texts(edges: DataFrame, docs: DataFrame) -> DataFrame:
    candidate_nodes = edges.select(
        explode(array("star", "node")).alias("node")
    ).distinct()
    keyed_docs = docs.select(
        "doc_id", _node_key().alias("node"), col("text").cast("binary")
    )
    matched_docs = join_lookup(
        keyed_docs, candidate_nodes, "node", "semi", spread_by=["doc_id"]
    )
    return matched_docs.drop("doc_id").dropDuplicates(["node"])


def _assign_component_ids(sketches: DataFrame, roots: DataFrame) -> DataFrame:
    nodes = sketches.groupBy("node").agg(F.min("doc_id").alias("doc_id"))
    nodes = materialize(with_roots(nodes, roots))
    representative = F.min(struct(isnull("doc_id").alias("no_id"), "doc_id", "node"))
    representatives = nodes.groupBy("root").agg(representative.alias("first"))
    return join_lookup(
        nodes, representatives, "root", spread_by=["node"], small=False
    ).select(
        "node",
        col("first.doc_id").alias("component_id"),
        (col("first.node") == col("node")).alias("represents"),
    )
