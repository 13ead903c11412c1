"""Connected components by alternating large-star and small-star steps.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of
iterations grows with the logarithm of a component's size rather than with its diameter, and
the number of edges never grows. Neighbourhoods are only aggregated to their minimum, so the
adjacency list of a node with millions of neighbours is never collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from shelfledger.operators.lookup import join_lookup, fits_broadcast
from shelfledger.sources.scratch import materialize, staging_folder


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its connected component.

    ``edges`` is a two-column DataFrame of undirected edges. Root nodes get no row of their own.
    """
    src_col, dst_col = edges.columns
    # Orient every edge from the larger node to the smaller one.
    edges = (
        edges.filter(col(src_col) != col(dst_col))
        .select(
            greatest(src_col, dst_col).alias("node"),
            least(src_col, dst_col).alias("root"),
        )
        .distinct()
    )
    with staging_folder(edges.sparkSession) as staging_dir:
        edges = materialize(edges, staging_dir)
        is_small = fits_broadcast(edges.union(edges))
        while not _is_forest_of_stars(edges):
            edges = materialize(
                _small_star(_large_star(edges, is_small), is_small), staging_dir
            )
        return materialize(edges)


def _large_star(edges: DataFrame, is_small: bool) -> DataFrame:
    """Redirect each edge to the smallest neighbour of its destination node."""
    min_roots = edges.groupBy(col("node").alias("root")).agg(
        F.min(edges["root"]).alias("lowest")
    )
    return join_lookup(
        edges, min_roots, "root", "left", spread_by=["node"], small=is_small
    ).select("node", coalesce("lowest", "root").alias("root"))


def _small_star(edges: DataFrame, is_small: bool) -> DataFrame:
    """Connect each node and all its smaller neighbours to the smallest of those neighbours."""
    min_roots = edges.groupBy("node").agg(F.min("root").alias("lowest"))
    is_min_root = col("root") == col("lowest")
    return (
        join_lookup(edges, min_roots, "node", spread_by=["root"], small=is_small)
        .select(
            when(is_min_root, col("node")).otherwise(col("root")).alias("node"),
            col("lowest").alias("root"),
        )
        .distinct()
    )


def _is_forest_of_stars(edges: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has degree one."""
    nodes = edges.select(posexplode(array("root", "node")).alias("is_tail", "end"))
    degrees = nodes.groupBy("end").agg(
        F.max("is_tail").alias("is_tail"), count("*").alias("edges")
    )
    return degrees.filter((col("is_tail") == 1) & (col("edges") > 1)).isEmpty()
