"""Connected components by alternating large-star and small-star steps (Kiveris et al., SoCC 2014)."""

from __future__ import annotations

from collections.abc import Callable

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
)

from ratehouse.operators.lookups import MAX_BROADCAST_BYTES, choose_join_strategy
from ratehouse.sources.scratch import materialize


def find_component_roots(
    input_edges: DataFrame, max_broadcast_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Return (node, root) for every non-root node, where the root is the smallest node in its component.

    `input_edges` must have two columns. The iteration count is logarithmic in the length of the longest path, and each
    iteration is materialised to shared storage. Edges of high-degree nodes are aggregated map-side or salted.
    """
    src, dst = input_edges.columns
    edges = input_edges.select(
        greatest(src, dst).alias("node"), least(src, dst).alias("root")
    )
    edges = materialize(edges.filter("node <> root").distinct())
    # Choose the strategy once: the edge set never grows, and the lookup tables are never larger than it.
    join_fn = choose_join_strategy(edges, max_broadcast_bytes)
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges, join_fn), join_fn))
    return edges


def _large_star(edges: DataFrame, join_fn: Callable[..., DataFrame]) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = edges.groupBy(col("node").alias("root")).agg(
        F.min("root").alias("lowest")
    )
    return join_fn(edges, min_neighbours, ["root"], "node").select(
        "node", coalesce("lowest", "root").alias("root")
    )


def _small_star(edges: DataFrame, join_fn: Callable[..., DataFrame]) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("lowest"))
    neighbour_edges = (
        join_fn(edges, min_neighbours, ["node"], "root", "inner")
        .filter("root <> lowest")
        .select("root", "lowest")
    )
    return min_neighbours.union(neighbour_edges).toDF("node", "root").distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that every node has at most one root and that no root has a root of its own."""
    endpoints = edges.select(posexplode(array("root", "node")).alias("points", "id"))
    node_stats = endpoints.groupBy("id").agg(
        F.max("points").alias("points"), count("*").alias("edges")
    )
    return node_stats.filter("points = 1 AND edges > 1").count() == 0
