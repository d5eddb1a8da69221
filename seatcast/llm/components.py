"""Connected components via alternating large-star/small-star steps (Kiveris et al., SoCC 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatcast.llm.shards import checkpoint_and_release


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    ``edges`` must have two columns. Each iteration roughly halves the longest path without
    increasing the edge count or collecting a node's adjacency list.
    """
    endpoint_cols = edges.columns
    oriented_edges = edges.select(
        F.greatest(*endpoint_cols).alias("node"), F.least(*endpoint_cols).alias("root")
    )
    current_edges = checkpoint_and_release(
        oriented_edges.filter("node != root").distinct()
    )
    while not _is_star_forest(current_edges):
        current_edges = checkpoint_and_release(
            _small_star_step(_large_star_step(current_edges))
        )
    return current_edges


def _large_star_step(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    joined = edges.join(
        _smallest_neighbours(edges).toDF("root", "smallest"), "root", "left"
    )
    return joined.select("node", F.coalesce("smallest", "root").alias("root"))


def _small_star_step(edges: DataFrame) -> DataFrame:
    """Connect each node and its other smaller neighbours to its smallest neighbour."""
    source_node = F.when(F.col("root") == F.col("smallest"), F.col("node")).otherwise(
        F.col("root")
    )
    joined = edges.join(_smallest_neighbours(edges), "node")
    return joined.select(
        source_node.alias("node"), F.col("smallest").alias("root")
    ).distinct()


def _smallest_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("smallest"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every non-root node has exactly one edge."""
    endpoints = edges.select(F.posexplode(F.array("node", "root")).alias("side", "end"))
    is_unconverged = (F.min("side") == 0) & (F.count("*") > 1)
    return (
        endpoints.groupBy("end")
        .agg(is_unconverged.alias("tangled"))
        .filter("tangled")
        .count()
        == 0
    )
