"""Connected components for distributed and in-memory graphs."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemarket.sources.workspace import checkpoint


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest id in its component. ``edges`` has two id columns.

    Edges point from the larger id to the smaller. Each iteration applies pointer jumping to every node's minimum edge,
    which halves path lengths, and moves its other edges to its minimum neighbour. An iteration is one min aggregation
    and two joins between checkpoints, so adaptive query execution can split partitions skewed by high-degree nodes.
    """
    edges = _orient_edges(edges)
    while True:
        parents = checkpoint(
            edges.groupBy("node").agg(F.min("neighbour").alias("root"))
        )
        joined_edges = edges.join(parents, "node").join(
            parents.toDF("neighbour", "beyond"), "neighbour", "left"
        )
        joined_edges = checkpoint(joined_edges)
        if joined_edges.where("neighbour != root or beyond is not null").count() == 0:
            return parents
        edges = _orient_edges(
            joined_edges.selectExpr(
                "if(neighbour = root, node, root)", "coalesce(beyond, neighbour)"
            )
        )


def _orient_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.toDF("a", "b")
        .where("a != b")
        .selectExpr("greatest(a, b) as node", "least(a, b) as neighbour")
    )


def find_local_roots(num_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the smallest id in each node's component, for an in-memory graph with ids 0 to ``num_nodes - 1``."""
    roots = np.arange(num_nodes)
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, next_roots := roots[roots]):
            roots = next_roots
    return roots
