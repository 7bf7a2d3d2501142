"""Group near duplicates into connected components without materializing every pair in a component."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.operators.graphs import find_component_roots
from wakeline.sources.scratch import ScratchSpace


class SpanningForest:
    """A union-find structure that reduces the edges found by one task to at most one edge per item."""

    def __init__(self, n_items: int) -> None:
        self._root = np.arange(n_items)

    def link(self, a: np.ndarray, b: np.ndarray) -> None:
        """Union each pair by attaching the larger root to the smaller, repeating until every pair shares a root."""
        root = self._root
        while (roots_differ := root[a] != root[b]).any():
            a, b = a[roots_differ], b[roots_differ]
            np.minimum.at(
                root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
            )
            while (root[root] != root).any():
                root = root[root]
        self._root = root

    @property
    def roots(self) -> np.ndarray:
        """The smallest item index in each item's connected component."""
        return self._root


def with_component_ids(
    nodes: DataFrame, edges: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Replace ``first`` in the distinct nodes (node, first, ...) with its minimum over each connected component.

    ``edges`` are undirected pairs (a, b). Only nodes with at least one edge are aggregated.
    """
    roots = find_component_roots(edges, scratch)
    component_ids = (
        nodes.join(roots, "node").groupBy("root").agg(F.min("first").alias("leader"))
    )
    labelled_nodes = nodes.join(
        roots.join(component_ids, "root").drop("root"), "node", "left"
    )
    return labelled_nodes.withColumn("first", F.coalesce("leader", "first")).drop(
        "leader"
    )
