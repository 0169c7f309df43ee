"""Cluster near-duplicates into connected components without enumerating all pairs."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelkin.operators.graph.components import find_connected_components
from reelkin.operators.joins import lookup_join
from reelkin.storage.scratch import materialize


class UnionFind:
    """Union-find over the rows of one tile. Reduces any number of edges to one per row."""

    def __init__(self, size: int) -> None:
        self.roots = np.arange(size)

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        """Merge the sets containing ``left[i]`` and ``right[i]`` for each ``i``."""
        while (is_disjoint := self.roots[left] != self.roots[right]).any():
            left = self.roots[left[is_disjoint]]
            right = self.roots[right[is_disjoint]]
            np.minimum.at(self.roots, np.maximum(left, right), np.minimum(left, right))
            while ((grandparents := self.roots[self.roots]) != self.roots).any():
                self.roots = grandparents

    def link_block(
        self, rows: np.ndarray, columns: np.ndarray, adjacency: np.ndarray
    ) -> None:
        """Add an adjacency matrix. Merging one edge per row first prunes dense clusters."""
        linked_rows = np.flatnonzero(adjacency.any(axis=1))
        self.link(rows[linked_rows], columns[adjacency.argmax(axis=1)[linked_rows]])
        row_idx, col_idx = np.nonzero(
            adjacency & (self.roots[rows, None] != self.roots[columns])
        )
        self.link(rows[row_idx], columns[col_idx])


def with_component_ids(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``component_id``, the minimum ``first_id`` in each node's connected component.

    ``nodes`` has a unique ``node`` and a ``first_id``. ``edges`` has ``node`` and ``other``.
    """
    canonical_edges = edges.select(
        F.least("node", "other").alias("vertex"),
        F.greatest("node", "other").alias("neighbor"),
    )
    roots = find_connected_components(canonical_edges.distinct()).select(
        F.col("vertex").alias("node"), F.col("component_id").alias("root")
    )
    joined = materialize(nodes.join(roots, "node", "left"))
    connected = joined.where(F.col("root").isNotNull())
    component_ids = connected.groupBy("root").agg(
        F.min("first_id").alias("component_id")
    )
    isolated = joined.where(F.col("root").isNull()).withColumn(
        "component_id", F.col("first_id")
    )
    return (
        lookup_join(connected, component_ids, "root").unionByName(isolated).drop("root")
    )
