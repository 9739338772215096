"""Task-local and distributed connected components algorithms."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, greatest, least

from tillscope.operators.joins import lookup_join
from tillscope.support.workspace import Scratch, materialize


class UnionFind:
    """Union-find over nodes 0 to `size - 1`. Tasks use it to emit only one edge per node."""

    def __init__(self, size: int):
        self.roots = np.arange(size)

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        """Merge the sets of `left[i]` and `right[i]`, rooting each set at its smallest node."""
        while (disjoint := self.roots[left] != self.roots[right]).any():
            left = self.roots[left[disjoint]]
            right = self.roots[right[disjoint]]
            np.minimum.at(self.roots, np.maximum(left, right), np.minimum(left, right))
            while ((grandparents := self.roots[self.roots]) != self.roots).any():
                self.roots = grandparents


def connected_components(links: DataFrame, scratch: Scratch) -> DataFrame:
    """Given edges from `node` to a smaller `root`, map each `node` to its component's minimum.

    Each iteration uses pointer jumping: a node points to its smallest neighbour's smallest
    neighbour and transfers its other edges to its smallest neighbour. Path lengths halve, so the
    iteration count is logarithmic in component size. No step collects a node's adjacency list, and
    each iteration is materialized to truncate its lineage.
    """
    edges = scratch.keep(links.select("node", "root").filter("node != root").distinct())
    while True:
        parents = scratch.keep(edges.groupBy("node").agg(F.min("root").alias("own")))
        root_parents = parents.select(
            col("node").alias("root"), col("own").alias("above")
        )
        joined = lookup_join(edges, root_parents, "root", "left")
        joined = scratch.keep(lookup_join(joined, parents, "node", "inner"))
        if joined.filter("root != own OR above IS NOT NULL").isEmpty():
            return edges
        endpoints = expr("IF(root = own, node, own)"), coalesce("above", "root")
        next_edges = joined.select(
            greatest(*endpoints).alias("node"), least(*endpoints).alias("root")
        )
        edges = scratch.keep(next_edges.filter("node != root").distinct())


def with_component_ids(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Add `component_id`, the minimum `first_id` in each node's connected component."""
    with Scratch() as scratch:
        roots = connected_components(links, scratch)
        node_roots = lookup_join(nodes, roots, "node", "left")
        node_roots = scratch.keep(
            node_roots.withColumn("root", coalesce("root", "node"))
        )
        min_ids = scratch.keep(
            node_roots.groupBy("root").agg(F.min("first_id").alias("component_id"))
        )
        return materialize(
            lookup_join(node_roots, min_ids, "root", "inner").drop("root")
        )
