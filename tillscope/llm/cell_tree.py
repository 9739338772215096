"""A k-d tree that partitions a low-dimensional space into equal-count cells for range joins."""

import math

import numpy as np


class CellTree:
    """A k-d tree where node n splits at `splits[n]` into 2n and 2n + 1, cycling axes by level."""

    def __init__(self, splits: np.ndarray):
        self.splits = splits

    @classmethod
    def fit(cls, points: np.ndarray, cells: float) -> "CellTree":
        """Split the points at their medians until there are at least `cells` cells."""
        tree = cls(
            np.zeros(
                2 ** math.ceil(math.log2(max(1, min(cells, len(points))))), np.float32
            )
        )
        nodes = np.ones(len(points), int)
        for axis in tree._axes(points):
            order = np.lexsort((points[:, axis], nodes))
            parents, starts, counts = np.unique(
                nodes[order], return_index=True, return_counts=True
            )
            tree.splits[parents] = points[order[starts + (counts - 1) // 2], axis]
            nodes = 2 * nodes + (points[:, axis] > tree.splits[nodes])
        return tree

    def home(self, points: np.ndarray) -> np.ndarray:
        """Return the ID of the cell containing each point."""
        nodes = np.ones(len(points), int)
        for axis in self._axes(points):
            nodes = 2 * nodes + (points[:, axis] > self.splits[nodes])
        return nodes - len(self.splits)

    def in_reach(
        self, points: np.ndarray, radius: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return point indices and cell IDs for every cell within `radius` of a point."""
        rows = np.arange(len(points))
        nodes = np.ones(len(points), int)
        squared_dists = np.zeros(points.shape, np.float32)
        for axis in self._axes(points):
            split_offsets = points[rows, axis] - self.splits[nodes]
            far_squared_dists = squared_dists.copy()
            far_squared_dists[:, axis] = split_offsets**2
            far_in_range = far_squared_dists.sum(axis=1) <= radius**2
            near_nodes = 2 * nodes + (split_offsets > 0)
            rows = np.append(rows, rows[far_in_range])
            nodes = np.append(near_nodes, near_nodes[far_in_range] ^ 1)
            squared_dists = np.vstack([squared_dists, far_squared_dists[far_in_range]])
        return rows, nodes - len(self.splits)

    def _axes(self, points: np.ndarray) -> list[int]:
        return [
            level % points.shape[1]
            for level in range(len(self.splits).bit_length() - 1)
        ]
