"""A balanced k-d tree for batched nearest-neighbour search over a bounded set of points."""

import numpy as np


class SplitTree:
    """A k-d tree that splits each node at the median of its widest axis.

    Splitting stops before a leaf would drop below `leaf_size` points. Points and queries are
    matrices with one row per vector. The tree is stored by level: the children of node n are nodes
    2n and 2n + 1 of the next level, and the last level holds the leaves.
    """

    def __init__(self, points: np.ndarray, leaf_size: int):
        count = len(points)
        depth = max(count // leaf_size, 1).bit_length() - 1
        self.leaf_count = 2**depth

        def node_offsets(level: int) -> np.ndarray:
            """Return the start offset in `order` of each node at `level`, plus the end offset."""
            return (np.arange(2**level + 1) * count) >> level

        order = np.arange(count)
        self._splits = []
        for level in range(depth):
            sorted_points = points[order]
            starts = node_offsets(level)[:-1]
            node = np.repeat(np.arange(2**level), np.diff(node_offsets(level)))
            widths = np.maximum.reduceat(sorted_points, starts) - np.minimum.reduceat(
                sorted_points, starts
            )
            axes = widths.argmax(axis=1)
            axis_values = sorted_points[np.arange(count), axes[node]]
            sort_idx = np.lexsort((axis_values, node))
            order = order[sort_idx]
            medians = axis_values[sort_idx][node_offsets(level + 1)[1::2]]
            self._splits.append((axes, medians))

        # Leaf sizes differ by at most one; pad the smaller leaves with a sentinel at infinity.
        starts = node_offsets(depth)[:-1, None]
        ends = node_offsets(depth)[1:, None]
        slots = starts + np.arange(max((ends - starts).max(), leaf_size))
        self._members = np.append(order, count)[np.where(slots < ends, slots, count)]
        self._points = np.vstack([points, np.full(points.shape[1], np.inf)])

    def leaf_of(self, queries: np.ndarray) -> np.ndarray:
        node = np.zeros(len(queries), dtype=np.int64)
        for axes, thresholds in self._splits:
            node = 2 * node + (
                queries[np.arange(len(queries)), axes[node]] >= thresholds[node]
            )
        return node

    def reach(self, queries: np.ndarray, count: int) -> np.ndarray:
        """Return a radius per query that contains at least `count` points, or all if fewer exist."""
        distances = self._distances(queries, self.leaf_of(queries))
        return np.partition(distances, count - 1, axis=1)[:, count - 1]

    def leaves_within(
        self, queries: np.ndarray, radii: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return query and leaf indices for every leaf cell that intersects a query's radius."""
        query_idx = np.arange(len(queries))
        # `offsets` holds the per-axis offset of each query from its current node's cell.
        node = np.zeros_like(query_idx)
        offsets = np.zeros_like(queries)
        for axes, thresholds in self._splits:
            split_offset = queries[query_idx, axes[node]] - thresholds[node]
            far_offsets = offsets.copy()
            far_offsets[np.arange(len(query_idx)), axes[node]] = split_offset
            crosses_split = np.linalg.norm(far_offsets, axis=1) <= radii[query_idx]
            near_child = 2 * node + (split_offset >= 0)
            far_child = 2 * node + (split_offset < 0)
            query_idx = np.concatenate([query_idx, query_idx[crosses_split]])
            node = np.concatenate([near_child, far_child[crosses_split]])
            offsets = np.concatenate([offsets, far_offsets[crosses_split]])
        return query_idx, node

    def nearest(
        self, queries: np.ndarray, radii: np.ndarray, count: int
    ) -> tuple[np.ndarray, ...]:
        """Find up to `count` nearest neighbours within each query's radius.

        Returns query indices, point indices and distances.
        """
        radii = np.minimum(radii, self.reach(queries, count))
        query_idx, leaf_idx = self.leaves_within(queries, radii)
        distances = self._distances(queries[query_idx], leaf_idx)
        pair_idx, slot = np.nonzero(
            np.isfinite(distances) & (distances <= radii[query_idx, None])
        )
        query_idx = query_idx[pair_idx]
        point_idx = self._members[leaf_idx[pair_idx], slot]
        candidate_distances = distances[pair_idx, slot]

        order = np.lexsort((point_idx, candidate_distances, query_idx))
        rank = np.arange(len(order)) - np.searchsorted(
            query_idx[order], query_idx[order]
        )
        top_k = order[rank < count]
        return query_idx[top_k], point_idx[top_k], candidate_distances[top_k]

    def _distances(self, queries: np.ndarray, leaves: np.ndarray) -> np.ndarray:
        """Return the Euclidean distance from each query to every point in its paired leaf."""
        return np.linalg.norm(
            self._points[self._members[leaves]] - queries[:, None], axis=2
        )
