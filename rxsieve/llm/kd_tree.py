"""A balanced kd-tree with batched, incremental radius search."""

import numpy as np

from rxsieve.llm.arrays import concat_ranges


def squared_norms(vectors: np.ndarray) -> np.ndarray:
    """Return the squared Euclidean norm of each row."""
    return np.einsum("ij,ij->i", vectors, vectors)


class KdTree:
    """A kd-tree that splits at the median of the widest axis until nodes fit in ``leaf_size``.

    The root is node 1 and the children of node i are 2i and 2i + 1. Node i contains the points
    ``order[starts[i]:ends[i]]``, with a bounding box from ``lows[i]`` to ``highs[i]``.
    """

    def __init__(self, points: np.ndarray, leaf_size: int = 32):
        self.points = points
        self.order = np.arange(len(points))
        self.first_leaf = 1 << ((len(points) - 1) // leaf_size).bit_length()
        self.starts, self.ends = np.zeros((2, 2 * self.first_leaf), np.int64)
        self.lows, self.highs = np.zeros((2, 2 * self.first_leaf, points.shape[1]))
        self.ends[1] = len(points)
        for node in range(1, 2 * self.first_leaf):
            start, end = self.starts[node], self.ends[node]
            point_ids = self.order[start:end]
            node_points = points[point_ids]
            self.lows[node], self.highs[node] = node_points.min(
                axis=0
            ), node_points.max(axis=0)
            if node < self.first_leaf:
                split_axis = np.argmax(self.highs[node] - self.lows[node])
                mid = len(point_ids) // 2
                point_ids[:] = point_ids[
                    np.argpartition(node_points[:, split_axis], mid)
                ]
                self.starts[2 * node : 2 * node + 2] = start, start + mid
                self.ends[2 * node : 2 * node + 2] = start + mid, end


class _CandidateQueue:
    """Pending candidate nodes or points for each query, with their squared distances."""

    def __init__(self):
        self.parts = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]

    def add(
        self, query_ids: np.ndarray, candidates: np.ndarray, distances: np.ndarray
    ) -> None:
        self.parts.append((query_ids, candidates, distances))

    def take_within(self, radii: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        query_ids, candidates, distances = map(np.concatenate, zip(*self.parts))
        limits = radii.take(query_ids)
        in_range = np.flatnonzero(distances <= limits)
        deferred = np.flatnonzero(distances > limits)
        self.parts = [
            (
                query_ids.take(deferred),
                candidates.take(deferred),
                distances.take(deferred),
            )
        ]
        return query_ids.take(in_range), candidates.take(in_range)


class IncrementalSearch:
    """A best-first traversal of ``tree``, vectorized across all ``queries``."""

    def __init__(self, tree: KdTree, queries: np.ndarray):
        self._tree, self._queries = tree, queries
        self._nodes = _CandidateQueue()
        self._points = _CandidateQueue()
        self._meet_nodes(np.arange(len(queries)), np.ones(len(queries), np.int64))

    def widen(self, radii: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the (query, point) pairs within the squared ``radii`` not already returned.

        Nodes outside a query's radius are not expanded. A NaN radius ends that query's search.
        """
        tree = self._tree
        query_ids, nodes = self._nodes.take_within(radii)
        while len(nodes):
            is_internal = nodes < tree.first_leaf
            children = 2 * nodes[is_internal, None] + [0, 1]
            self._meet_nodes(np.repeat(query_ids[is_internal], 2), children.ravel())
            if not is_internal.all():
                self._open_leaves(query_ids[~is_internal], nodes[~is_internal])
            query_ids, nodes = self._nodes.take_within(radii)
        return self._points.take_within(radii)

    def nearest_unseen(self) -> np.ndarray:
        """Return each query's lower bound on squared distance to remaining points (inf if none)."""
        lower_bounds = np.full(len(self._queries), np.inf)
        for query_ids, _, distances in self._nodes.parts + self._points.parts:
            np.minimum.at(lower_bounds, query_ids, distances)
        return lower_bounds

    def _meet_nodes(self, query_ids: np.ndarray, nodes: np.ndarray) -> None:
        query_points = self._queries[query_ids]
        closest_in_box = np.clip(
            query_points, self._tree.lows[nodes], self._tree.highs[nodes]
        )
        self._nodes.add(query_ids, nodes, squared_norms(query_points - closest_in_box))

    def _open_leaves(self, query_ids: np.ndarray, leaves: np.ndarray) -> None:
        tree = self._tree
        sizes = tree.ends[leaves] - tree.starts[leaves]
        point_ids = tree.order[concat_ranges(tree.starts[leaves], sizes)]
        differences = tree.points.take(point_ids, axis=0)
        differences -= np.repeat(self._queries[query_ids], sizes, axis=0)
        self._points.add(
            np.repeat(query_ids, sizes), point_ids, squared_norms(differences)
        )
