"""A balanced kd-tree for incremental nearest-neighbour search."""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np


def squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", vectors, vectors)


class KdTree:
    """A kd-tree that splits node ``n`` at the median of its widest dimension into ``2n + 1`` and ``2n + 2``."""

    def __init__(self, points: np.ndarray, leaf_size: int = 128) -> None:
        self._points = points
        self._first_leaf = (1 << ((len(points) - 1) // leaf_size).bit_length()) - 1
        nodes = [np.arange(len(points))]
        for node in range(self._first_leaf):
            indices, mid = nodes[node], len(nodes[node]) // 2
            split_dim = np.ptp(points[indices], axis=0).argmax()
            nodes += np.split(
                indices[np.argpartition(points[indices, split_dim], mid)], [mid]
            )
        self._leaves = nodes[self._first_leaf :]
        self._low = np.array([points[indices].min(axis=0) for indices in nodes])
        self._high = np.array([points[indices].max(axis=0) for indices in nodes])

    def nearest_first(
        self, query: np.ndarray, batch_size: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the row indices and squared distances of all points in batches, nearest first.

        Batches start at ``batch_size`` and double each time. A node is expanded only when its bounding box
        may contain a point of the next batch.
        """
        box_distances = squared_norms(
            query - query.clip(self._low, self._high)
        ).tolist()
        heap = [(box_distances[0], 0)]
        indices = np.empty(0, dtype=np.int64)
        distances = np.empty(0)
        while heap or len(indices):
            while heap and (
                len(indices) < batch_size or heap[0][0] < distances[batch_size - 1]
            ):
                new_indices = self._open_leaves(
                    heap,
                    box_distances,
                    distances[batch_size - 1] if len(indices) >= batch_size else 0.0,
                )
                indices = np.concatenate([indices, new_indices])
                distances = np.concatenate(
                    [distances, squared_norms(self._points[new_indices] - query)]
                )
                order = distances.argsort()
                indices = indices[order]
                distances = distances[order]
            yield indices[:batch_size], distances[:batch_size]
            indices = indices[batch_size:]
            distances = distances[batch_size:]
            batch_size = 2 * batch_size

    def _open_leaves(
        self,
        heap: list[tuple[float, int]],
        box_distances: list[float],
        max_distance: float,
    ) -> np.ndarray:
        """Pop the nearest unvisited leaf and any whose box is closer than ``max_distance``; return their row indices."""
        leaves = []
        while heap and (not leaves or heap[0][0] < max_distance):
            _, node = heappop(heap)
            if node >= self._first_leaf:
                leaves.append(self._leaves[node - self._first_leaf])
            else:
                for child in (2 * node + 1, 2 * node + 2):
                    heappush(heap, (box_distances[child], child))
        return np.concatenate(leaves)
