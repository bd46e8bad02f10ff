"""A vantage-point tree over 64-bit fingerprints, using Hamming distance.

Each node splits its points by their Hamming distance from a vantage point. By the triangle
inequality, a query ``g`` bits from a node's boundary is at least ``g`` bits from every point on the
other side. A branch is pruned once that lower bound exceeds the maximum search distance.

Distances over all 64 bits concentrate around 32, so more than half of all queries would lie within
3 bits of any given boundary. Each node therefore measures distance within a single byte. Lower
bounds from different bytes are additive, so a query with a maximum distance of 3 crosses boundaries
in at most three bytes, regardless of tree depth.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

_FINGERPRINT_BYTES = 8
_SPLIT_CANDIDATES = 8
# Approximate fraction of a query's work that remains after it spends one bit of its distance budget.
_WORK_PER_BIT = 0.3

_BYTE_VALUES = np.arange(256, dtype=np.uint8)
_HAMMING_DISTANCES = np.bitwise_count(_BYTE_VALUES[:, None] ^ _BYTE_VALUES).astype(
    np.int8
)


class _Branch(NamedTuple):
    """One side of a split. ``node`` is None for a leaf.

    ``costs`` holds, for each byte value, the distance budget a query spends to enter the branch.
    """

    costs: np.ndarray
    first_leaf: int
    node: _Split | None


class _Split(NamedTuple):
    byte: int
    branches: tuple[_Branch, ...]


class VantageTree:
    """Partitions distinct points into ``leaves``, each holding at most ``leaf_size`` point indices.

    The leaf regions partition the whole fingerprint space. If the points are ``confined`` to part
    of that space, as in a shard, the lower bound on each query's distance to that part is deducted
    from its distance budget up front.
    """

    def __init__(
        self, points: np.ndarray, leaf_size: int, *, confined: bool = False
    ) -> None:
        self._points = points
        self._leaf_size = leaf_size
        self._entry_bounds = np.zeros((_FINGERPRINT_BYTES, 256), np.int8)
        if confined:
            for byte, values in enumerate(_to_byte_matrix(points).T):
                self._entry_bounds[byte] = _HAMMING_DISTANCES[np.unique(values)].min(
                    axis=0
                )
        self.leaves: list[np.ndarray] = []
        self._root = self._grown(np.arange(len(points)), self._entry_bounds)

    def homes(self, queries: np.ndarray) -> np.ndarray:
        """Return the index of the leaf whose region contains each query."""
        leaf_indices = np.zeros(len(queries), np.int64)
        for leaf, query_indices in self.visits(queries, 0):
            leaf_indices[query_indices] = leaf
        return leaf_indices

    def visits(
        self,
        queries: np.ndarray,
        max_distance: int,
        last_leaves: np.ndarray | None = None,
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each leaf with the indices of queries possibly within ``max_distance`` of its region.

        ``last_leaves`` gives the highest leaf index each query may visit. Pass the result of
        ``homes`` to compare each pair of nearby points in one leaf instead of two.
        """
        query_bytes = np.ascontiguousarray(_to_byte_matrix(queries).T)
        budget = min(max_distance, 8 * _FINGERPRINT_BYTES) - sum(
            map(np.take, self._entry_bounds, query_bytes)
        )
        stack = [(self._root, 0, np.flatnonzero(budget >= 0), budget[budget >= 0])]
        while stack:
            node, first_leaf, active, budget = stack.pop()
            if not len(active):
                continue
            if node is None:
                yield first_leaf, active
                continue
            byte_values = query_bytes[node.byte].take(active)
            for branch in node.branches:
                remaining = budget - branch.costs.take(byte_values)
                should_visit = remaining >= 0
                if last_leaves is not None and branch.first_leaf > first_leaf:
                    should_visit &= last_leaves.take(active) >= branch.first_leaf
                selected = np.flatnonzero(should_visit)
                stack.append(
                    (
                        branch.node,
                        branch.first_leaf,
                        active[selected],
                        remaining[selected],
                    )
                )

    def matches(
        self,
        queries: np.ndarray,
        max_distance: int,
        last_leaves: np.ndarray | None = None,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (query indices, point indices) for pairs within ``max_distance``."""
        for leaf, query_indices in self.visits(queries, max_distance, last_leaves):
            point_indices = self.leaves[leaf]
            points = self._points[point_indices]
            for start in range(0, len(query_indices), self._leaf_size):
                batch = query_indices[start : start + self._leaf_size]
                hits = np.flatnonzero(
                    np.bitwise_count(queries[batch, None] ^ points) <= max_distance
                )
                if len(hits):
                    yield batch[hits // len(point_indices)], point_indices[
                        hits % len(point_indices)
                    ]

    def _grown(self, point_indices: np.ndarray, bounds: np.ndarray) -> _Split | None:
        """Recursively build the subtree for ``point_indices``, returning None for a leaf.

        ``bounds`` holds the lower bound on the distance to their region, by byte position and value.
        """
        if len(point_indices) <= self._leaf_size:
            self.leaves.append(point_indices)
            return None
        point_bytes = _to_byte_matrix(self._points[point_indices])
        byte, vantage, radius = _find_best_split(point_bytes, bounds)
        branches = []
        for split_bounds in _distance_lower_bounds(_HAMMING_DISTANCES[vantage], radius):
            child_bounds = bounds.copy()
            child_bounds[byte] = np.maximum(bounds[byte], split_bounds)
            first_leaf = len(self.leaves)
            child_indices = point_indices[split_bounds[point_bytes[:, byte]] == 0]
            costs = child_bounds[byte] - bounds[byte]
            branches.append(
                _Branch(costs, first_leaf, self._grown(child_indices, child_bounds))
            )
        return _Split(byte, tuple(branches))


def _to_byte_matrix(points: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(points).view(np.uint8).reshape(-1, _FINGERPRINT_BYTES)


def _distance_lower_bounds(
    distances: np.ndarray, radius: np.ndarray | int
) -> tuple[np.ndarray, np.ndarray]:
    """Return triangle-inequality lower bounds on the distance to a ball's inside and outside."""
    return np.maximum(distances - radius, 0), np.maximum(radius + 1 - distances, 0)


def _find_best_split(
    point_bytes: np.ndarray, bounds: np.ndarray
) -> tuple[int, int, int]:
    """Return the sampled (byte, vantage point, median radius) with the lowest estimated query cost."""
    frequencies = np.array(
        [np.bincount(column, minlength=256) for column in point_bytes.T]
    ) / len(point_bytes)
    vantages = point_bytes[:: max(1, len(point_bytes) // _SPLIT_CANDIDATES)]
    distances = _HAMMING_DISTANCES[vantages]
    fraction_within = np.array(
        [(frequencies * (distances <= radius)).sum(axis=2) for radius in range(8)]
    )
    radii = np.abs(fraction_within - 0.5).argmin(axis=0)
    discounts = _WORK_PER_BIT ** np.arange(9)
    query_cost = sum(
        (frequencies * (split_bounds == 0)).sum(axis=2)
        * discounts[np.maximum(bounds, split_bounds)].sum(axis=2)
        for split_bounds in _distance_lower_bounds(distances, radii[..., None])
    ) / discounts[bounds].sum(axis=1)
    candidate, byte = np.unravel_index(query_cost.argmin(), query_cost.shape)
    return int(byte), int(vantages[candidate, byte]), int(radii[candidate, byte])
