"""Vectorized union-find for the edges within a single task."""

from __future__ import annotations

import numpy as np

from paxledger.session import register_pickle_by_value

register_pickle_by_value(__name__)


class DisjointSets:
    """Disjoint sets over ``range(size)``. The root of each set is its smallest member."""

    def __init__(self, size: int) -> None:
        self._parents = np.arange(size)

    def roots(self, members: np.ndarray) -> np.ndarray:
        parents = self._parents[members]
        while not np.array_equal(grandparents := self._parents[parents], parents):
            self._parents[members] = parents = grandparents
        return parents

    def unite(self, left: np.ndarray, right: np.ndarray) -> None:
        """Merge the sets of ``left[i]`` and ``right[i]``, for every ``i``."""
        while len(left):
            left, right = self.roots(left), self.roots(right)
            roots_differ = left != right
            left = left[roots_differ]
            right = right[roots_differ]
            np.minimum.at(
                self._parents, np.maximum(left, right), np.minimum(left, right)
            )

    def renew(self, num_retained: int, num_new: int) -> None:
        """Truncate to the first ``num_retained`` members and append ``num_new`` singleton sets."""
        self._parents = np.concatenate(
            [
                self._parents[:num_retained],
                np.arange(num_retained, num_retained + num_new),
            ]
        )
