"""Batched exact maximum inner product search using a ball tree (Ram and Gray, 2012)."""

from __future__ import annotations

import numpy as np

from paxledger.llm.records import LONG_MAX, LONG_MIN

_LEAF_SIZE = 256
# Pads each ball's radius by far more than any floating-point rounding error.
_TOLERANCE = 1e-9
_EXACT_DOUBLE_LIMIT = 2**52


class BallTreeNode:
    """A ball of integer points: a leaf, or two children (``halves``) split along the widest spread."""

    def __init__(
        self, ids: np.ndarray, points: np.ndarray, leaf_size: int = _LEAF_SIZE
    ) -> None:
        self.centre = points.mean(axis=0)
        offsets = points - self.centre
        distances = np.linalg.norm(offsets, axis=1)
        self.longest = np.linalg.norm(self.centre) + distances.max()
        self.radius = distances.max() + _TOLERANCE * self.longest
        self.halves: list[BallTreeNode] = []
        if len(ids) <= leaf_size:
            self.ids, self.points = ids, points
            return
        farthest = offsets[distances.argmax()]
        opposite = offsets[(offsets @ farthest).argmin()]
        for indices in np.array_split(np.argsort(offsets @ (farthest - opposite)), 2):
            self.halves.append(BallTreeNode(ids[indices], points[indices], leaf_size))


class TopKSearch:
    """Tracks the top ``k`` points for each query, ordered by descending score, then ascending id.

    Every slot is initialized to the query's threshold: the score and id of its kth best known match.
    """

    def __init__(
        self,
        queries: np.ndarray,
        k: int,
        threshold_scores: np.ndarray,
        threshold_ids: np.ndarray,
    ) -> None:
        self._queries = queries
        self._doubles = queries.astype(np.float64)
        self._norms = np.linalg.norm(self._doubles, axis=1)
        self._bar_scores = threshold_scores[:, None]
        self._bar_ids = threshold_ids[:, None]
        self._scores, self._ids = self._bar_scores.repeat(k, 1), self._bar_ids.repeat(
            k, 1
        )
        self.scored_pairs = 0

    def run(
        self, tree: BallTreeNode, query_ids: np.ndarray | None
    ) -> tuple[np.ndarray, ...]:
        """Return the query indices, ids and scores that beat the thresholds, excluding self-matches."""
        self._visit(tree, np.arange(len(self._queries)), query_ids)
        is_match = (self._scores != self._bar_scores) | (self._ids != self._bar_ids)
        return np.nonzero(is_match)[0], self._ids[is_match], self._scores[is_match]

    def _visit(
        self, node: BallTreeNode, active: np.ndarray, query_ids: np.ndarray | None
    ) -> None:
        if not len(active):
            return
        if not node.halves:
            self._scan(node, active, query_ids)
            return
        # The upper bound on any score in a ball is its centre's score plus its radius times the
        # query norm.
        queries = self._doubles[active]
        norms = self._norms[active]
        bounds = [
            queries @ child.centre + norms * child.radius for child in node.halves
        ]
        first_is_better = bounds[0] >= bounds[1]
        # Each query visits the child with the higher bound first, then the other unless it is pruned.
        for child_index, query_mask in (
            (0, first_is_better),
            (1, True),
            (0, ~first_is_better),
        ):
            can_improve = (
                np.maximum(bounds[child_index], LONG_MIN) >= self._scores[active, -1]
            )
            self._visit(
                node.halves[child_index], active[query_mask & can_improve], query_ids
            )

    def _scan(
        self, leaf: BallTreeNode, active: np.ndarray, query_ids: np.ndarray | None
    ) -> None:
        scores = self._products(leaf, active)
        self.scored_pairs += scores.size
        kth_scores = self._scores[active, -1:]
        kth_ids = self._ids[active, -1:]
        beats_kth = (scores > kth_scores) | (
            (scores == kth_scores) & (leaf.ids < kth_ids)
        )
        if query_ids is not None:
            beats_kth &= leaf.ids != query_ids[active, None]
        rows, columns = np.nonzero(beats_kth)
        updated_queries = active[beats_kth.any(axis=1)]
        k = self._scores.shape[1]
        query_indices = np.concatenate([updated_queries.repeat(k), active[rows]])
        scores = np.concatenate(
            [self._scores[updated_queries].ravel(), scores[rows, columns]]
        )
        ids = np.concatenate([self._ids[updated_queries].ravel(), leaf.ids[columns]])
        order = np.lexsort((ids, ~scores, query_indices))
        top_k = order[
            np.searchsorted(query_indices[order], updated_queries)[:, None]
            + np.arange(k)
        ]
        self._scores[updated_queries], self._ids[updated_queries] = (
            scores[top_k],
            ids[top_k],
        )

    def _products(self, leaf: BallTreeNode, active: np.ndarray) -> np.ndarray:
        """Compute exact inner products, using float64 where lossless and Python integers otherwise."""
        may_lose_precision = self._norms[active] * leaf.longest > _EXACT_DOUBLE_LIMIT
        products = self._doubles[active] @ leaf.points.T.astype(np.float64)
        products[may_lose_precision] = 0
        scores = products.astype(np.int64)
        if may_lose_precision.any():
            exact = self._queries[active[may_lose_precision]].astype(
                object
            ) @ leaf.points.T.astype(object)
            scores[may_lose_precision] = np.clip(exact, LONG_MIN, LONG_MAX)
        return scores
