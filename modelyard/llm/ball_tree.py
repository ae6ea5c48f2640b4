"""Exact maximum inner product search in one shard, by branch and bound on a ball tree (Ram and Gray, 2012)."""

from __future__ import annotations

import heapq
from functools import cached_property
from itertools import count

import numpy as np

LEAF_SIZE = 128
LOWEST_SCORE, HIGHEST_SCORE = -(2**63), 2**63 - 1
# Products below this limit are exact in floating point.
EXACT_FLOAT_LIMIT = 2.0**52
# Relative padding for every bound, well above the floating-point rounding error.
BOUND_TOLERANCE = 1e-9


class BallTreeNode:
    """A sorted subset of matrix row indices and their bounding sphere. Nodes are split lazily during search."""

    def __init__(self, points: np.ndarray, rows: np.ndarray):
        self._points, self.rows = points, rows
        self.centre = points[rows].mean(axis=0)
        distances = np.linalg.norm(points[rows] - self.centre, axis=1)
        self._outermost = points[rows[distances.argmax()]]
        self.radius = distances.max() + BOUND_TOLERANCE * (
            distances.max() + np.linalg.norm(self.centre)
        )

    @cached_property
    def halves(self) -> list[BallTreeNode]:
        """The two child nodes, split at the median projection onto the line between two distant points."""
        node_points = self._points[self.rows]
        farthest = node_points[
            np.linalg.norm(node_points - self._outermost, axis=1).argmax()
        ]
        order = np.argsort(node_points @ (farthest - self._outermost), kind="stable")
        return [
            BallTreeNode(self._points, np.sort(child_rows))
            for child_rows in np.array_split(self.rows[order], 2)
        ]

    def upper_bounds(self, queries: np.ndarray, norms: np.ndarray) -> np.ndarray:
        return np.maximum(queries @ self.centre + norms * self.radius, LOWEST_SCORE)


def exact_inner_products(queries: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Compute exact pairwise inner products of two integer matrices, clipped to the int64 range."""
    left = queries.astype(float)
    right = points.astype(float)
    if (
        np.linalg.norm(left, axis=1).max() * np.linalg.norm(right, axis=1).max()
        < EXACT_FLOAT_LIMIT
    ):
        return (left @ right.T).astype(np.int64)
    return (
        (queries.astype(object) @ points.astype(object).T)
        .clip(LOWEST_SCORE, HIGHEST_SCORE)
        .astype(np.int64)
    )


class TopKSearch:
    """Batched top-k search over one ball tree. Points must be sorted by id, as ties are broken by lowest row index.

    ``min_scores`` holds a score per query that k results elsewhere already meet; lower-scoring candidates are pruned.
    """

    def __init__(
        self,
        points: np.ndarray,
        point_ids: np.ndarray,
        queries: np.ndarray,
        query_ids: np.ndarray,
        min_scores: np.ndarray,
        k: int,
    ):
        self._points = points
        self._point_ids = point_ids
        self._queries = queries
        self._query_ids = query_ids
        self._scores = np.repeat(min_scores[:, None], k, axis=1)
        self._rows = np.full(self._scores.shape, len(points))
        self.n_scored = 0

    def search(
        self, leaf_size: int = LEAF_SIZE
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return (query row, point row, score) for each query's top k, visiting the highest-bound nodes first."""
        queries = self._queries.astype(float)
        norms = np.linalg.norm(queries, axis=1)
        heap, tie_breaker = [], count()

        def push_node(node: BallTreeNode, query_rows: np.ndarray) -> None:
            bounds = node.upper_bounds(queries[query_rows], norms[query_rows])
            heapq.heappush(
                heap, (-bounds.max(), next(tie_breaker), node, query_rows, bounds)
            )

        push_node(
            BallTreeNode(self._points.astype(float), np.arange(len(self._points))),
            np.arange(len(queries)),
        )
        while heap:
            *_, node, query_rows, bounds = heapq.heappop(heap)
            query_rows = query_rows[bounds >= self._scores[query_rows, -1]]
            if len(query_rows) and len(node.rows) <= leaf_size:
                self._score(query_rows, node.rows)
            elif len(query_rows):
                for child in node.halves:
                    push_node(child, query_rows)
        found = self._rows < len(self._points)
        return np.nonzero(found)[0], self._rows[found], self._scores[found]

    def _score(self, query_rows: np.ndarray, point_rows: np.ndarray) -> None:
        scores = exact_inner_products(
            self._queries[query_rows], self._points[point_rows]
        )
        self.n_scored += scores.size
        can_improve = scores.max(axis=1) >= self._scores[query_rows, -1]
        query_rows = query_rows[can_improve]
        scores = scores[can_improve]
        is_self_match = self._query_ids[query_rows, None] == self._point_ids[point_rows]
        scores = np.hstack(
            [self._scores[query_rows], np.where(is_self_match, LOWEST_SCORE, scores)]
        )
        point_rows = np.hstack(
            [
                self._rows[query_rows],
                np.where(is_self_match, len(self._points), point_rows),
            ]
        )
        top_k_indices = np.lexsort((point_rows, ~scores))[:, : self._scores.shape[1]]
        self._scores[query_rows] = np.take_along_axis(scores, top_k_indices, 1)
        self._rows[query_rows] = np.take_along_axis(point_rows, top_k_indices, 1)
