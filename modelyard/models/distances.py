"""Pairwise distances over numeric and categorical features, computed in memory within a single task."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np

from modelyard.plans.passes import chunk_rows

METRICS = ("cosine", "euclidean")
# Maximum dimensions per categorical column in an index. Distance calculations still distinguish all levels.
AXES_PER_COLUMN = 32


@dataclass(frozen=True)
class Distance:
    """Cosine distance (1 for a zero vector) or squared Euclidean distance.

    Each vector ends with one level index per entry in ``n_levels``. The indices represent one-hot vectors that are
    never materialised: each categorical column on which two rows match contributes 1 to their dot product.
    """

    metric: str = "cosine"
    n_levels: Sequence[int] = ()

    def __post_init__(self) -> None:
        if self.metric not in METRICS:
            raise ValueError(f"metric must be one of {METRICS}, not {self.metric!r}")

    def between(self, queries: np.ndarray, points: np.ndarray) -> np.ndarray:
        (query_nums, query_levels), (point_nums, point_levels) = self._parts(
            queries
        ), self._parts(points)
        matches = np.zeros(
            (len(queries), len(points)) if self.n_levels else (), np.int16
        )
        for left, right in zip(query_levels, point_levels):
            matches += left[:, None] == right
        if self.metric == "euclidean":
            return squared_distances(query_nums, point_nums) + 2 * (
                len(self.n_levels) - matches
            )
        return 1 - (query_nums @ point_nums.T + matches) / np.outer(
            self._lengths(query_nums), self._lengths(point_nums)
        )

    def located(self, vectors: np.ndarray) -> np.ndarray:
        """Embed vectors in a space of bounded dimension where Euclidean distance increases with this distance."""
        numeric, levels = self._parts(vectors)
        axes = [np.arange(min(count, AXES_PER_COLUMN)) for count in self.n_levels]
        points = np.hstack(
            [
                numeric,
                *[
                    codes[:, None] % AXES_PER_COLUMN == axis
                    for codes, axis in zip(levels, axes)
                ],
            ]
        )
        return (
            points / self._lengths(numeric)[:, None]
            if self.metric == "cosine"
            else points
        )

    def _parts(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        numeric, levels = np.hsplit(vectors, [vectors.shape[1] - len(self.n_levels)])
        return numeric.astype(np.float64), levels.T.astype(np.int32, order="C")

    def _lengths(self, numeric: np.ndarray) -> np.ndarray:
        norms = np.sqrt(np.vecdot(numeric, numeric) + len(self.n_levels))
        return np.where(norms > 0, norms, 1.0)


def squared_distances(queries: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Return pairwise squared distances, centring on the first point to avoid precision loss from a large offset."""
    queries = queries - points[0]
    points = points - points[0]
    return np.maximum(
        np.vecdot(queries, queries)[:, None]
        + np.vecdot(points, points)
        - 2 * queries @ points.T,
        0,
    )


def smallest_k(values: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return up to ``k`` smallest values per row in ascending order, along with their indices."""
    k = min(k, values.shape[1])
    indices = (
        np.argpartition(values, k - 1, axis=1)[:, :k]
        if k > 1
        else values.argmin(axis=1)[:, None]
    )
    indices = np.take_along_axis(
        indices, np.take_along_axis(values, indices, axis=1).argsort(axis=1), axis=1
    )
    return np.take_along_axis(values, indices, axis=1), indices


def find_k_nearest(
    distance_fn: Callable, queries: np.ndarray, points: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distances and indices of each query's ``k`` nearest points, chunking queries to bound memory."""
    results = (
        smallest_k(distance_fn(chunk, points), k)
        for chunk in chunk_rows(queries, 16 * len(points))
    )
    return tuple(map(np.concatenate, zip(*results)))
