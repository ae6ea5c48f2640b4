"""Single-pass means and covariances, the sufficient statistics for least squares and PCA."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from modelyard.models.base import NoRowsError
from modelyard.plans.passes import aggregate_batches, lists_to_matrix, chunk_rows
from modelyard.plans.sizing import TooLargeError

# A covariance matrix of this width takes 128 MB.
MAX_WIDTH = 4096
# Directions with less variance than this, relative to the largest, are treated as exact collinearity.
COLLINEARITY_TOLERANCE = 1e-12


def solve_symmetric(matrix: np.ndarray, rhs: np.ndarray) -> np.ndarray:
    """Solve a possibly singular positive semi-definite system, using diagonal scaling to be scale-invariant."""
    scale = np.sqrt(np.diag(matrix))
    scale[scale == 0] = 1
    return (
        np.linalg.lstsq(
            matrix / np.outer(scale, scale), rhs / scale, rcond=COLLINEARITY_TOLERANCE
        )[0]
        / scale
    )


@dataclass(frozen=True)
class Moments:
    n_rows: int
    mean: np.ndarray
    covariance: np.ndarray

    @classmethod
    def of(
        cls,
        df: DataFrame,
        values: Column,
        width: int,
        expand: Callable[[np.ndarray], np.ndarray] | None = None,
    ) -> Moments:
        """Compute the population moments of an array column, after applying ``expand`` if given.

        Rows with missing or non-finite values are dropped.
        """
        if width > MAX_WIDTH:
            raise TooLargeError(
                f"a covariance matrix of {width:,} columns exceeds the limit of {MAX_WIDTH:,}"
            )

        def summarize(batch: pa.RecordBatch) -> Moments:
            rows = lists_to_matrix(batch[0]).astype(np.float64)
            rows = rows[np.isfinite(rows).all(axis=1)]
            chunks = (
                expand(chunk) if expand else chunk for chunk in chunk_rows(rows, width)
            )
            return reduce(cls.merge, map(cls.of_matrix, chunks))

        moments = aggregate_batches(
            df.select(values.alias("values")),
            summarize,
            cls.merge,
            summary_bytes=8 * width**2,
        )
        if moments is None or moments.n_rows == 0:
            raise NoRowsError("no complete rows")
        return moments

    @classmethod
    def of_matrix(cls, rows: np.ndarray) -> Moments:
        if not len(rows):
            return cls(
                0, np.zeros(rows.shape[1]), np.zeros((rows.shape[1], rows.shape[1]))
            )
        # Subtracting the first row keeps a constant column's variance at exactly 0.
        shifted = rows - rows[0]
        mean = shifted.mean(axis=0)
        shifted -= mean
        return cls(len(rows), rows[0] + mean, shifted.T @ shifted / len(rows))

    def merge(self, other: Moments) -> Moments:
        """Merge using the pairwise update of Chan, Golub and LeVeque, which is numerically stable for large means."""
        n_rows = self.n_rows + other.n_rows
        weight = other.n_rows / max(n_rows, 1)
        delta = other.mean - self.mean
        pooled = (1 - weight) * self.covariance + weight * other.covariance
        return Moments(
            n_rows,
            self.mean + weight * delta,
            pooled + weight * (1 - weight) * np.outer(delta, delta),
        )

    def least_squares(
        self, target: int, features: Sequence[int], penalty: float = 0.0
    ) -> tuple[float, np.ndarray]:
        """Return the intercept and weights that minimise mean squared error + penalty * the sum of squared weights."""
        features = list(features)
        matrix = self.covariance[np.ix_(features, features)] + penalty * np.eye(
            len(features)
        )
        weights = solve_symmetric(matrix, self.covariance[features, target])
        return float(self.mean[target] - weights @ self.mean[features]), weights

    def squared_error(
        self,
        target: int,
        features: Sequence[int],
        intercept: float,
        weights: np.ndarray,
    ) -> float:
        """Return the mean squared error of a linear model on the data these moments were computed from."""
        columns = [*features, target]
        residual_weights = np.append(weights, -1.0)
        bias = intercept + residual_weights @ self.mean[columns]
        return float(
            max(
                residual_weights
                @ self.covariance[np.ix_(columns, columns)]
                @ residual_weights,
                0.0,
            )
            + bias**2
        )
