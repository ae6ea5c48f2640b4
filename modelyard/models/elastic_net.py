"""Cross-validated least squares, ridge, lasso and elastic net regression in a single pass over the data.

Moments are aggregated per fold. Merging the other folds' moments gives a fold's training statistics, and its own give
the exact held-out error, so any number of folds and penalties can be evaluated without rescanning the data.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import floor

from modelyard.functions.draws import hash_uniform
from modelyard.models.base import NoRowsError
from modelyard.models.design import Design
from modelyard.models.linear import LinearModel
from modelyard.models.moments import Moments
from modelyard.plans.passes import aggregate_batches, lists_to_matrix

# Keeps the solution unique when standardised features are perfectly collinear, as in a full one-hot encoding.
MIN_RIDGE = 1e-10
# A feature stays inactive unless its absolute gradient exceeds the L1 penalty by this fraction of the target's
# standard deviation.
OPTIMALITY_TOLERANCE = 1e-9
STEPS_PER_FEATURE = 100


class FoldError(NamedTuple):
    fold: int
    n_train: int
    n_test: int
    mse: float


@dataclass(frozen=True)
class Candidate:
    """A model fitted on all rows with one penalty, plus the held-out error of each cross-validation fold."""

    penalty: float
    model: LinearModel
    errors: list[FoldError]

    @property
    def terms(self) -> list[str]:
        """Names of the features with non-zero weights."""
        return [
            name
            for name, column, weight in self.model.form.terms()
            if column and weight
        ]

    @property
    def mse(self) -> float | None:
        """Mean squared error over all held-out rows, or None if all rows are in a single fold."""
        return (
            sum(error.mse * error.n_test for error in self.errors) / self.model.n_rows
            if self.errors
            else None
        )

    @property
    def standard_error(self) -> float | None:
        if not self.errors:
            return None
        variance = (
            sum((error.mse - self.mse) ** 2 * error.n_test for error in self.errors)
            / self.model.n_rows
        )
        return (variance / (len(self.errors) - 1)) ** 0.5


def select_by_standard_error_rule(
    candidates: Sequence[Candidate], standard_errors: float = 1.0
) -> Candidate:
    """Return the most regularised candidate whose MSE is within ``standard_errors`` standard errors of the minimum.

    If no candidate has cross-validation errors, return the one with the largest penalty.
    """
    best = min((c for c in candidates if c.errors), key=lambda c: c.mse, default=None)
    eligible = [
        c
        for c in candidates
        if not best or c.mse <= best.mse + standard_errors * best.standard_error
    ]
    return max(eligible, key=lambda c: c.penalty)


@dataclass(frozen=True)
class FoldMoments:
    """Moments of each non-empty cross-validation fold."""

    design: Design
    moments: dict[int, Moments]

    @classmethod
    def of(
        cls,
        df: DataFrame,
        target: str,
        features: Sequence[str],
        key: Column,
        n_folds: int = 5,
        seed: str = "folds",
    ) -> FoldMoments:
        """Compute per-fold moments over the rows whose numeric values are all finite.

        Folds are assigned by hashing ``key``, so rows with the same key share a fold.
        """
        if n_folds < 2:
            raise ValueError("cross-validation needs at least two folds")
        design, complete_df = Design.of(df, target, features)
        rows = complete_df.select(
            design.space.coded(), floor(hash_uniform(seed, key) * n_folds)
        ).toDF("coded", "fold")
        summary_bytes = 8 * n_folds * design.space.width**2
        if not (
            moments := aggregate_batches(
                rows, partial(_fold_moments, design), _merge_folds, summary_bytes
            )
        ):
            raise NoRowsError("no complete rows")
        return cls(design, dict(sorted(moments.items())))

    @property
    def whole(self) -> Moments:
        return reduce(Moments.merge, self.moments.values())

    def penalties(
        self, l1_ratio: float = 1.0, count: int = 20, min_ratio: float = 1e-4
    ) -> list[float]:
        """Return a decreasing log-spaced penalty grid, starting at the smallest penalty that zeroes all weights."""
        if not 0 < l1_ratio <= 1:
            raise ValueError("only a penalty on absolute weights leaves features out")
        _, xy_cov, _ = _standardize_moments(self.whole)
        return (
            (np.abs(xy_cov).max(initial=0) or 1.0)
            / l1_ratio
            * np.geomspace(1, min_ratio, count)
        ).tolist()

    def candidates(
        self, penalties: Sequence[float], l1_ratio: float = 1.0
    ) -> list[Candidate]:
        """For each penalty, minimise mse / 2 + penalty * (l1_ratio * sum |w| + (1 - l1_ratio) * sum w^2 / 2).

        Each ``w`` is a weight times its feature's standard deviation in the training rows, so the fit is
        scale-invariant and no held-out data leaks into training. A penalty of 0 gives ordinary least squares.
        """
        if not 0 <= l1_ratio <= 1 or min(penalties, default=0) < 0:
            raise ValueError(
                "l1_share must lie in [0, 1], and no penalty may be negative"
            )
        overall = self.whole
        errors = [[] for _ in penalties]
        for fold, test in self.moments.items():
            if train_folds := [
                moments
                for other_fold, moments in self.moments.items()
                if other_fold != fold
            ]:
                train = reduce(Moments.merge, train_folds)
                for cv_errors, solution in zip(
                    errors, _regularization_path(train, penalties, l1_ratio)
                ):
                    cv_errors.append(
                        FoldError(
                            fold,
                            train.n_rows,
                            test.n_rows,
                            self.design.model(test, *solution).mse,
                        )
                    )
        models = [
            self.design.model(overall, *solution)
            for solution in _regularization_path(overall, penalties, l1_ratio)
        ]
        return list(map(Candidate, penalties, models, errors))


def _fold_moments(design: Design, batch: pa.RecordBatch) -> dict[int, Moments]:
    encoded = lists_to_matrix(batch["coded"])
    folds = batch["fold"].to_numpy()
    return {
        fold: design.moments(encoded[folds == fold])
        for fold in np.unique(folds).tolist()
    }


def _merge_folds(
    left: dict[int, Moments], right: dict[int, Moments]
) -> dict[int, Moments]:
    return left | {
        fold: left[fold].merge(moments) if fold in left else moments
        for fold, moments in right.items()
    }


def _standardize_moments(moments: Moments) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the features' correlation matrix, covariances with the target after scaling, and standard deviations."""
    stddevs = np.sqrt(np.diag(moments.covariance)[1:])
    stddevs[stddevs == 0] = 1
    correlations = moments.covariance[1:, 1:] / np.outer(stddevs, stddevs)
    return correlations, moments.covariance[1:, 0] / stddevs, stddevs


def _regularization_path(
    moments: Moments, penalties: Sequence[float], l1_ratio: float
) -> Iterator[tuple[float, np.ndarray]]:
    """Yield the intercept and weights for each penalty, warm-starting from the previous solution."""
    correlations, xy_cov, stddevs = _standardize_moments(moments)
    scaled_weights = np.zeros(len(xy_cov))
    tol = OPTIMALITY_TOLERANCE * moments.covariance[0, 0] ** 0.5
    for penalty in penalties:
        if not penalty:
            yield moments.least_squares(0, range(1, len(moments.mean)))
            continue
        gram = correlations + max(penalty * (1 - l1_ratio), MIN_RIDGE) * np.eye(
            len(xy_cov)
        )
        scaled_weights = _solve_active_set(
            gram, xy_cov, penalty * l1_ratio, scaled_weights, tol
        )
        yield float(
            moments.mean[0] - scaled_weights / stddevs @ moments.mean[1:]
        ), scaled_weights / stddevs


def _solve_active_set(
    gram: np.ndarray, xy_cov: np.ndarray, l1: float, weights: np.ndarray, tol: float
) -> np.ndarray:
    """Minimise w' gram w / 2 - xy_cov' w + l1 * sum |w| exactly.

    Uses the active set method of Osborne, Presnell and Turlach. For fixed signs, the optimum solves a linear system.
    If a step towards it would flip any signs, the first weight to reach zero is removed from the active set.
    Otherwise, the inactive feature with the largest absolute gradient is added.
    """
    signs = np.sign(weights)
    for _ in range(STEPS_PER_FEATURE * (len(xy_cov) + 1)):
        active = np.flatnonzero(signs)
        proposal = np.zeros(len(xy_cov))
        proposal[active] = np.linalg.solve(
            gram[np.ix_(active, active)], (xy_cov - l1 * signs)[active]
        )
        if len(sign_flips := np.flatnonzero(signs * proposal < 0)):
            step_sizes = weights[sign_flips] / (weights - proposal)[sign_flips]
            weights = weights + step_sizes.min() * (proposal - weights)
            leaving = sign_flips[step_sizes.argmin()]
            weights[leaving] = signs[leaving] = 0
            continue
        weights = proposal
        neg_gradient = np.where(signs == 0, xy_cov - gram @ proposal, 0)
        if np.abs(neg_gradient).max(initial=0) <= l1 + tol:
            return weights
        entering = np.abs(neg_gradient).argmax()
        signs[entering] = np.sign(neg_gradient[entering])
    raise ArithmeticError("the search for the features with a weight did not end")
