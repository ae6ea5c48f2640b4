"""Linear regression with losses that are robust to target outliers: Huber and quantile loss, including the median.

All losses share the same passes over the cached rows, and a task returns only two square matrices per loss. One is the
Hessian. The other is the Hessian of a quadratic majorizer (an upper bound on the loss), whose steps never increase the
loss. The solver starts from least squares and shifts from the majorizer to the true Hessian as its steps succeed.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import batched

import numpy as np
from pyspark.sql import DataFrame

from modelyard.models.base import NoRowsError
from modelyard.models.design import Design
from modelyard.models.linear import LinearModel
from modelyard.models.moments import Moments, solve_symmetric
from modelyard.plans.passes import BlockDataset, add_up, lists_to_matrix

NEGLIGIBLE_SHARE = 1e-12
# The majorizer's weight is divided by this after an accepted step, and multiplied by its square after a rejected one.
DAMPING_FACTOR = 4

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class HuberLoss:
    """Loss that is quadratic for residuals up to ``width``, in the target's units, and linear beyond that."""

    width: float

    def __post_init__(self) -> None:
        if not self.width > 0:
            raise ValueError("the width must be positive")

    def terms(self, residuals: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return each residual's loss, its first and second derivatives, and the curvature of its majorizer."""
        slopes = residuals.clip(-self.width, self.width)
        magnitudes = np.abs(residuals)
        return (
            slopes * (residuals - slopes / 2),
            slopes,
            magnitudes <= self.width,
            self.width / np.maximum(magnitudes, self.width),
        )


@dataclass(frozen=True)
class QuantileLoss:
    """Loss that is minimized when the fraction of targets below their predictions is about ``share``.

    The pinball loss is smoothed by a logistic kernel with a bandwidth of ``width``, in the target's units
    (He, Pan, Tan and Zhou, "Smoothed quantile regression with large-scale inference").
    """

    share: float
    width: float

    def __post_init__(self) -> None:
        if not (0 < self.share < 1 and self.width > 0):
            raise ValueError(
                "the share must lie between 0 and 1, and the width must be positive"
            )

    def terms(self, residuals: np.ndarray) -> tuple[np.ndarray, ...]:
        scaled = residuals / (2 * self.width)
        smooth_signs = np.tanh(scaled)
        losses = self.share * residuals + self.width * np.logaddexp(0, -2 * scaled)
        majorizer = np.divide(
            smooth_signs, scaled, out=np.ones_like(scaled), where=scaled != 0
        )
        return (
            losses,
            self.share + (smooth_signs - 1) / 2,
            (1 - smooth_signs**2) / (4 * self.width),
            majorizer / (4 * self.width),
        )


type Loss = HuberLoss | QuantileLoss


@dataclass(frozen=True)
class RobustFit:
    model: LinearModel
    mean_loss: float
    converged: bool
    passes: int


def fit_robust_linear(
    df: DataFrame,
    target: str,
    features: Sequence[str],
    losses: Sequence[Loss],
    max_passes: int = 200,
) -> list[RobustFit]:
    """Fit one linear model per loss, minimizing the mean loss over the rows with finite numeric values.

    Every level of a string column gets a weight. The slowest loss to converge determines the number of passes.
    """
    design, complete_df = Design.of(df, target, features)
    with BlockDataset.of(
        complete_df.select(design.space.coded().alias("coded")),
        lambda batch: lists_to_matrix(batch[0]),
    ) as blocks:
        matrix_bytes = 8 * design.space.width**2
        if (
            moments := blocks.fold(design.moments, Moments.merge, matrix_bytes)
        ) is None:
            raise NoRowsError("no complete rows")
        initial_weights = np.append(
            0.0, moments.least_squares(0, range(1, design.space.width))[1]
        )
        searches = [_SearchState(loss, initial_weights) for loss in losses]
        while active := [
            search
            for search in searches
            if not search.converged and search.passes < max_passes
        ]:
            summarize = partial(
                _block_sums,
                design,
                moments.mean,
                [(search.loss, search.trial) for search in active],
            )
            sums = blocks.fold(summarize, summary_bytes=2 * len(active) * matrix_bytes)
            for search, search_sums in zip(active, batched(sums, 4)):
                search.advance([total / moments.n_rows for total in search_sums])
    if not all(search.converged for search in searches):
        logger.warning("a loss had not settled after %d passes", max_passes)
    return [search.result(design, moments) for search in searches]


class _SearchState:
    """Track the best weights and the next trial weights. Both apply to centered columns, with the intercept first."""

    def __init__(self, loss: Loss, start: np.ndarray):
        self.loss = loss
        self.best = start
        self.trial = start
        self.converged = False
        self.passes = 0
        self._caution = 1.0
        self._at_best = [np.inf]

    def advance(self, trial_stats: list) -> None:
        if not self.passes or trial_stats[0] <= self._at_best[0]:
            self.best, self._at_best, self._caution = (
                self.trial,
                trial_stats,
                self._caution / DAMPING_FACTOR,
            )
        else:
            self._caution = min(1.0, self._caution * DAMPING_FACTOR**2)
        mean_loss, negative_gradient, hessian, majorizer = self._at_best
        step = solve_symmetric(
            hessian + self._caution * (majorizer - hessian), negative_gradient
        )
        # An exact fit has near-zero loss, so measure improvement against the loss at a residual of one width.
        (loss_floor,), *_ = self.loss.terms(np.array([self.loss.width], np.float64))
        self.converged = bool(
            negative_gradient @ step <= NEGLIGIBLE_SHARE * max(mean_loss, loss_floor)
        )
        self.trial, self.passes = self.best + step, self.passes + 1

    def result(self, design: Design, moments: Moments) -> RobustFit:
        intercept = moments.mean[0] + self.best[0] - self.best[1:] @ moments.mean[1:]
        model = design.model(moments, intercept, self.best[1:])
        return RobustFit(model, float(self._at_best[0]), self.converged, self.passes)


def _block_sums(
    design: Design,
    means: np.ndarray,
    trials: list[tuple[Loss, np.ndarray]],
    coded: np.ndarray,
) -> list:
    """Return a flat list of each trial's total loss, negative gradient, Hessian and majorizer Hessian."""

    def compute_sums(matrix: np.ndarray) -> list:
        inputs = matrix - means
        targets = matrix[:, 0] - means[0]
        sums = []
        inputs[:, 0] = 1
        for loss, weights in trials:
            loss_values, slopes, *curvatures = loss.terms(targets - inputs @ weights)
            sums += [
                loss_values.sum(),
                slopes @ inputs,
                *[(inputs.T * curvature) @ inputs for curvature in curvatures],
            ]
        return sums

    return reduce(add_up, map(compute_sums, design.matrices(coded)))
