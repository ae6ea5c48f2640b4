"""L-BFGS over parameters distributed in an exchange, following Chen, Wang and Zhou, "Large-scale L-BFGS using MapReduce".

Every search vector is a linear combination of a few basis vectors. Each pass also returns their Gram matrix, which is
all the driver needs to choose the next combination, so the distributed vectors are never collected. Weights are
preconditioned by their expected curvature, which puts rare and frequent ids on the same scale.
"""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np

from modelyard.plans.exchange import Block, Exchange

HISTORY_SIZE = 5
# Basis vector indices. These four are followed by the most recent steps and then the corresponding gradient changes.
POINT, GRADIENT, TRIAL_GRADIENT, STEP = range(4)
STEPS = range(4, 4 + HISTORY_SIZE)
CHANGES = range(4 + HISTORY_SIZE, 4 + 2 * HISTORY_SIZE)
N_VECTORS = CHANGES.stop
INITIAL_STEP_SIZE = 0.1
BACKTRACK_FACTOR = 1 / 3
SUFFICIENT_DECREASE = 1e-4

logger = logging.getLogger(__name__)

type Derivatives = Callable[[np.ndarray, Block, np.ndarray], tuple[np.ndarray, list]]


@dataclass(frozen=True)
class OptimizationResult:
    converged: bool
    passes: int
    objective: float


class WeightTransform:
    """Map per-id weights to the effective weights blocks read. Subclasses can use ``constants`` and shared weights."""

    def folded(
        self, shared: np.ndarray, weights: np.ndarray, constants: np.ndarray
    ) -> np.ndarray:
        return weights

    def gradients(
        self,
        shared: np.ndarray,
        weights: np.ndarray,
        constants: np.ndarray,
        effective_gradient: np.ndarray,
    ) -> tuple:
        """Return the gradients with respect to the per-id and shared weights, using the chain rule."""
        return effective_gradient, 0.0


def init_search_state(
    weights: np.ndarray, curvature: np.ndarray, penalty: float | np.ndarray
) -> np.ndarray:
    """Build the state for each row of initial weights: trial weights, scale, penalty and basis vectors."""
    diagonal = curvature + penalty
    scale = 1 / np.sqrt(np.where(diagonal > 0, diagonal, 1.0))
    vectors = np.zeros((len(weights), N_VECTORS, weights.shape[1]))
    vectors[:, POINT] = weights / scale[:, None]
    flat_vectors = vectors.reshape(len(weights), N_VECTORS * weights.shape[1])
    return np.column_stack(
        [weights, scale, np.broadcast_to(penalty, len(weights)), flat_vectors]
    )


def minimize(
    exchange: Exchange,
    state_name: str,
    shared: np.ndarray,
    derivatives: Derivatives,
    tolerance: float,
    max_passes: int,
    folding: WeightTransform = WeightTransform(),
) -> tuple[np.ndarray, OptimizationResult]:
    """Minimize ``loss + sum(penalty * weight**2) / 2`` and return the shared weights and the optimization result.

    Both ``shared`` and the exchange state ``state_name`` come from ``init_search_state``. On return, the leading
    columns of that state hold its best weights. ``derivatives(shared weights, block, weights by index)`` returns the
    block's gradient summed by id, and a list of its loss and its gradient for the shared weights. The search converges
    when the average relative decrease of the objective over recent steps falls below ``tolerance``. Any extra state
    columns are passed to ``folding`` as constants.
    """
    width = (shared.shape[1] - 2) // (N_VECTORS + 1)
    weight_columns = slice(width)
    objectives = []
    n_pairs = 0
    converged = False
    for passes in range(1, max_passes + 1):
        block_fn = partial(derivatives, shared[:, weight_columns])
        read_fn, update_fn = (
            partial(fn, folding, shared[:, weight_columns])
            for fn in (_effective_weights, _compute_id_statistics)
        )
        (loss, gradient), id_stats = exchange.sweep(
            {state_name: read_fn}, block_fn, state_name, update_fn
        )
        shared, shared_stats = _compute_search_statistics(
            shared, gradient + id_stats[2]
        )
        objective = float(loss + id_stats[0] + shared_stats[0])
        gram = id_stats[1] + shared_stats[1]

        mixing = np.eye(N_VECTORS)
        if (
            objectives
            and not objective
            <= objectives[-1] + SUFFICIENT_DECREASE * gram[GRADIENT, STEP]
        ):
            mixing[STEP] *= BACKTRACK_FACTOR
        else:
            objectives.append(objective)
            n_pairs = _accept_step(mixing, gram, n_pairs)
        expected_decrease = -mixing[GRADIENT] @ gram @ mixing[STEP]
        recent = objectives[-HISTORY_SIZE - 1 :]
        has_plateaued = (
            len(recent) > HISTORY_SIZE
            and recent[0] - recent[-1] <= HISTORY_SIZE * tolerance * recent[-1]
        )
        converged = bool(
            has_plateaued or expected_decrease <= np.finfo(float).eps * recent[-1]
        )
        if converged or passes == max_passes:
            mixing[STEP] = 0
        exchange.update(state_name, partial(_apply_mixing, mixing, width))
        shared = _apply_mixing(mixing, width, shared)
        if converged:
            break
    else:
        logger.warning("the objective had not settled after %d passes", max_passes)
    return shared[:, weight_columns], OptimizationResult(
        converged, passes, objectives[-1]
    )


def _accept_step(mixing: np.ndarray, gram: np.ndarray, n_pairs: int) -> int:
    """Update ``mixing`` to accept the trial point and set the next step, using two-loop recursion on coefficients."""
    step, change = mixing[STEP].copy(), mixing[TRIAL_GRADIENT] - mixing[GRADIENT]
    mixing[POINT], mixing[GRADIENT] = mixing[POINT] + step, mixing[TRIAL_GRADIENT]
    if step @ gram @ change > 0:
        mixing[STEPS], mixing[CHANGES] = [step, *mixing[STEPS][:-1]], [
            change,
            *mixing[CHANGES][:-1],
        ]
        n_pairs = min(n_pairs + 1, HISTORY_SIZE)

    pairs = list(zip(mixing[STEPS], mixing[CHANGES]))[:n_pairs]
    direction = -mixing[GRADIENT]
    alphas = []
    for step, change in pairs:
        alphas.append(step @ gram @ direction / (step @ gram @ change))
        direction -= alphas[-1] * change
    direction *= next(
        (step @ gram @ change / (change @ gram @ change) for step, change in pairs),
        INITIAL_STEP_SIZE,
    )
    for (step, change), alpha in zip(reversed(pairs), reversed(alphas)):
        direction += (alpha - change @ gram @ direction / (step @ gram @ change)) * step
    mixing[STEP] = direction
    return n_pairs


def _parts(state: np.ndarray, width: int) -> list[np.ndarray]:
    """Split the state into views of the weights, scale, penalty, basis vectors and constants."""
    *head, vectors, constants = np.hsplit(
        state, [width, width + 1, width + 2, (N_VECTORS + 1) * width + 2]
    )
    return [*head, vectors.reshape(len(state), N_VECTORS, width, copy=False), constants]


def _effective_weights(
    folding: WeightTransform, shared: np.ndarray, state: np.ndarray
) -> np.ndarray:
    weights, *_, constants = _parts(state, shared.shape[1])
    return folding.folded(shared, weights, constants)


def _compute_id_statistics(
    folding: WeightTransform, shared: np.ndarray, state: np.ndarray, sums: np.ndarray
) -> tuple[np.ndarray, list]:
    weights, *_, constants = _parts(state, shared.shape[1])
    gradient, shared_gradient = folding.gradients(shared, weights, constants, sums)
    state, stats = _compute_search_statistics(state, gradient)
    return state, [*stats, shared_gradient]


def _compute_search_statistics(
    state: np.ndarray, gradient: np.ndarray
) -> tuple[np.ndarray, list]:
    weights, scale, penalty, vectors, _ = _parts(
        state := state.copy(), gradient.shape[1]
    )
    vectors[:, TRIAL_GRADIENT] = scale * (gradient + penalty * weights)
    return state, [
        (penalty * weights**2).sum() / 2,
        np.tensordot(vectors, vectors, axes=([0, 2], [0, 2])),
    ]


def _apply_mixing(mixing: np.ndarray, width: int, state: np.ndarray) -> np.ndarray:
    weights, scale, _, vectors, _ = _parts(state := state.copy(), width)
    vectors[:] = mixing @ vectors
    weights[:] = scale * (vectors[:, POINT] + vectors[:, STEP])
    return state
