"""Least squares over high-cardinality categorical features, using matrix-free conjugate gradients.

Each row stores one id per identifier column instead of a one-hot encoding. A pass multiplies the rows by the search
direction and sums the products by level, which applies the normal equations to that direction. Diagonal (Jacobi)
preconditioning puts frequent and rare levels on the same scale, and numeric features are centered for the same reason.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from itertools import accumulate

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, concat_ws, lit

from modelyard.functions.columns import col, require_columns, total
from modelyard.functions.numbers import all_finite
from modelyard.models.base import FittedModel, count_training_rows
from modelyard.models.features import fit_imputer
from modelyard.models.forms import TERM_SCHEMA, LinearForm
from modelyard.models.levels import LevelTable
from modelyard.plans.exchange import Block, Exchange
from modelyard.plans.passes import add_up
from modelyard.plans.sizing import create_local_dataframe
from modelyard.plans.workspace import materialize_as_parquet, discard

# Solver state columns for each weight. SCALE is the inverse of the diagonal, or 0 for a weight that is fixed at 0.
WEIGHT, RESIDUAL, DIRECTION, PRODUCT, SCALE, PENALTY = COLUMNS = range(6)

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class SolverSummary:
    """Convergence summary. ``residual`` is the norm of the scaled gradient, relative to its initial norm."""

    converged: bool
    passes: int
    residual: float


@dataclass(eq=False)
class WideLinearModel(FittedModel):
    """Adds ``prediction``. ``form`` holds the intercept and slopes; ``levels`` holds level weights in ``values``.

    Missing numeric values and null or unseen levels contribute nothing.
    """

    kind = "linear"

    form: LinearForm
    levels: LevelTable
    n_rows: int
    mse: float
    solution: SolverSummary

    def _transform(self, df: DataFrame) -> DataFrame:
        offsets = (
            coalesce(F.col("_weights")[column_index][0], lit(0.0))
            for column_index in range(len(self.levels.columns))
        )
        joined_df = self.levels.attach(df, "values", "_weights")
        return joined_df.withColumn(
            "prediction", self.form.value() + total(offsets)
        ).drop("_weights")

    def term_table(self, spark: SparkSession) -> DataFrame:
        """Return ``term``, ``column``, ``coefficient`` and ``n_rows``, the number of training rows with the term."""
        shared_terms_df = create_local_dataframe(
            spark, self.form.terms(), TERM_SCHEMA
        ).withColumn("n_rows", lit(self.n_rows))
        term_name = concat_ws("_", "column", "level")
        return shared_terms_df.union(
            self.levels.named().select(
                term_name, "column", F.col("values")[0], "n_rows"
            )
        )


def fit_wide_linear(
    df: DataFrame,
    target: str,
    numeric_columns: Sequence[str],
    id_columns: Sequence[str],
    penalty: float = 0.0,
    per_row: bool = False,
    tolerance: float = 1e-10,
    max_passes: int = 1000,
) -> WideLinearModel:
    """Minimize total squared error + penalty * the sum of squared weights over the rows with finite numeric values.

    Every non-null value of each identifier column gets a weight, regardless of type; the intercept is not penalized.
    With ``per_row``, mean squared error is used instead. Without a penalty, each column's first level is the reference
    level and is absorbed into the intercept. If the solution is still not unique, one of the minimizers is returned.
    """
    require_columns(df, [target, *numeric_columns, *id_columns])
    used_columns = dict.fromkeys([target, *numeric_columns, *id_columns])
    train_df = materialize_as_parquet(
        df.filter(all_finite([target, *numeric_columns])).select(
            *map(col, used_columns)
        )
    )
    n_rows = count_training_rows(train_df, "complete rows")
    means = fit_imputer(train_df, [target, *numeric_columns]).means
    levels = LevelTable.of(train_df, id_columns)
    penalty *= n_rows if per_row else 1
    reference_ids = [] if penalty else list(accumulate(levels.counts[:-1], initial=0))

    inputs = array(
        lit(1.0), *[col(name).cast("double") - means[name] for name in numeric_columns]
    ).alias("inputs")
    centered_target = (col(target).cast("double") - means[target]).alias("target")
    encoded_df = levels.attach(train_df, "id", "_ids").select(
        F.col("_ids").alias("ids"), inputs, centered_target
    )
    values_per_row = 3 * len(used_columns)
    id_counts = {"ids": levels.counted_ids("ids")}
    with Exchange.over(
        encoded_df,
        n_rows,
        {"ids": levels.n_levels},
        values_per_row,
        len(COLUMNS),
        near=id_counts,
    ) as exchange:
        exchange.start(
            "ids", lambda ids: _init_solver_state(~np.isin(ids, reference_ids), penalty)
        )
        shared = _init_solver_state(
            np.ones(1 + len(numeric_columns)),
            penalty * (np.arange(1 + len(numeric_columns)) > 0),
        )
        (centered_intercept, *slopes), squared_error, summary = _solve(
            exchange, shared, tolerance, max_passes
        )
        levels = levels.with_values(
            exchange.table("ids", _column_slice(WEIGHT)).filter(
                ~F.col("id").isin(reference_ids)
            )
        )
    discard(train_df)

    if not summary.converged:
        logger.warning("the weights had not settled after %d passes", summary.passes)
    intercept = (
        means[target]
        + centered_intercept
        - sum(slope * means[name] for name, slope in zip(numeric_columns, slopes))
    )
    form = LinearForm(intercept, dict(zip(numeric_columns, slopes)), {})
    return WideLinearModel(form, levels, n_rows, squared_error / n_rows, summary)


def _solve(
    exchange: Exchange, shared: np.ndarray, tolerance: float, max_passes: int
) -> tuple[list[float], float, SolverSummary]:
    """Run conjugate gradients and return the shared weights, the total squared error and the convergence summary.

    The per-level state is stored in the exchange, and the same functions update it and the ``shared`` state. Each step
    needs only one pass, because the next residual norm can be derived from the current pass's dot products.
    """
    (sums, objective), _ = exchange.sweep({}, _right_hand_side, "ids", _init_residuals)
    shared, _ = _init_residuals(shared, sums)
    initial_sq_norm = None
    for passes in range(1, max_passes + 1):
        block_fn = partial(_normal_product, shared[:, DIRECTION])
        (sums,), level_dots = exchange.sweep(
            {"ids": _column_slice(DIRECTION)}, block_fn, "ids", _compute_inner_products
        )
        shared, shared_dots = _compute_inner_products(shared, sums)
        sq_norm, curvature, cross_term, product_sq_norm, total_penalty = map(
            float, add_up(level_dots, shared_dots)
        )
        initial_sq_norm = initial_sq_norm or sq_norm
        residual = (sq_norm / initial_sq_norm) ** 0.5 if sq_norm else 0.0
        if residual <= tolerance or curvature <= 0 or passes == max_passes:
            break
        step = sq_norm / curvature
        update_fn = partial(
            _apply_step,
            step,
            max(0.0, 1 - step * (2 * cross_term - step * product_sq_norm) / sq_norm),
        )
        exchange.update("ids", update_fn)
        shared = update_fn(shared)
        objective = objective - step * sq_norm
    squared_error = max(float(objective) - total_penalty, 0.0)
    return (
        shared[:, WEIGHT].tolist(),
        squared_error,
        SolverSummary(residual <= tolerance, passes, residual),
    )


def _column_slice(column: int) -> slice:
    return slice(column, column + 1)


def _init_solver_state(
    is_trainable: np.ndarray, penalty: float | np.ndarray
) -> np.ndarray:
    state = np.zeros((len(is_trainable), len(COLUMNS)))
    state[:, SCALE], state[:, PENALTY] = is_trainable, penalty
    return state


def _right_hand_side(block: Block) -> tuple[np.ndarray, list]:
    """Compute a block's contribution to ``X.T @ y``, the diagonal of ``X.T @ X``, and ``y @ y``."""
    inputs, target = block["inputs"], block["target"]
    shared_sums = np.column_stack([target @ inputs, (inputs**2).sum(axis=0)])
    return block.sums("ids", [target[:, None], 1.0]), [shared_sums, target @ target]


def _init_residuals(state: np.ndarray, sums: np.ndarray) -> tuple[np.ndarray, list]:
    state, diagonal = state.copy(), sums[:, 1] + state[:, PENALTY]
    state[:, SCALE] /= np.where(diagonal > 0, diagonal, np.inf)
    state[:, RESIDUAL], state[:, DIRECTION] = sums[:, 0], sums[:, 0] * state[:, SCALE]
    return state, []


def _normal_product(
    shared: np.ndarray, block: Block, by_level: np.ndarray
) -> tuple[np.ndarray, list]:
    outputs = block["inputs"] @ shared + by_level[block["ids"], 0].sum(axis=1)
    return block.sums("ids", [outputs[:, None]]), [(outputs @ block["inputs"])[:, None]]


def _compute_inner_products(
    state: np.ndarray, sums: np.ndarray
) -> tuple[np.ndarray, list]:
    state = state.copy()
    state[:, PRODUCT] = sums[:, 0] + state[:, PENALTY] * state[:, DIRECTION]
    weight, residual, direction, product, scale, penalty = state.T
    dots = (
        residual**2 @ scale,
        direction @ product,
        (residual * product) @ scale,
        product**2 @ scale,
    )
    return state, [*dots, weight**2 @ penalty]


def _apply_step(step: float, turn: float, state: np.ndarray) -> np.ndarray:
    state = state.copy()
    state[:, WEIGHT] += step * state[:, DIRECTION]
    state[:, RESIDUAL] -= step * state[:, PRODUCT]
    state[:, DIRECTION] = (
        state[:, SCALE] * state[:, RESIDUAL] + turn * state[:, DIRECTION]
    )
    return state
