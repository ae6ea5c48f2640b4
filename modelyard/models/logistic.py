"""Binary and multinomial logistic regression with an L2 penalty.

Newton's method reaches the exact optimum in about eight passes, where a quasi-Newton solver needs hundreds on
unscaled inputs. It aggregates a full Hessian on each pass, so wide models fall back to MLlib's L-BFGS. Both
minimise the same objective.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame

from modelyard.functions.columns import col, split_numeric_columns
from modelyard.functions.numbers import logistic
from modelyard.models.base import FittedModel, NoRowsError
from modelyard.models.features import FeatureSpace, Vectorizer, find_levels, level_index
from modelyard.models.forms import LinearForm, with_class_probabilities
from modelyard.models.moments import solve_symmetric
from modelyard.plans.passes import BlockDataset, lists_to_matrix
from modelyard.plans.sizing import repartition_if_small

MAX_NEWTON_PARAMETERS = 1024
MAX_NEWTON_PASSES = 100
MAX_LBFGS_PASSES = 2000
# Newton's method converges quadratically, so a step with a smaller expected loss reduction reaches the optimum.
NEGLIGIBLE_GAIN = 1e-12


@dataclass(eq=False)
class LogisticModel(FittedModel):
    """A fitted logistic regression model.

    Adds ``probabilities`` in the order of ``classes``, the most probable class as ``predicted``, and its
    ``confidence``. The first class is the reference; ``forms`` holds the log-odds of each other class against it.
    """

    kind = "logistic"

    classes: list[str]
    forms: list[LinearForm]
    converged: bool = True
    passes: int = 0

    def _transform(self, frame: DataFrame) -> DataFrame:
        return with_class_probabilities(
            frame, self.classes, [form.value() for form in self.forms]
        )

    def positive_probability(self) -> Column:
        """Return the probability of the positive (second) class. Binary models only."""
        (form,) = self.forms
        return logistic(form.value())

    def predict_rows(self, rows: pa.Table) -> np.ndarray:
        """Return the probability of the last class for each row."""
        log_odds = np.array(
            [np.zeros(len(rows)), *[form.values(rows) for form in self.forms]]
        )
        return np.exp(log_odds[-1] - np.logaddexp.reduce(log_odds))


def fit_logistic(
    frame: DataFrame, label: str, features: Sequence[str], penalty: float
) -> LogisticModel:
    """Minimise mean log loss + penalty * the sum of squared weights, excluding intercepts, on unscaled inputs.

    The classes are the label's non-null values as strings, in code point order. Missing numeric values are treated as
    0. A binary model has one weight vector; a multinomial model has one per class, all penalised equally.
    """
    numeric_cols, categorical_cols = split_numeric_columns(frame, features)
    labelled_df = frame.filter(col(label).isNotNull())
    levels = find_levels(labelled_df, [label, *categorical_cols])
    classes = levels.pop(label)
    if not classes:
        raise NoRowsError(f"no rows with a {label}")
    if len(classes) == 1:
        return LogisticModel(classes, [])

    space = FeatureSpace(numeric_cols, levels)
    train_df = labelled_df.select(
        *map(col, features), (level_index(label, classes) - 1).alias("_class")
    )
    solve = (
        _fit_newton
        if (len(classes) - 1) * (space.width + 1) <= MAX_NEWTON_PARAMETERS
        else _fit_lbfgs
    )
    weights, converged, passes = solve(
        repartition_if_small(train_df), space, len(classes), penalty
    )
    return LogisticModel(
        classes,
        [LinearForm.of(space.parts, row[0], row[1:]) for row in weights],
        converged,
        passes,
    )


def _fit_newton(
    rows: DataFrame, space: FeatureSpace, n_classes: int, penalty: float
) -> tuple[np.ndarray, bool, int]:
    """Fit by Newton's method and return ``(weights, converged, passes)``.

    ``weights`` has one row per non-reference class, with the intercept in the first column.
    """
    weights = step = np.zeros((n_classes - 1, space.width + 1))
    # Among all weights with the same differences from the reference class, the centred ones minimise the penalty.
    centring = np.eye(n_classes - 1) - (1 / n_classes if n_classes > 2 else 0)
    ridge = 2 * penalty * np.kron(centring, np.diag(np.arange(space.width + 1) > 0))
    best_loss = np.inf
    encoded_df = rows.select(space.coded().alias("coded"), "_class")
    with BlockDataset.of(
        encoded_df, lambda batch: (lists_to_matrix(batch[0]), batch[1].to_numpy())
    ) as blocks:
        for passes in range(1, MAX_NEWTON_PASSES + 1):
            summarize, flat_weights = (
                partial(_log_loss_terms, space, weights),
                weights.ravel(),
            )
            n_rows, loss, gradient, hessian = blocks.fold(
                summarize, summary_bytes=ridge.nbytes
            )
            loss = loss / n_rows + flat_weights @ ridge @ flat_weights / 2
            if not loss <= best_loss + NEGLIGIBLE_GAIN:
                step = step / 2
                weights = weights + step
                continue
            gradient = gradient.ravel() / n_rows + ridge @ flat_weights
            step = solve_symmetric(hessian / n_rows + ridge, gradient).reshape(
                weights.shape
            )
            weights, best_loss = weights - step, loss
            if gradient @ step.ravel() < NEGLIGIBLE_GAIN:
                return weights, True, passes
    return weights + step, False, MAX_NEWTON_PASSES


def _log_loss_terms(
    space: FeatureSpace, weights: np.ndarray, block: tuple[np.ndarray, np.ndarray]
) -> list:
    """Return a block's row count and its summed log loss, gradient and Hessian."""
    encoded, labels = block
    inputs = np.column_stack(
        [np.ones(len(encoded)), space.expand(np.nan_to_num(encoded))]
    )
    log_odds = np.column_stack([np.zeros(len(encoded)), inputs @ weights.T])
    log_probs = log_odds - np.logaddexp.reduce(log_odds, axis=1, keepdims=True)
    probs = np.exp(log_probs[:, 1:]).T
    one_hot_labels = labels == np.arange(1, len(weights) + 1)[:, None]
    hessian = np.block(
        [
            [
                (inputs.T * (p * ((row == column) - q))) @ inputs
                for column, q in enumerate(probs)
            ]
            for row, p in enumerate(probs)
        ]
    )
    return [
        len(encoded),
        -log_probs[np.arange(len(encoded)), labels].sum(),
        (probs - one_hot_labels) @ inputs,
        hessian,
    ]


def _fit_lbfgs(
    rows: DataFrame, space: FeatureSpace, n_classes: int, penalty: float
) -> tuple[np.ndarray, bool, int]:
    estimator = LogisticRegression(
        labelCol="_class", regParam=2 * penalty, standardization=False
    )
    model = (
        estimator.setMaxIter(MAX_LBFGS_PASSES)
        .setTol(NEGLIGIBLE_GAIN)
        .fit(Vectorizer(space).transform(rows))
    )
    weights = np.column_stack(
        [model.interceptVector.toArray(), model.coefficientMatrix.toArray()]
    )
    passes = model.summary.totalIterations
    return (
        weights if n_classes == 2 else weights[1:] - weights[0],
        passes < MAX_LBFGS_PASSES,
        passes,
    )
