"""Binary and multinomial logistic regression over high-cardinality categorical features, such as caller and address.

Each row stores one id per identifier column instead of a one-hot encoding, and the level weights are distributed in an
exchange. L-BFGS needs only their dot products, so neither the levels nor their weights have to fit in one process, and
the rows are partitioned into blocks once. Each weight is preconditioned by its level's count, so skewed level
frequencies do not slow convergence.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, coalesce, count, element_at, lit, var_pop

from modelyard.functions.columns import col, require_columns, total
from modelyard.functions.numbers import finite_or_null
from modelyard.models.base import FittedModel, NoRowsError
from modelyard.models.features import level_index
from modelyard.models.forms import LinearForm, with_class_probabilities
from modelyard.models.levels import LevelTable
from modelyard.models.quasi_newton import minimize, init_search_state
from modelyard.plans.exchange import Block, Exchange
from modelyard.plans.sizing import collect_bounded
from modelyard.plans.workspace import materialize_as_parquet, discard

MAX_CLASSES = 1000


@dataclass(eq=False)
class WideLogisticModel(FittedModel):
    """Adds the columns of ``with_class_probabilities``, and the probability of the last class as ``prediction``.

    For every class except the first, ``forms`` holds the intercept and slopes of its log-odds against the first, and
    the ``values`` of ``levels`` hold the per-level offsets. Missing numeric values and null or unseen levels contribute
    nothing.
    """

    kind = "logistic"

    classes: list[str]
    forms: list[LinearForm]
    levels: LevelTable
    converged: bool
    passes: int

    def _transform(self, df: DataFrame) -> DataFrame:
        def sum_level_offsets(class_index: int) -> Column:
            column_indices = range(len(self.levels.columns))
            return total(
                coalesce(F.col("_weights")[column_index][class_index], lit(0.0))
                for column_index in column_indices
            )

        joined_df = self.levels.attach(df, "values", "_weights", len(self.forms))
        log_odds = [
            form.value() + sum_level_offsets(class_index)
            for class_index, form in enumerate(self.forms)
        ]
        scored_df = with_class_probabilities(joined_df, self.classes, log_odds).drop(
            "_weights"
        )
        return scored_df.withColumn("prediction", element_at("probabilities", -1))


def fit_wide_logistic(
    df: DataFrame,
    label: str,
    numeric_columns: Sequence[str],
    id_columns: Sequence[str],
    penalty: float,
    per_row: bool = False,
    tolerance: float = 1e-10,
    max_passes: int = 1000,
) -> WideLogisticModel:
    """Minimize total log loss + penalty * the sum of squared weights, excluding intercepts, over the labeled rows.

    With ``per_row``, mean log loss is used instead, and the optimum matches ``fit_logistic``. Every non-null value of
    each identifier column gets a weight, regardless of type, and missing numeric values are treated as 0. The classes
    are the non-null labels as strings, in code point order. If there is only one, it is predicted with probability 1.
    """
    if penalty <= 0:
        raise ValueError(
            "the penalty must be positive, or a level with only one class has no best weight"
        )
    require_columns(
        df, used_columns := list(dict.fromkeys([label, *numeric_columns, *id_columns]))
    )
    train_df = materialize_as_parquet(
        df.filter(col(label).isNotNull()).select(*map(col, used_columns))
    )
    numeric_exprs = [
        coalesce(finite_or_null(col(name).cast("double")), lit(0.0))
        for name in numeric_columns
    ]
    classes, class_counts, means, variances = _compute_training_stats(
        train_df, label, numeric_exprs
    )
    n_rows = int(class_counts.sum())
    levels = LevelTable.of(train_df, id_columns)

    # Binary models use one set of weights. Multinomial models use one per class, so all classes are penalized equally.
    priors = class_counts / n_rows
    ridge = 2 * penalty * (n_rows if per_row else 1)
    prior_log_odds = np.log(priors / priors[0])[int(len(classes) == 2) :]
    curvature = float(np.mean(priors * (1 - priors)))
    weights = np.vstack(
        [prior_log_odds, np.zeros((len(numeric_columns), len(prior_log_odds)))]
    )
    shared = init_search_state(
        weights,
        curvature * n_rows * np.append(1, variances),
        ridge * (np.arange(len(weights)) > 0),
    )

    inputs = array(
        lit(1.0), *[expr - mean for expr, mean in zip(numeric_exprs, means.tolist())]
    )
    encoded_df = levels.attach(train_df, "id", "_ids").select(
        "_ids", inputs, level_index(label, classes) - 1
    )
    sizes = (
        {"ids": levels.n_levels},
        len(weights) + len(classes) * (1 + len(id_columns)),
        shared.shape[1],
    )
    id_counts = {"ids": levels.counted_ids("ids")}
    with Exchange.over(
        encoded_df.toDF("ids", "inputs", "class"), n_rows, *sizes, near=id_counts
    ) as exchange:
        exchange.start("ids", lambda ids: np.zeros((len(ids), len(prior_log_odds))))
        exchange.sweep(
            {},
            lambda block: (block.sums("ids", [curvature]), []),
            "ids",
            partial(_init_level_state, ridge),
        )
        derivatives = partial(_block_gradients, len(classes))
        weights, result = minimize(
            exchange, "ids", shared, derivatives, tolerance, max_passes
        )
        exchange.update(
            "ids",
            lambda state: _prepend_reference_class(
                len(classes), state[:, : len(prior_log_odds)]
            ),
        )
        level_weights_df = exchange.table("ids").withColumn(
            "values", F.slice("values", 2, len(classes))
        )
        levels = levels.with_values(level_weights_df)
    discard(train_df)

    terms = [(name, None) for name in numeric_columns]
    weights_by_class = _prepend_reference_class(len(classes), weights).T[1:]
    forms = [
        LinearForm.of(terms, coefs[0] - coefs[1:] @ means, coefs[1:])
        for coefs in weights_by_class
    ]
    return WideLogisticModel(classes, forms, levels, result.converged, result.passes)


def _compute_training_stats(
    df: DataFrame, label: str, numeric_exprs: Sequence[Column]
) -> tuple:
    """Compute the classes, their row counts, and the means and variances of the numeric features in one scan."""
    moments = (
        array(*map(agg_fn, numeric_exprs)).cast("array<double>")
        for agg_fn in (avg, var_pop)
    )
    class_stats_df = df.groupBy(col(label).cast("string")).agg(count("*"), *moments)
    if not (
        class_rows := sorted(
            collect_bounded(class_stats_df, MAX_CLASSES, f"classes of {label}")
        )
    ):
        raise NoRowsError(f"no rows with a {label}")
    classes, *stats = zip(*class_rows)
    counts, means, variances = map(np.array, stats)
    overall_means = counts @ means / counts.sum()
    return (
        list(classes),
        counts,
        overall_means,
        counts @ (variances + (means - overall_means) ** 2) / counts.sum(),
    )


def _init_level_state(
    ridge: float, weights: np.ndarray, curvatures: np.ndarray
) -> tuple[np.ndarray, list]:
    return init_search_state(weights, curvatures[:, 0], ridge), []


def _prepend_reference_class(n_classes: int, scores: np.ndarray) -> np.ndarray:
    """Return one score column per class, shifted so that the first (reference) class is zero."""
    scores = np.pad(scores, [(0, 0), (n_classes - scores.shape[1], 0)])
    return scores - scores[:, :1]


def _block_gradients(
    n_classes: int, shared: np.ndarray, block: Block, by_level: np.ndarray
) -> tuple[np.ndarray, list]:
    log_odds = _prepend_reference_class(
        n_classes, block["inputs"] @ shared + by_level[block["ids"]].sum(axis=1)
    )
    log_probs = log_odds - np.logaddexp.reduce(log_odds, axis=1, keepdims=True)
    one_hot_labels = block["class"][:, None] == np.arange(n_classes)
    errors = (np.exp(log_probs) - one_hot_labels)[:, -shared.shape[1] :]
    return block.sums("ids", errors.T[:, :, None]), [
        -log_probs[one_hot_labels].sum(),
        block["inputs"].T @ errors,
    ]
