"""Second-order factorization machines (Rendle, 2010) over any mix of categorical, numeric and vector columns.

Each feature has a linear weight and latent factors, and each pairwise interaction is the dot product of the factors.
MLlib's implementation broadcasts all parameters to every task. Here the per-level parameters are stored in a
distributed table, and only those of the numeric features are shared. The rows are partitioned into blocks once, and
each optimiser step is one pass over them.

Side features of a level, such as a word embedding, are joined to its rows only if the joined data is small.
Otherwise they are stored per level and folded into its weight and factors (Rendle, "Scaling Factorization Machines
to Relational Data", 2013).
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    array_size,
    arrow_udf,
    avg,
    coalesce,
    concat,
    count,
    lit,
    stddev_pop,
    when,
)
from pyspark.sql.types import ArrayType

from modelyard.functions.columns import col, split_numeric_columns
from modelyard.functions.draws import splitmix64, splitmix64_uniform
from modelyard.functions.numbers import is_finite
from modelyard.models.base import FittedModel, NoRowsError
from modelyard.models.gradients import LOSSES
from modelyard.models.levels import LevelTable
from modelyard.models.quasi_newton import (
    WeightTransform,
    OptimizationResult,
    minimize,
    init_search_state,
)
from modelyard.plans.exchange import Block, Exchange
from modelyard.plans.passes import aggregate_batches, lists_to_matrix, matrix_to_lists
from modelyard.plans.sizing import skew_join
from modelyard.plans.tasks import ship_package
from modelyard.plans.workspace import materialize_as_parquet, discard

INITIAL_SPREAD = 0.1
MAX_COPIED_NUMBERS = 2**24
# Per loss: the upper bound on its second derivative, and the factor that makes its gradient the prediction error.
CURVATURES = {"squared": 1.0, "logistic": 0.25}
LOSS_FACTORS = {"squared": 0.5, "logistic": 1.0}


@dataclass(frozen=True)
class InteractionSettings:
    """Hyperparameters of a factorization machine.

    ``penalty`` is the L2 strength: it multiplies half the sum of squared parameters. The loss is summed rather than
    averaged, so the penalty matters less as the data grows. It applies to standardised numeric features and, with the
    squared loss, to a standardised label.
    """

    objective: str
    factors: int = 8
    penalty: float = 5.0
    tolerance: float = 0.005
    max_passes: int = 300
    seed: int = 0

    def __post_init__(self) -> None:
        if self.objective not in LOSSES:
            raise ValueError(
                f"objective must be one of {list(LOSSES)}, not {self.objective!r}"
            )
        if min(self.factors, self.max_passes) < 1 or self.penalty < 0:
            raise ValueError(
                "factors and max_passes must be positive, and the penalty cannot be negative"
            )


@dataclass(frozen=True)
class Scaling:
    """Centres numeric features and scales each column, scalar or vector, to a total variance of 1."""

    means: np.ndarray
    scales: np.ndarray

    @classmethod
    def of(
        cls, df: DataFrame, lengths: dict[str, int], weight: Column | None = None
    ) -> Scaling:
        """Compute the means and scales, using ``weight`` as an optional sample weight."""

        def weighted_sums(batch: pa.RecordBatch) -> list:
            values = _finite_or_zero(lists_to_matrix(batch[0]))
            weights = batch[1].to_numpy()[:, None]
            return [
                weights.sum(),
                (weights * values).sum(axis=0),
                (weights * values**2).sum(axis=0),
            ]

        weighted_df = df.select(
            _assemble_numeric_inputs(df, lengths), lit(1) if weight is None else weight
        ).toDF("numbers", "n")
        n_rows, sums, sum_squares = aggregate_batches(weighted_df, weighted_sums) or [
            1,
            *np.zeros((2, sum(lengths.values()))),
        ]
        means = sums / n_rows
        variances = sum_squares / n_rows - (sums / n_rows) ** 2
        has_variance = variances > 1e-12 * means**2
        return cls(
            means,
            has_variance
            * np.sqrt(_variance_shares(lengths) / np.where(has_variance, variances, 1)),
        )

    def apply(self, values: np.ndarray) -> np.ndarray:
        """Standardise the values and prepend a column of ones for the intercept."""
        return np.column_stack(
            [np.ones(len(values)), (_finite_or_zero(values) - self.means) * self.scales]
        )


@dataclass(frozen=True)
class SideFeatures(WeightTransform):
    """Folds side vectors into the per-level parameters. ``scalings`` has one entry per field.

    The side feature parameters are the last rows of the shared parameters. A level's fixed (non-trainable) values are
    its 1-based field index followed by its unscaled vector.
    """

    scalings: list[Scaling]

    @classmethod
    def of(cls, level_features_df: DataFrame, n_fields: int) -> SideFeatures:
        """Fit the scalings from the ``field``, ``n_rows`` and ``vector`` columns of the training levels."""
        max_lengths = dict(
            level_features_df.groupBy("field")
            .agg(F.max(array_size("vector")))
            .collect()
        )

        def fit_scaling(field: int) -> Scaling:
            field_df = level_features_df.filter(F.col("field") == field)
            return Scaling.of(
                field_df, {"vector": max_lengths.get(field) or 0}, F.col("n_rows")
            )

        return cls([fit_scaling(field) for field in range(n_fields)])

    @property
    def lengths(self) -> dict[int, int]:
        return {
            field: len(scaling.means)
            for field, scaling in enumerate(self.scalings)
            if len(scaling.means)
        }

    @property
    def width(self) -> int:
        return 1 + max(self.lengths.values(), default=0)

    def fixed_numbers(self, level_features_df: DataFrame) -> Column:
        return concat(
            array(F.col("field") + 1.0),
            _assemble_numeric_inputs(level_features_df, {"vector": self.width - 1}),
        )

    def folded(
        self, shared: np.ndarray, weights: np.ndarray, fixed: np.ndarray
    ) -> np.ndarray:
        """Combine each level and its side features into the parameters of one equivalent feature.

        The factors are summed, and the weight includes the pairwise interactions among the combined features.
        """
        folded = weights.copy()
        for levels, param_slice, inputs in self._by_field(shared, fixed):
            margins, sums = _margins(inputs, shared[param_slice], weights[levels, None])
            folded[levels] = np.column_stack([margins, sums[:, 1:]])
        return folded

    def gradients(
        self,
        shared: np.ndarray,
        weights: np.ndarray,
        fixed: np.ndarray,
        folded_grad: np.ndarray,
    ) -> tuple:
        level_grad = folded_grad.copy()
        shared_grad = np.zeros_like(shared)
        for levels, param_slice, inputs in self._by_field(shared, fixed):
            sums_grad = folded_grad[levels]
            errors = folded_grad[levels, :1]
            sums_grad[:, 1:] += errors * (
                inputs @ shared[param_slice, 1:] + weights[levels, 1:]
            )
            shared_grad[param_slice] = inputs.T @ sums_grad
            shared_grad[param_slice, 1:] -= shared[param_slice, 1:] * (
                (inputs**2).T @ errors
            )
            level_grad[levels, 1:] = sums_grad[:, 1:] - errors * weights[levels, 1:]
        return level_grad, shared_grad

    def fold_into(
        self, levels: LevelTable, vectors_df: DataFrame, shared: np.ndarray
    ) -> LevelTable:
        """Return a table with the folded ``values`` of every level that was seen in training or has a side vector."""

        @arrow_udf("array<double>")
        def fold_params(weights: pa.Array, fixed: pa.Array) -> pa.Array:
            return matrix_to_lists(
                self.folded(shared, lists_to_matrix(weights), lists_to_matrix(fixed))
            )

        joined_df = levels.table.join(vectors_df, ["field", "level"], "full")
        weights = coalesce("values", array_repeat(lit(0.0), shared.shape[1]))
        folded_df = joined_df.withColumn(
            "values", fold_params(weights, self.fixed_numbers(joined_df))
        ).drop("vector")
        return LevelTable.sized(levels.columns, materialize_as_parquet(folded_df))

    def unlisted(self, shared: np.ndarray, field: int) -> list[float]:
        """Return the default folded values for an unseen level with no side vector."""
        return self.folded(
            shared, np.zeros((1, shared.shape[1])), (field + 1) * np.eye(1, self.width)
        )[0].tolist()

    def _by_field(
        self, shared: np.ndarray, fixed: np.ndarray
    ) -> Iterator[tuple[np.ndarray, slice, np.ndarray]]:
        """Yield each field's row indices in ``fixed``, its slice of ``shared``, and its scaled side vectors."""
        start = len(shared) - sum(self.lengths.values())
        for field, length in self.lengths.items():
            levels = np.flatnonzero(fixed[:, 0] == field + 1)
            scaling = self.scalings[field]
            inputs = (
                _finite_or_zero(fixed[levels, 1 : 1 + length]) - scaling.means
            ) * scaling.scales
            yield levels, slice(start, start := start + length), inputs


@dataclass(eq=False)
class FactorizationMachine(FittedModel):
    """A fitted factorization machine. Adds ``prediction``: the regression estimate, or the probability of label 1.

    Null and unseen levels have an all-zero one-hot encoding. Missing numeric values are treated as 0, and each vector
    is truncated or zero-padded to its length in ``lengths``. Each row of ``shared`` or of the levels' ``values`` holds
    a linear weight followed by the latent factors.
    """

    kind = "factorization"

    objective: str
    lengths: dict[str, int]
    scaling: Scaling
    shared: np.ndarray
    levels: LevelTable
    label_mean: float
    label_scale: float
    minimum: OptimizationResult
    sides: SideFeatures | None = None

    def _transform(self, frame: DataFrame) -> DataFrame:
        scaling = self.scaling
        shared = self.shared
        loss = LOSSES[self.objective]

        @arrow_udf("double")
        def predict(numeric_values: pa.Array, by_level: pa.Array) -> pa.Array:
            level_params = lists_to_matrix(by_level).reshape(
                len(numeric_values), -1, shared.shape[1]
            )
            inputs = scaling.apply(lists_to_matrix(numeric_values))
            # Unlike matmul, einsum sums in the same order for every row, so identical rows get identical predictions.
            margins, _ = _margins(
                inputs,
                shared[: inputs.shape[1]],
                level_params,
                partial(np.einsum, "ij,jk->ik"),
            )
            return pa.array(loss.predict(margins))

        ship_package(frame.sparkSession)
        zeros = array_repeat(lit(0.0), shared.shape[1])
        by_level = array().cast("array<double>")
        for field, name in enumerate(self.levels.columns):
            unseen_params = (
                lit(self.sides.unlisted(shared, field)) if self.sides else zeros
            )
            fallback = when(col(name).isNotNull(), unseen_params).otherwise(zeros)
            by_level = concat(by_level, coalesce(F.col("_parameters")[field], fallback))
        prediction = self.label_mean + self.label_scale * predict(
            _assemble_numeric_inputs(frame, self.lengths), by_level
        )
        joined_df = self.levels.attach(frame, "values", "_parameters", shared.shape[1])
        return joined_df.withColumn("prediction", prediction).drop("_parameters")


def fit_interactions(
    df: DataFrame,
    label: str,
    features: Sequence[str],
    settings: InteractionSettings,
    side_vectors: Mapping[str, DataFrame] | None = None,
) -> FactorizationMachine:
    """Fit a factorization machine on the rows with a finite label.

    Numeric and array columns are continuous features; all other feature columns are categorical.

    ``side_vectors`` maps categorical columns to two-column lookup tables: a unique level and its vector. The model is
    equivalent to one fitted with those vectors joined to the rows, but does not need them at scoring time. A level
    missing from the lookup table gets a zero vector, and a null level gets the mean vector.
    """
    numeric_cols, other_cols = split_numeric_columns(df, features)
    vector_cols = [
        name for name in other_cols if isinstance(df.schema[name].dataType, ArrayType)
    ]
    categorical_cols = [name for name in other_cols if name not in vector_cols]
    target = col(label).cast("double")
    if unknown := set(side_vectors or ()) - set(categorical_cols):
        raise ValueError(
            f"only identifiers among the features can have side vectors, not {sorted(unknown)}"
        )
    if side_vectors and _can_join_side_vectors(df, side_vectors):
        return _fit_with_joined_vectors(df, label, features, settings, side_vectors)
    train_df = materialize_as_parquet(
        df.filter(is_finite(target)).select(*map(col, features), target.alias("_label"))
    )
    max_length_exprs = [
        coalesce(F.max(array_size(col(name))), lit(0)) for name in vector_cols
    ]
    n_rows, mean, stddev, *sizes = train_df.agg(
        count("*"), avg("_label"), stddev_pop("_label"), *max_length_exprs
    ).first()
    if n_rows == 0:
        raise NoRowsError(f"no rows with a {label}")
    lengths = dict.fromkeys(numeric_cols, 1) | dict(zip(vector_cols, sizes))
    levels = LevelTable.of(train_df, categorical_cols)
    centre, scale = (
        (mean, stddev or 1.0) if settings.objective == "squared" else (0.0, 1.0)
    )

    side_features = SideFeatures([])
    vectors_by_field = {
        categorical_cols.index(name): lookup_df
        for name, lookup_df in (side_vectors or {}).items()
    }
    if vectors_by_field:
        vectors_df = reduce(
            DataFrame.union,
            (_level_vectors(*item) for item in vectors_by_field.items()),
        )
        level_features_df = materialize_as_parquet(
            levels.table.join(vectors_df, ["field", "level"], "left")
        )
        side_features = SideFeatures.of(level_features_df, len(categorical_cols))

    scaled_label = ((F.col("_label") - centre) / scale).alias("label")
    scaling = Scaling.of(train_df, lengths)
    columns = (
        F.col("_ids").alias("ids"),
        _assemble_numeric_inputs(train_df, lengths).alias("inputs"),
        scaled_label,
    )
    sum_squares = n_rows * np.concatenate(
        [[1], _variance_shares(lengths), _variance_shares(side_features.lengths)]
    )
    shared = _start(
        settings,
        -1 - np.arange(len(sum_squares)),
        sum_squares,
        is_penalised=np.arange(len(sum_squares)) > 0,
    )
    width = 1 + settings.factors
    prepare = {"inputs": lambda values: scaling.apply(values).astype(np.float32)}
    values_per_row = 1 + sum(lengths.values()) + width * len(categorical_cols)
    locality_keys = {"ids": levels.counted_ids("ids")}
    sizes = (
        n_rows,
        {"ids": levels.n_levels},
        values_per_row,
        shared.shape[1] + side_features.width,
    )
    encoded_df = levels.attach(train_df, "id", "_ids").select(*columns)
    gradient_fn = partial(_block_gradients, settings.objective)
    with Exchange.over(
        encoded_df, *sizes, prepare=prepare, near=locality_keys
    ) as exchange:
        exchange.start("ids", lambda ids: ids[:, None])
        exchange.sweep(
            {},
            lambda block: (block.sums("ids", [1.0]), []),
            "ids",
            partial(_init_level_state, settings),
        )
        if vectors_by_field:
            exchange.extend(
                "ids",
                level_features_df.select(
                    "id", side_features.fixed_numbers(level_features_df).alias("values")
                ),
                side_features.width,
            )
            discard(level_features_df)
        weights, result = minimize(
            exchange,
            "ids",
            shared,
            gradient_fn,
            settings.tolerance,
            settings.max_passes,
            side_features,
        )
        levels = levels.with_values(exchange.table("ids", slice(width)))
    discard(train_df)
    if vectors_by_field:
        trained_levels = levels
        levels = side_features.fold_into(levels, vectors_df, weights)
        discard(trained_levels.table)
    return FactorizationMachine(
        settings.objective,
        lengths,
        scaling,
        weights,
        levels,
        centre,
        scale,
        result,
        side_features,
    )


def _can_join_side_vectors(
    df: DataFrame, side_vectors: Mapping[str, DataFrame]
) -> bool:
    """Return whether joining the side vectors to the rows is cheap and no join key is null.

    A join cannot distinguish null keys from keys missing from the lookup table.
    """
    n_rows, *non_null_counts = df.agg(
        count("*"), *[count(col(name)) for name in side_vectors]
    ).first()
    max_lengths = (
        lookup_df.agg(F.max(array_size(col(lookup_df.columns[1])))).first()[0] or 0
        for lookup_df in side_vectors.values()
    )
    return (
        min(non_null_counts) == n_rows
        and n_rows * sum(max_lengths) <= MAX_COPIED_NUMBERS
    )


def _fit_with_joined_vectors(
    df: DataFrame,
    label: str,
    features: Sequence[str],
    settings: InteractionSettings,
    side_vectors: Mapping,
) -> FactorizationMachine:
    """Fit with the side vectors joined as trailing feature columns, then fold them into the per-level parameters."""
    side_cols = {
        name: f"_side_{index}"
        for index, name in enumerate(features)
        if name in side_vectors
    }
    for name, side_col in side_cols.items():
        lookup_df = (
            _level_vectors(0, side_vectors[name]).drop("field").toDF("_level", side_col)
        )
        keyed_df = df.withColumn("_level", col(name).cast("string"))
        df = skew_join(keyed_df, lookup_df, ["_level"], list(map(col, features))).drop(
            "_level"
        )
    model = fit_interactions(df, label, [*features, *side_cols.values()], settings)

    categorical_cols = model.levels.columns
    lengths = {
        name: length for name, length in model.lengths.items() if name in features
    }
    offsets = np.cumsum(
        [
            sum(lengths.values()),
            *[
                model.lengths.get(side_cols.get(name), 0)
                for name in categorical_cols[:-1]
            ],
        ]
    )
    scaling, *side_scalings = map(
        Scaling,
        np.split(model.scaling.means, offsets),
        np.split(model.scaling.scales, offsets),
    )
    vectors_df = reduce(
        DataFrame.union,
        (
            _level_vectors(categorical_cols.index(name), side_vectors[name])
            for name in side_cols
        ),
    )
    levels = (side_features := SideFeatures(side_scalings)).fold_into(
        model.levels, vectors_df, model.shared
    )
    discard(model.levels.table)
    return replace(
        model, lengths=lengths, scaling=scaling, levels=levels, sides=side_features
    )


def _level_vectors(field: int, vectors_df: DataFrame) -> DataFrame:
    level, vector = map(col, vectors_df.columns)
    non_null_df = vectors_df.filter(level.isNotNull()).select(
        lit(field), level.cast("string"), vector
    )
    return non_null_df.toDF("field", "level", "vector")


def _assemble_numeric_inputs(df: DataFrame, lengths: dict[str, int]) -> Column:
    def pad_or_truncate(name: str, length: int) -> Column:
        values = (
            col(name)
            if isinstance(df.schema[name].dataType, ArrayType)
            else array(col(name))
        )
        zeros = array_repeat(lit(0.0), length)
        return coalesce(
            F.slice(concat(values.cast("array<double>"), zeros), 1, length), zeros
        )

    return concat(
        array().cast("array<double>"),
        *[pad_or_truncate(*item) for item in lengths.items()],
    )


def _finite_or_zero(values: np.ndarray) -> np.ndarray:
    return np.where(np.isfinite(values), values, 0.0)


def _variance_shares(lengths: Mapping[str | int, int]) -> np.ndarray:
    """Return each element's share of its column's total variance."""
    return np.array([1 / length for length in lengths.values() for _ in range(length)])


def _start(
    settings: InteractionSettings,
    ids: np.ndarray,
    sum_squares: np.ndarray,
    is_penalised: np.ndarray | bool = True,
) -> np.ndarray:
    """Initialise the optimiser state with zero weights and small random factors seeded by the ids.

    ``sum_squares`` is each feature's sum of squares over all rows.
    """
    keys = splitmix64(
        ids.astype(np.int64).view(np.uint64) + np.uint64(settings.seed << 40)
    )[:, None]
    factors = INITIAL_SPREAD * (
        2 * splitmix64_uniform(keys + np.arange(settings.factors, dtype=np.uint64)) - 1
    )
    weights = np.column_stack(
        [np.zeros(len(ids)), factors * np.reshape(is_penalised, (-1, 1))]
    )
    return init_search_state(
        weights,
        CURVATURES[settings.objective] * sum_squares,
        settings.penalty * is_penalised,
    )


def _init_level_state(
    settings: InteractionSettings, ids: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, list]:
    return _start(settings, ids[:, 0], counts[:, 0]), []


def _margins(
    inputs: np.ndarray, shared: np.ndarray, level_params: np.ndarray, matmul=np.matmul
) -> tuple[np.ndarray, ...]:
    """Return each row's margin (raw prediction) and its sums of weights and factors.

    ``level_params`` holds the parameters of each row's levels.
    """
    sums = matmul(inputs, shared) + level_params.sum(axis=1)
    self_interactions = matmul(
        inputs**2, (shared[:, 1:] ** 2).sum(axis=1, keepdims=True)
    )[:, 0]
    self_interactions += (level_params[:, :, 1:] ** 2).sum(axis=(1, 2))
    return sums[:, 0] + ((sums[:, 1:] ** 2).sum(axis=1) - self_interactions) / 2, sums


def _block_gradients(
    objective: str, shared: np.ndarray, block: Block, by_level: np.ndarray
) -> tuple[np.ndarray, list]:
    inputs = block["inputs"]
    labels = block["label"]
    loss = LOSSES[objective]
    shared, side_grad = shared[: inputs.shape[1]], np.zeros_like(
        shared[inputs.shape[1] :]
    )
    margins, sums = _margins(
        inputs, shared.astype(inputs.dtype), by_level[block["ids"]]
    )
    errors = loss.predict(margins) - labels
    sums[:, 0] = 1
    sums_grad = errors[:, None] * sums
    shared_grad = (inputs.T @ sums_grad.astype(inputs.dtype)).astype(np.float64)
    shared_grad[:, 1:] -= (
        shared[:, 1:] * (errors.astype(inputs.dtype) @ inputs**2)[:, None]
    )
    level_grad = block.sums("ids", sums_grad.T[:, :, None])
    level_grad[:, 1:] -= by_level[:, 1:] * level_grad[:, :1]
    # The intercept has no interactions. The errors in its gradient nearly cancel, so sum them in double precision.
    shared_grad[0, 0], shared_grad[0, 1:] = errors.sum(), 0
    return level_grad, [
        LOSS_FACTORS[objective] * loss.sums(margins, labels)[1],
        np.vstack([shared_grad, side_grad]),
    ]
