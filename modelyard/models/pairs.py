"""Embedding models for entity pairs, such as rated word pairs or callers and their addresses.

There is one vector per entity, so the parameters grow with the data and are stored as DataFrames. Training alternates
between the two sides. Each half-sweep sends every block of distinct pairs the vectors it needs and gets back partial
sums per entity, so a hot key does not overload any one task. The sums are much wider than the vectors, so with many
entities the pairs are partitioned once per side, and nearly every entity's sums come from a single task.
"""

import logging
import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cache, partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    expr,
    lit,
    log1p,
    sqrt,
    stddev_pop,
    transform,
    when,
    xxhash64,
)

from modelyard.functions.columns import col, total
from modelyard.functions.draws import splitmix64
from modelyard.functions.numbers import logistic
from modelyard.functions.vectors import dot
from modelyard.models.base import FittedModel
from modelyard.models.levels import LevelTable
from modelyard.plans.exchange import ALL, Block, Exchange
from modelyard.plans.sizing import hot_hashes, skew_join
from modelyard.plans.workspace import materialize_as_parquet, discard

OTHER_SIDE = {"a": "b", "b": "a"}
# The error barely changes while the factors grow from their random initialization, so early sweeps skip the
# convergence check.
WARM_UP_SWEEPS = 4

logger = logging.getLogger(__name__)

# Maps each pair's two vectors, row count and value sum to (prediction, x, weight, rhs_weight). The last three are the
# pair's contribution to the updated entity's normal equations: (sum(weight * x x') + penalty) v = sum(rhs_weight * x).
type Terms = Callable[
    [np.ndarray, np.ndarray, np.ndarray, np.ndarray], tuple[np.ndarray, ...]
]


@dataclass(frozen=True)
class StoppingCriteria:
    """A fit has converged once a sweep's relative improvement in training error is less than ``tolerance``."""

    tolerance: float = 0.03
    max_sweeps: int = 40


@dataclass(frozen=True)
class Convergence:
    converged: bool
    sweeps: int
    squared_error: float


class _AggregatedPairs:
    """Distinct pairs, stored in ``table`` as ``a, b, n_rows, total``. Training needs only each pair's count and sum."""

    def __init__(self, df: DataFrame, left: str, right: str, value: Column):
        pairs_df = df.select(
            col(left).alias("a"),
            col(right).alias("b"),
            value.cast("double").alias("value"),
        ).dropna()
        self.table = materialize_as_parquet(
            pairs_df.groupBy("a", "b").agg(
                F.count("*").alias("n_rows"), F.sum("value").alias("total")
            )
        )
        self._hot_names = {
            side: cache(partial(hot_hashes, self.table, [side])) for side in OTHER_SIDE
        }

    def with_vectors(self, vectors: dict[str, DataFrame], sides: str) -> DataFrame:
        joined_df = self.table
        for side in sides:
            vectors_df = (
                vectors[side].select("name", "vector").toDF(side, f"vector_{side}")
            )
            joined_df = skew_join(
                joined_df,
                vectors_df,
                [side],
                [OTHER_SIDE[side]],
                "inner",
                self._hot_names[side],
            )
        return joined_df

    def mean_and_spread(self) -> tuple[float, float]:
        total, n_rows = F.col("total"), F.col("n_rows")
        mean, stddev = self.table.agg(
            F.sum(total) / F.sum(n_rows), stddev_pop(total / n_rows)
        ).first()
        return mean or 0.0, stddev or 1.0


@dataclass(eq=False)
class _PairModel(FittedModel):
    """``columns`` maps sides 'a' and 'b' to input columns; ``vectors`` maps them to ``name, n_rows, vector`` tables."""

    columns: dict[str, str]
    vectors: dict[str, DataFrame]
    rank: int

    def _with_score(self, df: DataFrame, output_col: str, score: Column) -> DataFrame:
        """Add a score computed from ``vector_a`` and ``vector_b``, either of which is null for an unseen entity."""
        joined_df = df
        for side, join_key in self.columns.items():
            vectors_df = (
                self.vectors[side]
                .select("name", "vector")
                .toDF(join_key, f"vector_{side}")
            )
            joined_df = skew_join(joined_df, vectors_df, [join_key], df.columns)
        return joined_df.select(*map(col, df.columns), score.alias(output_col))


@dataclass(eq=False)
class PairEmbeddings(_PairModel):
    """Adds ``prediction``, the dot product of the two entities' vectors; null if either is unseen."""

    convergence: Convergence

    def _transform(self, df: DataFrame) -> DataFrame:
        return self._with_score(
            df, "prediction", dot("vector_a", "vector_b", range(self.rank))
        )


@dataclass(eq=False)
class PairFactorizationMachine(_PairModel):
    """Adds ``score``, the probability of label 1. An entity's vector holds its linear weight and then its factors."""

    intercept: float
    convergence: Convergence

    def _transform(self, df: DataFrame) -> DataFrame:
        return self._with_score(
            df,
            "score",
            _factorized_probability(self.intercept, _interaction(self.rank)),
        )


@dataclass(eq=False)
class PairAnomalyModel(_PairModel):
    """Adds ``anomaly_score``, the cosine distance (0 to 2) between the two entities' vectors; 1 if either is unseen."""

    def _transform(self, df: DataFrame) -> DataFrame:
        cosine = coalesce(dot("vector_a", "vector_b", range(self.rank)), lit(0.0))
        return self._with_score(df, "anomaly_score", 1 - cosine)


def fit_pair_embeddings(
    df: DataFrame,
    left: str,
    right: str,
    rating_col: str,
    rank: int = 8,
    penalty: float = 0.08,
    seed: int = 0,
    stopping: StoppingCriteria = StoppingCriteria(),
) -> PairEmbeddings:
    """Fit embeddings with alternating least squares (Zhou et al., 2008).

    The L2 penalty applies per rating and is scaled by the standard deviation of the pairs' mean ratings.
    """
    pairs = _AggregatedPairs(df, left, right, col(rating_col))
    mean, stddev = pairs.mean_and_spread()
    # Initialize the first coordinate to explain the mean. The others start near zero, so that the strongest patterns
    # dominate before the model starts fitting noise.
    initializer = partial(
        _init_random_sign_vectors,
        [math.sqrt(abs(mean))],
        rank - 1,
        0.002 * math.sqrt(stddev),
        seed,
    )
    solve = partial(_solve_normal_equations, 0.0, penalty * stddev)
    vectors, convergence = _fit_alternating(
        pairs, dict.fromkeys("ab", initializer), _least_squares_terms, solve, stopping
    )
    return PairEmbeddings({"a": left, "b": right}, vectors, rank, convergence)


def fit_factorization_machine(
    df: DataFrame,
    left: str,
    right: str,
    label_col: str,
    n_factors: int = 8,
    penalty: float = 2.0,
    seed: int = 0,
    stopping: StoppingCriteria = StoppingCriteria(),
) -> PairFactorizationMachine:
    """Fit a second-order factorization machine (Rendle, 2010) with logistic loss and one-hot features for each side.

    With one side fixed, the loss is a small logistic regression per entity, which takes one Newton step per sweep.
    """
    pairs = _AggregatedPairs(df, left, right, col(label_col))
    positive_rate = min(max(pairs.mean_and_spread()[0], 1e-4), 1 - 1e-4)
    intercept = math.log(positive_rate / (1 - positive_rate))
    initializers = {
        side: partial(_init_random_sign_vectors, [0.0], n_factors, scale, seed)
        for side, scale in {"a": 0.0, "b": 0.5}.items()
    }
    terms = partial(_newton_terms, intercept)
    solve = partial(_solve_normal_equations, penalty, 0.0)
    vectors, convergence = _fit_alternating(pairs, initializers, terms, solve, stopping)
    return PairFactorizationMachine(
        {"a": left, "b": right}, vectors, n_factors, intercept, convergence
    )


def fit_pair_anomaly(
    df: DataFrame,
    left: str,
    right: str,
    n_dims: int = 32,
    n_sweeps: int = 2,
    seed: int = 0,
) -> PairAnomalyModel:
    """Learn co-occurrence embeddings by smoothing random vectors over the graph of observed pairs.

    Each entity's vector is repeatedly set to the mean direction of its neighbours, which is a random projection of its
    neighbourhood (Chen et al., CIKM 2019). Unlike a low-rank fit, this needs no more dimensions as the number
    of communities grows.
    """
    pairs = _AggregatedPairs(df, left, right, lit(0))
    random_signs = transform(
        array_repeat(lit(1.0), n_dims),
        lambda x, i: when(xxhash64("name", i, lit(seed)) < 0, -x).otherwise(x),
    )
    vectors = {
        "b": materialize_as_parquet(
            pairs.table.select(F.col("b").alias("name"))
            .distinct()
            .withColumn("vector", random_signs)
        )
    }
    # Log-scale the counts on one side so that a very frequent entity does not dominate its neighbours' vectors.
    weights = {"a": F.col("n_rows"), "b": log1p("n_rows")}
    weighted_sum = array(*[expr(f"sum(weight * partner[{i}])") for i in range(n_dims)])
    norm = sqrt(dot("vector", "vector", range(n_dims)))
    unit_vector = transform(
        "vector",
        lambda x: when(F.col("length") > 0, x / F.col("length")).otherwise(0.0),
    )
    for side in "ab" * n_sweeps:
        other_side = OTHER_SIDE[side]
        neighbors_df = pairs.with_vectors(vectors, other_side).withColumnRenamed(
            f"vector_{other_side}", "partner"
        )
        by_entity = neighbors_df.withColumn("weight", weights[side]).groupBy(
            F.col(side).alias("name")
        )
        sums_df = by_entity.agg(
            F.sum("n_rows").alias("n_rows"), weighted_sum.alias("vector")
        ).withColumn("length", norm)
        vectors[side] = materialize_as_parquet(
            sums_df.select("name", "n_rows", unit_vector.alias("vector"))
        )
    return PairAnomalyModel({"a": left, "b": right}, vectors, n_dims)


def _interaction(n_factors: int) -> Column:
    return dot("vector_a", "vector_b", range(1, n_factors + 1))


def _factorized_probability(intercept: float, interaction: Column) -> Column:
    logit_terms = F.col("vector_a")[0], F.col("vector_b")[0], interaction
    return logistic(intercept + total(coalesce(term, lit(0.0)) for term in logit_terms))


def _fit_alternating(
    pairs: _AggregatedPairs,
    initializers: dict[str, Callable],
    terms: Terms,
    solve: Callable,
    stopping: StoppingCriteria,
) -> tuple[dict[str, DataFrame], Convergence]:
    """Fit both sides and return their ``name, n_rows, vector`` tables and the convergence status.

    This discards ``pairs.table``, so ``pairs`` cannot be reused.
    """
    entities = LevelTable.of(pairs.table, list(OTHER_SIDE), F.col("n_rows"))
    counts = dict(zip(OTHER_SIDE, entities.counts))
    id_offsets = {"a": 0, "b": entities.counts[0]}
    ids = [
        (F.col("ids")[field] - id_offsets[side]).alias(side)
        for field, side in enumerate(OTHER_SIDE)
    ]
    encoded_df = entities.attach(pairs.table, "id", "ids").select(
        *ids, "n_rows", "total"
    )
    n_dims = initializers["a"](np.arange(1)).size
    locality_keys = {side: [(F.col(side), count)] for side, count in counts.items()}
    with Exchange.over(
        encoded_df,
        pairs.table.count(),
        counts,
        4 * n_dims,
        n_dims**2,
        near=locality_keys,
    ) as exchange:
        for side, initializer in initializers.items():
            exchange.start(side, initializer)
        convergence = (
            _run_sweeps(exchange, terms, solve, stopping)
            if entities.n_levels
            else Convergence(True, 0, 0.0)
        )
        left_df, right_df = (
            exchange.table(side).withColumn("id", F.col("id") + id_offsets[side])
            for side in OTHER_SIDE
        )
        fitted_df = entities.with_values(left_df.union(right_df)).table

    def select_vectors(field: int, side: str) -> DataFrame:
        name = F.col("level").cast(pairs.table.schema[side].dataType).alias("name")
        return fitted_df.filter(F.col("field") == field).select(
            name, "n_rows", F.col("values").alias("vector")
        )

    discard(pairs.table)
    return {
        side: select_vectors(field, side) for field, side in enumerate(OTHER_SIDE)
    }, convergence


def _run_sweeps(
    exchange: Exchange, terms: Terms, solve: Callable, stopping: StoppingCriteria
) -> Convergence:
    """Update each side's vectors in turn until the training error, measured between half-sweeps, converges."""
    error = math.inf
    for sweep in range(1, stopping.max_sweeps + 1):
        previous_error = error
        for side, other_side in OTHER_SIDE.items():
            (error,), _ = exchange.sweep(
                {side: ALL, other_side: ALL},
                partial(_build_normal_equations, terms, side),
                side,
                solve,
            )
        if (
            sweep > WARM_UP_SWEEPS
            and error >= (1 - stopping.tolerance) * previous_error
        ):
            return Convergence(True, sweep, float(error))
    logger.warning(
        "the training error had not settled after %d sweeps", stopping.max_sweeps
    )
    return Convergence(False, stopping.max_sweeps, float(error))


def _init_random_sign_vectors(
    head: Sequence[float], n_random: int, size: float, seed: int, ids: np.ndarray
) -> np.ndarray:
    """Return one vector per ID: ``head`` followed by ``n_random`` values of +/-``size``, hashed from ID and seed."""
    keys = splitmix64(ids.astype(np.uint64) + np.uint64(seed << 40))[
        :, None
    ] + np.arange(n_random, dtype=np.uint64)
    return np.hstack(
        [np.tile(head, (len(ids), 1)), np.where(splitmix64(keys) & 1, size, -size)]
    )


def _least_squares_terms(
    own: np.ndarray, other: np.ndarray, n_rows: np.ndarray, totals: np.ndarray
) -> tuple:
    return np.vecdot(own, other), other, n_rows, totals


def _newton_terms(
    intercept: float,
    own: np.ndarray,
    other: np.ndarray,
    n_rows: np.ndarray,
    ones: np.ndarray,
) -> tuple:
    inputs = np.column_stack([np.ones(len(other)), other[:, 1:]])
    partial_logits = np.vecdot(own, inputs)
    probabilities = (1 + np.tanh((intercept + partial_logits + other[:, 0]) / 2)) / 2
    hessian_weight = n_rows * probabilities * (1 - probabilities)
    return (
        probabilities,
        inputs,
        hessian_weight,
        hessian_weight * partial_logits + ones - n_rows * probabilities,
    )


def _build_normal_equations(
    terms: Terms, side: str, block: Block, own: np.ndarray, other: np.ndarray
) -> tuple[np.ndarray, list]:
    """Return each entity's row count, right-hand side and upper matrix triangle, plus the block's squared error."""
    n_rows, totals = block["n_rows"], block["total"]
    predictions, inputs, weight, rhs_weight = terms(
        own[block[side]], other[block[OTHER_SIDE[side]]], n_rows, totals
    )
    inputs = np.ascontiguousarray(inputs.T)
    upper_triangle = (
        weight * inputs[row] * inputs[column]
        for row, column in zip(*np.triu_indices(len(inputs)))
    )
    sums = np.hstack(
        [
            block.sums(side, [n_rows, *(rhs_weight * inputs)]),
            block.sums(side, upper_triangle),
        ]
    )
    return sums, [n_rows @ (totals / n_rows - predictions) ** 2]


def _solve_normal_equations(
    penalty: float, penalty_per_row: float, vectors: np.ndarray, sums: np.ndarray
) -> tuple:
    n_rows, rhs, upper_triangles = np.hsplit(sums, [1, 1 + vectors.shape[1]])
    rows, columns = np.triu_indices(vectors.shape[1])
    matrices = np.empty((*vectors.shape, vectors.shape[1]))
    matrices[:, rows, columns] = matrices[:, columns, rows] = upper_triangles
    matrices += (penalty + penalty_per_row * n_rows)[:, None] * np.eye(vectors.shape[1])
    return np.linalg.solve(matrices, rhs[..., None])[..., 0], []
