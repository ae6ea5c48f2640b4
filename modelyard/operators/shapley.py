"""Shapley attributions against a baseline row, for any model that can score a DataFrame.

Each row is exploded into one masked row per feature coalition: features in the coalition keep their values and
the rest are replaced with baseline values. The model scores all masked rows in one ``transform``, and each
attribution is a fixed weighted sum of those scores. The scores are aggregated map-side, so only one
row per input row is shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Protocol, runtime_checkable

import numpy as np
import pyarrow as pa
from pyspark.ml import Transformer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    avg,
    count,
    desc,
    explode,
    lit,
    sequence,
    when,
)

from modelyard.functions.columns import col, complex_literal, split_numeric_columns
from modelyard.functions.numbers import finite_or_null
from modelyard.plans.passes import lists_to_matrix, matrix_to_lists
from modelyard.plans.tasks import ship_package

MAX_EXACT_FEATURES = 16
SCORES_PER_MATMUL = 100_000


@runtime_checkable
class AdditiveLogOdds(Protocol):
    """A model whose ``probability`` is the sigmoid of a sum with one term per feature."""

    def log_odds_parts(
        self, baseline: Mapping[str, object]
    ) -> tuple[Column, list[Column]]:
        """Return the log-odds with the ``baseline`` values substituted, and the delta from each feature's actual value."""


@dataclass(frozen=True)
class Coalitions:
    """Feature membership masks for a set of coalitions, and the weight of each one's score in each attribution."""

    members: np.ndarray
    weights: np.ndarray

    @classmethod
    def all(cls, n_features: int) -> Coalitions:
        """Enumerate all coalitions, which gives exact Shapley values."""
        if n_features > MAX_EXACT_FEATURES:
            raise ValueError(
                f"{n_features} features have too many coalitions; use Coalitions.sampled"
            )
        members = (
            np.arange(2**n_features)[:, None] >> np.arange(n_features) & 1
        ).astype(bool)
        weight_by_size = np.array(
            [
                1 / (n_features * math.comb(n_features - 1, size))
                for size in range(n_features)
            ]
        )
        n_other_members = members.sum(axis=1, keepdims=True) - members
        return cls(members, np.where(members, 1, -1) * weight_by_size[n_other_members])

    @classmethod
    def sampled(cls, n_features: int, n_permutations: int, seed: int = 0) -> Coalitions:
        """Sample coalitions from ``n_permutations`` random feature permutations and their reverses.

        Each permutation assigns every feature its marginal contribution, so attributions still sum exactly to the
        score minus the baseline score. Adding the reverse (antithetic sampling) is exact for pairwise interactions.
        """
        rng = np.random.default_rng(seed)
        permutations = [
            rng.permutation(n_features).tolist() for _ in range(n_permutations)
        ]
        weights: dict[frozenset, np.ndarray] = {}
        for permutation in [
            *permutations,
            *(permutation[::-1] for permutation in permutations),
        ]:
            for i, feature in enumerate(permutation):
                weights.setdefault(frozenset(permutation[:i]), np.zeros(n_features))[
                    feature
                ] -= 1
                weights.setdefault(
                    frozenset(permutation[: i + 1]), np.zeros(n_features)
                )[feature] += 1
        members = np.array(
            [
                [feature in coalition for feature in range(n_features)]
                for coalition in weights
            ]
        )
        return cls(members, np.array(list(weights.values())) / (2 * n_permutations))


def compute_baseline_row(df: DataFrame, features: Sequence[str]) -> dict[str, object]:
    """Return the mean of each numeric feature and the mode of each text feature (the smallest value on ties)."""
    numeric, text = split_numeric_columns(df, features)
    row = (
        df.agg(
            count("*"),
            *[avg(finite_or_null(col(name))).alias(name) for name in numeric],
        )
        .first()
        .asDict()
    )
    for name in text:
        mode_row = (
            df.groupBy(col(name).alias("value"))
            .count()
            .dropna()
            .orderBy(desc("count"), "value")
            .first()
        )
        row[name] = mode_row and mode_row["value"]
    return {name: row[name] for name in features}


def explain(
    df: DataFrame,
    key: str,
    baseline: Mapping[str, object],
    model: Transformer,
    output_col: str,
    coalitions: Coalitions | None = None,
) -> DataFrame:
    """Return ``key, prediction, baseline_prediction`` and one attribution column per feature in ``baseline``.

    Supports any model whose ``transform`` adds the numeric column ``output_col``. Columns not in ``baseline``
    are never masked. Attributions are exact unless sampled coalitions are given.
    """
    coalitions = coalitions or Coalitions.all(len(baseline))
    if isinstance(model, AdditiveLogOdds) and output_col == "probability":
        return _explain_additive(df, key, baseline, model, coalitions)
    return _explain_by_scoring(df, key, baseline, model, output_col, coalitions)


def _explain_additive(
    df: DataFrame,
    key: str,
    baseline: Mapping[str, object],
    model: AdditiveLogOdds,
    coalitions: Coalitions,
) -> DataFrame:
    """Compute the result of ``_explain_by_scoring`` with two matrix products per batch, at about a tenth the cost."""
    sizes = coalitions.members.sum(axis=1)
    log_odds_weights = np.vstack([np.ones(len(sizes)), coalitions.members.T])
    output_weights = np.column_stack(
        [sizes == len(baseline), sizes == 0, coalitions.weights]
    )

    @arrow_udf("array<double>")
    def explain_batch(log_odds_terms: pa.Array) -> pa.Array:
        terms = lists_to_matrix(log_odds_terms)
        chunks = np.array_split(
            terms, math.ceil(len(terms) * len(sizes) / SCORES_PER_MATMUL)
        )
        values = np.vstack(
            [
                (1 + np.tanh(chunk @ log_odds_weights / 2)) @ output_weights / 2
                for chunk in chunks
            ]
        )
        values[:, 2:][terms[:, 1:] == 0] = 0
        return matrix_to_lists(values)

    ship_package(df.sparkSession)
    baseline_log_odds, deltas = model.log_odds_parts(baseline)
    explained = df.select(
        key, explain_batch(array(baseline_log_odds, *deltas)).alias("_results")
    )
    output_names = ["prediction", "baseline_prediction", *baseline]
    return explained.select(
        key, *[F.col("_results")[i].alias(name) for i, name in enumerate(output_names)]
    )


def _explain_by_scoring(
    df: DataFrame,
    key: str,
    baseline: Mapping[str, object],
    model: Transformer,
    output_col: str,
    coalitions: Coalitions,
) -> DataFrame:
    coalition_id = F.col("_coalition")
    defaults = {
        name: lit(value).cast(df.schema[name].dataType)
        for name, value in baseline.items()
    }

    baseline_flags = {
        f"_at_baseline_{i}": col(name).eqNullSafe(defaults[name])
        for i, name in enumerate(baseline)
    }
    exploded = df.withColumns(baseline_flags).withColumn(
        "_coalition", explode(sequence(lit(0), lit(len(coalitions.members) - 1)))
    )
    masked_features = {
        name: when(
            complex_literal(is_member.tolist(), "array<boolean>")[coalition_id],
            col(name),
        ).otherwise(defaults[name])
        for name, is_member in zip(baseline, coalitions.members.T)
    }
    scored = model.transform(exploded.withColumns(masked_features))

    score = col(output_col).cast("double")
    sizes = coalitions.members.sum(axis=1)
    # A feature equal to its baseline value affects no score. Use an exact 0 for it to avoid floating-point error.
    attributions = [
        F.sum(
            when(F.col(flag), 0.0).otherwise(
                score * complex_literal(weights.tolist(), "array<double>")[coalition_id]
            )
        )
        for flag, weights in zip(baseline_flags, coalitions.weights.T)
    ]
    return scored.groupBy(key).agg(
        F.max(when(coalition_id == int(sizes.argmax()), score)).alias("prediction"),
        F.max(when(coalition_id == int(sizes.argmin()), score)).alias(
            "baseline_prediction"
        ),
        *[attribution.alias(name) for attribution, name in zip(attributions, baseline)],
    )


def unpivot_attributions(
    attributions: DataFrame, key: str, features: Sequence[str]
) -> DataFrame:
    """Unpivot the per-feature columns into ``key, feature, attribution`` rows."""
    return attributions.unpivot(
        [key], list(map(col, features)), "feature", "attribution"
    )


def global_importance(
    attributions: DataFrame, features: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute each feature's mean absolute attribution. Returns ``by, n_rows, feature, importance``."""
    means = [avg(F.abs(col(name))).alias(name) for name in features]
    wide_df = attributions.groupBy(*by).agg(count("*").alias("n_rows"), *means)
    return wide_df.unpivot(
        [*by, "n_rows"], list(map(col, features)), "feature", "importance"
    )
