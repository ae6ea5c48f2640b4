"""The linear predictor shared by linear and logistic models."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    coalesce,
    element_at,
    exp,
    lit,
)

from modelyard.functions.columns import col, complex_literal, map_lookup, total
from modelyard.functions.numbers import finite_or_null
from modelyard.models.features import to_finite_doubles, level_indices

TERM_SCHEMA = "term string, column string, coefficient double"


@dataclass(frozen=True)
class LinearForm:
    """A linear predictor with an intercept, a slope per numeric column and an offset per level of each text column.

    Missing numeric values, null strings and levels without an offset contribute 0.
    """

    intercept: float
    slopes: dict[str, float]
    offsets: dict[str, dict[str, float]]

    @classmethod
    def of(
        cls,
        features: Sequence[tuple[str, str | None]],
        intercept: float,
        weights: np.ndarray,
    ) -> LinearForm:
        form = cls(float(intercept), {}, {})
        for (name, level), weight in zip(features, weights.tolist(), strict=True):
            if level is None:
                form.slopes[name] = weight
            else:
                form.offsets.setdefault(name, {})[level] = weight
        return form

    def terms(self) -> list[tuple[str, str | None, float]]:
        """Return (name, column, weight) for the intercept, each slope and each offset."""
        terms = [
            ("intercept", None, self.intercept),
            *((name, name, slope) for name, slope in self.slopes.items()),
        ]
        for name, offsets in self.offsets.items():
            terms += [
                (f"{name}_{level}", name, offset) for level, offset in offsets.items()
            ]
        return terms

    def contribution(self, name: str, value: Column) -> Column:
        """Return the feature's contribution to the linear predictor for the given value."""
        if name in self.slopes:
            return coalesce(
                finite_or_null(value.cast("double")) * self.slopes[name], lit(0.0)
            )
        return coalesce(
            map_lookup(value.cast("string"), self.offsets.get(name, {}), "double"),
            lit(0.0),
        )

    def contribution_of(self, name: str, value: object) -> float:
        """Return the feature's contribution for a Python scalar."""
        if name in self.slopes:
            return 0.0 if value is None else value * self.slopes[name]
        return self.offsets.get(name, {}).get(value, 0.0)

    def value(self) -> Column:
        return (
            total(
                self.contribution(name, col(name))
                for name in [*self.slopes, *self.offsets]
            )
            + self.intercept
        )

    def values(self, table: pa.Table) -> np.ndarray:
        """Evaluate the linear predictor on an Arrow table inside a task."""
        scores = np.full(len(table), self.intercept)
        for name, slope in self.slopes.items():
            scores += slope * np.nan_to_num(to_finite_doubles(table[name]))
        for name, offsets in self.offsets.items():
            scores += np.array([0.0, *offsets.values()])[
                level_indices(table[name], list(offsets))
            ]
        return scores


def with_class_probabilities(
    df: DataFrame, classes: Sequence[str], log_odds: Sequence[Column]
) -> DataFrame:
    """Add softmax ``probabilities``, plus ``predicted`` and ``confidence`` columns.

    The first class is the reference, and ``log_odds`` holds the log-odds of each remaining class against it.
    """
    values = F.col("probabilities")
    indices = range(len(classes))
    softmax_steps = [
        array(lit(0.0), *log_odds),
        array(*[exp(values[i] - array_max(values)) for i in indices]),
        array(*[values[i] / total(values[j] for j in indices) for i in indices]),
    ]
    for step in softmax_steps:
        df = df.withColumn("probabilities", step)
    max_position = array_position(values, array_max(values)).cast("int")
    predicted = element_at(complex_literal(classes, "array<string>"), max_position)
    return df.withColumns({"predicted": predicted, "confidence": array_max(values)})
