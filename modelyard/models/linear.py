"""Linear and ridge regression, solved in closed form from one pass over the data and scored in the JVM."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.functions.columns import col, split_numeric_columns
from modelyard.functions.numbers import all_finite
from modelyard.models.base import FittedModel
from modelyard.models.features import FeatureSpace, find_levels, to_finite_doubles
from modelyard.models.forms import TERM_SCHEMA, LinearForm
from modelyard.models.moments import Moments
from modelyard.models.wide_linear import WideLinearModel, fit_wide_linear
from modelyard.plans.sizing import TooLargeError, create_local_dataframe

# Maximum number of numeric columns, and of categorical levels, to solve from a single covariance matrix.
NARROW_WIDTH = 1024


@dataclass(eq=False)
class LinearModel(FittedModel):
    """A fitted linear regression model. Adds ``prediction``.

    ``mse`` is the training error; ``powers`` maps polynomial features to (column, exponent).
    """

    kind = "linear"

    form: LinearForm
    n_rows: int
    mse: float
    powers: dict[str, tuple[str, int]] = field(default_factory=dict)

    def _transform(self, frame: DataFrame) -> DataFrame:
        return (
            _with_powers(frame, self.powers)
            .withColumn("prediction", self.form.value())
            .drop(*self.powers)
        )

    def predict_rows(self, rows: pa.Table) -> np.ndarray:
        for name, (base, exponent) in self.powers.items():
            rows = rows.append_column(name, [to_finite_doubles(rows[base]) ** exponent])
        return self.form.values(rows)

    def term_table(self, spark: SparkSession) -> DataFrame:
        return create_local_dataframe(spark, self.form.terms(), TERM_SCHEMA)


def _with_powers(frame: DataFrame, powers: dict[str, tuple[str, int]]) -> DataFrame:
    return frame.withColumns(
        {name: F.pow(col(base), exponent) for name, (base, exponent) in powers.items()}
    )


def fit_linear(
    frame: DataFrame, target: str, features: Sequence[str], penalty: float = 0.0
) -> LinearModel | WideLinearModel:
    """Minimise mean squared error + penalty * the sum of squared weights over rows whose numeric values are finite.

    Without a penalty, each categorical column's first level is dropped as the reference, so the solution is unique.
    Beyond ``NARROW_WIDTH`` the same optimum is found by conjugate gradients, and the model keeps its levels in a table.
    """
    numeric_cols, categorical_cols = split_numeric_columns(frame, [target, *features])
    valid_df = frame.filter(all_finite(numeric_cols))
    levels = (
        _find_levels_if_narrow(valid_df, categorical_cols)
        if len(numeric_cols) <= NARROW_WIDTH
        else None
    )
    if levels is None:
        return fit_wide_linear(
            valid_df, target, numeric_cols[1:], categorical_cols, penalty, per_row=True
        )
    space = FeatureSpace(
        numeric_cols,
        {name: values if penalty else values[1:] for name, values in levels.items()},
    )
    moments = Moments.of(valid_df, space.coded(), space.width, space.expand)
    solution = moments.least_squares(0, range(1, space.width), penalty)
    mse = moments.squared_error(0, range(1, space.width), *solution)
    return LinearModel(LinearForm.of(space.parts[1:], *solution), moments.n_rows, mse)


def _find_levels_if_narrow(
    frame: DataFrame, columns: Sequence[str]
) -> dict[str, list[str]] | None:
    try:
        return find_levels(frame, columns, NARROW_WIDTH)
    except TooLargeError:
        return None


class PolynomialRidge:
    """Fits and validates any number of ridge models on polynomial features, from one pass over each dataset.

    The moments for the highest degree include those of every lower degree, so a trial does not rescan the data.
    """

    def __init__(
        self,
        train: DataFrame,
        validation: DataFrame,
        target: str,
        features: Sequence[str],
        max_degree: int,
    ):
        numeric_cols, categorical_cols = split_numeric_columns(train, features)
        self._powers = {
            f"{name}^{power}": (name, power)
            for name in numeric_cols
            for power in range(1, max_degree + 1)
        }
        self._space = space = FeatureSpace(
            [target, *self._powers], find_levels(train, categorical_cols)
        )
        self._train, self._validation = (
            Moments.of(
                _with_powers(df, self._powers), space.coded(), space.width, space.expand
            )
            for df in (train, validation)
        )

    def fit(
        self, penalty: float, degree: int, use_text: bool = True
    ) -> tuple[LinearModel, float]:
        """Return the fitted model and its mean squared error on the validation set."""
        powers = {
            name: power for name, power in self._powers.items() if power[1] <= degree
        }
        terms = self._space.parts
        feature_indices = [
            index
            for index, (name, level) in enumerate(terms)
            if (name in powers if level is None else use_text)
        ]
        solution = self._train.least_squares(0, feature_indices, penalty)
        train_mse, validation_mse = (
            moments.squared_error(0, feature_indices, *solution)
            for moments in (self._train, self._validation)
        )
        form = LinearForm.of([terms[index] for index in feature_indices], *solution)
        return LinearModel(form, self._train.n_rows, train_mse, powers), validation_mse
