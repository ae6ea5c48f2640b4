"""Design matrix for regressions solved from covariance matrices: the target column first, then the features."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame

from modelyard.functions.columns import split_numeric_columns
from modelyard.functions.numbers import all_finite
from modelyard.models.features import FeatureSpace, find_levels
from modelyard.models.forms import LinearForm
from modelyard.models.linear import NARROW_WIDTH, LinearModel
from modelyard.models.moments import Moments
from modelyard.plans.passes import chunk_rows


@dataclass(frozen=True)
class Design:
    space: FeatureSpace

    @classmethod
    def of(
        cls, df: DataFrame, target: str, features: Sequence[str]
    ) -> tuple[Design, DataFrame]:
        """Return the design and the rows whose numeric values are all finite.

        Raises ``TooLargeError`` if there are more than ``NARROW_WIDTH`` categorical levels.
        """
        numeric_cols, text_cols = split_numeric_columns(df, [target, *features])
        if target in text_cols:
            raise ValueError(f"the target {target} is not a number")
        complete_df = df.filter(all_finite(numeric_cols))
        return (
            cls(
                FeatureSpace(
                    numeric_cols, find_levels(complete_df, text_cols, NARROW_WIDTH)
                )
            ),
            complete_df,
        )

    def matrices(self, encoded: np.ndarray) -> Iterator[np.ndarray]:
        """One-hot encode index-encoded rows in chunks of bounded size."""
        return map(self.space.expand, chunk_rows(encoded, self.space.width))

    def moments(self, encoded: np.ndarray) -> Moments:
        return reduce(Moments.merge, map(Moments.of_matrix, self.matrices(encoded)))

    def model(
        self, moments: Moments, intercept: float, weights: np.ndarray
    ) -> LinearModel:
        """Build a model from the given weights, with its MSE on the rows summarised by ``moments``."""
        mse = moments.squared_error(0, range(1, self.space.width), intercept, weights)
        return LinearModel(
            LinearForm.of(self.space.parts[1:], intercept, weights), moments.n_rows, mse
        )
