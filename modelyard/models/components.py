"""Matrix normalisation and principal component analysis (PCA)."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import aggregate, col, lit, transform, zip_with

from modelyard.functions.columns import complex_literal
from modelyard.models.base import FittedModel, NoRowsError
from modelyard.models.moments import Moments
from modelyard.plans.passes import aggregate_batches, lists_to_matrix


def _centre_vector(vector: Column, means: list[float]) -> Column:
    return zip_with(
        vector,
        complex_literal(means, "array<double>"),
        lambda value, mean: value.cast("double") - mean,
    )


@dataclass(eq=False)
class MatrixScaler(FittedModel):
    """Mean-centres each dimension of ``vector`` and scales the result to [-1, 1] with a single global factor."""

    means: list[float]
    largest: float

    def _transform(self, df: DataFrame) -> DataFrame:
        centred = _centre_vector(col("vector"), self.means)
        return df.withColumn(
            "vector", transform(centred, lambda value: value / (self.largest or 1.0))
        )


def fit_matrix_scaler(df: DataFrame) -> MatrixScaler:
    """Fit the scaler on ``vector``, which must have no missing values.

    One pass is enough because the largest absolute centred value occurs at a dimension's minimum or maximum.
    """

    def summarize(batch: pa.RecordBatch) -> tuple:
        matrix = lists_to_matrix(batch[0]).astype(np.float64)
        return len(matrix), matrix.sum(axis=0), matrix.min(axis=0), matrix.max(axis=0)

    def merge(a: tuple, b: tuple) -> tuple:
        return a[0] + b[0], a[1] + b[1], np.minimum(a[2], b[2]), np.maximum(a[3], b[3])

    summary = aggregate_batches(df.select("vector"), summarize, merge)
    if summary is None:
        raise NoRowsError("no vectors")
    n_rows, sums, mins, maxs = summary
    means = np.clip(sums / n_rows, mins, maxs)
    return MatrixScaler(
        means.tolist(), float(np.maximum(maxs - means, means - mins).max())
    )


@dataclass(eq=False)
class PrincipalAxes(FittedModel):
    """Adds ``components``: the centred ``vector`` projected onto each principal axis."""

    means: list[float]
    axes: list[list[float]]
    variances: list[float]
    total_variance: float

    @property
    def explained_share(self) -> float | None:
        return (
            sum(self.variances) / self.total_variance if self.total_variance else None
        )

    def _transform(self, df: DataFrame) -> DataFrame:
        def project(axis: Column) -> Column:
            products = zip_with(
                _centre_vector(col("vector"), self.means),
                axis,
                lambda value, weight: value * weight,
            )
            return aggregate(products, lit(0.0), lambda acc, product: acc + product)

        return df.withColumn(
            "components",
            transform(complex_literal(self.axes, "array<array<double>>"), project),
        )


def fit_principal_axes(df: DataFrame, n_dimensions: int, n_axes: int) -> PrincipalAxes:
    """Fit the top ``n_axes`` principal axes of ``vector``, each oriented so its largest-magnitude entry is positive."""
    moments = Moments.of(df, col("vector"), n_dimensions)
    eigenvalues, eigenvectors = np.linalg.eigh(moments.covariance)
    axes = eigenvectors.T[::-1][:n_axes]
    dominant_loadings = np.take_along_axis(
        axes, np.abs(axes).round(12).argmax(axis=1, keepdims=True), axis=1
    )
    oriented_axes = axes * np.sign(dominant_loadings)
    return PrincipalAxes(
        moments.mean.tolist(),
        oriented_axes.tolist(),
        eigenvalues[::-1][:n_axes].tolist(),
        float(np.trace(moments.covariance)),
    )
