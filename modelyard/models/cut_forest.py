"""Anomaly scoring with random cut trees, based on Guha et al., "Robust Random Cut Forest" (ICML 2016).

Each tree randomly splits the bounding box of a small sample, choosing a dimension with probability proportional to
its range. Rows likely to be isolated at a shallow depth are anomalous.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, lit, xxhash64

from modelyard.functions.columns import col
from modelyard.models.base import FittedModel, count_training_rows
from modelyard.plans.passes import lists_to_matrix, matrix_to_lists
from modelyard.plans.sampling import sample_rows
from modelyard.plans.sizing import TooLargeError
from modelyard.plans.tasks import map_batches, ship_package
from modelyard.plans.workspace import materialize

# Cap the number of sampled values because every scoring task holds the entire forest in memory.
MAX_SAMPLED_VALUES = 10_000_000
NODE_SCHEMA = "tree int, node int, size int, low array<double>, high array<double>, axis int, cut double, child int"


@dataclass(eq=False)
class CutForest(FittedModel):
    """Adds ``anomaly_score`` to rows with finite features: about 1 for inliers and higher for outliers.

    A tree's score is the expected inverse depth at which the row would be isolated if it were inserted.
    """

    features: list[str]
    nodes: DataFrame

    def _transform(self, df: DataFrame) -> DataFrame:
        nodes = self.nodes.toArrow().sort_by(
            [("tree", "ascending"), ("node", "ascending")]
        )
        node_arrays = {
            name: nodes[name].to_numpy()
            for name in ("node", "size", "axis", "cut", "child")
        }
        node_arrays |= {name: lists_to_matrix(nodes[name]) for name in ("low", "high")}

        @arrow_udf("double")
        def score(vectors: pa.Array) -> pa.Array:
            return pa.array(_forest_scores(lists_to_matrix(vectors), **node_arrays))

        ship_package(df.sparkSession)
        return df.withColumn("anomaly_score", score(_feature_vector(self.features)))


def fit_cut_forest(
    df: DataFrame,
    key: str,
    features: list[str],
    n_trees: int = 100,
    sample_size: int = 256,
    seed: int = 0,
) -> CutForest:
    """Build the trees on the executors, each from its own uniform sample of rows with finite features."""
    if n_trees * sample_size * len(features) > MAX_SAMPLED_VALUES:
        raise TooLargeError(
            f"a forest may sample at most {MAX_SAMPLED_VALUES:,} values"
        )
    n_rows = count_training_rows(df, "rows to grow a forest from")
    sample_pool = sample_rows(
        df,
        n_rows,
        _feature_vector(features),
        xxhash64(lit(seed), key),
        n_trees * sample_size,
    )

    def grow_trees(batch: pa.RecordBatch) -> list[pa.RecordBatch]:
        return [
            _grow_tree(tree_id, sample_pool, sample_size, seed)
            for tree_id in batch["id"].to_pylist()
        ]

    return CutForest(
        features,
        materialize(
            map_batches(df.sparkSession.range(n_trees), grow_trees, NODE_SCHEMA)
        ),
    )


def _feature_vector(features: list[str]) -> Column:
    return F.array(*map(col, features)).cast("array<double>")


def _grow_tree(
    tree_id: int, sample_pool: np.ndarray, sample_size: int, seed: int
) -> pa.RecordBatch:
    """Build one tree. Children are at ``child`` and ``child + 1``; leaves hold identical points and have child 0."""
    rng = np.random.default_rng([seed, tree_id])
    node_points = [
        rng.choice(sample_pool, min(sample_size, len(sample_pool)), replace=False)
    ]
    nodes = []
    while len(nodes) < len(node_points):
        points = node_points[len(nodes)]
        low, high = points.min(axis=0), points.max(axis=0)
        cum_ranges = np.cumsum(high - low)
        axis, cut, child = 0, 0.0, 0
        if cum_ranges[-1] > 0:
            axis = np.searchsorted(
                cum_ranges, rng.random() * cum_ranges[-1], side="right"
            )
            child = len(node_points)
            cut = min(
                rng.uniform(low[axis], high[axis]), np.nextafter(high[axis], -np.inf)
            )
            node_points += [
                points[points[:, axis] <= cut],
                points[points[:, axis] > cut],
            ]
        nodes.append((tree_id, len(nodes), len(points), low, high, axis, cut, child))

    def to_arrow_array(values: tuple) -> pa.Array:
        array = np.array(values)
        if array.ndim == 2:
            return matrix_to_lists(array)
        return pa.array(array, pa.int32() if array.dtype.kind == "i" else pa.float64())

    column_names = ["tree", "node", "size", "low", "high", "axis", "cut", "child"]
    return pa.record_batch(list(map(to_arrow_array, zip(*nodes))), column_names)


def _distance_outside_bounds(
    values: np.ndarray, low: np.ndarray, high: np.ndarray
) -> np.ndarray:
    return np.abs(values - np.clip(values, low, high))


def _forest_scores(
    points: np.ndarray,
    node: np.ndarray,
    size: np.ndarray,
    low: np.ndarray,
    high: np.ndarray,
    axis: np.ndarray,
    cut: np.ndarray,
    child: np.ndarray,
) -> np.ndarray:
    roots = np.flatnonzero(node == 0)
    range_sums = (high - low).sum(axis=1)
    dimensions = [
        tuple(map(np.ascontiguousarray, dimension))
        for dimension in zip(points.T, low.T, high.T)
    ]
    scores = np.zeros(len(points))
    for root in roots:
        row_idx, node_idx, depth = np.arange(len(points)), np.full(len(points), root), 0
        remaining_weight = np.full(len(points), np.log2(size[root] + 1))
        while len(row_idx):
            depth += 1
            distance = sum(
                _distance_outside_bounds(
                    values[row_idx], lows[node_idx], highs[node_idx]
                )
                for values, lows, highs in dimensions
            )
            isolation_weight = (
                remaining_weight
                * distance
                / np.maximum(range_sums[node_idx] + distance, np.finfo(float).tiny)
            )
            remaining_weight = remaining_weight - isolation_weight
            is_leaf = child[node_idx] == 0
            # For a row equal to a leaf's points, adjust the depth as if those duplicates had been split further.
            scores[row_idx] += isolation_weight / depth + is_leaf * remaining_weight / (
                depth + np.log2(size[node_idx])
            )
            row_idx, node_idx, remaining_weight = (
                row_idx[~is_leaf],
                node_idx[~is_leaf],
                remaining_weight[~is_leaf],
            )
            node_idx = (
                root
                + child[node_idx]
                + (points[row_idx, axis[node_idx]] > cut[node_idx])
            )
    return scores / len(roots)
