"""Exact nearest-neighbour search for low-dimensional data, without comparing all pairs.

A k-d tree built on a sample of the training points partitions the space into cells with similar point counts. The
distance to a query's k-th nearest sample point is an upper bound on the distance to its true k-th neighbour, so the
query is sent only to the few cells within that radius. Duplicate points are pruned from both inputs first.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    collect_list,
    flatten,
    lit,
    row_number,
    signum,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from modelyard.functions.columns import col, total
from modelyard.models.base import count_training_rows
from modelyard.models.distances import Distance
from modelyard.plans.cells import CELL, KDTree, search_cells
from modelyard.plans.passes import split_into_lists
from modelyard.plans.sampling import sample_rows
from modelyard.plans.sizing import skew_join, repartition_if_small
from modelyard.plans.tasks import map_batches
from modelyard.plans.workspace import materialize_as_parquet, materialize

MAX_SAMPLE_SIZE = 1_000_000
POINTS_PER_SAMPLE_POINT = 16
POINTS_PER_LEAF = 64
POINTS_PER_BLOCK = 1_000_000
QUERIES_PER_COMPARISON = 256
# Squared distances are rounded, so that ties are broken by key and not by floating-point noise.
DISTANCE_DECIMALS = 6
DISTANCE_TOLERANCE = 10.0**-DISTANCE_DECIMALS


def nearest_neighbors(
    train: DataFrame,
    queries: DataFrame,
    key: str,
    features: Sequence[str],
    k: int,
    payload_cols: Sequence[str] = (),
    metric: str = "euclidean",
) -> DataFrame:
    """Add a ``neighbors`` column with each query's ``k`` nearest training rows as ``(distance, key, *payload_cols)``.

    ``distance`` is the squared Euclidean distance or the cosine distance, which is 1 for a zero vector. Ties go to
    the lower key. All features must be finite.
    """
    train_point, query_point = (
        _to_euclidean_point(features, Distance(metric), side) for side in range(2)
    )
    # Spark sorts by a leading integer much faster than by a struct.
    point_keys = xxhash64("point"), "point"

    # Among duplicate points, only the k lowest keys can be neighbours. Spark applies the limit before the shuffle.
    duplicate_rank = row_number().over(
        Window.partitionBy(*point_keys).orderBy(F.col("row")[key])
    )
    train_rows = train.select(
        train_point, struct(key, *map(col, payload_cols)).alias("row")
    )
    points = materialize(
        train_rows.withColumn("place", duplicate_rank)
        .filter(F.col("place") <= k)
        .drop("place")
    )
    point_type, row_type = (field.dataType for field in points.schema)

    n_points = count_training_rows(points, "training rows")
    sample_size = max(k, min(MAX_SAMPLE_SIZE, n_points // POINTS_PER_SAMPLE_POINT))
    sample_index = _Index(
        sample_rows(points, n_points, array("point.*"), F.col("row"), sample_size)
    )

    def assign_cells(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        yield batch.append_column(
            "cell", pa.array(sample_index.tree.home(_coordinates(batch)))
        )

    def replicate_to_candidate_cells(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        coords = _coordinates(batch)
        indices, cells = sample_index.tree.within_reach(
            coords, sample_index.nearest(coords, k)[0][:, -1] + DISTANCE_TOLERANCE
        )
        yield batch.take(indices).append_column("cell", pa.array(cells))

    def find_cell_neighbors(cell_points: pa.Table, cell_queries: pa.Table) -> pa.Table:
        sorted_points = cell_points.take(
            pc.sort_indices(pc.struct_field(cell_points["row"], 0))
        )
        distances, indices = _Index(_coordinates(sorted_points)).nearest(
            _coordinates(cell_queries), k
        )
        neighbor_rows = sorted_points["row"].take(indices.ravel()).combine_chunks()
        entries = pa.StructArray.from_arrays(
            [distances.ravel(), *neighbor_rows.flatten()], ["distance", *row_type.names]
        )
        return pa.table(
            {
                "point": cell_queries["point"],
                "found": split_into_lists(entries, len(indices)),
            }
        )

    unique_queries = repartition_if_small(
        queries.select(query_point).distinct(), xxhash64("point")
    )
    neighbor_type = StructType([StructField("distance", DoubleType()), *row_type])
    candidates_df = search_cells(
        map_batches(points, assign_cells, StructType([*points.schema, CELL])),
        map_batches(
            unique_queries,
            replicate_to_candidate_cells,
            StructType([*unique_queries.schema, CELL]),
        ),
        find_cell_neighbors,
        StructType().add("point", point_type).add("found", ArrayType(neighbor_type)),
        POINTS_PER_BLOCK,
    )
    top_k = F.slice(sort_array(flatten(collect_list("found"))), 1, k)
    neighbors_df = materialize_as_parquet(
        candidates_df.groupBy(*point_keys)
        .agg(top_k.alias("neighbors"))
        .select("point", "neighbors")
    )
    return skew_join(
        queries.select("*", query_point),
        neighbors_df,
        ["point"],
        queries.columns,
        "inner",
    ).drop("point")


def predict_by_neighbors(
    train: DataFrame,
    queries: DataFrame,
    key: str,
    features: Sequence[str],
    k: int,
    vote_on: str,
    average: str,
    metric: str = "euclidean",
) -> DataFrame:
    """Add ``neighbors`` and the k-NN predictions ``vote`` and ``mean`` to each query.

    ``vote`` is the neighbours' most frequent ``vote_on`` value, with ties going to the lowest. ``mean`` is the mean
    of their ``average`` column.
    """
    neighbors_df = nearest_neighbors(
        train, queries, key, features, k, [vote_on, average], metric
    )
    labels = F.col("neighbors")[vote_on]
    values = F.col("neighbors")[average]
    negated_counts = transform(
        labels,
        lambda label: struct(
            -size(F.filter(labels, lambda other: other == label)), label.alias("name")
        ),
    )
    mean = aggregate(values, lit(0.0), lambda acc, x: acc + x) / size(values)
    return neighbors_df.withColumns(
        {"vote": array_min(negated_counts)["name"], "mean": mean}
    )


def _to_euclidean_point(
    features: Sequence[str], distance: Distance, side: int
) -> Column:
    """Map features to coordinates whose squared Euclidean distance between sides 0 and 1 equals the requested metric.

    For cosine distance, vectors are scaled to norm sqrt(1/2), and each side's zero vectors get a dedicated axis.
    """
    coords = [col(name).cast("double") for name in features]
    if distance.metric == "cosine":
        scaled_norm = sqrt(2 * total(coord * coord for coord in coords))
        coords = [
            when(scaled_norm > 0, coord / scaled_norm).otherwise(0.0)
            for coord in coords
        ]
        coords += [
            (1 - signum(scaled_norm)) * 0.5**0.5 * int(side == axis)
            for axis in range(2)
        ]
    return struct(*[coord.alias(f"x{i}") for i, coord in enumerate(coords)]).alias(
        "point"
    )


class _Index:
    """In-memory k-d tree index over the points held by one task."""

    def __init__(self, points: np.ndarray):
        self.points = points
        self.tree = KDTree.of(points, POINTS_PER_LEAF)
        self.members = _row_indices_by_value(self.tree.home(points))

    def nearest(self, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return rounded squared distances and indices of each query's nearest points. Ties go to the lower index."""
        k = min(k, len(self.points))
        distances = np.empty((len(queries), k))
        indices = np.empty((len(queries), k), np.intp)
        for leaf, query_indices in _row_indices_by_value(
            self.tree.home(queries)
        ).items():
            initial_candidates = (
                self.members[leaf]
                if len(self.members[leaf]) >= k
                else np.arange(len(self.points))
            )
            for rows in np.array_split(
                query_indices, -(-len(query_indices) // QUERIES_PER_COMPARISON)
            ):
                radii = (
                    self._among(queries[rows], initial_candidates, k)[0][:, -1]
                    + DISTANCE_TOLERANCE
                )
                leaves = np.unique(self.tree.within_reach(queries[rows], radii)[1])
                candidates = np.sort(
                    np.concatenate(
                        [self.members[candidate_leaf] for candidate_leaf in leaves]
                    )
                )
                distances[rows], indices[rows] = self._among(
                    queries[rows], candidates, k
                )
        return distances, indices

    def _among(
        self, queries: np.ndarray, candidates: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        squared_distances = sum(
            (query_coord[:, None] - point_coord) ** 2
            for query_coord, point_coord in zip(queries.T, self.points[candidates].T)
        )
        rounded = squared_distances.round(DISTANCE_DECIMALS)
        # Tie-breaking needs a stable sort, which is fast once all distances beyond the k-th are set to infinity.
        rounded[rounded > np.partition(rounded, k - 1, axis=1)[:, [k - 1]]] = np.inf
        order = np.argsort(rounded, axis=1, kind="stable")[:, :k]
        return np.take_along_axis(rounded, order, axis=1), candidates[order]


def _coordinates(rows: pa.RecordBatch | pa.Table) -> np.ndarray:
    return np.column_stack([coord.to_numpy() for coord in rows["point"].flatten()])


def _row_indices_by_value(values: np.ndarray) -> dict[int, np.ndarray]:
    order = np.argsort(values, kind="stable")
    unique_values, offsets = np.unique(values[order], return_index=True)
    return dict(zip(unique_values.tolist(), np.split(order, offsets[1:])))
