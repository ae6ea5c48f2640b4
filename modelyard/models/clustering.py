"""k-means clustering on an array column, keeping the best of several MLlib runs."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    array_min,
    array_position,
    arrow_udf,
    count,
    xxhash64,
)

from modelyard.models.base import FittedModel, NoRowsError
from modelyard.plans.parallel import parallel_map
from modelyard.plans.passes import lists_to_matrix, matrix_to_lists
from modelyard.plans.sizing import in_fixed_layout
from modelyard.plans.tasks import ship_package
from modelyard.plans.workspace import materialize

VECTORS_PER_TASK = 5000


@dataclass(eq=False)
class Clusters(FittedModel):
    """Adds ``cluster``, the index of the centre nearest to ``vector``, and the Euclidean ``distance`` to it."""

    centres: list[list[float]]

    def _transform(self, df: DataFrame) -> DataFrame:
        @arrow_udf("array<double>")
        def compute_distances(vectors: pa.Array) -> pa.Array:
            matrix = lists_to_matrix(vectors).astype(np.float64)
            return matrix_to_lists(
                np.column_stack(
                    [np.linalg.norm(matrix - centre, axis=1) for centre in self.centres]
                )
            )

        ship_package(df.sparkSession)
        min_distance = array_min("distance")
        cluster = (array_position("distance", min_distance) - 1).cast("int")
        return df.withColumn("distance", compute_distances("vector")).withColumns(
            {"cluster": cluster, "distance": min_distance}
        )


def fit_clusters(
    df: DataFrame, k: int, restarts: int = 3, max_iter: int = 300, seed: int = 0
) -> Clusters:
    """Cluster vectors with no missing values. Run each restart to convergence or ``max_iter``; keep the lowest cost."""
    n_rows, approx_n_distinct = df.agg(
        count("*"), approx_count_distinct("vector")
    ).first()
    if n_rows == 0:
        raise NoRowsError("no vectors to cluster")
    if (
        approx_n_distinct <= 2 * k
        and len(distinct_rows := df.select("vector").distinct().take(k + 1)) <= k
    ):
        return Clusters(sorted(row.vector for row in distinct_rows))
    hashed_df = df.select("vector", xxhash64("*").alias("row_hash"))
    partitioned_df = in_fixed_layout(
        hashed_df, n_rows, "row_hash", rows_per_task=VECTORS_PER_TASK
    )
    features_df = materialize(
        partitioned_df.select(array_to_vector("vector").alias("features"))
    )

    def fit_kmeans(restart: int) -> KMeansModel:
        return KMeans(k=k, maxIter=max_iter, seed=seed + restart).fit(features_df)

    models = parallel_map(df.sparkSession, fit_kmeans, range(restarts), restarts)
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return Clusters(sorted(centre.tolist() for centre in best_model.clusterCenters()))
