"""Exact top-k inner product search over sharded ball trees.

Points are hash-partitioned into shards and queries into blocks, both of bounded size, and a task searches one shard
for one block. Shards are processed in rounds of increasing size. After each round, every query's current k-th best
score is saved and used as a lower bound in later shards, to prune tree nodes early and emit only better results.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    transform,
    when,
)

from modelyard.functions.columns import col
from modelyard.llm.ball_tree import LOWEST_SCORE, TopKSearch
from modelyard.plans.sizing import core_count, create_local_dataframe
from modelyard.plans.tasks import ship_package
from modelyard.plans.workspace import materialize_as_parquet

SEARCH_RESULT_SCHEMA = "query_id bigint, vec_id bigint, score bigint"
NUMBERS_PER_SHARD = 2**21
MAX_POINTS_PER_SHARD = 2**16
MAX_QUERIES_PER_BLOCK = 2**14
WAVE_GROWTH = 16


def quantize(vector: Column, scale: int) -> Column:
    """Quantize each component to ``floor(scale * x)``, clamped to int64. Return null if any is null or non-finite."""
    all_finite = forall(vector, lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    return when(
        all_finite, transform(vector, lambda x: floor(x.cast("double") * scale))
    )


def top_inner_products(
    points: DataFrame,
    queries: DataFrame,
    k: int,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    numbers_per_shard: int = NUMBERS_PER_SHARD,
) -> DataFrame:
    """Return ``query_id``, 1-based ``rank``, ``vec_id`` and ``score`` for up to ``k`` top-scoring points per query.

    Both inputs need an integer id and an integer vector. A query never matches its own id, and ties go to the smaller
    id. Rows with a null id, vector or component are dropped, and duplicate rows are removed. Different vectors with the
    same id are separate points, but share one ranking as queries. Shorter vectors are zero-padded, and scores are
    clamped to the int64 range. Other columns are ignored, and empty input returns no rows.
    """
    if k < 1:
        raise ValueError("k must be positive")
    spark = points.sparkSession
    points, queries = (
        _select_valid_vectors(df, id_column, vector_column) for df in (points, queries)
    )
    n_shards = max(
        _parts(points, numbers_per_shard, MAX_POINTS_PER_SHARD),
        min(core_count(points), WAVE_GROWTH),
    )
    n_blocks = _parts(queries, numbers_per_shard, MAX_QUERIES_PER_BLOCK)
    points = points.withColumn("shard", pmod(F.hash("id", "vector"), lit(n_shards)))
    queries = queries.withColumn("block", pmod(F.hash("id", "vector"), lit(n_blocks)))

    ship_package(spark)
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    top_k_df = create_local_dataframe(spark, [], f"{SEARCH_RESULT_SCHEMA}, rank int")
    next_shard = 0
    while next_shard < n_shards:
        shard_ids = range(next_shard, min(max(1, next_shard * WAVE_GROWTH), n_shards))
        min_scores = top_k_df.filter(F.col("rank") == k).select(
            F.col("query_id").alias("id"), F.col("score").alias("floor")
        )
        n_partitions = min(
            len(shard_ids) * n_blocks,
            int(spark.conf.get("spark.sql.shuffle.partitions")),
        )
        shards = _replicate_and_group(
            points.filter(F.col("shard").between(shard_ids[0], shard_ids[-1])),
            "block",
            range(n_blocks),
            n_partitions,
        )
        blocks = _replicate_and_group(
            queries.join(min_scores, "id", "left"), "shard", shard_ids, n_partitions
        )
        candidates = shards.cogroup(blocks).applyInArrow(
            lambda shard, block: _search_shard(shard, block, k), SEARCH_RESULT_SCHEMA
        )
        top_k_df = materialize_as_parquet(
            top_k_df.drop("rank")
            .union(candidates)
            .withColumn("rank", rank)
            .filter(F.col("rank") <= k)
        )
        next_shard = shard_ids.stop
    return top_k_df.select("query_id", "rank", "vec_id", "score")


def _select_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    vectors = df.select(
        col(id_column).cast("bigint"), col(vector_column).cast("array<bigint>")
    ).toDF("id", "vector")
    return materialize_as_parquet(
        vectors.filter(
            F.col("id").isNotNull() & forall("vector", lambda x: x.isNotNull())
        ).distinct()
    )


def _parts(df: DataFrame, max_elements: int, max_rows: int) -> int:
    n_rows, n_dims = df.agg(count("*"), F.max(size("vector"))).first()
    return max(
        1,
        math.ceil(n_rows * (n_dims or 0) / max_elements),
        math.ceil(n_rows / max_rows),
    )


def _replicate_and_group(
    df: DataFrame, key_column: str, key_values: range, n_partitions: int
) -> GroupedData:
    replicated_df = df.withColumn(
        key_column, explode(sequence(lit(key_values[0]), lit(key_values[-1])))
    )
    return replicated_df.repartition(n_partitions, "shard", "block").groupBy(
        "shard", "block"
    )


def _to_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    vectors = vectors.combine_chunks()
    sizes = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(sizes), sizes.max()), np.int64)
    matrix[np.arange(sizes.max()) < sizes[:, None]] = vectors.flatten().to_numpy()
    return matrix


def _search_shard(shard: pa.Table, block: pa.Table, k: int) -> pa.Table:
    query_ids = point_ids = scores = np.empty(0, np.int64)
    if len(shard) and len(block):
        shard = shard.sort_by("id")
        points = _to_matrix(shard["vector"])
        queries = _to_matrix(block["vector"])
        n_dims = min(points.shape[1], queries.shape[1])
        point_ids = shard["id"].to_numpy()
        query_ids = block["id"].to_numpy()
        min_scores = block["floor"].fill_null(LOWEST_SCORE).to_numpy()
        searcher = TopKSearch(
            points[:, :n_dims], point_ids, queries[:, :n_dims], query_ids, min_scores, k
        )
        query_indices, point_indices, scores = searcher.search()
        query_ids = query_ids[query_indices]
        point_ids = point_ids[point_indices]
    return pa.table({"query_id": query_ids, "vec_id": point_ids, "score": scores})
