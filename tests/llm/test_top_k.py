import math

import numpy as np
from pyspark.sql.functions import col, lit

from modelyard.llm import jobs
from modelyard.llm.ball_tree import LOWEST_SCORE, TopKSearch
from modelyard.llm.top_k import quantize, top_inner_products
from tests.compare import read_pandas

SCHEMA = "vec_id bigint, embedding array<bigint>"


def brute_force_search(points, queries, k):
    results = []
    for query_id, query in queries:
        scores = [
            (sum(a * b for a, b in zip(query, point)), vec_id)
            for vec_id, point in points
            if vec_id != query_id
        ]
        top_k = sorted(
            (-max(-(2**63), min(score, 2**63 - 1)), vec_id) for score, vec_id in scores
        )[:k]
        results += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(top_k, 1)
        ]
    return sorted(results)


def test_search_is_exact_with_ties_across_shards_and_blocks(table):
    vectors = np.random.default_rng(0).integers(-3, 4, (5000, 4))
    vectors[::3] = 3
    points = list(enumerate(vectors.tolist(), start=-100))
    df = table(SCHEMA, *points, *points[:50]).withColumns(
        {"shard": lit("x"), "id": lit(1), "score": lit(2)}
    )
    result_df = top_inner_products(
        df, df.where("vec_id % 17 = 0"), 5, numbers_per_shard=1000
    )
    assert sorted(result_df.collect()) == brute_force_search(
        points, [point for point in points if point[0] % 17 == 0], 5
    )


def test_search_handles_edge_case_vectors(table):
    points = [
        (0, [2**40, 1]),
        (1, [2**40, 3]),
        (2, [-(2**41)]),
        (3, []),
        (4, [0, 0, 7]),
        (5, [2**20 + 1, 1]),
        (6, [1]),
    ]
    df = table(SCHEMA, *points, (7, None), (8, [1, None]), (None, [9, 9]))
    assert sorted(top_inner_products(df, df, 10).collect()) == brute_force_search(
        points, points, 10
    )
    assert top_inner_products(table(SCHEMA), df, 3).count() == 0
    assert top_inner_products(df, table(SCHEMA), 3).count() == 0


def test_bounds_and_score_thresholds_prune_clustered_points():
    rng = np.random.default_rng(0)
    points = rng.integers(-999, 999, (64, 8)).repeat(128, axis=0) + rng.integers(
        -9, 9, (8192, 8)
    )
    args = points, np.arange(8192), points[:1], np.array([0])
    baseline_search = TopKSearch(*args, np.array([LOWEST_SCORE]), k=3)
    _, _, scores = baseline_search.search()
    assert (
        scores.tolist() == sorted(points[1:] @ points[0], reverse=True)[:3]
        and baseline_search.n_scored < 2000
    )
    high_threshold_search = TopKSearch(*args, scores[:1] * 9, k=3)
    assert len(high_threshold_search.search()[0]) == high_threshold_search.n_scored == 0


def test_quantize_rounds_down_and_returns_null_for_non_finite_vectors(table):
    vectors = [[0.5, -0.001], [], [math.nan], [1.0, -math.inf], [None], None]
    actual = (
        table("v array<float>", *zip(vectors)).select(quantize(col("v"), 256)).collect()
    )
    assert [row[0] for row in actual] == [[128, -1], [], None, None, None, None]


def test_nearest_embeddings_job_matches_brute_force(spark, data):
    rows = read_pandas(data, "embeddings").itertuples()
    points = [
        (row.vec_id, [math.floor(256 * float(x)) for x in row.embedding])
        for row in rows
    ]
    expected = brute_force_search(
        points, [point for point in points if point[0] % 50 == 0], 5
    )
    assert sorted(jobs.nearest_embeddings(spark, data).collect()) == expected
