import math

import numpy as np
import pytest
from pyspark.sql.functions import lit

from modelyard.llm import embedding_dedup, jobs
from modelyard.llm.embedding_dedup import SimilarityConfig, near_duplicate_vectors
from modelyard.llm.hyperplanes import (
    SignHash,
    label_connected_components,
    rescale_vectors,
)

SCHEMA = "vec_id bigint, label int, embedding array<double>"


def reference_groups(rows, threshold=0.98):
    """Compute (vec_id, n_links, component_id, kept) by comparing all pairs. Assumes valid vectors of equal dimension."""
    ids, labels, vectors = map(np.array, zip(*rows))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= threshold) & (
        labels == labels[:, None]
    )
    component_ids = ids
    while (
        (updated_ids := np.where(adjacency, component_ids, ids.max()).min(axis=1))
        != component_ids
    ).any():
        component_ids = updated_ids
    return sorted(
        zip(
            ids.tolist(),
            (adjacency.sum(axis=1) - 1).tolist(),
            component_ids.tolist(),
            (ids == component_ids).tolist(),
        )
    )


def random_cluster(rng, size, noise):
    return rng.standard_normal(24) + noise * rng.standard_normal((size, 24))


def make_embedding_rows(rng, vectors, n_labels=1):
    ids = rng.permutation(len(vectors))
    labels = rng.integers(n_labels, size=len(vectors))
    return list(zip(ids.tolist(), labels.tolist(), vectors.tolist()))


def collect_groups(df, *args, **columns):
    rows = near_duplicate_vectors(df, *args, **columns).collect()
    return sorted(map(tuple, rows), key=lambda row: row[0] or 0)


def test_chains_duplicates_and_clusters_match_brute_force(table, nothing_broadcast):
    rng = np.random.default_rng(1)
    arc = np.pad(
        [[math.cos(step / 6), math.sin(step / 6)] for step in range(12)],
        ((0, 0), (0, 22)),
    )
    mixed_cluster = random_cluster(
        rng, 200, rng.choice([0.01, 0.08, 0.14, 0.2], (200, 1))
    )
    clusters = [
        random_cluster(rng, size, noise)
        for size, noise in [(150, 9.0), (80, 0.14), (60, 0.0), *[(3, 0.12)] * 30]
    ]
    rows = make_embedding_rows(
        rng,
        np.vstack([arc, arc, arc, mixed_cluster, mixed_cluster[:40], *clusters]),
        n_labels=2,
    )
    assert collect_groups(
        table(SCHEMA, *rows), SimilarityConfig(miss_rate=1e-8, block_rows=16)
    ) == reference_groups(rows)


def test_dense_cluster_skips_pairwise_comparisons(table, monkeypatch):
    rng = np.random.default_rng(2)
    tile_row_counts = []
    original_tiles = embedding_dedup._tiles
    monkeypatch.setattr(
        embedding_dedup,
        "_tiles",
        lambda df: tile_row_counts.append(original_tiles(df).count())
        or original_tiles(df),
    )
    rows = make_embedding_rows(
        rng, np.vstack([random_cluster(rng, 2000, 0.02), random_cluster(rng, 50, 9.0)])
    )
    assert collect_groups(
        table(SCHEMA, *rows), SimilarityConfig(block_rows=32)
    ) == reference_groups(rows)
    assert tile_row_counts[0] < 4 * len(rows)


def test_handles_edge_case_rows(table):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0, 0.0],
        *[[1.0, value, 0.0] for value in (None, math.nan, math.inf, -math.inf)],
    ]
    rows = [(100 + i, 1, vector) for i, vector in enumerate(invalid_vectors * 2)]
    rows += [
        (1, None, [1.0, 0.0, 0.0]),
        (2, None, [1.0, 0.0, 0.0]),
        (3, 2, [1.0, 0.0]),
        (4, 2, [1.0, 0.0, 0.0]),
    ]
    expected = [(row[0], 0, row[0], True) for row in rows]
    rows += [
        (5, 3, [1e300, 1e300]),
        (6, 3, [1e-300, 1e-300]),
        (None, 3, [1.0, 1.0]),
        (7, 3, [-1.0, -1.0]),
    ]
    expected += [
        (5, 2, 5, True),
        (6, 2, 5, False),
        (None, 2, 5, False),
        (7, 0, 7, True),
    ]
    # The cosine similarity of these two vectors is exactly 49 / 50.
    rows += [(8, 4, [7.0, 1.0, 0.0]), (8, 4, [7.0, 1.0, 0.0]), (9, 4, [7.0, 0.0, 1.0])]
    expected += [(8, 2, 8, True), (8, 2, 8, True), (9, 2, 8, False)]
    conflicting_columns = {
        name: lit(name)
        for name in ("node", "vector", "content", "n_links", "kept", "_salt", "a.b")
    }
    assert collect_groups(
        table(SCHEMA, *rows).withColumns(conflicting_columns)
    ) == sorted(expected, key=lambda row: row[0] or 0)


def test_handles_no_label_column_and_empty_input(table):
    df = table(SCHEMA, (1, 1, [1.0, 2.0]), (2, None, [2.0, 4.1]))
    assert collect_groups(df, label_column=None) == [(1, 1, 1, True), (2, 1, 1, False)]
    assert collect_groups(table(SCHEMA)) == []


def test_duplicate_embeddings_job_matches_brute_force(spark, data):
    rows = (
        spark.read.parquet(f"{data}/embeddings.parquet")
        .select("vec_id", "label", "embedding")
        .collect()
    )
    assert sorted(
        map(tuple, jobs.duplicate_embeddings(spark, data).collect())
    ) == reference_groups(rows)


@pytest.mark.parametrize("n_vectors", [10**3, 10**10])
def test_lsh_meets_target_miss_rate_at_threshold(n_vectors):
    first, orthogonal = np.random.default_rng(3).standard_normal((2, 4000, 64))
    first /= np.linalg.norm(first, axis=1, keepdims=True)
    orthogonal -= first * (first * orthogonal).sum(axis=1, keepdims=True)
    second = 0.98 * first + math.sqrt(1 - 0.98**2) * orthogonal / np.linalg.norm(
        orthogonal, axis=1, keepdims=True
    )
    hasher = SignHash.sized_for(n_vectors, 0.98, miss_rate=0.02)
    assert (
        hasher.signatures(rescale_vectors(first))
        == hasher.signatures(rescale_vectors(second))
    ).any(axis=1).mean() > 0.97


def test_connected_components_are_labelled_by_min_node():
    assert label_connected_components(
        7, np.array([5, 3, 4, 1]), np.array([3, 4, 0, 6])
    ).tolist() == [0, 1, 2, 0, 0, 0, 1]


def test_drop_near_duplicates_preserves_all_columns(table, nothing_broadcast):
    expected = [
        (1, 0, [1.0, 0.0]),
        (1, 0, [1.0, 0.0]),
        (3, 1, [1.0, 0.0]),
        (4, 0, None),
        (5, None, [1.0, 0.0]),
    ]
    duplicates = [(2, 0, [1.0, 0.01]), (None, 0, [2.0, 0.0])]
    df = table(SCHEMA, *expected, *duplicates).withColumns(
        {name: lit(name) for name in ("key", "row", "kept", "a.b")}
    )
    deduped_df = embedding_dedup.drop_near_duplicate_vectors(df)
    assert (
        deduped_df.columns == df.columns
        and sorted(row[:3] for row in deduped_df.collect()) == expected
    )
    assert embedding_dedup.drop_near_duplicate_vectors(df.limit(0)).collect() == []
