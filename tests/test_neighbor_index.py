"""Validate approximate nearest neighbors and the fairness flip test against brute-force pairwise distances."""

import json

import numpy as np
import pandas as pd
import pytest

from modelyard.jobs import fairness
from modelyard.jobs.inputs import CONTACT_NUMBERS, CONTACT_TEXTS
from modelyard.models import neighbor_index
from modelyard.models.distances import Distance
from modelyard.models.neighbor_index import approximate_neighbors
from modelyard.models.neighbors import nearest_neighbors
from modelyard.plans import groups
from tests.compare import read_pandas

SCHEMA = "id long, shop string, vector array<double>"


def pairwise_distances(queries, points, metric):
    if metric == "euclidean":
        return (
            (queries**2).sum(axis=1)[:, None]
            + (points**2).sum(axis=1)
            - 2 * queries @ points.T
        )
    norm_products = np.outer(
        np.linalg.norm(queries, axis=1), np.linalg.norm(points, axis=1)
    )
    return 1 - queries @ points.T / np.where(norm_products > 0, norm_products, 1)


@pytest.mark.parametrize("metric", ["cosine", "euclidean"])
def test_category_index_distances_match_one_hot_distances(metric):
    rng = np.random.default_rng(0)
    numeric = rng.normal(size=(60, 2))
    categories = rng.integers(0, [3, 100], (60, 2))
    one_hot = np.hstack(
        [numeric, np.eye(3)[categories[:, 0]], np.eye(100)[categories[:, 1]]]
    )
    indexed = np.hstack([numeric, categories])
    expected = pairwise_distances(one_hot, one_hot, metric)
    np.testing.assert_allclose(
        Distance(metric, [3, 100]).between(indexed, indexed), expected, atol=1e-12
    )
    with pytest.raises(ValueError, match="metric"):
        Distance("manhattan")


def test_two_level_index_meets_recall_target_without_full_scan(table, monkeypatch):
    monkeypatch.setattr(neighbor_index, "POINTS_PER_LEAF", 16)
    monkeypatch.setattr(neighbor_index, "MIN_LEAVES_PER_BRANCH", 8)
    monkeypatch.setattr(groups, "ROWS_PER_PIECE", 1000)
    vectors = np.random.default_rng(1).normal(size=(7000, 6))
    vectors[::3] = 0.25
    query_shops = ["big", "big", "big", None, "tiny"] * 199 + ["new"] * 5
    shops = np.array(["big"] * 5500 + [None] * 497 + ["tiny"] * 3 + query_shops)
    df = table(SCHEMA, *zip(range(7000), shops, vectors.tolist()))
    train_df = df.where("id < 6000")
    query_df = df.where("id >= 6000")
    result_df, stats = approximate_neighbors(
        train_df, query_df, "id", 5, Distance("euclidean"), ["shop"], n_trials=400
    )

    distance_matrix = pairwise_distances(vectors[6000:], vectors[:6000], "euclidean")
    hits = []
    distance_matrix[shops[6000:, None] != shops[:6000]] = np.inf
    for row, distances in zip(
        result_df.sort("id").collect(), distance_matrix, strict=True
    ):
        ids = [neighbor.id for neighbor in row.neighbors]
        assert len(set(ids)) == min(5, np.isfinite(distances).sum())
        assert [neighbor.distance for neighbor in row.neighbors] == pytest.approx(
            sorted(distances[ids]), abs=1e-9
        )
        hits += list(distances[ids] <= np.sort(distances)[4] + 1e-9)
    assert (
        np.mean(hits) > 0.92
        and stats.recall >= 0.95
        and 1 < stats.branches < 8
        and stats.leaves < 30
    )


def test_approximate_neighbors_handles_empty_inputs(table):
    df = table(SCHEMA, (1, "a", [1.0]))
    assert approximate_neighbors(df.limit(0), df, "id", 3).rows.first().neighbors == []
    assert approximate_neighbors(df, df.limit(0), "id", 3).rows.collect() == []


def test_exact_neighbors_with_cosine_distance(table):
    points = np.random.default_rng(2).normal(size=(2100, 3)).round(1)
    points[::100] = 0
    df = table(
        "id long, x double, y double, z double",
        *[(key, *point) for key, point in enumerate(points.tolist())]
    )
    result_df = nearest_neighbors(
        df.where("id < 2000"), df.where("id >= 2000"), "id", "xyz", 4, metric="cosine"
    )
    expected = np.sort(pairwise_distances(points[2000:], points[:2000], "cosine"))[
        :, :4
    ]
    distances = [
        row[0] for row in result_df.sort("id").select("neighbors.distance").collect()
    ]
    np.testing.assert_allclose(distances, expected, atol=1e-6)


@pytest.mark.parametrize(
    "tables, metric", [("data", "cosine"), ("awkward_data", "euclidean")]
)
def test_flip_test_compares_singles_to_nearest_non_singles(
    spark, request, tmp_path, tables, metric
):
    data_dir = request.getfixturevalue(tables)
    result = (
        fairness.flips_of_singles(spark, data_dir, str(tmp_path), metric)
        .toPandas()
        .set_index("request_id")
    )
    requests = (
        read_pandas(data_dir, "captured_predictions")
        .drop_duplicates("request_id")
        .reset_index(drop=True)
    )
    requests = requests.join(
        pd.DataFrame([features or {} for features in requests.features])
    ).set_index("request_id")
    valid = requests[requests.score.between(0, 1) & requests.marital.notna()]
    numeric = valid[list(CONTACT_NUMBERS)]
    categorical = valid[[name for name in CONTACT_TEXTS if name != "marital"]]
    vectors = (
        ((numeric - numeric.mean()) / numeric.std(ddof=0))
        .fillna(0)
        .join(pd.get_dummies(categorical, dummy_na=True))
    )
    assert sorted(result.index) == sorted(valid.index[valid.marital == "single"])

    hits = []
    for endpoint, singles in result.groupby("endpoint"):
        candidates = valid.index[
            (valid.endpoint == endpoint) & (valid.marital != "single")
        ]
        distance_matrix = pairwise_distances(
            *(vectors.loc[ids].to_numpy(float) for ids in (singles.index, candidates)),
            metric
        )
        for row, distances in zip(singles.itertuples(), distance_matrix):
            neighbors = list(row.neighbor_ids)
            assert neighbors == sorted(set(neighbors) & set(candidates)) and len(
                neighbors
            ) == min(5, len(candidates))
            assert row.predicted == (valid.score[row.Index] >= 0.5)
            vote = (
                int((valid.score[neighbors] >= 0.5).mean() >= 0.5)
                if neighbors
                else np.nan
            )
            assert [row.neighbor_predicted, row.flip] == pytest.approx(
                [vote, vote - row.predicted], nan_ok=True
            )
            hits += [
                (distances < distance - 1e-6).sum() <= 4
                for distance in distances[candidates.get_indexer(neighbors)]
            ]
    assert (
        sum(hits) >= 0.92 * len(hits)
        and json.loads((tmp_path / "search.json").read_text())["recall"] >= 0.95
    )
    report = (
        pd.read_parquet(tmp_path / "report")
        .set_index("endpoint")
        .mean_flip.sort_index()
    )
    np.testing.assert_allclose(report, result.groupby("endpoint").flip.mean())
