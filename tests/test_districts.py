"""Tests that probing once per district (group of leaves) returns the same neighbors as probing each leaf."""

import numpy as np

from modelyard.models import neighbor_index


def test_districts_reduce_probe_count_without_changing_neighbors(table, monkeypatch):
    def instrumented_search_cells(
        points, probes, *args, search_cells=neighbor_index.search_cells
    ):
        probe_counts.append(probes.count())
        return search_cells(points, probes, *args)

    def collect_neighbor_ids():
        neighbors_df, _ = neighbor_index.approximate_neighbors(
            df, df, "id", 4, n_trials=100
        )
        return neighbors_df.sort("id").select("neighbors.id").collect()

    monkeypatch.setattr(neighbor_index, "POINTS_PER_LEAF", 16)
    monkeypatch.setattr(neighbor_index, "MIN_LEAVES_PER_BRANCH", 32)
    monkeypatch.setattr(neighbor_index, "search_cells", instrumented_search_cells)
    vectors = np.random.default_rng(3).normal(size=(2000, 12))
    probe_counts = []
    df = table("id long, vector array<double>", *enumerate(vectors.tolist()))
    district_neighbors = collect_neighbor_ids()
    monkeypatch.setattr(neighbor_index, "LEAVES_PER_DISTRICT", 1)
    monkeypatch.setattr(neighbor_index, "NUMBERS_PER_CHOICE", 0)
    assert (
        district_neighbors == collect_neighbor_ids()
        and probe_counts[0] < probe_counts[1] / 3
    )
