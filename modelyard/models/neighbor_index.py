"""Approximate nearest-neighbour search for high-dimensional vectors, using a two-level inverted file (IVF) index.

The index is stored as DataFrames. Points are clustered into leaves of about a thousand, and leaves belong to branches.
A query is compared with the branch centroids of its group, then with the leaf centroids of its nearest branches, and
finally with the points in its nearest leaves. Each step is a cogroup over bounded chunks, so neither points nor
centroids are collected or broadcast. Nearby leaves are grouped into a district, and a query is shuffled to a district
only once, however many of its leaves it probes.

The number of cells to probe is calibrated on the data: one pass finds the exact neighbours of a fixed-size random
sample of queries, and the search probes enough cells to reach the target recall on that sample.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    coalesce,
    collect_list,
    flatten,
    least,
    lit,
    posexplode,
    row_number,
    size,
    sort_array,
    sqrt,
    struct,
    to_json,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from modelyard.functions.columns import col
from modelyard.functions.vectors import fingerprint
from modelyard.models.distances import (
    Distance,
    find_k_nearest,
    smallest_k,
    squared_distances,
)
from modelyard.plans.cells import KDTree, search_cells
from modelyard.plans.copies import deduplicate
from modelyard.plans.groups import apply_to_group_chunks
from modelyard.plans.parallel import run_concurrently
from modelyard.plans.parameters import sum_rows
from modelyard.plans.passes import aggregate_batches, lists_to_matrix, matrix_to_lists
from modelyard.plans.sizing import skew_join, create_local_dataframe
from modelyard.plans.tasks import ship_package
from modelyard.plans.workspace import materialize_as_parquet, discard

POINTS_PER_LEAF = 1024
MIN_LEAVES_PER_BRANCH = 1024
# Each leaf of a district takes one bit of a 64-bit mask.
LEAVES_PER_DISTRICT = 62
# If a group's centroids hold at most this many values, one task selects both the branches and the leaves for a query.
NUMBERS_PER_CHOICE = 2**22
QUERIES_PER_CENTRE = 4
# Rounding keeps floating-point noise from breaking ties between equal vectors.
DISTANCE_DECIMALS = 13
# Fraction of the allowed recall loss allocated to branch selection.
BRANCH_MISSES = 1 / 3


@dataclass(frozen=True)
class ProbeBudget:
    """Number of branches and leaves to probe per query, and the resulting recall on the sampled queries."""

    branches: int = 1
    leaves: int = 1
    recall: float = 1.0


class NeighborSearchResult(NamedTuple):
    rows: DataFrame
    reach: ProbeBudget


def approximate_neighbors(
    train: DataFrame,
    queries: DataFrame,
    key: str,
    k: int,
    distance: Distance = Distance(),
    by: Sequence[str] = (),
    payload_cols: Sequence[str] = (),
    recall: float = 0.95,
    n_trials: int = 1024,
) -> NeighborSearchResult:
    """Add a ``neighbors`` column with each query's approximate ``k`` nearest training rows, or all if there are fewer.

    Each neighbour is a ``(distance, key, *payload_cols)`` struct. Both inputs need a ``vector`` column of finite values
    with the same dimension, and only rows that match on the ``by`` columns are compared.
    ``recall`` is measured on ``n_trials`` queries against all rows, so its standard error is at most
    ``sqrt(recall * (1 - recall) / n_trials)`` for tables of any size.
    """
    ship_package(train.sparkSession)
    scope = xxhash64(to_json(struct(lit(0), *map(col, by))))
    dedup_key = fingerprint(struct(scope, "vector"))
    # Among duplicate points, only the k lowest keys can be neighbours. Spark applies the limit before the shuffle.
    duplicate_rank = row_number().over(
        Window.partitionBy("copies").orderBy(F.col("row")[key])
    )
    columns = scope.alias("scope"), dedup_key.alias("copies"), "vector"
    ranked_df = train.select(
        *columns, struct(*map(col, [key, *payload_cols])).alias("row")
    ).withColumn("copy_no", duplicate_rank)
    points, unique_queries, trials = run_concurrently(
        train.sparkSession,
        lambda: materialize_as_parquet(ranked_df.filter(F.col("copy_no") <= k)),
        lambda: materialize_as_parquet(
            deduplicate(queries.select(*columns), ["copies"])
        ),
        lambda: queries.select(*columns, xxhash64("*").alias("draw"))
        .orderBy("draw")
        .limit(n_trials)
        .toArrow(),
    )
    neighbor_type = StructType(
        [StructField("distance", DoubleType()), *points.schema["row"].dataType]
    )
    empty_neighbors = array().cast(ArrayType(neighbor_type.toNullable()))
    if not len(trials) or points.isEmpty():
        return NeighborSearchResult(
            queries.withColumn("neighbors", empty_neighbors), ProbeBudget()
        )

    index = _Index.of(points, distance)
    reach = index.reach_for(trials, k, recall)
    schema = (
        StructType([unique_queries.schema["copies"]])
        .add("found", ArrayType(neighbor_type))
        .toNullable()
    )
    candidates_df = search_cells(
        index.by_district(),
        index.probes(unique_queries, reach, k),
        partial(_search_district, distance, k),
        schema,
    )
    top_k = F.slice(sort_array(flatten(collect_list("found"))), 1, k).alias("neighbors")
    neighbors_df = materialize_as_parquet(
        candidates_df.groupBy(F.col("copies").alias("_copies")).agg(top_k)
    )
    for table in (points, unique_queries, *index.tables):
        discard(table)
    joined_df = skew_join(
        queries.withColumn("_copies", dedup_key),
        neighbors_df,
        ["_copies"],
        list(map(col, queries.columns)),
    )
    return NeighborSearchResult(
        joined_df.withColumn("neighbors", coalesce("neighbors", empty_neighbors)).drop(
            "_copies"
        ),
        reach,
    )


@dataclass(frozen=True)
class _Index:
    """Two-level IVF index.

    ``points`` stores each point's branch ID in ``branch`` and its leaf ID in ``cell``. The centroid tables ``branches``
    and ``leaves`` store the parent ID in ``cell`` and the centroid's own ID in ``child``. Each leaf also has a
    ``district`` and a ``bit`` in that district's bitmask.

    If no group needs more than one branch, each group is its own branch and ``branches`` is None.
    """

    distance: Distance
    points: DataFrame
    branches: DataFrame | None
    leaves: DataFrame

    @classmethod
    def of(cls, points: DataFrame, distance: Distance) -> _Index:
        def n_leaves(n_points: Column) -> Column:
            return n_points / POINTS_PER_LEAF

        def n_branches(n_points: Column) -> Column:
            return least(
                n_leaves(n_points) / MIN_LEAVES_PER_BRANCH, sqrt(n_leaves(n_points))
            )

        branch_points = points.withColumn("cell", F.col("scope"))
        branches = None
        if (
            points.groupBy("scope")
            .count()
            .filter(n_branches(F.col("count")) > 1)
            .count()
        ):
            branch_points, branches = _split_cells(branch_points, distance, n_branches)
        leaf_points, leaves = _split_cells(
            branch_points.withColumn("branch", F.col("cell")), distance, n_leaves
        )
        if branches is not None:
            discard(branch_points)
        schema = StructType(
            [*leaves.schema, *StructType.fromDDL("district bigint, bit bigint")]
        )
        assign_districts = partial(_with_districts, LEAVES_PER_DISTRICT)
        district_leaves = materialize_as_parquet(
            leaves.groupBy("cell").applyInArrow(
                lambda branch_leaves: assign_districts(branch_leaves), schema
            )
        )
        discard(leaves)
        return cls(distance, leaf_points, branches, district_leaves)

    @property
    def tables(self) -> list[DataFrame]:
        return [
            table
            for table in (self.points, self.branches, self.leaves)
            if table is not None
        ]

    def by_district(self) -> DataFrame:
        """Return each point's ``vector`` and ``row``, with its district as ``cell`` and its leaf's ``bit``."""
        return self._in_districts(self.points.select("cell", "vector", "row"), "row")

    def probes(self, queries: DataFrame, reach: ProbeBudget, k: int) -> DataFrame:
        """Return one ``copies, vector, cell, bits`` row per query and probed district.

        ``bits`` is the bitmask of leaves to probe. Together, a query's probed leaves hold at least ``k`` points.
        """
        scope_stats = self.leaves.groupBy("scope").agg(
            F.count("*").alias("n"), F.sum(size("centre")).alias("numbers")
        )
        n_centres, n_values = scope_stats.agg(F.max("n"), F.max("numbers")).first()
        if self.branches is None or n_values <= NUMBERS_PER_CHOICE:
            centres = self.leaves
            if self.branches is not None:
                centres = centres.unionByName(self.branches, allowMissingColumns=True)
            schema = StructType(
                [
                    *queries.drop("scope").schema,
                    *StructType.fromDDL("cell bigint, bits bigint"),
                ]
            )
            build_probes = partial(_build_probes, self.distance, reach, k)
            chunk_size = QUERIES_PER_CENTRE * n_centres
            return apply_to_group_chunks(
                queries, centres, "scope", ["vector"], build_probes, schema, chunk_size
            )

        probes_df = queries.withColumnRenamed("scope", "cell")
        probes_df = materialize_as_parquet(
            _probe_child_cells(
                probes_df, self.branches, self.distance, reach.branches, k
            ).drop("gap", "size")
        )
        candidate_leaves = _probe_child_cells(
            probes_df, self.leaves, self.distance, reach.leaves, k, without=["vector"]
        )
        distance_window = Window.partitionBy("copies").orderBy("gap", "cell")
        is_needed = (row_number().over(distance_window) <= reach.leaves) | (
            F.sum("size").over(distance_window) - F.col("size") < k
        )
        selected_leaves = candidate_leaves.withColumn("is_needed", is_needed).filter(
            "is_needed"
        )
        leaf_masks = (
            self._in_districts(selected_leaves, "copies")
            .groupBy("copies", "cell")
            .agg(bit_or("bit").alias("bits"))
        )
        return leaf_masks.join(queries, "copies").select(
            "copies", "vector", "cell", "bits"
        )

    def _in_districts(self, df: DataFrame, salt_col: str) -> DataFrame:
        district_lookup = self.leaves.select(
            F.col("child").alias("cell"), "district", "bit"
        )
        return (
            skew_join(df, district_lookup, ["cell"], [salt_col], "inner")
            .drop("cell")
            .withColumnRenamed("district", "cell")
        )

    def reach_for(self, trials: pa.Table, k: int, recall: float) -> ProbeBudget:
        """Estimate the probe budget needed to reach ``recall`` on the sampled queries.

        The estimate is conservative: leaves are ranked across the whole group, not just within the probed branches.
        """
        scopes = trials["scope"].to_numpy()
        vectors = lists_to_matrix(trials["vector"])
        locate_neighbors = partial(
            _locate_exact_neighbors, self.distance, scopes, vectors, k
        )
        distances, *cells = aggregate_batches(
            self.points.select("scope", "vector", "branch", "cell"),
            locate_neighbors,
            _merge_exact_neighbors,
        )
        if not (is_valid := np.isfinite(distances)).any():
            return ProbeBudget()
        branch_ranks, leaf_ranks = (
            (
                cell_ids * 0
                if centres is None
                else _rank_cells(
                    centres, scopes, self.distance.located(vectors), cell_ids
                )
            )[is_valid]
            + 1
            for centres, cell_ids in zip((self.branches, self.leaves), cells)
        )
        n_branches = np.quantile(
            branch_ranks, 1 - BRANCH_MISSES * (1 - recall), method="higher"
        )
        leaves_needed = np.where(
            branch_ranks <= n_branches, leaf_ranks, np.iinfo(np.int32).max
        )
        n_leaves = np.quantile(leaves_needed, recall, method="higher")
        return ProbeBudget(
            int(n_branches), int(n_leaves), float((leaves_needed <= n_leaves).mean())
        )


def _split_cells(
    points: DataFrame, distance: Distance, n_children: Callable[[Column], Column]
) -> tuple[DataFrame, ...]:
    """Split each ``cell`` into child cells with one k-means iteration from randomly sampled seeds.

    Returns the points assigned to their new cells, and the centroids of the non-empty cells with their ``size``.
    """
    candidates_df = points.filter("copy_no = 1").withColumn(
        "draw", xxhash64("copies", "cell")
    )
    cell_stats = materialize_as_parquet(
        candidates_df.groupBy("cell").agg(
            F.count("*").alias("size"), F.min("draw").alias("lowest")
        )
    )
    is_sampled = F.col("draw") / 2.0**64 + 0.5 < n_children(F.col("size")) / F.col(
        "size"
    )
    seeds = skew_join(candidates_df, cell_stats, ["cell"], ["draw"], "inner").filter(
        is_sampled | (F.col("draw") == F.col("lowest"))
    )

    cogroup_inputs = points.select("cell", "scope", "vector"), seeds.select(
        "cell", F.col("draw").alias("child"), "vector"
    )
    schema = (
        "cell bigint, scope bigint, child bigint, n_points bigint, sums array<double>"
    )
    partial_sums = apply_to_group_chunks(
        *cogroup_inputs, "cell", ["vector"], partial(_sums_by_seed, distance), schema
    )
    group_cols = "cell", "scope", "child"
    by_dimension = partial_sums.select(
        *group_cols, "n_points", posexplode("sums")
    ).groupBy(*group_cols, "pos")
    means = by_dimension.agg((F.sum("col") / F.sum("n_points")).alias("mean")).groupBy(
        *group_cols
    )
    centres = materialize_as_parquet(
        means.agg(
            sort_array(collect_list(struct("pos", "mean")))["mean"].alias("centre")
        )
    )

    assigned_points = materialize_as_parquet(
        _probe_child_cells(
            points, centres.withColumn("size", lit(1)), distance, 1, 1
        ).drop("gap", "size")
    )
    child_sizes = assigned_points.groupBy(F.col("cell").alias("child")).agg(
        F.count("*").alias("size")
    )
    nonempty_centres = materialize_as_parquet(centres.join(child_sizes, "child"))
    discard(cell_stats)
    discard(centres)
    return assigned_points, nonempty_centres


def _sums_by_seed(distance: Distance, piece: pa.Table, seeds: pa.Table) -> pa.Table:
    seeds = seeds.sort_by("child")
    coords, seed_coords = (
        distance.located(lists_to_matrix(table["vector"])) for table in (piece, seeds)
    )
    nearest_seed = find_k_nearest(squared_distances, coords, seed_coords, 1)[1][:, 0]
    seed_indices, sums = sum_rows(nearest_seed, coords)
    aggregates = {
        "child": seeds["child"].take(seed_indices),
        "n_points": np.bincount(nearest_seed)[seed_indices],
        "sums": matrix_to_lists(sums),
    }
    return pa.table(
        {
            name: pa.repeat(piece[name][0], len(seed_indices))
            for name in ("cell", "scope")
        }
        | aggregates
    )


def _probe_child_cells(
    df: DataFrame,
    centres: DataFrame,
    distance: Distance,
    count: int,
    min_points: int,
    without: Sequence[str] = (),
) -> DataFrame:
    """Replicate each row for the ``count`` nearest children of its cell, adding more until they hold ``min_points``.

    Each output row has the child ID as ``cell``, the child's ``size``, and the squared centroid distance as ``gap``.
    """

    def probe_chunk(piece: pa.Table, children: pa.Table) -> pa.Table:
        if not len(children := children.sort_by("child")):
            return pa.table({})
        coords = distance.located(lists_to_matrix(piece["vector"]))
        distances, indices = find_k_nearest(
            squared_distances,
            coords,
            lists_to_matrix(children["centre"]),
            max(count, min_points),
        )
        sizes = children["size"].to_numpy().astype(np.int64)[indices]
        is_probed = _should_probe(sizes, count, min_points)
        replicated = piece.drop_columns(["cell", *without]).take(
            np.nonzero(is_probed)[0]
        )
        return pa.table(
            [
                *replicated.columns,
                children["child"].take(indices[is_probed]),
                distances[is_probed],
                sizes[is_probed],
            ],
            schema.names,
        )

    child_fields = StructType.fromDDL("cell bigint, gap double, size bigint")
    schema = StructType([*df.drop("cell", *without).schema, *child_fields])
    return apply_to_group_chunks(
        df,
        centres.select("cell", "child", "size", "centre"),
        "cell",
        ["vector"],
        probe_chunk,
        schema,
    )


def _should_probe(sizes: np.ndarray, count: int, min_points: int) -> np.ndarray:
    """Return a mask selecting each row's first ``count`` cells, plus more until they hold ``min_points``.

    Each row of ``sizes`` must be ordered by ascending centroid distance.
    """
    return (np.arange(sizes.shape[1]) < count) | (
        sizes.cumsum(axis=1) - sizes < min_points
    )


def _with_districts(max_leaves: int, leaves: pa.Table) -> pa.Table:
    """Group nearby leaves and add ``district`` and ``bit`` columns. A district takes the ID of its first leaf."""
    centres = lists_to_matrix((leaves := leaves.sort_by("child"))["centre"])
    tree_cells = KDTree.of(centres, max_leaves).home(centres)
    leaves = leaves.take(np.argsort(tree_cells, kind="stable"))
    tree_cells = np.sort(tree_cells)
    bit_positions = (
        np.arange(len(tree_cells)) - tree_cells.searchsorted(tree_cells)
    ) % max_leaves
    districts = leaves["child"].take(np.arange(len(tree_cells)) - bit_positions)
    return leaves.append_column("district", districts).append_column(
        "bit", pa.array(1 << bit_positions)
    )


class _TopKAccumulator:
    """Tracks the ``width`` smallest distances seen so far for each row. Ties go to the lower index."""

    def __init__(self, n_rows: int, width: int):
        self.distances = np.full((n_rows, width), np.inf)
        self.places = np.zeros((n_rows, width), np.int32)

    def offer(
        self, rows: np.ndarray, distances: np.ndarray, indices: np.ndarray
    ) -> None:
        """Merge new candidates into the given rows. Each row's candidates must be sorted by ascending distance."""
        can_improve = distances[:, 0] <= self.distances[rows, -1]
        rows = rows[can_improve]
        distances = np.hstack([self.distances[rows], distances[can_improve]])
        indices = np.hstack([self.places[rows], indices[can_improve]])
        top_k = np.lexsort((indices, distances))[:, : self.places.shape[1]]
        self.distances[rows], self.places[rows] = (
            np.take_along_axis(merged, top_k, 1) for merged in (distances, indices)
        )


def _build_probes(
    distance: Distance, reach: ProbeBudget, k: int, queries: pa.Table, centres: pa.Table
) -> pa.Table:
    """Build probes for a chunk of queries from all their group's centroids. Branch centroids have a null district."""
    if not len(centres := centres.sort_by("child")):
        return pa.table({})
    leaves = centres.filter(centres["district"].is_valid())
    branches = centres.filter(centres["district"].is_null())
    coords = distance.located(lists_to_matrix(queries["vector"]))
    parents = leaves["cell"].to_numpy()
    queries_by_branch = {parents[0]: np.arange(len(queries))}
    if len(branches):
        _, indices = find_k_nearest(
            squared_distances,
            coords,
            lists_to_matrix(branches["centre"]),
            max(reach.branches, k),
        )
        indices[
            ~_should_probe(branches["size"].to_numpy()[indices], reach.branches, k)
        ] = -1
        queries_by_branch = {
            branch: np.nonzero(indices == i)[0]
            for i, branch in enumerate(branches["child"].to_numpy())
        }

    count = min(max(reach.leaves, k), len(leaves))
    leaf_centres = lists_to_matrix(leaves["centre"])
    nearest = _TopKAccumulator(len(queries), count)
    for branch, rows in queries_by_branch.items():
        if len(rows) and len(leaf_indices := np.flatnonzero(parents == branch)):
            distances, indices = find_k_nearest(
                squared_distances, coords[rows], leaf_centres[leaf_indices], count
            )
            nearest.offer(rows, distances, leaf_indices[indices])
    is_probed = np.isfinite(nearest.distances) & _should_probe(
        leaves["size"].to_numpy()[nearest.places], reach.leaves, k
    )
    selected_leaves = leaves.select(["district", "bit"]).take(nearest.places[is_probed])
    by_district = selected_leaves.append_column(
        "query", [np.nonzero(is_probed)[0]]
    ).group_by(["query", "district"], False)
    leaf_masks = by_district.aggregate([("bit", "sum")])
    probes = queries.drop_columns("scope").take(leaf_masks["query"])
    return probes.append_column("cell", leaf_masks["district"]).append_column(
        "bits", leaf_masks["bit_sum"]
    )


def _search_district(
    distance: Distance, k: int, district: pa.Table, probes: pa.Table
) -> pa.Table:
    """Return each probe's ``k`` nearest points among the leaves selected by its bitmask."""
    district = district.take(pc.sort_indices(pc.struct_field(district["row"], 0)))
    points = lists_to_matrix(district["vector"])
    queries = lists_to_matrix(probes["vector"])
    nearest = _TopKAccumulator(len(probes), k)
    leaf_bits = district["bit"].to_numpy()
    leaf_masks = probes["bits"].to_numpy()
    for bit in np.unique(leaf_bits):
        if len(rows := np.flatnonzero(leaf_masks & bit)):
            point_indices = np.flatnonzero(leaf_bits == bit)
            distances, indices = find_k_nearest(
                distance.between, queries[rows], points[point_indices], k
            )
            nearest.offer(
                rows, distances.round(DISTANCE_DECIMALS), point_indices[indices]
            )
    is_valid = np.isfinite(nearest.distances)
    neighbor_rows = district["row"].take(nearest.places[is_valid]).combine_chunks()
    entries = pa.StructArray.from_arrays(
        [nearest.distances[is_valid], *neighbor_rows.flatten()],
        ["distance", *neighbor_rows.type.names],
    )
    offsets = np.append(0, is_valid.sum(axis=1).cumsum())
    return pa.table(
        {
            "copies": probes["copies"],
            "found": pa.ListArray.from_arrays(offsets, entries),
        }
    )


def _locate_exact_neighbors(
    distance: Distance,
    scopes: np.ndarray,
    trials: np.ndarray,
    k: int,
    batch: pa.RecordBatch,
) -> list:
    """Return the distances, branch IDs and leaf IDs of each sampled query's ``k`` nearest points in the batch.

    Missing neighbours have infinite distance.
    """
    results = [
        np.full((len(trials), k), np.inf),
        *np.zeros((2, len(trials), k), np.int64),
    ]
    for scope in np.intersect1d(scopes, batch["scope"].to_numpy()):
        scope_points = batch.filter(batch["scope"].to_numpy() == scope)
        distances, indices = find_k_nearest(
            distance.between,
            trials[scopes == scope],
            lists_to_matrix(scope_points["vector"]),
            k,
        )
        for result, values in zip(
            results,
            (
                distances,
                scope_points["branch"].to_numpy()[indices],
                scope_points["cell"].to_numpy()[indices],
            ),
        ):
            result[scopes == scope, : indices.shape[1]] = values
    return results


def _merge_exact_neighbors(
    left: list[np.ndarray], right: list[np.ndarray]
) -> list[np.ndarray]:
    merged = [np.hstack(pair) for pair in zip(left, right)]
    _, indices = smallest_k(merged[0], left[0].shape[1])
    return [np.take_along_axis(values, indices, axis=1) for values in merged]


def _rank_cells(
    centres: DataFrame, scopes: np.ndarray, query_coords: np.ndarray, cells: np.ndarray
) -> np.ndarray:
    """Return the zero-based rank of each sampled query's ``cells`` within its group, by centroid distance."""
    # Safe to broadcast and collect: there is at most one cell per exact neighbour of a sampled query.
    cell_ids_df = create_local_dataframe(
        centres.sparkSession, np.unique(cells)[:, None].tolist(), "child bigint"
    )
    cell_centres = (
        centres.join(broadcast(cell_ids_df), "child").toArrow().sort_by("child")
    )
    indices = (
        cell_centres["child"]
        .to_numpy()
        .searchsorted(cells)
        .clip(max=len(cell_centres) - 1)
    )
    cell_distances = (
        (query_coords[:, None] - lists_to_matrix(cell_centres["centre"])[indices]) ** 2
    ).sum(axis=-1)

    def count_closer(batch: pa.RecordBatch) -> list[np.ndarray]:
        distances = squared_distances(query_coords, lists_to_matrix(batch["centre"]))
        distances[scopes[:, None] != batch["scope"].to_numpy()] = np.inf
        children = batch["child"].to_numpy()
        closer_masks = (
            (distances <= threshold[:, None]) & (children != cell[:, None])
            for threshold, cell in zip(cell_distances.T, cells.T)
        )
        return [np.column_stack([mask.sum(axis=1) for mask in closer_masks])]

    return aggregate_batches(centres, count_closer)[0]
