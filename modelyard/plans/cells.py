"""Spatially partitioned neighbour search: each point is in one cell, and each probe searches only candidate cells."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    struct,
)
from pyspark.sql.types import LongType, StructField, StructType

from modelyard.plans.sizing import core_count, estimate_size_bytes, skew_join
from modelyard.plans.workspace import materialize_as_parquet

CELL = StructField("cell", LongType())
ROWS_PER_BLOCK = 100_000
BYTES_PER_SEARCH_TASK = 32 * 2**20
ROWS_PER_SEARCH_TASK = 200_000


def search_cells(
    points: DataFrame,
    probes: DataFrame,
    search: Callable[[pa.Table, pa.Table], pa.Table],
    schema: StructType | str,
    rows_per_block: int = ROWS_PER_BLOCK,
) -> DataFrame:
    """Run ``search(points, probes)`` on the executors for each ``cell`` in both inputs, and union the results.

    Large cells are salted into blocks on each side, and every point block is paired with every probe block. This
    limits each call to roughly ``rows_per_block`` rows per side, regardless of cell skew.
    """
    sides = {"points": points, "probes": probes}
    tagged = [
        df.select("cell", struct(*df.drop("cell").columns).alias(name))
        for name, df in sides.items()
    ]
    rows = materialize_as_parquet(
        tagged[0].unionByName(tagged[1], allowMissingColumns=True)
    )
    counts = [count(name).alias(f"n_{name}") for name in sides]
    block_counts = [
        ceil(count(name) / rows_per_block).cast("int").alias(f"n_{name}_blocks")
        for name in sides
    ]
    cell_sizes = materialize_as_parquet(
        rows.groupBy("cell")
        .agg(*counts, *block_counts)
        .filter("n_points > 0 AND n_probes > 0")
    )
    with_block_counts = skew_join(
        rows, cell_sizes.drop("n_points", "n_probes"), ["cell"], list(sides), "inner"
    )

    keys = ["cell", "points_block", "probes_block"]
    # Replicated probes compress very well, so on-disk size alone is a poor estimate of task input.
    (n_shuffled,) = cell_sizes.agg(
        expr("sum(n_points * n_probes_blocks + n_probes * n_points_blocks)")
    ).first()
    n_partitions = max(
        core_count(rows),
        estimate_size_bytes(rows) // BYTES_PER_SEARCH_TASK,
        (n_shuffled or 0) // ROWS_PER_SEARCH_TASK,
    )

    def group_by_block(side: str, other_side: str) -> GroupedData:
        blocks = with_block_counts.filter(col(side).isNotNull()).select(
            "cell",
            pmod(F.hash(side), col(f"n_{side}_blocks")).alias(f"{side}_block"),
            explode(sequence(lit(0), col(f"n_{other_side}_blocks") - 1)).alias(
                f"{other_side}_block"
            ),
            f"{side}.*",
        )
        # Both sides share the same lineage, so re-alias the columns to avoid ambiguous references.
        return (
            blocks.toDF(*blocks.columns).repartition(n_partitions, *keys).groupBy(*keys)
        )

    # Spark infers the UDF type from type hints, so wrap the search function in an unannotated lambda.
    cogrouped = group_by_block("points", "probes").cogroup(
        group_by_block("probes", "points")
    )
    return cogrouped.applyInArrow(
        lambda cell_points, cell_probes: search(cell_points, cell_probes), schema
    )


@dataclass(frozen=True)
class KDTree:
    """A k-d tree whose leaves partition the whole space into cells. Leaves have ``child == 0``; an internal node's
    children are at ``child`` and ``child + 1``."""

    axis: np.ndarray
    cut: np.ndarray
    child: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def of(cls, points: np.ndarray, leaf_size: int) -> KDTree:
        queue = [
            (
                points,
                np.full(points.shape[1], -np.inf),
                np.full(points.shape[1], np.inf),
            )
        ]
        nodes = []
        while len(nodes) < len(queue):
            node_points, low, high = queue[len(nodes)]
            queue[len(nodes)] = None
            spreads = np.abs(node_points - np.median(node_points, axis=0)).mean(axis=0)
            axis = int(spreads.argmax())
            split_value = 0.0
            child = 0
            if len(node_points) > leaf_size and spreads[axis] > 0:
                values = node_points[:, axis]
                split_value = min(
                    np.median(values), values[values < values.max()].max()
                )
                child = len(queue)
                axis_mask = np.arange(len(low)) == axis
                queue.append(
                    (
                        node_points[values <= split_value],
                        low,
                        np.where(axis_mask, split_value, high),
                    )
                )
                queue.append(
                    (
                        node_points[values > split_value],
                        np.where(axis_mask, split_value, low),
                        high,
                    )
                )
            nodes.append((axis, split_value, child, low, high))
        return cls(*map(np.array, zip(*nodes)))

    def home(self, points: np.ndarray) -> np.ndarray:
        """Return the leaf cell that contains each point."""
        cells = np.zeros(len(points), np.intp)
        while len(active_rows := np.flatnonzero(self.child[cells])):
            nodes = cells[active_rows]
            cells[active_rows] = self.child[nodes] + (
                points[active_rows, self.axis[nodes]] > self.cut[nodes]
            )
        return cells

    def within_reach(
        self, points: np.ndarray, squared_radii: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return (row, cell) index arrays for every cell that intersects a point's search radius."""
        rows = np.arange(len(points))
        nodes = np.zeros(len(points), np.intp)
        matches = []
        while len(rows):
            deltas = points[rows] - np.clip(
                points[rows], self.low[nodes], self.high[nodes]
            )
            in_range = (deltas**2).sum(axis=1) <= squared_radii[rows]
            is_leaf = self.child[nodes] == 0
            matches.append((rows[in_range & is_leaf], nodes[in_range & is_leaf]))
            rows = np.repeat(rows[in_range & ~is_leaf], 2)
            nodes = (self.child[nodes[in_range & ~is_leaf], None] + [0, 1]).ravel()
        return tuple(map(np.concatenate, zip(*matches)))
