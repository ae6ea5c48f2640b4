"""Tests for the Python worker and disk usage of sweeps whose parameters are too large to broadcast."""

import os

import numpy as np
from pyspark import RDD

from modelyard.plans.exchange import ALL, Exchange


def test_sweeps_avoid_rdd_zip_and_retain_one_checkpoint(
    spark, too_large_to_broadcast, monkeypatch
):
    def count_rows():
        _, (total,) = exchange.sweep(
            {"a": ALL},
            lambda block, _: (block.sums("a", [1.0]), []),
            "a",
            lambda _, sums: (sums, [sums.sum()]),
        )
        return total

    def list_checkpoints():
        return set(
            os.listdir(spark.sparkContext.getCheckpointDir().removeprefix("file:"))
        )

    monkeypatch.delattr(RDD, "zip")
    with Exchange.over(
        spark.range(90).selectExpr("id % 9 AS a"), 90, {"a": 9}, 1, 1
    ) as exchange:
        exchange.start("a", lambda ids: np.zeros((len(ids), 1)))
        initial_checkpoints = list_checkpoints()
        assert [count_rows() for _ in range(3)] == [90] * 3
        assert len(list_checkpoints() - initial_checkpoints) == 1
