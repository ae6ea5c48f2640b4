"""Tests that passes over cached blocks reuse the existing Python worker pool."""

import os

from modelyard.plans.passes import BlockDataset


def test_blocks_are_built_and_read_by_same_worker_pool(spark, setting, monkeypatch):
    monkeypatch.setattr(
        spark.sparkContext, "environment", dict(spark.sparkContext.environment)
    )
    setting("spark.sql.execution.pyspark.udf.simplifiedTraceback.enabled", "true")
    with BlockDataset.of(spark.range(0, 8, 1, 2), lambda _: os.getppid()) as blocks:
        assert (
            len(blocks.fold(lambda daemon_pid: {daemon_pid, os.getppid()}, set.union))
            == 1
        )
