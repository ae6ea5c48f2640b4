"""Tests that model selection limits rows per task on large tables."""

import pytest

from modelyard.plans.sizing import in_fixed_layout, task_count
from modelyard.tuning import auto


def test_training_rows_per_task_are_capped_at_250k(spark, folder, monkeypatch):
    def simulate_large_table(df, _, *keys, **kwargs):
        raise InterruptedError(
            task_count(in_fixed_layout(df, 7_000_000, *keys, **kwargs))
        )

    monkeypatch.setattr(auto, "in_fixed_layout", simulate_large_table)
    with pytest.raises(InterruptedError) as exc_info:
        auto.auto_ml(
            spark.range(50).selectExpr("id", "sin(id) AS x", "cos(id) AS y"),
            "id",
            "y",
            ["x"],
            folder,
        )
    assert exc_info.value.args == (28,)
