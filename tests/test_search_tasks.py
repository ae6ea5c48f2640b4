"""Tests that cell searches derive their task count from the number of shuffled rows."""

import pyarrow as pa

from modelyard.plans import cells
from modelyard.plans.sizing import task_count


def test_task_count_scales_with_row_count_for_compressible_probes(spark, monkeypatch):
    monkeypatch.setattr(cells, "ROWS_PER_SEARCH_TASK", 1000)
    points = spark.range(50).selectExpr("id AS cell", "id AS point")
    probes = spark.range(20_000).selectExpr(
        "id % 50 AS cell", "array_repeat(0.5D, 100) AS vector"
    )
    counts_df = cells.search_cells(
        points,
        probes,
        lambda _, cell_probes: pa.table({"n": [len(cell_probes)]}),
        "n long",
    )
    assert (
        task_count(counts_df) == 20
        and sum(row.n for row in counts_df.collect()) == 20_000
    )
