"""Check that a wide linear fit sends each level of its highest-cardinality column to roughly one task."""

from modelyard.models.wide_linear import fit_wide_linear
from modelyard.plans import exchange
from tests.routing import record_sweep_bytes


def test_each_caller_weight_and_sum_is_shuffled_about_once_per_pass(
    spark, too_large_to_broadcast, monkeypatch
):
    monkeypatch.setattr(exchange, "NUMBERS_PER_BLOCK", 2**17)
    sweep_bytes = record_sweep_bytes(spark, monkeypatch)
    df = spark.range(60_000).selectExpr(
        "if(id % 3 = 0, 0, id % 5000) AS caller", "id % 7 AS variant", "sin(id) AS y"
    )
    fit_wide_linear(df, "y", [], ["variant", "caller"], 1.0, max_passes=1)
    assert 0 < sweep_bytes[-1] < 1.5 * 5000 * 2 * 8
