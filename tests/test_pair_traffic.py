"""Verify that pair models shuffle factor vectors but almost none of the much larger partial aggregates."""

from modelyard.models import pairs
from tests.routing import record_sweep_bytes

N_NAMES = 2000


def make_ratings(spark):
    return spark.range(20_000).selectExpr(
        f"id % {N_NAMES} AS a", f"pmod(hash(id), {N_NAMES}) AS b", "id % 3 % 2 AS y"
    )


def test_factorization_machine_half_sweep_shuffles_under_five_vectors_per_key(
    spark, too_large_to_broadcast, monkeypatch
):
    shuffle_bytes = record_sweep_bytes(spark, monkeypatch)
    pairs.fit_factorization_machine(
        make_ratings(spark),
        "a",
        "b",
        "y",
        stopping=pairs.StoppingCriteria(max_sweeps=1),
    )
    assert len(shuffle_bytes) == 2 and max(shuffle_bytes) < 5 * N_NAMES * 9 * 8


def test_embeddings_half_sweep_shuffles_under_five_vectors_per_key(
    spark, too_large_to_broadcast, monkeypatch
):
    shuffle_bytes = record_sweep_bytes(spark, monkeypatch)
    pairs.fit_pair_embeddings(
        make_ratings(spark),
        "a",
        "b",
        "y",
        stopping=pairs.StoppingCriteria(max_sweeps=1),
    )
    assert len(shuffle_bytes) == 2 and max(shuffle_bytes) < 5 * N_NAMES * 8 * 8
