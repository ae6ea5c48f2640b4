"""Tests that per-level side vectors produce the same model as joined vectors, without being copied to each row."""

import numpy as np
import pytest

from modelyard.jobs import pairs
from modelyard.models import interactions
from modelyard.models.base import save_and_reload
from modelyard.models.interactions import InteractionSettings, fit_interactions
from modelyard.plans import sizing
from modelyard.plans.exchange import Exchange


@pytest.mark.parametrize(
    "broadcast_bytes, max_copied", [(2**20, 2**20), (2**20, 0), (-1, 0)]
)
def test_side_vector_predictions_match_joined_vectors(
    spark, folder, monkeypatch, broadcast_bytes, max_copied
):
    columns = (
        "id",
        "string(id % 11) AS a",
        "string(id % 7) AS b",
        "cos(id) AS x",
        "id % 5 AS y",
    )
    df = spark.range(300).selectExpr(*columns)
    a_vectors = spark.range(2, 10).selectExpr(
        "string(id) AS a", "array(sin(id), id, double('nan')) AS vector_a"
    )
    b_vectors = spark.range(6).selectExpr(
        "string(id) AS b", "slice(array(cos(id), 2), 1, 1 + id % 2) AS vector_b"
    )
    joined_df = df.join(a_vectors, "a", "left").join(b_vectors, "b", "left")
    is_train = "id % 11 < 9"
    settings = InteractionSettings("squared", max_passes=4)
    joined_model = fit_interactions(
        joined_df.filter(is_train),
        "y",
        ["a", "b", "x", "vector_a", "vector_b"],
        settings,
    )
    expected = joined_model.transform(joined_df).sort("id").toArrow()["prediction"]

    monkeypatch.setattr(sizing, "BROADCAST_BYTES", broadcast_bytes)
    monkeypatch.setattr(interactions, "MAX_COPIED_NUMBERS", max_copied)
    side_model = fit_interactions(
        df.filter(is_train),
        "y",
        ["a", "b", "x"],
        settings,
        {"a": a_vectors, "b": b_vectors},
    )
    actual = (
        save_and_reload(side_model, folder)
        .transform(df)
        .sort("id")
        .toArrow()["prediction"]
    )
    np.testing.assert_allclose(actual, expected, atol=1e-5)


def test_ratings_are_partitioned_without_word_vectors(spark, folder, monkeypatch):
    def raise_with_inputs(df, *_, **__):
        raise InterruptedError(df.first().inputs)

    rating_exprs = (
        "id AS rating_id",
        "string(id % 31) AS word_a",
        "string(id % 37) AS word_b",
        "double(id % 10) AS rating",
    )
    vector_exprs = (
        "id AS word_id",
        "string(id) AS word",
        "array_repeat(float(id), 100) AS vector",
    )
    folder.write_table(
        "rated_pairs.parquet", spark.range(200_000).selectExpr(*rating_exprs)
    )
    folder.write_table(
        "word_vectors.parquet", spark.range(37).selectExpr(*vector_exprs)
    )
    monkeypatch.setattr(Exchange, "over", raise_with_inputs)
    with pytest.raises(InterruptedError) as exc_info:
        pairs.rate_unseen_words(spark, folder.path)
    assert exc_info.value.args == ([],)
