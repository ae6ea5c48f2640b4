"""Tests for wide logistic regression, which stores its categorical levels in a table."""

import json

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from modelyard.jobs import marketing, retraining
from modelyard.models.base import NoRowsError, save_and_reload
from modelyard.models.logistic import fit_logistic
from modelyard.models.store import ModelStore
from modelyard.models.wide_logistic import fit_wide_logistic
from modelyard.plans import sizing
from modelyard.plans.sizing import TooLargeError


def make_training_data(spark, n_classes):
    return spark.range(900).selectExpr(
        "id",
        "CASE id % 29 WHEN 0 THEN null WHEN 1 THEN double('nan') ELSE 40 + 10 * sin(id) END AS `a.b`",
        "nullif(string(if(id % 3 = 0, 1, pmod(hash(id), 9))), '0') AS class",
        "string(id % 4) AS ids",
        f"if(id % 50 = 0, null, int(abs(xxhash64(id) / 5e18) + sin(id) + 1 + id % 4 / 3) % {n_classes}) AS label",
    )


def probabilities(model, df):
    return np.array(
        [row.probabilities for row in model.transform(df).sort("id").collect()]
    )


@pytest.mark.parametrize("n_classes", [1, 2, 3])
def test_optimum_matches_newton_solver(spark, folder, n_classes):
    df = make_training_data(spark, n_classes)
    wide_model = fit_wide_logistic(
        df, "label", ["a.b"], ["class", "ids"], 0.01, per_row=True, tolerance=1e-13
    )
    newton_model = fit_logistic(df, "label", ["a.b", "class", "ids"], 0.01)
    assert wide_model.converged and wide_model.classes == newton_model.classes
    unseen_df = df.withColumn("ids", expr("if(id < 9, 'new', ids)"))
    reloaded = save_and_reload(wide_model, folder)
    np.testing.assert_allclose(
        probabilities(reloaded, unseen_df),
        probabilities(newton_model, unseen_df),
        atol=1e-6,
    )


def test_partitioned_weights_match_broadcast_weights_when_scored_from_store(
    spark, folder, monkeypatch
):
    df = make_training_data(spark, 3).withColumn("shop", lit("only"))
    expected = probabilities(
        fit_wide_logistic(df, "label", [], ["class", "ids"], 1.0, max_passes=4), df
    )
    monkeypatch.setattr(sizing, "BROADCAST_BYTES", -1)
    partitioned_model = fit_wide_logistic(
        df, "label", [], ["class", "ids"], 1.0, max_passes=4
    )
    assert not partitioned_model.converged
    scored_df = (
        ModelStore(folder).write({"only": partitioned_model}).score(df, "shop", "id")
    )
    np.testing.assert_allclose(
        scored_df.sort("id").toArrow()["prediction"].to_numpy(), expected[:, -1]
    )


def test_gradient_converges_to_zero_with_high_cardinality_feature(spark):
    df = spark.range(150_000).selectExpr(
        "if(id < 100000, id % 50000, 7) AS caller", "sin(id) AS x", "id"
    )
    df = df.withColumn(
        "label", expr("int(xxhash64(id) / 9e18 < x / 2 + (caller % 3 - 1) / 3)")
    )
    model = fit_wide_logistic(df, "label", ["x"], ["caller"], 0.5, tolerance=1e-13)
    assert model.converged and model.levels.n_levels == 50_000
    errors = model.transform(df).selectExpr(
        "string(caller) AS level", "prediction - label AS error"
    )
    gradients = (
        errors.groupBy("level")
        .agg(F.sum("error").alias("error"))
        .join(model.levels.table, "level")
    )
    assert (
        gradients.where("abs(error + values[0]) < 1e-4 * sqrt(n_rows)").count()
        == 50_000
    )


def test_fit_requires_labels_and_nonzero_penalty(spark):
    df = make_training_data(spark, 2)
    with pytest.raises(NoRowsError):
        fit_wide_logistic(df.where("label IS NULL"), "label", ["a.b"], ["ids"], 1.0)
    with pytest.raises(ValueError, match="penalty"):
        fit_wide_logistic(df, "label", ["a.b"], ["ids"], 0.0)


def test_high_cardinality_fallback_preserves_contact_probabilities(
    spark, small_data, monkeypatch
):
    def raise_too_large(*_):
        raise TooLargeError("too many levels")

    expected = dict(marketing.logistic_regression(spark, small_data).collect())
    monkeypatch.setattr(marketing, "fit_logistic", raise_too_large)
    assert dict(
        marketing.logistic_regression(spark, small_data).collect()
    ) == pytest.approx(expected, abs=1e-5)


def test_recalibration_reduces_log_loss_on_later_requests(spark, data, tmp_path):
    scores = retraining.recalibrate_scores(spark, data, str(tmp_path)).toPandas()
    report = json.loads((tmp_path / "fit.json").read_text())
    likelihoods = np.where(
        scores.label == 1, scores.recalibrated, 1 - scores.recalibrated
    )
    assert report["converged"] and scores.request_id.is_unique
    assert -np.log(likelihoods).mean() == pytest.approx(report["recalibrated_log_loss"])
    assert report["recalibrated_log_loss"] < report["score_log_loss"]
