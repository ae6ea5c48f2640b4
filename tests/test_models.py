import json
import math
from dataclasses import replace
from math import inf, nan

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml import Pipeline, PipelineModel
from modelyard.jobs import plants
from modelyard.models import logistic
from modelyard.models.base import NoRowsError, save_and_reload
from modelyard.models.clustering import fit_clusters
from modelyard.models.components import fit_matrix_scaler, fit_principal_axes
from modelyard.models.custom import CustomEstimator, score_with_stored_model
from modelyard.models.features import fit_dummy_encoder, fit_imputer, fit_standardizer
from modelyard.models.interactions import InteractionSettings, fit_interactions
from modelyard.models.linear import fit_linear
from modelyard.models.neighbors import nearest_neighbors
from modelyard.models.pairs import (
    StoppingCriteria,
    fit_pair_anomaly,
    fit_pair_embeddings,
)
from modelyard.plans.passes import BlockDataset
from modelyard.sources.tables import read_table
from tests.compare import collect_sorted_rows


@pytest.fixture
def numbers(table):
    """Return a factory for DataFrames with an ``id`` column and the given double columns."""

    def make_df(**columns):
        schema = ", ".join(["id long", *(f"`{name}` double" for name in columns)])
        return table(
            schema,
            *[
                (row_id, *map(float, row))
                for row_id, row in enumerate(zip(*columns.values()))
            ],
        )

    return make_df


def predictions(model, df, column="prediction"):
    return np.array([row[column] for row in model.transform(df).sort("id").collect()])


def test_dummy_columns_replace_categorical_column(table, folder):
    encoder = save_and_reload(
        fit_dummy_encoder(
            table("`a.b` string", ("x",), ("X",), ("`",), (None,)), ["a.b"]
        ),
        folder,
    )
    encoded_df = encoder.transform(
        table("id int, `a.b` string", (1, "x"), (2, "new"), (3, None))
    )
    assert encoded_df.columns == ["id", "a.b_X", "a.b_`", "a.b_x~2"]
    assert collect_sorted_rows(encoded_df) == [(1, 0, 0, 1), (2, 0, 0, 0), (3, 0, 0, 0)]


def test_stages_work_in_spark_pipeline(numbers, folder):
    df = numbers(
        y=[1, 2, 3, 4], x=[0, 1, nan, 5], same=[0.1, 0.1, 0.1, inf], none=[nan] * 4
    )
    features = ["x", "same", "none"]
    stages = [
        CustomEstimator(fit, columns=features)
        for fit in (fit_imputer, fit_standardizer)
    ]
    fitted = Pipeline(
        stages=[*stages, CustomEstimator(fit_linear, target="y", features=features)]
    ).fit(df)
    reloaded = PipelineModel.load(folder.save_model("model", fitted))
    assert collect_sorted_rows(reloaded.transform(df)) == collect_sorted_rows(
        fitted.transform(df)
    )
    assert collect_sorted_rows(
        reloaded.transform(df).select("same", "none").distinct()
    ) == [(0.0, 0.0)]


def test_model_with_lambda_cannot_be_saved(spark, folder):
    estimator = CustomEstimator(
        lambda df: {"n": df.count()}, lambda df, state: df.limit(state["n"])
    )
    model = estimator.fit(spark.range(2))
    assert model.transform(spark.range(5)).count() == 2
    with pytest.raises(ValueError, match="top level of a module"):
        folder.save_model("model", model)


def test_stored_model_scores_with_custom_loader(numbers, folder):
    folder.write_json("model.json", {"factor": 3})
    scored_df = score_with_stored_model(
        numbers(x=[1, 2]),
        (folder / "model.json").uri,
        json.loads,
        lambda model, batch: model["factor"] * batch.x,
        ["x"],
        "y",
    )
    assert collect_sorted_rows(scored_df.select("y")) == [(3.0,), (6.0,)]


def test_least_squares_handles_large_means_and_collinear_columns(numbers):
    x = np.arange(50.0)
    df = numbers(y=3 * x + 1, far=x + 1e9, twice=2 * x, flat=[0.1] * 50).repartition(4)
    np.testing.assert_allclose(
        predictions(fit_linear(df, "y", ["far", "twice", "flat"]), df),
        3 * x + 1,
        atol=1e-5,
    )
    with pytest.raises(NoRowsError):
        fit_linear(df.limit(0), "y", ["far"])
    with pytest.raises(ValueError, match="no column 'absent'"):
        fit_linear(df, "absent", ["far"])


def test_identical_vectors_have_zero_variance(table):
    df = table("vector array<double>", *[([0.1, 7.0],)] * 7).repartition(3)
    assert fit_principal_axes(df, 2, 2).explained_share is None
    assert collect_sorted_rows(fit_matrix_scaler(df).transform(df).distinct()) == [
        ([0.0, 0.0],)
    ]
    assert len(fit_clusters(df, 3).centres) == 1


@pytest.mark.parametrize("n_classes", [2, 3])
def test_logistic_solvers_converge_to_same_optimum(table, monkeypatch, n_classes):
    rng = np.random.default_rng(2)
    values = rng.normal(size=200)
    labels = np.digitize(
        values + np.arange(200) % 2 - rng.normal(size=200), range(n_classes - 1)
    )
    df = table(
        "id int, x double, kind string, label int",
        *zip(range(200), values.tolist(), "ab" * 100, labels.tolist()),
    )
    newton_model = logistic.fit_logistic(df, "label", ["x", "kind"], 0.01)
    monkeypatch.setattr(logistic, "MAX_NEWTON_PARAMETERS", 0)
    fallback_model = logistic.fit_logistic(df, "label", ["x", "kind"], 0.01)
    assert newton_model.converged and newton_model.passes < 10
    np.testing.assert_allclose(
        predictions(newton_model, df, "probabilities"),
        predictions(fallback_model, df, "probabilities"),
        atol=1e-5,
    )


def brute_force_tree(features, gradient, hessian, settings, depth):
    """Return each row's leaf value using an exhaustive split search over all features."""

    def compute_score_and_weight(mask):
        shrunk_grad = np.sign(gradient[mask].sum()) * max(
            abs(gradient[mask].sum()) - settings.alpha, 0
        )
        return shrunk_grad**2 / (hessian[mask].sum() + settings.l2), -shrunk_grad / (
            hessian[mask].sum() + settings.l2
        )

    parent_score, leaf_weight = compute_score_and_weight(slice(None))
    leaf_values = np.full(len(gradient), settings.eta * leaf_weight)
    splits = [
        (x <= threshold) | (np.isnan(x) & missing_left)
        for x in features.T
        for threshold in np.unique(x)
        for missing_left in (True, False)
    ]
    splits = [
        left
        for left in splits
        if min(hessian[left].sum(), hessian[~left].sum()) >= settings.min_child_weight
    ]
    gains = [
        compute_score_and_weight(left)[0]
        + compute_score_and_weight(~left)[0]
        - parent_score
        for left in splits
    ]
    if depth and max(gains, default=0) > settings.gamma:
        for child in (splits[np.argmax(gains)], ~splits[np.argmax(gains)]):
            leaf_values[child] = brute_force_tree(
                features[child], gradient[child], hessian[child], settings, depth - 1
            )
    return leaf_values


@pytest.fixture
def boosting_rows(numbers):
    rng = np.random.default_rng(3)
    features = rng.choice([0.0, 1, 2, 3, 4, nan], (400, 2))
    labels = rng.random(400) < np.where(
        np.isnan(features[:, 0]) | (features.sum(axis=1) > 4), 0.8, 0.2
    )
    return features, labels, numbers(a=features[:, 0], b=features[:, 1], label=labels)


@pytest.mark.parametrize("n_train", [3, 5000])
def test_nearest_neighbors_match_brute_force(numbers, n_train):
    rng = np.random.default_rng(5)
    train = rng.normal(size=(n_train, 2)).round(2)
    queries = rng.standard_cauchy((200, 2)).round(2)
    train[::3] = queries[::4] = 0.25
    result_df = nearest_neighbors(
        *(numbers(x=xy[:, 0], y=xy[:, 1]) for xy in (train, queries)),
        "id",
        ["x", "y"],
        5,
    )
    expected = np.argsort(
        ((queries[:, None] - train) ** 2).sum(axis=2).round(6), axis=1, kind="stable"
    )[:, :5]
    assert [
        row[0] for row in result_df.sort("id").select("neighbors.id").collect()
    ] == expected.tolist()


def test_factorization_machine_learns_xor(table, folder):
    df = table(
        "id int, a string, b string, label int",
        *zip(range(4), "pqpq", "rrss", [0, 1, 1, 0]),
    )
    fitted = fit_interactions(
        df, "label", ["a", "b"], InteractionSettings("logistic", penalty=0.01)
    )
    assert list(predictions(save_and_reload(fitted, folder), df).round(1)) == [
        0,
        1,
        1,
        0,
    ]


def test_pair_embeddings_report_convergence(spark):
    df = spark.range(100).selectExpr(
        "id % 10 AS a", "id DIV 10 AS b", "1 + a * b AS rating"
    )
    single_sweep, full_run = (
        fit_pair_embeddings(
            df, "a", "b", "rating", rank=2, stopping=stopping
        ).convergence
        for stopping in (
            StoppingCriteria(max_sweeps=1),
            StoppingCriteria(tolerance=0.9),
        )
    )
    assert (single_sweep.converged, single_sweep.sweeps) == (False, 1)
    assert full_run.converged and full_run.squared_error < single_sweep.squared_error


def test_pair_anomaly_model_scores_unseen_pairs(table, folder):
    visits = [
        (caller, f"net{caller % 3}-{host}")
        for caller in range(30)
        for host in range(5)
        if (caller + host) % 4
    ]
    model = save_and_reload(
        fit_pair_anomaly(
            table("caller int, address string", *visits), "caller", "address"
        ),
        folder,
    )
    unseen_df = table(
        "caller int, address string", (0, "net0-0"), (0, "net1-0"), (0, "new")
    )
    scores = dict(model.transform(unseen_df).drop("caller").collect())
    assert scores["net0-0"] < 0.1 and scores["net1-0"] > 0.4 and scores["new"] == 1
