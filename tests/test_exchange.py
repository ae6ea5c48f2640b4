"""Tests for per-ID parameter exchange and the models that use it, in driver-side and distributed modes."""

import json

import numpy as np
import pandas as pd
import pytest
from pyspark import RDD
from pyspark.sql.functions import col, expr

from modelyard.functions.draws import hash_uniform_scalar
from modelyard.jobs import pairs, plants, retraining
from modelyard.models import linear
from modelyard.models.base import FittedModel, NoRowsError, save_and_reload
from modelyard.models.interactions import InteractionSettings, fit_interactions
from modelyard.models.pairs import (
    StoppingCriteria,
    fit_factorization_machine,
    fit_pair_embeddings,
)
from modelyard.models.wide_linear import WideLinearModel, fit_wide_linear
from modelyard.plans import exchange, sizing
from modelyard.plans.exchange import ALL, Exchange
from modelyard.plans.passes import serialize
from tests.compare import read_pandas


def column(df, name="prediction"):
    return df.sort("id").toArrow()[name].to_numpy()


def collect_coefficients(spark, model):
    return dict(model.term_table(spark).select("term", "coefficient").collect())


@pytest.mark.parametrize("broadcast_bytes", [2**20, -1])
def test_sweep_sends_parameters_to_blocks_and_aggregates_sums(
    table, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(sizing, "BROADCAST_BYTES", broadcast_bytes)
    monkeypatch.setattr(exchange, "NUMBERS_PER_BLOCK", 1)
    df = table(
        "ids array<bigint>, owner bigint, x double",
        ([0, 6], 0, 1.0),
        ([None, 6], 1, 2.0),
        ([1, 2], 1, 3.0),
    )
    df = df.union(table(df.schema, ([3, 4], None, 4.0), ([5, 5], 0, 5.0)))

    def aggregate_block(block, weights):
        return block.sums(
            "owner", [block["x"] * weights[block["ids"], 0].sum(axis=1)]
        ), [len(block["x"])]

    with Exchange.over(
        df, 5, {"ids": 7, "owner": 2}, 1, 2, keys=["owner"]
    ) as parameters:
        parameters.start("ids", lambda ids: np.column_stack([-ids, ids]))
        parameters.start("owner", lambda ids: ids[:, None] + 0.5)
        parameters.update("ids", lambda state: 10 * state)
        summaries = parameters.sweep(
            {"ids": slice(1, 2)},
            aggregate_block,
            "owner",
            lambda old, sums: (old + sums, [len(old)]),
        )
        parameters.update("owner", lambda state: 2 * state)
        assert summaries == ([5], [2])
        assert dict(parameters.table("owner").collect()) == {0: [1121.0], 1: [423.0]}


def test_distributed_sweep_shuffles_only_parameters_and_sums(
    spark, too_large_to_broadcast, monkeypatch
):
    shuffle_bytes = spark.sparkContext.accumulator(0)
    partition_by = RDD.partitionBy

    def record_size(message):
        shuffle_bytes.add(len(serialize(message)))
        return message

    df = spark.range(200_000).selectExpr(
        "id % 50 AS a", "if(id % 3 = 0, 0, id % 70) AS b"
    )
    with Exchange.over(df, 200_000, {"a": 50, "b": 70}, 2, 1) as parameters:
        for name in "ab":
            parameters.start(name, lambda ids: np.ones((len(ids), 1)))
        monkeypatch.setattr(
            RDD,
            "partitionBy",
            lambda rdd, *args: partition_by(rdd.map(record_size), *args),
        )
        _, (total,) = parameters.sweep(
            {"a": ALL},
            lambda block, ones: (block.sums("b", [ones[block["a"], 0]]), []),
            "b",
            lambda _, sums: (sums, [sums.sum()]),
        )
    assert total == 200_000 and 0 < shuffle_bytes.value < 20_000


@pytest.mark.parametrize("penalty", [0.0, 0.01])
def test_conjugate_gradient_fit_matches_narrow_fit(spark, folder, monkeypatch, penalty):
    df = spark.range(600).selectExpr(
        "id",
        "if(id = 7, double('nan'), 1e6 + sin(id)) AS `x.1`",
        "0.1D AS flat",
        "if(id % 3 = 0, 'hot', nullif(string(hash(id) % 9), '0')) AS kind",
        "if(id % 2 = 0, 'é', 'E') AS half",
        "3 * `x.1` + length(coalesce(kind, '')) + id % 2 + cos(7 * id) AS y",
    )
    narrow = linear.fit_linear(df, "y", ["x.1", "flat", "kind", "half"], penalty)
    monkeypatch.setattr(linear, "NARROW_WIDTH", 4)
    wide = save_and_reload(
        linear.fit_linear(df, "y", ["x.1", "flat", "kind", "half"], penalty), folder
    )
    assert isinstance(wide, WideLinearModel) and wide.solution.converged
    assert (wide.n_rows, wide.mse) == (599, pytest.approx(narrow.mse))
    assert collect_coefficients(spark, wide) == pytest.approx(
        collect_coefficients(spark, narrow), rel=1e-6, abs=1e-7
    )
    unseen_df = df.withColumn("kind", expr("if(id < 9, 'new', kind)"))
    np.testing.assert_allclose(
        column(wide.transform(unseen_df)),
        column(narrow.transform(unseen_df)),
        rtol=1e-6,
    )


def test_linear_regression_fits_high_cardinality_categorical(spark, folder):
    specimens = spark.range(150_000).selectExpr(
        "id AS specimen_id",
        "format_string('%05d', id % 50000) AS species",
        *[
            f"hash(id, '{name}') / 2e9 AS {name}"
            for name in ("sepal_width", "petal_length", "petal_width")
        ],
        "4 + 2 * sepal_width - petal_width + id % 50000 % 7 AS sepal_length",
    )
    folder.write_table("flower_measurements.parquet", specimens)
    actual = plants.linear_regression(spark, folder.path).toPandas().set_index("term")
    expected = {"intercept": 4, "sepal_width": 2, "petal_length": 0, "petal_width": -1}
    expected = pd.Series(
        expected | {f"species_{i:05d}": i % 7 for i in range(1, 50_000)}
    )
    assert len(actual) == len(expected) and set(actual.n_rows) == {150_000}
    np.testing.assert_allclose(actual.coefficient[expected.index], expected, atol=1e-5)


def test_distributed_wide_fit_matches_driver_fit_and_reports_non_convergence(
    spark, monkeypatch
):
    df = spark.range(300).selectExpr(
        "id % 17 AS a", "if(id % 2 = 0, 0, id % 23) AS b", "sin(id) AS x", "a - x AS y"
    )
    driver_model = fit_wide_linear(df, "y", ["x"], ["a", "b"], 1.0, max_passes=4)
    monkeypatch.setattr(sizing, "BROADCAST_BYTES", -1)
    distributed_model = fit_wide_linear(df, "y", ["x"], ["a", "b"], 1.0, max_passes=4)
    assert (
        distributed_model.solution.converged,
        distributed_model.solution.passes,
    ) == (False, 4)
    assert collect_coefficients(spark, distributed_model) == pytest.approx(
        collect_coefficients(spark, driver_model)
    )


def test_wide_fit_handles_all_null_categorical_and_rejects_empty_input(spark):
    df = spark.range(9).selectExpr(
        "id", "double(id) AS x", "2 * x + 1 AS y", "string(null) AS kind"
    )
    model = fit_wide_linear(df, "y", ["x"], ["kind"])
    assert (
        collect_coefficients(spark, model) == pytest.approx({"intercept": 1, "x": 2})
        and model.solution.converged
    )
    with pytest.raises(NoRowsError):
        fit_wide_linear(df.limit(0), "y", ["x"], ["kind"])


@pytest.mark.parametrize("tables", ["small_data", "awkward_data"])
def test_traffic_effects_solve_the_normal_equations(spark, request, tmp_path, tables):
    data_dir = request.getfixturevalue(tables)
    actual = (
        retraining.traffic_effects(spark, data_dir, str(tmp_path))
        .toPandas()
        .set_index("term")
    )
    ground_truth = (
        read_pandas(data_dir, "ground_truth")
        .query("label in (0, 1)")
        .sort_values(["label_ts", "label"])
    )
    raw_df = (
        spark.read.parquet(f"{data_dir}/captured_predictions.parquet")
        .drop("features")
        .distinct()
    )
    scored_df = FittedModel.load(f"{tmp_path}/model").transform(raw_df)
    requests = scored_df.withColumn(
        "caller_id", col("caller_id").cast("string")
    ).toPandas()
    requests["label"] = requests.request_id.map(
        ground_truth.groupby("request_id").label.last()
    )
    train = requests[requests.score.between(0, 1) & requests.label.notna()]

    dummies = pd.get_dummies(train[list(retraining.TRAFFIC_IDENTIFIERS)])
    inputs = dummies.assign(score=train.score, intercept=1).astype(float)
    penalties = np.diag(10.0 * (inputs.columns != "intercept"))
    weights = np.linalg.solve(
        inputs.T.to_numpy() @ inputs.to_numpy() + penalties, inputs.T @ train.label
    )
    assert actual.n_rows.to_dict() == dummies.sum().to_dict() | {
        "score": len(train),
        "intercept": len(train),
    }
    np.testing.assert_allclose(actual.coefficient[inputs.columns], weights, atol=1e-8)
    np.testing.assert_allclose(train.prediction, inputs @ weights, atol=1e-8)
    assert json.loads((tmp_path / "fit.json").read_text())["converged"]


def test_distributed_pair_embeddings_match_driver_fit(spark, monkeypatch):
    df = spark.range(400).selectExpr(
        "id", "if(id % 3 = 0, 0, id % 13) AS a", "id % 11 AS b", "1 + a * b AS rating"
    )
    models = [
        fit_pair_embeddings(
            df, "a", "b", "rating", rank=2, stopping=StoppingCriteria(max_sweeps=2)
        )
    ]
    monkeypatch.setattr(sizing, "BROADCAST_BYTES", -1)
    models.append(
        fit_pair_embeddings(
            df, "a", "b", "rating", rank=2, stopping=StoppingCriteria(max_sweeps=2)
        )
    )
    np.testing.assert_allclose(
        *(column(model.transform(df)) for model in models), rtol=1e-8
    )


def test_factorization_machine_fit_on_empty_input_returns_constant_score(spark):
    df = spark.range(3).selectExpr("id", "string(id) AS a", "a AS b", "1 AS label")
    assert (
        len(
            set(
                column(
                    fit_factorization_machine(df.limit(0), "a", "b", "label").transform(
                        df
                    ),
                    "score",
                )
            )
        )
        == 1
    )


def test_interaction_model_outperforms_linear_model(spark, folder):
    signs = {name: f"(2 * ({name} % 2) - 1)" for name in ("buyer", "item", "shop")}
    df = spark.range(6000).selectExpr(
        "id",
        *[f"pmod(xxhash64(id, '{name}'), 12) AS {name}" for name in signs],
        "xxhash64(id) / 9e18 AS price",
        "if(id % 50 = 0, null, slice(array(sin(id), double('nan'), 1), 1, 1 + id % 3)) AS noise",
        "20 + {buyer} * {item} + {item} * {shop} + 2 * {shop} * price AS y".format(
            **signs
        ),
    )
    df = df.withColumns({name: col(name).cast("string") for name in signs})
    train_df = df.where("id < 5000")
    test_df = df.where("id >= 5000")
    features = [*signs, "price"]
    interaction_model = fit_interactions(
        train_df, "y", [*features, "noise"], InteractionSettings("squared")
    )
    models = save_and_reload(interaction_model, folder), linear.fit_linear(
        train_df, "y", features
    )
    errors = [
        column(model.transform(test_df)) - column(test_df, "y") for model in models
    ]
    assert interaction_model.minimum.converged and np.linalg.norm(
        errors[0]
    ) < 0.1 * np.linalg.norm(errors[1])


def test_distributed_interaction_fit_matches_driver_fit(spark, monkeypatch):
    df = spark.range(200).selectExpr(
        "id", "string(id % 7) AS a", "string(id % 5) AS b", "id % 7 * (id % 5) AS y"
    )
    models = [
        fit_interactions(
            df, "y", ["a", "b"], InteractionSettings("squared", max_passes=4)
        )
    ]
    monkeypatch.setattr(sizing, "BROADCAST_BYTES", -1)
    models.append(
        fit_interactions(
            df, "y", ["a", "b"], InteractionSettings("squared", max_passes=4)
        )
    )
    assert not models[1].minimum.converged
    np.testing.assert_allclose(
        *(column(model.transform(df)) for model in models), rtol=1e-5
    )


def test_unseen_word_predictions_outperform_mean_baseline(spark, data, tmp_path):
    predictions = pairs.rate_unseen_words(spark, data, str(tmp_path)).toPandas()
    rated = (
        read_pandas(data, "rated_pairs")
        .replace([np.inf, -np.inf], np.nan)
        .dropna()
        .merge(predictions, how="outer")
    )
    is_train = (
        rated[["word_a", "word_b"]]
        .map(lambda word: hash_uniform_scalar(42, word) < 0.85)
        .all(axis=1)
    )
    assert (is_train == (rated.split == "train")).all() and (
        rated.actual == rated.rating
    ).all()
    assert (
        np.isfinite(rated.prediction).all()
        and (rated.groupby(["word_a", "word_b"]).prediction.nunique() == 1).all()
    )

    vectors = read_pandas(data, "word_vectors").dropna()
    valid_words = vectors.word[
        [len(vector) == 100 and np.isfinite(vector).all() for vector in vectors.vector]
    ]
    test = rated[
        ~is_train & rated.word_a.isin(valid_words) & rated.word_b.isin(valid_words)
    ]
    baseline_error = np.linalg.norm(rated.rating[is_train].mean() - test.rating)
    assert np.linalg.norm(test.prediction - test.rating) < 0.7 * baseline_error
    assert json.loads((tmp_path / "fit.json").read_text())["converged"]
