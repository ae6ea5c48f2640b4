"""Tests for model storage, routing rows to models, and per-group training."""

import numpy as np
import pytest
from pyspark.sql.functions import col, expr

from modelyard.jobs import plants
from modelyard.jobs.inputs import PLANT_NUMBERS
from modelyard.models import grouped_logistic
from modelyard.models.base import deserialize_from_json
from modelyard.models.grouped_linear import fit_linear_by
from modelyard.models.grouped_logistic import fit_logistic_by
from modelyard.models.linear import fit_linear
from modelyard.models.logistic import fit_logistic
from modelyard.models.store import ModelStore
from modelyard.plans import groups
from modelyard.plans.groups import apply_to_group_chunks
from tests.compare import read_pandas, collect_sorted_rows


def get_term_weights(model):
    return {term: weight for term, _, weight in model.forms[0].terms()}


def make_training_data(spark, n_rows, group_expr):
    return spark.range(n_rows).selectExpr(
        "id",
        f"{group_expr} AS shop",
        "if(id % 29 = 0, null, 40 + 10 * sin(id)) AS age",
        "nullif(string(pmod(hash(id), 4) + shop % 2), '0') AS kind",
        "int(xxhash64(id) / 9e18 < sin(id) * (shop % 3 - 1) / 2 + (pmod(hash(id), 4) - 2) / 5) AS label",
    )


def test_skewed_group_is_chunked_with_shared_rows_replicated(
    spark, table, monkeypatch, too_large_to_broadcast
):
    monkeypatch.setattr(groups, "ROWS_PER_PIECE", 100)
    df = spark.range(1000).selectExpr(
        "id", "if(id < 900, 'busy', string(id % 2)) AS name"
    )
    shared_df = table(
        "name string, part int", ("busy", 1), ("busy", 2), ("0", 3), ("idle", 4)
    )

    def summarize_chunk(chunk, shared):
        return (
            chunk.select(["name"])[:1]
            .append_column("size", [[len(chunk)]])
            .append_column("parts", [[len(shared)]])
        )

    chunks = collect_sorted_rows(
        apply_to_group_chunks(
            df,
            shared_df,
            "name",
            ["id"],
            summarize_chunk,
            "name string, size long, parts long",
        )
    )
    assert chunks[:2] == [("0", 50, 1), ("1", 50, 0)] and len(chunks) == 11
    assert sum(size for _, size, _ in chunks) == 1000 and all(
        size < 150 and n == 2 for _, size, n in chunks[2:]
    )


@pytest.mark.parametrize("tables", ["data", "awkward_data"])
def test_routes_each_species_to_its_model_type(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    result = plants.route_by_species(spark, data_dir).toPandas()
    pdf = result.merge(
        read_pandas(data_dir, "flower_measurements").drop(columns="species"),
        validate="1:1",
    )
    trained_species = sorted(set(pdf.species[pdf.split == "train"].dropna()))
    assert (pdf.species.isin(trained_species) == np.isfinite(pdf.prediction)).all()
    for index, species in enumerate(trained_species):
        group = pdf[pdf.species == species]
        train, test = group[group.split == "train"], group[group.split == "test"]
        assert set(group.model_kind) == {("trees", "linear", "spline")[index % 3]}
        assert (
            len(train) < 300
            or (test.prediction - test.sepal_length).abs().mean() < 0.25
        )
        if index % 3 == 1:
            x_train, x_all = (
                subset[list(PLANT_NUMBERS)].assign(one=1).to_numpy()
                for subset in (train, group)
            )
            gram = x_train.T @ x_train + 0.001 * len(train) * np.diag([1, 1, 1, 0])
            np.testing.assert_allclose(
                group.prediction,
                x_all @ np.linalg.solve(gram, x_train.T @ train.sepal_length),
            )


def test_grouped_logistic_fits_match_individual_fits(
    spark, monkeypatch, too_large_to_broadcast
):
    monkeypatch.setattr(grouped_logistic, "MIN_ROWS_PER_PIECE", 100)
    df = make_training_data(
        spark,
        1500,
        "CASE WHEN id < 1000 THEN 0 WHEN id < 1490 THEN 1 WHEN id < 1495 THEN 2 END",
    )
    df = df.withColumn(
        "label", expr("CASE WHEN shop = 2 THEN 1 WHEN id % 97 > 0 THEN label END")
    )
    fits = {
        fit.route: fit
        for fit in fit_logistic_by(
            df, "shop", "label", ["age", "kind"], 0.001, "id"
        ).collect()
    }
    assert (
        sorted(fits) == ["0", "1"]
        and all(fit.converged for fit in fits.values())
        and fits["0"].n_rows == 989
    )
    for route, fit in fits.items():
        expected = fit_logistic(
            df.where(f"shop = {route}"), "label", ["age", "kind"], 0.001
        )
        assert get_term_weights(deserialize_from_json(fit.document)) == pytest.approx(
            get_term_weights(expected), abs=1e-8
        )


def test_group_over_parameter_limit_falls_back_to_individual_fit(spark, monkeypatch):
    monkeypatch.setattr(grouped_logistic, "MAX_NEWTON_PARAMETERS", 5)
    fits = fit_logistic_by(
        make_training_data(spark, 400, "id % 2"),
        "shop",
        "label",
        ["age", "kind"],
        0.001,
        "id",
    ).collect()
    assert sorted(
        (fit.route, len(get_term_weights(deserialize_from_json(fit.document))))
        for fit in fits
    ) == [("0", 5), ("1", 6)]


def test_spark_job_count_does_not_scale_with_group_count(spark):
    def count_spark_jobs(n_groups):
        sc = spark.sparkContext
        df = make_training_data(spark, 20_000, f"id % {n_groups}")
        sc.setJobGroup(f"groups-{n_groups}", "")
        try:
            assert (
                fit_logistic_by(
                    df, "shop", "label", ["age", "kind"], 0.001, "id"
                ).count()
                == n_groups
            )
        finally:
            sc.setLocalProperty("spark.jobGroup.id", None)
        return len(sc.statusTracker().getJobIdsForGroup(f"groups-{n_groups}"))

    assert 0 < count_spark_jobs(200) <= count_spark_jobs(8) + 4


@pytest.mark.parametrize("penalty", [0.0, 0.3])
def test_grouped_linear_fits_match_individual_fits(spark, penalty):
    df = spark.range(900).selectExpr(
        "CASE WHEN id = 1 THEN 'lone' WHEN id % 10 = 0 THEN '' WHEN id % 31 > 0 THEN 'busy' END AS route",
        "if(id % 29 = 0, double('nan'), 1e6 + sin(id)) AS `a.b`",
        "nullif(id % 7, 3) AS means",
        "sin(id) * (id % 10) + cos(id * id) AS y",
    )
    fits = {
        fit.route: fit
        for fit in fit_linear_by(df, "route", "y", ["a.b", "means"], penalty).collect()
    }
    assert set(fits) == {"lone", "", "busy"}
    for route, fit in fits.items():
        expected = fit_linear(
            df.where(col("route") == route), "y", ["a.b", "means"], penalty
        )
        form = deserialize_from_json(fit.document).form
        assert (fit.n_rows, fit.mse, form.intercept) == pytest.approx(
            (expected.n_rows, expected.mse, expected.form.intercept)
        )
        assert form.slopes == pytest.approx(expected.form.slopes)
    assert fit_linear_by(df.limit(0), "route", "y", ["means"]).collect() == []
    with pytest.raises(ValueError, match="as numbers"):
        fit_linear_by(df, "means", "y", ["route"])


def test_fits_and_scores_linear_models_for_thousands_of_groups(spark, folder):
    df = spark.range(30_000).selectExpr(
        "id", "if(id < 9000, id % 3000, 7) AS shop", "sin(id) AS x"
    )
    df = df.withColumn("y", expr("shop * x - shop % 5"))
    store = ModelStore(folder).write({}, fit_linear_by(df, "shop", "y", ["x"]))
    assert store.entries.count() == 3000
    assert (
        store.score(df, "shop", "id").where("abs(prediction - y) < 1e-6").count()
        == 30_000
    )
