"""Tests for jobs with no SQL equivalent, validated against NumPy references or by holdout accuracy."""

import json

import numpy as np
import pandas as pd
import pytest

from modelyard.functions.draws import hash_uniform_scalar
from modelyard.jobs import (
    explanations,
    formats,
    marketing,
    pairs,
    plants,
    preparation,
    retraining,
    searches,
)
from modelyard.jobs.inputs import (
    CONTACT_FEATURES,
    CONTACT_NUMBERS,
    CONTACT_TEXTS,
    MEASUREMENTS,
    PLANT_NUMBERS,
    BASELINE_CONTACT,
)
from modelyard.models.chain import Chain
from modelyard.operators.shapley import Coalitions
from modelyard.plans.folders import Folder
from modelyard.sources.tables import read_table
from modelyard.tuning.auto import load_best_model
from tests.compare import rank_auc, read_pandas, run_sql, load_job_sql

NUMERIC_COLUMNS = list(PLANT_NUMBERS)


@pytest.fixture(params=["data", "awkward_data"])
def any_data(request):
    return request.getfixturevalue(request.param)


def train_mask(keys):
    return np.array([hash_uniform_scalar(42, key) < 0.7 for key in keys])


def measured(data_dir):
    pdf = (
        read_pandas(data_dir, "flower_measurements")
        .set_index("specimen_id")
        .sort_index()
    )
    return pdf[np.isfinite(pdf[list(MEASUREMENTS)]).all(axis=1)]


def read_complete_vectors(data_dir):
    pdf = read_pandas(data_dir, "word_vectors").dropna().sort_values("word_id")
    pdf = pdf[
        [len(vector) == 100 and np.isfinite(vector).all() for vector in pdf.vector]
    ]
    return pdf, np.stack(pdf.vector).astype(float)


def read_corpus_tokens(data_dir):
    texts = read_pandas(data_dir, "corpus_lines").set_index("line_id").text
    tokens = texts.str.findall(r"[^ \t\r\n]+").explode().dropna()
    return tokens[tokens.map(tokens.value_counts()) >= 5]


def flags(values, categories):
    return np.column_stack(
        [values == category for category in sorted(set(categories.dropna()))]
    ).astype(float)


def fit_reference_ridge(features, target, penalty):
    """Fit ridge regression with NumPy and return a prediction function."""
    mean = features.mean(axis=0)
    n_features = features.shape[1]
    augmented = np.vstack(
        [features - mean, np.sqrt(penalty * len(features)) * np.eye(n_features)]
    )
    weights = np.linalg.lstsq(
        augmented, np.append(target - target.mean(), np.zeros(n_features))
    )[0]
    return lambda x: (x - mean) @ weights + target.mean()


def validation_mse(pdf, penalty, degree, use_species):
    train = train_mask(pdf.index)
    target = pdf.sepal_length.to_numpy()
    columns = [
        pdf[NUMERIC_COLUMNS].to_numpy() ** power for power in range(1, degree + 1)
    ]
    inputs = np.hstack(columns + [flags(pdf.species, pdf.species[train])] * use_species)
    return np.mean(
        (
            fit_reference_ridge(inputs[train], target[train], penalty)(inputs[~train])
            - target[~train]
        )
        ** 2
    )


def pca_projections(matrix):
    centered = matrix - matrix.mean(axis=0)
    _, singular_values, components = np.linalg.svd(centered, full_matrices=False)
    signs = [
        np.sign(component[np.abs(component).argmax()]) for component in components[:2]
    ]
    return (
        centered @ components[:2].T * signs,
        (singular_values[:2] ** 2).sum() / (singular_values**2).sum(),
    )


def to_indexed_pandas(df, *keys):
    return df.toPandas().set_index(list(keys), verify_integrity=True).sort_index()


def test_boosted_trees_predict_acceptance(spark, data, tmp_path):
    scores = to_indexed_pandas(
        marketing.train_and_evaluate(spark, data, str(tmp_path)), "contact_id"
    )
    expected = (
        run_sql(load_job_sql("marketing.prepare_channels"), data)
        .to_pandas()
        .set_index("contact_id")
        .sort_index()
    )
    pd.testing.assert_frame_equal(
        scores[["split", "label"]], expected[["split", "label"]]
    )
    assert (scores.predicted == (scores.score >= 0.5)).all()

    test = scores[scores.split == "test"]
    assert rank_auc(test.label, test.score) > 0.78
    assert json.loads((tmp_path / "test_quality.json").read_text())[
        "auc"
    ] == pytest.approx(rank_auc(test.label, test.score))
    assert pd.read_parquet(tmp_path / "test_confusion").n_rows.sum() == len(test)
    written = [
        line
        for part in (tmp_path / "channels/train").glob("part-*")
        for line in part.read_text().splitlines()
    ]
    assert sorted(written) == sorted(expected.line[expected.split == "train"])


def test_retraining_uses_only_data_available_at_cutoff(spark, data, tmp_path):
    result = to_indexed_pandas(
        retraining.retrain_from_capture(spark, data, str(tmp_path)), "endpoint"
    )
    cutoff = retraining.CUTOFF
    requests = (
        read_pandas(data, "captured_predictions")
        .drop_duplicates("request_id")
        .reset_index(drop=True)
    )
    requests = requests.join(
        pd.DataFrame([features or {} for features in requests.features])
    )
    truth = (
        read_pandas(data, "ground_truth")
        .query("label in (0, 1)")
        .sort_values(["label_ts", "label"])
    )
    at_cutoff, latest = (
        pdf.groupby("request_id").label.last()
        for pdf in (truth[truth.label_ts < cutoff], truth)
    )
    assert list(result.index) == sorted(set(requests.endpoint))
    for endpoint, pdf in requests.groupby("endpoint"):
        y_cutoff, y_latest = pdf.request_id.map(at_cutoff), pdf.request_id.map(latest)
        train = (pdf.ts < cutoff) & (pdf.logged_at < cutoff) & y_cutoff.notna()
        test = (pdf.ts >= cutoff) & pdf.score.between(0, 1) & y_latest.notna()
        numeric = (
            np.ones(len(pdf)),
            pdf[["age", "campaign", "previous"]].fillna(0),
            pdf.pdays == 999,
        )
        inputs = np.column_stack(
            [*numeric, *(flags(pdf[name], pdf[name][train]) for name in CONTACT_TEXTS)]
        )
        weights, penalty = np.zeros(inputs.shape[1]), 0.001 * train.sum() * np.diag(
            np.arange(inputs.shape[1]) > 0
        )
        for _ in range(20):
            probs = 1 / (1 + np.exp(-inputs[train] @ weights))
            hessian = inputs[train].T * probs * (1 - probs) @ inputs[train] + penalty
            weights -= np.linalg.solve(
                hessian, inputs[train].T @ (probs - y_cutoff[train]) + penalty @ weights
            )
        aucs = [
            rank_auc(y_latest[test], scores)
            for scores in (pdf.score[test], (inputs[test] * weights).sum(axis=1))
        ]
        assert list(result.loc[endpoint]) == pytest.approx(
            [train.sum(), test.sum(), *aucs], abs=1e-9
        )
    fits = pd.read_parquet(tmp_path / "fits")
    assert fits.converged.all() and sorted(fits.endpoint) == list(result.index)


def test_model_trained_with_inferred_schema_scores_raw_lines(
    spark, data, table, tmp_path
):
    terms = to_indexed_pandas(
        plants.train_on_inferred_channel(spark, data, str(tmp_path)), "term"
    )
    channels = (
        run_sql(load_job_sql("formats.channel_scan"), data)
        .to_pandas()
        .replace("?", None)
    )
    pdf = channels.query("channel == 'train'").dropna(subset=list(MEASUREMENTS))
    inputs = np.hstack([pdf[NUMERIC_COLUMNS], flags(pdf.species, pdf.species)])
    expected = fit_reference_ridge(inputs, pdf.sepal_length.to_numpy(), 0.001)(inputs)
    names = [
        *NUMERIC_COLUMNS,
        *(f"species_{name}" for name in sorted(set(pdf.species.dropna()))),
    ]
    np.testing.assert_allclose(
        inputs @ terms.coefficient[names] + terms.coefficient.intercept,
        expected,
        atol=1e-9,
    )
    assert list(terms.inferred_type[names]) == ["number"] * 3 + ["text"] * (
        len(names) - 3
    )
    assert set(terms.n_rows) == {len(pdf)}

    line = ",".join(map(str, ["?", *pdf[NUMERIC_COLUMNS].iloc[0], pdf.species.iloc[0]]))
    scored_df = Chain.load(str(tmp_path / "model")).transform(
        table("line string", (line,))
    )
    assert scored_df.first().prediction == pytest.approx(expected[0])
    assert plants.train_on_inferred_channel(spark, data, target="species").isEmpty()
    with pytest.raises(ValueError, match="no target"):
        plants.train_on_inferred_channel(spark, data, target=None)


def test_logistic_regression_converges_to_optimum(spark, any_data, tmp_path):
    probs = to_indexed_pandas(
        marketing.logistic_regression(spark, any_data, str(tmp_path)), "contact_id"
    ).probability.to_numpy()
    pdf = read_pandas(any_data, "campaign_contacts").sort_values("contact_id")
    train = pdf.y.isin(["yes", "no"]).to_numpy()
    one_hot = [
        flags(pdf[name], pdf[name][train])
        for name in CONTACT_TEXTS
        if pdf[name].notna().any()
    ]
    inputs = np.column_stack(
        [pdf[["age", "campaign", "previous"]].fillna(0), pdf.pdays == 999, *one_hot]
    )

    # The gradient is zero at the optimum, so the weights can be recovered from the residuals.
    residuals = ((pdf.y == "yes") - probs)[train].to_numpy()
    weights = (
        inputs[train].T @ residuals / train.sum() / (2 * marketing.LOGISTIC_PENALTY)
    )
    assert abs(residuals.mean()) < 1e-12
    assert np.ptp(np.log(probs / (1 - probs)) - inputs @ weights) < 1e-4
    assert json.loads((tmp_path / "fit.json").read_text())["converged"]


def test_linear_regression_matches_numpy_least_squares(spark, any_data):
    terms = to_indexed_pandas(plants.linear_regression(spark, any_data), "term")
    pdf = measured(any_data).dropna()
    names = [
        "intercept",
        *NUMERIC_COLUMNS,
        *(f"species_{name}" for name in sorted(set(pdf.species))[1:]),
    ]
    inputs = np.column_stack(
        [
            np.ones(len(pdf)),
            pdf[NUMERIC_COLUMNS],
            flags(pdf.species, pdf.species)[:, 1:],
        ]
    )
    assert sorted(terms.index) == sorted(names) and set(terms.n_rows) == {len(pdf)}
    np.testing.assert_allclose(
        terms.coefficient[names],
        np.linalg.lstsq(inputs, pdf.sepal_length)[0],
        atol=1e-9,
    )


def test_chain_imputes_scales_and_predicts(spark, any_data):
    pdf = (
        read_pandas(any_data, "flower_measurements")
        .sort_values("specimen_id")
        .replace([np.inf, -np.inf], np.nan)
    )
    train = train_mask(pdf.specimen_id) & pdf.sepal_length.notna()
    imputed = pdf[NUMERIC_COLUMNS].fillna(pdf[NUMERIC_COLUMNS][train].mean())
    inputs = np.hstack(
        [
            (imputed - imputed[train].mean()) / imputed[train].std(ddof=0),
            flags(pdf.species, pdf.species[train]),
        ]
    )
    expected = fit_reference_ridge(
        inputs[train], pdf.sepal_length[train].to_numpy(), plants.CHAIN_PENALTY
    )(inputs)
    np.testing.assert_allclose(
        to_indexed_pandas(
            plants.chained_model_score(spark, any_data), "specimen_id"
        ).prediction,
        expected,
        atol=1e-9,
    )


def test_ridge_search(spark, any_data):
    trials = to_indexed_pandas(searches.ridge_tune(spark, any_data), "trial")
    assert list(trials.index) == list(range(1, 10))
    for trial in trials.itertuples():
        assert trial.penalty == pytest.approx(
            10 ** (4 * hash_uniform_scalar("penalty", trial.Index) - 4), rel=1e-12
        )
        assert trial.degree == 1 + int(3 * hash_uniform_scalar("degree", trial.Index))
        assert trial.use_species == (hash_uniform_scalar("species", trial.Index) < 0.5)
        expected = validation_mse(
            measured(any_data), trial.penalty, trial.degree, trial.use_species
        )
        assert trial.validation_mse == pytest.approx(expected, rel=1e-7)
    assert list(trials.index[trials.is_best]) == [trials.validation_mse.idxmin()]


def test_warm_started_search(spark, any_data, tmp_path):
    searches.warm_start_tune(spark, any_data, str(tmp_path))
    trials = to_indexed_pandas(
        searches.warm_start_tune(spark, any_data, str(tmp_path)),
        "degree",
        "log_penalty",
    )
    assert len(trials) == 15 and list(trials.index[trials.is_best]) == [
        trials.validation_mse.idxmin()
    ]
    for (degree, log_penalty), trial in trials.iterrows():
        assert trial.origin == ("parent" if degree < 3 and log_penalty % 2 else "new")
        assert trial.validation_mse == pytest.approx(
            validation_mse(measured(any_data), 10.0**log_penalty, degree, False),
            rel=1e-7,
        )


def test_auto_ml_infers_task_type_per_target(spark, data, tmp_path):
    ranking = to_indexed_pandas(
        searches.auto_ml(spark, data, str(tmp_path)), "target", "candidate_rank"
    )
    best = ranking.xs(1, level="candidate_rank")
    assert best.task.to_dict() == {
        "sepal_length": "regression",
        "species": "multiclass",
        "y": "binary",
    }
    assert (
        best.objective.sepal_length < 0.3
        and best.objective.y > 0.8
        and best.objective.species > 0.9
    )
    assert (
        len(ranking) == 9 and ranking.objective["sepal_length"].is_monotonic_increasing
    )
    assert ranking.objective["y"].is_monotonic_decreasing

    df = read_table(spark, data, "flower_measurements")
    assert (
        load_best_model(Folder(spark, str(tmp_path)) / "species")
        .transform(df)
        .toPandas()
        .prediction.notna()
        .all()
    )


def test_multiclass_logistic_classifies_species(spark, data):
    result = to_indexed_pandas(plants.multiclass_logistic(spark, data), "specimen_id")
    test = result[result.split == "test"].dropna()
    assert list(result.index) == list(measured(data).index)
    assert (
        test.species == test.predicted
    ).mean() > 0.93 and result.probability.between(1 / 3, 1).all()


def test_boosted_regression_outperforms_mean_baseline(spark, data):
    result = to_indexed_pandas(plants.boosted_regression(spark, data), "specimen_id")
    test = result[result.split == "test"]
    train_mean = result.actual[result.split == "train"].mean()
    assert (
        len(result)
        == np.isfinite(read_pandas(data, "flower_measurements").sepal_length).sum()
    )
    assert (test.actual - test.prediction).abs().mean(skipna=False) < 0.35 * (
        test.actual - train_mean
    ).abs().mean()


def test_principal_components(spark, any_data):
    result = to_indexed_pandas(
        plants.principal_components(spark, any_data), "specimen_id"
    )
    projections, explained_variance_ratio = pca_projections(
        measured(any_data)[list(MEASUREMENTS)].to_numpy()
    )
    np.testing.assert_allclose(result[["pc1", "pc2"]], projections, atol=1e-9)
    np.testing.assert_allclose(result.explained_share, explained_variance_ratio)


def test_random_cut_forest_detects_outliers(spark, any_data):
    scores = to_indexed_pandas(
        plants.random_cut_anomaly(spark, any_data), "specimen_id"
    ).anomaly_score
    pdf = measured(any_data)
    measurements = pdf[list(MEASUREMENTS)]
    is_outlier = (
        (measurements - measurements.mean()).abs() > 5 * measurements.std()
    ).any(axis=1)
    assert (
        np.isfinite(scores).all()
        and scores.min() >= 0
        and rank_auc(is_outlier, scores) > 0.95
    )
    assert (
        scores.groupby([measurements[name] for name in MEASUREMENTS]).nunique().max()
        == 1
    )


def test_factorization_machine_learns_interactions(spark, data):
    test = to_indexed_pandas(
        pairs.factorization_machines(spark, data), "rating_id"
    ).query("split == 'test'")
    assert test.score.between(0, 1).all() and rank_auc(test.label, test.score) > 0.75


def test_pair_embeddings_predict_ratings(spark, data):
    result = to_indexed_pandas(pairs.pair_embeddings(spark, data), "side", "word")
    ratings = (
        read_pandas(data, "rated_pairs").replace([np.inf, -np.inf], np.nan).dropna()
    )
    train = ratings[train_mask(ratings.rating_id)]
    test = ratings[~train_mask(ratings.rating_id)]
    assert result.n_ratings["a"].to_dict() == train.word_a.value_counts().to_dict()
    test = test[test.word_a.isin(train.word_a) & test.word_b.isin(train.word_b)]
    predictions = (
        np.stack(result.vector["a"][test.word_a])
        * np.stack(result.vector["b"][test.word_b])
    ).sum(axis=1)
    assert np.linalg.norm(predictions - test.rating) < 0.7 * np.linalg.norm(
        train.rating.mean() - test.rating
    )


def test_ips_from_unusual_subnets_get_higher_anomaly_scores(spark, data):
    scored = pairs.entity_address_anomaly(spark, data).toPandas()
    subnet = scored.source_ip.str.rsplit(".", n=1).str[0]
    subnet_requests = scored.groupby(["caller_id", subnet]).n_requests.transform("sum")
    subnet_fraction = subnet_requests / scored.groupby(
        "caller_id"
    ).n_requests.transform("sum")
    assert rank_auc(subnet_fraction < 0.2, scored.anomaly_score) > 0.9


def test_sampled_attributions_approximate_exact_shapley_values(spark, small_data):
    attributions_df = explanations.sampled_attributions(spark, small_data)
    estimated = to_indexed_pandas(
        attributions_df, "contact_id", "feature"
    ).attribution.unstack()
    contacts = (
        read_pandas(small_data, "campaign_contacts")
        .set_index("contact_id")
        .sort_index()
    )
    model = (
        read_pandas(small_data, "model_variants")
        .set_index("variant")
        .loc["deposit-web-a"]
    )
    logit_deltas, base_logit = (
        pd.DataFrame(0.0, contacts.index, estimated.columns),
        model.intercept,
    )
    for feature, category, weight in (term.values() for term in model.terms):
        if feature in CONTACT_NUMBERS:
            logit_deltas[feature] += weight * (
                contacts[feature].fillna(0) - BASELINE_CONTACT[feature]
            )
            base_logit += weight * BASELINE_CONTACT[feature]
        elif feature in CONTACT_TEXTS:
            logit_deltas[feature] += weight * (contacts[feature] == category)

    coalitions = Coalitions.all(len(CONTACT_FEATURES))
    chunks = np.array_split(logit_deltas.to_numpy(), len(contacts) // 500)
    exact = np.vstack(
        [
            1
            / (1 + np.exp(-base_logit - x @ coalitions.members.T))
            @ coalitions.weights
            for x in chunks
        ]
    )
    errors = np.abs(estimated.to_numpy() - exact)
    assert errors.mean() < 0.001 and np.quantile(errors, 0.99) < 0.015
    np.testing.assert_allclose(estimated.sum(axis=1), exact.sum(axis=1), atol=1e-9)


def test_boosted_model_shap_values(spark, data):
    result = to_indexed_pandas(
        explanations.explain_boosted_model(spark, data), "specimen_id"
    )
    specimens = measured(data)
    shap_values = result.filter(like="shap_")
    np.testing.assert_allclose(
        shap_values.sum(axis=1),
        result.prediction - result.baseline_prediction,
        atol=1e-9,
    )
    assert (
        result.baseline_prediction.nunique() == 1
        and shap_values.abs().mean().idxmax() == "shap_petal_length"
    )
    assert (
        shap_values.shap_species[specimens.species == specimens.species.mode()[0]] == 0
    ).all()
    assert ((result.prediction - specimens.sepal_length) ** 2).mean() < 0.1


def test_approximate_profile_is_within_error_bounds(spark, any_data):
    requests = (
        read_pandas(any_data, "captured_predictions")
        .drop_duplicates("request_id")
        .reset_index()
    )
    requests = requests.join(
        pd.DataFrame([features or {} for features in requests.features])
    )
    profile = to_indexed_pandas(
        preparation.profile_table_approx(spark, any_data), "endpoint", "column_name"
    )
    assert len(profile) == 17 * requests.endpoint.nunique()
    for (endpoint, name), stats in profile.iterrows():
        values = requests[name][requests.endpoint == endpoint].dropna()
        assert stats.n_values == len(values)
        assert stats.n_distinct == pytest.approx(values.nunique(), rel=0.05, abs=2)
        for prob, quartile in zip((0.25, 0.5, 0.75), stats[["p25", "p50", "p75"]]):
            if name in ("score", *CONTACT_NUMBERS) and len(values):
                assert (values < quartile).mean() <= prob + 0.01 and (
                    values <= quartile
                ).mean() >= prob - 0.01
            else:
                assert np.isnan(quartile)


def test_tensor_shard_round_trip_is_bit_exact(spark, any_data):
    expected, _ = read_complete_vectors(any_data)
    imported = to_indexed_pandas(formats.tensor_shard_io(spark, any_data), "word_id")
    assert list(imported.index) == list(expected.word_id)
    assert np.stack(imported.vector).tobytes() == np.stack(expected.vector).tobytes()
    assert all(
        sorted(row_nums) == list(range(min(len(row_nums), 1000)))
        for _, row_nums in imported.groupby("shard").row_no
    )
