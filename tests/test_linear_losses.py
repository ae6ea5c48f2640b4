"""Test sparse, cross-validated and robust linear models against optimality conditions and NumPy reference fits."""

import json

import numpy as np
import pytest
from pyspark.sql.functions import col

from modelyard.functions.draws import hash_uniform_scalar
from modelyard.jobs import inputs, marketing, plants
from modelyard.models.base import NoRowsError
from modelyard.models.chain import Chain
from modelyard.models.elastic_net import FoldMoments, select_by_standard_error_rule
from modelyard.models.robust_linear import HuberLoss, QuantileLoss, fit_robust_linear

SCHEMA = "id bigint, y double, `a.b` double, large double, noise double, twin double, fixed double, kind string"
FEATURES = ["a.b", "large", "noise", "twin", "fixed", "kind"]
KINDS = ["p", "q", "r"]
INVALID_ROWS = [
    (-1, None, 1.0, 1.0, 1.0, 1.0, 7.0, "unused"),
    (-2, 1.0, float("nan"), 1.0, float("inf"), 1.0, 7.0, None),
]
N_ROWS = 900


@pytest.fixture
def sample(table):
    """Return a factory for (DataFrame, matrix, targets) with custom noise, a constant column and a duplicate column."""

    def build(noise_fn):
        rng = np.random.default_rng(5)
        (x1, x2, x3), kinds = rng.normal(size=(3, N_ROWS)), rng.choice(KINDS, N_ROWS)
        numeric_features = np.column_stack(
            [x1, 1e6 + 1000 * x2, x3, x1, np.full(N_ROWS, 7.0)]
        )
        targets = 3 + 2 * x1 - x2 + 1.5 * (kinds == "q") + noise_fn(rng)
        rows = zip(
            range(N_ROWS),
            targets.tolist(),
            *numeric_features.T.tolist(),
            kinds.tolist()
        )
        matrix = np.column_stack([numeric_features, kinds[:, None] == KINDS])
        return table(SCHEMA, *rows, *INVALID_ROWS).repartition(3), matrix, targets

    return build


def get_coefficients(model):
    intercept, *weights = (weight for *_, weight in model.form.terms())
    return intercept, np.array(weights)


def compute_residuals(model, matrix, targets):
    intercept, weights = get_coefficients(model)
    return targets - intercept - matrix @ weights


def test_elastic_net_path_satisfies_kkt_conditions_and_selection_excludes_noise(sample):
    df, matrix, targets = sample(lambda rng: rng.normal(size=N_ROWS))
    folds = FoldMoments.of(df, "y", FEATURES, col("id"))
    stddevs = np.where(matrix.std(0) > 0, matrix.std(0), 1)
    for l1_ratio in (1.0, 0.5, 0.0):
        for candidate in folds.candidates(folds.penalties(), l1_ratio):
            residuals = compute_residuals(candidate.model, matrix, targets)
            scaled_coefs = get_coefficients(candidate.model)[1] * stddevs
            l1 = candidate.penalty * l1_ratio
            l2 = candidate.penalty * (1 - l1_ratio)
            neg_gradient = (
                residuals @ (matrix - matrix.mean(0)) / stddevs / N_ROWS
                - l2 * scaled_coefs
            )
            np.testing.assert_allclose(
                neg_gradient[scaled_coefs != 0],
                l1 * np.sign(scaled_coefs[scaled_coefs != 0]),
                atol=1e-7,
            )
            assert (np.abs(neg_gradient) <= l1 + 1e-7).all() and abs(
                residuals.mean()
            ) < 1e-7
            assert candidate.model.mse == pytest.approx(np.mean(residuals**2))

    path = folds.candidates(folds.penalties())
    assert path[0].terms == [] and path[1].terms
    assert {
        name.replace("twin", "a.b")
        for name in select_by_standard_error_rule(path).terms
    } == {"a.b", "large", "kind_q"}


def test_cross_validation_errors_match_per_fold_fits(sample):
    df, matrix, targets = sample(lambda rng: rng.normal(size=N_ROWS))
    (candidate,) = FoldMoments.of(df, "y", FEATURES, col("id"), n_folds=4).candidates(
        [0.0]
    )
    fold_ids = np.array(
        [int(4 * hash_uniform_scalar("folds", key)) for key in range(N_ROWS)]
    )
    design_matrix = np.column_stack([np.ones(N_ROWS), matrix - matrix.mean(0)])
    assert len(candidate.errors) == 4
    for fold, error in enumerate(candidate.errors):
        is_holdout = fold_ids == fold
        weights = np.linalg.lstsq(
            design_matrix[~is_holdout], targets[~is_holdout], rcond=1e-10
        )[0]
        mse = np.mean((targets[is_holdout] - design_matrix[is_holdout] @ weights) ** 2)
        assert tuple(error) == pytest.approx(
            (fold, (~is_holdout).sum(), is_holdout.sum(), mse)
        )


def test_fit_accepts_single_row_and_raises_without_valid_rows(table):
    one_valid_df = table(SCHEMA, (1, 4.0, 1.0, 2.0, 3.0, 1.0, 7.0, None), *INVALID_ROWS)
    invalid_df = table(SCHEMA, *INVALID_ROWS)
    folds = FoldMoments.of(one_valid_df, "y", FEATURES, col("id"))
    selected = select_by_standard_error_rule(folds.candidates(folds.penalties()))
    assert (
        selected.mse,
        selected.standard_error,
        selected.terms,
        selected.model.form.intercept,
    ) == (None, None, [], 4.0)
    for fit in fit_robust_linear(
        one_valid_df, "y", FEATURES, [HuberLoss(1), QuantileLoss(0.5, 0.01)]
    ):
        assert fit.converged and fit.model.form.intercept == pytest.approx(4.0)
    with pytest.raises(NoRowsError):
        FoldMoments.of(invalid_df, "y", FEATURES, col("id"))
    with pytest.raises(NoRowsError):
        fit_robust_linear(invalid_df, "y", FEATURES, [HuberLoss(1)])


def test_robust_fits_reach_optimum_despite_target_outliers(sample):
    df, matrix, targets = sample(
        lambda rng: rng.normal(size=N_ROWS) + 1e4 * (rng.random(N_ROWS) < 0.03)
    )
    quantiles = (0.1, 0.5, 0.9)
    fits = fit_robust_linear(
        df, "y", FEATURES, [HuberLoss(1.0), *[QuantileLoss(q, 0.01) for q in quantiles]]
    )
    for fit in fits:
        slopes = fit.model.form.slopes
        assert fit.converged and fit.passes < 60 and fit.model.n_rows == N_ROWS
        assert (
            slopes["a.b"] + slopes["twin"],
            1000 * slopes["large"],
        ) == pytest.approx((2, -1), abs=0.25)

    huber_residuals, *quantile_residuals = (
        compute_residuals(fit.model, matrix, targets) for fit in fits
    )
    design_matrix = np.column_stack(
        [np.ones(N_ROWS), (matrix - matrix.mean(0)) / np.maximum(matrix.std(0), 1)]
    )
    np.testing.assert_allclose(
        huber_residuals.clip(-1, 1) @ design_matrix / N_ROWS, 0, atol=1e-4
    )
    for q, residuals in zip(quantiles, quantile_residuals):
        smoothed_indicator = np.exp(-np.logaddexp(0, residuals / 0.01))
        np.testing.assert_allclose(
            (q - smoothed_indicator) @ design_matrix / N_ROWS, 0, atol=1e-4
        )
        assert np.mean(residuals < 0) == pytest.approx(q, abs=0.01)


def test_robust_fit_reports_non_convergence_at_max_passes(sample):
    df, *_ = sample(lambda rng: rng.standard_cauchy(N_ROWS))
    (fit,) = fit_robust_linear(
        df, "y", FEATURES, [QuantileLoss(0.9, 0.001)], max_passes=2
    )
    assert (fit.converged, fit.passes) == (False, 2)


def test_prediction_intervals_have_80_percent_holdout_coverage(spark, data, tmp_path):
    intervals = plants.prediction_intervals(spark, data, str(tmp_path)).toPandas()
    test = intervals[intervals.split == "test"]
    assert (
        intervals.specimen_id.is_unique
        and intervals["median"].between(intervals.lower, intervals.upper).all()
    )
    assert test.actual.between(test.lower, test.upper).mean() == pytest.approx(
        0.8, abs=0.05
    )
    assert all(
        fit["converged"]
        for fit in json.loads((tmp_path / "fit.json").read_text()).values()
    )


def test_selected_features_outperform_mean_baseline_in_cross_validation(
    spark, data, tmp_path
):
    path = (
        marketing.select_features(spark, data, str(tmp_path))
        .toPandas()
        .sort_values("penalty", ascending=False)
    )
    (selected,), baseline = path[path.is_chosen].itertuples(), path.iloc[0]
    assert (
        len(path) == 20
        and path.train_mse.is_monotonic_decreasing
        and baseline.terms == ""
    )
    assert path.cv_mse.min() <= selected.cv_mse < baseline.cv_mse
    contacts = inputs.with_contact_flags(inputs.labelled_contacts(spark, data))
    scored = (
        Chain.load(str(tmp_path / "model"))
        .transform(contacts)
        .select("label", "prediction")
        .toPandas()
    )
    assert len(scored) == selected.n_rows
    assert ((scored.label - scored.prediction) ** 2).mean() == pytest.approx(
        selected.train_mse
    )


def test_prediction_intervals_and_select_features_handle_edge_case_data(
    spark, awkward_data
):
    intervals = plants.prediction_intervals(spark, awkward_data).toPandas()
    assert len(intervals) and np.isfinite(intervals[["lower", "median", "upper"]]).all(
        axis=None
    )
    assert (
        marketing.select_features(spark, awkward_data).where("is_chosen").count() == 1
    )
