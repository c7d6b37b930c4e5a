"""Tests for linear, discriminant and online models against NumPy reference implementations."""

import numpy as np
import pytest

from fraudsift.models import packed, training
from fraudsift.models.discriminant import LinearDiscriminant, QuadraticDiscriminant
from fraudsift.models.linear import LinearSVC, LogisticRegressionCV, RidgeClassifierCV
from fraudsift.queries import classifiers
from tests import support
from tests.support import (
    FEATURES_2D,
    to_feature_matrix,
    to_pandas,
    to_spark,
    read_usable_cases,
)


@pytest.fixture(params=["data_dir", "odd_dir"])
def tables(request):
    return request.getfixturevalue(request.param)


def _run_on_training_cases(spark, input_dir, query):
    actual = to_pandas(query(spark, input_dir).where("data_split = 'train'"), "case_id")
    cases = read_usable_cases(input_dir)
    assert actual.case_id.tolist() == cases.case_id.tolist()
    x = to_feature_matrix(cases)
    return (
        actual,
        (x - x.mean(axis=0)) / x.std(axis=0),
        x.std(axis=0),
        cases.is_fraud.to_numpy(),
    )


def _reference_ridge(z, std, targets, alpha):
    """Solve ridge regression as least squares augmented with one penalty row per weight."""
    penalty = np.column_stack([np.diag(np.sqrt(alpha) / std), np.zeros(len(std))])
    design = np.vstack([np.column_stack([z, np.ones(len(z))]), penalty])
    return np.linalg.lstsq(design, np.append(targets, np.zeros(len(std))))[0]


def test_linear_discriminant_log_odds(spark, tables):
    actual, z, _, y = _run_on_training_cases(spark, tables, classifiers.clf_lda)
    legit, fraud = z[y == 0], z[y == 1]
    pooled_cov = sum(
        np.cov(z_class.T) * (len(z_class) - 1) for z_class in (legit, fraud)
    ) / (len(y) - 2)
    direction = np.linalg.solve(pooled_cov, fraud.mean(axis=0) - legit.mean(axis=0))
    midpoint = (fraud.mean(axis=0) + legit.mean(axis=0)) / 2
    expected = np.log(len(fraud) / len(legit)) + (z - midpoint) @ direction
    np.testing.assert_allclose(actual.log_odds, expected, rtol=1e-8, atol=1e-9)


def test_quadratic_discriminant_log_odds(spark, tables):
    actual, z, _, y = _run_on_training_cases(spark, tables, classifiers.clf_qda)

    def log_joint(z_class):
        covariance = np.cov(z_class.T)
        centred = z - z_class.mean(axis=0)
        mahalanobis_sq = (centred * np.linalg.solve(covariance, centred.T).T).sum(
            axis=1
        )
        return (
            np.log(len(z_class))
            - (np.linalg.slogdet(covariance)[1] + mahalanobis_sq) / 2
        )

    expected = log_joint(z[y == 1]) - log_joint(z[y == 0])
    np.testing.assert_allclose(actual.log_odds, expected, rtol=1e-8, atol=1e-9)


@pytest.mark.parametrize("learner", [LinearDiscriminant, QuadraticDiscriminant])
def test_discriminants_are_scale_invariant(spark, learner):
    pdf = support.make_circles()
    variants = (pdf, pdf.assign(x1=pdf.x1 * 1e-12, x2=pdf.x2 * 1e12))
    original, rescaled = (
        to_pandas(
            learner(features=FEATURES_2D).fit(df).transform(df), "txn_id"
        ).log_odds
        for df in (to_spark(spark, variant) for variant in variants)
    )
    np.testing.assert_allclose(rescaled, original, atol=1e-10)


def test_ridge_margins(spark, tables):
    actual, z, std, y = _run_on_training_cases(spark, tables, classifiers.clf_ridge_cv)
    coefficients = _reference_ridge(z, std, 2 * y - 1, actual.alpha[0])
    np.testing.assert_allclose(
        actual.margin, z @ coefficients[:-1] + coefficients[-1], atol=1e-10
    )


@pytest.mark.parametrize(("scale", "best"), [(0.1, 0.1), (0.3, 1.0), (3.0, 10.0)])
def test_ridge_selects_alpha_with_lowest_leave_one_out_error(spark, scale, best):
    pdf = support.make_blobs(30, gap=1.5)
    pdf[list(FEATURES_2D)] *= scale
    x = to_feature_matrix(pdf, FEATURES_2D)
    targets = 2 * pdf.is_fraud.to_numpy() - 1

    def leave_one_out_error(alpha):
        fits = (
            _reference_ridge(x[mask], np.ones(2), targets[mask], alpha)
            for mask in ~np.eye(30, dtype=bool)
        )
        return sum(
            (target - row @ coef[:-1] - coef[-1]) ** 2
            for row, target, coef in zip(x, targets, fits)
        )

    assert min((0.1, 1.0, 10.0), key=leave_one_out_error) == best
    assert RidgeClassifierCV(features=FEATURES_2D).fit(to_spark(spark, pdf)).tuned == {
        "alpha": best
    }


def _assert_minimises_objective(actual, z, std, y, loss):
    """Assert that margins are linear in the features and no perturbation lowers the objective."""
    design = np.column_stack([z, np.ones(len(z))])
    solution = np.linalg.lstsq(design, actual.margin)[0]
    np.testing.assert_allclose(design @ solution, actual.margin, atol=1e-8)

    def objective(coef):
        return ((coef[:-1] / std) ** 2).sum() / 2 + loss(
            (2 * y - 1) * (design @ coef)
        ).sum()

    axes = np.linalg.svd(design, full_matrices=False).Vh
    perturbations = (
        step * axis for axis in axes for step in (-1, -0.1, -0.01, 0.01, 0.1, 1)
    )
    assert min(objective(solution + delta) for delta in perturbations) >= objective(
        solution
    ) * (1 - 1e-5)


def test_linear_svc_minimises_squared_hinge_objective(spark, tables):
    actual, *data = _run_on_training_cases(spark, tables, classifiers.clf_linear_svc)
    _assert_minimises_objective(
        actual, *data, lambda margins: np.maximum(0, 1 - margins) ** 2
    )


def test_logistic_cv_minimises_objective_for_selected_c(spark, tables):
    actual, *data = _run_on_training_cases(spark, tables, classifiers.clf_logistic_cv)
    [c] = actual.c.unique()
    assert np.isclose(c, np.logspace(-4, 4, 10)).any()
    _assert_minimises_objective(
        actual, *data, lambda margins: c * np.logaddexp(0, -margins)
    )


def test_logistic_cv_breaks_ties_with_strongest_regularisation(spark):
    pdf = support.make_blobs(gap=10.0)
    imbalanced_pdf = pdf[(pdf.is_fraud == 0) | (pdf.txn_id < 40)]
    estimator = LogisticRegressionCV(features=FEATURES_2D, candidates=(1e-6, 1.0, 10.0))
    assert estimator.fit(to_spark(spark, imbalanced_pdf)).tuned == {"c": 1.0}


def test_linear_svc_maximises_margin_on_separable_classes(spark):
    pdf = support.make_labelled_frame(
        [[-3e6, 5], [-1e6, 0], [1e6, 0], [4e6, 5]], [0, 0, 1, 1]
    )
    df = to_spark(spark, pdf)
    actual = to_pandas(LinearSVC(features=FEATURES_2D).fit(df).transform(df), "txn_id")
    np.testing.assert_allclose(actual.margin, [-3, -1, 1, 4], atol=1e-3)


def test_shuffle_aggregation_produces_same_weights(spark, monkeypatch):
    df = to_spark(spark, support.make_blobs(gap=1.0))
    estimator = LinearSVC(features=FEATURES_2D)
    expected = estimator.fit(df).weights
    monkeypatch.setattr(training, "BATCH_ROWS", 100)
    monkeypatch.setattr(packed, "MAX_COLLECTED_VALUES", 0)
    np.testing.assert_allclose(estimator.fit(df).weights, expected, rtol=1e-9)
