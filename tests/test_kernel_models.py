"""Tests for kernel classifiers against exact solvers, on inputs small enough to solve exactly."""

import numpy as np
import pytest
from fraudsift.queries import classifiers
from tests.support import FEATURES_2D, accuracy, to_feature_matrix, to_pandas, to_spark


def _fit_and_predict(spark, estimator, pdf):
    df = to_spark(spark, pdf)
    return to_pandas(estimator.fit(df).transform(df), "txn_id")


def _rbf_kernel_matrix(pdf, gamma):
    x = to_feature_matrix(pdf, FEATURES_2D)
    z = (x - x.mean(axis=0)) / x.std(axis=0)
    return np.exp(-gamma * ((z[:, None] - z) ** 2).sum(axis=2))


@pytest.mark.parametrize("folder", ["data_dir", "odd_dir"])
def test_nu_svc_margin_error_rate_is_half_and_scores_are_calibrated(
    spark, request, folder
):
    actual = to_pandas(classifiers.clf_nu_svc(spark, request.getfixturevalue(folder)))
    train = actual[actual.data_split == "train"]
    signed_margins = (2 * train.is_fraud - 1) * train.margin
    assert (signed_margins < 0.99).mean() <= 0.55
    assert (signed_margins < 1.01).mean() >= 0.45

    log_odds = np.log(actual.score / (1 - actual.score))
    slope, intercept = np.polyfit(actual.margin, log_odds, 1)
    assert slope > 0
    np.testing.assert_allclose(log_odds, slope * actual.margin + intercept, atol=1e-8)
    assert train.score.mean() == pytest.approx(train.is_fraud.mean(), abs=0.01)
    assert ((train.score - train.is_fraud) * train.margin).mean() == pytest.approx(
        0, abs=0.02
    )
