"""Tests for isolation forest anomaly detection and PCA."""

import numpy as np
import pandas as pd
import pytest
from fraudsift.queries import anomalies
from fraudsift.schema import FEATURES
from fraudsift.sources.outputs import OutputFolder
from tests import support
from tests.support import to_feature_matrix, to_pandas


def _average_path_length(n):
    return (
        float(n - 1)
        if n <= 2
        else 2 * (np.log(n - 1) + np.euler_gamma) - 2 * (n - 1) / n
    )


def _reference_scores(train, x):
    """Compute anomaly scores with a standard recursive isolation forest."""
    rng = np.random.default_rng(0)

    def path_lengths(sample, rows, depth):
        splittable = np.flatnonzero(np.ptp(sample, axis=0))
        if depth == 8 or not splittable.size:
            return np.full(len(rows), depth + _average_path_length(len(sample)))
        feature = rng.choice(splittable)
        threshold = rng.uniform(sample[:, feature].min(), sample[:, feature].max())
        lengths = np.empty(len(rows))
        for op in (np.less_equal, np.greater):
            mask = op(rows[:, feature], threshold)
            lengths[mask] = path_lengths(
                sample[op(sample[:, feature], threshold)], rows[mask], depth + 1
            )
        return lengths

    lengths = [path_lengths(rng.permutation(train)[:256], x, 0) for _ in range(100)]
    return 2 ** (-np.mean(lengths, axis=0) / _average_path_length(256))


def test_isolation_scores_match_reference_and_use_single_cutoff(spark, data_dir):
    holdout, train = (
        pd.read_parquet(f"{data_dir}/{name}.parquet")
        .dropna(subset=FEATURES)
        .sort_values("case_id")
        for name in ("holdout_cases", "training_cases")
    )
    cases = pd.concat([holdout, train], ignore_index=True)
    actual = to_pandas(
        anomalies.isolation_scores(spark, data_dir), "data_split", "case_id"
    )
    assert actual.case_id.tolist() == cases.case_id.tolist()

    expected = pd.Series(
        _reference_scores(to_feature_matrix(train), to_feature_matrix(cases))
    )
    assert actual.score.rank().corr(expected.rank()) >= 0.9
    assert (actual.score - expected).abs().mean() < 0.03
    [cutoff] = actual.cutoff.unique()
    train_scores = actual.score[actual.data_split == "train"]
    assert cutoff == pytest.approx(train_scores.quantile(0.88), rel=1e-14)
    assert ((actual.anomaly == -1) == (actual.score > cutoff)).all()
    assert 0.06 <= (actual.anomaly[actual.data_split == "holdout"] == -1).mean() <= 0.18
    support.assert_consistent_for_equal_features(
        cases.assign(score=actual.score), "score"
    )


def test_full_log_outliers_include_largest_amounts(spark, data_dir):
    usable = support.usable_log(data_dir).set_index("txn_id")
    outliers = to_pandas(anomalies.full_log_outliers(spark, data_dir)).set_index(
        "txn_id"
    )
    assert 0.115 <= len(outliers) / len(usable) <= 0.121
    assert (
        usable.amount.nlargest(len(usable) // 100).index.isin(outliers.index).mean()
        >= 0.9
    )
    pd.testing.assert_frame_equal(
        outliers[list(FEATURES)], usable.loc[outliers.index, list(FEATURES)]
    )
    reseeded_outliers = to_pandas(anomalies.full_log_outliers(spark, data_dir, seed=1))
    assert reseeded_outliers.txn_id.isin(outliers.index).mean() >= 0.75


def test_outliers_have_higher_fraud_rate_than_inliers(spark, data_dir):
    usable = support.usable_log(data_dir)
    actual = to_pandas(anomalies.anomaly_fraud_counts(spark, data_dir), "place")
    assert actual.anomaly.tolist() == [1, -1]
    assert (actual.n_rows.sum(), actual.n_fraud.sum()) == (
        len(usable),
        usable.is_fraud.sum(),
    )
    assert actual.fraud_share[1] >= 3 * actual.fraud_share[0]


def test_training_anomalies_are_flagged_and_written(spark, data_dir, tmp_path):
    usable = support.usable_log(data_dir)
    n_fraud = usable.is_fraud.sum()
    actual = to_pandas(
        anomalies.flag_training_anomalies(spark, data_dir, tmp_path)
    ).merge(usable)
    assert len(actual) == 2 * n_fraud - np.ceil(3 * n_fraud / 5)
    assert (
        (actual.anomaly == -1) == (actual.score > actual.score.quantile(0.88))
    ).all()
    assert (actual.nlargest(len(actual) // 100, "amount").anomaly == -1).mean() > 0.5

    output = OutputFolder(spark, tmp_path)
    assert set(to_pandas(output.read("outliers")).txn_id) == set(
        actual.txn_id[actual.anomaly == -1]
    )
    counts = to_pandas(output.read("anomaly_counts"))
    assert counts.n_rows.tolist() == actual.anomaly.value_counts().tolist()


def _reference_pca(centred):
    _, singular_values, components = np.linalg.svd(centred, full_matrices=False)
    top_loadings = np.take_along_axis(
        components, np.abs(components).argmax(axis=1)[:, None], axis=1
    )
    return (components * np.sign(top_loadings))[:3], (
        singular_values**2 / (singular_values**2).sum()
    )[:3]


@pytest.mark.parametrize("folder", ["data_dir", "odd_dir"])
def test_pca_matches_svd_reference(spark, request, folder):
    input_dir = request.getfixturevalue(folder)
    x = to_feature_matrix(support.read_usable_cases(input_dir))
    centred = x - x.mean(axis=0)
    pc_columns = ["pc1", "pc2", "pc3"]
    components, variance_ratios = _reference_pca(centred / x.std(axis=0))

    loadings = to_pandas(anomalies.pca_components(spark, input_dir))
    actual = loadings.pivot(index="component", columns="feature", values="loading")[
        list(FEATURES)
    ]
    np.testing.assert_allclose(actual, components, atol=1e-10)
    np.testing.assert_allclose(
        loadings.groupby("component").variance_ratio.max(), variance_ratios
    )

    points = to_pandas(anomalies.pca_outlier_points(spark, input_dir), "case_id")
    np.testing.assert_allclose(
        points[pc_columns], centred / x.std(axis=0) @ components.T, atol=1e-10
    )
    distances = (
        pd.Series(np.linalg.norm(points[pc_columns], axis=1))
        .groupby(points.anomaly)
        .mean()
    )
    assert 0.11 <= (points.anomaly == -1).mean() <= 0.13
    assert distances[-1] >= 1.5 * distances[1]

    unscaled = to_pandas(anomalies.pca_project(spark, input_dir), "case_id")[pc_columns]
    expected = centred @ _reference_pca(centred)[0].T
    np.testing.assert_allclose(
        (unscaled - expected) / expected.std(axis=0), 0, atol=1e-7
    )
