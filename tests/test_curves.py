"""Tests for ROC and precision-recall metrics on known inputs, and for approximate AUC error."""

import numpy as np
import pandas as pd
import pytest

from fraudsift.operators import curves
from fraudsift.queries import detectors
from fraudsift.sources.outputs import OutputFolder
from tests.support import pairwise_auc, to_pandas, to_spark


@pytest.fixture
def results(spark):
    scores = [0.9, 0.8, 0.8, 0.6, 0.5, 0.3, 0.3, 0.1]
    df = to_spark(spark, {"is_fraud": [1, 1, 0, 1, 0, 0, 1, 0], "score": scores})
    return df.selectExpr("*", "int(score >= 0.5) AS prediction", "'test' AS data_split")


def test_roc_curve_groups_tied_scores_at_one_threshold(results):
    actual = to_pandas(curves.roc_curve(results), "tp", "fp")
    assert actual.tp.tolist() == [0, 1, 2, 3, 3, 4, 4]
    assert actual.fp.tolist() == [0, 0, 1, 1, 2, 3, 4]
    assert tuple(curves.roc_auc(results).first()) == (4, 4, 0.75)


def test_pr_curve_ends_at_full_recall(results):
    actual = to_pandas(curves.pr_curve(results), "tp", "fp")
    assert actual.fraud_precision.tolist() == [1, 1, 2 / 3, 3 / 4, 3 / 5, 4 / 7]
    assert actual.fraud_recall.tolist() == [0, 0.25, 0.5, 0.75, 0.75, 1]


def test_pr_curve_of_binary_predictions_has_three_points(results):
    actual = to_pandas(curves.pr_curve(results, score="prediction"), "tp")
    assert actual.fraud_precision.tolist() == [1, 0.6, 0.5]


def test_average_precision_is_not_interpolated(results):
    [row] = curves.average_precision(results, ["data_split"]).collect()
    assert (row.ap_score, row.ap_prediction) == pytest.approx(
        (0.747024, 0.575), abs=1e-6
    )


def test_approximate_auc_handles_near_equal_and_tied_scores(spark):
    rng, n = np.random.default_rng(0), 3000
    labels = (rng.random(n) < 0.2).astype(int)
    signal = rng.normal(size=n) + labels
    distributions = {
        "crowded": 0.5 + signal * 1e-12,
        "tied": np.rint(signal),
        "constant": signal * 0,
    }
    pdf = pd.concat(
        pd.DataFrame({"shape": name, "is_fraud": labels, "score": scores})
        for name, scores in distributions.items()
    )
    for row in curves.approximate_roc_auc(to_spark(spark, pdf), ["shape"]).collect():
        exact_auc = pairwise_auc(pdf[pdf["shape"] == row.shape])
        assert row.auc == pytest.approx(exact_auc, abs=0.0022)


@pytest.mark.parametrize("folder", ["data_dir", "odd_dir"])
def test_roc_auc_approx_has_exact_counts_and_bounded_error_per_trial(
    spark, request, folder
):
    input_dir = request.getfixturevalue(folder)
    scores = pd.read_parquet(f"{input_dir}/detector_scores.parquet")
    scores = scores[scores.is_fraud.isin([0, 1]) & np.isfinite(scores.score)]
    groups = scores.groupby(["detector", "trial", "data_split"])
    actual = detectors.roc_auc_approx(spark, input_dir).collect()
    assert len(actual) == len(groups)
    for row in actual:
        group = groups.get_group(row[:3])
        assert (row.n_fraud, row.n_legit) == (
            (group.is_fraud == 1).sum(),
            (group.is_fraud == 0).sum(),
        )
        if row.n_fraud and row.n_legit:
            assert row.auc == pytest.approx(pairwise_auc(group), abs=0.0022)
        else:
            assert row.auc is None


def test_evaluate_model_writes_rounded_report_and_roc_curves(spark, tiny_dir, tmp_path):
    metrics = to_pandas(
        detectors.evaluate_model(spark, tiny_dir, tmp_path), "detector", "metric"
    )
    output = OutputFolder(spark, tmp_path)
    report = to_pandas(output.read("report"), "detector", "metric")
    np.testing.assert_allclose(report.test_value, metrics.test_value, atol=0.00501)
    np.testing.assert_allclose(report.test_value, report.test_value.round(2))
    points = to_pandas(output.read("roc_curves"))
    baseline = points[points.curve == "baseline"].dropna(subset=["tpr", "fpr"])
    assert set(points.curve) == {"model", "baseline"}
    assert set(zip(baseline.fpr, baseline.tpr)) == {(0, 0), (1, 1)}


def test_operating_point_is_returned_for_group_without_negatives(spark):
    fraud_only_df = to_spark(spark, {"is_fraud": [1, 1], "score": [0.2, 0.9]})
    assert curves.operating_points(fraud_only_df, [], [0.1]).collect() == [
        (0.1, 0.2, 2, 0, 1.0, None)
    ]
