"""Tests for boosting against exhaustive split search; low cardinality makes binning lossless."""

import numpy as np
import pytest

from fraudsift.models import binned, training
from tests import support
from tests.support import FEATURES_2D, to_feature_matrix, to_pandas, to_spark


@pytest.fixture
def frame(monkeypatch):
    monkeypatch.setattr(training, "BATCH_ROWS", 400)
    circles = support.make_circles(1000, noise=0.9)
    return circles.assign(
        x1=circles.x1.clip(-3, 3).round(), x2=(2 * circles.x2).clip(-5, 5).round()
    )


def _fit_and_predict(spark, estimator, pdf):
    df = to_spark(spark, pdf)
    return to_pandas(estimator.fit(df).transform(df), "txn_id")


def _all_split_masks(pdf):
    columns = to_feature_matrix(pdf, FEATURES_2D).T
    return [column <= value for column in columns for value in np.unique(column)]


def test_binned_sum_receives_concatenated_column_major_batches(
    spark, frame, monkeypatch
):
    def batch_stats(subset, bins, labels, margins):
        return np.array([1, bins.T.flags.c_contiguous, len(bins), labels.sum()])

    monkeypatch.setattr(training, "task_count", lambda *args: 1)
    with training.TrainingSet(
        to_spark(spark, frame), features=FEATURES_2D
    ) as training_set:
        with binned.BinnedRows(training_set) as binned_rows:
            assert binned_rows.sum(batch_stats, [4]).tolist() == [
                [1, 1, len(frame), frame.is_fraud.sum()]
            ]


def _reference_boosting_scores(pdf, n_trees, depth):
    y = pdf.is_fraud.to_numpy()
    split_masks = _all_split_masks(pdf)

    def tree_outputs(scores, node_mask, remaining_depth):
        def leaf_value(mask):
            return (y - scores)[mask].sum() / ((scores * (1 - scores))[mask].sum() + 1)

        if remaining_depth == 0:
            return node_mask * leaf_value(node_mask)
        splits = ((node_mask & left, node_mask & ~left) for left in split_masks)
        best_split = max(
            splits,
            key=lambda split: sum(leaf_value(m) * (y - scores)[m].sum() for m in split),
        )
        return sum(
            tree_outputs(scores, child_mask, remaining_depth - 1)
            for child_mask in best_split
        )

    margins = np.full(len(y), np.log(y.mean() / (1 - y.mean())))
    for _ in range(n_trees):
        margins += 0.1 * tree_outputs(
            1 / (1 + np.exp(-margins)), np.ones(len(y), bool), depth
        )
    return 1 / (1 + np.exp(-margins))
