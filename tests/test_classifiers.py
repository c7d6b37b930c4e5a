"""Tests for behaviour shared by all classifiers and for their holdout accuracy."""

import numpy as np
import pandas as pd
import pytest
from fraudsift.models.discriminant import LinearDiscriminant
from fraudsift.models.training import TrainingSet
from fraudsift.models.trees.forests import RandomForest
from fraudsift.queries import classifiers
from fraudsift.runtime import clone_session
from tests import support
from tests.support import accuracy, to_pandas

# Classifier name -> (columns added before the prediction column, minimum holdout accuracy,
# minimum training accuracy).
EXPECTED = {
    "adaboost": (["margin"], 0.85, 0),
    "bagging": (["score"], 0.87, 0.95),
    "decision_tree": (["score"], 0.81, 0.97),
    "extra_tree": (["score"], 0.74, 0.96),
    "extra_trees": (["score"], 0.84, 0.98),
    "gaussian_process": (["score"], 0.74, 0),
    "gradient_boosting": (["score"], 0.87, 0),
    "linear_svc": (["margin"], 0.8, 0),
    "logistic_cv": (["c", "margin"], 0.85, 0),
    "nu_svc": (["margin", "score"], 0.76, 0),
    "passive_aggressive": (["margin"], 0.75, 0),
    "perceptron": (["margin"], 0.75, 0),
    "random_forest": (["score"], 0.86, 0.95),
    "sgd": (["margin"], 0.78, 0),
    "svc_rbf": (["margin", "score"], 0.8, 0),
}

FAST_PARAMS = {"adaboost": {"n_stumps": 5}, "gradient_boosting": {"n_trees": 5}}


@pytest.mark.parametrize("name", EXPECTED)
def test_classifier_meets_minimum_accuracy(spark, data_dir, name):
    added_columns, min_holdout_accuracy, min_train_accuracy = EXPECTED[name]
    actual = to_pandas(
        getattr(classifiers, f"clf_{name}")(spark, data_dir), "data_split", "case_id"
    )
    assert list(actual) == [
        "data_split",
        "case_id",
        "is_fraud",
        *added_columns,
        "prediction",
    ]

    tables = ("holdout_cases", "training_cases")
    cases = pd.concat(
        [support.read_usable_cases(data_dir, t) for t in tables], ignore_index=True
    )
    assert actual.case_id.tolist() == cases.case_id.tolist()
    decision_column, threshold = (
        ("margin", 0) if "margin" in added_columns else ("score", 0.5)
    )
    assert (actual.prediction == (actual[decision_column] > threshold)).all()
    support.assert_consistent_for_equal_features(
        cases.assign(value=actual[decision_column]), "value"
    )

    holdout = actual[actual.data_split == "holdout"]
    assert accuracy(holdout) >= min_holdout_accuracy
    assert accuracy(actual[actual.data_split == "train"]) >= min_train_accuracy
    if "score" in added_columns:
        assert actual.score.between(0, 1).all()
    if name == "gradient_boosting":
        assert support.pairwise_auc(holdout) >= 0.9
        assert -np.log(abs(1 - holdout.is_fraud - holdout.score)).mean() <= 0.36
