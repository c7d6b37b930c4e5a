"""Queries that fit each classifier on the usable training cases and score those and the holdout."""

from pyspark.sql import DataFrame, SparkSession

from fraudsift.functions.sql import aliased_columns
from fraudsift.models import bayes, boosting, discriminant, kernel, linear, online
from fraudsift.models.base import Classifier
from fraudsift.models.neighbours import NearestNeighbours
from fraudsift.models.trees import forests
from fraudsift.operators.features import usable_cases
from fraudsift.schema import FEATURES, FLAG
from fraudsift.sources.tables import read_cases

# At this radius, neighbours are at most 1.43 times as far as the true ones, and nearly all are exact.
APPROX_SEARCH_RADIUS = 0.7


def _fit_and_predict(
    spark: SparkSession, data_dir: str, classifier: type[Classifier]
) -> DataFrame:
    """Return ``data_split``, ``case_id``, the label, and the fitted model's output columns."""
    train_df, holdout_df = map(usable_cases, read_cases(spark, data_dir))
    model = classifier(id_col="case_id").fit(train_df)
    return model.transform(train_df.unionByName(holdout_df)).drop(*FEATURES, FLAG)


def _predict_holdout_votes(
    spark: SparkSession, data_dir: str, classifier: NearestNeighbours
) -> DataFrame:
    train_df, holdout_df = map(usable_cases, read_cases(spark, data_dir))
    return classifier.fit(train_df).vote(holdout_df)


def clf_adaboost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return margins from AdaBoost with 50 decision stumps."""
    return _fit_and_predict(spark, data_dir, boosting.AdaBoost)


def clf_gradient_boosting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fraud probabilities from 100 gradient-boosted trees of depth three."""
    return _fit_and_predict(spark, data_dir, boosting.GradientBoosting)


def clf_bagging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return scores from ten bagged, fully grown trees without feature subsampling."""
    return _fit_and_predict(spark, data_dir, forests.BaggedTrees)


def clf_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return scores from a random forest of ten fully grown trees."""
    return _fit_and_predict(spark, data_dir, forests.RandomForest)


def clf_extra_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return scores from ten fully grown trees with random split thresholds."""
    return _fit_and_predict(spark, data_dir, forests.ExtraTrees)


def clf_decision_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return scores from one fully grown decision tree."""
    return _fit_and_predict(spark, data_dir, forests.DecisionTree)


def clf_extra_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return scores from one fully grown tree with random split thresholds."""
    return _fit_and_predict(spark, data_dir, forests.ExtraTree)


def clf_logistic_cv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return margins from logistic regression, with the penalty chosen by cross-validation."""
    return _fit_and_predict(spark, data_dir, linear.LogisticRegressionCV)


def clf_linear_svc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return margins from a linear support vector machine with squared hinge loss."""
    return _fit_and_predict(spark, data_dir, linear.LinearSVC)


def clf_ridge_cv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return margins from ridge regression, with the penalty chosen by leave-one-out error."""
    return _fit_and_predict(spark, data_dir, linear.RidgeClassifierCV)


def clf_passive_aggressive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return margins from a linear model trained with passive-aggressive updates."""
    return _fit_and_predict(spark, data_dir, online.PassiveAggressive)


def clf_sgd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return margins from a linear hinge-loss model trained with stochastic gradient descent."""
    return _fit_and_predict(spark, data_dir, online.HingeDescent)


def clf_perceptron(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return margins from a linear perceptron."""
    return _fit_and_predict(spark, data_dir, online.Perceptron)


def clf_gaussian_process(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return smooth fraud probabilities from an approximate Gaussian process."""
    return _fit_and_predict(spark, data_dir, kernel.GaussianProcess).drop("margin")


def clf_svc_rbf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return margins and calibrated probabilities from an approximate RBF-kernel SVM."""
    return _fit_and_predict(spark, data_dir, kernel.KernelSupportVectors)


def clf_nu_svc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return margins and calibrated probabilities from a nu-SVM with 50% margin violations."""
    return _fit_and_predict(spark, data_dir, kernel.NuSupportVectors)


def clf_bernoulli_nb(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return log odds from Bernoulli naive Bayes, with features binarised at zero."""
    return _fit_and_predict(spark, data_dir, bayes.BernoulliNaiveBayes)


def clf_gaussian_nb(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return log odds from naive Bayes with a normal distribution per class and feature."""
    return _fit_and_predict(spark, data_dir, bayes.GaussianNaiveBayes)


def clf_lda(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return log odds from linear discriminant analysis."""
    return _fit_and_predict(spark, data_dir, discriminant.LinearDiscriminant)


def clf_qda(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return log odds from quadratic discriminant analysis."""
    return _fit_and_predict(spark, data_dir, discriminant.QuadraticDiscriminant)


def clf_knn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each holdout case by the vote of its five exact nearest training neighbours."""
    votes_df = _predict_holdout_votes(
        spark, data_dir, NearestNeighbours(id_col="case_id")
    )
    neighbour_cols = aliased_columns(
        nearest_case_id="neighbours[0].id", fifth_distance="neighbours[4].distance"
    )
    return votes_df.select("case_id", *neighbour_cols, "fraud_votes", "prediction")


def clf_knn_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return five approximate nearest neighbours per holdout case and their vote, after standardising."""
    classifier = NearestNeighbours(
        id_col="case_id", standardise=True, reach=APPROX_SEARCH_RADIUS
    )
    neighbours_df = _predict_holdout_votes(spark, data_dir, classifier).selectExpr(
        "case_id", "posexplode(neighbours) AS (position, neighbour)", "prediction"
    )
    neighbour_cols = aliased_columns(
        place="position + 1",
        neighbour_id="neighbour.id",
        neighbour_distance="neighbour.distance",
    )
    return neighbours_df.select("case_id", *neighbour_cols, "prediction")
