"""Evaluation queries for external fraud detectors and the service's built-in fraud flag."""

from pyspark.sql import DataFrame, SparkSession

from fraudsift.operators import curves, lookups, metrics
from fraudsift.plans.evaluation import evaluate_against_baseline
from fraudsift.schema import LABEL
from fraudsift.sources.outputs import OutputFolder
from fraudsift.sources.tables import read_log, read_table

_DETECTOR_SPLIT_KEYS = ("detector", "data_split")


def _results(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "detector_scores")


def gather_alerted_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full log row of every transaction that any detector predicted as fraud."""
    alerts = _results(spark, data_dir).filter("prediction = 1")
    return lookups.filter_by_ids(read_log(spark, data_dir), alerts)


def attach_scores_to_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each detector result to its transaction, taking the label from the log."""
    columns = ["step", "txn_type", "amount", "name_orig", "name_dest", LABEL]
    return lookups.enrich_by_id(
        _results(spark, data_dir), read_log(spark, data_dir), columns
    )


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix, precision, recall and accuracy per detector and split."""
    return metrics.classification_metrics(
        _results(spark, data_dir), _DETECTOR_SPLIT_KEYS
    )


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC curve per detector and split, dropping redundant points."""
    return curves.compact_roc_curve(_results(spark, data_dir), _DETECTOR_SPLIT_KEYS)


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC per detector and split."""
    return curves.roc_auc(_results(spark, data_dir), _DETECTOR_SPLIT_KEYS)


def roc_auc_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate ROC AUC per detector, trial and split from sketches, to within 0.001."""
    group_keys = ["detector", "trial", "data_split"]
    return curves.approximate_roc_auc(_results(spark, data_dir), group_keys)


def detector_operating_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the threshold that maximizes each detector's recall at several false positive limits."""
    return curves.operating_points(_results(spark, data_dir), _DETECTOR_SPLIT_KEYS)


def pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact precision-recall curve per detector and split."""
    return curves.pr_curve(_results(spark, data_dir), _DETECTOR_SPLIT_KEYS)


def average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute average precision per detector and split, for both scores and predictions."""
    return curves.average_precision(_results(spark, data_dir), _DETECTOR_SPLIT_KEYS)


def evaluate_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare each detector's recall, precision and ROC AUC with an always-fraud baseline."""
    output = OutputFolder(spark, output_dir)
    return evaluate_against_baseline(_results(spark, data_dir), output, ["detector"])


def detector_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank detectors by mean test accuracy across trials."""
    return metrics.detector_leaderboard(_results(spark, data_dir))


def detector_metrics_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each detector's detected and missed fraud by transaction type."""
    results = _results(spark, data_dir)
    log = read_log(spark, data_dir)
    return metrics.metrics_by_type(results, log, ["detector"])


def flag_rule_effectiveness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the built-in fraud flag as a classifier, per transaction type and overall."""
    return metrics.flag_effectiveness(read_log(spark, data_dir))
