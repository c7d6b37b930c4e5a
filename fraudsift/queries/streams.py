"""Streaming jobs that use a table's files as their source.

With an ``output_dir``, runs are incremental: each processes only files added since the last run.
"""

from pyspark.sql import DataFrame, SparkSession

from fraudsift.models.online import HingeDescent
from fraudsift.operators.features import usable_cases
from fraudsift.schema import LABEL
from fraudsift.sources.outputs import OutputFolder
from fraudsift.sources.tables import read_log, read_table, stream_table
from fraudsift.streaming import ingest, late_labels, learning, monitors, scoring
from fraudsift.streaming.batches import create_small_state_session


def stream_load_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load export lines incrementally and report line counts by status for each file."""
    lines = stream_table(spark, data_dir, "export_lines")
    return ingest.load_export_stream(lines, OutputFolder(spark, output_dir))


def stream_upsert_feed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the log after upserting the feed's new transactions, late labels and corrections."""
    feed = stream_table(spark, data_dir, "transaction_feed")
    return ingest.upsert_feed(
        read_log(spark, data_dir), feed, OutputFolder(spark, output_dir)
    )


def stream_step_class_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track hourly transaction volume, fraud rate and flag rate as the log grows."""
    log = stream_table(create_small_state_session(spark), data_dir, "transaction_log")
    return monitors.track_step_counts(log, OutputFolder(spark, output_dir))


def stream_describe(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track count, missing values, mean, stddev, min and max of the log's numeric columns."""
    log = stream_table(create_small_state_session(spark), data_dir, "transaction_log")
    return monitors.track_numeric_profile(log, OutputFolder(spark, output_dir))


def stream_amount_histogram(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track a daily histogram of feed amounts below one million, deduplicating redeliveries."""
    feed = stream_table(spark, data_dir, "transaction_feed")
    return monitors.track_daily_amounts(feed, OutputFolder(spark, output_dir))


def stream_detector_metrics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track confusion matrix counts and rates per detector, trial and split as results arrive."""
    results = stream_table(
        create_small_state_session(spark), data_dir, "detector_scores"
    )
    return monitors.track_detector_metrics(results, OutputFolder(spark, output_dir))


def stream_score_feed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, seed: int = 0
) -> DataFrame:
    """Score each message for fraud with a saved 100-tree forest fitted on the training cases."""
    cases = usable_cases(read_table(spark, data_dir, "training_cases"))
    feed = stream_table(spark, data_dir, "transaction_feed")
    return scoring.score_feed(cases, feed, OutputFolder(spark, output_dir), seed)


def stream_monitor_late_labels(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, seed: int = 0
) -> DataFrame:
    """Track daily precision and recall of the saved forest's first predictions as labels arrive."""
    cases = usable_cases(read_table(spark, data_dir, "training_cases"))
    feed = stream_table(spark, data_dir, "transaction_feed")
    return late_labels.monitor_late_labels(
        cases, feed, OutputFolder(spark, output_dir), seed
    )


def stream_flag_anomalies(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, seed: int = 0
) -> DataFrame:
    """Assign each message an anomaly label with a saved isolation forest fitted on the log."""
    feed = stream_table(spark, data_dir, "transaction_feed")
    return scoring.flag_feed_anomalies(
        read_log(spark, data_dir), feed, OutputFolder(spark, output_dir), seed
    )


def stream_fit_gaussian_nb(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit Gaussian naive Bayes incrementally on the training cases and return its parameters."""
    cases = usable_cases(
        stream_table(create_small_state_session(spark), data_dir, "training_cases")
    )
    return learning.train_gaussian_nb(cases, OutputFolder(spark, output_dir))


def stream_fit_sgd(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, seed: int = 0
) -> DataFrame:
    """Update a hinge-loss model on each batch of training cases and return its holdout margins."""
    cases = usable_cases(stream_table(spark, data_dir, "training_cases"))
    estimator = HingeDescent(id_col="case_id", seed=seed)
    model = learning.train_online(cases, OutputFolder(spark, output_dir), estimator)
    holdout = usable_cases(read_table(spark, data_dir, "holdout_cases"))
    return model.transform(holdout).select("case_id", LABEL, "margin", "prediction")
