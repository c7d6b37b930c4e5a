"""Data profiling queries: summary statistics, class distributions, histograms and densities."""

from pyspark.sql import DataFrame, SparkSession

from fraudsift.functions.transactions import IS_IN_ZOOM_RANGE
from fraudsift.operators import curves, densities, histograms, profile
from fraudsift.operators.drift import feature_drift
from fraudsift.operators.features import select_scorable_rows
from fraudsift.operators.lookups import newest_messages
from fraudsift.plans.profiling import profile_log
from fraudsift.schema import FEATURES, MEASURE_COLUMNS, NUMERIC_COLUMNS
from fraudsift.sources.outputs import OutputFolder
from fraudsift.sources.tables import read_log, read_table


def profile_transactions_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the log's full profile and return its size, mean amount and class imbalance."""
    return profile_log(read_log(spark, data_dir), OutputFolder(spark, output_dir))


def head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five transactions in the log."""
    return profile.preview(read_log(spark, data_dir))


def column_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the log's row count and each column's data type and non-null count."""
    return profile.column_info(read_log(spark, data_dir).drop("txn_id"))


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, mean, stddev, min, max and exact quartiles of the log's numeric columns."""
    return profile.describe(read_log(spark, data_dir), NUMERIC_COLUMNS)


def describe_numeric_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quartiles for fraud and legitimate rows from sketches, in one pass over the log."""
    return profile.describe_by_class(read_log(spark, data_dir), MEASURE_COLUMNS)


def class_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute counts and percentages of fraud vs. legitimate and flagged vs. unflagged rows."""
    return profile.class_shares(read_log(spark, data_dir))


def receiver_amount_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute volume, fraud rate and exact amount quartiles per receiving account."""
    return profile.receiver_profile(read_log(spark, data_dir))


def step_kde(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a kernel density estimate of transactions over time."""
    return densities.kernel_density(read_log(spark, data_dir), "step")


def step_density_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a unit-area histogram of transactions over time, with an automatic bin count."""
    return histograms.density_histogram(read_log(spark, data_dir), "step")


def amount_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a 10-bin histogram of amounts below one million, annotated with the overall mean."""
    return histograms.amount_histogram(read_log(spark, data_dir))


def amount_kde_by_class_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a binned KDE of amounts below one million for fraud and legitimate rows."""
    return densities.binned_class_densities(
        read_log(spark, data_dir).filter(IS_IN_ZOOM_RANGE), "amount"
    )


def class_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a 50-bin histogram per class for each numeric column of the training cases."""
    return histograms.class_histograms(read_table(spark, data_dir, "training_cases"))


def feature_separation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how well each individual feature separates fraud from legitimate training cases."""
    return curves.column_separation(
        read_table(spark, data_dir, "training_cases"), FEATURES
    )


def feed_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure per-feature drift of the feed's transactions against the log's deciles."""
    feed = newest_messages(read_table(spark, data_dir, "transaction_feed"))
    return feature_drift(
        select_scorable_rows(read_log(spark, data_dir)), select_scorable_rows(feed)
    )
