"""Unsupervised anomaly detection on transactions."""

from pyspark.sql import DataFrame

from fraudsift.functions.sql import aliased_columns
from fraudsift.models.isolation import OUTLIER, IsolationForest
from fraudsift.schema import LABEL
from fraudsift.sources.outputs import OutputFolder


def flag_anomalies(df: DataFrame, output: OutputFolder, seed: int = 0) -> DataFrame:
    """Write all rows as ``anomaly_labels``, the ``outliers`` among them, and ``anomaly_counts``."""
    _, labelled_df = IsolationForest(seed=seed).fit_transform(df)
    datasets = output.write_all(
        anomaly_labels=lambda: labelled_df,
        outliers=lambda: outliers(labelled_df),
        anomaly_counts=lambda: anomaly_counts(labelled_df),
    )
    return datasets["anomaly_labels"]


def outliers(labelled_df: DataFrame) -> DataFrame:
    """Return the rows that an isolation forest flagged as outliers, including their ids."""
    return labelled_df.filter(f"anomaly = {OUTLIER}").drop("anomaly")


def anomaly_counts(labelled_df: DataFrame) -> DataFrame:
    """Count rows and known fraud for outliers and inliers, ranking the larger group first."""
    counts_df = labelled_df.groupBy("anomaly").agg(
        *aliased_columns(n_rows="count(*)", n_fraud=f"count_if({LABEL} = 1)")
    )
    return counts_df.selectExpr(
        "*",
        "n_fraud / n_rows AS fraud_share",
        "row_number() OVER (ORDER BY n_rows DESC, anomaly DESC) AS place",
    )
