"""Unsupervised queries: isolation forests and principal component analysis."""

from pyspark.sql import DataFrame, SparkSession

from fraudsift.models.decomposition import PrincipalComponents
from fraudsift.models.isolation import IsolationForest
from fraudsift.operators.features import scorable_cases, usable_cases, usable_rows
from fraudsift.plans import anomalies
from fraudsift.plans.datasets import build_balanced_splits
from fraudsift.schema import FEATURES, LABEL
from fraudsift.sources.outputs import OutputFolder
from fraudsift.sources.tables import read_cases, read_log, read_table

_COMPONENT_COLUMNS = ("pc1", "pc2", "pc3")


def _read_training_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    return usable_cases(read_table(spark, data_dir, "training_cases"))


def _label_log_anomalies(
    spark: SparkSession, data_dir: str, seed: int, keep: list[str]
) -> DataFrame:
    usable_df = usable_rows(read_log(spark, data_dir))
    _, labelled_df = IsolationForest(seed=seed).fit_transform(usable_df, keep)
    return labelled_df


def flag_training_anomalies(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, seed: int = 0
) -> DataFrame:
    """Build the balanced training split from the raw log and flag 12% of it as anomalies."""
    train_df = build_balanced_splits(read_log(spark, data_dir), seed).filter(
        "data_split = 'train'"
    )
    labelled_df = anomalies.flag_anomalies(
        train_df, OutputFolder(spark, output_dir), seed
    )
    return labelled_df.select("txn_id", "score", "anomaly")


def isolation_scores(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Fit an isolation forest on the training cases; score them and the holdout with one cutoff."""
    train_df, holdout_df = map(scorable_cases, read_cases(spark, data_dir))
    model, labelled_df = IsolationForest(id_col="case_id", seed=seed).fit_transform(
        train_df
    )
    combined_df = labelled_df.unionByName(model.transform(holdout_df))
    return combined_df.select("data_split", "case_id", "score", "cutoff", "anomaly")


def full_log_outliers(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Return the most anomalous 12% of the log's usable rows, with their features."""
    return anomalies.outliers(
        _label_log_anomalies(spark, data_dir, seed, keep=["txn_id", *FEATURES])
    )


def anomaly_fraud_counts(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Count the log's outliers and inliers, and the known fraud in each group."""
    return anomalies.anomaly_counts(
        _label_log_anomalies(spark, data_dir, seed, keep=[LABEL])
    )


def pca_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the loadings of the top three principal components of the standardised training cases."""
    return (
        PrincipalComponents().fit(_read_training_cases(spark, data_dir)).loadings(spark)
    )


def pca_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the unscaled training cases onto three principal components, keeping their labels."""
    cases_df = _read_training_cases(spark, data_dir)
    model = PrincipalComponents(standardise=False).fit(cases_df)
    return model.transform(cases_df).select("case_id", LABEL, *_COMPONENT_COLUMNS)


def pca_outlier_points(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Project the standardised training cases onto three principal components and flag outliers."""
    cases_df = _read_training_cases(spark, data_dir)
    _, labelled_df = IsolationForest(id_col="case_id", seed=seed).fit_transform(
        cases_df
    )
    model = PrincipalComponents().fit(cases_df)
    return model.transform(labelled_df).select(
        "case_id", *_COMPONENT_COLUMNS, "anomaly"
    )
