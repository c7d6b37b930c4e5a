"""Queries that prepare model input from the raw log: encoding, auditing, sampling and splitting."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

from fraudsift.models.decomposition import StandardScaler
from fraudsift.operators import features, profile, sampling
from fraudsift.plans import datasets
from fraudsift.schema import FEATURES, LABEL
from fraudsift.sources.outputs import OutputFolder
from fraudsift.sources.tables import read_log, read_table


def encode_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the transaction type and strip the account name prefixes in every log row."""
    return features.encode_transactions(read_log(spark, data_dir))


def feature_label(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write nine numeric features and the label for each usable row, and quarantine the rest."""
    return datasets.write_features(
        read_log(spark, data_dir), OutputFolder(spark, output_dir)
    )


def unusable_row_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which columns exclude rows from the model input and how much fraud each excludes."""
    return features.audit_unusable_rows(read_log(spark, data_dir))


def account_number_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find distinct account names that encode to the same number in the model input."""
    return features.find_account_collisions(read_log(spark, data_dir))


def zoomed_numeric_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the numeric columns of transactions with an amount below one million."""
    return features.zoomed_numeric_rows(read_log(spark, data_dir))


def class_row_ids(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the log partitioned by label and flag, and return each row's classes."""
    written_df = datasets.write_classes(
        read_log(spark, data_dir), OutputFolder(spark, output_dir)
    )
    return written_df.select("txn_id", "label_class", "flag_class")


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize the features of all usable rows to z-scores."""
    usable_df = features.usable_rows(read_log(spark, data_dir))
    scaled_df = StandardScaler().fit(usable_df).transform(usable_df)
    return scaled_df.selectExpr("txn_id", *(f"z_{name}" for name in FEATURES))


def sample_exact(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Uniformly sample exactly as many legitimate transaction ids as there are fraud rows."""
    labels = read_log(spark, data_dir).select("txn_id", LABEL)
    legitimate_ids = labels.filter(f"{LABEL} = 0").select("txn_id")
    return sampling.sample_exact(
        legitimate_ids, labels.filter(f"{LABEL} = 1").count(), seed
    )


def build_balanced_extract(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, seed: int = 0
) -> DataFrame:
    """Write all usable fraud rows and an equal-sized random sample of legitimate rows as CSV."""
    output = OutputFolder(spark, output_dir)
    return datasets.write_balanced_extract(read_log(spark, data_dir), output, seed)


def balanced_class_sizes(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Count the rows per class after balancing the log's usable rows."""
    return profile.class_sizes(
        datasets.build_balanced_dataset(read_log(spark, data_dir), seed)
    )


def train_test_split(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Randomly assign each log row to the train (70%) or test (30%) split."""
    ids = read_log(spark, data_dir).select("txn_id")
    return sampling.train_validation_test_split(ids, seed, validation_share=Fraction(0))


def train_val_test_split(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, seed: int = 0
) -> DataFrame:
    """Write the log as a random 70/15/15 train, validation and test split."""
    output = OutputFolder(spark, output_dir)
    written_df = datasets.write_splits(read_log(spark, data_dir), output, seed)
    return written_df.select("txn_id", "data_split")


def shuffle_split(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Generate five independent random 80/20 splits of the training cases."""
    ids = read_table(spark, data_dir, "training_cases").select("case_id")
    return sampling.shuffle_split(ids, seed, "case_id").select(
        "split_no", "case_id", "data_split"
    )
