"""Jobs that build training datasets from the transaction log."""

from pyspark.sql import DataFrame

from fraudsift.operators.features import (
    add_label_and_flag_classes,
    select_unusable_rows,
    usable_rows,
)
from fraudsift.operators.profile import class_sizes
from fraudsift.operators.sampling import balance_classes, train_validation_test_split
from fraudsift.schema import FEATURES, LABEL
from fraudsift.sources.outputs import OutputFolder


def write_features(transactions_df: DataFrame, output: OutputFolder) -> DataFrame:
    """Write the model input as ``features``, and the rejected rows as ``unusable``."""
    datasets = output.write_all(
        features=lambda: usable_rows(transactions_df).selectExpr(
            "txn_id", *FEATURES, LABEL
        ),
        unusable=lambda: select_unusable_rows(transactions_df),
    )
    return datasets["features"]


def write_classes(transactions_df: DataFrame, output: OutputFolder) -> DataFrame:
    """Write the rows as ``classes``, partitioned by label class and flag class."""
    return output.write(
        "classes",
        add_label_and_flag_classes(transactions_df),
        ["label_class", "flag_class"],
    )


def write_splits(df: DataFrame, output: OutputFolder, seed: int = 0) -> DataFrame:
    """Write the rows as ``splits``, partitioned into train (70%), validation and test."""
    return output.write("splits", train_validation_test_split(df, seed), ["data_split"])


def write_balanced_extract(
    transactions_df: DataFrame, output: OutputFolder, seed: int = 0
) -> DataFrame:
    """Write all usable fraud rows and equally many legitimate rows as the CSV dataset ``extract``.

    ``class_sizes`` is computed from the written files; raises if the classes differ in size.
    """
    extract_df = output.write_csv(
        "extract", build_balanced_dataset(transactions_df, seed)
    )
    datasets = output.write_all(
        class_sizes=lambda: class_sizes(extract_df),
        unusable=lambda: select_unusable_rows(transactions_df),
    )
    sizes = dict(datasets["class_sizes"].collect())
    if sizes.get(0) != sizes.get(1):
        raise RuntimeError(
            f"the extract's classes differ in size: {sizes}; are the ids unique?"
        )
    return extract_df


def build_balanced_dataset(transactions_df: DataFrame, seed: int = 0) -> DataFrame:
    """Return all usable fraud rows and equally many usable legitimate rows, with numeric features.

    Fraud is so rare that, without undersampling, a model would score well by never predicting it.
    Metrics computed on this dataset assume a 50% fraud rate.
    """
    return balance_classes(transactions_df, seed, clean=usable_rows)


def build_balanced_splits(transactions_df: DataFrame, seed: int = 0) -> DataFrame:
    """Return the result of :func:`build_balanced_dataset` with a ``data_split`` column."""
    return train_validation_test_split(
        build_balanced_dataset(transactions_df, seed), seed
    )
