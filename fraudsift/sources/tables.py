"""Readers for the Parquet tables in a data directory, stored as ``<name>.parquet`` (file or directory)."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from fraudsift.schema import TABLE_SCHEMAS
from fraudsift.sources.files import escape_glob, file_stream_reader, is_file


def validate_schema(df: DataFrame, expected_types: Mapping[str, str]) -> None:
    """Raise a ValueError listing every expected column that is missing or has the wrong type."""
    actual_types = dict(df.dtypes)
    errors = [
        f"{name} should be {data_type} but is {actual_types.get(name, 'missing')}"
        for name, data_type in expected_types.items()
        if actual_types.get(name) != data_type
    ]
    if errors:
        raise ValueError("unexpected schema: " + "; ".join(errors))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table, validate its schema, and select the declared columns."""
    df = spark.read.parquet(f"{data_dir}/{name}.parquet")
    validate_schema(df, TABLE_SCHEMAS[name])
    return df.selectExpr(*TABLE_SCHEMAS[name])


def read_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labelled transaction log."""
    return read_table(spark, data_dir, "transaction_log")


def read_cases(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the training and holdout cases, with ``data_split`` set to ``train`` or ``holdout``."""
    train_df = read_table(spark, data_dir, "training_cases")
    holdout_df = read_table(spark, data_dir, "holdout_cases")
    return (
        train_df.selectExpr("'train' AS data_split", "*"),
        holdout_df.selectExpr("'holdout' AS data_split", "*"),
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table as a streaming file source."""
    reader = file_stream_reader(spark, files_per_batch).schema(
        read_table(spark, data_dir, name).schema
    )
    path = f"{data_dir}/{name}.parquet"
    if is_file(spark, path):
        # The file source treats a plain path as a directory, so use a glob to match a single file.
        path = f"{escape_glob(data_dir)}/{{{name}.parquet}}"
    return reader.parquet(path)
