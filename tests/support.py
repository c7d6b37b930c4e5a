"""Helpers for building small test inputs and computing expected results without Spark."""

import tracemalloc

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from fraudsift.queries import with_shared_ctes
from fraudsift.schema import FEATURES, TABLE_SCHEMAS

FEATURES_2D = ("x1", "x2")


def start_spark(checkpoint_dir) -> SparkSession:
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.python.unix.domain.socket.enabled", "true")
        .config("spark.sql.codegen.cache.maxEntries", "1000")
        .config("spark.checkpoint.dir", str(checkpoint_dir))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


def to_spark(spark: SparkSession, columns) -> DataFrame:
    """Create a Spark DataFrame from pandas or a dict of columns; NaN stays NaN, None is null."""
    return spark.createDataFrame(
        pa.table({name: list(columns[name]) for name in columns})
    )


def to_pandas(df: DataFrame, *sort_cols: str) -> pd.DataFrame:
    pdf = df.toArrow().to_pandas()
    return pdf.sort_values(list(sort_cols), ignore_index=True) if sort_cols else pdf


def measure_peak_memory(func):
    """Call ``func`` and return its result and the peak bytes allocated by Python and NumPy."""
    tracemalloc.start()
    try:
        return func(), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def run_sql(data_dir: str, query: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(query).to_arrow_table()


def assert_same_rows(actual: DataFrame, expected: pa.Table) -> None:
    """Assert equal column names, types and rows, ignoring row order and float rounding error."""
    actual_table = actual.toArrow()
    assert list(zip(actual_table.schema.names, actual_table.schema.types)) == list(
        zip(expected.schema.names, expected.schema.types)
    )
    assert [c.null_count for c in actual_table.columns] == [
        c.null_count for c in expected.columns
    ]
    sort_cols = sorted(
        actual_table.schema.names,
        key=lambda name: actual_table[name].type == pa.float64(),
    )
    left, right = (
        t.to_pandas().sort_values(sort_cols, ignore_index=True)
        for t in (actual_table, expected)
    )
    pd.testing.assert_frame_equal(left, right, rtol=1e-9, atol=1e-12)


def usable_log(data_dir: str) -> pd.DataFrame:
    return run_sql(
        data_dir, with_shared_ctes("FROM usable_log ORDER BY txn_id")
    ).to_pandas()


def read_usable_cases(data_dir: str, table: str = "training_cases") -> pd.DataFrame:
    cases = pd.read_parquet(f"{data_dir}/{table}.parquet")
    is_usable = np.isfinite(to_feature_matrix(cases)).all(axis=1) & cases.is_fraud.isin(
        [0, 1]
    )
    return cases[is_usable].sort_values("case_id", ignore_index=True)


def to_feature_matrix(pdf: pd.DataFrame, features=FEATURES) -> np.ndarray:
    return pdf[list(features)].to_numpy(float)


def make_labelled_frame(
    x: np.ndarray, y: np.ndarray, features=FEATURES_2D
) -> pd.DataFrame:
    columns = dict(zip(features, np.asarray(x, float).T))
    return pd.DataFrame(
        {"txn_id": np.arange(len(y)), **columns, "is_fraud": np.asarray(y, int)}
    )


def make_blobs(n: int = 400, gap: float = 6.0) -> pd.DataFrame:
    """Generate two Gaussian clusters whose centres are ``gap`` apart on both axes."""
    y = np.arange(n) % 2
    return make_labelled_frame(
        np.random.default_rng(1).normal(size=(n, 2)) + gap * (y[:, None] - 0.5), y
    )


def make_circles(n: int = 400, noise: float = 0.2) -> pd.DataFrame:
    """Generate two concentric circles (not linearly separable), with fraud on the outer one."""
    y, angle = np.arange(n) % 2, np.arange(n)
    radius = 1 + 2 * y + np.random.default_rng(2).normal(scale=noise, size=n)
    return make_labelled_frame(
        np.column_stack([radius * np.cos(angle), radius * np.sin(angle)]), y
    )


def accuracy(pdf: pd.DataFrame) -> float:
    return float((pdf.prediction == pdf.is_fraud).mean())


def balanced_accuracy(pdf: pd.DataFrame) -> float:
    return np.mean([accuracy(pdf[pdf.is_fraud == label]) for label in (0, 1)])


def pairwise_auc(pdf: pd.DataFrame) -> float:
    fraud_scores, legit_scores = (
        pdf.score[pdf.is_fraud == label].to_numpy() for label in (1, 0)
    )
    return float((np.sign(fraud_scores[:, None] - legit_scores).mean() + 1) / 2)


def assert_consistent_for_equal_features(pdf: pd.DataFrame, column: str) -> None:
    assert pdf.groupby(list(FEATURES))[column].nunique().max() == 1


def assert_uniform_sample(sample, population) -> None:
    """Assert each id decile contributes 10% of the sample, within five standard deviations."""
    expected = len(sample) / 10
    for decile in np.array_split(np.sort(population), 10):
        assert abs(np.isin(sample, decile).sum() - expected) <= 5 * np.sqrt(expected)
