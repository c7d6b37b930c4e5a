"""Evaluation of scored results against a naive baseline."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from fraudsift.operators.curves import baseline_comparison, baseline_roc_curves
from fraudsift.sources.outputs import OutputFolder

_VALUE_COLUMNS = ("baseline_value", "test_value", "train_value")


def evaluate_against_baseline(
    results_df: DataFrame, output: OutputFolder, keys: Sequence[str] = ()
) -> DataFrame:
    """Compare each group of results with a baseline that always predicts fraud.

    Writes the full-precision ``evaluation``, a ``report`` rounded to two decimals, and the test
    ``roc_curves`` of both the model and the baseline.
    """
    evaluation_df = output.write_all(
        evaluation=lambda: baseline_comparison(results_df, keys),
        roc_curves=lambda: baseline_roc_curves(results_df, keys),
    )["evaluation"]
    rounded_exprs = (f"bround({name}, 2) AS {name}" for name in _VALUE_COLUMNS)
    output.write("report", evaluation_df.selectExpr(*keys, "metric", *rounded_exprs))
    return evaluation_df
