"""Classification metrics for 0/1 fraud predictions, all derived from confusion counts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from fraudsift.functions.sql import is_binary, aliased_columns, ratio_or_zero
from fraudsift.functions.transactions import type_name
from fraudsift.schema import FLAG, LABEL

HAS_BINARY_LABEL_AND_PREDICTION = f"{is_binary(LABEL)} AND {is_binary('prediction')}"

CONFUSION_COUNTS = {
    "tp": f"count_if(prediction = 1 AND {LABEL} = 1)",
    "fp": f"count_if(prediction = 1 AND {LABEL} = 0)",
    "fn": f"count_if(prediction = 0 AND {LABEL} = 1)",
    "tn": f"count_if(prediction = 0 AND {LABEL} = 0)",
}

PRECISION = ratio_or_zero("tp", "tp + fp")
RECALL = ratio_or_zero("tp", "tp + fn")
ACCURACY = "try_divide(tp + tn, tp + fp + fn + tn)"
PREVALENCE = "try_divide(tp + fn, tp + fp + fn + tn)"

# Binary predictions have two thresholds: one selects the predicted fraud, the other all rows.
DECISION_AVERAGE_PRECISION = f"{RECALL} * {PRECISION} + (1 - {RECALL}) * {PREVALENCE}"

_CONFUSION_COUNT_SUMS = {name: f"sum({name})" for name in CONFUSION_COUNTS}


def confusion_counts(results: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count ``tp``, ``fp``, ``fn`` and ``tn`` per group, over rows with a 0/1 label and prediction."""
    return (
        results.filter(HAS_BINARY_LABEL_AND_PREDICTION)
        .groupBy(*keys)
        .agg(*aliased_columns(**CONFUSION_COUNTS))
    )


def classification_metrics(results: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute confusion counts, precision, recall and accuracy per group, in batch or streaming."""
    return _with_metrics(confusion_counts(results, keys))


def metrics_by_type(
    results: DataFrame, transactions: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compute :func:`classification_metrics` per group and transaction type.

    Results are pre-aggregated per transaction before the join, so a transaction that was scored
    many times does not become a hot key.
    """
    counts = confusion_counts(results, [*keys, "txn_id"])
    counts_with_type = counts.join(
        transactions.select("txn_id", "txn_type"), "txn_id", "left"
    )
    grouped = counts_with_type.groupBy(
        *keys, *aliased_columns(type_name=type_name("txn_type"))
    )
    return _with_metrics(grouped.agg(*aliased_columns(**_CONFUSION_COUNT_SUMS)))


def flag_effectiveness(transactions: DataFrame) -> DataFrame:
    """Evaluate the service's own flag as a classifier, per type and overall (``ALL``).

    ``baseline_precision`` is the precision of flagging every transaction.
    """
    results = transactions.select(
        LABEL, *aliased_columns(prediction=FLAG, kind=type_name("txn_type"))
    )
    counts = (
        confusion_counts(results, ["kind"])
        .rollup("kind")
        .agg(*aliased_columns(**_CONFUSION_COUNT_SUMS))
    )
    totals = counts.filter("tp IS NOT NULL").selectExpr(
        "coalesce(kind, 'ALL') AS type_name", *CONFUSION_COUNTS
    )
    return _with_metrics(totals).selectExpr("*", f"{PREVALENCE} AS baseline_precision")


def with_accuracy_rank(
    df: DataFrame, name_col: str, accuracy: str = "test_accuracy_mean"
) -> DataFrame:
    """Add ``place``, each row's rank by descending accuracy, with ties broken by ``name_col``."""
    return df.selectExpr(
        "*",
        f"row_number() OVER (ORDER BY {accuracy} DESC NULLS LAST, {name_col}) AS place",
    )


def detector_leaderboard(results: DataFrame) -> DataFrame:
    """Rank detectors by mean test accuracy, weighting each trial equally regardless of its size."""
    per_trial = classification_metrics(
        results.filter("data_split IN ('train', 'test')"),
        ["detector", "trial", "data_split"],
    )
    means = per_trial.groupBy("detector").agg(
        *aliased_columns(
            n_test_trials="count_if(data_split = 'test')",
            train_accuracy_mean="avg(accuracy) FILTER (WHERE data_split = 'train')",
            test_accuracy_mean="avg(accuracy) FILTER (WHERE data_split = 'test')",
        )
    )
    # Round so that equal accuracies still tie when the floating-point summation order differs.
    ranked = with_accuracy_rank(
        means, "detector", accuracy="round(test_accuracy_mean, 9)"
    )
    return ranked.selectExpr(
        "*", "place = 1 AND test_accuracy_mean IS NOT NULL AS is_best"
    )


def _with_metrics(counts: DataFrame) -> DataFrame:
    return counts.select(
        "*",
        *aliased_columns(
            fraud_precision=PRECISION, fraud_recall=RECALL, accuracy=ACCURACY
        ),
    )
