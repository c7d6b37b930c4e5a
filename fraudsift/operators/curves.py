"""ROC and precision-recall curves, and the areas under them.

All use the rows with a 0/1 label and a finite score. Tied scores share a single threshold. Any
numeric column can serve as the score, including a 0/1 prediction.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from fraudsift.functions.sql import (
    array,
    unpivot_finite_values,
    is_binary,
    is_finite,
    aliased_columns,
    number,
    partition_by,
    ratio_or_zero,
    inline_records,
)
from fraudsift.operators.metrics import (
    CONFUSION_COUNTS,
    DECISION_AVERAGE_PRECISION,
    PRECISION,
    RECALL,
)
from fraudsift.operators.quantiles import build_quantile_sketch
from fraudsift.operators.running_totals import running_totals
from fraudsift.schema import LABEL

# Maximum false positive rates that a review team might have the capacity to handle.
FPR_BUDGETS = (0.001, 0.01, 0.05, 0.1)

# For each legitimate row, count the fraud rows with a higher score plus half of those tied with it.
_AUC_EXPR = "try_divide(sum(legit * (tp - fraud / 2)), double(sum(fraud)) * sum(legit))"


def roc_curve(
    results: DataFrame, keys: Sequence[str] = (), score: str = "score"
) -> DataFrame:
    """Return the origin and one point ``(tp, fp, threshold, tpr, fpr)`` per distinct score."""
    return _roc_points(_counts_by_threshold(results, keys, score), keys)


def compact_roc_curve(
    results: DataFrame, keys: Sequence[str] = (), score: str = "score"
) -> DataFrame:
    """Return the ROC curve without the intermediate points that lie between two equal steps."""
    is_first = "tp = fraud AND fp = legit"
    is_midpoint = "next_fraud <=> fraud AND next_legit <=> legit"
    corners = _counts_by_threshold(results, keys, score).filter(
        f"({is_first}) OR NOT ({is_midpoint})"
    )
    return _roc_points(corners, keys)


def roc_auc(
    results: DataFrame, keys: Sequence[str] = (), score: str = "score"
) -> DataFrame:
    """Compute the exact ROC AUC per group, or null if the group lacks a class."""
    grouped = _counts_by_threshold(results, keys, score).groupBy(*keys)
    return grouped.agg(
        *aliased_columns(n_fraud="sum(fraud)", n_legit="sum(legit)", auc=_AUC_EXPR)
    )


def approximate_roc_auc(
    results: DataFrame, keys: Sequence[str] = (), score: str = "score"
) -> DataFrame:
    """Approximate :func:`roc_auc` in one pass, shuffling only quantile sketches per group and class.

    The error is at most 0.001. It is a rank error, so it does not grow when scores cluster or tie.
    """
    sketch = build_quantile_sketch(
        _select_valid_scores(results, keys, score), [*keys, LABEL], "threshold"
    )
    class_indicators = {"fraud": LABEL, "legit": f"(1 - {LABEL})"}
    count_exprs = {
        f"n_{name}": f"sum(n * {indicator})"
        for name, indicator in class_indicators.items()
    }
    weight_exprs = {
        name: f"sum(weight * {indicator})"
        for name, indicator in class_indicators.items()
    }
    return (
        sketch.groupBy(*keys, "threshold")
        .agg(*aliased_columns(**count_exprs, **weight_exprs))
        .selectExpr(
            "*", f"sum(fraud) OVER ({partition_by(keys)} ORDER BY threshold DESC) AS tp"
        )
        .groupBy(*keys)
        .agg(
            *aliased_columns(
                n_fraud="sum(n_fraud)",
                n_legit="sum(n_legit)",
                auc=f"round({_AUC_EXPR}, 9)",
            )
        )
    )


def pr_curve(
    results: DataFrame, keys: Sequence[str] = (), score: str = "score"
) -> DataFrame:
    """Return precision and recall per distinct score, from recall 0 until recall first reaches 1."""
    until_full_recall = _counts_by_threshold(results, keys, score).filter(
        "tp - fraud < total_fraud"
    )
    return _with_origin(until_full_recall, keys).selectExpr(
        "* EXCEPT (total_fraud, total_legit)",
        "coalesce(try_divide(tp, tp + fp), 1D) AS fraud_precision",
        "tp / total_fraud AS fraud_recall",
    )


def average_precision(results: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the average precision of ``score`` and ``prediction`` per group; null without fraud.

    This is the step-wise sum under the precision-recall curve, not the larger trapezoidal area.
    """
    score_ap = (
        _counts_by_threshold(results, keys, "score")
        .groupBy(*keys)
        .agg(
            *aliased_columns(
                ap_score="try_divide(sum(fraud * (tp / (tp + fp))), sum(fraud))"
            )
        )
    )
    counts = (
        results.filter(is_binary(LABEL))
        .groupBy(*keys)
        .agg(*aliased_columns(**CONFUSION_COUNTS))
    )
    return counts.join(score_ap, list(keys), "left").selectExpr(
        *keys,
        "ap_score",
        f"IF(tp + fn > 0, {DECISION_AVERAGE_PRECISION}, NULL) AS ap_prediction",
    )


def baseline_comparison(results: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compare test and train recall, precision and ROC AUC with an always-fraud baseline."""
    labelled = results.filter(f"{is_binary(LABEL)} AND data_split IN ('test', 'train')")
    split_keys = [*keys, "data_split"]
    counts = labelled.groupBy(*split_keys).agg(
        *aliased_columns(
            **CONFUSION_COUNTS, n_rows="count(*)", n_positive=f"count_if({LABEL} = 1)"
        )
    )
    metrics_expr = inline_records(
        {"metric": f"'{metric}'", "baseline": baseline, "value": value}
        for metric, baseline, value in [
            ("Recall", ratio_or_zero("n_positive", "n_positive"), RECALL),
            ("Precision", ratio_or_zero("n_positive", "n_rows"), PRECISION),
            ("Roc", "0.5D", "auc"),
        ]
    )

    def split_value_expr(column: str, split: str, default_auc: str) -> str:
        value_expr = f"max({column}) FILTER (WHERE data_split = '{split}')"
        return f"coalesce({value_expr}, IF(metric = 'Roc', {default_auc}, 0D))"

    return (
        counts.join(roc_auc(labelled, split_keys), split_keys, "left")
        .selectExpr(*split_keys, metrics_expr)
        .groupBy(*keys, "metric")
        .agg(
            *aliased_columns(
                baseline_value=split_value_expr("baseline", "test", default_auc="0.5D"),
                test_value=split_value_expr("value", "test", default_auc="NULL"),
                train_value=split_value_expr("value", "train", default_auc="NULL"),
            )
        )
    )


def baseline_roc_curves(results: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Return two test ROC curves per group: the ``model`` curve and the ``baseline`` diagonal."""
    curves_expr = inline_records(
        [
            {"curve": "'model'", "score": "double(score)"},
            {"curve": "'baseline'", "score": "1D"},
        ]
    )
    test_scores = results.filter("data_split = 'test'").selectExpr(
        *keys, LABEL, curves_expr
    )
    return compact_roc_curve(test_scores, [*keys, "curve"])


def operating_points(
    results: DataFrame, keys: Sequence[str], fpr_budgets: Sequence[float] = FPR_BUDGETS
) -> DataFrame:
    """Select the ROC point with the most true positives within each ``max_fpr`` budget.

    Ties are broken by the fewest false positives; a null threshold means no alerts. A group
    without legitimate rows meets every budget, with a null ``fpr``.
    """
    points = roc_curve(results, keys).selectExpr(
        "*", f"explode({array(map(number, fpr_budgets))}) AS max_fpr"
    )
    rank_expr = (
        f"row_number() OVER ({partition_by([*keys, 'max_fpr'])} ORDER BY tp DESC, fp)"
    )
    ranked = points.filter("coalesce(fpr, 0) <= max_fpr").selectExpr(
        "*", f"{rank_expr} AS place"
    )
    return ranked.filter("place = 1").select(
        *keys, "max_fpr", "threshold", "tp", "fp", "tpr", "fpr"
    )


def column_separation(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Measure how well each column alone separates the classes, by ROC AUC and ``ks``.

    ``ks`` is the Kolmogorov-Smirnov statistic: the maximum distance between the classes' CDFs.
    """
    values = df.selectExpr(LABEL, unpivot_finite_values(columns))
    threshold_counts = _counts_by_threshold(values, ["column_name"], "value")
    cdf_distance = "abs(try_divide(tp, total_fraud) - try_divide(fp, total_legit))"
    return threshold_counts.groupBy("column_name").agg(
        *aliased_columns(
            n_fraud="sum(fraud)",
            n_legit="sum(legit)",
            auc=_AUC_EXPR,
            ks=f"max({cdf_distance})",
        )
    )


def _select_valid_scores(
    results: DataFrame, keys: Sequence[str], score: str
) -> DataFrame:
    # Adding zero turns -0.0 into 0.0.
    return results.filter(f"{is_binary(LABEL)} AND {is_finite(score)}").selectExpr(
        *keys, LABEL, f"{score} + 0D AS threshold"
    )


def _counts_by_threshold(
    results: DataFrame, keys: Sequence[str], score: str
) -> DataFrame:
    """Count ``fraud`` and ``legit`` rows per distinct score.

    ``tp`` and ``fp`` are their running totals in descending score order.
    """
    count_exprs = {"fraud": f"count_if({LABEL} = 1)", "legit": f"count_if({LABEL} = 0)"}
    valid_scores = _select_valid_scores(results, keys, score)
    totals = running_totals(
        valid_scores, keys, "threshold", count_exprs, descending=True
    )
    return totals.withColumnsRenamed({"running_fraud": "tp", "running_legit": "fp"})


def _with_origin(threshold_counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the curve points, adding the origin before each group's first point."""
    point = "named_struct('tp', tp, 'fp', fp, 'threshold', threshold)"
    origin = "named_struct('tp', 0L, 'fp', 0L, 'threshold', double(NULL))"
    points_expr = f"inline(IF(tp = fraud AND fp = legit, array({origin}, {point}), array({point})))"
    return threshold_counts.selectExpr(*keys, points_expr, "total_fraud", "total_legit")


def _roc_points(threshold_counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    return _with_origin(threshold_counts, keys).selectExpr(
        "* EXCEPT (total_fraud, total_legit)",
        "try_divide(tp, total_fraud) AS tpr",
        "try_divide(fp, total_legit) AS fpr",
    )
