"""Walk-forward backtest of a random forest, retrained weekly and scored at the real fraud rate."""

from functools import partial

from pyspark.sql import DataFrame

from fraudsift.functions.sql import ceil_division, aliased_columns
from fraudsift.functions.transactions import LABEL_COUNTS
from fraudsift.models.trees.forests import LARGE_FOREST_TREES, RandomForest
from fraudsift.operators import curves
from fraudsift.operators.features import usable_rows
from fraudsift.operators.metrics import PREVALENCE, classification_metrics
from fraudsift.operators.sampling import balance_classes
from fraudsift.runtime import (
    run_concurrently,
    checkpoint_as_parquet,
    create_local_df,
    union_all,
)
from fraudsift.schema import FEATURES, LABEL
from fraudsift.sources.outputs import OutputFolder

STEPS_PER_WEEK = 168

# Each week requires its own fit, so more than about twenty years of data is treated as bad input.
MAX_WEEKS = 1_000

_SCORES_SCHEMA = f"txn_id bigint, week_no bigint, n_train bigint, {LABEL} int, score double, prediction int"


def backtest_by_week(
    transactions_df: DataFrame, output: OutputFolder, seed: int = 0
) -> DataFrame:
    """Score each week's usable rows with a large forest trained on balanced earlier data.

    A week is skipped if the earlier data has no fraud, or more fraud than legitimate rows. Writes
    ``scores`` partitioned by week, and ``weekly_metrics``.
    """
    week_expr = f"{ceil_division('step', STEPS_PER_WEEK)} AS week_no"
    df = usable_rows(transactions_df).selectExpr("txn_id", week_expr, *FEATURES, LABEL)
    df = checkpoint_as_parquet(df, partition_by=["week_no"])
    weekly_counts = sorted(
        df.groupBy("week_no").agg(*aliased_columns(**LABEL_COUNTS)).take(MAX_WEEKS + 1)
    )
    if len(weekly_counts) > MAX_WEEKS:
        raise ValueError(f"the log spans more than {MAX_WEEKS} different weeks")

    def score_week(week_no: int, n_train: int) -> DataFrame:
        train_df = balance_classes(df.filter(f"week_no < {week_no}L"), seed)
        model = RandomForest(n_trees=LARGE_FOREST_TREES, seed=seed).fit(train_df)
        return model.transform(df.filter(f"week_no = {week_no}L")).selectExpr(
            "txn_id", "week_no", f"{n_train}L AS n_train", LABEL, "score", "prediction"
        )

    tasks, n_fraud, n_legit = [], 0, 0
    for week in weekly_counts:
        if 0 < n_fraud <= n_legit:
            tasks.append(partial(score_week, week.week_no, 2 * n_fraud))
        n_fraud = n_fraud + week.n_fraud
        n_legit = n_legit + week.n_legit
    weekly_dfs = run_concurrently(output.spark, tasks) or [
        create_local_df(output.spark, [], _SCORES_SCHEMA)
    ]
    scores_df = output.write("scores", union_all(weekly_dfs), ["week_no"])
    output.write("weekly_metrics", _weekly_metrics(scores_df))
    return scores_df


def _weekly_metrics(scores_df: DataFrame) -> DataFrame:
    keys = ["week_no"]
    curve_metrics_df = curves.roc_auc(scores_df, keys).join(
        curves.average_precision(scores_df, keys), keys
    )
    return curve_metrics_df.join(
        classification_metrics(scores_df, keys), keys
    ).selectExpr(
        "week_no",
        f"{PREVALENCE} AS fraud_share",
        "fraud_precision",
        "fraud_recall",
        "auc",
        "ap_score AS average_precision",
    )
