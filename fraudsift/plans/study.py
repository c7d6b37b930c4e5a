"""The end-to-end fraud study, from CSV exports to the saved best classifier."""

import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from fraudsift.operators.features import select_unusable_rows
from fraudsift.operators.histograms import class_histograms
from fraudsift.operators.sampling import SPLITS, train_validation_test_split
from fraudsift.plans.anomalies import flag_anomalies
from fraudsift.plans.comparison import compare_classifiers, save_best_pipeline
from fraudsift.plans.datasets import build_balanced_dataset
from fraudsift.plans.forests import (
    publish_tree,
    report_forest_per_split,
    report_holdout_roc,
)
from fraudsift.plans.ingest import load_exports
from fraudsift.plans.profiling import profile_log
from fraudsift.runtime import run_concurrently, union_all
from fraudsift.sources.outputs import OutputFolder

logger = logging.getLogger(__name__)

# Datasets whose row counts are reported in the study's summary.
SUMMARY_DATASETS = (
    "loaded",
    "quarantined",
    "balanced",
    "class_histograms",
    *SPLITS,
    "forest_report",
    "test_scores",
    "anomaly_labels",
    "cv_results",
    "leaderboard",
    "best_model",
)


def run_study(
    spark: SparkSession, input_dir: str, output_dir: str, seed: int = 0
) -> DataFrame:
    """Load, profile, balance, split, train, evaluate, flag anomalies and compare classifiers.

    Writes each dataset to its own folder under ``output_dir`` and returns the row counts of the
    main ones. A rerun with the same arguments skips the stages that have already completed.
    """
    output = OutputFolder(spark, output_dir)
    output.claim(input_dir=input_dir, seed=seed)

    def run_stage(name: str, task: Callable[[], object]) -> None:
        if output.is_marked(name):
            logger.info("stage %s was finished earlier", name)
            return
        task()
        output.mark(name)
        logger.info("stage %s is finished", name)

    def run_profiling() -> None:
        run_stage("profile", lambda: profile_log(transactions_df, output))
        run_stage(
            "set_aside",
            lambda: output.write("unusable", select_unusable_rows(transactions_df)),
        )

    def run_modelling() -> None:
        run_stage("split", lambda: _write_splits(balanced_df, output, seed))
        splits_df = spark.read.parquet(*map(output.location, SPLITS))
        train_df = output.read("train")
        stages = {
            "forests": lambda: report_forest_per_split(splits_df, output, seed),
            "holdout": lambda: report_holdout_roc(splits_df, output, seed),
            "anomalies": lambda: flag_anomalies(train_df, output, seed),
            "tree": lambda: publish_tree(train_df, output, seed),
            "histograms": lambda: output.write(
                "class_histograms", class_histograms(balanced_df)
            ),
        }
        run_concurrently(spark, (partial(run_stage, *item) for item in stages.items()))

    def run_model_selection() -> None:
        run_stage("compare", lambda: compare_classifiers(balanced_df, output, seed))
        run_stage("winner", lambda: save_best_pipeline(balanced_df, output, seed))

    run_stage("load", lambda: load_exports(input_dir, output))
    transactions_df = output.read("loaded")
    run_stage(
        "balance",
        lambda: output.write("balanced", build_balanced_dataset(transactions_df, seed)),
    )
    balanced_df = output.read("balanced")
    run_concurrently(spark, [run_model_selection, run_modelling, run_profiling])

    def count_rows(name: str) -> DataFrame:
        return output.read(name).selectExpr(
            f"'{name}' AS dataset", "count(*) AS n_rows"
        )

    return union_all(
        run_concurrently(
            spark, (partial(count_rows, name) for name in SUMMARY_DATASETS)
        )
    )


def _write_splits(balanced_df: DataFrame, output: OutputFolder, seed: int) -> None:
    splits_df = train_validation_test_split(balanced_df, seed)
    output.write_all(
        **{name: partial(splits_df.where, f"data_split = '{name}'") for name in SPLITS}
    )
