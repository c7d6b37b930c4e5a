"""Exactly-once scoring of incoming messages with a saved model."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from fraudsift.models.isolation import IsolationForest
from fraudsift.models.store import load_model, save_model
from fraudsift.operators.features import select_scorable_rows, select_unscorable_rows
from fraudsift.plans.forests import save_case_forest
from fraudsift.runtime import run_concurrently, repartition_scan
from fraudsift.sources.outputs import OutputFolder
from fraudsift.streaming.batches import MicroBatchDataset
from fraudsift.streaming.deliveries import process_deduplicated_messages


def score_feed(
    cases_df: DataFrame, feed_df: DataFrame, output: OutputFolder, seed: int = 0
) -> DataFrame:
    """Score each message for fraud, using a forest fitted on usable cases during the first run."""
    if not output.has("model"):
        save_case_forest(cases_df, output, seed)
    return apply_saved_model(feed_df, output, {"score": "double", "prediction": "int"})


def flag_feed_anomalies(
    log_df: DataFrame, feed_df: DataFrame, output: OutputFolder, seed: int = 0
) -> DataFrame:
    """Flag anomalous messages, using an isolation forest and threshold fitted once on the log."""
    if not output.has("model"):
        save_model(
            output,
            "model",
            IsolationForest(seed=seed).fit(select_scorable_rows(log_df)),
        )
    model_columns = {"score": "double", "cutoff": "double", "anomaly": "int"}
    return apply_saved_model(feed_df, output, model_columns)


def apply_saved_model(
    feed_df: DataFrame, output: OutputFolder, model_columns: Mapping[str, str]
) -> DataFrame:
    """Apply the folder's ``model`` to new messages, appending each to ``scored`` or ``unscorable``.

    ``model_columns`` gives the names and types of the model outputs to store alongside the ids.
    """
    model = load_model(output, "model")
    scored = MicroBatchDataset(output, "scored")
    unscorable = MicroBatchDataset(output, "unscorable")
    columns = {"message_id": "bigint", "txn_id": "bigint", **model_columns}

    def score_batch(batch_df: DataFrame, batch_id: int) -> None:
        scored_df = model.transform(
            repartition_scan(select_scorable_rows(batch_df))
        ).selectExpr(*columns)
        write_tasks = [
            lambda: scored.add(batch_id, scored_df),
            lambda: unscorable.add(batch_id, select_unscorable_rows(batch_df)),
        ]
        run_concurrently(output.spark, write_tasks)

    process_deduplicated_messages(feed_df, output, score_batch)
    return scored.read(
        ", ".join(f"{name} {data_type}" for name, data_type in columns.items())
    )
