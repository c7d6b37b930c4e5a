"""Evaluation of a model's first prediction for each transaction against late-arriving labels."""

from pyspark.sql import DataFrame

from fraudsift.functions.sql import (
    ceil_division,
    is_binary,
    aliased_columns,
    ratio_or_zero,
)
from fraudsift.models.base import FittedModel
from fraudsift.models.store import load_model
from fraudsift.operators.features import select_scorable_rows
from fraudsift.operators.metrics import PRECISION
from fraudsift.plans.forests import save_case_forest
from fraudsift.schema import LABEL
from fraudsift.sources.outputs import OutputFolder
from fraudsift.streaming.batches import MicroBatchDataset, process_batches
from fraudsift.streaming.keyed import KeyedTable

STEPS_PER_DAY = 24

# The day and prediction come from a transaction's first message (null if it was unscorable).
# The label comes from its latest message.
_DECISIONS_SCHEMA = (
    "txn_id bigint, first_message_id bigint, day_no bigint, prediction int, "
    f"last_message_id bigint, {LABEL} int"
)

_IS_PENDING = f"({is_binary(LABEL)}) IS NOT TRUE"
_COUNT_CONDITIONS = {
    "n_fraud": f"{LABEL} = 1",
    "n_legit": f"{LABEL} = 0",
    "n_pending": _IS_PENDING,
    "tp": f"prediction = 1 AND {LABEL} = 1",
    "fp": f"prediction = 1 AND {LABEL} = 0",
    "n_open_alerts": f"prediction = 1 AND {_IS_PENDING}",
}
_RATE_EXPRS = {
    "fraud_precision": PRECISION,
    "fraud_recall": ratio_or_zero("tp", "n_fraud"),
}
_METRICS_SCHEMA = ", ".join(
    [
        *(f"{name} bigint" for name in ("day_no", *_COUNT_CONDITIONS)),
        *(f"{name} double" for name in _RATE_EXPRS),
    ]
)


def decision_table(output: OutputFolder) -> KeyedTable:
    """Open the table holding each transaction's first prediction and current label."""
    return KeyedTable(
        output.child("decisions"), "txn_id", _DECISIONS_SCHEMA, _merge_decisions
    )


def monitor_late_labels(
    cases_df: DataFrame, feed_df: DataFrame, output: OutputFolder, seed: int = 0
) -> DataFrame:
    """Maintain ``daily_metrics`` for a forest that is fitted on usable cases and saved on the first run.

    Features and day come from a transaction's lowest ``message_id`` and the label from its highest,
    regardless of arrival order. Each batch retracts the previous counts of its transactions and
    adds the updated ones, so it reads only the id ranges it touches.
    """
    if not output.has("model"):
        save_case_forest(cases_df, output, seed)
    model = load_model(output, "model")
    table = decision_table(output)
    metrics = MicroBatchDataset(output, "daily_metrics", are_states=True)

    def update_metrics(batch_df: DataFrame, batch_id: int) -> None:
        updates_df = _build_decisions(batch_df, model).persist()
        try:
            existing_df = table.read_around(batch_df).join(
                updates_df, "txn_id", "left_semi"
            )
            merged_df = _merge_decisions(existing_df.unionByName(updates_df))
            counts_df = metrics.read_before(_METRICS_SCHEMA, batch_id).drop(
                *_RATE_EXPRS
            )
            counts_df = counts_df.unionByName(_counts(existing_df, -1)).unionByName(
                _counts(merged_df, 1)
            )
            daily_df = counts_df.groupBy("day_no").agg(
                *aliased_columns(**{n: f"sum({n})" for n in _COUNT_CONDITIONS})
            )
            daily_df = daily_df.filter("n_fraud + n_legit + n_pending > 0").select(
                "*", *aliased_columns(**_RATE_EXPRS)
            )
            # Write the metrics first, because they depend on the table's state before this batch.
            metrics.add(batch_id, daily_df)
            table.add(batch_id, updates_df)
        finally:
            updates_df.unpersist()

    process_batches(feed_df, output, update_metrics)
    return metrics.read_latest(_METRICS_SCHEMA)


def _build_decisions(messages_df: DataFrame, model: FittedModel) -> DataFrame:
    """Build one decision row per transaction in a batch, scoring only its first message."""
    row_number_expr = (
        "row_number() OVER (PARTITION BY txn_id ORDER BY message_id) AS age"
    )
    first_messages_df = messages_df.selectExpr("*", row_number_expr).filter("age = 1")
    predictions_df = model.transform(
        select_scorable_rows(first_messages_df)
    ).selectExpr(
        "txn_id", f"{ceil_division('step', STEPS_PER_DAY)} AS day_no", "prediction"
    )
    txn_summary_df = messages_df.groupBy("txn_id").agg(
        *aliased_columns(
            first_message_id="min(message_id)", last_message_id="max(message_id)"
        ),
        *aliased_columns(**{LABEL: f"max_by({LABEL}, message_id)"}),
    )
    return txn_summary_df.join(predictions_df, "txn_id", "left")


def _merge_decisions(decisions: DataFrame) -> DataFrame:
    first_message_columns = ("first_message_id", "day_no", "prediction")
    return decisions.groupBy("txn_id").agg(
        *aliased_columns(
            **{
                name: f"min_by({name}, first_message_id)"
                for name in first_message_columns
            }
        ),
        *aliased_columns(
            **{
                name: f"max_by({name}, last_message_id)"
                for name in ("last_message_id", LABEL)
            }
        ),
    )


def _counts(decisions: DataFrame, sign: int) -> DataFrame:
    count_exprs = {
        name: f"IF({condition}, {sign}L, 0)"
        for name, condition in _COUNT_CONDITIONS.items()
    }
    return decisions.filter("prediction IS NOT NULL").select(
        "day_no", *aliased_columns(**count_exprs)
    )
