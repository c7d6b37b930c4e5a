"""Streaming aggregations that monitor the transaction log, the message feed and the detectors."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from fraudsift.functions.sql import unpivot_finite_values, aliased_columns
from fraudsift.functions.transactions import (
    FLAG_COUNTS,
    FLAGGED_RATE,
    FRAUD_RATE,
    LABEL_COUNTS,
)
from fraudsift.operators.histograms import AMOUNT_BINS
from fraudsift.operators.metrics import classification_metrics
from fraudsift.operators.profile import summary_aggregates
from fraudsift.schema import FLAG, NUMERIC_COLUMNS, ZOOM_AMOUNT_LIMIT
from fraudsift.sources.outputs import OutputFolder
from fraudsift.streaming.batches import MicroBatchDataset, publish_aggregate
from fraudsift.streaming.deliveries import process_deduplicated_messages


def track_step_counts(log_df: DataFrame, output: OutputFolder) -> DataFrame:
    """Maintain ``step_counts``: hourly transaction volume, fraud rate and flagged rate."""
    counts_df = (
        log_df.filter("step IS NOT NULL")
        .groupBy("step")
        .agg(*aliased_columns(n_rows="count(*)", **LABEL_COUNTS, **FLAG_COUNTS))
        .select(
            "*", *aliased_columns(fraud_share=FRAUD_RATE, flagged_share=FLAGGED_RATE)
        )
    )
    return publish_aggregate(counts_df, output, "step_counts")


def track_numeric_profile(
    log_df: DataFrame, output: OutputFolder, columns: Sequence[str] = NUMERIC_COLUMNS
) -> DataFrame:
    """Maintain ``numeric_profile``: count, missing count and summary statistics per column."""
    count_exprs = {"n": "count(value)", "n_missing": "count_if(value IS NULL)"}
    grouped = log_df.selectExpr(unpivot_finite_values(columns)).groupBy("column_name")
    profile_df = grouped.agg(
        *aliased_columns(**count_exprs | summary_aggregates("value"))
    )
    return publish_aggregate(profile_df, output, "numeric_profile")


def track_detector_metrics(results_df: DataFrame, output: OutputFolder) -> DataFrame:
    """Maintain ``detector_metrics``: confusion matrix counts and rates per detector, trial and split."""
    metrics_df = classification_metrics(results_df, ["detector", "trial", "data_split"])
    return publish_aggregate(metrics_df, output, "detector_metrics")


def track_daily_amounts(feed_df: DataFrame, output: OutputFolder) -> DataFrame:
    """Maintain ``daily_amounts``: a daily histogram of amounts over deduplicated messages.

    Bins are fixed from 0 to ``ZOOM_AMOUNT_LIMIT``, so existing counts never need rebinning.
    """
    binned_df = feed_df.filter(
        f"sent_at IS NOT NULL AND amount >= 0 AND amount < {ZOOM_AMOUNT_LIMIT}"
    ).select(
        "message_id",
        *aliased_columns(
            sent_day="date(sent_at)",
            bin=f"int(floor(amount / {ZOOM_AMOUNT_LIMIT // AMOUNT_BINS}))",
            n="1L",
            n_flagged=f"bigint({FLAG} <=> 1)",
        ),
    )
    snapshots = MicroBatchDataset(output, "daily_amounts", are_states=True)
    schema = binned_df.drop("message_id").schema

    def update_histogram(batch_df: DataFrame, batch_id: int) -> None:
        counts_df = batch_df.drop("message_id").unionByName(
            snapshots.read_before(schema, batch_id)
        )
        sum_exprs = aliased_columns(n="sum(n)", n_flagged="sum(n_flagged)")
        snapshots.add(batch_id, counts_df.groupBy("sent_day", "bin").agg(*sum_exprs))

    process_deduplicated_messages(binned_df, output, update_histogram)
    return snapshots.read_latest(schema)
