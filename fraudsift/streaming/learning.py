"""Incremental training on a stream of investigated cases. Each batch saves a model under ``models``."""

from pyspark.sql import DataFrame

from fraudsift.functions.sql import aliased_columns
from fraudsift.models.base import FittedModel
from fraudsift.models.bayes import VARIANCE_SMOOTHING, GaussianModel
from fraudsift.models.moments import Moments, moment_aggregates
from fraudsift.models.online import OnlineClassifier
from fraudsift.models.store import load_model, save_model
from fraudsift.runtime import create_local_df
from fraudsift.schema import FEATURES, LABEL
from fraudsift.sources.outputs import OutputFolder
from fraudsift.streaming.batches import (
    MicroBatchDataset,
    process_batches,
    process_aggregate_batches,
)

_PARAMETER_SCHEMA = (
    f"{LABEL} int, feature string, n bigint, class_prior double, mean double, "
    "smoothed_variance double"
)


def load_latest_model(output: OutputFolder) -> FittedModel | None:
    """Load the latest model saved by a streaming training job, or return None if there is none."""
    models = MicroBatchDataset(output, "models")
    latest_batch_id = max(models.parts(), default=None)
    return (
        None
        if latest_batch_id is None
        else load_model(models.folder, models.part(latest_batch_id))
    )


def train_gaussian_nb(cases_df: DataFrame, output: OutputFolder) -> DataFrame:
    """Incrementally train a Gaussian naive Bayes model, matching a batch fit on all usable cases so far.

    Returns its ``parameters`` per class and feature. A model is saved for scoring as soon as
    both classes have been seen.
    """
    parameters = MicroBatchDataset(output, "parameters", are_states=True)
    models = MicroBatchDataset(output, "models")

    def publish_model(batch_df: DataFrame, batch_id: int) -> None:
        class_moments = {
            row[LABEL]: Moments.from_row(row) for row in sorted(batch_df.collect())
        }
        if not class_moments:
            return
        model = GaussianModel.from_moments(
            FEATURES, list(class_moments.values()), VARIANCE_SMOOTHING
        )
        class_stats = zip(class_moments, model.sizes, model.means, model.variances)
        rows = (
            (label, feature, n, n / model.sizes.sum(), mean, variance)
            for label, n, means, variances in class_stats
            for feature, mean, variance in zip(FEATURES, means, variances)
        )
        parameters.add(
            batch_id, create_local_df(output.spark, rows, _PARAMETER_SCHEMA).coalesce(1)
        )
        if len(class_moments) == 2:
            save_model(models.folder, models.part(batch_id), model)

    moments_df = cases_df.groupBy(LABEL).agg(
        *aliased_columns(**moment_aggregates(FEATURES))
    )
    process_aggregate_batches(moments_df, output, publish_model)
    return parameters.read_latest(_PARAMETER_SCHEMA)


def train_online(
    cases_df: DataFrame, output: OutputFolder, estimator: OnlineClassifier
) -> FittedModel:
    """Update a linear model with each batch of usable cases, and return the latest model.

    Models are saved by batch id, so a replayed batch is not trained on twice.
    """
    models = MicroBatchDataset(output, "models")

    def train_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not models.folder.has(models.part(batch_id)) and not batch_df.isEmpty():
            model = estimator.fit_more(load_latest_model(output), batch_df)
            save_model(models.folder, models.part(batch_id), model)

    process_batches(cases_df, output, train_batch)
    model = load_latest_model(output)
    if model is None:
        raise ValueError("no usable cases have arrived yet")
    return model
