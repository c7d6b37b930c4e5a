"""Model selection by cross-validation, and batch prediction with the best classifier."""

from collections.abc import Mapping
from functools import partial
from zlib import crc32

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from fraudsift.models.base import Classifier
from fraudsift.models.preparation import FeaturePreparation
from fraudsift.models.selection import CLASSIFIERS, CrossValidation, leaderboard
from fraudsift.models.store import save_pipeline
from fraudsift.operators.features import select_unscorable_rows
from fraudsift.operators.lookups import newest_messages
from fraudsift.runtime import checkpoint, run_concurrently
from fraudsift.sources.outputs import OutputFolder

BEST_PIPELINE_NAME = "winner"


def default_classifiers(seed: int = 0) -> dict[str, Classifier]:
    """Instantiate every registered classifier with its default hyperparameters."""
    return {
        name: classifier_cls(seed=seed) for name, classifier_cls in CLASSIFIERS.items()
    }


def compare_classifiers(
    df: DataFrame,
    output: OutputFolder,
    seed: int = 0,
    classifiers: Mapping[str, Classifier] | None = None,
) -> DataFrame:
    """Write ``cv_results``, ``leaderboard`` and ``best_model``, and return the leaderboard.

    Each classifier's results are cached under ``fits`` as soon as they are available, and reused
    by any later run with the same data, seed and hyperparameters. Statistics are computed
    sequentially so that they can be timed; the classifiers are then evaluated concurrently.
    """
    classifiers = classifiers or default_classifiers(seed)
    cache = output.child(f"fits/{_fingerprint(df)}-seed{seed}")
    cache_keys = {
        name: f"{name}-{crc32(repr(clf).encode()):08x}"
        for name, clf in classifiers.items()
    }

    def evaluate_and_cache(cv: CrossValidation, name: str) -> None:
        results_df = cv.measure(classifiers[name])
        cache.write(cache_keys[name], results_df.select(lit(name).alias("model"), "*"))

    cached_paths = cache.finished("*")
    if pending := [name for name, key in cache_keys.items() if key not in cached_paths]:
        with CrossValidation(df, seed) as cv:
            tasks = []
            try:
                for name in pending:
                    cv.prepare(classifiers[name])
                    tasks.append(partial(evaluate_and_cache, cv, name))
            finally:
                # If one classifier fails to fit, still evaluate and cache those prepared before it.
                run_concurrently(output.spark, tasks)
        cached_paths = cache.finished("*")

    results_df = output.spark.read.parquet(
        *(cached_paths[key] for key in cache_keys.values())
    )
    datasets = output.write_all(
        cv_results=lambda: results_df.coalesce(1),
        leaderboard=lambda: leaderboard(results_df),
        best_model=lambda: leaderboard(results_df).filter("place = 1").drop("place"),
    )
    return datasets["leaderboard"]


def save_best_pipeline(
    df: DataFrame,
    output: OutputFolder,
    seed: int = 0,
    classifiers: Mapping[str, Classifier] | None = None,
) -> PipelineModel:
    """Refit the ``best_model`` of a completed comparison on all rows, and save it as ``winner``.

    The saved pipeline accepts raw transactions and adds the classifier's name as ``model``.
    """
    classifiers = classifiers or default_classifiers(seed)
    [best_row] = output.read("best_model").collect()
    preprocessor = FeaturePreparation(tags={"model": best_row.model})
    pipeline = PipelineModel([preprocessor, classifiers[best_row.model].fit(df)])
    save_pipeline(output, BEST_PIPELINE_NAME, pipeline)
    return pipeline


def predict_with_best_model(
    train_df: DataFrame,
    feed_df: DataFrame,
    output: OutputFolder,
    seed: int = 0,
    classifiers: Mapping[str, Classifier] | None = None,
) -> DataFrame:
    """Refit the best classifier on all training rows and score each transaction's latest message.

    Writes the comparison results, the ``winner`` pipeline, ``predictions`` and the ``unscorable``
    messages. Predictions are upserted by ``txn_id``: existing ones absent from the feed are kept.
    """
    compare_classifiers(train_df, output, seed, classifiers)
    best_pipeline = save_best_pipeline(train_df, output, seed, classifiers)
    latest_df = checkpoint(newest_messages(feed_df))
    predictions_df = best_pipeline.transform(latest_df).select(
        "txn_id", "message_id", "model", "prediction"
    )
    if output.has("predictions"):
        unchanged_df = output.read("predictions").join(latest_df, "txn_id", "left_anti")
        predictions_df = predictions_df.unionByName(unchanged_df)
    datasets = output.write_all(
        predictions=lambda: predictions_df,
        unscorable=lambda: select_unscorable_rows(latest_df),
    )
    return datasets["predictions"]


def _fingerprint(df: DataFrame) -> str:
    """Return a content fingerprint that is independent of row order."""
    n_rows, digest = df.selectExpr("count(*)", "bit_xor(xxhash64(*))").collect()[0]
    return f"{n_rows}rows-{(digest or 0) % 2**64:016x}"
