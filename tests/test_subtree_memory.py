"""Tests that a task keeps a single copy of its subtree's rows and processes them in chunks."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import GroupedData

from fraudsift.models import training
from fraudsift.models.trees import growing, subtree
from fraudsift.models.trees.forests import RandomForest
from tests.support import (
    FEATURES_2D,
    make_circles,
    to_pandas,
    to_spark,
    measure_peak_memory,
)


def test_best_split_search_uses_less_than_half_of_input_memory():
    x = np.random.default_rng(0).random((250_000, 9))
    fraud = (x[:, 0] > x[:, 1]).astype(float)
    arrays = x, np.ones(len(x)), fraud
    nodes, peak_bytes = measure_peak_memory(
        lambda: subtree.SubtreeGrower(*arrays, 0, 0).grow(1, 8, 3, False)
    )
    assert nodes["n_fraud"][nodes["feature"] < 0].sum() == fraud.sum()
    assert peak_bytes < x.nbytes / 2


@pytest.mark.parametrize("max_depth", [2, 30])
@pytest.mark.parametrize("random_cuts", [False, True])
def test_nodes_are_independent_of_chunk_size(monkeypatch, random_cuts, max_depth):
    rng = np.random.default_rng(0)
    x = rng.normal(size=(1_500, 4)).round(1) * [1, 1e9, 0, 1e-9]
    x[:200] = x[0]
    weight = rng.integers(1, 4, len(x), np.uint8)
    fraud = weight * (x[:, 0] + rng.normal(size=len(x)) > 0)

    def grow_nodes():
        grower = subtree.SubtreeGrower(x, weight, fraud, seed=3, tree_no=1)
        return pd.DataFrame(grower.grow(1, max_depth, 2, random_cuts))

    single_chunk_nodes = grow_nodes()
    monkeypatch.setattr(subtree, "STRETCH_ROWS", 40)
    pd.testing.assert_frame_equal(grow_nodes(), single_chunk_nodes, check_exact=True)


def test_large_node_is_sent_to_worker_in_small_arrow_batches(spark, monkeypatch):
    monkeypatch.setattr(training, "BATCH_ROWS", 100)
    df = to_spark(spark, make_circles(2_000, 0.8))
    estimator = RandomForest(features=FEATURES_2D, n_trees=2)
    expected = to_pandas(estimator.fit(df).nodes, "tree", "node")
    n_batches = spark.sparkContext.accumulator(0)
    apply_in_arrow = GroupedData.applyInArrow

    def check_batch(batch):
        assert batch.nbytes < 8_000
        n_batches.add(1)
        return batch

    def spy_apply_in_arrow(grouped, func, schema):
        def wrapper(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            yield from func(map(check_batch, batches))

        return apply_in_arrow(grouped, wrapper, schema)

    monkeypatch.setattr(GroupedData, "applyInArrow", spy_apply_in_arrow)
    monkeypatch.setattr(growing, "LOT_BYTES", 4_000)
    nodes_df = estimator.fit(df).nodes
    assert to_pandas(nodes_df, "tree", "node").equals(expected)
    assert n_batches.value >= 10 and nodes_df.sparkSession is spark
