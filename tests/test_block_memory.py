"""Tests that row blocks for large forests are serialised one Arrow batch at a time."""

import numpy as np
import pyarrow as pa

from fraudsift.models.trees import blocks
from tests.support import FEATURES_2D


def test_pack_row_blocks_does_not_buffer_input_batches(spark, monkeypatch):
    n_rows = 300_000
    df = spark.range(n_rows, numPartitions=1).selectExpr(
        "id", "id / 2 AS x1", "id / 4 AS x2"
    )
    map_in_arrow = type(df).mapInArrow

    def iter_with_memory_check(batches):
        baseline_bytes = pa.total_allocated_bytes()
        for batch in batches:
            # A row and its features take 44 bytes.
            assert pa.total_allocated_bytes() - baseline_bytes < 11 * n_rows
            yield batch.take(np.arange(len(batch)))

    def patched_map_in_arrow(self, func, schema):
        return map_in_arrow(
            self, lambda batches: func(iter_with_memory_check(batches)), schema
        )

    monkeypatch.setattr(type(df), "mapInArrow", patched_map_in_arrow)
    [block] = blocks.pack_row_blocks(df, FEATURES_2D).collect()
    assert np.array_equal(
        pa.ipc.open_stream(block.rows).read_all()["id"], np.arange(n_rows)
    )
    columns = [
        batch[0].to_numpy().reshape(2, -1)
        for batch in pa.ipc.open_stream(block.columns)
    ]
    assert np.array_equal(np.hstack(columns), np.arange(n_rows) / [[2], [4]])
