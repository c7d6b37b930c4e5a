"""Score a forest by cross joining fixed-size row blocks with fixed-size chunks of trees.

Each side is checkpointed once and tasks read their pairs from there, so the join duplicates neither
rows nor nodes in a shuffle. A chunk, keyed by the ``piece`` column, holds at least one whole tree,
so a row never joins with more chunks than there are trees, however large they are.
"""

import io
from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import monotonically_increasing_id
from pyspark.sql.types import DoubleType, StructField, StructType

from fraudsift.functions.arrow import group_sorted_batches, to_matrix
from fraudsift.functions.sql import array, vector
from fraudsift.models.trees.growing import group_by_size_budget
from fraudsift.models.trees.routing import (
    LinkedTree,
    to_column_major,
    predict_leaf_values,
    link_tree,
)
from fraudsift.runtime import checkpoint, releasing_shuffles, with_session_conf

# Target size of a block, including both its rows and their feature vectors.
BLOCK_BYTES = 24 * 2**20

# A serialized node takes 14 bytes, so a chunk takes 14 MB unless it is a single larger tree.
PIECE_NODES = 1_000_000
CHUNKS_PER_TASK = 4

# Sentinel chunk id that sorts a block's rows ahead of its partial sums.
_ROWS_CHUNK_ID = -1
_PART_SCHEMA = "block_no bigint, piece bigint, bytes binary"

# Spark would otherwise send over 64 MB of pairs per batch while the previous one is still in memory.
_SINGLE_RECORD_BATCH_CONF = {"spark.sql.execution.arrow.maxRecordsPerBatch": 1}

Batches = Iterable[pa.RecordBatch]


def serialize_tree_chunks(
    nodes_df: DataFrame, tree_sizes: Mapping[int, int]
) -> DataFrame:
    """Link the given trees and serialize them into one record per chunk, keyed by ``piece``."""

    def serialize_chunks(batches: Batches) -> Iterator[pa.RecordBatch]:
        for chunk_id, trees in groupby(
            group_sorted_batches(batches, "tree"),
            key=lambda item: chunk_by_tree[item[0]],
        ):
            serializer = _BatchSerializer()
            for _, tree_nodes in trees:
                serializer.write(_compact_tree(link_tree(pa.table(tree_nodes))))
            yield pa.record_batch({"piece": [chunk_id], "trees": serializer.finish()})

    chunk_by_tree = dict(
        zip(tree_sizes, group_by_size_budget(tree_sizes.values(), PIECE_NODES))
    )
    chunk_lookup = array(
        str(chunk_by_tree.get(tree, "NULL")) for tree in range(max(chunk_by_tree) + 1)
    )
    chunks_df = (
        nodes_df.selectExpr("* EXCEPT (part)", f"get({chunk_lookup}, tree) AS piece")
        .filter("piece IS NOT NULL")
        .selectExpr("*", f"int(piece DIV {CHUNKS_PER_TASK}) AS task")
        .repartitionById(max(chunk_by_tree.values()) // CHUNKS_PER_TASK + 1, "task")
        .drop("task", "piece")
        .sortWithinPartitions("tree")
        .mapInArrow(serialize_chunks, "piece bigint, trees binary")
    )
    with releasing_shuffles(chunks_df) as df:
        return checkpoint(df)


def pack_row_blocks(rows: DataFrame, features: Sequence[str]) -> DataFrame:
    """Serialize rows into one record per block, with its ``rows`` and feature ``columns``."""

    def serialize_blocks(batches: Batches) -> Iterator[pa.RecordBatch]:
        batches = iter(batches)
        for first_batch in batches:
            feature_writer = _BatchSerializer()
            row_writer = _BatchSerializer("lz4")
            n_bytes = 0
            for batch in chain([first_batch], batches):
                feature_writer.write(
                    pa.record_batch({"x": to_column_major(to_matrix(batch[0])).ravel()})
                )
                row_writer.write(batch.remove_column(0))
                n_bytes += batch.nbytes
                if n_bytes >= max_bytes:
                    break
            yield pa.record_batch(
                {"columns": feature_writer.finish(), "rows": row_writer.finish()}
            )

    max_bytes = BLOCK_BYTES
    input_df = rows.selectExpr(f"{vector(features)} AS forest_input", "*")
    blocks_df = input_df.mapInArrow(serialize_blocks, "columns binary, rows binary")
    return blocks_df.withColumn("block_no", monotonically_increasing_id())


def with_leaf_sum(
    blocks: DataFrame, schema: StructType, pieces: DataFrame, n_features: int, name: str
) -> DataFrame:
    """Unpack stored blocks into rows of ``schema``, adding their leaf value sums as ``name``."""

    def score_pair(pair: pa.RecordBatch) -> np.ndarray:
        matrices = [
            batch[0].to_numpy().reshape(n_features, -1)
            for batch in _deserialize_batches(pair["columns"])
        ]
        trees = map(_expand_tree, _deserialize_batches(pair["trees"]))
        return sum(
            np.concatenate([predict_leaf_values(tree, x) for x in matrices])
            for tree in trees
        )

    def compute_partial_sums(batches: Batches) -> Iterator[pa.RecordBatch]:
        for block_no, pairs in _group_by_block(batches):
            total = 0.0
            for pair in pairs:
                total = total + score_pair(pair)
                chunk_id = pair["piece"][0].as_py()
            yield _build_partial_sum_record(block_no, chunk_id, total)

    def merge_block_sums(batches: Batches) -> Iterator[pa.RecordBatch]:
        for block_no, parts in _group_by_block(batches):
            yield _build_partial_sum_record(block_no, 0, _merge_partial_sums(parts))

    def unpack_scored_rows(batches: Batches) -> Iterator[pa.RecordBatch]:
        for _, parts in _group_by_block(batches):
            row_batches = _deserialize_batches(next(parts)["bytes"])
            total = _merge_partial_sums(parts)
            for batch in row_batches:
                yield batch.append_column(name, pa.array(total[: len(batch)]))
                total = total[len(batch) :]

    pairs_df = blocks.drop("rows").crossJoin(pieces.hint("shuffle_replicate_nl"))
    pairs_df = with_session_conf(pairs_df, _SINGLE_RECORD_BATCH_CONF)
    # Sum in a fixed order so that identical rows get bit-identical scores.
    sums_df = pairs_df.mapInArrow(compute_partial_sums, _PART_SCHEMA).repartition(
        "block_no"
    )
    merged_df = sums_df.sortWithinPartitions("block_no", "piece").mapInArrow(
        merge_block_sums, _PART_SCHEMA
    )
    with releasing_shuffles(merged_df) as df:
        totals_df = checkpoint(df)
    # Use as many partitions as blocks so that partition size does not grow with the row count.
    return (
        blocks.selectExpr("block_no", f"{_ROWS_CHUNK_ID}L AS piece", "rows AS bytes")
        .unionByName(totals_df)
        .repartition(max(totals_df.count(), 1), "block_no")
        .sortWithinPartitions("block_no", "piece")
        .mapInArrow(
            unpack_scored_rows, StructType([*schema, StructField(name, DoubleType())])
        )
    )


def _build_partial_sum_record(
    block_no: int, piece: int, total: np.ndarray
) -> pa.RecordBatch:
    serializer = _BatchSerializer()
    serializer.write(pa.record_batch({"total": total}))
    return pa.record_batch(
        {"block_no": [block_no], "piece": [piece], "bytes": serializer.finish()}
    )


def _merge_partial_sums(parts: Batches) -> np.ndarray:
    return sum(
        batch[0].to_numpy()
        for part in parts
        for batch in _deserialize_batches(part["bytes"])
    )


def _compact_tree(tree: LinkedTree) -> pa.RecordBatch:
    """Encode a tree with thresholds and leaf values in one column, as a node needs only one."""
    feature, threshold, left, value = tree
    threshold_or_value = np.where(left == np.arange(len(left)), value, threshold)
    return pa.record_batch(
        {
            "feature": feature.astype(np.uint16),
            "left": left.astype(np.int32),
            "number": threshold_or_value,
        }
    )


def _expand_tree(tree: pa.RecordBatch) -> LinkedTree:
    feature, left, threshold_or_value = (column.to_numpy() for column in tree.columns)
    threshold = np.where(
        left == np.arange(len(left), dtype=left.dtype), np.inf, threshold_or_value
    )
    return feature.astype(np.intp), threshold, left.astype(np.intp), threshold_or_value


def _group_by_block(batches: Batches) -> Iterator[tuple[int, Iterator[pa.RecordBatch]]]:
    records = (
        batch.slice(offset, 1) for batch in batches for offset in range(len(batch))
    )
    return groupby(records, key=lambda record: record["block_no"][0].as_py())


class _BatchSerializer:
    """Streams Arrow batches into a single binary value, so the batches need not be retained."""

    def __init__(self, compression: str | None = None):
        # Arrow's memory pool would retain these large buffers for as long as the worker is reused.
        self._sink, self._writer = io.BytesIO(), None
        self._options = pa.ipc.IpcWriteOptions(
            compression=compression, use_threads=False
        )

    def write(self, batch: pa.RecordBatch) -> None:
        """Append a batch, which must have the same schema as the first."""
        if self._writer is None:
            self._writer = pa.ipc.new_stream(
                self._sink, batch.schema, options=self._options
            )
        self._writer.write_batch(batch)

    def finish(self) -> pa.Array:
        """Close the stream and return its bytes as a single-element binary array."""
        self._writer.close()
        data = pa.py_buffer(self._sink.getvalue())
        offsets = pa.py_buffer(np.array([0, len(data)], np.int32))
        return pa.Array.from_buffers(pa.binary(), 1, [None, offsets, data])


def _deserialize_batches(column: pa.Array) -> Batches:
    options = pa.ipc.IpcReadOptions(use_threads=False)
    return pa.ipc.open_stream(column[0].as_buffer(), options=options)
