"""Distributed forest training that writes the trees to a node table."""

import math
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from fraudsift.models.training import TrainingSet
from fraudsift.models.trees.crown import (
    TreeConfig,
    grow_crown,
    sample_and_route_rows,
    build_routing_trees,
)
from fraudsift.models.trees.cuts import LEAF
from fraudsift.models.trees.subtree import SubtreeGrower
from fraudsift.runtime import (
    releasing_shuffles,
    new_scratch_path,
    task_count,
    with_session_conf,
)

# A node is large, and so belongs to the top tree (crown), if it holds over half of the rows or over
# 22 MB of data with nine features. Below 2 MB, another aggregation costs more than it can save.
# These limits only affect where a split is computed, never its result.
MAX_SUBTREE_ROWS = 250_000
MIN_LARGE_NODE_ROWS = 25_000

# Maximum number of large nodes at one depth, across all trees being grown. This bounds the size of
# every broadcast: 73 MB of candidate splits, and 63 MB of top trees at depth 30.
MAX_CROWDED_NODES = 2**15

MIN_TASK_ROWS = 10_000
MAX_TASK_ROWS = 2_000_000

# Arrow batch size for streaming a large node's rows to its worker, to avoid holding two copies.
LOT_BYTES = 2**20

# ``part`` is the root ID of the node's subtree, or TOP_TREE_PART for splits above the subtrees.
TOP_TREE_PART = 0
NODE_SCHEMA = pa.schema(
    {
        "tree": pa.int32(),
        "part": pa.int64(),
        "node": pa.int64(),
        "feature": pa.int32(),
        "threshold": pa.float64(),
        "n_rows": pa.int64(),
        "n_fraud": pa.int64(),
    }
)
NODE_DEPTH = "(length(bin(node)) - 1)"


def grow_forests(training: TrainingSet, rules: TreeConfig) -> DataFrame:
    """Grow a forest for each training subset and return the combined node table.

    The larger the training set, the fewer trees are grown at a time. Beyond eight billion rows,
    trees are grown one by one and the subtree size increases instead, to 107 MB at forty billion.

    Every tree shuffles a copy of its rows, so trees are completed in batches, and each batch
    releases its shuffle files before the next one starts.
    """
    n_rows = int(training.sizes.max())
    tree_ids = range(training.n_subsets * rules.n_trees)
    subtree_rows = min(max(n_rows // 2, MIN_LARGE_NODE_ROWS), MAX_SUBTREE_ROWS)
    subtree_rows = max(subtree_rows, math.ceil(n_rows / MAX_CROWDED_NODES))
    trees_per_pass = MAX_CROWDED_NODES // math.ceil(n_rows / subtree_rows)
    path = new_scratch_path(training.spark, "nodes")
    for start in tree_ids[::trees_per_pass]:
        crown = grow_crown(
            training, rules, tree_ids[start : start + trees_per_pass], subtree_rows
        )
        for batch in _iter_tree_batches(
            crown, training.spark.sparkContext.defaultParallelism
        ):
            with releasing_shuffles(_finish_trees(training, rules, batch)) as nodes:
                nodes.write.parquet(path, mode="append", compression="zstd")
    return training.spark.read.schema(from_arrow_schema(NODE_SCHEMA)).parquet(path)


def group_by_size_budget(sizes: Iterable[int], budget: int) -> list[int]:
    """Return a group ID for each size, packing consecutive sizes into groups within ``budget``.

    A size that exceeds the budget gets its own group.
    """
    group_ids, group_id, remaining = [], -1, -1
    for size in sizes:
        if size > remaining:
            group_id, remaining = group_id + 1, budget
        group_ids.append(group_id)
        remaining -= size
    return group_ids


def to_node_table(
    tree: int, part: int, node_columns: dict[str, np.ndarray]
) -> pa.Table:
    """Convert a subtree's node arrays to an Arrow table with the node table schema."""
    n_nodes = len(node_columns["node"])
    columns = {
        "tree": np.full(n_nodes, tree),
        "part": np.full(n_nodes, part),
        **node_columns,
    }
    return pa.table(columns).cast(NODE_SCHEMA, safe=False)


def _iter_tree_batches(crown: pd.DataFrame, n_cores: int) -> Iterator[pd.DataFrame]:
    """Yield batches of top trees, sized for one full task per core, with at least one tree each."""
    open_rows = (crown["n_rows"] * crown["is_open"]).groupby(crown["tree"]).sum()
    batch_by_tree = pd.Series(
        group_by_size_budget(open_rows, n_cores * MAX_TASK_ROWS), open_rows.index
    )
    return (batch for _, batch in crown.groupby(crown["tree"].map(batch_by_tree)))


def _finish_trees(
    training: TrainingSet, rules: TreeConfig, crown: pd.DataFrame
) -> DataFrame:
    """Grow the subtrees below the top trees in ``crown`` and return all nodes of those trees."""
    nodes = _grow_subtrees(training, rules, crown)
    if crown["is_open"].all():
        return nodes
    finalized = crown[~crown["is_open"]]
    finalized = finalized.assign(
        part=finalized["node"].where(finalized["feature"] == LEAF, TOP_TREE_PART)
    )
    table = pa.Table.from_pandas(finalized, NODE_SCHEMA, preserve_index=False)
    return nodes.unionByName(training.spark.createDataFrame(table).coalesce(1))


def _grow_subtrees(
    training: TrainingSet, rules: TreeConfig, crown: pd.DataFrame
) -> DataFrame:
    """Shuffle the rows of each open node to a task that grows its subtree."""
    # Assigning nodes round-robin in size order roughly balances the row counts across tasks.
    roots = crown[crown["is_open"]].sort_values("n_rows", ascending=False)
    sc = training.spark.sparkContext
    routing_trees = sc.broadcast(build_routing_trees(crown, roots))
    roots_by_slot = sc.broadcast(roots[["tree", "node", "n_rows"]].to_numpy())
    row_width = len(training.features) + 2

    def pack_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Pack each batch's rows into one binary value per node to reduce shuffle records."""
        for rows in sample_and_route_rows(batches, rules, routing_trees.value):
            order = np.argsort(rows.slot, kind="stable")
            slots, starts = np.unique(rows.slot[order], return_index=True)
            packed = np.column_stack([rows.x, rows.weight, rows.fraud])[order]
            offsets = (
                np.append(starts, len(order)) * row_width * packed.itemsize
            ).astype(np.int32)
            buffers = [None, pa.py_buffer(offsets), pa.py_buffer(packed.ravel())]
            payloads = pa.Array.from_buffers(pa.binary(), len(slots), buffers)
            yield pa.record_batch({"slot": slots.astype(np.int32), "rows": payloads})

    def grow_subtree(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_batch = next(batches)
        tree, root, n_rows = roots_by_slot.value[
            first_batch["slot"][0].as_py()
        ].tolist()
        rows = _unpack_node_rows(chain([first_batch], batches), n_rows, row_width)
        grower = SubtreeGrower(*rows, rules.seed, tree % rules.n_trees)
        parts = grower.grow_in_parts(
            root, rules.max_depth, rules.n_candidates, rules.random_cuts
        )
        for node_columns in parts:
            yield from to_node_table(tree, root, node_columns).to_batches()

    packed_df = training.shuffled.map(pack_rows, "slot int, rows binary")
    if roots["n_rows"].max() * row_width * 8 > LOT_BYTES:
        packed_df = with_session_conf(
            packed_df, {"spark.sql.execution.arrow.maxBytesPerBatch": LOT_BYTES}
        )
    n_tasks = task_count(
        training.spark, int(roots["n_rows"].sum()), MIN_TASK_ROWS, MAX_TASK_ROWS
    )
    return (
        packed_df.repartitionById(max(1, min(n_tasks, len(roots))), "slot")
        .groupBy("slot")
        .applyInArrow(grow_subtree, from_arrow_schema(NODE_SCHEMA))
    )


def _unpack_node_rows(
    batches: Iterable[pa.RecordBatch], max_rows: int, row_width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Deserialize one node's packed rows into features, weights and fraud weights."""
    x = np.empty((max_rows, row_width - 2))
    counts = np.empty((2, max_rows), np.uint8)
    end = 0
    for payload in (payload for batch in batches for payload in batch["rows"]):
        rows = np.frombuffer(payload.as_buffer()).reshape(-1, row_width)
        start, end = end, end + len(rows)
        x[start:end], counts[:, start:end] = rows[:, :-2], rows.T[-2:]
    return x[:end], *counts[:, :end]
