"""Distributed splitting of each tree's top nodes (its crown), which are too large for one task.

Rows are not shuffled. Each iteration routes them through the nodes built so far and runs two
aggregations: one for the feature bounds of every oversized node, from which split candidates are
drawn, and one for the class counts in the histogram cells between those bounds.
"""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql.pandas.types import from_arrow_schema

from fraudsift.functions.sql import aliased_columns
from fraudsift.models.training import TrainingSet, iter_subset_blocks
from fraudsift.models.trees.cuts import (
    LEAF,
    N_CELLS,
    NodeRandomGenerator,
    Grid,
    midpoint_threshold,
)
from fraudsift.models.trees.routing import (
    LinkedTree,
    to_column_major,
    predict_leaf_values,
    link_trees,
)

_CELL_SCHEMA = pa.schema(
    dict.fromkeys(("slot", "candidate", "cell"), pa.int64())
    | dict.fromkeys(("n_rows", "n_fraud", "low", "high"), pa.float64())
)


class TreeConfig(NamedTuple):
    """Tree hyperparameters. Subset ``s`` owns the ``n_trees`` trees starting at ``s * n_trees``."""

    n_trees: int
    n_candidates: int
    bootstrap: bool
    random_cuts: bool
    max_depth: int
    seed: int


class RoutedRows(NamedTuple):
    """Sampled rows of one tree; ``slot`` is the index of the target node that each row reached."""

    slot: np.ndarray
    x: np.ndarray
    weight: np.ndarray
    fraud: np.ndarray


def sample_and_route_rows(
    batches: Iterable[pa.RecordBatch],
    rules: TreeConfig,
    routing_trees: Mapping[int, LinkedTree],
) -> Iterator[RoutedRows]:
    """Sample every batch for each tree and yield the rows that reach a target node.

    Bootstrapping resamples each batch to its own size. Batches are random partitions of the
    training set determined only by the row ids, and every pass draws the same sample from them.
    """
    subsets = {tree // rules.n_trees for tree in routing_trees}
    for batch in batches:
        blocks = dict(iter_subset_blocks(batch, subsets))
        columns = {subset: to_column_major(block.x) for subset, block in blocks.items()}
        for tree, routing_tree in routing_trees.items():
            subset, tree_no = divmod(tree, rules.n_trees)
            if subset not in blocks:
                continue
            block = blocks[subset]
            weight = np.ones(len(block.y))
            if rules.bootstrap:
                sample_idx = block.random(rules.seed, tree_no).integers(
                    len(weight), size=len(weight)
                )
                weight = np.bincount(sample_idx, weight, len(weight))
            slot = predict_leaf_values(routing_tree, columns[subset])
            row_idx = np.flatnonzero((slot >= 0) & (weight > 0))
            x = block.x.take(row_idx, axis=0)
            yield RoutedRows(
                slot[row_idx], x, weight[row_idx], (weight * block.y)[row_idx]
            )


def build_routing_trees(
    top_nodes: pd.DataFrame, target_nodes: pd.DataFrame
) -> dict[int, LinkedTree]:
    """Build trees whose leaves hold their position in ``target_nodes``, or -1 if absent."""
    slots = pd.Series(np.arange(len(target_nodes)), target_nodes.index).reindex(
        top_nodes.index, fill_value=-1
    )
    return link_trees(
        top_nodes.assign(value=slots)[top_nodes["tree"].isin(target_nodes["tree"])]
    )


def grow_crown(
    training: TrainingSet, rules: TreeConfig, trees: Sequence[int], max_rows: int
) -> pd.DataFrame:
    """Grow the trees' top nodes until every ``is_open`` node has at most ``max_rows`` rows.

    The root of a single-tree model is always split here, so no task ever runs an entire fit.
    """
    subsets = np.array(trees) // rules.n_trees
    top_nodes = _create_nodes(
        rules, trees, 1, training.sizes[subsets], training.fraud_counts[subsets]
    )
    sc = training.spark.sparkContext
    while True:
        is_single_tree_root = (top_nodes["node"] == 1) & (rules.n_trees == 1)
        frontier = top_nodes[
            top_nodes["is_open"]
            & ((top_nodes["n_rows"] > max_rows) | is_single_tree_root)
        ]
        if frontier.empty:
            return top_nodes
        # Sorting makes each tree's slots contiguous, which keeps its histograms compact.
        frontier = frontier.sort_values(["tree", "node"])
        routing_bc = sc.broadcast(build_routing_trees(top_nodes, frontier))
        low, high, n_fraud = _extremes(training, rules, routing_bc, len(frontier))
        # The fraud count of a bootstrapped root is not known until this pass.
        top_nodes.loc[frontier.index, "n_fraud"] = n_fraud
        rng = NodeRandomGenerator(
            rules.seed, frontier["tree"] % rules.n_trees, frontier["node"]
        )
        features = rng.features(low == high, rules.n_candidates)
        low, high = (
            np.take_along_axis(bound, features, axis=1) for bound in (low, high)
        )
        splits = (
            rng.thresholds(low, high)
            if rules.random_cuts
            else tuple(Grid.between(low, high))
        )
        candidates_bc = sc.broadcast((features, splits))
        best_splits = _best_cuts(training, rules, routing_bc, candidates_bc)
        routing_bc.destroy()
        candidates_bc.destroy()

        # A node with no valid split is pure or holds only duplicate rows, so it stays a leaf.
        top_nodes.loc[frontier.index, "is_open"] = False
        slot, candidate, left_rows, left_fraud, *adjacent_values = (
            best_splits[name].to_numpy() for name in best_splits
        )
        parents = top_nodes.loc[frontier.index[slot]]
        thresholds = (
            splits[slot, candidate]
            if rules.random_cuts
            else midpoint_threshold(*adjacent_values)
        )
        top_nodes.loc[parents.index, "feature"] = features[slot, candidate]
        top_nodes.loc[parents.index, "threshold"] = thresholds
        tree, node, n_rows, n_fraud = (
            parents[["tree", "node", "n_rows", "n_fraud"]].to_numpy().T
        )
        left = _create_nodes(rules, tree, 2 * node, left_rows, left_fraud)
        right = _create_nodes(
            rules, tree, 2 * node + 1, n_rows - left_rows, n_fraud - left_fraud
        )
        top_nodes = pd.concat([top_nodes, left, right], ignore_index=True)


def _create_nodes(
    rules: TreeConfig,
    tree: Sequence[int],
    node: np.ndarray | int,
    n_rows: np.ndarray,
    n_fraud: np.ndarray,
) -> pd.DataFrame:
    is_open = (n_fraud > 0) & (n_fraud < n_rows) & (node < 2**rules.max_depth)
    leaf_columns = {"tree": tree, "node": node, "feature": LEAF, "threshold": np.nan}
    return pd.DataFrame(
        leaf_columns | {"n_rows": n_rows, "n_fraud": n_fraud, "is_open": is_open}
    )


def _extremes(
    training: TrainingSet, rules: TreeConfig, routing_bc: Broadcast, n_slots: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the minimum and maximum per target node and feature, and each node's fraud count."""
    n_features = len(training.features)

    def aggregate_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        low = np.full(n_slots * n_features, np.inf)
        high = np.full(n_slots * n_features, -np.inf)
        n_fraud = np.zeros(n_slots)
        for rows in sample_and_route_rows(batches, rules, routing_bc.value):
            np.add.at(n_fraud, rows.slot, rows.fraud)
            flat_idx = (rows.slot[:, None] * n_features + np.arange(n_features)).ravel()
            np.minimum.at(low, flat_idx, rows.x.ravel())
            np.maximum.at(high, flat_idx, rows.x.ravel())
        nonempty = np.flatnonzero(low <= high)
        fraud = n_fraud[nonempty // n_features].astype(np.int64)
        yield pa.record_batch(
            {
                "cell": nonempty,
                "low": low[nonempty],
                "high": high[nonempty],
                "fraud": fraud,
            }
        )

    bounds = (
        training.shuffled.map(
            aggregate_partition, "cell bigint, low double, high double, fraud bigint"
        )
        .groupBy("cell")
        .agg(*aliased_columns(low="min(low)", high="max(high)", fraud="sum(fraud)"))
        .toArrow()
        .sort_by("cell")
    )
    low, high = (
        bounds[name].to_numpy().reshape(n_slots, n_features) for name in ("low", "high")
    )
    return low, high, bounds["fraud"].to_numpy()[::n_features]


def _best_cuts(
    training: TrainingSet,
    rules: TreeConfig,
    routing_bc: Broadcast,
    candidates_bc: Broadcast,
) -> pd.DataFrame:
    """Find each node's best split that leaves both children non-empty.

    Returns the left child's counts and the nearest feature value on each side of the split.
    """

    def aggregate_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffered_batches, (features, splits) = list(batches), candidates_bc.value
        for tree, routing_tree in routing_bc.value.items():
            if routed_batches := list(
                sample_and_route_rows(buffered_batches, rules, {tree: routing_tree})
            ):
                yield from _compute_cell_stats(
                    routed_batches, features, splits, rules.random_cuts
                )

    window_spec = "PARTITION BY slot, candidate"
    split_stat_cols = aliased_columns(
        left_rows=f"sum(n_rows) OVER ({window_spec} ORDER BY cell)",
        left_fraud=f"sum(n_fraud) OVER ({window_spec} ORDER BY cell)",
        all_rows=f"sum(n_rows) OVER ({window_spec})",
        all_fraud=f"sum(n_fraud) OVER ({window_spec})",
        above=f"lead(low) OVER ({window_spec} ORDER BY cell)",
    )
    # Use the same operations as ``cuts.purity`` so that floating-point rounding matches.
    purity_expr = """left_fraud * left_fraud / left_rows
              + (all_fraud - left_fraud) * (all_fraud - left_fraud) / (all_rows - left_rows)"""
    rank_expr = f"row_number() OVER (PARTITION BY slot ORDER BY {purity_expr} DESC, candidate, cell)"
    best_splits_df = (
        training.shuffled.map(aggregate_partition, from_arrow_schema(_CELL_SCHEMA))
        .groupBy("slot", "candidate", "cell")
        .agg(
            *aliased_columns(
                n_rows="sum(n_rows)",
                n_fraud="sum(n_fraud)",
                low="min(low)",
                high="max(high)",
            )
        )
        .repartition("slot")
        .select("*", *split_stat_cols)
        .where("left_rows < all_rows AND all_fraud > 0 AND all_fraud < all_rows")
        .select("*", *aliased_columns(place=rank_expr))
        .where("place = 1")
        .selectExpr(
            "slot",
            "candidate",
            "bigint(left_rows)",
            "bigint(left_fraud)",
            "high",
            "above",
        )
    )
    return best_splits_df.toArrow().sort_by("slot").to_pandas()


def _compute_cell_stats(
    routed_batches: Sequence[RoutedRows],
    features: np.ndarray,
    splits: np.ndarray | tuple,
    random_splits: bool,
) -> Iterator[pa.RecordBatch]:
    """Yield counts and bounds for one tree's histogram cells; a random split has two cells."""
    slots, matrices, *counts = zip(*routed_batches)
    slot, weight, fraud = map(np.concatenate, (slots, *counts))
    if not len(slot):
        return
    first_slot = slot.min()
    n_cells = 2 if random_splits else N_CELLS
    for candidate, feature in enumerate(features.T):
        value = np.concatenate(
            [x[np.arange(len(x)), feature[s]] for s, x in zip(slots, matrices)]
        )
        if random_splits:
            cell = value > splits[slot, candidate]
        else:
            cell = Grid(*(field[:, candidate][slot] for field in splits)).cells(value)
        flat_idx = (slot - first_slot) * n_cells + cell
        n_rows, n_fraud = np.bincount(flat_idx, weight), np.bincount(flat_idx, fraud)
        low, high = np.full(len(n_rows), np.inf), np.full(len(n_rows), -np.inf)
        np.minimum.at(low, flat_idx, value)
        np.maximum.at(high, flat_idx, value)
        nonempty = np.flatnonzero(n_rows)
        keys = (
            first_slot + nonempty // n_cells,
            np.full(len(nonempty), candidate),
            nonempty % n_cells,
        )
        stats = (stat[nonempty] for stat in (n_rows, n_fraud, low, high))
        yield pa.record_batch([*keys, *stats], _CELL_SCHEMA)
