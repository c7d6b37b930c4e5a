"""Vectorized tree traversal for batches of rows."""

import numpy as np
import pandas as pd
import pyarrow as pa

# Per-node arrays: feature, threshold, left child index, value. A leaf is its own left child.
LinkedTree = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]

_STEPS_BETWEEN_CHECKS = 6


def link_tree(nodes: pd.DataFrame | pa.Table) -> LinkedTree:
    """Build a linked tree from ``(node, feature, threshold, value)`` rows.

    The rows may be any connected part of a tree. Nodes whose children are missing act as leaves.
    """
    order = np.argsort(nodes["node"].to_numpy())
    node, feature, threshold, value = (
        nodes[name].to_numpy()[order]
        for name in ("node", "feature", "threshold", "value")
    )
    left = np.searchsorted(node, 2 * node).clip(max=len(node) - 1)
    is_internal = node[left] == 2 * node
    return (
        np.where(is_internal, feature, 0).astype(np.intp),
        np.where(is_internal, threshold, np.inf),
        np.where(is_internal, left, np.arange(len(node))),
        value,
    )


def link_trees(nodes: pd.DataFrame) -> dict[int, LinkedTree]:
    """Apply :func:`link_tree` to each ``tree`` group, in order of tree ID."""
    return {
        int(tree): link_tree(tree_nodes) for tree, tree_nodes in nodes.groupby("tree")
    }


def to_column_major(x: np.ndarray) -> np.ndarray:
    """Transpose a feature matrix so that each feature's values are contiguous."""
    return np.ascontiguousarray(x.T)


def predict_leaf_values(tree: LinkedTree, columns: np.ndarray) -> np.ndarray:
    """Return the value of the leaf that each row reaches."""
    *split_arrays, value = tree
    if len(value) > 256:
        return value[_route_by_traversal(*split_arrays, columns)]
    leaf_indices = _route_by_column_scan(
        *(array.tolist() for array in split_arrays), columns
    )
    return value[np.broadcast_to(leaf_indices, columns.shape[1]).astype(np.intp)]


def _route_by_column_scan(
    feature: list[int],
    threshold: list[float],
    left: list[int],
    columns: np.ndarray,
    node_idx: int = 0,
) -> np.ndarray:
    """Find each row's leaf index by comparing whole columns at every node.

    This is faster than per-row traversal when the node indices fit in a byte.
    """
    # A recursive closure would form a reference cycle and retain the columns until the next GC.
    if left[node_idx] == node_idx:
        return np.array(node_idx, np.uint8)
    left_leaves = _route_by_column_scan(
        feature, threshold, left, columns, left[node_idx]
    )
    right_leaves = _route_by_column_scan(
        feature, threshold, left, columns, left[node_idx] + 1
    )
    goes_right = (columns[feature[node_idx]] > threshold[node_idx]).view(np.uint8)
    return left_leaves ^ (goes_right * (left_leaves ^ right_leaves))


def _route_by_traversal(
    feature: np.ndarray, threshold: np.ndarray, left: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    n_rows = columns.shape[1]
    flat_values = columns.ravel()
    leaf_indices = np.zeros(n_rows, dtype=np.intp)
    rows, node_idx = np.arange(n_rows), leaf_indices
    while (active := np.flatnonzero(left[node_idx] != node_idx)).size:
        rows, node_idx = rows[active], node_idx[active]
        for _ in range(_STEPS_BETWEEN_CHECKS):
            # All indices are valid; clipping is only used because it is faster than bounds checks.
            values = flat_values.take(
                feature.take(node_idx, mode="clip") * n_rows + rows, mode="clip"
            )
            node_idx = left.take(node_idx, mode="clip") + (
                values > threshold.take(node_idx, mode="clip")
            )
        leaf_indices[rows] = node_idx
    return leaf_indices
