"""The split rule shared by distributed and task-local tree training.

A node samples its candidate features from a hash of the seed, tree number and node id. It bins each
candidate into a histogram of at most ``N_CELLS`` cells between its minimum and maximum, then picks
the cell boundary with the lowest impurity, placing the threshold midway between the nearest values
on either side. Ties are broken by candidate order, then by the lowest threshold. The result depends
only on the node's own rows, and all arithmetic is exact or rounds identically on every machine.
"""

from typing import NamedTuple

import numpy as np

LEAF = -1

CELL_BITS = 8
N_CELLS = 2**CELL_BITS

# Cells are evenly spaced on a log scale, down to this fraction of the node's largest magnitude.
_MIN_RELATIVE_MAGNITUDE = 2.0**-20


class NodeRandomGenerator:
    """Generates per-node random numbers that depend only on the seed, tree number and node id."""

    def __init__(self, seed: int, tree_no: np.ndarray | int, node_ids: np.ndarray):
        keys = _splitmix64_mix(np.full(len(node_ids), seed % 2**64, np.uint64))
        for key_part in (tree_no, node_ids):
            keys = _splitmix64_mix(keys + np.asarray(key_part).astype(np.uint64))
        self._keys = keys[:, None]

    def features(self, is_constant: np.ndarray, count: int) -> np.ndarray:
        """Sample ``count`` features per node, ordering non-constant features first."""
        sort_keys = self._uniform(is_constant.shape[1], stream=0) + is_constant
        return np.argsort(sort_keys, axis=1)[:, :count]

    def thresholds(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Sample a threshold in ``[low, high)`` for each node and candidate feature."""
        fraction = self._uniform(low.shape[1], stream=1)
        thresholds = low * (1 - fraction) + high * fraction
        return np.where((low <= thresholds) & (thresholds < high), thresholds, low)

    def _uniform(self, count: int, stream: int) -> np.ndarray:
        counters = np.arange(stream, 2 * count, 2, dtype=np.uint64)
        return (_splitmix64_mix(self._keys + counters) >> 12) / 2.0**52


class Grid(NamedTuple):
    """Histogram cells between a minimum and a maximum, which always fall in different cells.

    Each field is an array. The bit pattern of a double grows like its logarithm, so truncating the
    low bits gives cells that suit long-tailed features.
    """

    floor: np.ndarray
    origin: np.ndarray
    shift: np.ndarray

    @classmethod
    def between(cls, low: np.ndarray, high: np.ndarray) -> "Grid":
        """Build one grid for each pair of ``low`` and ``high`` bounds."""
        floor = (np.maximum(np.abs(low), np.abs(high)) * _MIN_RELATIVE_MAGNITUDE).view(
            np.int64
        )
        origin = _to_grid_position(low, floor)
        span = _to_grid_position(high, floor) - origin
        return cls(
            floor, origin, np.maximum(np.frexp(span.astype(float))[1] - CELL_BITS, 0)
        )

    def cells(self, values: np.ndarray) -> np.ndarray:
        """Return each value's cell index in its corresponding grid."""
        return (_to_grid_position(values, self.floor) - self.origin) >> self.shift


def purity(
    left_rows: np.ndarray,
    left_fraud: np.ndarray,
    n_rows: np.ndarray,
    n_fraud: np.ndarray,
) -> np.ndarray:
    """Score a node's splits so that the one with the lowest Gini impurity scores highest."""
    right_rows = np.maximum(n_rows - left_rows, 1)
    right_fraud = n_fraud - left_fraud
    return left_fraud**2 / left_rows + right_fraud**2 / right_rows


def midpoint_threshold(lower: np.ndarray, upper: np.ndarray) -> np.ndarray:
    """Return a threshold that separates two values, even if they are adjacent doubles."""
    midpoint = lower / 2 + upper / 2
    return np.where((lower <= midpoint) & (midpoint < upper), midpoint, lower)


def _to_grid_position(values: np.ndarray, floor: np.ndarray) -> np.ndarray:
    magnitude = np.maximum(np.abs(values).view(np.int64) - floor, 0)
    return np.negative(magnitude, out=magnitude, where=values < 0)


def _splitmix64_mix(keys: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 output function (Steele, Lea and Flood, 2014)."""
    keys = keys + np.uint64(0x9E3779B97F4A7C15)
    keys = (keys ^ keys >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    keys = (keys ^ keys >> 27) * np.uint64(0x94D049BB133111EB)
    return keys ^ keys >> 31
