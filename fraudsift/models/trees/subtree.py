"""In-memory training of one subtree from the bounded set of rows shuffled to a task."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import partial

import numpy as np

from fraudsift.models.trees.cuts import (
    LEAF,
    N_CELLS,
    NodeRandomGenerator,
    Grid,
    midpoint_threshold,
    purity,
)

# Bits reserved for a row's weight; the odds of a bootstrap sampling a row 32 times are 1 in 10^36.
_COUNT_BITS = 5

# Split search runs on chunks of about this many rows, so that the working arrays stay small.
STRETCH_ROWS = 16_000

_NODE_COLUMNS = ("node", "feature", "threshold", "n_rows", "n_fraud")


class _TreeLevel:
    """The nodes being split at one depth; ``rows`` holds their row indices, grouped by node."""

    def __init__(
        self,
        rows: np.ndarray,
        sizes: np.ndarray,
        n_rows: np.ndarray,
        n_fraud: np.ndarray,
    ):
        self.rows = rows
        self.sizes = sizes
        self.n_rows = n_rows
        self.n_fraud = n_fraud
        self.starts = np.cumsum(sizes) - sizes

    def per_row(self, node_values: np.ndarray) -> np.ndarray:
        """Repeat each node's value once for each of its rows."""
        return np.repeat(node_values, self.sizes)

    def total(self, row_values: np.ndarray) -> np.ndarray:
        """Sum the row values within each node."""
        return np.add.reduceat(row_values, self.starts)


class _RankedRows:
    """Rank-encoded rows, which allow the best splits to be found with an integer sort."""

    def __init__(self, columns: np.ndarray, weight: np.ndarray, fraud: np.ndarray):
        self._rank_bits = len(weight).bit_length()
        self._code_bits = columns.size.bit_length() + 2 * _COUNT_BITS
        self._word, position_in_word = np.divmod(
            np.arange(len(columns)), 63 // self._rank_bits
        )
        self._shift = position_in_word * self._rank_bits

        # A code bit-packs a value's index among the distinct values, followed by the row's counts.
        # A word bit-packs a row's ranks for several features.
        self._distinct = np.empty(columns.size)
        self._codes = np.empty(
            columns.shape, np.uint32 if self._code_bits <= 32 else np.int64
        )
        self._words = np.zeros((self._word[-1] + 1, len(weight)), np.int64)
        packed_counts = (weight * 2**_COUNT_BITS + fraud).astype(np.int64)
        offset = 0
        for feature, column in enumerate(columns):
            values, ranks = np.unique(column, return_inverse=True)
            self._distinct[offset : offset + len(values)] = values
            self._codes[feature] = (offset + ranks) << 2 * _COUNT_BITS | packed_counts
            self._words[self._word[feature]] |= ranks << self._shift[feature]
            offset += len(values)

    def choose(
        self, level: _TreeLevel, rng: NodeRandomGenerator, n_candidates: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the feature and threshold of each node's best split on its candidate features."""
        candidates = rng.features(self._is_constant(level), n_candidates)
        node_keys = level.per_row(np.arange(len(level.sizes)) << self._code_bits)
        return _select_best_splits(
            candidates,
            [self._best_cuts(level, node_keys, feature) for feature in candidates.T],
        )

    def _is_constant(self, level: _TreeLevel) -> np.ndarray:
        """Check whether each feature is constant within each node by comparing ranks bitwise."""
        words = self._words.take(level.rows, axis=1, mode="clip")
        words ^= np.repeat(words[:, level.starts], level.sizes, axis=1)
        differing_bits = np.bitwise_or.reduceat(words, level.starts, axis=1)
        return (differing_bits[self._word].T >> self._shift) & (
            2**self._rank_bits - 1
        ) == 0

    def _best_cuts(
        self, level: _TreeLevel, node_keys: np.ndarray, feature: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each node's best threshold on its ``feature``, and the purity score.

        A single sort orders all nodes' rows along with their counts. Only bin boundaries are scored.
        """
        flat_indices = level.per_row(feature * self._codes.shape[1]) + level.rows
        keys = node_keys | self._codes.take(flat_indices, mode="clip")
        keys.sort()
        values = self._distinct.take((keys ^ node_keys) >> 2 * _COUNT_BITS, mode="clip")
        node_ends = level.starts + level.sizes - 1
        grid = Grid.between(values[level.starts], values[node_ends])
        bins = Grid(*map(level.per_row, grid)).cells(values)
        is_bin_end = np.append(bins[:-1] != bins[1:], True)
        is_bin_end[node_ends] = True
        bin_ends = np.flatnonzero(is_bin_end)
        n_bins = np.diff(bin_ends.searchsorted(node_ends), prepend=-1)
        nonempty_bins = _TreeLevel(bin_ends, n_bins, level.n_rows, level.n_fraud)

        def cumsum_per_node(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
            cumulative = (
                (counts & 2**_COUNT_BITS - 1).cumsum().take(bin_ends, mode="clip")
            )
            return cumulative - nonempty_bins.per_row(totals.cumsum() - totals)

        scores = purity(
            cumsum_per_node(keys >> _COUNT_BITS, level.n_rows),
            cumsum_per_node(keys, level.n_fraud),
            nonempty_bins.per_row(level.n_rows),
            nonempty_bins.per_row(level.n_fraud),
        )
        scores[nonempty_bins.starts + n_bins - 1] = -np.inf
        best_scores = np.maximum.reduceat(scores, nonempty_bins.starts)
        best_bins = np.flatnonzero(scores == nonempty_bins.per_row(best_scores))
        last_left = bin_ends[
            best_bins[np.searchsorted(best_bins, nonempty_bins.starts)]
        ]
        return (
            midpoint_threshold(
                values[last_left], values.take(last_left + 1, mode="clip")
            ),
            best_scores,
        )


class SubtreeGrower:
    """Splits nodes until they are pure, have constant features or reach the depth limit.

    Only one chunk of rows is copied at a time. A node with more than ``STRETCH_ROWS`` rows is split
    using histograms, as in the top tree. Smaller nodes are grouped into chunks, and each chunk is
    fully grown before the next one starts.

    ``weight`` is each row's sample weight, and ``fraud`` is the part of that weight that is fraud.
    """

    def __init__(
        self,
        x: np.ndarray,
        weight: np.ndarray,
        fraud: np.ndarray,
        seed: int,
        tree_no: int,
    ):
        self._x = x
        self._weight = weight
        self._fraud = fraud
        self._draws_for = partial(NodeRandomGenerator, seed, tree_no)

    def grow(
        self, root: int, max_depth: int, n_candidates: int, random_cuts: bool
    ) -> dict[str, np.ndarray]:
        """Grow the subtree and return its columns, sorted by node ID.

        The columns are ``node``, ``feature``, ``threshold``, ``n_rows`` and ``n_fraud``.
        """
        parts = list(self.grow_in_parts(root, max_depth, n_candidates, random_cuts))
        order = np.argsort(np.concatenate([part["node"] for part in parts]))
        return {
            name: np.concatenate([part[name] for part in parts])[order]
            for name in _NODE_COLUMNS
        }

    def grow_in_parts(
        self, root: int, max_depth: int, n_candidates: int, random_cuts: bool
    ) -> Iterator[dict[str, np.ndarray]]:
        """Yield the same nodes as :meth:`grow`, unordered, as soon as each chunk is complete."""
        pending = [(root, np.arange(len(self._x), dtype=np.int32))]
        large_nodes = []
        small_nodes = {}
        while pending:
            node, rows = pending.pop()
            if len(rows) <= STRETCH_ROWS:
                if sum(map(len, small_nodes.values())) + len(rows) > STRETCH_ROWS:
                    yield self._stretch(small_nodes).grow(
                        max_depth, n_candidates, random_cuts
                    )
                    small_nodes = {}
                small_nodes[node] = rows
                continue
            chunks = np.split(rows, range(STRETCH_ROWS, len(rows), STRETCH_ROWS))
            n_rows, n_fraud = sum(self._counts(chunk).sum(axis=1) for chunk in chunks)
            feature, threshold = LEAF, np.nan
            if 0 < n_fraud < n_rows and node < 2**max_depth:
                [feature], [threshold] = self._choose(
                    node, chunks, n_candidates, random_cuts
                )
            large_nodes.append((node, feature, threshold, n_rows, n_fraud))
            if feature != LEAF:
                goes_left = np.concatenate(
                    [self._x[chunk, feature] <= threshold for chunk in chunks]
                )
                pending += [
                    (2 * node, rows[goes_left]),
                    (2 * node + 1, rows[~goes_left]),
                ]
        if small_nodes:
            yield self._stretch(small_nodes).grow(max_depth, n_candidates, random_cuts)
        if large_nodes:
            yield dict(zip(_NODE_COLUMNS, map(np.array, zip(*large_nodes))))

    def _counts(self, rows: np.ndarray) -> np.ndarray:
        return np.array([self._weight.take(rows), self._fraud.take(rows)], float)

    def _stretch(self, rows_by_node: Mapping[int, np.ndarray]) -> "_Stretch":
        rows = np.concatenate(list(rows_by_node.values()))
        sizes = {node: len(node_rows) for node, node_rows in rows_by_node.items()}
        columns = np.empty((self._x.shape[1], len(rows)))
        for feature, column in enumerate(self._x.T):
            columns[feature] = column[rows]
        return _Stretch(sizes, columns, *self._counts(rows), self._draws_for)

    def _choose(
        self,
        node: int,
        chunks: Sequence[np.ndarray],
        n_candidates: int,
        random_cuts: bool,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Find the best split of one large node, reading its rows one chunk at a time."""
        lows, highs = zip(*map(self._extremes, chunks))
        low = np.min(lows, axis=0)
        high = np.max(highs, axis=0)
        rng = self._draws_for(np.array([node]))
        candidates = rng.features((low == high)[None], n_candidates)
        low, high = low[candidates], high[candidates]
        if not random_cuts:
            grids = zip(candidates[0], map(Grid.between, low.T, high.T))
            scored_splits = [
                self._best_cut(chunks, feature, grid.cells) for feature, grid in grids
            ]
            return _select_best_splits(candidates, scored_splits)
        # A random threshold defines a two-bin histogram.
        random_splits = zip(candidates[0], rng.thresholds(low, high).T)
        scored_splits = [
            (threshold, self._best_cut(chunks, feature, partial(np.less, threshold))[1])
            for feature, threshold in random_splits
        ]
        return _select_best_splits(candidates, scored_splits)

    def _extremes(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        rows = rows.astype(np.intp)
        columns = (column[rows] for column in self._x.T)
        return tuple(np.transpose([(values.min(), values.max()) for values in columns]))

    def _best_cut(
        self,
        chunks: Sequence[np.ndarray],
        feature: int,
        assign_bins: Callable[[np.ndarray], np.ndarray],
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a large node's best threshold between histogram bins, and its purity score."""
        n_rows, n_fraud = np.zeros((2, N_CELLS))
        low = np.full(N_CELLS, np.inf)
        high = np.full(N_CELLS, -np.inf)
        for chunk in chunks:
            rows = chunk.astype(np.intp)
            values = self._x[:, feature][rows]
            bins = assign_bins(values).astype(np.intp, copy=False)
            for histogram, counts in zip((n_rows, n_fraud), self._counts(rows)):
                histogram += np.bincount(bins, counts, N_CELLS)
            np.minimum.at(low, bins, values)
            np.maximum.at(high, bins, values)
        nonempty_bins = np.flatnonzero(n_rows)
        if len(nonempty_bins) < 2:
            return np.array([np.nan]), np.array([-np.inf])
        split_bins = nonempty_bins[:-1]
        scores = purity(
            n_rows.cumsum()[split_bins],
            n_fraud.cumsum()[split_bins],
            n_rows.sum(),
            n_fraud.sum(),
        )
        best_idx = scores.argmax(keepdims=True)
        return (
            midpoint_threshold(
                high[nonempty_bins[best_idx]], low[nonempty_bins[best_idx + 1]]
            ),
            scores[best_idx],
        )


class _Stretch:
    """A chunk of small nodes with the given ``sizes``, whose rows are grouped by node."""

    def __init__(
        self,
        sizes: Mapping[int, int],
        columns: np.ndarray,
        weight: np.ndarray,
        fraud: np.ndarray,
        rng_factory: Callable[[np.ndarray], NodeRandomGenerator],
    ):
        self._sizes, self._columns = sizes, columns
        self._weight, self._fraud = weight, fraud
        self._draws_for = rng_factory

    def grow(
        self, max_depth: int, n_candidates: int, random_cuts: bool
    ) -> dict[str, np.ndarray]:
        """Return these nodes and all their descendants, splitting a whole level in each step."""
        choose_splits = self._choose_at_random
        if not random_cuts:
            choose_splits = _RankedRows(self._columns, self._weight, self._fraud).choose
        rows = np.arange(len(self._weight))
        nodes = np.array([*self._sizes])
        sizes = np.array([*self._sizes.values()])
        levels = []
        while nodes.size:
            starts = np.cumsum(sizes) - sizes
            n_rows = np.add.reduceat(self._weight[rows], starts)
            n_fraud = np.add.reduceat(self._fraud[rows], starts)
            feature = np.full(len(nodes), LEAF)
            threshold = np.full(len(nodes), np.nan)
            levels.append((nodes, feature, threshold, n_rows, n_fraud))

            is_open = (
                (n_fraud > 0)
                & (n_fraud < n_rows)
                & (sizes > 1)
                & (nodes < 2**max_depth)
            )
            if not is_open.any():
                break
            rows = rows[np.repeat(is_open, sizes)]
            level = _TreeLevel(rows, sizes[is_open], n_rows[is_open], n_fraud[is_open])
            nodes = nodes[is_open]
            splits = choose_splits(level, self._draws_for(nodes), n_candidates)
            feature[is_open], threshold[is_open] = splits
            rows, nodes, sizes = self._split(level, nodes, *splits)
        return dict(zip(_NODE_COLUMNS, map(np.concatenate, zip(*levels))))

    def _choose_at_random(
        self, level: _TreeLevel, rng: NodeRandomGenerator, n_candidates: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each node's best split, trying one random threshold per candidate feature."""
        low, high = np.empty((2, len(level.sizes), len(self._columns)))
        for feature_idx, column in enumerate(self._columns):
            values = column.take(level.rows, mode="clip")
            low[:, feature_idx] = np.minimum.reduceat(values, level.starts)
            high[:, feature_idx] = np.maximum.reduceat(values, level.starts)
        candidates = rng.features(low == high, n_candidates)
        low, high = (
            np.take_along_axis(bound, candidates, axis=1) for bound in (low, high)
        )
        random_splits = zip(candidates.T, rng.thresholds(low, high).T, (low < high).T)
        scored_splits = [
            (
                thresholds,
                np.where(
                    is_splittable, self._purity_of(level, feature, thresholds), -np.inf
                ),
            )
            for feature, thresholds, is_splittable in random_splits
        ]
        return _select_best_splits(candidates, scored_splits)

    def _split(
        self,
        level: _TreeLevel,
        nodes: np.ndarray,
        feature: np.ndarray,
        threshold: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the next level's rows, nodes and sizes; a NaN threshold drops the node's rows."""
        values = self._values(level, feature, level.rows)
        row_thresholds = level.per_row(threshold)
        goes_left = values <= row_thresholds
        is_split = feature != LEAF
        n_left = level.total(goes_left.astype(np.intp))[is_split]
        return (
            np.concatenate(
                [
                    level.rows.compress(goes_left),
                    level.rows.compress(values > row_thresholds),
                ]
            ),
            np.concatenate([2 * nodes[is_split], 2 * nodes[is_split] + 1]),
            np.concatenate([n_left, level.sizes[is_split] - n_left]),
        )

    def _purity_of(
        self, level: _TreeLevel, feature: np.ndarray, cuts: np.ndarray
    ) -> np.ndarray:
        goes_left = self._values(level, feature, level.rows) <= level.per_row(cuts)
        left_rows = level.total(self._weight[level.rows] * goes_left)
        left_fraud = level.total(self._fraud[level.rows] * goes_left)
        return purity(left_rows, left_fraud, level.n_rows, level.n_fraud)

    def _values(
        self, level: _TreeLevel, feature: np.ndarray, rows: np.ndarray
    ) -> np.ndarray:
        return self._columns.take(
            level.per_row(feature * len(self._weight)) + rows, mode="clip"
        )


def _select_best_splits(
    candidates: np.ndarray, scored_splits: list[tuple[np.ndarray, np.ndarray]]
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's best feature and threshold from its candidates' thresholds and scores."""
    thresholds, scores = map(np.array, zip(*scored_splits))
    best_idx = scores.argmax(axis=0), np.arange(len(candidates))
    is_split = scores[best_idx] > -np.inf
    return np.where(is_split, candidates.T[best_idx], LEAF), np.where(
        is_split, thresholds[best_idx], np.nan
    )
