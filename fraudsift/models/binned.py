"""Binned training data and histogram-based split finding for boosting."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import batched

import numpy as np
import pyarrow as pa

from fraudsift.models.training import N_QUANTILE_BINS, TrainingSet, iter_subset_blocks

# Binned rows are compact enough that this many batches still fit in the CPU cache.
BATCHES_PER_CHUNK = 5

# Maps a subset index and a bin matrix to the margin increment for each row.
MarginUpdate = Callable[[int, np.ndarray], np.ndarray]


class BinnedRows:
    """Single-subset batches that store one byte per feature and a running margin for each row.

    Each subset has its own bin edges. Use as a context manager to release the cache on exit.
    """

    def __init__(self, training_set: TrainingSet):
        self._n_subsets = training_set.n_subsets
        self._edges = edges = training_set.quantile_cuts

        def bin_features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            chunks = map(pa.concat_batches, batched(batches, BATCHES_PER_CHUNK))
            for subset, block in (
                pair for chunk in chunks for pair in iter_subset_blocks(chunk)
            ):
                bins = enumerate(map(np.searchsorted, edges[subset], block.x.T))
                yield pa.record_batch(
                    {
                        "subset": np.full(len(block.y), subset, np.int16),
                        "label": block.y.astype(np.int8),
                        "margin": np.zeros(len(block.y)),
                        **{
                            f"bin_{i}": feature_bins.astype(np.int8)
                            for i, feature_bins in bins
                        },
                    }
                )

        self._rows = training_set.shuffled.repack(bin_features)

    def __enter__(self) -> "BinnedRows":
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._rows.release()

    def thresholds(self, features: np.ndarray, split_bins: np.ndarray) -> np.ndarray:
        """Return the upper edges of the given bins. Axis 0 of both arguments is the subset."""
        return np.array(
            [
                edges[index]
                for edges, index in zip(self._edges, zip(features, split_bins))
            ]
        )

    def sum(
        self, block_fn: Callable[..., np.ndarray], shape: Sequence[int]
    ) -> np.ndarray:
        """Sum ``block_fn(subset, bins, labels, margins)`` per subset in a single pass."""

        def compute_partial_sums(
            batch: pa.RecordBatch,
        ) -> Iterator[tuple[int, np.ndarray]]:
            subset = batch["subset"][0].as_py()
            bins = _get_bin_matrix(batch)
            yield subset, block_fn(
                subset, bins, batch["label"].to_numpy(), batch["margin"].to_numpy()
            )

        return self._rows.sum(compute_partial_sums, (self._n_subsets, *shape))

    def add_to_margins(self, update_fn: MarginUpdate) -> None:
        """Update the margins and checkpoint them, so that lineage does not grow with the model."""

        def update_margins(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                deltas = update_fn(batch["subset"][0].as_py(), _get_bin_matrix(batch))
                yield batch.set_column(
                    2, "margin", pa.array(batch["margin"].to_numpy() + deltas)
                )

        previous_rows = self._rows
        self._rows = previous_rows.repack(update_margins)
        previous_rows.release()


def _get_bin_matrix(batch: pa.RecordBatch) -> np.ndarray:
    """Return a (row, feature) bin matrix, column-major because every pass reads it by feature."""
    return np.array([column.to_numpy() for column in batch.columns[3:]]).T


def histograms(
    bins: np.ndarray,
    groups: np.ndarray,
    n_groups: int,
    statistics: Sequence[np.ndarray],
) -> np.ndarray:
    """Sum per-row statistics into histograms with axes (group, statistic, feature, bin)."""
    sums = np.empty((n_groups, len(statistics), bins.shape[1], N_QUANTILE_BINS))
    group_offsets = groups.astype(np.intp) * N_QUANTILE_BINS
    for feature, feature_bins in enumerate(bins.T):
        flat_indices = group_offsets + feature_bins
        for index, statistic in enumerate(statistics):
            flat_sums = np.bincount(flat_indices, statistic, n_groups * N_QUANTILE_BINS)
            sums[:, index, feature] = flat_sums.reshape(n_groups, -1)
    return sums


def find_best_split(
    targets: np.ndarray, weights: np.ndarray, l2_penalty: float = 0.0
) -> tuple[int, int, np.ndarray]:
    """Find the split that maximises ``target^2 / weight`` summed over both sides.

    This criterion both minimises Gini impurity and maximises Newton gain. Returns the feature, the
    last bin on the left side, and each side's ``target / weight`` (NaN if its weight is zero).
    """

    def sum_left_and_right(histogram: np.ndarray) -> np.ndarray:
        right_sums = np.zeros_like(histogram)
        right_sums[:, :-1] = histogram[:, :0:-1].cumsum(axis=1)[:, ::-1]
        return np.array([histogram.cumsum(axis=1), right_sums])

    target_sums = sum_left_and_right(targets)
    weight_sums = sum_left_and_right(weights) + l2_penalty
    means = np.divide(
        target_sums,
        weight_sums,
        out=np.full_like(target_sums, np.nan),
        where=weight_sums > 0,
    )
    gains = np.nansum(target_sums * means, axis=0)
    # Compare with a tolerance: floating-point summation order can make tied gains differ slightly.
    feature, split_bin = np.unravel_index(
        (gains >= gains.max() * (1 - 1e-11)).argmax(), gains.shape
    )
    return feature, split_bin, means[:, feature, split_bin]
