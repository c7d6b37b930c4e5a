"""Labelled training data, with the statistics and aggregation passes that learners share."""

import math
from collections.abc import Callable, Container, Iterable, Iterator, Mapping, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from fraudsift.functions.arrow import group_sorted_batches, to_matrix
from fraudsift.functions.sql import (
    all_of,
    array,
    is_finite,
    random_key_threshold,
    aliased_columns,
    number,
    random_key,
    vector,
)
from fraudsift.models.costs import SharedResultCache
from fraudsift.models.moments import Moments, compute_group_moments, with_covariances
from fraudsift.models.packed import PackedRows, sum_batches
from fraudsift.runtime import task_count
from fraudsift.schema import FEATURES, LABEL

BATCH_ROWS = 5_000

# A pass may hold its whole partition in memory, which is 11 MB with nine features.
MAX_PARTITION_ROWS = 125_000

N_QUANTILE_BINS = 128
QUANTILE_CELLS = 8192


class TrainingBlock(NamedTuple):
    """The row ids, feature matrix and 0/1 labels of one subset within an Arrow batch."""

    row_id: np.ndarray
    x: np.ndarray
    y: np.ndarray

    @property
    def sign(self) -> np.ndarray:
        """Labels encoded as -1 and 1."""
        return 2.0 * self.y - 1.0

    def random(self, *seeds: int) -> np.random.Generator:
        """Return a random generator that is deterministic for this block and these seeds."""
        return np.random.default_rng(
            [int(seed) % 2**64 for seed in (*seeds, self.row_id[0])]
        )


# Maps a subset index and one of its blocks to that block's contribution to an array sum.
BlockTerm = Callable[[int, TrainingBlock], np.ndarray]


class TrainingSet:
    """Rows with a unique bigint id, finite features and a 0/1 label, in overlapping subsets.

    Each subset is defined by a SQL predicate and gets its own model. All models are fitted in the
    same passes, so cross-validation on five splits scans the data as often as a single fit.
    Statistics and the cached copy are computed lazily and shared by all learners and threads.
    Use it as a context manager to release the cache on exit.
    """

    def __init__(
        self,
        rows: DataFrame,
        id_col: str = "txn_id",
        features: Sequence[str] = FEATURES,
        label: str = LABEL,
        subsets: Sequence[str] = ("true",),
    ):
        self.spark = rows.sparkSession
        self.id_col = id_col
        self.features = tuple(features)
        self.n_subsets = len(subsets)
        self.rows = rows.selectExpr(
            f"bigint({id_col}) AS row_id",
            f"{vector(features)} AS features",
            f"int({label}) AS label",
            f"{array(subsets)} AS in_subset",
        )
        self.shared = SharedResultCache()

    def __enter__(self) -> "TrainingSet":
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.release()

    def release(self) -> None:
        """Unpersist the cached copy of the rows, if there is one."""
        if "shuffled" in self.shared:
            self.shared.pop("shuffled").release()

    def by_subset(self, *columns: str) -> DataFrame:
        """Select expressions from :attr:`rows`, exploded to one row per matching ``subset``."""
        exploded_df = self.rows.selectExpr(
            *columns, "posexplode(in_subset) AS (subset, is_member)"
        )
        return exploded_df.where("is_member")

    def moments_by_label(self, covariances: bool = False) -> list[dict[int, Moments]]:
        """Return each subset's moments for the classes present; raise if a subset is empty."""
        keys = ["subset", "label"]
        feature_cols = [f"x{index}" for index in range(len(self.features))]

        def select_features() -> DataFrame:
            # Replace nulls with NaN: aggregates skip nulls, but NaN propagates to the means.
            exprs = (
                f"nvl(features[{i}], {number(np.nan)}) AS {x}"
                for i, x in enumerate(feature_cols)
            )
            return self.by_subset("label", *exprs)

        groups = self.shared.once(
            "variances",
            lambda: compute_group_moments(select_features(), keys, feature_cols),
        )
        self._check(
            {key: np.isfinite(moments.mean).all() for key, moments in groups.items()}
        )
        if covariances:
            add_covariances = partial(
                with_covariances, select_features(), keys, feature_cols, groups
            )
            groups = self.shared.once("covariances", add_covariances)
        return [
            {
                label: groups[subset, label]
                for label in (0, 1)
                if (subset, label) in groups
            }
            for subset in range(self.n_subsets)
        ]

    def class_moments(
        self, covariances: bool = False, min_rows: int = 1
    ) -> list[tuple[Moments, Moments]]:
        """Return each subset's (legitimate, fraud) moments; raise if a class has too few rows."""
        per_subset = self.moments_by_label(covariances)
        for by_label in per_subset:
            if any(
                label not in by_label or by_label[label].n < min_rows
                for label in (0, 1)
            ):
                raise ValueError(
                    f"each class needs at least {min_rows} training row(s)"
                )
        return [(by_label[0], by_label[1]) for by_label in per_subset]

    @property
    def moments(self) -> list[Moments]:
        """Row count, means and variances of each subset."""
        return [
            Moments.pooled(list(by_label.values()))
            for by_label in self.moments_by_label()
        ]

    @property
    def sizes(self) -> np.ndarray:
        """Number of rows in each subset."""
        return self.shared.once("counts", self._class_counts).sum(axis=1)

    @property
    def fraud_counts(self) -> np.ndarray:
        """Number of fraud rows in each subset."""
        return self.shared.once("counts", self._class_counts)[:, 1]

    @property
    def shuffled(self) -> PackedRows:
        """Rows shuffled into random batches of about ``BATCH_ROWS`` rows per subset.

        Hashes of the row ids determine both batch assignment and order within a batch, and no batch
        spans tasks. Per-batch random draws are therefore independent of the number of cores and the
        Arrow batch size.
        """

        def shuffle_rows() -> PackedRows:
            n_rows = int(self.sizes.max())
            n_batches = math.ceil(n_rows / BATCH_ROWS)
            n_tasks = task_count(self.spark, n_rows, BATCH_ROWS, MAX_PARTITION_ROWS)
            # Round up to full waves of tasks so that no cores sit idle at the end of each pass.
            parallelism = min(n_tasks, self.spark.sparkContext.defaultParallelism)
            n_tasks = min(n_batches, math.ceil(n_tasks / parallelism) * parallelism)
            keyed_df = self.rows.selectExpr(
                "*",
                f"int(pmod({random_key('row_id', 0, 'batch')}, {n_batches})) AS batch_no",
                f"{random_key('row_id', 0, 'order')} AS position",
            )
            partitioned_df = keyed_df.repartitionById(n_tasks, "batch_no")
            sorted_df = partitioned_df.sortWithinPartitions(
                "batch_no", "position"
            ).drop("position")
            return PackedRows(sorted_df, _regroup_by_batch_number)

        return self.shared.once("shuffled", shuffle_rows)

    @property
    def quantile_cuts(self) -> np.ndarray:
        """Upper edges of approximate quantile bins per subset and feature; the last is infinite.

        The edges come from an exact, fine-grained histogram of each subset's own rows.
        """

        def compute_bin_edges() -> np.ndarray:
            keys = ["subset", "no"]
            values_df = self.by_subset("features").selectExpr(
                "*", "posexplode(features) AS (no, x)"
            )
            values_df = values_df.selectExpr(
                *keys, "x", "signum(x) * log1p(abs(x)) AS scaled"
            )
            bounds_df = values_df.groupBy(*keys).agg(
                *aliased_columns(low="min(scaled)", high="max(scaled)")
            )
            cell_expr = f"rint(try_divide(scaled - low, high - low) * {QUANTILE_CELLS})"
            by_cell = values_df.join(broadcast(bounds_df), keys).groupBy(
                *keys, *aliased_columns(cell=cell_expr)
            )
            histograms = (
                by_cell.agg(*aliased_columns(n="count(*)", edge="max(x)"))
                .toArrow()
                .sort_by("edge")
            )

            edges = np.full(
                (self.n_subsets, len(self.features), N_QUANTILE_BINS), np.inf
            )
            for key, histogram in histograms.to_pandas().groupby(keys):
                cum_counts = histogram["n"].to_numpy().cumsum()
                ranks = np.arange(1, N_QUANTILE_BINS) / N_QUANTILE_BINS * cum_counts[-1]
                quantiles = np.unique(
                    histogram["edge"].to_numpy()[cum_counts.searchsorted(ranks)]
                )
                edges[key][: len(quantiles)] = quantiles
            return edges

        return self.shared.once("quantile cuts", compute_bin_edges)

    def sample(self, size: int, seed: int) -> list[np.ndarray]:
        """Return the features of ``size`` random rows per subset, or all rows if it has fewer."""

        def collect_samples() -> list[np.ndarray]:
            thresholds = array(
                f"{random_key_threshold((2 * size + 100) / n)}L" for n in self.sizes
            )
            sampled_rows = (
                self.by_subset(
                    "features", f"{random_key('row_id', seed, 'landmark')} AS key"
                )
                .where(f"key <= {thresholds}[subset]")
                .collect()
            )
            sampled_rows.sort(key=lambda row: row.key)
            return [
                np.array(
                    [row.features for row in sampled_rows if row.subset == subset][
                        :size
                    ]
                )
                for subset in range(self.n_subsets)
            ]

        return self.shared.once(f"sample of {size} with seed {seed}", collect_samples)

    def sum_blocks(
        self, term_func: BlockTerm, shape: Sequence[int], packed: bool = True
    ) -> np.ndarray:
        """Sum ``term_func(subset, block)`` over each subset's blocks in a single pass.

        Single-pass learners that do not need a random row order can skip the ``packed`` copy.
        """

        def compute_terms(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
            return (
                (subset, term_func(subset, block))
                for subset, block in iter_subset_blocks(batch)
            )

        sum_func = (
            self.shuffled.sum if packed else partial(sum_batches, self.rows.mapInArrow)
        )
        return sum_func(compute_terms, (self.n_subsets, *shape))

    def _class_counts(self) -> np.ndarray:
        """Count rows per subset and label, reusing the cached moments if available."""
        if "variances" in self.shared:
            per_subset = enumerate(self.moments_by_label())
            counts = {
                (s, y): moments.n
                for s, by_label in per_subset
                for y, moments in by_label.items()
            }
        else:
            all_finite = all_of(
                is_finite(f"features[{i}]") for i in range(len(self.features))
            )
            count_cols = aliased_columns(
                n="count(*)", n_complete=f"count_if({all_finite})"
            )
            groups = self.by_subset("label", "features").groupBy("subset", "label")
            rows = groups.agg(*count_cols).collect()
            self._check(
                {(row.subset, row.label): row.n == row.n_complete for row in rows}
            )
            counts = {(row.subset, row.label): row.n for row in rows}
        return np.array(
            [[counts.get((s, y), 0) for y in (0, 1)] for s in range(self.n_subsets)]
        )

    def _check(self, finite_by_group: Mapping[tuple[int, int], bool]) -> None:
        """Validate that every subset is non-empty and has 0/1 labels and finite features."""
        if any(label not in (0, 1) for _, label in finite_by_group):
            raise ValueError("labels must be 0 or 1")
        if not all(finite_by_group.values()):
            raise ValueError("features must be finite")
        if len({subset for subset, _ in finite_by_group}) < self.n_subsets:
            raise ValueError("there are no training rows")


def iter_subset_blocks(
    batch: pa.RecordBatch, subsets: Container[int] | None = None
) -> Iterator[tuple[int, TrainingBlock]]:
    """Yield ``(subset, block)`` for each subset in a batch, optionally limited to ``subsets``."""
    row_id = batch["row_id"].to_numpy()
    y = batch["label"].to_numpy()
    x = to_matrix(batch["features"])
    for subset, is_member in enumerate(to_matrix(batch["in_subset"]).T):
        if (subsets is None or subset in subsets) and is_member.any():
            yield subset, TrainingBlock(row_id[is_member], x[is_member], y[is_member])


def _regroup_by_batch_number(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Regroup rows sorted by ``batch_no`` into one Arrow batch per batch number."""
    return (rows for _, rows in group_sorted_batches(batches, "batch_no"))
