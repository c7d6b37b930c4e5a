"""Near-duplicate vector detection using an epsilon grid order join (Boehm et al., 2001).

Unit vectors with a cosine similarity of at least t lie within epsilon = sqrt(2 - 2 t) of each
other, and so do their projections onto the leading principal axes. Vectors are sorted by their cell
in an epsilon-wide grid on those axes. Ranges of the sorted sequence are then joined recursively,
and a pair of ranges is pruned if their projections are provably too far apart, so there are no
false negatives. Pruning efficiency depends on the data: if vectors are spread evenly over many
dimensions, most pairs within a group still have to be compared.
"""

import math
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    concat,
    expr,
    lit,
    monotonically_increasing_id,
)

from fraudsift.functions.arrow import flatten_values
from fraudsift.functions.sql import is_finite, aliased_columns
from fraudsift.llm.batches import sum_arrays
from fraudsift.llm.tiles import SimilaritySpace, join_representatives, link_items
from fraudsift.runtime import checkpoint_as_parquet

MIN_COSINE = 0.93
GRID_AXES = 16
TILE_VALUES = 2**18

# PCA uses at most this many dimensions, which bounds the size of the covariance matrix. Any
# orthonormal axes produce the same links.
MAX_AXIS_LENGTH = 1024

# Well above the rounding error of a dot product of unit vectors.
_ROUNDING_TOLERANCE = 1e-10


@dataclass(frozen=True)
class EpsilonGrid(SimilaritySpace):
    """Similarity space that indexes vectors by group and by centred projection onto ``axes``."""

    min_cosine: float
    centre: np.ndarray
    axes: np.ndarray
    tile_rows: int
    leaf_rows: int = 256

    @property
    def epsilon(self) -> float:
        return math.sqrt(2 - 2 * self.min_cosine + _ROUNDING_TOLERANCE)

    def locate(self, items: pa.RecordBatch) -> np.ndarray:
        groups = items["group"].dictionary_encode()
        hashes = np.array(
            [zlib.crc32(name.encode()) for name in groups.dictionary.to_pylist()]
        )
        # Space groups further apart on the first coordinate than any two unit vectors can be.
        group_coords = 4.0 * hashes[groups.indices.to_numpy()]
        unit_vectors = _pad_or_truncate(
            _l2_normalise(_pad_and_scale(items["vector"])), len(self.centre)
        )
        return np.column_stack([group_coords, (unit_vectors - self.centre) @ self.axes])

    def sort_keys(self, points: np.ndarray) -> np.ndarray:
        cells = (np.floor(points[:, 1:] / self.epsilon) + 2**15).clip(0, 2**16 - 1)
        key_parts = points[:, :1].astype(">u8", order="C"), cells.astype(
            ">u2", order="C"
        )
        return np.hstack([part.view(np.uint8) for part in key_parts])

    def may_link(self, gaps: np.ndarray) -> np.ndarray:
        return np.square(gaps).sum(axis=-1) <= self.epsilon**2

    def matcher(self, items: pa.RecordBatch) -> Callable[[slice, slice], np.ndarray]:
        vectors = _pad_and_scale(items["vector"])
        unit_vectors = _l2_normalise(vectors)
        groups = items["group"].dictionary_encode().indices.to_numpy()
        # A float32 prefilter rejects most pairs; its threshold allows for twice the worst-case
        # rounding error.
        unit_f32 = unit_vectors.astype(np.float32)
        threshold = self.min_cosine - (unit_vectors.shape[1] + 2) * 2.0**-23

        def verify_candidates(rows: np.ndarray, right: slice) -> np.ndarray:
            cosines = unit_vectors[rows] @ unit_vectors[right].T
            links = (cosines >= self.min_cosine - _ROUNDING_TOLERANCE) & (
                groups[rows, None] == groups[right]
            )
            for i, j in np.argwhere(
                links & (cosines < self.min_cosine + _ROUNDING_TOLERANCE)
            ):
                links[i, j] = (
                    _cosine_similarity(vectors[rows[i]], vectors[right][j])
                    >= self.min_cosine
                )
            return links

        def find_links(left: slice, right: slice) -> np.ndarray:
            links = unit_f32[left] @ unit_f32[right].T >= threshold
            if links.any():
                [candidates] = links.any(axis=1).nonzero()
                links[candidates] = verify_candidates(left.start + candidates, right)
            return links

        return find_links


def embedding_components(
    vectors: DataFrame,
    min_cosine: float = MIN_COSINE,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    group_col: str | None = None,
    grid_axes: int = GRID_AXES,
    tile_values: int = TILE_VALUES,
) -> DataFrame:
    """Cluster near-duplicate vectors into connected components.

    Returns one row per vector, with ``vec_id``, ``n_links``, ``component_id`` and ``kept``.

    Two vectors are linked if they have the same dimension, the same value in ``group_col`` (if
    given), and a double-precision cosine similarity of at least ``min_cosine``. ``n_links`` counts
    direct links. ``component_id`` is the smallest integer id in the component, and ``kept`` flags
    the row with that id. Exact duplicates are collapsed first. Each tile holds about
    ``tile_values`` values, regardless of the size of a group or near-duplicate cluster.

    Rows with a null group or id, or whose vector is null, empty, zero, or has a null or non-finite
    element, get no links and are kept. Duplicate rows are linked to each other, and rows with the
    same id belong to the same component. Other columns are ignored, and empty input returns no
    rows.
    """
    if not -1 <= min_cosine <= 1 or grid_axes < 1:
        raise ValueError("min_cosine must be -1 to 1, and grid_axes positive")
    group_key = col(group_col).cast("string") if group_col else lit("")
    rows = vectors.select(
        col(id_col).cast("long").alias("vec_id"),
        concat(array_size(vector_col).cast("string"), lit(":"), group_key).alias(
            "group"
        ),
        col(vector_col).alias("vector"),
    )
    is_valid = expr(
        "(vec_id IS NOT NULL AND `group` IS NOT NULL AND exists(vector, x -> x != 0)"
        f" AND forall(vector, x -> {is_finite('x')})) IS TRUE"
    )
    valid_rows = rows.filter(is_valid)
    items = valid_rows.groupBy("group", "vector").agg(
        *aliased_columns(node="min(vec_id)", copies="count(*)")
    )
    items = checkpoint_as_parquet(
        items.withColumn("item", monotonically_increasing_id())
    )

    max_dim = items.agg(F.max(array_size("vector"))).first()[0] or 1
    centre, axes = _principal_axes(items, min(max_dim, MAX_AXIS_LENGTH), grid_axes)
    grid = EpsilonGrid(min_cosine, centre, axes, max(1, tile_values // max_dim))
    members = join_representatives(
        valid_rows, link_items(items, grid), ["group", "vector"]
    )
    clustered = members.selectExpr(
        "vec_id", "n_links + copies - 1 AS n_links", "component_id"
    )
    singletons = rows.filter(~is_valid).selectExpr(
        "vec_id", "0L AS n_links", "vec_id AS component_id"
    )
    return clustered.unionByName(singletons).selectExpr(
        "*", "vec_id <=> component_id AS kept"
    )


def _principal_axes(
    items: DataFrame, dim: int, n_axes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the mean and top principal axes of the deduplicated, L2-normalised vectors."""

    def compute_gram_matrix(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        unit_vectors = _pad_or_truncate(
            _l2_normalise(_pad_and_scale(batch["vector"])), dim
        )
        augmented = np.column_stack([np.ones(len(unit_vectors)), unit_vectors])
        yield augmented.T @ augmented

    sums = sum_arrays(items.select("vector"), compute_gram_matrix, (dim + 1, dim + 1))
    moments = sums / max(sums[0, 0], 1)
    centre = moments[0, 1:]
    _, eigenvectors = np.linalg.eigh(moments[1:, 1:] - np.outer(centre, centre))
    return centre, eigenvectors[:, ::-1][:, :n_axes].copy()


def _pad_and_scale(vectors: pa.Array) -> np.ndarray:
    """Zero-pad the vectors and scale each by a power of two so that squaring cannot overflow."""
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max()))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = flatten_values(vectors)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _l2_normalise(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _pad_or_truncate(matrix: np.ndarray, dim: int) -> np.ndarray:
    return np.pad(matrix[:, :dim], [(0, 0), (0, max(0, dim - matrix.shape[1]))])


def _cosine_similarity(left: np.ndarray, right: np.ndarray) -> float:
    """Compute the cosine similarity of a borderline pair deterministically.

    Unlike a matrix product, this rounds the same way in every tile.
    """
    return math.fsum(left * right) / math.sqrt(math.fsum(left**2) * math.fsum(right**2))
