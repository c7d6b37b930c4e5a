"""An exact similarity self-join over sorted tiles, used for both texts and vectors.

Items are sorted so that similar ones are close together, then split into tiles of bounded size,
regardless of sort key skew. Every interval of the sorted sequence has a bounding box. The join
starts with the full sequence paired with itself and splits intervals recursively, pruning pairs
whose bounding boxes rule out a match. Pruning uses a few DataFrame joins down to the tile level and
continues inside tasks below that. The edge list is never materialised: each tile pair emits one row
per matched item, with its match count and the smallest node it is connected to.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, monotonically_increasing_id
from pyspark.sql.types import BinaryType, StructField, StructType

from fraudsift.functions.arrow import to_matrix
from fraudsift.functions.sql import aliased_columns
from fraudsift.llm.batches import array_from_buffer
from fraudsift.llm.components import UnionFind, connected_components
from fraudsift.runtime import checkpoint_as_parquet

FAN_OUT = 256

# An item is a hot key if its row count exceeds both MIN_HOT_COPIES and total rows / MAX_HOT_ITEMS.
# The second threshold caps the number of hot keys.
MIN_HOT_COPIES = 100
MAX_HOT_ITEMS = 10_000

# monotonically_increasing_id() stores the partition id above this many low-order bits.
_PARTITION_SHIFT = 33


class SimilaritySpace(ABC):
    """Interface that defines how the similarity join sorts, prunes and compares a type of item."""

    tile_rows: int
    leaf_rows: int

    @abstractmethod
    def locate(self, items: pa.RecordBatch) -> np.ndarray:
        """Return one row of coordinates per item."""

    @abstractmethod
    def sort_keys(self, points: np.ndarray) -> np.ndarray:
        """Return a binary sort key, as a row of bytes, for each row of coordinates."""

    @abstractmethod
    def may_link(self, gaps: np.ndarray) -> np.ndarray:
        """Return False where the per-coordinate distances (last axis) rule out a match."""

    @abstractmethod
    def matcher(self, items: pa.RecordBatch) -> Callable[[slice, slice], np.ndarray]:
        """Return a function that computes the exact match matrix between two slices of the items."""


def link_items(
    items_df: DataFrame, space: SimilaritySpace, fan_out: int = FAN_OUT
) -> DataFrame:
    """Add ``n_links`` (the total ``copies`` of all directly matched items) and ``component_id``.

    ``items_df`` must be materialised and contain the columns that ``space`` needs, plus three
    bigints: a unique ``item``, the number of ``copies`` it represents, and a ``node``. Each
    connected component is identified by its smallest node.
    """
    tiles_df, tile_id_bound = _build_sorted_tiles(items_df, space)
    pairs_df = _find_candidate_tile_pairs(
        tiles_df.drop("members"), tile_id_bound, space, fan_out
    )
    pairs_df = pairs_df.repartition(
        items_df.sparkSession.sparkContext.defaultParallelism
    )

    def compare_tile_pairs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for pair in (pair for batch in batches for pair in batch.to_struct_array()):
            sides = ["left"] if pair["left"] == pair["right"] else ["left", "right"]
            buffers = (pair[f"{side}_members"].as_buffer() for side in sides)
            yield _link_tiles(
                [pa.ipc.open_stream(buf).read_next_batch() for buf in buffers], space
            )

    matches_df = _join_pair_sides(pairs_df, tiles_df, "members")
    matches_df = checkpoint_as_parquet(
        matches_df.mapInArrow(
            compare_tile_pairs, "item long, node long, parent long, n long"
        )
    )
    counts_df = matches_df.groupBy("item").agg(*aliased_columns(n="sum(n)"))
    roots_df = connected_components(
        matches_df.filter("parent < node").select("node", "parent")
    )
    joined_df = items_df.join(counts_df, "item", "left").join(roots_df, "node", "left")
    return joined_df.select(
        *items_df.columns,
        *aliased_columns(n_links="coalesce(n, 0)", component_id="coalesce(root, node)"),
    )


def join_representatives(
    df: DataFrame, items_df: DataFrame, join_keys: list[str]
) -> DataFrame:
    """Join each row to its representative item.

    Hot keys are broadcast to avoid shuffling the rows of very large duplicate groups.
    """
    items_df = checkpoint_as_parquet(items_df)
    n_rows = items_df.agg(F.sum("copies")).first()[0] or 0
    hot_items_df = broadcast(
        items_df.filter(col("copies") > max(MIN_HOT_COPIES, n_rows // MAX_HOT_ITEMS))
    )
    non_skewed_df = df.join(hot_items_df, join_keys, "left_anti").join(
        items_df, join_keys
    )
    return non_skewed_df.unionByName(df.join(hot_items_df, join_keys))


def _build_sorted_tiles(
    items_df: DataFrame, space: SimilaritySpace
) -> tuple[DataFrame, int]:
    """Sort items into tiles, and return the tiles and an exclusive upper bound on their ids.

    Each tile has an id in sort order (``number``), a bounding box and its serialised ``members``.
    """

    def add_sort_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = space.sort_keys(space.locate(batch))
            offsets = np.arange(len(keys) + 1) * keys.shape[1]
            yield batch.append_column(
                "sort_key", array_from_buffer(keys.ravel(), offsets)
            )

    def split_into_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for members in _rebatch(batches, space.tile_rows):
            points = space.locate(members).astype(float)
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, members.schema) as writer:
                writer.write_batch(members)
            bounding_box = {"low": [points.min(axis=0)], "high": [points.max(axis=0)]}
            yield pa.record_batch(
                bounding_box | {"members": [sink.getvalue().to_pybytes()]}
            )

    keyed_df = items_df.mapInArrow(
        add_sort_keys,
        StructType([*items_df.schema, StructField("sort_key", BinaryType())]),
    )
    sorted_df = keyed_df.orderBy("sort_key", "item").drop("sort_key")
    tiles_df = sorted_df.mapInArrow(
        split_into_tiles, "low array<double>, high array<double>, members binary"
    )
    tiles_df = checkpoint_as_parquet(
        tiles_df.withColumn("place", monotonically_increasing_id())
    )

    partition_id = f"shiftright(place, {_PARTITION_SHIFT})"
    row_offset = f"place % {2**_PARTITION_SHIFT}"
    max_partition_id, max_row_offset = tiles_df.selectExpr(
        f"max({partition_id})", f"max({row_offset})"
    ).first()
    n_partitions = (max_partition_id or 0) + 1
    stride = (max_row_offset or 0) + 1
    numbered_df = tiles_df.selectExpr(
        f"{partition_id} * {stride} + {row_offset} AS number", "* EXCEPT (place)"
    )
    return numbered_df, n_partitions * stride


def _rebatch(
    batches: Iterator[pa.RecordBatch], batch_size: int
) -> Iterator[pa.RecordBatch]:
    remainder = []
    for batch in batches:
        combined = pa.concat_batches([*remainder, batch])
        n_full_rows = len(combined) // batch_size * batch_size
        yield from (
            combined[start : start + batch_size]
            for start in range(0, n_full_rows, batch_size)
        )
        remainder = [combined[n_full_rows:]] if n_full_rows < len(combined) else []
    yield from remainder


def _find_candidate_tile_pairs(
    boxes_df: DataFrame, id_bound: int, space: SimilaritySpace, fan_out: int
) -> DataFrame:
    """Find box pairs ``left <= right`` that may contain a match, recursively pruning by parent box."""
    parents_df = boxes_df.groupBy(expr(f"number DIV {fan_out} AS number")).agg(
        *aliased_columns(children="collect_list(struct(number, low, high))")
    )
    if id_bound <= fan_out:
        parent_pairs_df = parents_df.selectExpr(
            "children AS left_children", "children AS right_children"
        )
    else:
        bound_template = "aggregate(children.{0}, children[0].{0}, (a, b) -> zip_with(a, b, (x, y) -> {1}))"
        low = bound_template.format("low", "least(x, y)")
        high = bound_template.format("high", "greatest(x, y)")
        parent_boxes_df = parents_df.select(
            "number", *aliased_columns(low=low, high=high)
        )
        candidates_df = _find_candidate_tile_pairs(
            parent_boxes_df, -(-id_bound // fan_out), space, fan_out
        )
        parent_pairs_df = _join_pair_sides(candidates_df, parents_df, "children")

    def find_candidate_child_pairs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for pair in (pair for batch in batches for pair in batch.to_struct_array()):
            left_ids, left_low, left_high = pair["left_children"].values.flatten()
            right_ids, right_low, right_high = pair["right_children"].values.flatten()
            left_ids = left_ids.to_numpy()
            right_ids = right_ids.to_numpy()
            gaps = _bounding_box_gaps(
                (to_matrix(left_low)[:, None], to_matrix(left_high)[:, None]),
                (to_matrix(right_low), to_matrix(right_high)),
            )
            rows, columns = np.nonzero(
                space.may_link(gaps) & (left_ids[:, None] <= right_ids)
            )
            yield pa.record_batch({"left": left_ids[rows], "right": right_ids[columns]})

    return parent_pairs_df.mapInArrow(
        find_candidate_child_pairs, "left long, right long"
    )


def _join_pair_sides(
    pairs_df: DataFrame, lookup_df: DataFrame, value_col: str
) -> DataFrame:
    for side in ("left", "right"):
        side_df = lookup_df.select(
            *aliased_columns(**{side: "number", f"{side}_{value_col}": value_col})
        )
        pairs_df = pairs_df.join(side_df, side)
    return pairs_df


def _bounding_box_gaps(
    first: tuple[np.ndarray, ...], second: tuple[np.ndarray, ...]
) -> np.ndarray:
    """Return the per-coordinate distance between two bounding boxes, each given as (low, high)."""
    return np.maximum(np.maximum(first[0] - second[1], second[0] - first[1]), 0)


class Interval:
    """A contiguous range of sorted points and its bounding box."""

    def __init__(self, points: np.ndarray, start: int, stop: int):
        self._points = points
        self.rows = slice(start, stop)
        self.size = stop - start
        self.box = points[self.rows].min(axis=0), points[self.rows].max(axis=0)

    @cached_property
    def halves(self) -> tuple["Interval", "Interval"]:
        start = self.rows.start
        middle = self.rows.start + self.size // 2
        stop = self.rows.stop
        return Interval(self._points, start, middle), Interval(
            self._points, middle, stop
        )


def iter_candidate_leaf_pairs(
    first: Interval, second: Interval, space: SimilaritySpace
) -> Iterator[tuple[slice, slice]]:
    """Yield the pairs of leaf slices, one from each interval, that cannot be pruned."""
    if not space.may_link(_bounding_box_gaps(first.box, second.box)):
        return
    if max(first.size, second.size) <= space.leaf_rows:
        yield first.rows, second.rows
    elif first is second:
        low, high = first.halves
        for pair in ((low, low), (low, high), (high, high)):
            yield from iter_candidate_leaf_pairs(*pair, space)
    else:
        longer, shorter = (
            (first, second) if first.size >= second.size else (second, first)
        )
        for half in longer.halves:
            yield from iter_candidate_leaf_pairs(half, shorter, space)


def _link_tiles(tiles: list[pa.RecordBatch], space: SimilaritySpace) -> pa.RecordBatch:
    """Aggregate the matches between two tiles, or within one tile, into one row per matched item."""
    items = pa.concat_batches(tiles)
    points = space.locate(items)
    compute_matches = space.matcher(items)
    first = Interval(points, 0, len(tiles[0]))
    second = Interval(points, first.size, len(items)) if len(tiles) > 1 else first

    nodes = items["node"].to_numpy()
    copies = items["copies"].to_numpy()
    match_counts = np.zeros(len(items), np.int64)
    union_find = UnionFind(len(items))
    for left, right in iter_candidate_leaf_pairs(first, second, space):
        matches = compute_matches(left, right)
        if matches.any():
            rows, columns = np.nonzero(
                np.triu(matches, 1) if left == right else matches
            )
            rows = rows + left.start
            columns = columns + right.start
            np.add.at(match_counts, rows, copies[columns])
            np.add.at(match_counts, columns, copies[rows])
            union_find.unite(rows, columns)

    [matched_indices] = match_counts.nonzero()
    roots = union_find.roots(matched_indices)
    min_nodes = nodes.copy()
    np.minimum.at(min_nodes, roots, nodes[matched_indices])
    return pa.record_batch(
        {
            "item": items["item"].take(matched_indices),
            "node": nodes[matched_indices],
            "parent": min_nodes[roots],
            "n": match_counts[matched_indices],
        }
    )
