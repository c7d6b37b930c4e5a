"""Conversions between Arrow batches and NumPy, for logic that cannot be expressed in SQL."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, expr
from pyspark.sql.types import DoubleType

from fraudsift.functions.sql import vector


def flatten_values(list_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Flatten an array column into a one-dimensional NumPy array."""
    if isinstance(list_array, pa.ChunkedArray):
        list_array = list_array.combine_chunks()
    return list_array.flatten().to_numpy(zero_copy_only=False)


def to_matrix(list_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length arrays to a matrix."""
    return flatten_values(list_array).reshape(len(list_array), -1)


def from_matrix(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to a column with one array per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, pa.array(matrix.ravel()))


def group_sorted_batches(
    batches: Iterable[pa.RecordBatch], key_col: str
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Group batches sorted by an integer key, yielding each key and its rows' other columns."""

    def iter_runs() -> Iterator[tuple[int, pa.RecordBatch]]:
        for batch in batches:
            keys, starts = np.unique(batch[key_col].to_numpy(), return_index=True)
            rows = batch.drop_columns(key_col)
            yield from zip(
                keys.tolist(), (rows[a:b] for a, b in pairwise([*starts, len(rows)]))
            )

    for key, group in groupby(iter_runs(), key=lambda run: run[0]):
        yield key, pa.concat_batches([rows for _, rows in group])


def apply_matrix_udf(
    func: Callable[[np.ndarray], np.ndarray], columns: Sequence[str]
) -> Column:
    """Compute a double column from batches of numeric columns; null if any input is not finite."""

    def apply_batch(vectors: pa.Array) -> pa.Array:
        x = to_matrix(vectors)
        is_valid = np.isfinite(x).all(axis=1)
        values = func(np.where(is_valid[:, None], x, 0.0))
        return pa.array(values, pa.float64(), mask=~is_valid)

    # Mark as nondeterministic so filter pushdown does not duplicate the expensive UDF call.
    return arrow_udf(apply_batch, DoubleType()).asNondeterministic()(
        expr(vector(columns))
    )
