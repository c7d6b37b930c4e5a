"""Helpers for running NumPy and Arrow code over a column in size-bounded slices."""

import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BinaryType, StructType

SLICE_BYTES = 4 * 2**20
SLICE_ROWS = 10_000

T = TypeVar("T")


def spare_name(purpose: str) -> str:
    """Generate a unique temporary column name to avoid collisions with the caller's columns."""
    return f"{purpose}_{uuid.uuid4().int % 10**12}"


def get_data_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a string or binary array and its ``n + 1`` offsets."""
    _, offset_buffer, data_buffer = values.buffers()
    is_large = pa.types.is_large_string(values.type) or pa.types.is_large_binary(
        values.type
    )
    dtype = np.dtype(np.int64 if is_large else np.int32)
    offsets = np.frombuffer(
        offset_buffer, dtype, len(values) + 1, values.offset * dtype.itemsize
    )
    data = np.frombuffer(data_buffer or b"", np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def array_from_buffer(
    data: np.ndarray, offsets: np.ndarray, data_type: pa.DataType | None = None
) -> pa.Array:
    """Build a binary or string array by splitting ``data`` at the offsets, without copying it."""
    byte_offsets = (np.asarray(offsets) * data.itemsize).astype(np.int32)
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(data_type or pa.binary(), len(offsets) - 1, buffers)


def iter_slices(
    values: pa.Array, max_bytes: int = SLICE_BYTES, max_rows: int = SLICE_ROWS
) -> Iterator[pa.Array]:
    """Yield consecutive slices of whole values. A value over ``max_bytes`` gets its own slice."""
    offsets = get_data_and_offsets(values)[1].astype(np.int64)
    start = 0
    while start < len(values):
        stop_by_bytes = (
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1
        )
        stop = min(max(stop_by_bytes, start + 1), start + max_rows)
        yield values[start:stop]
        start = stop


def with_computed_columns(
    df: DataFrame,
    input_col: str,
    compute: Callable[[pa.Array], Sequence[Sequence]],
    ddl: str,
    max_bytes: int = SLICE_BYTES,
    max_rows: int = SLICE_ROWS,
) -> DataFrame:
    """Add the columns in ``ddl`` by applying ``compute`` to slices of a string or binary column.

    Only ``input_col`` is serialised to Python. Nulls are passed as empty values, and malformed
    UTF-8 as U+FFFD. Existing columns with the same names as the new ones are overwritten.
    """
    schema = StructType.fromDDL(ddl)
    fields = list(to_arrow_schema(schema))

    def apply_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for values in iter_slices(batch, max_bytes, max_rows):
                columns = compute(values.fill_null("") if values.null_count else values)
                arrays = [
                    pa.array(c, field.type)
                    for c, field in zip(columns, fields, strict=True)
                ]
                yield pa.StructArray.from_arrays(arrays, fields=fields)

    is_binary = isinstance(df.select(input_col).schema[0].dataType, BinaryType)
    udf_arg = (
        col(input_col) if is_binary else make_valid_utf8(col(input_col).cast("string"))
    )
    # Mark as nondeterministic so filter pushdown does not duplicate the expensive UDF call.
    compute_udf = arrow_udf(apply_batches, schema).asNondeterministic()
    struct_col = spare_name("computed")
    output_cols = {name: col(struct_col)[name] for name in schema.names}
    return (
        df.withColumn(struct_col, compute_udf(udf_arg))
        .withColumns(output_cols)
        .drop(struct_col)
    )


def sum_arrays(
    df: DataFrame,
    map_batch: Callable[[pa.RecordBatch], Iterable[np.ndarray]],
    shape: Sequence[int],
) -> np.ndarray:
    """Sum all fixed-shape arrays that ``map_batch`` yields for the batches of ``df``.

    Each task computes a partial sum. These are aggregated per cell in a shuffle, so only one array
    is collected to the driver.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_sum = np.zeros(shape)
        for batch in batches:
            for term in map_batch(batch):
                partial_sum += term
        cells = np.flatnonzero(partial_sum)
        yield pa.record_batch({"cell": cells, "value": partial_sum.ravel()[cells]})

    partial_sums_df = df.mapInArrow(sum_partition, "cell long, value double")
    sums = partial_sums_df.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    total = np.zeros(shape)
    total.flat[sums["cell"].to_numpy()] = sums["value"].to_numpy()
    return total


def broadcast_factory(spark: SparkSession, factory: Callable[[], T]) -> Callable[[], T]:
    """Broadcast a factory of bounded size and return a getter for the object it builds.

    Each Python worker builds the object once and reuses it, including its caches, across tasks.
    """
    broadcast = spark.sparkContext.broadcast({"recipe": cloudpickle.dumps(factory)})

    def get_or_create() -> T:
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = cloudpickle.loads(cache["recipe"])()
        return cache["built"]

    return get_or_create
