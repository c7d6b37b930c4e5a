"""Cache rows as serialized Arrow batches for repeated passes with NumPy."""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, StructField, StructType

from fraudsift.functions.sql import aliased_columns
from fraudsift.models.costs import track_task_cpu_time
from fraudsift.runtime import checkpoint

# Above this many values across all partitions, partial sums are shuffled instead of collected.
MAX_COLLECTED_VALUES = 4_000_000

_PACKED_SCHEMA = StructType([StructField("bytes", BinaryType())])

BatchFunction = Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]

# Maps a batch to (index, term) pairs; each term is added at that index of an array's first axis.
BatchTerms = Callable[[pa.RecordBatch], Iterable[tuple[int, np.ndarray]]]


class PackedRows:
    """A checkpointed and cached table with one record per Arrow batch of the input rows.

    Converting a Spark row to Arrow costs more than most learners spend processing it, so the
    conversion runs once instead of in every pass. Each pass also sees identical batches, even after
    an executor is lost. ``prepare`` can transform the batches before they are stored.
    """

    def __init__(self, rows: DataFrame, prepare: BatchFunction = iter):
        def serialize_batches(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in prepare(batches):
                sink = pa.BufferOutputStream()
                with pa.ipc.new_stream(sink, batch.schema) as writer:
                    writer.write_batch(batch)
                yield pa.record_batch({"bytes": [sink.getvalue().to_pybytes()]})

        packed_df = checkpoint(rows.mapInArrow(serialize_batches, _PACKED_SCHEMA))
        self._n_partitions = packed_df.rdd.getNumPartitions()
        self._stored = packed_df.persist()

    def release(self) -> None:
        """Unpersist the cached batches."""
        self._stored.unpersist()

    def map(self, func: BatchFunction, schema: StructType | str) -> DataFrame:
        """Apply ``func`` to the deserialized batches with ``mapInArrow``."""
        return self._stored.mapInArrow(self._on_records(func), schema)

    def repack(self, func: BatchFunction) -> "PackedRows":
        """Apply ``func`` to the batches and return its output as a new ``PackedRows``."""
        return PackedRows(self._stored, self._on_records(func))

    def sum(self, terms: BatchTerms, shape: Sequence[int]) -> np.ndarray:
        """Sum like :func:`sum_batches`, skipping the shuffle if the partial sums are small."""
        if self._n_partitions * math.prod(shape) > MAX_COLLECTED_VALUES:
            return sum_batches(self.map, terms, shape)

        def sum_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            yield pa.record_batch(
                {"bytes": [_partial_sum(batches, terms, shape).tobytes()]}
            )

        partial_sums = self.map(sum_partition, _PACKED_SCHEMA).collect()
        return sum(np.frombuffer(row.bytes) for row in partial_sums).reshape(shape)

    def _on_records(self, func: BatchFunction) -> BatchFunction:
        return track_task_cpu_time(
            lambda records: func(_deserialize_batches(records)), self._n_partitions
        )


def sum_batches(
    map_in_arrow: Callable[[BatchFunction, str], DataFrame],
    terms: BatchTerms,
    shape: Sequence[int],
) -> np.ndarray:
    """Sum the terms of every batch in a table into an array of the given shape."""

    def sum_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = _partial_sum(batches, terms, shape)
        nonzero_idx = np.flatnonzero(total)
        yield pa.record_batch({"cell": nonzero_idx, "value": total[nonzero_idx]})

    partial_sums_df = map_in_arrow(sum_partition, "cell bigint, value double")
    sums = (
        partial_sums_df.groupBy("cell")
        .agg(*aliased_columns(value="sum(value)"))
        .toArrow()
    )
    result = np.zeros(math.prod(shape))
    result[sums["cell"].to_numpy()] = sums["value"].to_numpy()
    return result.reshape(shape)


def _partial_sum(
    batches: Iterable[pa.RecordBatch], terms: BatchTerms, shape: Sequence[int]
) -> np.ndarray:
    total = np.zeros(shape)
    for batch in batches:
        for index, term in terms(batch):
            total[index] += term
    return total.ravel()


def _deserialize_batches(
    packed_batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for packed_batch in packed_batches:
        for payload in packed_batch["bytes"]:
            yield from pa.ipc.open_stream(payload.as_buffer())
