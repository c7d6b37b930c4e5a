"""A keyed merge-on-read table whose upsert cost scales with batch size rather than table size."""

from collections import defaultdict
from collections.abc import Callable, Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from fraudsift.runtime import create_local_df, union_all
from fraudsift.sources.outputs import OutputFolder
from fraudsift.streaming.batches import MicroBatchDataset

# Blocks of 2 ** RANGE_BITS consecutive ids are assigned round-robin to N_RANGES ranges, which
# bounds the size of the manifest regardless of how the ids are distributed.
RANGE_BITS = 24
N_RANGES = 4096

# A range is compacted once its deltas exceed this fraction of its base rows or reach this many parts.
MAX_ADDED_SHARE = 0.25
MAX_PARTS = 32


class _Part(NamedTuple):
    folder: str
    n_rows: int


class KeyedTable:
    """A table partitioned by ranges of a bigint ``key``. ``merge_fn`` reduces each key to one row.

    A batch writes only its own rows, as a delta part in each range it touches. Ranges with several
    parts are merged on read, and each range is compacted independently once its deltas accumulate.
    Every batch finishes by writing a manifest of the current parts.
    """

    def __init__(
        self,
        output: OutputFolder,
        key: str,
        schema_ddl: str,
        merge_fn: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    ):
        self._output = output
        self._key = key
        self._merge = merge_fn
        self._schema = StructType.fromDDL(schema_ddl)
        self._range = (
            f"int(pmod(shiftright({key}, {RANGE_BITS}), {N_RANGES})) AS id_range"
        )
        self._lists = MicroBatchDataset(output, "part_lists", are_states=True)
        self.n_batches = max(self._lists.parts(), default=-1) + 1
        self._parts: dict[int, list[_Part]] = defaultdict(list)
        if self.n_batches:
            for id_range, _, *part_fields in sorted(
                output.read("part_lists").collect()
            ):
                self._parts[id_range].append(_Part(*part_fields))

    def add(self, batch_id: int, rows: DataFrame) -> None:
        """Upsert a batch with one row per key. Batch ids count up from 0, and replays are ignored."""
        if batch_id < self.n_batches:
            return
        for id_range, part in self._store(
            f"added/{MicroBatchDataset.part(batch_id)}", rows
        ):
            self._parts[id_range].append(part)
        if to_compact := [
            id_range
            for id_range, parts in self._parts.items()
            if _needs_compaction(*parts)
        ]:
            name = f"compacted/{MicroBatchDataset.part(batch_id)}"
            self._parts |= {
                id_range: [part]
                for id_range, part in self._store(name, self._ranges(to_compact))
            }

        manifest_rows = (
            (id_range, i, *part)
            for id_range, parts in self._parts.items()
            for i, part in enumerate(parts)
        )
        schema = "id_range int, age int, folder string, n_rows bigint"
        self._lists.add(
            batch_id,
            create_local_df(self._output.spark, manifest_rows, schema).coalesce(1),
        )
        self.n_batches = batch_id + 1

    def read(self) -> DataFrame:
        """Read the full table, with one row per key."""
        return self._ranges(self._parts)

    def read_around(self, rows: DataFrame) -> DataFrame:
        """Read only the ranges that contain the keys in ``rows``, with one row per key."""
        affected_ranges = (
            rows.selectExpr(self._range).distinct().collect() if self._parts else []
        )
        return self._ranges(row.id_range for row in affected_ranges)

    def _ranges(self, id_ranges: Iterable[int]) -> DataFrame:
        range_parts = [
            self._parts[id_range] for id_range in id_ranges if id_range in self._parts
        ]
        compacted_df = self._scan(parts[0] for parts in range_parts if len(parts) == 1)
        ranges_with_deltas = [parts for parts in range_parts if len(parts) > 1]
        if not ranges_with_deltas:
            return compacted_df
        # Merge only the keys that appear in a delta; all other rows pass through unchanged.
        base_df = self._scan(parts[0] for parts in ranges_with_deltas)
        delta_df = self._scan(
            part for parts in ranges_with_deltas for part in parts[1:]
        )
        keys_df = delta_df.select(self._key).distinct()
        merged_df = self._merge(
            delta_df.unionByName(base_df.join(keys_df, self._key, "left_semi"))
        )
        return union_all(
            [compacted_df, base_df.join(keys_df, self._key, "left_anti"), merged_df]
        )

    def _scan(self, parts: Iterable[_Part]) -> DataFrame:
        paths = (f"{self._output.path}/{part.folder}" for part in parts)
        return self._output.spark.read.schema(self._schema).parquet(*paths)

    def _store(self, name: str, rows: DataFrame) -> list[tuple[int, _Part]]:
        partitioned_df = rows.selectExpr(*self._schema.names, self._range).hint(
            "rebalance", "id_range"
        )
        counts_df = (
            self._output.write(name, partitioned_df, ["id_range"])
            .groupBy("id_range")
            .count()
        )
        version = self._output.location(name).rpartition("/")[2]
        return [
            (id_range, _Part(f"{name}/{version}/id_range={id_range}", n))
            for id_range, n in counts_df.collect()
        ]


def _needs_compaction(first: _Part, *deltas: _Part) -> bool:
    n_delta_rows = sum(part.n_rows for part in deltas)
    return len(deltas) >= MAX_PARTS or n_delta_rows > MAX_ADDED_SHARE * first.n_rows
