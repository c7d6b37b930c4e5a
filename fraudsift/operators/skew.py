"""Salted joins and cogroups that keep task sizes bounded under key skew."""

import math
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast
from pyspark.sql.types import StructType

from fraudsift.runtime import checkpoint_as_parquet, create_local_df

MAX_SLICE_ROWS = 100_000
MAX_BROADCAST_KEYS = 10_000_000
SAMPLES_PER_SLICE = 200


def find_hot_keys(rows: DataFrame, key: str) -> DataFrame | None:
    """Return the bigint keys with more than about ``MAX_SLICE_ROWS`` rows, or None if none exist.

    ``n_slices`` is each key's number of salt buckets. It only affects task balance, so it is
    estimated from a sample. The result is never truncated, and has a broadcast hint if it is small
    enough.
    """
    fraction = min(1.0, SAMPLES_PER_SLICE / MAX_SLICE_ROWS)
    counts_df = rows.select(key).sample(fraction, seed=0).groupBy(key).count()
    slices_df = counts_df.selectExpr(
        key, f"int(ceil(count / {fraction * MAX_SLICE_ROWS})) AS n_slices"
    )
    hot_keys_df = checkpoint_as_parquet(slices_df.filter("n_slices > 1"))
    n_keys = hot_keys_df.count()
    if not n_keys:
        return None
    return broadcast(hot_keys_df) if n_keys <= MAX_BROADCAST_KEYS else hot_keys_df


def salted_join(rows: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Inner join on a bigint key that is unique in ``lookup_df``, salting hot keys in ``rows``."""
    hot_keys_df = find_hot_keys(rows, key)
    if hot_keys_df is None:
        return rows.join(lookup_df, key)
    # Salt by partition id: it is stable across task retries and spreads even exact duplicates.
    salted_df = (
        rows.selectExpr("*", "spark_partition_id() AS ticket")
        .join(hot_keys_df, key, "left")
        .selectExpr(*rows.columns, "ticket % coalesce(n_slices, 1) AS slice")
    )
    replicated_df = lookup_df.join(hot_keys_df, key, "left").selectExpr(
        *lookup_df.columns, "explode(sequence(0, coalesce(n_slices, 1) - 1)) AS slice"
    )
    return salted_df.join(replicated_df, [key, "slice"]).drop("slice")


def salted_cogroup(
    rows: DataFrame,
    lookup_df: DataFrame,
    key: str,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: StructType | str,
    max_slice_rows: int | None = None,
) -> DataFrame:
    """Apply ``func`` to each single-key slice of ``rows`` and that key's ``lookup_df`` rows.

    ``key`` is a bigint that identifies a model shard, and each shard must fit in a task. The rows
    of a hot key are salted into slices, and its shard is replicated to every slice. Each slice
    runs as a separate task. ``rows`` is scanned twice, and must derive from a checkpoint without a
    shuffle.
    """
    slice_ranges, n_tasks = [], 0
    for key_value, n_rows in sorted(rows.groupBy(key).count().collect()):
        slice_ranges.append(
            (key_value, n_tasks, math.ceil(n_rows / (max_slice_rows or MAX_SLICE_ROWS)))
        )
        n_tasks += slice_ranges[-1][2]
    slices_df = create_local_df(
        rows.sparkSession, slice_ranges, f"{key} bigint, first_slice int, n_slices int"
    )
    if len(slice_ranges) <= MAX_BROADCAST_KEYS:
        slices_df = broadcast(slices_df)

    # Row positions in a checkpoint are stable, so a retried task assigns the same salts.
    salted_df = (
        rows.selectExpr("*", "xxhash64(monotonically_increasing_id()) AS ticket")
        .join(slices_df, key)
        .selectExpr(*rows.columns, "first_slice + int(pmod(ticket, n_slices)) AS slice")
    )
    replicated_df = lookup_df.join(slices_df, key).selectExpr(
        *lookup_df.columns,
        "explode(sequence(first_slice, first_slice + n_slices - 1)) AS slice",
    )

    def apply_to_slice(slice_table: pa.Table, lookup_table: pa.Table) -> pa.Table:
        if slice_table.num_rows == 0 or lookup_table.num_rows == 0:
            return pa.table({})
        return func(
            slice_table.drop_columns("slice"), lookup_table.drop_columns("slice")
        )

    left, right = (
        df.repartitionById(max(n_tasks, 1), "slice").groupBy("slice")
        for df in (salted_df, replicated_df)
    )
    return left.cogroup(right).applyInArrow(apply_to_slice, schema)
