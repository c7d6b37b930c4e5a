"""Exact running totals over groups of any size.

A window ordered by value would sort each group in a single task. Instead, the values are
range-partitioned into buckets of similar size, and each (group, range) pair is its own window
partition. A few synthetic offset rows in each partition hold the counts of the group's other ranges.
"""

import math
from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame

from fraudsift.functions.sql import aliased_columns, partition_by, inline_records
from fraudsift.runtime import checkpoint_as_parquet

ROWS_PER_RANGE = 250_000
MAX_RANGES = 100_000
SAMPLES_PER_RANGE = 40

# Sort order within a window partition: earlier ranges, current range, next value, all later values.
_EARLIER, _OWN, _NEXT, _LATER = range(4)


def running_totals(
    rows: DataFrame,
    keys: Sequence[str],
    value: str,
    count_exprs: Mapping[str, str],
    descending: bool = False,
) -> DataFrame:
    """Return running counts per group and distinct ``value``, a column of finite doubles.

    ``count_exprs`` maps names to count aggregates. For each name ``n`` the result has ``n`` for the
    current value, ``running_n`` up to and including it, ``total_n`` for the group, and ``next_n``
    for the following value (null for the last). The input is scanned once; all later steps use the
    aggregated counts.
    """
    direction = "DESC" if descending else "ASC"
    counts_df = checkpoint_as_parquet(
        rows.groupBy(*keys, value).agg(*aliased_columns(**count_exprs))
    )
    counts_df = counts_df.selectExpr("*", f"{_OWN} AS row_kind")

    window_keys = list(keys)
    if boundaries := _sample_range_boundaries(counts_df, value):
        splits = [-math.inf, *boundaries, math.inf]
        bucketed_df = Bucketizer(
            splits=splits, inputCol=value, outputCol="bucket"
        ).transform(counts_df)
        ranged_df = bucketed_df.selectExpr(
            "* EXCEPT (bucket)", "int(bucket) AS value_range"
        )
        offsets_df = _build_offset_rows(
            ranged_df, keys, value, list(count_exprs), direction
        )
        combined_df = ranged_df.unionByName(offsets_df, allowMissingColumns=True)
        counts_df = combined_df.repartitionById(len(boundaries) + 1, "value_range")
        window_keys.append("value_range")

    window = f"{partition_by(window_keys)} ORDER BY row_kind, {value} {direction}"
    running_window = f"{window} ROWS UNBOUNDED PRECEDING"
    full_window = f"{window} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    totals_df = counts_df.selectExpr(
        "*",
        *(
            f"sum({name}) OVER ({running_window}) AS running_{name}"
            for name in count_exprs
        ),
        *(f"sum({name}) OVER ({full_window}) AS total_{name}" for name in count_exprs),
        *(f"lead({name}) OVER ({window}) AS next_{name}" for name in count_exprs),
    )
    return totals_df.filter(f"row_kind = {_OWN}").drop("row_kind", "value_range")


def _sample_range_boundaries(rows: DataFrame, value: str) -> list[float]:
    """Sample boundaries for ranges of similar size; they affect task balance but never results."""
    n_rows = rows.count()
    n_ranges = min(math.ceil(n_rows / ROWS_PER_RANGE), MAX_RANGES)
    if n_ranges < 2:
        return []
    fraction = min(1.0, n_ranges * SAMPLES_PER_RANGE / n_rows)
    sample = np.sort(
        rows.select(value).sample(fraction, seed=0).toArrow()[value].to_numpy()
    )
    stride = max(1, len(sample) // n_ranges)
    return np.unique(sample[stride::stride]).tolist()


def _build_offset_rows(
    ranged_df: DataFrame,
    keys: Sequence[str],
    value: str,
    count_cols: Sequence[str],
    direction: str,
) -> DataFrame:
    """Build three offset rows per (group, range) that aggregate the rest of the group."""
    first_agg = "max_by" if direction == "DESC" else "min_by"
    per_range_df = ranged_df.groupBy(*keys, "value_range").agg(
        *aliased_columns(**{f"sum_{name}": f"sum({name})" for name in count_cols}),
        *aliased_columns(
            **{f"first_{name}": f"{first_agg}({name}, {value})" for name in count_cols}
        ),
    )
    window = f"{partition_by(keys)} ORDER BY value_range {direction}"
    cumulative_df = per_range_df.selectExpr(
        "*",
        *(f"sum(sum_{name}) OVER ({window}) AS through_{name}" for name in count_cols),
        *(
            f"sum(sum_{name}) OVER ({partition_by(keys)}) AS total_{name}"
            for name in count_cols
        ),
        *(f"lead(first_{name}) OVER ({window}) AS next_{name}" for name in count_cols),
    )
    formulas = {
        _EARLIER: "through_{0} - sum_{0}",
        _NEXT: "next_{0}",
        _LATER: "total_{0} - through_{0} - next_{0}",
    }
    offsets_expr = inline_records(
        {"row_kind": kind} | {name: formula.format(name) for name in count_cols}
        for kind, formula in formulas.items()
    )
    return cumulative_df.selectExpr(*keys, "value_range", offsets_expr)
