"""Exact, linearly interpolated quantiles of whole columns and of skewed groups.

Spark's ``percentile`` keeps all of a group's values in one task's memory. These operators give the
same results with a bounded number of values per task. Where a small rank error is acceptable,
sketches give approximate quantiles in a single pass.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import expr

from fraudsift.functions.sql import (
    array,
    finite_or_null,
    aliased_columns,
    number,
    partition_by,
)
from fraudsift.operators.ranks import ValueRange, values_at_ranks
from fraudsift.operators.running_totals import running_totals
from fraudsift.operators.skew import find_hot_keys
from fraudsift.runtime import checkpoint_as_parquet

# A sketch has a relative rank error of 1/10,000; downsampling it to 2,500 points adds 1/5,000.
SKETCH_ACCURACY = 10_000
SKETCH_POINTS = 2_500
SKETCH_LANES = 512


def exact_quantiles(
    rows: DataFrame, summaries: Mapping[str, Row], probabilities: Sequence[float]
) -> dict[str, list[float | None]]:
    """Compute exact quantiles of each column's finite values, given their count, min and max."""
    # Adding zero casts every value to double, and turns -0.0 into 0.0.
    targets = {
        (column, rank): (
            ValueRange(f"({column} + 0D)", s.min_value, s.max_value, s.n),
            rank,
        )
        for column, s in summaries.items()
        if s.n
        for p in probabilities
        for rank in (math.floor(p * (s.n - 1)), math.ceil(p * (s.n - 1)))
    }
    rank_values = dict(zip(targets, values_at_ranks(rows, list(targets.values()))))

    def interpolate(column: str, position: float) -> float:
        lower = rank_values[column, math.floor(position)]
        upper = rank_values[column, math.ceil(position)]
        return lower + (upper - lower) * (position % 1)

    return {
        column: [
            interpolate(column, p * (s.n - 1)) if s.n else None for p in probabilities
        ]
        for column, s in summaries.items()
    }


def build_quantile_sketch(
    rows: DataFrame, keys: Sequence[str], value: str
) -> DataFrame:
    """Approximate each group's distribution by a bounded number of ``value`` and ``weight`` rows.

    Every scan task sketches its own rows. The sketches are merged in ``SKETCH_LANES`` salt buckets,
    so no task merges all of a group's sketches, and each bucket is downsampled to evenly spaced
    quantiles. Per group, ``n`` sums to the exact count, and ``min(low)`` and ``max(high)`` are the
    exact minimum and maximum.
    """
    probabilities = ", ".join(
        str((i + 0.5) / SKETCH_POINTS) for i in range(SKETCH_POINTS)
    )
    probability_array = f"CAST(split('{probabilities}', ', ') AS ARRAY<DOUBLE>)"
    sketch_expr = f"percentile_approx({value}, {probability_array}, {SKETCH_ACCURACY})"
    salted = rows.selectExpr(
        *keys, value, f"spark_partition_id() % {SKETCH_LANES} AS lane"
    )
    sketches = salted.groupBy(*keys, "lane").agg(
        *aliased_columns(
            size=f"count({value})",
            low=f"min({value})",
            high=f"max({value})",
            points=sketch_expr,
        )
    )
    points = sketches.selectExpr(
        *keys, "size", "low", "high", f"posexplode(points) AS (no, {value})"
    )
    weight_cols = aliased_columns(
        weight=f"size / {SKETCH_POINTS}", n="IF(no = 0, size, 0)"
    )
    return points.select(*keys, value, *weight_cols, "low", "high")


def approx_summary(
    rows: DataFrame, keys: Sequence[str], value: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute the exact ``n``, ``min_value`` and ``max_value`` and approximate quantiles per group.

    The relative rank error is at most 0.0003. The rows are read once, and nulls are ignored.
    """
    cumulative_window = (
        f"{partition_by(keys)} ORDER BY {value} ROWS UNBOUNDED PRECEDING"
    )
    sketch = build_quantile_sketch(rows, keys, value)
    ranked = sketch.select(
        "*",
        *aliased_columns(
            before=f"sum(weight) OVER ({cumulative_window}) - weight",
            total=f"sum(n) OVER ({partition_by(keys)})",
        ),
    )
    quantile_exprs = {
        name: f"max(IF(before <= {number(p)} * total, {value}, NULL))"
        for name, p in quantiles.items()
    }
    return ranked.groupBy(*keys).agg(
        *aliased_columns(
            n="sum(n)", min_value="min(low)", **quantile_exprs, max_value="max(high)"
        )
    )


def aggregate_with_quantiles(
    rows: DataFrame,
    key: str,
    aggregates: Mapping[str, str],
    value: str,
    quantiles: Mapping[str, float],
) -> DataFrame:
    """Compute the ``aggregates`` and the named quantiles of the finite ``value`` per ``key``.

    Non-skewed keys use ``percentile``. The values of hot keys are instead ranked by running
    totals, distributed over many tasks. Both paths are exact, and each reads the rows once.
    """
    rows = rows.selectExpr(
        "*", f"{finite_or_null(value)} AS ranked", f"xxhash64({key}) AS key_hash"
    )
    probabilities = array(map(number, quantiles.values()))
    quantile_exprs = {
        name: f"percentile(ranked, {probabilities})[{i}]"
        for i, name in enumerate(quantiles)
    }
    all_aggregates = {**aggregates, **quantile_exprs}

    hot_hashes = find_hot_keys(rows, "key_hash")
    if hot_hashes is None:
        return rows.groupBy(key).agg(*aliased_columns(**all_aggregates))

    non_hot_rows = rows.join(hot_hashes, "key_hash", "left_anti")
    hot_rows = checkpoint_as_parquet(rows.join(hot_hashes, "key_hash", "left_semi"))
    hot_quantiles = _quantiles_by_rank(
        hot_rows.filter("ranked IS NOT NULL"), key, quantiles
    )
    hot_groups = hot_rows.groupBy(key).agg(*aliased_columns(**aggregates))
    hot_groups = hot_groups.join(
        hot_quantiles, expr(f"{key} <=> hot_key"), "left"
    ).drop("hot_key")
    return (
        non_hot_rows.groupBy(key)
        .agg(*aliased_columns(**all_aggregates))
        .unionByName(hot_groups)
    )


def _quantiles_by_rank(
    rows: DataFrame, key: str, quantiles: Mapping[str, float]
) -> DataFrame:
    def quantile_expr(probability: float) -> str:
        position = f"{number(probability)} * (total_n - 1)"
        lower = f"min(IF(running_n > floor({position}), ranked, NULL))"
        upper = f"min(IF(running_n > ceil({position}), ranked, NULL))"
        return f"{lower} + ({upper} - {lower}) * max({position} % 1)"

    return (
        running_totals(rows, [key], "ranked", {"n": "count(*)"})
        .groupBy(*aliased_columns(hot_key=key))
        .agg(
            *aliased_columns(
                **{name: quantile_expr(p) for name, p in quantiles.items()}
            )
        )
    )
