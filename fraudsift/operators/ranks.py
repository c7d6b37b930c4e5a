"""Exact order statistics (the value at a given rank) without sorting or shuffling the rows.

Each pass groups the values into a few thousand buckets and computes each bucket's count, min and
max. The next pass narrows the search to the bucket that contains the target rank. Only these
aggregates are shuffled, and a trillion rows need about four passes.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from fraudsift.functions.sql import aliased_columns, number, inline_records

CELL_BITS = 12


class ValueRange(NamedTuple):
    """An inclusive range of a bigint or double expression, containing at most ``size`` values.

    ``focus`` is an optional narrower interval that probably contains the target. If set, the
    buckets divide that interval instead of the full range from ``low`` to ``high``.
    """

    value: str
    low: int | float
    high: int | float
    size: int
    focus: tuple[int, int] | None = None

    @property
    def condition(self) -> str:
        """A SQL predicate that matches the rows in this range."""
        return f"{self.value} BETWEEN {_sql_literal(self.low)} AND {_sql_literal(self.high)}"

    @property
    def cell(self) -> str:
        """A non-decreasing SQL expression that maps values to at most a few thousand buckets."""
        if self.size <= 2**CELL_BITS:
            return self.value
        if isinstance(self.low, int):
            low, high = self.focus or (self.low, self.high)
            clipped = f"least(greatest({self.value}, {_sql_literal(low)}), {_sql_literal(high)})"
            return f"shiftright({clipped}, {max(0, (high - low).bit_length() - CELL_BITS)})"

        value, low, high = self.value, self.low, self.high
        if _signed_log(high) - _signed_log(low) > 1:
            value = f"signum({value}) * log1p(abs({value}))"
            low, high = _signed_log(low), _signed_log(high)
        return (
            f"rint(({value} - {number(low)}) / {number(high - low)} * {2**CELL_BITS})"
        )


def values_at_ranks(
    rows: DataFrame, targets: Sequence[tuple[ValueRange, int]]
) -> list[int | float]:
    """Return the value at the zero-based rank for each ``(range, rank)`` target.

    The ranges must be either all bigint or all double. Each pass searches all of them together.
    """
    searches = list(targets)
    while spans := list(
        dict.fromkeys(span for span, _ in searches if span.low < span.high)
    ):
        bucket_stats = dict(zip(spans, _compute_bucket_stats(rows, spans)))
        searches = [
            (
                _narrow_range(span, rank, *bucket_stats[span])
                if span in bucket_stats
                else (span, rank)
            )
            for span, rank in searches
        ]
    return [span.low for span, _ in searches]


def _compute_bucket_stats(
    rows: DataFrame, spans: Sequence[ValueRange]
) -> list[list[np.ndarray]]:
    """Return the counts, minimums and maximums of each range's buckets, in ascending value order."""
    bucketing_expr = inline_records(
        {
            "span": i,
            "value": span.value,
            "cell": f"IF({span.condition}, {span.cell}, NULL)",
        }
        for i, span in enumerate(spans)
    )
    bucket_stats = (
        rows.filter(" OR ".join(span.condition for span in spans))
        .selectExpr(bucketing_expr)
        .filter("cell IS NOT NULL")
        .groupBy("span", "cell")
        .agg(*aliased_columns(size="count(*)", low="min(value)", high="max(value)"))
        .toArrow()
        .sort_by("low")
    )
    span_ids, *columns = (
        bucket_stats[name].to_numpy() for name in ("span", "size", "low", "high")
    )
    return [[column[span_ids == i] for column in columns] for i in range(len(spans))]


def _narrow_range(
    span: ValueRange, rank: int, sizes: np.ndarray, lows: np.ndarray, highs: np.ndarray
) -> tuple[ValueRange, int]:
    """Return the range of the bucket that contains ``rank``, and the rank within that bucket.

    The range collapses to a single value if the rank is the bucket's first or last.
    """
    cumulative_sizes = np.cumsum(sizes)
    bucket = np.searchsorted(cumulative_sizes, rank, side="right")
    size = sizes[bucket].item()
    low = lows[bucket].item()
    high = highs[bucket].item()
    rank -= cumulative_sizes[bucket].item() - size
    if rank == 0:
        high = low
    elif rank == size - 1:
        low = high
    return ValueRange(span.value, low, high, size), rank


def _sql_literal(value: int | float) -> str:
    return f"{value}L" if isinstance(value, int) else number(value)


def _signed_log(value: float) -> float:
    return math.copysign(math.log1p(abs(value)), value)
