"""Equal-width histograms as tables, empty bins included.

One pass finds the min and max and a second counts rows; only the counts per bin are shuffled.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row

from fraudsift.functions.sql import (
    is_binary,
    is_finite,
    aliased_columns,
    number,
    inline_records,
)
from fraudsift.functions.transactions import IS_IN_ZOOM_RANGE
from fraudsift.operators.profile import describe, summarise_columns
from fraudsift.runtime import create_local_df
from fraudsift.schema import ACCOUNT_COLUMNS, ENCODED_COLUMNS, LABEL

AMOUNT_BINS = 10
CLASS_BINS = 50
MAX_DENSITY_BINS = 50

# Account numbers are identifiers, so their distribution says nothing about a class.
CLASS_HISTOGRAM_COLUMNS = tuple(
    name for name in ENCODED_COLUMNS if name not in ACCOUNT_COLUMNS
)


@dataclass(frozen=True)
class Bins:
    """``count`` bins from ``low`` to ``high``; only the last includes its upper edge."""

    low: float
    high: float
    count: int

    @classmethod
    def covering(cls, summary: Row, count: int) -> "Bins":
        """Create bins from a column's min to its max, padded by 0.5 if the column is constant."""
        margin = 0.5 if summary.min_value == summary.max_value else 0.0
        return cls(summary.min_value - margin, summary.max_value + margin, count)

    @property
    def width(self) -> float:
        """The distance between adjacent edges."""
        return (self.high - self.low) / self.count

    def edge(self, index: int) -> float:
        """Return the lower edge of a bin, or the upper edge of the last for ``index == count``."""
        return self.high if index == self.count else self.low + index * self.width

    def index_of(self, column: str) -> str:
        """Build a SQL expression for the zero-based bin index, or null for a non-finite value."""
        offset = f"({column} - {number(self.low)}) * {self.count}"
        position = f"floor(try_divide({offset}, {number(self.high - self.low)}))"
        return (
            f"IF({is_finite(column)}, int(least({self.count - 1}, {position})), NULL)"
        )


def histograms(
    df: DataFrame, bins: Mapping[str, Bins], by_class: bool = False
) -> DataFrame:
    """Return ``(column_name, bin, bin_lo, bin_hi, n)`` for each column, optionally per 0/1 label."""
    class_cols = [LABEL] if by_class else []
    keys = ["column_name", "bin", *class_cols]
    edges = (
        (column, index, bin_spec.edge(index), bin_spec.edge(index + 1))
        for column, bin_spec in bins.items()
        for index in range(bin_spec.count)
    )
    bins_df = create_local_df(
        df.sparkSession,
        edges,
        "column_name string, bin int, bin_lo double, bin_hi double",
    )
    if by_class:
        bins_df = bins_df.selectExpr("*", f"explode(array(0, 1)) AS {LABEL}")
    if not bins:
        return bins_df.selectExpr(*keys, "bin_lo", "bin_hi", "0L AS n")

    binning_expr = inline_records(
        {"column_name": f"'{column}'", "bin": bin_spec.index_of(column)}
        for column, bin_spec in bins.items()
    )
    counts = (
        df.selectExpr(binning_expr, *class_cols)
        .groupBy(*keys)
        .agg(*aliased_columns(n="count(*)"))
    )
    return bins_df.join(counts, keys, "left").selectExpr(
        *keys, "bin_lo", "bin_hi", "coalesce(n, 0) AS n"
    )


def with_zoomed_amount(transactions: DataFrame) -> DataFrame:
    """Add ``zoomed``: the amount if it is below the zoom limit, otherwise null."""
    return transactions.selectExpr(
        "*", f"IF({IS_IN_ZOOM_RANGE}, amount, NULL) AS zoomed"
    )


def amount_histogram(
    transactions: DataFrame,
    n_bins: int = AMOUNT_BINS,
    summaries: Mapping[str, Row] | None = None,
) -> DataFrame:
    """Compute the histogram of amounts below the zoom limit, with the overall mean as a marker.

    Pass precomputed ``summaries`` of ``amount`` and ``zoomed`` to skip the first pass.
    """
    summaries = summaries or summarise_columns(
        with_zoomed_amount(transactions), ["amount", "zoomed"]
    )
    amount_summary = summaries["amount"]
    zoomed_summary = summaries["zoomed"]
    bins = {"amount": Bins.covering(zoomed_summary, n_bins)} if zoomed_summary.n else {}
    return histograms(transactions.filter(IS_IN_ZOOM_RANGE), bins).selectExpr(
        "* EXCEPT (column_name)", f"{number(amount_summary.mean)} AS mean_amount"
    )


def density_histogram(
    df: DataFrame, column: str, summary_df: DataFrame | None = None
) -> DataFrame:
    """Compute a histogram normalised to area 1, with the Freedman-Diaconis number of bins.

    If the output of :func:`describe` is given as ``summary_df``, this takes a single pass.
    """
    summary_df = describe(df, [column]) if summary_df is None else summary_df
    [summary] = (row for row in summary_df.collect() if row.column_name == column)
    bins, area = {}, None
    if summary.n:
        q1, q3 = summary.p25, summary.p75
        if q3 > q1:
            suggested_width = 2 * (q3 - q1) * summary.n ** (-1 / 3)
            n_bins = math.ceil(
                (summary.max_value - summary.min_value) / suggested_width
            )
        else:
            n_bins = math.isqrt(summary.n)
        bins[column] = Bins.covering(summary, min(n_bins, MAX_DENSITY_BINS))
        area = summary.n * bins[column].width
    return histograms(df, bins).selectExpr(
        "* EXCEPT (column_name)", f"try_divide(n, {number(area)}) AS density"
    )


def class_histograms(
    df: DataFrame,
    columns: Sequence[str] = CLASS_HISTOGRAM_COLUMNS,
    n_bins: int = CLASS_BINS,
) -> DataFrame:
    """Compute histograms of fraud and legitimate rows, using the same bin edges for both."""
    labelled = df.filter(is_binary(LABEL))
    summaries = summarise_columns(labelled, columns)
    bins = {name: Bins.covering(s, n_bins) for name, s in summaries.items() if s.n}
    return histograms(labelled, bins, by_class=True)
