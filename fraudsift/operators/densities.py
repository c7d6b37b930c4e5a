"""Gaussian kernel density estimates on a fixed grid, with Scott's bandwidth.

Rows are first aggregated into weighted points, so the kernel is evaluated once per point and grid
position instead of once per row.
"""

from pyspark.sql import DataFrame

from fraudsift.functions.sql import array, is_binary, is_finite, aliased_columns, number
from fraudsift.schema import LABEL

GRID_POINTS = 100

# The grid extends this many bandwidths beyond the minimum and maximum.
GRID_MARGIN = 3

# Binning at this resolution changes a kernel by less than 0.01% of its peak.
BINS_PER_BANDWIDTH = 64


def kernel_density(df: DataFrame, column: str) -> DataFrame:
    """Compute the exact KDE of a low-cardinality column, such as a time step.

    The result is empty unless the column has at least two distinct finite values.
    """
    values = df.filter(is_finite(column)).selectExpr(
        "0 AS curve", f"double({column}) AS value"
    )
    return _estimate_densities(values, cell="value").select(
        "point_no", "x", "density", "bandwidth"
    )


def binned_class_densities(df: DataFrame, column: str) -> DataFrame:
    """Compute a binned KDE of a continuous column per class, representing each bin by its mean."""
    values = df.filter(f"{is_finite(column)} AND {is_binary(LABEL)}").selectExpr(
        f"{LABEL} AS curve", f"double({column}) AS value"
    )
    bin_expr = f"floor((value - first_x) / bandwidth * {BINS_PER_BANDWIDTH})"
    return _estimate_densities(values, bin_expr).selectExpr(
        f"curve AS {LABEL}", "point_no", "x", "bandwidth", "density"
    )


def _estimate_densities(values: DataFrame, cell: str) -> DataFrame:
    """Estimate one density per ``curve`` (0 or 1), binning rows by the ``cell`` expression."""
    weighted_points = (
        _with_grids(values)
        .groupBy("curve", "bandwidth", "first_x", "stride", *aliased_columns(cell=cell))
        .agg(*aliased_columns(weight="count(*)", centre="avg(value)"))
    )
    kernels = weighted_points.selectExpr(
        "*", f"explode(sequence(0, {GRID_POINTS - 1})) AS point_no"
    ).select(
        "*",
        *aliased_columns(x="first_x + point_no * stride", z="(x - centre) / bandwidth"),
    )
    kernel_mean = "sum(weight * exp(-z * z / 2)) / sum(weight)"
    return kernels.groupBy("curve", "point_no", "x", "bandwidth").agg(
        *aliased_columns(density=f"{kernel_mean} / (bandwidth * sqrt(2 * pi()))")
    )


def _with_grids(values: DataFrame) -> DataFrame:
    """Add the bandwidth and grid of each row's curve, and drop curves with zero variance."""
    stat_cols = aliased_columns(
        low="min(value)",
        high="max(value)",
        bandwidth="stddev_samp(value) * pow(count(*), -0.2D)",
    )
    stats_df = (
        values.groupBy("curve").agg(*stat_cols).filter("low < high AND bandwidth > 0")
    )
    stats = {row.curve: row for row in stats_df.collect()}

    def curve_stat_expr(name: str) -> str:
        return f"{array(number(stats[c][name] if c in stats else None) for c in (0, 1))}[curve]"

    margin = f"{GRID_MARGIN} * bandwidth"
    grid_cols = aliased_columns(
        bandwidth=curve_stat_expr("bandwidth"),
        first_x=f"{curve_stat_expr('low')} - {margin}",
        stride=f"({curve_stat_expr('high')} + {margin} - first_x) / {GRID_POINTS - 1}",
    )
    return values.select("*", *grid_cols).filter("bandwidth IS NOT NULL")
