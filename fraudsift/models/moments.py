"""Compute feature counts, means and covariances with Spark aggregations."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, Row

from fraudsift.functions.sql import array, aliased_columns, number


class Moments(NamedTuple):
    """Row count, means and population covariance matrix, which may have only its diagonal set."""

    n: int
    mean: np.ndarray
    covariance: np.ndarray

    @classmethod
    def from_row(cls, row: Row) -> "Moments":
        """Build moments from a row aggregated with :func:`moment_aggregates`."""
        return cls(
            row.n, np.array(row.mean, float), np.diag(np.array(row.variance, float))
        )

    @classmethod
    def pooled(cls, parts: Sequence["Moments"]) -> "Moments":
        """Combine per-group moments into the moments of all their rows."""
        n = sum(part.n for part in parts)
        origin = parts[0].mean
        mean = origin + sum(part.n * (part.mean - origin) for part in parts) / n
        scatters = (
            p.n * (p.covariance + np.outer(p.mean - mean, p.mean - mean)) for p in parts
        )
        return cls(n, mean, sum(scatters) / n)

    @property
    def variance(self) -> np.ndarray:
        """Population variance of each feature."""
        return np.diag(self.covariance)

    @property
    def inverse_std(self) -> np.ndarray:
        """Reciprocal of each feature's standard deviation, or 0 for a constant feature."""
        std = np.sqrt(self.variance)
        return np.divide(1.0, std, out=np.zeros_like(std), where=std > 0)

    def standardise(self, x: np.ndarray) -> np.ndarray:
        """Convert feature rows to z-scores."""
        return (x - self.mean) * self.inverse_std


def moment_aggregates(features: Sequence[str]) -> dict[str, str]:
    """Return SQL aggregates for ``n``, ``mean`` and ``variance``; the last two are arrays."""
    # Special-case constant features, where rounding error in the sums would look like variance.
    means = (f"IF(min({x}) = max({x}), double(min({x})), avg({x}))" for x in features)
    variances = (f"IF(min({x}) = max({x}), 0D, var_pop({x}))" for x in features)
    return {"n": "count(*)", "mean": array(means), "variance": array(variances)}


def compute_group_moments(
    rows: DataFrame, keys: Sequence[str], features: Sequence[str]
) -> dict[tuple, Moments]:
    """Collect the means and variances of finite features, grouped by low-cardinality keys."""
    group_rows = (
        rows.groupBy(*keys)
        .agg(*aliased_columns(**moment_aggregates(features)))
        .collect()
    )
    return {row[: len(keys)]: Moments.from_row(row) for row in group_rows}


def with_covariances(
    rows: DataFrame,
    keys: Sequence[str],
    features: Sequence[str],
    groups: dict[tuple, Moments],
) -> dict[tuple, Moments]:
    """Add covariances to the result of :func:`compute_group_moments`.

    This takes a second pass, which sums products of centred features. Plain sums stay within
    Spark's code generation limits, unlike one ``covar_pop`` per feature pair.
    """
    pooled_mean = Moments.pooled(list(groups.values())).mean
    centred_exprs = (
        f"coalesce({name} - {number(value)}, 0D) AS d{index}"
        for index, (name, value) in enumerate(zip(features, pooled_mean))
    )
    row_idx, col_idx = np.triu_indices(len(features), k=1)
    product_sums = array(f"sum(d{i} * d{j})" for i, j in zip(row_idx, col_idx))
    centred_df = rows.selectExpr(*keys, *centred_exprs)

    result = {}
    for *key, sums in (
        centred_df.groupBy(*keys).agg(*aliased_columns(sums=product_sums)).collect()
    ):
        moments = groups[tuple(key)]
        shift = moments.mean - pooled_mean
        covariance = moments.covariance.copy()
        off_diagonal = (
            np.array(sums, float) / moments.n - shift[row_idx] * shift[col_idx]
        )
        covariance[row_idx, col_idx] = covariance[col_idx, row_idx] = off_diagonal
        result[tuple(key)] = moments._replace(covariance=covariance)
    return result
