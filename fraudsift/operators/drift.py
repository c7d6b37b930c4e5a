"""Feature drift between new transactions and the reference data that models are trained on."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from fraudsift.functions.sql import array, aliased_columns, number
from fraudsift.operators.profile import summarise_columns
from fraudsift.operators.ranks import ValueRange, values_at_ranks
from fraudsift.runtime import run_concurrently, checkpoint_as_parquet, create_local_df
from fraudsift.schema import FEATURES

N_BINS = 10

# Lower bound on a bin's proportion, so that empty bins do not make the PSI infinite.
MIN_BIN_PROPORTION = 0.0001


def feature_drift(
    reference: DataFrame,
    current: DataFrame,
    features: Sequence[str] = FEATURES,
    n_bins: int = N_BINS,
) -> DataFrame:
    """Compute row counts per feature and bin, and each feature's population stability index ``psi``.

    ``n_log`` counts the ``reference`` rows and ``n_feed`` the ``current`` rows. The features must
    be finite. The upper bin edges, ``bin_hi``, are exact quantiles of ``reference``, and empty bins
    are included. The result is empty if either input is empty. Only aggregates are shuffled.
    """
    reference, current = (
        df.selectExpr(*(f"{x} + 0D AS {x}" for x in features))
        for df in (reference, current)
    )
    reference = checkpoint_as_parquet(reference)
    summaries = summarise_columns(reference, features)

    def find_cut_points(name: str) -> list[float]:
        """Find one feature's quantile cut points, in passes that read only its column."""
        summary = summaries[name]
        value_range = ValueRange(name, summary.min_value, summary.max_value, summary.n)
        ranks = ((k * summary.n - 1) // n_bins for k in range(1, n_bins) if summary.n)
        return values_at_ranks(reference, [(value_range, rank) for rank in ranks])

    tasks = (partial(find_cut_points, name) for name in features)
    cut_points = run_concurrently(reference.sparkSession, tasks)

    # Looking up cut points by feature keeps the generated code small enough for the JVM to compile.
    above_cut_exprs = (
        f"int(x > {array(map(number, cuts))}[no])" for cuts in zip(*cut_points)
    )
    unpivot_expr = f"posexplode({array(features)}) AS (no, x)"
    combined = reference.selectExpr(unpivot_expr, "true AS in_log").union(
        current.selectExpr(unpivot_expr, "false")
    )
    counts = combined.groupBy(
        "no", *aliased_columns(bin=" + ".join(above_cut_exprs) or "int(NULL)")
    ).agg(*aliased_columns(n_log="count_if(in_log)", n_feed="count_if(NOT in_log)"))
    edges = (
        (index, name, *edge)
        for index, name in enumerate(features)
        for edge in enumerate([*cut_points[index], None])
    )
    bins = create_local_df(
        reference.sparkSession, edges, "no int, feature string, bin int, bin_hi double"
    )
    bin_counts = bins.join(counts, ["no", "bin"], "left").fillna(0, ["n_log", "n_feed"])

    window = "OVER (PARTITION BY feature)"
    with_totals = bin_counts.select(
        "*", *aliased_columns(n=f"sum(n_log) {window}", m=f"sum(n_feed) {window}")
    )
    p, q = (
        f"greatest({ratio}, {number(MIN_BIN_PROPORTION)})"
        for ratio in ("n_log / n", "n_feed / m")
    )
    psi = f"sum(({q} - {p}) * ln({q} / {p})) {window} AS psi"
    non_empty = with_totals.filter("n > 0 AND m > 0")
    return non_empty.selectExpr("feature", "bin", "bin_hi", "n_log", "n_feed", psi)
