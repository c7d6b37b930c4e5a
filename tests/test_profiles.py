"""Tests for histograms, densities and summaries on known inputs, and for approximation error."""

import numpy as np
import pandas as pd
import pytest

from fraudsift.functions.sql import format_percent
from fraudsift.functions.transactions import strip_account_prefix
from fraudsift.operators.densities import binned_class_densities, kernel_density
from fraudsift.operators.histograms import (
    Bins,
    class_histograms,
    density_histogram,
    histograms,
)
from fraudsift.operators.profile import summarise_columns
from fraudsift.queries import profiles
from fraudsift.sources.outputs import OutputFolder
from tests.support import to_pandas, to_spark


def test_strip_account_prefix_removes_all_leading_prefix_letters(spark):
    names = ["C123", "M45", "cMmC7", "C12C", "X9", "CM", "C007", " C1", None]
    stripped = (
        to_spark(spark, {"name": names})
        .selectExpr(strip_account_prefix("name"))
        .collect()
    )
    assert [row[0] for row in stripped] == [
        "123",
        "45",
        "7",
        "12C",
        "X9",
        "",
        "007",
        " C1",
        None,
    ]


def test_format_percent_rounds_half_up(spark):
    numerators = [1, 29, 0, 5, 1, 4 * 10**17]
    denominators = [16, 2000, 7, 2, 0, 10**18]
    counts_df = to_spark(spark, {"part": numerators, "whole": denominators})
    formatted = [
        row[0]
        for row in counts_df.selectExpr(format_percent("part", "whole", 1)).collect()
    ]
    assert formatted == ["6.3%", "1.5%", "0.0%", "250.0%", None, "40.0%"]


@pytest.mark.parametrize(
    ("values", "counts", "ends"),
    [([0, 1, 2, 3, 4], [1, 1, 1, 2], (0, 4)), ([5, 5, 5], [0, 0, 3, 0], (4.5, 5.5))],
)
def test_last_bin_is_inclusive_and_zero_width_range_is_padded(
    spark, values, counts, ends
):
    df = to_spark(spark, {"x": values})
    actual = to_pandas(
        histograms(df, {"x": Bins.covering(summarise_columns(df, ["x"])["x"], 4)}),
        "bin",
    )
    assert actual.n.tolist() == counts
    assert (actual.bin_lo.min(), actual.bin_hi.max()) == ends


def test_bin_count_uses_square_root_rule_when_iqr_is_zero(spark):
    actual = to_pandas(
        density_histogram(to_spark(spark, {"x": [1] + [3] * 22 + [9]}), "x"), "bin"
    )
    assert actual.n.tolist() == [1, 22, 0, 1]
    assert (actual.density * (actual.bin_hi - actual.bin_lo)).sum() == pytest.approx(1)


def test_class_histograms_skip_all_null_columns(spark):
    df = to_spark(spark, {"a": [1.0, 2.0], "b": [np.nan, None], "is_fraud": [1, 1]})
    actual = to_pandas(class_histograms(df, ["a", "b"], n_bins=2), "is_fraud", "bin")
    assert set(actual.column_name) == {"a"}
    assert actual.n.tolist() == [0, 0, 1, 1]


def test_kernel_density_is_empty_for_constant_column(spark):
    assert kernel_density(to_spark(spark, {"x": [3, 3, None]}), "x").count() == 0


def _assert_matches_exact_kde(actual, input_pdf):
    for label, curve in actual.groupby("is_fraud"):
        values = input_pdf.amount[input_pdf.is_fraud == label].to_numpy()
        bandwidth = values.std(ddof=1) * len(values) ** -0.2
        grid = np.linspace(
            values.min() - 3 * bandwidth, values.max() + 3 * bandwidth, 100
        )
        kernels = np.exp(-(((grid[:, None] - values) / bandwidth) ** 2) / 2)
        expected = kernels.mean(axis=1) / (bandwidth * np.sqrt(2 * np.pi))
        np.testing.assert_allclose(curve.bandwidth, bandwidth)
        np.testing.assert_allclose(curve.x, grid)
        np.testing.assert_allclose(
            curve.density, expected, rtol=0, atol=0.001 * expected.max()
        )


def test_binned_amount_kde_matches_exact_kde(spark, data_dir):
    log = pd.read_parquet(f"{data_dir}/transaction_log.parquet")
    actual = to_pandas(profiles.amount_kde_by_class_approx(spark, data_dir), "point_no")
    assert len(actual) == 200
    _assert_matches_exact_kde(actual, log[log.amount < 1e6])


def test_binned_kde_stays_accurate_with_extreme_outlier(spark):
    amounts = np.append(np.random.default_rng(0).exponential(1e4, 5000), [-1e9, 7.0])
    pdf = pd.DataFrame({"amount": amounts, "is_fraud": [0] * 5001 + [1]})
    actual = to_pandas(
        binned_class_densities(to_spark(spark, pdf), "amount"), "point_no"
    )
    assert actual.is_fraud.tolist() == [0] * 100
    _assert_matches_exact_kde(actual, pdf)


@pytest.mark.parametrize("folder", ["data_dir", "odd_dir"])
def test_approximate_quartiles_are_within_rank_error_bound(spark, request, folder):
    input_dir = request.getfixturevalue(folder)
    log = pd.read_parquet(f"{input_dir}/transaction_log.parquet")
    actual = profiles.describe_numeric_approx(spark, input_dir).collect()
    assert len(actual) == 12
    for row in actual:
        values = log[row.column_name][log.is_fraud == row.is_fraud]
        values = values[np.isfinite(values)]
        assert (row.n, row.min_value, row.max_value) == (
            len(values),
            values.min(),
            values.max(),
        )
        for probability, quartile in [(0.25, row.p25), (0.5, row.p50), (0.75, row.p75)]:
            assert (values < quartile).sum() <= (probability + 0.001) * row.n + 1
            assert (values <= quartile).sum() >= (probability - 0.001) * row.n - 1


def test_profile_job_writes_all_tables(spark, tiny_dir, tmp_path):
    profiles.profile_transactions_report(spark, tiny_dir, tmp_path)
    output = OutputFolder(spark, tmp_path)
    row_counts = {name: output.read(name).count() for name in output.finished("*")}
    assert 1 < row_counts.pop("step_histogram") <= 50
    assert row_counts == {
        "amount_histogram": 10,
        "class_shares": 4,
        "column_info": 11,
        "encoded": 2000,
        "numeric_summary": 8,
        "overview": 1,
        "preview": 5,
        "step_density": 100,
    }
    first_ids = pd.read_parquet(f"{tiny_dir}/transaction_log.parquet").txn_id.nsmallest(
        5
    )
    assert to_pandas(output.read("preview")).txn_id.tolist() == first_ids.tolist()
