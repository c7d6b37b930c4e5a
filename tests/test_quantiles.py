"""Tests for ranks, quantiles and running totals, using low limits to force large-input paths."""

import numpy as np
import pandas as pd
import pytest

from fraudsift.operators import quantiles, ranks, running_totals, skew
from fraudsift.operators.profile import describe, summarise_columns
from fraudsift.queries import load_reference_sql, detectors, profiles
from tests.support import assert_same_rows, run_sql, to_pandas, to_spark

PROBABILITIES = [0, 0.1, 0.25, 0.5, 0.88, 1]


def test_quartiles_are_interpolated(spark):
    [row] = describe(to_spark(spark, {"x": [4, 2, 1, 3]}), ["x"]).collect()
    assert tuple(row) == ("x", 4, 2.5, pytest.approx(1.290994), 1, 1.75, 2.5, 3.25, 4)


def test_single_value_has_quartiles_and_null_stddev(spark):
    df = to_spark(spark, {"x": [5.0, np.nan, None], "y": [np.inf, np.nan, None]})
    assert list(map(tuple, describe(df, ["x", "y"]).collect())) == [
        ("x", 1, 5, None, 5, 5, 5, 5, 5),
        ("y", 0, *[None] * 7),
    ]


def test_exact_quantiles_match_numpy_on_edge_case_distributions(spark, monkeypatch):
    monkeypatch.setattr(ranks, "CELL_BITS", 5)
    rng, n = np.random.default_rng(0), 3001
    columns = {
        "long_tail": rng.lognormal(8, 3, n) * rng.choice([-1, 1], n),
        "one_third_tied": np.where(np.arange(n) % 3, rng.normal(size=n), 0.25),
        "crowded": 0.5 + rng.integers(2000, size=n) * 2.0**-52,
        "huge_ends": np.append(rng.normal(size=n - 2), [-1.7e308, 1.7e308]),
        "zeros": rng.choice([-0.0, 0.0, 5e-324], n),
        "with_gaps": rng.choice([np.nan, np.inf, -np.inf, 1.0, 2.0, 3.0], n),
    }
    df = to_spark(spark, columns)
    actual = quantiles.exact_quantiles(
        df, summarise_columns(df, list(columns)), PROBABILITIES
    )
    for name, values in columns.items():
        expected = np.quantile(values[np.isfinite(values)], PROBABILITIES)
        np.testing.assert_allclose(actual[name], expected, rtol=1e-15, err_msg=name)


def test_integer_values_at_ranks_are_exact_with_inaccurate_range_hint(
    spark, monkeypatch
):
    monkeypatch.setattr(ranks, "CELL_BITS", 4)
    values = np.random.default_rng(0).integers(-(2**63), 2**63 - 1, 500)
    value_range = ranks.ValueRange(
        "x", -(2**63), 2**63 - 1, len(values), focus=(0, 1000)
    )
    target_ranks = [0, 17, 250, 499]
    actual = ranks.values_at_ranks(
        to_spark(spark, {"x": values}), [(value_range, r) for r in target_ranks]
    )
    assert actual == np.sort(values)[target_ranks].tolist()


@pytest.mark.parametrize("descending", [False, True])
def test_running_totals_accumulate_across_range_partitions(
    spark, monkeypatch, descending
):
    monkeypatch.setattr(running_totals, "ROWS_PER_RANGE", 40)
    rng = np.random.default_rng(0)
    pdf = pd.DataFrame(
        {
            "team": rng.choice(["hot", "hot", "hot", "cold", None], 600),
            "x": rng.integers(200, size=600) / 4,
        }
    )
    totals_df = running_totals.running_totals(
        to_spark(spark, pdf), ["team"], "x", {"n": "count(*)"}, descending
    )
    actual = to_pandas(totals_df.fillna("none", ["team"]), "team", "x")

    counts = (
        pdf.fillna("none")
        .value_counts()
        .rename("n")
        .sort_index(ascending=not descending)
    )
    by_team = counts.groupby("team")
    expected = counts.to_frame().assign(
        running_n=by_team.cumsum(),
        total_n=by_team.transform("sum"),
        next_n=by_team.shift(-1),
    )
    pd.testing.assert_frame_equal(actual, expected.sort_index().reset_index())


@pytest.mark.parametrize("max_hot_groups", [2, 1000])
def test_receiver_profile_matches_reference_sql_with_skewed_keys(
    spark, odd_dir, monkeypatch, max_hot_groups
):
    monkeypatch.setattr(skew, "MAX_SLICE_ROWS", 10)
    monkeypatch.setattr(skew, "MAX_BROADCAST_KEYS", max_hot_groups)
    monkeypatch.setattr(running_totals, "ROWS_PER_RANGE", 50)
    expected = run_sql(odd_dir, load_reference_sql("receiver_amount_profile"))
    assert_same_rows(profiles.receiver_amount_profile(spark, odd_dir), expected)


@pytest.mark.parametrize(
    "name", ["roc_curve", "roc_auc", "pr_curve", "average_precision"]
)
def test_curves_match_reference_sql_when_range_partitioned(
    spark, odd_dir, monkeypatch, name
):
    monkeypatch.setattr(running_totals, "ROWS_PER_RANGE", 25)
    assert_same_rows(
        getattr(detectors, name)(spark, odd_dir),
        run_sql(odd_dir, load_reference_sql(name)),
    )


def test_salted_join_handles_skewed_join_key(spark, odd_dir, monkeypatch):
    monkeypatch.setattr(skew, "MAX_SLICE_ROWS", 6)
    expected = run_sql(odd_dir, load_reference_sql("attach_scores_to_transactions"))
    assert_same_rows(detectors.attach_scores_to_transactions(spark, odd_dir), expected)

    skewed_df = spark.range(60, numPartitions=6).selectExpr(
        "greatest(id, 39) AS txn_id"
    )
    joined_df = skew.salted_join(skewed_df, spark.range(50).toDF("txn_id"), "txn_id")
    assert sorted(row.txn_id for row in joined_df.collect()) == [39] * 40 + list(
        range(40, 50)
    )


@pytest.mark.parametrize("n_lanes", [3, quantiles.SKETCH_LANES])
def test_unevenly_sized_quantile_sketches_merge_within_error_bound(
    spark, monkeypatch, n_lanes
):
    monkeypatch.setattr(quantiles, "SKETCH_LANES", n_lanes)
    df = spark.range(0, 400_000, numPartitions=16).where("id < 100000 OR id % 50 = 0")
    values = np.sort(df.toArrow()["id"].to_numpy())
    probabilities_by_name = {
        f"q{i}": probability for i, probability in enumerate(PROBABILITIES)
    }
    [summary] = quantiles.approx_summary(df, [], "id", probabilities_by_name).collect()
    assert (summary.n, summary.min_value, summary.max_value) == (
        len(values),
        values[0],
        values[-1],
    )
    for name, probability in probabilities_by_name.items():
        assert values.searchsorted(summary[name]) / len(values) == pytest.approx(
            probability, abs=0.0003
        )
