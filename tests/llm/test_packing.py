"""Tests for sequence packing: token coverage, best-fit placement and cost."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fraudsift.llm import queries
from fraudsift.llm.packing import (
    best_fit_decreasing,
    build_packed_sequences,
    pack_documents,
    transformer_costs,
)
from fraudsift.llm.token_files import read_token_files
from tests.support import to_pandas

COSTS = {8: 9.0, 16: 18.0, 32: 40.0}


@settings(max_examples=200, deadline=None, derandomize=True, database=None)
@given(st.lists(st.integers(1, 32), max_size=60))
def test_bins_have_no_gaps_and_use_smallest_sufficient_capacity(sizes):
    bins, positions, capacities = best_fit_decreasing(sizes, COSTS)
    for bin_id, capacity in enumerate(capacities):
        items = sorted(
            (pos, size) for b, pos, size in zip(bins, positions, sizes) if b == bin_id
        )
        ends = np.cumsum([size for _, size in items])
        assert [pos for pos, _ in items] == [0, *ends[:-1]]
        assert capacity == min(c for c in COSTS if c >= ends[-1])


@settings(max_examples=100, deadline=None, derandomize=True, database=None)
@given(st.lists(st.integers(1, 32), max_size=60))
def test_single_capacity_matches_standard_best_fit_decreasing(sizes):
    remaining = []
    for size in sorted(sizes, reverse=True):
        best_fit = min((space for space in remaining if space >= size), default=None)
        remaining.append(
            (32 if best_fit is None else remaining.pop(remaining.index(best_fit)))
            - size
        )
    bins, _, _ = best_fit_decreasing(sizes, {32: 1.0})
    assert sorted(32 - np.bincount(np.array(bins, int), sizes)) == sorted(remaining)


@pytest.mark.parametrize(
    ("sizes", "capacities"),
    [([8, 8], [8, 8]), ([10, 6], [16]), ([10, 10, 10], [32]), ([20, 12, 3], [32, 8])],
)
def test_new_bin_capacity_depends_on_remaining_items(sizes, capacities):
    assert best_fit_decreasing(sizes, COSTS)[2] == capacities


def test_mixed_capacities_cost_less_than_max_capacity_only():
    sizes = (
        np.random.default_rng(0)
        .lognormal(6.5, 1, 5000)
        .clip(1, 8192)
        .astype(int)
        .tolist()
    )
    costs = transformer_costs()
    mixed, single = (
        best_fit_decreasing(sizes, cost_table)[2]
        for cost_table in (costs, {8192: costs[8192]})
    )
    assert sum(map(costs.get, mixed)) < 0.97 * sum(map(costs.get, single))
    assert sum(sizes) / sum(mixed) > 0.98


def test_packing_edge_case_rows_is_independent_of_partitioning(spark):
    ids = [*range(200), 7, 7, None, 300, 301, 302, 303]
    lengths = [
        *np.random.default_rng(0).integers(1, 40, 200),
        5,
        5,
        9,
        None,
        0,
        -3,
        1000,
    ]
    table = pa.table({"doc_id": ids, "n_tokens": lengths, "piece": ids, "pool": ids})
    df = spark.createDataFrame(table)
    sort_cols = ["sequence_id", "position", "doc_id"]
    actual = to_pandas(pack_documents(df, COSTS, pool_pieces=50), *sort_cols)
    repartitioned = to_pandas(
        pack_documents(df.repartition(3), COSTS, pool_pieces=50), *sort_cols
    )
    assert actual.equals(repartitioned)

    assert actual.n_tokens.sum() == sum(n for n in lengths if n and n > 0)
    assert list(actual.doc_id[actual.sequence_id.isna()]) == [300, 301, 302]
    assert sorted(actual.token_start[actual.doc_id == 303]) == list(range(0, 1000, 32))
    packed = actual.dropna(subset="sequence_id")
    tokens_by_sequence = packed.groupby("sequence_id").n_tokens
    assert (packed.position == tokens_by_sequence.cumsum() - packed.n_tokens).all()
    assert (packed.sequence_tokens == tokens_by_sequence.transform("sum")).all()
    assert (packed.sequence_tokens <= packed.capacity).all()


@pytest.mark.parametrize("hot_id", [7, None])
def test_skewed_doc_id_is_distributed_across_pools(spark, hot_id):
    ids = pa.array([*range(100, 200), *[hot_id] * 903], pa.int64())
    df = spark.createDataFrame(pa.table({"doc_id": ids, "n_tokens": [5] * len(ids)}))
    actual = to_pandas(pack_documents(df, COSTS, pool_pieces=50))
    assert (
        len(actual.drop_duplicates(["sequence_id", "position"]))
        == len(actual)
        == len(ids)
    )
    assert (actual.sequence_id // 2**32).value_counts().max() < 75


def test_packed_sequences_contain_exactly_the_stored_tokens(
    spark, odd_corpus_dir, output
):
    queries.token_file_round_trip(spark, odd_corpus_dir, output.path)
    tokens_df = read_token_files(output)
    placements_df = output.write(
        "placements", queries.packed_sequences(spark, odd_corpus_dir)
    )
    sequences = {
        row.sequence_id: row
        for row in build_packed_sequences(placements_df, tokens_df).collect()
    }

    reconstructed = {}
    for piece in placements_df.orderBy("doc_id", "piece").collect():
        ids = sequences[piece.sequence_id].ids[4 * piece.position :][
            : 4 * piece.n_tokens
        ]
        reconstructed[piece.doc_id] = reconstructed.get(piece.doc_id, b"") + ids
    assert reconstructed == {row.doc_id: row.ids for row in tokens_df.collect()}
    assert sum(map(len, reconstructed.values())) / 4 > 0.95 * sum(
        s.capacity for s in sequences.values()
    )
