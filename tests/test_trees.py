"""Trees are checked by replaying their rows, also with limits that force the large-data paths."""

import tracemalloc
from pathlib import Path
from unittest.mock import Mock

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fraudsift.models import training
from fraudsift.models.trees import blocks, growing, inspection, scoring, subtree
from fraudsift.models.trees.cuts import N_CELLS, Grid
from fraudsift.models.trees.forests import (
    DecisionTree,
    ExtraTree,
    ExtraTrees,
    NestedForest,
    RandomForest,
)
from fraudsift.models.trees.subtree import SubtreeGrower
from fraudsift.schema import FEATURES
from tests import support
from tests.support import FEATURES_2D, accuracy, to_pandas, to_spark


def _validate_and_score_tree(nodes, frame, features):
    """Check one tree's counts and stopping rule, and return each row's leaf fraud share."""
    by_path = nodes.set_index("node_path")
    shares = pd.Series(np.nan, frame.index)
    pending, n_visited = [("T", frame)], 0
    while pending:
        path, rows = pending.pop()
        node = by_path.loc[path]
        share = rows.is_fraud.mean()
        n_visited += 1
        assert (node.n_rows, node.n_fraud) == (len(rows), rows.is_fraud.sum())
        assert (node.gini, node.prediction) == (
            pytest.approx(2 * share * (1 - share)),
            share > 0.5,
        )
        if node.feature is None:
            is_uniform = len(rows.drop_duplicates(list(features))) == 1
            assert share in (0, 1) or is_uniform or len(path) == 31
            shares[rows.index] = share
        else:
            goes_left = rows[node.feature] <= node.threshold
            pending += [(f"{path}L", rows[goes_left]), (f"{path}R", rows[~goes_left])]
    assert n_visited == len(nodes)
    return shares


def _split_impurity(y, goes_left):
    return sum(
        side.sum() * y[side].var() for side in (goes_left, ~goes_left) if side.any()
    )


def _bin_indices(column):
    return Grid.between(column.min(keepdims=True), column.max(keepdims=True)).cells(
        column
    )


def _impurity_decrease_ratio(cases, root):
    y, least = cases.is_fraud.to_numpy(), np.inf
    for column in support.to_feature_matrix(cases).T:
        per_value = cases.is_fraud.groupby(column).agg(["size", "sum"])
        left = per_value.cumsum().iloc[:-1]
        right = per_value.sum() - left
        sides = (own["sum"] * (1 - own["sum"] / own["size"]) for own in (left, right))
        least = min(least, sum(sides).min())
    whole = len(y) * y.var()
    found = _split_impurity(y, cases[root.feature].to_numpy() <= root.threshold)
    return (whole - found) / (whole - least)


@pytest.fixture
def noisy():
    """Overlapping rings, of which a third are copies of one row with mixed labels."""
    frame = support.make_circles(600, noise=0.8)
    frame.loc[400:, ["x1", "x2"]] = 1.25
    return frame


@pytest.fixture
def small_tasks(monkeypatch):
    monkeypatch.setattr(training, "BATCH_ROWS", 200)
    monkeypatch.setattr(growing, "MAX_SUBTREE_ROWS", 150)


def test_the_root_of_a_large_tree_is_nearly_the_best_of_all_cuts(spark, data_dir):
    cases = pd.concat([support.read_usable_cases(data_dir)] * 16, ignore_index=True)
    jitter = np.random.default_rng(0).lognormal(0, 0.1, (len(cases), len(FEATURES)))
    cases = support.make_labelled_frame(
        support.to_feature_matrix(cases) * jitter, cases.is_fraud, FEATURES
    )
    assert len(cases) > growing.MIN_LARGE_NODE_ROWS
    model = DecisionTree().fit(to_spark(spark, cases))
    nodes = to_pandas(inspection.describe_nodes(model), "node_path")
    assert _impurity_decrease_ratio(cases, nodes.iloc[0]) >= 0.98
    assert (
        (_validate_and_score_tree(nodes, cases, FEATURES) > 0.5) == cases.is_fraud
    ).mean() >= 0.99


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(st.lists(st.floats(allow_nan=False, allow_infinity=False), min_size=1))
def test_cells_rise_with_the_values_and_part_the_extremes(values):
    cells = _bin_indices(np.sort(values))
    assert cells[0] == 0 and cells[-1] < N_CELLS and (np.diff(cells) >= 0).all()
    assert (cells[-1] > 0) == (min(values) < max(values))


@pytest.mark.parametrize(
    "learner",
    [
        DecisionTree(id_col="case_id"),
        RandomForest(id_col="case_id", n_trees=3),
        ExtraTrees(id_col="case_id", n_trees=2, max_depth=8),
    ],
)
def test_the_nodes_are_the_same_wherever_the_crown_ends(
    spark, tiny_dir, monkeypatch, learner
):
    rows = to_spark(spark, support.read_usable_cases(tiny_dir))
    in_tasks = to_pandas(learner.fit(rows).nodes, "tree", "node")
    monkeypatch.setattr(growing, "MAX_SUBTREE_ROWS", 100)
    by_aggregates = to_pandas(learner.fit(rows).nodes, "tree", "node")
    assert by_aggregates.part.nunique() > in_tasks.part.nunique()
    assert by_aggregates.drop(columns="part").equals(in_tasks.drop(columns="part"))


@pytest.mark.parametrize("learner", [DecisionTree, ExtraTree])
def test_a_tree_with_a_crown_replays(spark, noisy, small_tasks, learner):
    rows = to_spark(spark, noisy)
    model = learner(features=FEATURES_2D).fit(rows)
    shares = _validate_and_score_tree(
        to_pandas(inspection.describe_nodes(model)), noisy, FEATURES_2D
    )
    np.testing.assert_allclose(to_pandas(model.transform(rows), "txn_id").score, shares)

    handed_to_tasks = to_pandas(model.nodes.where("part = node AND feature >= 0"))
    assert len(handed_to_tasks) > 1
    assert handed_to_tasks.n_rows.max() <= 150


def test_bootstrapped_trees_grown_a_few_at_a_time_add_up(
    spark, small_tasks, monkeypatch
):
    monkeypatch.setattr(growing, "MAX_CROWDED_NODES", 6)
    rows = to_spark(spark, support.make_circles())
    model = RandomForest(features=FEATURES_2D, n_trees=3).fit(rows)
    assert accuracy(to_pandas(model.transform(rows))) >= 0.98

    counts = to_pandas(model.nodes).set_index(["tree", "node"])[["n_rows", "n_fraud"]]
    assert counts.xs(1, level="node").n_rows.tolist() == [400] * 3
    children = counts.query("node > 1").reset_index()
    sums = children.groupby(["tree", children.node // 2])[["n_rows", "n_fraud"]].sum()
    pd.testing.assert_frame_equal(sums, counts.loc[sums.index])


def test_cutting_a_level_takes_far_less_memory_than_its_rows():
    x = np.random.default_rng(0).random((60_000, 30))
    grower = SubtreeGrower(
        x, np.ones(len(x)), (x[:, 0] > x[:, 1]).astype(float), seed=0, tree_no=0
    )
    tracemalloc.start()
    try:
        grown = grower.grow(root=1, max_depth=8, n_candidates=3, random_cuts=True)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak < x.nbytes / 2
    assert grown["n_rows"][grown["feature"] < 0].sum() == len(x)


def test_cuts_are_rated_per_cell_and_not_per_row(monkeypatch):
    x = np.random.default_rng(0).normal(size=(20_000, 3))
    fraud = (x[:, 1] > 0).astype(float)
    monkeypatch.setattr(subtree, "purity", rate := Mock(wraps=subtree.purity))
    grower = SubtreeGrower(x, np.ones(len(x)), fraud, seed=0, tree_no=0)
    grown = grower.grow(root=1, max_depth=1, n_candidates=3, random_cuts=False)
    assert max(len(call.args[0]) for call in rate.call_args_list) <= N_CELLS
    assert grown["feature"][0] == 1
    assert grown["n_fraud"].tolist() == [fraud.sum(), 0, fraud.sum()]


def test_each_wave_of_trees_gives_up_its_shuffle_files(spark, noisy, monkeypatch):
    folders = spark._jsc.sc().env().blockManager().diskBlockManager().localDirsString()

    def shuffle_files():
        return {file for folder in folders for file in Path(folder).rglob("shuffle_*")}

    learner = RandomForest(n_trees=3)
    with training.TrainingSet(to_spark(spark, noisy), features=FEATURES_2D) as rows:
        at_once = to_pandas(learner.fit_subsets(rows)[0].nodes, "tree", "node")
        earlier = shuffle_files()
        left_over = []
        grow = growing._grow_subtrees

        def look_and_grow(*arguments):
            left_over.append(shuffle_files() - earlier)
            return grow(*arguments)

        monkeypatch.setattr(growing, "_grow_subtrees", look_and_grow)
        monkeypatch.setattr(growing, "MAX_TASK_ROWS", 1)
        in_waves = to_pandas(learner.fit_subsets(rows)[0].nodes, "tree", "node")
    assert left_over == [set()] * 3
    assert in_waves.equals(at_once)


def test_nested_forests_are_grown_once_and_equal_separate_ones(
    spark, noisy, small_tasks, monkeypatch
):
    settings = [{"n_trees": 3, "max_depth": 1}, {"n_trees": 2, "max_depth": 4}]
    subsets = ["txn_id % 3 > 0", "txn_id < 300"]
    with training.TrainingSet(
        to_spark(spark, noisy), features=FEATURES_2D, subsets=subsets
    ) as rows:

        def nodes(learner):
            models = learner.fit_subsets(rows)
            return pd.concat(to_pandas(model.nodes, "tree", "node") for model in models)

        separate = [nodes(RandomForest(**own)) for own in settings]
        monkeypatch.setattr(
            growing, "grow_crown", grow := Mock(wraps=growing.grow_crown)
        )
        for own, expected in zip(settings, separate):
            pd.testing.assert_frame_equal(
                nodes(NestedForest(outer=(3, 6), **own)), expected
            )
    assert grow.call_count == 1


@pytest.mark.parametrize("budget_in_trees", [0.2, 2.1])
def test_a_forest_too_large_to_broadcast_gives_the_same_scores(
    spark, small_tasks, monkeypatch, budget_in_trees
):
    frame = support.make_circles(noise=0.8)
    model = ExtraTrees(features=FEATURES_2D, n_trees=3).fit(to_spark(spark, frame))
    frame.loc[:150, ["x1", "x2"]] = 0.5
    frame.loc[399, "x1"] = np.nan
    rows = to_spark(spark, frame)
    expected = to_pandas(model.transform(rows), "txn_id")
    assert expected.score.isna().sum() == 1

    budget = int(budget_in_trees * max(model.tree_sizes))
    monkeypatch.setattr(scoring, "MAX_BROADCAST_NODES", budget)
    monkeypatch.setattr(scoring, "SLICE_ROWS", 60)
    monkeypatch.setattr(scoring, "checkpoint", store := Mock(wraps=scoring.checkpoint))
    pd.testing.assert_frame_equal(to_pandas(model.transform(rows), "txn_id"), expected)
    assert store.call_count == 1


@pytest.mark.parametrize("n_divided", [0, 1])
def test_rows_meet_a_large_forest_in_bounded_blocks_and_pieces(
    spark, small_tasks, monkeypatch, n_divided
):
    model = RandomForest(features=FEATURES_2D, n_trees=6).fit(
        to_spark(spark, support.make_circles(noise=0.8))
    )
    rows = spark.range(25_000, numPartitions=1).selectExpr(
        "id",
        "IF(id % 100 = 0, NULL, 3 * sin(id)) AS x1",
        "int(id % 5) AS x2",
        "string(id) AS note",
    )
    expected = to_pandas(model.transform(rows), "id")

    limit = max(model.tree_sizes) - n_divided
    monkeypatch.setattr(
        scoring, "MAX_BROADCAST_NODES", limit / scoring.MAX_WHOLE_TREE_BROADCASTS
    )
    monkeypatch.setattr(blocks, "PIECE_NODES", 1)
    monkeypatch.setattr(blocks, "BLOCK_BYTES", 600_000)
    monkeypatch.setattr(
        scoring, "with_leaf_sum", join := Mock(wraps=scoring.with_leaf_sum)
    )
    pd.testing.assert_frame_equal(
        to_pandas(model.transform(rows), "id"), expected, rtol=1e-12
    )
    row_blocks, _, pieces, *_ = join.call_args.args
    assert row_blocks.count() == 2
    assert pieces.count() == sum(size <= limit for size in model.tree_sizes)
    assert model.transform(rows.where("id < 0")).collect() == []


def test_a_worker_gets_one_block_and_one_piece_at_a_time(spark, noisy, monkeypatch):
    rows = to_spark(spark, noisy)
    model = RandomForest(features=FEATURES_2D, n_trees=4).fit(rows)
    expected = to_pandas(model.transform(rows), "txn_id")
    n_batches, n_pairs = (spark.sparkContext.accumulator(0) for _ in range(2))
    map_in_arrow = type(rows).mapInArrow
    settings = spark.conf.getAll

    def count(batch):
        if "trees" in batch.schema.names:
            n_batches.add(1)
            n_pairs.add(len(batch))
        return batch

    def counting(records, function, schema):
        return map_in_arrow(
            records, lambda batches: function(map(count, batches)), schema
        )

    monkeypatch.setattr(type(rows), "mapInArrow", counting)
    monkeypatch.setattr(scoring, "MAX_BROADCAST_NODES", max(model.tree_sizes))
    monkeypatch.setattr(blocks, "PIECE_NODES", 1)
    scored = model.transform(rows)
    pd.testing.assert_frame_equal(to_pandas(scored, "txn_id"), expected, rtol=1e-12)
    assert n_batches.value == n_pairs.value >= 4
    assert scored.sparkSession is spark and spark.conf.getAll == settings


def test_a_piece_is_linked_without_holding_its_unlinked_nodes(spark, monkeypatch):
    n_trees, size = 200, 2**11 - 1
    nodes = spark.range(n_trees * size).selectExpr(
        f"int(id % {n_trees}) AS tree",
        "1L AS part",
        f"id DIV {n_trees} + 1 AS node",
        "0 AS feature",
        "double(id) AS threshold",
        "double(id) AS value",
    )
    n_read = spark.sparkContext.accumulator(0)
    map_in_arrow = type(nodes).mapInArrow

    def read_one_by_one(batches):
        earlier = pa.total_allocated_bytes()
        for batch in batches:
            # An unlinked node takes 32 bytes.
            assert pa.total_allocated_bytes() - earlier < 8 * n_trees * size
            n_read.add(len(batch))
            yield batch.take(np.arange(len(batch)))

    def watching(records, function, schema):
        return map_in_arrow(
            records, lambda batches: function(read_one_by_one(batches)), schema
        )

    monkeypatch.setattr(type(nodes), "mapInArrow", watching)
    [piece] = blocks.serialize_tree_chunks(
        nodes, dict.fromkeys(range(n_trees), size)
    ).collect()
    assert n_read.value >= n_trees * size
    numbers = [tree["number"].to_numpy() for tree in pa.ipc.open_stream(piece.trees)]
    assert np.array_equal(np.transpose(numbers).ravel(), np.arange(n_trees * size))


def test_a_forest_depends_on_the_seed_but_not_on_the_order(spark, noisy, monkeypatch):
    monkeypatch.setattr(training, "BATCH_ROWS", 200)

    def nodes(frame, seed):
        model = RandomForest(features=FEATURES_2D, seed=seed).fit(
            to_spark(spark, frame)
        )
        return to_pandas(model.nodes, "tree", "node")

    first = nodes(noisy, 1)
    assert first.equals(nodes(noisy[::-1], 1))
    assert not first.equals(nodes(noisy, -1))


def test_one_class_gives_trees_of_one_leaf(spark):
    rows = to_spark(spark, support.make_blobs(5).assign(is_fraud=1))
    model = RandomForest(features=FEATURES_2D).fit(rows)
    assert model.tree_sizes == [1] * 10
    assert to_pandas(model.transform(rows)).score.tolist() == [1] * 5
    assert (
        to_pandas(inspection.extract_leaf_rules(model)).rule.tolist() == ["true"] * 10
    )


def test_depth_is_limited(spark, noisy):
    model = DecisionTree(features=FEATURES_2D, max_depth=2).fit(to_spark(spark, noisy))
    assert inspection.tree_stats(model).first().tree_depth == 2


def test_importance_is_the_share_of_impurity_removed(spark):
    frame = support.make_blobs(gap=2.0).assign(x2=lambda own: np.sin(own.txn_id))
    model = RandomForest(features=FEATURES_2D).fit(to_spark(spark, frame))
    nodes = to_pandas(inspection.describe_nodes(model)).set_index(
        ["tree_no", "node_path"]
    )
    impurity = nodes.gini * nodes.n_rows
    removed = dict.fromkeys(FEATURES_2D, 0.0)
    for (tree, path), feature in nodes.feature.dropna().items():
        removed[feature] += impurity[tree, path] - sum(
            impurity[tree, path + side] for side in "LR"
        )

    found = to_pandas(inspection.feature_importance(model), "feature")
    np.testing.assert_allclose(
        found.importance * sum(removed.values()), list(removed.values())
    )
    assert found.n_cuts.sum() == nodes.feature.count()
    assert found.importance[0] > 0.6


def test_a_feature_that_is_never_cut_on_has_no_importance(spark):
    model = RandomForest(features=FEATURES_2D).fit(
        to_spark(spark, support.make_blobs().assign(x2=1.0))
    )
    assert sorted(inspection.feature_importance(model).collect())[1] == ("x2", 0, 0)
