"""Tests for SimHash and embedding deduplication against brute-force pairwise comparison."""

import numpy as np
import pyarrow as pa
import pytest

from fraudsift.llm import queries, simhash
from fraudsift.llm.components import connected_components
from fraudsift.llm.embedding_dedup import EpsilonGrid, embedding_components
from fraudsift.llm.simhash import (
    PopcountSpace,
    drop_near_duplicates,
    simhash_components,
)
from fraudsift.llm.tiles import Interval, link_items, iter_candidate_leaf_pairs
from tests.llm import plain
from tests.llm.corpus import (
    documents,
    get_query_plan,
    random_text,
    read_stored_documents,
)
from tests.support import to_pandas, to_spark


def _make_chained_fingerprints(n):
    """Generate random fingerprints, most within Hamming distance 1-3 of an earlier one."""
    rng = np.random.default_rng(0)
    fingerprints = rng.integers(2**64, size=n, dtype=np.uint64)
    for i in range(n // 4, n):
        flip_mask = sum(
            1 << int(bit) for bit in rng.choice(64, i % 3 + 1, replace=False)
        )
        fingerprints[i] = int(fingerprints[rng.integers(i)]) ^ flip_mask
    return np.unique(fingerprints)


def _make_vectors_df(spark, vectors, labels, ids=None):
    columns = {
        "vec_id": pa.array(range(len(labels)) if ids is None else ids, pa.int64()),
        "embedding": pa.array(list(vectors), pa.list_(pa.float32())),
        "label": labels,
    }
    return spark.createDataFrame(
        pa.table(columns | dict.fromkeys(("group", "kept"), labels))
    )


def _fraction_compared(space, items):
    points = space.locate(items)
    points = points[np.lexsort(space.sort_keys(points).T[::-1])]
    root = Interval(points, 0, len(points))
    pairs = iter_candidate_leaf_pairs(root, root, space)
    return sum((a.stop - a.start) * (b.stop - b.start) for a, b in pairs) / (
        len(points) ** 2 / 2
    )


def test_connected_components_on_long_chain_and_large_star(spark):
    nodes = np.random.default_rng(0).permutation(700)
    pairs = [
        *zip(nodes[:299], nodes[1:300]),
        *((nodes[300], leaf) for leaf in nodes[301:]),
    ]
    edges_df = to_spark(spark, {"node": map(max, pairs), "parent": map(min, pairs)})
    groups = nodes[:300], nodes[300:]
    expected = {
        node: group.min() for group in groups for node in group if node != group.min()
    }
    assert dict(connected_components(edges_df).collect()) == expected


@pytest.mark.parametrize(
    ("radius", "tile_rows", "fan_out"), [(2, 40, 4), (3, 500, 256)]
)
def test_tiled_fingerprint_join_matches_brute_force(spark, radius, tile_rows, fan_out):
    fingerprints = _make_chained_fingerprints(1200)
    ids = np.random.default_rng(1).permutation(len(fingerprints))
    items_df = to_spark(
        spark, {"item": fingerprints.view(np.int64), "node": ids, "copies": ids % 3 + 1}
    )
    linked_df = link_items(
        items_df, PopcountSpace(radius, tile_rows, leaf_rows=16), fan_out
    )
    actual = to_pandas(linked_df).set_index("node").loc[ids]

    adjacency = plain.hamming_adjacency(fingerprints, radius)
    assert actual.component_id.to_dict() == plain.components(ids, adjacency)
    np.testing.assert_array_equal(
        actual.n_links + actual.copies, adjacency @ (ids % 3 + 1)
    )


def test_fraction_of_fingerprint_pairs_compared_decreases_with_corpus_size():
    def fraction_for_size(n):
        fingerprints = np.random.default_rng(0).integers(-(2**63), 2**63, n)
        return _fraction_compared(
            PopcountSpace(), pa.record_batch({"item": fingerprints})
        )

    assert fraction_for_size(200_000) < fraction_for_size(10_000) / 2 < 0.25


def test_grid_prunes_most_pairs_when_intrinsic_dimension_is_low():
    vectors = np.random.default_rng(0).normal(size=(20_000, 16)) * (
        [1] * 4 + [0.02] * 12
    )
    grid = EpsilonGrid(
        0.99, np.zeros(16), np.eye(16)[:, :4], tile_rows=1000, leaf_rows=64
    )
    items = pa.record_batch({"group": ["all"] * len(vectors), "vector": list(vectors)})
    assert _fraction_compared(grid, items) < 0.15


@pytest.mark.parametrize("folder", ["data_dir", "odd_corpus_dir"])
def test_simhash_query_matches_brute_force(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    actual = queries.simhash_duplicates(spark, tables_dir)
    docs = read_stored_documents(tables_dir)
    actual = to_pandas(actual, "doc_id")
    fingerprints = list(map(plain.simhash, docs.text))
    assert list(actual.fingerprint) == [
        f"{fingerprint:016x}" for fingerprint in fingerprints
    ]
    expected = plain.components(
        list(docs.doc_id), plain.hamming_adjacency(fingerprints, 2)
    )
    assert dict(zip(actual.doc_id, actual.component_id)) == expected
    assert actual.component_id.nunique() <= docs.text.nunique() < len(docs)


@pytest.mark.parametrize("max_broadcast_ids", [0, simhash.MAX_BROADCAST_IDS])
def test_deduplication_keeps_one_document_per_component(
    spark, monkeypatch, max_broadcast_ids
):
    monkeypatch.setattr(simhash, "MAX_BROADCAST_IDS", max_broadcast_ids)
    long_text = random_text(1, 3000)
    other_text = random_text(2)
    texts = [
        long_text,
        long_text.upper(),
        f"{long_text} more",
        other_text,
        other_text,
        None,
        " ",
        other_text,
        *[random_text(3)] * 500,
    ]
    ids = [3, 2, 1, 4, 4, 6, 5, None, *range(509, 9, -1)]
    docs = documents(spark, texts, ids, component_id=ids, fingerprint=texts)
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert [row.doc_id for row in deduped_df.orderBy("doc_id").collect()] == [
        None,
        1,
        4,
        5,
        10,
    ]

    components = to_pandas(simhash_components(docs))
    assert len(components) == len(texts)
    assert components.component_id.isna().equals(components.doc_id.isna())


def test_deduplication_avoids_shuffling_text_when_duplicates_are_few(spark, capsys):
    deduped_df = drop_near_duplicates(
        documents(spark, [random_text(i % 5) for i in range(20)])
    )
    assert "hashpartitioning" not in get_query_plan(deduped_df, capsys)
    assert sorted(row.doc_id for row in deduped_df.collect()) == list(range(5))


@pytest.mark.parametrize("length", [2, 64, 3000])
def test_float32_rounding_does_not_affect_pairs_near_threshold(length):
    rng = np.random.default_rng(0)
    cosines = 0.93 + rng.choice([-1, 1], 500) * 10 ** rng.uniform(-13, -5, 500)
    basis = np.linalg.qr(rng.normal(size=(length, 2)))[0].T
    candidates = np.column_stack([cosines, np.sqrt(1 - cosines**2)]) @ basis
    items = pa.record_batch({"group": ["all"] * 501, "vector": [basis[0], *candidates]})
    grid = EpsilonGrid(0.93, np.zeros(2), np.eye(2), tile_rows=1000)
    matches = grid.matcher(items)(slice(1, 501), slice(0, 1))
    np.testing.assert_array_equal(matches[:, 0], cosines >= 0.93)


@pytest.mark.parametrize("tile_values", [400, 2**18])
def test_embedding_components_match_brute_force(spark, tile_values):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(900, 8)) * [3, 3, 2, 2, 1, 1, 1, 1]
    vectors[:200] = vectors[0] + rng.normal(size=(200, 8)) / 10
    vectors[200:500] = vectors[200]
    labels = rng.choice([0, 0, 0, 1, 2], 900)
    ids = rng.permutation(900)
    vectors_df = _make_vectors_df(spark, vectors.astype(np.float32), labels, ids)
    linked_df = embedding_components(
        vectors_df, group_col="label", grid_axes=4, tile_values=tile_values
    )
    actual = to_pandas(linked_df).set_index("vec_id").loc[ids]

    adjacency = plain.cosine_adjacency(vectors, labels, 0.93)
    np.testing.assert_array_equal(actual.n_links, adjacency.sum(axis=1))
    assert actual.component_id.to_dict() == plain.components(ids, adjacency)
    assert (actual.kept == (actual.component_id == actual.index)).all()


def test_invalid_vectors_are_unmatched_and_threshold_is_inclusive(spark):
    unmatched = [None, [], [0, 0], [1, None], [1, np.nan], [1, np.inf]] * 2
    unmatched += [[1, 0, 0], [1, 0], [1, 0]]
    matched = [[1, 0], [3, 4], [3e30, 4e30], [0, 1e-30], [1, -0.0]]
    labels = ["a"] * 13 + [None, None] + ["a", "a", "b", "b", "a"]
    vectors_df = _make_vectors_df(
        spark, [*unmatched, *matched, [1, 0]], [*labels, "a"], [*range(20), None]
    )
    actual = (
        embedding_components(vectors_df, 0.6, group_col="label")
        .orderBy("vec_id")
        .collect()
    )
    assert list(map(tuple, actual)) == [
        (None, 0, None, True),
        *((vec_id, 0, vec_id, True) for vec_id in range(15)),
        (15, 2, 15, True),
        (16, 2, 15, False),
        (17, 1, 17, True),
        (18, 1, 17, False),
        (19, 2, 15, False),
    ]


def test_embedding_query_links_only_within_labels(spark, odd_corpus_dir):
    result_df = queries.embedding_duplicates(spark, odd_corpus_dir)
    assert (
        result_df.count()
        == spark.read.parquet(f"{odd_corpus_dir}/embeddings.parquet").count()
    )
    linked_rows = result_df.where("n_links > 0 AND vec_id < 0").collect()
    assert sorted(map(tuple, linked_rows)) == [(-7, 1, -7, True), (-6, 1, -7, False)]
