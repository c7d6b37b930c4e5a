"""Tests that shards are contiguous, balanced and complete."""

import zlib
from pathlib import Path

import pandas as pd
import pytest

from fraudsift.llm import queries
from fraudsift.llm.sharding import assign_shards, write_shards
from tests.llm.corpus import (
    documents,
    get_query_plan,
    run_reference_sql,
    read_stored_documents,
)
from tests.support import assert_same_rows, to_pandas


@pytest.mark.parametrize("folder", ["data_dir", "odd_corpus_dir"])
def test_query_matches_reference_sql(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    shards_df = queries.balanced_shards(spark, tables_dir)
    expected = run_reference_sql(tables_dir, "balanced_shards")
    assert_same_rows(shards_df.select(expected.column_names), expected)

    actual = to_pandas(shards_df, "doc_id")
    texts = read_stored_documents(tables_dir).text
    assert list(actual.text_crc32) == [
        zlib.crc32((text or "").encode()) for text in texts
    ]
    size_deviations = actual.groupby("shard")["size"].sum() - actual["size"].sum() / 24
    assert size_deviations.abs().max() <= actual["size"].max()


def test_handles_null_duplicate_and_extreme_keys_and_conflicting_columns(spark):
    ids = [2**63 - 1, 2**63 - 2, 5, 5, 5, None, -(2**63)]
    docs = documents(
        spark, ["é", "", "bb", "aa", "aa", None, "x"], ids, size=ids, slot=ids
    )
    rows = assign_shards(docs, 3, partition_bytes=1).orderBy("byte_start").collect()
    assert [(row.doc_id, row.text, row.shard, row.slot) for row in rows] == [
        (None, None, 0, 0),
        (-(2**63), "x", 0, 1),
        (5, "aa", 1, 0),
        (5, "aa", 1, 1),
        (5, "bb", 1, 2),
        (2**63 - 2, "", 2, 0),
        (2**63 - 1, "é", 2, 1),
    ]


def test_shard_is_written_by_multiple_tasks_and_preserves_order(spark, output, capsys):
    docs = documents(spark, ["same text"] * 900).repartition(7)
    sharded_df = assign_shards(docs, 2, partition_bytes=1000)
    assert "SinglePartition" not in get_query_plan(sharded_df, capsys)
    write_shards(sharded_df, output)
    part_files = sorted(
        Path(output.location("shards").removeprefix("file:")).glob("shard=1/*.parquet")
    )
    assert len(part_files) > 4
    assert list(pd.concat(map(pd.read_parquet, part_files)).doc_id) == list(
        range(450, 900)
    )


@pytest.mark.parametrize("hot", ["web", None])
def test_skewed_key_is_distributed_across_partitions(spark, hot):
    sources = [hot if i % 3 else f"site {i % 7}" for i in range(1500)]
    ids = [2**63 - 1 - i for i in range(1500)]
    docs = documents(spark, ["same text"] * 1500, ids, source=sources)
    sharded_df = assign_shards(
        docs, 4, order_cols=["source", "doc_id"], partition_bytes=1000
    )
    actual = to_pandas(
        sharded_df.selectExpr("*", "spark_partition_id() AS task"), "byte_start"
    )

    expected = actual.sort_values(["source", "doc_id"], na_position="first")
    assert list(actual.doc_id) == list(expected.doc_id)
    assert list(actual.byte_start) == list(range(0, 17 * 1500, 17))
    assert list(actual.slot) == list(range(375)) * 4
    assert actual.task.value_counts().max() < 150
