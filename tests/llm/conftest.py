"""Fixtures for small corpora that cover edge cases."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import CORPUS_TABLES, EDGE_CASE_TEXTS


@pytest.fixture(scope="session")
def odd_corpus_dir(tiny_dir, tmp_path_factory):
    """Return the tiny corpus directory plus edge-case rows, which have negative ids and null metadata."""
    vectors = [
        None,
        [],
        [0.0] * 64,
        [float("nan")] * 64,
        [None] * 64,
        [1.0] * 64,
        [2.0] * 64,
    ]
    edge_case_rows = {
        "documents": [
            {"doc_id": -i, "text": text} for i, text in enumerate(EDGE_CASE_TEXTS, 1)
        ],
        "labels": [
            {"doc_id": -i, "toxic": label} for i, label in enumerate([1, 0, None, 7], 1)
        ],
        "embeddings": [
            {"vec_id": -i, "embedding": vector, "label": 1}
            for i, vector in enumerate(vectors, 1)
        ],
    }
    folder = tmp_path_factory.mktemp("odd_corpus")
    for name in CORPUS_TABLES:
        table = pq.read_table(f"{tiny_dir}/{name}.parquet")
        edge_cases = pa.Table.from_pylist(edge_case_rows[name], table.schema)
        pq.write_table(
            pa.concat_tables([table, edge_cases]), folder / f"{name}.parquet"
        )
    return str(folder)


@pytest.fixture(scope="session")
def empty_corpus_dir(tiny_dir, tmp_path_factory):
    folder = tmp_path_factory.mktemp("empty_corpus")
    for name in CORPUS_TABLES:
        schema = pq.read_schema(f"{tiny_dir}/{name}.parquet")
        pq.write_table(schema.empty_table(), folder / f"{name}.parquet")
    return str(folder)
