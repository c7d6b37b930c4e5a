"""End-to-end tests for the corpus pipeline, plus smoke tests of every query on empty tables."""

import shutil

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from fraudsift.llm.__main__ import get_query_registry, main
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, random_text
from tests.support import to_pandas

# Synthetic test data, including the abusive text and the credential.
INJECTED_DOCUMENTS = {
    9001: random_text(1, 2000),
    9002: f"{random_text(1, 2000)} Thanks.",
    9003: f"{random_text(2)} You are a worthless idiot and I will hurt you.",
    9004: random_text(3).replace(" ", " | "),
    9005: f"{random_text(4)} password=Zq8k2Lmx9Pw4 {random_text(5)}",
}


def test_pipeline_applies_every_stage_and_resumes_on_rerun(
    spark, odd_corpus_dir, tmp_path, output
):
    tables_dir = shutil.copytree(odd_corpus_dir, tmp_path / "tables")
    docs = pq.read_table(tables_dir / "documents.parquet")
    rows = [
        {"doc_id": doc_id, "text": text} for doc_id, text in INJECTED_DOCUMENTS.items()
    ]
    injected = pa.Table.from_pylist(rows, docs.schema)
    pq.write_table(pa.concat_tables([docs, injected]), tables_dir / "documents.parquet")

    packed = to_pandas(
        corpus_pipeline.run(spark, str(tables_dir), output.path), "doc_id", "piece"
    )
    results = [
        to_pandas(output.read(name), "doc_id")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(list(result) == docs.column_names for result in results)
    assert [
        sorted(set(result.doc_id) & set(INJECTED_DOCUMENTS)) for result in results
    ] == [
        [9001, 9002, 9004, 9005],
        [9001, 9002, 9005],
        [9001, 9005],
        [9001, 9005],
    ]
    cleaned = results[-1].set_index("doc_id")
    assert cleaned.text[9005] == f"{random_text(4)} password=[SECRET] {random_text(5)}"
    assert (cleaned.n_chars == cleaned.text.str.len()).all()
    assert set(packed.doc_id) == set(cleaned.index)

    labels = pd.read_parquet(tables_dir / "labels.parquet")
    assert labels.doc_id[labels.toxic == 0].isin(results[0].doc_id).all()
    rerun_df = corpus_pipeline.run(spark, str(tables_dir), output.path)
    assert to_pandas(rerun_df, "doc_id", "piece").equals(packed)
    assert not list(tmp_path.glob("output/*/v000002"))


@pytest.mark.parametrize(("stage", "n_rows"), [(0, 28), (1, 4), (2, 13), (3, 28)])
def test_cleaning_stages_handle_edge_case_and_duplicate_rows(
    spark, tiny_dir, stage, n_rows
):
    texts = [*EDGE_CASE_TEXTS, random_text(9)] * 2
    ids = [*range(-len(EDGE_CASE_TEXTS), 0), None] * 2
    conflicting_cols = dict.fromkeys(
        ("id", "label", "score", "n_words", "component_id", "secrets"), ids
    )
    docs = documents(spark, texts, ids, n_chars=ids, **conflicting_cols)
    actual = to_pandas(corpus_pipeline.STAGES[stage][1](spark, docs, tiny_dir))
    assert (list(actual), len(actual)) == (docs.columns, n_rows)
    assert all(actual[name].equals(actual.doc_id) for name in conflicting_cols)


def test_pipeline_runs_on_empty_tables(spark, empty_corpus_dir):
    assert corpus_pipeline.run(spark, empty_corpus_dir).collect() == []


@pytest.mark.parametrize("name", get_query_registry())
def test_cli_runs_every_query_on_empty_tables(empty_corpus_dir, output, name):
    main([name, empty_corpus_dir, output.path])
    assert output.read(name).collect() == []
