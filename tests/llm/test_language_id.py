"""Tests of the string kernel against an n-gram set reference and the classifier on held-out data."""

import re
import zlib

import numpy as np
import pyarrow as pa
import pytest

from fraudsift.llm import language_id, queries
from fraudsift.llm.language_id import LandmarkIndex, fit_language_model
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    read_stored_documents,
)
from tests.support import to_pandas

ALPHABETS = {"first": "abcdefgh", "second": "efghijkl", "third": "абвгдеab"}


def _reference_kernel(left_texts, right_texts):
    def extract_ngrams(text):
        data = re.sub(rb"[^a-z\x80-\xff]", b" ", f" {text} ".lower().encode())
        return {data[i : i + n] for n in range(1, 5) for i in range(len(data) - n + 1)}

    left = list(map(extract_ngrams, left_texts))
    right = list(map(extract_ngrams, right_texts))
    return np.array(
        [[len(a & b) / np.sqrt(len(a) * len(b)) for b in right] for a in left]
    )


def _make_labelled_texts(n_per_language):
    labels = [name for name in ALPHABETS for _ in range(n_per_language)]
    return [
        random_text(seed, 20, ALPHABETS[name]) for seed, name in enumerate(labels)
    ], labels


def test_kernel_counts_shared_ngrams(monkeypatch):
    monkeypatch.setattr(language_id, "BATCH_COLUMNS", 50)
    monkeypatch.setattr(language_id, "BATCH_ROWS", 3)
    landmarks = _make_labelled_texts(4)[0]
    texts = ["", "A", "Abc, dÉf\x00g 12", random_text(99, 300), *landmarks[::5]]
    actual = LandmarkIndex(pa.array(landmarks), 4).kernel(pa.array(texts))
    np.testing.assert_allclose(actual, _reference_kernel(texts, landmarks))


def test_matches_exact_kernel_ridge_when_all_texts_are_landmarks(spark):
    texts, labels = _make_labelled_texts(8)
    model = fit_language_model(
        documents(spark, texts * 2, lang=labels * 2), penalty=0.3
    )
    targets = np.array(labels)[:, None] == np.array(model.languages)
    dual_coefs = np.linalg.solve(
        _reference_kernel(texts, texts) + 0.3 * np.eye(24), targets
    )
    unseen_texts = [random_text(500, 9, alphabet) for alphabet in ALPHABETS.values()]
    expected = _reference_kernel(unseen_texts, texts) @ dual_coefs
    np.testing.assert_allclose(
        model.outputs(pa.array(unseen_texts)), expected, atol=1e-9
    )


def test_identifies_language_of_held_out_documents(spark, data_dir):
    actual = queries.document_languages(spark, data_dir)
    docs = read_stored_documents(data_dir)
    actual = to_pandas(actual, "doc_id")
    assert list(actual.held_out) == [
        zlib.crc32(b"%d" % doc_id) % 4 == 2 for doc_id in docs.doc_id
    ]
    assert (actual.lang_pred == docs.lang)[actual.held_out].mean() >= 0.98
    assert actual.score.between(0, 1).all()


def test_handles_edge_cases_and_scores_full_text(spark):
    texts, labels = _make_labelled_texts(30)
    train_df = documents(
        spark, [*texts, None, "123", "abc"], lang=[*labels, "first", "none", None]
    )
    model = fit_language_model(train_df, max_texts_per_language=10, n_landmarks=12)
    assert model.languages == ("first", "second", "third")

    late_switch_text = "abcd " * 50_000 + random_text(7, 200, ALPHABETS["third"])
    edge_cases = [*EDGE_CASE_TEXTS, late_switch_text, late_switch_text]
    docs_df = documents(
        spark,
        edge_cases,
        score=["taken"] * len(edge_cases),
        lang_pred=[0] * len(edge_cases),
    )
    actual = to_pandas(model.transform(docs_df), "doc_id")
    assert list(actual.index[actual.lang_pred == "und"]) == [0, 1, 2, 5]
    assert (actual.score[actual.lang_pred == "und"] == 0).all()
    assert list(actual.lang_pred[-2:]) == ["third", "third"]


def test_predicts_undetermined_without_labelled_data(spark):
    docs_df = documents(spark, ["some text"], lang=pa.nulls(1, pa.string()))
    [row] = fit_language_model(docs_df).transform(docs_df).collect()
    assert (row.lang_pred, row.score) == ("und", 0)


def test_rejects_more_languages_than_landmarks(spark):
    texts, labels = _make_labelled_texts(1)
    with pytest.raises(ValueError, match="landmark"):
        fit_language_model(documents(spark, texts, lang=labels), n_landmarks=2)
