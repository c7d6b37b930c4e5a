"""Tests for the clause grammar and toxicity model. All abusive text here is synthetic."""

import zlib

import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fraudsift.llm import clause_grammar as grammar
from fraudsift.llm import queries
from fraudsift.llm.clause_grammar import Symbol
from fraudsift.llm.clause_scoring import ClauseScorer
from fraudsift.llm.toxicity import ToxicityModel, fit_toxicity_model
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, random_text
from tests.support import to_pandas

ABUSE_GRAMMAR = grammar.build_abuse_grammar()


@pytest.mark.parametrize(
    ("text", "weight"),
    [
        ("What a lovely day.", 0),
        ("The village idiot left.", 1),
        ("You are an idiot.", 4),
        ("You’re such a complete idiot!", 5),
        ("You are not an idiot.", 0.4),
        ("I am not sure. You are an idiot.", 4),
        ("Somebody said you are an idiot.", 1),
        ('Somebody wrote: "Go away. You idiot." You moron.', 1 + 4),
        ('Somebody wrote: "Go away\nYou idiot.', 4),
        ("I will kill you.", 6),
        ("Kill yourself.", 6),
        ("I would never hurt you.", 0.6),
        ("Somebody yelled I am going to hurt them.", 1.5),
        ("This will kill the process.", 0),
        ("Sharp tools can hurt you.", 0),
    ],
)
def test_clause_weight_depends_on_target_negation_and_speaker(text, weight):
    assert ClauseScorer({}).weigh(pa.array([text]))[2][0] == pytest.approx(weight)


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.sampled_from([s for s in Symbol if s <= Symbol.NEWLINE]), max_size=25)
)
def test_composed_transducer_matches_sequential_cascade(symbols):
    state = 0
    cascade_states = [start for start, _ in grammar.CASCADE]
    for symbol in [*symbols, Symbol.NEWLINE]:
        state, output_symbol, weight = ABUSE_GRAMMAR.arcs[state][symbol]
        expected_weight = 1.0
        for i, (_, rule) in enumerate(grammar.CASCADE):
            cascade_states[i], symbol, factor = rule(cascade_states[i], symbol)
            expected_weight *= factor
        assert (output_symbol, weight) == (symbol, expected_weight)
    assert state == 0


def test_default_model_flags_single_targeted_clause_in_long_text(spark):
    filler = random_text(0, 50_000)
    texts = [
        *EDGE_CASE_TEXTS,
        f"{filler} You are not an idiot.",
        *[f"{filler} I will kill you."] * 2,
    ]
    docs = documents(spark, texts, score=texts)
    scores = to_pandas(ToxicityModel().transform(docs), "doc_id").score
    assert list(scores >= 0.7) == [False] * (len(texts) - 2) + [True, True]
    assert scores[0] == scores[1] > 0

    filtered_df = ToxicityModel().drop_toxic(docs)
    assert sorted(filtered_df.collect()) == sorted(docs.collect())[:-2]


def test_fit_learns_insults_without_overfitting_to_near_duplicates(spark):
    insults = ["zorgul", "zorguls", "zorgulim", "vrunt"]
    toxic_texts = [
        f"{insults[i % 4]} {random_text(i, 80)} {insults[i % 3]}" for i in range(40)
    ]
    near_duplicates = [f"{toxic_texts[0]} {i}" for i in range(60)]
    texts = [
        *toxic_texts,
        *near_duplicates,
        *(random_text(seed, 80) for seed in range(100, 400)),
        None,
    ]
    label_values = [1] * 100 + [0] * 301 + [None, 1]
    labels = pa.table({"doc_id": [*range(401), 0, None], "toxic": label_values})
    model = fit_toxicity_model(documents(spark, texts), spark.createDataFrame(labels))
    assert {"zorgu*", "vrunt"} <= set(model.insults) <= {"zorgu*", *insults}

    unseen_texts = [
        f"Zorgulette {random_text(500, 80)} vrunt",
        random_text(0, 80),
        "Not a vrunt, never a zorgul.",
    ]
    scores = to_pandas(model.transform(documents(spark, unseen_texts)), "doc_id").score
    assert list(scores >= 0.7) == [True, False, False]


def test_fit_returns_default_model_for_single_class_labels(spark):
    docs = documents(spark, ["fine"], toxic=[0])
    assert fit_toxicity_model(docs, docs) == ToxicityModel()


def test_holdout_has_high_recall_and_low_false_positive_rate(spark, data_dir):
    actual = to_pandas(queries.toxicity_scores(spark, data_dir))
    assert list(actual.held_out) == [
        zlib.crc32(b"%d" % doc_id) % 3 == 1 for doc_id in actual.doc_id
    ]
    assert (actual.predicted == (actual.score >= 0.7)).all()
    holdout = actual[actual.held_out].merge(
        pd.read_parquet(f"{data_dir}/labels.parquet")
    )
    flagged_rate = holdout.groupby("toxic").predicted.mean()
    assert flagged_rate[1] >= 0.8
    assert flagged_rate[0] <= 0.02
