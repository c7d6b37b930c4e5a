"""Tests for quality metrics, policies and rule ablations against reference implementations."""

import re
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest

from fraudsift.llm import quality, queries
from fraudsift.llm.tables import read_documents
from tests.llm import plain
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    get_query_plan,
    random_text,
    run_reference_sql,
)
from tests.support import assert_same_rows, to_pandas

_LINES = [random_text(seed, 10) for seed in range(12)]

# Synthetic, deliberately degraded texts, mapped to the quality rules each one fails.
QUALITY_FILTER_CASES = {
    random_text(0): [],
    random_text(0, 49): ["too_few_words"],
    f"{random_text(0, 30)} {random_text(0, 30)}": ["repeated_phrases"],
    random_text(0).replace(".", "##"): ["symbols"],
    "\n".join([*_LINES, *["Home"] * 8]): ["many_duplicate_lines"],
    "\n".join([*_LINES, *["Home"] * 20]): [
        "many_duplicate_lines",
        "mostly_duplicate_lines",
    ],
    " ".join(word * 3 for word in random_text(0).split()): ["long_words"],
    " ".join(map(str, range(1000, 1100))): [
        "letterless_words",
        "mostly_letterless_words",
    ],
    "\n".join(f"- {line}..." for line in _LINES): ["bullet_lines", "ellipsis_lines"],
    random_text(0).replace("a", "\N{REPLACEMENT CHARACTER}"): ["lost_characters"],
}


@pytest.mark.parametrize("folder", ["data_dir", "odd_corpus_dir"])
def test_query_matches_reference_sql(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    verdicts_df = queries.quality_verdicts(spark, tables_dir)
    expected = run_reference_sql(tables_dir, "quality_measurements")
    assert_same_rows(verdicts_df.select(expected.column_names), expected)

    labelled = (
        to_pandas(verdicts_df)
        .merge(pd.read_parquet(f"{tables_dir}/labels.parquet"))
        .dropna()
    )
    assert not labelled.kept[labelled.base_failed].any()
    assert (labelled.kept == labelled.quality)[~labelled.base_failed].mean() >= 0.99


def test_metrics_match_reference_on_small_vocabulary_texts(spark):
    rng = np.random.default_rng(0)
    fragments = ["a", "b", "ab", "é😀", "#", " ", " ", " ", "\n", "\t", "\xa0"]
    texts = ["".join(rng.choice(fragments, length)) for length in range(300)]
    actual = to_pandas(quality.with_quality_metrics(documents(spark, texts)), "doc_id")
    expected = pd.DataFrame(map(plain.text_measures, texts))
    pd.testing.assert_frame_equal(actual[expected.columns], expected)


def test_each_rule_sets_its_failure_bit_and_policies_filter_differently(spark, output):
    ledger_df = quality.write_quality_ledger(
        documents(spark, list(QUALITY_FILTER_CASES)), output
    )
    actual = to_pandas(ledger_df, "doc_id")
    assert list(actual.failure_bits) == list(
        map(quality.mask_of, QUALITY_FILTER_CASES.values())
    )

    def get_kept_ids(policy):
        return list(
            to_pandas(
                quality.apply_policy(ledger_df, policy).where("kept"), "doc_id"
            ).doc_id
        )

    assert get_kept_ids(quality.BASE_POLICY) == [0, *range(3, 10)]
    assert get_kept_ids(quality.STRICT_POLICY) == [0]
    assert get_kept_ids(quality.CURRENT_POLICY) == [0, 4, 6]


def test_ablations_match_applying_each_policy_without_the_rule(spark, output):
    ledger_df = quality.write_quality_ledger(
        documents(spark, list(QUALITY_FILTER_CASES) * 3), output
    )
    policies = {policy.version: policy for policy in quality.POLICIES}

    def count_kept(policy):
        return 3 * sum(
            not set(failed) & set(policy.fatal)
            and len(set(failed) & set(policy.warnings)) <= policy.tolerated
            for failed in QUALITY_FILTER_CASES.values()
        )

    rows = quality.compute_rule_ablations(ledger_df).collect()
    assert len(rows) == len(policies) * len(quality.RULES)
    for row in rows:
        policy = policies[row.policy_version]
        fatal, warnings = (
            {*rules} - {row.rule} for rules in (policy.fatal, policy.warnings)
        )
        ablated_policy = replace(policy, fatal=fatal, warnings=warnings)
        assert (row.n_kept, row.n_kept + row.n_regained) == (
            count_kept(policy),
            count_kept(ablated_policy),
        )
        assert row.n_failing == 3 * sum(
            row.rule in failed for failed in QUALITY_FILTER_CASES.values()
        )


def test_filter_preserves_input_columns_with_conflicting_names(spark):
    texts = [*EDGE_CASE_TEXTS, EDGE_CASE_TEXTS[-1]]
    conflicting_cols = dict.fromkeys(
        ("n_words", "failure_bits", "words", "body", "i", "entry"), texts
    )
    docs = documents(spark, texts, [None] * len(texts), **conflicting_cols)
    assert quality.filter_by_quality(docs).collect() == docs.collect()[-2:]
    assert quality.with_quality_metrics(docs).where("n_words = 0").count() == 3


def test_filter_computes_metrics_once_without_shuffle_or_python_udf(
    spark, tiny_dir, capsys
):
    docs = read_documents(spark, tiny_dir).checkpoint()
    plan = get_query_plan(quality.filter_by_quality(docs), capsys)
    assert plan.count("xxhash64") == 1
    assert not re.search("Exchange|Python|Arrow", plan)
