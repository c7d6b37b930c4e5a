"""Tests for physical plan properties that results on small inputs cannot verify."""

import re

import pytest

from fraudsift.cli import get_query_registry
from fraudsift.operators.lookups import newest_messages
from fraudsift.sources.tables import read_table


@pytest.fixture
def plan_of(spark, tiny_dir, capsys):
    def explain(query):
        df = (
            get_query_registry()[query](spark, tiny_dir)
            if isinstance(query, str)
            else query
        )
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "name",
    [
        "account_number_collisions",
        "amount_kde_by_class_approx",
        "average_precision",
        "class_histograms",
        "detector_metrics_by_type",
        "infer_csv_schema",
        "receiver_amount_profile",
        "roc_auc_approx",
        "roc_curve",
        "step_kde",
    ],
)
def test_aggregations_avoid_python_udfs_cross_joins_and_single_partition(plan_of, name):
    assert not re.search(
        "Python|InArrow|Cartesian|NestedLoop|SinglePartition", plan_of(name)
    )


@pytest.mark.parametrize(
    "name",
    [
        "encode_transactions",
        "standard_scale",
        "shuffle_split",
        "pca_project",
        "clf_qda",
    ],
)
def test_row_level_queries_avoid_shuffles_and_python_udfs(plan_of, name):
    assert not re.search("Exchange|Python|InArrow", plan_of(name))


def test_forest_scoring_uses_one_python_udf_and_no_shuffle(plan_of):
    plan = plan_of("clf_random_forest")
    assert "Exchange" not in plan
    assert len(re.findall(r"\) ArrowEvalPython", plan)) == 1


def test_filters_and_projections_are_pushed_down(plan_of):
    plan = plan_of("zoomed_numeric_rows")
    assert "LessThan(amount,1000000.0)" in plan
    assert "name_dest" not in plan
    assert "ReadSchema: struct<is_fraud:int,is_flagged_fraud:int>" in plan_of(
        "class_shares"
    )


def test_each_csv_line_is_parsed_once(plan_of):
    assert plan_of("csv_quarantine_report").count("from_csv") == 1


def test_messages_are_partially_deduplicated_before_shuffle(spark, tiny_dir, plan_of):
    plan = plan_of(newest_messages(read_table(spark, tiny_dir, "transaction_feed")))
    assert re.search(r"row_number\(\), 1, Partial", plan)
