"""Tests that queries match their reference SQL on typical, edge-case and empty tables."""

from importlib.resources import files

import pytest

from fraudsift.cli import get_query_registry
from fraudsift.queries import load_reference_sql
from tests.support import assert_same_rows, run_sql

QUERIES_WITH_SQL = sorted(
    file.name.removesuffix(".sql")
    for file in (files("fraudsift.queries") / "sql").iterdir()
    if file.is_file()
)
QUERIES_REQUIRING_ROWS = ("clf_bernoulli_nb", "clf_gaussian_nb")


@pytest.mark.parametrize("folder", ["data_dir", "odd_dir"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, request, name, folder):
    input_dir = request.getfixturevalue(folder)
    assert_same_rows(
        get_query_registry()[name](spark, input_dir),
        run_sql(input_dir, load_reference_sql(name)),
    )


@pytest.mark.parametrize(
    "name", [name for name in QUERIES_WITH_SQL if name not in QUERIES_REQUIRING_ROWS]
)
def test_query_matches_reference_sql_on_empty_tables(spark, empty_dir, name):
    assert_same_rows(
        get_query_registry()[name](spark, empty_dir),
        run_sql(empty_dir, load_reference_sql(name)),
    )


@pytest.mark.parametrize("name", QUERIES_REQUIRING_ROWS)
def test_training_on_empty_tables_raises(spark, empty_dir, name):
    with pytest.raises(ValueError, match="training row"):
        get_query_registry()[name](spark, empty_dir)
