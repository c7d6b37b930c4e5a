"""Shared fixtures for the Spark session and the test data directories."""

import os
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from fraudsift.schema import TABLE_SCHEMAS
from fraudsift.sources.outputs import OutputFolder
from tests.odd_rows import EDGE_CASE_ROWS
from tests.support import start_spark


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = start_spark(tmp_path_factory.mktemp("shared"))
    yield session
    session.stop()


@pytest.fixture
def output(spark, tmp_path):
    return OutputFolder(spark, tmp_path / "output")


@pytest.fixture(scope="session")
def tiny_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def data_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tiny_dir, tmp_path_factory):
    """Return a directory containing the tiny tables with edge-case rows appended."""
    folder = tmp_path_factory.mktemp("odd")
    for name in TABLE_SCHEMAS:
        table = pq.read_table(f"{tiny_dir}/{name}.parquet")
        edge_cases = pa.Table.from_pylist(EDGE_CASE_ROWS[name], table.schema)
        pq.write_table(
            pa.concat_tables([table, edge_cases]), folder / f"{name}.parquet"
        )
    return str(folder)


@pytest.fixture(scope="session")
def empty_dir(tiny_dir, tmp_path_factory):
    folder = tmp_path_factory.mktemp("empty")
    for name in TABLE_SCHEMAS:
        schema = pq.read_schema(f"{tiny_dir}/{name}.parquet")
        pq.write_table(schema.empty_table(), folder / f"{name}.parquet")
    return str(folder)
