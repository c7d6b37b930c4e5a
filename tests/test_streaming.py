"""Tests that streaming results are independent of batching, arrival order, restarts and replays."""

import shutil
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from fraudsift import cli
from fraudsift.operators.features import usable_cases
from fraudsift.queries import load_reference_sql, streams
from fraudsift.schema import TABLE_SCHEMAS
from fraudsift.sources.outputs import OutputFolder
from fraudsift.sources.tables import read_table
from fraudsift.streaming import ingest, keyed, learning
from tests import support
from tests.support import assert_same_rows, run_sql, to_pandas


def _delete_last_commit(output_dir):
    """Delete the last checkpoint commit to simulate a crash after a batch wrote its output."""
    commits_dir = Path(output_dir, "progress", "commits")
    last_batch_id = max(
        int(file.name) for file in commits_dir.iterdir() if file.name.isdigit()
    )
    for file in [
        *commits_dir.glob(f"{last_batch_id}*"),
        *commits_dir.glob(f".{last_batch_id}.*"),
    ]:
        file.unlink()


def _stored(output_dir, name):
    return pd.concat(map(pd.read_parquet, Path(output_dir, name).glob("batch-*/v*")))


class FileArrivalSimulator:
    """Copy a data directory and deliver one table's rows incrementally, one file at a time."""

    def __init__(self, source, base_dir, table_name, n_files, shuffle=True):
        self.data_dir = str(base_dir / "tables")
        self.output_dir = str(base_dir / "output")
        self._folder = Path(self.data_dir, f"{table_name}.parquet")
        self._folder.mkdir(parents=True)
        for static_table in set(TABLE_SCHEMAS) - {table_name}:
            shutil.copy(f"{source}/{static_table}.parquet", self.data_dir)
        rows = pq.read_table(f"{source}/{table_name}.parquet")
        order = (
            np.random.default_rng(0).permutation(len(rows))
            if shuffle
            else range(len(rows))
        )
        self._waiting = [
            rows.take(indices) for indices in np.array_split(order, n_files)
        ]

    def deliver(self, n_files=1):
        for _ in range(n_files):
            file_index = len(list(self._folder.iterdir()))
            pq.write_table(
                self._waiting.pop(0), self._folder / f"{file_index:03d}.parquet"
            )

    def run_with_a_crash(self, spark, query):
        """Run three micro-batches, restarting between them and replaying the second."""
        for _ in range(2):
            self.deliver()
            query(spark, self.data_dir, self.output_dir)
        _delete_last_commit(self.output_dir)
        self.deliver()
        return query(spark, self.data_dir, self.output_dir)


def test_export_lines_are_written_exactly_once(spark, odd_dir, tmp_path):
    simulator = FileArrivalSimulator(odd_dir, tmp_path, "export_lines", 3)
    result = simulator.run_with_a_crash(spark, streams.stream_load_csv)
    expected = run_sql(odd_dir, load_reference_sql("stream_load_csv"))
    assert_same_rows(result, expected)
    loaded = _stored(simulator.output_dir, "loaded")
    assert len(loaded) == loaded.txn_id.nunique() == expected.to_pandas().n_loaded.sum()
    assert OutputFolder(spark, simulator.output_dir).read("loaded").count() == len(
        loaded
    )
    quarantined = _stored(simulator.output_dir, "quarantined")
    assert len(quarantined) == expected.to_pandas().n_quarantined.sum()


def test_new_csv_files_continue_id_sequence_after_crash(spark, tmp_path, output):
    export_dir = tmp_path / "exports"
    export_dir.mkdir()

    def write_and_ingest(file_name, *steps):
        # Synthetic records; lines with a non-numeric step are quarantined.
        lines = [
            "step,type",
            *(f"{step},DEBIT,1.5,C1,0,0,C2,0,0,0,0" for step in steps),
        ]
        (export_dir / file_name).write_text("\n".join(lines))
        return ingest.load_new_exports(str(export_dir), output)

    write_and_ingest("c.csv", 10, 11)
    write_and_ingest("b.csv", "noon", 12)
    _delete_last_commit(output.path)
    counts = to_pandas(write_and_ingest("a.csv", 13), "file_name")
    assert (counts.n_loaded.tolist(), counts.n_quarantined.tolist()) == (
        [1, 1, 2],
        [0, 1, 0],
    )
    loaded = _stored(output.path, "loaded")
    assert sorted(zip(loaded.txn_id, loaded.step)) == [
        (2, 10),
        (3, 11),
        (6, 12),
        (8, 13),
    ]


@pytest.mark.parametrize(("added_share", "n_compactions"), [(0.0, 3), (1000.0, 0)])
def test_upsert_results_are_independent_of_compaction_frequency(
    spark, odd_dir, tmp_path, monkeypatch, capsys, added_share, n_compactions
):
    monkeypatch.setattr(keyed, "MAX_ADDED_SHARE", added_share)
    monkeypatch.setattr(keyed, "RANGE_BITS", 10)
    simulator = FileArrivalSimulator(odd_dir, tmp_path, "transaction_feed", 3)
    result = simulator.run_with_a_crash(spark, streams.stream_upsert_feed)
    assert_same_rows(result, run_sql(odd_dir, load_reference_sql("stream_upsert_feed")))
    assert (
        len(list(Path(simulator.output_dir).glob("current_log/compacted/*/v*")))
        == n_compactions
    )
    cli.main(["show", simulator.output_dir, "current_log"])
    assert "message_id" in capsys.readouterr().out


def test_late_arriving_id_reads_only_its_key_range(spark, output, monkeypatch):
    monkeypatch.setattr(keyed, "RANGE_BITS", 6)
    table = keyed.KeyedTable(output, "id", "id bigint")
    for batch_id in range(12):
        table.add(batch_id, spark.range(24 * batch_id, 24 * batch_id + 24))
    table = keyed.KeyedTable(output, "id", "id bigint")
    assert table.read().count() == 288

    pruned_df = table.read_around(spark.createDataFrame([[3], [290]], "id bigint"))
    assert sorted(row.id for row in pruned_df.collect()) == [
        *range(64),
        *range(256, 288),
    ]
    assert len(pruned_df.inputFiles()) == 2


def test_training_is_idempotent_on_batch_replay(spark, data_dir, tmp_path):
    simulator = FileArrivalSimulator(
        data_dir, tmp_path, "training_cases", 3, shuffle=False
    )
    predictions = to_pandas(simulator.run_with_a_crash(spark, streams.stream_fit_sgd))
    assert len(predictions) == len(support.read_usable_cases(data_dir, "holdout_cases"))
    assert support.accuracy(predictions) >= 0.8
    model = learning.load_latest_model(OutputFolder(spark, simulator.output_dir))
    assert model.n_rows == len(support.read_usable_cases(data_dir))
