"""End-to-end tests for the batch jobs, including their outputs and resume behaviour."""

import math
import time

import numpy as np
import pandas as pd
import pytest

from fraudsift import cli
from fraudsift.models.costs import Bill, SharedResultCache
from fraudsift.models.trees.forests import RandomForest
from fraudsift.operators.features import usable_rows
from fraudsift.plans import comparison
from fraudsift.plans.datasets import build_balanced_dataset
from fraudsift.queries import preparation
from fraudsift.sources.outputs import OutputFolder
from fraudsift.sources.tables import read_log, read_table
from tests import support
from tests.support import accuracy, to_pandas


def _expected_split_sizes(n_fraud):
    n_holdout = math.ceil(3 * n_fraud / 5)
    return {
        "train": 2 * n_fraud - n_holdout,
        "validation": -(-n_holdout // 2),
        "test": n_holdout // 2,
    }


@pytest.fixture(scope="module")
def n_fraud(data_dir):
    return int(support.usable_log(data_dir).is_fraud.sum())


def test_feature_label_splits_log_into_features_and_unusable_rows(
    spark, odd_dir, tmp_path
):
    features = to_pandas(preparation.feature_label(spark, odd_dir, tmp_path))
    unusable = to_pandas(OutputFolder(spark, tmp_path).read("unusable")).set_index(
        "txn_id"
    )
    log = pd.read_parquet(f"{odd_dir}/transaction_log.parquet")
    assert sorted([*features.txn_id, *unusable.index]) == sorted(log.txn_id)
    assert len(unusable.faulty_columns[-1]) == 10
    assert unusable.faulty_columns[-4].tolist() == ["amount"]


def test_classify_command_applies_saved_best_pipeline_to_new_exports(
    spark, tiny_dir, output, tmp_path, monkeypatch
):
    dataset = build_balanced_dataset(read_log(spark, tiny_dir))
    candidates = {"forest": RandomForest()}
    comparison.compare_classifiers(dataset, output, classifiers=candidates)
    comparison.save_best_pipeline(dataset, output, classifiers=candidates)
    monkeypatch.setattr(RandomForest, "fit_subsets", _raise_interrupted)

    # Synthetic CSV export with one valid, one unscorable and one truncated record.
    (tmp_path / "new").mkdir()
    lines = [
        "step,type",
        "1,DEBIT,1.5,C1,9,7.5,C2,0,1.5,,",
        "1,GIFT,1,C1,0,0,C2,0,0,0,0",
        "1,DEB",
    ]
    (tmp_path / "new" / "monday.csv").write_text("\n".join(lines))
    cli.main(["classify", output.path, f"{tmp_path}/new", f"{tmp_path}/decided"])
    classify_output = OutputFolder(spark, tmp_path / "decided")
    predictions = to_pandas(classify_output.read("predictions"), "line_id")
    assert predictions.status.tolist() == ["scored", "unscorable", "invalid"]
    assert (predictions.prediction[0], set(predictions.model)) == (0, {"forest"})
    for name in ("unscorable", "invalid", "wrong_headers"):
        assert classify_output.read(name).first().file_name.endswith("/monday.csv")


def test_fit_time_includes_cached_computations_and_excludes_idle_time(spark):
    cache, durations = SharedResultCache(), []
    for _ in range(2):
        with Bill(spark) as cost_tracker:
            cache.once("outer", lambda: cache.once("inner", lambda: time.sleep(0.2)))
            time.sleep(1)
        durations.append(cost_tracker.seconds)
    assert 0.2 <= min(durations) <= max(durations) < 1


def _raise_interrupted(*arguments):
    raise InterruptedError


def test_cli_list_run_and_show_commands(spark, tiny_dir, tmp_path, capsys):
    cli.main(["list"])
    assert "class_shares" in capsys.readouterr().out
    cli.main(["run", "class_shares", tiny_dir, "--output-dir", str(tmp_path)])
    run_stdout = capsys.readouterr().out
    assert "Legitimate" in run_stdout
    cli.main(["show", str(tmp_path), "class_shares"])
    assert capsys.readouterr().out == run_stdout
