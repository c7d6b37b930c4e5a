"""Tests for checkpoint directories, concurrent execution and session helpers."""

from types import SimpleNamespace

import pytest

from fraudsift import runtime


class _FakeSparkContext:
    def __init__(self, master):
        self.master, self.folder = master, None

    def getCheckpointDir(self):
        return self.folder

    def setCheckpointDir(self, path):
        self.folder = path


def _make_fake_session(master, **conf):
    return SimpleNamespace(sparkContext=_FakeSparkContext(master), conf=conf)


def test_scratch_path_is_under_configured_checkpoint_dir():
    session = _make_fake_session(
        "yarn", **{runtime.CHECKPOINT_DIR_KEY: "hdfs:///shared/"}
    )
    assert runtime.new_scratch_path(session, "trees").startswith(
        "hdfs:///shared/trees-"
    )
    assert session.sparkContext.folder == "hdfs:///shared/"


def test_cluster_session_requires_checkpoint_dir():
    with pytest.raises(RuntimeError, match=runtime.CHECKPOINT_DIR_KEY):
        runtime.get_checkpoint_dir(_make_fake_session("yarn"))


def test_local_session_reuses_temporary_checkpoint_dir():
    session = _make_fake_session("local[2]")
    assert runtime.get_checkpoint_dir(session) == runtime.get_checkpoint_dir(session)


def test_run_concurrently_preserves_result_order_and_local_properties(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("team", "risk")
    steps = [lambda: 1, lambda: sc.getLocalProperty("team")]
    assert runtime.run_concurrently(spark, steps) == [1, "risk"]


def test_run_concurrently_propagates_exceptions(spark):
    with pytest.raises(ZeroDivisionError):
        runtime.run_concurrently(spark, [lambda: 1, lambda: 1 / 0])


def test_task_count_uses_default_parallelism_within_row_limits(spark):
    parallelism = spark.sparkContext.defaultParallelism
    assert runtime.task_count(spark, 0, 10, 100) == 1
    assert runtime.task_count(spark, 20 * parallelism, 10, 100) == parallelism
    assert runtime.task_count(spark, 300 * parallelism, 10, 100) == 3 * parallelism


def test_clone_session_inherits_conf_without_modifying_parent(spark):
    conf = {"spark.sql.session.timeZone": "Asia/Tokyo", "team": "risk"}
    parent = runtime.clone_session(spark, conf)
    child = runtime.clone_session(parent, {"spark.sql.shuffle.partitions": 3})
    assert child.conf.get("spark.sql.session.timeZone") == "Asia/Tokyo"
    assert (child.conf.get("team"), child.conf.get("spark.sql.shuffle.partitions")) == (
        "risk",
        "3",
    )
    assert parent.conf.get("spark.sql.shuffle.partitions") == "8"
