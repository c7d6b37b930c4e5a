"""Spark session utilities for shared scratch space, checkpointing and parallelism."""

import atexit
import math
import shutil
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import reduce
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
MAX_CONCURRENT_JOBS = 8

T = TypeVar("T")

_setup_lock = threading.Lock()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the directory for intermediate results, which all executors can access.

    On a cluster, ``spark.checkpoint.dir`` must be set. A local session may leave it unset and
    falls back to a temporary directory that is deleted when the process exits.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    with _setup_lock:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured_dir or _create_temp_dir(sc.master))
    return configured_dir or sc.getCheckpointDir()


def _create_temp_dir(master: str) -> str:
    if not master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    temp_dir = tempfile.mkdtemp(prefix="fraudsift-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared checkpoint directory."""
    return f"{get_checkpoint_dir(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as a reliable checkpoint that survives executor loss."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_as_parquet(
    rows: DataFrame, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Like :func:`checkpoint`, but write Parquet so later reads benefit from column pruning."""
    path = new_scratch_path(rows.sparkSession, "table")
    rows.write.parquet(path, partitionBy=list(partition_by) or None, compression="zstd")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def releasing_shuffles(rows: DataFrame) -> Iterator[DataFrame]:
    """Yield ``rows`` to be materialized in a ``with`` block, and delete its shuffle files on exit.

    Spark would otherwise keep the files until the plan is garbage collected.
    """
    spark, rdd = rows.sparkSession, rows._jdf.rdd()
    try:
        yield DataFrame(
            spark._jsparkSession.createDataFrame(rdd, rows._jdf.schema()), spark
        )
    finally:
        rdd.cleanShuffleDependencies(True)


def clone_session(spark: SparkSession, overrides: Mapping[str, object]) -> SparkSession:
    """Return a new session with the config of ``spark`` plus overrides; ``spark`` is unchanged."""
    session = spark.newSession()
    current_conf = session.conf.getAll
    for key, value in (spark.conf.getAll | dict(overrides)).items():
        if current_conf.get(key) == value:
            continue
        # Only some Spark configs are modifiable per session; the rest belong to the SparkContext.
        if not key.startswith("spark.") or session.conf.isModifiable(key):
            session.conf.set(key, value)
    return session


def with_session_conf(rows: DataFrame, overrides: Mapping[str, object]) -> DataFrame:
    """Bind ``rows`` to a :func:`clone_session` whose overrides apply to all downstream steps."""
    session = clone_session(rows.sparkSession, overrides)
    # A union inherits the session of its left-hand DataFrame.
    return create_local_df(session, [], rows.schema.toDDL()).unionByName(rows)


def task_count(spark: SparkSession, n_rows: int, min_rows: int, max_rows: int) -> int:
    """Return a task count for ``n_rows``: one per core, within min_rows to max_rows per task."""
    cores = spark.sparkContext.defaultParallelism
    return max(1, min(cores, n_rows // min_rows), math.ceil(n_rows / max_rows))


def repartition_scan(scan: DataFrame) -> DataFrame:
    """Repartition a scan that has fewer partitions than cores, before expensive per-row work."""
    cores = scan.sparkSession.sparkContext.defaultParallelism
    return scan.repartition(cores) if scan.rdd.getNumPartitions() < cores else scan


def run_concurrently(spark: SparkSession, jobs: Iterable[Callable[[], T]]) -> list[T]:
    """Run independent jobs in a thread pool so short ones overlap; return the results in order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        try:
            return [future.result() for future in futures]
        finally:
            pool.shutdown(cancel_futures=True)


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], ddl: str
) -> DataFrame:
    """Create a small driver-local DataFrame, e.g. of model parameters, that needs no tasks."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same columns, matching columns by name."""
    return reduce(lambda left, right: left.unionByName(right), dfs)
