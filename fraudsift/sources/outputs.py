"""Versioned storage for a job's output datasets."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from fraudsift.runtime import run_concurrently, new_scratch_path, create_local_df
from fraudsift.sources.files import glob, touch

_VERSION_GLOB = "v" + "[0-9]" * 6
_SUCCESS_MARKER = "_SUCCESS"
_RUN_SETTINGS_NAME = "run_settings"
_FINISHED_STAGES_NAME = "finished_stages"

# Streams write one part per batch. The marker means each part is a snapshot replacing the last.
BATCH_PART_GLOB = "batch-*"
SNAPSHOT_MARKER = "_STATES"


class OutputFolder:
    """Named, versioned datasets under one path, on any file system that Spark can write to.

    Each write goes to a new folder, ``<path>/<name>/v000001`` and so on, and atomically supersedes
    the previous version once its success marker is written. A failed job therefore never leaves a
    dataset partially overwritten, and no job has to delete anything.

    If no path is given, a new folder in the session's shared scratch space is used.
    """

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spark = spark
        self.path = (
            new_scratch_path(spark, "output") if path is None else str(path).rstrip("/")
        )

    def child(self, name: str) -> "OutputFolder":
        """Return a subfolder for one part of a larger job."""
        return OutputFolder(self.spark, f"{self.path}/{name}")

    def write(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write a new version of a Parquet dataset and read it back."""
        path = self._next_version(name)
        df.write.parquet(path, partitionBy=list(partition_by) or None)
        return self.spark.read.schema(df.schema).parquet(path).selectExpr(*df.columns)

    def write_csv(self, name: str, df: DataFrame) -> DataFrame:
        """Write a new version of a CSV dataset with headers and read it back."""
        path = self._next_version(name)
        df.write.csv(path, header=True, escape='"')
        return self.spark.read.csv(
            path, df.schema, header=True, escape='"', mode="FAILFAST"
        )

    def write_with(self, name: str, save: Callable[[str], object]) -> None:
        """Write a new version of a dataset in any format by calling ``save`` with its path."""
        path = self._next_version(name)
        save(path)
        touch(self.spark, f"{path}/{_SUCCESS_MARKER}")

    def write_all(self, **builders: Callable[[], DataFrame]) -> dict[str, DataFrame]:
        """Build and write independent datasets concurrently, each named by its keyword."""

        def build_and_write(name: str) -> DataFrame:
            return self.write(name, builders[name]())

        written_dfs = run_concurrently(
            self.spark, (partial(build_and_write, name) for name in builders)
        )
        return dict(zip(builders, written_dfs))

    def claim(self, **settings: object) -> None:
        """Record a resumable job's settings; raise if they differ from those already stored."""
        requested = sorted((name, str(value)) for name, value in settings.items())
        if not self.has(_RUN_SETTINGS_NAME):
            settings_df = create_local_df(
                self.spark, requested, "setting string, value string"
            )
            self.write(_RUN_SETTINGS_NAME, settings_df.coalesce(1))
        elif (
            stored := sorted(map(tuple, self.read(_RUN_SETTINGS_NAME).collect()))
        ) != requested:
            raise ValueError(
                f"{self.path} holds a run with {dict(stored)}, not {dict(requested)}"
            )

    def mark(self, stage: str) -> None:
        """Mark a stage of a resumable job as complete, once all its datasets are written."""
        touch(self.spark, f"{self.path}/{_FINISHED_STAGES_NAME}/{stage}")

    def is_marked(self, stage: str) -> bool:
        """Return whether :meth:`mark` was called for the stage, in this run or an earlier one."""
        return bool(glob(self.spark, self.path, f"{_FINISHED_STAGES_NAME}/{stage}"))

    def has(self, name: str) -> bool:
        """Return whether the dataset has a committed version."""
        return bool(self.finished(name))

    def read(self, name: str) -> DataFrame:
        """Read the current version of a Parquet dataset written by a batch or streaming job."""
        paths = list(self.finished(f"{name}/{BATCH_PART_GLOB}").values()) or [
            self.location(name)
        ]
        if len(paths) > 1 and glob(self.spark, self.path, f"{name}/{SNAPSHOT_MARKER}"):
            paths = paths[-1:]
        return self.spark.read.parquet(*paths)

    def location(self, name: str) -> str:
        """Return the path of a dataset's current version."""
        committed_paths = self.finished(name)
        if not committed_paths:
            raise FileNotFoundError(f"no finished dataset {name!r} in {self.path}")
        [path] = committed_paths.values()
        return path

    def finished(self, pattern: str) -> dict[str, str]:
        """Map the base name of each dataset matching a glob to its latest committed path."""
        markers = glob(
            self.spark, self.path, f"{pattern}/{_VERSION_GLOB}/{_SUCCESS_MARKER}"
        )
        return {
            marker.split("/")[-3]: marker.removesuffix(f"/{_SUCCESS_MARKER}")
            for marker in markers
        }

    def _next_version(self, name: str) -> str:
        """Return the path for a dataset's next version, skipping past any uncommitted writes."""
        version_paths = glob(self.spark, self.path, f"{name}/{_VERSION_GLOB}")
        last_version = (
            int(version_paths[-1].rpartition("/v")[2]) if version_paths else 0
        )
        return f"{self.path}/{name}/v{last_version + 1:06d}"
