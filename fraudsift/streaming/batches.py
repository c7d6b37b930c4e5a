"""Helpers for running streaming queries and writing micro-batch output idempotently."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fraudsift.runtime import clone_session
from fraudsift.sources.files import touch
from fraudsift.sources.outputs import BATCH_PART_GLOB, SNAPSHOT_MARKER, OutputFolder

# Sufficient for low-cardinality aggregations. Otherwise Spark would create a state store for each
# of the session's shuffle partitions and write files for all of them in every batch.
STATE_PARTITIONS = 4

BatchHandler = Callable[[DataFrame, int], None]


def create_small_state_session(spark: SparkSession) -> SparkSession:
    """Clone the session with few shuffle partitions, for low-cardinality streaming aggregations."""
    return clone_session(spark, {"spark.sql.shuffle.partitions": STATE_PARTITIONS})


def process_batches(
    stream_df: DataFrame,
    output: OutputFolder,
    handler: BatchHandler,
    output_mode: str = "append",
) -> None:
    """Call ``handler`` on each available micro-batch, checkpointing to the output folder."""
    query = (
        stream_df.writeStream.foreachBatch(handler)
        .outputMode(output_mode)
        .option("checkpointLocation", f"{output.path}/progress")
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def process_aggregate_batches(
    agg_df: DataFrame, output: OutputFolder, handler: BatchHandler
) -> None:
    """Run a low-cardinality aggregation in complete mode, calling ``handler`` after each batch."""
    process_batches(agg_df, output, handler, "complete")


class MicroBatchDataset:
    """A dataset with one part per micro-batch, each written at most once.

    Parts are either increments, read together with :meth:`read`, or full snapshots, of which
    :meth:`read_latest` returns the latest. ``OutputFolder.read`` handles both kinds.
    """

    def __init__(self, output: OutputFolder, name: str, are_states: bool = False):
        self.folder = output.child(name)
        if are_states:
            touch(output.spark, f"{self.folder.path}/{SNAPSHOT_MARKER}")

    @staticmethod
    def part(batch_id: int) -> str:
        """Return the name of a batch's part within :attr:`folder`."""
        return f"batch-{batch_id:09d}"

    def parts(self) -> dict[int, str]:
        """Return the path of each committed part, keyed by batch id."""
        committed_parts = self.folder.finished(BATCH_PART_GLOB)
        return {
            int(name.removeprefix("batch-")): path
            for name, path in committed_parts.items()
        }

    def add(self, batch_id: int, df: DataFrame) -> None:
        """Write a batch's part, unless a previous attempt already committed it."""
        if not self.folder.has(self.part(batch_id)):
            self.folder.write(self.part(batch_id), df)

    def read(
        self,
        schema: StructType | str,
        batch_filter: Callable[[int], bool] = lambda batch_id: True,
    ) -> DataFrame:
        """Read the parts whose batch id passes ``batch_filter`` (all parts by default)."""
        paths = (
            path for batch_id, path in self.parts().items() if batch_filter(batch_id)
        )
        return self.folder.spark.read.schema(schema).parquet(*paths)

    def read_latest(self, schema: StructType | str) -> DataFrame:
        """Read the latest part, or return an empty DataFrame if there are no parts."""
        return self.read_before(schema, max(self.parts(), default=-1) + 1)

    def read_before(self, schema: StructType | str, batch_id: int) -> DataFrame:
        """Read the part of the batch preceding ``batch_id``, without listing all parts."""
        paths = [self.folder.location(self.part(batch_id - 1))] if batch_id else []
        return self.folder.spark.read.schema(schema).parquet(*paths)


def publish_aggregate(agg_df: DataFrame, output: OutputFolder, name: str) -> DataFrame:
    """Run a low-cardinality streaming aggregation and write a full snapshot after each batch."""
    snapshots = MicroBatchDataset(output, name, are_states=True)

    def write_snapshot(batch_df: DataFrame, batch_id: int) -> None:
        # Replayed batches must be computed too, because that is what updates Spark's state store.
        snapshots.folder.write(snapshots.part(batch_id), batch_df)

    process_aggregate_batches(agg_df, output, write_snapshot)
    return snapshots.read_latest(agg_df.schema)
