"""File listing and streaming utilities for any Hadoop-compatible file system."""

import re

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamReader

# Bounds the data a stream reprocesses after a failure, regardless of its backlog.
BATCH_BYTES_PER_CORE = 512 * 2**20

# By default, Spark ignores files that are more than a week older than the newest file.
MAX_FILE_AGE = "36500d"


def file_stream_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Create a reader that processes each file once, oldest first, in bounded micro-batches."""
    reader = spark.readStream.option("maxFileAge", MAX_FILE_AGE)
    if files_per_batch is not None:
        return reader.option("maxFilesPerTrigger", files_per_batch)
    cores = spark.sparkContext.defaultParallelism
    return reader.option("maxBytesPerTrigger", cores * BATCH_BYTES_PER_CORE)


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", str(path))


def glob(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted paths under a folder that match a glob pattern."""
    file_system, path = _resolve_hadoop_path(spark, f"{escape_glob(folder)}/{pattern}")
    return sorted(
        status.getPath().toString() for status in file_system.globStatus(path) or ()
    )


def is_file(spark: SparkSession, location: str) -> bool:
    """Return whether an existing location is a file rather than a folder."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.getFileStatus(path).isFile()


def get_size_bytes(spark: SparkSession, location: str) -> int:
    """Return the size in bytes of a file, or of all files under a folder."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.getContentSummary(path).getLength()


def touch(spark: SparkSession, location: str) -> None:
    """Create an empty file if it does not already exist."""
    file_system, path = _resolve_hadoop_path(spark, location)
    file_system.createNewFile(path)


def _resolve_hadoop_path(
    spark: SparkSession, location: str
) -> tuple[JavaObject, JavaObject]:
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
