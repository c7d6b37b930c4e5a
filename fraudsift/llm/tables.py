"""Readers for the corpus tables in a data directory, each stored as ``<name>.parquet``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from fraudsift.sources.files import get_size_bytes

# Below this many bytes per core, Spark creates fewer input splits than there are cores.
SPLIT_BYTES = 4 * 2**20


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``.

    Small inputs are repartitioned to use every core.
    """
    path = f"{data_dir}/documents.parquet"
    n_cores = spark.sparkContext.defaultParallelism
    docs = spark.read.parquet(path)
    is_small = (
        len(docs.inputFiles()) < n_cores
        and get_size_bytes(spark, path) < n_cores * SPLIT_BYTES
    )
    return docs.repartition(n_cores) if is_small else docs


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels table: ``doc_id``, ``quality`` and ``toxic``, for a subset of the documents."""
    return spark.read.parquet(f"{data_dir}/labels.parquet")


def read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the embeddings table: ``vec_id``, ``embedding`` and ``label``."""
    return spark.read.parquet(f"{data_dir}/embeddings.parquet")


def in_fold(fold: int, n_folds: int) -> Column:
    """Return a predicate for rows in ``fold``, by CRC-32 of the decimal ``doc_id`` mod ``n_folds``."""
    return crc32(col("doc_id").cast("string").cast("binary")) % n_folds == fold
