"""Stable ids for the lines of text files, independent of how Spark splits the files."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from fraudsift.functions.sql import aliased_columns
from fraudsift.runtime import checkpoint_as_parquet

# One offset per split is broadcast; this many splits cover about a petabyte of input.
MAX_BROADCAST_SPLITS = 8_000_000


def with_file_metadata(text_df: DataFrame) -> DataFrame:
    """Select ``file_name``, ``split_start`` and ``raw_line`` from Spark's text source."""
    return text_df.selectExpr(
        "_metadata.file_path AS file_name",
        "_metadata.file_block_start AS split_start",
        "value AS raw_line",
    )


def with_positions(lines: DataFrame) -> DataFrame:
    """Add ``position``, consecutive within a split. Materialize the result before assigning ids."""
    return lines.selectExpr("*", "monotonically_increasing_id() AS position")


def assign_line_ids(
    stored_lines: DataFrame, first_id: int = 1, known_files: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """Return the lines with a ``line_id``, and each file's ``n_lines`` and ``first_id``.

    A file in ``known_files`` keeps its ids if its line count is unchanged. All others are numbered
    from ``first_id`` in path order. Only per-split counts are shuffled, and nothing is collected.
    """
    per_split = stored_lines.groupBy("file_name", "split_start")
    splits = checkpoint_as_parquet(
        per_split.agg(*aliased_columns(first="min(position)", n="count(*)"))
    )
    files = splits.groupBy("file_name").agg(*aliased_columns(n_lines="sum(n)"))
    if known_files is None:
        files = files.selectExpr("*", "bigint(NULL) AS first_id")
    else:
        files = files.join(known_files, ["file_name", "n_lines"], "left")
    cumulative_new_lines = (
        "sum(IF(first_id IS NULL, n_lines, 0)) OVER (ORDER BY file_name)"
    )
    files = files.withColumn(
        "first_id",
        expr(f"coalesce(first_id, {first_id}L + {cumulative_new_lines} - n_lines)"),
    )

    preceding_lines = "sum(n) OVER (PARTITION BY file_name ORDER BY split_start) - n"
    split_key = "xxhash64(file_name, split_start) AS split"
    offsets = splits.join(files, "file_name").selectExpr(
        split_key, f"first_id + {preceding_lines} - first AS shift"
    )
    if splits.count() <= MAX_BROADCAST_SPLITS:
        offsets = broadcast(offsets)
    lines = stored_lines.selectExpr("*", split_key).join(offsets, "split")
    passthrough_cols = "* EXCEPT (split, split_start, position, shift)"
    return lines.selectExpr("position + shift AS line_id", passthrough_cols), files
