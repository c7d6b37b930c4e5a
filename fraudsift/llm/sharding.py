"""Split a corpus into contiguous shards of nearly equal byte size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, expr, lit, octet_length

from fraudsift.llm.batches import spare_name
from fraudsift.llm.prefix_sums import PrefixSums
from fraudsift.sources.outputs import OutputFolder

MAX_SHARDS = 1_000_000
PARTITION_BYTES = 64 * 2**20


def assign_shards(
    docs: DataFrame,
    n_shards: int,
    record_bytes: int = 8,
    order_cols: Sequence[str] = ("doc_id",),
    text_col: str = "text",
    partition_bytes: int = PARTITION_BYTES,
) -> DataFrame:
    """Sort documents by ``order_cols`` and assign them to shards by cumulative byte offset.

    Adds or replaces these columns:

    - ``size``: the text's length in UTF-8 bytes (0 if null) plus ``record_bytes``;
    - ``byte_start``: the total size of all preceding documents;
    - ``shard``: which of the ``n_shards`` equal byte ranges contains the document's midpoint;
    - ``slot``: the document's consecutive zero-based index within the shard.

    A shard deviates from its target size by at most the size of the largest document. Documents are
    never split, so a very long document or a table with few rows can leave shards empty. Null keys
    sort first, ties are broken by size and text, and duplicate rows each get their own slot. Empty
    input returns no rows.

    Texts are shuffled once, into partitions of about ``partition_bytes`` regardless of the shard
    count. To colocate related texts, order by source or by text hash, and then by id. Even a skewed
    source or duplicate group that holds most of the rows is spread across many tasks.
    """
    if not 1 <= n_shards <= MAX_SHARDS or record_bytes < 1:
        raise ValueError(
            f"n_shards must be 1 to {MAX_SHARDS}, and record_bytes positive"
        )
    text_bytes = coalesce(octet_length(text_col), lit(0)).cast("long")
    sized_df = docs.drop("byte_start", "shard", "slot").withColumn(
        "size", text_bytes + record_bytes
    )
    prefix_sums = PrefixSums(sized_df, order_cols, "size", partition_bytes)

    row_number_col = spare_name("number")
    first_row_col = spare_name("first")
    doubled_midpoint = "CAST(2 * byte_start + size AS DECIMAL(20))"
    shard = expr(
        f"int(({doubled_midpoint} * {n_shards}) DIV {2 * max(prefix_sums.total, 1)})"
    )
    shard_starts = prefix_sums.attach(
        prefix_sums.weights, "byte_start", row_number_col
    ).groupBy(shard.alias("shard"))
    shard_starts = shard_starts.agg(F.min(row_number_col).alias(first_row_col))

    sharded_df = prefix_sums.attach(
        sized_df, "byte_start", row_number_col, [text_col]
    ).withColumn("shard", shard)
    indexed_df = sharded_df.join(broadcast(shard_starts), "shard").select(
        sharded_df["*"], (col(row_number_col) - col(first_row_col)).alias("slot")
    )
    return indexed_df.drop(row_number_col)


def write_shards(
    sharded_df: DataFrame, output: OutputFolder, name: str = "shards"
) -> DataFrame:
    """Write the result of :func:`assign_shards` and return the stored table.

    Each shard is a partition directory whose files, read in name order, are sorted by ``slot``.
    """
    return output.write(
        name, sharded_df.sortWithinPartitions("shard", "slot"), ["shard"]
    )
