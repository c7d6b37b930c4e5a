"""Store a tokenised corpus as entropy-coded files that support parallel and partial reads.

A corpus consists of two datasets. ``token_blocks`` has one row per ``rans`` block, with the ids
and lengths of its documents; files and rows are sorted by document id. ``token_frequencies`` is
the frequency table shared by all blocks. Parquet is only the container format: it lets Spark
commit the files safely on any file system and skip blocks by document id.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import from_arrow_schema

from fraudsift.llm.batches import (
    get_data_and_offsets,
    array_from_buffer,
    broadcast_factory,
    iter_slices,
    sum_arrays,
)
from fraudsift.llm.prefix_sums import PrefixSums
from fraudsift.llm.rans import BlockCodec, normalise_frequencies
from fraudsift.llm.tokenizing import TextTokenizer
from fraudsift.runtime import checkpoint_as_parquet, create_local_df
from fraudsift.sources.outputs import OutputFolder

BLOCK_TOKENS = 2**20
FILE_TOKENS = 2**24

BLOCKS_DATASET = "token_blocks"
FREQUENCIES_DATASET = "token_frequencies"

_BLOCK_SCHEMA = pa.schema(
    {
        "first_id": pa.int64(),
        "last_id": pa.int64(),
        "start": pa.int64(),
        "doc_ids": pa.list_(pa.int64()),
        "doc_tokens": pa.list_(pa.int64()),
        "block": pa.binary(),
    }
)


def write_token_files(
    docs: DataFrame,
    output: OutputFolder,
    tokenizer: TextTokenizer,
    id_col: str = "doc_id",
    text_col: str = "text",
    block_tokens: int = BLOCK_TOKENS,
    file_tokens: int = FILE_TOKENS,
) -> None:
    """Tokenise each text once and write the token ids, sorted by the integer ``id_col`` ascending.

    Frequencies are computed over all tokens. A block contains whole documents and has at most
    ``block_tokens`` tokens, unless a single document is longer. Null texts are treated as empty.
    Null ids sort first, ties are broken by length and content, and duplicate rows are preserved.
    Other columns are ignored. Empty input produces no blocks.
    """
    spark = docs.sparkSession
    id_type = tokenizer.id_type
    n_ids = tokenizer.n_ids
    texts_df = docs.select(
        col(id_col).cast("long").alias("doc_id"), col(text_col).alias("text")
    )
    tokens_df = checkpoint_as_parquet(tokenizer.with_ids(texts_df).drop("text"))

    def count_token_ids(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for token_ids in iter_slices(batch["ids"]):
            yield np.bincount(
                get_data_and_offsets(token_ids)[0].view(id_type), minlength=n_ids
            )

    frequencies = normalise_frequencies(
        sum_arrays(tokens_df.select("ids"), count_token_ids, [n_ids])
    )
    get_codec = broadcast_factory(spark, partial(BlockCodec, frequencies))

    def encode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block_docs in _group_into_blocks(batches, block_tokens):
            id_bounds = pc.min_max(block_docs["doc_id"]).as_py()
            row = {
                "first_id": id_bounds["min"],
                "last_id": id_bounds["max"],
                "start": block_docs["start"][0].as_py(),
                "doc_ids": block_docs["doc_id"].to_pylist(),
                "doc_tokens": block_docs["n_tokens"].to_numpy(),
                "block": get_codec().encode(
                    get_data_and_offsets(block_docs["ids"])[0].view(id_type)
                ),
            }
            yield pa.RecordBatch.from_pylist([row], _BLOCK_SCHEMA)

    prefix_sums = PrefixSums(tokens_df, ["doc_id"], "n_tokens", file_tokens)
    sorted_df = prefix_sums.attach(tokens_df, "start", "number", ["ids"]).drop("number")
    output.write(
        BLOCKS_DATASET,
        sorted_df.mapInArrow(encode_blocks, from_arrow_schema(_BLOCK_SCHEMA)),
    )

    # Write the frequency table last and record the blocks' version in it, so that readers never
    # mix output from two runs.
    version = output.location(BLOCKS_DATASET).rpartition("/")[2]
    frequency_rows = [(version, frequencies.tolist())]
    output.write(
        FREQUENCIES_DATASET,
        create_local_df(spark, frequency_rows, "blocks string, frequencies array<int>"),
    )


def read_token_files(
    output: OutputFolder, id_range: tuple[int, int] | None = None
) -> DataFrame:
    """Read the stored documents, optionally filtered to an inclusive id range.

    The columns are ``doc_id``, ``start`` (the total token count of all preceding documents),
    ``n_tokens`` and ``ids`` (little-endian unsigned 32-bit integers packed as binary). Only the
    segments containing the requested documents are decoded. A corrupt block fails the job with a
    ``CorruptBlockError``.
    """
    frequency_row = output.read(FREQUENCIES_DATASET).first()
    get_codec = broadcast_factory(
        output.spark, partial(BlockCodec, np.array(frequency_row.frequencies))
    )
    blocks_df = output.spark.read.parquet(
        f"{output.path}/{BLOCKS_DATASET}/{frequency_row.blocks}"
    )
    if id_range is not None:
        min_id, max_id = id_range
        blocks_df = blocks_df.where(
            (col("last_id") >= min_id) & (col("first_id") <= max_id)
        )

    def decode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_struct_array()):
            doc_ids = row["doc_ids"].values
            start, stop = _find_id_range_bounds(doc_ids, id_range)
            offsets = np.cumsum([0, *row["doc_tokens"].as_py()])[start : stop + 1]
            token_ids = get_codec().decode(
                row["block"].as_py(), int(offsets[0]), int(offsets[-1])
            )
            yield pa.record_batch(
                {
                    "doc_id": doc_ids[start:stop],
                    "start": row["start"].as_py() + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": array_from_buffer(token_ids, offsets - offsets[0]),
                }
            )

    return blocks_df.mapInArrow(
        decode_blocks, "doc_id long, start long, n_tokens long, ids binary"
    )


def _group_into_blocks(
    batches: Iterator[pa.RecordBatch], block_tokens: int
) -> Iterator[pa.RecordBatch]:
    """Regroup consecutive documents into one record batch per block."""
    buffered, remaining_tokens = [], block_tokens
    for batch in batches:
        while len(batch):
            cumulative_tokens = np.cumsum(batch["n_tokens"].to_numpy())
            n_docs = max(
                int(cumulative_tokens.searchsorted(remaining_tokens, "right")),
                0 if buffered else 1,
            )
            if n_docs:
                buffered.append(batch[:n_docs])
                remaining_tokens -= int(cumulative_tokens[n_docs - 1])
            batch = batch[n_docs:]
            if len(batch):
                yield pa.concat_batches(buffered)
                buffered, remaining_tokens = [], block_tokens
    if buffered:
        yield pa.concat_batches(buffered)


def _find_id_range_bounds(
    doc_ids: pa.Array, id_range: tuple[int, int] | None
) -> tuple[int, int]:
    """Return the start and stop indices of ``id_range`` within a block's sorted document ids."""
    if id_range is None:
        return 0, len(doc_ids)
    non_null_ids = doc_ids.drop_null().to_numpy()
    start = non_null_ids.searchsorted(id_range[0])
    stop = non_null_ids.searchsorted(id_range[1], "right")
    return doc_ids.null_count + int(start), doc_ids.null_count + int(max(start, stop))
