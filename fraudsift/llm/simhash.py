"""Near-duplicate text detection with SimHash (Charikar, 2002) and an exact tiled self-join.

The difference between two fingerprints' popcounts is a lower bound on their Hamming distance. The
same holds for their halves, quarters and so on, summed over the parts. Distinct fingerprints are
therefore sorted by these popcounts and split into tiles. Tile pairs whose popcounts differ by more
than the radius are pruned, and the rest are compared with XOR and popcount. As the corpus grows,
fingerprints within a tile share popcounts at finer levels, so a larger fraction of pairs is pruned.
"""

from collections.abc import Callable
from dataclasses import dataclass
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col
from xxhash import xxh64_intdigest

from fraudsift.functions.sql import aliased_columns
from fraudsift.llm.batches import spare_name, with_computed_columns
from fraudsift.llm.tiles import SimilaritySpace, join_representatives, link_items
from fraudsift.runtime import checkpoint_as_parquet

SHINGLE_WORDS = 3
MAX_HAMMING_DISTANCE = 2
HASH_SEED = 42
TILE_ROWS = 2**14
MAX_BROADCAST_IDS = 2_000_000

_VOTE_BATCH_SIZE = 2**15

# Offset of each level (full fingerprint, halves, quarters, bytes, nibbles) among the 31 popcounts.
_LEVEL_STARTS = (0, 1, 3, 7, 15)


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute a text's SimHash: the bitwise majority of its shingles' XXH64 hashes, counting repeats.

    ASCII letters are lower-cased and words are split on ASCII whitespace. A text with fewer than
    ``shingle_words`` words forms a single shingle, and a text with no words has fingerprint 0.
    """
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8")
    votes = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _VOTE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _VOTE_BATCH_SIZE].view(np.uint8))
        votes += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(np.packbits(2 * votes > len(hashes)), "little")


@dataclass(frozen=True)
class PopcountSpace(SimilaritySpace):
    """Similarity space for fingerprints in the ``item`` column, with popcounts as coordinates."""

    radius: int = MAX_HAMMING_DISTANCE
    tile_rows: int = TILE_ROWS
    leaf_rows: int = 256

    def locate(self, items: pa.RecordBatch) -> np.ndarray:
        nibbles = items["item"].to_numpy()[:, None] >> np.arange(60, -1, -4) & 0xF
        levels = [np.bitwise_count(nibbles).astype(np.int8)]
        while levels[0].shape[1] > 1:
            levels.insert(0, levels[0][:, ::2] + levels[0][:, 1::2])
        return np.hstack(levels)

    def sort_keys(self, points: np.ndarray) -> np.ndarray:
        return points.view(np.uint8)

    def may_link(self, gaps: np.ndarray) -> np.ndarray:
        return np.add.reduceat(gaps, _LEVEL_STARTS, axis=-1).max(axis=-1) <= self.radius

    def matcher(self, items: pa.RecordBatch) -> Callable[[slice, slice], np.ndarray]:
        fingerprints = items["item"].to_numpy().view(np.uint64)
        return (
            lambda left, right: np.bitwise_count(
                fingerprints[left, None] ^ fingerprints[right]
            )
            <= self.radius
        )


def simhash_components(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = MAX_HAMMING_DISTANCE,
    id_col: str = "doc_id",
    text_col: str = "text",
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (a bigint) and ``component_id`` for each document.

    Documents match if their fingerprints differ in at most ``radius`` bits. Each connected component
    is identified by its smallest integer id. Fingerprints are deduplicated before comparison, so a
    large group of exact duplicates costs the same as one document.

    Null and blank texts have fingerprint 0 and are matched like any other text. Rows that share an
    id are treated as one document, but each is returned. Rows with a null id match nothing and get
    a null component. Other columns are ignored, and empty input returns no rows.
    """
    if shingle_words < 1 or radius < 0:
        raise ValueError("shingle_words must be positive, and radius not negative")

    def compute_fingerprints(texts: pa.Array) -> list:
        fingerprints = (
            fingerprint(text, shingle_words)
            for text in texts.cast(pa.binary()).to_pylist()
        )
        return [np.fromiter(fingerprints, np.uint64).view(np.int64)]

    texts_df = docs.select(
        col(id_col).cast("long").alias("doc_id"), col(text_col).alias("text")
    )
    hashed_df = with_computed_columns(
        texts_df, "text", compute_fingerprints, "fingerprint long"
    )
    fingerprints_df = checkpoint_as_parquet(hashed_df.drop("text"))
    valid_id_df = fingerprints_df.filter("doc_id IS NOT NULL").withColumn(
        "item", col("fingerprint")
    )
    items_df = valid_id_df.groupBy("item").agg(
        *aliased_columns(node="min(doc_id)", copies="count(*)")
    )
    components_df = link_items(
        checkpoint_as_parquet(items_df), PopcountSpace(radius, tile_rows)
    )
    members_df = join_representatives(
        valid_id_df, components_df.drop("node", "n_links"), ["item"]
    )
    return members_df.select("doc_id", "fingerprint", "component_id").unionByName(
        fingerprints_df.filter("doc_id IS NULL"), allowMissingColumns=True
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = MAX_HAMMING_DISTANCE,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep the document with the smallest id in each component, preserving all columns.

    If several rows share that id, the one whose text sorts first is kept. Rows with a null id are
    always kept. If at most ``MAX_BROADCAST_IDS`` ids have rows to drop, those ids are broadcast to
    avoid shuffling the texts; otherwise the texts are shuffled once, by id.
    """
    components_df = simhash_components(docs, shingle_words, radius, id_col, text_col)
    grouped_by_id = components_df.filter("doc_id IS NOT NULL").groupBy("doc_id")
    id_stats_df = grouped_by_id.agg(
        *aliased_columns(stays="min(component_id) = doc_id", n_rows="count(*)")
    )
    duplicate_ids_df = checkpoint_as_parquet(
        id_stats_df.filter("NOT stays OR n_rows > 1")
    )
    n_duplicate_ids, n_tied_ids = duplicate_ids_df.selectExpr(
        "count(*)", "count_if(stays)"
    ).first()
    join_key = spare_name("id")
    row_number_col = spare_name("place")
    has_id = col(id_col).isNotNull()

    def join_on_ids(ids_df: DataFrame, n_ids: int, how: str) -> DataFrame:
        ids_df = ids_df.select(col("doc_id").alias(join_key))
        ids_df = (
            broadcast(ids_df) if n_ids <= MAX_BROADCAST_IDS else ids_df.hint("merge")
        )
        return docs.filter(has_id).join(ids_df, col(id_col) == col(join_key), how)

    deduplicated_df = join_on_ids(duplicate_ids_df, n_duplicate_ids, "left_anti").union(
        docs.filter(~has_id)
    )
    if not n_tied_ids:
        return deduplicated_df
    tied_df = join_on_ids(duplicate_ids_df.filter("stays"), n_tied_ids, "left_semi")
    row_number = F.row_number().over(Window.partitionBy(id_col).orderBy(text_col))
    return deduplicated_df.union(
        tied_df.withColumn(row_number_col, row_number)
        .filter(col(row_number_col) == 1)
        .drop(row_number_col)
    )
