"""Best-fit bin packing of documents into training sequences of several allowed lengths."""

import math
from bisect import bisect_left, bisect_right, insort
from collections.abc import Mapping, Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest, lit
from pyspark.sql.types import StructType

from fraudsift.functions.sql import ceil_division, aliased_columns
from fraudsift.runtime import checkpoint_as_parquet

SEQUENCE_LENGTHS = (1024, 2048, 4096, 8192)
PIECES_PER_POOL = 20_000
MAX_TASKS = 100_000

_POOL_BITS = 32


def transformer_costs(
    lengths: Sequence[int] = SEQUENCE_LENGTHS,
    model_width: int = 4096,
    overhead: int = 64,
) -> dict[int, float]:
    """Estimate the training cost, in tokens, of a sequence of each length.

    The cost is a fixed overhead, plus the sequence's tokens including padding, plus an attention
    term of ``length / (12 * model_width)`` per token (Kaplan et al., 2020).
    """
    return {n: overhead + n * (1 + n / (12 * model_width)) for n in lengths}


def pack_documents(
    docs: DataFrame,
    costs: Mapping[int, float] | None = None,
    id_col: str = "doc_id",
    length_col: str = "n_tokens",
    pool_pieces: int = PIECES_PER_POOL,
) -> DataFrame:
    """Assign every token of every document to a sequence, returning one row per document piece.

    ``costs`` maps the allowed sequence lengths to their costs. A document is split only if it
    exceeds the maximum length, into full-length pieces and a remainder. Pieces are hash-partitioned
    into pools of about ``pool_pieces``, even when rows are heavily duplicated, and
    :func:`best_fit_decreasing` packs each pool. Only ids and lengths are shuffled, and the result
    does not depend on the input partitioning or the cluster.

    The output columns are ``doc_id``, ``piece``, ``token_start`` (within the document),
    ``n_tokens``, ``sequence_id``, ``position`` (within the sequence), ``sequence_tokens`` and
    ``capacity``.

    A document with a null or non-positive length produces one row with no tokens and no sequence.
    Null ids and duplicate rows are packed normally, and ties in length are broken by id. Other
    columns are ignored, and empty input returns no rows.
    """
    costs = dict(transformer_costs() if costs is None else costs)
    if not costs or min(costs) < 1 or min(costs.values()) <= 0:
        raise ValueError("lengths and their costs must be positive")
    max_length = max(costs)
    length = greatest(col(length_col).cast("long"), lit(0))
    doc_lengths = checkpoint_as_parquet(
        docs.select(col(id_col).alias("doc_id"), length.alias("length"))
    )
    pieces = doc_lengths.selectExpr(
        "*",
        f"explode(sequence(0, int(greatest(length - 1, 0) DIV {max_length}))) AS piece",
    ).selectExpr(
        "doc_id",
        "piece",
        f"piece * {max_length}L AS token_start",
        f"least(length - piece * {max_length}L, {max_length}) AS n_tokens",
    )
    piece_cols = pieces.columns

    def pack_pool(pool: pa.Table) -> pa.Table:
        pool = pool.sort_by(
            [(name, "ascending") for name in ("doc_id", "piece", "n_tokens")]
        )
        pool = pool.take(np.arange(len(pool)).repeat(pool["copies"].to_numpy()))
        sizes = pool["n_tokens"].to_numpy()
        bins, positions, capacities = map(
            np.array, best_fit_decreasing(sizes.tolist(), costs)
        )
        loads = np.bincount(bins, sizes).astype(np.int64)
        placements = {
            "sequence_id": (pool["pool"][0].as_py() << _POOL_BITS) + bins,
            "position": positions,
            "sequence_tokens": loads[bins],
            "capacity": capacities[bins],
        }
        return pa.table({name: pool[name] for name in piece_cols} | placements)

    non_empty = pieces.filter("n_tokens > 0")
    n_pools = max(1, math.ceil(non_empty.count() / pool_pieces))
    pooled = _distribute_to_pools(non_empty, n_pools)
    placement_ddl = (
        "sequence_id long, position long, sequence_tokens long, capacity long"
    )
    schema = StructType([*pieces.schema, *StructType.fromDDL(placement_ddl)])
    pools = pooled.repartitionById(min(n_pools, MAX_TASKS), "pool").groupBy("pool")
    packed = pools.applyInArrow(pack_pool, schema)
    return packed.unionByName(pieces.filter("n_tokens = 0"), allowMissingColumns=True)


def _distribute_to_pools(pieces: DataFrame, n_pools: int) -> DataFrame:
    """Assign pieces to pools by hash, spreading duplicates round-robin to avoid skew.

    Returns one row per distinct piece and ``pool``, with the number of ``copies`` in that pool.
    """
    piece_counts = pieces.groupBy(pieces.columns).agg(*aliased_columns(n="count(*)"))
    salted = piece_counts.selectExpr(
        "*", f"explode(sequence(0, least(n, {n_pools}) - 1)) AS turn"
    )
    pool_expr = (
        f"int((pmod(xxhash64(doc_id, piece, n_tokens), {n_pools}) + turn) % {n_pools})"
    )
    copies_expr = ceil_division("(n - turn)", n_pools)
    return salted.select(
        *pieces.columns, *aliased_columns(pool=pool_expr, copies=copies_expr)
    )


def best_fit_decreasing(
    sizes: Sequence[int], costs: Mapping[int, float]
) -> tuple[list[int], list[int], list[int]]:
    """Pack items into bins, returning each item's bin, its offset in that bin, and bin capacities.

    Items are placed, largest first, in the bin with the least free space that fits them, regardless
    of its capacity. If no bin fits, a new one is opened with the capacity that has the lowest
    expected cost per token. Finally, each bin is downsized to the cheapest capacity that holds its
    contents.
    """
    sorted_sizes = sorted(sizes)
    cumulative_sizes = list(accumulate(sorted_sizes, initial=0))
    capacities = sorted(costs)

    def estimate_cost_per_token(
        capacity: int, size: int, n_remaining: int, total_free_space: int
    ) -> float:
        """Estimate the cost per token of opening a new bin for this item.

        The expected load counts only remaining items that fit alongside it, less the free space in
        bins that are already open.
        """
        n_fitting = min(n_remaining, bisect_right(sorted_sizes, capacity - size))
        available_tokens = max(0, cumulative_sizes[n_fitting] - total_free_space)
        return costs[capacity] / min(capacity, size + available_tokens)

    bins = [0] * len(sizes)
    positions = [0] * len(sizes)
    loads = []
    open_bins: list[tuple[int, int]] = []
    total_free_space = 0
    for n_placed, item in enumerate(
        sorted(range(len(sizes)), key=lambda i: -sizes[i]), 1
    ):
        size, n_remaining = sizes[item], len(sizes) - n_placed
        best_fit_index = bisect_left(open_bins, (size, 0))
        if best_fit_index < len(open_bins):
            free_space, bin_id = open_bins.pop(best_fit_index)
        else:
            candidates = capacities[bisect_left(capacities, size) :]
            _, free_space = min(
                (estimate_cost_per_token(c, size, n_remaining, total_free_space), c)
                for c in candidates
            )
            bin_id = len(loads)
            loads.append(0)
            total_free_space += free_space
        bins[item], positions[item] = bin_id, loads[bin_id]
        loads[bin_id] += size
        total_free_space -= size
        if free_space > size:
            insort(open_bins, (free_space - size, bin_id))

    final_capacities = [
        min(capacities[bisect_left(capacities, load) :], key=costs.get)
        for load in loads
    ]
    return bins, positions, final_capacities


def build_packed_sequences(
    placements: DataFrame, tokens: DataFrame, id_bytes: int = 4
) -> DataFrame:
    """Build the packed sequences, with ``sequence_id``, ``capacity``, ``positions`` and ``ids``.

    ``tokens`` has one row per ``doc_id``, with a binary ``ids`` column of ``id_bytes`` per token,
    as read from the token files. ``positions`` holds the start offset of each piece. The output ids
    are not padded.
    """
    slice_expr = (
        f"substring(ids, int(token_start * {id_bytes} + 1), int(n_tokens * {id_bytes}))"
    )
    pieces = placements.filter("n_tokens > 0").join(
        tokens.select("doc_id", "ids"), "doc_id"
    )
    sequences = pieces.groupBy("sequence_id", "capacity").agg(
        *aliased_columns(
            parts=f"sort_array(collect_list(struct(position, {slice_expr} AS ids)))"
        )
    )
    return sequences.selectExpr(
        "sequence_id",
        "capacity",
        "parts.position AS positions",
        "aggregate(parts.ids, X'', (joined, part) -> concat(joined, part)) AS ids",
    )
