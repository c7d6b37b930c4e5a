"""A static range asymmetric numeral system (Duda, 2013) with interleaved lanes (Giesen, 2014).

Symbol ``i`` of a block belongs to lane ``i mod n_lanes``. All lanes advance in lockstep and share
one stream of 32-bit words. Steps are grouped into segments, each with a checkpoint that holds the
state needed to start decoding there. The block layout (little-endian) is:

    header       magic "rANS", table checksum u32, symbols u64, lanes u32, segments u32, steps u32
    checkpoints  per segment: word offset u64, CRC-32 of its symbols u32, lane states u64
    words        u32 each
    trailer      CRC-32 of all preceding bytes, u32
"""

import math
import struct
import zlib

import numpy as np

SCALE_BITS = 20
MAX_LANES = 1024
SEGMENT_STEPS = 256

_MAGIC = b"rANS"
_HEADER = "<4sIQIII"
_HEADER_BYTES = struct.calcsize(_HEADER)
_TRAILER_BYTES = 4
_WORD_BITS = 32
_STATE_LOWER_BOUND = 2**31
_STATE_BITS = 63


class CorruptBlockError(ValueError):
    """A block is damaged, or was written with another frequency table."""


def normalise_frequencies(counts: np.ndarray) -> np.ndarray:
    """Scale counts to sum to ``2 ** SCALE_BITS``, giving each observed symbol at least 1."""
    is_observed = counts > 0
    remaining = 2**SCALE_BITS - int(is_observed.sum())
    if remaining < 0:
        raise ValueError(f"more than {2**SCALE_BITS} different symbols")
    scaled_counts = counts * (remaining / max(counts.sum(), 1))
    frequencies = is_observed + np.diff(
        np.rint(np.cumsum(scaled_counts)), prepend=0
    ).astype(np.int64)
    frequencies[counts.argmax()] += 2**SCALE_BITS - frequencies.sum()
    return frequencies


class BlockCodec:
    """Encodes and decodes independent blocks with a shared frequency table."""

    def __init__(self, frequencies: np.ndarray):
        if frequencies.sum() != 2**SCALE_BITS:
            raise ValueError(f"frequencies must sum to {2**SCALE_BITS}")
        self._frequencies = frequencies.astype(np.int64)
        self._starts = np.cumsum(self._frequencies) - self._frequencies
        symbols = np.arange(
            len(frequencies), dtype=np.min_scalar_type(len(frequencies))
        )
        self._symbol_at = np.repeat(symbols, self._frequencies)
        self._table_checksum = _checksum(frequencies)

    def encode(
        self,
        symbols: np.ndarray,
        max_lanes: int = MAX_LANES,
        segment_steps: int = SEGMENT_STEPS,
    ) -> bytes:
        """Encode the symbols as one block. Every symbol must have a non-zero frequency."""
        n_lanes = max(1, min(max_lanes, math.ceil(len(symbols) / segment_steps)))
        n_segments = max(1, math.ceil(len(symbols) / (n_lanes * segment_steps)))
        n_steps = max(1, math.ceil(len(symbols) / (n_lanes * n_segments)))
        grid = np.full((n_segments, n_steps, n_lanes), self._frequencies.argmax())
        grid.reshape(-1)[: len(symbols)] = symbols

        # rANS is last-in, first-out: encode in reverse so that decoding runs forwards.
        checkpoints = np.zeros(n_segments, _checkpoint_dtype(n_lanes))
        states = np.full(n_lanes, _STATE_LOWER_BOUND)
        word_chunks, n_words = [], 0
        for segment in reversed(range(n_segments)):
            frequencies = self._frequencies[grid[segment]]
            starts = self._starts[grid[segment]]
            if not frequencies.all():
                raise ValueError("a symbol is missing from the frequency table")
            for frequency, start in zip(frequencies[::-1], starts[::-1]):
                [overflow_lanes] = (
                    (states >> (_STATE_BITS - SCALE_BITS)) >= frequency
                ).nonzero()
                word_chunks.append(states[overflow_lanes])
                n_words += len(overflow_lanes)
                states[overflow_lanes] = word_chunks[-1] >> _WORD_BITS
                quotient, remainder = np.divmod(states, frequency)
                states = (quotient << SCALE_BITS) + remainder + start
            checkpoints[segment] = (n_words, _checksum(grid[segment]), states)
        checkpoints["position"] = n_words - checkpoints["position"]

        shape = (len(symbols), n_lanes, n_segments, n_steps)
        words = np.concatenate(word_chunks[::-1]).astype("<u4")
        header = struct.pack(_HEADER, _MAGIC, self._table_checksum, *shape)
        body = header + checkpoints.tobytes() + words.tobytes()
        return body + _build_trailer(body)

    def decode(
        self, block: bytes, start: int = 0, stop: int | None = None
    ) -> np.ndarray:
        """Decode symbols ``start`` to ``stop`` of a block as u32, skipping segments out of range."""
        body = memoryview(block)[:-_TRAILER_BYTES]
        trailer = block[-_TRAILER_BYTES:]
        if len(body) < _HEADER_BYTES or _build_trailer(body) != trailer:
            raise CorruptBlockError("the block's bytes do not match their checksum")
        magic, table_checksum, n_symbols, n_lanes, n_segments, n_steps = (
            struct.unpack_from(_HEADER, body)
        )
        if (magic, table_checksum) != (_MAGIC, self._table_checksum):
            raise CorruptBlockError(
                "the block was not written with this frequency table"
            )
        checkpoints = np.frombuffer(
            body, _checkpoint_dtype(n_lanes), n_segments, _HEADER_BYTES
        )
        words = np.frombuffer(body, "<u4", offset=_HEADER_BYTES + checkpoints.nbytes)

        stop = n_symbols if stop is None else min(stop, n_symbols)
        segment_length = n_lanes * n_steps
        selected_checkpoints = checkpoints[
            start // segment_length : math.ceil(stop / segment_length)
        ]
        grid = self._decode_segments(selected_checkpoints, words, n_steps)
        if [_checksum(segment) for segment in grid] != selected_checkpoints[
            "checksum"
        ].tolist():
            raise CorruptBlockError("the decoded symbols do not match their checksum")
        n_skipped = start // segment_length * segment_length
        return grid.reshape(-1)[start - n_skipped : stop - n_skipped]

    def _decode_segments(
        self, checkpoints: np.ndarray, words: np.ndarray, n_steps: int
    ) -> np.ndarray:
        """Decode the given segments, vectorised across all segments and lanes."""
        n_segments, n_lanes = checkpoints["states"].shape
        states = checkpoints["states"].astype(np.int64).reshape(-1)
        positions = checkpoints["position"].astype(np.int64)
        lane_offsets = np.arange(n_segments + 1) * n_lanes
        grid = np.empty((n_segments, n_steps, n_lanes), "<u4")
        for step in range(n_steps):
            slots = states & (2**SCALE_BITS - 1)
            symbols = self._symbol_at[slots].astype(np.intp)
            grid[:, step] = symbols.reshape(n_segments, n_lanes)
            states = self._frequencies[symbols] * (states >> SCALE_BITS)
            states += slots - self._starts[symbols]

            [underflow_lanes] = (states < _STATE_LOWER_BOUND).nonzero()
            bounds = underflow_lanes.searchsorted(lane_offsets)
            counts = bounds[1:] - bounds[:-1]
            word_indices = (positions - bounds[:-1]).repeat(counts) + np.arange(
                len(underflow_lanes)
            )
            states[underflow_lanes] = (states[underflow_lanes] << _WORD_BITS) | words[
                word_indices
            ]
            positions += counts
        return grid


def _checkpoint_dtype(n_lanes: int) -> np.dtype:
    return np.dtype(
        [("position", "<u8"), ("checksum", "<u4"), ("states", "<u8", (n_lanes,))]
    )


def _checksum(values: np.ndarray) -> int:
    return zlib.crc32(np.ascontiguousarray(values, "<u4"))


def _build_trailer(body: bytes) -> bytes:
    return zlib.crc32(body).to_bytes(_TRAILER_BYTES, "little")
