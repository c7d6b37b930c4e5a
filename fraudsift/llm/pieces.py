"""Pre-tokenisation and cached encoding of texts, so that each distinct word is encoded only once."""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fraudsift.llm.batches import get_data_and_offsets, array_from_buffer

CACHE_BYTES = 48 * 2**20


def split_pieces(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into word-like pieces, returning the pieces and ``n + 1`` per-text offsets.

    The split is lossless. Boundaries fall where whitespace follows a visible ASCII character,
    before a space that precedes one, and between an ASCII letter and a full stop or comma.
    """
    data, offsets = get_data_and_offsets(texts)
    before, after = data[:-1], data[1:]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = (before == ord(" ")) & _in_char_range(after, "!~")
    # The byte after a trailing space belongs to the next text, so it must not trigger a split.
    is_boundary[offsets - 1] = False
    is_boundary[1:-1] |= _in_char_range(before, "!~") & (
        (after == ord(" ")) | _in_char_range(after, "\t\r")
    )
    is_boundary[1:-1] |= _in_char_range(before | 0x20, "az") & (
        (after == ord(".")) | (after == ord(","))
    )
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return array_from_buffer(data, boundaries, pa.string()), np.searchsorted(
        boundaries, offsets
    )


def _in_char_range(data: np.ndarray, bounds: str) -> np.ndarray:
    return (data >= ord(bounds[0])) & (data <= ord(bounds[1]))


class PieceEncoder:
    """Encodes texts as integer codes, using a function that encodes an array of pieces.

    Results are cached in Arrow arrays of at most ``cache_bytes``. When the cache is full, the newer
    half is evicted, since frequent words tend to be seen early.
    """

    def __init__(
        self,
        encode_pieces: Callable[[pa.Array], Sequence[Sequence[int]] | pa.ListArray],
        cache_bytes: int = CACHE_BYTES,
    ):
        self._encode_pieces = encode_pieces
        self._cache_bytes = cache_bytes
        self._pieces = pa.array([], pa.string())
        self._codes = pa.array([], pa.list_(pa.uint32()))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated codes of all texts and the ``n + 1`` offsets that delimit them."""
        pieces, piece_offsets = split_pieces(texts)
        dict_encoded = pieces.dictionary_encode()
        cache_indices = self._remember(dict_encoded.dictionary)
        codes = self._codes.take(cache_indices).take(dict_encoded.indices)
        while self._pieces.nbytes + self._codes.nbytes > self._cache_bytes and len(
            self._pieces
        ):
            half = len(self._pieces) // 2
            self._pieces, self._codes = self._pieces[:half], self._codes[:half]
        return codes.values.to_numpy(), codes.offsets.to_numpy()[piece_offsets]

    def _remember(
        self, distinct_pieces: pa.Array, batch_size: int = 8192
    ) -> np.ndarray:
        """Encode and cache any uncached pieces, and return the cache index of every piece."""
        input_indices = (
            pc.index_in(self._pieces, value_set=distinct_pieces)
            .fill_null(-1)
            .to_numpy()
        )
        hits = np.flatnonzero(input_indices >= 0)
        cache_indices = np.full(len(distinct_pieces), -1)
        cache_indices[input_indices[hits]] = hits

        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._pieces) + np.arange(len(misses))
        new_pieces = distinct_pieces.take(misses)
        codes = [
            pa.array(
                self._encode_pieces(new_pieces[start : start + batch_size]),
                self._codes.type,
            )
            for start in range(0, len(new_pieces), batch_size)
        ]
        self._pieces = pa.concat_arrays([self._pieces, new_pieces])
        self._codes = pa.concat_arrays([self._codes, *codes])
        return cache_indices
