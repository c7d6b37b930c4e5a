"""Byte-level byte-pair encoding and streaming decoding of full texts.

Token ids are stored in a binary column as little-endian unsigned 32-bit integers, which a trainer
can memory-map directly: ``numpy.frombuffer(ids, "<u4")``.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from tokenizers import Regex
from tokenizers.normalizers import Replace

from fraudsift.llm.batches import (
    get_data_and_offsets,
    array_from_buffer,
    broadcast_factory,
    with_computed_columns,
)
from fraudsift.llm.bpe_transducer import BpeTransducer, MergeTable, read_ranks
from fraudsift.llm.pieces import PieceEncoder
from fraudsift.llm.utf8 import REPLACEMENT_BYTES, Utf8StateMachine

# Standard pre-tokenization pattern for byte-level BPE. Merges never cross a match boundary.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

ID_TYPE = np.dtype("<u4")


class ByteBpeTokenizer:
    """A byte-level BPE tokenizer loaded from a rank file, without special tokens.

    Every method preserves all rows and columns, except that output columns overwrite existing ones
    of the same name. Nulls are treated as empty, texts are never truncated, and no shuffle occurs.
    """

    def __init__(self, rank_file: str | Path):
        self._merges = MergeTable(read_ranks(rank_file))

    def encode(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Tokenize the text, adding the ``n_tokens`` and ``ids`` columns."""
        get_encoder = broadcast_factory(
            docs.sparkSession, partial(_encoder, self._merges)
        )
        return with_computed_columns(
            docs,
            text_col,
            lambda texts: _encode(get_encoder(), texts),
            "n_tokens long, ids binary",
        )

    def decode(self, df: DataFrame, ids_col: str = "ids") -> DataFrame:
        """Add the ``decoded`` column, replacing unknown ids and malformed bytes with U+FFFD."""
        get_decoder = broadcast_factory(
            df.sparkSession, partial(StreamDecoder, self._merges.ranks)
        )
        return with_computed_columns(
            df, ids_col, lambda ids: [_decode(get_decoder(), ids)], "decoded string"
        )

    def round_trip(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Apply :meth:`encode` and then :meth:`decode` in a single Python process per task."""
        merges = self._merges
        get_codec = broadcast_factory(
            docs.sparkSession, lambda: (_encoder(merges), StreamDecoder(merges.ranks))
        )

        def encode_and_decode(texts: pa.Array) -> list:
            encoder, decoder = get_codec()
            n_tokens, ids = _encode(encoder, texts)
            return [n_tokens, ids, _decode(decoder, ids)]

        output_ddl = "n_tokens long, ids binary, decoded string"
        return with_computed_columns(docs, text_col, encode_and_decode, output_ddl)


class StreamDecoder:
    """Incrementally decodes token ids into valid UTF-8, accepting chunks of any size."""

    def __init__(self, ranks: Mapping[bytes, int]):
        id_to_token = [REPLACEMENT_BYTES] * (max(ranks.values()) + 2)
        for token, rank in ranks.items():
            id_to_token[rank] = token
        self._spellings = pa.array(id_to_token, pa.binary())
        self._is_fragment = np.array(
            [
                not token.isascii() and Utf8StateMachine().feed(token) != token
                for token in id_to_token
            ]
        )
        self._machine = Utf8StateMachine()

    def feed(self, ids: Sequence[int]) -> bytes:
        """Decode the next chunk of ids and return the characters it completes.

        Tokens made of complete characters take the UTF-8 state machine from its start state back to
        it, so runs of them are copied directly and only fragments are fed through the machine.
        """
        clamped_ids = np.minimum(np.asarray(ids, np.int64), len(self._spellings) - 1)
        data, offsets = get_data_and_offsets(self._spellings.take(clamped_ids))
        raw_bytes, parts, position = data.tobytes(), [], 0
        [fragments] = self._is_fragment[clamped_ids].nonzero()
        for start, stop in zip(
            offsets[fragments].tolist(), offsets[fragments + 1].tolist()
        ):
            if position < start:
                parts += self._machine.finish(), raw_bytes[position:start]
            parts.append(self._machine.feed(raw_bytes[start:stop]))
            position = stop
        if position < len(raw_bytes):
            parts += self._machine.finish(), raw_bytes[position:]
        return b"".join(parts)

    def finish(self) -> bytes:
        """Flush the decoder and reset it for the next text."""
        return self._machine.finish()


def build_pretokenizer() -> Callable[[str], list[str]]:
    """Build a function that splits a text into matches of ``SPLIT_PATTERN``.

    The ``regex`` module supports a newer Unicode version than tokenizer libraries, which treat
    recently added letters and numbers as symbols. For consistency, those characters are masked
    with a placeholder symbol during matching.
    """
    alphanumeric = r"[\p{L}\p{N}]+"
    all_chars = np.arange(0x110000, dtype="<u4").tobytes().decode("utf-32-le", "ignore")
    alnum_chars = "".join(regex.findall(alphanumeric, all_chars))
    mask_table = dict.fromkeys(
        map(ord, Replace(Regex(alphanumeric), "").normalize_str(alnum_chars)), "?"
    )
    pattern = regex.compile(SPLIT_PATTERN)

    def pretokenize(text: str) -> list[str]:
        if text.isascii() or (masked := text.translate(mask_table)) == text:
            return pattern.findall(text)
        return [text[match.start() : match.end()] for match in pattern.finditer(masked)]

    return pretokenize


def _encoder(merges: MergeTable) -> PieceEncoder:
    """Build the encoder. Pieces end on pre-token boundaries, so they encode independently."""
    transduce = BpeTransducer(merges).encode
    pretokenize = build_pretokenizer()

    def encode_piece(piece: str) -> list[int]:
        return [
            token for match in pretokenize(piece) for token in transduce(match.encode())
        ]

    return PieceEncoder(lambda pieces: list(map(encode_piece, pieces.to_pylist())))


def _encode(encoder: PieceEncoder, texts: pa.Array) -> list:
    ids, offsets = encoder.encode(texts)
    return [
        np.diff(offsets),
        array_from_buffer(ids.astype(ID_TYPE, copy=False), offsets),
    ]


def _decode(decoder: StreamDecoder, packed_ids: pa.Array) -> list[bytes]:
    data, offsets = get_data_and_offsets(packed_ids)
    return [
        decoder.feed(data[start:stop].view(ID_TYPE)) + decoder.finish()
        for start, stop in pairwise(offsets.tolist())
    ]
