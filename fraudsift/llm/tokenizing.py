"""Compute token ids and token counts using a ``tokenizers`` library tokenizer file."""

import os
from functools import partial
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from fraudsift.llm.batches import (
    array_from_buffer,
    broadcast_factory,
    with_computed_columns,
)
from fraudsift.llm.pieces import PieceEncoder

_SENTENCE_WORDS = 64


def resolve_tokenizer_path(name: str, directory: str | None = None) -> Path:
    """Return the path of a vocabulary file in ``directory``, which defaults to ``TOKENIZER_DIR``."""
    return Path(directory or os.environ["TOKENIZER_DIR"]) / name


class TextTokenizer:
    """Encodes whole texts without adding special tokens, and appends ``end_id`` to each.

    Null texts are treated as empty, so they encode to just the end id. The tokenizer file is read
    on the driver and its contents are broadcast to the executors.

    With ``by_word``, each distinct word is encoded only once, which is several times faster. The
    ids are identical provided that the tokenizer splits before whitespace and between letters and
    punctuation, and does not insert any spaces itself.
    """

    def __init__(self, path: str | Path, end_id: int, by_word: bool = False):
        tokenizer_json = Path(path).read_text(encoding="utf-8")
        self.n_ids = (
            max(end_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values()) + 1
        )
        self.id_type = np.dtype("<u2" if self.n_ids <= 2**16 else "<u4")
        self._recipe = partial(_Encoder, tokenizer_json, end_id, by_word)

    def with_counts(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Add ``n_tokens``, the token count including the end id."""
        get_encoder = broadcast_factory(docs.sparkSession, self._recipe)
        return with_computed_columns(
            docs,
            text_col,
            lambda texts: [np.diff(get_encoder()(texts)[1])],
            "n_tokens long",
        )

    def with_ids(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Add ``n_tokens`` and ``ids``, a binary column of packed ``id_type`` integers."""
        get_encoder = broadcast_factory(docs.sparkSession, self._recipe)
        id_type = self.id_type

        def encode(texts: pa.Array) -> list:
            ids, offsets = get_encoder()(texts)
            return [np.diff(offsets), array_from_buffer(ids.astype(id_type), offsets)]

        return with_computed_columns(
            docs, text_col, encode, "n_tokens long, ids binary"
        )


class _Encoder:
    """Executor-side wrapper around the tokenizer."""

    def __init__(self, tokenizer_json: str, end_id: int, by_word: bool):
        # Spark already runs one task per core, so the library's own parallelism is not needed.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._end_id = end_id
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = PieceEncoder(self._encode_pieces) if by_word else None

        vocabulary = self._tokenizer.get_vocab()
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None) or ()
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self._ends_word[list(vocabulary.values())] = [
            token.endswith(suffix) for token in vocabulary
        ]

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and their ``n + 1`` offsets."""
        if self._by_word:
            ids, offsets = self._by_word.encode(texts)
        else:
            id_lists = self._encode_each(texts.to_pylist())
            ids = id_lists.values.to_numpy()
            offsets = id_lists.offsets.to_numpy()
        return np.insert(ids, offsets[1:], self._end_id), offsets + np.arange(
            len(offsets)
        )

    def _encode_pieces(self, pieces: pa.Array) -> pa.ListArray:
        """Encode each piece, batching alphabetic words into sentences.

        Per-call overhead accounts for half of the library's run time. Batching requires a
        vocabulary with end-of-word markers, so that the ids can be split back into words.
        """
        is_alpha = pc.utf8_is_alpha(pc.ascii_ltrim_whitespace(pieces))
        words = pieces.filter(is_alpha).to_pylist() if self._ends_word.any() else []
        sentences = list(map(" ".join, batched(words, _SENTENCE_WORDS)))
        ids = self._encode_each(sentences).values
        end_offsets = np.flatnonzero(self._ends_word[ids.to_numpy()]) + 1
        if not words or len(end_offsets) != len(words):
            return self._encode_each(pieces.to_pylist())

        non_alpha_ids = self._encode_each(
            pieces.filter(pc.invert(is_alpha)).to_pylist()
        )
        combined = pa.concat_arrays(
            [non_alpha_ids, pa.ListArray.from_arrays(np.append(0, end_offsets), ids)]
        )
        return combined.take(pc.sort_indices(pc.sort_indices(is_alpha)))

    def _encode_each(self, strings: list[str]) -> pa.ListArray:
        encodings = self._tokenizer.encode_batch_fast(strings, add_special_tokens=False)
        return pa.array([encoding.ids for encoding in encodings], pa.list_(pa.uint32()))
