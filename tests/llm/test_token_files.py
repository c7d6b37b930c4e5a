"""Round-trip and corruption-detection tests for entropy-coded blocks and token files."""

import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from fraudsift.llm import queries
from fraudsift.llm.rans import (
    SCALE_BITS,
    BlockCodec,
    CorruptBlockError,
    normalise_frequencies,
)
from fraudsift.llm.token_files import (
    BLOCKS_DATASET,
    read_token_files,
    write_token_files,
)
from fraudsift.llm.tokenizing import TextTokenizer, resolve_tokenizer_path
from tests.llm.corpus import documents, random_text, read_stored_documents
from tests.support import to_pandas

SYMBOLS = np.random.default_rng(0).zipf(1.3, 600_000) % 50_000
CODER = BlockCodec(normalise_frequencies(np.bincount(SYMBOLS, minlength=50_001)))


def _reference_token_ids(texts):
    tokenizer = Tokenizer.from_file(
        str(resolve_tokenizer_path(queries.WORD_VOCABULARY))
    )
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for text in texts
    ]


@pytest.mark.parametrize("counts", [[0, 0], [0, 5], [1, 10**15, 1, 0], [3] * 70_000])
def test_normalised_frequencies_sum_to_scale_and_keep_rare_symbols(counts):
    frequencies = normalise_frequencies(np.array(counts))
    assert frequencies.sum() == 2**SCALE_BITS
    assert (frequencies >= np.sign(counts)).all()
    symbols = np.tile(np.flatnonzero(counts), 3)
    codec = BlockCodec(frequencies)
    np.testing.assert_array_equal(codec.decode(codec.encode(symbols)), symbols)


@settings(max_examples=100, deadline=None, derandomize=True, database=None)
@given(st.integers(0, 700), st.integers(1, 9), st.integers(1, 20), st.data())
def test_decodes_any_range_from_preceding_checkpoint(n, max_lanes, segment_steps, data):
    block = CODER.encode(SYMBOLS[:n], max_lanes, segment_steps)
    start, stop = sorted(data.draw(st.integers(0, n)) for _ in range(2))
    np.testing.assert_array_equal(CODER.decode(block), SYMBOLS[:n])
    np.testing.assert_array_equal(CODER.decode(block, start, stop), SYMBOLS[start:stop])


def test_block_size_is_close_to_entropy_bound():
    entropy_bits = -np.log2(np.bincount(SYMBOLS)[SYMBOLS] / len(SYMBOLS)).sum()
    assert entropy_bits < 8 * len(CODER.encode(SYMBOLS)) < 1.08 * entropy_bits


def test_rejects_corrupt_blocks_wrong_frequency_table_and_unknown_symbols():
    block = CODER.encode(SYMBOLS[:100])
    for offset in range(len(block)):
        with pytest.raises(CorruptBlockError):
            CODER.decode(
                block[:offset] + bytes([block[offset] ^ 1]) + block[offset + 1 :]
            )
        with pytest.raises(CorruptBlockError):
            CODER.decode(block[:offset])
    with pytest.raises(CorruptBlockError, match="frequency table"):
        BlockCodec(normalise_frequencies(np.ones(50_001))).decode(block)
    with pytest.raises(ValueError, match="missing"):
        CODER.encode(np.array([50_000]))


def test_round_trip_query_matches_reference_tokenizer(spark, odd_corpus_dir):
    actual = to_pandas(queries.token_file_round_trip(spark, odd_corpus_dir), "doc_id")
    expected = _reference_token_ids(read_stored_documents(odd_corpus_dir).text)
    assert list(actual.ids_crc32) == [
        zlib.crc32(np.array(ids, "<u4")) for ids in expected
    ]
    assert list(actual.n_tokens) == list(map(len, expected))
    assert list(actual.start) == [0, *actual.n_tokens.cumsum()[:-1]]


def test_small_blocks_and_files_preserve_order_and_support_range_reads(spark, output):
    ids = [None, *range(60), 60, 60, 2**62, 2**62 + 1]
    texts = [random_text(i % 61, 10 + i % 61 * 3) for i in range(61)] + [
        None,
        None,
        "x",
        "",
    ]
    docs = documents(
        spark, texts[::-1], ids[::-1], start=ids, n_tokens=ids
    ).repartition(5)
    tokenizer = TextTokenizer(resolve_tokenizer_path(queries.WORD_VOCABULARY), end_id=2)
    write_token_files(docs, output, tokenizer, block_tokens=500, file_tokens=1500)
    assert output.read(BLOCKS_DATASET).count() > 20

    rows = read_token_files(output).orderBy("start").collect()
    assert [row.doc_id for row in rows] == ids
    assert [
        np.frombuffer(row.ids, "<u4").tolist() for row in rows
    ] == _reference_token_ids(texts)
    assert [row.start for row in rows[1:]] == [
        row.start + row.n_tokens for row in rows[:-1]
    ]
    assert read_token_files(output, (2, 33)).orderBy("start").collect() == rows[3:35]
    assert read_token_files(output, (70, 80)).count() == 0
