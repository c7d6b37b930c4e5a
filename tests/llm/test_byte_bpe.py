"""Tests of the BPE transducer against tiktoken and the UTF-8 state machine against Python's codec."""

import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from fraudsift.llm import queries
from fraudsift.llm.bpe_transducer import BpeTransducer, MergeTable, read_ranks
from fraudsift.llm.byte_bpe import (
    SPLIT_PATTERN,
    ByteBpeTokenizer,
    StreamDecoder,
    build_pretokenizer,
)
from fraudsift.llm.pieces import PieceEncoder, split_pieces
from fraudsift.llm.tokenizing import resolve_tokenizer_path
from fraudsift.llm.utf8 import Utf8StateMachine
from tests.llm import plain
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, read_stored_documents
from tests.support import to_pandas

_edge_case_texts = st.text(" \n\t\xa0 'stl.,1é日😀=-") | st.text(
    st.characters(codec="utf-8")
)
_edge_case_bytes = st.lists(
    st.sampled_from(b"a\x80\x8f\x9f\xa0\xbf\xc0\xc3\xe0\xed\xf0\xf4\xff")
)


@pytest.fixture(scope="module")
def rank_file():
    return resolve_tokenizer_path(queries.BYTE_VOCABULARY)


@pytest.mark.parametrize(
    "name", [queries.BYTE_VOCABULARY, "byte_bpe_multi_50k.tiktoken"]
)
def test_transducer_matches_tiktoken_despite_cache_eviction(name):
    ranks = read_ranks(resolve_tokenizer_path(name))
    reference = plain.load_tiktoken_encoding(resolve_tokenizer_path(name))
    transducer = BpeTransducer(MergeTable(ranks), max_arcs=5000)
    rng = random.Random(0)
    tokens = [token.decode(errors="ignore").strip() for token in ranks]
    texts = ["".join(rng.choices(tokens, k=4)) for _ in range(1500)]
    texts += [
        unit * n
        for unit in ("a", "=", "-", "0", "ha", "日", "ÃÂ")
        for n in range(1, 140)
    ]
    for text in texts:
        matches = regex.findall(SPLIT_PATTERN, text)
        actual = [
            token for match in matches for token in transducer.encode(match.encode())
        ]
        assert actual == reference.encode_ordinary(text)


def test_bounded_lookahead_limits_state_count_on_long_runs(rank_file):
    transducer = BpeTransducer(MergeTable(read_ranks(rank_file)))
    transducer.encode(b"=" * 1000)
    n_states = transducer.n_states
    transducer.encode(b"=" * 100_000)
    assert transducer.n_states == n_states < 300


def test_merge_table_rejects_tokens_without_a_merge():
    single_bytes = {bytes([byte]): byte for byte in range(256)}
    with pytest.raises(ValueError, match="no merge"):
        MergeTable(single_bytes | {b"abc": 256})


@settings(max_examples=500, deadline=None, derandomize=True, database=None)
@given(st.lists(_edge_case_texts, min_size=1, max_size=4))
def test_piece_boundaries_align_with_split_pattern(texts):
    pieces, offsets = split_pieces(pa.array(["skipped", *texts])[1:])
    for text, start, stop in zip(texts, offsets, offsets[1:]):
        text_pieces = pieces[start:stop].to_pylist()
        matches = [
            match
            for piece in text_pieces
            for match in regex.findall(SPLIT_PATTERN, piece)
        ]
        assert matches == regex.findall(SPLIT_PATTERN, text)


@pytest.mark.parametrize(("name", "member"), [(r"\p{L}", "a"), (r"\p{N}", "1")])
def test_unicode_character_classes_match_tiktoken(name, member):
    characters = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x40000)]))
    ranks = {bytes([byte]): byte for byte in range(256)}
    reference = tiktoken.Encoding(
        "class", pat_str=name, mergeable_ranks=ranks, special_tokens={}
    )
    pretokenize = build_pretokenizer()
    class_members = {
        char for char in characters if len(pretokenize(member + char)) == 1
    }
    assert class_members == set(reference.decode(reference.encode_ordinary(characters)))


def test_full_cache_does_not_change_results():
    encoder = PieceEncoder(
        lambda pieces: [list(p.as_py().encode()) for p in pieces], cache_bytes=300
    )
    for text in [text or "" for text in EDGE_CASE_TEXTS] * 2:
        assert bytes(encoder.encode(pa.array([text]))[0].tolist()) == text.encode()


@settings(max_examples=500, deadline=None, derandomize=True, database=None)
@given(st.lists(_edge_case_bytes.map(bytes) | st.binary(max_size=5)))
def test_state_machine_replaces_invalid_utf8_like_standard_codec(chunks):
    machine = Utf8StateMachine()
    actual = b"".join(map(machine.feed, chunks)) + machine.finish()
    assert actual.decode() == b"".join(chunks).decode(errors="replace")


def test_stream_decoder_handles_incremental_and_shuffled_ids(rank_file):
    decoder = StreamDecoder(read_ranks(rank_file))
    reference = plain.load_tiktoken_encoding(rank_file)
    text = "naïve 日本語 👩‍👩‍👧!"
    ids = reference.encode_ordinary(text)
    chunks = [decoder.feed([token]).decode() for token in ids]
    assert "" in chunks
    assert "".join(chunks) == text
    for seed in range(50):
        shuffled_ids = random.Random(seed).sample(ids, len(ids))
        assert (
            decoder.feed(shuffled_ids) + decoder.finish()
        ).decode() == reference.decode(shuffled_ids)
    assert decoder.feed([2**32 - 1]).decode() == "\N{REPLACEMENT CHARACTER}"


def test_dataframe_round_trip_preserves_all_rows(spark, rank_file):
    texts = [*EDGE_CASE_TEXTS, "one"]
    tokenizer = ByteBpeTokenizer(rank_file)
    docs_df = documents(spark, texts, n_tokens=texts, decoded=list(range(len(texts))))
    actual = to_pandas(
        tokenizer.decode(tokenizer.encode(docs_df.coalesce(2))), "doc_id"
    )
    assert list(actual.decoded) == [text or "" for text in texts]
    assert list(actual.n_tokens[:2]) == [0, 0]


def test_round_trip_query_digests_match_tiktoken(spark, odd_corpus_dir, rank_file):
    actual = to_pandas(queries.byte_bpe_round_trip(spark, odd_corpus_dir), "doc_id")
    texts = list(read_stored_documents(odd_corpus_dir).text.fillna(""))
    expected = plain.load_tiktoken_encoding(rank_file).encode_ordinary_batch(texts)
    assert list(actual.n_tokens) == list(map(len, expected))
    for row, text, ids in zip(actual.itertuples(), texts, expected):
        assert row.ids_sha256 == hashlib.sha256(np.array(ids, "<u4")).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()
