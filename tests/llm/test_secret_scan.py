"""Tests for secret detection by pattern and guess cost. All credentials here are fake."""

import hashlib
from functools import cache

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from fraudsift.llm.guess_cost import SEGMENT_BITS, GuessCostEstimator, brute_force_bits
from tests.support import to_pandas

GUESS_COST = GuessCostEstimator(["horse", "staple", "battery", "correct"])

CREDENTIALS = [
    "pwd: x7#Kq!92vLm",
    'passphrase = "x7#Kq!92vLm"',
    "run --password x7#Kq!92vLm now",
    "postgres://admin:x7#Kq!92vLm@db.example.com/shop",
    "Authorization: Basic x7#Kq!92vLm",
    "My API key is x7#Kq!92vLm.",
]
NON_SECRETS = [
    "pwd: changeme",
    "pwd = your_password_here",
    "pwd: xxxxxxxxxxxxxxxxxxxxxxxx",
    "pwd=qwertyuiop",
    "pwd = read_from_vault_q7(name)",
    'pwd = "${DB_PASSWORD_Q7}"',
    "The password is straightforward.",
]


def _concatenation_strategy(*fragments):
    return st.lists(st.sampled_from(fragments), max_size=9).map("".join)


@pytest.mark.parametrize(
    ("value", "kinds"),
    [
        ("CorrectHorse", ["word", "word"]),
        ("P@ssw0rd1987", ["word", "date"]),
        ("elpats24.12.2011", ["word", "date"]),
        ("k9#k9#k9#k9#", ["repeat"]),
        ("zxcvbnmhorse", ["keyboard_walk", "word"]),
        ("abcdefghq7Zk", ["keyboard_walk", "brute_force"]),
        ("", []),
    ],
)
def test_values_split_into_expected_segments(value, kinds):
    assert [segment.kind for segment in GUESS_COST.segments(value)] == kinds


@settings(max_examples=150, deadline=None, derandomize=True, database=None)
@given(
    _concatenation_strategy(
        "horse", "Pass", "w0rd", "1999", "0102", "asdf", "aa", "x", "7", "İ", "_"
    )
)
def test_segmentation_minimises_guess_cost(value):
    matches = GUESS_COST.matches(value)

    @cache
    def min_cost(start):
        ends = range(start + 1, len(value) + 1)
        candidates = [(end, brute_force_bits(value[start:end])) for end in ends]
        candidates += [
            (match.end, match.bits) for match in matches if match.start == start
        ]
        return min(
            (SEGMENT_BITS + bits + min_cost(end) for end, bits in candidates), default=0
        )

    assert GUESS_COST.bits(value) == pytest.approx(min_cost(0))
    assert (
        "".join(
            value[segment.start : segment.end] for segment in GUESS_COST.segments(value)
        )
        == value
    )
