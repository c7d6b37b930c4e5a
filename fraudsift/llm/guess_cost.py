"""Estimate how hard a value is to guess, following zxcvbn (Wheeler, 2016).

The attacker is assumed to build guesses from dictionary words, dates, repeats and keyboard walks,
and to fall back to brute force where no pattern matches. Each segment has a cost in bits, the
base-2 logarithm of the number of guesses it needs. Dynamic programming finds the minimum-cost
segmentation in time linear in the length of the value.
"""

import math
import re
import string
from array import array
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import groupby, pairwise
from typing import NamedTuple

import ahocorasick

SEGMENT_BITS = 1.0
MAX_REPEATED_UNIT = 16
MIN_KEYBOARD_WALK_LENGTH = 3

# Separators, common passwords and placeholder words, in rough order of frequency.
COMMON_WORDS = (
    " ",
    *"""
    _ - . password your secret key token here my api test example admin changeme pass the access
    default sample dummy placeholder redacted hidden none null true false string value user name
    insert enter replace change me new old some fake demo todo empty required optional undefined
    private public auth client root guest login welcome letmein iloveyou master monkey dragon
    football baseball sunshine princess shadow superman trustno hello love hunter summer winter
    """.split(),
)

# Maps leetspeak digits and symbols back to the letters they replace.
_LEET_TRANSLATION = str.maketrans("4@8391!05$7", "aabegiiosst")

# Each layout is a tuple of rows: (horizontal offset, unshifted keys, shifted keys).
KEYBOARD_LAYOUTS = (
    (
        (0.0, "`1234567890-=", "~!@#$%^&*()_+"),
        (1.5, "qwertyuiop[]\\", "QWERTYUIOP{}|"),
        (2.0, "asdfghjkl;'", 'ASDFGHJKL:"'),
        (2.5, "zxcvbnm,./", "ZXCVBNM<>?"),
    ),
    ((0.0, "789", ""), (0.0, "456", ""), (0.0, "123", ""), (0.0, "0", "")),
    ((0.0, string.ascii_lowercase, string.ascii_uppercase),),
)
_KEY_POSITIONS = [
    {
        key: (indent + column, row, is_shifted)
        for row, (indent, *shift_levels) in enumerate(layout)
        for is_shifted, keys in enumerate(shift_levels)
        for column, key in enumerate(keys)
    }
    for layout in KEYBOARD_LAYOUTS
]

_DAY = "(?:0[1-9]|[12][0-9]|3[01])"
_MONTH = "(?:0[1-9]|1[0-2])"
_YEAR = "(?:19|20)[0-9]{2}"
_N_YEARS, _DATE_SEPARATORS = 200, "-./_"
_DATE_PATTERNS = [
    f"{first}(?P<mark>[{_DATE_SEPARATORS}]?){second}(?P=mark){third}"
    for year in (_YEAR, "[0-9]{2}")
    for first, second, third in (
        (year, _MONTH, _DAY),
        (_DAY, _MONTH, year),
        (_MONTH, _DAY, year),
    )
]
_DATE_GUESSES = {
    re.compile(f"(?=({pattern}))"): 366 * _N_YEARS for pattern in _DATE_PATTERNS
}
_DATE_GUESSES[re.compile(f"(?=({_YEAR}))")] = _N_YEARS

_REPEAT_PATTERNS = [
    re.compile(rf"(.{{{n}}})\1++", re.DOTALL) for n in range(1, MAX_REPEATED_UNIT + 1)
]

_ALPHABETS = (
    string.digits,
    string.ascii_lowercase,
    string.ascii_uppercase,
    f"{string.punctuation} ",
)
_CHARACTER_BITS = {
    char: math.log2(len(alphabet)) for alphabet in _ALPHABETS for char in alphabet
}
_RARE_CHARACTER_BITS = 7.0


class Segment(NamedTuple):
    kind: str
    start: int
    end: int
    bits: float


def brute_force_bits(characters: str) -> float:
    """Return the cost in bits of brute-forcing each character within its character class."""
    return sum(_CHARACTER_BITS.get(char, _RARE_CHARACTER_BITS) for char in characters)


class GuessCostEstimator:
    """Estimates guess cost using ``COMMON_WORDS`` and ``words``, each ordered most frequent first."""

    def __init__(self, words: Sequence[str] = ()):
        self._dictionary = ahocorasick.Automaton()
        for ranked_words in (COMMON_WORDS, words):
            for rank, word in enumerate(ranked_words, 1):
                for variant, guesses in ((word, rank), (word[::-1], 2 * rank)):
                    entry = math.log2(guesses), len(word)
                    existing = self._dictionary.get(variant, entry)
                    self._dictionary.add_word(variant, min(entry, existing))
        self._dictionary.make_automaton()

    def bits(self, value: str) -> float:
        """Return the cost in bits of the minimum-cost segmentation."""
        return total_bits(self.segments(value))

    def segments(self, value: str) -> list[Segment]:
        """Return the minimum-cost segmentation, with a penalty of ``SEGMENT_BITS`` per segment."""
        matches_by_end = defaultdict(list)
        for match in self.matches(value):
            matches_by_end[match.end].append(match)

        # For each prefix, track the best segmentation overall and the best ending in brute force.
        costs = array("d", [0])
        span_starts = array("q", [0])
        best_matches = {}
        span_start, span_cost = 0, 0.0
        for end, char in enumerate(value, 1):
            if costs[-1] < span_cost:
                span_start, span_cost = end - 1, costs[-1]
            min_cost = span_cost = span_cost + _CHARACTER_BITS.get(
                char, _RARE_CHARACTER_BITS
            )
            for match in matches_by_end.pop(end, ()):
                if costs[match.start] + match.bits <= min_cost:
                    min_cost, best_matches[end] = costs[match.start] + match.bits, match
            costs.append(min_cost + SEGMENT_BITS)
            span_starts.append(span_start)

        def make_brute_force_segment(start: int, end: int) -> Segment:
            return Segment(
                "brute_force", start, end, brute_force_bits(value[start:end])
            )

        segmentation, end = [], len(value)
        while end:
            segmentation.append(
                best_matches.get(end) or make_brute_force_segment(span_starts[end], end)
            )
            end = segmentation[-1].start
        return segmentation[::-1]

    def matches(self, value: str) -> list[Segment]:
        """Return all word, date, repeat and keyboard walk matches, which may overlap."""
        return [
            *self._words(value),
            *_match_dates(value),
            *self._repeats(value),
            *_match_keyboard_walks(value),
        ]

    def _words(self, value: str) -> Iterator[Segment]:
        lowered = "".join(char.lower()[0] for char in value)
        for variant in dict.fromkeys((lowered, lowered.translate(_LEET_TRANSLATION))):
            for last_index, (bits, length) in self._dictionary.iter(variant):
                span = slice(last_index + 1 - length, last_index + 1)
                n_substitutions = sum(
                    a != b for a, b in zip(lowered[span], variant[span])
                )
                extra_bits = n_substitutions + _capitalisation_bits(value[span])
                yield Segment("word", span.start, span.stop, bits + extra_bits)

    def _repeats(self, value: str) -> Iterator[Segment]:
        for pattern in _REPEAT_PATTERNS[: len(value) // 2]:
            for match in pattern.finditer(value):
                run, unit = match[0], match[1]
                is_periodic = unit in (unit + unit)[1:-1]
                if not is_periodic:
                    bits = (
                        self.bits(unit)
                        - SEGMENT_BITS
                        + math.log2(len(run) // len(unit))
                    )
                    yield Segment("repeat", *match.span(), bits)


def total_bits(segments: Sequence[Segment]) -> float:
    """Return the total cost of a segmentation, including the per-segment penalty."""
    return sum((segment.bits + SEGMENT_BITS for segment in segments), 0.0)


def _capitalisation_bits(word: str) -> float:
    n_uppercase = sum(map(str.isupper, word))
    if word.isupper() or (n_uppercase == 1 and word[0].isupper()):
        return 1.0
    return math.log2(math.comb(len(word), n_uppercase))


def _match_dates(value: str) -> Iterator[Segment]:
    for pattern, guesses in _DATE_GUESSES.items():
        for match in pattern.finditer(value):
            n_separators = 1 if match[1].isdigit() else len(_DATE_SEPARATORS)
            yield Segment("date", *match.span(1), math.log2(guesses * n_separators))


def _match_keyboard_walks(value: str) -> Iterator[Segment]:
    """Yield maximal runs of adjacent keys, scored by starting key, length and number of turns."""
    for key_positions in _KEY_POSITIONS:
        transitions = (
            _get_key_transition(*pair)
            for pair in pairwise(map(key_positions.get, value))
        )
        start = 0
        for is_walk, run in groupby(transitions, key=bool):
            run = list(run)
            if is_walk and len(run) + 1 >= MIN_KEYBOARD_WALK_LENGTH:
                n_straight_runs = len(list(groupby(run)))
                bits = math.log2(len(key_positions) * len(run)) + 3 * n_straight_runs
                yield Segment("keyboard_walk", start, start + len(run) + 1, bits)
            start += len(run)


def _get_key_transition(source: tuple | None, target: tuple | None) -> tuple | None:
    """Return ``(dx, dy, is_shifted)`` for a move to an adjacent key, or None for any other move."""
    if source is None or target is None:
        return None
    dx = target[0] - source[0]
    dy = target[1] - source[1]
    return (dx, dy, target[2]) if 0 < max(abs(dx), abs(dy)) <= 1 else None
