"""Tokenize texts into word classes and score their clauses with the abuse grammar."""

from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import regex

from fraudsift.llm.clause_grammar import CLAUSE_TERMINATORS, Symbol, build_abuse_grammar
from fraudsift.llm.pieces import PieceEncoder

STEM_LENGTH = 5

# Words and punctuation in each class: mostly English, with some German, French and Spanish.
WORD_CLASSES = {
    Symbol.INSULT: """
        asshole bastard bitch cretin dumbass idiot idiots imbecile jerk loser losers moron morons
        pathetic scum scumbag stupid vermin worthless arschloch dummkopf trottel abruti connard
        crétin imbécile estúpido gilipollas idiota imbécil""",
    Symbol.VIOLENCE: "behead burn drown hurt kill lynch murder punch shoot stab strangle torture",
    Symbol.INTENT: "go going gonna i'll let's must shall should wanna want we'll will would",
    Symbol.TARGET: """
        he he's her him she she's them they they're you you're your yourself yourselves
        dich toi vous tú usted""",
    Symbol.FILLER: "a all an are be is just so such to was were bist ein eine êtes un une eres una",
    Symbol.BOOSTER: "absolute complete damn fucking really total totally utter utterly very",
    Symbol.NEGATION: """
        ain't aren't cannot can't didn't doesn't don't isn't never no nobody not shouldn't wasn't
        weren't won't wouldn't kein keine nicht jamais pas nunca""",
    Symbol.REPORT: """
        alleged called claimed posted quoted replied said says shouted told wrote yelled
        sagte schrieb disait dijo""",
    Symbol.QUOTE: '" “ ” „ « »',
    Symbol.PAUSE: ", :",
    Symbol.STOP: ". ! ? ; but however",
}

_WORD_PATTERN = r"[\p{L}\p{M}]+(?:'[\p{L}\p{M}]+)?"
_WORD_REGEX = regex.compile(_WORD_PATTERN)
_TOKEN_REGEX = regex.compile(rf'{_WORD_PATTERN}|[.!?;,:"“”„«»\n]')
_PUNCTUATION_SYMBOLS = (Symbol.QUOTE, Symbol.PAUSE, *CLAUSE_TERMINATORS)


def extract_words(text: str) -> list[str]:
    """Return the lowercased words of a text."""
    return _WORD_REGEX.findall(_normalise_text(text))


def stem_word(word: str) -> str:
    """Truncate a word to a wildcard stem shared by all words with the same prefix."""
    return f"{word[:STEM_LENGTH]}*"


def count_terms(text: str) -> Counter[str]:
    """Count the words in a text, plus the stems of words longer than ``STEM_LENGTH``."""
    words = extract_words(text)
    return Counter(
        [*words, *(stem_word(word) for word in words if len(word) > STEM_LENGTH)]
    )


def _normalise_text(text: str) -> str:
    return text.lower().replace("’", "'")


class ClauseScorer:
    """Scores texts for abuse. ``insult_weights`` maps extra terms (words or stems) to weights."""

    def __init__(self, insult_weights: Mapping[str, float]):
        lexicon = {"": (Symbol.WORD, 1.0), "\n": (Symbol.NEWLINE, 1.0)}
        lexicon |= {
            term: (Symbol.INSULT, weight) for term, weight in insult_weights.items()
        }
        for symbol, words in WORD_CLASSES.items():
            lexicon |= dict.fromkeys(words.split(), (symbol, 1.0))
        self._codes = {term: code for code, term in enumerate(lexicon)}
        self._entries = list(lexicon.values())
        self._symbols = np.array([symbol for symbol, _ in self._entries], np.uint8)
        self._is_word = ~np.isin(self._symbols, _PUNCTUATION_SYMBOLS)
        self._arcs = build_abuse_grammar().arcs
        self._encoder = PieceEncoder(
            lambda pieces: list(map(self._code_piece, pieces.to_pylist()))
        )

    def weigh(self, texts: pa.Array) -> tuple[np.ndarray, ...]:
        """Return each text's word count, matched clause count, and total and maximum clause score.

        A match requires an insult or a violent word, so lines with neither are skipped.
        """
        codes, offsets = self._encoder.encode(texts)
        symbols = self._symbols[codes]
        line_starts = np.union1d(offsets, np.flatnonzero(symbols == Symbol.NEWLINE) + 1)
        triggers = np.flatnonzero(
            (symbols == Symbol.INSULT) | (symbols == Symbol.VIOLENCE)
        )
        candidate_lines = np.unique(line_starts.searchsorted(triggers, "right"))
        starts = line_starts[candidate_lines - 1]
        stops = line_starts[candidate_lines]

        n_clauses = np.zeros(len(texts), np.int64)
        total_scores = np.zeros(len(texts))
        max_scores = np.zeros(len(texts))
        for row, start, stop in zip(
            offsets.searchsorted(starts, "right") - 1, starts, stops
        ):
            for score in self._clause_weights(codes[start:stop].tolist()):
                n_clauses[row] += 1
                total_scores[row] += score
                max_scores[row] = max(max_scores[row], score)
        n_words = np.diff(np.flatnonzero(self._is_word[codes]).searchsorted(offsets))
        return n_words, n_clauses, total_scores, max_scores

    def _clause_weights(self, line_codes: list[int]) -> Iterator[float]:
        entries = self._entries
        arcs = self._arcs
        abuse = Symbol.ABUSE
        state, clause_score = 0, 0.0
        for code in line_codes:
            symbol, word_weight = entries[code]
            state, output, arc_weight = arcs[state][symbol]
            if output == abuse:
                clause_score += word_weight * arc_weight
            elif clause_score and output in CLAUSE_TERMINATORS:
                yield clause_score
                clause_score = 0.0
        if clause_score:
            yield clause_score

    def _code_piece(self, piece: str) -> list[int]:
        get_code = self._codes.get
        tokens = _TOKEN_REGEX.findall(_normalise_text(piece))
        return [
            get_code(token)
            or (get_code(stem_word(token), 0) if len(token) > STEM_LENGTH else 0)
            for token in tokens
        ]
