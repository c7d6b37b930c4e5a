"""Byte-pair encoding as a finite-state transducer from bytes to token ids.

A token sequence is the encoding of its bytes if and only if no merge would ever join two adjacent
tokens (Berglund, Martens and van der Merwe, 2024). This defines a nondeterministic transducer that
hypothesises where each token ends and validates it against the previous token. It is determinised
by subset construction: a state is the set of active hypotheses, each with its delayed output.
Tokens are emitted once all hypotheses agree on them, so lookahead is bounded by the vocabulary
rather than the text length. States and arcs are built lazily on first use.
"""

import base64
import math
from collections.abc import Mapping
from os.path import commonprefix
from pathlib import Path

MAX_ARCS = 400_000

# The delayed output token ids, and the bytes read so far of the current token.
Hypothesis = tuple[tuple[int, ...], bytes]


def read_ranks(path: str | Path) -> dict[bytes, int]:
    """Read a rank file in which each line holds a base64-encoded token followed by its rank."""
    lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
    return {base64.b64decode(token): int(rank) for token, rank in lines}


class MergeTable:
    """BPE merges recovered from a rank table: the two earlier tokens that form each token."""

    def __init__(self, ranks: Mapping[bytes, int]):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary needs a token for every byte")
        self.ranks = dict(ranks)
        self._left_length: dict[bytes, int] = {}
        for token in sorted(
            (token for token in ranks if len(token) > 1), key=ranks.get
        ):
            self._left_length[token] = self._last_cut(token)

    def stay_apart(
        self, left: bytes, right: bytes, rank_limit: float = math.inf
    ) -> bool:
        """Check that no merge ranked below ``rank_limit`` spans two adjacent tokens.

        Their merges are undone in reverse order to visit every pair that is ever adjacent at the
        boundary. Merges of equal rank are applied left to right.
        """
        ranks, left_length = self.ranks, self._left_length
        while ranks.get(left + right, math.inf) >= rank_limit:
            left_rank = ranks[left] if len(left) > 1 else -1
            right_rank = ranks[right] if len(right) > 1 else -1
            if left_rank > right_rank:
                rank_limit = left_rank
                left = left[left_length[left] :]
            elif right_rank >= 0:
                rank_limit = right_rank + 1
                right = right[: left_length[right]]
            else:
                return True
        return False

    def _last_cut(self, token: bytes) -> int:
        merged = self._left_length
        for split in range(1, len(token)):
            left, right = token[:split], token[split:]
            both_exist = (split == 1 or left in merged) and (
                len(right) == 1 or right in merged
            )
            if both_exist and self.stay_apart(left, right, self.ranks[token]):
                return split
        raise ValueError(f"no merge of two earlier tokens gives {token!r}")


class BpeTransducer:
    """A lazily determinised BPE transducer whose cache is reset on reaching ``max_arcs`` arcs."""

    def __init__(self, merges: MergeTable, max_arcs: int = MAX_ARCS):
        self._merges = merges
        self._max_arcs = max_arcs
        self._spelling = {rank: token for token, rank in merges.ranks.items()}
        prefixes = (
            token[:n] for token in merges.ranks for n in range(1, len(token) + 1)
        )
        self._prefixes = {prefix: prefix for prefix in prefixes}
        self._arcs: dict[int, tuple[int, tuple[int, ...]]] = {}
        self._forget()

    @property
    def n_states(self) -> int:
        """The number of states currently cached."""
        return len(self._guesses)

    def encode(self, data: bytes) -> list[int]:
        """Encode bytes as token ids in a single left-to-right pass."""
        ids, state, arcs = [], 0, self._arcs
        for byte in data:
            state, emitted = arcs.get(state << 8 | byte) or self._add_arc(state, byte)
            ids += emitted
        ids += self._final_outputs[state]
        return ids

    def _forget(self) -> None:
        self._arcs.clear()
        self._states: dict[tuple[Hypothesis, ...], int] = {(): 0}
        self._guesses: list[tuple[Hypothesis, ...]] = [()]
        self._final_outputs: list[tuple[int, ...]] = [()]

    def _add_arc(self, state: int, byte: int) -> tuple[int, tuple[int, ...]]:
        """Build an arc by extending each viable hypothesis and adding one that starts a token."""
        next_byte = self._prefixes[bytes([byte])]
        hypotheses = [
            (delayed, extended)
            for delayed, prefix in self._guesses[state]
            if (extended := self._prefixes.get(prefix + next_byte))
        ]
        hypotheses.append((self._final_outputs[state], next_byte))
        emitted = commonprefix([delayed for delayed, _ in hypotheses])
        remaining = tuple(
            (delayed[len(emitted) :], prefix) for delayed, prefix in hypotheses
        )
        if len(self._arcs) >= self._max_arcs:
            self._forget()
            return self._state_of(remaining), emitted
        arc = self._arcs[state << 8 | byte] = self._state_of(remaining), emitted
        return arc

    def _state_of(self, hypotheses: tuple[Hypothesis, ...]) -> int:
        state = self._states.setdefault(hypotheses, len(self._guesses))
        if state == len(self._guesses):
            self._guesses.append(hypotheses)
            self._final_outputs.append(self._final_output(hypotheses))
        return state

    def _final_output(self, hypotheses: tuple[Hypothesis, ...]) -> tuple[int, ...]:
        """Return the ids to emit at end of input. Exactly one hypothesis can complete its token."""
        ranks = self._merges.ranks
        stay_apart = self._merges.stay_apart
        return next(
            (*delayed, ranks[prefix])
            for delayed, prefix in hypotheses
            if prefix in ranks
            and (not delayed or stay_apart(self._spelling[delayed[-1]], prefix))
        )
