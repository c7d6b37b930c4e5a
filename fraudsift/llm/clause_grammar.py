"""A weighted finite-state grammar for detecting abusive clauses.

Five small transducers each rewrite a text's word classes and assign weights. They are composed into
a single transducer whose arc weights are the products of theirs. A match is an arc that emits
``ABUSE``, and a clause's score is the sum of its match weights. For example, "you are an idiot"
scores four times as much as "idiot" alone, "you are not an idiot" less than half as much, and
"kill" scores zero without intent and a target.
"""

from collections.abc import Callable, Hashable
from dataclasses import dataclass
from enum import IntEnum
from functools import reduce

Symbol = IntEnum(
    "Symbol",
    "WORD FILLER BOOSTER INSULT INTENT VIOLENCE TARGET NEGATION REPORT QUOTE PAUSE STOP NEWLINE"
    " MENACE ABUSE",
    start=0,
)

CLAUSE_TERMINATORS = (Symbol.STOP, Symbol.NEWLINE)

INTENSIFIER_WEIGHT = 1.25
TARGETED_INSULT_WEIGHT = 4.0
TARGETED_THREAT_WEIGHT = 6.0
NEGATION_WEIGHT = 0.1
REPORTED_SPEECH_WEIGHT = 0.25

# Maximum number of intervening ordinary words before an intent or negation goes out of scope.
MAX_WORD_GAP = 1

Arc = tuple[Hashable, Symbol, float]


@dataclass(frozen=True)
class Transducer:
    """A deterministic weighted transducer that starts in state 0.

    ``arcs[state][symbol]`` holds the next state, the output symbol and the weight.
    """

    arcs: list[list[tuple[int, Symbol, float]]]

    @classmethod
    def from_rule(
        cls, start: Hashable, rule: Callable[[Hashable, Symbol], Arc]
    ) -> "Transducer":
        """Build the transition table for all states reachable from ``start`` under ``rule``."""
        states, state_ids, arcs = [start], {start: 0}, []
        for state in states:
            transitions = [rule(state, symbol) for symbol in Symbol]
            for target, _, _ in transitions:
                if state_ids.setdefault(target, len(states)) == len(states):
                    states.append(target)
            arcs.append(
                [
                    (state_ids[target], output, weight)
                    for target, output, weight in transitions
                ]
            )
        return cls(arcs)

    def compose(self, other: "Transducer") -> "Transducer":
        """Return the composition that feeds this transducer's output into ``other``."""

        def composed_rule(states: tuple[int, int], symbol: Symbol) -> Arc:
            first_state, intermediate, first_weight = self.arcs[states[0]][symbol]
            second_state, output, second_weight = other.arcs[states[1]][intermediate]
            return (first_state, second_state), output, first_weight * second_weight

        return Transducer.from_rule((0, 0), composed_rule)


def insults(is_boosted: bool, symbol: Symbol) -> Arc:
    """Tag insults as ``ABUSE``, with a higher weight after an intensifier or another insult."""
    if symbol == Symbol.INSULT:
        return True, Symbol.ABUSE, INTENSIFIER_WEIGHT if is_boosted else 1.0
    if symbol == Symbol.BOOSTER:
        return True, Symbol.FILLER, 1.0
    return False, symbol, 1.0


def threats(reach: int, symbol: Symbol) -> Arc:
    """Tag violent words as ``MENACE`` after an intent word or as a clause-initial imperative."""
    if symbol == Symbol.VIOLENCE:
        return -1, Symbol.MENACE if reach >= 0 else Symbol.WORD, 1.0
    if symbol == Symbol.INTENT:
        return MAX_WORD_GAP, Symbol.FILLER, 1.0
    if symbol in (*CLAUSE_TERMINATORS, Symbol.QUOTE):
        return 0, symbol, 1.0
    if symbol in (Symbol.FILLER, Symbol.NEGATION):
        return reach, symbol, 1.0
    return max(reach - 1, -1), symbol, 1.0


def targets(waiting: Symbol | None, symbol: Symbol) -> Arc:
    """Upweight abuse right after a target, and tag a threat followed by a target as ``ABUSE``."""
    if symbol == Symbol.TARGET and waiting == Symbol.MENACE:
        return None, Symbol.ABUSE, TARGETED_THREAT_WEIGHT
    if symbol == Symbol.ABUSE and waiting == Symbol.TARGET:
        return waiting, symbol, TARGETED_INSULT_WEIGHT
    if symbol in (Symbol.TARGET, Symbol.MENACE):
        return symbol, Symbol.FILLER, 1.0
    return waiting if symbol in (Symbol.FILLER, Symbol.NEGATION) else None, symbol, 1.0


def negations(reach: int, symbol: Symbol) -> Arc:
    """Downweight abuse that closely follows a negation."""
    if symbol == Symbol.NEGATION:
        return MAX_WORD_GAP, Symbol.FILLER, 1.0
    if symbol == Symbol.ABUSE:
        return reach, symbol, NEGATION_WEIGHT if reach >= 0 else 1.0
    if symbol == Symbol.FILLER:
        return reach, symbol, 1.0
    return (
        max(reach - 1, -1) if symbol in (Symbol.WORD, Symbol.REPORT) else -1,
        symbol,
        1.0,
    )


def reported_speech(place: str, symbol: Symbol) -> Arc:
    """Downweight abuse after a reporting verb, until the end of the clause or quotation."""
    if symbol == Symbol.ABUSE:
        return place, symbol, 1.0 if place == "own" else REPORTED_SPEECH_WEIGHT
    transitions = {
        ("own", Symbol.REPORT): "reported",
        ("reported", Symbol.QUOTE): "quoted",
        ("reported", Symbol.STOP): "own",
        ("quoted", Symbol.QUOTE): "own",
    }
    return (
        "own" if symbol == Symbol.NEWLINE else transitions.get((place, symbol), place),
        symbol,
        1.0,
    )


# Start state and transition rule of each transducer, in composition order.
CASCADE = (
    (False, insults),
    (0, threats),
    (None, targets),
    (-1, negations),
    ("own", reported_speech),
)


def build_abuse_grammar() -> Transducer:
    """Compose the five transducers. A newline always resets the result to its start state."""
    return reduce(
        Transducer.compose, (Transducer.from_rule(*stage) for stage in CASCADE)
    )
