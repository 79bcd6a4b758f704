"""A weighted finite-state grammar for detecting abusive clauses.

Words are first mapped to the symbols below. Five single-purpose transducers then rewrite and weight
the symbol stream, and their composition processes a text in a single pass. Each insult or confirmed
threat (``MENACE``) takes the weight of its own arcs. A clause matches if its terminator is
rewritten to ``MATCH``, and its score is the sum of those weights times the terminator's weight.
Insults do not change the context state, so each one adds to the clause's score.
"""

from __future__ import annotations

from collections.abc import Callable, Hashable
from dataclasses import dataclass
from functools import reduce

SYMBOLS = range(12)
WORD, INSULT, THREAT, LATE_THREAT, TARGET, POSSESSIVE = SYMBOLS[:6]
NEGATION, REPORT, QUOTE, UNQUOTE, PAUSE, STOP = SYMBOLS[6:]
# Symbols emitted only by transducers: a threat with a target, and the end of a matched clause.
MENACE, MATCH = 12, 13
ABUSE = (INSULT, THREAT, LATE_THREAT)
CLAUSE_TERMINATORS = (PAUSE, STOP, MATCH)

NEGATED = 0.2
REPORTED = 0.25
AIMED = 2.5
THREATENED = 1.5
# Number of following words in the scope of a negation, a threat verb or its object.
MAX_CUE_DISTANCE = 3

# Function words (English, German, French and Spanish) and punctuation used by the grammar.
CUE_WORDS = {
    TARGET: "you you're yourself him her them she they they're family mother wife husband kids "
    "du dich dir euch ihr tu te toi vous tú usted ustedes vosotros eres",
    POSSESSIVE: "your dein deine votre",
    NEGATION: "not no never nobody isn't aren't wasn't weren't don't doesn't didn't won't wouldn't "
    "nicht kein keine niemals pas jamais nunca",
    REPORT: "said says wrote writes claimed claims called quoted reported alleged shouted "
    "sagte schrieb nannte dit écrit dijo escribió",
    QUOTE: '" “ ” „ « »',
    PAUSE: ", ; : but aber mais pero",
    STOP: ". ! ?",
}

# Threat verbs: THREAT verbs precede their object, while LATE_THREAT verbs may also follow it.
THREAT_WORDS = {
    THREAT: "kill murder stab shoot strangle hurt punch",
    LATE_THREAT: "töten umbringen erschießen tuer frapper matar golpear",
}
# Seed lexicon of insults, available without labelled data.
INSULT_WORDS = (
    "idiot idiots moron morons imbecile stupid loser losers scum bastard asshole jerk "
    "dummkopf trottel arschloch crétin connard abruti idiota imbécil estúpido"
)

Arc = tuple[Hashable, int, float]


@dataclass(frozen=True)
class Transducer:
    """A deterministic transducer: ``arcs[state][symbol]`` is ``(next_state, output, weight)``."""

    arcs: list[list[tuple[int, int, float]]]

    @classmethod
    def explore(
        cls, start: Hashable, transition: Callable[[Hashable, int], Arc]
    ) -> Transducer:
        """Build a transducer from the states reachable from ``start``, which becomes state 0."""
        states, state_ids, arcs = [start], {start: 0}, []
        for state in states:
            outgoing = [transition(state, symbol) for symbol in range(MATCH + 1)]
            for next_state, _, _ in outgoing:
                if next_state not in state_ids:
                    state_ids[next_state] = len(states)
                    states.append(next_state)
            arcs.append(
                [
                    (state_ids[next_state], output, weight)
                    for next_state, output, weight in outgoing
                ]
            )
        return cls(arcs)

    def compose(self, other: Transducer) -> Transducer:
        """Return the composed transducer that applies ``other`` to this transducer's output."""

        def transition(states: tuple[int, int], symbol: int) -> Arc:
            first_state, first_output, first_weight = self.arcs[states[0]][symbol]
            second_state, output, second_weight = other.arcs[states[1]][first_output]
            return (first_state, second_state), output, first_weight * second_weight

        return Transducer.explore((0, 0), transition)


def reported_speech(voice: str, symbol: int) -> Arc:
    """Down-weight abuse inside quotation marks or after a reporting verb in the same sentence."""
    if symbol == STOP:
        return voice if voice == "quoted" else "own", symbol, 1.0
    if symbol == UNQUOTE:
        return voice if voice == "reported" else "own", symbol, 1.0
    if symbol == QUOTE:
        return "own" if voice == "quoted" else "quoted", symbol, 1.0
    if voice == "own":
        return "reported" if symbol == REPORT else "own", symbol, 1.0
    return voice, symbol, REPORTED if symbol in ABUSE else 1.0


def negation(reach: int, symbol: int) -> Arc:
    """Down-weight abuse that closely follows a negation in the same clause."""
    if symbol == NEGATION:
        return MAX_CUE_DISTANCE, symbol, 1.0
    weight = NEGATED if reach and symbol in ABUSE else 1.0
    return (
        0 if symbol in CLAUSE_TERMINATORS else max(reach - (symbol != INSULT), 0),
        symbol,
        weight,
    )


def target(aimed: bool, symbol: int) -> Arc:
    """Up-weight a clause that addresses or refers to a person."""
    if symbol in CLAUSE_TERMINATORS:
        return False, symbol, AIMED if aimed else 1.0
    return aimed or symbol in (TARGET, POSSESSIVE), symbol, 1.0


def threat(reach: int, symbol: int) -> Arc:
    """Emit ``MENACE`` only when a threat verb has a nearby person in a valid object position.

    ``reach`` is the remaining scope in words: positive after a threat verb, negative after a
    person, and decaying towards zero. A possessive starts the verb's object, so only the next word
    can still be the target.
    """
    if (reach > 0 and symbol == TARGET) or (reach < 0 and symbol == LATE_THREAT):
        return 0, MENACE, THREATENED
    if symbol in (THREAT, LATE_THREAT):
        return MAX_CUE_DISTANCE, symbol, 1.0
    if symbol == TARGET:
        return -MAX_CUE_DISTANCE, symbol, 1.0
    if symbol in (POSSESSIVE, *CLAUSE_TERMINATORS) or not reach:
        return int(symbol == POSSESSIVE and reach > 0), symbol, 1.0
    if symbol == INSULT:
        return reach, symbol, 1.0
    return reach - 1 if reach > 0 else reach + 1, symbol, 1.0


def insult(matched: bool, symbol: int) -> Arc:
    """Emit ``MATCH`` at the end of a clause that contains an ``INSULT`` or ``MENACE``."""
    if symbol in CLAUSE_TERMINATORS:
        return False, MATCH if matched else symbol, 1.0
    return matched or symbol in (INSULT, MENACE), symbol, 1.0


def build_cascade() -> list[Transducer]:
    """Build the five transducers in the order they are applied."""
    rules = [
        ("own", reported_speech),
        (0, negation),
        (False, target),
        (0, threat),
        (False, insult),
    ]
    return [Transducer.explore(start, transition) for start, transition in rules]


def build_clause_grammar() -> Transducer:
    """Compose the cascade into a single transducer."""
    return reduce(Transducer.compose, build_cascade())
