"""Abuse pattern detection using a cascade of weighted finite-state transducers.

Each transducer reads a sequence of token roles, optionally rewrites them, and assigns a weight to
every arc. Weights multiply along the cascade. The cascade is composed into a single transducer
whose output marks the last token of each abusive pattern. The weight of a clause-ending arc
applies to the whole clause.
"""

from collections.abc import Callable, Hashable
from enum import IntEnum
from itertools import accumulate

import numpy as np


class TokenRole(IntEnum):
    """The transducer alphabet. `ABUSE` is emitted by transducers and never appears in raw input."""

    WORD = 0
    INSULT = 1
    THREAT = 2
    TARGET = 3
    NEGATION = 4
    REPORT = 5
    QUOTE = 6
    PAUSE = 7
    CLAUSE_END = 8
    LINE_END = 9
    ABUSE = 10


LINE_MARK = "¶"

# Fixed token lists per role in English, German, French and Spanish. Insults are learned from data.
ROLE_TOKENS = {
    TokenRole.THREAT: """beat destroy hurt kill murder punch shoot stab strangle
        erschieße erschießen töte töten umbringen verprügeln
        buter frapper tue tuer tuerai égorger golpear matar mataré mato""",
    TokenRole.TARGET: """you your yourself yourselves him her them
        dich dir du euch ihn te toi tu vous eres ti tú usted ustedes vosotros""",
    TokenRole.NEGATION: "never nobody not kein keine keinen nicht nie jamais pas jamás no nunca",
    TokenRole.REPORT: """alleged called claimed quoted reported said says shouted wrote
        nannte sagte schrieb disait déclaré écrit dijo escribió llamó""",
    TokenRole.QUOTE: '" “ ” „ « »',
    TokenRole.PAUSE: ", :",
    TokenRole.CLAUSE_END: ". ! ? ; but aber sondern mais pero sino",
    TokenRole.LINE_END: LINE_MARK,
}

TARGETED_WEIGHT = 1.5
NEGATED_WEIGHT = 0.2
REPORTED_WEIGHT = 0.3

_NEGATION_WINDOW = 4
_BOUNDARY_ROLES = (TokenRole.CLAUSE_END, TokenRole.LINE_END)

# A transducer maps (state, input role) to (next state, output role, weight). Every
# transducer starts in state None and resets to it at the end of a line.
Arc = tuple[Hashable, TokenRole, float]
Transducer = Callable[[Hashable, TokenRole], Arc]


def targets(is_aimed: bool | None, role: TokenRole) -> Arc:
    """Upweight clauses that refer to a person."""
    if role in _BOUNDARY_ROLES:
        return None, role, TARGETED_WEIGHT if is_aimed else 1.0
    return True if role == TokenRole.TARGET else is_aimed, role, 1.0


def threats(previous: TokenRole | None, role: TokenRole) -> Arc:
    """Mark a violent verb next to a target as abuse: "kill you", "te tuer", not "kill the job"."""
    if {previous, role} == {TokenRole.THREAT, TokenRole.TARGET}:
        return None, TokenRole.ABUSE, 1.0
    return role if role in (TokenRole.THREAT, TokenRole.TARGET) else None, role, 1.0


def insults(state: None, role: TokenRole) -> Arc:
    """Mark every insult as abuse, regardless of context."""
    return state, TokenRole.ABUSE if role == TokenRole.INSULT else role, 1.0


def negations(reach: int | None, role: TokenRole) -> Arc:
    """Downweight abuse in the window after a negation, up to the next pause or clause boundary."""
    if role == TokenRole.NEGATION:
        return _NEGATION_WINDOW, role, 1.0
    if not reach or role == TokenRole.PAUSE or role in _BOUNDARY_ROLES:
        return None, role, 1.0
    return reach - 1 or None, role, NEGATED_WEIGHT if role == TokenRole.ABUSE else 1.0


def reported_speech(opener: TokenRole | None, role: TokenRole) -> Arc:
    """Downweight abuse in quotes, which may span clauses, or after a reporting verb in a clause."""
    if role == TokenRole.QUOTE:
        return None if opener == TokenRole.QUOTE else role, role, 1.0
    if (
        role == TokenRole.LINE_END
        or role == TokenRole.CLAUSE_END
        and opener == TokenRole.REPORT
    ):
        return None, role, 1.0
    if role == TokenRole.REPORT:
        return opener or role, role, 1.0
    return opener, role, REPORTED_WEIGHT if opener and role == TokenRole.ABUSE else 1.0


class Grammar:
    """A transducer cascade compiled into transition tables over its reachable composite states."""

    def __init__(self, *cascade: Transducer) -> None:
        states = [(None,) * len(cascade)]
        self.next_states: list[list[int]] = []
        outputs, weights = [], []
        for state in states:
            arcs = [_apply_cascade(cascade, state, role) for role in TokenRole]
            states += dict.fromkeys(
                next_state for next_state, _, _ in arcs if next_state not in states
            )
            self.next_states.append(
                [states.index(next_state) for next_state, _, _ in arcs]
            )
            outputs.append([output for _, output, _ in arcs])
            weights.append([weight for _, _, weight in arcs])
        self.outputs = np.array(outputs)
        self.weights = np.array(weights)

    def match(self, roles: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each match's last token index, clause end and weight. Expects complete lines."""
        transitions = self.next_states
        state_iter = accumulate(
            roles.tolist(), lambda state, role: transitions[state][role], initial=0
        )
        states = np.fromiter(state_iter, np.int32, len(roles))
        positions = np.flatnonzero(self.outputs[states, roles] == TokenRole.ABUSE)
        clause_ends = np.flatnonzero(np.isin(roles, _BOUNDARY_ROLES))
        clause_ends = clause_ends[np.searchsorted(clause_ends, positions)]
        arc_weights = self.weights[states, roles]
        return positions, clause_ends, arc_weights[positions] * arc_weights[clause_ends]


def abuse_grammar() -> Grammar:
    """Build the default abuse detection grammar."""
    return Grammar(targets, threats, insults, negations, reported_speech)


def _apply_cascade(
    cascade: tuple[Transducer, ...], states: tuple, role: TokenRole
) -> Arc:
    next_states, total_weight = [], 1.0
    for transducer, state in zip(cascade, states):
        state, role, weight = transducer(state, role)
        next_states.append(state)
        total_weight *= weight
    return tuple(next_states), role, total_weight
