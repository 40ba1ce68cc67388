"""Find the minimum-cost edits that make a turn sequence match ``(system? (user assistant)+)?``.

The grammar has four states. A row's transitions depend only on its *symbol*: its role and its
fault. Each row is therefore a 4 x 4 matrix of minimum-cost paths between states, and rows compose
by the min-plus product. A run of identical symbols is applied using cached binary powers of its
matrix, in a logarithmic number of products.

Each path stores its edits along with its cost, so no backtracking is needed. All paths over the
same rows end with the last row's edit, so none is a prefix of another. Breaking cost ties in ASCII
order at every step therefore yields the lexicographically smallest optimal path.
"""

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from enum import IntEnum
from itertools import groupby
from typing import NamedTuple

from chartloom.llm.conversations import ASSISTANT, SYSTEM, USER

DELETE, INSERT, KEEP, REROLE = "DIKR"
BLANK, DUPLICATE, TRUNCATED = FAULTS = ("blank", "duplicate", "truncated")


class State(IntEnum):
    """The last turn of the conversation repaired so far."""

    NOTHING = 0
    SYSTEM_TURN = 1
    USER_TURN = 2
    ASSISTANT_TURN = 3


@dataclass(frozen=True)
class EditCosts:
    """The cost of each edit operation. Keeping a row has zero cost.

    Attributes:
        rerole: Cost of changing a row's role to user or assistant.
        delete: Cost of deleting a row, which is the only option for a blank or duplicate row.
        insert: Cost of inserting an empty user or assistant turn.
        truncated: Penalty for retaining a truncated row, added to the cost of its edit.
    """

    rerole: int = 3
    delete: int = 4
    insert: int = 3
    truncated: int = 3

    def __post_init__(self):
        if min(self.rerole, self.insert) < 1 or min(self.delete, self.truncated) < 0:
            raise ValueError(
                "New roles and new turns must cost something, and no edit may pay."
            )


class Symbol(NamedTuple):
    """The first letter of a row's role (``?`` if not in the grammar) and its fault, if any."""

    initial: str
    fault: str | None


# An edit path is a cost and a string of edit codes. A vector holds one path per target state, and
# a matrix holds one vector per source state.
EditPath = tuple[float, str]
PathVector = Sequence[EditPath]
PathMatrix = Sequence[PathVector]

NO_PATH: EditPath = (math.inf, "")
_ROLE_INITIALS = {role[0] for role in (SYSTEM, USER, ASSISTANT)}


def role_to_symbol(role: str, fault: str | None) -> Symbol:
    """Convert a role and fault to a grammar symbol, matching the role by its first letter."""
    return Symbol(role[:1] if role[:1] in _ROLE_INITIALS else "?", fault)


def next_turn(state: int) -> tuple[str, State]:
    """Return the next expected non-system role and the resulting state."""
    if state == State.USER_TURN:
        return ASSISTANT, State.ASSISTANT_TURN
    return USER, State.USER_TURN


def transition_on_keep(state: int, initial: str) -> State | None:
    """Return the next state when a row keeps its role, or None if that role is not allowed."""
    if state == State.NOTHING and initial == SYSTEM[0]:
        return State.SYSTEM_TURN
    role, next_state = next_turn(state)
    return next_state if initial == role[0] else None


def identity_vector(state: int) -> PathVector:
    """Return the path vector for zero rows, in which only ``state`` is reachable."""
    return [(0, "") if target == state else NO_PATH for target in State]


def advance(ways: PathVector, matrix: PathMatrix) -> PathVector:
    """Extend the paths in ``ways`` through ``matrix`` using the min-plus product."""
    reachable = [
        (path, transitions)
        for path, transitions in zip(ways, matrix)
        if path != NO_PATH
    ]
    candidates = (
        [
            (cost + transitions[target][0], edits + transitions[target][1])
            for (cost, edits), transitions in reachable
        ]
        for target in range(len(ways))
    )
    return [min([NO_PATH, *paths]) for paths in candidates]


class RoleGrammar:
    """Finds minimum-cost edit paths for the given costs, caching the transition matrices."""

    def __init__(self, costs: EditCosts):
        self._costs = costs
        self._powers: dict[Symbol, list[PathMatrix]] = {}
        self._insertions = [self._by_insertions(state) for state in State]

    def cost_of(self, edit: str, fault: str | None = None) -> int:
        """Return the cost of applying ``edit`` to a row with the given fault."""
        if edit == DELETE:
            return self._costs.delete
        base_cost = {INSERT: self._costs.insert, KEEP: 0, REROLE: self._costs.rerole}[
            edit
        ]
        return base_cost + self._costs.truncated * (fault == TRUNCATED)

    def ways(self, start: int, symbols: Iterable[Symbol]) -> PathVector:
        """Return the minimum-cost path over ``symbols`` from ``start`` to each state."""
        paths = identity_vector(start)
        for symbol, run in groupby(symbols):
            length = sum(1 for _ in run)
            for exponent in range(length.bit_length()):
                if length >> exponent & 1:
                    paths = advance(paths, self._power(symbol, exponent))
        return paths

    def finish(self, ways: PathVector) -> EditPath:
        """Return the minimum-cost path to an accepting state, appending insertions if needed."""
        final_paths = advance(ways, self._insertions)
        return min(final_paths[State.NOTHING], final_paths[State.ASSISTANT_TURN])

    def _by_insertions(self, state: int) -> PathVector:
        paths, edits = [NO_PATH] * len(State), ""
        while paths[state] == NO_PATH:
            paths[state] = (len(edits) * self.cost_of(INSERT), edits)
            (_, state), edits = next_turn(state), edits + INSERT
        return paths

    def _by_one_edit(self, state: int, symbol: Symbol) -> PathVector:
        targets = {DELETE: state}
        if symbol.fault not in (BLANK, DUPLICATE):
            targets |= {
                KEEP: transition_on_keep(state, symbol.initial),
                REROLE: next_turn(state)[1],
            }
        candidates = [
            (target, (self.cost_of(edit, symbol.fault), edit))
            for edit, target in targets.items()
        ]
        return [
            min(
                [
                    NO_PATH,
                    *(path for target, path in candidates if target == next_state),
                ]
            )
            for next_state in State
        ]

    def _power(self, symbol: Symbol, exponent: int) -> PathMatrix:
        """Return the transition matrix for ``2 ** exponent`` consecutive rows of ``symbol``."""
        if symbol not in self._powers:
            edit_matrix = [self._by_one_edit(state, symbol) for state in State]
            self._powers[symbol] = [
                [advance(paths, edit_matrix) for paths in self._insertions]
            ]
        powers = self._powers[symbol]
        while len(powers) <= exponent:
            powers.append([advance(paths, powers[-1]) for paths in powers[-1]])
        return powers[exponent]
