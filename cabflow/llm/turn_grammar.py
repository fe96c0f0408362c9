"""The grammar of a well-formed conversation, as a state machine with edits as transitions.

A conversation is either empty, or an optional system turn followed by user/assistant turn pairs.
Roles are identified by their first letter. A *step* processes one row: any insertions before it,
then the edit of the row itself. The step for :data:`END_SYMBOL` contains only insertions.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import astuple, dataclass
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import array_position, coalesce, lit, substring

from cabflow.llm.survivors import DominanceMargin, Transitions, ViterbiSearch

DELETE, INSERT, KEEP, REROLE = "DIKR"
BLANK, DUPLICATE, TRUNCATED = FAULTS = ("blank", "duplicate", "truncated")

EMPTY, INSTRUCTED, ASKED, ANSWERED = OPEN_STATES = range(4)
CLOSED = 4

# Maps each state to its expected role and the resulting next state.
_EXPECTED_TURN = {
    EMPTY: ("user", ASKED),
    INSTRUCTED: ("user", ASKED),
    ASKED: ("assistant", ANSWERED),
    ANSWERED: ("user", ASKED),
}

# A row's symbol is the index of its (role initial, fault) pair. "?" represents any other role.
_ROLE_INITIALS = ("?", "s", "u", "a")
_SYMBOLS = [(initial, fault) for fault in (None, *FAULTS) for initial in _ROLE_INITIALS]
END_SYMBOL = len(_SYMBOLS)


@dataclass(frozen=True)
class EditCosts:
    """The cost of each edit. Keeping a row is free; retaining a ``truncated`` row adds a penalty."""

    rerole: int = 3
    delete: int = 4
    insert: int = 3
    truncated: int = 3

    def __post_init__(self) -> None:
        if min(astuple(self)) < 0 or self.insert == 0:
            raise ValueError(
                f"No cost may be negative, and inserting must cost something: {self}"
            )


class Edit(NamedTuple):
    """A single edit operation. ``new_role`` is null unless the edit assigns a role."""

    edit: str
    new_role: str | None
    cost: int


Step = tuple[Edit, ...]


def encode_turn_symbol(role: Column, fault: Column) -> Column:
    """Encode a row's role and fault as a tinyint input symbol for the search."""
    role_idx = array_position(lit(list(_ROLE_INITIALS[1:])), substring(role, 1, 1))
    fault_idx = coalesce(array_position(lit(list(FAULTS)), fault), lit(0))
    return (fault_idx * len(_ROLE_INITIALS) + role_idx).cast("tinyint")


class TurnGrammar:
    """The transition table (``moves``) for each symbol. Labels are indices into ``steps``."""

    def __init__(self, costs: EditCosts) -> None:
        self._costs = costs
        self.steps: list[Step] = []
        self.moves: list[Transitions] = [
            {state: self._cheapest_moves(state, symbol) for state in OPEN_STATES}
            for symbol in range(END_SYMBOL + 1)
        ]
        # ANSWERED allows everything the start state does, except keeping a system turn.
        self._margins = DominanceMargin(EMPTY, ANSWERED, costs.delete), DominanceMargin(
            INSTRUCTED, ANSWERED, 0
        )

    def search(self, state: int = EMPTY) -> ViterbiSearch:
        """Create a Viterbi search that starts in ``state``."""
        return ViterbiSearch(state, self._margins)

    def _cheapest_moves(self, state: int, symbol: int) -> list[tuple[int, int, int]]:
        """Return the lowest-cost transition to each reachable state, sorted by edit codes."""
        candidates: dict[int, list] = {}
        for step, target in self._ways(state, symbol):
            edit_codes = "".join(edit.edit for edit in step)
            candidates.setdefault(target, []).append(
                (sum(e.cost for e in step), edit_codes, step, target)
            )
        transitions = []
        for cost, _, step, target in sorted(
            map(min, candidates.values()), key=lambda x: x[1]
        ):
            transitions.append((len(self.steps), cost, target))
            self.steps.append(step)
        return transitions

    def _ways(self, state: int, symbol: int) -> Iterator[tuple[Step, int]]:
        """Yield each step with up to two insertions, and its target state.

        A third insertion would only reach the same state as the first.
        """
        insertions: Step = ()
        for _ in range(3):
            for row_edits, target in self._own_edits(state, symbol):
                yield insertions + row_edits, target
            role, state = _EXPECTED_TURN[state]
            insertions += (Edit(INSERT, role, self._costs.insert),)

    def _own_edits(self, state: int, symbol: int) -> Iterator[tuple[Step, int]]:
        if symbol == END_SYMBOL:
            if state in (EMPTY, ANSWERED):
                yield (), CLOSED
            return
        (initial, fault), (role, target) = _SYMBOLS[symbol], _EXPECTED_TURN[state]
        yield (Edit(DELETE, None, self._costs.delete),), state
        if fault in (BLANK, DUPLICATE):
            return
        penalty = self._costs.truncated if fault == TRUNCATED else 0
        if initial == role[0]:
            yield (Edit(KEEP, None, penalty),), target
        else:
            yield (Edit(REROLE, role, self._costs.rerole + penalty),), target
        if (state, initial) == (EMPTY, "s"):
            yield (Edit(KEEP, None, penalty),), INSTRUCTED
