"""Online Viterbi decoding that emits the best path incrementally as input is consumed.

Each state has one *survivor path*, the lowest-cost path ending in that state. Survivor paths are
stored as a reference-counted tree of backpointers. Unreferenced branches are freed immediately, and
once all survivors share an ancestor, the path up to that node is final and is removed from the
tree. Memory use therefore scales with the longest undecided segment rather than the input length.

Ties between equal-cost paths are broken lexicographically. Survivors are kept sorted by their full
undecided suffixes, so tie-breaking considers every undecided step, however many there are.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

# Each state's outgoing (label, cost, next state) transitions for one symbol, in lexicographic order.
Transitions = Mapping[int, Sequence[tuple[int, int, int]]]


class DominanceMargin(NamedTuple):
    """Pruning bound: finishing from ``rival`` costs at most ``extra`` more than from ``state``.

    The bound holds for any remaining input, so a survivor that trails by more than ``extra`` can
    neither win nor tie. Without this pruning, a state that is unreachable from other states would
    prevent the survivor paths from ever merging.
    """

    state: int
    rival: int
    extra: int


class _PathNode:
    __slots__ = ("label", "parent", "references")

    def __init__(self, label: int, parent: _PathNode | None) -> None:
        self.label = label
        self.parent = parent
        self.references = 1
        if parent:
            parent.references += 1


class ViterbiSearch:
    """Incremental Viterbi search from a given initial state.

    Attributes:
        costs: Cost of each state's survivor path, in lexicographic order of the paths.
        nodes: Current number of nodes in the backpointer tree.
    """

    def __init__(
        self, initial_state: int, margins: Iterable[DominanceMargin] = ()
    ) -> None:
        self.costs = {initial_state: 0}
        self.nodes = 1
        self._root = _PathNode(-1, None)
        self._tips = {initial_state: self._root}
        self._margins = margins

    def advance(self, transitions: Transitions) -> list[int]:
        """Consume one input symbol and return any newly finalized labels."""
        best, order = {}, 0
        for state, path_cost in self.costs.items():
            for label, cost, next_state in transitions[state]:
                order += 1
                if next_state not in best or path_cost + cost < best[next_state][1]:
                    best[next_state] = order, path_cost + cost, label, self._tips[state]
        for state, other_state, margin in self._margins:
            if (
                state in best
                and other_state in best
                and best[state][1] > best[other_state][1] + margin
            ):
                del best[state]

        sorted_states = sorted(best, key=best.get)
        prev_leaves = self._tips.values()
        self.costs = {state: best[state][1] for state in sorted_states}
        self._tips = {state: _PathNode(*best[state][2:]) for state in sorted_states}
        self.nodes += len(sorted_states)
        return self._release(prev_leaves)

    def finish(self, final_state: int) -> list[int]:
        """Keep only the survivor path ending in ``final_state`` and return its remaining labels."""
        discarded_leaves = [
            leaf for state, leaf in self._tips.items() if state != final_state
        ]
        self.costs, self._tips = {final_state: self.costs[final_state]}, {
            final_state: self._tips[final_state]
        }
        return self._release(discarded_leaves)

    def _release(self, leaves: Iterable[_PathNode]) -> list[int]:
        for node in leaves:
            node.references -= 1
            while not node.references:
                node = node.parent
                node.references -= 1
                self.nodes -= 1
        return self._cut_trunk() if self._root.references == 1 else []

    def _cut_trunk(self) -> list[int]:
        """Move the root to the survivors' lowest common ancestor and return the finalized labels."""
        path, node = [], next(iter(self._tips.values()))
        while node is not self._root:
            path.append(node)
            node = node.parent
        labels = []
        while path and self._root.references == 1:
            self._root = path.pop()
            self._root.parent = None
            labels.append(self._root.label)
        self.nodes -= len(labels)
        return labels
