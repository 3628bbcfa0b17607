"""Minimum-cost repair of a sequence of chat roles, using dynamic programming over a finite automaton.

The state is the role of the last emitted message. A turn can be kept, relabelled, merged into the previous
message, or made valid by inserting empty messages before it.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property
from typing import NamedTuple

START = "start"

# Allowed role transitions: an optional system message, then alternating user and assistant messages.
ALTERNATING = {
    START: ("user", "system"),
    "user": ("assistant",),
    "assistant": ("user",),
    "system": ("user",),
}


class TurnEdit(NamedTuple):
    """An edit to one turn: the empty messages ``inserted`` before it, its ``role``, and whether it is ``merged``."""

    cost: int
    inserted: tuple[str, ...]
    role: str
    merged: bool


@dataclass(frozen=True)
class TurnAutomaton:
    """The allowed role transitions and the cost of each edit operation.

    Attributes:
        followers: The allowed next roles for ``START`` and each role. Ties are broken by list order.
        final: The accepting states, i.e. the roles that may end a conversation.
        label_cost: The cost of assigning a role to a turn whose role is null or unknown.
    """

    followers: Mapping[str, Sequence[str]] = field(default_factory=ALTERNATING.copy)
    final: Sequence[str] = ("assistant",)
    merge_cost: int = 3
    insert_cost: int = 4
    relabel_cost: int = 5
    label_cost: int = 1

    def repair(
        self, roles: Sequence[str | None], start: str = START, end: str | None = None
    ) -> list[TurnEdit]:
        """Return the minimum-cost edits from state ``start`` to state ``end``.

        If ``end`` is omitted, use the state with the lowest total cost, including its ``closing`` edits.
        """
        return self._cheapest([self._moves_for(role) for role in roles], start, end)

    def closing(self, state: str) -> list[TurnEdit]:
        """Return the fewest empty-message insertions needed to reach an accepting state."""
        suffixes = [
            () if role == state else self._paths[state].get(role) for role in self.final
        ]
        shortest = min((suffix for suffix in suffixes if suffix is not None), key=len)
        return [TurnEdit(self.insert_cost, (), role, False) for role in shortest]

    def crossing_costs(self, roles: Sequence[str | None], start: str) -> dict[str, int]:
        """Return the minimum cost of reaching each state from ``start`` after consuming ``roles``."""
        return _viterbi_search([self._moves_for(role) for role in roles], start)[0]

    def boundaries(
        self, chunk_costs: Sequence[Mapping[str, Mapping[str, int]]]
    ) -> list[str]:
        """Return each conversation chunk's end state in the optimal repair, given the chunks' ``crossing_costs``."""
        steps = [
            {
                start: [TurnEdit(cost, (), end, False) for end, cost in costs.items()]
                for start, costs in chunk.items()
            }
            for chunk in chunk_costs
        ]
        return [edit.role for edit in self._cheapest(steps, START, None)]

    def _cheapest(
        self,
        steps: Sequence[Mapping[str, Sequence[TurnEdit]]],
        start: str,
        end: str | None,
    ) -> list[TurnEdit]:
        costs, backpointers = _viterbi_search(steps, start)
        state = end or min(
            costs,
            key=lambda last: costs[last] + self.insert_cost * len(self.closing(last)),
        )
        edits = []
        for predecessors in reversed(backpointers):
            state, edit = predecessors[state]
            edits.append(edit)
        return edits[::-1]

    def _moves_for(self, role: str | None) -> dict[str, list[TurnEdit]]:
        return self._moves.get(role) or self._moves[None]

    @cached_property
    def _moves(self) -> dict[str | None, dict[str, list[TurnEdit]]]:
        """The candidate edits for a turn, keyed by its original role and then by the previous state."""

        def candidate_edits(original: str | None, state: str) -> list[TurnEdit]:
            def role_cost(role: str) -> int:
                return (
                    0
                    if role == original
                    else self.relabel_cost if original else self.label_cost
                )

            edits = [
                TurnEdit(
                    role_cost(role) + self.insert_cost * (len(path) - 1),
                    path[:-1],
                    role,
                    False,
                )
                for role, path in self._paths[state].items()
            ]
            return (
                edits
                if state == START
                else [
                    *edits,
                    TurnEdit(role_cost(state) + self.merge_cost, (), state, True),
                ]
            )

        roles = [None, *(role for role in self.followers if role != START)]
        return {
            original: {
                state: candidate_edits(original, state) for state in self.followers
            }
            for original in roles
        }

    @cached_property
    def _paths(self) -> dict[str, dict[str, tuple[str, ...]]]:
        """The shortest valid sequence of new messages from each state to each role, found by breadth-first search."""
        paths = {}
        for state in self.followers:
            shortest = {}
            queue = [(role,) for role in self.followers[state]]
            for path in queue:
                if shortest.setdefault(path[-1], path) is path:
                    queue.extend((*path, role) for role in self.followers[path[-1]])
            paths[state] = shortest
        return paths


def _viterbi_search(
    steps: Sequence[Mapping[str, Sequence[TurnEdit]]], start: str
) -> tuple[dict[str, int], list[dict]]:
    """Return the minimum cost of each state after the last step, and the backpointers for every step."""
    costs, backpointers = {start: 0}, []
    for edits_by_state in steps:
        next_costs, predecessors = {}, {}
        for state, cost in costs.items():
            for edit in edits_by_state[state]:
                if (
                    edit.role not in next_costs
                    or cost + edit.cost < next_costs[edit.role]
                ):
                    next_costs[edit.role], predecessors[edit.role] = cost + edit.cost, (
                        state,
                        edit,
                    )
        costs = next_costs
        backpointers.append(predecessors)
    return costs, backpointers
