"""Minimum-cost repair of a conversation's role order: an optional system turn, then user/assistant pairs.

Rows are encoded as a string of *role codes*, one character each: the role's initial ``s``, ``u`` or ``a``, or ``o``
for any other role; upper case if the row is truncated; and ``-`` if the row must be deleted. A *cost vector* holds, for
each state, the minimum cost of processing the remaining rows (the cost-to-go).
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate
from typing import NamedTuple

STATES = START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = range(4)
FORCED_DELETE = "-"

# Indexed by state: the role expected next, and the state reached after a turn with that role.
_EXPECTED_ROLE = ("user", "user", "assistant", "user")
_NEXT_STATE = (AFTER_USER, AFTER_USER, AFTER_ASSISTANT, AFTER_USER)

Vector = Sequence[float]


class EditResult(NamedTuple):
    """The edits chosen for a sequence of rows.

    audit: the edit script, one letter per edit: D(elete), I(nsert), K(eep) or R(erole).
    cost: the total cost of the edits.
    kept: for each output turn, its source row index (None if inserted) and its new role (None if unchanged).
    state: the state after the last edit.
    """

    audit: str
    cost: int
    kept: list[tuple[int | None, str | None]]
    state: int


@dataclass(frozen=True)
class EditCosts:
    """The cost of each edit. Keeping a row is free; ``truncated`` is a penalty for retaining a truncated row."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5

    def __post_init__(self) -> None:
        if min(self.rerole, self.delete, self.truncated) < 0 or self.insert < 1:
            raise ValueError(
                "No cost may be negative, and an insertion must cost something."
            )

    @property
    def at_end(self) -> Vector:
        """The cost vector after the last row, where only insertions can complete an unfinished exchange."""
        return self._with_insertions((0, math.inf, math.inf, 0))

    def cheapest_edits(
        self, role_codes: str, state: int = START, suffix_costs: Vector | None = None
    ) -> EditResult:
        """Return the lexicographically smallest minimum-cost edit script starting from ``state``.

        ``suffix_costs`` is the cost vector of any rows that follow. The backward pass checkpoints one vector per block
        of about sqrt(n) rows. The forward pass recomputes the vectors one block at a time and always takes the first
        edit that lies on an optimal path.
        """
        block_size = math.isqrt(len(role_codes)) + 1
        blocks = [
            role_codes[start : start + block_size]
            for start in range(0, len(role_codes), block_size)
        ]
        checkpoints = list(
            accumulate(
                blocks[:0:-1], self._before_rows, initial=suffix_costs or self.at_end
            )
        )
        edits, total_cost, turns = [], 0, []
        for block_index, block in enumerate(blocks):
            cost_vectors = list(
                accumulate(block[::-1], self._before_row, initial=checkpoints.pop())
            )
            for row_index, role_code in enumerate(block, block_index * block_size):
                current_costs, edit = cost_vectors.pop(), "I"
                while edit == "I":
                    edit, cost, next_state = self._first_tight(
                        role_code, state, current_costs, cost_vectors[-1]
                    )
                    if edit != "D":
                        turns.append(
                            (
                                None if edit == "I" else row_index,
                                None if edit == "K" else _EXPECTED_ROLE[state],
                            )
                        )
                    edits.append(edit)
                    total_cost, state = total_cost + cost, next_state
        while suffix_costs is None and state in (AFTER_SYSTEM, AFTER_USER):
            turns.append((None, _EXPECTED_ROLE[state]))
            edits.append("I")
            total_cost = total_cost + self.insert
            state = _NEXT_STATE[state]
        return EditResult("".join(edits), total_cost, turns, state)

    def crossing(self, role_codes: str) -> list[Vector]:
        """Return the minimum-cost transition matrix for these rows, indexed by end state and then start state."""
        return [
            self._before_rows(
                [0 if state == end_state else math.inf for state in STATES], role_codes
            )
            for end_state in STATES
        ]

    def checkpoints(
        self, transition_matrices: Sequence[Sequence[Vector]]
    ) -> list[Vector | None]:
        """Return the cost vector after each consecutive chunk of a conversation, or None for the last chunk."""

        def min_plus_product(next_costs: Vector, matrix: Sequence[Vector]) -> Vector:
            return [
                min(
                    matrix[end_state][state] + next_costs[end_state]
                    for end_state in STATES
                )
                for state in STATES
            ]

        return [
            *list(
                accumulate(
                    transition_matrices[:0:-1], min_plus_product, initial=self.at_end
                )
            )[:0:-1],
            None,
        ]

    def _moves(self, role_code: str, state: int) -> Iterator[tuple[str, int, int]]:
        """Yield ``(edit, cost, next_state)`` for each edit that consumes the row."""
        yield "D", self.delete, state
        if role_code != FORCED_DELETE:
            penalty = self.truncated if role_code.isupper() else 0
            if role_code.lower() == _EXPECTED_ROLE[state][0]:
                yield "K", penalty, _NEXT_STATE[state]
            elif role_code.lower() == "s" and state == START:
                yield "K", penalty, AFTER_SYSTEM
            yield "R", penalty + self.rerole, _NEXT_STATE[state]

    def _first_tight(
        self, role_code: str, state: int, current_costs: Vector, next_costs: Vector
    ) -> tuple[str, int, int]:
        moves = [*self._moves(role_code, state), ("I", self.insert, _NEXT_STATE[state])]
        return min(
            move
            for move in moves
            if move[1] + (current_costs if move[0] == "I" else next_costs)[move[2]]
            == current_costs[state]
        )

    def _before_rows(self, next_costs: Vector, role_codes: str) -> Vector:
        return reduce(self._before_row, reversed(role_codes), next_costs)

    def _before_row(self, next_costs: Vector, role_code: str) -> Vector:
        return self._with_insertions(
            [
                min(
                    cost + next_costs[next_state]
                    for _, cost, next_state in self._moves(role_code, s)
                )
                for s in STATES
            ]
        )

    def _with_insertions(self, base_costs: Vector) -> Vector:
        """Update a cost vector to allow insertions. Two are enough to reach any state that more insertions could."""
        one_insert_costs = [
            min(base_costs[state], self.insert + base_costs[_NEXT_STATE[state]])
            for state in STATES
        ]
        return [
            min(base_costs[state], self.insert + one_insert_costs[_NEXT_STATE[state]])
            for state in STATES
        ]
