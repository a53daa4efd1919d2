"""The Viterbi recurrence that finds the minimum-cost edits to make roles match ``(system? (user assistant)+)?``.

Each turn is encoded as one *code*: its role plus four times its fault. A *cost vector* holds the cost of the rest of a
conversation from each state. It is normalized relative to ``AFTER_ASSISTANT``, so that vectors which differ only by a
constant compare equal. A backward pass computes the vectors, and a forward pass uses them to trace the optimal path.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from joulebook.llm.min_plus import INFINITE_COST, min_plus_product
from joulebook.llm.rank_convergence import propagate_in_lanes

SYSTEM, USER, ASSISTANT, OTHER = range(4)
SOUND, TRUNCATED, DUPLICATE, BLANK = range(4)
START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = range(4)
ROLE_NAMES = ("system", "user", "assistant")
# For each state, the next expected role and the state it leads to.
EXPECTED_ROLE = np.array([USER, USER, ASSISTANT, USER])
STATE_AFTER_EXPECTED_ROLE = np.array(
    [AFTER_USER, AFTER_USER, AFTER_ASSISTANT, AFTER_USER]
)
# Possible moves for one turn (Delete, Insert, Keep, Rerole), in the sort order of the resulting audits.
# Insert-then-delete is omitted because it costs the same as delete-then-insert and sorts later.
MOVES = ("D", "IK", "IR", "K", "R")
# One cost vector per state: zero for that state and infinite for all others.
ONE_HOT_STATE_COSTS = INFINITE_COST * (1 - np.eye(4, dtype=int))


def encode_turn(role: np.ndarray, fault: np.ndarray) -> np.ndarray:
    return (role + 4 * fault).astype(np.uint8)


def decode_role(codes: np.ndarray) -> np.ndarray:
    return codes % 4


def decode_fault(codes: np.ndarray) -> np.ndarray:
    return codes // 4


def includes_edit(moves: np.ndarray, edit: str) -> np.ndarray:
    """Return whether each move includes ``edit``, given as its one-letter code."""
    return np.array([edit in move for move in MOVES])[moves]


@dataclass(frozen=True)
class EditCosts:
    """The positive cost of each edit, and the penalty for retaining a truncated turn. Keeping a valid turn is free."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5

    def __post_init__(self):
        if min(self.rerole, self.delete, self.insert) <= 0 or self.truncated < 0:
            raise ValueError("Every edit must have a positive price")

    def _outcome(self, code: int, state: int, move: str) -> tuple[int, int]:
        """Return the cost of a move and the next state."""
        if move == "D":
            return self.delete, state
        if decode_fault(code) in (DUPLICATE, BLANK):
            return INFINITE_COST, state
        cost = self.truncated if decode_fault(code) == TRUNCATED else 0
        if "I" in move:
            cost = cost + self.insert
            state = STATE_AFTER_EXPECTED_ROLE[state]
        if "R" in move:
            return cost + self.rerole, STATE_AFTER_EXPECTED_ROLE[state]
        if (state, decode_role(code)) == (START, SYSTEM):
            return cost, AFTER_SYSTEM
        return (
            cost if decode_role(code) == EXPECTED_ROLE[state] else INFINITE_COST
        ), STATE_AFTER_EXPECTED_ROLE[state]

    @cached_property
    def _outcomes(self) -> np.ndarray:
        """Lookup tables of move costs and next states, both indexed by code, state and move."""
        table = [
            [[self._outcome(code, state, move) for move in MOVES] for state in range(4)]
            for code in range(16)
        ]
        return np.moveaxis(np.array(table), -1, 0)

    @property
    def closing(self) -> list[int]:
        """The terminal cost vector: the cost of the insertions needed to complete the last exchange."""
        return [self.insert * n_missing for n_missing in (0, 2, 1, 0)]

    def _totals(self, codes: np.ndarray, future_costs: np.ndarray) -> np.ndarray:
        """Return each move's cost plus the minimum remaining cost, indexed by turn, state and move."""
        move_costs, next_states = self._outcomes
        return (
            move_costs[codes]
            + future_costs[np.arange(len(codes))[:, None, None], next_states[codes]]
        )

    def step_back(self, codes: np.ndarray, future_costs: np.ndarray) -> np.ndarray:
        """Compute the cost vector before each turn from the one after it."""
        costs = self._totals(codes, future_costs).min(axis=2)
        return costs - costs[:, [AFTER_ASSISTANT]]

    def costs_ahead(
        self, codes: np.ndarray, bounds: np.ndarray, final_costs: np.ndarray
    ) -> np.ndarray:
        """Compute the cost vector after each turn, given the one after each chunk ``codes[bounds[i]:bounds[i + 1]]``."""
        is_last = np.zeros(len(codes), bool)
        vectors = np.tile(self.closing, (len(codes), 1))
        reversed_codes = codes[::-1]
        is_last[bounds[1:] - 1], vectors[bounds[1:] - 1] = True, final_costs
        return propagate_in_lanes(
            lambda costs, idx: self.step_back(reversed_codes[idx], costs),
            is_last[::-1],
            vectors[::-1],
        )[::-1]

    def least_prices(self, codes: np.ndarray) -> np.ndarray:
        """Return the minimum cost of a sequence of turns for each pair of start and end states, up to a constant."""
        move_costs, next_states = self._outcomes
        return min_plus_product(
            (move_costs[..., None] + ONE_HOT_STATE_COSTS[next_states]).min(axis=2)[
                codes
            ]
        )

    def _choices(
        self, codes: np.ndarray, bounds: np.ndarray, final_costs: np.ndarray
    ) -> np.ndarray:
        return self._totals(codes, self.costs_ahead(codes, bounds, final_costs)).argmin(
            axis=2
        )

    def routes(self, codes: np.ndarray, final_costs: np.ndarray) -> np.ndarray:
        """Map each start state of a chunk to the end state of its ``trace``, as a row of ``ONE_HOT_STATE_COSTS``."""
        best_moves = self._choices(codes, np.array([0, len(codes)]), final_costs)
        return min_plus_product(
            ONE_HOT_STATE_COSTS[
                self._outcomes[1][codes[:, None], np.arange(4), best_moves]
            ]
        )

    def trace(
        self,
        codes: np.ndarray,
        bounds: np.ndarray,
        final_costs: np.ndarray,
        start_states: np.ndarray,
    ) -> tuple[np.ndarray, ...]:
        """Return each turn's prior state, optimal move (the first on ties), move cost and next state.

        ``start_states`` holds the state before each chunk, and ``final_costs`` the cost vector after it.
        """
        move_costs, next_states = self._outcomes
        best_moves = self._choices(codes, bounds, final_costs)
        is_first = np.zeros(len(codes), bool)
        states = np.full((len(codes), 1), AFTER_ASSISTANT)
        is_first[bounds[:-1]], states[bounds[:-1], 0] = True, start_states

        def step_forward(current_states: np.ndarray, idx: np.ndarray) -> np.ndarray:
            return next_states[
                codes[idx, None],
                current_states,
                best_moves[idx[:, None], current_states],
            ]

        states = propagate_in_lanes(step_forward, is_first, states)[:, 0]
        moves = best_moves[np.arange(len(codes)), states]
        return (
            states,
            moves,
            move_costs[codes, states, moves],
            next_states[codes, states, moves],
        )
