"""Find the minimum-cost path through a sequence of transitions between a few states, in linear space.

Forward and backward cost vectors determine the optimal state at the midpoint, and both halves are solved recursively
(Hirschberg, "A Linear Space Algorithm for Computing Maximal Common Subsequences", 1975). Ties are broken in favour of
the path whose first differing move is listed earlier.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple


class Move(NamedTuple):
    """A state transition, with its target state, cost and one-letter edit codes."""

    target: int
    cost: int
    edits: str = ""


# For each state, its moves in order of preference, at most one per target.
Step = Sequence[Sequence[Move]]


def compute_forward_costs(steps: Sequence[Step], start: int) -> dict[int, int]:
    """Return the minimum cost of each reachable state, ordered by path preference."""
    costs = {start: 0}
    for step in steps:
        next_costs: dict[int, int] = {}
        for state, path_cost in costs.items():
            for target, cost, _ in step[state]:
                if path_cost + cost < next_costs.get(target, math.inf):
                    # Paths are visited in preference order, so reinsert the updated state to preserve that order.
                    next_costs.pop(target, None)
                    next_costs[target] = path_cost + cost
        costs = next_costs
    return costs


def compute_backward_costs(steps: Sequence[Step], end: int) -> list[float]:
    """Return the minimum cost from each state to ``end``."""
    costs = [0 if state == end else math.inf for state in range(len(steps[0]))]
    for step in reversed(steps):
        costs = [
            min((move.cost + costs[move.target] for move in moves), default=math.inf)
            for moves in step
        ]
    return costs


def find_min_cost_moves(steps: Sequence[Step], start: int, end: int) -> list[Move]:
    """Return one move per step along the preferred minimum-cost path. Requires at least one step and a feasible path."""
    if len(steps) == 1:
        return [move for move in steps[0][start] if move.target == end]
    left = steps[: len(steps) // 2]
    right = steps[len(steps) // 2 :]
    forward_costs = compute_forward_costs(left, start)
    backward_costs = compute_backward_costs(right, end)
    mid_state = min(
        forward_costs, key=lambda state: forward_costs[state] + backward_costs[state]
    )
    return find_min_cost_moves(left, start, mid_state) + find_min_cost_moves(
        right, mid_state, end
    )
