"""Exact roster optimisation using Pareto frontiers, based on Nemhauser and Ullmann (1969).

A frontier holds the non-dominated partial rosters in ascending salary order: each outscores all others
that cost no more. It has at most one roster per total salary, so the salary cap bounds its size
regardless of the number of players.
"""

from collections.abc import Sequence
from functools import partial, reduce

import numpy as np

# Each partial roster is a matrix row: total salary, total points, then the player index for each slot.
_SALARY, _POINTS, _PLACES = 0, 1, 2

_EMPTY_ROSTER = np.zeros((1, _PLACES))
_PAIRS_PER_BLOCK = 1 << 18


def compute_position_frontier(
    salaries: np.ndarray, points: np.ndarray, quota: int, cap: int
) -> np.ndarray:
    """Return the flattened Pareto frontier for selecting ``quota`` players at one position."""
    players = np.column_stack([salaries, points, np.arange(len(salaries))]).astype(
        float
    )
    return _compute_frontiers_by_size(players[players[:, _SALARY] <= cap], quota, cap)[
        quota
    ].ravel()


def best_roster(
    frontiers: Sequence[np.ndarray], quotas: Sequence[int], cap: int
) -> list[list[int]]:
    """Return an optimal roster's player indices by position, or empty lists if no roster is feasible.

    Uses meet-in-the-middle: each half of the positions is merged into one frontier. Each partial roster
    in one half then only needs to be paired with the most expensive affordable one in the other.
    """
    matrices = [
        flat.reshape(-1, _PLACES + quota)
        for flat, quota in zip(frontiers, quotas, strict=True)
    ]
    mid = len(matrices) // 2
    left, right = (
        reduce(partial(_merge_frontiers, cap=cap), half, _EMPTY_ROSTER)
        for half in (matrices[:mid], matrices[mid:])
    )
    right_indices = (
        np.searchsorted(right[:, _SALARY], cap - left[:, _SALARY], "right") - 1
    )
    rosters = _concat_rosters(
        left[right_indices >= 0], right[right_indices[right_indices >= 0]]
    )
    if not len(rosters):
        return [[] for _ in quotas]
    picks = rosters[rosters[:, _POINTS].argmax(), _PLACES:].astype(int)
    return [
        position_picks.tolist()
        for position_picks in np.split(picks, np.cumsum(quotas)[:-1])
    ]


def _compute_frontiers_by_size(
    players: np.ndarray, quota: int, cap: int
) -> list[np.ndarray]:
    """Compute the frontier for each roster size from 0 to ``quota`` by divide and conquer."""
    if len(players) <= 1:
        return [
            _EMPTY_ROSTER,
            players,
            *(np.empty((0, _PLACES + size)) for size in range(2, quota + 1)),
        ]
    left, right = (
        _compute_frontiers_by_size(half, quota, cap)
        for half in np.array_split(players, 2)
    )

    def compute_frontier(size: int) -> np.ndarray:
        merged = (
            _merge_frontiers(left[left_size], right[size - left_size], cap)
            for left_size in range(1, size)
        )
        return _drop_dominated(np.concatenate([left[size], *merged, right[size]]))

    return [_EMPTY_ROSTER, *map(compute_frontier, range(1, quota + 1))]


def _merge_frontiers(left: np.ndarray, right: np.ndarray, cap: int) -> np.ndarray:
    """Return the frontier of all pairs of one ``left`` roster and one ``right`` roster.

    Only pairs that improve on the current frontier are materialised and sorted.
    """
    frontier = _concat_rosters(left[:0], right[:0])
    right_totals = np.ascontiguousarray(right.T[:_PLACES])
    num_blocks = -(-len(left) * len(right) // _PAIRS_PER_BLOCK)
    # Strided blocks in bit-reversed order cover the salary range early, so most later pairs are pruned.
    for block in (
        left[offset::num_blocks]
        for offset in sorted(range(num_blocks), key=lambda n: f"{n:032b}"[::-1])
    ):
        salaries, points = map(np.add.outer, block.T, right_totals)
        left_indices, right_indices = np.nonzero(
            (salaries <= cap)
            & (points > _max_points_within_budgets(frontier, salaries))
        )
        if len(left_indices):
            frontier = _drop_dominated(
                np.concatenate(
                    [
                        frontier,
                        _concat_rosters(block[left_indices], right[right_indices]),
                    ]
                )
            )
    return frontier


def _max_points_within_budgets(frontier: np.ndarray, budgets: np.ndarray) -> np.ndarray:
    """Return the frontier's maximum score within each budget.

    When many budgets fall in a narrow range, a lookup table avoids repeated binary searches.
    """
    scores = np.append(-np.inf, frontier[:, _POINTS])
    min_budget = budgets.flat[0]
    max_budget = budgets.flat[-1]
    if budgets.size <= max_budget - min_budget:
        return scores[np.searchsorted(frontier[:, _SALARY], budgets, "right")]
    score_by_budget = scores[
        np.searchsorted(
            frontier[:, _SALARY], np.arange(min_budget, max_budget + 1), "right"
        )
    ]
    return score_by_budget[(budgets - min_budget).astype(np.intp)]


def _concat_rosters(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.hstack(
        [left[:, :_PLACES] + right[:, :_PLACES], left[:, _PLACES:], right[:, _PLACES:]]
    )


def _drop_dominated(rosters: np.ndarray) -> np.ndarray:
    sorted_rosters = rosters[np.lexsort((-rosters[:, _POINTS], rosters[:, _SALARY]))]
    max_preceding_points = np.maximum.accumulate(
        np.append(-np.inf, sorted_rosters[:, _POINTS])
    )[:-1]
    return sorted_rosters[sorted_rosters[:, _POINTS] > max_preceding_points]
