"""Solve the cutting-stock problem by column generation (Gilmore and Gomory, Operations Research 1961).

The goal is to pack ``demand[i]`` items of width ``widths[i]`` into as few bins as possible. A pattern counts
the items of each width in one bin. Problem size depends on the number of distinct widths, not the row count.
"""

import numpy as np

_TOLERANCE = 1e-7
_MAX_PRICINGS = 100


def best_patterns(widths: np.ndarray, prices: np.ndarray, capacity: int) -> np.ndarray:
    """Return the highest-value pattern containing each width, using the unbounded knapsack recurrence.

    ``widths`` must be sorted in ascending order.
    """
    best_value = np.zeros(capacity + 1)
    last_item = np.full(capacity + 1, -1)
    for size, n_fitting in enumerate(
        np.searchsorted(widths, np.arange(capacity + 1), "right").tolist()
    ):
        if n_fitting:
            candidate_values = (
                best_value[size - widths[:n_fitting]] + prices[:n_fitting]
            )
            if candidate_values[item := candidate_values.argmax()] > 0:
                best_value[size], last_item[size] = candidate_values[item], item
    patterns = np.eye(len(widths), dtype=np.int64)
    free_space = capacity - widths
    while len(rows := np.flatnonzero(last_item[free_space] >= 0)):
        items = last_item[free_space[rows]]
        patterns[rows, items] += 1
        free_space[rows] -= widths[items]
    return patterns


def _greedy_plan(
    widths: np.ndarray, demand: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Build an initial feasible solution.

    Each pattern is filled with the widest remaining items and used until the demand for one width is met.
    """
    patterns = np.zeros((len(widths), len(widths)), np.int64)
    counts = np.zeros(len(widths))
    remaining_demand = demand.astype(float)
    available = np.ones(len(widths), bool)
    for row, pattern in enumerate(patterns):
        while len(
            fitting := np.flatnonzero(
                available & (widths <= (free_space := capacity - widths @ pattern))
            )
        ):
            pattern[fitting[-1]] = free_space // widths[fitting[-1]]
        ratios = np.where(
            pattern > 0, remaining_demand / np.maximum(pattern, 1), np.inf
        )
        counts[row], available[ratios.argmin()] = ratios.min(), False
        remaining_demand = np.maximum(remaining_demand - counts[row] * pattern, 0)
    return patterns, counts


def solve_lp_relaxation(
    widths: np.ndarray, demand: np.ndarray, capacity: int, gap: float = 1e-5
) -> tuple[np.ndarray, np.ndarray]:
    """Return patterns, one per row, and fractional counts that meet the demand exactly with the fewest bins.

    Runs the revised simplex method from a greedy solution, generating columns by solving a knapsack
    subproblem with the dual prices. Stops within a relative ``gap`` of a lower bound. If the solver
    stalls before that, the solution still meets the demand.
    """
    patterns, counts = _greedy_plan(widths, demand, capacity)
    basis_inverse = np.linalg.inv(patterns.T)
    prices = basis_inverse.sum(axis=0)
    for _ in range(_MAX_PRICINGS):
        candidates = best_patterns(widths, prices, capacity)
        values = (candidates * prices).sum(axis=1)
        if values.max(initial=0) <= 1 + gap or counts.sum() * capacity <= (
            widths * demand
        ).sum() * (1 + gap):
            break
        for entering in candidates[np.argsort(-values)]:
            if (gain := prices @ entering - 1) <= gap:
                continue
            direction = basis_inverse[:, entering > 0] @ entering[entering > 0]
            ratios = np.where(
                direction > _TOLERANCE,
                counts / np.maximum(direction, _TOLERANCE),
                np.inf,
            )
            leaving = ratios.argmin()
            affected = np.flatnonzero(direction)
            pivot_row = basis_inverse[leaving] / direction[leaving]
            basis_inverse[affected] -= np.outer(direction[affected], pivot_row)
            counts = np.maximum(counts - ratios[leaving] * direction, 0)
            prices = prices - gain * pivot_row
            patterns[leaving], basis_inverse[leaving], counts[leaving] = (
                entering,
                pivot_row,
                ratios[leaving],
            )
    return patterns, counts


def round_pattern_counts(
    patterns: np.ndarray, counts: np.ndarray, demand: np.ndarray
) -> np.ndarray:
    """Round pattern counts down, then up in order of largest fractional part, without exceeding the demand."""
    rounded = np.zeros(len(counts), np.int64)
    remaining_demand = demand.copy()
    for targets in (np.floor(counts), np.ceil(counts)):
        for row in np.argsort(-(counts % 1), kind="stable"):
            in_pattern = patterns[row] > 0
            added = min(
                int(targets[row]) - rounded[row],
                (remaining_demand[in_pattern] // patterns[row, in_pattern]).min(),
            )
            rounded[row] += added
            remaining_demand -= added * patterns[row]
    return rounded
