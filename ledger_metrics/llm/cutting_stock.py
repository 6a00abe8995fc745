"""Solve the cutting-stock problem for a histogram of lengths by column generation (Gilmore and Gomory, 1961).

A *pattern* gives the number of items of each size packed into one bin. Runtime depends on the number of sizes
and on the capacity, not on the number of items.
"""

from __future__ import annotations

import numpy as np

_EPSILON = 1e-9


def build_size_classes(
    lengths: np.ndarray, counts: np.ndarray, max_classes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Round ascending lengths up into at most ``max_classes`` sizes, greedily merging to add the least padding."""
    sizes, demand = lengths.copy(), counts.copy()
    while len(sizes) > max_classes:
        cheapest = np.argmin(demand[:-1] * np.diff(sizes))
        demand[cheapest + 1] += demand[cheapest]
        sizes = np.delete(sizes, cheapest)
        demand = np.delete(demand, cheapest)
    return sizes, demand


def find_best_patterns(
    sizes: np.ndarray, prices: np.ndarray, capacity: int
) -> np.ndarray:
    """Return the highest-value pattern containing each size, by backtracking through one unbounded knapsack table."""
    value = np.zeros(capacity + 1)
    last_item = np.full(capacity + 1, -1)
    for item, (size, price) in enumerate(zip(sizes.tolist(), prices.tolist())):
        if price <= value[size] + _EPSILON:
            continue
        while size <= capacity:
            candidate_value = value[:-size] + price
            last_item[size:][candidate_value > value[size:] + _EPSILON] = item
            np.maximum(value[size:], candidate_value, out=value[size:])
            size, price = 2 * size, 2 * price

    patterns = np.eye(len(sizes))
    free_space = capacity - sizes
    while len(active_rows := np.flatnonzero(last_item[free_space] >= 0)):
        items = last_item[free_space[active_rows]]
        patterns[active_rows, items] += 1
        free_space[active_rows] -= sizes[items]
    return patterns


def solve_relaxation(
    sizes: np.ndarray,
    demand: np.ndarray,
    capacity: int,
    tolerance: float = 5e-4,
    max_iterations: int = 2000,
) -> tuple[np.ndarray, np.ndarray]:
    """Solve the LP relaxation. Return patterns (rows) and near-optimal fractional bin counts that meet the demand.

    Uses the revised simplex method, with entering columns from a knapsack over the dual prices. Stops within
    ``tolerance`` of a lower bound (the total-size bound or Farley's bound). Every intermediate solution is
    feasible, so reaching ``max_iterations`` only results in extra padding.
    """
    basis = np.diag((capacity // sizes).astype(float))
    inverse = np.diag(1 / np.diag(basis))
    # Perturb the demand slightly to keep degenerate pivots from cycling.
    bin_counts = inverse @ (demand + np.linspace(1e-6, 2e-6, len(sizes)))
    lower = sizes @ demand / capacity
    full_bins = demand[sizes == capacity].sum()
    for _ in range(max_iterations):
        prices = inverse.sum(axis=0)
        columns = find_best_patterns(sizes, prices, capacity)
        lower = max(lower, bin_counts.sum() / (columns @ prices).max(initial=1))
        if (
            bin_counts.sum() - lower <= tolerance * (lower - full_bins)
            or (columns @ prices).max() <= 1 + tolerance
        ):
            break
        for _ in sizes:
            gains = columns @ prices - 1
            entering = gains.argmax()
            if gains[entering] <= tolerance:
                break
            direction = inverse @ columns[entering]
            ratios = np.divide(
                bin_counts,
                direction,
                out=np.full(len(sizes), np.inf),
                where=direction > 1e-7,
            )
            leaving = ratios.argmin()
            pivot_row = inverse[leaving] / direction[leaving]
            nonzero_rows = np.flatnonzero(direction)
            inverse[nonzero_rows] -= np.outer(direction[nonzero_rows], pivot_row)
            prices -= gains[entering] * pivot_row
            bin_counts = np.maximum(bin_counts - ratios[leaving] * direction, 0)
            inverse[leaving], bin_counts[leaving], basis[leaving] = (
                pivot_row,
                ratios[leaving],
                columns[entering],
            )
    return basis.astype(np.int64), bin_counts


def _best_fit_decreasing(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> list[np.ndarray]:
    """Pack items from largest to smallest, each into the fullest bin that fits it. Return one pattern per bin."""
    patterns, free_space = [], np.empty(0, np.int64)
    for item in np.repeat(np.arange(len(sizes)), demand)[::-1]:
        if free_space.max(initial=0) < sizes[item]:
            patterns.append(np.zeros(len(sizes), np.int64))
            free_space = np.append(free_space, capacity)
        best_bin = np.where(
            free_space >= sizes[item], free_space, capacity + 1
        ).argmin()
        patterns[best_bin][item] += 1
        free_space[best_bin] -= sizes[item]
    return patterns


def solve_integer_patterns(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> list[tuple[np.ndarray, int]]:
    """Return patterns with integer bin counts that meet the demand exactly.

    The LP solution is rounded down. The remainder, less than one bin per size, is packed by best-fit decreasing.
    """
    plan, remaining = [], demand.copy()
    for pattern, fractional_bins in zip(*solve_relaxation(sizes, demand, capacity)):
        in_pattern = pattern > 0
        n_bins = min(
            int(fractional_bins),
            int((remaining[in_pattern] // pattern[in_pattern]).min()),
        )
        if n_bins:
            plan.append((pattern, n_bins))
            remaining -= n_bins * pattern
    return plan + [
        (pattern, 1) for pattern in _best_fit_decreasing(sizes, remaining, capacity)
    ]
