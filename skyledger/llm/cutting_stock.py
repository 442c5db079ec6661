"""Cutting-stock solver using column generation (Gilmore and Gomory, Operations Research, 1961).

The input is a histogram: ``demand[w]`` is the number of items of width ``w``, and the bin capacity is
``len(demand) - 1``. A pattern is the same kind of histogram for a single bin. Running time does not depend
on the number of items.
"""

from __future__ import annotations

import numpy as np

_EPSILON = 1e-9
# Relative optimality tolerance for the LP relaxation.
OPTIMALITY_GAP = 5e-4
# Pivot limit to guard against cycling. Stopping early adds padding but drops no items: every basis covers the demand.
_PIVOTS_PER_WIDTH = 50


def quantize_widths(demand: np.ndarray, max_distinct_widths: int) -> np.ndarray:
    """Return a lookup table that rounds widths up, so that at most ``max_distinct_widths`` remain in ``demand``.

    A uniform grid gives the easiest linear program. If it wastes more than 1%, as with many narrow items,
    the widths that add the least waste are greedily merged into the next larger width instead.
    """
    all_widths = np.arange(len(demand))
    widths = np.flatnonzero(demand)
    step = -(-all_widths[-1] // max_distinct_widths)
    grid_widths = np.minimum(-(-all_widths // step) * step, all_widths[-1])
    if len(widths) > max_distinct_widths and demand @ grid_widths <= 1.01 * (
        demand @ all_widths
    ):
        return grid_widths

    counts = demand[widths].astype(float)
    while len(widths) > max_distinct_widths:
        merge_idx = (counts[:-1] * np.diff(widths)).argmin()
        counts[merge_idx + 1] += counts[merge_idx]
        widths = np.delete(widths, merge_idx)
        counts = np.delete(counts, merge_idx)
    return np.append(widths, all_widths[-1])[np.searchsorted(widths, all_widths)]


def plan_patterns(demand: np.ndarray) -> list[tuple[np.ndarray, int]]:
    """Return ``(pattern, repeats)`` pairs that cover ``demand`` exactly with a near-minimal number of bins.

    The LP solution is rounded down. The residual demand, less than one bin per width, is packed greedily, widest first.
    """
    remaining = demand.astype(np.int64)
    plan = []

    def add_pattern(pattern: np.ndarray, max_repeats: float) -> None:
        repeats = int(
            min(max_repeats, (remaining[pattern > 0] // pattern[pattern > 0]).min())
        )
        if repeats > 0:
            plan.append((pattern, repeats))
            remaining[:] -= repeats * pattern

    for pattern, amount in zip(*solve_lp_relaxation(demand)):
        add_pattern(pattern, amount + _EPSILON)
    while remaining.any():
        add_pattern(_build_greedy_pattern(remaining), np.inf)
    return plan


def solve_lp_relaxation(demand: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return patterns and fractional amounts that meet ``demand`` with the fewest bins, using the revised simplex method."""
    capacity = len(demand) - 1
    widths = np.flatnonzero(demand)
    basis = np.zeros((len(widths), len(demand)), np.int64)
    basis[np.arange(len(widths)), widths] = capacity // widths
    basis_inv = np.diag(1 / (capacity // widths))
    amounts = basis_inv @ demand[widths]
    lower_bound = float(demand[widths] @ widths) / capacity

    for _ in range(_PIVOTS_PER_WIDTH * len(widths)):
        prices = np.zeros(len(demand))
        prices[widths] = basis_inv.sum(axis=0)
        pattern = solve_unbounded_knapsack(prices)
        # Farley's bound: dividing the prices by the best pattern's value makes them dual feasible.
        lower_bound = max(lower_bound, amounts.sum() / max(prices @ pattern, 1))
        if amounts.sum() <= lower_bound * (1 + OPTIMALITY_GAP):
            break
        direction = basis_inv @ pattern[widths]
        ratios = np.divide(
            amounts,
            direction,
            out=np.full(len(widths), np.inf),
            where=direction > 1e3 * _EPSILON,
        )
        leaving = ratios.argmin()
        pivot_row = basis_inv[leaving] / direction[leaving]
        basis_inv -= np.outer(direction, pivot_row)
        amounts = np.maximum(amounts - ratios[leaving] * direction, 0)
        basis_inv[leaving], amounts[leaving], basis[leaving] = (
            pivot_row,
            ratios[leaving],
            pattern,
        )
    return basis, amounts


def solve_unbounded_knapsack(prices: np.ndarray) -> np.ndarray:
    """Return the highest-value pattern, where an item of width ``w`` has value ``prices[w]``."""
    # Prune dominated items: an item is only useful if its value exceeds that of every narrower item.
    widths = (
        np.flatnonzero(
            prices[1:] > np.maximum.accumulate(np.maximum(prices[:-1], 0)) + _EPSILON
        )
        + 1
    )
    best_values = np.zeros(len(prices))
    for width, value in zip(widths.tolist(), prices[widths].tolist()):
        # Binary decomposition: groups of 1, 2, 4, ... items can sum to any item count.
        while width < len(best_values) and value > best_values[width] - _EPSILON:
            np.maximum(
                best_values[width:],
                best_values[:-width] + value,
                out=best_values[width:],
            )
            width, value = 2 * width, 2 * value

    pattern = np.zeros(len(prices), np.int64)
    free_capacity = len(prices) - 1
    while len(candidates := widths[widths <= free_capacity]):
        width = candidates[
            (best_values[free_capacity - candidates] + prices[candidates]).argmax()
        ]
        pattern[width] += 1
        free_capacity -= width
    return pattern


def _build_greedy_pattern(remaining: np.ndarray) -> np.ndarray:
    pattern = np.zeros_like(remaining)
    free_capacity = len(remaining) - 1
    for width in np.flatnonzero(remaining)[::-1]:
        pattern[width] = min(remaining[width], free_capacity // width)
        free_capacity -= pattern[width] * width
    return pattern
