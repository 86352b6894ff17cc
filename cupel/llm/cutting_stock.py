"""Solve the cutting stock problem for a histogram of item widths (Gilmore and Gomory, 1961).

A *pattern* gives the number of items of each width in one bin. A linear program chooses how often
to use each pattern, and a knapsack over its dual prices generates new patterns. The cost depends
on the number of widths, not on the number of items.
"""

from __future__ import annotations

import numpy as np

# Column generation stops within this relative gap (or half a bin) of the lower bound, or after this
# many pricing rounds. Either way every item is packed; stopping early can only add padding.
RELATIVE_GAP, MAX_PRICINGS = 1e-5, 200

_EPSILON = 1e-9


def plan_patterns(demand: np.ndarray) -> list[tuple[np.ndarray, int]]:
    """Return (pattern, bin count) pairs that pack exactly ``demand[w]`` items of width ``w``.

    The bin capacity is the maximum width, ``len(demand) - 1``. Patterns are also indexed by width.
    The LP solution is rounded down, and first-fit decreasing packs the few remaining items.
    """
    if not demand.any():
        return []
    patterns, uses = solve_relaxation(demand)
    plan, remaining = [], demand.copy()
    for pattern, n_bins in zip(patterns, np.floor(uses + _EPSILON).astype(np.int64)):
        if (n_bins := min(n_bins, _max_pattern_uses(pattern, remaining))) > 0:
            plan.append((pattern, int(n_bins)))
            remaining -= pattern * n_bins
    return plan + _first_fit_decreasing(remaining)


def solve_relaxation(demand: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Solve the LP relaxation to near optimality and return patterns (rows) and fractional uses.

    Uses the revised simplex method with column generation, with one basic pattern for each width
    that has non-zero demand.
    """
    capacity = len(demand) - 1
    widths = np.flatnonzero(demand)
    basis = _Basis(widths, demand[widths], capacity)
    basis.improve(
        np.array([pattern[widths] for pattern, _ in _first_fit_decreasing(demand)])
    )
    lower_bound = demand @ np.arange(len(demand), dtype=float) / capacity
    for _ in range(MAX_PRICINGS):
        prices = basis.prices()
        candidates = _find_best_patterns(widths, prices, capacity)
        # Farley's bound: prices are dual feasible once scaled so no pattern's value exceeds 1.
        lower_bound = max(lower_bound, basis.uses.sum() / (candidates @ prices).max())
        basis.improve(candidates)
        if basis.uses.sum() <= lower_bound + max(0.5, lower_bound * RELATIVE_GAP):
            break
    patterns = np.zeros((len(widths), len(demand)), np.int64)
    patterns[:, widths] = basis.patterns
    return patterns, basis.uses


class _Basis:
    """A feasible simplex basis and its inverse, initialised with single-width patterns."""

    def __init__(self, widths: np.ndarray, demand: np.ndarray, capacity: int):
        items_per_bin = capacity // widths
        self.patterns = np.diag(items_per_bin)
        self.inverse = np.diag(1 / items_per_bin)
        self.uses = demand / items_per_bin

    def prices(self) -> np.ndarray:
        """Return the dual price of each width, measured in bins."""
        return self.inverse.sum(axis=0)

    def improve(self, candidates: np.ndarray) -> None:
        """Pivot in candidate patterns, best first, while any has a negative reduced cost."""
        matrix = candidates.astype(float)
        prices = self.prices()
        for _ in range(len(candidates)):
            pattern_values = matrix @ prices
            entering = pattern_values.argmax()
            if pattern_values[entering] <= 1 + RELATIVE_GAP / 2:
                return
            nonzero = np.flatnonzero(candidates[entering])
            direction = self.inverse[:, nonzero] @ matrix[entering, nonzero]
            decreasing = np.flatnonzero(direction > 1e-6)
            leaving = decreasing[
                (self.uses[decreasing] / direction[decreasing]).argmin()
            ]
            step, row = (
                arr[leaving] / direction[leaving] for arr in (self.uses, self.inverse)
            )
            affected = np.flatnonzero(np.abs(direction) > 1e-12)
            self.inverse[affected] -= np.outer(direction[affected], row)
            self.uses = np.maximum(self.uses - step * direction, 0)
            self.inverse[leaving], self.uses[leaving] = row, step
            self.patterns[leaving] = candidates[entering]
            prices -= (pattern_values[entering] - 1) * row


def _find_best_patterns(
    widths: np.ndarray, prices: np.ndarray, capacity: int
) -> np.ndarray:
    """Solve one unbounded knapsack to find the highest-value pattern containing each width."""
    best_value = np.zeros(capacity + 1)
    last_item = np.full(capacity + 1, -1)
    for size, n_widths in enumerate(
        np.searchsorted(widths, np.arange(capacity + 1), side="right")
    ):
        values = prices[:n_widths] + best_value[size - widths[:n_widths]]
        if n_widths and values.max() > 0:
            # Break ties by the widest item to favour patterns with fewer items.
            last_item[size] = np.flatnonzero(values >= values.max() - 1e-12)[-1]
            best_value[size] = values.max()
    patterns = np.eye(len(widths), dtype=np.int64)
    free_space = capacity - widths
    while len(active_rows := np.flatnonzero(last_item[free_space] >= 0)):
        items = last_item[free_space[active_rows]]
        patterns[active_rows, items] += 1
        free_space[active_rows] -= widths[items]
    return patterns


def _first_fit_decreasing(demand: np.ndarray) -> list[tuple[np.ndarray, int]]:
    """Pack by first-fit decreasing, repeating each pattern as often as remaining demand allows."""
    plan, remaining = [], demand.copy()
    while remaining.any():
        pattern = np.zeros_like(remaining)
        free_space = len(remaining) - 1
        while len(
            feasible_widths := np.flatnonzero((remaining - pattern)[: free_space + 1])
        ):
            width = feasible_widths[-1]
            pattern[width] = min(remaining[width], free_space // width)
            free_space -= pattern[width] * width
        plan.append((pattern, _max_pattern_uses(pattern, remaining)))
        remaining -= pattern * plan[-1][1]
    return plan


def _max_pattern_uses(pattern: np.ndarray, demand: np.ndarray) -> int:
    return int((demand[pattern > 0] // pattern[pattern > 0]).min())
