"""Cutting-stock solver for a length histogram, using column generation (Gilmore and Gomory).

A pattern specifies how many segments of each length share one sequence. A linear program (LP)
chooses how often to use each pattern, and a knapsack over its dual prices generates new patterns.
The cost depends on the number of distinct lengths, not on the number of segments.
"""

from collections import Counter, deque
from collections.abc import Mapping

import numpy as np

Pattern = tuple[int, ...]

_EPSILON = 1e-9
_MIN_PIVOT = 1e-6
_RECENT_PRICINGS = 4


def plan_patterns(
    demand: Mapping[int, int],
    capacity: int,
    tolerance: float = 1e-3,
    max_pricing_rounds: int = 100,
) -> dict[Pattern, int]:
    """Return the number of sequences to fill with each pattern of lengths, longest length first.

    The plan has exactly ``demand[length]`` slots for each length. The LP stops once it is provably
    within ``tolerance`` of its optimum, or after ``max_pricing_rounds`` knapsack solves. Its
    solution is rounded down, and the few remaining segments are packed by best-fit decreasing.
    """
    if not demand:
        return {}
    if not 0 < min(demand) <= max(demand) <= capacity:
        raise ValueError(f"Lengths must lie between 1 and {capacity}")
    lengths = np.array(sorted(demand, reverse=True))
    remaining = np.array([demand[length] for length in lengths])
    patterns, usage = solve_relaxation(
        lengths, remaining, capacity, tolerance, max_pricing_rounds
    )
    plan = Counter()
    for pattern, count in zip(patterns, usage):
        used = pattern > 0
        count = min(int(count + 1e-6), int((remaining[used] // pattern[used]).min()))
        if count > 0:
            plan[tuple(np.repeat(lengths, pattern).tolist())] += count
            remaining -= count * pattern
    plan.update(_best_fit_decreasing(np.repeat(lengths, remaining).tolist(), capacity))
    return dict(sorted(plan.items(), reverse=True))


def solve_relaxation(
    lengths: np.ndarray,
    demand: np.ndarray,
    capacity: int,
    tolerance: float,
    max_pricing_rounds: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Solve the LP relaxation with the revised simplex method.

    Returns the patterns (one per row, as counts by length) and the fractional usage of each. Every
    pivot keeps the demand exactly satisfied, so stopping early only adds padding.
    """
    basis = _build_greedy_basis(lengths, demand, capacity)
    lower_bound = lengths @ demand / capacity
    recent_patterns = deque([basis.astype(float)], _RECENT_PRICINGS)
    for _ in range(max_pricing_rounds):
        inverse = np.linalg.inv(basis.T)
        usage = np.maximum(inverse @ demand, 0)
        prices = inverse.sum(axis=0)
        recent_patterns.append(find_best_patterns(lengths, prices, capacity))
        candidates = np.concatenate(recent_patterns)
        # Scaling the prices so that no pattern's value exceeds 1 gives a dual-feasible lower bound.
        lower_bound = max(lower_bound, usage.sum() / (candidates @ prices).max())
        if usage.sum() <= lower_bound * (1 + tolerance) + _EPSILON:
            break
        for _ in lengths:
            values = candidates @ prices
            if values.max() <= 1 + tolerance / 2 + _EPSILON:
                break
            entering = candidates[values.argmax()]
            used = np.flatnonzero(entering)
            direction = inverse[:, used] @ entering[used]
            eligible = np.flatnonzero(direction > _MIN_PIVOT)
            leaving = eligible[(usage[eligible] / direction[eligible]).argmin()]
            step = usage[leaving] / direction[leaving]
            pivot_row = inverse[leaving] / direction[leaving]
            nonzero = np.flatnonzero(abs(direction) > _EPSILON)
            inverse[nonzero] -= np.outer(direction[nonzero], pivot_row)
            usage = np.maximum(usage - step * direction, 0)
            basis[leaving], inverse[leaving], usage[leaving] = entering, pivot_row, step
            prices = prices + (1 - values.max()) * pivot_row
    return basis, usage


def find_best_patterns(
    lengths: np.ndarray, prices: np.ndarray, capacity: int
) -> np.ndarray:
    """Solve an unbounded knapsack to find the highest-value pattern containing each length."""
    best_value = np.zeros(capacity + 1)
    last_item = np.full(capacity + 1, -1)
    for item in np.flatnonzero(prices > _EPSILON):
        size, price = lengths[item], prices[item]
        while size <= capacity:
            with_item = best_value[:-size] + price
            improved = np.flatnonzero(with_item > best_value[size:] + _EPSILON)
            best_value[improved + size], last_item[improved + size] = (
                with_item[improved],
                item,
            )
            size, price = 2 * size, 2 * price
    patterns = np.eye(len(lengths))
    free_space = capacity - lengths
    while len(unfilled := np.flatnonzero(last_item[free_space] >= 0)):
        items = last_item[free_space[unfilled]]
        patterns[unfilled, items] += 1
        free_space[unfilled] -= lengths[items]
    return patterns


def _build_greedy_basis(
    lengths: np.ndarray, demand: np.ndarray, capacity: int
) -> np.ndarray:
    """Build an initial feasible basis by filling each pattern with the longest segments that fit.

    Each pattern is used until the demand for one of its lengths is exhausted. That length is then
    excluded, so the patterns are linearly independent and satisfy the demand.
    """
    basis = np.zeros((len(lengths), len(lengths)), int)
    remaining = demand.astype(float)
    is_active = np.ones(len(lengths), bool)
    for pattern in basis:
        free_space = capacity
        while len(candidates := np.flatnonzero(is_active & (lengths <= free_space))):
            item = candidates[lengths[candidates].argmax()]
            pattern[item], free_space = divmod(free_space, lengths[item])
        used = np.flatnonzero(pattern)
        bottleneck = used[(remaining[used] / pattern[used]).argmin()]
        remaining -= remaining[bottleneck] / pattern[bottleneck] * pattern
        is_active[bottleneck] = False
    return basis


def _best_fit_decreasing(lengths: list[int], capacity: int) -> list[Pattern]:
    """Assign each segment, longest first, to the fullest sequence that can fit it."""
    sequences = [[] for _ in lengths]
    free_space = np.full(len(lengths), capacity)
    n_open = 0
    for length in lengths:
        slack = free_space[: n_open + 1] - length
        best_idx = int(np.where(slack >= 0, slack, capacity).argmin())
        sequences[best_idx].append(length)
        free_space[best_idx] -= length
        n_open = max(n_open, best_idx + 1)
    return [tuple(sequence) for sequence in sequences[:n_open]]
