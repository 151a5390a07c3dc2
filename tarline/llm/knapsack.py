"""Choose how many documents of each length to select so that their total length meets a budget."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

INITIAL_MARGIN = 2**10
MAX_MARGIN = 2**20


def _binary_split_counts(
    sizes: np.ndarray, counts: np.ndarray, limit: int
) -> Iterator[tuple[int, int]]:
    """Split each length's count into chunks of 1, 2, 4, ... that can sum to any count up to it."""
    for size_index, (size, count) in enumerate(zip(sizes.tolist(), counts.tolist())):
        remaining, quantity = min(count, limit // size), 1
        while remaining:
            quantity = min(quantity, remaining)
            yield size_index, quantity
            remaining = remaining - quantity
            quantity = 2 * quantity


def solve_bounded_knapsack(
    sizes: np.ndarray, counts: np.ndarray, budget: int
) -> np.ndarray:
    """Return the counts whose total size is closest to the budget, preferring the lower on a tie."""
    limit = budget + min(budget, int(sizes.max()))
    chunks = list(_binary_split_counts(sizes, counts, limit))
    reachable = np.zeros(limit + 1, bool)
    backpointers = np.zeros(limit + 1, np.int32)
    reachable[0] = True
    for chunk_index, (size_index, quantity) in enumerate(chunks):
        if reachable[budget]:
            break
        weight = sizes[size_index] * quantity
        new_totals = np.flatnonzero(reachable[:-weight] & ~reachable[weight:]) + weight
        reachable[new_totals], backpointers[new_totals] = True, chunk_index

    totals = np.flatnonzero(reachable)
    selected_counts = np.zeros_like(counts)
    total = totals[np.abs(totals - budget).argmin()]
    while total:
        size_index, quantity = chunks[backpointers[total]]
        selected_counts[size_index] += quantity
        total -= sizes[size_index] * quantity
    return selected_counts


def _allocate_proportionally(
    sizes: np.ndarray, counts: np.ndarray, budget: int
) -> np.ndarray:
    """Select the same fraction of each length within ``budget``, carrying remainders forward."""
    selected_counts = []
    total_size = int(sizes @ counts)
    cumulative_size = 0
    allocated = 0
    for size, count in zip(sizes.tolist(), counts.tolist()):
        cumulative_size += size * count
        selected_counts.append(
            min(count, (budget * cumulative_size // total_size - allocated) // size)
        )
        allocated += selected_counts[-1] * size
    return np.array(selected_counts)


def fit_budget(sizes: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """Return how many documents of each size to select. ``sizes`` must be positive and descending.

    All but a margin of the budget is allocated proportionally, which preserves the length
    distribution and keeps the knapsack table small. The knapsack solver fills the remainder. If it
    misses the budget, it is retried with a wider margin, up to ``MAX_MARGIN``, so the result is
    optimal for budgets up to that size.
    """
    margin = INITIAL_MARGIN
    while True:
        selected_counts = _allocate_proportionally(
            sizes, counts, max(budget - margin, 0)
        )
        selected_counts += solve_bounded_knapsack(
            sizes, counts - selected_counts, budget - int(selected_counts @ sizes)
        )
        if selected_counts @ sizes == budget or margin >= min(budget, MAX_MARGIN):
            return selected_counts
        margin *= 4
