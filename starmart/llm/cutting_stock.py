"""One-dimensional cutting stock by column generation.

Items of a few sizes are packed into rolls of one capacity. A linear program
over packing patterns says how often to use each; a knapsack dynamic program
prices new patterns with the program's dual values until none helps. Its size
depends on the number of sizes alone, never on the number of items.
"""

from __future__ import annotations

import numpy as np


def best_pattern(values: np.ndarray, sizes: np.ndarray, capacity: int,
                 limits: np.ndarray | None = None) -> np.ndarray:
    """The most valuable multiset of sizes within the capacity, by dynamic
    programming; ``limits`` bounds the copies of each size."""
    count = np.zeros(len(sizes), dtype=np.int64)
    if limits is None:
        best = np.zeros(capacity + 1)
        choice = np.full(capacity + 1, -1)
        order = np.argsort(sizes, kind="stable")
        sizes_up, values_up = sizes[order], values[order]
        for room in range(int(sizes_up[0]) if len(sizes) else capacity + 1, capacity + 1):
            fit = int(np.searchsorted(sizes_up, room, side="right"))
            gain = best[room - sizes_up[:fit]] + values_up[:fit]
            top = int(np.argmax(gain))
            best[room], choice[room] = best[room - 1], -1
            if gain[top] > best[room]:
                best[room], choice[room] = gain[top], order[top]
        room = capacity
        while room > 0:
            if choice[room] < 0:
                room -= 1
            else:
                count[choice[room]] += 1
                room -= int(sizes[choice[room]])
        return count
    # With limits: copies of a size are split into powers of two, each used once.
    parts = []
    for i, size in enumerate(sizes):
        left, copies = int(min(limits[i], capacity // size)), 1
        while left > 0:
            used = min(copies, left)
            parts.append((i, used, used * int(size), used * values[i]))
            left, copies = left - used, copies * 2
    best = np.zeros(capacity + 1)
    taken = np.zeros((len(parts), capacity + 1), dtype=bool)
    for k, (_, _, size, value) in enumerate(parts):
        if size <= capacity:
            with_it = best[: capacity + 1 - size] + value
            taken[k, size:] = with_it > best[size:]
            best[size:] = np.maximum(best[size:], with_it)
    room = capacity
    for k in range(len(parts) - 1, -1, -1):
        if taken[k, room]:
            i, used, size, _ = parts[k]
            count[i] += used
            room -= size
    return count


def fractional_patterns(sizes: np.ndarray, demand: np.ndarray, capacity: int,
                        rounds: int = 5000) -> tuple[np.ndarray, np.ndarray]:
    """Patterns (columns) and their fractional uses that cover the demand with
    the fewest rolls. Ending early after ``rounds`` leaves a valid, slightly
    longer plan."""
    patterns = np.diag(capacity // sizes).astype(float)
    inverse = np.diag(1.0 / np.diag(patterns))
    uses = inverse @ demand
    for _ in range(rounds):
        price = inverse.sum(axis=0)
        column = best_pattern(np.maximum(price, 0), sizes, capacity).astype(float)
        if price @ column <= 1 + 1e-7:
            break
        direction = inverse @ column
        usable = direction > 1e-9
        ratio = np.where(usable, uses / np.where(usable, direction, 1), np.inf)
        leaving = int(np.argmin(ratio))
        step = ratio[leaving]
        uses = np.maximum(uses - step * direction, 0)
        uses[leaving] = step
        pivot = inverse[leaving] / direction[leaving]
        inverse -= np.outer(direction, pivot)
        inverse[leaving] = pivot
        patterns[:, leaving] = column
    return patterns.astype(np.int64), uses


def cut(sizes: np.ndarray, demand: np.ndarray, capacity: int) -> list[tuple[np.ndarray, int]]:
    """Whole-number plan: (items of each size in a roll, number of such rolls).

    Every item is in exactly one roll. The program's uses are rounded down;
    what is left, at most a few items for each size, is packed by the fullest
    pattern that the remaining items allow, large items first."""
    plan: list[tuple[np.ndarray, int]] = []
    left = np.array(demand, dtype=np.int64)
    if left.sum() == 0:
        return plan
    patterns, uses = fractional_patterns(sizes, left.astype(float), capacity)
    for column, times in zip(patterns.T, np.floor(uses + 1e-9).astype(np.int64), strict=True):
        fit = column > 0
        times = min(int(times), int((left[fit] // column[fit]).min())) if fit.any() else 0
        if times > 0:
            plan.append((column, times))
            left = left - times * column
    while left.sum() > 0:
        first = int(np.flatnonzero(left)[np.argmax(sizes[left > 0])])
        rest = left.copy()
        rest[first] -= 1
        value = sizes * (1 + 1e-6 * sizes)  # of equally full rolls, the one with larger items
        column = best_pattern(value, sizes, capacity - int(sizes[first]), rest)
        column[first] += 1
        fit = column > 0
        times = int((left[fit] // column[fit]).min())
        plan.append((column, times))
        left = left - times * column
    return plan
