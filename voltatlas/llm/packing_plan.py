"""Compute a bin packing plan from a histogram of piece lengths.

This is the linear grouping scheme of Fernandez de la Vega and Lueker (1981):

1. Sort the large pieces, split them into groups of equal cardinality, and round each up to its group's maximum.
2. Solve a linear program over these few sizes to find how many sequences use each configuration of them.
3. Replace the rounded pieces with the actual ones, which frees some capacity.
4. Use best fit for the small pieces and the few left over from rounding down the fractional solution.

Sequences with the same layout are handled as one run, so running time and plan size depend on the
capacity rather than the number of pieces.
"""

from bisect import bisect_left, insort
from collections import deque
from typing import NamedTuple

import numpy as np

from voltatlas.llm.arrays import lengths_to_offsets

_TOLERANCE = 1e-9
# The LP solver stops once it is provably within this gap of the optimum, or after _MAX_SEARCHES pricing rounds.
_OPTIMALITY_GAP = 1e-4
_MAX_SEARCHES = 400


class Placement(NamedTuple):
    """An assignment of ``each`` pieces of ``length`` to each of ``sequences`` consecutive sequences, at ``offset``."""

    length: int
    first_sequence: int
    sequences: int
    each: int
    offset: int


class _SequenceRun(NamedTuple):
    room: int
    first_sequence: int
    sequences: int


def plan_packing(
    counts: np.ndarray, num_groups: int, small_fraction: float
) -> list[Placement]:
    """Return placements for all pieces, given their ``counts`` indexed by length from 0 to the capacity.

    Pieces no longer than ``small_fraction`` of the capacity count as small. Full-length pieces skip the LP.
    """
    capacity = len(counts) - 1
    lengths = np.arange(capacity - 1, int(small_fraction * capacity), -1)
    groups = group_linearly(lengths, counts[lengths], num_groups)
    sizes = np.array([group[0][0] for group in groups], np.int64)
    demands = np.array([sum(count for _, count in group) for group in groups], np.int64)
    placements, runs = _fill_configurations(
        optimise_configurations(sizes, demands, capacity), groups, capacity
    )

    remaining = counts.copy()
    for placement in placements:
        remaining[placement.length] -= placement.sequences
    return placements + _best_fit_decreasing(remaining, runs)


def group_linearly(
    lengths: np.ndarray, counts: np.ndarray, num_groups: int
) -> list[deque[tuple[int, int]]]:
    """Split pieces, sorted by descending length, into equal-cardinality groups stored as (length, count) pairs."""
    offsets = lengths_to_offsets(counts)
    total = int(offsets[-1])
    cardinality = max(1, -(-total // num_groups))
    groups = []
    for start in range(0, total, cardinality):
        group_counts = np.diff(np.clip(offsets, start, start + cardinality))
        groups.append(
            deque(
                zip(
                    lengths[group_counts > 0].tolist(),
                    group_counts[group_counts > 0].tolist(),
                    strict=True,
                )
            )
        )
    return groups


def optimise_configurations(
    sizes: np.ndarray, demands: np.ndarray, capacity: int
) -> list[tuple[np.ndarray, int]]:
    """Solve the configuration LP, returning each configuration (pieces per size) and its count, rounded down.

    Uses the revised simplex method with column generation: new configurations come from a knapsack
    subproblem over the current dual prices of the sizes (Gilmore and Gomory, 1961).
    """
    if not len(sizes):
        return []
    basis = np.diag(capacity // sizes)
    basis_inverse = np.diag(1 / (capacity // sizes))
    solution, prices = basis_inverse @ demands, basis_inverse.sum(axis=0)
    lower_bound = sizes @ demands / capacity
    for _ in range(_MAX_SEARCHES):
        candidates = _solve_pricing_knapsack(sizes, prices, capacity)
        values = candidates @ prices
        lower_bound = max(lower_bound, solution.sum() / values.max())
        if solution.sum() <= lower_bound * (1 + _OPTIMALITY_GAP):
            break
        for candidate in candidates[np.argsort(-values, kind="stable")]:
            gain = candidate @ prices - 1
            if gain <= _TOLERANCE:
                continue
            nonzero_idx = np.flatnonzero(candidate)
            direction = basis_inverse[:, nonzero_idx] @ candidate[nonzero_idx]
            decreasing = np.flatnonzero(direction > 1e-7)
            leaving = decreasing[
                np.argmin(solution[decreasing] / direction[decreasing])
            ]
            step = solution[leaving] / direction[leaving]
            pivot_row = basis_inverse[leaving] / direction[leaving]
            solution = np.maximum(solution - step * direction, 0)
            affected_rows = np.flatnonzero(np.abs(direction) > 1e-12)
            basis_inverse[affected_rows] -= np.outer(
                direction[affected_rows], pivot_row
            )
            basis[leaving], solution[leaving], basis_inverse[leaving] = (
                candidate,
                step,
                pivot_row,
            )
            prices = prices - gain * pivot_row
    return [
        (configuration, int(count + 1e-6))
        for configuration, count in zip(basis, solution, strict=True)
    ]


def _solve_pricing_knapsack(
    sizes: np.ndarray, prices: np.ndarray, capacity: int
) -> np.ndarray:
    """For each size, return the highest-priced configuration that contains it."""
    min_size = int(sizes.min())
    best_value = np.zeros(capacity + 1)
    last_added = np.full(capacity + 1, -1)
    for start in range(min_size, capacity - min_size + 1, min_size):
        free_space = np.arange(start, min(start + min_size, capacity - min_size + 1))
        remaining = free_space[:, None] - sizes
        values = np.where(remaining >= 0, best_value[remaining] + prices, -1)
        best_value[free_space] = np.maximum(values.max(axis=1), 0)
        last_added[free_space] = np.where(
            best_value[free_space] > 0, values.argmax(axis=1), -1
        )

    configurations = np.eye(len(sizes), dtype=np.int64)
    free_space = capacity - sizes
    while len(unfilled := np.flatnonzero(last_added[free_space] >= 0)):
        added = last_added[free_space[unfilled]]
        configurations[unfilled, added] += 1
        free_space[unfilled] -= sizes[added]
    return configurations


def _fill_configurations(
    configurations: list[tuple[np.ndarray, int]],
    groups: list[deque[tuple[int, int]]],
    capacity: int,
) -> tuple[list[Placement], list[_SequenceRun]]:
    """Fill the slots of each configuration with actual pieces from the corresponding groups."""
    placements, runs, sequence_id = [], [], 0
    for configuration, count in configurations:
        slots = [
            _take_pieces(groups[group_idx], count)
            for group_idx in np.repeat(np.arange(len(groups)), configuration)
        ]
        while slots := [slot for slot in slots if slot]:
            run_length = min(slot[0][1] for slot in slots)
            offset = 0
            for slot in slots:
                ((length, _),) = _take_pieces(slot, run_length)
                placements.append(Placement(length, sequence_id, run_length, 1, offset))
                offset += length
            runs.append(_SequenceRun(capacity - offset, sequence_id, run_length))
            sequence_id += run_length
    return placements, runs


def _take_pieces(pieces: deque[tuple[int, int]], needed: int) -> deque[tuple[int, int]]:
    taken = deque()
    while needed and pieces:
        length, count = pieces.popleft()
        if count > needed:
            pieces.appendleft((length, count - needed))
        taken.append((length, min(count, needed)))
        needed -= min(count, needed)
    return taken


def _best_fit_decreasing(
    counts: np.ndarray, runs: list[_SequenceRun]
) -> list[Placement]:
    """Place each piece, longest first, where it leaves the least free space, opening new sequences as needed."""
    capacity = len(counts) - 1
    next_sequence_id = sum(run.sequences for run in runs)
    placements, runs = [], sorted(runs)
    for length in np.flatnonzero(counts)[::-1].tolist():
        remaining = int(counts[length])
        while remaining:
            if (best_fit_idx := bisect_left(runs, (length,))) < len(runs):
                free_space, first_sequence, num_sequences = runs.pop(best_fit_idx)
            else:
                free_space = capacity
                first_sequence = next_sequence_id
                num_sequences = -(-remaining // (capacity // length))
                next_sequence_id += num_sequences
            per_sequence = min(free_space // length, remaining)
            num_filled = min(remaining // per_sequence, num_sequences)
            placements.append(
                Placement(
                    length,
                    first_sequence,
                    num_filled,
                    per_sequence,
                    capacity - free_space,
                )
            )
            remaining -= num_filled * per_sequence
            insort(
                runs,
                _SequenceRun(
                    free_space - per_sequence * length, first_sequence, num_filled
                ),
            )
            if num_filled < num_sequences:
                insort(
                    runs,
                    _SequenceRun(
                        free_space,
                        first_sequence + num_filled,
                        num_sequences - num_filled,
                    ),
                )
    return placements
