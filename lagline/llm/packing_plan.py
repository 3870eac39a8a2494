"""Plan sequence packing from a length histogram using non-negative least squares (Krell et al., 2021).

Planning cost and plan size depend on the sequence capacity, not on the number of pieces.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from typing import NamedTuple

import numpy as np

MAX_CAPACITY = 8192

_PRICING_ROUNDS = 12
_SOLVER_STEPS = 150


class Slot(NamedTuple):
    """The placement of the pieces of one length whose ranks within that length are in ``[first_rank, end_rank)``.

    They fill consecutive sequences from ``first_sequence``, with ``per_sequence`` pieces in each, starting at ``offset``.
    """

    length: int
    first_rank: int
    end_rank: int
    first_sequence: int
    per_sequence: int
    offset: int


def plan_packing(histogram: np.ndarray) -> list[Slot]:
    """Assign all pieces to slots. ``histogram[n]`` counts the pieces of length ``n``, and its last index is the capacity.

    Repeat counts for the patterns that exactly fill a sequence are fitted to the histogram, rounded, and capped
    by the available pieces. The remaining pieces are packed with best-fit decreasing.
    """
    capacity = len(histogram) - 1
    patterns = enumerate_patterns(histogram)
    repeats = fit_repeat_counts(patterns, histogram)
    slots = []
    assigned_counts = [0] * (capacity + 1)
    num_sequences = 0

    def count_remaining(length: int) -> int:
        return int(histogram[length]) - assigned_counts[length]

    def add_slot(
        length: int, first_sequence: int, count: int, per_sequence: int, offset: int
    ) -> None:
        first_rank = assigned_counts[length]
        assigned_counts[length] += count * per_sequence
        slots.append(
            Slot(
                length,
                first_rank,
                assigned_counts[length],
                first_sequence,
                per_sequence,
                offset,
            )
        )

    for pattern_index in sorted(
        np.flatnonzero(repeats > 0.5), key=lambda i: -repeats[i]
    ):
        lengths = [length for length in patterns[pattern_index].tolist() if length]
        count = min(
            round(repeats[pattern_index]),
            *(count_remaining(length) // lengths.count(length) for length in lengths),
        )
        if count:
            for position, length in enumerate(lengths):
                add_slot(length, num_sequences, count, 1, sum(lengths[:position]))
            num_sequences += count

    # Ranges of equally full sequences, as (free space, first sequence, count). The last is empty and never runs out.
    sequence_ranges = [(capacity, num_sequences, int(histogram.sum()) + 1)]
    for length in range(capacity, 0, -1):
        while count_remaining(length):
            free_space, first_sequence, available = sequence_ranges.pop(
                bisect_left(sequence_ranges, (length,))
            )
            per_sequence = min(free_space // length, count_remaining(length))
            count = min(available, count_remaining(length) // per_sequence)
            add_slot(length, first_sequence, count, per_sequence, capacity - free_space)
            insort(
                sequence_ranges,
                (free_space - per_sequence * length, first_sequence, count),
            )
            if count < available:
                insort(
                    sequence_ranges,
                    (free_space, first_sequence + count, available - count),
                )
    return slots


def enumerate_patterns(histogram: np.ndarray) -> np.ndarray:
    """List all combinations of up to three observed lengths that exactly fill a sequence, longest first and zero-padded."""
    capacity = len(histogram) - 1
    is_present = np.r_[True, histogram[1:] > 0]
    lengths = np.flatnonzero(is_present)
    patterns = []
    for longest in lengths:
        middle = lengths[
            (2 * lengths >= capacity - longest)
            & (lengths <= min(longest, capacity - longest))
        ]
        middle = middle[is_present[capacity - longest - middle]]
        patterns.append(
            np.stack(
                [np.full(len(middle), longest), middle, capacity - longest - middle],
                axis=1,
            )
        )
    return np.concatenate(patterns)


def fit_repeat_counts(patterns: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Fit non-negative pattern repeat counts that approximately minimize the squared error against the histogram.

    A working set keeps the solution sparse, and therefore robust to rounding. Each pricing round groups patterns
    by their longest length and adds the one with the steepest descent from each group. Accelerated projected
    gradient descent then fits the working set, and patterns that end at zero are dropped from it.
    """
    repeats = np.zeros(len(patterns))

    def compute_residual(pattern_lengths: np.ndarray, counts: np.ndarray) -> np.ndarray:
        residual = histogram - np.bincount(
            pattern_lengths.ravel(), np.tile(counts, 3), len(histogram)
        )
        residual[0] = 0
        return residual

    pattern_groups = np.split(
        np.arange(len(patterns)), np.flatnonzero(np.diff(patterns[:, 0])) + 1
    )
    for _ in range(_PRICING_ROUNDS if len(patterns) else 0):
        gain = compute_residual(patterns.T, repeats)[patterns].sum(axis=1)
        gain[repeats > 0] = -np.inf
        working_set = np.union1d(
            np.flatnonzero(repeats),
            [group[gain[group].argmax()] for group in pattern_groups],
        )
        pattern_lengths = patterns[working_set].T.copy()
        # The row sums of the Gram matrix bound the curvature, so these step sizes are stable.
        length_counts = np.r_[
            0, np.bincount(pattern_lengths.ravel(), minlength=len(histogram))[1:]
        ]
        step_sizes = 1 / length_counts[pattern_lengths].sum(axis=0)
        counts = lookahead = repeats[working_set]
        for iteration in range(_SOLVER_STEPS):
            next_counts = np.maximum(
                lookahead
                + step_sizes
                * compute_residual(pattern_lengths, lookahead)[pattern_lengths].sum(
                    axis=0
                ),
                0,
            )
            counts, lookahead = next_counts, next_counts + iteration / (
                iteration + 3
            ) * (next_counts - counts)
        repeats[working_set] = counts
    return repeats
