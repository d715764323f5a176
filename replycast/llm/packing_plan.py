"""Bin packing on a histogram of lengths: dominance reduction, then best-fit decreasing for the remainder.

Pieces of equal length are interchangeable, so runs of identical sequences are planned in one step. Running time and
plan size depend only on the capacity, not on the number of pieces. The reduction follows Martello and Toth, "Lower
bounds and reduction procedures for the bin packing problem" (1990).
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np


class Placement(NamedTuple):
    """Assigns ``per_sequence`` pieces, starting at ``offset``, to each of ``sequences`` sequences from ``first_sequence``."""

    length: int
    first_sequence: int
    sequences: int
    per_sequence: int
    offset: int


def plan_packing(histogram: Mapping[int, int], capacity: int) -> list[Placement]:
    """Return placements for all pieces, given a histogram of their lengths from 1 to ``capacity``."""
    counts = np.zeros(capacity + 1, np.int64)
    counts[list(histogram)] = list(histogram.values())
    placements, next_sequence = [], 0
    for lengths, n_sequences in extract_dominant_sets(counts, capacity):
        placements += [
            Placement(size, next_sequence, n_sequences, 1, sum(lengths[:i]))
            for i, size in enumerate(lengths)
        ]
        next_sequence += n_sequences
    return [*placements, *pack_best_fit_decreasing(counts, capacity, next_sequence)]


def extract_dominant_sets(
    counts: np.ndarray, capacity: int
) -> list[tuple[tuple[int, ...], int]]:
    """Remove dominant sets of up to three lengths from ``counts`` in place, and return each with its multiplicity.

    A dominant set is guaranteed to appear in some optimal packing. Removing pieces only removes alternatives, so a set
    stays dominant while its pieces remain. Removal may also make other sets dominant, so the scan is repeated.
    """
    dominant_sets, previous_count = [], None
    while len(dominant_sets) != previous_count:
        previous_count = len(dominant_sets)
        for length in np.flatnonzero(counts)[::-1].tolist():
            while counts[length] and (
                lengths := _find_dominant_set(length, counts, capacity)
            ):
                required_counts = Counter(lengths)
                n_sequences = int(
                    min(
                        counts[size] // per_sequence
                        for size, per_sequence in required_counts.items()
                    )
                )
                counts[list(required_counts)] -= n_sequences * np.array(
                    list(required_counts.values())
                )
                dominant_sets.append((lengths, n_sequences))
    return dominant_sets


def pack_best_fit_decreasing(
    counts: np.ndarray, capacity: int, next_sequence: int = 0
) -> Iterator[Placement]:
    """Assign pieces, longest first, to the tightest-fitting sequence, opening a new one when none has enough space."""
    runs: list[tuple[int, int, int]] = []
    for length in np.flatnonzero(counts)[::-1].tolist():
        n_remaining = int(counts[length])
        while n_remaining:
            run_index = bisect_left(runs, (length,))
            if run_index < len(runs):
                free_space, first_sequence, n_sequences = runs.pop(run_index)
            else:
                free_space = capacity
                first_sequence = next_sequence
                n_sequences = -(-n_remaining // (capacity // length))
                next_sequence += n_sequences
            # A sequence that receives a piece remains the best fit for this length until no more pieces fit.
            n_filled = min(n_sequences, n_remaining // (free_space // length))
            n_remaining -= n_filled * (free_space // length)
            n_partial = int(n_remaining > 0 and n_filled < n_sequences)
            for run_size, per_sequence in (
                (n_filled, free_space // length),
                (n_partial, n_remaining),
                (n_sequences - n_filled - n_partial, 0),
            ):
                if run_size and per_sequence:
                    yield Placement(
                        length,
                        first_sequence,
                        run_size,
                        per_sequence,
                        capacity - free_space,
                    )
                if run_size:
                    insort(
                        runs,
                        (free_space - per_sequence * length, first_sequence, run_size),
                    )
                first_sequence += run_size
            n_remaining -= n_partial * n_remaining


def _find_dominant_set(
    length: int, counts: np.ndarray, capacity: int
) -> tuple[int, ...] | None:
    """Return a set with a piece of ``length`` that dominates all other sets with that piece, or None if none is found."""
    free_space = capacity - length
    other_counts = counts[: free_space + 1] - (np.arange(free_space + 1) == length)
    sizes = np.flatnonzero(other_counts)
    if not len(sizes):
        return (length,)
    largest = int(sizes[-1])
    if largest == free_space:
        return length, largest
    # Only sets with space for at most two more pieces are considered, so three candidates per size are enough.
    candidates = np.repeat(sizes, np.minimum(other_counts[sizes], 3))
    if len(candidates) >= 3 and candidates[:3].sum() <= free_space:
        return None
    pair_indices = (
        np.minimum(
            np.searchsorted(candidates, free_space - candidates, "right"),
            np.arange(len(candidates)),
        )
        - 1
    )
    larger = candidates[pair_indices >= 0]
    smaller = candidates[pair_indices[pair_indices >= 0]]
    if (larger + smaller <= largest).all():
        return length, largest
    if pair_indices[-1] >= 0 and smaller[-1] == smaller.max():
        return length, largest, int(smaller[-1])
    return None
