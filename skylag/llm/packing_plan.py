"""Compute sequence packing patterns and their repeat counts from a histogram of lengths.

This follows Krell et al. (2021), "Efficient sequence packing without cross-contamination". The
running time and plan size depend on the window size, not on the number of pieces.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from operator import attrgetter

import numpy as np


@dataclass
class PackingPattern:
    """A layout for `repeats` sequences, each with `copies[length]` pieces and `free` unused tokens."""

    copies: Counter
    repeats: int
    free: int


def plan_sequences(
    histogram: Mapping[int, int], window: int, depth: int, classes: int
) -> list[PackingPattern]:
    """Return packing patterns that cover every piece in the length `histogram` exactly once.

    Lengths are rounded up into at most `classes` size classes. Non-negative least squares finds the
    repeat count for each combination of up to `depth` classes that fills the window. The counts
    are rounded, and any remaining pieces are packed using best-fit decreasing.
    """
    class_width = -(-window // classes)
    capacity = window // class_width
    demand = np.zeros(capacity + 1)
    for length, count in histogram.items():
        # Longer pieces cannot share a combination with any other piece.
        if length <= (capacity - 1) * class_width:
            demand[-(-length // class_width)] += count
    combinations = np.array(list(iter_integer_partitions(capacity, depth, capacity)))
    repeats = np.rint(solve_repeats(combinations, demand)).astype(np.int64)

    unassigned, patterns = Counter(histogram), []
    for idx in sorted(np.flatnonzero(repeats), key=lambda i: -repeats[i]):
        ranges = [
            range(c * class_width, (c - 1) * class_width, -1)
            for c in combinations[idx].tolist()
            if c
        ]
        patterns += _take_pieces(unassigned, ranges, int(repeats[idx]), window)
    return _pack_best_fit(unassigned, patterns, window)


def iter_integer_partitions(
    total: int, depth: int, max_part: int
) -> Iterator[tuple[int, ...]]:
    """Yield all non-increasing tuples of `depth` integers from 0 to `max_part` that sum to `total`."""
    if depth == 0:
        yield ()
        return
    for first in range(-(-total // depth), min(total, max_part) + 1):
        for rest in iter_integer_partitions(total - first, depth - 1, first):
            yield first, *rest


def solve_repeats(combinations: np.ndarray, demand: np.ndarray) -> np.ndarray:
    """Solve for the non-negative repeat counts that best match the `demand` for each size class.

    Class 0 represents an empty slot. Uses the Lawson-Hanson active-set method, which selects at
    most one combination per class, so rounding the result introduces little error.
    """

    def build_usage_matrix(indices: np.ndarray) -> np.ndarray:
        matrix = np.zeros((len(demand), len(indices)))
        np.add.at(matrix, (combinations[indices], np.arange(len(indices))[:, None]), 1)
        matrix[0] = 0
        return matrix

    selected, coefs = np.empty(0, int), np.empty(0)
    tolerance = 1e-7 * max(demand.max(), 1)
    for _ in range(10 * len(demand)):
        gains = (demand - build_usage_matrix(selected) @ coefs)[combinations].sum(
            axis=1
        )
        gains[selected] = 0
        if gains.max() <= tolerance:
            break
        selected = np.append(selected, gains.argmax())
        coefs = np.append(coefs, 0.0)
        while True:
            matrix = build_usage_matrix(selected)
            unconstrained = np.linalg.solve(matrix.T @ matrix, matrix.T @ demand)
            negative_idx = np.flatnonzero(unconstrained < 0)
            if not len(negative_idx):
                coefs = unconstrained
                break
            step_sizes = coefs[negative_idx] / (coefs - unconstrained)[negative_idx]
            coefs = np.maximum(coefs + step_sizes.min() * (unconstrained - coefs), 0)
            blocking_idx = negative_idx[step_sizes.argmin()]
            selected = np.delete(selected, blocking_idx)
            coefs = np.delete(coefs, blocking_idx)
    repeats = np.zeros(len(combinations))
    repeats[selected] = coefs
    return repeats


def _take_pieces(
    unassigned: Counter, ranges: list[range], repeats: int, window: int
) -> Iterator[PackingPattern]:
    """Fill up to `repeats` sequences with one piece per length range, until any range is exhausted."""
    while repeats:
        copies = Counter()
        for lengths in ranges:
            length = next(
                (length for length in lengths if unassigned[length] > copies[length]),
                None,
            )
            if length is None:
                return
            copies[length] += 1
        n_sequences = min(
            repeats, *(unassigned[length] // count for length, count in copies.items())
        )
        unassigned.subtract(
            {length: count * n_sequences for length, count in copies.items()}
        )
        repeats -= n_sequences
        yield PackingPattern(copies, n_sequences, window - sum(copies.elements()))


def _pack_best_fit(
    unassigned: Counter, patterns: list[PackingPattern], window: int
) -> list[PackingPattern]:
    """Pack the remaining pieces using best-fit decreasing, updating identical sequences in bulk."""
    free_tokens = attrgetter("free")
    empty_pattern = PackingPattern(Counter(), unassigned.total(), window)
    patterns = sorted([*patterns, empty_pattern], key=free_tokens)
    for length, remaining in sorted(unassigned.items(), reverse=True):
        while remaining:
            idx = bisect_left(patterns, length, key=free_tokens)
            best = patterns[idx]
            copies = min(best.free // length, remaining)
            n_sequences = min(best.repeats, remaining // copies)
            remaining -= n_sequences * copies
            best.repeats -= n_sequences
            if not best.repeats:
                del patterns[idx]
            extended = PackingPattern(
                best.copies + Counter({length: copies}),
                n_sequences,
                best.free - copies * length,
            )
            insort(patterns, extended, key=free_tokens)
    return [pattern for pattern in patterns if pattern is not empty_pattern]
