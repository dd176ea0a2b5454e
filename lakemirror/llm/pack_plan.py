"""Plan sequence packing from a length histogram using non-negative least squares (NNLS).

This follows Krell et al. (2021). The cost depends only on the window size, not on the number of
chunks to pack. Histograms are indexed by length, from 0 to the window size.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np

# Maps a chunk length to the number of such chunks in one packed sequence.
Pattern = dict[int, int]

_SHORTLIST = 8192
_STEPS_PER_SWEEP = 16
_MOST_SWEEPS = 5000
_UPDATES_PER_BATCH = 128


def plan_sequences(
    histogram: np.ndarray, max_depth: int = 3
) -> list[tuple[Pattern, int]]:
    """Return (pattern, repeat count) pairs that together cover the histogram exactly."""
    combinations = enumerate_exact_fits(histogram, max_depth)
    repeats = solve_repeats(combinations, histogram)
    remaining, plan = histogram.astype(np.int64), []
    for index in np.argsort(-repeats, kind="stable")[: np.count_nonzero(repeats)]:
        pattern = dict(
            Counter(length for length in combinations[index].tolist() if length)
        )
        if n_repeats := _consume_pattern(remaining, pattern, round(repeats[index])):
            plan.append((pattern, n_repeats))
    return plan + list(_greedy_patterns(remaining))


def enumerate_exact_fits(histogram: np.ndarray, max_depth: int) -> np.ndarray:
    """List the zero-padded, descending combinations of up to ``max_depth`` lengths that fill a window.

    Only lengths present in the histogram are used.
    """
    window_size = len(histogram) - 1
    is_usable = np.append(True, histogram[1:] > 0)
    lengths = np.flatnonzero(is_usable)
    prefixes = np.empty((1, 0), np.int64)
    capacity = np.array([window_size])
    max_length = np.array([window_size])
    for slots in range(max_depth, 1, -1):
        fits = (lengths <= np.minimum(capacity, max_length)[:, None]) & (
            lengths * slots >= capacity[:, None]
        )
        rows, cols = np.nonzero(fits)
        max_length = lengths[cols]
        prefixes = np.column_stack([prefixes[rows], max_length])
        capacity = capacity[rows] - max_length
    return np.column_stack([prefixes, capacity])[is_usable[capacity]]


def solve_repeats(combinations: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Solve for the non-negative repeat counts that best fit the histogram in squared error.

    Errors are weighted by length, because short leftover chunks are easy to pack. This is the
    Lawson-Hanson active-set method, which uses at most one combination per length, so the rounding
    error is small.
    """
    solver = _ActiveSet(combinations, histogram)
    slot_lengths = np.ascontiguousarray(combinations.T)
    min_gain = 1e-9 * histogram.max()
    for _ in range(_MOST_SWEEPS if len(combinations) else 0):
        # Scoring every combination is expensive, so reuse the top candidates for several steps.
        gains = solver.shortfalls()[slot_lengths].sum(axis=0)
        top_indices = np.argpartition(-gains, min(_SHORTLIST, len(gains)) - 1)[
            :_SHORTLIST
        ]
        candidates = slot_lengths[:, top_indices]
        for step in range(_STEPS_PER_SWEEP):
            gains = solver.shortfalls()[candidates].sum(axis=0)
            if gains.max() < min_gain or not solver.admit(
                top_indices[gains.argmax()], gains.max()
            ):
                break
        if step == 0:
            break
    return np.bincount(solver.active, solver.repeats, len(combinations))


class _ActiveSet:
    """Tracks the active combinations, their optimal repeat counts and their inverse Gram matrix.

    Each step makes a rank-one update to the inverse. Updates are buffered and applied in batches.
    """

    def __init__(self, combinations: np.ndarray, histogram: np.ndarray):
        size = len(histogram)
        self._combinations = combinations
        self._histogram = histogram
        self._weights = np.linspace(0, 1, size)
        self.active = np.zeros(size, np.int64)
        self.repeats = np.zeros(size)
        self._in_use = np.zeros(size, bool)
        self._inverse = np.zeros((size, size))
        self._changes = np.zeros((_UPDATES_PER_BATCH, size))
        self._factors = []

    def shortfalls(self) -> np.ndarray:
        """Return the weighted residual per length: the chunks not covered by the current solution."""
        lengths = self._combinations[self.active]
        repeats = np.repeat(self.repeats, lengths.shape[1])
        packed_counts = np.bincount(lengths.ravel(), repeats, len(self._histogram))
        return self._weights * (self._histogram - packed_counts)

    def admit(self, combination_idx: int, gain: float) -> bool:
        """Add a combination and re-solve. Return False if it is linearly dependent on the active set."""
        lengths = self._combinations[combination_idx]
        column = self._weights * np.bincount(lengths, minlength=len(self._histogram))
        gram_column = (
            column[self._combinations[self.active].T].sum(axis=0) * self._in_use
        )
        direction = -self._inverse_times(gram_column)
        schur_complement = column[lengths].sum() + gram_column @ direction
        if schur_complement < 1e-9:
            return False
        slot = self._in_use.argmin()
        self.active[slot], self._in_use[slot], direction[slot] = (
            combination_idx,
            True,
            1,
        )
        self._change_inverse(direction, 1 / schur_complement)

        solution = self.repeats + direction * gain / schur_complement
        while len(negative := np.flatnonzero(solution < 0)):
            # Step towards the solution until a repeat count hits zero, then drop it from the active set.
            step_sizes = self.repeats[negative] / (
                self.repeats[negative] - solution[negative]
            )
            self.repeats = np.maximum(
                self.repeats + step_sizes.min() * (solution - self.repeats), 0
            )
            slot = negative[step_sizes.argmin()]
            row = self._inverse_times(np.arange(len(solution)) == slot)
            self._change_inverse(row, -1 / row[slot])
            self._in_use[slot] = False
            solution = (solution - row * solution[slot] / row[slot]) * self._in_use
        self.repeats = solution
        return True

    def _inverse_times(self, sparse_vector: np.ndarray) -> np.ndarray:
        indices = np.flatnonzero(sparse_vector)
        updates = self._changes[: len(self._factors)]
        pending = (
            updates[:, indices] @ sparse_vector[indices] * self._factors
        ) @ updates
        return (
            sparse_vector[indices] @ self._inverse[indices] + pending
        ) * self._in_use

    def _change_inverse(self, vector: np.ndarray, factor: float) -> None:
        self._changes[len(self._factors)] = vector
        self._factors.append(factor)
        if len(self._factors) == _UPDATES_PER_BATCH:
            self._inverse += (self._changes.T * self._factors) @ self._changes
            self._factors = []


def _consume_pattern(remaining: np.ndarray, pattern: Pattern, max_repeats: int) -> int:
    """Subtract the pattern from ``remaining`` in place up to ``max_repeats`` times; return the count."""
    n_repeats = min(
        max_repeats,
        *(int(remaining[length]) // count for length, count in pattern.items()),
    )
    for length, count in pattern.items():
        remaining[length] -= n_repeats * count
    return n_repeats


def _greedy_patterns(remaining: np.ndarray) -> Iterator[tuple[Pattern, int]]:
    """Greedily fill each window with the longest chunks that still fit."""
    while remaining[1:].any():
        pattern = {}
        capacity = len(remaining) - 1
        max_length = len(remaining) - 1
        while len(
            candidates := np.flatnonzero(remaining[1 : min(capacity, max_length) + 1])
        ):
            length = int(candidates[-1]) + 1
            pattern[length] = min(int(remaining[length]), capacity // length)
            capacity = capacity - length * pattern[length]
            max_length = length - 1
        yield pattern, _consume_pattern(remaining, pattern, int(remaining.max()))
