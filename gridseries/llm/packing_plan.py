"""Plan how many sequences use each length pattern, based only on the length histogram (Krell et al., 2021).

The cost depends on the sequence length, not on the corpus size.
"""

from bisect import bisect_left, insort
from collections import Counter

import numpy as np

# The number of identical sequences, and the piece count per length in each of them.
SequenceBatch = tuple[int, Counter[int]]

_MAX_PENDING_UPDATES = 48


def plan_sequences(histogram: np.ndarray) -> list[SequenceBatch]:
    """Pack ``histogram[n]`` pieces of each length n into sequences of length ``len(histogram) - 1``.

    Non-negative least squares assigns repeat counts to patterns of up to three lengths that fill a sequence
    exactly. The counts are rounded and capped by the available pieces; the remainder uses best-fit decreasing.
    """
    capacity = len(histogram) - 1
    remaining = histogram.copy()
    patterns = enumerate_full_patterns(capacity)
    patterns = patterns[((histogram[patterns] > 0) | (patterns == 0)).all(axis=1)]
    repeats = fit_repeats(patterns, histogram)

    batches = []
    for idx in np.argsort(-repeats, kind="stable")[: np.count_nonzero(repeats)]:
        contents = Counter(filter(None, patterns[idx].tolist()))
        count = min(
            round(repeats[idx]),
            *(int(remaining[length]) // copies for length, copies in contents.items()),
        )
        if count:
            batches.append((count, contents))
            remaining[list(contents)] -= count * np.array(list(contents.values()))
    return batches + best_fit_decreasing(remaining)


def enumerate_full_patterns(capacity: int) -> np.ndarray:
    """Return all ascending length triples that sum to ``capacity``, where 0 marks an empty slot."""
    shortest, middle = np.mgrid[: capacity // 3 + 1, : capacity // 2 + 1].reshape(2, -1)
    triples = np.column_stack([shortest, middle, capacity - shortest - middle])
    return triples[(shortest <= middle) & (middle <= triples[:, 2])]


def fit_repeats(
    patterns: np.ndarray, histogram: np.ndarray, tolerance: float = 0.05
) -> np.ndarray:
    """Fit non-negative pattern repeat counts to the histogram with the Lawson-Hanson active-set method.

    Each length's squared error is weighted by that length. The design matrix is never materialized, and at most
    one pattern per length is active, which keeps rounding losses small. Iteration stops when no pattern's
    gradient exceeds ``tolerance`` pieces.
    """
    size = len(histogram)
    weights = np.arange(size) / (size - 1)
    columns = np.ascontiguousarray(patterns.T)
    active = _ActiveSet(patterns, weights)
    rhs = (weights * histogram)[patterns].sum(axis=1)
    repeats = np.empty(0)
    threshold = max(tolerance, 1e-7 * histogram[:-1].max(initial=0))
    while len(patterns):
        fitted_counts = np.bincount(
            patterns[active.members].ravel(), np.repeat(repeats, 3), size
        )
        gradient = sum(map((weights * (histogram - fitted_counts)).take, columns))
        best_idx = int(gradient.argmax())
        if gradient[best_idx] <= threshold or not active.add(best_idx):
            break
        repeats = np.append(repeats, 0.0)
        while (solution := active.solve(rhs[active.members])).min() < 0:
            negative_idx = np.flatnonzero(solution < 0)
            step_sizes = repeats[negative_idx] / (
                repeats[negative_idx] - solution[negative_idx]
            )
            repeats += step_sizes.min() * (solution - repeats)
            leaving_idx = negative_idx[step_sizes.argmin()]
            active.remove(leaving_idx)
            repeats[leaving_idx] = repeats[-1]
            repeats = np.maximum(repeats[:-1], 0)
        repeats = solution
        if best_idx not in active.members:
            break
    return np.bincount(active.members, repeats, len(patterns))


class _ActiveSet:
    """The active patterns and the inverse of their weighted Gram matrix.

    Adding or removing a pattern is a rank-one update to the inverse. Updates are buffered as vectors
    and applied in batches, which is many times faster than applying them individually.
    """

    def __init__(self, patterns: np.ndarray, weights: np.ndarray):
        self._patterns, self._weights = patterns, weights
        self._folded = np.zeros((len(weights), len(weights)))
        self._changes = np.empty((0, len(weights)))
        self._scales = np.empty(0)
        self.members = np.empty(0, np.int64)

    def solve(self, rhs: np.ndarray) -> np.ndarray:
        """Multiply the inverse Gram matrix by ``rhs``, which has one value per active pattern."""
        count = len(self.members)
        nonzero_idx = np.flatnonzero(rhs)
        rows = nonzero_idx if 4 * len(nonzero_idx) < count else slice(count)
        updates = self._changes[:, :count]
        return (
            rhs[rows] @ self._folded[rows, :count]
            + (updates @ rhs * self._scales) @ updates
        )

    def add(self, pattern_idx: int) -> bool:
        """Append a pattern if it is linearly independent of the active ones, and return whether it was added."""
        count = len(self.members)
        lengths = self._patterns[pattern_idx]
        column = self._weights * np.bincount(lengths, minlength=len(self._weights))
        inner_products = column[self._patterns[self.members]].sum(axis=1)
        projection = self.solve(inner_products)
        schur_complement = column[lengths].sum() - inner_products @ projection
        if schur_complement < 1e-9 or count == len(self._weights):
            return False
        self._folded[count] = self._folded[:, count] = self._changes[:, count] = 0
        self._change(np.append(projection, -1.0), 1 / schur_complement)
        self.members = np.append(self.members, pattern_idx)
        return True

    def remove(self, position: int) -> None:
        """Remove the pattern at ``position`` and move the last pattern into its slot."""
        last = len(self.members) - 1
        column = self.solve(np.eye(1, last + 1, position)[0])
        self._change(column, -1 / column[position])
        for array in (self._folded, self._folded.T, self._changes.T, self.members):
            array[position] = array[last]
        self.members = self.members[:last]

    def _change(self, vector: np.ndarray, scale: float) -> None:
        self._changes = np.vstack(
            [self._changes, np.pad(vector, (0, len(self._weights) - len(vector)))]
        )
        self._scales = np.append(self._scales, scale)
        if len(self._scales) == _MAX_PENDING_UPDATES:
            self._folded += (self._changes.T * self._scales) @ self._changes
            self._changes, self._scales = self._changes[:0], self._scales[:0]


def best_fit_decreasing(histogram: np.ndarray) -> list[SequenceBatch]:
    """Run best-fit decreasing bin packing on batches of identical sequences rather than individual ones."""
    capacity = len(histogram) - 1
    batches: list[tuple[int, int, Counter[int]]] = []

    def get_free_space(batch: tuple[int, int, Counter[int]]) -> int:
        return batch[0]

    for length in np.flatnonzero(histogram)[::-1].tolist():
        remaining = int(histogram[length])
        while remaining:
            idx = bisect_left(batches, length, key=get_free_space)
            space, count, contents = (
                batches.pop(idx)
                if idx < len(batches)
                else (capacity, remaining, Counter())
            )
            copies = min(space // length, remaining)
            filled = min(count, remaining // copies)
            remaining -= filled * copies
            insort(
                batches,
                (space - copies * length, filled, contents + Counter({length: copies})),
                key=get_free_space,
            )
            if contents and filled < count:
                insort(batches, (space, count - filled, contents), key=get_free_space)
    return [(count, contents) for _, count, contents in batches]
