"""SetSketch (Ertl 2021): a set sketch that is both mergeable and locality-sensitive.

Each register stores the quantized logarithm of the minimum exponential sample over all elements.
The fraction of equal registers in two sketches approximates the Jaccard similarity of their sets, and
the sketch of a union is the element-wise maximum.
"""

import numpy as np

from gridseries.llm.batches import Ragged, mix64

# Parameters from the paper that support sets of up to 10^18 elements with two bytes per register.
BASE = 1.001
RATE = 20.0
REGISTER = np.dtype("<u2")

# Reject a pair when the threshold is e^12 times less likely than the estimate (about five sigma).
_DECISION_THRESHOLD = 12.0
_SPLITMIX_INCREMENT = 0x9E3779B97F4A7C15


def compute_sketches(sets: Ragged, num_registers: int) -> np.ndarray:
    """Compute a row of ``num_registers`` registers for each set of 64-bit hashes. Empty sets yield all zeros.

    Each element generates ascending, exponentially spaced points and assigns them to random registers, stopping
    once no register can be updated. With m registers, a set of n elements needs ``n + m * ln(m)`` samples
    rather than the product of those terms.
    """
    minima = np.full((len(sets), num_registers), np.inf)
    elements = sets.values
    set_ids = sets.owners()
    last_points = np.zeros(len(sets.values))
    num_samples = 0
    while len(elements):
        steps = np.arange(
            num_samples + 1, num_samples + 2 + num_samples // 3, dtype=np.uint64
        )
        hash_halves = mix64(steps[:, None] * _SPLITMIX_INCREMENT + elements).view("<u4")
        points = last_points - np.cumsum(
            np.log((hash_halves[:, 1::2] + 0.5) * 2.0**-32), axis=0
        )
        np.minimum.at(
            minima.ravel(),
            (set_ids * num_registers + hash_halves[:, ::2] % num_registers).ravel(),
            points.ravel(),
        )
        is_active = points[-1] < minima.max(axis=1)[set_ids]
        elements = elements[is_active]
        set_ids = set_ids[is_active]
        last_points = points[-1][is_active]
        num_samples = num_samples + len(steps)
    levels = np.floor(1 - np.log(minima / (RATE * num_registers)) / np.log(BASE))
    return np.clip(levels, 0, np.iinfo(REGISTER).max).astype(REGISTER)


def merge(registers: np.ndarray, other_registers: np.ndarray) -> np.ndarray:
    """Merge two sketches into the sketch of their union."""
    return np.maximum(registers, other_registers)


class JaccardLikelihood:
    """Joint likelihood of the Jaccard similarity between one sketched set and each set in a batch."""

    def __init__(
        self,
        registers: np.ndarray,
        count: int,
        other_registers: np.ndarray,
        other_counts: np.ndarray,
    ):
        self._size = len(registers)
        self._higher = (registers > other_registers).sum(axis=1)
        self._lower = (registers < other_registers).sum(axis=1)
        self._own = count / (count + other_counts)
        self._other = other_counts / (count + other_counts)

    def estimate(self) -> np.ndarray:
        """Return the maximum-likelihood similarity, using the closed form for a base close to one."""
        own_term = self._own**2 * (self._size - self._higher)
        other_term = self._other**2 * (self._size - self._lower)
        cross_term = self._own * self._other
        sqrt_discriminant = np.sqrt(
            (own_term - other_term) ** 2
            + 4 * self._higher * self._lower * cross_term**2
        )
        return (own_term + other_term - sqrt_discriminant) / (
            2 * self._size * cross_term
        )

    def may_reach(self, threshold: float) -> np.ndarray:
        """Return a mask of the pairs whose similarity could plausibly be at least ``threshold``."""
        estimate = self.estimate()
        return (estimate >= threshold) | (
            self._log_likelihood(estimate) - self._log_likelihood(threshold)
            < _DECISION_THRESHOLD
        )

    def _log_likelihood(self, similarity: np.ndarray | float) -> np.ndarray:
        diff_fractions = np.array(
            [self._own - self._other * similarity, self._other - self._own * similarity]
        )
        p_higher, p_lower = -np.log1p(-diff_fractions * (1 - 1 / BASE)) / np.log(BASE)
        log_probs = np.log(
            np.maximum([p_higher, p_lower, 1 - p_higher - p_lower], 1e-300)
        )
        return (
            self._higher * log_probs[0]
            + self._lower * log_probs[1]
            + (self._size - self._higher - self._lower) * log_probs[2]
        )
