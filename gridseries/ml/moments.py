"""Column means and co-moments, the sufficient statistics for linear models."""

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from gridseries.ml.arrays import ArrayAggregator

# Columns with a population standard deviation below this are treated as constant.
MIN_STDDEV = 1e-6


@dataclass(frozen=True, eq=False)
class Moments:
    """The count, column means and scatter matrix (centred sums of products) of a set of rows.

    Instances merge with ``+`` using the pairwise update of Chan, Golub and LeVeque (1979), which is
    numerically stable even when a column's mean is much larger than its standard deviation.
    """

    count: int
    mean: np.ndarray
    scatter: np.ndarray

    @classmethod
    def empty(cls, num_columns: int) -> "Moments":
        """Return the moments of an empty dataset."""
        return cls(0, np.zeros(num_columns), np.zeros((num_columns, num_columns)))

    @classmethod
    def of(cls, matrix: np.ndarray) -> "Moments":
        """Compute the moments of a matrix's rows. Constant columns get a scatter of exactly 0."""
        shifted = matrix - matrix[0]
        shifted_mean = shifted.mean(axis=0)
        shifted -= shifted_mean
        return cls(len(matrix), matrix[0] + shifted_mean, shifted.T @ shifted)

    @classmethod
    def unpack(cls, state: np.ndarray) -> "Moments":
        """Deserialize an array produced by :meth:`pack`."""
        num_columns = math.isqrt(len(state))
        return cls(
            int(state[0]),
            state[1 : num_columns + 1],
            state[num_columns + 1 :].reshape(num_columns, num_columns),
        )

    def pack(self) -> np.ndarray:
        """Serialize the moments to a flat array."""
        return np.concatenate([[self.count], self.mean, self.scatter.ravel()])

    def __add__(self, other: "Moments") -> "Moments":
        if not (self.count and other.count):
            return self if self.count else other
        count = self.count + other.count
        delta = other.mean - self.mean
        correction = np.outer(delta, delta) * (self.count * other.count / count)
        return type(self)(
            count,
            self.mean + delta * (other.count / count),
            self.scatter + other.scatter + correction,
        )

    def take(self, indices: Sequence[int]) -> "Moments":
        """Return the moments of the columns at the given indices."""
        indices = list(indices)
        return type(self)(
            self.count, self.mean[indices], self.scatter[np.ix_(indices, indices)]
        )

    def ignoring(self, indices: Iterable[int]) -> "Moments":
        """Return moments that treat the given columns as constant, so models assign them zero weight."""
        mask = np.ones(len(self.mean))
        mask[list(indices)] = 0
        return type(self)(self.count, self.mean, self.scatter * np.outer(mask, mask))

    @property
    def variance(self) -> np.ndarray:
        """Each column's population variance."""
        return np.diag(self.scatter) / max(self.count, 1)

    @property
    def deviation(self) -> np.ndarray:
        """Each column's population standard deviation."""
        return np.sqrt(self.variance)

    @property
    def scale(self) -> np.ndarray:
        """The factors that standardize each centred column; 0 for constant columns."""
        return standardizing_scale(self.deviation)

    @property
    def correlation(self) -> np.ndarray:
        """The Pearson correlation matrix, with 0 for entries involving a constant column."""
        return self.scatter * np.outer(self.scale, self.scale) / max(self.count, 1)


MOMENTS_REDUCTION = ArrayAggregator(
    summarize=lambda matrix: Moments.of(matrix).pack(),
    merge=lambda left, right: (Moments.unpack(left) + Moments.unpack(right)).pack(),
)


def standardizing_scale(stddev: np.ndarray) -> np.ndarray:
    """Return the reciprocal of each standard deviation, or 0 for those below ``MIN_STDDEV``."""
    return np.where(stddev >= MIN_STDDEV, 1 / np.maximum(stddev, MIN_STDDEV), 0.0)


def moments_by_group(
    df: DataFrame, array_expr: str, num_columns: int, group_expr: str, num_groups: int
) -> list[Moments]:
    """Compute the moments of an array expression for groups 0 to ``num_groups - 1`` in a single pass."""
    states = MOMENTS_REDUCTION.collect(df, array_expr, group_expr)
    return [
        Moments.unpack(states[key]) if key in states else Moments.empty(num_columns)
        for key in range(num_groups)
    ]
