"""Labelled training examples and deterministic holdout and cross-validation splits."""

import math
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame

from gridseries.functions.sql import array_of, literal, quote
from gridseries.ml.moments import Moments, moments_by_group
from gridseries.operators.columns import (
    SchemaError,
    with_derived_columns,
    require_columns,
)
from gridseries.sources.scratch import checkpoint

FEATURES_COL = "features"
LABEL_COL = "label"
PREDICTION_COL = "prediction"
FOLD_COL = "fold"
FEATURES_AND_LABEL_EXPR = f"concat({FEATURES_COL}, array({LABEL_COL}))"
SEED = 123

# Forests run one job per tree level. Smaller tasks are dominated by scheduling overhead; larger ones strain memory.
_MIN_ROWS_PER_TASK = 8_000
_MAX_ROWS_PER_TASK = 250_000
_MAX_SMALL_TASKS = 16


def deterministic_random(key: Sequence[str], salt: str, seed: int = SEED) -> str:
    """Return a SQL expression that hashes the row key to a number in [0, 1).

    The value is unaffected by row order, partitioning or task retries. Different salts give independent values.
    """
    num_buckets = 1 << 30
    return f"(pmod(xxhash64({seed}, {literal(salt)}, {', '.join(map(quote, key))}), {num_buckets}) / {num_buckets})"


def assign_holdout_split(
    key: Sequence[str], train_fraction: float = 0.7, seed: int = SEED
) -> str:
    """Return a SQL expression assigning 'fit' to a random ``train_fraction`` of rows and 'holdout' to the rest."""
    return f"if({deterministic_random(key, 'holdout', seed)} < {literal(train_fraction)}, 'fit', 'holdout')"


def assign_fold(key: Sequence[str], num_folds: int, seed: int = SEED) -> str:
    """Return a SQL expression for a row's zero-based fold index."""
    return f"int({deterministic_random(key, 'folds', seed)} * {num_folds})"


class Examples:
    """A dataset with a unique ``key``, a ``features`` array and a ``label``.

    Args:
        rows: The DataFrame, which should be cheap to re-read. Extra columns are passed through.
        key: The columns that uniquely identify a row.
        names: The feature names, in array order.
        moments: Precomputed moments of the rows, if available.
    """

    def __init__(
        self,
        rows: DataFrame,
        key: Sequence[str],
        names: Sequence[str],
        moments: Moments | None = None,
    ):
        self.rows = rows
        self.key = list(key)
        self.names = list(names)
        self._moments = moments

    @classmethod
    def of(cls, rows: DataFrame) -> "Examples":
        """Build examples from a DataFrame carrying the metadata written by :meth:`described`."""
        metadata = (
            require_columns(rows, [FEATURES_COL], "the table of examples")
            .schema[FEATURES_COL]
            .metadata
        )
        if "names" not in metadata:
            raise SchemaError(
                f"the metadata of {FEATURES_COL} does not name them; pass Examples(...).described()"
            )
        return cls(rows, metadata["key"], metadata["names"])

    def described(self) -> DataFrame:
        """Return the rows with the key and feature names in the ``features`` metadata, for ``pyspark.ml`` stages."""
        return self.rows.withMetadata(
            FEATURES_COL, {"key": self.key, "names": self.names}
        )

    @property
    def moments(self) -> Moments:
        """The moments of the features followed by the label, computed lazily and cached."""
        if self._moments is None:
            [self._moments] = self.moments_by("0", 1)
        return self._moments

    def moments_by(self, group_expr: str, num_groups: int) -> list[Moments]:
        """Compute the moments of each group indexed by ``group_expr`` in a single pass."""
        return moments_by_group(
            self.rows,
            FEATURES_AND_LABEL_EXPR,
            len(self.names) + 1,
            group_expr,
            num_groups,
        )

    def where(self, condition: str, moments: Moments | None = None) -> "Examples":
        """Filter the examples by a SQL condition."""
        return Examples(self.rows.where(condition), self.key, self.names, moments)

    def with_features(
        self, features: Column, names: Sequence[str] | None = None
    ) -> "Examples":
        """Replace the features column, keeping the current feature names by default."""
        return Examples(
            self.rows.withColumn(FEATURES_COL, features), self.key, names or self.names
        )

    def with_columns(self, feature_exprs: Mapping[str, str]) -> "Examples":
        """Replace the features with the given ``{name: SQL}`` expressions."""
        features = f"cast({array_of(feature_exprs.values())} AS array<double>)"
        return Examples(
            with_derived_columns(self.rows, {FEATURES_COL: features}),
            self.key,
            list(feature_exprs),
        )

    def with_rows(self, rows: DataFrame) -> "Examples":
        """Wrap another DataFrame with the same key and feature names."""
        return Examples(rows, self.key, self.names)

    def values_of(self, names: Iterable[str]) -> dict[str, str]:
        """Map each feature name to the SQL expression that extracts it from the array."""
        return {name: f"{FEATURES_COL}[{self.names.index(name)}]" for name in names}

    def taking(self, names: Iterable[str]) -> "Examples":
        """Select the named features, in the given order."""
        return self.with_columns(self.values_of(names))

    def require_features(self, names: Sequence[str]) -> None:
        """Raise ``SchemaError`` unless the features match a model's training features, including their order."""
        if self.names != list(names):
            mismatch = sorted(set(self.names) ^ set(names)) or "their order"
            raise SchemaError(
                f"the features differ from those that the model was fitted on: {mismatch}"
            )

    def arranged(self, formulas: Mapping[str, str] | None = None) -> "Examples":
        """Repartition, sort and checkpoint the rows so that their layout depends only on the keys and row count.

        MLlib samples by position, so this makes its fits reproducible on any cluster. Features in ``formulas``
        are recomputed instead of shuffled. Each formula is SQL with ``{name}`` placeholders for non-formula features.
        """
        row_count = self.rows.count()
        min_partitions = min(
            math.ceil(row_count / _MIN_ROWS_PER_TASK), _MAX_SMALL_TASKS
        )
        num_partitions = max(
            min_partitions, math.ceil(row_count / _MAX_ROWS_PER_TASK), 1
        )
        base = (
            self.taking(name for name in self.names if name not in formulas)
            if formulas
            else self
        )
        partitioned = base.with_rows(
            base.rows.repartition(num_partitions, *self.key).sortWithinPartitions(
                *self.key
            )
        )
        if formulas:
            feature_exprs = partitioned.values_of(partitioned.names)
            feature_exprs |= {
                name: formula.format_map(feature_exprs)
                for name, formula in formulas.items()
            }
            partitioned = partitioned.with_columns(
                {name: feature_exprs[name] for name in self.names}
            )
        return Examples(
            checkpoint(partitioned.rows), self.key, self.names, self._moments
        )
