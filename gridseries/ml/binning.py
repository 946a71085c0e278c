"""Quantize features into one-byte bins once, for reuse by all trees trained on a table."""

import math
import pickle
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import RDD, Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from gridseries.functions.sql import to_aliased_columns, quote
from gridseries.ml.arrays import as_matrix
from gridseries.ml.examples import (
    FEATURES_COL,
    LABEL_COL,
    Examples,
    deterministic_random,
)
from gridseries.operators.groups import get_parallelism
from gridseries.sources.scratch import checkpoint

MAX_BINS = 256
# Approximate sample size for computing bin thresholds. Split selection still uses every row.
THRESHOLD_SAMPLE_ROWS = 50_000
# Approximate bytes of binned rows that a task processes at a time.
BLOCK_BYTES = 16 << 20
# Maximum size in bytes of a binned table that can be broadcast. Defaults to one block.
BROADCAST_BYTES_CONFIG_KEY = "spark.gridseries.boosting.broadcastBytes"

# Row limit for blocks of narrow rows, since each row will also store one prediction per model.
_BLOCK_ROWS = 1 << 17
# Values within this relative tolerance differ only because of floating-point summation order.
_NOISE_TOLERANCE = 1e-9


@dataclass(frozen=True)
class Binning:
    """Ascending bin ``thresholds`` per feature. A value's bin index is the number of thresholds below it."""

    thresholds: list[list[float]]

    @classmethod
    def fit(cls, examples: Examples, num_rows: int, max_bins: int) -> "Binning":
        """Compute bin thresholds from a sample of the ``num_rows`` examples, in parallel across features."""
        if not 2 <= max_bins <= MAX_BINS:
            raise ValueError(f"bins must be from 2 to {MAX_BINS}")

        def split_by_feature(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in filter(len, batches):
                columns = [
                    column.tobytes() for column in as_matrix(batch[FEATURES_COL]).T
                ]
                yield pa.record_batch(
                    {"feature": range(len(columns)), "values": columns}
                )

        def fit_feature(chunks: pa.Table) -> pa.Table:
            values = np.frombuffer(b"".join(chunks["values"].to_pylist()))
            return pa.table(
                {
                    "feature": chunks["feature"][:1],
                    "thresholds": [_compute_thresholds(values, max_bins)],
                }
            )

        sample_df = examples.rows.where(
            f"{deterministic_random(examples.key, 'thresholds')} * {num_rows} < {THRESHOLD_SAMPLE_ROWS}"
        )
        chunks_df = sample_df.select(FEATURES_COL).mapInArrow(
            split_by_feature, "feature bigint, values binary"
        )
        thresholds = dict(
            chunks_df.groupBy("feature")
            .applyInArrow(fit_feature, "feature bigint, thresholds array<double>")
            .collect()
        )
        return cls(
            [thresholds.get(feature, []) for feature in range(len(examples.names))]
        )

    @property
    def width(self) -> int:
        """The maximum number of bins of any feature."""
        return max(map(len, self.thresholds)) + 1

    def binned(self) -> Column:
        """Encode the ``features`` array as one-byte bin indices. Missing values go in the last bin."""
        thresholds = list(map(np.array, self.thresholds))

        def encode(features: pa.Array) -> pa.Array:
            columns = (
                features.flatten()
                .to_numpy(zero_copy_only=False)
                .reshape(-1, len(thresholds))
                .T
            )
            bins = np.column_stack(
                [
                    np.searchsorted(*pair).astype(np.uint8)
                    for pair in zip(thresholds, columns)
                ]
            )
            rows = pa.Array.from_buffers(
                pa.binary(len(thresholds)),
                len(bins),
                [None, pa.py_buffer(bins.tobytes())],
            )
            return rows.cast(pa.binary())

        return arrow_udf(encode, "binary")(FEATURES_COL)

    def in_feature_units(self, tree: np.ndarray) -> np.ndarray:
        """Return a copy of the tree with split thresholds converted from bin indices to raw feature values."""
        raw_tree = tree.copy()
        split_nodes = np.flatnonzero(tree["left"])
        splits = zip(
            tree["feature"][split_nodes].tolist(),
            tree["threshold"][split_nodes].astype(int).tolist(),
        )
        raw_tree["threshold"][split_nodes] = [
            self.thresholds[feature][last_bin] for feature, last_bin in splits
        ]
        return raw_tree


@dataclass(frozen=True, eq=False)
class Block:
    """An in-memory, column-major block of binned rows. ``predictions`` has one column per model being boosted."""

    bins: np.ndarray
    labels: np.ndarray
    folds: np.ndarray
    draws: np.ndarray
    predictions: np.ndarray

    @classmethod
    def of(cls, batches: Sequence[pa.RecordBatch]) -> "Block":
        """Concatenate batches of :attr:`BinnedTable.rows` into a block. At least one batch must be non-empty."""
        rows = pa.concat_batches(batches)
        bins = np.asfortranarray(as_bins(rows["bins"]))
        labels = np.asfortranarray(as_matrix(rows["labels"]))
        return cls(
            bins,
            labels,
            rows["fold"].to_numpy(),
            rows["draw"].to_numpy(),
            np.empty((len(rows), 0)),
        )


class BinnedTable:
    """Binned training examples, checkpointed to survive executor loss.

    Args:
        examples: The training examples.
        max_bins: Maximum number of bins per feature.
        labels: An array expression with one element per target; null where a row lacks that target.
        fold: An integer expression for a row's fold.

    Attributes:
        rows: A DataFrame of ``bins``, ``labels``, ``fold`` and ``draw`` (a hash of the key).
        size: The number of rows.
        is_small: Whether the table is small enough to broadcast.
    """

    def __init__(
        self,
        examples: Examples,
        max_bins: int,
        labels: str = f"array({LABEL_COL})",
        fold: str = "0",
    ):
        labels_df = examples.rows.selectExpr(
            f"int({fold}) AS fold", f"posexplode({labels}) AS (target, y)"
        )
        agg_exprs = {
            "size": "count(*)",
            "known": "count(y)",
            "total": "sum(y)",
            "low": "min(y)",
            "high": "max(y)",
        }
        self._summary = (
            labels_df.groupBy("fold", "target")
            .agg(*to_aliased_columns(agg_exprs))
            .collect()
        )
        self.size = sum(row.size for row in self._summary if row.target == 0)
        self.binning = Binning.fit(examples, self.size, max_bins)

        table_bytes = self.size * (
            len(examples.names) + 8 * len({row.target for row in self._summary}) + 12
        )
        self.is_small = table_bytes <= int(
            examples.rows.sparkSession.conf.get(
                BROADCAST_BYTES_CONFIG_KEY, str(BLOCK_BYTES)
            )
        )
        column_exprs = {
            "labels": labels,
            "fold": f"int({fold})",
            "draw": row_seed(examples.key),
        }
        binned_df = examples.rows.select(
            self.binning.binned().alias("bins"), *to_aliased_columns(column_exprs)
        )
        num_partitions = max(
            math.ceil(table_bytes / BLOCK_BYTES), get_parallelism(binned_df)
        )
        self.rows: DataFrame = checkpoint(
            binned_df
            if self.is_small
            else binned_df.repartition(num_partitions, "draw")
        )

    @cached_property
    def shared(self) -> Broadcast:
        """A broadcast of all rows as Arrow batches. Only available for small tables."""
        if not self.is_small:
            raise ValueError(f"a table of {self.size} rows is too large to broadcast")
        return self.rows.sparkSession.sparkContext.broadcast(
            self.rows.toArrow().to_batches()
        )

    def blocks(self) -> RDD:
        """Return an RDD of :class:`Block` field dicts. Once cached, scans need no query planning or conversion."""

        def serialize_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return (
                pa.record_batch({"block": [pickle.dumps(vars(block))]})
                for block in as_blocks(batches)
            )

        return _deserialize_blocks(
            self.rows.mapInArrow(serialize_blocks, "block binary")
        )

    def mean_and_step(
        self, target: int = 0, holdout_fold: int | None = None
    ) -> tuple[float, float]:
        """Return a target's mean and the power-of-two step used to quantize its residuals.

        Quantized residuals sum exactly in any order, so trees do not depend on how the rows are partitioned.
        """
        stats = [
            row
            for row in self._summary
            if row.target == target and row.fold != holdout_fold and row.known
        ]
        if not stats:
            return 0.0, 1.0
        count = sum(row.known for row in stats)
        label_range = max(row.high for row in stats) - min(row.low for row in stats)
        step = math.ulp(4 * count * (label_range or 1.0))
        return round(math.fsum(row.total for row in stats) / count / step) * step, step


def row_seed(key_cols: Sequence[str]) -> str:
    """Return the SQL hash expression that seeds a row's random numbers in :func:`uniform`."""
    return f"xxhash64({', '.join(map(quote, key_cols))})"


def uniform(row_seeds: np.ndarray, seed: int, tree_index: int) -> np.ndarray:
    """Generate a uniform value in [0, 1) per row for the given tree, using the SplitMix64 finalizer."""
    bits = row_seeds.view(np.uint64) + np.random.SeedSequence(
        [seed, tree_index]
    ).generate_state(1, np.uint64)
    bits = (bits ^ (bits >> 30)) * 0xBF58476D1CE4E5B9
    bits = (bits ^ (bits >> 27)) * 0x94D049BB133111EB
    return (bits >> 11) / (1 << 53)


def as_bins(column: pa.Array) -> np.ndarray:
    """View equal-length binary values as the rows of a matrix."""
    width = len(column[0].as_py())
    fixed = column.cast(pa.binary(width))
    return np.frombuffer(
        fixed.buffers()[1], np.uint8, len(fixed) * width, fixed.offset * width
    ).reshape(-1, width)


def as_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[Block]:
    """Combine a partition's batches into blocks of bounded size."""
    buffer: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        buffer.append(batch)
        if (
            sum(chunk["bins"].nbytes for chunk in buffer) > 2 * BLOCK_BYTES
            or sum(map(len, buffer)) > _BLOCK_ROWS
        ):
            yield Block.of(buffer)
            buffer = []
    if buffer:
        yield Block.of(buffer)


def checkpoint_blocks(spark: SparkSession, blocks: RDD) -> RDD:
    """Checkpoint the blocks and truncate their lineage, so that Spark can clean up the ancestor RDDs."""
    serialized_rdd = blocks.map(lambda block: (pickle.dumps(block),))
    return _deserialize_blocks(
        checkpoint(spark.createDataFrame(serialized_rdd, "block binary"))
    )


def _deserialize_blocks(serialized_df: DataFrame) -> RDD:
    return serialized_df.rdd.map(lambda row: pickle.loads(row.block))


def _compute_thresholds(values: np.ndarray, max_bins: int) -> np.ndarray:
    """Return midpoints between adjacent values, alternating between row quantiles and distinct-value quantiles.

    Distinct-value quantiles resolve the sparse tail of a feature dominated by one value, such as snowfall.
    If there are missing values, the last bin is reserved for them.
    """
    if 0 < np.isnan(values).sum() < len(values):
        return np.append(
            _compute_thresholds(values[~np.isnan(values)], max_bins - 1),
            np.finfo(float).max,
        )
    values = np.sort(values[np.isfinite(values)])
    boundaries = np.flatnonzero(
        np.diff(values) > _NOISE_TOLERANCE * (1 + np.abs(values[1:]))
    )
    if len(boundaries) >= max_bins:
        quantiles = np.arange(1, max_bins) / max_bins
        row_quantile_indices = np.searchsorted(
            boundaries[:-1], quantiles[::2] * len(values)
        )
        boundaries = boundaries[
            np.union1d(
                row_quantile_indices, (quantiles[1::2] * len(boundaries)).astype(int)
            )
        ]
    return values[boundaries] / 2 + values[boundaries + 1] / 2
