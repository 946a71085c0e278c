"""Apply NumPy functions to Arrow batches of ``array<double>`` columns."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import starmap

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

# A group's partial aggregates are pre-merged in this many buckets before the final merge.
NUM_MERGE_BUCKETS = 32
# Maximum number of partial aggregates a task holds before flushing them.
MAX_OPEN_GROUPS = 128

_STATE_SCHEMA = "group bigint, state binary"


def as_matrix(column: pa.Array) -> np.ndarray:
    """View equal-length arrays as the rows of a matrix; null elements become NaN."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def map_rows(
    column: str, func: Callable[[np.ndarray], np.ndarray], *, many: bool = False
) -> Column:
    """Apply ``func`` to each batch as a matrix, returning a scalar per row, or an array per row if ``many`` is set."""

    def map_batch(values: pa.Array) -> pa.Array:
        result = func(as_matrix(values)) if len(values) else np.empty((0, 1))
        if not many:
            return pa.array(result.ravel())
        return pa.ListArray.from_arrays(
            np.arange(len(result) + 1, dtype="int32") * result.shape[1], result.ravel()
        )

    return arrow_udf(map_batch, "array<double>" if many else "double")(column)


@dataclass(frozen=True)
class ArrayAggregator:
    """An aggregator whose state is a flat, fixed-size array.

    Rows are aggregated map-side and only partial states are shuffled, so groups can be arbitrarily large.

    Attributes:
        summarize: Computes the state for a matrix of rows.
        merge: Combines two states.
        view: Converts a batch of values to the input of ``summarize``, by default a matrix.
    """

    summarize: Callable[[np.ndarray], np.ndarray]
    merge: Callable[[np.ndarray, np.ndarray], np.ndarray] = np.add
    view: Callable[[pa.Array], object] = as_matrix

    def collect(
        self, df: DataFrame, values_expr: str, group_expr: str = "0"
    ) -> dict[int, np.ndarray]:
        """Collect the state of each non-empty group to the driver. The number of groups must be bounded."""
        states: dict[int, np.ndarray] = {}
        for key, state in self._partial_states(df, values_expr, group_expr).collect():
            self._add(states, key, np.frombuffer(state))
        return states

    def per_group(
        self,
        df: DataFrame,
        values_expr: str,
        group_expr: str,
        finalize: Callable[[np.ndarray], np.ndarray],
    ) -> DataFrame:
        """Return one row per ``group`` with ``finalize(state)`` as its ``result``. Supports any number of groups."""

        def finalize_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for key, state in self._merge_sorted(batches):
                yield pa.record_batch({"group": [key], "result": [finalize(state)]})

        partials_df = (
            self._partial_states(df, values_expr, group_expr)
            .repartition("group")
            .sortWithinPartitions("group")
        )
        return partials_df.mapInArrow(
            finalize_partition, "group bigint, result array<double>"
        )

    def _partial_states(
        self, df: DataFrame, values_expr: str, group_expr: str
    ) -> DataFrame:
        keyed_df = df.selectExpr(
            f"bigint({group_expr}) AS `group`", f"{values_expr} AS `values`"
        )
        partials_df = keyed_df.mapInArrow(self._summarize_partition, _STATE_SCHEMA)
        if keyed_df.rdd.getNumPartitions() <= NUM_MERGE_BUCKETS:
            return partials_df
        bucketed_df = partials_df.selectExpr(
            "*", f"spark_partition_id() % {NUM_MERGE_BUCKETS} AS lane"
        ).repartition("group", "lane")
        return bucketed_df.sortWithinPartitions("group").mapInArrow(
            self._merge_partition, _STATE_SCHEMA
        )

    def _summarize_partition(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        states: dict[int, np.ndarray] = {}
        for batch in filter(len, batches):
            groups = batch["group"].to_numpy()
            values = batch["values"]
            keys = np.unique(groups).tolist()
            for key in keys:
                if key not in states and len(states) == MAX_OPEN_GROUPS:
                    yield from starmap(_as_batch, states.items())
                    states = {}
                group_values = (
                    values if len(keys) == 1 else values.filter(groups == key)
                )
                self._add(states, key, self.summarize(self.view(group_values)))
        yield from starmap(_as_batch, states.items())

    def _merge_partition(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        return starmap(_as_batch, self._merge_sorted(batches))

    def _merge_sorted(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[int, np.ndarray]]:
        current: dict[int, np.ndarray] = {}
        for batch in batches:
            for key, state in zip(batch["group"].to_pylist(), batch["state"]):
                if current and key not in current:
                    yield current.popitem()
                self._add(current, key, np.frombuffer(state.as_py()))
        yield from current.items()

    def _add(self, states: dict[int, np.ndarray], key: int, state: np.ndarray) -> None:
        states[key] = self.merge(states[key], state) if key in states else state


def _as_batch(key: int, state: np.ndarray) -> pa.RecordBatch:
    """Serialize one state per batch, since batching all open states would hold several copies of each in memory."""
    return pa.record_batch({"group": [key], "state": [state.tobytes()]})
