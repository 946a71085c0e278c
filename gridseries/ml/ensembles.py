"""Array-backed regression trees and additive ensembles, with scoring and Arrow serialization."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from gridseries.ml.arrays import map_rows
from gridseries.ml.examples import FEATURES_COL, PREDICTION_COL

# A tree is an array of nodes with the root at index 0. Rows with feature <= threshold go to node ``left``,
# and all others go to ``left + 1``. Leaves have ``left`` set to 0.
NODE_DTYPE = np.dtype(
    [
        ("left", "i4"),
        ("feature", "i4"),
        *((name, "f8") for name in ("threshold", "gain", "rows", "total", "value")),
    ]
)

# Number of tree levels to descend before filtering out rows that have reached a leaf.
_STEPS_PER_PASS = 4
# Full-column scans require at least this many rows, and node count times item size within this byte limit.
_MIN_SWEPT_ROWS = 2048
_MAX_SWEPT_BYTES = 512
_NODE_COLUMNS = {
    "left": "left_node",
    "feature": "feature",
    "threshold": "threshold",
    "gain": "gain",
    "rows": "node_rows",
    "total": "residual_sum",
    "value": "leaf_value",
}


def find_leaf_indices(tree: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    """Return the index of the leaf that each row reaches."""
    is_large_columnar = matrix.flags.f_contiguous and len(matrix) >= _MIN_SWEPT_ROWS
    if is_large_columnar and len(tree) * matrix.itemsize <= _MAX_SWEPT_BYTES:
        return _sweep(tree, matrix)
    return _traverse_tree(tree, matrix)


def _sweep(tree: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    """Find leaves with one full-column scan per split, which is cheaper than per-row lookups for small trees."""
    nodes = np.zeros(len(matrix), np.int16)
    queue = [0]
    is_binned = matrix.dtype == np.uint8
    for node in queue:
        left, feature, threshold, *_ = tree.item(node)
        if left:
            goes_left = matrix[:, feature] <= (
                math.floor(threshold) if is_binned else np.float64(threshold)
            )
            nodes += (nodes == node) * (np.int16(left + 1 - node) - goes_left)
            queue += [left, left + 1]
    return nodes.astype(np.intp)


def _traverse_tree(tree: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    is_split = tree["left"] > 0
    nodes = np.zeros(len(matrix), np.intp)
    order, row_stride, column_stride = (
        ("F", 1, len(matrix))
        if matrix.flags.f_contiguous
        else ("C", matrix.shape[1], 1)
    )
    values = matrix.ravel(order)
    offsets = np.where(is_split, tree["feature"], 0).astype(np.intp) * column_stride
    # Each leaf is its own right child with a NaN threshold. ``x <= NaN`` is always false, so rows stay at their leaf.
    right_children = np.where(is_split, tree["left"] + 1, np.arange(len(tree)))
    thresholds = np.where(is_split, tree["threshold"], np.nan)
    active_rows = np.flatnonzero(is_split.take(nodes))
    while len(active_rows):
        current = nodes.take(active_rows)
        row_starts = active_rows * row_stride
        for _ in range(_STEPS_PER_PASS):
            current = right_children.take(current) - (
                values.take(row_starts + offsets.take(current))
                <= thresholds.take(current)
            )
        nodes[active_rows] = current
        active_rows = active_rows.compress(is_split.take(current))
    return nodes


def add_tree_predictions(
    predictions: np.ndarray, trees: Sequence[np.ndarray], matrix: np.ndarray
) -> np.ndarray:
    """Return ``predictions`` plus each row's leaf values, added in tree order."""
    column_major = np.asfortranarray(matrix)
    for tree in trees:
        predictions = predictions + tree["value"].take(
            find_leaf_indices(tree, column_major)
        )
    return predictions


@dataclass(frozen=True, eq=False)
class Ensemble:
    """An additive tree ensemble that predicts ``base`` plus one leaf value from each tree."""

    base: float
    trees: tuple[np.ndarray, ...]

    @classmethod
    def from_arrow(cls, nodes: pa.Table) -> "Ensemble":
        """Deserialize an ensemble from the output of :meth:`to_arrow`. Nodes may be in any order."""
        table = nodes.sort_by([("tree", "ascending"), ("node", "ascending")])
        if not len(table):
            return cls(0.0, ())
        node_array = np.zeros(len(table), NODE_DTYPE)
        for field, column in _NODE_COLUMNS.items():
            node_array[field] = table[column].fill_null(0).to_numpy()
        roots = np.flatnonzero(table["node"].to_numpy() == 0)
        return cls(
            table["base_value"][0].as_py(), tuple(np.split(node_array, roots[1:]))
        )

    def to_arrow(self) -> pa.Table:
        """Serialize to one row per ``tree`` (1-based) and ``node``. Only splits have a feature, only leaves a value."""
        nodes = np.concatenate([np.zeros(0, NODE_DTYPE), *self.trees])
        sizes = np.array(list(map(len, self.trees)), int)
        is_leaf = nodes["left"] == 0
        null_masks = {"rows": None, "total": None, "value": ~is_leaf}
        columns = {
            "tree": np.repeat(np.arange(1, len(sizes) + 1, dtype="i4"), sizes),
            "node": (
                np.arange(len(nodes)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            ).astype("i4"),
            **{
                name: pa.array(nodes[field].copy(), mask=null_masks.get(field, is_leaf))
                for field, name in _NODE_COLUMNS.items()
            },
            "base_value": np.full(len(nodes), self.base),
        }
        return pa.table(columns | {"node_rows": nodes["rows"].astype("i8")})

    def predict(self, matrix: np.ndarray) -> np.ndarray:
        """Return predictions for a feature matrix. Missing values are treated as greater than any threshold."""
        return add_tree_predictions(np.full(len(matrix), self.base), self.trees, matrix)

    def score(self, df: DataFrame, output_col: str = PREDICTION_COL) -> DataFrame:
        """Add the model's prediction to each row."""
        return df.withColumn(output_col, map_rows(FEATURES_COL, self.predict))
