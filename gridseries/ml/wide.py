"""Ridge regression for datasets with too many features to materialize the Gram matrix.

Each row has a few dense, highly correlated features, such as lags of one series, followed by any number of
sparse features, such as generating units. The dense block is eliminated exactly. The remaining Schur
complement system is solved by conjugate gradients, with one pass over the sparse rows per iteration.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from gridseries.ml.arrays import ArrayAggregator, as_matrix
from gridseries.ml.examples import FEATURES_COL, LABEL_COL
from gridseries.ml.linear import LinearModel
from gridseries.ml.moments import moments_by_group, standardizing_scale
from gridseries.session import LOG
from gridseries.sources.scratch import checkpoint


@dataclass(frozen=True, eq=False)
class _SparseRows:
    """A batch of rows, with the dense features and label in ``head`` and the sparse features in COO format."""

    head: np.ndarray
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, structs: pa.StructArray) -> "_SparseRows":
        dense, sparse = structs.flatten()
        row_indices = np.repeat(
            np.arange(len(sparse)), pc.list_value_length(sparse).to_numpy()
        )
        return cls(
            as_matrix(dense),
            row_indices,
            *(field.to_numpy() for field in sparse.flatten().flatten()),
        )

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.rows, self.values * weights[self.columns], len(self.head)
        ).astype(float)

    def transposed_times(self, vector: np.ndarray, num_columns: int) -> np.ndarray:
        return self.column_sums(self.values * vector[self.rows], num_columns)

    def column_sums(self, values: np.ndarray, num_columns: int) -> np.ndarray:
        return np.bincount(self.columns, values, num_columns).astype(float)


def wide_ridge(
    df: DataFrame,
    num_dense: int,
    num_sparse: int,
    penalty: float = 1.0,
    tolerance: float = 1e-9,
    max_iter: int = 2000,
) -> LinearModel:
    """Fit the same model as :func:`~gridseries.ml.linear.ridge`, using memory linear in ``num_sparse``.

    Requires at least one row. The model's ``extras`` hold ``fit_rows`` and the number of solver ``passes``.
    """
    entries_expr = f"transform(slice({FEATURES_COL}, {num_dense + 1}, {num_sparse}), (value, place) -> struct(place, value))"
    dense_expr = f"array_append(slice({FEATURES_COL}, 1, {num_dense}), {LABEL_COL})"
    sparse_expr = f"filter({entries_expr}, cell -> cell.value != 0)"
    sparse_df = checkpoint(
        df.selectExpr(f"struct({dense_expr} AS head, {sparse_expr} AS tail) AS row")
    )

    def sum_batches(summarize: Callable[[_SparseRows], np.ndarray]) -> np.ndarray:
        return (
            ArrayAggregator(summarize, view=_SparseRows.of)
            .collect(sparse_df, "row")[0]
            .reshape(-1, num_sparse)
        )

    [moments] = moments_by_group(sparse_df, "row.head", num_dense + 1, "0", 1)
    [means] = (
        sum_batches(lambda batch: batch.column_sums(batch.values, num_sparse))
        / moments.count
    )

    def compute_batch_stats(batch: _SparseRows) -> np.ndarray:
        sums = [
            batch.column_sums(
                (batch.values - means[batch.columns]) ** power, num_sparse
            )
            for power in (0, 2)
        ]
        return np.concatenate(
            sums
            + [
                batch.transposed_times(col, num_sparse)
                for col in (batch.head - moments.mean).T
            ]
        )

    nnz, sum_squares, *cross_products, sparse_xty = sum_batches(compute_batch_stats)
    scale = standardizing_scale(
        np.sqrt(
            (sum_squares + (moments.count - nnz) * np.square(means)) / moments.count
        )
    )
    dense_scale = moments.scale[:-1]
    cross_gram = np.reshape(cross_products, (num_dense, num_sparse)) * np.outer(
        dense_scale, scale
    )
    dense_gram = moments.scatter[:-1, :-1] * np.outer(
        dense_scale, dense_scale
    ) + penalty * np.eye(num_dense)
    dense_only_weights = np.linalg.solve(
        dense_gram, moments.scatter[:-1, -1] * dense_scale
    )
    projection_coefs = np.linalg.solve(dense_gram, cross_gram)

    def apply_schur_complement(direction: np.ndarray) -> np.ndarray:
        scaled = direction * scale
        # Centre the product instead of the rows to preserve sparsity.
        [product] = sum_batches(
            lambda batch: batch.transposed_times(
                batch.times(scaled) - scaled @ means, num_sparse
            )
        )
        return (
            product * scale
            + penalty * direction
            - cross_gram.T @ (projection_coefs @ direction)
        )

    schur_rhs = sparse_xty * scale - cross_gram.T @ dense_only_weights
    sparse_weights, num_passes = conjugate_gradients(
        apply_schur_complement, schur_rhs, tolerance, max_iter
    )
    return LinearModel(
        center=[*moments.mean[:-1].tolist(), *means.tolist()],
        scale=[*dense_scale.tolist(), *scale.tolist()],
        weights=[
            *(dense_only_weights - projection_coefs @ sparse_weights).tolist(),
            *sparse_weights.tolist(),
        ],
        intercept=float(moments.mean[-1]),
        extras={"fit_rows": moments.count, "passes": num_passes},
    )


def conjugate_gradients(
    matvec: Callable[[np.ndarray], np.ndarray],
    rhs: np.ndarray,
    tolerance: float,
    max_iter: int,
) -> tuple[np.ndarray, int]:
    """Solve a positive definite system from its matrix-vector product; return the solution and iteration count.

    Each product costs a pass over the data, so residuals are reorthogonalized against all previous ones.
    Otherwise, rounding error would make the solver repeatedly revisit earlier search directions.
    """
    solution = np.zeros(len(rhs))
    residual = rhs
    direction = rhs
    basis = []
    while (squared_norm := residual @ residual) > tolerance**2 * (rhs @ rhs):
        if len(basis) == max_iter:
            LOG.warning(
                "conjugate gradients have not converged after %d passes", max_iter
            )
            break
        basis.append(residual / np.sqrt(squared_norm))
        product = matvec(direction)
        step = squared_norm / (direction @ product)
        solution = solution + step * direction
        residual = residual - step * product
        for basis_vector in basis:
            residual -= (basis_vector @ residual) * basis_vector
        direction = residual + (residual @ residual) / squared_norm * direction
    return solution, len(basis)
