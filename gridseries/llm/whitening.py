"""PCA whitening of embeddings using MLlib's distributed block matrices."""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel
from pyspark.mllib.linalg import DenseMatrix
from pyspark.mllib.linalg.distributed import BlockMatrix
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, posexplode, spark_partition_id

from gridseries.functions.sql import quote, struct_of
from gridseries.llm.batches import Ragged
from gridseries.llm.tables import is_finite_vector, checkpoint_df
from gridseries.operators.columns import require_columns

# Maximum elements per block, and maximum blocks of each operand per multiplication task.
_BLOCK_CELLS, _BLOCKS_PER_TASK = 1 << 19, 16
# Eigenvalues below this fraction of the largest are treated as rounding error.
_RANK_TOLERANCE = 1e-12
_PRODUCT_SCHEMA = "block int, whitened array<double>"


@dataclass(frozen=True, eq=False)
class Whitening:
    """A transform that maps its training vectors to zero mean and identity covariance.

    Attributes:
        count: Number of distinct training vectors.
        totals: Per-dimension sums of the training vectors, exact for integer vectors.
        padding: Fill value for the missing elements of short vectors.
        variances: All eigenvalues of the covariance matrix (divisor ``count``), in descending order.
        matrix: One column per component: its unit eigenvector divided by the square root of its eigenvalue.
        identity_error: Measured maximum absolute difference between the whitened covariance and the identity.
    """

    count: int
    totals: list[int] | list[float]
    padding: float
    variances: np.ndarray
    matrix: np.ndarray
    identity_error: float

    @classmethod
    def fit(
        cls, rows: DataFrame, max_components: int, padding: float = 0
    ) -> "Whitening":
        """Fit up to ``max_components`` principal components on the distinct values of ``embedding``.

        Vectors are deduplicated so that frequent ones cannot bias the components. Null vectors and those with
        non-finite elements are ignored. Zero-variance directions are dropped, so fewer than two distinct vectors
        yield no components. Equal eigenvalues get arbitrary orthogonal eigenvectors. Each eigenvector's sign is
        chosen to make its largest-magnitude entry positive. Matrices collected to the driver are bounded by the
        embedding dimension.
        """
        if max_components < 1:
            raise ValueError("components must be positive")
        require_columns(rows, ["embedding"], "embeddings")
        distinct_df = checkpoint_df(
            rows.where(is_finite_vector("embedding")).select("embedding").distinct()
        )
        count = distinct_df.count()
        model = cls(
            count,
            _sum_components(distinct_df, count, padding),
            padding,
            np.zeros(0),
            np.zeros((0, 0)),
            0.0,
        )
        if not model.totals:
            return model

        _, centred = model._centred(distinct_df.withColumn("carried", lit(0)))
        variances, eigenvectors = np.linalg.eigh(
            _compute_gram_matrix(centred) / model.count
        )
        variances = np.maximum(variances[::-1], 0)
        eigenvectors = eigenvectors[:, ::-1]
        num_components = min(
            max_components, np.count_nonzero(variances > _RANK_TOLERANCE * variances[0])
        )
        signs = np.sign(
            eigenvectors[
                np.abs(eigenvectors).argmax(axis=0), np.arange(len(eigenvectors))
            ]
        )
        model = replace(
            model,
            variances=variances,
            matrix=(eigenvectors * signs)[:, :num_components]
            / np.sqrt(variances[:num_components]),
        )
        if not num_components:
            return model
        covariance = (
            _compute_gram_matrix(centred.multiply(model._as_blocks(rows.sparkSession)))
            / model.count
        )
        return replace(
            model,
            identity_error=float(np.abs(covariance - np.eye(num_components)).max()),
        )

    @property
    def explained(self) -> list[float]:
        """The explained variance ratio of each component."""
        return [
            float(variance / self.variances.sum())
            for variance in self.variances[: self.matrix.shape[1]]
        ]

    def apply(self, rows: DataFrame) -> DataFrame:
        """Whiten ``embedding`` into the array column ``whitened``, replacing any existing column of that name.

        Rows whose vector is null or has non-finite elements are dropped. Duplicate rows and other columns are
        preserved. Elements beyond the fitted dimensions are ignored. Empty input produces empty output.
        """
        require_columns(rows, ["embedding"], "embeddings")
        passthrough_cols = [name for name in rows.columns if name.lower() != "whitened"]
        num_components = self.matrix.shape[1]
        valid_df = rows.where(is_finite_vector("embedding"))
        if not num_components or valid_df.isEmpty():
            return valid_df.selectExpr(
                *map(quote, passthrough_cols),
                "cast(array() AS array<double>) AS whitened",
            )
        blocks_df, centred = self._centred(
            valid_df.selectExpr(
                "embedding", f"{struct_of(passthrough_cols)} AS carried"
            )
        )
        product = centred.multiply(self._as_blocks(rows.sparkSession))
        flattened_rdd = product.blocks.map(
            lambda block: (block[0][0], block[1].toArray().ravel().tolist())
        )
        whitened_df = checkpoint_df(
            rows.sparkSession.createDataFrame(
                flattened_rdd, _PRODUCT_SCHEMA, verifySchema=False
            )
        )
        exploded_df = blocks_df.join(whitened_df, "block").selectExpr(
            "whitened", "posexplode(carried)"
        )
        return exploded_df.selectExpr(
            "col.*",
            f"slice(whitened, pos * {num_components} + 1, {num_components}) AS whitened",
        )

    def _centred(self, rows: DataFrame) -> tuple[DataFrame, BlockMatrix]:
        """Return a DataFrame of ``carried`` values per ``block``, and the mean-centred vectors as one block column.

        Rows are packed within their partitions, without a shuffle. Each partition gets its own range of block
        indices. Unused blocks and rows are zero, so they contribute nothing to matrix products.
        """
        dim = len(self.totals)
        mean = np.array([total / self.count for total in self.totals])
        padding = self.padding
        rows_per_block = max(min(4 * math.isqrt(self.count), _BLOCK_CELLS // dim), 1)

        def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for block_index, batch in enumerate(_rebatch(batches, rows_per_block)):
                vectors = Ragged.of_lists(pc.list_slice(batch["embedding"], 0, dim))
                block = np.zeros((rows_per_block, dim))
                block[: len(batch)] = padding
                block[: len(batch)][
                    np.arange(dim) < vectors.lengths()[:, None]
                ] = vectors.values
                block[: len(batch)] -= mean
                passthrough = pa.ListArray.from_arrays(
                    [0, len(batch)], batch["carried"]
                )
                yield pa.record_batch(
                    {
                        "number": [block_index],
                        "cells": [block.tobytes("F")],
                        "carried": passthrough,
                    }
                )

        schema = rows.selectExpr(
            "0L AS number", "binary('') AS cells", "array(carried) AS carried"
        ).schema.toNullable()
        packed_df = checkpoint_df(
            rows.mapInArrow(pack_blocks, schema).withColumn(
                "partition", spark_partition_id()
            )
        )
        num_partitions, stride = packed_df.selectExpr(
            "max(partition) + 1", "max(number) + 1"
        ).first()
        blocks_df = packed_df.selectExpr(
            f"int(partition * {stride} + number) AS block", "cells", "carried"
        )
        blocks_rdd = blocks_df.drop("carried").rdd
        dense_rdd = blocks_rdd.map(
            lambda row: (
                (row.block, 0),
                DenseMatrix(rows_per_block, dim, bytes(row.cells)),
            )
        )
        matrix = BlockMatrix(
            dense_rdd,
            rows_per_block,
            dim,
            num_partitions * stride * rows_per_block,
            dim,
        )
        return blocks_df, matrix.persist(StorageLevel.DISK_ONLY)

    def _as_blocks(self, spark: SparkSession) -> BlockMatrix:
        block = DenseMatrix(*self.matrix.shape, self.matrix.ravel(order="F"))
        return BlockMatrix(
            spark.sparkContext.parallelize([((0, 0), block)], 1),
            *self.matrix.shape,
            *self.matrix.shape,
        )


def _rebatch(batches: Iterable[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Regroup rows into batches of ``size``. The last batch may be smaller."""
    buffer = None
    for batch in batches:
        buffer = pa.concat_batches([buffer, batch]) if buffer else batch
        while len(buffer) >= size:
            yield buffer[:size]
            buffer = buffer[size:]
    if buffer:
        yield buffer


def _sum_components(
    vectors_df: DataFrame, count: int, padding: float
) -> list[int] | list[float]:
    is_integral = dict(vectors_df.dtypes)["embedding"].endswith("int>")
    result_type, value_expr = (
        (int, "cast(col AS decimal(20))") if is_integral else (float, "double(col)")
    )
    sums_df = (
        vectors_df.select(posexplode("embedding"))
        .groupBy("pos")
        .agg(expr(f"sum({value_expr})"), F.count("*"))
    )
    return [
        result_type(total) + padding * (count - num_present)
        for _, total, num_present in sorted(sums_df.collect())
    ]


def _compute_gram_matrix(matrix: BlockMatrix) -> np.ndarray:
    """Compute the Gram matrix ``A.T @ A`` of a tall-and-skinny matrix.

    The result is a single block, so PySpark's ``multiply`` would send every row to one task. Only the JVM
    method can split the inner dimension, letting tasks compute partial products that are then summed.
    """
    num_splits = math.ceil(
        matrix.numRowBlocks / min(_BLOCKS_PER_TASK, math.isqrt(matrix.numRowBlocks))
    )
    product = matrix.transpose()._java_matrix_wrapper.call(
        "multiply", matrix._java_matrix_wrapper._java_model, num_splits
    )
    return (
        BlockMatrix(product, matrix.colsPerBlock, matrix.colsPerBlock)
        .toLocalMatrix()
        .toArray()
    )
