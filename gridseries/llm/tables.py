"""Helpers to read, checkpoint and reshape the DataFrames used by the corpus operators."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from gridseries.functions.sql import quote, struct_of
from gridseries.operators.columns import require_columns
from gridseries.sources.scratch import materialize

_SHUFFLE_CLEANUP_CONFIG_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from ``data_dir``."""
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def checkpoint_df(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared checkpoint directory and clean up its upstream shuffle files.

    The checkpoint survives executor loss. It also gets its own exchange in a downstream join, which
    adaptive query execution (AQE) requires to split a skewed key on the other side.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONFIG_KEY)
    conf.set(_SHUFFLE_CLEANUP_CONFIG_KEY, "true")
    try:
        return materialize(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONFIG_KEY, previous_value)


def repartition_by_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys`` across all shuffle partitions, so that AQE does not coalesce small but expensive ones."""
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, dropping rows with a null ID and replacing null text with an empty string."""
    require_columns(docs, ("doc_id", "text"), "documents")
    return docs.where("doc_id IS NOT NULL").selectExpr(
        "bigint(doc_id) AS doc_id", "coalesce(text, '') AS text"
    )


def pack_columns(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``text`` and a ``carried`` struct holding every column except ``text``.

    The struct prevents name collisions between input columns and intermediate columns.
    """
    require_columns(docs, ("doc_id", "text"), "documents")
    payload_expr = struct_of(name for name in docs.columns if name != "text")
    return docs.selectExpr("doc_id", "text", f"{payload_expr} AS carried")


def unpack_columns(
    packed_df: DataFrame, columns: Sequence[str], added_columns: Sequence[str]
) -> DataFrame:
    """Reverse :func:`pack_columns` and append ``added_columns``, replacing any columns with the same name."""
    retained_columns = [name for name in columns if name.lower() not in added_columns]
    return packed_df.selectExpr(
        *(
            name if name == "text" else f"carried.{quote(name)}"
            for name in retained_columns
        ),
        *added_columns,
    )


def is_finite_vector(column: str) -> str:
    """Build a SQL predicate that is true for a non-null array with no null, NaN or infinite elements."""
    return f"coalesce(forall({column}, x -> abs(x) < double('Infinity')), false)"


def let(name: str, value: str, body: str) -> str:
    """Build SQL for ``body`` with ``name`` bound to ``value``, so that lambdas in ``body`` do not recompute the value."""
    return f"transform(array({value}), {name} -> {body})[0]"
