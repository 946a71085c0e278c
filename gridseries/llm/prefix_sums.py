"""Ordered per-group prefix sums that scale to any number and size of groups."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, spark_partition_id

from gridseries.llm.tables import checkpoint_df


def group_key(column: str) -> str:
    """Return SQL for a null-safe join key that sorts like the value's string form, with null as the empty string."""
    return f"coalesce('=' || string({column}), '')"


def with_prefix_sums(
    df: DataFrame, group_col: str, order_by: Sequence[str], value_expr: str
) -> DataFrame:
    """Add ``before``, the exclusive prefix sum of ``value_expr`` within each group, and ``total``, the group sum.

    Rows are range-partitioned, so a large group spans many partitions. Each is summed independently and offset by
    the preceding subtotals. ``value_expr`` should be an integer or decimal so that sums do not depend on
    partition boundaries. ``group_col`` must not be null, and ``df`` should be cheap to read twice.
    """
    # Break ties by input partition id so that duplicate rows can span range partitions.
    partitioned_df = df.withColumn("_range", spark_partition_id()).repartitionByRange(
        group_col, *order_by, "_range"
    )
    ranged_df = checkpoint_df(partitioned_df.withColumn("_range", spark_partition_id()))
    value = expr(value_expr)
    group_window = Window.partitionBy(group_col)
    subtotals_df = ranged_df.groupBy(group_col, "_range").agg(
        F.sum(value).alias("subtotal")
    )
    offsets_df = subtotals_df.select(
        group_col,
        "_range",
        (
            F.sum("subtotal").over(group_window.orderBy("_range")) - col("subtotal")
        ).alias("_shift"),
        F.sum("subtotal").over(group_window).alias("total"),
    )
    running_window = (
        Window.partitionBy(group_col, "_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    prefix_sum = col("_shift") + F.sum(value).over(running_window) - value
    return ranged_df.join(offsets_df, [group_col, "_range"]).select(
        *df.columns, prefix_sum.alias("before"), "total"
    )
