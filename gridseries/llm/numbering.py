"""Row numbering for a small number of potentially very large groups."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, ceil, col, count, pmod, sqrt, xxhash64


def with_group_index(
    df: DataFrame, group_column: str, key_columns: Sequence[str], output_column: str
) -> DataFrame:
    """Add a contiguous, zero-based row index within each group.

    A group of n rows is hashed into about sqrt(n) buckets, which are numbered independently and then offset, so
    each window partition holds about sqrt(n) rows. The index depends only on ``key_columns``, not on
    partitioning. The number of groups must be bounded by configuration because their sizes are broadcast.
    ``df`` should be cheap to read because its group and key columns are scanned three times.
    """
    bucket_counts = df.groupBy(group_column).agg(ceil(sqrt(count("*"))).alias("lanes"))
    bucketed = df.join(broadcast(bucket_counts), group_column).withColumn(
        "lane", pmod(xxhash64(*key_columns), "lanes")
    )
    running_total = F.sum("count").over(
        Window.partitionBy(group_column).orderBy("lane")
    )
    offsets = (
        bucketed.groupBy(group_column, "lane")
        .count()
        .select(group_column, "lane", (running_total - col("count")).alias("shift"))
    )
    row_number = F.row_number().over(
        Window.partitionBy(group_column, "lane").orderBy(*key_columns)
    )
    return bucketed.join(offsets, [group_column, "lane"]).select(
        *df.columns, (col("shift") + row_number - 1).alias(output_column)
    )
