"""Skew-resistant per-key operations that avoid shuffling all of a key's rows to one task."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame

from gridseries.functions.sql import is_one_of, to_aliased_columns, quote, struct_of
from gridseries.operators.columns import with_derived_columns, select_with_exprs
from gridseries.sources.scratch import checkpoint

MAX_BROADCAST_ROWS = 200_000
JOIN_SALT_BUCKETS = 32
MAX_LISTED_KEYS = 1_000


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the entire row with the greatest ``order_by`` values.

    Uses an aggregation, so duplicates are combined map-side before the shuffle.
    """
    value_columns = [column for column in df.columns if column not in keys]
    latest_df = df.groupBy(*keys).agg(
        *to_aliased_columns(
            {"_row": f"max_by({struct_of(value_columns)}, {struct_of(order_by)})"}
        )
    )
    if not keys:
        latest_df = latest_df.where("_row IS NOT NULL")
    return select_with_exprs(
        latest_df, keys, {column: f"_row.{quote(column)}" for column in value_columns}
    )


def last_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: str, n: int
) -> DataFrame:
    """Keep the last ``n`` rows per key. Spark also applies the limit before the shuffle."""
    ranked_df = with_derived_columns(
        df,
        {
            "_from_end": f"row_number() OVER ({partition_by_clause(keys)} ORDER BY {quote(order_by)} DESC)"
        },
    )
    return ranked_df.where(f"_from_end <= {n}").drop("_from_end")


def join_summary(
    df: DataFrame,
    summary_df: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    how: str = "inner",
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Join ``df`` to a much smaller per-key summary, avoiding skew from hot keys.

    The summary is counted and broadcast if it has at most ``max_broadcast_rows`` rows. Otherwise,
    the join is salted with a hash of ``spread_by`` and the summary is replicated to every salt bucket.
    """
    summary_df = checkpoint(summary_df)
    can_broadcast = summary_df.count() <= max_broadcast_rows
    if can_broadcast and keys:
        return df.join(summary_df.hint("broadcast"), list(keys), how)
    salted_df = with_derived_columns(
        df, {"_lane": f"pmod(hash({spread_by}), {JOIN_SALT_BUCKETS})"}
    )
    replicated_df = with_derived_columns(
        summary_df, {"_lane": f"explode(sequence(0, {JOIN_SALT_BUCKETS - 1}))"}
    )
    return salted_df.join(
        replicated_df.hint("broadcast" if can_broadcast else "merge"),
        [*keys, "_lane"],
        how,
    ).drop("_lane")


def make_key_filter(
    keys_df: DataFrame, key: str, spread_by: str
) -> Callable[[DataFrame], DataFrame]:
    """Return a transform that keeps rows whose key is in ``keys_df``. Small key sets allow predicate pushdown."""
    distinct_keys_df = keys_df.select(key).distinct()
    key_values = [row[0] for row in distinct_keys_df.take(MAX_LISTED_KEYS + 1)]
    if len(key_values) <= MAX_LISTED_KEYS:
        return lambda df: df.where(is_one_of(quote(key), key_values))
    return lambda df: join_summary(df, distinct_keys_df, [key], spread_by, "left_semi")


def with_group_stats(
    df: DataFrame,
    keys: Sequence[str],
    stats: Mapping[str, str],
    spread_by: str,
    source_df: DataFrame | None = None,
) -> DataFrame:
    """Add per-key aggregates to every row. They are computed from ``source_df`` if given, or by a second scan of ``df``."""
    return join_summary(
        df,
        (source_df or df).groupBy(*keys).agg(*to_aliased_columns(stats)),
        keys,
        spread_by,
    )


def spread(df: DataFrame) -> DataFrame:
    """Ensure at least one partition per core. Use on scans with few splits before expensive per-row work."""
    parallelism = get_parallelism(df)
    return (
        df if df.rdd.getNumPartitions() >= parallelism else df.repartition(parallelism)
    )


def repartition_by_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by ``keys`` into at least one partition per core.

    Adaptive query execution coalesces partitions by byte size, which leaves cores idle when
    each row is expensive to process or expands into many rows.
    """
    shuffle_partitions = int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions", None) or 0
    )
    return df.repartition(
        max(shuffle_partitions, get_parallelism(df)), *map(quote, keys)
    )


def get_parallelism(df: DataFrame) -> int:
    """Return the cluster's default parallelism."""
    return df.sparkSession.sparkContext.defaultParallelism


def partition_by_clause(keys: Sequence[str]) -> str:
    """Return a window's ``PARTITION BY`` clause, or an empty string if there are no keys."""
    return f"PARTITION BY {', '.join(map(quote, keys))}" if keys else ""
