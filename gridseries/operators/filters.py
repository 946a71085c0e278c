"""Row filters and dataset splits. Range bounds are inclusive."""

from collections.abc import Iterable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from gridseries.functions.sql import is_between, literal, quote
from gridseries.functions.statistics import has_multiple_values
from gridseries.operators.columns import with_derived_columns
from gridseries.operators.groups import with_group_stats


def filter_equal(df: DataFrame, column: str, value: object) -> DataFrame:
    """Keep rows where ``column`` equals ``value``."""
    return df.where(f"{quote(column)} = {literal(value)}")


def split_by_key(
    df: DataFrame, column: str, values: Iterable[str]
) -> dict[str, DataFrame]:
    """Return a lazily filtered DataFrame for each of the given values of ``column``."""
    return {value: filter_equal(df, column, value) for value in values}


def filter_between(df: DataFrame, column: str, low: object, high: object) -> DataFrame:
    """Keep rows within a numeric or time range."""
    return df.where(is_between(quote(column), low, high))


def exclude_between(df: DataFrame, column: str, low: object, high: object) -> DataFrame:
    """Keep rows outside a numeric or time range. Rows where ``column`` is null are dropped."""
    return df.where(f"NOT {is_between(quote(column), low, high)}")


def drop_null_rows(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a null in any of ``columns`` (all columns by default)."""
    return df.where(
        " AND ".join(f"{quote(column)} IS NOT NULL" for column in columns or df.columns)
    )


def split_by_time(
    df: DataFrame, time_column: str, train_end: datetime, test_end: datetime
) -> DataFrame:
    """Add a ``dataset`` label: 'train' through ``train_end``, then 'test'. Drop rows after ``test_end``."""
    dataset_expr = f"if({quote(time_column)} <= {literal(train_end)}, 'train', 'test')"
    return with_derived_columns(
        df.where(f"{quote(time_column)} <= {literal(test_end)}"),
        {"dataset": dataset_expr},
    )


def filter_within_sigma(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    sigmas: float,
    spread_by: str,
    stats_source_df: DataFrame | None = None,
) -> DataFrame:
    """Keep rows within ``sigmas`` sample standard deviations of their group's mean.

    The statistics are computed once, before filtering, and returned as ``group_mean`` and ``group_std``.
    A group with one value has no standard deviation and is dropped; a group of several equal values is kept.
    ``stats_source_df`` is an optional cheaper source of the same keys and values, so ``df`` is scanned only once.
    """
    value = quote(column)
    stats = {
        # Floating-point rounding can make the mean of identical values differ from them, so use min instead.
        "group_mean": f"if({has_multiple_values(value)}, avg({value}), min({value}))",
        "group_std": f"stddev_samp({value})",
    }
    with_stats = with_group_stats(df, keys, stats, spread_by, stats_source_df)
    return with_stats.where(
        f"abs({value} - group_mean) <= {literal(float(sigmas))} * group_std"
    )
