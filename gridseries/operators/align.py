"""Joins and pivots that align multiple time series in one wide table."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from gridseries.functions.sql import literal, to_aliased_columns, quote
from gridseries.operators.columns import fill_nulls, select_with_exprs, require_columns


@dataclass(frozen=True)
class SideTable:
    """A table to join to a base table, with at most one row per key and timestamp.

    Attributes:
        name: The table name used in error messages.
        rows: The DataFrame to join.
        time: Its time column, whose name may differ from the base table's.
        zero_filled: The columns whose nulls are filled with 0 after the join.
    """

    name: str
    rows: DataFrame
    time: str = "ts"
    zero_filled: Sequence[str] = ()


def align_on_time(
    base_df: DataFrame,
    sides: Sequence[SideTable],
    keys: Sequence[str],
    time_col: str = "ts",
) -> DataFrame:
    """Left join each side table to the base table on the key and time columns.

    All joins use the same join keys, so the base is shuffled at most once. Sort-merge joins are used because side
    tables grow with the base, and their repeated values compress so well that disk size understates broadcast size.
    """
    joined_df = require_columns(base_df, [*keys, time_col], "the base table")
    for side in sides:
        side_df = require_columns(side.rows, [*keys, side.time], side.name)
        joined_df = joined_df.join(
            side_df.withColumnRenamed(side.time, time_col).hint("merge"),
            [*keys, time_col],
            "left",
        )
    reordered_df = select_with_exprs(
        joined_df, dict.fromkeys([*base_df.columns, *joined_df.columns]), {}
    )
    return fill_nulls(
        reordered_df, [column for side in sides for column in side.zero_filled]
    )


def pivot_sum(
    df: DataFrame,
    keys: Sequence[str],
    pivot_col: str,
    specs: Mapping[str, tuple[str, str]],
    anchor: str | None = None,
) -> DataFrame:
    """Pivot a long table to one row per key, filling missing or null sums with 0.

    ``specs`` maps each output column to its ``pivot_col`` value and the measure column to sum.
    If ``anchor`` is set, only keys that have a row with that pivot value are kept.
    """
    agg_exprs = {
        name: f"coalesce(sum(if({quote(pivot_col)} = {literal(value)}, {quote(measure)}, NULL)), 0)"
        for name, (value, measure) in specs.items()
    }
    if anchor is None:
        return df.groupBy(*keys).agg(*to_aliased_columns(agg_exprs))
    wide_df = df.groupBy(*keys).agg(
        *to_aliased_columns(
            agg_exprs | {"_anchored": f"any({quote(pivot_col)} = {literal(anchor)})"}
        )
    )
    return wide_df.where("_anchored").drop("_anchored")
