"""Scalable window operations for time series of any length.

A window partitioned by series would sort an entire series in one task. These operators split each
series into time blocks and evaluate windows within each block. State from neighbouring blocks
comes from a summary with one row per block, so results match those of a plain window while
a long series is distributed across the cluster.

Each operator scans its input twice, once for the summary. Checkpoint expensive inputs first.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame

from gridseries.functions.slots import MICROSECOND, WEEK, slot_of
from gridseries.functions.sql import literal, to_aliased_columns, quote, struct_of
from gridseries.operators.columns import (
    with_derived_columns,
    select_with_exprs,
    union_by_name,
)
from gridseries.operators.grids import expand_slots
from gridseries.operators.groups import latest_per_key, partition_by_clause

BLOCK_COLUMN = "_block"
CUMULATIVE_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
PRECEDING_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


@dataclass(frozen=True)
class TimeSeriesSpec:
    """Describes how a DataFrame is partitioned and ordered into time series.

    Attributes:
        keys: The non-null columns that identify a series. Empty for a single series.
        time: A non-null ``timestamp_ntz`` column, unique within a series.
        block: The block duration: the longest time span of a series that one window partition covers.
    """

    keys: tuple[str, ...]
    time: str = "ts"
    block: timedelta = 4 * WEEK

    def in_blocks(self, df: DataFrame) -> DataFrame:
        """Add each row's time block index."""
        return with_derived_columns(
            df, {BLOCK_COLUMN: slot_of(quote(self.time), self.block)}
        )

    @property
    def block_keys(self) -> list[str]:
        """The columns that identify one block of one series."""
        return [*self.keys, BLOCK_COLUMN]

    def over_rows(self, frame: str = "", direction: str = "ASC") -> str:
        """Return an ``OVER`` clause for the rows within a block."""
        return f"OVER ({partition_by_clause(self.block_keys)} ORDER BY {quote(self.time)} {direction} {frame})"

    def over_blocks(self, frame: str = "", direction: str = "ASC") -> str:
        """Return an ``OVER`` clause for the block summaries within a series."""
        return f"OVER ({partition_by_clause(self.keys)} ORDER BY {BLOCK_COLUMN} {direction} {frame})"


def last_non_null(value: str, time: str) -> str:
    """Return a SQL aggregate expression for the latest non-null value."""
    return f"max_by({value}, if({value} IS NULL, NULL, {time}))"


def forward_fill(
    df: DataFrame, series: TimeSeriesSpec, columns: Sequence[str]
) -> DataFrame:
    """Fill nulls with the column's last non-null value, with no lookback limit. Leading nulls are preserved."""
    if not columns:
        return df
    time = quote(series.time)
    blocked_df = series.in_blocks(df)
    block_summary_df = blocked_df.groupBy(*series.block_keys).agg(
        *to_aliased_columns(
            {name: last_non_null(quote(name), time) for name in columns}
        )
    )
    carryover_df = with_derived_columns(
        block_summary_df,
        {
            name: f"last({quote(name)}, true) {series.over_blocks(PRECEDING_FRAME)}"
            for name in columns
        },
    )
    # Carryover rows have a null timestamp, so they sort first in their block and are easy to drop afterwards.
    seeded_df = union_by_name([blocked_df, carryover_df])
    filled_df = with_derived_columns(
        seeded_df,
        {
            name: f"last({quote(name)}, true) {series.over_rows(CUMULATIVE_FRAME)}"
            for name in columns
        },
    )
    return filled_df.where(f"{time} IS NOT NULL").drop(BLOCK_COLUMN)


def with_previous_row(
    df: DataFrame, series: TimeSeriesSpec, columns: Sequence[str] = ()
) -> DataFrame:
    """Add ``previous``, a struct of the preceding row's timestamp and ``columns``; null for a series' first row."""
    time = quote(series.time)
    blocked_df = series.in_blocks(df)
    packed_df = with_derived_columns(
        blocked_df, {"previous": struct_of([series.time, *columns])}
    )
    block_summary_df = packed_df.groupBy(*series.block_keys).agg(
        *to_aliased_columns({"previous": "max(previous)"})
    )
    carryover_df = with_derived_columns(
        block_summary_df, {"previous": f"lag(previous) {series.over_blocks()}"}
    )
    lagged_df = with_derived_columns(
        union_by_name([packed_df, carryover_df]),
        {"previous": f"lag(previous) {series.over_rows()}"},
    )
    return lagged_df.where(f"{time} IS NOT NULL").drop(BLOCK_COLUMN)


def with_row_number(
    df: DataFrame,
    series: TimeSeriesSpec,
    name: str,
    start: int = 0,
    ties: Sequence[str] = (),
) -> DataFrame:
    """Number each series' rows consecutively in time order from ``start``, using the ``ties`` columns as tiebreakers."""
    blocked_df = series.in_blocks(df)
    block_counts_df = blocked_df.groupBy(*series.block_keys).count()
    offsets_df = select_with_exprs(
        block_counts_df,
        series.block_keys,
        {"_offset": f"coalesce(sum(count) {series.over_blocks(PRECEDING_FRAME)}, 0)"},
    )
    order_by = ", ".join(map(quote, [series.time, *ties]))
    row_number_expr = f"_offset + row_number() OVER ({partition_by_clause(series.block_keys)} ORDER BY {order_by}) + {start - 1}"
    return select_with_exprs(
        blocked_df.join(offsets_df, series.block_keys),
        df.columns,
        {name: row_number_expr},
    )


def interpolate(df: DataFrame, series: TimeSeriesSpec, column: str) -> DataFrame:
    """Linearly interpolate nulls between the nearest non-null values, by row position rather than elapsed time.

    Leading nulls are preserved and trailing nulls are forward-filled.
    """
    value = quote(column)
    numbered_df = with_derived_columns(
        series.in_blocks(df), {"_row": f"bigint(row_number() {series.over_rows()})"}
    )
    points_df = with_derived_columns(
        numbered_df,
        {
            "_known": f"if({value} IS NULL, NULL, named_struct('at', _row, 'value', {value}))"
        },
    )

    def add_block_offset(point: str) -> str:
        return f"if({point} IS NULL, NULL, named_struct('at', {point}.at + _offset, 'value', {point}.value))"

    block_summary_df = points_df.groupBy(*series.block_keys).agg(
        *to_aliased_columns(
            {"_rows": "count(*)", "_first": "min(_known)", "_last": "max(_known)"}
        )
    )
    neighbours_df = select_with_exprs(
        with_derived_columns(
            block_summary_df,
            {
                "_offset": f"coalesce(sum(_rows) {series.over_blocks(PRECEDING_FRAME)}, 0)"
            },
        ),
        [*series.block_keys, "_offset"],
        {
            "_earlier": f"last({add_block_offset('_last')}, true) {series.over_blocks(PRECEDING_FRAME)}",
            "_later": f"last({add_block_offset('_first')}, true) {series.over_blocks(PRECEDING_FRAME, 'DESC')}",
        },
    )
    endpoints_df = with_derived_columns(
        points_df.join(neighbours_df, series.block_keys),
        {
            "_from": f"coalesce(last({add_block_offset('_known')}, true) {series.over_rows(CUMULATIVE_FRAME)}, _earlier)",
            "_to": f"coalesce(last({add_block_offset('_known')}, true) {series.over_rows(CUMULATIVE_FRAME, 'DESC')}, _later)",
        },
    )
    interpolation_expr = "_from.value + (_to.value - _from.value) * try_divide(_row + _offset - _from.at, _to.at - _from.at)"
    return select_with_exprs(
        with_derived_columns(
            endpoints_df,
            {column: f"coalesce({value}, {interpolation_expr}, _from.value)"},
        ),
        df.columns,
        {},
    )


def upsample(
    df: DataFrame,
    series: TimeSeriesSpec,
    step: timedelta,
    hold_last: timedelta | None = None,
) -> DataFrame:
    """Resample each series onto a regular grid, filling each slot with the latest row at or before it.

    The grid runs from the first timestamp, rounded down, to the last. ``hold_last`` extends it by that
    duration, with an exclusive end. Entire rows are carried forward, including their nulls.
    """
    time = quote(series.time)
    value_columns = [
        name for name in df.columns if name not in (*series.keys, series.time)
    ]
    if hold_last:
        latest_df = latest_per_key(df, series.keys, [series.time])
        df = df.unionByName(
            with_derived_columns(
                latest_df, {series.time: f"{time} + {literal(hold_last - MICROSECOND)}"}
            )
        )
    # Each row emits the grid points since the previous row, which avoids building and joining a separate grid.
    last_slot = slot_of(time, step)
    first_slot = f"coalesce({slot_of(f'previous.{time}', step)} + 1, {last_slot})"
    slots_df = expand_slots(
        with_previous_row(df, series, value_columns),
        first_slot,
        last_slot,
        step,
        "_grid",
    )
    fill_exprs = {
        name: f"if(_grid = {time}, {quote(name)}, previous.{quote(name)})"
        for name in value_columns
    }
    return select_with_exprs(slots_df, series.keys, {series.time: "_grid"} | fill_exprs)


def label_runs(
    df: DataFrame,
    series: TimeSeriesSpec,
    state_column: str,
    gap_range: tuple[timedelta, timedelta],
) -> DataFrame:
    """Add ``run_start``, the first timestamp of each row's run, and drop rows with a null state.

    A run is a sequence of consecutive rows with the same state, where the time gap between
    adjacent rows is within ``gap_range``, inclusive.
    """
    time, (min_gap, max_gap) = quote(series.time), gap_range
    continues_run = (
        f"previous.{quote(state_column)} = {quote(state_column)}"
        f" AND {time} - previous.{time} BETWEEN {literal(min_gap)} AND {literal(max_gap)}"
    )
    lagged_df = with_previous_row(df, series, [state_column]).where(
        f"{quote(state_column)} IS NOT NULL"
    )
    run_starts_df = select_with_exprs(
        lagged_df, df.columns, {"run_start": f"if({continues_run}, NULL, {time})"}
    )
    return forward_fill(run_starts_df, series, ["run_start"])
