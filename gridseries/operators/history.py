"""Lag, difference and rolling features for half-hourly time series.

Inputs are packed into one array and features are returned in another, ``history``, so the number of
windows does not grow with the number of inputs. Expressions are unrolled per element because Spark
generates code for those, whereas lambdas in higher-order array functions are interpreted.
"""

import math
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame

from gridseries.functions.slots import HALF_HOUR, slot_of
from gridseries.functions.sql import array_of, to_aliased_columns, quote, struct_of
from gridseries.operators.columns import (
    with_derived_columns,
    select_with_exprs,
    union_by_name,
)
from gridseries.operators.groups import (
    partition_by_clause,
    repartition_by_keys,
    last_n_per_key,
)
from gridseries.operators.series import BLOCK_COLUMN, TimeSeriesSpec

# Lags and trailing windows in half-hours, keyed by feature suffix.
LAGS = {"30m": 1, "1h": 2}
ROLLING_WINDOWS = {
    "24h": (48, ("avg", "max", "min", "sum")),
    "12h": (24, ("avg", "sum")),
    "4h": (8, ("avg", "sum")),
}
MAX_WINDOW_ROWS = max(length for length, _ in ROLLING_WINDOWS.values())
WARM_UP_ROWS = MAX_WINDOW_ROWS - 1

_SUBWINDOW_ROWS = math.gcd(*(length for length, _ in ROLLING_WINDOWS.values()))
_COMBINERS = {"sum": "({} + {})", "max": "greatest({}, {})", "min": "least({}, {})"}


def history_feature_names(inputs: Sequence[str]) -> list[str]:
    """Return the element names of ``history``: twelve features per input, sorted by suffix."""
    return [
        f"{name}_{suffix}" for name in inputs for suffix in sorted(_feature_exprs())
    ]


def history_columns(inputs: Sequence[str]) -> dict[str, str]:
    """Return expressions that unpack ``history`` into each input's lag, rolling and difference columns."""
    index_by_name = {
        name: index for index, name in enumerate(history_feature_names(inputs))
    }
    columns = [f"{name}_{suffix}" for name in inputs for suffix in _feature_exprs()]
    return {column: f"history[{index_by_name[column]}]" for column in columns}


def history_formulas(name: str) -> dict[str, str]:
    """Return SQL templates for an input's means and differences, with placeholders for the input, its sums and its lags."""
    means = {
        f"{name}_avg_{suffix}": f"{{{name}_sum_{suffix}}} / {length}"
        for suffix, (length, _) in ROLLING_WINDOWS.items()
    }
    return means | {
        f"{name}_diff{lag}": f"{{{name}}} - {{{name}_lag_{suffix}}}"
        for suffix, lag in LAGS.items()
    }


def with_row_history(
    df: DataFrame,
    series: TimeSeriesSpec,
    inputs: Sequence[str],
    warm_up: Sequence[DataFrame] = (),
) -> DataFrame:
    """Add ``history`` features for the input expressions using row-based windows, which can span time gaps.

    Windows include the current row and yield null until filled with non-null values. ``frame_rows``
    is the row count of the longest window. The ``warm_up`` DataFrames, oldest first, are ordered before
    ``df`` regardless of their timestamps; they provide lookback rows but are not returned.
    """
    packed_inputs = {"_row0": array_of(inputs)}
    id_columns = [*series.keys, series.time]
    blocked_df = series.in_blocks(df)
    warm_up_blocks = [
        select_with_exprs(
            warm_up_df, id_columns, packed_inputs | {BLOCK_COLUMN: str(block)}
        )
        for block, warm_up_df in enumerate(warm_up, -len(warm_up))
    ]
    lookback_df = _build_lookback_rows(
        union_by_name(
            [
                *warm_up_blocks,
                select_with_exprs(
                    blocked_df, [*id_columns, BLOCK_COLUMN], packed_inputs
                ),
            ]
        ),
        series,
    )
    window_spec = f"{partition_by_clause(series.block_keys)} ORDER BY {quote(series.time)}, _place"
    combined_df = repartition_by_keys(
        union_by_name([blocked_df, lookback_df]), series.block_keys
    )
    # Original rows still carry their source columns, so pack their inputs after the shuffle to avoid shuffling them twice.
    combined_df = with_derived_columns(
        combined_df, {"_row0": f"coalesce(_row0, {packed_inputs['_row0']})"}
    )
    features_df = _with_window_features(
        combined_df, df.columns, len(inputs), window_spec, "ROWS"
    )
    return features_df.where(f"{quote(series.time)} IS NOT NULL")


def with_clock_history(
    df: DataFrame, series: TimeSeriesSpec, inputs: Sequence[str]
) -> DataFrame:
    """Add ``history`` features using time-based windows. A lag or window that covers a missing slot is null.

    Rows must be aligned to the half-hour grid. See :func:`with_row_history` for ``frame_rows``.
    """
    slots_per_block = max(series.block // HALF_HOUR, 1)
    slotted_df = with_derived_columns(
        df, {"_row0": array_of(inputs), "_slot": slot_of(quote(series.time), HALF_HOUR)}
    )
    target_blocks = f"sequence(_slot div {slots_per_block}, (_slot + {WARM_UP_ROWS}) div {slots_per_block})"
    replicated_df = repartition_by_keys(
        with_derived_columns(slotted_df, {BLOCK_COLUMN: f"explode({target_blocks})"}),
        series.block_keys,
    )
    window_spec = f"{partition_by_clause(series.block_keys)} ORDER BY _slot"
    features_df = _with_window_features(
        replicated_df,
        [*df.columns, BLOCK_COLUMN, "_slot"],
        len(inputs),
        window_spec,
        "RANGE",
    )
    return features_df.where(f"{BLOCK_COLUMN} = _slot div {slots_per_block}").drop(
        BLOCK_COLUMN, "_slot"
    )


def _build_lookback_rows(blocked_df: DataFrame, series: TimeSeriesSpec) -> DataFrame:
    """Return copies of the rows immediately preceding each block, without timestamps and indexed by ``_place``.

    Blocks are never empty, so looking back N blocks is always enough to find the previous N rows.
    """
    tails_df = last_n_per_key(blocked_df, series.block_keys, series.time, WARM_UP_ROWS)
    block_summary_df = tails_df.groupBy(*series.block_keys).agg(
        *to_aliased_columns(
            {
                "_tail": f"sort_array(collect_list({struct_of([series.time, '_row0'])}))._row0"
            }
        )
    )
    lookback_window = series.over_blocks(
        f"ROWS BETWEEN {WARM_UP_ROWS} PRECEDING AND 1 PRECEDING"
    )
    preceding_df = select_with_exprs(
        block_summary_df,
        series.block_keys,
        {"_rows": f"flatten(collect_list(_tail) {lookback_window})"},
    )
    lookback_expr = (
        f"slice(_rows, greatest(size(_rows) - {WARM_UP_ROWS}, 0) + 1, {WARM_UP_ROWS})"
    )
    return preceding_df.selectExpr(
        *map(quote, series.block_keys),
        f"posexplode({lookback_expr}) AS (_place, _row0)",
    )


def _with_window_features(
    df: DataFrame,
    keep_columns: Sequence[str],
    num_inputs: int,
    window_spec: str,
    frame_type: str,
) -> DataFrame:
    """Compute features for ``num_inputs`` inputs over ``window_spec``. ``frame_type`` is ROWS or RANGE.

    Spark re-aggregates a sliding frame for every row. It is much cheaper to pre-aggregate each
    row's trailing four hours once and combine six of these subwindows into a day.
    """

    def over_clause(start_offset: int, end_offset: int = 0) -> str:
        return f"OVER ({window_spec} {frame_type} BETWEEN {start_offset} PRECEDING AND {end_offset} PRECEDING)"

    lagged_df = with_derived_columns(
        df,
        {
            f"_row{lag}": f"lag(_row0, {lag}) OVER ({window_spec})"
            for lag in range(1, _SUBWINDOW_ROWS)
        }
        | {
            f"_lag{lag}": f"first(_row0) {over_clause(lag, lag)}"
            for lag in LAGS.values()
        }
        | {
            f"_count{length}": f"count(*) {over_clause(length - 1)}"
            for length, _ in ROLLING_WINDOWS.values()
        },
    )
    subwindow_values = [
        [f"_row{lag}[{input_index}]" for lag in range(_SUBWINDOW_ROWS)]
        for input_index in range(num_inputs)
    ]
    subwindow_expr = _large_array_expr(
        _combine_pairwise(statistic, values)
        for values in subwindow_values
        for statistic in _COMBINERS
    )
    subwindows_df = with_derived_columns(
        with_derived_columns(lagged_df, {"_span0": subwindow_expr}),
        {
            f"_span{lag}": f"lag(_span0, {lag}) OVER ({window_spec})"
            for lag in range(_SUBWINDOW_ROWS, MAX_WINDOW_ROWS, _SUBWINDOW_ROWS)
        },
    )
    features = (
        f"double({expr})"
        for input_index in range(num_inputs)
        for _, expr in sorted(_feature_exprs(input_index).items())
    )
    history_expr = f"cast({_large_array_expr(features)} AS array<double>)"
    return select_with_exprs(
        subwindows_df,
        keep_columns,
        {"frame_rows": f"int(_count{MAX_WINDOW_ROWS})", "history": history_expr},
    )


def _large_array_expr(exprs: Iterable[str]) -> str:
    """Build an array expression that is too large for a single JVM method. Requires a ``_row0`` column.

    Whole-stage codegen emits one method. Appending an empty array built with a lambda makes Spark emit many small ones.
    """
    return f"concat({array_of(exprs)}, filter(slice(_row0, 1, 0), never -> false))"


def _rolling_aggregate_expr(input_index: int, statistic: str, length: int) -> str:
    """Return SQL for an input's rolling sum, min or max from its subwindows; null if the window is incomplete."""
    stat_index = input_index * len(_COMBINERS) + list(_COMBINERS).index(statistic)
    subwindows = [
        f"_span{lag}[{stat_index}]" for lag in range(0, length, _SUBWINDOW_ROWS)
    ]
    return f"if(_count{length} = {length}, {_combine_pairwise(statistic, subwindows)}, NULL)"


def _feature_exprs(input_index: int = 0) -> dict[str, str]:
    """Return the feature expressions for the input at ``input_index``, keyed by suffix."""
    features = {
        f"lag_{suffix}": f"_lag{lag}[{input_index}]" for suffix, lag in LAGS.items()
    }
    for suffix, (length, statistics) in ROLLING_WINDOWS.items():
        sum_expr = _rolling_aggregate_expr(input_index, "sum", length)
        rolling_exprs = {"sum": sum_expr, "avg": f"{sum_expr} / {length}"}
        # Nulls propagate through the sum, but greatest() and least() skip them, so check explicitly.
        for extremum in ("max", "min"):
            rolling_exprs[extremum] = (
                f"if({sum_expr} IS NULL, NULL, {_rolling_aggregate_expr(input_index, extremum, length)})"
            )
        features |= {
            f"{statistic}_{suffix}": rolling_exprs[statistic]
            for statistic in statistics
        }
    return features | {
        f"diff{lag}": f"_row0[{input_index}] - _lag{lag}[{input_index}]"
        for lag in LAGS.values()
    }


def _combine_pairwise(statistic: str, exprs: Sequence[str]) -> str:
    """Combine expressions pairwise to keep the expression tree shallow."""
    if len(exprs) == 1:
        return exprs[0]
    halves = (
        _combine_pairwise(statistic, half)
        for half in (exprs[: len(exprs) // 2], exprs[len(exprs) // 2 :])
    )
    return _COMBINERS[statistic].format(*halves)
