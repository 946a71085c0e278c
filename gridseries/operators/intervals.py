"""Interval aggregations that avoid pairwise comparison of intervals with timestamps or other intervals."""

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridseries.functions.slots import (
    DAY,
    MICROSECOND,
    slot_of,
    slot_start,
    steps_between,
)
from gridseries.functions.sql import to_aliased_columns, quote, struct_of
from gridseries.operators.columns import with_derived_columns, select_with_exprs
from gridseries.operators.grids import expand_slots
from gridseries.operators.groups import partition_by_clause, repartition_by_keys
from gridseries.operators.series import (
    PRECEDING_FRAME,
    CUMULATIVE_FRAME,
    TimeSeriesSpec,
)

SLOTS_PER_SWEEP = 2048
TOTAL_DECIMALS = 9
# Below this threshold, the floating-point error from adding and subtracting a value is removed by rounding.
LARGE_VALUE = 100_000


def active_segments(
    intervals_df: DataFrame,
    keys: Sequence[str],
    slot_bounds: tuple[str, str],
    measures: Mapping[str, str],
    sweep_slots: int = SLOTS_PER_SWEEP,
) -> DataFrame:
    """Split each key's timeline into disjoint segments with a constant set of active intervals.

    ``slot_bounds`` gives each interval's first and last slot; intervals with null or reversed bounds are ignored.
    The result has the keys, ``first_slot``, ``last_slot`` and the sum of each measure over the
    active intervals, treating nulls as 0. Segments with no active interval are omitted.

    A sweep-line algorithm adds an interval's measures at its start and subtracts them after its end, so
    cost scales with the number of intervals rather than their length or overlap. The running sum
    restarts every ``sweep_slots`` slots, which distributes a hot key across many tasks.

    A very large value would cause precision loss for the rest of a sweep. Intervals with such values
    are excluded from the running sum and added only to the segments they cover.
    """
    measure_exprs = {name: f"coalesce({expr}, 0)" for name, expr in measures.items()}
    bounded_df = select_with_exprs(
        intervals_df,
        keys,
        {"_first": slot_bounds[0], "_last": slot_bounds[1]} | measure_exprs,
    )
    sweep_ids = f"if(_first <= _last, sequence(_first div {sweep_slots}, _last div {sweep_slots}), NULL)"
    events_df = with_derived_columns(
        bounded_df, {"_sweep": f"explode({sweep_ids})"}
    ).selectExpr(
        "*",
        f"stack(2, greatest(_first, _sweep * {sweep_slots}), 1,"
        f" least(_last + 1, (_sweep + 1) * {sweep_slots}), -1) AS (first_slot, _sign)",
    )
    is_large = (
        " OR ".join(f"abs({quote(name)}) >= {LARGE_VALUE}" for name in measures)
        or "false"
    )
    flagged_df = with_derived_columns(
        events_df,
        {"_large_until": f"if({is_large}, if(_sign > 0, _last, first_slot - 1), NULL)"},
    )
    deltas_df = flagged_df.groupBy(*keys, "_sweep", "first_slot", "_large_until").agg(
        *to_aliased_columns(
            {"_active": "sum(_sign)"}
            | {name: f"sum(_sign * {quote(name)})" for name in measures}
        )
    )
    window_spec = f"{partition_by_clause([*keys, '_sweep'])} ORDER BY first_slot"
    cumulative_window = f"OVER ({window_spec} {CUMULATIVE_FRAME})"
    large_start_expr = f"if(_large_until >= first_slot, {struct_of(['_large_until', *measures])}, NULL)"
    window_exprs = {
        "last_slot": f"lead(first_slot) OVER ({window_spec}) - 1",
        "_active": f"sum(_active) {cumulative_window}",
        "_large": f"collect_list({large_start_expr}) {cumulative_window}",
    } | {
        name: f"sum(if(_large_until IS NULL, {quote(name)}, 0)) {cumulative_window}"
        for name in measures
    }
    segments_df = select_with_exprs(
        repartition_by_keys(deltas_df, [*keys, "_sweep"]),
        [*keys, "first_slot"],
        window_exprs,
    )
    totals = {
        name: f"""aggregate(_large, round({quote(name)}, {TOTAL_DECIMALS}),
            (total, large) -> total + if(large._large_until >= first_slot, large.{quote(name)}, 0))"""
        for name in measures
    }
    return select_with_exprs(
        segments_df.where("_active > 0 AND first_slot <= last_slot"),
        [*keys, "first_slot", "last_slot"],
        totals,
    )


def active_totals(
    intervals_df: DataFrame,
    keys: Sequence[str],
    slot_bounds: tuple[str, str],
    step: timedelta,
    measures: Mapping[str, str],
) -> DataFrame:
    """Expand the totals from :func:`active_segments` to one row per key and covered grid timestamp ``ts``."""
    segments_df = active_segments(intervals_df, keys, slot_bounds, measures)
    return expand_slots(segments_df, "first_slot", "last_slot", step).select(
        *keys, "ts", *measures
    )


def totals_at_steps(
    intervals_df: DataFrame,
    keys: Sequence[str],
    bounds: tuple[str, str],
    step: timedelta,
    measures: Mapping[str, str],
) -> DataFrame:
    """Sum the measures at every ``step`` from each interval's start to its end, inclusive.

    Timestamps keep their interval's offset from the regular grid, so intervals with different
    offsets are never summed together.
    """
    start, end = bounds
    first_slot = slot_of(start, step)
    phased_df = with_derived_columns(
        intervals_df, {"_phase": f"{start} - {slot_start(first_slot, step)}"}
    )
    last_slot = (
        f"if({start} <= {end}, {first_slot} + {steps_between(start, end, step)}, NULL)"
    )
    totals_df = active_totals(
        phased_df, [*keys, "_phase"], (first_slot, last_slot), step, measures
    )
    return with_derived_columns(totals_df, {"ts": "ts + _phase"}).drop("_phase")


def join_active_totals(
    df: DataFrame,
    time_expr: str,
    intervals_df: DataFrame,
    keys: Sequence[str],
    bounds: tuple[str, str],
    measures: Mapping[str, str],
    *,
    include_end: bool,
) -> DataFrame:
    """Join each row to the totals of its key's intervals that are active at ``time_expr``.

    Totals are null if no interval is active. Each row is compared only with the disjoint segments
    of the same day, so overlapping intervals neither duplicate rows nor slow the join.

    A sort-merge join is forced. Otherwise, Spark would estimate the size of the segments from the
    compressed interval files and broadcast millions of rows.
    """
    ticks_per_day = DAY // MICROSECOND
    first_tick, last_tick = (slot_of(bound, MICROSECOND) for bound in bounds)
    tick_bounds = (first_tick, last_tick if include_end else f"{last_tick} - 1")
    segments_df = active_segments(
        intervals_df, keys, tick_bounds, measures, ticks_per_day
    )
    points_df = with_derived_columns(df, {"_tick": slot_of(time_expr, MICROSECOND)})
    join_conditions = [
        *(f"point.{quote(key)} = segment.{quote(key)}" for key in keys),
        f"_tick div {ticks_per_day} = first_slot div {ticks_per_day}",
        "_tick >= first_slot AND _tick <= last_slot",
    ]
    joined_df = points_df.alias("point").join(
        segments_df.alias("segment").hint("merge"),
        F.expr(" AND ".join(join_conditions)),
        "left",
    )
    return joined_df.select("point.*", *measures).drop("_tick")


def label_periods(
    intervals_df: DataFrame, series: TimeSeriesSpec, end: str
) -> DataFrame:
    """Assign the same ``period_start`` to closed intervals that overlap or touch, directly or transitively.

    ``series.time`` is the interval start and need not be unique; ``end`` must not precede it.
    Intervals are first grouped into islands within each time block. An island that overlaps or
    touches an interval from an earlier block then inherits that interval's period start.
    """
    start = quote(series.time)
    max_end_df = with_derived_columns(
        series.in_blocks(intervals_df),
        {"_reach": f"max({end}) {series.over_rows(PRECEDING_FRAME)}"},
    )
    islands_df = with_derived_columns(
        max_end_df,
        {"_chain": f"max(if(_reach >= {start}, NULL, {start})) {series.over_rows()}"},
    )
    block_summary_df = islands_df.groupBy(*series.block_keys).agg(
        *to_aliased_columns({"_end": f"max({end})", "_last_chain": "max(_chain)"})
    )
    carryover_df = select_with_exprs(
        with_derived_columns(
            block_summary_df,
            {"_earlier_reach": f"max(_end) {series.over_blocks(PRECEDING_FRAME)}"},
        ),
        [*series.block_keys, "_earlier_reach"],
        {
            "_open": f"max(if(_earlier_reach >= _last_chain, NULL, _last_chain)) {series.over_blocks(PRECEDING_FRAME)}"
        },
    )
    period_start = "if(_earlier_reach >= _chain, _open, _chain)"
    return select_with_exprs(
        islands_df.join(carryover_df, series.block_keys),
        intervals_df.columns,
        {"period_start": period_start},
    )
