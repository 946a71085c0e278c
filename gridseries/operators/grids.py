"""Build regular time grids and aggregate rows into time buckets."""

from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from gridseries.functions.slots import bucket_start, slot_of, slot_start
from gridseries.functions.sql import literal, to_aliased_columns, quote
from gridseries.operators.columns import with_derived_columns, select_with_exprs

SLOTS_PER_CHUNK = 4096


def time_spine(
    spark: SparkSession,
    start: datetime,
    end: datetime,
    step: timedelta,
    name: str = "ts",
) -> DataFrame:
    """Return one row per ``step`` from ``start`` to ``end``, inclusive."""
    steps_df = spark.range(max((end - start) // step + 1, 0))
    return select_with_exprs(
        steps_df, (), {name: f"{literal(start)} + id * {literal(step)}"}
    )


def expand_slots(
    df: DataFrame, first_slot: str, last_slot: str, step: timedelta, name: str = "ts"
) -> DataFrame:
    """Explode each row into the slots ``first_slot`` through ``last_slot``, adding each slot's start time.

    Null or reversed bounds produce no rows. Long ranges are generated in chunks, so an
    outlier date cannot create one huge array.
    """
    chunk_size = SLOTS_PER_CHUNK
    bounded_df = with_derived_columns(df, {"_first": first_slot, "_last": last_slot})
    chunks_df = with_derived_columns(
        bounded_df,
        {
            "_piece": f"explode(if(_first <= _last, sequence(_first, _last, {chunk_size}), NULL))"
        },
    )
    slots_df = with_derived_columns(
        chunks_df,
        {
            "_slot": f"explode(sequence(_piece, least(_piece + {chunk_size - 1}, _last)))"
        },
    )
    return select_with_exprs(slots_df, df.columns, {name: slot_start("_slot", step)})


def aggregate_buckets(
    df: DataFrame,
    keys: Sequence[str],
    time_column: str,
    step: timedelta,
    aggregates: Mapping[str, str],
    offset: timedelta = timedelta(),
) -> DataFrame:
    """Aggregate by key and time bucket ``[ts, ts + step)``. Empty buckets are omitted."""
    return (
        with_derived_columns(df, {"ts": bucket_start(quote(time_column), step, offset)})
        .groupBy(*keys, "ts")
        .agg(*to_aliased_columns(aggregates))
    )


def fill_grid(df: DataFrame, keys: Sequence[str], step: timedelta) -> DataFrame:
    """Add a row of nulls for each bucket missing between a key's first and last ``ts``."""
    bounds_df = df.groupBy(*keys).agg(
        *to_aliased_columns({"_from": "min(ts)", "_to": "max(ts)"})
    )
    grid_df = expand_slots(
        bounds_df, slot_of("_from", step), slot_of("_to", step), step
    )
    return grid_df.select(*keys, "ts").join(df, [*keys, "ts"], "left")
