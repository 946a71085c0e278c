"""Battery dispatch required by the frequency response services, per sample, half-hour and EFA block."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

from gridseries.functions.calendar import (
    EFA_BLOCK,
    EFA_LEAD,
    efa_counters,
    positional_efa_counters,
)
from gridseries.functions.numbers import finite_or_null
from gridseries.functions.response import (
    AUCTIONED_SERVICES,
    BATTERY_MW,
    CURVES,
    LEGACY_CURVES,
    Curve,
    deviation,
    dispatched_mw,
    half_hour_contribution,
    percent_column,
    response_percent,
)
from gridseries.functions.slots import HALF_HOUR, steps_between
from gridseries.functions.sql import literal
from gridseries.operators.columns import with_derived_columns, select_with_exprs
from gridseries.operators.grids import aggregate_buckets
from gridseries.operators.groups import with_group_stats
from gridseries.plans.frequency.samples import read_samples
from gridseries.sources.feeds import read_feed
from gridseries.sources.scratch import checkpoint


def with_responses(
    samples: DataFrame, services: Iterable[str], curves: Mapping[str, Curve] = CURVES
) -> DataFrame:
    """Add ``delta_freq`` and the response of each service, in percent of contracted power."""
    deviations = with_derived_columns(samples, {"delta_freq": deviation("f")})
    return with_derived_columns(
        deviations,
        {
            percent_column(name): response_percent("delta_freq", curves[name])
            for name in services
        },
    )


def half_hourly_dispatch(
    samples: DataFrame,
    battery_mw: float = BATTERY_MW,
    curves: Mapping[str, Curve] = CURVES,
) -> DataFrame:
    """Compute the sample count and each curve's dispatched MW, per area and half-hour starting at ``ts``."""
    dispatch_exprs = {
        half_hour_contribution(name): dispatched_mw(
            f"sum({percent_column(name)})", battery_mw
        )
        for name in curves
    }
    responses = with_responses(samples, curves, curves)
    return aggregate_buckets(
        responses,
        ["area_id"],
        "dtm",
        HALF_HOUR,
        {"samples": "count(*)"} | dispatch_exprs,
    )


def dispatch_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the response of all seven services for each sample. A missing frequency yields nulls."""
    samples = select_with_exprs(
        read_feed(spark, data_dir, "freq_samples"),
        ["area_id", "dtm"],
        {"f": finite_or_null("f")},
    )
    return with_responses(samples, CURVES)


def dispatch_mw(
    spark: SparkSession, data_dir: str, *, battery_mw: float = BATTERY_MW
) -> DataFrame:
    """Compute the MW that a battery would have dispatched in each half-hour under each service."""
    return half_hourly_dispatch(read_samples(spark, data_dir), battery_mw)


def legacy_dispatch_mw(
    spark: SparkSession, data_dir: str, *, battery_mw: float = BATTERY_MW
) -> DataFrame:
    """Compute half-hourly dispatch with the legacy curves and block counters, to reproduce historical results."""
    dispatch_df = checkpoint(
        half_hourly_dispatch(read_samples(spark, data_dir), battery_mw, LEGACY_CURVES)
    )
    with_first_ts_df = with_group_stats(
        dispatch_df, ["area_id"], {"first_ts": "min(ts)"}, spread_by="ts"
    )
    return select_with_exprs(
        with_first_ts_df,
        dispatch_df.columns,
        positional_efa_counters(steps_between("first_ts", "ts", HALF_HOUR)),
    )


def efa_block_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean frequency and required response over the four-hour EFA blocks traded at auction."""
    measure_cols = ["f", *map(percent_column, AUCTIONED_SERVICES)]
    aggregates = {"samples": "count(*)"} | {
        f"{name}_mean": f"avg({name})" for name in measure_cols
    }
    responses = with_responses(read_samples(spark, data_dir), AUCTIONED_SERVICES)
    blocks = aggregate_buckets(
        responses,
        ["area_id"],
        "dtm",
        EFA_BLOCK,
        aggregates,
        offset=EFA_BLOCK - EFA_LEAD,
    )
    block_exprs = {
        "block_start": "ts",
        "efa_date": f"date(ts + {literal(EFA_BLOCK)})",
        "efa_block": f"{efa_counters('ts')['efa_block_count']} + 1",
    }
    return select_with_exprs(
        blocks, ["area_id"], block_exprs | {name: name for name in aggregates}
    )
