"""Compute the 50 half-hourly grid frequency features used by the forecast."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from gridseries.functions.calendar import efa_counters
from gridseries.functions.numbers import finite_or_null
from gridseries.functions.response import (
    BATTERY_MW,
    NOMINAL_HZ,
    deviation,
    dispatched_mw,
    energy_share,
    half_hour_contribution,
    percent_column,
)
from gridseries.functions.slots import HALF_HOUR
from gridseries.functions.sql import array_of, literal, to_aliased_columns
from gridseries.functions.statistics import STATISTICS, describe
from gridseries.operators.columns import (
    with_derived_columns,
    fill_nulls,
    select_with_exprs,
)
from gridseries.operators.grids import aggregate_buckets, fill_grid
from gridseries.operators.groups import join_summary
from gridseries.plans.frequency.dispatch import with_responses
from gridseries.plans.frequency.samples import read_samples
from gridseries.sources.feeds import read_feed
from gridseries.sources.output import TableWriter
from gridseries.sources.scratch import checkpoint

MODELLED_SERVICES = ("FFR", "DCL", "DCH")
# Skewness is undefined for fewer samples, so half-hours below this count get no features.
MIN_SAMPLES = 3
PACKED_MEASURES = "frequency_measures"

_PERCENT_COLUMNS = [percent_column(service) for service in ("DCL", "DCH", "FFR")]
# The half-hourly base measures from which all statistics are derived, mapped to their source aggregates.
_MEASURES = {
    **{name: name for name in ("samples", "f_max", "f_min", "delta_freq_skew")},
    **{
        f"{column}_{stat}": f"{column}_{stat}"
        for column in ("delta_freq", *_PERCENT_COLUMNS)
        for stat in ("sum", "max", "min", "std")
    },
    **{f"{column}_kwh_per_kw_skew": f"{column}_skew" for column in _PERCENT_COLUMNS},
}


def _statistic_columns(measure_exprs: Iterable[str] = _MEASURES) -> dict[str, str]:
    """Build SQL expressions for the 45 statistics, given an expression for each of the 23 base measures.

    Frequency is the deviation plus an offset and energy is a scaled response percentage, so their statistics
    are derived arithmetically and only four series are aggregated over the samples.
    """
    base_exprs = dict(zip(_MEASURES.values(), measure_exprs, strict=True))
    for series in ("delta_freq", *_PERCENT_COLUMNS):
        base_exprs[f"{series}_mean"] = (
            f"try_divide({base_exprs[f'{series}_sum']}, {base_exprs['samples']})"
        )
    frequency_exprs = {
        "f_sum": f"{base_exprs['delta_freq_sum']} + {base_exprs['samples']} * {literal(NOMINAL_HZ)}",
        "f_mean": f"{base_exprs['delta_freq_mean']} + {literal(NOMINAL_HZ)}",
        "f_max": base_exprs["f_max"],
        "f_min": base_exprs["f_min"],
        "f_std": base_exprs["delta_freq_std"],
        "f_skew": base_exprs["delta_freq_skew"],
    }
    passthrough_cols = [f"delta_freq_{stat}" for stat in STATISTICS]
    passthrough_cols += [
        f"{column}_{stat}"
        for column in _PERCENT_COLUMNS
        for stat in STATISTICS
        if stat != "skew"
    ]
    energy_exprs = {
        f"{column}_kwh_per_kw_{stat}": (
            base_exprs[f"{column}_skew"]
            if stat == "skew"
            else energy_share(base_exprs[f"{column}_{stat}"])
        )
        for column in _PERCENT_COLUMNS
        for stat in STATISTICS
    }
    return (
        frequency_exprs
        | {name: base_exprs[name] for name in passthrough_cols}
        | energy_exprs
    )


FREQUENCY_STATISTICS = sorted(_statistic_columns())
# SQL expressions that compute each statistic from the packed measures array.
STATISTIC_EXPRS = _statistic_columns(
    f"{PACKED_MEASURES}[{index}]" for index in range(len(_MEASURES))
)
# SQL templates for statistics derived from other statistics, with ``{name}`` placeholders for their inputs.
STATISTIC_FORMULAS = {
    "f_mean": f"{{delta_freq_mean}} + {literal(NOMINAL_HZ)}",
    "f_std": "{delta_freq_std}",
    "f_skew": "{delta_freq_skew}",
    **{
        f"{column}_kwh_per_kw_{stat}": energy_share(f"{{{column}_{stat}}}")
        for column in _PERCENT_COLUMNS
        for stat in STATISTICS
        if stat != "skew"
    },
}
DISPATCH_FEATURES = [half_hour_contribution(service) for service in MODELLED_SERVICES]
BLOCK_COUNTERS = list(efa_counters("ts"))

_PASSTHROUGH_FEATURES = {name: name for name in (*DISPATCH_FEATURES, *BLOCK_COUNTERS)}


def half_hour_measures(samples: DataFrame, battery_mw: float = BATTERY_MW) -> DataFrame:
    """Compute :func:`half_hour_summaries` without the derived statistics, halving storage and shuffle size."""
    aggregates = {"samples": "count(*)", "f_max": "max(f)", "f_min": "min(f)"}
    for column in ("delta_freq", *_PERCENT_COLUMNS):
        aggregates |= describe(column)
    buckets = aggregate_buckets(
        with_responses(samples, MODELLED_SERVICES),
        ["area_id"],
        "dtm",
        HALF_HOUR,
        aggregates,
    )
    end_labelled_df = with_derived_columns(
        buckets, {"ts": f"ts + {literal(HALF_HOUR)}"}
    )
    dispatch_exprs = {
        half_hour_contribution(name): dispatched_mw(
            f"{percent_column(name)}_sum", battery_mw
        )
        for name in MODELLED_SERVICES
    }
    return select_with_exprs(
        end_labelled_df,
        ["area_id", "ts"],
        _MEASURES | dispatch_exprs | efa_counters("ts"),
    )


def with_all_statistics(measures: DataFrame) -> DataFrame:
    """Expand half-hourly measures into summaries with a column for each of the 45 statistics."""
    return select_with_exprs(
        measures,
        ["area_id", "ts", "samples"],
        _statistic_columns() | _PASSTHROUGH_FEATURES,
    )


def half_hour_summaries(
    samples: DataFrame, battery_mw: float = BATTERY_MW
) -> DataFrame:
    """Compute the valid sample count and features for each non-empty half-hour, with ``ts`` as its end time."""
    return with_all_statistics(half_hour_measures(samples, battery_mw))


def pack_measures(measures: DataFrame) -> DataFrame:
    """Pack half-hourly measures into the ``frequency_measures`` array to carry them through joins and windows."""
    packed_exprs = {PACKED_MEASURES: array_of(f"double({name})" for name in _MEASURES)}
    return select_with_exprs(
        measures, ["area_id", "ts", "samples"], packed_exprs | _PASSTHROUGH_FEATURES
    )


def unpack_statistics(df: DataFrame) -> DataFrame:
    """Replace ``frequency_measures``, if present, with a ``frequency_stats`` array of 45 statistics sorted by name."""
    if PACKED_MEASURES not in df.columns:
        return df
    statistics_expr = array_of(STATISTIC_EXPRS[name] for name in FREQUENCY_STATISTICS)
    unpacked_df = with_derived_columns(
        df, {PACKED_MEASURES: f"if({PACKED_MEASURES} IS NULL, NULL, {statistics_expr})"}
    )
    return unpacked_df.withColumnRenamed(PACKED_MEASURES, "frequency_stats")


def recompute_dispatch(df: DataFrame, battery_mw: float) -> DataFrame:
    """Recompute dispatch and block counters if ``frequency_measures`` is present, so earlier shuffles can omit them."""
    if PACKED_MEASURES not in df.columns:
        return df
    sum_exprs = {
        half_hour_contribution(name): STATISTIC_EXPRS[f"{percent_column(name)}_sum"]
        for name in MODELLED_SERVICES
    }
    feature_exprs = {
        name: dispatched_mw(sum_expr, battery_mw)
        for name, sum_expr in sum_exprs.items()
    } | efa_counters("ts")
    return with_derived_columns(
        df,
        {
            name: f"if({PACKED_MEASURES} IS NULL, NULL, {expr})"
            for name, expr in feature_exprs.items()
        },
    )


def publishable(summaries: DataFrame) -> DataFrame:
    """Drop half-hours with too few samples for skewness, and each area's latest, which may be incomplete.

    The input is scanned twice.
    """
    latest_df = summaries.groupBy("area_id").agg(*to_aliased_columns({"ts": "max(ts)"}))
    closed_buckets = join_summary(
        summaries, latest_df, ["area_id", "ts"], spread_by="ts", how="left_anti"
    )
    return closed_buckets.where(f"samples >= {MIN_SAMPLES}").drop("samples")


def half_hourly_features(
    samples: DataFrame, battery_mw: float = BATTERY_MW
) -> DataFrame:
    """Compute the 50 features per area and half-hour ending at ``ts``."""
    return publishable(checkpoint(half_hour_summaries(samples, battery_mw)))


def frequency_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    battery_mw: float = BATTERY_MW,
) -> DataFrame:
    """Aggregate frequency samples into the half-hourly frequency and dispatch features."""
    features = half_hourly_features(read_samples(spark, data_dir), battery_mw)
    return TableWriter(spark, output_dir).table("frequency_features", features)


def frequency_bucket_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute frequency deviation statistics on a gap-filled half-hour grid, so that outages appear as rows."""
    samples = read_feed(spark, data_dir, "freq_samples").where("dtm IS NOT NULL")
    deviations = with_derived_columns(
        samples, {"delta_freq": deviation(finite_or_null("f"))}
    )
    aggregates = {"samples": "count(delta_freq)"} | describe("delta_freq")
    buckets = checkpoint(
        aggregate_buckets(deviations, ["area_id"], "dtm", HALF_HOUR, aggregates)
    )
    return fill_nulls(
        fill_grid(buckets, ["area_id"], HALF_HOUR), ["samples", "delta_freq_sum"]
    )


def frequency_monthly_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report half-hour completeness per area and month, since the data is downloaded in monthly batches."""
    bucket_stats = with_derived_columns(
        frequency_bucket_stats(spark, data_dir),
        {"month_start": "trunc(date(ts), 'month')"},
    )
    metrics = {
        "half_hours": "count(*)",
        "empty_half_hours": "count_if(samples = 0)",
        "thin_half_hours": f"count_if(samples > 0 AND samples < {MIN_SAMPLES})",
        "usable_share": f"avg(int(samples >= {MIN_SAMPLES}))",
    }
    return bucket_stats.groupBy("area_id", "month_start").agg(
        *to_aliased_columns(metrics)
    )
