"""Data quality reports on the completeness, extreme values and precision of the frequency series."""

from pyspark.sql import DataFrame, SparkSession

from gridseries.functions.numbers import quantize
from gridseries.functions.response import (
    CURVES,
    DEADBAND_HZ,
    KNEE_HZ,
    deviation,
    response_percent,
)
from gridseries.functions.slots import (
    DAY,
    HALF_HOUR,
    HOUR,
    MICROSECOND,
    SECOND,
    bucket_start,
    slot_of,
    slot_start,
)
from gridseries.functions.sql import literal, to_aliased_columns
from gridseries.operators.columns import with_derived_columns, select_with_exprs
from gridseries.operators.groups import join_summary
from gridseries.operators.series import TimeSeriesSpec, label_runs, with_previous_row
from gridseries.plans.frequency.samples import read_samples
from gridseries.sources.scratch import checkpoint, materialize

# The spacing of half-precision floats between 32 and 64.
HALF_PRECISION_STEP_HZ = 1 / 32
QUANTILES = {"p01": 0.01, "p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}
# The relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 4000


def find_gaps(samples: DataFrame) -> DataFrame:
    """Find consecutive samples that are further apart than their area's most common sampling interval.

    Each hour's distinct seconds are collected into one array of at most 3,600 values, so the samples are
    shuffled once and only intervals that cross an hour boundary need the previous row.
    """
    seconds_df = select_with_exprs(
        samples, ["area_id"], {"second": slot_of("dtm", SECOND)}
    )
    hourly_df = (
        with_derived_columns(seconds_df, {"hour": f"second div {HOUR // SECOND}"})
        .groupBy("area_id", "hour")
        .agg(
            *to_aliased_columns(
                {
                    "ts": slot_start("hour", HOUR),
                    "seconds": "sort_array(collect_set(second))",
                }
            )
        )
    )
    boundary_exprs = {
        "first_second": "seconds[0]",
        "last_second": "element_at(seconds, -1)",
    }
    hourly_df = checkpoint(
        select_with_exprs(hourly_df, ["area_id", "ts", "seconds"], boundary_exprs)
    )
    within_hour_df = hourly_df.selectExpr(
        "area_id",
        "seconds",
        "posexplode(slice(seconds, 2, size(seconds))) AS (place, after)",
    )
    cross_hour_df = with_previous_row(
        hourly_df.drop("seconds"), TimeSeriesSpec(("area_id",)), ["last_second"]
    ).where("previous IS NOT NULL")
    intervals = select_with_exprs(
        within_hour_df, ["area_id", "after"], {"step": "after - seconds[place]"}
    ).unionByName(
        select_with_exprs(
            cross_hour_df,
            ["area_id"],
            {"after": "first_second", "step": "first_second - previous.last_second"},
        )
    )
    cadence_exprs = {"cadence_seconds": "min_by(step, struct(-count, step))"}
    cadences = (
        intervals.groupBy("area_id", "step")
        .count()
        .groupBy("area_id")
        .agg(*to_aliased_columns(cadence_exprs))
    )
    candidate_gaps = join_summary(
        intervals.where("step > 1"), cadences, ["area_id"], spread_by="after"
    )
    return select_with_exprs(
        candidate_gaps.where("step > cadence_seconds"),
        ["area_id"],
        {
            "last_before": slot_start("after - step", SECOND),
            "first_after": slot_start("after", SECOND),
            "cadence_seconds": "cadence_seconds",
            "gap_seconds": "step",
            "missing_samples": "(step - 1) div cadence_seconds",
        },
    )


def find_excursions(samples: DataFrame, threshold_hz: float = KNEE_HZ) -> DataFrame:
    """Find runs of samples that breach the threshold in the same direction and are at most half an hour apart.

    Any sample that can end a run shares a half-hour bucket with a breach, so buckets without a breach
    are dropped before sorting. Duplicate timestamps are resolved by keeping the maximum value.
    """
    deviation_expr = deviation("f")
    threshold = literal(float(threshold_hz))
    bucketed_df = with_derived_columns(
        samples, {"slot": bucket_start("dtm", HALF_HOUR)}
    )
    breach_buckets = materialize(
        bucketed_df.where(f"abs({deviation_expr}) >= {threshold}")
        .select("area_id", "slot")
        .distinct()
    )
    candidate_df = bucketed_df.join(breach_buckets, ["area_id", "slot"], "left_semi")
    deduplicated_df = candidate_df.groupBy("area_id", "dtm").agg(
        *to_aliased_columns({"delta": deviation("max(f)")})
    )
    direction_expr = f"CASE WHEN delta <= -{threshold} THEN 'low' WHEN delta >= {threshold} THEN 'high' END"
    classified_df = checkpoint(
        with_derived_columns(deduplicated_df, {"side": direction_expr})
    )
    runs = label_runs(
        classified_df,
        TimeSeriesSpec(("area_id",), "dtm", DAY),
        "side",
        (MICROSECOND, HALF_HOUR),
    )
    aggregates = {
        "last_dtm": "max(dtm)",
        "samples": "count(*)",
        "peak_deviation": "max_by(delta, abs(delta))",
    }
    excursions = runs.groupBy("area_id", "run_start", "side").agg(
        *to_aliased_columns(aggregates)
    )
    return excursions.selectExpr(
        "area_id",
        "run_start AS first_dtm",
        "last_dtm",
        "side",
        "samples",
        "peak_deviation",
    )


def frequency_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the gaps in each area's series so that they can be backfilled."""
    return find_gaps(read_samples(spark, data_dir))


def frequency_excursions(
    spark: SparkSession, data_dir: str, *, threshold_hz: float = KNEE_HZ
) -> DataFrame:
    """List frequency excursions that reach ``threshold_hz``, by default the knee point of the response curves."""
    return find_excursions(read_samples(spark, data_dir), threshold_hz)


def quantized_frequency_effect(
    spark: SparkSession, data_dir: str, *, step_hz: float = HALF_PRECISION_STEP_HZ
) -> DataFrame:
    """Measure how half-precision storage distorts deadband time and dispatch, per area and day."""
    deviations = select_with_exprs(
        read_samples(spark, data_dir),
        ["area_id"],
        {
            "calendar_date": "date(dtm)",
            "exact": deviation("f"),
            "rounded": deviation(quantize("f", step_hz)),
        },
    )
    responses = with_derived_columns(
        deviations,
        {
            f"{name}_ffr": response_percent(name, CURVES["FFR"])
            for name in ("exact", "rounded")
        },
    )
    metrics = {
        "samples": "count(*)",
        "deadband_samples": f"count_if(abs(exact) <= {literal(DEADBAND_HZ)})",
        "deadband_samples_quantized": f"count_if(abs(rounded) <= {literal(DEADBAND_HZ)})",
        "ffr_percent_mean": "avg(exact_ffr)",
        "ffr_percent_mean_quantized": "avg(rounded_ffr)",
        "ffr_percent_max_error": "max(abs(exact_ffr - rounded_ffr))",
    }
    return responses.groupBy("area_id", "calendar_date").agg(
        *to_aliased_columns(metrics)
    )


def frequency_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each area's monthly frequency distribution with a mergeable, fixed-size sketch."""
    percentiles_expr = f"percentile_approx(f, {literal(list(QUANTILES.values()))}, {QUANTILE_ACCURACY})"
    approx_aggregates = {
        name: f"{percentiles_expr}[{index}]" for index, name in enumerate(QUANTILES)
    }
    samples = with_derived_columns(
        read_samples(spark, data_dir), {"month_start": "trunc(date(dtm), 'month')"}
    )
    exact_aggregates = {"samples": "count(*)", "f_min": "min(f)", "f_max": "max(f)"}
    return samples.groupBy("area_id", "month_start").agg(
        *to_aliased_columns(exact_aggregates | approx_aggregates)
    )
