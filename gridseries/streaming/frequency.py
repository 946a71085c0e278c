"""Streaming jobs for grid frequency samples."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from gridseries.functions.response import (
    BATTERY_MW,
    KNEE_HZ,
    deviation,
    dispatched_mw,
    half_hour_contribution,
    percent_column,
)
from gridseries.functions.slots import DAY, HALF_HOUR, HOUR, MINUTE, WEEK, slot_of
from gridseries.functions.sql import literal, to_aliased_columns
from gridseries.operators.columns import with_derived_columns
from gridseries.operators.filters import filter_between
from gridseries.operators.grids import aggregate_buckets
from gridseries.operators.groups import spread, repartition_by_keys
from gridseries.operators.intervals import label_periods
from gridseries.operators.series import TimeSeriesSpec
from gridseries.plans.frequency.dispatch import with_responses
from gridseries.plans.frequency.features import DISPATCH_FEATURES, MODELLED_SERVICES
from gridseries.plans.frequency.samples import (
    validate_frequency_records,
    filter_valid_samples,
)
from gridseries.session import alongside
from gridseries.sources.scratch import checkpoint
from gridseries.sources.stored_table import Merge, StoredTable
from gridseries.streaming.runner import DEFAULT_OPTIONS, StreamJob, StreamOptions

WINDOW_HOURS = (4, 12, 24)
EVENT_GAP = 10 * MINUTE

_EVENT_KEY = ["area_id", "last_dtm"]
_WINDOW_STATS_MERGE = Merge(
    ["area_id", "window_hours", "window_end"],
    {
        "samples": "sum(samples)",
        "ffr_percent_sum": "sum(ffr_percent_sum)",
        "ffr_percent_mean": "sum(ffr_percent_sum) / sum(samples)",
        "ffr_percent_min": "min(ffr_percent_min)",
        "ffr_percent_max": "max(ffr_percent_max)",
    },
)


def stream_frequency_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    options: StreamOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Append samples from incoming responses, dropping duplicates caused by retries and overlaps."""
    job = StreamJob(spark, "frequency_ingest", data_dir, output_dir, options)
    table = job.table("samples", "dtm")

    def process_batch(responses: DataFrame, batch_id: int) -> None:
        records = checkpoint(validate_frequency_records(spread(responses)))
        with alongside(
            spark, lambda: job.quarantine("freq_responses", records, batch_id)
        ):
            samples = (
                filter_valid_samples(records).select("area_id", "dtm", "f").distinct()
            )
            if table.exists:
                samples = samples.join(
                    table.read_near(samples, ["area_id", "dtm"]),
                    samples.columns,
                    "left_anti",
                )
            table.add(samples, batch_id)

    job.run(job.feed("freq_responses"), process_batch)
    return table.read()


def stream_frequency_dispatch(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    battery_mw: float = BATTERY_MW,
    options: StreamOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Incrementally aggregate half-hourly frequency statistics and dispatch, including late-arriving samples."""
    job = StreamJob(spark, "frequency_dispatch", data_dir, output_dir, options)
    table = job.table("half_hours", "ts", _build_half_hour_stats_merge())
    if table.notes.get("battery_mw", battery_mw) != battery_mw:
        raise ValueError(
            f"the stored dispatch is that of {table.notes['battery_mw']} MW; use a new output folder"
        )
    aggregations = {
        "samples": "count(*)",
        "f_mean": "avg(f)",
        "f_min": "min(f)",
        "f_max": "max(f)",
        "f_std": "stddev_samp(f)",
    } | {
        half_hour_contribution(name): dispatched_mw(
            f"sum({percent_column(name)})", battery_mw
        )
        for name in MODELLED_SERVICES
    }

    def process_batch(samples: DataFrame, batch_id: int) -> None:
        table.add(
            aggregate_buckets(samples, ["area_id"], "dtm", HALF_HOUR, aggregations),
            batch_id,
            battery_mw=battery_mw,
        )

    job.run(
        with_responses(
            filter_valid_samples(job.feed("freq_samples")), MODELLED_SERVICES
        ),
        process_batch,
    )
    return table.read()


def stream_rolling_dispatch(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    window_hours: Sequence[int] = WINDOW_HOURS,
    options: StreamOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Maintain firm frequency response (FFR) statistics over sliding windows ending on each half-hour.

    Samples are pre-aggregated per half-hour, so only the aggregates are exploded into windows.
    """
    job = StreamJob(spark, "rolling_dispatch", data_dir, output_dir, options)
    table = job.table("windows", "window_end", _WINDOW_STATS_MERGE)
    percent_col = percent_column("FFR")
    aggregations = {"samples": "count(*)"} | {
        f"ffr_percent_{stat}": f"{stat}({percent_col})"
        for stat in ("sum", "min", "max")
    }

    def process_batch(samples: DataFrame, batch_id: int) -> None:
        half_hours = aggregate_buckets(
            samples, ["area_id"], "dtm", HALF_HOUR, aggregations
        )
        # Adjacent half-hours share most windows, so co-locate them for partial aggregation before the shuffle.
        partitioned = repartition_by_keys(
            with_derived_columns(half_hours, {"week": slot_of("ts", WEEK)}),
            ["area_id", "week"],
        )
        with_lengths = with_derived_columns(
            partitioned, {"window_hours": f"explode({literal(list(window_hours))})"}
        )
        with_offsets = with_derived_columns(
            with_lengths,
            {"ahead": f"explode(sequence(1, window_hours * {HOUR // HALF_HOUR}))"},
        )
        table.add(
            _WINDOW_STATS_MERGE.apply(
                with_derived_columns(
                    with_offsets, {"window_end": f"ts + ahead * {literal(HALF_HOUR)}"}
                )
            ),
            batch_id,
        )

    job.run(
        with_responses(filter_valid_samples(job.feed("freq_samples")), ["FFR"]),
        process_batch,
    )
    return table.read()


def stream_frequency_events(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    threshold_hz: float = KNEE_HZ,
    gap: timedelta = EVENT_GAP,
    options: StreamOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Sessionize large deviations at most ``gap`` apart into events. A late sample can merge two events."""
    job = StreamJob(spark, "frequency_events", data_dir, output_dir, options)
    table = job.table("events", "last_dtm", Merge(_EVENT_KEY))
    aggregations = {
        "first_dtm": "min(dtm)",
        "last_dtm": "max(dtm)",
        "samples": "count(*)",
        "f_min": "min(f)",
        "f_max": "max(f)",
    }

    def process_batch(samples: DataFrame, batch_id: int) -> None:
        # Pre-aggregation is safe because samples in a bucket of width `gap` always belong to the same event.
        partial_events = checkpoint(
            aggregate_buckets(samples, ["area_id"], "dtm", gap, aggregations).drop("ts")
        )
        if not table.exists:
            table.add(merge_events(partial_events, gap), batch_id)
            return
        existing_events = checkpoint(_read_nearby_events(table, partial_events, gap))
        merged_events = checkpoint(
            merge_events(existing_events.unionByName(partial_events), gap)
        )
        superseded_keys = existing_events.select(*_EVENT_KEY).join(
            merged_events, _EVENT_KEY, "left_anti"
        )
        table.add(
            merged_events.exceptAll(existing_events), batch_id, deleted=superseded_keys
        )

    meets_threshold = f"abs({deviation('f')}) >= {literal(float(threshold_hz))}"
    job.run(
        filter_valid_samples(job.feed("freq_samples")).where(meets_threshold),
        process_batch,
    )
    return table.read()


def merge_events(partial_events: DataFrame, gap: timedelta) -> DataFrame:
    """Merge complete or partial events in the same area that are at most ``gap`` apart."""
    labelled = label_periods(
        partial_events,
        TimeSeriesSpec(("area_id",), "first_dtm", DAY),
        f"last_dtm + {literal(gap)}",
    )
    aggregations = {
        "last_dtm": "max(last_dtm)",
        "samples": "sum(samples)",
        "f_min": "min(f_min)",
        "f_max": "max(f_max)",
    }
    events = labelled.groupBy("area_id", "period_start").agg(
        *to_aliased_columns(aggregations)
    )
    return events.withColumnRenamed("period_start", "first_dtm")


def _read_nearby_events(
    table: StoredTable, partial_events: DataFrame, gap: timedelta
) -> DataFrame:
    """Read the stored events that could merge with ``partial_events``.

    The table is partitioned by event end time, so older partitions are pruned.
    """
    time_bound_exprs = (
        f"min(first_dtm) - {literal(gap)} AS last_dtm",
        f"max(last_dtm) + {literal(gap)}",
    )
    bounds = partial_events.selectExpr(
        *time_bound_exprs, "min(area_id)", "max(area_id)"
    )
    earliest, latest, *area_bounds = bounds.first()
    [min_partition] = table.partitions_of(bounds)
    events = table.read(
        partition
        for partition in table.partitions
        if min_partition is not None and partition >= min_partition
    )
    overlapping = events.where(
        f"last_dtm >= {literal(earliest)} AND first_dtm <= {literal(latest)}"
    )
    return filter_between(overlapping, "area_id", *area_bounds)


def _build_half_hour_stats_merge() -> Merge:
    """Build the merge spec for partial half-hour aggregates, combining within-group and between-group variance."""
    mean_offset = deviation("f_mean")
    within_sum_sq = "coalesce(sum(f_std * f_std * (samples - 1)), 0)"
    raw_between_sum_sq = f"sum(samples * pow({mean_offset}, 2)) - pow(sum(samples * ({mean_offset})), 2) / sum(samples)"
    between_sum_sq = (
        f"if(min(f_mean) = max(f_mean), 0, greatest({raw_between_sum_sq}, 0))"
    )
    aggregations = {
        "samples": "sum(samples)",
        "f_mean": "sum(f_mean * samples) / sum(samples)",
        "f_min": "min(f_min)",
        "f_max": "max(f_max)",
        "f_std": f"sqrt(try_divide({within_sum_sq} + {between_sum_sq}, sum(samples) - 1))",
    }
    return Merge(
        ["area_id", "ts"],
        aggregations | {name: f"sum({name})" for name in DISPATCH_FEATURES},
    )
