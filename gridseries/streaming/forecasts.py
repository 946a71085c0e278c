"""Streaming forecasts from raw half-hourly readings."""

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from gridseries.functions.slots import DAY
from gridseries.functions.sql import literal, to_aliased_columns, quote
from gridseries.ml.examples import PREDICTION_COL
from gridseries.ml.linear import LinearModel
from gridseries.operators.columns import select_with_exprs, union_by_name
from gridseries.operators.filters import filter_between, filter_equal
from gridseries.operators.groups import join_summary, last_n_per_key
from gridseries.operators.history import MAX_WINDOW_ROWS, WARM_UP_ROWS
from gridseries.operators.series import forward_fill, last_non_null
from gridseries.plans.datasets.tables import ROW_KEY, SITE_SERIES, ModelInputs
from gridseries.plans.models.features import as_examples
from gridseries.plans.models.fitting import load_or_fit_ridge
from gridseries.plans.sites.readings import deduplicate_readings
from gridseries.session import run_concurrently
from gridseries.sources.output import TableWriter
from gridseries.sources.scratch import checkpoint
from gridseries.sources.stored_table import Merge, StoredTable
from gridseries.streaming.runner import DEFAULT_OPTIONS, StreamJob, StreamOptions

LOOKBACK = 3 * DAY


@dataclass(frozen=True)
class StreamingForecaster:
    """Recomputes each site's forecasts from its earliest timestamp in a micro-batch onward.

    The only history required is the last non-null weather values and the last 47 complete rows. These are
    read from the lookback window first; older data is read only for sites with insufficient history there.

    Attributes:
        inputs: The auxiliary feeds, known in advance.
        warm_up: The last training rows for each site.
        model: The fitted forecasting model.
        readings: The latest raw reading for each test half-hour received so far.
        forecasts: One row per complete test half-hour, with a null prediction if its history is insufficient.
    """

    inputs: ModelInputs
    warm_up: DataFrame
    model: LinearModel
    readings: StoredTable
    forecasts: StoredTable

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert a micro-batch of raw test readings and recompute the affected forecasts."""
        deduped_df = checkpoint(
            deduplicate_readings(batch_df, self.inputs.weather).drop("dataset")
        )
        self.readings.add(deduped_df, batch_id)
        if self.forecasts.exists:
            self._redo(
                checkpoint(
                    deduped_df.groupBy("site_id").agg(
                        *to_aliased_columns({"since": "min(ts)"})
                    )
                ),
                batch_id,
            )
        else:
            self.forecasts.add(
                self._forecast(
                    forward_fill(deduped_df, SITE_SERIES, self.inputs.weather)
                ),
                batch_id,
            )

    def _redo(self, start_times_df: DataFrame, batch_id: int) -> None:
        """Recompute the forecasts for each site in ``start_times_df`` from its ``since`` timestamp onward."""
        weather_aggs = {
            name: last_non_null(quote(name), "ts") for name in self.inputs.weather
        }
        has_weather_expr = " AND ".join(
            ["count(*) > 0", *(f"count({quote(name)}) > 0" for name in weather_aggs)]
        )
        readings_df = _read_with_lookback(
            self.readings, start_times_df, has_weather_expr
        )
        seed_df = (
            readings_df.where("ts < since")
            .groupBy("site_id")
            .agg(*to_aliased_columns({"ts": "max(ts)"} | weather_aggs))
        )
        seeded_df = union_by_name([readings_df.where("ts >= since"), seed_df])
        filled_df = forward_fill(seeded_df, SITE_SERIES, self.inputs.weather).where(
            "ts >= since"
        )

        stored_df = _read_with_lookback(
            self.forecasts, start_times_df, f"count(*) >= {WARM_UP_ROWS}"
        )
        history_df = last_n_per_key(
            stored_df.where("ts < since").select(*ROW_KEY, "area_id"),
            ["site_id"],
            "ts",
            WARM_UP_ROWS,
        )
        recomputed_df = checkpoint(
            self._forecast(
                filled_df, self.inputs.around(history_df).aligned(history_df)
            )
        )
        previous_df = stored_df.where("ts >= since").select(*recomputed_df.columns)
        # A resent reading can make a half-hour incomplete, so delete stale rows that have no replacement.
        stale_keys_df = previous_df.select(*ROW_KEY).join(
            recomputed_df, ROW_KEY, "left_anti"
        )
        self.forecasts.add(
            recomputed_df.exceptAll(previous_df), batch_id, deleted=stale_keys_df
        )

    def _forecast(self, filled_df: DataFrame, *history_dfs: DataFrame) -> DataFrame:
        complete_df = checkpoint(self.inputs.around(filled_df).complete(filled_df))
        with_history_df = self.inputs.with_history(
            complete_df, [self.warm_up, *history_dfs]
        )
        passthrough_cols = ["area_id", "frame_rows"]
        examples = as_examples(
            self.inputs.features(with_history_df, [*ROW_KEY, *passthrough_cols]),
            without=passthrough_cols,
            carry=passthrough_cols,
        )
        prediction_expr = f"if(frame_rows = {MAX_WINDOW_ROWS}, {PREDICTION_COL}, NULL)"
        return select_with_exprs(
            self.model.score(examples.rows),
            [*ROW_KEY, "area_id"],
            {PREDICTION_COL: prediction_expr},
        )


def stream_forecast_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    options: StreamOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Forecast battery output with the saved Bayesian ridge model as half-hourly test readings arrive.

    A late or resent reading updates every forecast whose forward-filled values or window frames depend on it.
    """
    writer = TableWriter(spark, output_dir)
    inputs = ModelInputs.prepare(data_dir, writer)
    setup_tasks = [
        lambda: load_or_fit_ridge(data_dir, writer),
        lambda: checkpoint(inputs.warm_up()),
    ]
    model, warm_up_df = run_concurrently(spark, setup_tasks)
    job = StreamJob(spark, "forecast_scoring", data_dir, writer.folder, options)
    readings_table = job.table("readings", "ts", Merge(ROW_KEY, order=["reading_id"]))
    forecaster = StreamingForecaster(
        inputs,
        warm_up_df,
        model,
        readings_table,
        job.table("forecasts", "ts", Merge(ROW_KEY)),
    )
    job.run(
        filter_equal(job.feed("site_readings", inputs.weather), "dataset", "test"),
        forecaster.apply_batch,
    )
    return (
        forecaster.forecasts.read()
        .where(f"{PREDICTION_COL} IS NOT NULL")
        .select(*ROW_KEY, PREDICTION_COL)
    )


def _read_with_lookback(
    table: StoredTable, start_times_df: DataFrame, has_history_expr: str
) -> DataFrame:
    """Read each site's rows from its ``since`` timestamp onward, plus earlier rows in the lookback window.

    Sites whose earlier rows do not satisfy the aggregate predicate ``has_history_expr`` get their full history.
    """

    def read_site_rows(sites_df: DataFrame, partitions: Iterable[int]) -> DataFrame:
        bounds = sites_df.selectExpr("min(site_id)", "max(site_id)").first()
        return join_summary(
            filter_between(table.read(partitions), "site_id", *bounds),
            sites_df,
            ["site_id"],
            "ts",
        )

    cutoff_df = start_times_df.selectExpr(
        f"coalesce(min(since) - {literal(LOOKBACK)}, {literal(datetime.max)}) AS ts"
    )
    [cutoff_partition], is_recent = (
        table.partitions_of(cutoff_df),
        f"ts >= {literal(cutoff_df.first().ts)}",
    )
    recent_df = checkpoint(
        read_site_rows(
            start_times_df,
            (part for part in table.partitions if part >= cutoff_partition),
        ).where(is_recent)
    )
    sufficient_history_df = (
        recent_df.where("ts < since")
        .groupBy("site_id")
        .agg(*to_aliased_columns({"is_enough": has_history_expr}))
        .where("is_enough")
    )
    insufficient_history_df = start_times_df.join(
        sufficient_history_df, "site_id", "left_anti"
    )
    older_df = read_site_rows(
        insufficient_history_df,
        (part for part in table.partitions if part <= cutoff_partition),
    ).where(f"NOT {is_recent}")
    return recent_df.unionByName(checkpoint(older_df))
