"""Propagate a frequency backfill to the published forecasts."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from gridseries.functions.slots import DAY, HALF_HOUR, bucket_start, slot_of
from gridseries.functions.sql import literal, to_aliased_columns
from gridseries.ml.examples import PREDICTION_COL
from gridseries.ml.linear import LinearModel
from gridseries.operators.columns import select_with_exprs
from gridseries.operators.groups import make_key_filter
from gridseries.operators.history import MAX_WINDOW_ROWS
from gridseries.operators.series import with_row_number
from gridseries.plans.datasets.tables import ROW_KEY, SITE_SERIES, ModelInputs
from gridseries.plans.frequency.backfill import (
    FEATURE_PARTITION_DAYS,
    SampleStore,
    open_stores,
    refresh_features,
    init_store_and_parse_downloads,
)
from gridseries.plans.frequency.features import (
    half_hour_measures,
    pack_measures,
    publishable,
)
from gridseries.plans.models.features import as_examples
from gridseries.plans.models.fitting import load_or_fit_ridge
from gridseries.sources.output import TableWriter
from gridseries.sources.scratch import checkpoint
from gridseries.sources.stored_table import Merge, StoredTable

# Forecast changes below this threshold are floating-point noise caused by summation order.
_CHANGE_TOLERANCE_MW = 1e-9


def forecast_restatement(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge a frequency backfill, then update the affected forecasts and insert newly computable ones.

    The saved Bayesian ridge model is never refitted. ``first_prediction`` is the forecast from before any backfill,
    and is null for a half-hour that had none. Each table records the last sample version it processed,
    so the next run catches up after an interrupted run or a backfill merged by another job.
    """
    writer = TableWriter(spark, output_dir)
    inputs = ModelInputs.prepare(data_dir, writer)
    model = load_or_fit_ridge(data_dir, writer)
    battery_mw = inputs.settings.battery_mw
    store, features = open_stores(writer)
    partition_expr = slot_of("ts", FEATURE_PARTITION_DAYS * DAY)
    forecasts = StoredTable(
        spark, writer.path("published_forecasts"), partition_expr, Merge(ROW_KEY)
    )

    downloads = init_store_and_parse_downloads(store, spark, data_dir)
    if not forecasts.exists:
        refresh_features(features, store, battery_mw)
        initial_features = (
            checkpoint(half_hour_measures(store.read_start(), battery_mw))
            if store.version
            else features.read()
        )
        initial_forecasts = _forecast(
            model, _with_frequency(inputs, initial_features).scoring_rows()
        )
        forecasts.add(
            initial_forecasts.selectExpr(
                *ROW_KEY, f"{PREDICTION_COL} AS first_prediction", PREDICTION_COL
            ),
            absorbed=0,
        )
    store.merge(downloads)
    refresh_features(features, store, battery_mw)
    if forecasts.notes["absorbed"] < store.version:
        restate_forecasts(forecasts, store, features, inputs, model)
    return forecasts.read()


def restate_forecasts(
    forecasts: StoredTable,
    store: SampleStore,
    features: StoredTable,
    inputs: ModelInputs,
    model: LinearModel,
) -> None:
    """Recompute the forecasts affected by newer samples and upsert those that changed.

    Only sites in the changed areas are read. Each site's complete rows are split into chunks (the ``stretch``
    column) the size of the largest window frame, with the warm-up rows as chunk -1. A change affects its own
    chunk and the next, and each of those needs the preceding chunk as lookback.
    """
    changes = store.changes_since(forecasts.notes["absorbed"])
    chunk_key = ["site_id", "stretch"]
    # Features are timestamped at the end of the half-hour they describe.
    revised = select_with_exprs(
        changes,
        ["area_id"],
        {"ts": f"{bucket_start('dtm', HALF_HOUR)} + {literal(HALF_HOUR)}"},
    )
    revised = checkpoint(revised.distinct())
    inputs, summaries = _filter_to_affected_sites(inputs, features.read(), revised)
    warm_up, complete_rows = inputs.warm_up_and_test()
    numbered = with_row_number(
        complete_rows.select(*ROW_KEY, "area_id"), SITE_SERIES, "place"
    )
    chunked_keys = checkpoint(
        select_with_exprs(
            numbered, [*ROW_KEY, "area_id"], {"stretch": f"place div {MAX_WINDOW_ROWS}"}
        )
    )
    all_chunked_keys = chunked_keys.unionByName(
        select_with_exprs(warm_up, [*ROW_KEY, "area_id"], {"stretch": "-1L"})
    )
    changed_keys = all_chunked_keys.join(
        _with_newly_completed_buckets(revised, summaries),
        ["area_id", "ts"],
        "left_semi",
    )
    required_chunks = changed_keys.selectExpr(
        "site_id", "posexplode(sequence(stretch - 1, stretch + 1)) AS (step, stretch)"
    )
    required_keys = checkpoint(
        chunked_keys.join(
            required_chunks.groupBy(*chunk_key).agg(
                *to_aliased_columns({"is_reached": "any(step > 0)"})
            ),
            chunk_key,
        )
    )

    recomputed = _forecast(
        model,
        inputs.framed(
            complete_rows.join(required_keys, ROW_KEY, "left_semi"), ROW_KEY, [warm_up]
        ),
    )
    published = forecasts.read_near(required_keys, ROW_KEY).withColumnRenamed(
        PREDICTION_COL, "published"
    )
    compared = recomputed.join(
        required_keys.where("is_reached"), ROW_KEY, "left_semi"
    ).join(published, ROW_KEY, "left")
    upserts = compared.where(
        f"published IS NULL OR abs({PREDICTION_COL} - published) > {_CHANGE_TOLERANCE_MW}"
    )
    forecasts.add(
        upserts.select(*ROW_KEY, "first_prediction", PREDICTION_COL),
        absorbed=store.version,
    )


def _filter_to_affected_sites(
    inputs: ModelInputs, summaries: DataFrame, revised: DataFrame
) -> tuple[ModelInputs, DataFrame]:
    """Filter inputs and summaries to sites in the revised areas, keeping every area those sites have been in."""
    affected_rows = inputs.base.transform(make_key_filter(revised, "area_id", "ts"))
    base = inputs.base.transform(make_key_filter(affected_rows, "site_id", "ts"))
    area_filter = make_key_filter(base, "area_id", "ts")
    side_tables = {name: area_filter(df) for name, df in inputs.sides.items()}
    # Checkpoint to avoid merging the stored summaries' layers again on every read.
    summaries = checkpoint(area_filter(summaries))
    return (
        _with_frequency(replace(inputs, base=base, sides=side_tables), summaries),
        summaries,
    )


def _with_newly_completed_buckets(
    revised: DataFrame, summaries: DataFrame
) -> DataFrame:
    """Add each area's latest unrevised half-hour, which was unpublished if it was previously the final bucket."""
    unrevised = summaries.join(revised, ["area_id", "ts"], "left_anti")
    return revised.unionByName(
        unrevised.groupBy("area_id").agg(*to_aliased_columns({"ts": "max(ts)"}))
    )


def _with_frequency(inputs: ModelInputs, summaries: DataFrame) -> ModelInputs:
    return replace(
        inputs,
        sides={**inputs.sides, "frequency": publishable(pack_measures(summaries))},
    )


def _forecast(model: LinearModel, df: DataFrame) -> DataFrame:
    return model.score(as_examples(df).rows).select(*ROW_KEY, PREDICTION_COL)
