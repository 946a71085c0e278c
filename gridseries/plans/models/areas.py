"""Per-area forecasting models that can use each area's prices and generating units as features."""

from pyspark.sql import DataFrame, SparkSession

from gridseries.functions.sql import literal, to_aliased_columns
from gridseries.ml.examples import FEATURES_COL, PREDICTION_COL, Examples
from gridseries.ml.grouped import predict_by_group, fit_ridge_by_group
from gridseries.ml.validation import scores_by
from gridseries.operators.columns import (
    with_derived_columns,
    select_with_exprs,
    union_by_name,
    with_constants,
)
from gridseries.operators.groups import join_summary
from gridseries.operators.series import TimeSeriesSpec, with_row_number
from gridseries.plans.datasets.history import HISTORY_INPUTS
from gridseries.plans.datasets.settings import (
    DEFAULT_FILTERS,
    SIDE_FEEDS,
    FeatureSettings,
    settings_to_json,
)
from gridseries.plans.datasets.tables import ROW_KEY, ModelInputs
from gridseries.plans.markets.generation import UNIT_QUANTITIES
from gridseries.plans.models.features import as_examples
from gridseries.plans.models.fitting import FIT_ROWS_FILTER
from gridseries.plans.sites.readings import READING_KEY, TARGET
from gridseries.session import run_concurrently
from gridseries.sources.output import TableWriter

ALL_SOURCES = FeatureSettings(
    SIDE_FEEDS, (*HISTORY_INPUTS, "day_ahead_price"), periods_from_awards=True
)

_DAILY_PRICE_FEATURE = "day_ahead_price_avg_24h"


def all_sources_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    features: FeatureSettings = ALL_SOURCES,
) -> DataFrame:
    """Train, score and save a ridge model per area, using all feeds and the given feature settings.

    Each model is fitted on the earliest 70% of its area's training rows. Every prepared reading is returned with its
    ``subset``: fit, holdout, test, or dropped if it is in neither feature table. Both feature tables, the per-area
    ``scores``, and the ``models`` with their feature names and settings are written to ``area_forecast/``.
    """
    writer = TableWriter(spark, output_dir)
    inputs = ModelInputs.prepare(data_dir, writer, features)
    forecast_writer = TableWriter(spark, writer.path("area_forecast"))
    training_df, scoring_df = run_concurrently(
        spark,
        [
            lambda: forecast_writer.table(
                "training_table", inputs.training_rows(labels=["area_id"])
            ),
            lambda: forecast_writer.table(
                "scoring_table", inputs.scoring_rows(labels=["area_id"])
            ),
        ],
    )
    train_examples = _build_area_examples(_split_by_time(training_df))
    test_examples = _build_area_examples(with_constants(scoring_df, {"subset": "test"}))
    fitted_models = fit_ridge_by_group(train_examples.where(FIT_ROWS_FILTER), "area_id")
    models_with_feature_names = fitted_models.join(
        _feature_names(training_df, train_examples.names), "area_id"
    )
    models = forecast_writer.table(
        "models",
        with_constants(
            models_with_feature_names,
            {"settings": settings_to_json(features, DEFAULT_FILTERS)},
        ),
    )

    scored_df = predict_by_group(
        models,
        Examples(
            union_by_name([train_examples.rows, test_examples.rows]),
            ROW_KEY,
            train_examples.names,
        ),
        "area_id",
    )
    price_expr = (
        f"{FEATURES_COL}[{train_examples.names.index(_DAILY_PRICE_FEATURE)}]"
        if _DAILY_PRICE_FEATURE in train_examples.names
        else "double(NULL)"
    )
    derived_exprs = {
        "dataset": "if(subset = 'test', 'test', 'train')",
        _DAILY_PRICE_FEATURE: price_expr,
    }
    forecasts = select_with_exprs(
        scored_df, [*ROW_KEY, "subset", PREDICTION_COL], derived_exprs
    )
    joined_df = inputs.base.join(forecasts.hint("merge"), READING_KEY, "left")
    columns = [
        *READING_KEY,
        "area_id",
        "coalesce(subset, 'dropped') AS subset",
        TARGET,
        _DAILY_PRICE_FEATURE,
        PREDICTION_COL,
    ]
    predictions = forecast_writer.table("predictions", joined_df.selectExpr(*columns))
    evaluation_df = predictions.where(
        f"dataset = 'train' AND {PREDICTION_COL} IS NOT NULL"
    ).withColumnRenamed(TARGET, "label")
    forecast_writer.table("scores", scores_by(evaluation_df, "area_id", "subset"))
    return predictions


def _split_by_time(training_df: DataFrame) -> DataFrame:
    """Add ``subset`` from a chronological split per area. Only the keys are sorted, to avoid shuffling the features."""
    ranked_keys = with_row_number(
        training_df.select("area_id", *ROW_KEY),
        TimeSeriesSpec(("area_id",)),
        "_place",
        ties=["site_id"],
    )
    row_counts = training_df.groupBy("area_id").agg(
        *to_aliased_columns({"_rows": "count(*)"})
    )
    first_holdout_rows = join_summary(ranked_keys, row_counts, ["area_id"], "ts").where(
        "_place = 7 * _rows div 10"
    )
    cutoffs = select_with_exprs(
        first_holdout_rows, ["area_id"], {"_cut": "struct(ts, site_id)"}
    )
    subset_exprs = {"subset": "if(struct(ts, site_id) < _cut, 'fit', 'holdout')"}
    return select_with_exprs(
        join_summary(training_df, cutoffs, ["area_id"], "ts"),
        training_df.columns,
        subset_exprs,
    )


def _build_area_examples(df: DataFrame) -> Examples:
    """Assemble the named features shared by all areas, followed by the area's unit quantities."""
    passthrough_cols = [
        name for name in ("area_id", "subset", UNIT_QUANTITIES) if name in df.columns
    ]
    examples = as_examples(df, without=passthrough_cols, carry=passthrough_cols)
    if UNIT_QUANTITIES not in passthrough_cols:
        return examples
    assembled_df = with_derived_columns(
        examples.rows,
        {FEATURES_COL: f"concat({FEATURES_COL}, map_values({UNIT_QUANTITIES}))"},
    )
    return Examples(assembled_df.drop(UNIT_QUANTITIES), examples.key, examples.names)


def _feature_names(training_df: DataFrame, shared_names: list[str]) -> DataFrame:
    unit_names_expr = (
        f"any_value(map_keys({UNIT_QUANTITIES}))"
        if UNIT_QUANTITIES in training_df.columns
        else "array()"
    )
    return training_df.groupBy("area_id").agg(
        *to_aliased_columns(
            {"feature_names": f"concat({literal(shared_names)}, {unit_names_expr})"}
        )
    )
