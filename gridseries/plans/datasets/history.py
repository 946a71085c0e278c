"""Lag and rolling-window features for each area's dispatch and auction series."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from gridseries.functions.sql import quote
from gridseries.operators.columns import select_with_exprs
from gridseries.operators.history import (
    history_columns,
    history_feature_names,
    with_clock_history,
    with_row_history,
)
from gridseries.operators.series import TimeSeriesSpec
from gridseries.plans.datasets.alignment import (
    MODEL_SIDE_FEEDS,
    align_feeds,
    prepare_feeds,
)
from gridseries.plans.frequency.dispatch import half_hourly_dispatch
from gridseries.plans.frequency.features import (
    DISPATCH_FEATURES,
    FREQUENCY_STATISTICS,
    STATISTIC_EXPRS,
)
from gridseries.plans.frequency.samples import read_samples
from gridseries.sources.output import TableWriter

# Input series for the forecast's history features. Battery output is excluded.
HISTORY_INPUTS = [
    "disp_ffr_percent_sum",
    "disp_dcl_percent_sum",
    "disp_dch_percent_sum",
    "delta_freq_sum",
    "disp_ffr_percent_mean",
    "disp_ffr_percent_max",
    "disp_ffr_percent_min",
    "cleared_volume_dcl",
    "cleared_volume_dch",
]
HISTORY_FEATURES = history_feature_names(sorted(HISTORY_INPUTS))
# Map each array column in the feature tables to its element names.
PACKED_FEATURES = {"frequency_stats": FREQUENCY_STATISTICS, "history": HISTORY_FEATURES}


def packed_features(df: DataFrame) -> dict[str, list[str]]:
    """Map each packed array column to its element names, preferring column metadata (set on ``history``)."""
    fields = (field for field in df.schema if field.name in PACKED_FEATURES)
    return {
        field.name: field.metadata.get("elements", PACKED_FEATURES[field.name])
        for field in fields
    }


def column_of(feature: str, packed: Mapping[str, list[str]] = PACKED_FEATURES) -> str:
    """Return the name of the array column containing a feature, or the feature name if it is not packed."""
    return next(
        (column for column, elements in packed.items() if feature in elements), feature
    )


def feature_expr(
    feature: str, packed: Mapping[str, list[str]] = PACKED_FEATURES
) -> str:
    """Return the SQL expression for a feature stored as a top-level column or an array element."""
    column = column_of(feature, packed)
    return (
        quote(feature)
        if column == feature
        else f"{column}[{packed[column].index(feature)}]"
    )


def with_input_history(
    aligned: DataFrame,
    series_spec: TimeSeriesSpec,
    warm_up: Sequence[DataFrame] = (),
    inputs: Sequence[str] = HISTORY_INPUTS,
) -> DataFrame:
    """Add ``frame_rows`` and the ``history`` array, which holds twelve features per input, sorted by name."""
    inputs = sorted(inputs)
    features_df = with_row_history(
        aligned,
        series_spec,
        [f"double({_input_expr(name)})" for name in inputs],
        warm_up,
    )
    return features_df.withMetadata(
        "history", {"elements": history_feature_names(inputs)}
    )


def build_area_history(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Compute ``history`` for the nine inputs per area, over the half-hours that have frequency features."""
    aligned = align_feeds(feeds["frequency"], {"auctions": feeds["auctions"]})
    inputs_df = select_with_exprs(
        aligned, ["area_id", "ts"], {name: _input_expr(name) for name in HISTORY_INPUTS}
    )
    return with_row_history(
        inputs_df, TimeSeriesSpec(("area_id",)), sorted(HISTORY_INPUTS)
    ).drop("frame_rows")


def history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 108 lag, difference and rolling-window features per area, as an array sorted by name."""
    return build_area_history(
        prepare_feeds(data_dir, TableWriter(spark), MODEL_SIDE_FEEDS)
    )


def history_features_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute dispatch lags and rolling statistics over time-based windows, so gaps do not extend the lookback."""
    dispatch = half_hourly_dispatch(read_samples(spark, data_dir))
    features_df = with_clock_history(
        dispatch, TimeSeriesSpec(("area_id",)), DISPATCH_FEATURES
    )
    return select_with_exprs(
        features_df,
        ["area_id", "ts"],
        {"slots_24h": "frame_rows"} | history_columns(DISPATCH_FEATURES),
    )


def _input_expr(name: str) -> str:
    """Return the SQL expression for a series in the prepared feeds, where frequency statistics are still packed."""
    return STATISTIC_EXPRS.get(name, quote(name))
