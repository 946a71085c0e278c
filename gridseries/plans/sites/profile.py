"""Profile battery readings: outliers, idle periods and distributions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from gridseries.functions.numbers import finite_or_null, is_finite
from gridseries.functions.slots import HALF_HOUR
from gridseries.functions.sql import (
    array_of,
    is_between,
    literal,
    to_aliased_columns,
    quote,
)
from gridseries.operators.columns import with_derived_columns, union_by_name
from gridseries.operators.filters import filter_within_sigma
from gridseries.operators.series import TimeSeriesSpec, label_runs
from gridseries.plans.sites.readings import TARGET, read_train_outputs
from gridseries.sources.feeds import read_feed
from gridseries.sources.scratch import checkpoint

# Output range in MW (bounds inclusive) of a battery that is switched on but not responding.
IDLE_BAND = (0.022, 0.03)

QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
# The relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 500
# Limit the quantile sketches per task so Spark does not fall back from hash to sort-based aggregation.
COLUMNS_PER_SCAN = 12


def profile_columns(df: DataFrame, group_col: str, columns: Sequence[str]) -> DataFrame:
    """Compute counts, min, max and approximate quantiles of each column's finite values per ``group_col``.

    Columns are scanned in parallel, disjoint batches, so no value is read twice.
    """
    quantiles_expr = f"percentile_approx(value, {literal(list(QUANTILES.values()))}, {QUANTILE_ACCURACY})"
    agg_exprs = {
        "filled": "count(value)",
        "missing": "count(*) - count(value)",
        "min_value": "min(value)",
        "max_value": "max(value)",
    } | {name: f"{quantiles_expr}[{index}]" for index, name in enumerate(QUANTILES)}

    def profile_batch(batch_cols: Sequence[str]) -> DataFrame:
        array_expr = array_of(finite_or_null(quote(name)) for name in batch_cols)
        unpivoted = df.selectExpr(
            quote(group_col), f"posexplode({array_expr}) AS (place, value)"
        )
        label_exprs = {"column_name": f"{literal(list(batch_cols))}[place]"}
        return (
            unpivoted.groupBy(group_col, "place")
            .agg(*to_aliased_columns(label_exprs | agg_exprs))
            .drop("place")
        )

    batch_starts = range(0, len(columns), COLUMNS_PER_SCAN)
    return union_by_name(
        profile_batch(columns[start : start + COLUMNS_PER_SCAN])
        for start in batch_starts
    )


def feature_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every double column of the raw readings, to compare the train and test periods."""
    readings = read_feed(spark, data_dir, "site_readings")
    return profile_columns(
        readings,
        "dataset",
        [name for name, dtype in readings.dtypes if dtype == "double"],
    )


def output_sigma_filter(
    spark: SparkSession, data_dir: str, *, sigmas: float = 2.0
) -> DataFrame:
    """Remove per-battery outliers from the raw training outputs; test rows are not filtered."""
    readings = read_feed(spark, data_dir, "site_readings").select(
        "reading_id", "site_id", "dataset", TARGET
    )
    train = readings.where(f"dataset = 'train' AND {is_finite(TARGET)}")
    inliers = filter_within_sigma(
        train, ["site_id"], TARGET, sigmas, spread_by="reading_id"
    )
    with_stats = inliers.selectExpr(
        *readings.columns, "group_mean AS output_mean", "group_std AS output_std"
    )
    return union_by_name([with_stats, readings.where("dataset = 'test'").drop(TARGET)])


def idle_output_runs(
    spark: SparkSession, data_dir: str, *, band: tuple[float, float] = IDLE_BAND
) -> DataFrame:
    """Find each battery's runs of consecutive half-hours in the idle band, which are excluded from training."""
    outputs = read_train_outputs(spark, data_dir).select("site_id", "ts", TARGET)
    states = checkpoint(
        with_derived_columns(
            outputs, {"idle": f"if({is_between(TARGET, *band)}, true, NULL)"}
        )
    )
    runs = label_runs(
        states, TimeSeriesSpec(("site_id",)), "idle", (HALF_HOUR, HALF_HOUR)
    )
    agg_exprs = {
        "last_ts": "max(ts)",
        "slots": "count(*)",
        "mean_output": f"avg({TARGET})",
    }
    return (
        runs.groupBy("site_id", "run_start")
        .agg(*to_aliased_columns(agg_exprs))
        .withColumnRenamed("run_start", "first_ts")
    )
