"""Clean the wide table of weather and battery output readings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from gridseries.functions.numbers import finite_or_null
from gridseries.functions.sql import quote
from gridseries.functions.times import parse_slash_time
from gridseries.operators.columns import (
    with_derived_columns,
    derive_with_pushdown_barrier,
    drop_matching_columns,
    select_with_exprs,
    require_columns,
)
from gridseries.operators.groups import latest_per_key
from gridseries.operators.series import TimeSeriesSpec, forward_fill
from gridseries.session import alongside
from gridseries.sources.feeds import read_feed, require_parsable_times
from gridseries.sources.output import TableWriter, accepted
from gridseries.sources.scratch import checkpoint

TARGET = "battery_output"
READING_KEY = ["site_id", "dataset", "ts"]

# Columns whose names contain one of these are not measures: IDs, tariffs, distant cities and station
# metadata. "id" also matches humidity and mid-level cloud, which the models do not use.
UNUSED_NAME_PARTS = (
    "id",
    "price",
    "brenmouth",
    "caldwyke",
    "timezone",
    "utc_offset",
    "longitude",
    "latitude",
    "population",
    "location",
    "elevation",
    "generationtime",
)

RAW_TIME_COLUMN = "utc_settlement_datetime"
# Timestamps are month-first in train files and day-first in test files.
READING_TIME = f"""CASE dataset
    WHEN 'train' THEN {parse_slash_time(RAW_TIME_COLUMN, day_first=False)}
    WHEN 'test' THEN {parse_slash_time(RAW_TIME_COLUMN, day_first=True)} END"""


def measure_columns(
    readings: DataFrame, unused: Sequence[str] = UNUSED_NAME_PARTS
) -> list[str]:
    """Return the weather and output columns that remain after pruning by name."""
    metadata_cols = (
        "reading_id",
        "site_id",
        "area_id",
        "unit_name",
        "dataset",
        RAW_TIME_COLUMN,
    )
    return [
        name
        for name in drop_matching_columns(readings, unused).columns
        if name not in metadata_cols
    ]


def validate_readings(readings: DataFrame) -> DataFrame:
    """Add the parsed ``ts`` and a ``problem`` column flagging unknown datasets and unparsable timestamps."""
    parsed = derive_with_pushdown_barrier(
        require_columns(readings, ["dataset", RAW_TIME_COLUMN], "site_readings"),
        {"ts": READING_TIME},
    )
    problem_expr = """CASE
        WHEN dataset NOT IN ('train', 'test') THEN 'unknown dataset'
        WHEN ts IS NULL THEN 'unparsable time' END"""
    return with_derived_columns(parsed, {"problem": problem_expr})


def deduplicate_readings(readings: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Return the latest valid reading per site, dataset and timestamp, with non-finite measures set to null."""
    measure_exprs = {name: finite_or_null(quote(name)) for name in measures}
    if TARGET in measure_exprs:
        measure_exprs[TARGET] = f"if(dataset = 'train', {measure_exprs[TARGET]}, NULL)"
    cleaned = select_with_exprs(
        accepted(validate_readings(readings)),
        [*READING_KEY, "reading_id", "area_id", "unit_name"],
        measure_exprs,
    )
    return latest_per_key(cleaned, READING_KEY, ["reading_id"])


def prepared_readings(
    readings: DataFrame, measures: Sequence[str] | None = None
) -> DataFrame:
    """Deduplicate the readings and forward-fill each measure, since weather is only reported on the hour."""
    measures = measure_columns(readings) if measures is None else measures
    deduplicated = deduplicate_readings(readings, measures).drop("reading_id")
    # Forward fill scans its input twice, so checkpoint unless the table is narrow enough to recompute cheaply.
    return forward_fill(
        checkpoint(deduplicated) if len(measures) > 1 else deduplicated,
        TimeSeriesSpec(("site_id", "dataset")),
        measures,
    )


def read_train_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the prepared training rows, with battery output as the only measure."""
    return prepared_readings(
        read_feed(spark, data_dir, "site_readings").where("dataset = 'train'"), [TARGET]
    )


def prepare_base(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    unused: Sequence[str] = UNUSED_NAME_PARTS,
    strict: bool = False,
) -> DataFrame:
    """Drop unused columns, parse timestamps, forward-fill nulls and write train and test readings separately.

    With ``strict``, a malformed timestamp fails the job.
    """
    readings = read_feed(spark, data_dir, "site_readings")
    writer = TableWriter(spark, output_dir)
    if strict:
        require_parsable_times(readings, "site_readings", RAW_TIME_COLUMN, READING_TIME)
    metadata = readings.select(
        "reading_id", "site_id", "area_id", "dataset", RAW_TIME_COLUMN
    )
    with alongside(
        spark, lambda: writer.quarantine("site_readings", validate_readings(metadata))
    ):
        prepared = prepared_readings(readings, measure_columns(readings, unused))
        return writer.table("prepared_base", prepared, split_by="dataset")
