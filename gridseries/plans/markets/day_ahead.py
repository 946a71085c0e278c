"""Hourly day-ahead wholesale prices."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from gridseries.functions.numbers import parse_number
from gridseries.functions.slots import HALF_HOUR
from gridseries.functions.times import parse_slash_time
from gridseries.operators.columns import (
    with_derived_columns,
    derive_with_pushdown_barrier,
    select_with_exprs,
)
from gridseries.operators.filters import split_by_time
from gridseries.operators.groups import latest_per_key
from gridseries.operators.series import TimeSeriesSpec, interpolate, upsample
from gridseries.session import alongside
from gridseries.sources.feeds import read_feed
from gridseries.sources.output import TableWriter, accepted
from gridseries.sources.scratch import checkpoint

# The last half-hour slots of the train and test periods.
TRAIN_END = datetime(2022, 11, 10, 23, 30)
TEST_END = datetime(2023, 6, 5, 23, 30)

PRICE_TIME = parse_slash_time("date_time", day_first=True)


def validate_prices(prices: DataFrame) -> DataFrame:
    """Parse ``date_time`` into ``ts``, setting ``problem`` where parsing fails."""
    return with_derived_columns(
        derive_with_pushdown_barrier(prices, {"ts": PRICE_TIME}),
        {"problem": "if(ts IS NULL, 'unparsable date_time', NULL)"},
    )


def half_hourly_prices(
    prices: DataFrame, train_end: datetime = TRAIN_END, test_end: datetime = TEST_END
) -> DataFrame:
    """Interpolate missing prices, upsample to half-hour slots and assign the train/test split.

    Interpolation runs before the split, so a test price can leak into a gap at the end of the training period.
    """
    series_spec = TimeSeriesSpec(("area_id",))
    valid_df = accepted(validate_prices(prices))
    typed_df = select_with_exprs(
        valid_df, ["area_id", "ts", "price_id"], {"price": parse_number("price_text")}
    )
    latest_prices = latest_per_key(typed_df, ["area_id", "ts"], ["price_id"]).drop(
        "price_id"
    )
    slots = upsample(
        checkpoint(interpolate(latest_prices, series_spec, "price")),
        series_spec,
        HALF_HOUR,
    )
    return split_by_time(slots, "ts", train_end, test_end).select(
        "area_id", "ts", "dataset", "price"
    )


def prepare_day_ahead(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    train_end: datetime = TRAIN_END,
    test_end: datetime = TEST_END,
) -> DataFrame:
    """Clean day-ahead prices, upsample to half-hour slots and write separate train and test partitions."""
    prices = read_feed(spark, data_dir, "day_ahead_prices")
    writer = TableWriter(spark, output_dir)
    with alongside(
        spark, lambda: writer.quarantine("day_ahead_prices", validate_prices(prices))
    ):
        return writer.table(
            "prepared_day_ahead",
            half_hourly_prices(prices, train_end, test_end),
            split_by="dataset",
        )
