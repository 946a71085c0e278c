"""Calendar features and service-period flags for half-hourly battery readings."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from gridseries.functions.calendar import (
    LEGACY_CALENDAR,
    STANDARD_CALENDAR,
    CalendarRules,
    calendar_parts,
    cyclical_encodings,
    in_periods,
)
from gridseries.operators.columns import with_derived_columns, select_with_exprs
from gridseries.operators.intervals import join_active_totals
from gridseries.plans.sites.readings import (
    READING_KEY,
    validate_readings,
    prepared_readings,
)
from gridseries.sources.feeds import read_feed
from gridseries.sources.holidays import read_holidays
from gridseries.sources.output import accepted

# Periods (bounds inclusive) in which the fleet sold dynamic services instead of firm response.
DYNAMIC_PERIODS = (
    (datetime(2022, 8, 5), datetime(2022, 8, 31)),
    (datetime(2022, 11, 1), datetime(2022, 11, 30)),
    (datetime(2023, 2, 2), datetime(2023, 2, 28)),
    (datetime(2023, 6, 1), datetime(2023, 7, 1)),
)

CALENDAR_FEATURES = [*calendar_parts("ts"), "holiday", *cyclical_encodings("ts")]


def with_calendar(
    df: DataFrame, holidays: DataFrame, rules: CalendarRules = STANDARD_CALENDAR
) -> DataFrame:
    """Add the twenty calendar features of ``ts``. Holiday dates are deduplicated to avoid join fan-out."""
    holiday_dates = holidays.selectExpr(
        "holiday_date AS _date", "1 AS _holiday"
    ).distinct()
    flagged = with_derived_columns(df, {"_date": "date(ts)"}).join(
        holiday_dates, "_date", "left"
    )
    feature_exprs = (
        calendar_parts("ts", rules)
        | {"holiday": "coalesce(_holiday, 0)"}
        | cyclical_encodings("ts", rules)
    )
    return select_with_exprs(flagged, df.columns, feature_exprs)


def with_award_flag(readings: DataFrame, awards: DataFrame) -> DataFrame:
    """Add ``under_award``: 1 when an award for the row's unit covers ``ts`` (bounds inclusive), else 0."""
    bounds = ("delivery_start", "delivery_end")
    with_award_counts = join_active_totals(
        readings, "ts", awards, ["unit_name"], bounds, {"awards": "1"}, include_end=True
    )
    return select_with_exprs(
        with_award_counts, readings.columns, {"under_award": "int(awards IS NOT NULL)"}
    )


def calendar_features(
    spark: SparkSession, data_dir: str, *, rules: CalendarRules = STANDARD_CALENDAR
) -> DataFrame:
    """Derive calendar parts, working-time and holiday flags and cyclical encodings per half-hour."""
    readings = accepted(validate_readings(read_feed(spark, data_dir, "site_readings")))
    return with_calendar(
        readings.select(*READING_KEY).distinct(), read_holidays(spark, data_dir), rules
    )


def legacy_calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the calendar features under the legacy conventions, for models fitted on them."""
    return calendar_features(spark, data_dir, rules=LEGACY_CALENDAR)


def service_period_flag(
    spark: SparkSession,
    data_dir: str,
    *,
    periods: Sequence[tuple[datetime, datetime]] = DYNAMIC_PERIODS
) -> DataFrame:
    """Flag half-hours in a dynamic-service period, with separate flags for ``periods`` and the unit's awards."""
    readings = prepared_readings(
        read_feed(spark, data_dir, "site_readings"), measures=()
    )
    flag_exprs = {
        "in_dx": in_periods("ts", periods),
        "in_dx_whole_day": in_periods("ts", periods, whole_end_day=True),
        "under_award": "under_award",
    }
    return select_with_exprs(
        with_award_flag(readings, read_feed(spark, data_dir, "dc_awards")),
        READING_KEY,
        flag_exprs,
    )
