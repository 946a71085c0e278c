"""Public holiday calendar."""

from datetime import date

from pandas.tseries import holiday
from pyspark.sql import DataFrame, SparkSession

from gridseries.session import LOG
from gridseries.sources.feeds import read_feed
from gridseries.sources.output import create_small_dataframe

# Recurring bank holidays in England and Wales. Holidays that fall on a weekend are observed on a weekday.
_BANK_HOLIDAYS = [
    holiday.Holiday("New Year's Day", month=1, day=1, observance=holiday.next_monday),
    holiday.GoodFriday,
    holiday.EasterMonday,
    holiday.Holiday(
        "Early May bank holiday",
        month=5,
        day=1,
        offset=holiday.DateOffset(weekday=holiday.MO(1)),
    ),
    holiday.Holiday(
        "Spring bank holiday",
        month=5,
        day=31,
        offset=holiday.DateOffset(weekday=holiday.MO(-1)),
    ),
    holiday.Holiday(
        "Summer bank holiday",
        month=8,
        day=31,
        offset=holiday.DateOffset(weekday=holiday.MO(-1)),
    ),
    holiday.Holiday("Christmas Day", month=12, day=25, observance=holiday.next_monday),
    holiday.Holiday(
        "Boxing Day", month=12, day=26, observance=holiday.next_monday_or_tuesday
    ),
]


def bank_holidays(
    spark: SparkSession, first_year: int = 1990, last_year: int = 2070
) -> DataFrame:
    """Return the recurring bank holidays in England and Wales. One-off holidays must be supplied in a feed."""
    date_range = date(first_year, 1, 1), date(last_year, 12, 31)
    rows = [
        (day.date(), rule.name)
        for rule in _BANK_HOLIDAYS
        for day in rule.dates(*date_range)
    ]
    return create_small_dataframe(spark, rows, "holiday_date date, holiday_name string")


def read_holidays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``public_holidays`` feed, falling back to the recurring bank holidays if it is missing."""
    try:
        return read_feed(spark, data_dir, "public_holidays")
    except FileNotFoundError:
        LOG.warning(
            "%s has no public_holidays; using the bank holidays of England and Wales",
            data_dir,
        )
        return bank_holidays(spark)
