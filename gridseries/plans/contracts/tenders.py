"""Capacity and bid outcome analysis of the archived monthly tenders."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from gridseries.functions.numbers import finite_or_null, parse_number
from gridseries.functions.slots import DAY, HALF_HOUR, slot_number, slot_of
from gridseries.functions.sql import (
    array_of,
    is_between,
    literal,
    to_aliased_columns,
    struct_of,
)
from gridseries.operators.columns import (
    with_derived_columns,
    derive_with_pushdown_barrier,
    fill_nulls,
    select_with_exprs,
)
from gridseries.operators.filters import drop_null_rows, filter_equal
from gridseries.operators.grids import time_spine
from gridseries.operators.intervals import active_totals
from gridseries.plans.contracts.ledger import TENDER_BOUNDS
from gridseries.plans.contracts.reports import ACCEPTED, TENDER_MW
from gridseries.plans.contracts.tabulation import FIRST_DAY, LAST_DAY
from gridseries.sources.feeds import read_feed
from gridseries.sources.holidays import read_holidays

DAY_TYPES = ("weekday", "saturday", "sunday")
WINDOW_MW_COLUMNS = ("primary_05_mw", "secondary_05_mw", "high_05_mw")

_SLOTS_PER_DAY = DAY // HALF_HOUR


def compute_window_capacity(
    tenders: DataFrame, holidays: DataFrame, first_day: datetime, last_day: datetime
) -> DataFrame:
    """Count accepted tenders and sum their MW per half-hour, within each tender's daily availability windows.

    Tenders with the same date range and windows are pre-aggregated before being exploded to one row per day.
    """
    # Include the previous day, since an overnight window can extend into the reporting range.
    lookback_day = first_day - DAY
    lookback_day_number = slot_number(lookback_day, DAY)
    valid_tenders = derive_with_pushdown_barrier(
        filter_equal(tenders, "status", ACCEPTED), TENDER_BOUNDS
    ).where("start_ts <= end_ts")
    group_exprs = {
        "first_day": f"greatest({slot_of('start_ts', DAY)}, {lookback_day_number})",
        "last_day": f"least({slot_of('end_ts', DAY)}, {slot_number(last_day, DAY)})",
        "windows": array_of(map(_window_slots, DAY_TYPES)),
    }
    agg_exprs = {"tenders": "count(*)"} | {
        name: f"sum({finite_or_null(name)})" for name in WINDOW_MW_COLUMNS
    }
    schedule_totals = (
        valid_tenders.groupBy(*to_aliased_columns(group_exprs))
        .agg(*to_aliased_columns(agg_exprs))
        .where("first_day <= last_day")
    )

    day_type_lookup = literal(_day_type_indices(holidays, lookback_day, last_day))
    daily_windows = with_derived_columns(
        with_derived_columns(
            schedule_totals, {"day": "explode(sequence(first_day, last_day))"}
        ),
        {
            "today": f"windows[{day_type_lookup}[day - {lookback_day_number}]]",
            "yesterday": f"if(day > first_day, windows[{day_type_lookup}[day - {lookback_day_number + 1}]], NULL)",
        },
    )
    # Start no earlier than the end of the previous day's window to avoid double-counting overlaps.
    slot_bounds = (
        f"day * {_SLOTS_PER_DAY} + greatest(today.opens, yesterday.closes - {_SLOTS_PER_DAY})",
        f"day * {_SLOTS_PER_DAY} + today.closes - 1",
    )
    slot_totals = active_totals(
        daily_windows, (), slot_bounds, HALF_HOUR, {name: name for name in agg_exprs}
    )
    half_hour_spine = time_spine(
        tenders.sparkSession, first_day, last_day + DAY - HALF_HOUR, HALF_HOUR
    )
    return fill_nulls(half_hour_spine.join(slot_totals, "ts", "left"), agg_exprs)


def tender_frame_capacity(
    spark: SparkSession,
    data_dir: str,
    *,
    first_day: datetime = FIRST_DAY,
    last_day: datetime = LAST_DAY,
) -> DataFrame:
    """Sum accepted tender capacity by half-hour, applying weekday, Saturday and Sunday availability windows."""
    tenders = read_feed(spark, data_dir, "tender_bids")
    holidays = read_holidays(spark, data_dir)
    return compute_window_capacity(tenders, holidays, first_day, last_day)


def tender_outcome_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each company's bids per monthly tender, deduplicating bids from reports loaded more than once."""
    tenders = drop_null_rows(
        read_feed(spark, data_dir, "tender_bids"), ["tender_ref", "company_name"]
    )
    # Deduplicate on a row hash to avoid shuffling long comments. Adding 0 normalizes -0 to 0.
    hash_input = struct_of(
        column for column in tenders.columns if column != "file_name"
    )
    bids = select_with_exprs(
        with_derived_columns(tenders, {name: f"{name} + 0D" for name in TENDER_MW}),
        (),
        {
            "digest": f"sha2(to_json({hash_input}), 256)",
            "tender_round": "substring_index(tender_ref, '.', 1)",
            "company": "trim(company_name)",
            "outcome": "lower(trim(status))",
            "mw": finite_or_null("primary_05_mw"),
            "fee": parse_number("availability_fee"),
        },
    )
    priced_bid_filter = (
        "FILTER (WHERE outcome = 'accepted' AND fee IS NOT NULL AND mw > 0)"
    )
    agg_exprs = {
        "bids": "count(*)",
        "accepted": "count_if(outcome = 'accepted')",
        "rejected": "count_if(outcome = 'rejected')",
        "accepted_mw": "coalesce(sum(mw) FILTER (WHERE outcome = 'accepted'), 0D)",
        "fee_per_mw": f"sum(fee) {priced_bid_filter} / sum(mw) {priced_bid_filter}",
    }
    return (
        bids.distinct()
        .groupBy("tender_round", "company")
        .agg(*to_aliased_columns(agg_exprs))
    )


def _window_slots(frame: str) -> str:
    """Build SQL for a day type's availability window as end-exclusive half-hour offsets from midnight.

    The expression is null if the window is not offered or its times are invalid.
    """
    start_column = f"{frame}_from"
    end_column = f"{frame}_to"

    def ceil_to_slot(hhmm: str) -> str:
        return f"(({hhmm} div 100 * 60 + {hhmm} % 100 + 29) div 30)"

    is_valid = " AND ".join(
        f"{hhmm} BETWEEN 0 AND 2359 AND {hhmm} % 100 < 60"
        for hhmm in (start_column, end_column)
    )
    end_slot = f"{ceil_to_slot(end_column)} + if({end_column} <= {start_column}, {_SLOTS_PER_DAY}, 0)"
    return f"if({is_valid}, named_struct('opens', {ceil_to_slot(start_column)}, 'closes', {end_slot}), NULL)"


def _day_type_indices(
    holidays: DataFrame, first_day: datetime, last_day: datetime
) -> list[int]:
    """Return the ``DAY_TYPES`` index for each day in the range, treating holidays as Sundays."""
    holidays_in_range = holidays.where(
        is_between("holiday_date", first_day.date(), last_day.date())
    )
    holiday_dates = {
        row.holiday_date
        for row in holidays_in_range.select("holiday_date").distinct().collect()
    }
    days = [
        first_day.date() + offset * DAY
        for offset in range((last_day - first_day).days + 1)
    ]
    weekend_day_types = {5: "saturday", 6: "sunday"}
    return [
        DAY_TYPES.index(
            "sunday"
            if day in holiday_dates
            else weekend_day_types.get(day.weekday(), "weekday")
        )
        for day in days
    ]
