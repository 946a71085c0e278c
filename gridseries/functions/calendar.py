"""Calendar features, service periods and trading-day EFA blocks."""

import math
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import datetime, timedelta

from gridseries.functions.slots import DAY, HALF_HOUR, MICROSECOND, slot_of
from gridseries.functions.sql import is_between, literal

# A trading day is six four-hour EFA blocks and starts an hour before midnight.
EFA_BLOCK = timedelta(hours=4)
EFA_LEAD = timedelta(hours=1)
BLOCKS_PER_DAY = DAY // EFA_BLOCK
SLOTS_PER_BLOCK = EFA_BLOCK // HALF_HOUR


@dataclass(frozen=True)
class CalendarRules:
    """Configuration for the winter flag and the cyclical encodings.

    Attributes:
        winter_season: Season number flagged as winter; season 1 is December to February.
        full_turn: Angle passed to sine and cosine for one full cycle.
        month_days: Fixed number of days per month, or ``None`` to use the actual month length.
    """

    winter_season: int = 1
    full_turn: float = math.tau
    month_days: int | None = None


STANDARD_CALENDAR = CalendarRules()
# Legacy feature tables flagged autumn as winter, used degrees instead of radians and assumed 31-day months.
LEGACY_CALENDAR = CalendarRules(winter_season=4, full_turn=360.0, month_days=31)


def calendar_parts(
    time: str, rules: CalendarRules = STANDARD_CALENDAR
) -> dict[str, str]:
    """Extract integer date parts and 0/1 flags from a timestamp. Weeks are ISO weeks and Monday is day 0."""
    season = f"int(month({time}) % 12 div 3 + 1)"
    return {
        "year": f"year({time})",
        "season": season,
        "is_winter": f"int({season} = {rules.winter_season})",
        "month": f"month({time})",
        "week_of_year": f"weekofyear({time})",
        "day": f"dayofmonth({time})",
        "dayofweek": f"weekday({time})",
        "hour": f"hour({time})",
        "minute": f"minute({time})",
        "is_wknd": f"int(weekday({time}) >= 5)",
        "is_working_hr": f"int(hour({time}) BETWEEN 8 AND 19)",
        "is_lunch_hr": f"int(hour({time}) = 13)",
    }


def cyclical_encodings(
    time: str, rules: CalendarRules = STANDARD_CALENDAR
) -> dict[str, str]:
    """Return the decimal hour and the sine (``_x``) and cosine (``_y``) encodings of hour, day and month."""
    decimal_hour = f"(hour({time}) + minute({time}) / 60)"
    month_days = rules.month_days or f"dayofmonth(last_day({time}))"
    cycle_fractions = {
        "hour": f"{decimal_hour} / 24",
        "day": f"dayofmonth({time}) / {month_days}",
        "month": f"month({time}) / 12",
    }
    return {"hourmin": decimal_hour} | {
        f"{cycle}_{axis}": f"{function}({literal(rules.full_turn)} * ({fraction}))"
        for cycle, fraction in cycle_fractions.items()
        for axis, function in (("x", "sin"), ("y", "cos"))
    }


def in_periods(
    time: str,
    periods: Iterable[tuple[datetime, datetime]],
    *,
    whole_end_day: bool = False,
) -> str:
    """Return 1 if ``time`` falls within any period (bounds inclusive), otherwise 0.

    ``whole_end_day`` extends each period to include the 24 hours starting at its end timestamp.
    """
    end_offset = DAY - MICROSECOND if whole_end_day else timedelta()
    conditions = [is_between(time, start, end + end_offset) for start, end in periods]
    return f"if({' OR '.join(conditions) or 'false'}, 1, 0)"


def efa_block_index(time: str) -> str:
    """Return the global index of the EFA block containing ``time``."""
    return slot_of(f"{time} + {literal(EFA_LEAD)}", EFA_BLOCK)


def efa_counters(time: str) -> dict[str, str]:
    """Return the block index within the trading day (0 to 5) and the half-hour index within the block (0 to 7)."""
    half_hour_slot = slot_of(f"{time} + {literal(EFA_LEAD)}", HALF_HOUR)
    return {
        "efa_block_count": f"int({efa_block_index(time)} % {BLOCKS_PER_DAY})",
        "efa_hh_count": f"int({half_hour_slot} % {SLOTS_PER_BLOCK})",
    }


def positional_efa_counters(
    position: str, *, lead: int = 2, cycle: int = 12, lead_block: int = 5
) -> dict[str, str]:
    """Return the EFA counters used by legacy feature tables, counted from the first half-hour of a series.

    The first ``lead`` half-hours belong to ``lead_block``; after that, the block index wraps every ``cycle`` blocks.
    """
    offset = f"(({position}) - {lead})"
    return {
        "efa_block_count": f"int(if({offset} < 0, {lead_block}, {offset} div {SLOTS_PER_BLOCK} % {cycle}))",
        "efa_hh_count": f"int(pmod({offset}, {SLOTS_PER_BLOCK}))",
    }
