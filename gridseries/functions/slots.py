"""Regular time grids represented as integer slot numbers.

Slot ``n`` starts ``n`` steps after ``ORIGIN``, a fixed midnight earlier than any real timestamp.
Grouping, joining and counting on these integers is exact and independent of time zones.
"""

from datetime import datetime, timedelta

from gridseries.functions.sql import literal

MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HALF_HOUR = timedelta(minutes=30)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
WEEK = timedelta(weeks=1)

ORIGIN = datetime(1, 1, 1)


def slot_of(time: str, step: timedelta) -> str:
    """Return the slot containing ``time``, i.e. the last slot that starts at or before it."""
    return steps_between(literal(ORIGIN), time, step)


def slot_from(time: str, step: timedelta) -> str:
    """Return the first slot that starts at or after ``time``."""
    return f"((({time}) - {literal(ORIGIN)} + {literal(step - MICROSECOND)}) div {literal(step)})"


def slot_before(time: str, step: timedelta) -> str:
    """Return the last slot that starts strictly before ``time``."""
    return f"({slot_from(time, step)} - 1)"


def slot_start(slot: str, step: timedelta) -> str:
    """Return the start timestamp of a slot."""
    return f"({literal(ORIGIN)} + ({slot}) * {literal(step)})"


def bucket_start(time: str, step: timedelta, offset: timedelta = timedelta()) -> str:
    """Return the start of the bucket containing ``time``, with buckets aligned to midnight plus ``offset``.

    Uses Spark's tumbling window. This is the cheapest way to bucket a large table, but it drops
    rows with a null timestamp and can be used only once per projection.
    """
    window_duration, start_offset = (
        f"'{interval // MICROSECOND} microseconds'" for interval in (step, offset)
    )
    return f"window({time}, {window_duration}, {window_duration}, {start_offset}).start"


def steps_between(start: str, end: str, step: timedelta) -> str:
    """Return the number of whole steps from ``start`` to ``end``."""
    return f"((({end}) - ({start})) div {literal(step)})"


def slot_number(time: datetime, step: timedelta) -> int:
    """Return the slot containing a Python datetime, matching :func:`slot_of`."""
    return (time - ORIGIN) // step
