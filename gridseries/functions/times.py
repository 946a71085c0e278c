"""Parsers for the date and timestamp formats used in the feeds.

Timestamps are ``timestamp_ntz`` and never use the session time zone, so wall-clock times inside
a daylight-saving gap are preserved. Malformed or invalid values return null; wrap a parser in
:func:`raise_if_unparsed` to fail the job instead.
"""

from datetime import date

from gridseries.functions.numbers import matches
from gridseries.functions.sql import literal

SPREADSHEET_EPOCH = date(1899, 12, 30)

_YEAR = r"(?!0000)[0-9]{4}"
_ISO_DATE = _YEAR + r"-[0-9]{2}-[0-9]{2}"
_ISO_TIME = _ISO_DATE + r"T[0-9]{2}:[0-9]{2}:[0-9]{2}"
_FRACTION = r"(?:\.[0-9]+)"
_OFFSET = r"(Z|[+-][0-9]{2}:[0-9]{2})"
_SLASH_DATE = rf"([0-9]{{1,2}})/([0-9]{{1,2}})/({_YEAR})"
_HOUR_MINUTE = r" [0-9]{1,2}:[0-9]{2}"


def parse_iso_date(text: str) -> str:
    """Parse ``yyyy-MM-dd`` as a date."""
    return f"CASE WHEN {matches(text, _ISO_DATE)} THEN try_cast({text} AS date) END"


def parse_iso_time(text: str, *, fraction: bool = False, offset: bool = False) -> str:
    """Parse ``yyyy-MM-ddTHH:mm:ss`` as a wall-clock timestamp.

    ``fraction`` allows fractional seconds and ``offset`` allows a UTC offset. The offset is dropped, not applied.
    """
    pattern = (
        _ISO_TIME
        + (f"{_FRACTION}?" if fraction else "")
        + (f"{_OFFSET}?" if offset else "")
    )
    return (
        f"CASE WHEN {matches(text, pattern)} THEN try_cast({text} AS timestamp_ntz) END"
    )


def parse_iso_time_to_utc(text: str, default_timezone: str) -> str:
    """Parse an ISO timestamp and convert it to UTC using its offset, or ``default_timezone`` if it has none.

    Ambiguous local times resolve to the earlier instant, and times in a DST gap shift forward by the gap length.
    """
    utc_offset = f"regexp_substr({text}, {literal(_OFFSET + '$')})"
    local_time = parse_iso_time(text, fraction=True, offset=True)
    return f"convert_timezone(coalesce({utc_offset}, {literal(default_timezone)}), 'UTC', {local_time})"


def parse_slash_time(text: str, *, day_first: bool) -> str:
    """Parse ``d/M/yyyy H:mm`` or ``M/d/yyyy H:mm``, with or without leading zeros."""
    timestamp = f"try_cast({_to_year_first(text, day_first)} AS timestamp_ntz)"
    return f"CASE WHEN {matches(text, _SLASH_DATE + _HOUR_MINUTE)} THEN {timestamp} END"


def parse_report_date(text: str) -> str:
    """Parse ``d/M/yyyy`` or a five-digit spreadsheet serial number as a date."""
    return (
        f"CASE WHEN {matches(text, _SLASH_DATE)} THEN try_cast({_to_year_first(text, True)} AS date)"
        f" WHEN {matches(text, '[0-9]{5}')}"
        f" THEN date_add({literal(SPREADSHEET_EPOCH)}, try_cast({text} AS int)) END"
    )


def is_malformed(text: str, parsed: str) -> str:
    """Check whether a non-null, non-empty string failed to parse."""
    return f"coalesce({text} != '' AND ({parsed}) IS NULL, false)"


def raise_if_unparsed(parsed: str, text: str) -> str:
    """Return ``parsed``, failing the job if ``text`` could not be parsed. Null input stays null."""
    error_expr = f"raise_error(concat('cannot parse \"', {text}, '\"'))"
    return f"CASE WHEN {text} IS NOT NULL THEN coalesce({parsed}, {error_expr}) END"


def _to_year_first(text: str, day_first: bool) -> str:
    replacement = "$3-$2-$1" if day_first else "$3-$1-$2"
    return f"regexp_replace({text}, {literal(_SLASH_DATE)}, {literal(replacement)})"
