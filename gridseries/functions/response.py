"""Battery response curves and dispatched power for each frequency-response service."""

from collections.abc import Sequence
from typing import NamedTuple

from gridseries.functions.sql import literal

NOMINAL_HZ = 50.0
DEADBAND_HZ = 0.015
KNEE_HZ = 0.2
BATTERY_MW = 32.0
SECONDS_PER_HALF_HOUR = 1800

AUCTIONED_SERVICES = ("DCL", "DCH", "DML", "DMH", "DRL", "DRH")
TENDERED_SERVICE = "FFR"


class Segment(NamedTuple):
    """Linear curve segment with response ``slope * deviation + intercept`` when ``deviation <test> limit``."""

    test: str
    limit: float
    slope: float
    intercept: float


Curve = Sequence[Segment]

# Maps frequency deviation in Hz to percent of contracted power; positive is export. The first
# matching segment is used, and the response is 0 if none matches.
CURVES: dict[str, Curve] = {
    "DCL": (
        Segment("<=", -0.5, 0, 100),
        Segment("<=", -0.2, -316.7, -58.3),
        Segment("<=", -0.015, -27, -0.4),
    ),
    "DCH": (
        Segment(">=", 0.5, 0, -100),
        Segment(">=", 0.2, -316.7, 58.3),
        Segment(">", 0.015, -27, 0.4),
    ),
    "DML": (
        Segment("<=", -0.2, 0, 100),
        Segment("<=", -0.1, -950, -90),
        Segment("<=", -0.015, -58.82, -0.882),
    ),
    "DMH": (
        Segment(">=", 0.2, 0, -100),
        Segment(">=", 0.1, -950, 90),
        Segment(">", 0.015, -58.82, 0.882),
    ),
    "DRL": (Segment("<=", -0.2, 0, 100), Segment("<=", -0.015, -540.541, -8.1081)),
    "DRH": (Segment(">=", 0.2, 0, -100), Segment(">=", 0.015, -540.541, 8.1081)),
    "FFR": (
        Segment("<=", -0.5, 0, 100),
        Segment("<=", -0.015, -206.19, -3.0928),
        Segment(">=", 0.5, 0, -100),
        Segment(">", 0.015, -206.19, 3.0928),
    ),
}

# High-frequency curves used for legacy results: DCH saturates with the wrong sign, DMH uses the
# containment breakpoints, and DRH and FFR never saturate on the high side.
LEGACY_CURVES: dict[str, Curve] = {
    "DCH": (
        Segment("<=", 0.015, 0, 0),
        Segment("<", 0.2, -27, 0.4),
        Segment("<", 0.5, -316.7, 58.3),
        Segment(">=", 0.5, 0, 100),
    ),
    "DMH": (
        Segment("<=", 0.015, 0, 0),
        Segment("<", 0.2, -58.82, 0.882),
        Segment("<", 0.5, -950, 90),
        Segment(">=", 0.5, 0, -100),
    ),
    "DRH": (Segment(">=", 0.015, -540.541, 8.1081),),
    "FFR": (
        Segment("<=", -0.5, 0, 100),
        Segment("<=", -0.015, -206.19, -3.0928),
        Segment(">", 0.015, -206.19, 3.0928),
    ),
}


def deviation(frequency: str, nominal_hz: float = NOMINAL_HZ) -> str:
    """Compute the signed deviation from the nominal frequency, in Hz."""
    return f"(({frequency}) - {literal(float(nominal_hz))})"


def response_percent(delta: str, curve: Curve) -> str:
    """Evaluate the response curve at a frequency deviation. A null deviation returns null."""
    branches = " ".join(
        f"WHEN ({delta}) {operator} {threshold}D THEN {slope}D * ({delta}) + {intercept}D"
        for operator, threshold, slope, intercept in curve
    )
    return f"CASE {branches} WHEN ({delta}) IS NOT NULL THEN 0D END"


def energy_share(percent: str) -> str:
    """Compute the contribution of one second at ``percent`` to the half-hourly mean power, in percent."""
    return f"(({percent}) / {SECONDS_PER_HALF_HOUR})"


def dispatched_mw(percent_sum: str, battery_mw: float = BATTERY_MW) -> str:
    """Convert summed responses to half-hourly mean power in MW. Seconds without a sample count as idle."""
    return f"({energy_share(percent_sum)} / 100 * {literal(float(battery_mw))})"


def percent_column(service: str) -> str:
    """Return the column name for a service's response percentage."""
    return f"disp_{service.lower()}_percent"


def half_hour_contribution(service: str) -> str:
    """Return the column name for a service's half-hourly dispatch."""
    return f"disp_{service.lower()}_mw"
