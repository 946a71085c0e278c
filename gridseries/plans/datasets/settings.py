"""Feature and target filter settings for the training and scoring tables."""

import json
from dataclasses import asdict, dataclass
from datetime import datetime

from gridseries.functions.calendar import STANDARD_CALENDAR, CalendarRules
from gridseries.functions.response import BATTERY_MW
from gridseries.plans.datasets.alignment import MODEL_SIDE_FEEDS
from gridseries.plans.datasets.history import HISTORY_INPUTS
from gridseries.plans.sites.calendars import DYNAMIC_PERIODS
from gridseries.plans.sites.profile import IDLE_BAND

SIDE_FEEDS = (*MODEL_SIDE_FEEDS, "day_ahead", "units")


@dataclass(frozen=True)
class FeatureSettings:
    """Feature table configuration. The defaults produce the standard 200 features.

    Attributes:
        sides: Side feeds to join, from ``frequency``, ``auctions``, ``day_ahead`` and ``units``. ``units`` holds each
            generating unit's output, which differs by area and is therefore only suitable for per-area models.
        history_inputs: Features for which lags, differences and rolling statistics are added.
        periods: Dynamic service periods flagged by ``in_dx``, with inclusive bounds.
        periods_from_awards: Whether to flag the battery's own award periods instead of ``periods``.
        battery_mw: Battery capacity in MW used to compute dispatch.
        calendar: Rules used to derive the calendar features.
    """

    sides: tuple[str, ...] = MODEL_SIDE_FEEDS
    history_inputs: tuple[str, ...] = tuple(HISTORY_INPUTS)
    periods: tuple[tuple[datetime, datetime], ...] = DYNAMIC_PERIODS
    periods_from_awards: bool = False
    battery_mw: float = BATTERY_MW
    calendar: CalendarRules = STANDARD_CALENDAR

    def __post_init__(self) -> None:
        if unknown := sorted(set(self.sides) - set(SIDE_FEEDS)):
            raise ValueError(f"unknown side feeds {unknown}; choose from {SIDE_FEEDS}")
        if not self.history_inputs:
            raise ValueError("at least one history input is needed")


@dataclass(frozen=True)
class TargetFilters:
    """Rules for excluding target values from training.

    Attributes:
        sigmas: Outputs more than this many standard deviations from their site's mean are outliers.
        idle_band: Inclusive output range in which a battery is considered idle.
        shutdown: Inclusive time range during which the fleet was out of service.
    """

    sigmas: float = 4.0
    idle_band: tuple[float, float] = IDLE_BAND
    shutdown: tuple[datetime, datetime] = (datetime(2022, 4, 30), datetime(2022, 6, 1))


DEFAULT_FEATURES = FeatureSettings()
DEFAULT_FILTERS = TargetFilters()


def settings_to_json(features: FeatureSettings, filters: TargetFilters) -> str:
    """Serialize feature settings and target filters to JSON."""
    return json.dumps(
        {"features": asdict(features), "filters": asdict(filters)},
        default=datetime.isoformat,
    )


def settings_from_json(text: str) -> tuple[FeatureSettings, TargetFilters]:
    """Deserialize the JSON produced by :func:`settings_to_json`."""

    def parse_time_range(bounds: tuple[str, str]) -> tuple[datetime, ...]:
        return tuple(map(datetime.fromisoformat, bounds))

    def lists_to_tuples(fields: dict) -> dict:
        return {
            name: tuple(value) if isinstance(value, list) else value
            for name, value in fields.items()
        }

    features, filters = json.loads(text, object_hook=lists_to_tuples).values()
    features |= {
        "periods": tuple(map(parse_time_range, features["periods"])),
        "calendar": CalendarRules(**features["calendar"]),
    }
    return FeatureSettings(**features), TargetFilters(
        **filters | {"shutdown": parse_time_range(filters["shutdown"])}
    )
