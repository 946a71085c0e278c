"""Tests on small inputs with hand-calculated expected results."""

import math
from datetime import date, timedelta

import pytest
from pytest import approx

from gridseries.functions.numbers import parse_number
from gridseries.jobs import get_all_jobs
from tests.helpers import at, evaluate_expression, collect_sorted_rows, write_feed

HALF_HOUR = timedelta(minutes=30)
START = at("2022-01-03 00:00")


@pytest.fixture
def run(spark, tmp_path):
    """Provide a function that runs a job on the given feeds and returns its filtered, sorted rows."""

    def run_job(job_name: str, where: str = "true", **feeds: list[dict]) -> list[tuple]:
        for feed, rows in feeds.items():
            write_feed(tmp_path, feed, rows)
        return collect_sorted_rows(
            get_all_jobs()[job_name](spark, tmp_path).where(where)
        )

    return run_job


def slot(index: float):
    return START + index * HALF_HOUR


def samples(*pairs) -> list[dict]:
    return [{"area_id": 1, "dtm": ts, "f": frequency} for ts, frequency in pairs]


def make_award(
    first: float,
    end: float,
    mw: float | None,
    unit: str | None = "U",
    service: str = "DCL",
) -> dict:
    delivery_window = {"delivery_start": slot(first), "delivery_end": slot(end)}
    return {
        "area_id": 1,
        "unit_name": unit,
        "service": service,
        "cleared_volume": mw,
    } | delivery_window


def result(
    result_id: int, start: str, end: str | None = None, price: float | None = None
) -> dict:
    delivery_window = {"delivery_start": start, "delivery_end": end}
    return {
        "result_id": result_id,
        "area_id": 1,
        "service": "DCL",
        "clearing_price": price,
    } | delivery_window


def readings(
    outputs: list[float | None], first: int = 0, dataset: str = "train"
) -> list[dict]:
    timestamp_format = "%m/%d/%Y %H:%M" if dataset == "train" else "%d/%m/%Y %H:%M"
    site = {"site_id": 1, "area_id": 1, "unit_name": "U", "dataset": dataset}
    return [
        site
        | {
            "reading_id": n,
            "utc_settlement_datetime": slot(n).strftime(timestamp_format),
            "battery_output": output,
        }
        for n, output in enumerate(outputs, first)
    ]


def make_three_samples_per_slot(slots) -> list[dict]:
    return samples(*((slot(n + i / 4), 50 + i / 100) for n in slots for i in range(3)))


def test_parse_number_requires_digits_on_both_sides_of_decimal_point(spark):
    raw_values = [".5", "-.25", "5.", "0.5", " +5e-1 "]
    assert evaluate_expression(spark, parse_number("x"), raw_values, "string") == [
        None,
        None,
        None,
        0.5,
        0.5,
    ]


def test_award_revenue(run):
    awards = [
        make_award(4, 12, 10.0),
        make_award(4, 12, 10.0),
        make_award(100, 102, 1.0),
        make_award(3, 3, 9.0),
        make_award(0, 8, math.nan),
    ]
    prices = [("00", 99.0), ("00", 3.0), ("04", -1.0)]
    results = [
        result(n, f"2022-01-03T{hour}:00:00.000+01:00", price=price)
        for n, (hour, price) in enumerate(prices)
    ]
    expected = (
        "U",
        "DCL",
        date(2022, 1, 1),
        2,
        10 * 4 + 1,
        10 * 4,
        10 * 2 * 3 - 10 * 2 * 1,
    )
    assert run("award_revenue", dc_awards=awards, auction_results=results) == [expected]


def test_award_capacity_is_end_exclusive_and_unaffected_by_expired_awards(run):
    awards = [
        make_award(0, 1, 1e18),
        make_award(0, 2, 1e12, "V"),
        *[make_award(0.5, 3, 7.3)] * 2,
        make_award(2, 4, None, None),
    ]
    assert run(
        "half_hourly_award_capacity",
        dc_awards=[*awards, make_award(5, 4, 1.0), make_award(3, 4, 1.7e308)],
    ) == [
        (1, "DCL", slot(0), 2, 2, 1e18 + 1e12),
        (1, "DCL", slot(1), 2, 2, 1e12 + 7.3),
        (1, "DCL", slot(2), 2, 1, 7.3),
        (1, "DCL", slot(3), 2, 1, 1.7e308),
    ]


def test_tender_frames_depend_on_day_type(run):
    frames = {
        "saturday_from": 2330,
        "saturday_to": 30,
        "sunday_from": 0,
        "sunday_to": 100,
    }
    frames |= {"weekday_from": 960, "weekday_to": 1100}
    tender = {
        "status": "Accepted",
        "start_date": "1/1/2022",
        "end_date": "44565",
        "primary_05_mw": 5.0,
    } | frames
    holiday = {"holiday_date": date(2022, 1, 3)}
    feeds = {
        "tender_bids": [tender, tender | {"status": "accepted"}],
        "public_holidays": [holiday],
    }
    expected_times = ["01 23:30", "02 00:00", "02 00:30", "03 00:00", "03 00:30"]
    assert run("tender_frame_capacity", "tenders > 0", **feeds) == [
        (at(f"2022-01-{t}"), 1, 5, 0, 0) for t in expected_times
    ]


def test_tender_outcomes(run):
    columns = (
        "tender_ref",
        "company_name",
        "status",
        "primary_05_mw",
        "availability_fee",
        "file_name",
    )
    bids = [
        ("140.1", "Acme ", " ACCEPTED", 10.0, "50", "a.csv"),
        ("140.1", "Acme ", " ACCEPTED", 10.0, "50", "copy.csv"),
        ("140.2", "Acme", "Accepted", 30.0, "-", "a.csv"),
        ("140.3", "Acme", "Rejected", 7.0, "1", "a.csv"),
        ("141", "acme", "Withdrawn", 7.0, "1", "a.csv"),
        (None, "Acme", "Accepted", 7.0, "1", "a.csv"),
    ]
    summary = run(
        "tender_outcome_summary", tender_bids=[dict(zip(columns, bid)) for bid in bids]
    )
    assert summary == [
        ("140", "Acme", 3, 2, 1, 40, 5),
        ("141", "acme", 1, 0, 0, 0, None),
    ]


def test_contracted_dispatch(run):
    feeds = {
        "site_readings": readings([1.0, 6.0, 2.0, 3.0]),
        "dc_awards": [
            make_award(0, 2, 10.0),
            make_award(0, 1, 4.0, service="DCH"),
            make_award(0, 2, 9.0, "other"),
        ],
        "freq_samples": samples((slot(0), 49.0), (slot(0.5), 50.0)),
    }
    assert run("contracted_dispatch", **feeds) == [
        (1, slot(1), 2, 14, 5, 6, 1),
        (1, slot(2), 1, 10, None, 2, None),
    ]


def test_gap_report_uses_most_common_sampling_interval(run):
    timestamps = [
        START + timedelta(seconds=second) for second in (0, 10, 10.5, 20, 40, 60, 85)
    ]
    gaps = run(
        "frequency_gap_report",
        freq_samples=samples(*((ts, 50.0) for ts in timestamps), (slot(9), math.nan)),
    )
    assert gaps == [
        (1, *timestamps[3:5], 10, 20, 1),
        (1, *timestamps[4:6], 10, 20, 1),
        (1, *timestamps[5:7], 10, 25, 2),
    ]


def test_excursions_end_on_direction_change_or_data_gap(run):
    series = [
        (0, 49.75),
        (1, 49.5),
        (2.5, 49.75),
        (2.6, 50.25),
        (2.7, 49.0),
        (2.7, 50.0),
        (2.8, 50.5),
    ]
    assert run(
        "frequency_excursions",
        freq_samples=samples(*((slot(n), frequency) for n, frequency in series)),
    ) == [
        (1, slot(0), slot(1), "low", 2, -0.5),
        (1, slot(2.5), slot(2.5), "low", 1, -0.25),
        (1, slot(2.6), slot(2.6), "high", 1, 0.25),
        (1, slot(2.8), slot(2.8), "high", 1, 0.5),
    ]


def test_monthly_completeness(run):
    series = make_three_samples_per_slot([-98, -93]) + samples(
        (slot(-96), 50.0), (slot(-95), None)
    )
    expected = [
        (1, date(2021, 12, 1), 2, 1, 0, 0.5),
        (1, date(2022, 1, 1), 4, 2, 1, 0.25),
    ]
    assert run("frequency_monthly_completeness", freq_samples=series) == expected


def test_efa_trading_day_starts_at_11pm(run):
    series = samples((slot(-2.01), 49.0), (slot(-2), 51.0), (slot(5.99), 50.0))
    assert run("efa_block_means", freq_samples=series) == [
        (1, at("2022-01-02 19:00"), date(2022, 1, 2), 6, 1, 49, 100, 0, 100, 0, 100, 0),
        (
            1,
            at("2022-01-02 23:00"),
            date(2022, 1, 3),
            1,
            2,
            50.5,
            0,
            -50,
            0,
            -50,
            0,
            -50,
        ),
    ]


def test_block_spanning_dst_start_has_six_half_hour_slots(run):
    results = [
        result(1, "2022-03-26T23:00:00.000", "2022-03-27T03:00:00.000", 5.0),
        result(
            2, "2022-03-27T02:30:00.000+01:00", "2022-03-27T02:00:00.000Z", math.inf
        ),
    ]
    slots = [at("2022-03-26 23:00") + n * HALF_HOUR for n in range(6)]
    expected = [(1, "DCL", ts, 1, None, 5.0) for ts in slots[:5]] + [
        (1, "DCL", slots[5], 2, None, None)
    ]
    assert run("auction_utc_slots", auction_results=results) == expected


def test_correlation_treats_missing_generation_as_zero(run):
    unit_outputs = [
        ("rising", 1, "10"),
        ("rising", 2, "20"),
        ("flat", 0, "5"),
        ("flat", 1, "5"),
        ("flat", 2, "5"),
    ]
    generation_rows = [
        {
            "area_id": 1,
            "unit_name": unit,
            "local_datetime": slot(n).isoformat(),
            "quantity": mw,
        }
        for unit, n, mw in [*unit_outputs, ("first", 0, "3")]
    ]
    correlations = run(
        "generation_output_correlation",
        site_readings=readings([1.0, 2.0, 3.0, 9.0]),
        unit_generation=generation_rows,
    )
    assert correlations == [
        (1, "first", 3, approx(-(0.75**0.5))),
        (1, "flat", 3, None),
        (1, "rising", 3, approx(1)),
    ]


def test_dispatch_correlation_detects_half_hour_output_lag(run):
    # Each 49 Hz sample represents one second of dispatch at the full 32 MW.
    series = samples(*((slot(n), 49.0) for n in (0, 1, 1, 1, 2, 2)))
    feeds = {
        "site_readings": readings([1.0, 3.0, 2.0], first=1),
        "freq_samples": series,
    }
    expected = [(1, lag, 3 - abs(lag - 1), None, None) for lag in range(-1, 4)]
    expected[2] = (1, 1, 3, approx(1), approx(1800 / 32))
    assert run("dispatch_lag_correlation", **feeds) == expected


def test_training_funnel_counts_rows_at_each_stage(run):
    first_slot = (at("2022-04-30") - START) // HALF_HOUR - 97
    rows = readings([None, *[1.0] * 60, 500.0, 0.025, 0.03, *[2.0] * 36], first_slot)
    rows += [
        rows[5] | {"reading_id": -1},
        rows[5] | {"reading_id": -2, "utc_settlement_datetime": "soon"},
    ]
    series = make_three_samples_per_slot(
        n for n in range(first_slot - 1, first_slot + 100) if n != first_slot + 10
    )
    funnel = run(
        "training_row_funnel",
        site_readings=rows,
        freq_samples=series,
        auction_results=[],
    )
    assert funnel == [(1, 102, 100, 98, 51, 50, 48, 45)]


def test_reports_reason_for_each_missing_forecast(run):
    rows = readings([1.0] * 45) + readings([None] * 5, 45, "test")
    series = make_three_samples_per_slot({*range(-1, 50)} - {45})
    assert run(
        "unforecast_half_hours",
        site_readings=rows,
        freq_samples=series,
        auction_results=[],
    ) == [
        (1, slot(45), "history too short"),
        (1, slot(46), "no frequency features"),
        (1, slot(47), "history too short"),
    ]


def test_legacy_calendar_flags_autumn_as_winter_and_uses_degree_angles(spark, tmp_path):
    write_feed(
        tmp_path,
        "site_readings",
        readings([1.0], (at("2022-09-10 06:00") - START) // HALF_HOUR),
    )
    row = get_all_jobs()["legacy_calendar_features"](spark, tmp_path).first()
    assert (row.season, row.is_winter, row.is_wknd, row.dayofweek) == (4, 1, 1, 5)
    angles = (360 * 6 / 24, 360 * 10 / 31, 360 * 9 / 12)
    assert list(row[-6:]) == approx(
        [trig_func(angle) for angle in angles for trig_func in (math.sin, math.cos)]
    )
