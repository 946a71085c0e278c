"""Tests for scalar and aggregate expressions against hand-computed values."""

import math
from datetime import date

import numpy as np
import pandas as pd
import pytest

from gridseries.functions import calendar, numbers, response, slots, statistics, times
from gridseries.functions.sql import literal, to_aliased_columns, quote
from gridseries.sources.output import create_small_dataframe
from tests.helpers import at, evaluate_expression


@pytest.mark.parametrize(
    "value",
    [
        "it's \\ ${java.version} 100\\%\n",
        0.1,
        -3,
        True,
        None,
        date(2022, 3, 7),
        at("2022-03-27 01:30"),
        [0.1, -2e-300],
    ],
)
def test_sql_literals_round_trip(spark, value):
    assert (
        spark.range(1)
        .selectExpr(f"{literal(value)} AS {quote('odd `name`.')}")
        .first()[0]
        == value
    )


def test_parse_number_accepts_only_finite_decimal_strings(spark):
    valid = {"1": 1.0, " -2.50 ": -2.5, "+1e2": 100.0}
    invalid = [
        None,
        "",
        "-",
        "NaN",
        "Infinity",
        "49,98",
        "1d",
        "0x10",
        "1e999",
        "1\n",
        "1 2",
    ]
    assert evaluate_expression(
        spark, numbers.parse_number("x"), [*valid, *invalid], "string"
    ) == [*valid.values(), *[None] * len(invalid)]


def test_quantize_matches_float16_near_nominal_frequency(spark):
    values = [*np.arange(49, 51, 0.007).tolist(), 50.015625, 50.046875]
    assert (
        evaluate_expression(spark, numbers.quantize("x", 1 / 32), values, "double")
        == np.float16(values).tolist()
    )


def test_parse_slash_time_respects_day_first_and_ignores_dst(spark):
    inputs = [
        "3/4/2022 5:30",
        "03/04/2022 05:30",
        "27/3/2022 1:30",
        "31/4/2022 0:00",
        "3/4/2022 5:30 ",
        "3/4/2022",
    ]
    day_first = [
        at("2022-04-03 05:30"),
        at("2022-04-03 05:30"),
        at("2022-03-27 01:30"),
        None,
        None,
        None,
    ]
    month_first = [
        at("2022-03-04 05:30"),
        at("2022-03-04 05:30"),
        None,
        None,
        None,
        None,
    ]
    assert (
        evaluate_expression(
            spark, times.parse_slash_time("x", day_first=True), inputs, "string"
        )
        == day_first
    )
    assert (
        evaluate_expression(
            spark, times.parse_slash_time("x", day_first=False), inputs, "string"
        )
        == month_first
    )


def test_iso_parsers_drop_offset_or_convert_to_utc(spark):
    inputs = [
        "2022-07-01T12:00:00.000+01:00",
        "2022-07-01T12:00:00Z",
        "2022-10-30T01:30:00",
        "2022-03-27T01:30:00",
        "x",
    ]
    local_times = evaluate_expression(
        spark, times.parse_iso_time("x", fraction=True, offset=True), inputs, "string"
    )
    inputs.append("2022-07-01T12:00:00+99:00")
    utc_times = evaluate_expression(
        spark, times.parse_iso_time_to_utc("x", "Europe/London"), inputs, "string"
    )
    assert local_times == [
        *[at("2022-07-01 12:00")] * 2,
        at("2022-10-30 01:30"),
        at("2022-03-27 01:30"),
        None,
    ]
    assert utc_times == [
        at("2022-07-01 11:00"),
        local_times[1],
        at("2022-10-30 00:30"),
        at("2022-03-27 01:30"),
        None,
        None,
    ]


def test_parse_report_date_accepts_day_first_and_excel_serial_dates(spark):
    inputs = ["01/10/2021", "44470", "31/02/2021", "4447", "TBC"]
    parsed = evaluate_expression(spark, times.parse_report_date("x"), inputs, "string")
    assert parsed == [date(2021, 10, 1), date(2021, 10, 1), None, None, None]


def test_raise_if_unparsed_reports_invalid_input(spark):
    strict_expr = times.raise_if_unparsed(times.parse_iso_date("x"), "x")
    assert evaluate_expression(spark, strict_expr, ["2022-01-02", None], "string") == [
        date(2022, 1, 2),
        None,
    ]
    with pytest.raises(Exception, match='cannot parse "soon"'):
        evaluate_expression(spark, strict_expr, ["soon"], "string")


def test_slot_rounding_before_and_after_unix_epoch(spark):
    values = [
        at("1969-12-31 23:59:59.500"),
        at("2022-01-01 00:30"),
        at("2022-01-01 00:30:00.000001"),
    ]

    def round_timestamps(slot_fn):
        return evaluate_expression(
            spark,
            slots.slot_start(slot_fn("x", slots.HALF_HOUR), slots.HALF_HOUR),
            values,
            "timestamp_ntz",
        )

    assert round_timestamps(slots.slot_of) == [
        at("1969-12-31 23:30"),
        values[1],
        values[1],
    ]
    assert round_timestamps(slots.slot_from) == [
        at("1970-01-01 00:00"),
        values[1],
        at("2022-01-01 01:00"),
    ]
    assert round_timestamps(slots.slot_before) == [
        at("1969-12-31 23:30"),
        at("2022-01-01 00:00"),
        values[1],
    ]


@pytest.mark.parametrize(
    ("service", "delta", "legacy"),
    [
        ("DCH", 0.6, 100),
        ("DMH", 0.6, -100),
        ("DRH", 0.6, -316.2165),
        ("FFR", 0.6, -120.6212),
        ("DMH", 0.3, -195),
    ],
)
def test_high_frequency_response_saturates_unlike_legacy_curves(
    spark, service, delta, legacy
):
    def evaluate_response(curves):
        return evaluate_expression(
            spark,
            response.response_percent("x", curves[service]),
            [delta, None],
            "double",
        )

    assert evaluate_response(response.CURVES) == [-100, None]
    assert evaluate_response(response.LEGACY_CURVES) == [pytest.approx(legacy), None]


@pytest.mark.parametrize(
    ("low", "high"), [("DCL", "DCH"), ("DML", "DMH"), ("DRL", "DRH"), ("FFR", "FFR")]
)
def test_high_and_low_frequency_responses_are_symmetric(spark, low, high):
    deltas = [0.0, 0.014, 0.016, 0.099, 0.1, 0.101, 0.199, 0.2, 0.201, 0.499, 0.5, 0.9]
    exported = evaluate_expression(
        spark, response.response_percent("-x", response.CURVES[low]), deltas, "double"
    )
    imported = evaluate_expression(
        spark, response.response_percent("x", response.CURVES[high]), deltas, "double"
    )
    assert exported == sorted(exported) and (exported[0], exported[-1]) == (0, 100)
    assert imported == pytest.approx([-percent for percent in exported])


def test_dispatched_mw_treats_missing_samples_as_zero(spark):
    assert evaluate_expression(
        spark, response.dispatched_mw("x"), [1800 * 100.0, 900 * 100.0], "double"
    ) == [32, 16]


def test_calendar_parts_use_iso_weeks_starting_on_monday(spark):
    parts = (
        spark.range(1)
        .select(
            *to_aliased_columns(
                calendar.calendar_parts(literal(at("2023-01-01 13:30")))
            )
        )
        .first()
    )
    assert (parts.year, parts.week_of_year, parts.dayofweek, parts.season) == (
        2023,
        52,
        6,
        1,
    )
    assert (parts.is_winter, parts.is_wknd, parts.is_working_hr, parts.is_lunch_hr) == (
        1,
        1,
        1,
        1,
    )


def test_period_ends_at_midnight_unless_whole_end_day_is_set(spark):
    periods = [(at("2022-08-05"), at("2022-08-31"))]
    values = [
        at("2022-08-31 00:00"),
        at("2022-08-31 00:30"),
        at("2022-09-01 00:00"),
        None,
    ]
    assert evaluate_expression(
        spark, calendar.in_periods("x", periods), values, "timestamp_ntz"
    ) == [1, 0, 0, 0]
    whole_day_expr = calendar.in_periods("x", periods, whole_end_day=True)
    assert evaluate_expression(spark, whole_day_expr, values, "timestamp_ntz") == [
        1,
        1,
        0,
        0,
    ]


def test_positional_efa_counters_are_offset_by_one_hour(spark):
    counters = calendar.positional_efa_counters("x")
    assert evaluate_expression(
        spark, counters["efa_block_count"], range(11), "int"
    ) == [5, 5, *[0] * 8, 1]
    assert evaluate_expression(spark, counters["efa_hh_count"], range(11), "int") == [
        6,
        7,
        *range(8),
        0,
    ]


@pytest.mark.parametrize(
    "values",
    [[1, 2, 9, 4], [0.1, 0.1, 0.1], [1, 2], [None], [50.001, 50.0, None, 50.0]],
)
def test_statistics_match_pandas(spark, values):
    df = create_small_dataframe(spark, [(value,) for value in values], "x double")
    actual = [
        math.nan if value is None else value
        for value in df.agg(*to_aliased_columns(statistics.describe("x"))).first()
    ]
    expected = pd.Series(values, dtype=float).agg(list(statistics.STATISTICS))
    assert actual == pytest.approx(expected.tolist(), nan_ok=True)


def test_regression_scores(spark):
    df = create_small_dataframe(spark, [(0, 1), (2, 1), (-4, -2)], "y double, p double")
    scores = (
        df.agg(*to_aliased_columns(statistics.regression_scores("y", "p")))
        .first()
        .asDict()
    )
    rmsle = math.sqrt(
        (math.log(2) ** 2 + math.log(2 / 3) ** 2 + math.log(3 / 5) ** 2) / 3
    )
    expected = {
        "mae": 4 / 3,
        "mse": 2,
        "rmse": 2**0.5,
        "r2": 1 - 2 / np.var([0, 2, -4]),
        "rmsle": rmsle,
        "mape": 0.5,
    }
    assert scores == pytest.approx(expected)
