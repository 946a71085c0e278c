"""Tests for interval operators against brute-force reference implementations."""

import random
from collections import Counter

import pytest

from gridseries.functions.slots import DAY, HOUR, MINUTE
from gridseries.operators.intervals import (
    active_segments,
    join_active_totals,
    label_periods,
    totals_at_steps,
)
from gridseries.operators.series import TimeSeriesSpec
from gridseries.sources.output import create_small_dataframe
from tests.helpers import at, collect_sorted_rows

START = at("2022-10-29")
BOUNDS = ("opens", "closes")


@pytest.fixture(scope="module")
def intervals() -> list[tuple]:
    """Generate nested, adjacent, zero-length, reversed and duplicate intervals for two units."""
    rng, rows = random.Random(3), []
    for _ in range(120):
        start = START + rng.randrange(1500) * 20 * MINUTE
        duration = rng.choices(
            [-HOUR, 0 * HOUR, 20 * MINUTE, 4 * HOUR, 50 * HOUR], [2, 2, 10, 10, 1]
        )[0]
        rows.append((rng.choice("aab"), start, start + duration, rng.randrange(1, 50)))
    return rows + rows[:10]


@pytest.fixture(scope="module")
def table(spark, intervals):
    null_bound_rows = [("a", None, START, 1), ("a", START, None, 1)]
    return create_small_dataframe(
        spark,
        intervals + null_bound_rows,
        "unit string, opens timestamp_ntz, closes timestamp_ntz, mw int",
    )


@pytest.mark.parametrize("sweep_slots", [1, 3, 1000])
def test_active_segments_sums_overlapping_intervals(spark, sweep_slots):
    rows = [(1, 3, 10.1), (3, 4, 5.2), (7, 7, None), (6, 2, 99.0), (None, 9, 99.0)]
    contracts_df = create_small_dataframe(spark, rows, "low long, high long, mw double")
    segments_df = active_segments(
        contracts_df, (), ("low", "high"), {"mw": "mw"}, sweep_slots
    )
    mw_by_slot = [
        (slot, mw)
        for first, last, mw in collect_sorted_rows(segments_df)
        for slot in range(first, last + 1)
    ]
    assert mw_by_slot == [(1, 10.1), (2, 10.1), (3, 15.3), (4, 5.2), (7, 0.0)]


def test_totals_at_steps_aligns_steps_to_interval_start(table, intervals):
    expected = Counter()
    for unit, start, end, mw in intervals:
        for step in range((end - start) // HOUR + 1):
            expected[unit, start + step * HOUR] += mw
    totals_df = totals_at_steps(table, ["unit"], BOUNDS, HOUR, {"mw": "mw"})
    assert collect_sorted_rows(totals_df) == sorted(
        (*key, mw) for key, mw in expected.items()
    )


@pytest.mark.parametrize("include_end", [True, False])
def test_join_active_totals_sums_intervals_containing_each_timestamp(
    spark, table, intervals, include_end
):
    points = [
        (unit, START + step * 20 * MINUTE)
        for unit in (None, "a", "c")
        for step in range(1500)
    ]

    def sum_active_mw(unit, ts):
        started_intervals = [
            row for row in intervals if row[0] == unit and row[1] <= ts
        ]
        return (
            sum(
                mw
                for _, _, end, mw in started_intervals
                if ts < end or (include_end and ts == end)
            )
            or None
        )

    points_df = create_small_dataframe(spark, points, "unit string, ts timestamp_ntz")
    joined_df = join_active_totals(
        points_df, "ts", table, ["unit"], BOUNDS, {"mw": "mw"}, include_end=include_end
    )
    assert collect_sorted_rows(joined_df) == [
        (*point, sum_active_mw(*point)) for point in points
    ]


@pytest.mark.parametrize("block", [HOUR, DAY, 400 * DAY])
def test_label_periods_merges_intervals_across_blocks(table, intervals, block):
    expected, max_end, period_start = [], {}, {}
    for unit, start, end, mw in sorted(row for row in intervals if row[1] <= row[2]):
        if unit not in max_end or start > max_end[unit]:
            period_start[unit] = start
        max_end[unit] = max(end, max_end.get(unit, end))
        expected.append((unit, start, end, mw, period_start[unit]))
    labelled_df = label_periods(
        table.where("opens <= closes"),
        TimeSeriesSpec(("unit",), "opens", block),
        "closes",
    )
    assert collect_sorted_rows(labelled_df) == expected
