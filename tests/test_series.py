"""Tests that block-partitioned time series operators match single-node results for any block boundaries."""

from datetime import timedelta

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gridseries.functions.slots import DAY, HALF_HOUR, HOUR, MINUTE
from gridseries.operators.grids import (
    aggregate_buckets,
    expand_slots,
    fill_grid,
    time_spine,
)
from gridseries.operators.history import (
    ROLLING_WINDOWS,
    history_feature_names,
    with_clock_history,
    with_row_history,
)
from gridseries.operators.series import (
    TimeSeriesSpec,
    forward_fill,
    interpolate,
    label_runs,
    upsample,
    with_row_number,
)
from gridseries.sources.output import create_small_dataframe
from tests.helpers import at, to_pandas, collect_sorted_rows

START = at("2022-03-26")


@pytest.fixture(scope="module")
def frame() -> pd.DataFrame:
    """Generate time series of widely varying length, with short and long gaps and long runs of nulls."""
    rng, parts = np.random.default_rng(1), []
    for key, size in enumerate([400, 60, 1, 5]):
        slots = np.cumsum(rng.choice([1, 2, 3, 200], size, p=[0.97, 0.01, 0.01, 0.01]))
        sparse = np.where(
            rng.random(size) < (0.15 if key < 3 else 0), rng.normal(size=size), np.nan
        )
        timestamps = [START + int(slot) * HALF_HOUR for slot in slots]
        parts.append(
            pd.DataFrame(
                {
                    "key": key,
                    "ts": timestamps,
                    "sparse": sparse,
                    "dense": rng.normal(size=size),
                }
            )
        )
    pdf = pd.concat(parts, ignore_index=True).astype({"ts": "datetime64[us]"})
    pdf.loc[250, "dense"] = np.nan
    return pdf


@pytest.fixture(scope="module")
def table(spark, frame):
    shuffled = pa.Table.from_pandas(
        frame.sample(frac=1, random_state=0), preserve_index=False
    )
    return spark.createDataFrame(
        shuffled, "key long, ts timestamp_ntz, sparse double, dense double"
    )


@pytest.fixture(params=[HOUR, 2 * DAY], ids=["hour_blocks", "two_day_blocks"])
def series(request) -> TimeSeriesSpec:
    return TimeSeriesSpec(("key",), block=request.param)


def expected_history(values: pd.Series) -> pd.DataFrame:
    features = {
        "lag_30m": values.shift(1),
        "lag_1h": values.shift(2),
        "diff1": values.diff(1),
        "diff2": values.diff(2),
    }
    for suffix, (window_size, statistics) in ROLLING_WINDOWS.items():
        for statistic in statistics:
            features[f"{statistic}_{suffix}"] = values.rolling(window_size).agg(
                statistic.replace("avg", "mean")
            )
    return pd.DataFrame(features).add_prefix("dense_")[history_feature_names(["dense"])]


def test_forward_fill(table, frame, series):
    actual = to_pandas(forward_fill(table, series, ["sparse", "dense"]), ["key", "ts"])
    pd.testing.assert_frame_equal(
        actual[["sparse", "dense"]], frame.groupby("key")[["sparse", "dense"]].ffill()
    )


def test_interpolate_uses_row_position(table, frame, series):
    actual = to_pandas(interpolate(table, series, "sparse"), ["key", "ts"])
    np.testing.assert_allclose(
        actual["sparse"],
        frame.groupby("key")["sparse"].transform(pd.Series.interpolate),
    )


def test_row_numbers_are_consecutive(table, frame, series):
    actual = to_pandas(with_row_number(table, series, "number", start=7), ["key", "ts"])
    assert actual["number"].tolist() == (frame.groupby("key").cumcount() + 7).tolist()


def test_upsample_forward_fills_entire_rows(table, frame, series):
    expected = (
        frame.set_index("ts")
        .groupby("key")[["sparse", "dense"]]
        .resample("20min")
        .ffill()
        .reset_index()
    )
    actual = to_pandas(upsample(table, series, 20 * MINUTE), ["key", "ts"])
    pd.testing.assert_frame_equal(actual, expected, check_dtype=False)


def test_row_history_ignores_time_gaps(table, frame, series):
    actual = to_pandas(with_row_history(table, series, ["dense"]), ["key", "ts"])
    expected = pd.concat(
        expected_history(rows["dense"]) for _, rows in frame.groupby("key")
    )
    np.testing.assert_allclose(np.stack(actual["history"]), expected, atol=1e-12)
    assert (
        actual["frame_rows"].tolist()
        == np.minimum(frame.groupby("key").cumcount() + 1, 48).tolist()
    )


def test_clock_history_treats_time_gaps_as_nulls(table, frame, series):
    actual = to_pandas(with_clock_history(table, series, ["dense"]), ["key", "ts"])
    expected = pd.concat(
        expected_history(rows.set_index("ts")["dense"].asfreq("30min")).loc[rows["ts"]]
        for _, rows in frame.groupby("key")
    )
    assert expected["dense_sum_24h"].notna().any()
    np.testing.assert_allclose(np.stack(actual["history"]), expected, atol=1e-12)


def test_warm_up_rows_are_prepended_regardless_of_timestamp(spark):
    def make_sequence_df(first_value: int, count: int, start_ts):
        rows = [
            (start_ts + index * HALF_HOUR, first_value + index)
            for index in range(count)
        ]
        return create_small_dataframe(spark, rows, "ts timestamp_ntz, x double")

    features_df = with_row_history(
        make_sequence_df(48, 3, START),
        TimeSeriesSpec(()),
        ["x"],
        [make_sequence_df(1, 47, START + 900 * DAY)],
    )
    feature_index = history_feature_names(["x"]).index("x_sum_24h")
    assert collect_sorted_rows(features_df.selectExpr(f"history[{feature_index}]")) == [
        (1176,),
        (1224,),
        (1272,),
    ]


def test_upsample_optionally_extends_last_row(spark):
    df = create_small_dataframe(
        spark,
        [(START, 5), (START + HOUR, None), (START + 2 * HOUR, 7)],
        "ts timestamp_ntz, x int",
    )
    assert [
        x for _, x in collect_sorted_rows(upsample(df, TimeSeriesSpec(()), HALF_HOUR))
    ] == [5, 5, None, None, 7]
    assert [
        x
        for _, x in collect_sorted_rows(
            upsample(df, TimeSeriesSpec(()), HALF_HOUR, HOUR)
        )
    ] == [5, 5, None, None, 7, 7]


@settings(max_examples=6, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.tuples(
            st.sampled_from([10, 30, 31, 600]), st.sampled_from(["a", "a", "b", None])
        ),
        max_size=60,
    )
)
def test_label_runs_matches_sequential_scan(spark, steps):
    rows = []
    expected = []
    ts = START
    previous_state = None
    for minutes, state in steps:
        ts += timedelta(minutes=minutes)
        rows.append((ts, state))
        if state:
            expected.append(
                (
                    ts,
                    state,
                    (
                        expected[-1][2]
                        if state == previous_state and minutes <= 30
                        else ts
                    ),
                )
            )
        previous_state = state
    df = create_small_dataframe(spark, rows, "ts timestamp_ntz, state string")
    assert (
        collect_sorted_rows(
            label_runs(df, TimeSeriesSpec((), block=HOUR), "state", (MINUTE, HALF_HOUR))
        )
        == expected
    )


def test_fill_grid_adds_missing_buckets(spark):
    timestamps = [START, START + HALF_HOUR - timedelta(seconds=1), START + HOUR]
    samples_df = create_small_dataframe(
        spark, [(1, ts) for ts in timestamps], "key int, dtm timestamp_ntz"
    )
    grid_df = fill_grid(
        aggregate_buckets(samples_df, ["key"], "dtm", HALF_HOUR, {"n": "count(*)"}),
        ["key"],
        HALF_HOUR,
    )
    assert collect_sorted_rows(grid_df) == [
        (1, START, 2),
        (1, START + HALF_HOUR, None),
        (1, START + HOUR, 1),
    ]


def test_expand_slots_expands_long_ranges_and_drops_invalid_ranges(spark):
    ranges_df = create_small_dataframe(
        spark, [(5, 10_004), (9, 8), (None, 3), (3, None)], "low long, high long"
    )
    slots_df = expand_slots(ranges_df, "low", "high", HOUR)
    assert collect_sorted_rows(
        slots_df.selectExpr("count(*)", "count(DISTINCT ts)")
    ) == [(10_000, 10_000)]


def test_time_spine_uses_inclusive_bounds(spark):
    assert collect_sorted_rows(time_spine(spark, START, START + 2 * DAY, DAY)) == [
        (START + days * DAY,) for days in range(3)
    ]
    assert time_spine(spark, START, START - DAY, HOUR).isEmpty()


@pytest.mark.parametrize("with_history", [with_row_history, with_clock_history])
def test_history_features_use_codegen_with_many_input_columns(
    spark, with_history, capsys
):
    session = spark.newSession()
    session.conf.set("spark.sql.codegen.fallback", "false")
    inputs = {
        f"wave{frequency}": f"sin(id * {frequency})" for frequency in range(1, 20)
    } | {"holed": "if(id = 60, NULL, id % 17)"}
    ts_expr = (
        "timestamp_ntz'2021-03-01 00:00:00' + make_dt_interval(0, 0, 30 * id) AS ts"
    )
    df = session.range(150).selectExpr(
        ts_expr, *(f"{expr} AS {name}" for name, expr in inputs.items())
    )
    features_df = with_history(df, TimeSeriesSpec(()), list(inputs))
    features_df.explain()
    plan = capsys.readouterr().out
    assert "zip_with(" not in plan and "transform(" not in plan
    actual = to_pandas(features_df, ["ts"])
    expected = np.hstack(
        [expected_history(actual[name].astype(float)) for name in inputs]
    )
    assert len(actual) == 150
    np.testing.assert_allclose(np.stack(actual["history"]), expected, atol=1e-10)
