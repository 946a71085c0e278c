"""Generate copies of the feeds with schema-conforming edge-case rows mixed in.

All added values, including the invalid JSON and malformed text, are synthetic test data.
"""

import json
import random
from collections.abc import Callable
from datetime import date, datetime, timedelta
from math import inf, nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

EDGE_CASE_NUMBERS = [None, nan, inf, -inf, 0.0, -3.5]
EDGE_CASE_NUMERIC_STRINGS = [
    None,
    "",
    "-",
    "NaN",
    "Infinity",
    "49,98",
    " 12.5 ",
    "+1e2",
    "1e999",
    "1d",
    "0x1p3",
    "7\n",
]
TIME_OFFSETS = [
    timedelta(microseconds=1),
    timedelta(seconds=0.5),
    timedelta(minutes=7),
    timedelta(-40),
    timedelta(95),
]
EDGE_CASE_SLASH_TIMESTAMPS = [
    None,
    "",
    "31/31/2022 0:00",
    " 1/2/2022 0:00",
    "1/2/2022 24:00",
    "1/2/22 0:00",
    "30/2/2022 1:00",
]
EDGE_CASE_ISO_TIMESTAMPS = [
    None,
    "2022-02-30T03:00:00.000",
    "2022-11-05 03:00:00",
    " 2022-11-05T03:00:00",
    "2022-03-27T01:30:00",
    "2022-10-30T01:30:00.250",
    "2022-11-05T03:10:00.5-02:30",
]

Mutator = Callable[[object, random.Random], object]


def one_of(values: list) -> Mutator:
    return lambda _, draw: draw.choice(values)


def shifted(time: datetime | None, draw: random.Random) -> datetime | None:
    return time + draw.choice(TIME_OFFSETS) if time and draw.random() < 0.9 else None


def off_the_half_hour(text: str | None, draw: random.Random) -> str | None:
    return (
        text[:-2] + draw.choice(["10", "15", "59"])
        if text and draw.random() < 0.7
        else draw.choice(EDGE_CASE_SLASH_TIMESTAMPS)
    )


def off_the_block(text: str | None, draw: random.Random) -> str | None:
    return (
        text.replace(":00:00", ":20:30", 1)
        if text and draw.random() < 0.7
        else draw.choice(EDGE_CASE_ISO_TIMESTAMPS)
    )


def odd_body(body: str | None, draw: random.Random) -> str | None:
    corrupted = (body or "").replace(
        '"records": [', '"records": [7, null, "text", [1], {}, {"f": {"x": 1}}, ', 1
    )
    records = [
        {"dtm": time, "f": value}
        for time in EDGE_CASE_ISO_TIMESTAMPS
        for value in ("50.010", 50.01, " 49.5 ", "1e999", True)
    ]
    bodies = [
        corrupted,
        corrupted,
        f"{body} and more",
        f"[{body}]",
        "",
        '{"result": {"records": {}}}',
        '{"result": 5}',
    ]
    return draw.choice(
        [*bodies, json.dumps({"result": {"records": records}}, indent=2)]
    )


# Feed name -> (ID column, number of rows to add, mutators by column).
FEED_MUTATIONS: dict[str, tuple[str | None, int, dict[str, Mutator]]] = {
    "freq_samples": (
        None,
        900,
        {
            "dtm": shifted,
            "f": one_of([None, nan, inf, 49.8, 50.2, 50.5, 49.985, 50.015625]),
        },
    ),
    "freq_responses": ("response_id", 40, {"body": odd_body}),
    "auction_responses": ("response_id", 30, {"body": odd_body}),
    "site_readings": (
        "reading_id",
        500,
        {
            "utc_settlement_datetime": off_the_half_hour,
            "dataset": one_of(["train", "train", "test", "holdout"]),
            "unit_name": one_of([None, "KELDWB-1"]),
            "area_id": lambda area, draw: area if draw.random() < 0.8 else 1,
            "battery_output": one_of([*EDGE_CASE_NUMBERS, 0.022, 0.03]),
            "rain_torhaven_weather": one_of(EDGE_CASE_NUMBERS),
        },
    ),
    "auction_results": (
        "result_id",
        250,
        {
            "delivery_start": off_the_block,
            "delivery_end": off_the_block,
            "service": one_of([None, "DCL", "DCH", "dcl"]),
            "cleared_volume": one_of(EDGE_CASE_NUMBERS),
            "clearing_price": one_of(EDGE_CASE_NUMBERS),
        },
    ),
    "day_ahead_prices": (
        "price_id",
        250,
        {
            "date_time": off_the_half_hour,
            "price_text": one_of(EDGE_CASE_NUMERIC_STRINGS),
        },
    ),
    "unit_generation": (
        None,
        300,
        {
            "local_datetime": off_the_block,
            "unit_name": one_of(
                [None, "", "-", "a.b", "A-B", "ab", "ts", "it's `odd` ${x}"]
            ),
            "quantity": one_of(EDGE_CASE_NUMERIC_STRINGS),
            "batch_date": one_of([date(2020, 1, 1), date(2024, 1, 1)]),
        },
    ),
    "tender_bids": (
        None,
        150,
        {
            "start_date": one_of(
                [
                    None,
                    "31/02/2022",
                    "4447",
                    "44470",
                    " 1/7/2021",
                    "30/6/2021",
                    "31/12/2023",
                ]
            ),
            "end_date": one_of([None, "1/1/2020", "2/1/2024", "45000"]),
            "weekday_from": one_of([None, -100, 2400, 1260, 2345, 0]),
            "weekday_to": one_of([2300, 2215, 0, 1]),
            "unit_name": one_of([None, "", "é", "KELDWB-1 "]),
            "availability_fee": one_of(EDGE_CASE_NUMERIC_STRINGS),
            "primary_05_mw": one_of(EDGE_CASE_NUMBERS),
        },
    ),
    "dc_awards": (
        None,
        250,
        {
            "delivery_start": shifted,
            "delivery_end": shifted,
            "service": one_of([None, "FFR", "DCL", "DRH "]),
            "unit_name": one_of([None, "", "KELDWB-1"]),
            "cleared_volume": one_of(EDGE_CASE_NUMBERS),
        },
    ),
    "public_holidays": (None, 5, {"holiday_name": one_of(["Second Name"])}),
    "tender_files": ("file_id", 6, {"file_name": one_of(["copy.csv", "copy.txt"])}),
}


def write_edge_case_feeds(source_dir: Path, target_dir: Path) -> None:
    """Write a shuffled copy of each feed, adding randomly mutated duplicates of its rows."""
    rng = random.Random(7)
    for feed, (id_column, num_rows, mutators) in FEED_MUTATIONS.items():
        table = pq.read_table(source_dir / f"{feed}.parquet")
        extra_rows = table.take(rng.choices(range(len(table)), k=num_rows)).to_pylist()
        for index, row in enumerate(extra_rows):
            row |= {
                name: mutate(row[name], rng)
                for name, mutate in mutators.items()
                if rng.random() < 0.4
            }
            if id_column:
                row[id_column] = 10**12 + index
        combined = pa.concat_tables(
            [table, pa.Table.from_pylist(extra_rows, table.schema)]
        )
        pq.write_table(
            combined.take(rng.sample(range(len(combined)), len(combined))),
            target_dir / f"{feed}.parquet",
        )
