"""Tests for the tender report jobs, using Python's built-in CSV reader as the reference."""

import re
from collections import Counter, defaultdict
from pathlib import Path

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from gridseries.plans.contracts import reports, tabulation
from gridseries.plans.contracts.reports import MW_HEADINGS, NOTE_HEADINGS, TEXT_HEADINGS
from gridseries.sources.csv_files import extract_file_records, read_folder
from tests.helpers import (
    assert_tables_equal,
    read_table,
    collect_sorted_rows,
    run_statement,
)
from tests.plain_reports import DECIMAL, parse_file, read_tenders

# These files, including the malformed ones, are synthetic test data.
_HEADER = 'Comments ,"Tendered Unit \n(BMU/Unit ID)",Status,Start Date,"Say ""hi""",Only here\r\n'
_RECORDS = '" a, ""b"" \\\r\nc ",KELDWB-1,Accepted,1/7/2022,"NA"\n\n\r\n,,,\r\n'
_LONG_RECORD = '"' + "long ," * 50_000 + '",KELDWB-1,Rejected'
EDGE_CASE_FILES = {
    "100% mixed é.csv": (_HEADER + _RECORDS + _LONG_RECORD).encode(),
    "big endian.csv": "\ufeffStart Date\tStatus\n44470\t\U0001f50b, \n".encode(
        "utf-16-be"
    ),
    "half a pair.csv": "\ufeffStatus\n".encode("utf-16-le") + b"\x00\xd8a\x00",
    "odd length.csv": "\ufeffStatus\n".encode("utf-16-le") + b"a",
    "mark only.csv": b"\xef\xbb\xbf",
    "header only.csv": b"\nNever filled,,STATUS,${odd}\n",
}


@pytest.fixture(scope="module")
def files(awkward_dir) -> pa.Table:
    base_files = read_table(awkward_dir, "tender_files")
    edge_cases = [
        {"file_id": -n, "file_name": name, "content": data}
        for n, (name, data) in enumerate(EDGE_CASE_FILES.items(), 1)
    ]
    return pa.concat_tables(
        [base_files, pa.Table.from_pylist(edge_cases, base_files.schema)]
    )


@pytest.fixture(scope="module")
def folder(files, awkward_dir, tmp_path_factory) -> Path:
    input_dir = tmp_path_factory.mktemp("reports")
    pq.write_table(files, input_dir / "tender_files.parquet")
    pq.write_table(
        read_table(awkward_dir, "dc_awards"), input_dir / "dc_awards.parquet"
    )
    return input_dir


def read_output_records(output_dir: Path) -> list[dict]:
    return [
        record
        for part_file in output_dir.glob("*.csv")
        for record in parse_file(part_file.name, part_file.read_bytes())[2]
    ]


def test_reports_are_combined_by_column_name(spark, folder, files, tmp_path):
    expected = (
        read_tenders(files)
        .filter(pc.field("start_date").is_valid())
        .drop_columns(list(NOTE_HEADINGS))
    )
    assert_tables_equal(
        reports.tender_reports_combine(spark, folder, tmp_path), expected
    )
    assert len(read_output_records(tmp_path / "combined_tenders")) == len(expected)
    quarantined_files = pq.read_table(tmp_path / "quarantine/tender_files")[
        "file_name"
    ].to_pylist()
    assert {"half a pair.csv", "odd length.csv"} <= set(quarantined_files)


def test_unit_tenders_are_written_by_status_with_all_columns(
    spark, folder, files, tmp_path
):
    unit_df = reports.unit_tenders(spark, folder, tmp_path)
    predicate = (pc.field("unit_name") == "KELDWB-1") & pc.field("status").isin(
        ["Accepted", "Rejected"]
    )
    assert_tables_equal(
        unit_df, read_tenders(files).filter(predicate).select(unit_df.columns)
    )

    def count_ignoring_null_fields(records):
        return Counter(
            frozenset(item for item in record.items() if item[1] is not None)
            for record in records
        )

    all_records = [
        record
        for file in files.to_pylist()
        for record in parse_file(file["file_name"], file["content"])[2]
    ]
    unit_records = [
        record
        for record in all_records
        if record.get(TEXT_HEADINGS["unit_name"]) == "KELDWB-1"
    ]
    for status in ("Accepted", "Rejected"):
        expected = [record for record in unit_records if record.get("Status") == status]
        assert count_ignoring_null_fields(
            read_output_records(tmp_path / f"{status.lower()}_tenders")
        ) == count_ignoring_null_fields(expected)


def test_file_audit_summarizes_every_file(spark, folder, files):
    expected = []
    mapped_columns = set((TEXT_HEADINGS | MW_HEADINGS).values())
    for file in files.to_pylist():
        status, header, records = parse_file(file["file_name"], file["content"])
        dated_count = sum(record.get("Start Date") is not None for record in records)
        counts = (
            [None] * 4
            if header is None
            else [
                len(header),
                len(records),
                dated_count,
                len(mapped_columns - set(header)),
            ]
        )
        canonical_id = pc.min(
            files.filter(pc.field("content") == file["content"])["file_id"]
        ).as_py()
        duplicate_of = None if canonical_id == file["file_id"] else canonical_id
        expected.append(
            (file["file_id"], file["file_name"], status, *counts, duplicate_of)
        )
    assert collect_sorted_rows(reports.tender_file_audit(spark, folder)) == sorted(
        expected
    )


def test_schema_discovery_infers_types_from_all_records(spark, folder, files):
    file_counts, values = Counter(), defaultdict(list)
    for file in files.to_pylist():
        _, header, records = parse_file(file["file_name"], file["content"])
        file_counts.update(set(header or ()))
        for column in header or ():
            values[column] += [
                record[column] for record in records if record.get(column)
            ]

    def infer_type(raw_values):
        if raw_values and all(
            re.fullmatch(r"[+-]?\d{1,18}", value) for value in raw_values
        ):
            return "bigint"
        return (
            "double"
            if raw_values and all(map(DECIMAL.fullmatch, raw_values))
            else "string"
        )

    expected = [
        (
            column,
            re.sub(r"\W", "", column, flags=re.ASCII),
            count,
            len(values[column]),
            infer_type(values[column]),
        )
        for column, count in file_counts.items()
    ]
    assert collect_sorted_rows(reports.csv_schema_discovery(spark, folder)) == sorted(
        expected
    )


def test_interrupted_tabulation_resumes_with_same_output(
    spark, folder, files, tmp_path, monkeypatch
):
    def interrupt(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(tabulation, "active_capacity", interrupt)
        tabulation.contract_tabulation_run(spark, folder, tmp_path)
    monkeypatch.setattr(tabulation, "combine_reports", interrupt)
    result_df = tabulation.contract_tabulation_run(spark, folder, tmp_path)

    tenders = read_tenders(files)
    statements_by_table = {
        "ledger": "contract_ledger",
        "service_counts": "daily_service_counts",
        "active_capacity": "daily_active_capacity",
    }
    for table, statement in statements_by_table.items():
        assert_tables_equal(
            pq.read_table(tmp_path / table),
            run_statement(folder, statement, tender_bids=tenders),
        )
    counts = pq.read_table(tmp_path / "service_counts").to_pandas()
    ffr_counts = counts.set_index("ts")["ffr"].fillna(0)
    daily_non_ffr_counts = (
        counts.drop(columns=["ts", "ffr"])
        .sum(axis=1)
        .groupby(counts["ts"].dt.date)
        .sum()
    )
    for day, ffr_contracts, award_instants in collect_sorted_rows(
        result_df.select("calendar_date", "ffr_contracts", "award_instants")
    ):
        assert (ffr_contracts, award_instants) == (
            ffr_counts.get(pd.Timestamp(day), 0),
            daily_non_ffr_counts.get(day, 0),
        )


def test_all_columns_load_with_inferred_types(spark, folder, files):
    df = reports.tender_reports_all_columns(spark, folder)
    expected = [
        (
            file["file_id"],
            record_number,
            record.get("Status"),
            frame_start and int(frame_start),
            fee and float(fee),
        )
        for file in files.to_pylist()
        for record_number, record in enumerate(
            parse_file(file["file_name"], file["content"])[2], 1
        )
        for frame_start, fee in [
            (
                record.get("Frame from \n(weekday, HHmm)"),
                record.get("Availability Fee (£/h)"),
            )
        ]
    ]
    selected_df = df.select(
        "file_id", "record_number", "Status", "FramefromweekdayHHmm", "AvailabilityFeeh"
    )
    assert [dtype for _, dtype in selected_df.dtypes[2:]] == [
        "string",
        "bigint",
        "double",
    ]
    assert collect_sorted_rows(selected_df) == sorted(expected)
    assert {"Neverfilled", "STATUS_2", "unnamed"} <= set(df.columns)


def test_reports_load_from_csv_directory(spark, tmp_path):
    (tmp_path / "tender_files").mkdir()
    for name, content in EDGE_CASE_FILES.items():
        (tmp_path / "tender_files" / name).write_bytes(content)
    records_df = extract_file_records(
        read_folder(spark, tmp_path / "tender_files"), {"start": "Start Date"}
    )
    expected = [("100% mixed é.csv", "1/7/2022"), ("big endian.csv", "44470")]
    assert (
        collect_sorted_rows(records_df.select("file_name", "start").dropna())
        == expected
    )
    assert (
        collect_sorted_rows(
            reports.tender_reports_combine(spark, tmp_path).select(
                "file_name", "start_date"
            )
        )
        == expected
    )
