"""Tests for batch job outputs and restart behavior."""

import logging

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from gridseries import cli
from gridseries.functions.response import AUCTIONED_SERVICES
from gridseries.jobs import get_all_jobs
from gridseries.operators.columns import SchemaError
from gridseries.plans.datasets.alignment import (
    aligned_all_sources,
    aligned_model_inputs,
)
from gridseries.plans.datasets.strict_load import strict_feed_load
from gridseries.plans.frequency import backfill
from gridseries.plans.frequency.samples import (
    frequency_csv_handoff,
    frequency_feed_ingest,
)
from gridseries.plans.markets import generation
from gridseries.plans.markets.auctions import auction_feed_by_service
from gridseries.plans.sites.readings import prepare_base
from tests.helpers import (
    assert_tables_equal,
    at,
    read_table,
    collect_sorted_rows,
    run_statement,
    write_feed,
)


def list_subdirs(path) -> list[str]:
    return sorted(child.name for child in path.iterdir() if child.is_dir())


def test_partitions_readings_by_dataset_and_quarantines_invalid_rows(
    spark, awkward_dir, tmp_path
):
    prepare_base(spark, awkward_dir, tmp_path)
    assert list_subdirs(tmp_path / "prepared_base") == ["dataset=test", "dataset=train"]
    rejected = pq.read_table(tmp_path / "quarantine/site_readings")
    assert (
        len(rejected) == run_statement(awkward_dir, "timed_readings")["ts"].null_count
    )
    assert set(rejected["problem"].to_pylist()) == {
        "unknown dataset",
        "unparsable time",
    }


def test_missing_timestamp_column_raises_schema_error(spark, small_dir, tmp_path):
    readings_without_ts = read_table(small_dir, "site_readings").drop_columns(
        "utc_settlement_datetime"
    )
    pq.write_table(readings_without_ts, tmp_path / "site_readings.parquet")
    with pytest.raises(SchemaError, match="utc_settlement_datetime"):
        prepare_base(spark, tmp_path)


def test_ingest_quarantines_responses_and_records(spark, awkward_dir, tmp_path):
    frequency_feed_ingest(spark, awkward_dir, tmp_path)
    reasons = pq.read_table(tmp_path / "frequency_records/table=quarantine")[
        "problem"
    ].to_pylist()
    assert {"no records list", "not a complete JSON object", "unparsable time"} <= set(
        reasons
    )


def test_partitions_auction_records_by_service(spark, medium_dir, tmp_path):
    auction_feed_by_service(spark, medium_dir, tmp_path)
    assert list_subdirs(tmp_path / "auction_records") == sorted(
        f"service={name}" for name in AUCTIONED_SERVICES
    )
    assert len(pq.read_table(tmp_path / "quarantine/auction_responses")) > 0


def test_csv_export_has_unnamed_index_and_is_overwritten_on_rerun(
    spark, small_dir, tmp_path
):
    for _ in range(2):
        exported_df = frequency_csv_handoff(spark, small_dir, tmp_path)
    assert exported_df.count() == len(read_table(small_dir, "freq_samples"))
    assert {
        part.read_text().splitlines()[0]
        for part in tmp_path.glob("frequency_csv/*.csv")
    } == {",area_id,dtm,f"}


def test_units_with_name_collisions_get_separate_matrix_columns(
    spark, awkward_dir, tmp_path
):
    expected = run_statement(awkward_dir, "prepare_generation").to_pandas()
    area = int(
        expected[expected["name_clash"]]
        .groupby("area_id")["unit_name"]
        .nunique()
        .idxmax()
    )
    generation.prepare_generation(spark, awkward_dir, tmp_path, matrix_area=area)
    matrix = (
        pq.read_table(tmp_path / "generation_matrix")
        .to_pandas()
        .drop(columns=["area_id", "ts", "part"])
    )
    totals = (
        expected[expected["area_id"] == area].groupby("unit_name")["quantity"].sum()
    )
    assert matrix.sum().tolist() == pytest.approx(totals.tolist())
    assert (
        area
        in pq.read_table(tmp_path / "generation_name_clashes")["area_id"].to_pylist()
    )


def test_generation_upsert_resumes_after_interruption(
    spark, awkward_dir, tmp_path, monkeypatch
):
    original_load = generation.load_batches

    def load_then_interrupt(*args):
        original_load(*args)
        raise InterruptedError

    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(generation, "load_batches", load_then_interrupt)
        generation.generation_batch_upsert(spark, awkward_dir, tmp_path, loads=2)
    resumed_df = generation.generation_batch_upsert(
        spark, awkward_dir, tmp_path, loads=1
    )
    assert_tables_equal(
        resumed_df, run_statement(awkward_dir, "generation_batch_upsert")
    )


def test_backfill_handles_interruption_and_out_of_order_responses(
    spark, medium_dir, tmp_path, monkeypatch
):
    def interrupt(*_):
        raise InterruptedError

    responses = read_table(medium_dir, "freq_responses").sort_by("fetched_at")
    pq.write_table(
        read_table(medium_dir, "freq_samples"), tmp_path / "freq_samples.parquet"
    )
    pq.write_table(
        responses.slice(len(responses) // 2), tmp_path / "freq_responses.parquet"
    )
    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(backfill, "refresh_features", interrupt)
        backfill.frequency_features_refresh(spark, tmp_path, tmp_path / "out")

    pq.write_table(responses, tmp_path / "freq_responses.parquet")
    refreshed_df = backfill.frequency_features_refresh(
        spark, tmp_path, tmp_path / "out"
    )
    assert_tables_equal(
        refreshed_df, run_statement(medium_dir, "frequency_features_refresh")
    )

    pq.write_table(
        responses.slice(0, len(responses) // 2), tmp_path / "freq_responses.parquet"
    )
    merged_df = backfill.frequency_backfill_merge(spark, tmp_path, tmp_path / "out")
    assert_tables_equal(
        merged_df, run_statement(medium_dir, "frequency_backfill_merge")
    )


def test_disabled_side_feeds_are_not_read(spark, small_dir, tmp_path):
    for feed in ("site_readings", "day_ahead_prices"):
        pq.write_table(read_table(small_dir, feed), tmp_path / f"{feed}.parquet")
    aligned_df = aligned_all_sources(
        spark, tmp_path, frequency=False, auctions=False, generation=False
    )
    assert aligned_df.columns == [
        "site_id",
        "dataset",
        "ts",
        "area_id",
        "battery_output",
        "day_ahead_price",
    ]
    assert_tables_equal(
        aligned_df,
        run_statement(small_dir, "aligned_all_sources").select(aligned_df.columns),
    )


def test_alignment_keeps_every_unit_and_reuses_prepared_feeds(
    spark, small_dir, tmp_path, caplog
):
    with caplog.at_level(logging.INFO, "gridseries"):
        row_count = aligned_model_inputs(spark, small_dir, tmp_path).count()
    assert f"{row_count} rows after joining" in caplog.text
    prepared_files = set(tmp_path.glob("prepared/*/*.parquet"))

    aligned_all_sources(spark, small_dir, tmp_path, day_ahead=False)
    assert prepared_files < set(tmp_path.glob("prepared/*/*.parquet"))
    matched = pq.read_table(tmp_path / "aligned_all_sources").filter(
        pc.field("generation_units").is_valid()
    )
    expected_groups = (
        run_statement(small_dir, "prepare_generation")
        .to_pandas()
        .groupby(["area_id", "ts"])
    )
    for row in matched.select(
        ["area_id", "ts", "unit_quantities", "generation_units"]
    ).to_pylist():
        expected, actual = expected_groups.get_group((row["area_id"], row["ts"])), dict(
            row["unit_quantities"]
        )
        assert [actual.get(unit, 0) for unit in expected["unit_name"]] == pytest.approx(
            expected["quantity"].tolist()
        )
        assert row["generation_units"] == len(expected)


def test_cli_runs_job_with_options(spark, small_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "start_session", lambda master: spark)
    cli.main(
        [
            "dispatch_mw",
            "--input",
            small_dir,
            "--output",
            str(tmp_path),
            "--battery-mw",
            "64",
        ]
    )
    total_mw = pc.sum(
        pq.read_table(tmp_path / "results/dispatch_mw")["disp_dcl_mw"]
    ).as_py()
    assert total_mw == pytest.approx(
        2 * pc.sum(run_statement(small_dir, "dispatch_mw")["disp_dcl_mw"]).as_py()
    )


def test_cli_reports_missing_feed(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "start_session", lambda master: spark)
    with pytest.raises(SystemExit, match="freq_samples"):
        cli.main(["dispatch_mw", "--input", str(tmp_path), "--output", str(tmp_path)])


def test_cli_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    assert set(get_all_jobs()) <= set(capsys.readouterr().out.split())


def test_wide_generation_matrix_is_split_into_parts_and_overwritten_on_rerun(
    spark, tmp_path
):
    batch = {"area_id": 1, "batch_date": at("2022-01-01").date()}
    readings = (
        batch
        | {
            "local_datetime": f"2022-01-01T0{n // 10_000}:00:00",
            "unit_name": f"U.{n:05}",
            "quantity": str(n),
        }
        for n in range(10_001)
    )
    write_feed(tmp_path, "unit_generation", readings)
    generation_df = generation.prepare_generation(spark, tmp_path, tmp_path / "out")
    assert tuple(generation_df.selectExpr("count(*)", "sum(quantity)").first()) == (
        20_002,
        sum(range(10_001)),
    )
    parts = {
        part.name: pq.read_table(part, partitioning=None)
        for part in tmp_path.glob("out/generation_matrix/part*")
    }
    assert sum(part.num_columns - 2 for part in parts.values()) == 10_001
    assert parts["part=11"].sort_by("ts")["U10000"].to_pylist() == [0, 10_000]

    write_feed(
        tmp_path,
        "unit_generation",
        [batch | {"local_datetime": "2022-01-01T00:00:00", "unit_name": "only"}],
    )
    generation.prepare_generation(spark, tmp_path, tmp_path / "out")
    rerun_df = spark.read.parquet(
        str(tmp_path / "out/generation_matrix"), mergeSchema=True
    )
    assert (
        rerun_df.columns == ["area_id", "ts", "only", "part"] and rerun_df.count() == 1
    )


def test_feature_refresh_includes_merges_by_other_jobs(
    spark, medium_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(backfill, "MAX_UNFOLDED_REVISIONS", 1000)
    responses = read_table(medium_dir, "freq_responses")
    output_dir = tmp_path / "out"
    pq.write_table(
        read_table(medium_dir, "freq_samples"), tmp_path / "freq_samples.parquet"
    )
    refresh = backfill.frequency_features_refresh
    for offset, job in enumerate([refresh, backfill.frequency_backfill_merge, refresh]):
        pq.write_table(responses[offset::3], tmp_path / "freq_responses.parquet")
        features_df = job(spark, tmp_path, output_dir)
    assert_tables_equal(
        features_df, run_statement(medium_dir, "frequency_features_refresh")
    )
    assert len(list(output_dir.glob("frequency_store/series/commits/*.json"))) > 1

    commits = set(output_dir.rglob("commits/*.json"))
    refresh(spark, tmp_path, output_dir)
    merged_df = backfill.frequency_backfill_merge(spark, tmp_path, output_dir)
    assert_tables_equal(
        merged_df, run_statement(medium_dir, "frequency_backfill_merge")
    )
    assert set(output_dir.rglob("commits/*.json")) == commits

    halved_df = refresh(spark, tmp_path, output_dir, battery_mw=16).select(
        "area_id", "ts", "disp_ffr_mw"
    )
    assert_tables_equal(
        halved_df,
        features_df.selectExpr("area_id", "ts", "disp_ffr_mw / 2 AS disp_ffr_mw"),
    )


def test_strict_load_rejects_entire_batch_with_malformed_timestamp(spark, tmp_path):
    # The malformed timestamps and the invalid response body are synthetic.
    times = [
        ("train", "1/13/2022 0:30"),
        ("train", ""),
        ("train", None),
        ("test", "1/13/2022 0:30"),
        ("test", " x"),
    ]
    site = {"site_id": 4, "area_id": 1}
    write_feed(
        tmp_path,
        "site_readings",
        (site | {"dataset": d, "utc_settlement_datetime": t} for d, t in times),
    )
    batch = {
        "area_id": 1,
        "batch_date": at("2022-01-02").date(),
        "local_datetime": "2022-01-02T00:30:00.000",
    }
    write_feed(tmp_path, "unit_generation", [batch | {"quantity": "-"}] * 2)
    bodies = [
        "<html>",
        '{"result": {"records": [{"dtm": "2022-02-30T00:00:00"}, {"dtm": "2022-02-01T00:00:00"}, {}]}}',
    ]
    write_feed(
        tmp_path,
        "freq_responses",
        ({"response_id": n, "area_id": 2, "body": b} for n, b in enumerate(bodies)),
    )

    assert collect_sorted_rows(strict_feed_load(spark, tmp_path, tmp_path / "out")) == [
        (
            "freq_responses",
            2,
            "1",
            "refused",
            3,
            1,
            1,
            "2022-02-30T00:00:00",
            0,
            None,
            None,
        ),
        ("site_readings", 1, "4/test", "refused", 2, 0, 2, " x", 0, None, None),
        (
            "site_readings",
            1,
            "4/train",
            "loaded",
            3,
            2,
            0,
            None,
            3,
            *[at("2022-01-13 00:30")] * 2,
        ),
        (
            "unit_generation",
            1,
            "2022-01-02",
            "loaded",
            2,
            0,
            0,
            None,
            2,
            *[at("2022-01-02 00:30")] * 2,
        ),
    ]
    assert [
        len(pq.read_table(feed)) for feed in sorted(tmp_path.glob("out/loaded/*"))
    ] == [0, 3, 2]
    with pytest.raises(
        SchemaError, match="site_readings has 2 malformed times, such as ' x'"
    ):
        strict_feed_load(spark, tmp_path, fail_on_malformed=True)


@pytest.mark.parametrize(
    "job", [prepare_base, generation.prepare_generation, frequency_feed_ingest]
)
def test_strict_mode_raises_on_malformed_timestamp(spark, awkward_dir, job):
    with pytest.raises(SchemaError, match="malformed times"):
        job(spark, awkward_dir, strict=True)
