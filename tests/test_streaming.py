"""Check that streaming results match batch results regardless of arrival order, batch boundaries and restarts."""

from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from gridseries.sources.stored_table import Merge, StoredTable
from gridseries.statements import load_statement
from gridseries.streaming import frequency, markets
from gridseries.streaming.runner import StreamJob, StreamOptions
from gridseries.streaming.tenders import stream_tender_capacity
from tests.helpers import (
    assert_tables_equal,
    at,
    read_table,
    collect_sorted_rows,
    run_sql,
    run_statement,
)
from tests.plain_reports import read_tenders


def append_feed_file(input_dir: Path, feed: str, table: pa.Table) -> None:
    """Append the table to a feed as a new Parquet part file."""
    feed_dir = input_dir / f"{feed}.parquet"
    feed_dir.mkdir(exist_ok=True)
    pq.write_table(table, feed_dir / f"part-{len(list(feed_dir.iterdir()))}.parquet")


def run_two_batches_with_replay(
    spark, job, source_dir: str, feeds: list[str], work_dir: Path, monkeypatch
):
    """Stream the feeds in two random halves. The second batch is applied, interrupted and replayed."""
    original_run = StreamJob.run

    def run_with_interruption(self, stream, apply_batch):
        def apply_and_interrupt(batch_df, batch_id):
            apply_batch(batch_df, batch_id)
            raise InterruptedError

        original_run(self, stream, apply_and_interrupt)

    tables = {feed: read_table(source_dir, feed) for feed in feeds}
    for feed, table in tables.items():
        append_feed_file(work_dir, feed, table.slice(0, len(table) // 2))
    job(spark, work_dir, work_dir / "out")
    for feed, table in tables.items():
        append_feed_file(work_dir, feed, table.slice(len(table) // 2))
    with monkeypatch.context() as patched, pytest.raises(
        StreamingQueryException, match="InterruptedError"
    ):
        patched.setattr(StreamJob, "run", run_with_interruption)
        job(spark, work_dir, work_dir / "out")
    return job(spark, work_dir, work_dir / "out")


@pytest.mark.parametrize(
    ("job", "feeds"),
    [
        (frequency.stream_frequency_ingest, ["freq_responses"]),
        (frequency.stream_frequency_dispatch, ["freq_samples"]),
        (frequency.stream_rolling_dispatch, ["freq_samples"]),
        (frequency.stream_frequency_events, ["freq_samples"]),
        (markets.stream_auction_upsert, ["auction_results"]),
        (markets.stream_dispatch_price_join, ["freq_samples", "auction_results"]),
    ],
)
def test_restarted_stream_matches_reference_sql(
    spark, awkward_dir, tmp_path, monkeypatch, job, feeds
):
    result_df = run_two_batches_with_replay(
        spark, job, awkward_dir, feeds, tmp_path, monkeypatch
    )
    assert_tables_equal(result_df, run_statement(awkward_dir, job.__name__))


def test_reports_are_deduplicated_across_batches(
    spark, awkward_dir, tmp_path, monkeypatch
):
    result_df = run_two_batches_with_replay(
        spark,
        stream_tender_capacity,
        awkward_dir,
        ["tender_files"],
        tmp_path,
        monkeypatch,
    )
    distinct_files = run_sql(
        awkward_dir,
        "SELECT DISTINCT ON (content) * FROM tender_files WHERE file_name LIKE '%.csv'",
    )
    daily_capacity_sql = f"""
        SELECT midnight::DATE AS calendar_date, count(*) AS tenders, sum(if(COLUMNS('_mw') IS NULL, 0, COLUMNS('_mw')))
        FROM (SELECT *, unnest(generate_series(start_ts, end_ts, INTERVAL 1 DAY)) AS midnight
              FROM ({load_statement("dated_tenders")}))
        WHERE status = 'Accepted' AND midnight BETWEEN '2021-07-01' AND '2023-12-31'
        GROUP BY midnight"""
    assert_tables_equal(
        result_df,
        run_sql(
            awkward_dir, daily_capacity_sql, tender_bids=read_tenders(distinct_files)
        ),
    )


def test_late_sample_merges_events_across_partitions(spark, tmp_path):
    def ingest_and_collect_events(*timestamps):
        samples = [{"area_id": 1, "dtm": ts, "f": 49.5} for ts in timestamps]
        append_feed_file(tmp_path, "freq_samples", pa.Table.from_pylist(samples))
        options = StreamOptions(partition_days=1)
        return collect_sorted_rows(
            frequency.stream_frequency_events(
                spark, tmp_path, tmp_path / "out", options=options
            )
        )

    start_ts = at("2022-01-01 23:52")
    late_ts = at("2022-01-02 00:02")
    end_ts = at("2022-01-02 00:12")
    assert len(ingest_and_collect_events(start_ts, end_ts)) == 2
    assert ingest_and_collect_events(late_ts) == [(1, start_ts, end_ts, 3, 49.5, 49.5)]


def test_stream_rejects_existing_tables_without_checkpoint(spark, small_dir, tmp_path):
    job = StreamJob(spark, "frequency_dispatch", small_dir, tmp_path, StreamOptions())
    job.table("half_hours", "ts").add(
        spark.range(1).selectExpr("timestamp_ntz '2022-01-01 00:00:00' AS ts")
    )
    with pytest.raises(FileNotFoundError, match="needs a new output folder"):
        frequency.stream_frequency_dispatch(spark, small_dir, tmp_path)


def test_streams_reports_from_raw_file_directory(spark, tmp_path):
    (tmp_path / "tender_files").mkdir()
    for name in ("july.csv", "july (1).csv"):
        (tmp_path / "tender_files" / name).write_text(
            "Status,Start Date,End Date\nAccepted,1/7/2022,2/7/2022\n"
        )
    assert [
        row[1] for row in collect_sorted_rows(stream_tender_capacity(spark, tmp_path))
    ] == [1, 1]


@pytest.mark.parametrize(
    ("job", "table", "rows_written"),
    [
        (frequency.stream_frequency_dispatch, "frequency_dispatch/half_hours", 1),
        (frequency.stream_rolling_dispatch, "rolling_dispatch/windows", 8 + 24 + 48),
        (frequency.stream_frequency_events, "frequency_events/events", 2),
    ],
)
def test_late_sample_writes_only_affected_rows(
    spark, tmp_path, monkeypatch, job, table, rows_written
):
    timestamps = np.datetime64("2022-01-01", "us") + np.arange(0, 24 * 90, 6).astype(
        "timedelta64[h]"
    )
    history = pa.table(
        {
            "area_id": np.repeat(np.arange(20), 360),
            "dtm": np.tile(timestamps, 20),
            "f": [49.5] * 7200,
        }
    )
    append_feed_file(tmp_path, "freq_samples", history)
    job(spark, tmp_path, tmp_path / "out")

    scanned_versions = []
    original_scan = StoredTable._scan
    monkeypatch.setattr(
        StoredTable,
        "_scan",
        lambda self, folders: scanned_versions.append(self.version)
        or original_scan(self, folders),
    )
    append_feed_file(
        tmp_path,
        "freq_samples",
        pa.Table.from_pylist(
            [{"area_id": 7, "dtm": at("2022-02-01 06:05"), "f": 49.4}]
        ),
    )
    job(spark, tmp_path, tmp_path / "out")
    written_files = tmp_path.glob(f"out/{table}/data/0000000002-*/*/*.parquet")
    assert (
        sum(pq.read_metadata(file).num_rows for file in written_files) == rows_written
    )
    # Only events depend on adjacent stored rows; sums are appended without scanning the table.
    assert (1 in scanned_versions) == (job is frequency.stream_frequency_events)


def test_batch_key_bounds_are_pushed_down_to_file_scan(spark, tmp_path, capsys):
    table = StoredTable(spark, tmp_path, "id div 100", Merge(["id"]))
    for _ in range(2):
        table.add(spark.range(1000))
    pruned_df = table.read_near(spark.range(250, 252), ["id"])
    pruned_df.explain("formatted")
    assert (
        "GreaterThanOrEqual(id,250), LessThanOrEqual(id,251)" in capsys.readouterr().out
    )
    assert (
        collect_sorted_rows(pruned_df) == [(250,), (251,)]
        and len(pruned_df.inputFiles()) == 2
    )


@pytest.mark.parametrize("suffix", ["parquet", "csv"])
def test_stream_starts_with_empty_source_directory(spark, tmp_path, suffix):
    (tmp_path / f"freq_samples.{suffix}").mkdir()
    empty_df = frequency.stream_frequency_dispatch(spark, tmp_path, tmp_path / "out")
    assert empty_df.isEmpty()
    sample_pdf = pd.DataFrame(
        {
            "f": [49.9],
            "area_id": [1],
            "dtm": np.array(["2022-01-01T00:10"], "datetime64[us]"),
        }
    )
    getattr(sample_pdf, f"to_{suffix}")(
        tmp_path / f"freq_samples.{suffix}/first.{suffix}", index=False
    )
    populated_df = frequency.stream_frequency_dispatch(
        spark, tmp_path, tmp_path / "out"
    )
    assert populated_df.dtypes == empty_df.dtypes and collect_sorted_rows(populated_df)[
        0
    ][:4] == (1, at("2022-01-01"), 1, 49.9)


def test_ingest_starts_with_empty_response_feed(spark, tmp_path):
    (tmp_path / "freq_responses.parquet").mkdir()
    assert frequency.stream_frequency_ingest(spark, tmp_path).toArrow().shape == (0, 3)
