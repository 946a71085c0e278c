"""Tests for feed readers, output writers and stored tables."""

from pathlib import Path
from types import SimpleNamespace

import pandas as pd
import pytest

from gridseries.operators.columns import SchemaError
from gridseries.plans.markets.acceptances import load_acceptances
from gridseries.sources.feeds import conform_to_schema, read_feed
from gridseries.sources.files import SharedPath
from gridseries.sources.holidays import read_holidays
from gridseries.sources.output import TableWriter, create_small_dataframe
from gridseries.sources.scratch import get_checkpoint_root, create_scratch_dir
from gridseries.sources.stored_table import Merge, StoredTable
from tests.helpers import at, collect_sorted_rows

SUM_MERGE = Merge(["key"], {"total": "sum(total)"})


def test_missing_or_mistyped_column_raises_schema_error(spark):
    with pytest.raises(SchemaError, match="freq_samples lacks the columns .'dtm'."):
        conform_to_schema(
            create_small_dataframe(spark, [], "area_id long, f double"), "freq_samples"
        )
    with pytest.raises(SchemaError, match="f is string, not double"):
        conform_to_schema(
            create_small_dataframe(
                spark, [], "area_id long, dtm timestamp_ntz, f string"
            ),
            "freq_samples",
        )


def test_narrower_types_are_widened(spark):
    widened_df = conform_to_schema(
        create_small_dataframe(spark, [], "area_id int, dtm timestamp_ntz, f float"),
        "freq_samples",
    )
    assert [dtype for _, dtype in widened_df.dtypes] == [
        "bigint",
        "timestamp_ntz",
        "double",
    ]


def test_read_feed_supports_csv_with_index_column(spark, tmp_path):
    samples_pdf = pd.DataFrame(
        {"dtm": [at("2022-03-27 01:30"), None], "f": [50, None], "area_id": [1, 2]}
    )
    samples_pdf.to_csv(tmp_path / "freq_samples.csv")
    assert collect_sorted_rows(read_feed(spark, tmp_path, "freq_samples")) == [
        (None, None, 2),
        (at("2022-03-27 01:30"), 50.0, 1),
    ]
    with pytest.raises(FileNotFoundError, match="dc_awards"):
        read_feed(spark, tmp_path, "dc_awards")


def test_missing_holiday_feed_falls_back_to_bank_holidays(spark, tmp_path):
    days = collect_sorted_rows(
        read_holidays(spark, tmp_path)
        .where("year(holiday_date) = 2021")
        .select("holiday_date")
    )
    expected = ["01-01", "04-02", "04-05", "05-03", "05-31", "08-30", "12-27", "12-28"]
    assert [f"{day:%m-%d}" for (day,) in days] == expected


def test_load_acceptances_infers_schema_from_all_files(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        'unit,accepted_at,mw\n"A, ""1""\nB",2022-03-27 01:30:00,5\n'
    )
    (tmp_path / "b.csv").write_text("unit,accepted_at,mw\nC,,2.5\n")
    (tmp_path / "notes.txt").write_text("not a table")
    acceptances_df = load_acceptances(spark, tmp_path)
    assert collect_sorted_rows(acceptances_df) == [
        ('A, "1"\nB', at("2022-03-27 01:30"), 5.0),
        ("C", None, 2.5),
    ]


def test_partitioned_write_overwrites_all_existing_partitions(spark, tmp_path):
    writer = TableWriter(spark, tmp_path)
    schema = "dataset string, x int"
    writer.table(
        "rows",
        create_small_dataframe(spark, [("train", 1), ("test", 2)], schema),
        split_by="dataset",
    )
    overwritten_df = writer.table(
        "rows",
        create_small_dataframe(spark, [("train", 3)], schema),
        split_by="dataset",
    )
    assert collect_sorted_rows(overwritten_df) == [("train", 3)]
    assert writer.table(
        "rows", create_small_dataframe(spark, [], schema), split_by="dataset"
    ).columns == ["dataset", "x"]


def test_stage_is_reused_only_when_complete_and_inputs_match(spark, tmp_path):
    writer = TableWriter(spark, tmp_path)
    writer.table("stage", spark.range(9))
    assert writer.stage("stage", "monday", lambda: spark.range(1)).count() == 1
    assert writer.stage("stage", "monday", lambda: spark.range(2)).count() == 1
    assert writer.stage("stage", "tuesday", lambda: spark.range(3)).count() == 3


def test_scratch_dirs_are_unique_and_under_checkpoint_root(spark):
    first_dir = create_scratch_dir(spark)
    second_dir = create_scratch_dir(spark)
    assert first_dir != second_dir and second_dir.startswith(get_checkpoint_root(spark))


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_root(SimpleNamespace(sparkContext=context, conf={}))


def test_upsert_preserves_existing_files_and_skips_replayed_batches(spark, tmp_path):
    def make_totals_df(*rows):
        return create_small_dataframe(spark, rows, "key long, total long")

    def open_table():
        return StoredTable(spark, tmp_path, "key div 10", SUM_MERGE)

    open_table().add(make_totals_df((1, 5), (11, 7)), batch=0)
    original_files = open_table().read([1]).inputFiles()
    for _ in range(2):
        open_table().add(make_totals_df((1, 1), (2, 2)), batch=1)
    assert collect_sorted_rows(StoredTable(spark, tmp_path).read()) == [
        (1, 6),
        (2, 2),
        (11, 7),
    ]
    assert open_table().read([1]).inputFiles() == original_files
    assert [Path(path).name for path in open_table().unused_paths()] == [
        "0000000001.json"
    ]
    with pytest.raises(ValueError, match="partitioned by"):
        StoredTable(spark, tmp_path, "key div 5")


def test_write_interrupted_before_commit_is_not_visible(spark, tmp_path, monkeypatch):
    def raise_interrupted(*_):
        raise InterruptedError

    StoredTable(spark, tmp_path, "0").add(spark.range(2))
    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(SharedPath, "create_text", raise_interrupted)
        StoredTable(spark, tmp_path, "0").replace(spark.range(5), [0])
    assert StoredTable(spark, tmp_path).read().count() == 2


def test_small_appends_are_compacted(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("gridseries.sources.stored_table.FOLDERS_PER_MERGE", 2)
    table = StoredTable(spark, tmp_path, "0")
    for i in range(3):
        table.add(spark.range(i, i + 1))
    assert (
        collect_sorted_rows(table.read()) == [(0,), (1,), (2,)]
        and len(table.read().inputFiles()) == 1
    )


def test_concurrent_writer_is_rejected(spark, tmp_path):
    first_writer = StoredTable(spark, tmp_path, "0")
    second_writer = StoredTable(spark, tmp_path, "0")
    first_writer.add(spark.range(1))
    with pytest.raises(FileExistsError):
        second_writer.add(spark.range(2))


def test_compaction_skips_large_files_and_old_versions_expire(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("gridseries.sources.stored_table.FOLDERS_PER_MERGE", 3)
    monkeypatch.setattr("gridseries.sources.stored_table.KEPT_VERSIONS", 1)
    StoredTable(spark, tmp_path, "0", Merge(["id"])).add(
        spark.range(50_000).selectExpr("id", "0 AS value")
    )
    table = StoredTable(spark, tmp_path)
    base_files = set(table.read().inputFiles())
    for i in range(1, 8):
        table.add(
            spark.range(1).selectExpr("id", f"{i} AS value"),
            deleted=spark.range(i, i + 1),
        )
    assert collect_sorted_rows(table.read().where("id < 9")) == [(0, 7), (8, 0)]
    assert (
        base_files < set(table.read().inputFiles())
        and len(list(tmp_path.glob("data/*"))) <= 6
    )
    # The first commit belongs to another writer, so it is listed as unused but not deleted.
    assert sorted(int(commit.stem) for commit in tmp_path.glob("commits/*.json")) == [
        1,
        7,
        8,
    ]
