"""Ingestion and export of grid frequency samples."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from gridseries.functions.numbers import finite_or_null, is_finite, parse_number
from gridseries.functions.times import parse_iso_time
from gridseries.operators.columns import (
    with_derived_columns,
    derive_with_pushdown_barrier,
    select_with_exprs,
)
from gridseries.operators.groups import spread
from gridseries.sources.csv_files import read_uniform_csv
from gridseries.sources.feeds import SCHEMAS, read_feed, require_parsable_times
from gridseries.sources.large_json import read_response_files
from gridseries.sources.output import TableWriter
from gridseries.sources.responses import response_records
from gridseries.sources.scratch import materialize

_FIELDS = ["dtm", "f"]


def filter_valid_samples(samples: DataFrame) -> DataFrame:
    """Return samples with a non-null timestamp and a finite frequency, without deduplicating."""
    return samples.where(f"dtm IS NOT NULL AND {is_finite('f')}")


def read_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid samples from the stored frequency feed."""
    return filter_valid_samples(read_feed(spark, data_dir, "freq_samples"))


def validate_frequency_records(responses: DataFrame) -> DataFrame:
    """Parse frequency responses into typed records, setting ``problem`` on invalid ones.

    An invalid frequency becomes null without rejecting the record, which still shows that its timestamp was downloaded.
    """
    return _cast_records(response_records(responses, _FIELDS))


def frequency_feed_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Flatten saved API responses into typed frequency samples, keeping duplicates.

    Parsing dominates the cost, so one pass writes both ``frequency_records/table=samples`` and
    ``frequency_records/table=quarantine``, which records the reason for each rejection. With
    ``strict``, a malformed timestamp fails the job before anything is written.
    """
    records = validate_frequency_records(
        spread(read_feed(spark, data_dir, "freq_responses"))
    )
    if strict:
        records = materialize(records)
        require_parsable_times(records, "freq_responses", "dtm_text", "dtm")
    id_cols = ["response_id", "record_index", "area_id"]
    return _write_samples_and_quarantine(
        TableWriter(spark, output_dir), "frequency_records", records, id_cols
    )


def load_frequency_downloads(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    split_bytes: int | None = None,
) -> DataFrame:
    """Flatten one grid's downloaded JSON files, of any size, into typed frequency samples.

    A month of 1 Hz samples has 2.6 million records, too many to parse as one JSON value, so the files in
    ``data_dir`` are split across tasks by byte range. Samples and quarantined records are written to
    ``downloaded_frequency``, partitioned as in :func:`frequency_feed_ingest`.
    """
    records = _cast_records(
        read_response_files(
            spark, data_dir, _FIELDS, split_bytes=split_bytes, names="*.json"
        )
    )
    return _write_samples_and_quarantine(
        TableWriter(spark, output_dir),
        "downloaded_frequency",
        records,
        ["source_file", "record_index"],
    )


def frequency_csv_handoff(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Round-trip the frequency series through CSV and return what the downstream stage would read.

    The files start with an unnamed index column, as pandas-based consumers expect. Timestamps are
    truncated to whole seconds and frequencies keep full precision.
    """
    samples = read_feed(spark, data_dir, "freq_samples")
    indexed_df = samples.selectExpr(
        "monotonically_increasing_id()", "area_id", "dtm", finite_or_null("f")
    )
    csv_dir = TableWriter(spark, output_dir).csv(
        "frequency_csv", indexed_df.toDF("", "area_id", "dtm", "f")
    )
    schema = f"row_index bigint, {SCHEMAS['freq_samples']}"
    return read_uniform_csv(spark, csv_dir, schema).drop("row_index")


def _cast_records(records: DataFrame) -> DataFrame:
    raw_df = records.withColumnsRenamed({"dtm": "dtm_text", "f": "f_text"})
    typed_df = derive_with_pushdown_barrier(
        raw_df, {"dtm": parse_iso_time("dtm_text"), "f": parse_number("f_text")}
    )
    return with_derived_columns(
        typed_df,
        {"problem": "coalesce(problem, if(dtm IS NULL, 'unparsable time', NULL))"},
    )


def _write_samples_and_quarantine(
    writer: TableWriter, table_name: str, records: DataFrame, id_cols: Sequence[str]
) -> DataFrame:
    """Write valid samples and quarantined records in one pass, and return the samples."""
    columns = [*id_cols, *_FIELDS]
    routed_df = select_with_exprs(
        records,
        [*columns, "problem"],
        {
            "dtm_text": "if(dtm IS NULL, dtm_text, NULL)",
            "table": "if(problem IS NULL, 'samples', 'quarantine')",
        },
    )
    return (
        writer.table(table_name, routed_df, split_by="table")
        .where("`table` = 'samples'")
        .select(*columns)
    )
