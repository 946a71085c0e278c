"""Ingest and audit the monthly post-tender report files."""

from pyspark.sql import DataFrame, SparkSession

from gridseries.functions.numbers import parse_number
from gridseries.functions.response import TENDERED_SERVICE
from gridseries.functions.sql import is_one_of, literal, to_aliased_columns
from gridseries.operators.columns import select_with_exprs, select_renamed
from gridseries.operators.filters import filter_equal, split_by_key
from gridseries.operators.groups import join_summary, spread
from gridseries.session import alongside
from gridseries.sources.csv_files import (
    MAX_HEADINGS,
    classify_files,
    discover_schema,
    field_value_expr,
    extract_file_records,
    collect_headings,
    parse_files,
    heading_index_expr,
    records_with_inferred_types,
)
from gridseries.sources.feeds import read_feed
from gridseries.sources.output import TableWriter
from gridseries.sources.scratch import checkpoint

# Map output column names to the exact CSV headings used in the reports.
TEXT_HEADINGS = {
    "tender_ref": "Tender Ref",
    "status": "Status",
    "company_name": "Company Name",
    "unit_name": "Tendered Unit \n(BMU/Unit ID)",
    "start_date": "Start Date",
    "end_date": "End Date",
}
MW_HEADINGS = {
    "primary_02_mw": "Primary Response (max.) @ 0.2Hz (MW)",
    "primary_05_mw": "Primary Response (max.) @ 0.5Hz (MW)",
    "primary_08_mw": "Primary Response (max.) @ 0.8Hz (MW)",
    "secondary_02_mw": "Secondary Response (max.) @ 0.2/0.2Hz (MW)",
    "secondary_05_mw": "Secondary Response (max.) @ 0.5/0.5Hz (MW)",
    "high_02_mw": "High Frequency Response (max.) @ 0.2Hz (MW)",
    "high_05_mw": "High Frequency Response (max.) @ 0.5Hz (MW)",
}
NOTE_HEADINGS = {
    "rejection_codes": "Rejection Codes",
    "post_code": "Post code",
    "comments": "Comments ",
}

TENDER_MW = list(MW_HEADINGS)
ACCEPTED, REJECTED = "Accepted", "Rejected"
CONTENT_HASH_EXPR = "sha2(content, 256)"


def read_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the report files and distribute them across the cluster."""
    return spread(read_feed(spark, data_dir, "tender_files"))


def report_unreadable(files: DataFrame, writer: TableWriter) -> DataFrame:
    """Write a quarantine report listing each skipped CSV file and the reason."""
    return writer.quarantine(
        "tender_files", classify_files(files).select("file_id", "file_name", "problem")
    )


def combine_reports(files: DataFrame) -> DataFrame:
    """Combine the records that have a start date, keeping text unchanged and parsing MW values as numbers."""
    records = extract_file_records(files, TEXT_HEADINGS | MW_HEADINGS).where(
        "start_date IS NOT NULL"
    )
    column_exprs = {"service": literal(TENDERED_SERVICE)} | {
        name: parse_number(name) for name in TENDER_MW
    }
    return select_with_exprs(
        records, ["file_id", "record_number", "file_name", *TEXT_HEADINGS], column_exprs
    )


def audit_files(files: DataFrame) -> DataFrame:
    """Return each file's parse outcome, heading and record counts, and the file it duplicates, if any."""
    expected_headings = list((TEXT_HEADINGS | MW_HEADINGS).values())
    start_date = field_value_expr(
        f"get(record, {heading_index_expr(literal(TEXT_HEADINGS['start_date']))})"
    )
    metric_exprs = {
        "headings": "array_size(header)",
        "records": "bigint(array_size(records))",
        "dated_records": f"bigint(array_size(filter(records, record -> {start_date} IS NOT NULL)))",
        "missing_headings": f"array_size(array_except({literal(expected_headings)}, header))",
    }
    file_columns = ["file_id", "file_name", "outcome"]
    audited = checkpoint(
        select_with_exprs(
            parse_files(files),
            file_columns,
            metric_exprs | {"digest": CONTENT_HASH_EXPR},
        )
    )
    originals = audited.groupBy("digest").agg(
        *to_aliased_columns({"original": "min(file_id)", "copies": "count(*)"})
    )
    joined = join_summary(
        audited,
        originals.where("copies > 1"),
        ["digest"],
        spread_by="file_id",
        how="left",
    )
    return select_with_exprs(
        joined, [*file_columns, *metric_exprs], {"copy_of": "nullif(original, file_id)"}
    )


def tender_reports_combine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Combine tender reports with differing headers and encodings into one table, tagged by source file."""
    files = read_reports(spark, data_dir)
    writer = TableWriter(spark, output_dir)
    with alongside(spark, lambda: report_unreadable(files, writer)):
        tenders = checkpoint(combine_reports(files))
        writer.csv("combined_tenders", tenders)
    return tenders


def tender_reports_all_columns(
    spark: SparkSession, data_dir: str, *, max_headings: int = MAX_HEADINGS
) -> DataFrame:
    """Union all reports by heading with inferred types, keeping every column for analysis beyond the ledger."""
    return records_with_inferred_types(read_reports(spark, data_dir), max_headings)


def unit_tenders(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    unit: str = "KELDWB-1",
    max_headings: int = MAX_HEADINGS,
) -> DataFrame:
    """Write one unit's accepted and rejected tenders to separate CSV outputs and return their summary columns.

    The outputs contain every column of every report, aligned by heading. Exceeding ``max_headings`` raises an error.
    """
    files = read_reports(spark, data_dir)
    writer = TableWriter(spark, output_dir)
    with alongside(spark, lambda: report_unreadable(files, writer)):
        headings = collect_headings(parse_files(files), max_headings) or list(
            TEXT_HEADINGS.values()
        )
    headings_by_column = {
        f"column_{index}": heading for index, heading in enumerate(headings)
    }
    records = extract_file_records(
        files, TEXT_HEADINGS | NOTE_HEADINGS | headings_by_column
    )
    unit_records = checkpoint(
        filter_equal(records, "unit_name", unit).where(
            is_one_of("status", [ACCEPTED, REJECTED])
        )
    )
    for status, tenders in split_by_key(
        unit_records, "status", [ACCEPTED, REJECTED]
    ).items():
        writer.csv(
            f"{status.lower()}_tenders", select_renamed(tenders, headings_by_column)
        )
    summary_columns = [
        "status",
        "tender_ref",
        "rejection_codes",
        "company_name",
        "start_date",
        "end_date",
    ]
    return unit_records.select(
        "file_id", "record_number", *summary_columns, "post_code", "comments"
    )


def tender_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each report file for parse failures, missing headings and duplicate content."""
    return audit_files(read_reports(spark, data_dir))


def csv_schema_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer a unified schema with sanitized column names from all records in all report files."""
    return discover_schema(read_reports(spark, data_dir))
