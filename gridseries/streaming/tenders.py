"""Streaming job for tender report files."""

from pyspark.sql import DataFrame, SparkSession

from gridseries.functions.sql import to_aliased_columns
from gridseries.operators.columns import with_derived_columns
from gridseries.operators.groups import spread
from gridseries.plans.contracts.ledger import tenders_to_ledger_rows
from gridseries.plans.contracts.reports import (
    CONTENT_HASH_EXPR,
    TENDER_MW,
    combine_reports,
)
from gridseries.plans.contracts.tabulation import accepted_totals_by_day
from gridseries.session import alongside
from gridseries.sources.csv_files import classify_files
from gridseries.sources.scratch import checkpoint
from gridseries.sources.stored_table import Merge
from gridseries.streaming.runner import DEFAULT_OPTIONS, StreamJob, StreamOptions

DIGEST_BUCKETS = 32

_MEASURES = {"tenders": "1"} | {name: name for name in TENDER_MW}
_DAILY_TOTALS_MERGE = Merge(
    ["calendar_date"], {name: f"sum({name})" for name in _MEASURES}
)


def stream_tender_capacity(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    options: StreamOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Add incoming reports to the daily accepted capacity, deduplicating files by content hash."""
    job = StreamJob(spark, "tender_capacity", data_dir, output_dir, options)
    capacity_table = job.partitioned_table(
        "capacity", "year(calendar_date)", _DAILY_TOTALS_MERGE
    )
    seen_files_table = job.partitioned_table(
        "seen_files", f"pmod(xxhash64(digest), {DIGEST_BUCKETS})"
    )

    def ingest_new_files(
        files: DataFrame, classified_files: DataFrame, batch_id: int
    ) -> None:
        readable_files = classified_files.where("outcome IN ('utf8', 'utf16')")
        new_files = readable_files.groupBy("digest").agg(
            *to_aliased_columns({"file_id": "min(file_id)"})
        )
        if seen_files_table.exists:
            new_files = new_files.join(
                seen_files_table.read_near(new_files, ["digest"]), "digest", "left_anti"
            )
        tenders = combine_reports(files.join(new_files, "file_id", "left_semi"))
        capacity_table.add(
            accepted_totals_by_day(tenders_to_ledger_rows(tenders), _MEASURES), batch_id
        )
        # Mark files as seen only after writing the totals, so a failure between the two writes loses no data.
        seen_files_table.add(new_files, batch_id)

    def process_batch(files: DataFrame, batch_id: int) -> None:
        files = spread(files)
        classified_files = checkpoint(
            with_derived_columns(
                classify_files(files), {"digest": CONTENT_HASH_EXPR}
            ).drop("content")
        )
        with alongside(
            spark, lambda: job.quarantine("tender_files", classified_files, batch_id)
        ):
            ingest_new_files(files, classified_files, batch_id)

    job.run(job.feed("tender_files"), process_batch)
    return capacity_table.read()
