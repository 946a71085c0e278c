"""Aggregate active contract counts and capacity over time."""

from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from gridseries.functions.response import AUCTIONED_SERVICES, TENDERED_SERVICE
from gridseries.functions.slots import DAY, HOUR, slot_from, slot_number, slot_of
from gridseries.functions.sql import is_one_of, literal, to_aliased_columns
from gridseries.operators.columns import with_derived_columns, fill_nulls
from gridseries.operators.filters import filter_equal
from gridseries.operators.grids import time_spine
from gridseries.operators.intervals import active_totals, totals_at_steps
from gridseries.plans.contracts.ledger import build_ledger, read_ledger
from gridseries.plans.contracts.reports import (
    ACCEPTED,
    TENDER_MW,
    combine_reports,
    read_reports,
    report_unreadable,
)
from gridseries.session import alongside, run_concurrently
from gridseries.sources.feeds import feed_fingerprint, read_feed
from gridseries.sources.output import TableWriter

# Default date range for capacity reporting.
FIRST_DAY = datetime(2021, 7, 1)
LAST_DAY = datetime(2023, 12, 31)

CAPACITY_MW = [*TENDER_MW, "dc_volume"]
_SERVICES = (TENDERED_SERVICE, *AUCTIONED_SERVICES)
_SERVICE_COUNTS = {
    service.lower(): f"int(service = {literal(service)})" for service in _SERVICES
} | {"other_services": f"int(NOT {is_one_of('service', _SERVICES)})"}


def service_counts(
    ledger: DataFrame, step: timedelta, keys: Sequence[str] = ()
) -> DataFrame:
    """Count contracts per service at each contract's start and at every ``step`` through its end.

    Only timestamps generated by at least one contract are included. Zero counts are returned as null.
    """
    contracts = ledger.where("service IS NOT NULL")
    counts = totals_at_steps(
        contracts, keys, ("start_ts", "end_ts"), step, _SERVICE_COUNTS
    )
    return with_derived_columns(
        counts, {name: f"nullif({name}, 0)" for name in _SERVICE_COUNTS}
    )


def accepted_totals_by_day(
    ledger: DataFrame,
    measures: Mapping[str, str],
    first_day: datetime = FIRST_DAY,
    last_day: datetime = LAST_DAY,
) -> DataFrame:
    """Sum ``measures`` over the accepted contracts active at each midnight, omitting days with none."""
    contracts = filter_equal(ledger, "status", ACCEPTED).where("start_ts <= end_ts")
    day_bounds = (
        f"greatest({slot_from('start_ts', DAY)}, {slot_number(first_day, DAY)})",
        f"least({slot_of('end_ts', DAY)}, {slot_number(last_day, DAY)})",
    )
    return active_totals(contracts, (), day_bounds, DAY, measures).selectExpr(
        "date(ts) AS calendar_date", *measures
    )


def active_capacity(
    ledger: DataFrame, first_day: datetime = FIRST_DAY, last_day: datetime = LAST_DAY
) -> DataFrame:
    """Return the accepted MW active on each day in the range, filling days without contracts with 0."""
    date_spine = time_spine(ledger.sparkSession, first_day, last_day, DAY).selectExpr(
        "date(ts) AS calendar_date"
    )
    totals = accepted_totals_by_day(
        ledger, {name: name for name in CAPACITY_MW}, first_day, last_day
    )
    return fill_nulls(date_spine.join(totals, "calendar_date", "left"), CAPACITY_MW)


def daily_service_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count contracts of any status per service, at daily intervals from contract start to end."""
    return _write_parquet_and_csv(
        TableWriter(spark, output_dir),
        "service_counts",
        service_counts(read_ledger(spark, data_dir), DAY),
    )


def daily_active_capacity(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    first_day: datetime = FIRST_DAY,
    last_day: datetime = LAST_DAY,
) -> DataFrame:
    """Sum the accepted response capacity active on each calendar day."""
    capacity = active_capacity(read_ledger(spark, data_dir), first_day, last_day)
    return _write_parquet_and_csv(
        TableWriter(spark, output_dir), "active_capacity", capacity
    )


def unit_hourly_coverage(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count each unit's accepted contracts per service at hourly intervals."""
    contracts = filter_equal(read_ledger(spark, data_dir), "status", ACCEPTED).where(
        "unit_name IS NOT NULL"
    )
    return TableWriter(spark, output_dir).table(
        "unit_hourly_coverage", service_counts(contracts, HOUR, ["unit_name"])
    )


def contract_tabulation_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the tender, ledger, service count and capacity tables from report files and awards.

    A rerun reuses completed tables whose inputs are unchanged. Returns daily capacity joined to the
    number of firm-response contracts at midnight and the sum of that day's counts for all other services.
    """
    files = read_reports(spark, data_dir)
    writer = TableWriter(spark, output_dir)
    fingerprint = feed_fingerprint(spark, data_dir, "tender_files", "dc_awards")
    with alongside(spark, lambda: report_unreadable(files, writer)):
        tenders = writer.stage("tenders", fingerprint, lambda: combine_reports(files))
    ledger = writer.stage(
        "ledger",
        fingerprint,
        lambda: build_ledger(tenders, read_feed(spark, data_dir, "dc_awards")),
    )
    counts, capacity = run_concurrently(
        spark,
        [
            lambda: writer.stage(
                "service_counts", fingerprint, lambda: service_counts(ledger, DAY)
            ),
            lambda: writer.stage(
                "active_capacity", fingerprint, lambda: active_capacity(ledger)
            ),
        ],
    )
    award_count_expr = " + ".join(
        f"coalesce({name}, 0)" for name in _SERVICE_COUNTS if name != "ffr"
    )
    agg_exprs = {
        "ffr_contracts": "sum(ffr) FILTER (WHERE ts = cast(calendar_date AS timestamp_ntz))",
        "award_instants": f"sum({award_count_expr})",
    }
    daily_counts = (
        with_derived_columns(counts, {"calendar_date": "date(ts)"})
        .groupBy("calendar_date")
        .agg(*to_aliased_columns(agg_exprs))
    )
    return fill_nulls(capacity.join(daily_counts, "calendar_date", "left"), agg_exprs)


def _write_parquet_and_csv(
    output: TableWriter, name: str, table: DataFrame
) -> DataFrame:
    """Write a table as Parquet for downstream jobs and as CSV for manual inspection."""
    written_df = output.table(name, table)
    output.csv(f"{name}_csv", written_df)
    return written_df
