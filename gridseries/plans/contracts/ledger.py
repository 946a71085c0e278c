"""A unified ledger of contract intervals, built from monthly tenders and auction awards."""

from pyspark.sql import DataFrame, SparkSession

from gridseries.functions.numbers import finite_or_null
from gridseries.functions.response import TENDERED_SERVICE
from gridseries.functions.sql import literal, to_aliased_columns
from gridseries.functions.times import parse_report_date
from gridseries.operators.columns import (
    with_derived_columns,
    derive_with_pushdown_barrier,
    select_with_exprs,
    require_columns,
    select_renamed,
    union_by_name,
    with_constants,
)
from gridseries.operators.filters import drop_null_rows, filter_equal
from gridseries.operators.ranking import RankedTable
from gridseries.plans.contracts.reports import ACCEPTED, TENDER_MW, TEXT_HEADINGS
from gridseries.sources.feeds import read_feed
from gridseries.sources.output import TableWriter

TENDER_BOUNDS = {
    "start_ts": f"cast({parse_report_date('start_date')} AS timestamp_ntz)",
    "end_ts": f"cast({parse_report_date('end_date')} AS timestamp_ntz)",
}
# A HyperLogLog sketch has 2 ** SKETCH_BITS registers; 14 gives a standard error below one percent.
SKETCH_BITS = 14

_AWARD_COLUMN_RENAMES = {
    "company": "company_name",
    "unit_name": "unit_name",
    "delivery_start": "start_ts",
    "delivery_end": "end_ts",
    "service": "service",
    "cleared_volume": "dc_volume",
}


def tenders_to_ledger_rows(tenders_df: DataFrame) -> DataFrame:
    """Convert tenders with a non-null start date to ledger rows. Unparseable dates become null bounds."""
    require_columns(
        tenders_df, [*TEXT_HEADINGS, "file_name", *TENDER_MW], "the tenders"
    )
    return select_with_exprs(
        derive_with_pushdown_barrier(
            tenders_df.where("start_date IS NOT NULL"), TENDER_BOUNDS
        ),
        [
            "tender_ref",
            "status",
            "company_name",
            "unit_name",
            *TENDER_BOUNDS,
            "file_name",
        ],
        {"service": literal(TENDERED_SERVICE)}
        | {name: finite_or_null(name) for name in TENDER_MW},
    )


def build_ledger(tenders_df: DataFrame, awards_df: DataFrame) -> DataFrame:
    """Union tenders and awards, marking every award as accepted. Duplicates and reversed intervals are kept."""
    renamed_df = select_renamed(
        require_columns(awards_df, _AWARD_COLUMN_RENAMES, "the awards"),
        _AWARD_COLUMN_RENAMES,
    )
    accepted_df = with_constants(
        with_derived_columns(renamed_df, {"dc_volume": finite_or_null("dc_volume")}),
        {"status": ACCEPTED},
    )
    return union_by_name([tenders_to_ledger_rows(tenders_df), accepted_df])


def read_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archived tenders and the awards, and build the ledger from them."""
    return build_ledger(
        read_feed(spark, data_dir, "tender_bids"),
        read_feed(spark, data_dir, "dc_awards"),
    )


def contract_ledger(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Combine monthly tenders and auction awards into one table of contract intervals."""
    return TableWriter(spark, output_dir).table(
        "contract_ledger", read_ledger(spark, data_dir)
    )


def contracts_by_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign global row numbers to the ledger, ordered by start time."""
    sort_columns = [
        "start_ts",
        "end_ts",
        "unit_name",
        "service",
        "tender_ref",
        "status",
    ]
    ranking = RankedTable(
        read_ledger(spark, data_dir).select(*sort_columns), sort_columns
    )
    return ranking.rows.selectExpr("position AS row_position", *sort_columns)


def active_units_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct units and companies with accepted contracts per service, by month and over ``all`` months.

    The overall estimates are computed by merging the monthly HyperLogLog sketches.
    """
    accepted_df = drop_null_rows(
        filter_equal(read_ledger(spark, data_dir), "status", ACCEPTED),
        ["service", "start_ts"],
    )
    distinct_count_columns = {"units": "unit_name", "companies": "company_name"}
    # Sketches skip empty strings, so add a prefix to ensure empty names are counted.
    sketches = {
        name: f"hll_sketch_agg(concat('.', {column}), {SKETCH_BITS})"
        for name, column in distinct_count_columns.items()
    }
    monthly_groups = with_derived_columns(
        accepted_df, {"start_month": "left(string(date(start_ts)), 7)"}
    ).groupBy("service", "start_month")
    monthly_df = monthly_groups.agg(
        *to_aliased_columns({"contracts": "count(*)"} | sketches)
    )
    estimates = {
        name: f"hll_sketch_estimate(hll_union_agg({name}))"
        for name in distinct_count_columns
    }
    rollup_df = with_derived_columns(
        monthly_df, {"start_month": "explode(array(start_month, 'all'))"}
    )
    return rollup_df.groupBy("service", "start_month").agg(
        *to_aliased_columns({"contracts": "sum(contracts)"} | estimates)
    )
