"""Results of the daily auctions for the six dynamic response services."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from gridseries.functions.calendar import EFA_BLOCK
from gridseries.functions.numbers import finite_or_null, parse_number
from gridseries.functions.response import AUCTIONED_SERVICES
from gridseries.functions.slots import HALF_HOUR, WEEK, slot_before, slot_from
from gridseries.functions.sql import is_between, is_one_of
from gridseries.functions.times import (
    parse_iso_date,
    parse_iso_time,
    parse_iso_time_to_utc,
)
from gridseries.operators.align import pivot_sum
from gridseries.operators.columns import (
    with_derived_columns,
    derive_with_pushdown_barrier,
    select_with_exprs,
)
from gridseries.operators.grids import expand_slots
from gridseries.operators.groups import latest_per_key, spread
from gridseries.operators.series import TimeSeriesSpec, upsample, with_row_number
from gridseries.session import alongside
from gridseries.sources.feeds import read_feed
from gridseries.sources.output import TableWriter, accepted
from gridseries.sources.responses import response_records
from gridseries.sources.scratch import checkpoint

CONTAINMENT_SERVICES = ("DCL", "DCH")
MARKET_ZONE = "Europe/London"
# Start times of the first and last blocks of the 2022 trading year.
FIRST_DELIVERY = datetime(2021, 12, 31, 23)
LAST_DELIVERY = datetime(2022, 12, 31, 19)

BLOCK_KEY = ["area_id", "service", "block_start"]
BLOCK_START = parse_iso_time("delivery_start", fraction=True, offset=True)
_MEASURES = ("cleared_volume", "clearing_price")
_FINITE_MEASURES = {name: finite_or_null(name) for name in _MEASURES}


def auction_columns(services: Sequence[str]) -> dict[str, tuple[str, str]]:
    """Map each volume and price column name to its ``(service, measure)`` pair."""
    return {
        f"{measure}_{service.lower()}": (service, measure)
        for service in services
        for measure in _MEASURES
    }


def validate_auction_results(results: DataFrame) -> DataFrame:
    """Parse ``delivery_start`` into the wall-clock ``block_start``, setting ``problem`` where parsing fails."""
    parsed_df = derive_with_pushdown_barrier(results, {"block_start": BLOCK_START})
    return with_derived_columns(
        parsed_df,
        {"problem": "if(block_start IS NULL, 'unparsable delivery_start', NULL)"},
    )


def latest_block_results(results: DataFrame) -> DataFrame:
    """Return the latest published result per area, service and block, even if its measures are null."""
    blocks = select_with_exprs(
        accepted(validate_auction_results(results)),
        [*BLOCK_KEY, "result_id"],
        _FINITE_MEASURES,
    )
    return latest_per_key(blocks, BLOCK_KEY, ["result_id"])


def half_hourly_auctions(
    results: DataFrame,
    services: Sequence[str] = CONTAINMENT_SERVICES,
    hold_last: timedelta | None = None,
) -> DataFrame:
    """Pivot volume and price by service over the half-hour slots that the first service covers.

    Each result is forward-filled until the service's next result. Absent or null values become 0.
    """
    blocks = latest_block_results(
        results.where(is_one_of("service", services))
    ).withColumnRenamed("block_start", "ts")
    slots = upsample(
        blocks.drop("result_id"),
        TimeSeriesSpec(("area_id", "service")),
        HALF_HOUR,
        hold_last,
    )
    return pivot_sum(
        slots,
        ["area_id", "ts"],
        "service",
        auction_columns(services),
        anchor=services[0],
    )


def prepare_auctions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsample containment auction results to the half-hour slots used for forecasting."""
    results = read_feed(spark, data_dir, "auction_results")
    writer = TableWriter(spark, output_dir)
    containment_results = results.where(is_one_of("service", CONTAINMENT_SERVICES))
    with alongside(
        spark,
        lambda: writer.quarantine(
            "auction_results", validate_auction_results(containment_results)
        ),
    ):
        return writer.table("prepared_auctions", half_hourly_auctions(results))


def auction_all_services(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsample all six services to half-hour slots, forward-filling each final block for its full four hours."""
    return half_hourly_auctions(
        read_feed(spark, data_dir, "auction_results"), AUCTIONED_SERVICES, EFA_BLOCK
    )


def auction_utc_slots(
    spark: SparkSession, data_dir: str, *, zone: str = MARKET_ZONE
) -> DataFrame:
    """Expand auction results to UTC half-hour slots, so that DST transitions do not shift them.

    A block that spans a DST transition covers six or ten slots. Gaps are not filled.
    """
    results = read_feed(spark, data_dir, "auction_results").where(
        is_one_of("service", AUCTIONED_SERVICES)
    )
    bounds = {
        bound: parse_iso_time_to_utc(f"delivery_{bound}", zone)
        for bound in ("start", "end")
    }
    parsed_df = derive_with_pushdown_barrier(spread(results), bounds)
    blocks = select_with_exprs(
        parsed_df, ["area_id", "service", "result_id", *bounds], _FINITE_MEASURES
    )
    slots = expand_slots(
        blocks,
        slot_from("`start`", HALF_HOUR),
        slot_before("`end`", HALF_HOUR),
        HALF_HOUR,
        "utc_ts",
    )
    return latest_per_key(
        slots.drop(*bounds), ["area_id", "service", "utc_ts"], ["result_id"]
    )


def parse_auction_records(responses: DataFrame) -> DataFrame:
    """Parse auction responses into typed records with a ``problem`` column. Unparsable values become null."""
    fields = [
        "Service",
        "EFA Date",
        "Delivery Start",
        "Delivery End",
        "Cleared Volume",
        "Clearing Price",
    ]
    parse_exprs = {
        "service": "Service",
        "efa_date": parse_iso_date("`EFA Date`"),
        "delivery_start": parse_iso_time("`Delivery Start`"),
        "delivery_end": parse_iso_time("`Delivery End`"),
        "cleared_volume": parse_number("`Cleared Volume`"),
        "clearing_price": parse_number("`Clearing Price`"),
    }
    return select_with_exprs(
        response_records(responses, fields),
        ["response_id", "record_index", "area_id", "problem"],
        parse_exprs,
    )


def with_date_rank(records: DataFrame) -> DataFrame:
    """Add ``date_number``, the 0-based dense rank of ``efa_date`` within each area."""
    dates = (
        records.where("efa_date IS NOT NULL").select("area_id", "efa_date").distinct()
    )
    dates_with_ts = with_derived_columns(
        dates, {"ts": "cast(efa_date AS timestamp_ntz)"}
    )
    ranked_dates = with_row_number(
        dates_with_ts, TimeSeriesSpec(("area_id",), block=52 * WEEK), "date_number"
    )
    joined_df = records.join(ranked_dates, ["area_id", "efa_date"], "left")
    return select_with_exprs(
        joined_df, records.columns, {"date_number": "int(date_number)"}
    )


def auction_feed_by_service(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    first_delivery: datetime = FIRST_DELIVERY,
    last_delivery: datetime = LAST_DELIVERY,
) -> DataFrame:
    """Parse saved auction responses in a delivery range, rank their dates and write them partitioned by service."""
    writer = TableWriter(spark, output_dir)
    records = parse_auction_records(
        spread(read_feed(spark, data_dir, "auction_responses"))
    )
    in_delivery_range = is_between("delivery_start", first_delivery, last_delivery)
    records = checkpoint(records.where(f"problem IS NOT NULL OR {in_delivery_range}"))
    ranked_df = with_date_rank(accepted(records)).where(
        is_one_of("service", AUCTIONED_SERVICES)
    )
    validated_df = records.select("response_id", "area_id", "problem")
    with alongside(spark, lambda: writer.quarantine("auction_responses", validated_df)):
        return writer.table("auction_records", ranked_df, split_by="service")
