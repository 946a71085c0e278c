"""Streaming jobs that upsert auction results and join them with frequency data."""

from pyspark.sql import DataFrame, SparkSession

from gridseries.functions.calendar import EFA_BLOCK
from gridseries.functions.response import AUCTIONED_SERVICES, percent_column
from gridseries.functions.slots import HALF_HOUR, slot_before, slot_from
from gridseries.functions.sql import is_one_of, literal
from gridseries.operators.columns import (
    with_derived_columns,
    select_with_exprs,
    union_by_name,
)
from gridseries.operators.grids import aggregate_buckets, expand_slots
from gridseries.operators.groups import latest_per_key
from gridseries.plans.frequency.dispatch import with_responses
from gridseries.plans.frequency.samples import filter_valid_samples
from gridseries.plans.markets.auctions import (
    BLOCK_KEY,
    validate_auction_results,
    latest_block_results,
)
from gridseries.session import alongside, run_concurrently
from gridseries.sources.scratch import checkpoint
from gridseries.sources.stored_table import Merge
from gridseries.streaming.runner import DEFAULT_OPTIONS, StreamJob, StreamOptions

_IS_AUCTIONED = is_one_of("service", AUCTIONED_SERVICES)
_PERCENT_SUMS = {
    percent_column(name): f"sum({percent_column(name)})" for name in AUCTIONED_SERVICES
}
_HALF_HOUR_SUMS = {"samples": "count(*)"} | _PERCENT_SUMS
_HALF_HOUR_KEY = ["area_id", "ts"]
_HALF_HOUR_SUMS_MERGE = Merge(
    _HALF_HOUR_KEY, {"samples": "sum(samples)"} | _PERCENT_SUMS
)
_LATEST_RESULT_MERGE = Merge(BLOCK_KEY, order=["result_id"])


def stream_auction_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    options: StreamOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Upsert the latest result for each auction block. An older result never overwrites a newer one."""
    job = StreamJob(spark, "auction_upsert", data_dir, output_dir, options)
    table = job.table("blocks", "block_start", _LATEST_RESULT_MERGE)

    def process_batch(results: DataFrame, batch_id: int) -> None:
        validated = with_derived_columns(
            validate_auction_results(results),
            {"problem": f"if({_IS_AUCTIONED}, problem, 'unknown service')"},
        )
        with alongside(
            spark, lambda: job.quarantine("auction_results", validated, batch_id)
        ):
            table.add(latest_block_results(results.where(_IS_AUCTIONED)), batch_id)

    job.run(job.feed("auction_results"), process_batch)
    return table.read()


def stream_dispatch_price_join(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    options: StreamOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Incrementally join market-wide dispatch with prices. Samples and results may arrive in any order.

    Both feeds are unioned into one stream, and each maintains its own aggregated state table.
    The join is recomputed for the half-hours that a batch affects on either side.
    """
    job = StreamJob(spark, "dispatch_prices", data_dir, output_dir, options)
    responses_table = job.table("responses", "ts", _HALF_HOUR_SUMS_MERGE)
    blocks_table = job.table("blocks", "block_start", _LATEST_RESULT_MERGE)
    dispatch_table = job.table("dispatch", "ts", Merge(["area_id", "service", "ts"]))

    def merge_samples(batch_df: DataFrame, batch_id: int) -> DataFrame:
        samples = with_responses(filter_valid_samples(batch_df), AUCTIONED_SERVICES)
        response_sums = checkpoint(
            aggregate_buckets(samples, ["area_id"], "dtm", HALF_HOUR, _HALF_HOUR_SUMS)
        )
        responses_table.add(response_sums, batch_id)
        return response_sums.select(*_HALF_HOUR_KEY)

    def upsert_results(batch_df: DataFrame, batch_id: int) -> DataFrame:
        latest_results = checkpoint(latest_block_results(batch_df.where(_IS_AUCTIONED)))
        blocks_table.add(latest_results, batch_id)
        return _expand_blocks_to_slots(latest_results).select(*_HALF_HOUR_KEY)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        sample_keys, result_keys = run_concurrently(
            spark,
            [
                lambda: merge_samples(batch_df, batch_id),
                lambda: upsert_results(batch_df, batch_id),
            ],
        )
        affected_keys = sample_keys.union(result_keys)
        response_sums = responses_table.read_near(affected_keys, _HALF_HOUR_KEY).join(
            affected_keys, _HALF_HOUR_KEY, "left_semi"
        )
        block_bounds = affected_keys.selectExpr(
            "area_id", f"explode(array(ts - {literal(EFA_BLOCK)}, ts)) AS block_start"
        )
        dispatch_table.add(
            price_dispatch(
                response_sums,
                blocks_table.read_near(block_bounds, block_bounds.columns),
            ),
            batch_id,
        )

    job.run(
        union_by_name([job.feed("freq_samples"), job.feed("auction_results")]),
        process_batch,
    )
    return dispatch_table.read()


def price_dispatch(responses: DataFrame, blocks: DataFrame) -> DataFrame:
    """Join half-hourly response sums with the latest active auction block for each service."""
    active_blocks = latest_per_key(
        _expand_blocks_to_slots(blocks), ["area_id", "service", "ts"], ["block_start"]
    )
    when_clauses = " ".join(
        f"WHEN {literal(name)} THEN {percent_column(name)}"
        for name in AUCTIONED_SERVICES
    )
    mean_response = f"CASE service {when_clauses} END / samples"
    joined = with_derived_columns(
        active_blocks.join(responses, ["area_id", "ts"]),
        {"percent_mean": mean_response},
    )
    output_columns = [
        "area_id",
        "service",
        "ts",
        "samples",
        "percent_mean",
        "cleared_volume",
        "clearing_price",
    ]
    return select_with_exprs(
        joined, output_columns, {"dispatched_mw": "cleared_volume * percent_mean / 100"}
    )


def _expand_blocks_to_slots(blocks: DataFrame) -> DataFrame:
    last_slot = slot_before(f"block_start + {literal(EFA_BLOCK)}", HALF_HOUR)
    return expand_slots(
        blocks, slot_from("block_start", HALF_HOUR), last_slot, HALF_HOUR
    )
