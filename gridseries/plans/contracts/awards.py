"""Service periods, capacity and revenue derived from the units' auction awards."""

from pyspark.sql import DataFrame, SparkSession

from gridseries.functions.calendar import EFA_BLOCK, efa_block_index
from gridseries.functions.numbers import finite_or_null, is_finite
from gridseries.functions.slots import (
    HALF_HOUR,
    HOUR,
    MICROSECOND,
    WEEK,
    slot_before,
    slot_from,
    steps_between,
)
from gridseries.functions.sql import literal, to_aliased_columns
from gridseries.operators.columns import (
    with_derived_columns,
    select_with_exprs,
    union_by_name,
)
from gridseries.operators.filters import drop_null_rows
from gridseries.operators.intervals import active_segments, active_totals, label_periods
from gridseries.operators.series import TimeSeriesSpec
from gridseries.plans.markets.auctions import latest_block_results
from gridseries.sources.feeds import read_feed


def merge_award_periods(awards_df: DataFrame) -> DataFrame:
    """Merge each unit's awards into contiguous periods, with counts of awards and distinct services."""
    valid_df = awards_df.where(
        "unit_name IS NOT NULL AND delivery_start <= delivery_end"
    )
    award_counts_df = valid_df.groupBy(
        "unit_name", "delivery_start", "delivery_end", "service"
    ).count()
    labelled_df = label_periods(
        award_counts_df,
        TimeSeriesSpec(("unit_name",), "delivery_start", WEEK),
        "delivery_end",
    )
    aggregates = {
        "period_end": "max(delivery_end)",
        "awards": "sum(count)",
        "services": "count(DISTINCT service)",
    }
    return labelled_df.groupBy("unit_name", "period_start").agg(
        *to_aliased_columns(aggregates)
    )


def award_capacity(awards_df: DataFrame) -> DataFrame:
    """Count distinct awards and units and sum MW per area, service and half-hour. Award end times are exclusive.

    Awards are first reduced to disjoint segments per unit, which turns the distinct count of
    units into a plain sum.
    """
    deduplicated_df = awards_df.where("service IS NOT NULL").distinct()
    slot_bounds = (
        slot_from("delivery_start", HALF_HOUR),
        slot_before("delivery_end", HALF_HOUR),
    )
    unit_segments_df = active_segments(
        deduplicated_df,
        ["area_id", "service", "unit_name"],
        slot_bounds,
        {"awards": "1", "cleared_mw": finite_or_null("cleared_volume")},
    )
    measures = {
        "awards": "awards",
        "units": "int(unit_name IS NOT NULL)",
        "cleared_mw": "cleared_mw",
    }
    return active_totals(
        unit_segments_df,
        ["area_id", "service"],
        ("first_slot", "last_slot"),
        HALF_HOUR,
        measures,
    )


def compute_award_revenue(
    awards_df: DataFrame, auction_results_df: DataFrame
) -> DataFrame:
    """Compute energy and revenue from deduplicated awards per unit, service and month.

    Each price is keyed by the EFA block in which it starts, and each award is exploded to only the
    blocks whose prices could overlap it. An equi-join then finds each overlap exactly once.
    """
    valid_df = drop_null_rows(awards_df, ["unit_name", "service"]).where(
        f"{is_finite('cleared_volume')} AND delivery_start < delivery_end"
    )
    deduplicated_df = with_derived_columns(
        valid_df.distinct(), {"month_start": "trunc(date(delivery_start), 'month')"}
    )
    prices_df = select_with_exprs(
        latest_block_results(auction_results_df).where("clearing_price IS NOT NULL"),
        ["area_id", "service", "block_start", "clearing_price"],
        {
            "block": efa_block_index("block_start"),
            "block_end": f"block_start + {literal(EFA_BLOCK)}",
        },
    )
    first_block = efa_block_index(
        f"delivery_start - {literal(EFA_BLOCK - MICROSECOND)}"
    )
    last_block = efa_block_index(f"delivery_end - {literal(MICROSECOND)}")
    candidates_df = with_derived_columns(
        deduplicated_df, {"block": f"explode(sequence({first_block}, {last_block}))"}
    )
    overlaps_df = candidates_df.join(prices_df, ["area_id", "service", "block"]).where(
        "block_start < delivery_end AND delivery_start < block_end"
    )

    def mwh_expr(start: str, end: str) -> str:
        return f"cleared_volume * ({steps_between(start, end, MICROSECOND)} / {HOUR // MICROSECOND})"

    keys = ["unit_name", "service", "month_start"]
    overlap_mwh = mwh_expr(
        "greatest(delivery_start, block_start)", "least(delivery_end, block_end)"
    )
    measure_dfs = [
        select_with_exprs(
            deduplicated_df,
            keys,
            {"awards": "1", "awarded_mwh": mwh_expr("delivery_start", "delivery_end")},
        ),
        select_with_exprs(
            overlaps_df,
            keys,
            {"priced_mwh": overlap_mwh, "revenue": f"{overlap_mwh} * clearing_price"},
        ),
    ]
    totals = {
        name: f"coalesce(sum({name}), 0)"
        for name in ("awards", "awarded_mwh", "priced_mwh", "revenue")
    }
    return union_by_name(measure_dfs).groupBy(*keys).agg(*to_aliased_columns(totals))


def service_periods_from_awards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each unit's dynamic-service periods from its awards, replacing a manually maintained list."""
    return merge_award_periods(read_feed(spark, data_dir, "dc_awards"))


def half_hourly_award_capacity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum awarded capacity per area, service and half-hour, without double-counting shared boundaries."""
    return award_capacity(read_feed(spark, data_dir, "dc_awards"))


def award_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each unit's award revenue at clearing prices, by service and month."""
    return compute_award_revenue(
        read_feed(spark, data_dir, "dc_awards"),
        read_feed(spark, data_dir, "auction_results"),
    )
