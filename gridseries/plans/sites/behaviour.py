"""Analyse battery output against grid conditions and contracted dispatch."""

import math

from pyspark.sql import DataFrame, SparkSession

from gridseries.functions.numbers import is_finite
from gridseries.functions.response import AUCTIONED_SERVICES, BATTERY_MW, percent_column
from gridseries.functions.slots import HALF_HOUR, MINUTE, slot_of
from gridseries.functions.sql import is_one_of, literal, to_aliased_columns
from gridseries.functions.statistics import correlation, regression_scores, slope
from gridseries.operators.columns import with_derived_columns, select_with_exprs
from gridseries.operators.grids import aggregate_buckets, expand_slots
from gridseries.operators.groups import join_summary, with_group_stats
from gridseries.operators.intervals import join_active_totals
from gridseries.plans.frequency.dispatch import half_hourly_dispatch, with_responses
from gridseries.plans.frequency.features import half_hour_summaries, publishable
from gridseries.plans.frequency.samples import read_samples
from gridseries.plans.markets.generation import build_sparse_cells
from gridseries.plans.sites.readings import TARGET, read_train_outputs
from gridseries.session import run_concurrently
from gridseries.sources.feeds import read_feed
from gridseries.sources.scratch import checkpoint


def compare_with_awards(
    outputs: DataFrame, awards: DataFrame, samples: DataFrame
) -> DataFrame:
    """Compare each output with the MW required by active awards over the preceding half-hour."""
    volume_exprs = {
        f"mw_{name}": f"if(service = {literal(name)}, cleared_volume, 0)"
        for name in AUCTIONED_SERVICES
    }
    contracted = join_active_totals(
        with_derived_columns(outputs, {"since": f"ts - {literal(HALF_HOUR)}"}),
        "since",
        awards.where(
            f"{is_one_of('service', AUCTIONED_SERVICES)} AND {is_finite('cleared_volume')}"
        ),
        ["unit_name"],
        ("delivery_start", "delivery_end"),
        {"awards": "1", "contracted_mw": "cleared_volume"} | volume_exprs,
        include_end=False,
    )
    contracted = checkpoint(contracted.where("awards IS NOT NULL"))
    mean_responses = _mean_responses(
        contracted.select("area_id", "since").distinct(), samples
    )
    expected_expr = " + ".join(
        f"mw_{name} * {percent_column(name)} / 100" for name in AUCTIONED_SERVICES
    )
    return select_with_exprs(
        contracted.join(mean_responses, ["area_id", "since"], "left"),
        ["site_id", "ts", "awards", "contracted_mw"],
        {
            "expected_mw": expected_expr,
            TARGET: TARGET,
            "excess_mw": f"{TARGET} - ({expected_expr})",
        },
    )


def correlate_with_units(outputs: DataFrame, cells: DataFrame) -> DataFrame:
    """Correlate each site's output with each generating unit in its area, treating off periods as 0."""

    def pooled_comoment(cov_col: str, mean_a_col: str, mean_b_col: str) -> str:
        """Return SQL for the centred sum of products, pooled over all areas the site has been in."""
        between_groups = f"sum(n * {mean_a_col} * {mean_b_col}) - sum(n * {mean_a_col}) * sum(n * {mean_b_col}) / sum(n)"
        return f"(sum(n * {cov_col}) + if(count(*) > 1, {between_groups}, 0))"

    denominator = f"sqrt({pooled_comoment('var_y', 'mean_y', 'mean_y')} * {pooled_comoment('var_q', 'mean_q', 'mean_q')})"
    is_defined = "sum(n) >= 3 AND min(min_y) < max(max_y) AND min(min_q) < max(max_q)"
    pearson_expr = f"if({is_defined}, try_divide({pooled_comoment('cov', 'mean_y', 'mean_q')}, {denominator}), NULL)"
    by_unit = _zero_filled_moments(outputs, cells).groupBy("site_id", "unit_name")
    return by_unit.agg(
        *to_aliased_columns({"pairs": "sum(n)", "correlation": pearson_expr})
    )


def contracted_dispatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each battery's output with the dispatch expected from its awards and the measured frequency."""
    awards = read_feed(spark, data_dir, "dc_awards")
    return compare_with_awards(
        read_train_outputs(spark, data_dir), awards, read_samples(spark, data_dir)
    )


def generation_output_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate generating units with each battery's output to identify candidate features."""
    outputs, cells = run_concurrently(
        spark,
        [
            lambda: checkpoint(_read_non_null_outputs(spark, data_dir)),
            lambda: build_sparse_cells(read_feed(spark, data_dir, "unit_generation")),
        ],
    )
    return correlate_with_units(outputs, cells)


def dispatch_lag_correlation(
    spark: SparkSession, data_dir: str, *, lags: tuple[int, int] = (-2, 8)
) -> DataFrame:
    """Correlate each battery's recorded output with the expected dispatch at each half-hour lag."""
    dispatch = half_hourly_dispatch(read_samples(spark, data_dir))
    # Explode dispatch by lag: sites share their area's dispatch, so it is the smaller side of the join.
    dispatch_by_lag = with_derived_columns(
        dispatch, {"lag_slots": f"explode(sequence({lags[0]}, {lags[1]}))"}
    )
    shifted_dispatch = select_with_exprs(
        dispatch_by_lag,
        ["area_id", "lag_slots", "disp_ffr_mw"],
        {"ts": f"ts + lag_slots * {literal(HALF_HOUR)}"},
    )
    agg_exprs = {
        "pairs": "count(*)",
        "correlation": correlation(TARGET, "disp_ffr_mw"),
        "slope": slope(TARGET, "disp_ffr_mw"),
    }
    pairs = _read_non_null_outputs(spark, data_dir).join(
        shifted_dispatch, ["area_id", "ts"]
    )
    return pairs.groupBy("site_id", "lag_slots").agg(*to_aliased_columns(agg_exprs))


def baseline_scores(
    spark: SparkSession, data_dir: str, *, battery_mw: float = BATTERY_MW
) -> DataFrame:
    """Score the physical baseline, which assumes the battery follows the firm-response curve exactly."""
    summaries = half_hour_summaries(read_samples(spark, data_dir))
    forecast_expr = f"disp_ffr_percent_mean / 100 * {literal(battery_mw)}"
    baseline = publishable(
        checkpoint(
            select_with_exprs(
                summaries, ["area_id", "ts", "samples"], {"forecast": forecast_expr}
            )
        )
    )
    pairs = _read_non_null_outputs(spark, data_dir).join(baseline, ["area_id", "ts"])
    scores = pairs.groupBy("site_id").agg(
        *to_aliased_columns(
            {"pairs": "count(*)"} | regression_scores(TARGET, "forecast")
        )
    )
    return with_group_stats(
        checkpoint(scores),
        (),
        {"overall_mae": "sum(mae * pairs) / sum(pairs)"},
        "site_id",
    )


def _read_non_null_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        read_train_outputs(spark, data_dir)
        .where(f"{TARGET} IS NOT NULL")
        .select("site_id", "area_id", "ts", TARGET)
    )


def _zero_filled_moments(outputs: DataFrame, cells: DataFrame) -> DataFrame:
    """Compute the moments of output ``y`` and quantity ``q`` over the ``n`` pairs per site, area and unit.

    Only the ``k`` timestamps at which a unit was metered are joined. The contribution of its implicit zeros
    is derived from the site's own moments, so the dense matrix is never materialised.
    """
    site_aggs = {
        "n": "count(*)",
        "mean_y": "avg(y)",
        "var_y": "var_pop(y)",
        "min_y": "min(y)",
        "max_y": "max(y)",
    }
    metered_aggs = {
        "k": "count(*)",
        "on_mean_y": "avg(y)",
        "on_mean": "avg(quantity)",
        "on_var": "var_pop(quantity)",
        "on_cov": "covar_pop(y, quantity)",
        "on_min": "min(quantity)",
        "on_max": "max(quantity)",
    }
    zero_filled_exprs = {
        "mean_q": "coalesce(k / n * on_mean, 0)",
        "var_q": "coalesce(k / n * (on_var + (1 - k / n) * on_mean * on_mean), 0)",
        "cov": "coalesce(k / n * (on_cov + on_mean * (on_mean_y - mean_y)), 0)",
        "min_q": "if(k = n, on_min, least(on_min, 0))",
        "max_q": "if(k = n, on_max, greatest(on_max, 0))",
    }
    outputs = outputs.withColumnRenamed(TARGET, "y")
    join_keys = ["area_id", "ts"]
    site_keys = ["site_id", "area_id"]
    site_stats = (
        outputs.join(cells.select(*join_keys).distinct(), join_keys)
        .groupBy(*site_keys)
        .agg(*to_aliased_columns(site_aggs))
    )
    metered_stats = (
        outputs.join(cells, join_keys)
        .groupBy(*site_keys, "unit_name")
        .agg(*to_aliased_columns(metered_aggs))
    )
    candidates = join_summary(
        site_stats,
        cells.select("area_id", "unit_name").distinct(),
        ["area_id"],
        "site_id",
    )
    joined = candidates.join(metered_stats, [*site_keys, "unit_name"], "left")
    return select_with_exprs(
        joined, ["site_id", "unit_name", *site_aggs], zero_filled_exprs
    )


def _mean_responses(window_starts: DataFrame, samples: DataFrame) -> DataFrame:
    """Compute each service's mean response per area over the half-hour windows starting at ``since``.

    Samples are pre-aggregated into the largest buckets that align with every window boundary: full
    half-hours, unless a reading is not aligned to the half-hour.
    """
    start_minutes = [
        row[0] for row in window_starts.selectExpr("minute(since)").distinct().collect()
    ]
    bucket_size = math.gcd(HALF_HOUR // MINUTE, *start_minutes) * MINUTE
    percent_cols = [percent_column(service) for service in AUCTIONED_SERVICES]
    sum_aggs = {"n": "count(*)"} | {name: f"sum({name})" for name in percent_cols}
    bucket_sums = aggregate_buckets(
        with_responses(samples, AUCTIONED_SERVICES),
        ["area_id"],
        "dtm",
        bucket_size,
        sum_aggs,
    )
    first_slot = slot_of("since", bucket_size)
    window_buckets = expand_slots(
        window_starts,
        first_slot,
        f"{first_slot} + {HALF_HOUR // bucket_size - 1}",
        bucket_size,
    )
    mean_aggs = {name: f"sum({name}) / sum(n)" for name in percent_cols}
    return (
        window_buckets.join(bucket_sums, ["area_id", "ts"])
        .groupBy("area_id", "since")
        .agg(*to_aliased_columns(mean_aggs))
    )
