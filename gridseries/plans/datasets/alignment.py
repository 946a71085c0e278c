"""Join half-hourly battery readings to area-level feeds."""

from collections.abc import Callable, Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from gridseries.functions.response import BATTERY_MW
from gridseries.operators.align import SideTable, align_on_time
from gridseries.operators.columns import with_derived_columns
from gridseries.plans.frequency.features import (
    DISPATCH_FEATURES,
    FREQUENCY_STATISTICS,
    half_hour_measures,
    pack_measures,
    publishable,
    unpack_statistics,
)
from gridseries.plans.frequency.samples import filter_valid_samples
from gridseries.plans.markets.auctions import (
    CONTAINMENT_SERVICES,
    auction_columns,
    half_hourly_auctions,
)
from gridseries.plans.markets.day_ahead import half_hourly_prices
from gridseries.plans.markets.generation import (
    matrix_rows,
    build_sparse_cells,
    unit_features,
)
from gridseries.plans.sites.readings import READING_KEY, TARGET, prepared_readings
from gridseries.session import LOG, run_concurrently
from gridseries.sources.buckets import BucketSpec
from gridseries.sources.feeds import feed_fingerprint, read_feed
from gridseries.sources.output import TableWriter

AUCTION_FEATURES = list(auction_columns(CONTAINMENT_SERVICES))
MODEL_SIDE_FEEDS = ("frequency", "auctions")
BUCKETS_CONFIG_KEY = "spark.gridseries.feeds.buckets"


class _FeedPreparation(NamedTuple):
    """Preparation steps for a raw feed.

    Attributes:
        feed: Name of the raw feed.
        build: Expensive transformation whose result is staged.
        finish: Cheap transformation applied when reading the staged result.
        settings: Settings included in the stage fingerprint.
    """

    feed: str
    build: Callable[[DataFrame], DataFrame]
    finish: Callable[[DataFrame], DataFrame] = lambda df: df
    settings: str = ""


def _build_feed_preparations(
    battery_mw: float = BATTERY_MW,
) -> dict[str, _FeedPreparation]:
    def build_frequency_measures(samples: DataFrame) -> DataFrame:
        return pack_measures(
            half_hour_measures(filter_valid_samples(samples), battery_mw)
        )

    def select_day_ahead_price(prices: DataFrame) -> DataFrame:
        return prices.selectExpr("area_id", "ts", "price AS day_ahead_price")

    return {
        "base": _FeedPreparation("site_readings", prepared_readings),
        "frequency": _FeedPreparation(
            "freq_samples",
            build_frequency_measures,
            publishable,
            f"measures battery_mw={float(battery_mw)}",
        ),
        "auctions": _FeedPreparation("auction_results", half_hourly_auctions),
        "day_ahead": _FeedPreparation(
            "day_ahead_prices", half_hourly_prices, select_day_ahead_price
        ),
        "generation": _FeedPreparation(
            "unit_generation", lambda raw_df: matrix_rows(build_sparse_cells(raw_df))
        ),
        "units": _FeedPreparation(
            "unit_generation", lambda raw_df: unit_features(build_sparse_cells(raw_df))
        ),
    }


def raw_feed_names(names: Sequence[str]) -> list[str]:
    """Return the raw feed name for each prepared feed."""
    return [_build_feed_preparations()[name].feed for name in names]


def prepare_feeds(
    data_dir: str,
    writer: TableWriter,
    names: Sequence[str],
    battery_mw: float = BATTERY_MW,
) -> dict[str, DataFrame]:
    """Prepare and stage the named feeds concurrently, reusing any completed by an earlier run.

    If the session sets ``spark.gridseries.feeds.buckets``, feeds are written in that many buckets by area and time.
    Downstream jobs can then join them without a shuffle, which helps when they are too large to broadcast.
    """
    spark = writer.spark
    num_buckets = int(writer.spark.conf.get(BUCKETS_CONFIG_KEY, "0"))
    bucket_spec = BucketSpec(("area_id", "ts"), num_buckets) if num_buckets else None

    def prepare_feed(name: str) -> DataFrame:
        feed, build, finish, settings = _build_feed_preparations(battery_mw)[name]
        fingerprint = f"{feed_fingerprint(spark, data_dir, feed)} {settings}"
        read_raw = partial(read_feed, spark, data_dir, feed)
        return finish(
            writer.stage(
                f"prepared/{name}",
                fingerprint,
                lambda: build(read_raw()),
                buckets=bucket_spec,
            )
        )

    return dict(
        zip(
            names,
            run_concurrently(spark, [partial(prepare_feed, name) for name in names]),
        )
    )


def align_feeds(base_df: DataFrame, side_feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Join the side feeds to the base rows on area and time, filling missing auction results with 0."""
    zero_fill_columns = {"auctions": AUCTION_FEATURES}
    side_tables = [
        SideTable(name, df, zero_filled=zero_fill_columns.get(name, ()))
        for name, df in side_feeds.items()
    ]
    return align_on_time(base_df, side_tables, ["area_id"])


def read_aligned(
    data_dir: str, writer: TableWriter, side_feeds: Sequence[str] = MODEL_SIDE_FEEDS
) -> DataFrame:
    """Return the prepared readings joined to the named side feeds."""
    feeds = prepare_feeds(data_dir, writer, ["base", *side_feeds])
    return unpack_statistics(align_feeds(feeds.pop("base"), feeds))


def aligned_model_inputs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join each battery's half-hourly readings to its area's frequency features and auction results.

    The 45 frequency statistics are stored in the ``frequency_stats`` array, sorted by name. All elements
    are null when the area has no matching frequency row.
    """
    writer = TableWriter(spark, output_dir)
    null_stats_expr = f"array_repeat(double(NULL), {len(FREQUENCY_STATISTICS)})"
    joined = with_derived_columns(
        read_aligned(data_dir, writer),
        {"frequency_stats": f"coalesce(frequency_stats, {null_stats_expr})"},
    )
    aligned = writer.table("aligned_model_inputs", joined)
    LOG.info("%d rows after joining", aligned.count())
    return aligned


def aligned_all_sources(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    frequency: bool = True,
    auctions: bool = True,
    day_ahead: bool = True,
    generation: bool = True,
) -> DataFrame:
    """Join each battery's half-hourly readings to any of the four side feeds. Disabled feeds are not read.

    The written table has every column, including each metered unit's generation in ``unit_quantities``;
    units absent from that map were not running. The returned DataFrame keeps each feed's summary columns.
    """
    feed_options = {
        "frequency": (frequency, DISPATCH_FEATURES),
        "auctions": (auctions, AUCTION_FEATURES),
        "day_ahead": (day_ahead, ["day_ahead_price"]),
        "generation": (
            generation,
            ["generation_units", "running_units", "generation_total"],
        ),
    }
    enabled_feeds = {
        name: columns for name, (enabled, columns) in feed_options.items() if enabled
    }
    writer = TableWriter(spark, output_dir)
    aligned = writer.table(
        "aligned_all_sources", read_aligned(data_dir, writer, list(enabled_feeds))
    )
    return aligned.select(
        *READING_KEY,
        "area_id",
        TARGET,
        *(name for columns in enabled_feeds.values() for name in columns),
    )
