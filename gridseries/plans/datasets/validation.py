"""Data quality checks to run on the raw time series before preparing them."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from gridseries.functions.numbers import finite_or_null, parse_number
from gridseries.functions.sql import literal, to_aliased_columns
from gridseries.operators.columns import select_with_exprs, union_by_name
from gridseries.plans.markets.auctions import BLOCK_START
from gridseries.plans.markets.day_ahead import PRICE_TIME
from gridseries.plans.markets.generation import GENERATION_TIME
from gridseries.plans.sites.readings import READING_TIME, TARGET
from gridseries.sources.feeds import read_feed


class FeedRules(NamedTuple):
    """A feed's timestamp expression, missing-value predicate, and key columns other than area and timestamp."""

    time: str
    is_missing: str
    keys: tuple[str, ...] = ()


FEED_RULES = {
    "freq_samples": FeedRules("dtm", f"{finite_or_null('f')} IS NULL"),
    "site_readings": FeedRules(
        READING_TIME,
        f"dataset = 'train' AND {finite_or_null(TARGET)} IS NULL",
        ("site_id", "dataset"),
    ),
    "auction_results": FeedRules(
        BLOCK_START, f"{finite_or_null('clearing_price')} IS NULL", ("service",)
    ),
    "day_ahead_prices": FeedRules(PRICE_TIME, f"{parse_number('price_text')} IS NULL"),
    "unit_generation": FeedRules(
        GENERATION_TIME, f"{parse_number('quantity')} IS NULL", ("unit_name",)
    ),
}


def validate_feed(df: DataFrame, rules: FeedRules) -> DataFrame:
    """Count invalid timestamps, missing values and duplicate keys per area, and report each area's time range."""
    flagged_df = select_with_exprs(
        df, ["area_id", *rules.keys], {"ts": rules.time, "is_missing": rules.is_missing}
    )
    key_counts = flagged_df.groupBy("area_id", "ts", *rules.keys).agg(
        *to_aliased_columns({"copies": "count(*)", "missing": "count_if(is_missing)"})
    )
    metrics = {
        "total_rows": "sum(copies)",
        "bad_time_rows": "sum(if(ts IS NULL, copies, 0))",
        "missing_value_rows": "sum(missing)",
        "repeated_rows": "sum(if(ts IS NULL, 0, copies - 1))",
        "first_ts": "min(ts)",
        "last_ts": "max(ts)",
    }
    return key_counts.groupBy("area_id").agg(*to_aliased_columns(metrics))


def raw_feed_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the five raw series for invalid timestamps, missing values and duplicates, per area.

    Invalid values are only counted, but a schema mismatch in any feed fails the job.
    """
    return union_by_name(
        validate_feed(read_feed(spark, data_dir, feed), rules).selectExpr(
            f"{literal(feed)} AS feed", "*"
        )
        for feed, rules in FEED_RULES.items()
    )
