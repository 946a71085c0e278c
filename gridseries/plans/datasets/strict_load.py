"""All-or-nothing loading of feed deliveries."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from gridseries.functions.sql import literal, to_aliased_columns
from gridseries.functions.times import is_malformed
from gridseries.operators.columns import (
    with_derived_columns,
    derive_with_pushdown_barrier,
    select_with_exprs,
    union_by_name,
)
from gridseries.operators.groups import join_summary, spread
from gridseries.plans.frequency.samples import validate_frequency_records
from gridseries.plans.markets.generation import GENERATION_TIME
from gridseries.plans.sites.readings import READING_TIME, RAW_TIME_COLUMN
from gridseries.session import run_concurrently
from gridseries.sources.feeds import read_feed, require_parsable_times
from gridseries.sources.output import TableWriter
from gridseries.sources.scratch import checkpoint, materialize

_DELIVERY_KEY = ["area_id", "delivery"]


def strict_feed_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    fail_on_malformed: bool = False,
) -> DataFrame:
    """Load site, generation and frequency deliveries, rejecting an entire delivery if any timestamp is malformed.

    A delivery is a site's train or test readings, an area's daily generation batch, or one saved response.
    Missing timestamps and invalid values do not cause rejection. Accepted deliveries are written to
    ``loaded/<feed>`` with the parsed timestamp in ``ts``, and a report covering every delivery is returned.
    With ``fail_on_malformed``, a malformed timestamp fails the job before anything is written.
    """
    writer = TableWriter(spark, output_dir)
    readings, generation, responses = (
        read_feed(spark, data_dir, feed)
        for feed in ("site_readings", "unit_generation", "freq_responses")
    )
    records = validate_frequency_records(spread(responses)).where(
        "problem IS NULL OR problem = 'unparsable time'"
    )
    records = materialize(records.drop("problem").withColumnRenamed("dtm", "ts"))
    feeds = {
        "site_readings": (
            derive_with_pushdown_barrier(readings, {"ts": READING_TIME}),
            RAW_TIME_COLUMN,
            "concat(site_id, '/', dataset)",
        ),
        "unit_generation": (
            derive_with_pushdown_barrier(generation, {"ts": GENERATION_TIME}),
            "local_datetime",
            "string(batch_date)",
        ),
        "freq_responses": (records, "dtm_text", "string(response_id)"),
    }
    for feed, (df, raw_time_column, _) in feeds.items() if fail_on_malformed else ():
        require_parsable_times(df, feed, raw_time_column, "ts")
    return union_by_name(
        run_concurrently(
            spark,
            [
                partial(_load_valid_deliveries, writer, feed, *load_args)
                for feed, load_args in feeds.items()
            ],
        )
    )


def _load_valid_deliveries(
    output: TableWriter, feed: str, rows: DataFrame, text: str, delivery: str
) -> DataFrame:
    rows = with_derived_columns(rows, {"delivery": delivery})
    malformed_expr = is_malformed(text, "ts")
    metric_exprs = {
        "total_rows": "count(*)",
        "missing_times": f"count_if(coalesce({text}, '') = '')",
        "malformed_times": f"count_if({malformed_expr})",
        "offending_text": f"min(if({malformed_expr}, {text}, NULL))",
    }
    time_range_exprs = {"first_ts": "min(ts)", "last_ts": "max(ts)"}
    report = checkpoint(
        rows.groupBy(*_DELIVERY_KEY).agg(
            *to_aliased_columns(metric_exprs | time_range_exprs)
        )
    )
    rejected_keys = report.where("malformed_times > 0").select(*_DELIVERY_KEY)
    output.table(
        f"loaded/{feed}",
        join_summary(rows, rejected_keys, _DELIVERY_KEY, text, "left_anti"),
    )

    key_exprs = {"feed": literal(feed)} | {name: name for name in _DELIVERY_KEY}
    validation_exprs = {"status": "if(malformed_times = 0, 'loaded', 'refused')"} | {
        name: name for name in metric_exprs
    }
    load_stats_exprs = {"loaded_rows": "if(malformed_times = 0, total_rows, 0)"}
    load_stats_exprs |= {
        name: f"if(malformed_times = 0, {name}, NULL)" for name in time_range_exprs
    }
    return select_with_exprs(
        report, (), key_exprs | validation_exprs | load_stats_exprs
    )
