"""Build the training and scoring tables from a shared feature pipeline."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from gridseries.functions.calendar import in_periods
from gridseries.functions.sql import literal, to_aliased_columns, quote
from gridseries.ml import saving
from gridseries.operators.align import pivot_sum
from gridseries.operators.columns import select_with_exprs, union_by_name
from gridseries.operators.filters import (
    drop_null_rows,
    exclude_between,
    filter_equal,
    filter_within_sigma,
    split_by_key,
)
from gridseries.operators.groups import join_summary, last_n_per_key
from gridseries.operators.history import MAX_WINDOW_ROWS, WARM_UP_ROWS
from gridseries.operators.series import TimeSeriesSpec, with_row_number
from gridseries.plans.datasets.alignment import (
    AUCTION_FEATURES,
    align_feeds,
    prepare_feeds,
    raw_feed_names,
)
from gridseries.plans.datasets.history import with_input_history
from gridseries.plans.datasets.settings import (
    DEFAULT_FEATURES,
    DEFAULT_FILTERS,
    FeatureSettings,
    TargetFilters,
    settings_from_json,
    settings_to_json,
)
from gridseries.plans.frequency.features import (
    BLOCK_COUNTERS,
    DISPATCH_FEATURES,
    recompute_dispatch,
    unpack_statistics,
)
from gridseries.plans.markets.generation import UNIT_QUANTITIES
from gridseries.plans.sites.calendars import (
    CALENDAR_FEATURES,
    with_award_flag,
    with_calendar,
)
from gridseries.plans.sites.readings import READING_KEY, TARGET
from gridseries.session import run_concurrently
from gridseries.sources.feeds import feed_fingerprint, read_feed
from gridseries.sources.holidays import read_holidays
from gridseries.sources.output import TableWriter
from gridseries.sources.scratch import checkpoint

ROW_KEY = ["site_id", "ts"]
SITE_SERIES = TimeSeriesSpec(("site_id",))

# Feature columns per side feed. A feed's row is complete or missing, so null-checking the last column is enough.
_SIDE_FEATURES = {
    "frequency": ["frequency_stats", *DISPATCH_FEATURES, *BLOCK_COUNTERS],
    "auctions": AUCTION_FEATURES,
    "day_ahead": ["day_ahead_price"],
    "units": [UNIT_QUANTITIES],
}
_SETTINGS_FOLDER = "table_settings"


@dataclass(frozen=True)
class ModelInputs:
    """Prepared feeds and the transformations that turn them into features.

    Step order matters: incomplete rows are dropped before history is computed, so window frames span
    the gaps. Target filters run afterwards, so the frames still include the half-hours they remove.
    """

    settings: FeatureSettings
    base: DataFrame
    sides: Mapping[str, DataFrame]
    holidays: DataFrame
    awards: DataFrame | None

    @classmethod
    def prepare(
        cls, data_dir: str, output: TableWriter, settings: FeatureSettings | None = None
    ) -> "ModelInputs":
        """Prepare the raw feeds, or reuse those that an earlier run wrote to ``output``.

        ``settings`` defaults to the settings saved with the output folder's training table.
        """
        settings = settings or _load_settings(output)[0]
        feeds = prepare_feeds(
            data_dir, output, ["base", *settings.sides], settings.battery_mw
        )
        awards = (
            read_feed(output.spark, data_dir, "dc_awards")
            if settings.periods_from_awards
            else None
        )
        return cls(
            settings,
            feeds.pop("base"),
            feeds,
            read_holidays(output.spark, data_dir),
            awards,
        )

    @property
    def weather(self) -> list[str]:
        """The weather feature columns of the base table."""
        return [
            name
            for name in self.base.columns
            if name not in (*READING_KEY, "area_id", "unit_name", TARGET)
        ]

    @property
    def train(self) -> DataFrame:
        """The prepared readings of the training period."""
        return filter_equal(self.base, "dataset", "train")

    @property
    def test(self) -> DataFrame:
        """The prepared readings of the test period, without the target column."""
        return filter_equal(self.base, "dataset", "test").drop(TARGET)

    def around(self, readings: DataFrame) -> "ModelInputs":
        """Return a copy with the side feeds filtered to each area's time range in ``readings``.

        This avoids shuffling entire feeds when joining readings that cover only a short period.
        """
        time_ranges = checkpoint(
            readings.groupBy("area_id").agg(
                *to_aliased_columns({"_first": "min(ts)", "_last": "max(ts)"})
            )
        )
        sides = {
            name: join_summary(df, time_ranges, ["area_id"], "ts").where(
                "ts BETWEEN _first AND _last"
            )
            for name, df in self.sides.items()
        }
        return replace(
            self, sides={name: df.drop("_first", "_last") for name, df in sides.items()}
        )

    def aligned(self, readings: DataFrame) -> DataFrame:
        """Join readings to the side feeds on area and timestamp."""
        return align_feeds(readings, self.sides)

    def complete(self, readings: DataFrame) -> DataFrame:
        """Join prepared readings to any awards and the side feeds, and drop rows with nulls in required columns."""
        readings = with_award_flag(readings, self.awards) if self.awards else readings
        required_cols = [
            *self.weather,
            *([TARGET] if TARGET in readings.columns else []),
        ]
        return drop_null_rows(
            self.aligned(readings),
            [*required_cols, *(_SIDE_FEATURES[feed][-1] for feed in self.sides)],
        )

    def warm_up(self) -> DataFrame:
        """Return the complete rows among each site's last training rows, used to fill the first test windows."""
        train_tail = last_n_per_key(
            self.train.drop(TARGET), ["site_id"], "ts", WARM_UP_ROWS
        )
        return self.around(train_tail).complete(train_tail)

    def with_history(
        self, complete_df: DataFrame, warm_up: Sequence[DataFrame] = ()
    ) -> DataFrame:
        """Add the ``history`` and ``frame_rows`` columns per site. The input is scanned twice."""
        history_df = with_input_history(
            complete_df, SITE_SERIES, warm_up, self.settings.history_inputs
        )
        return recompute_dispatch(history_df, self.settings.battery_mw)

    def features(self, df: DataFrame, labels: Sequence[str]) -> DataFrame:
        """Select the ``labels`` columns followed by the features. ``df`` must already have a ``history`` column."""
        side_feature_cols = [
            name
            for feed, names in _SIDE_FEATURES.items()
            if feed in self.sides
            for name in names
        ]
        in_dx = (
            "under_award" if self.awards else in_periods("ts", self.settings.periods)
        )
        calendar_df = with_calendar(
            unpack_statistics(df), self.holidays, self.settings.calendar
        )
        trailing_exprs = {"in_dx": in_dx, "history": "history"}
        return select_with_exprs(
            calendar_df,
            [*labels, *self.weather, *side_feature_cols, *CALENDAR_FEATURES],
            trailing_exprs,
        )

    def framed(
        self,
        complete_df: DataFrame,
        labels: Sequence[str],
        warm_up: Sequence[DataFrame] = (),
    ) -> DataFrame:
        """Return the ``labels`` columns and features for complete rows that have a full history window."""
        return self.features(
            self.with_history(complete_df, warm_up).where(
                f"frame_rows = {MAX_WINDOW_ROWS}"
            ),
            labels,
        )

    def training_steps(
        self,
        filters: TargetFilters,
        only: Sequence[str] | None = None,
        labels: Sequence[str] = (),
    ) -> dict[str, DataFrame]:
        """Return the training rows remaining after each step, keyed by step name in pipeline order.

        The feeds are joined once, and target statistics use a three-column projection of the result, so the wide
        features are computed only for the final output. ``only`` restricts which feature columns are computed,
        and ``labels`` lists additional columns to pass through.
        """
        labels = [*ROW_KEY, *labels, TARGET]
        complete_df = self.complete(self.train)
        complete_df = checkpoint(
            complete_df.select(*labels) if only == () else complete_df
        )
        numbered_df = with_row_number(
            complete_df.select(*labels), SITE_SERIES, "_place"
        )
        target_df = numbered_df.where(f"_place >= {WARM_UP_ROWS}").drop("_place")
        history_df = target_df if only == () else self.framed(complete_df, labels)
        history_df = history_df.select(*labels, *only) if only else history_df
        return dict(
            joined=self.train,
            complete=complete_df,
            history=history_df,
            **filter_outputs(history_df, filters, target_df),
        )

    def training_rows(
        self,
        filters: TargetFilters = DEFAULT_FILTERS,
        only: Sequence[str] | None = None,
        labels: Sequence[str] = (),
    ) -> DataFrame:
        """Return the features and target for every half-hour that passes all training filters."""
        return self.training_steps(filters, only, labels)["final"]

    def warm_up_and_test(self) -> tuple[DataFrame, DataFrame]:
        """Return the warm-up rows and complete test rows, checkpointed after a single join to the side feeds."""
        train_tail = last_n_per_key(
            self.train.drop(TARGET), ["site_id"], "ts", WARM_UP_ROWS
        )
        splits = split_by_key(
            checkpoint(self.complete(train_tail.unionByName(self.test))),
            "dataset",
            ["train", "test"],
        )
        return splits["train"], splits["test"]

    def scoring_rows(self, labels: Sequence[str] = ()) -> DataFrame:
        """Return the features for every complete test half-hour that has a full history window."""
        warm_up_df, test_df = self.warm_up_and_test()
        return self.framed(test_df, [*ROW_KEY, *labels], [warm_up_df])


def filter_outputs(
    df: DataFrame, filters: TargetFilters, target_df: DataFrame | None = None
) -> dict[str, DataFrame]:
    """Remove target outliers, the idle band and the shutdown period in turn, returning the result of each step."""
    sigma_filtered_df = filter_within_sigma(
        df, ["site_id"], TARGET, filters.sigmas, "ts", target_df
    ).drop("group_mean", "group_std")
    band_filtered_df = exclude_between(sigma_filtered_df, TARGET, *filters.idle_band)
    return dict(
        sigma=sigma_filtered_df,
        band=band_filtered_df,
        final=exclude_between(band_filtered_df, "ts", *filters.shutdown),
    )


def training_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    features: FeatureSettings = DEFAULT_FEATURES,
    filters: TargetFilters = DEFAULT_FILTERS,
) -> DataFrame:
    """Build the model-ready training table from the raw feeds.

    Model jobs with the same output folder reuse this table while the feeds are unchanged, and apply its
    settings to the scoring table and to any rebuild.
    """
    output = TableWriter(spark, output_dir)
    training_df = _materialize_training_table(
        data_dir, output, features, filters, reuse=False
    )
    if output.is_kept:
        version_path = saving.new_version_path(spark, output.path(_SETTINGS_FOLDER))
        saving.write_state(
            version_path, {"settings": settings_to_json(features, filters)}
        )
    return training_df


def read_training_rows(
    data_dir: str, output: TableWriter, needed: Sequence[str] | None = None
) -> DataFrame:
    """Return the training table for a model job, with at least the ``needed`` feature columns.

    Jobs that share an output folder build it only once.
    """
    if output.is_kept:
        return _materialize_training_table(
            data_dir, output, *_load_settings(output), reuse=True
        )
    return checkpoint(ModelInputs.prepare(data_dir, output).training_rows(only=needed))


def read_model_tables(data_dir: str, output: TableWriter) -> list[DataFrame]:
    """Return the training and scoring tables for a model job, built concurrently from the same prepared feeds."""
    inputs = ModelInputs.prepare(data_dir, output)
    table_builders = [
        lambda: read_training_rows(data_dir, output),
        lambda: checkpoint(inputs.scoring_rows()),
    ]
    return run_concurrently(output.spark, table_builders)


def scoring_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the training table's features for the test period, using the last training rows as warm-up history."""
    output = TableWriter(spark, output_dir)
    return output.table(
        "scoring_table", ModelInputs.prepare(data_dir, output).scoring_rows()
    )


def training_row_funnel(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    filters: TargetFilters = DEFAULT_FILTERS,
) -> DataFrame:
    """Report row counts per battery site after each step of building the training table."""
    raw_df = filter_equal(
        read_feed(spark, data_dir, "site_readings"), "dataset", "train"
    )
    steps = {"raw": raw_df} | ModelInputs.prepare(
        data_dir, TableWriter(spark, output_dir)
    ).training_steps(filters, only=())
    tagged_dfs = (
        select_with_exprs(df, ["site_id"], {"step": literal(step), "one": "1L"})
        for step, df in steps.items()
    )
    return pivot_sum(
        union_by_name(tagged_dfs),
        ["site_id"],
        "step",
        {f"{step}_rows": (step, "one") for step in steps},
    )


def unforecast_half_hours(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List the test half-hours that will get no forecast, with the reason for each.

    Forecast IDs are consecutive, so the export itself does not show which half-hours are missing.
    """
    inputs = ModelInputs.prepare(data_dir, TableWriter(spark, output_dir))
    is_weather_missing = (
        " OR ".join(f"{quote(name)} IS NULL" for name in inputs.weather) or "false"
    )
    missing_feed_cases = (
        f"WHEN {_SIDE_FEATURES[feed][-1]} IS NULL THEN 'no {feed} features'"
        for feed in inputs.sides
    )
    reason_expr = f"CASE WHEN {is_weather_missing} THEN 'no weather yet' {' '.join(missing_feed_cases)} END"
    incomplete_df = select_with_exprs(
        inputs.aligned(inputs.test), ROW_KEY, {"reason": reason_expr}
    ).where("reason IS NOT NULL")
    history_df = inputs.with_history(inputs.complete(inputs.test), [inputs.warm_up()])
    short_history_df = select_with_exprs(
        history_df.where(f"frame_rows < {MAX_WINDOW_ROWS}"),
        ROW_KEY,
        {"reason": "'history too short'"},
    )
    return incomplete_df.unionByName(short_history_df)


def _materialize_training_table(
    data_dir: str,
    output: TableWriter,
    features: FeatureSettings,
    filters: TargetFilters,
    *,
    reuse: bool,
) -> DataFrame:
    def build() -> DataFrame:
        return ModelInputs.prepare(data_dir, output, features).training_rows(filters)

    feeds = [
        *raw_feed_names(["base", *features.sides]),
        "public_holidays",
        *["dc_awards"] * features.periods_from_awards,
    ]
    fingerprint = f"{feed_fingerprint(output.spark, data_dir, *feeds)}\n{settings_to_json(features, filters)}"
    return output.stage("training_table", fingerprint, build, reuse=reuse)


def _load_settings(output: TableWriter) -> tuple[FeatureSettings, TargetFilters]:
    settings_dir = output.path(_SETTINGS_FOLDER)
    if not saving.has_saved_version(output.spark, settings_dir):
        return DEFAULT_FEATURES, DEFAULT_FILTERS
    return settings_from_json(
        saving.read_state(saving.latest_version_path(output.spark, settings_dir))[
            "settings"
        ]
    )
