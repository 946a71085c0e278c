"""Merge backfill downloads into the stored frequency series and refresh the derived features.

Every step is idempotent and every table write is atomic, so an interrupted job can be resumed by
rerunning it with the same output folder.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from gridseries.functions.response import BATTERY_MW
from gridseries.functions.slots import DAY, HALF_HOUR, bucket_start, slot_of
from gridseries.functions.sql import to_aliased_columns
from gridseries.operators.columns import with_derived_columns, select_with_exprs
from gridseries.operators.groups import latest_per_key, spread
from gridseries.plans.frequency.features import (
    half_hour_measures,
    publishable,
    with_all_statistics,
)
from gridseries.plans.frequency.samples import (
    validate_frequency_records,
    read_samples,
    filter_valid_samples,
)
from gridseries.session import alongside
from gridseries.sources.feeds import read_feed
from gridseries.sources.output import TableWriter
from gridseries.sources.scratch import checkpoint, materialize
from gridseries.sources.stored_table import Merge, StoredTable

# Days of samples per partition. Smaller partitions let a backfill scan less of a large store.
SAMPLE_PARTITION_DAYS = 7
FEATURE_PARTITION_DAYS = 28
MAX_UNFOLDED_REVISIONS = 500_000
# Size in bits of the bitmap that marks the half-hours affected by a backfill (8 MB).
CHANGE_BITMAP_BITS = 1 << 26

_SAMPLE_KEY = ["area_id", "dtm"]
_RECENCY_ORDER = ["fetched_at", "response_id", "record_index"]


class SampleStore:
    """Merge-on-read store for the frequency series, with one value per area and timestamp.

    Backfills are small and scattered across the full history, so downloads are upserted into a revisions table
    and applied to the base series at read time. Each revision records the version in which its value last changed.
    Once there are too many revisions to broadcast, they are compacted into the affected partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        partition_days: int = SAMPLE_PARTITION_DAYS,
    ):
        partition_expr = slot_of("dtm", partition_days * DAY)
        self.series = StoredTable(spark, f"{folder}/series", partition_expr)
        self.revisions = StoredTable(
            spark, f"{folder}/revisions", partition_expr, Merge(_SAMPLE_KEY)
        )

    @property
    def version(self) -> int:
        """The number of merges that wrote new revisions."""
        return self.revisions.version

    def start(self, samples: DataFrame) -> None:
        """Initialize the store, keeping the maximum value for duplicate keys. No-op if it already exists."""
        if not self.series.exists:
            self.series.add(
                samples.groupBy(*_SAMPLE_KEY).agg(
                    *to_aliased_columns({"f": "max(f)", "outcome": "'kept'"})
                ),
                folded=0,
            )

    def merge(self, downloads: DataFrame) -> None:
        """Upsert downloads. Each revision stores its fetch time, so merge order does not matter."""
        candidate_df, _ = split_affected_samples(
            self.series.read_near(downloads, _SAMPLE_KEY), downloads
        )
        matched_df = candidate_df.join(downloads, _SAMPLE_KEY, "left_semi")
        updates_df = downloads.join(
            matched_df.selectExpr(*_SAMPLE_KEY, "f AS initial_f"), _SAMPLE_KEY, "left"
        )
        version_expr = f"if(f <=> initial_f, 0, {self.version + 1})"
        revision_exprs = {"initial_f": "initial_f", "changed_in": version_expr}
        if self.revisions.exists:
            existing_df = self.revisions.read_near(downloads, _SAMPLE_KEY).selectExpr(
                *_SAMPLE_KEY, "struct(*) AS known"
            )
            is_newer = f"({', '.join(_RECENCY_ORDER)}) > ({', '.join(f'known.{name}' for name in _RECENCY_ORDER)})"
            updates_df = checkpoint(
                updates_df.join(existing_df, _SAMPLE_KEY, "left").where(
                    f"known IS NULL OR {is_newer}"
                )
            )
            revision_exprs = {
                "initial_f": "if(known IS NULL, initial_f, known.initial_f)",
                "changed_in": f"if(known IS NULL, {version_expr}, if(f = known.f, known.changed_in, {self.version + 1}))",
            }
        if not (self.revisions.exists and updates_df.isEmpty()):
            self.revisions.add(
                select_with_exprs(updates_df, downloads.columns, revision_exprs)
            )

        compacted_version = self.series.notes["folded"]
        if self.changes_since(compacted_version).count() > MAX_UNFOLDED_REVISIONS:
            affected_partitions = self.revisions.partitions_since(compacted_version)
            self.series.replace(
                self.read(affected_partitions), affected_partitions, folded=self.version
            )

    def changes_since(
        self, version: int, partitions: Iterable[int] | None = None
    ) -> DataFrame:
        """Return the revisions that inserted a sample or updated its value after ``version``."""
        affected_partitions = self.revisions.partitions_since(version)
        partitions_to_read = (
            affected_partitions
            if partitions is None
            else affected_partitions.intersection(partitions)
        )
        return self.revisions.read(partitions_to_read).where(f"changed_in > {version}")

    def read(self, partitions: Iterable[int] | None = None) -> DataFrame:
        """Return the current samples, each with an ``outcome`` of inserted, updated or kept since the initial load."""
        partitions_to_read = (
            self.series.partitions | self.revisions.partitions
            if partitions is None
            else set(partitions)
        )
        base_df = self.series.read(partitions_to_read)
        compacted_version = self.series.notes["folded"]
        if compacted_version == self.version:
            return base_df
        changes = self.changes_since(compacted_version, partitions_to_read)
        changed_keys = changes.select(*_SAMPLE_KEY)
        if changed_keys.count() <= MAX_UNFOLDED_REVISIONS:
            unchanged_df = base_df.join(
                changed_keys.hint("broadcast"), _SAMPLE_KEY, "left_anti"
            )
        else:
            candidate_df, unaffected_df = split_affected_samples(base_df, changed_keys)
            unchanged_df = unaffected_df.unionByName(
                candidate_df.join(changed_keys, _SAMPLE_KEY, "left_anti")
            )
        outcome_expr = "CASE WHEN initial_f IS NULL THEN 'inserted' WHEN f != initial_f THEN 'updated' ELSE 'kept' END"
        return unchanged_df.unionByName(
            select_with_exprs(changes, [*_SAMPLE_KEY, "f"], {"outcome": outcome_expr})
        )

    def read_start(self) -> DataFrame:
        """Return the samples as of the initial load, restoring original values from each revision's ``initial_f``."""
        if not self.revisions.exists:
            return self.series.read().drop("outcome")
        initial_values = self.changes_since(0).selectExpr(
            *_SAMPLE_KEY, "initial_f AS f"
        )
        unchanged_df = (
            self.series.read()
            .drop("outcome")
            .join(initial_values, _SAMPLE_KEY, "left_anti")
        )
        return unchanged_df.unionByName(initial_values.where("f IS NOT NULL"))


def split_affected_samples(
    samples: DataFrame, changes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split samples into those that may share an area and half-hour with a change, and those that definitely do not.

    The changed half-hours are hashed into a bounded-size bitmap (a single-hash Bloom filter), which is broadcast.
    The split does not shuffle the samples, and a later exact join only has to shuffle the first DataFrame.
    """
    bit_index = f"pmod(xxhash64(bigint(area_id), {slot_of('dtm', HALF_HOUR)}), {CHANGE_BITMAP_BITS})"
    bit_exprs = {
        "_word": f"{bit_index} div 64",
        "_bit": f"shiftleft(1L, int({bit_index} % 64))",
    }
    bitmap = (
        select_with_exprs(changes, (), bit_exprs)
        .groupBy("_word")
        .agg(*to_aliased_columns({"_bits": "bit_or(_bit)"}))
    )
    joined_df = with_derived_columns(samples, bit_exprs).join(
        bitmap.hint("broadcast"), "_word", "left"
    )
    is_candidate = "(coalesce(_bits, 0L) & _bit) != 0"
    return joined_df.where(is_candidate).select(*samples.columns), joined_df.where(
        f"NOT {is_candidate}"
    ).select(*samples.columns)


def latest_downloads(responses: DataFrame) -> DataFrame:
    """Return the most recently fetched valid sample for each area and timestamp in the responses."""
    return latest_per_key(
        filter_valid_samples(validate_frequency_records(responses)).select(
            *_SAMPLE_KEY, "f", *_RECENCY_ORDER
        ),
        _SAMPLE_KEY,
        _RECENCY_ORDER,
    )


def open_stores(
    output: TableWriter, partition_days: int = SAMPLE_PARTITION_DAYS
) -> tuple[SampleStore, StoredTable]:
    """Open an output folder's sample store and the table of half-hourly measures derived from it."""
    partition_expr = slot_of("ts", FEATURE_PARTITION_DAYS * DAY)
    features = StoredTable(
        output.spark,
        output.path("feature_store"),
        partition_expr,
        Merge(["area_id", "ts"]),
    )
    return (
        SampleStore(output.spark, output.path("frequency_store"), partition_days),
        features,
    )


def refresh_features(
    features: StoredTable, store: SampleStore, battery_mw: float
) -> None:
    """Incrementally recompute the half-hours whose samples changed since the last processed store version.

    Runs a full rebuild if the table is new or was built for a different battery size.
    """
    if features.notes.get("battery_mw") != battery_mw:
        measures = half_hour_measures(store.read(), battery_mw)
        features.replace(
            measures, features.partitions, absorbed=store.version, battery_mw=battery_mw
        )
    elif features.notes["absorbed"] < store.version:
        changes = store.changes_since(features.notes["absorbed"])
        bucket_exprs = {"ts": bucket_start("dtm", HALF_HOUR)}
        affected_buckets = materialize(
            select_with_exprs(changes, ["area_id"], bucket_exprs).distinct()
        )
        candidate_df, _ = split_affected_samples(
            store.read(store.series.partitions_of(changes)), changes
        )
        samples = with_derived_columns(candidate_df, bucket_exprs)
        measures = half_hour_measures(
            samples.join(affected_buckets, ["area_id", "ts"], "left_semi"), battery_mw
        )
        features.add(measures, absorbed=store.version)


def frequency_backfill_merge(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    partition_days: int = SAMPLE_PARTITION_DAYS,
) -> DataFrame:
    """Merge downloads of missing or revised frequency samples into the stored series.

    Returns the whole store, with each row marked as inserted, updated or kept since the initial load.
    """
    store, _ = open_stores(TableWriter(spark, output_dir), partition_days)
    store.merge(init_store_and_parse_downloads(store, spark, data_dir))
    return store.read()


def frequency_features_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    battery_mw: float = BATTERY_MW,
    partition_days: int = SAMPLE_PARTITION_DAYS,
) -> DataFrame:
    """Incrementally refresh the published frequency features after a backfill.

    The stored table also holds the half-hours that have too few samples or are too recent to publish,
    so they appear as soon as a backfill completes them.
    """
    store, features = open_stores(TableWriter(spark, output_dir), partition_days)
    downloads = init_store_and_parse_downloads(store, spark, data_dir)
    if not features.exists:
        refresh_features(features, store, battery_mw)
    store.merge(downloads)
    refresh_features(features, store, battery_mw)
    return publishable(with_all_statistics(features.read()))


def init_store_and_parse_downloads(
    store: SampleStore, spark: SparkSession, data_dir: str
) -> DataFrame:
    """Initialize the store if needed while concurrently parsing the downloaded responses."""
    with alongside(spark, lambda: store.start(read_samples(spark, data_dir))):
        return materialize(
            latest_downloads(spread(read_feed(spark, data_dir, "freq_responses")))
        )
