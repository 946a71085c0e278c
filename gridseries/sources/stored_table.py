"""Crash-safe Parquet tables with upsert support."""

import json
import uuid
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from gridseries.functions.sql import is_between, to_aliased_columns, quote
from gridseries.operators.columns import (
    with_derived_columns,
    select_with_exprs,
    union_by_name,
)
from gridseries.operators.groups import latest_per_key
from gridseries.sources.files import SharedPath

# The version of the commit that last wrote the row.
VERSION_COLUMN = "_version"
# A partition's newest data directories are compacted once this many are of similar size.
FOLDERS_PER_MERGE = 8
# Superseded files are retained for this many more commits so that in-flight reads can finish.
KEPT_VERSIONS = 64

_PARTITION, _DELETED = "part", "_deleted"


@dataclass(frozen=True)
class Merge:
    """Defines how rows with the same key are merged. The merge must be associative.

    Attributes:
        keys: The columns that identify a row. They must determine its partition.
        aggregates: A SQL aggregate expression for each non-key column. If empty, rows are deduplicated by key.
        order: The ordering columns for deduplication. The highest row is kept; defaults to last write wins.
    """

    keys: Sequence[str]
    aggregates: Mapping[str, str] = field(default_factory=dict)
    order: Sequence[str] = (VERSION_COLUMN,)

    def apply(self, rows: DataFrame) -> DataFrame:
        """Deduplicate or aggregate to one row per key."""
        if not self.aggregates:
            return latest_per_key(rows, self.keys, self.order)
        metadata_aggs = {
            name: f"max({name})"
            for name in (VERSION_COLUMN, _DELETED)
            if name in rows.columns
        }
        return rows.groupBy(*self.keys).agg(
            *to_aliased_columns({**self.aggregates, **metadata_aggs})
        )


class StoredTable:
    """A single-writer, merge-on-read table whose write cost scales with the size of the change, not of the table.

    Each write adds a data directory to every affected partition, followed by a small commit file that
    lists the active directories, so writes are atomic. Partitions with multiple directories are merged
    on read. Small directories undergo size-tiered compaction, so each row is rewritten only a
    logarithmic number of times.

    A write may include a ``batch`` ID. It is skipped unless the ID is greater than the last committed one, which
    makes replaying a micro-batch idempotent. It may also include ``notes``, which are stored as commit metadata.

    Args:
        spark: The Spark session used for reads.
        table_dir: The table's root directory.
        partition: A SQL expression that computes each row's integer partition value. Optional for readers;
            writers must pass the expression that the table was created with.
        merge: The merge spec for a new table. If omitted, the table is append-only.
    """

    def __init__(
        self,
        spark: SparkSession,
        table_dir: str,
        partition: str | None = None,
        merge: Merge | None = None,
    ):
        self._spark = spark
        self._folder = SharedPath(spark, table_dir)
        self._state = {
            "version": 0,
            "batch": -1,
            "partition": partition,
            "folders": {},
            "notes": {},
        }
        self._state["merge"] = merge and asdict(merge)
        if latest_commit := self._latest_commit():
            self._state |= json.loads(latest_commit.read_text())
        if partition not in (None, self._state["partition"]):
            raise ValueError(
                f"{table_dir} is partitioned by {self._state['partition']}, not by {partition}"
            )
        # Paths created by this writer, mapped to the last version that referenced them.
        self._made: dict[str, int] = {}

    @property
    def version(self) -> int:
        """The current table version, equal to the number of commits."""
        return self._state["version"]

    @property
    def exists(self) -> bool:
        """Whether the table has at least one commit."""
        return self.version > 0

    @property
    def notes(self) -> Mapping[str, object]:
        """The latest value of each commit metadata key."""
        return self._state["notes"]

    @property
    def partitions(self) -> set[int]:
        """The partitions that contain rows."""
        return self.partitions_since(0)

    def partitions_since(self, version: int) -> set[int]:
        """Return the partitions written after the given version."""
        return {
            int(part)
            for part, dir_names in self._state["folders"].items()
            if int(dir_names[-1].split("-")[0]) > version
        }

    def has_applied(self, batch: int | None) -> bool:
        """Return whether the given batch ID has already been committed."""
        return self.exists and batch is not None and batch <= self._state["batch"]

    def partitions_of(self, rows: DataFrame) -> list[int]:
        """Return the sorted, distinct partition values of ``rows``."""
        return sorted(
            row[0]
            for row in rows.selectExpr(self._state["partition"]).distinct().collect()
        )

    def read(
        self, partitions: Iterable[int] | None = None, *, include_version: bool = False
    ) -> DataFrame:
        """Read the current snapshot, optionally limited to ``partitions``. Key filters are pushed down to the scan."""
        if not self.exists:
            raise FileNotFoundError(f"nothing has been committed to {self._folder}")
        selected_partitions = (
            self.partitions
            if partitions is None
            else self.partitions.intersection(partitions)
        )
        rows = self._merged(
            {
                part: self._state["folders"][part]
                for part in map(str, selected_partitions)
            }
        )
        return rows.where(f"{_DELETED} IS NULL").drop(
            _DELETED, *([] if include_version else [VERSION_COLUMN])
        )

    def read_near(self, rows: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Read the partitions that ``rows`` belong to, filtered to their min/max range in each of ``columns``."""
        bound_exprs = [
            f"{agg}({quote(column)})" for column in columns for agg in ("min", "max")
        ]
        partitions, *bounds = rows.selectExpr(
            f"collect_set({self._state['partition']})", *bound_exprs
        ).first()
        range_predicates = map(
            is_between, map(quote, columns), bounds[::2], bounds[1::2]
        )
        return self.read(partitions).where(" AND ".join(range_predicates))

    def add(
        self,
        rows: DataFrame,
        batch: int | None = None,
        *,
        deleted: DataFrame | None = None,
        **notes: object,
    ) -> None:
        """Append rows, or upsert them if the table has a merge spec. Upserts must have at most one row per key.

        For last-write-wins tables, ``deleted`` may list keys to delete, which must not also appear in ``rows``.
        """
        if self.has_applied(batch):
            return
        incoming_dfs = [
            self._stamped(rows),
            *([self._stamped(deleted, "true")] if deleted else []),
        ]
        dirs_to_compact = {
            part: run
            for part, dir_names in self._state["folders"].items()
            if (run := self._due_run(part, dir_names))
        }
        changes_df = union_by_name(
            [*incoming_dfs, self._scan(dirs_to_compact)]
            if dirs_to_compact
            else incoming_dfs
        )
        self._commit(
            self._apply_merge(changes_df) if dirs_to_compact else changes_df,
            dirs_to_compact,
            batch,
            notes,
        )

    def replace(
        self,
        rows: DataFrame,
        partitions: Iterable[int],
        batch: int | None = None,
        **notes: object,
    ) -> None:
        """Truncate the given partitions and write ``rows`` in a single atomic commit."""
        if not self.has_applied(batch):
            removed_dirs = {
                part: self._state["folders"].get(part, [])
                for part in map(str, partitions)
            }
            self._commit(self._stamped(rows), removed_dirs, batch, notes)

    def unused_paths(self) -> list[str]:
        """List the data directories and commit files that were superseded or never committed.

        A writer only cleans up files that it created, so files from earlier runs are left to a retention job.
        """
        data_dir = self._folder / "data"
        commits_dir = self._folder / "commits"
        existing_paths = {
            self._path(name, part)
            for name in data_dir.names()
            for part in _list_partitions(data_dir / name)
        }
        old_commits = [
            f"{commits_dir}/{name}"
            for name in commits_dir.names()
            if name < f"{self.version:010d}"
        ]
        return (
            sorted(existing_paths.difference(self._paths(self._state["folders"])))
            + old_commits
        )

    def _stamped(self, rows: DataFrame, deleted: str = "boolean(NULL)") -> DataFrame:
        return with_derived_columns(
            rows, {VERSION_COLUMN: f"{self.version + 1}L", _DELETED: deleted}
        )

    def _scan(self, partition_dirs: Mapping[str, Sequence[str]]) -> DataFrame:
        schema = (
            StructType.fromJson(self._state["schema"])
            .add(VERSION_COLUMN, "long")
            .add(_DELETED, "boolean")
        )
        return self._spark.read.schema(schema).parquet(*self._paths(partition_dirs))

    def _apply_merge(self, rows: DataFrame) -> DataFrame:
        return (
            select_with_exprs(
                Merge(**self._state["merge"]).apply(rows), rows.columns, {}
            )
            if self._state["merge"]
            else rows
        )

    def _merged(self, partition_dirs: Mapping[str, Sequence[str]]) -> DataFrame:
        """Read and merge the given partitions. Only partitions with multiple directories are shuffled."""
        dirs_to_merge = {
            part: dir_names
            for part, dir_names in partition_dirs.items()
            if len(dir_names) > 1 and self._state["merge"]
        }
        passthrough_df = self._scan(
            {
                part: dir_names
                for part, dir_names in partition_dirs.items()
                if part not in dirs_to_merge
            }
        )
        return (
            passthrough_df.unionByName(self._apply_merge(self._scan(dirs_to_merge)))
            if dirs_to_merge
            else passthrough_df
        )

    def _due_run(self, partition: str, dir_names: Sequence[str]) -> Sequence[str]:
        """Return the longest run of newest directories that is eligible for compaction.

        A run needs at least ``FOLDERS_PER_MERGE`` directories, the oldest at most twice the size of the rest combined.
        """
        if len(dir_names) < FOLDERS_PER_MERGE:
            return []
        sizes = [
            SharedPath(self._spark, self._path(name, partition)).size()
            for name in dir_names
        ]
        start_indices = range(len(dir_names) - FOLDERS_PER_MERGE + 1)
        return next(
            (
                dir_names[start:]
                for start in start_indices
                if sizes[start] <= 2 * sum(sizes[start + 1 :])
            ),
            [],
        )

    def _commit(
        self,
        rows: DataFrame,
        removed_dirs: Mapping[str, Sequence[str]],
        batch: int | None,
        notes: Mapping,
    ) -> None:
        version = self.version + 1
        dir_name = f"{version:010d}-{uuid.uuid4().hex}"
        commit_file = f"commits/{version:010d}.json"
        output_path = self._folder / f"data/{dir_name}"
        schema = rows.drop(VERSION_COLUMN, _DELETED).schema
        # Rebalancing writes one file per small partition and splits large partitions across tasks. Sorting
        # lets readers skip most of a file using its min/max statistics.
        sort_cols = (
            self._state["merge"]["keys"] if self._state["merge"] else schema.names[:2]
        )
        partitioned_df = with_derived_columns(
            rows, {_PARTITION: self._state["partition"]}
        ).hint("rebalance", _PARTITION)
        partitioned_df.sortWithinPartitions(_PARTITION, *sort_cols).write.partitionBy(
            _PARTITION
        ).parquet(str(output_path))

        partition_dirs = {
            part: remaining_dirs
            for part, dir_names in self._state["folders"].items()
            if (
                remaining_dirs := [
                    name for name in dir_names if name not in removed_dirs.get(part, ())
                ]
            )
        }
        for part in _list_partitions(output_path):
            partition_dirs[part] = [*partition_dirs.get(part, ()), dir_name]
        state = self._state | {
            "version": version,
            "schema": schema.jsonValue(),
            "folders": partition_dirs,
        }
        state |= {"notes": {**self.notes, **notes}} | (
            {} if batch is None else {"batch": batch}
        )
        if (latest_commit := self._latest_commit()) and str(latest_commit)[
            -len(commit_file) :
        ] >= commit_file:
            raise FileExistsError(f"another writer has changed {self._folder}")
        (self._folder / commit_file).create_text(json.dumps(state))
        self._state = state
        self._made |= {f"data/{dir_name}": version, commit_file: version}
        self._expire()

    def _expire(self) -> None:
        """Delete files created by this writer that no retained version references."""
        active_paths = {
            f"data/{name}"
            for dir_names in self._state["folders"].values()
            for name in dir_names
        }
        for path, last_used_version in list(self._made.items()):
            if path in active_paths:
                self._made[path] = self.version
            elif last_used_version < self.version - KEPT_VERSIONS:
                (self._folder / path).delete()
                del self._made[path]

    def _latest_commit(self) -> SharedPath | None:
        return (self._folder / "commits/*.json").last_match()

    def _paths(self, partition_dirs: Mapping[str, Sequence[str]]) -> list[str]:
        return [
            self._path(name, part)
            for part, dir_names in partition_dirs.items()
            for name in dir_names
        ]

    def _path(self, dir_name: str, partition: str) -> str:
        return f"{self._folder}/data/{dir_name}/{_PARTITION}={partition}"


def _list_partitions(directory: SharedPath) -> list[str]:
    prefix = f"{_PARTITION}="
    return [
        name.removeprefix(prefix)
        for name in directory.names()
        if name.startswith(prefix)
    ]
