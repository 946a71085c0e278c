"""Shared configuration and micro-batch runner for streaming jobs."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from gridseries.functions.slots import DAY, slot_of
from gridseries.sources.feeds import stream_feed
from gridseries.sources.files import SharedPath
from gridseries.sources.output import TableWriter, create_small_dataframe
from gridseries.sources.stored_table import Merge, StoredTable


@dataclass(frozen=True)
class StreamOptions:
    """Batch size, partitioning and trigger settings for a streaming job.

    Attributes:
        files_per_batch: Maximum number of input files per micro-batch.
        partition_days: Days per table partition. A late row causes its partition to be merged on read.
        interval: A trigger interval such as ``"1 minute"`` to run until stopped, or ``None`` to
            stop once all available input is processed.
    """

    files_per_batch: int = 1000
    partition_days: int = 28
    interval: str | None = None


DEFAULT_OPTIONS = StreamOptions()


class StreamJob:
    """Manages a streaming job's feeds, tables and checkpoint, using a dedicated output subdirectory."""

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        data_dir: str,
        output_dir: str | None,
        options: StreamOptions,
    ):
        self.output = TableWriter(spark, TableWriter(spark, output_dir).path(name))
        self._spark = spark
        self._data_dir = data_dir
        self._options = options
        self._progress = self.output.path("progress")

    def feed(self, name: str, measures: Sequence[str] = ()) -> DataFrame:
        """Read a feed as a stream, with its declared columns and any additional ``measures``."""
        return stream_feed(
            self._spark, self._data_dir, name, self._options.files_per_batch, measures
        )

    def table(
        self, name: str, time_col: str, merge_spec: Merge | None = None
    ) -> StoredTable:
        """A stored table partitioned by one of its times."""
        return self.partitioned_table(
            name, slot_of(time_col, self._options.partition_days * DAY), merge_spec
        )

    def partitioned_table(
        self, name: str, partition_expr: str, merge_spec: Merge | None = None
    ) -> StoredTable:
        """Return an output table partitioned by ``partition_expr``."""
        table = StoredTable(
            self._spark, self.output.path(name), partition_expr, merge_spec
        )
        # Without its checkpoint, the stream would reset its batch IDs and double-count processed files.
        if table.exists and not SharedPath(self._spark, self._progress).exists():
            raise FileNotFoundError(
                f"{self._progress} is gone, so the stream needs a new output folder"
            )
        return table

    def quarantine(self, feed: str, validated: DataFrame, batch_id: int) -> None:
        """Quarantine a batch's invalid rows. Replaying the batch overwrites them."""
        self.output.quarantine(f"{feed}/batch={batch_id}", validated)

    def run(
        self, stream: DataFrame, process_batch: Callable[[DataFrame, int], None]
    ) -> None:
        """Call ``process_batch`` with each micro-batch and its ID, resuming from the checkpoint.

        If no files have arrived yet, an empty batch is processed to initialize the table schemas.
        """
        interval = self._options.interval
        writer = stream.writeStream.foreachBatch(process_batch).option(
            "checkpointLocation", self._progress
        )
        query = (
            writer.trigger(processingTime=interval)
            if interval
            else writer.trigger(availableNow=True)
        ).start()
        try:
            query.awaitTermination()
        finally:
            query.stop()
        if not SharedPath(self._spark, f"{self._progress}/commits").names():
            process_batch(
                create_small_dataframe(self._spark, [], stream.schema.toDDL()), -1
            )
