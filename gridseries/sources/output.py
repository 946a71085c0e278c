"""Utilities for writing a job's tables to its output directory."""

from collections.abc import Callable, Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gridseries import __version__
from gridseries.operators.columns import select_with_exprs
from gridseries.sources.buckets import BucketSpec
from gridseries.sources.csv_files import CSV_DIALECT
from gridseries.sources.files import SharedPath
from gridseries.sources.scratch import create_scratch_dir

# Write string values verbatim.
CSV_OPTIONS = CSV_DIALECT | {
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
}

_LINEAGE_MARKER = "_BUILT_FROM"
# The default level of 3 misses many repeats of individual feature values; levels above this one gain very little.
_ZSTD_LEVEL = 7


class TableWriter:
    """Writes named tables to an output directory, overwriting any previous versions.

    If no directory is given, tables are written to shared scratch space and deleted when the application exits.
    """

    def __init__(self, spark: SparkSession, output_dir: str | None = None):
        self.spark = spark
        self.is_kept = bool(output_dir)
        self.folder = (
            str(output_dir).rstrip("/") if output_dir else create_scratch_dir(spark)
        )

    def path(self, name: str) -> str:
        """Return the path of the named table."""
        return f"{self.folder}/{name}"

    def table(self, name: str, df: DataFrame, split_by: str | None = None) -> DataFrame:
        """Write a Parquet table and return a DataFrame that reads it back.

        If ``split_by`` is given, the output is partitioned by that column in the same pass.
        """
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
        for column in (
            col_name for col_name, dtype in df.dtypes if dtype == "array<double>"
        ):
            # Feature values have high cardinality, so dictionary encoding is wasted work.
            writer = writer.option(
                f"parquet.enable.dictionary#{column}.list.element", "false"
            )
            # Lag and min/max values do repeat within a row or two, which Zstandard exploits and Snappy mostly misses.
            writer = writer.option("compression", "zstd").option(
                "parquet.compression.codec.zstd.level", _ZSTD_LEVEL
            )
        writer.parquet(self.path(name), partitionBy=split_by)
        stored_df = self.spark.read.schema(df.schema).parquet(self.path(name))
        return select_with_exprs(stored_df, df.columns, {}) if split_by else stored_df

    def parts(self, name: str, dfs: Iterable[DataFrame]) -> None:
        """Write DataFrames as partitions ``part=1``, ``part=2``, etc., removing all partitions from earlier runs."""
        self.table(
            name, self.spark.range(0).selectExpr("id", "0 AS part"), split_by="part"
        )
        for part_number, df in enumerate(dfs, 1):
            self.table(f"{name}/part={part_number}", df)

    def csv(self, name: str, df: DataFrame) -> str:
        """Write CSV files, each with a header, and return their directory."""
        df.write.mode("overwrite").options(**CSV_OPTIONS).csv(self.path(name))
        return self.path(name)

    def quarantine(self, feed: str, validated_df: DataFrame) -> DataFrame:
        """Write rows with a non-null ``problem`` (the rejection reason) to the feed's quarantine table."""
        return self.table(
            f"quarantine/{feed}", validated_df.where("problem IS NOT NULL")
        )

    def stage(
        self,
        name: str,
        lineage: str,
        build: Callable[[], DataFrame],
        *,
        reuse: bool = True,
        buckets: BucketSpec | None = None,
    ) -> DataFrame:
        """Build and write a table, or reuse one that an earlier run completed with the same inputs and settings.

        ``lineage`` identifies those inputs and settings. It is recorded only after the write completes, so a
        partially written or stale table is always rebuilt.
        """
        marker_path = SharedPath(self.spark, f"{self.path(name)}/{_LINEAGE_MARKER}")
        lineage = f"gridseries {__version__}\n{lineage}\n{buckets or ''}"
        if reuse and marker_path.exists() and marker_path.read_text() == lineage:
            return (
                buckets.read(self.spark, self.path(name))
                if buckets
                else self.spark.read.parquet(self.path(name))
            )
        stored_df = (
            buckets.write(build(), self.path(name))
            if buckets
            else self.table(name, build())
        )
        marker_path.create_text(lineage)
        return stored_df


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few rows computed on the driver, such as model weights."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def accepted(validated_df: DataFrame) -> DataFrame:
    """Return the valid rows, i.e. those not quarantined by :meth:`TableWriter.quarantine`."""
    return validated_df.where("problem IS NULL").drop("problem")
