"""Bucketed, sorted tables that Spark can join on their bucket keys without a shuffle."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from gridseries.functions.sql import literal, quote
from gridseries.sources.files import SharedPath


@dataclass(frozen=True)
class BucketSpec:
    """A layout of ``count`` buckets, hashed and sorted by ``keys``, with one Parquet file per bucket.

    Spark reads bucketing metadata only from its catalog. The directory is registered as an external table just
    long enough to write or open it, so it remains a plain directory that needs no persistent metastore.
    """

    keys: tuple[str, ...]
    count: int

    def write(self, df: DataFrame, path: str) -> DataFrame:
        """Overwrite the bucketed table at ``path`` and return the stored rows."""
        spark = df.sparkSession
        writer = (
            df.repartition(self.count, *self.keys)
            .write.bucketBy(self.count, *self.keys)
            .sortBy(*self.keys)
        )
        with _temporary_table_name(spark) as table_name:
            writer.saveAsTable(
                table_name,
                "parquet",
                "overwrite",
                path=SharedPath(spark, path).qualified(),
            )
        return self.read(spark, path)

    def read(self, spark: SparkSession, path: str) -> DataFrame:
        """Read the table at ``path``, which must have been written with the same bucket spec."""
        schema_ddl = spark.read.parquet(path).schema.toDDL()
        keys_sql = ", ".join(map(quote, self.keys))
        bucket_clause = f"CLUSTERED BY ({keys_sql}) SORTED BY ({keys_sql}) INTO {self.count} BUCKETS"
        with _temporary_table_name(spark) as table_name:
            location = literal(SharedPath(spark, path).qualified())
            spark.sql(
                f"CREATE TABLE {table_name} ({schema_ddl}) USING parquet {bucket_clause} LOCATION {location}"
            )
            return spark.table(table_name)


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique name for an external table and drop the table on exit, leaving its files intact."""
    name = f"gridseries_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
