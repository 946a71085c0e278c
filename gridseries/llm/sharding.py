"""Stable sharding with jump consistent hashing (Lamping and Veach 2014)."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, expr, xxhash64
from pyspark.sql.types import IntegralType

from gridseries.functions.sql import quote, struct_of
from gridseries.llm.batches import mix64
from gridseries.llm.numbering import with_group_index
from gridseries.llm.tables import checkpoint_df

# State increment of the SplitMix64 generator that produces each key's jump sequence.
_SPLITMIX_INCREMENT = 0x9E3779B97F4A7C15


def jump_hash(keys: np.ndarray, num_shards: int) -> np.ndarray:
    """Map each 64-bit key to a shard in about ln(num_shards) steps, without a hash ring."""
    shard_ids = np.zeros(len(keys), np.int32)
    active_indices = np.arange(len(keys))
    state = keys.astype(np.uint64)
    while len(active_indices):
        state += _SPLITMIX_INCREMENT
        next_shards = (shard_ids[active_indices] + 1.0) * (
            2.0**53 / ((mix64(state) >> 11) + 1)
        )
        in_range = next_shards < num_shards
        active_indices = active_indices[in_range]
        state = state[in_range]
        shard_ids[active_indices] = next_shards[in_range]
    return shard_ids


def compute_shard_id(df: DataFrame, key: str, num_shards: int) -> Column:
    """Return each row's zero-based shard ID, which depends only on its key and the shard count.

    When a shard is added, a row either stays in place or moves to the new shard. All null keys share a shard.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")

    def hash_to_shard(keys: pa.Array) -> pa.Array:
        return pa.array(jump_hash(keys.to_numpy(), num_shards))

    key_col = col(quote(key))
    # Hash integer keys as bigint so that widening the column type does not change a row's shard.
    key_col = (
        key_col.cast("bigint")
        if isinstance(df.schema[key].dataType, IntegralType)
        else key_col
    )
    return arrow_udf(hash_to_shard, "int")(xxhash64(key_col))


def assign_shards(df: DataFrame, num_shards: int, key: str = "doc_id") -> DataFrame:
    """Add ``shard`` and ``slot`` (the zero-based index within the shard), replacing columns with those names.

    No rows are dropped. Rows with equal keys share a shard and are ordered by a hash of their full content,
    so slots do not depend on input order. Empty input returns an empty DataFrame.
    """
    payload_expr = struct_of(
        name for name in df.columns if name.lower() not in ("shard", "slot")
    )
    sharded_df = df.select(
        expr(payload_expr).alias("carried"),
        col(quote(key)).alias("key"),
        compute_shard_id(df, key, num_shards).alias("shard"),
    )
    sharded_df = checkpoint_df(
        sharded_df.selectExpr("*", "xxhash64(to_json(carried)) AS content")
    )
    return with_group_index(sharded_df, "shard", ["key", "content"], "slot").select(
        "carried.*", "shard", "slot"
    )


def rows_to_move(
    df: DataFrame, num_shards: int, new_num_shards: int, key: str = "doc_id"
) -> DataFrame:
    """Return the rows that move when resharding, with their old ``shard`` and new ``grown_shard``."""
    sharded_df = df.withColumns(
        {
            "shard": compute_shard_id(df, key, num_shards),
            "grown_shard": compute_shard_id(df, key, new_num_shards),
        }
    )
    return sharded_df.where("shard != grown_shard")


def write_shards(
    sharded_df: DataFrame, output_dir: str, rows_per_file: int = 100_000
) -> None:
    """Write the result of :func:`assign_shards` to a new directory as ``shard=N/`` Parquet files in slot order.

    Repartitions by slot range so that no single task has to write a whole shard.
    """
    partitioned_df = sharded_df.repartition(
        "shard", expr(f"slot div {rows_per_file}")
    ).sortWithinPartitions("shard", "slot")
    partitioned_df.write.option("maxRecordsPerFile", rows_per_file).parquet(
        output_dir, partitionBy="shard"
    )
