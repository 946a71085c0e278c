"""Salted joins for skewed data, where one key, such as a host or a heavily duplicated text, may have most rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, ceil, count, desc, xxhash64

from gridseries.sources.output import create_small_dataframe

# A key gets one salt bucket per ``_LANE_ROWS`` rows, estimated by sampling one row in ``_ONE_IN``.
_LANE_ROWS, _ONE_IN = 100_000, 256
# Limits the broadcast size. Keys ranked below this cutoff have too small a share of the rows to cause skew.
_MOST_HOT_KEYS = 10_000


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    how: str = "inner",
    hint: str | None = None,
) -> DataFrame:
    """Return the same rows as ``rows.join(lookup, keys, how)``, salting hot keys to spread them across tasks.

    A hot key's rows are salted with a hash of the expression ``spread_by``, and only that key's lookup rows are
    replicated to each salt bucket. Null keys can be hot too. Detecting hot keys takes an extra scan of ``rows``
    and affects only the partitioning, never the result. ``hint`` is a join strategy hint for ``lookup``.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError("only an inner or a left join can be salted")
    key_hash = xxhash64(*keys)
    join_keys = list(keys)
    sample = rows.where(f"pmod(xxhash64(1, {spread_by}), {_ONE_IN}) = 0")
    bucket_counts = sample.groupBy(key_hash).agg(
        ceil(count("*") * _ONE_IN / _LANE_ROWS).alias("lanes")
    )
    if (
        hot_keys := bucket_counts.where("lanes > 1")
        .orderBy(desc("lanes"))
        .take(_MOST_HOT_KEYS)
    ):
        hot_keys_df = broadcast(
            create_small_dataframe(
                rows.sparkSession, hot_keys, "_key bigint, _lanes bigint"
            )
        )

        def add_salt(df: DataFrame, salt_expr: str) -> DataFrame:
            with_bucket_counts = (
                df.withColumn("_key", key_hash)
                .join(hot_keys_df, "_key", "left")
                .fillna({"_lanes": 1})
            )
            return with_bucket_counts.selectExpr(
                "* EXCEPT (_key, _lanes)", f"{salt_expr} AS _lane"
            )

        rows = add_salt(rows, f"pmod(xxhash64({spread_by}), _lanes)")
        lookup = add_salt(lookup, "explode(sequence(0, _lanes - 1))")
        join_keys.append("_lane")
    return rows.join(lookup.hint(hint) if hint else lookup, join_keys, how).drop(
        "_lane"
    )
