"""Bloom filter joins between wide rows, such as full texts, and a lookup table that matches only a few of them."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from gridseries.functions.sql import quote
from gridseries.operators.columns import union_by_name

# Maximum number of 64-bit words in the Bloom filter, which bounds the broadcast size. Each key sets two bits in one word.
_FILTER_WORDS = 1 << 20


def sparse_join(
    df: DataFrame, lookup_df: DataFrame, join_key: str, how: str = "inner"
) -> DataFrame:
    """Return the same rows as ``df.join(lookup_df, join_key, how)``, shuffling only rows that may match.

    A Bloom filter on the lookup table's integer keys identifies the candidates. Its false positive rate is about
    1 in 14 at ten million keys. With many more, the filter saturates and this degrades to a regular join. Both
    inputs should be cheap to scan twice.
    """
    if how not in ("inner", "left", "left_anti"):
        raise ValueError("only an inner, a left or an anti join can be filtered")
    key_hash = f"xxhash64(bigint({quote(join_key)}))"
    word_index = expr(f"pmod({key_hash}, {_FILTER_WORDS})")
    bitmask = f"(shiftleft(1L, int({key_hash} >>> 58)) | shiftleft(1L, int(({key_hash} >>> 52) & 63)))"
    bloom_filter_df = lookup_df.groupBy(word_index.alias("_word")).agg(
        expr(f"bit_or({bitmask}) AS _bits")
    )
    probed_df = df.withColumn("_word", word_index).join(
        broadcast(bloom_filter_df), "_word", "left"
    )
    may_match = expr(f"coalesce(_bits, 0L) & {bitmask} = {bitmask}")
    candidates_df, unmatched_df = (
        probed_df.where(condition).drop("_word", "_bits")
        for condition in (may_match, ~may_match)
    )
    joined_df = candidates_df.join(lookup_df.hint("merge"), join_key, how)
    return joined_df if how == "inner" else union_by_name([joined_df, unmatched_df])
