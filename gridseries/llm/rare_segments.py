"""Split buckets of lines that share a template, using the segments in which the lines differ.

By the pigeonhole principle, ``max_edits`` edits leave at least one of any ``max_edits + 1`` segments unchanged.
A query line can therefore look up any such set of segments, so it uses its rarest ones.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, count

from gridseries.llm.hot_keys import salted_join
from gridseries.llm.tables import checkpoint_df

_MOST_SEGMENTS, _USUAL_WIDTH = 32, 4
_ENTRY_KEY_COLUMNS = ["bucket", "doc_id", "line_no"]
_SEGMENT_KEY_TEMPLATE = "xxhash64(bucket, segment, substr(line, segment * width + {shift} + 1, width)) AS key".format


def rebucket_by_rare_segments(
    queries: DataFrame, entries: DataFrame, max_edits: int, part_size: int
) -> tuple[DataFrame, DataFrame]:
    """Assign both DataFrames a finer ``bucket`` and ``part``, keeping each query co-located with all its near matches.

    Rows have ``bucket``, ``doc_id``, ``line_no``, ``line`` and ``length``, and ``queries`` is a subset of ``entries``.
    Each part holds at most roughly ``part_size`` entries.
    """
    width_expr = f"least(greatest(ceil(shortest / {_MOST_SEGMENTS}), {_USUAL_WIDTH}), shortest div {max_edits + 1})"
    bucket_stats = entries.groupBy("bucket").agg(F.min("length").alias("shortest"))
    bucket_stats = checkpoint_df(
        bucket_stats.selectExpr("*", f"int({width_expr}) AS width")
    )
    queries_with_width, entries_with_width = (
        _salted_join_lines(df, bucket_stats, "bucket") for df in (queries, entries)
    )

    def explode_segments(df: DataFrame) -> DataFrame:
        segments_df = df.selectExpr(
            "*", "explode(sequence(0, shortest div width - 1)) AS segment"
        )
        return segments_df.selectExpr(
            *_ENTRY_KEY_COLUMNS, "segment", _SEGMENT_KEY_TEMPLATE(shift=0)
        )

    key_counts = checkpoint_df(
        explode_segments(entries_with_width)
        .groupBy("key")
        .agg(count("*").alias("size"))
    )
    # A rare segment may just be template text shifted by an edit, so re-rank the shortlist with shifted keys included.
    shortlist_df = checkpoint_df(
        _select_rarest_segments(
            explode_segments(queries_with_width), key_counts, 2 * (max_edits + 1)
        )
    )
    shifted_df = (
        queries_with_width.join(
            shortlist_df.groupBy(*_ENTRY_KEY_COLUMNS).agg(
                collect_list("segment").alias("segments")
            ),
            _ENTRY_KEY_COLUMNS,
        )
        .selectExpr("*", "explode(segments) AS segment")
        .selectExpr("*", f"explode(sequence({-max_edits}, {max_edits})) AS shift")
        .selectExpr(
            *_ENTRY_KEY_COLUMNS,
            "segment",
            "shift",
            _SEGMENT_KEY_TEMPLATE(shift="shift"),
        )
    )
    selected_df = _select_rarest_segments(shifted_df, key_counts, max_edits + 1).where(
        "shift != 0 OR size > 1"
    )
    query_keys = checkpoint_df(
        selected_df.selectExpr(
            *_ENTRY_KEY_COLUMNS, "key", f"ceil(size / {part_size}) AS parts"
        )
    )
    entry_keys = _salted_join_lines(
        explode_segments(entries_with_width),
        checkpoint_df(query_keys.select("key", "parts").distinct()),
        "key",
    )

    def assign_buckets(
        keys_df: DataFrame, lines_df: DataFrame, part_expr: str
    ) -> DataFrame:
        keyed_df = keys_df.join(lines_df.drop("part", "parts"), _ENTRY_KEY_COLUMNS)
        return keyed_df.selectExpr(
            "* EXCEPT (bucket, key)", "key AS bucket", f"{part_expr} AS part"
        )

    return (
        assign_buckets(query_keys, queries, "explode(sequence(0, parts - 1))"),
        assign_buckets(entry_keys, entries, "pmod(xxhash64(line), parts)"),
    )


def _salted_join_lines(
    lines_df: DataFrame, lookup_df: DataFrame, join_key: str
) -> DataFrame:
    return salted_join(lines_df, lookup_df, [join_key], "doc_id, line_no")


def _select_rarest_segments(
    keys_df: DataFrame, key_counts: DataFrame, num_segments: int
) -> DataFrame:
    """Return the keys and their ``size`` for each line's ``num_segments`` segments with the fewest matches."""
    line_window = f"PARTITION BY {', '.join(_ENTRY_KEY_COLUMNS)}"
    return (
        _salted_join_lines(keys_df, key_counts, "key")
        .repartition(*_ENTRY_KEY_COLUMNS)
        .selectExpr("*", f"sum(size) OVER ({line_window}, segment) AS cost")
        .selectExpr(
            "*", f"dense_rank() OVER ({line_window} ORDER BY cost, segment) AS choice"
        )
        .where(f"choice <= {num_segments}")
    )
