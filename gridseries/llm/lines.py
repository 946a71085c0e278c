"""Exact and near-duplicate line removal using a partition-based edit distance join (Li et al. 2011).

A line allowed k edits is split into k + 1 segments, so any near duplicate contains at least one of them
unchanged and at a nearby offset. Only built-in Spark functions are used.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, count, expr, lit, struct, trim

from gridseries.functions.sql import array_of
from gridseries.llm.edit_distance import MAX_EDITS, bigram_parity, is_within_edits
from gridseries.llm.hot_keys import salted_join
from gridseries.llm.rare_segments import rebucket_by_rare_segments
from gridseries.llm.sparse_join import sparse_join
from gridseries.llm.tables import (
    pack_columns,
    let,
    checkpoint_df,
    select_texts,
    unpack_columns,
)
from gridseries.operators.columns import derive_with_pushdown_barrier

# Lengths per length class. Lines in a class share a segment layout and an index, which avoids most probes.
_LENGTH_CLASS_WIDTH = 8
# Bucket sizes above which lines are prefiltered by bigram parity and split into parts, respectively.
_CROWDED, _PART = 8, 512
# Above this many parts, reindexing a bucket is cheaper than replicating its lines to every part.
_FEW_PARTS = 16

_SPLIT_LINES_EXPR = r"split(replace(text, '\r', ''), '\n')"
_LINE_KEY_COLUMNS = ["doc_id", "line_no"]


@dataclass(frozen=True)
class LineMatchConfig:
    """Thresholds for treating two lines as duplicates. Surrounding spaces and carriage returns are ignored.

    Attributes:
        max_edits: Maximum edit distance, in characters.
        chars_per_edit: Characters of the longer line required per allowed edit, up to ``max_edits``.
    """

    max_edits: int = 2
    chars_per_edit: int = 12

    def __post_init__(self):
        if not 0 <= self.max_edits <= MAX_EDITS:
            raise ValueError(f"max_edits must lie between 0 and {MAX_EDITS}")
        if self.chars_per_edit <= max(_LENGTH_CLASS_WIDTH, self.max_edits + 1):
            raise ValueError(
                f"chars_per_edit must exceed both {_LENGTH_CLASS_WIDTH} and max_edits + 1"
            )

    def most_edits(self, length: int) -> int:
        """Return the maximum edit distance for a line of this length, allowing for a match that much longer."""
        return min(self.max_edits, length // (self.chars_per_edit - 1))


def drop_repeated_lines(
    docs: DataFrame, match: LineMatchConfig = LineMatchConfig()
) -> DataFrame:
    """Remove lines from ``text`` that match an earlier line in the corpus, ordered by id and line number.

    No two remaining lines match. Adds ``n_lines`` (non-blank input lines), ``n_repeated`` (exact duplicates
    removed) and ``n_similar`` (near duplicates removed), overwriting existing columns with those names.

    Blank lines and null texts are preserved, and a text with every line removed becomes empty. Lines are
    compared without truncation. Rows with a null id are dropped. Duplicate rows are treated as one document
    and get the same result. Empty input returns an empty DataFrame.
    """
    texts = select_texts(docs)
    lines = texts.selectExpr(
        "doc_id", f"posexplode({_SPLIT_LINES_EXPR}) AS (line_no, line)"
    ).withColumn("line", trim("line"))
    first_occurrences = checkpoint_df(_get_first_occurrences(lines))
    entries = checkpoint_df(
        _with_line_text(_find_shared_buckets(lines, match), first_occurrences, texts)
    )
    near_duplicates = _find_near_duplicate_lines(entries, match).withColumn(
        "is_similar", lit(True)
    )

    flagged_lines = first_occurrences.join(
        near_duplicates.hint("shuffle_hash"), _LINE_KEY_COLUMNS, "left"
    )
    doc_results = flagged_lines.groupBy("doc_id").agg(
        expr("collect_list(if(is_similar, NULL, line_no)) AS kept"),
        count("is_similar").alias("n_similar"),
    )
    packed_docs = pack_columns(docs).where("doc_id IS NOT NULL")
    cleaned = _rebuild_texts(
        packed_docs.join(
            checkpoint_df(doc_results).hint("shuffle_hash"), "doc_id", "left"
        )
    )
    return unpack_columns(cleaned, docs.columns, ["n_lines", "n_repeated", "n_similar"])


def _get_first_occurrences(lines: DataFrame) -> DataFrame:
    """Return the first occurrence of each distinct line, grouping by a 128-bit hash to avoid shuffling text."""
    # Encode (doc_id, line_no) as one decimal: it sorts the same way and, unlike a struct, allows hash aggregation.
    scaled_expr = "cast({} AS decimal(19)) * 10000000000".format
    return (
        lines.where("line != ''")
        .groupBy(
            expr("xxhash64(line) AS line_hash"),
            expr("xxhash64(1, line) AS second_hash"),
        )
        .agg(
            F.min("doc_id").alias("doc_id"),
            expr(f"min({scaled_expr('doc_id')} + line_no) AS place"),
        )
        .selectExpr(
            "line_hash", "doc_id", f"int(place - {scaled_expr('doc_id')}) AS line_no"
        )
    )


def _segment_keys(match: LineMatchConfig, *, shifted: bool) -> str:
    """Build SQL for a line's segment index keys under ``length_class``, or its probe keys if ``shifted``.

    Short lines allow fewer edits, so they are split into fewer, more selective segments.
    """
    cases, length_class = [], 1
    while (
        edits := match.most_edits((length_class + 1) * _LENGTH_CLASS_WIDTH - 1)
    ) < match.max_edits:
        cases.append(
            f"WHEN {length_class} THEN {_segment_keys_for_edits(edits, shifted=shifted)}"
        )
        length_class += 1
    default_keys = _segment_keys_for_edits(match.max_edits, shifted=shifted)
    return (
        f"CASE length_class {' '.join(cases)} ELSE {default_keys} END"
        if cases
        else default_keys
    )


def _segment_keys_for_edits(edits: int, *, shifted: bool) -> str:
    """Build SQL for the segment keys of lines within the given edit distance.

    Some segment i is unchanged with at most i edits before it and ``edits - i`` after it. Each segment is
    therefore anchored to the nearer end of the line, and its shift is bounded by its index from that end.
    """
    num_segments = edits + 1
    width = f"int(length_class * {_LENGTH_CLASS_WIDTH} div {num_segments})"
    keys = []
    for segment in range(num_segments):
        from_end = num_segments - 1 - segment
        start = (
            f"{segment} * {width}"
            if segment <= from_end
            else f"length - {from_end + 1} * {width}"
        )
        max_shift = min(segment, from_end) if shifted else 0
        for shift in range(-max_shift, max_shift + 1):
            keys.append(
                f"xxhash64(length_class, {segment}, substr(line, {start} + {shift + 1}, {width}))"
            )
    return array_of(keys)


def _find_shared_buckets(lines: DataFrame, match: LineMatchConfig) -> DataFrame:
    """Return ``bucket`` and ``line_hash`` rows for segments shared by distinct lines."""
    hashed_lines = derive_with_pushdown_barrier(
        lines, {"length": "length(line)", "line_hash": "xxhash64(line)"}
    )
    # Shorter lines can only match exactly, and exact duplicates are already detected by hash.
    min_length = match.chars_per_edit - 1
    hashed_lines = hashed_lines.where(f"length >= {min_length}")
    line_class = f"length div {_LENGTH_CLASS_WIDTH}"
    min_class = (
        f"greatest(length - {match.max_edits}, {min_length}) div {_LENGTH_CLASS_WIDTH}"
    )

    def explode_buckets(class_expr: str, *, shifted: bool) -> DataFrame:
        with_class = hashed_lines.selectExpr("*", f"{class_expr} AS length_class")
        return with_class.selectExpr(
            "doc_id",
            "line_hash",
            f"explode({_segment_keys(match, shifted=shifted)}) AS bucket",
        )

    segments = explode_buckets(line_class, shifted=False).groupBy("bucket")
    index = checkpoint_df(segments.agg(F.min("line_hash").alias("indexed")))
    probes = explode_buckets(
        f"explode(sequence({min_class}, {line_class}))", shifted=True
    )
    # Every line also probes its own segments, so indexing one line per bucket is enough to find the rest.
    hits = salted_join(probes, index, ["bucket"], "doc_id", hint="shuffle_hash").where(
        "line_hash != indexed"
    )
    return checkpoint_df(
        hits.selectExpr(
            "bucket", "explode(array(line_hash, indexed)) AS line_hash"
        ).distinct()
    )


def _with_line_text(
    members: DataFrame, first_occurrences: DataFrame, texts: DataFrame
) -> DataFrame:
    """Add the location and text of each bucket's lines, and split buckets into ``parts`` of bounded size."""
    bucket_sizes = checkpoint_df(
        members.groupBy("bucket").agg(count("*").alias("size"))
    )
    locations = first_occurrences.join(
        salted_join(members, bucket_sizes, ["bucket"], "line_hash").hint(
            "shuffle_hash"
        ),
        "line_hash",
    )
    entries_by_doc = locations.groupBy("doc_id").agg(
        collect_list(struct("line_no", "bucket", "size")).alias("wanted")
    )
    lookup_expr = let(
        "lines",
        _SPLIT_LINES_EXPR,
        "transform(wanted, w -> named_struct('entry', w, 'line', get(lines, w.line_no)))",
    )
    return (
        sparse_join(texts, checkpoint_df(entries_by_doc), "doc_id")
        .selectExpr("doc_id", f"inline({lookup_expr})")
        .selectExpr(
            "doc_id",
            "entry.*",
            "trim(line) AS line",
            f"ceil(entry.size / {_PART}) AS parts",
        )
        .selectExpr(
            "* EXCEPT (size)",
            "pmod(xxhash64(line), parts) AS part",
            "length(line) AS length",
            f"if(size > {_CROWDED}, {bigram_parity('line')}, 0L) AS parity",
        )
    )


def _find_near_duplicate_lines(entries: DataFrame, match: LineMatchConfig) -> DataFrame:
    """Return the keys of lines that are near duplicates of an earlier line in one of their buckets.

    A semi-join stops at a line's first match without emitting pairs. In a cluster of duplicates, nearly every
    line matches within its own part; only unmatched lines probe the bucket's other parts. If many remain in a
    large bucket, they share a template and are rebucketed by their rarest segments instead.
    """
    allowed_edits = f"least({match.max_edits}, greatest(probe.length, other.length) div {match.chars_per_edit})"
    is_match = expr(
        f"""
        probe.bucket = other.bucket AND probe.part = other.part AND if(
            bit_count(probe.parity ^ other.parity) <= {4 * match.max_edits}
            AND abs(probe.length - other.length) <= {match.max_edits}
            AND (other.doc_id, other.line_no) < (probe.doc_id, probe.line_no),
            {is_within_edits("probe.line", "other.line", match.max_edits, allowed_edits)}, false)"""
    )

    def find_matches(probes: DataFrame, candidates: DataFrame) -> DataFrame:
        return (
            probes.alias("probe")
            .join(candidates.alias("other"), is_match, "left_semi")
            .select(*_LINE_KEY_COLUMNS)
        )

    matched = checkpoint_df(find_matches(entries, entries))
    unmatched = checkpoint_df(
        entries.where("parts > 1").join(matched, _LINE_KEY_COLUMNS, "left_anti")
    )
    template_buckets = checkpoint_df(
        unmatched.where(f"parts > {_FEW_PARTS}")
        .groupBy("bucket")
        .count()
        .where(f"count > {_PART}")
    )
    if not template_buckets.isEmpty():
        template_probes, template_entries = (
            salted_join(df, template_buckets, ["bucket"], "line", "left_semi")
            for df in (unmatched, entries)
        )
        matched = matched.union(
            find_matches(
                *rebucket_by_rare_segments(
                    template_probes, template_entries, match.max_edits, _PART
                )
            )
        )
        unmatched = salted_join(
            unmatched, template_buckets, ["bucket"], "line", "left_anti"
        )
    cross_part_probes = unmatched.withColumn(
        "part", expr("explode(array_remove(sequence(0, parts - 1), part))")
    )
    return matched.union(find_matches(cross_part_probes, entries)).distinct()


def _rebuild_texts(docs: DataFrame) -> DataFrame:
    """Rebuild each text from its blank lines and the lines listed in ``kept``."""
    split_docs = derive_with_pushdown_barrier(
        docs,
        {
            "lines": r"split(coalesce(text, ''), '\n')",
            "staying": "coalesce(kept, array())",
        },
    )
    blank_indices = r"filter(sequence(0, size(lines) - 1), i -> trim(LEADING ' \r' FROM lines[i]) = '')"
    rebuilt_text = r"array_join(transform(sort_array(array_union(staying, blank)), i -> get(lines, i)), '\n')"
    return derive_with_pushdown_barrier(
        split_docs, {"blank": blank_indices}
    ).selectExpr(
        "carried",
        f"if(size(staying) + size(blank) >= size(lines), text, {rebuilt_text}) AS text",
        "bigint(size(lines) - size(blank)) AS n_lines",
        "size(lines) - size(blank) - size(staying) - coalesce(n_similar, 0) AS n_repeated",
        "coalesce(n_similar, 0) AS n_similar",
    )
