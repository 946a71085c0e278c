"""Splittable reader for CSV files of any size whose quoted fields may contain line breaks.

Spark's built-in reader either splits such files mid-record or reads each file in a single task. This module treats
each line as a state transition from the quote state (inside or outside quotes) at its start to the state at its end.
Transitions are composed first over the lines in a chunk, then over the chunks in a file. A quote only opens a quoted
field at the start of the field, so a stray quote, as in ``5" pipe``, is literal text and does not affect later parsing.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from gridseries.functions.numbers import DECIMAL_PATTERN, INTEGER_PATTERN, matches
from gridseries.functions.sql import literal, quote
from gridseries.operators.columns import (
    SchemaError,
    with_derived_columns,
    derive_with_pushdown_barrier,
    unique_safe_names,
    select_with_exprs,
)
from gridseries.operators.groups import join_summary
from gridseries.sources.byte_ranges import (
    CHUNK,
    MAX_RECORD_BYTES,
    SO_FAR,
    scan_chunks,
    stitched,
)
from gridseries.sources.csv_files import (
    MAX_HEADINGS,
    NULL_MARKERS,
    field_pattern,
    field_value_expr,
    collect_headings,
    heading_index_expr,
    unquote,
)
from gridseries.sources.scratch import checkpoint, materialize

RECORD_ID_COLUMNS = ["source_file", "record_number"]

# Candidate types in inference order, each mapped to a function that builds a SQL predicate on the raw field.
TypePredicates = Mapping[str, Callable[[str], str]]
NUMERIC_TYPE_PREDICATES: TypePredicates = {
    "bigint": lambda expr: matches(expr, INTEGER_PATTERN),
    "double": lambda expr: matches(expr, DECIMAL_PATTERN),
}

_QUOTED_TEXT_PATTERN = r'(?:[^"]++|"")*+'
_UNCLOSED_QUOTE_PATTERN = (
    rf'(?:(?:"{_QUOTED_TEXT_PATTERN}"|(?!"))[^,]*+,)*+"{_QUOTED_TEXT_PATTERN}'
)
_QUOTE_STATE_TYPE = "struct<records: bigint, begins: boolean, is_open: boolean>"
_LINES_SCHEMA = f"text string, line bigint, is_last boolean, if_outside {_QUOTE_STATE_TYPE}, if_inside {_QUOTE_STATE_TYPE}"


@dataclass(frozen=True)
class CsvTable:
    """Records from a set of CSV files, unioned by header name.

    Attributes:
        rows: ``source_file``, ``record_number`` (1-based within each file), and one column per header name.
        headings: Mapping from each sanitized, unique column name to its original header name.
    """

    rows: DataFrame
    headings: dict[str, str]

    @classmethod
    def read(
        cls,
        spark: SparkSession,
        path: str,
        *,
        missing: Sequence[str] = NULL_MARKERS,
        max_headings: int = MAX_HEADINGS,
        **options: object,
    ) -> "CsvTable":
        """Read UTF-8 files as strings, using each file's own header. ``options`` are passed to :func:`read_records`.

        Values listed in ``missing`` and fields absent from a record or file become null. Extra fields are ignored.
        """
        regex_split_expr = (
            f"regexp_extract_all(text || ',', {literal(field_pattern(','))})"
        )
        split_expr = (
            f"""if(contains(text, '"'), {regex_split_expr}, split(text, ','))"""
        )
        records_df = derive_with_pushdown_barrier(
            materialize(read_records(spark, path, **options)), {"fields": split_expr}
        ).drop("text")
        header_exprs = {"header": f"transform(fields, field -> {unquote('field')})"}
        headers_df = checkpoint(
            select_with_exprs(
                records_df.where("record_number = 0"), ["file_id"], header_exprs
            )
        )
        headings = collect_headings(headers_df, max_headings)
        index_exprs = {
            "places": f"transform(cast({literal(headings)} AS array<string>), heading -> {heading_index_expr('heading')})"
        }
        data_df = records_df.where("record_number > 0")
        field_indices_df = select_with_exprs(headers_df, ["file_id"], index_exprs)
        joined_df = join_summary(
            data_df, field_indices_df, ["file_id"], spread_by="record_number"
        )
        column_names = unique_safe_names(headings, reserved=RECORD_ID_COLUMNS)
        value_exprs = {
            name: field_value_expr(f"get(fields, places[{index}])", missing)
            for index, name in enumerate(column_names)
        }
        return cls(
            select_with_exprs(joined_df, RECORD_ID_COLUMNS, value_exprs),
            dict(zip(column_names, headings)),
        )

    def typed(
        self, type_predicates: TypePredicates = NUMERIC_TYPE_PREDICATES
    ) -> "CsvTable":
        """Cast each column to the first type that matches all of its values. All-null columns remain strings."""
        if not self.headings:
            return self
        when_clauses = (
            " ".join(
                f"WHEN every({predicate(quote(name))}) THEN '{dtype}'"
                for dtype, predicate in type_predicates.items()
            )
            for name in self.headings
        )
        inferred_types = self.rows.selectExpr(
            *(f"CASE {cases} ELSE 'string' END" for cases in when_clauses)
        ).first()
        cast_exprs = {
            name: f"cast({quote(name)} AS {dtype})"
            for name, dtype in zip(self.headings, inferred_types)
        }
        return CsvTable(
            select_with_exprs(self.rows, RECORD_ID_COLUMNS, cast_exprs), self.headings
        )


def read_records(
    spark: SparkSession,
    path: str,
    max_record_bytes: int = MAX_RECORD_BYTES,
    **options: object,
) -> DataFrame:
    """Return each record's ``text``, ``file_id``, ``source_file`` and ``record_number`` (0 for the header).

    Records end in LF or CRLF, and blank lines between them are skipped. Reading fails if a file ends inside a
    quoted field or a multiline record exceeds ``max_record_bytes``. Only multiline records are shuffled.
    ``options`` (``split_bytes`` and ``names``) are passed to :func:`scan_chunks`.
    """
    has_quote = """contains(value, '"')"""
    quote_prefixed = """('"' || value)"""
    line_exprs = [
        "value AS text",
        r"value IN ('', '\r') AS is_blank",
        f"{has_quote} AND {matches('value', _UNCLOSED_QUOTE_PATTERN)} AS opens",
        f"NOT {has_quote} OR {matches(quote_prefixed, _UNCLOSED_QUOTE_PATTERN)} AS stays_open",
    ]
    lines = scan_chunks(
        spark, path, "\n", line_exprs, _compute_quote_states, _LINES_SCHEMA, **options
    )
    joined_df = join_summary(
        lines,
        _compute_chunk_start_states(lines.where("is_last")),
        CHUNK,
        spread_by="line",
    )
    resolved_df = with_derived_columns(
        joined_df, {"state": "if(starts_inside, if_inside, if_outside)"}
    )
    numbered_df = resolved_df.selectExpr(
        "*", "records_before + state.records - 1 AS record_number"
    )

    record_key = ["file_id", *RECORD_ID_COLUMNS]
    single_line_df = numbered_df.where("state.begins AND NOT state.is_open").select(
        *record_key, "text"
    )
    fragments_df = numbered_df.where(
        r"state.is_open OR NOT state.begins AND text NOT IN ('', '\r')"
    )
    size_error_expr = f"format_string('record %d of %s is over {max_record_bytes} bytes', record_number, source_file)"
    text_expr = rf"""CASE
        WHEN text IS NULL THEN raise_error({size_error_expr})
        WHEN endswith(text, '\r') THEN left(text, length(text) - 1)
        ELSE text END"""
    return with_derived_columns(
        single_line_df.union(
            stitched(
                fragments_df, record_key, [*CHUNK[1:], "line"], "\n", max_record_bytes
            )
        ),
        {"text": text_expr},
    )


def _compute_quote_states(lines: pa.RecordBatch) -> pa.RecordBatch:
    """Compute each line's record-start flag, ending quote state and running record count for both chunk start states.

    A line either preserves the state, toggles it, or resets it to a fixed value. The state after a line is therefore
    the value of the most recent reset, inverted once for each toggle since.
    """
    is_blank, opens, stays_open = (
        np.array(lines[name]) for name in ("is_blank", "opens", "stays_open")
    )
    line_indices = np.arange(len(lines))
    toggle_counts = np.cumsum(opens & ~stays_open)
    last_reset_idx = np.maximum.accumulate(
        np.where(opens == stays_open, line_indices, -1)
    )
    columns = {
        "text": lines["text"],
        "line": line_indices,
        "is_last": line_indices == line_indices[-1],
    }
    for name, starts_inside in (("if_outside", False), ("if_inside", True)):
        is_open = (
            np.where(
                last_reset_idx < 0,
                starts_inside,
                (opens - toggle_counts)[last_reset_idx],
            )
            + toggle_counts
        ) % 2 == 1
        starts_record = ~np.append(starts_inside, is_open[:-1]) & ~is_blank
        state = {
            "records": np.cumsum(starts_record),
            "begins": starts_record,
            "is_open": is_open,
        }
        columns[name] = pa.record_batch(state).to_struct_array()
    return pa.record_batch(columns)


def _compute_chunk_start_states(last_lines_df: DataFrame) -> DataFrame:
    """Compose quote states across chunks to get each chunk's ``starts_inside`` flag and ``records_before`` offset."""
    opens = "if_outside.is_open"
    stays_open = "if_inside.is_open"
    toggle_counts_df = with_derived_columns(
        last_lines_df, {"flips": f"count_if({opens} AND NOT {stays_open}) {SO_FAR}"}
    )
    last_reset_expr = (
        f"last(if({opens} = {stays_open}, int({opens}) - flips, NULL), true) {SO_FAR}"
    )
    end_states_df = with_derived_columns(
        toggle_counts_df,
        {"is_open": f"pmod(coalesce({last_reset_expr}, 0) + flips, 2) = 1"},
    )
    boundary_exprs = {
        "starts_inside": f"lag(is_open, 1, false) {SO_FAR}",
        "is_cut_off": f"is_open AND lead(chunk) {SO_FAR} IS NULL",
    }
    record_count_expr = "if(starts_inside, if_inside, if_outside).records"
    offset_exprs = {
        "records_before": f"sum({record_count_expr}) {SO_FAR} - {record_count_expr}"
    }
    chunks_df = checkpoint(
        select_with_exprs(
            with_derived_columns(end_states_df, boundary_exprs),
            [*CHUNK, "source_file", *boundary_exprs],
            offset_exprs,
        )
    )
    if truncated_chunk := chunks_df.where("is_cut_off").first():
        raise SchemaError(f"{truncated_chunk.source_file} ends inside a quoted field")
    return chunks_df.drop("source_file", "is_cut_off")
