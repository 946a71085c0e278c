"""Read folders of manually created CSV files with inconsistent headers, encodings and line endings.

Spark's CSV reader applies one positional header and one encoding to every file in a scan.
Here each file is loaded as a ``(file_id, file_name, content)`` row, then decoded and parsed with its
own header, using built-in functions only. Files are distributed across tasks and each must fit in a single
task. Read larger files with :func:`read_uniform_csv` or, if they may contain quoted line breaks, with ``large_csv``.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from gridseries.functions.numbers import DECIMAL_PATTERN, INTEGER_PATTERN, matches
from gridseries.functions.sql import is_one_of, literal, to_aliased_columns, quote
from gridseries.operators.columns import (
    SchemaError,
    with_derived_columns,
    unique_safe_names,
    select_with_exprs,
    safe_name,
)

# Files have a header row and escape quotes inside a field by doubling them.
CSV_DIALECT = {"header": "true", "escape": '"'}
# Spark's name for an unnamed first column, which is how pandas writes its row index.
UNNAMED_INDEX = "_c0"
# Field values that are read as null.
NULL_MARKERS = ("", "NA", "N/A", "-")
MAX_HEADINGS = 10_000

# Hex patterns for well-formed UTF-16: a byte-order mark, then complete code units and surrogate pairs.
_UTF16_LITTLE_ENDIAN = "FFFE(?:..(?!D[89A-F])..|..D[89AB]..D[C-F])*+"
_UTF16_BIG_ENDIAN = "FEFF(?:(?!D[89A-F])....|D[89AB]..D[C-F]..)*+"
_BYTE_ORDER_MARK = "\ufeff"
_QUOTED_FIELD_PATTERN = r'"(?:[^"]++|"")*+"'


def read_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder into a DataFrame with one row per file."""
    return as_file_rows(spark.read.format("binaryFile").load(str(folder)))


def as_file_rows(binary_files: DataFrame) -> DataFrame:
    """Select a path-derived ID, the base name and the content of each file in a ``binaryFile`` scan."""
    return binary_files.selectExpr(
        "xxhash64(path) AS file_id",
        "substring_index(path, '/', -1) AS file_name",
        "content",
    )


def read_uniform_csv(
    spark: SparkSession, path: str, schema: str | None = None, **options: str
) -> DataFrame:
    """Read CSV files that share one header, inferring the schema if none is given.

    Schema inference scans every row. In that mode, a file with a different header fails the read instead of
    producing misaligned columns.
    """
    reader = spark.read.options(**CSV_DIALECT)
    reader = (
        reader.schema(schema)
        if schema
        else reader.options(inferSchema="true", enforceSchema="false")
    )
    return reader.options(**options).csv(str(path))


def classify_files(files: DataFrame) -> DataFrame:
    """Add ``outcome`` (ignored, empty, utf8, utf16 or unreadable) and, for invalid files, ``problem``."""
    is_utf16 = matches("hex(content)", f"{_UTF16_LITTLE_ENDIAN}|{_UTF16_BIG_ENDIAN}")
    outcome_expr = f"""CASE
        WHEN NOT endswith(file_name, '.csv') THEN 'ignored'
        WHEN length(content) = 0 THEN 'empty'
        WHEN is_valid_utf8(string(content)) THEN 'utf8'
        WHEN {is_utf16} THEN 'utf16'
        ELSE 'unreadable' END"""
    problem_expr = "CASE outcome WHEN 'empty' THEN 'empty file' WHEN 'unreadable' THEN 'neither UTF-8 nor UTF-16' END"
    return with_derived_columns(
        with_derived_columns(files, {"outcome": outcome_expr}),
        {"problem": problem_expr},
    )


def parse_files(files: DataFrame) -> DataFrame:
    """Classify files and add ``header`` and ``records``, both null for skipped files.

    UTF-8 files are comma-separated and UTF-16 files tab-separated. Empty lines are dropped.
    Each record is an array of raw fields; use :func:`field_value_expr` to extract their values.
    """
    decode_expr = f"""CASE
        WHEN outcome = 'utf16' THEN decode(content, 'UTF-16')
        WHEN outcome != 'utf8' THEN NULL
        WHEN startswith(string(content), {literal(_BYTE_ORDER_MARK)}) THEN string(substring(content, 4))
        ELSE string(content) END"""
    decoded = with_derived_columns(classify_files(files), {"_text": decode_expr})
    lines_expr = f"regexp_extract_all(_text, {_branch_on_separator(_record_pattern)})"
    with_lines = with_derived_columns(
        decoded, {"_lines": f"array_remove({lines_expr}, '')"}
    )

    def split_fields(line: str) -> str:
        return f"regexp_extract_all(concat({line}, {_branch_on_separator(str)}), {_branch_on_separator(field_pattern)})"

    header_expr = (
        f"flatten(transform(slice(_lines, 1, 1), line -> {split_fields('line')}))"
    )
    parse_exprs = {
        "header": f"transform({header_expr}, field -> {unquote('field')})",
        "records": f"transform(slice(_lines, 2, size(_lines)), line -> {split_fields('line')})",
    }
    return select_with_exprs(
        with_lines, [*files.columns, "outcome", "problem"], parse_exprs
    )


def extract_file_records(files: DataFrame, headings: Mapping[str, str]) -> DataFrame:
    """Return one row per data record, with a string column for each ``{name: heading}`` entry.

    Columns are matched by exact heading and are null where a file lacks them. Each row also includes
    ``file_id``, ``file_name`` and a 1-based ``record_number``.
    """
    headings_expr = f"cast({literal(list(headings.values()))} AS array<string>)"
    indices_expr = (
        f"transform({headings_expr}, heading -> {heading_index_expr('heading')})"
    )
    with_indices = select_with_exprs(
        parse_files(files),
        ["file_id", "file_name", "records"],
        {"_places": indices_expr},
    )
    records = _explode_records(with_indices)
    value_exprs = {
        name: field_value_expr(f"get(_record, _places[{index}])")
        for index, name in enumerate(headings)
    }
    return select_with_exprs(
        records,
        ["file_id"],
        {"record_number": "_index + 1", "file_name": "file_name"} | value_exprs,
    )


def collect_headings(files: DataFrame, max_headings: int = MAX_HEADINGS) -> list[str]:
    """Collect the distinct headings from every file's ``header``, ordered by average position.

    Raises ``SchemaError`` if there are more than ``max_headings``, since each would become a column.
    """
    positions = files.selectExpr(
        "posexplode(coalesce(header, array())) AS (place, heading)"
    )
    ordered = (
        positions.groupBy("heading")
        .agg(*to_aliased_columns({"place": "avg(place)"}))
        .orderBy("place", "heading")
    )
    headings = [row.heading for row in ordered.take(max_headings + 1)]
    if len(headings) > max_headings:
        raise SchemaError(
            f"the files have over {max_headings} headings; raise max_headings to read them as one table"
        )
    return headings


def discover_schema(files: DataFrame) -> DataFrame:
    """Return each heading's sanitised name, file count, non-null count and narrowest compatible type."""
    parsed = parse_files(files).select("file_id", "header", "records")
    # Prepend an empty placeholder record so that header-only files are still counted.
    records = _explode_records(
        with_derived_columns(
            parsed, {"records": "array_prepend(records, array_repeat('', 0))"}
        )
    )
    fields = records.selectExpr(
        "file_id", "_record", "posexplode(header) AS (place, heading)"
    )
    values = select_with_exprs(
        fields,
        ["file_id", "heading"],
        {"value": field_value_expr("get(_record, place)")},
    )
    types = ["bigint", "double", "string"]
    type_rank_expr = f"""CASE WHEN {matches('value', INTEGER_PATTERN)} THEN 0
        WHEN {matches('value', DECIMAL_PATTERN)} THEN 1 WHEN value IS NOT NULL THEN 2 END"""
    file_stats = values.groupBy("heading", "file_id").agg(
        *to_aliased_columns(
            {"filled": "count(value)", "width": f"max({type_rank_expr})"}
        )
    )
    agg_exprs = {
        "safe_name": safe_name("heading"),
        "files": "count(*)",
        "filled_values": "sum(filled)",
        "inferred_type": f"coalesce(get({literal(types)}, max(width)), 'string')",
    }
    return file_stats.groupBy("heading").agg(*to_aliased_columns(agg_exprs))


def records_with_inferred_types(
    files: DataFrame, max_headings: int = MAX_HEADINGS
) -> DataFrame:
    """Return all records under the files' merged schema, with sanitised column names and inferred types."""
    headings = collect_headings(parse_files(files), max_headings)
    types = dict(discover_schema(files).select("heading", "inferred_type").collect())
    metadata_cols = ["file_id", "record_number", "file_name"]
    heading_by_name = dict(
        zip(unique_safe_names(headings, reserved=metadata_cols), headings)
    )
    cast_exprs = {
        name: f"cast({quote(name)} AS {types[heading]})"
        for name, heading in heading_by_name.items()
    }
    return select_with_exprs(
        extract_file_records(files, heading_by_name), metadata_cols, cast_exprs
    )


def heading_index_expr(heading: str) -> str:
    """Return SQL for the 0-based index of a heading in a parsed file's ``header``, or -1 if absent."""
    return f"int(array_position(header, {heading}) - 1)"


def field_value_expr(field: str, null_markers: Sequence[str] = NULL_MARKERS) -> str:
    """Return SQL for a raw field's unquoted, untrimmed value, or null if it matches a null marker."""
    marker_variants = [
        variant for marker in null_markers for variant in (marker, f'"{marker}"')
    ]
    return f"if({is_one_of(field, marker_variants)}, NULL, {unquote(field)})"


def unquote(field: str) -> str:
    """Return SQL that strips a raw field's enclosing quotes and unescapes doubled quotes."""
    inner = f"substring({field}, 2, length({field}) - 2)"
    return f"""if({field} LIKE '"%"', replace({inner}, '""', '"'), {field})"""


def field_pattern(separator: str) -> str:
    """Return a regex that matches a raw field (group 1) and its trailing separator."""
    return rf"((?:{_QUOTED_FIELD_PATTERN})?+[^{separator}]*+){separator}"


def _explode_records(parsed: DataFrame) -> DataFrame:
    # Without the coalesce, Spark would parse each file again just to check for an empty array.
    return parsed.selectExpr(
        "*", "posexplode(coalesce(records, array())) AS (_index, _record)"
    ).drop("records")


def _branch_on_separator(build_string: Callable[[str], str]) -> str:
    tab_literal = literal(build_string("\t"))
    comma_literal = literal(build_string(","))
    return f"if(outcome = 'utf16', {tab_literal}, {comma_literal})"


def _record_pattern(separator: str) -> str:
    field_regex = rf"(?:{_QUOTED_FIELD_PATTERN})?+(?:[^{separator}\r\n]++|\r(?!\n))*+"
    return rf"({field_regex}(?:{separator}{field_regex})*+)(?:\r?\n|\z)"
