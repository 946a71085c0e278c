"""Ingest the full tender archive, which is delivered as a single large CSV file."""

from pyspark.sql import DataFrame, SparkSession

from gridseries.functions.sql import array_of, literal, quote
from gridseries.sources.large_csv import CsvTable
from gridseries.sources.output import TableWriter

_CELLS_SCHEMA = "array<struct<heading: string, inferred_type: string, text_value: string, number_value: double>>"


def load_tender_archive(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    split_bytes: int | None = None,
) -> DataFrame:
    """Load the tender archive into a typed table from one CSV file of any size, with quoted multiline fields.

    ``data_dir`` is the path to the file, which is split across tasks by byte range. ``tender_archive`` has one
    column per header, with the narrowest type that fits every record. The result is unpivoted to one row per
    ``record_number`` and ``heading``, so its schema does not depend on the archive's contents.
    """
    archive = CsvTable.read(spark, data_dir, split_bytes=split_bytes).typed()
    archive_df = TableWriter(spark, output_dir).table(
        "tender_archive", archive.rows.drop("source_file")
    )
    cell_exprs = (
        _cell_struct_expr(name, archive.headings[name], dtype)
        for name, dtype in archive_df.dtypes
        if name in archive.headings
    )
    return archive_df.selectExpr(
        "record_number", f"inline(cast({array_of(cell_exprs)} AS {_CELLS_SCHEMA}))"
    )


def _cell_struct_expr(column: str, heading: str, dtype: str) -> str:
    text_expr, number_expr = (
        (quote(column), "NULL") if dtype == "string" else ("NULL", quote(column))
    )
    return f"struct({literal(heading)} heading, '{dtype}' kind, string({text_expr}) text, double({number_expr}) number)"
