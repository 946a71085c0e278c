"""Bid-offer acceptances from the balancing mechanism."""

from pyspark.sql import DataFrame, SparkSession

from gridseries.functions.numbers import DECIMAL_PATTERN, matches
from gridseries.sources.large_csv import (
    NUMERIC_TYPE_PREDICATES,
    RECORD_ID_COLUMNS,
    CsvTable,
    TypePredicates,
)

_DATE_PATTERN = r"\d{4}-\d\d-\d\d"
_TIMESTAMP_PATTERN = rf"{_DATE_PATTERN}(?:[ T]\d\d:\d\d.*)?"


def _is_castable_expr(expr: str, pattern: str, data_type: str) -> str:
    return f"if({expr} IS NULL, NULL, {matches(expr, pattern)} AND try_cast({expr} AS {data_type}) IS NOT NULL)"


_TYPE_TESTS: TypePredicates = {
    **NUMERIC_TYPE_PREDICATES,
    "double": lambda expr: matches(expr, f"{DECIMAL_PATTERN}|NaN|[+-]?Inf(?:inity)?"),
    "boolean": lambda expr: matches(expr, "(?i)true|false"),
    "date": lambda expr: _is_castable_expr(expr, _DATE_PATTERN, "date"),
    "timestamp_ntz": lambda expr: _is_castable_expr(
        expr, _TIMESTAMP_PATTERN, "timestamp_ntz"
    ),
}


def load_acceptances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a directory of acceptance CSV files, taking column names from the headers and inferring types.

    The export has no fixed schema. As in all feeds, timestamps are read as wall-clock times.
    Files of any size are split across tasks, and quoted values may contain line breaks.
    """
    table = CsvTable.read(spark, data_dir, missing=[""], names="*.csv").typed(
        _TYPE_TESTS
    )
    return table.rows.drop(*RECORD_ID_COLUMNS).toDF(*table.headings.values())
