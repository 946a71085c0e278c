"""Test helpers for building small tables and comparing results."""

from collections.abc import Iterable, Sequence
from datetime import datetime
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gridseries.sources.feeds import SCHEMAS
from gridseries.sources.output import create_small_dataframe
from gridseries.statements import load_statement


def at(text: str) -> datetime:
    return datetime.fromisoformat(text)


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect all rows as tuples, sorted with nulls first."""
    return sorted(
        map(tuple, df.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )


def evaluate_expression(
    spark: SparkSession, expression: str, values: Iterable, data_type: str
) -> list:
    """Evaluate a SQL expression over column ``x`` for each value, preserving input order."""
    input_df = create_small_dataframe(
        spark, enumerate(values), f"place int, x {data_type}"
    )
    return [
        value for _, value in sorted(input_df.selectExpr("place", expression).collect())
    ]


def to_pandas(df: DataFrame, order_by: Sequence[str] = ()) -> pd.DataFrame:
    pdf = df.toArrow().to_pandas()
    return pdf.sort_values(list(order_by), ignore_index=True) if order_by else pdf


def read_table(data_dir: str | Path, feed: str) -> pa.Table:
    return pq.read_table(Path(data_dir) / f"{feed}.parquet")


def write_feed(data_dir: Path, feed: str, rows: Iterable[dict]) -> None:
    """Write a feed using its declared schema, filling missing columns with null."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[feed]))
    pq.write_table(
        pa.Table.from_pylist(list(rows), schema), data_dir / f"{feed}.parquet"
    )


def run_sql(data_dir: str | Path, sql: str, **overrides: pa.Table) -> pa.Table:
    """Run a DuckDB query over the feeds in ``data_dir``, replacing any named in ``overrides``."""
    with duckdb.connect() as connection:
        for feed in SCHEMAS:
            if feed in overrides or (Path(data_dir) / f"{feed}.parquet").exists():
                connection.register(
                    "incoming",
                    (
                        overrides[feed]
                        if feed in overrides
                        else read_table(data_dir, feed)
                    ),
                )
                connection.execute(f"CREATE TABLE {feed} AS SELECT * FROM incoming")
        return connection.sql(sql).to_arrow_table()


def run_statement(data_dir: str | Path, name: str, **overrides: pa.Table) -> pa.Table:
    """Run one of the library's SQL statements in DuckDB and return the result."""
    return run_sql(data_dir, load_statement(name), **overrides)


def assert_tables_equal(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-7,
) -> None:
    """Assert that columns, types and rows match, ignoring order and comparing floats within a tolerance."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert sorted(actual.column_names) == sorted(expected.column_names)
    assert actual.num_rows == expected.num_rows
    actual, expected = _sort_table(actual), _sort_table(
        expected.select(actual.column_names)
    )
    for name in actual.column_names:
        left, right = actual[name], expected[name]
        if pa.types.is_list(left.type):
            assert left.null_count == right.null_count == 0, name
            left, right = pc.list_flatten(left), pc.list_flatten(right)
        assert left.type == right.type, name
        if pa.types.is_floating(left.type):
            assert left.null_count == right.null_count, name
            np.testing.assert_allclose(
                left.to_numpy(), right.to_numpy(), 1e-9, tolerance, err_msg=name
            )
        elif not left.equals(right):
            mismatch_index = next(
                index for index in range(len(left)) if left[index] != right[index]
            )
            assert (
                actual.slice(mismatch_index, 1).to_pylist()
                == expected.slice(mismatch_index, 1).to_pylist()
            )


def _sort_table(table: pa.Table) -> pa.Table:
    scalar_fields = [
        field for field in table.schema if not pa.types.is_nested(field.type)
    ]
    sort_fields = sorted(
        scalar_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])
