"""Helpers for selecting and renaming columns, filling nulls and unioning DataFrames."""

import re
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from itertools import chain, count, starmap

from pyspark.sql import DataFrame

from gridseries.functions.sql import aliased, literal, quote

UNSAFE_NAME_CHARACTERS = "[^A-Za-z0-9_]"


class SchemaError(ValueError):
    """Raised when a required column is missing or has an unusable type or format."""


def require_columns(
    df: DataFrame, columns: Iterable[str], table_name: str
) -> DataFrame:
    """Return ``df``, or raise ``SchemaError`` with the table name and all missing columns."""
    missing_cols = [column for column in columns if column not in df.columns]
    if missing_cols:
        raise SchemaError(f"{table_name} lacks the columns {missing_cols}")
    return df


def select_with_exprs(
    df: DataFrame, columns: Iterable[str], exprs: Mapping[str, str]
) -> DataFrame:
    """Select ``columns`` followed by the ``{name: expression}`` columns in ``exprs``."""
    return df.selectExpr(*map(quote, columns), *starmap(aliased, exprs.items()))


def with_derived_columns(df: DataFrame, exprs: Mapping[str, str]) -> DataFrame:
    """Add ``{name: expression}`` columns in one projection, replacing columns of the same name in place."""
    existing_cols = df.columns
    if exprs.keys().isdisjoint(existing_cols):
        return df.selectExpr("*", *starmap(aliased, exprs.items()))
    return select_with_exprs(
        df, (), {column: quote(column) for column in existing_cols} | dict(exprs)
    )


def derive_with_pushdown_barrier(df: DataFrame, exprs: Mapping[str, str]) -> DataFrame:
    """Add expensive columns, such as parsed text, and block predicate pushdown of downstream filters on them.

    Spark pushes a filter below a projection by inlining the projected expression, which would
    parse each row several times. It cannot do this with the output of a generator.
    """
    return df.selectExpr(
        "*", f"inline(array(struct({', '.join(starmap(aliased, exprs.items()))})))"
    )


def select_renamed(df: DataFrame, renames: Mapping[str, str]) -> DataFrame:
    """Select and rename the columns in ``{old name: new name}``."""
    return select_with_exprs(df, (), {new: quote(old) for old, new in renames.items()})


def with_constants(df: DataFrame, constants: Mapping[str, object]) -> DataFrame:
    """Add a literal column for each ``{name: value}`` entry."""
    return with_derived_columns(
        df, {name: literal(value) for name, value in constants.items()}
    )


def drop_matching_columns(
    df: DataFrame, substrings: Sequence[str], *, spare: Sequence[str] = ()
) -> DataFrame:
    """Drop columns whose names contain any of the substrings (case-sensitive), except those listed in ``spare``."""
    retained_cols = [
        name
        for name in df.columns
        if name in spare or not any(substr in name for substr in substrings)
    ]
    return select_with_exprs(df, retained_cols, {})


def fill_nulls(df: DataFrame, columns: Iterable[str], value: object = 0) -> DataFrame:
    """Replace nulls in the given columns with a constant. Unlike ``na.fill``, this accepts dotted names."""
    return with_derived_columns(
        df, {name: f"coalesce({quote(name)}, {literal(value)})" for name in columns}
    )


def safe_name(expr: str) -> str:
    """Return a SQL expression that strips everything but ASCII letters, digits and underscores from ``expr``."""
    return f"regexp_replace({expr}, {literal(UNSAFE_NAME_CHARACTERS)}, '')"


def unique_safe_names(names: Iterable[str], reserved: Iterable[str] = ()) -> list[str]:
    """Sanitize column names as in :func:`safe_name`, adding numeric suffixes to resolve collisions.

    Names are compared case-insensitively, as they are in Spark.
    """
    used_names = {name.lower() for name in reserved}
    unique_names = []
    for name in names:
        base_name = re.sub(UNSAFE_NAME_CHARACTERS, "", name) or "unnamed"
        candidates = chain(
            [base_name], (f"{base_name}_{suffix}" for suffix in count(2))
        )
        unique_names.append(
            next(
                candidate
                for candidate in candidates
                if candidate.lower() not in used_names
            )
        )
        used_names.add(unique_names[-1].lower())
    return unique_names


def sanitize_names(df: DataFrame) -> DataFrame:
    """Rename all columns to unique, sanitized names."""
    return df.toDF(*unique_safe_names(df.columns))


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicate rows and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
