"""Helpers for building safely quoted and escaped SQL expressions."""

from collections.abc import Iterable, Mapping
from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import expr


def quote(name: str) -> str:
    """Backtick-quote a column name, which may contain dots, spaces or line breaks."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: object) -> str:
    """Format a Python value as a SQL literal. Datetimes become ``TIMESTAMP_NTZ`` and floats become doubles."""
    match value:
        case None:
            return "NULL"
        case bool() | int():
            return str(value)
        case float():
            return f"double('{float(value)!r}')"
        case datetime():
            return f"TIMESTAMP_NTZ '{value.isoformat(' ')}'"
        case date():
            return f"DATE '{value.isoformat()}'"
        case timedelta():
            return f"INTERVAL {value // timedelta(microseconds=1)} MICROSECONDS"
        case str():
            # Escape ${...} so Spark does not substitute it as a configuration variable.
            return (
                "'"
                + value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
                + "'"
            )
        case list() | tuple() if value and all(
            isinstance(item, float) for item in value
        ):
            # Encode as one string so a long list of weights is a single literal in the query plan.
            return f"cast(split('{' '.join(repr(float(item)) for item in value)}', ' ') AS array<double>)"
        case list() | tuple():
            return array_of(map(literal, value))
    raise TypeError(f"cannot write a {type(value).__name__} as a SQL constant")


def array_of(expressions: Iterable[str]) -> str:
    """Build an array from the given expressions."""
    return f"array({', '.join(expressions)})"


def struct_of(columns: Iterable[str]) -> str:
    """Build a struct from the named columns."""
    return f"struct({', '.join(map(quote, columns))})"


def is_one_of(value: str, choices: Iterable[object]) -> str:
    """Check whether ``value`` exactly equals one of ``choices``."""
    literals = ", ".join(map(literal, choices))
    return f"(({value}) IN ({literals}))" if literals else "false"


def is_between(value: str, low: object, high: object) -> str:
    """Check whether ``value`` is between the constants ``low`` and ``high``, inclusive."""
    return f"(({value}) >= {literal(low)} AND ({value}) <= {literal(high)})"


def aliased(name: str, expression: str) -> str:
    """Return ``expression AS name``, omitting the alias if the column already has that name.

    Spark's optimizer propagates every known constraint to every alias, so redundant aliases on a
    wide table can make query planning take minutes.
    """
    return (
        quote(name)
        if expression in (name, quote(name))
        else f"{expression} AS {quote(name)}"
    )


def to_aliased_columns(expressions: Mapping[str, str]) -> list[Column]:
    """Convert ``{name: expression}`` to aliased columns for ``select`` or ``agg``."""
    return [expr(aliased(name, expression)) for name, expression in expressions.items()]
