"""Numeric parsing and quantization. Missing values are always returned as null."""

from gridseries.functions.sql import literal

INTEGER_PATTERN = r"[+-]?[0-9]{1,18}"
DECIMAL_PATTERN = r"[+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"


def matches(text: str, pattern: str) -> str:
    """Check whether ``text`` fully matches the regular expression."""
    anchored_pattern = rf"\A(?:{pattern})\z"
    return f"({text} RLIKE {literal(anchored_pattern)})"


def is_finite(value: str) -> str:
    """Check whether a value is finite. Spark sorts NaN above infinity, so one comparison excludes both."""
    return f"(abs({value}) < double('Infinity'))"


def finite_or_null(value: str) -> str:
    """Replace NaN and infinite values with null."""
    return f"CASE WHEN {is_finite(value)} THEN {value} END"


def parse_number(text: str) -> str:
    """Parse a decimal string as a finite double, ignoring surrounding spaces. Invalid input returns null.

    A plain cast would also accept ``NaN``, ``1d`` and hexadecimal floats.
    """
    number = finite_or_null(f"try_cast({text} AS double)")
    return f"CASE WHEN {matches(text, f' *{DECIMAL_PATTERN} *')} THEN {number} END"


def quantize(value: str, step: float) -> str:
    """Round to the nearest multiple of ``step``, with ties to even as in a lower-precision float."""
    return f"(rint(({value}) / {literal(step)}) * {literal(step)})"


def dot_product(left: str, right: str) -> str:
    """Compute the dot product of two arrays of equal length."""
    return f"aggregate(zip_with({left}, {right}, (a, b) -> a * b), 0D, (total, term) -> total + term)"
