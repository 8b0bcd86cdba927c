"""Arithmetic and number parsing that return null instead of raising errors."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

_PLAIN_DECIMAL = r"\A *+[+-]?\d++(?:\.\d++)? *+\z"
_PLAIN_INTEGER = r"\A *+[+-]?\d++ *+\z"

# Statistics closer to zero than this are floating-point noise.
EPSILON = 1e-9


def is_finite(column: str) -> Column:
    """Check that a value is neither NaN nor infinite. Spark sorts NaN above infinity, so one comparison covers both."""
    return expr(f"abs({column}) < double('inf')")


def finite(column: str) -> Column:
    """Replace NaN and infinite values with null."""
    return expr(f"IF(abs({column}) < double('inf'), {column}, NULL)")


def snap_to_zero(column: str) -> Column:
    return expr(f"IF(abs({column}) <= {EPSILON}, 0D, {column})")


def percent_change(start: str, end: str) -> Column:
    """Return the percent change between two doubles, or null if ``start`` is zero."""
    return expr(f"try_divide({end} - {start}, {start}) * 100 + 0D")


def percent_of(numerator: str, denominator: str) -> Column:
    """Return one stored decimal as a percentage of another, or null if ``denominator`` is zero.

    Both are scaled to integers before a single division. Equal ratios therefore give equal
    doubles, and a ratio of exactly 1% gives exactly 1.
    """
    return expr(
        f"try_divide(double(({numerator}) * 1000000), double(({denominator}) * 10000)) + 0D"
    )


def parse_decimal(column: str) -> Column:
    """Parse a string like ``-12.5`` as a double, ignoring surrounding spaces; null for any other format."""
    return expr(
        f"IF({column} RLIKE r'{_PLAIN_DECIMAL}', try_cast({column} AS DOUBLE), NULL)"
    )


def parse_integer(column: str) -> Column:
    """Parse a string like ``-12`` as a 64-bit integer, ignoring surrounding spaces; null for any other format."""
    return expr(
        f"IF({column} RLIKE r'{_PLAIN_INTEGER}', try_cast({column} AS BIGINT), NULL)"
    )
