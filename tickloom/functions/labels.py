"""Label formatting for dashboard cards. Each function returns null for null input."""

from pyspark.sql import Column
from pyspark.sql.functions import expr


def format_price(column: str) -> Column:
    """Format a price, e.g. ``$1234.50``."""
    return expr(f"'$' || CAST({column} AS DECIMAL(18, 2))")


def format_percent_change(column: str) -> Column:
    """Format a signed percent change, e.g. ``+0.25%`` or ``-1.10%``."""
    return expr(
        f"IF({column} >= 0, '+', '') || CAST({column} AS DECIMAL(18, 2)) || '%'"
    )


def format_trend(column: str) -> Column:
    return expr(
        f"CASE WHEN {column} >= 0 THEN 'positive' WHEN {column} < 0 THEN 'negative' END"
    )


def format_score(column: str) -> Column:
    """Format a stored score to one decimal place, using half-even rounding."""
    return expr(f"string(bround({column}, 1))")
