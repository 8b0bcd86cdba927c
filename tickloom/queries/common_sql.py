"""DuckDB SQL fragments shared by the ``*_sql`` modules.

The SQL favours simplicity, using self-joins and whole-partition windows, and rounds in 128-bit
integers. Its approach is independent of the Spark code, which makes it a useful cross-check.
"""

LAST_HOUR = "TIMESTAMPTZ '2024-03-15 14:00:00+00'"
LAST_DAY = "TIMESTAMPTZ '2024-03-14 15:00:00+00'"
LAST_WEEK = "TIMESTAMPTZ '2024-03-08 15:00:00+00'"
LAST_30_DAYS = "TIMESTAMPTZ '2024-02-14 15:00:00+00'"
HISTORY_START = "TIMESTAMPTZ '2024-02-14 00:00:00+00'"
HISTORY_DATE = "DATE '2024-02-14'"
YESTERDAY = "DATE '2024-03-14'"

PLAIN_DECIMAL = r"' *[+-]?[0-9]+(\.[0-9]+)? *'"
PLAIN_INTEGER = "' *[+-]?[0-9]+ *'"


def utc_date(timestamp: str) -> str:
    return f"CAST(timezone('UTC', {timestamp}) AS DATE)"


def utc_midnight(day: str) -> str:
    return f"timezone('UTC', CAST({day} AS TIMESTAMP))"


def utc_floor(unit: str, timestamp: str) -> str:
    return f"timezone('UTC', date_trunc('{unit}', timezone('UTC', {timestamp})))"


def to_millionths(price: str) -> str:
    """Build SQL that converts a double to integer millionths via its decimal string representation."""
    return (
        f"CAST(CAST(CAST({price} AS VARCHAR) AS DECIMAL(24, 6)) * 1000000 AS HUGEINT)"
    )


def rounded_ratio(dividend: str, divisor: str) -> str:
    """Build SQL that rounds a ratio of integers to the nearest integer, with ties away from zero."""
    return f"(sign({dividend}) * sign({divisor}) * ((2 * abs({dividend}) + abs({divisor})) // nullif(2 * abs({divisor}), 0)))"


def to_cents(price: str) -> str:
    return rounded_ratio(to_millionths(price), "10000")


def change_in_hundredths(start: str, end: str) -> str:
    return rounded_ratio(
        f"({to_millionths(end)} - {to_millionths(start)}) * 10000", to_millionths(start)
    )


def to_stored_decimal(unscaled_value: str, scale: int = 2) -> str:
    """Build SQL that converts integer hundredths or ten-thousandths to the stored decimal type."""
    return f"TRY_CAST(CAST({unscaled_value} AS DECIMAL(30, 0)) * {10**-scale:.{scale}f} AS DECIMAL(10, {scale}))"


def fits_column_limits(*unscaled_values: str) -> str:
    return " AND ".join(
        [
            "length(symbol) <= 10",
            *(f"coalesce(abs({value}), 0) < 10000000000" for value in unscaled_values),
        ]
    )


def upsert(table: str, source_query: str, key: str) -> str:
    """Build a query for the contents of ``table`` after upserting the rows of ``source_query`` on ``key``."""
    return f"""
        WITH incoming AS MATERIALIZED ({source_query})
        SELECT * FROM incoming UNION ALL BY NAME SELECT held.* FROM {table} held ANTI JOIN incoming USING ({key})
    """


def snap_to_zero(value: str) -> str:
    return f"CASE WHEN abs({value}) <= 1e-9 THEN 0 ELSE {value} END"
