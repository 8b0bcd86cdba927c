"""UTC date arithmetic and ISO-8601 parsing and formatting, independent of the session time zone."""

from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import expr

_ISO_TIMESTAMP_PATTERN = (
    r"\A(?!0000)\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(?:\.\d{1,6})?"
    r"(?:Z|[+-](?:[01]\d|2[0-3]):[0-5]\d)?\z"
)


def as_utc(timestamp: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC already."""
    return (
        timestamp.replace(tzinfo=UTC)
        if timestamp.tzinfo is None
        else timestamp.astimezone(UTC)
    )


def midnight(day: date) -> datetime:
    return datetime.combine(day, time.min, UTC)


def midnight_before(as_of: datetime, days: int) -> datetime:
    """Return midnight UTC, ``days`` days before the UTC date of ``as_of``."""
    return midnight(as_utc(as_of).date() - timedelta(days=days))


def format_file_timestamp(timestamp: datetime) -> str:
    return as_utc(timestamp).strftime("%Y%m%d_%H%M%S")


def to_micros(span: timedelta) -> int:
    return span // timedelta(microseconds=1)


def duration_text(span: timedelta) -> str:
    """Format a duration as an interval string for windows, watermarks and triggers."""
    return f"{span // timedelta(milliseconds=1)} milliseconds"


def floor_time(column: str, interval: timedelta) -> Column:
    """Floor a timestamp to the start of its epoch-aligned window of length ``interval``."""
    return expr(
        f"timestamp_micros(unix_micros({column}) - pmod(unix_micros({column}), {to_micros(interval)}L))"
    )


def shift_time(column: str, span: timedelta) -> Column:
    return expr(f"timestamp_micros(unix_micros({column}) + {to_micros(span)}L)")


def utc_date(column: str) -> Column:
    return expr(
        f"date_from_unix_date(CAST(floor(unix_seconds({column}) / 86400) AS INT))"
    )


def utc_midnight(column: str) -> Column:
    """Convert a date to a timestamp at midnight UTC."""
    return expr(f"timestamp_seconds(unix_date({column}) * 86400L)")


def _utc_string_sql(column: str) -> str:
    return f"CAST(timestampadd(MICROSECOND, unix_micros({column}), TIMESTAMP_NTZ '1970-01-01') AS STRING)"


def iso_text(column: str) -> Column:
    """Format a timestamp as ``yyyy-MM-ddTHH:mm:ss`` in UTC, with six fractional digits unless all are zero."""
    width = f"IF(unix_micros({column}) % 1000000 = 0, 19, 26)"
    return expr(f"rpad(replace({_utc_string_sql(column)}, ' ', 'T'), {width}, '0')")


def format_minute(column: str) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm`` in UTC."""
    return expr(f"left({_utc_string_sql(column)}, 16)")


def parse_iso(column: str) -> Column:
    """Parse a full ISO-8601 timestamp, returning null if invalid. Assumes UTC if there is no offset.

    The format is validated first, because a cast alone would also accept a bare year or date.
    """
    return expr(f"""
        CASE
          WHEN NOT {column} RLIKE r'{_ISO_TIMESTAMP_PATTERN}' THEN NULL
          WHEN substr({column}, -6, 1) IN ('+', '-')
            THEN try_cast(left({column}, length({column}) - 6) || 'Z' AS TIMESTAMP)
                 - try_cast(right({column}, 6) AS INTERVAL HOUR TO MINUTE)
          ELSE try_cast(replace({column}, 'Z') || 'Z' AS TIMESTAMP)
        END
        """)
