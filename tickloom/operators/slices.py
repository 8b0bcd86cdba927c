"""Lookback filters for the stored tables.

A lookback has an inclusive lower bound and no upper bound. ``as_of`` replaces the current time, so
runs are reproducible. The filters compare a plain column with a literal to allow predicate pushdown.
"""

from collections.abc import Collection
from datetime import date, datetime, timedelta
from heapq import nlargest
from itertools import batched, chain, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from tickloom.functions.times import as_utc, to_micros, midnight_before
from tickloom.schemas import TableSpec
from tickloom.settings import HISTORY_DAYS

_MAX_RANGES = 16
# Pushed-down bounds are converted via a calendar that skips days in 1582 and has irregular zone offsets before 1900.
_YEAR_1900 = to_micros(date(1900, 1, 1) - date(1970, 1, 1))


def time_bound(spec: TableSpec, timestamp: datetime) -> date | datetime:
    """Convert a timestamp to the type of the table's time column."""
    return as_utc(timestamp).date() if spec.is_dated else as_utc(timestamp)


def in_windows(column: str, starts: Collection[int], size: timedelta) -> Column:
    """Build a predicate covering at least the windows of ``size`` that begin at ``starts`` (epoch microseconds).

    It uses a small number of time ranges, so that a scan can skip files and pages based on their statistics.
    """
    sorted_starts = sorted(start for start in starts if start >= _YEAR_1900)
    duration = to_micros(size)
    gaps = [
        (start + duration, next_start)
        for start, next_start in pairwise(sorted_starts)
        if next_start > start + duration
    ]
    largest_gaps = sorted(
        nlargest(_MAX_RANGES - 1, gaps, key=lambda gap: gap[1] - gap[0])
    )
    bounds = (
        [sorted_starts[0], *chain(*largest_gaps), sorted_starts[-1] + duration]
        if sorted_starts
        else []
    )
    ranges = [
        f"{column} >= timestamp_micros({a}) AND {column} < timestamp_micros({b})"
        for a, b in batched(bounds, 2)
    ]
    if len(sorted_starts) < len(starts):
        ranges.append(f"{column} < timestamp_micros({_YEAR_1900 + duration})")
    return expr(" OR ".join(ranges) or "false")


def filter_time_range(
    df: DataFrame,
    spec: TableSpec,
    since: datetime | None,
    until: datetime | None = None,
) -> DataFrame:
    """Filter on the table's time column, from ``since`` (inclusive) to ``until`` (exclusive)."""
    if since:
        df = df.filter(col(spec.time_column) >= time_bound(spec, since))
    if until:
        df = df.filter(col(spec.time_column) < time_bound(spec, until))
    return df


def filter_symbol(df: DataFrame, symbol: str | None) -> DataFrame:
    """Return the rows that exactly match ``symbol``, or all rows if it is None."""
    return df if symbol is None else df.filter(col("symbol") == symbol)


def recent_windows(
    windows: DataFrame, as_of: datetime, lookback: timedelta, symbol: str | None = None
) -> DataFrame:
    """Return the windows that start at most ``lookback`` before ``as_of``."""
    return filter_symbol(windows, symbol).filter(
        col("window_start") >= as_utc(as_of) - lookback
    )


def history_windows(
    windows: DataFrame, as_of: datetime, days: int = HISTORY_DAYS
) -> DataFrame:
    """Return the windows that start at or after midnight ``days`` before the date of ``as_of``."""
    return windows.filter(col("window_start") >= midnight_before(as_of, days))


def recent_bars(
    bars: DataFrame,
    as_of: datetime,
    days: int = HISTORY_DAYS,
    symbol: str | None = None,
) -> DataFrame:
    """Return the bars dated at most ``days`` before the date of ``as_of``."""
    return filter_symbol(bars, symbol).filter(
        col("trade_date") >= midnight_before(as_of, days).date()
    )
