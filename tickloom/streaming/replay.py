"""Utilities for replaying archived messages in their original arrival order."""

from collections.abc import Iterator
from datetime import date, timedelta

from pyspark.sql import DataFrame

from tickloom.functions.times import midnight, utc_date
from tickloom.operators.slices import filter_time_range
from tickloom.schemas import MESSAGES


def split_by_arrival_date(messages: DataFrame) -> Iterator[tuple[date, DataFrame]]:
    """Yield ``(date, messages)`` for each UTC arrival date, in chronological order."""
    for (day,) in sorted(messages.select(utc_date("arrived_at")).distinct().collect()):
        yield day, filter_time_range(
            messages, MESSAGES, midnight(day), midnight(day + timedelta(days=1))
        )
