"""Open, high, low, close and volume (OHLCV) bars."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit

from tickloom.functions.decimals import rounded_percent_change
from tickloom.functions.numbers import finite, percent_change, percent_of
from tickloom.functions.times import utc_date
from tickloom.operators.windows import aggregate_windows
from tickloom.plans.reuse import materialize
from tickloom.plans.skew import join_lookup

BAR_KEY = ("trade_date", "symbol")
BAR_MEASURES = (
    "open_price",
    "close_price",
    "high_price",
    "low_price",
    "volume",
    "price_change_pct",
)

# The date truncation unit for each roll-up. Weeks start on Monday.
_PERIOD_UNITS = {"weekly": "week", "monthly": "month"}


def daily_bars(ticks: DataFrame) -> DataFrame:
    """Aggregate ticks into one unrounded bar per symbol and UTC date, including its ``tick_count``.

    Non-finite prices are treated as missing, but their volume still counts. The price change is
    measured within the day, from open to close.
    """
    return _aggregate_by_day(_ticks_to_bars(ticks), "event_time")


def intraday_bars(ticks: DataFrame, size: timedelta) -> DataFrame:
    """Aggregate ticks as ``daily_bars`` does, but over windows of ``size``."""
    return _with_change(
        aggregate_windows(
            _ticks_to_bars(ticks), size, *_rollup_aggregates("event_time")
        )
    )


def daily_from_intraday(bars: DataFrame) -> DataFrame:
    return _aggregate_by_day(bars, "window_start")


def with_rounded_change(bars: DataFrame) -> DataFrame:
    """Compute the percent change from unrounded prices and round it to 2 places, as the summary tables store it."""
    return bars.withColumn(
        "price_change_pct", rounded_percent_change("open_price", "close_price")
    )


def with_day_open_close(ticks: DataFrame) -> DataFrame:
    """Enrich each tick with its symbol's daily open, close and percent change.

    A window function would sort a hot symbol's day in one task, so the bars are joined back instead.
    """
    day_columns = ("open_price", "close_price", "price_change_pct")
    bars = daily_bars(ticks).select(*BAR_KEY, "tick_count", *day_columns)
    dated_ticks = ticks.select(
        "symbol", "event_time", "price", utc_date("event_time").alias("trade_date")
    )
    return join_lookup(dated_ticks, bars, BAR_KEY, size="tick_count").select(
        *dated_ticks.columns, *day_columns
    )


def period_bars(bars: DataFrame) -> DataFrame:
    """Roll up stored daily bars to weekly and monthly bars in one pass, each dated by its last daily bar."""
    periods = ", ".join(
        f"'{interval}', trunc(trade_date, '{unit}')"
        for interval, unit in _PERIOD_UNITS.items()
    )
    stack_sql = (
        f"stack({len(_PERIOD_UNITS)}, {periods}) AS (bar_interval, period_start)"
    )
    return (
        bars.selectExpr("*", "1L AS bar_count", stack_sql)
        .groupBy("bar_interval", "symbol", "period_start")
        .agg(
            expr("max(trade_date) AS trade_date"),
            *_rollup_aggregates("trade_date", count="bar_count"),
        )
        .withColumn(
            "price_change_pct", percent_of("close_price - open_price", "open_price")
        )
    )


def reconcile_bars(tick_bars: DataFrame, vendor_bars: DataFrame) -> DataFrame:
    """Compare close and volume between tick and vendor bars, on dates where both sources have at least one bar."""
    from_ticks, from_vendor = (
        bars.selectExpr(
            *BAR_KEY,
            f"true AS in_{side}",
            f"close_price AS {side}_close",
            f"volume AS {side}_volume",
        )
        for side, bars in (("tick", tick_bars), ("vendor", vendor_bars))
    )
    joined = materialize(from_ticks.join(from_vendor, list(BAR_KEY), "full"))
    shared_dates = (
        joined.groupBy("trade_date")
        .agg(expr("any(in_tick) AND any(in_vendor) AS shared"))
        .filter("shared")
    )
    return join_lookup(joined, shared_dates, ["trade_date"], "left_semi").select(
        *BAR_KEY,
        expr(
            "CASE WHEN in_tick AND in_vendor THEN 'both' WHEN in_tick THEN 'ticks' ELSE 'vendor' END AS found_in"
        ),
        "tick_close",
        "vendor_close",
        percent_change("vendor_close", "tick_close").alias("close_gap_pct"),
        "tick_volume",
        "vendor_volume",
        expr("try_subtract(tick_volume, vendor_volume) AS volume_gap"),
    )


def _ticks_to_bars(ticks: DataFrame) -> DataFrame:
    """Convert each tick to a single-tick bar, so that all bar intervals can use the same roll-up."""
    prices = dict.fromkeys(
        ("open_price", "close_price", "high_price", "low_price"), finite("price")
    )
    return ticks.withColumns({"tick_count": lit(1), **prices})


def _rollup_aggregates(time_column: str, count: str = "tick_count") -> list[Column]:
    """Build the aggregates that roll up bars, ordered by ``time_column``, to a longer interval. Nulls are ignored."""
    measures = (
        f"sum({count}) AS {count}",
        f"min_by(open_price, IF(open_price IS NULL, NULL, {time_column})) AS open_price",
        f"max_by(close_price, IF(close_price IS NULL, NULL, {time_column})) AS close_price",
        "max(high_price) AS high_price",
        "min(low_price) AS low_price",
        "try_sum(volume) AS volume",
    )
    return [expr(measure) for measure in measures]


def _aggregate_by_day(bars: DataFrame, time_column: str) -> DataFrame:
    return _with_change(
        bars.groupBy(utc_date(time_column).alias("trade_date"), "symbol").agg(
            *_rollup_aggregates(time_column)
        )
    )


def _with_change(bars: DataFrame) -> DataFrame:
    return bars.withColumn(
        "price_change_pct", percent_change("open_price", "close_price")
    )
