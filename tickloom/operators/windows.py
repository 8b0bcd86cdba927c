"""Batch and streaming statistics and price changes per symbol and event-time window."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, window_time

from tickloom.functions.decimals import rounded_percent_change
from tickloom.functions.numbers import finite, is_finite
from tickloom.functions.times import duration_text, floor_time, shift_time
from tickloom.plans.skew import join_lookup
from tickloom.settings import CHANGE_SLIDE, CHANGE_WINDOW, STATS_WINDOW

WINDOW_COLUMNS = ("window_start", "window_end", "symbol")
STAT_COLUMNS = ("avg_price", "max_price", "min_price", "avg_volume", "price_stddev")
WATERMARK_OFFSET = date(4000, 1, 1) - date(2000, 1, 1)


def with_watermark(ticks: DataFrame, delay: timedelta) -> DataFrame:
    """Add a watermark that closes each window once a tick's event time is ``delay`` past its end.

    Spark's watermark starts in 1970 and would silently drop earlier ticks even from the first batch.
    It is therefore set on a ``clock`` column shifted 2000 years ahead, so progress reports show 4024 for 2024.
    """
    shifted_df = ticks.withColumn("clock", shift_time("event_time", WATERMARK_OFFSET))
    return shifted_df.withWatermark("clock", duration_text(delay))


def aggregate_windows(
    ticks: DataFrame,
    size: timedelta,
    *agg_exprs: Column,
    slide: timedelta | None = None,
) -> DataFrame:
    """Compute ``agg_exprs`` per symbol and half-open, epoch-aligned window of ``event_time``.

    Batch tumbling windows group on a plain timestamp, which hashes faster than the window
    struct required for watermarks and sliding windows.
    """
    if ticks.isStreaming or slide:
        window, offset = _time_window(ticks, size, slide or size)
        start = shift_time("window.start", -offset)
        end = shift_time("window.end", -offset)
    else:
        window = floor_time("event_time", size).alias("window")
        start = col("window")
        end = shift_time("window", size)
    agg_df = ticks.groupBy(window, "symbol").agg(*agg_exprs)
    return agg_df.select(
        start.alias("window_start"), end.alias("window_end"), *agg_df.columns[1:]
    )


def window_stats(
    ticks: DataFrame, size: timedelta = STATS_WINDOW, *extra: Column
) -> DataFrame:
    """Compute the tick count, price and volume statistics, and any ``extra`` aggregates per symbol and window.

    Non-finite prices are treated as null. Identical prices have a standard deviation of exactly 0.
    """
    agg_exprs = (
        "count(*) AS tick_count",
        "greatest(min(price), least(max(price), avg(price))) AS avg_price",
        "max(price) AS max_price",
        "min(price) AS min_price",
        "avg(volume) AS avg_volume",
        "IF(count(price) > 1 AND min(price) = max(price), 0D, stddev_samp(price)) AS price_stddev",
    )
    return aggregate_windows(
        ticks.withColumn("price", finite("price")), size, *map(expr, agg_exprs), *extra
    )


def join_windows(
    ticks: DataFrame, windows: DataFrame, size: timedelta = STATS_WINDOW
) -> DataFrame:
    """Join each tick to the row of ``windows`` that it falls in, dropping unmatched ticks."""
    keyed_df = ticks.withColumn("window_start", floor_time("event_time", size))
    return join_lookup(
        keyed_df, windows, ["symbol", "window_start"], size="tick_count", unique=True
    )


def ticks_with_stats(
    ticks: DataFrame, size: timedelta = STATS_WINDOW, stats: DataFrame | None = None
) -> DataFrame:
    """Enrich each tick with its window's statistics, which include the tick itself.

    Pass an existing ``window_stats`` result as ``stats`` to reuse it. Statistics are materialized eagerly either way.
    """
    trades = ticks.select("symbol", "event_time", "price", "volume")
    joined_df = join_windows(
        trades, window_stats(trades, size) if stats is None else stats, size
    )
    return joined_df.select(
        *trades.columns, "window_start", "window_end", *STAT_COLUMNS
    )


def sliding_price_change(
    ticks: DataFrame, size: timedelta = CHANGE_WINDOW, slide: timedelta = CHANGE_SLIDE
) -> DataFrame:
    """Return each sliding window's first and last finite price and their percent change to 2 decimal places.

    Ticks are ordered by ``event_time``, then by ``seq`` if present, never by arrival. They are pre-aggregated
    into one pane per slide, so that panes rather than ticks are replicated across windows. In streaming, a late
    tick is therefore accepted until the first of its windows closes.
    """
    sort_key = "struct(event_time, seq)" if "seq" in ticks.columns else "event_time"
    prices = ticks.filter(is_finite("price")).selectExpr(
        "*", f"{sort_key} AS place", "price AS start_price", "price AS end_price"
    )
    agg_exprs = (
        expr("min_by(start_price, place) AS start_price"),
        expr("max_by(end_price, place) AS end_price"),
    )
    if not size % slide and ticks.isStreaming:
        pane, _ = _time_window(prices, slide, slide)
        # Deriving the timestamp with window_time preserves the stream's watermark.
        pane_time = window_time("window").alias(_time_column(prices))
        panes = prices.groupBy(pane, "symbol").agg(*agg_exprs)
        prices = panes.select(
            "symbol",
            pane_time,
            expr("window.start AS place"),
            "start_price",
            "end_price",
        )
    elif not size % slide:
        prices = aggregate_windows(prices, slide, *agg_exprs).selectExpr(
            "symbol",
            "window_start AS event_time",
            "window_start AS place",
            "start_price",
            "end_price",
        )
    return aggregate_windows(prices, size, *agg_exprs, slide=slide).withColumn(
        "price_change_pct", rounded_percent_change("start_price", "end_price")
    )


def _time_column(ticks: DataFrame) -> str:
    return "clock" if "clock" in ticks.columns else "event_time"


def _time_window(
    ticks: DataFrame, size: timedelta, slide: timedelta
) -> tuple[Column, timedelta]:
    """Return the window expression over the ticks' time column and its offset from ``event_time``."""
    offset = WATERMARK_OFFSET if "clock" in ticks.columns else timedelta(0)
    return (
        F.window(
            _time_column(ticks), *map(duration_text, (size, slide, offset % slide))
        ),
        offset,
    )
