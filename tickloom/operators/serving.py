"""Serving queries for the dashboard, the BI extracts and the daily report."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc_nulls_last, expr

from tickloom.functions.labels import (
    format_percent_change,
    format_price,
    format_score,
    format_trend,
)
from tickloom.functions.times import floor_time, format_minute, utc_date, utc_midnight
from tickloom.operators.bars import BAR_KEY, BAR_MEASURES
from tickloom.operators.slices import recent_bars, recent_windows
from tickloom.operators.windows import STAT_COLUMNS
from tickloom.plans.ordered import top_rows
from tickloom.settings import HISTORY_DAYS, LAST_DAY, LAST_WEEK, TOP_N

CARD_COLUMNS = ("window_start", "anomaly_score", "anomaly_type")


def series_intraday(
    analytics: DataFrame, as_of: datetime, symbol: str | None = None
) -> DataFrame:
    """Return the one-day chart series, with one point per stored minute."""
    return (
        recent_windows(analytics, as_of, LAST_DAY, symbol)
        .selectExpr(
            "symbol",
            "window_start AS point_time",
            "avg_price AS price",
            "avg_volume AS volume",
        )
        .orderBy("symbol", "point_time")
    )


def series_hourly(
    analytics: DataFrame, as_of: datetime, symbol: str | None = None
) -> DataFrame:
    """Return the one-week chart series of hourly averages, weighting each minute equally."""
    return (
        recent_windows(analytics, as_of, LAST_WEEK, symbol)
        .groupBy(
            "symbol", floor_time("window_start", timedelta(hours=1)).alias("point_time")
        )
        .agg(
            expr("try_divide(double(sum(avg_price)), count(avg_price)) AS price"),
            expr("avg(avg_volume) AS volume"),
        )
        .orderBy("symbol", "point_time")
    )


def series_daily(
    bars: DataFrame, as_of: datetime, symbol: str | None = None
) -> DataFrame:
    """Return the one-month chart series, with one point per daily close."""
    return (
        recent_bars(bars, as_of, symbol=symbol)
        .selectExpr(
            "symbol", "trade_date AS point_date", "close_price AS price", "volume"
        )
        .orderBy("symbol", "point_date")
    )


def chart_series(
    analytics: DataFrame,
    bars: DataFrame,
    timeframe: str,
    as_of: datetime,
    symbol: str | None = None,
) -> DataFrame:
    """Return a chart series in a common schema. Timeframes other than "1d" and "1w" fall back to one month."""
    if timeframe == "1d":
        points = series_intraday(analytics, as_of, symbol)
    elif timeframe == "1w":
        points = series_hourly(analytics, as_of, symbol)
    else:
        points = series_daily(bars, as_of, symbol).withColumn(
            "point_time", utc_midnight("point_date")
        )
    return points.selectExpr(
        "symbol", "point_time", "double(price) AS price", "double(volume) AS volume"
    )


def latest_quotes(bars: DataFrame) -> DataFrame:
    """Return the close and percent change on the table's latest date. Symbols with no bar that day are omitted."""
    latest_date = bars.select(F.max("trade_date")).scalar()
    return bars.filter(col("trade_date") == latest_date).selectExpr(
        "symbol", "close_price AS price", "price_change_pct"
    )


def market_overview(bars: DataFrame) -> DataFrame:
    return latest_quotes(bars).orderBy("symbol")


def overview_cards(overview: DataFrame) -> DataFrame:
    return overview.withColumns(
        {
            "price_label": format_price("price"),
            "change_label": format_percent_change("price_change_pct"),
            "trend": format_trend("price_change_pct"),
        }
    )


def rank_anomalies(
    anomalies: DataFrame, count: int, per: tuple[str, ...] = ()
) -> DataFrame:
    """Return the top ``count`` anomalies by score, nulls last, breaking ties by earliest window and then symbol."""
    return top_rows(
        anomalies,
        [desc_nulls_last("anomaly_score"), "window_start", "symbol"],
        count,
        per,
    )


def top_anomalies(
    anomalies: DataFrame, as_of: datetime, count: int = TOP_N
) -> DataFrame:
    """Return the last day's highest-scoring anomalies across all symbols."""
    ranked = rank_anomalies(recent_windows(anomalies, as_of, LAST_DAY), count)
    return ranked.select("score_rank", "symbol", *CARD_COLUMNS)


def top_anomalies_per_symbol(
    anomalies: DataFrame, as_of: datetime, symbol: str | None = None, count: int = TOP_N
) -> DataFrame:
    """Return the last day's highest-scoring anomalies for each symbol."""
    ranked = rank_anomalies(
        recent_windows(anomalies, as_of, LAST_DAY, symbol), count, per=("symbol",)
    )
    return ranked.select("symbol", "score_rank", *CARD_COLUMNS)


def anomaly_cards(ranked: DataFrame) -> DataFrame:
    return ranked.withColumns(
        {
            "score_label": format_score("anomaly_score"),
            "time_label": format_minute("window_start"),
        }
    )


def volume_comparison(
    bars: DataFrame, as_of: datetime, days: int = HISTORY_DAYS
) -> DataFrame:
    """Return the total traded volume per symbol over the lookback period."""
    return (
        recent_bars(bars, as_of, days)
        .groupBy("symbol")
        .agg(expr("count(*) AS bar_count"), expr("try_sum(volume) AS total_volume"))
    )


def extract_analytics(analytics: DataFrame, as_of: datetime) -> DataFrame:
    recent = recent_windows(analytics, as_of, LAST_DAY)
    return recent.select("window_start", "symbol", *STAT_COLUMNS).orderBy(
        "window_start", "symbol"
    )


def extract_anomalies(anomalies: DataFrame, as_of: datetime) -> DataFrame:
    return (
        recent_windows(anomalies, as_of, LAST_DAY)
        .select("window_start", "symbol", "anomaly_score", "anomaly_type")
        .orderBy(desc_nulls_last("anomaly_score"), "window_start", "symbol")
    )


def extract_summary(bars: DataFrame, as_of: datetime) -> DataFrame:
    return recent_bars(bars, as_of).select(*BAR_KEY, *BAR_MEASURES).orderBy(*BAR_KEY)


def daily_report(bars: DataFrame, anomalies: DataFrame) -> DataFrame:
    """Enrich each bar with the anomaly count and highest anomaly score for its symbol and date."""
    daily_stats = anomalies.groupBy(
        utc_date("window_start").alias("trade_date"), "symbol"
    ).agg(expr("count(*) AS anomaly_count"), expr("max(anomaly_score) AS top_score"))
    return bars.join(daily_stats, list(BAR_KEY), "left").fillna({"anomaly_count": 0})
