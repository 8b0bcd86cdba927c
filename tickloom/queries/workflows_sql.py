"""DuckDB SQL equivalents of the ``tickloom.queries.workflows`` queries."""

from tickloom.queries.common_sql import HISTORY_DATE, HISTORY_START, YESTERDAY, upsert
from tickloom.queries.feeds_sql import CHECKED_QUOTES, TIMED_TICKS
from tickloom.queries.serving_sql import daily_report
from tickloom.queries.streams_sql import LIVE_TICKS, closed_windows
from tickloom.queries.tables_sql import (
    BACKFILLED_DAILY_SUMMARY,
    RETENTION_CUTOFFS,
    MERGED_DAILY_SUMMARY,
    TIME_COLUMNS,
    YESTERDAYS_BARS,
    downloaded_bars,
    storable_stats,
)
from tickloom.queries.ticks_sql import WINDOW_STATS, top_anomaly_per_window

_BACKLOG = f"""
    SELECT (0, seq) AS seq, symbol, event_time, price, volume FROM ({TIMED_TICKS})
    UNION ALL SELECT (1, fetch_id), symbol, event_time, price, volume FROM ({CHECKED_QUOTES}) WHERE failure IS NULL
"""
_HAS_FEATURES = "avg_price IS NOT NULL AND avg_volume IS NOT NULL"
_BEFORE_PURGE = {
    "stock_raw_data": "SELECT * FROM stock_raw_data",
    "stock_analytics": upsert(
        "stock_analytics", "SELECT * FROM accepted", "window_start, symbol"
    ),
    "stock_anomalies": f"""
        SELECT symbol, window_start FROM stock_anomalies
        UNION SELECT symbol, window_start
        FROM ({top_anomaly_per_window("SELECT * FROM backlog")}) SEMI JOIN accepted USING (symbol, window_start)
    """,
    "stock_predictions": f"""
        SELECT symbol, event_time FROM stock_predictions
        UNION ALL SELECT symbol, window_end FROM accepted WHERE {_HAS_FEATURES}
            AND EXISTS (SELECT 1 FROM ({WINDOW_STATS}) WHERE {_HAS_FEATURES} AND window_start >= {HISTORY_START})
    """,
    "daily_summary": upsert(
        f"({BACKFILLED_DAILY_SUMMARY})", YESTERDAYS_BARS, "trade_date, symbol"
    ),
    "weekly_summary": downloaded_bars("weekly"),
}


def _profile(table: str) -> str:
    time_expr = TIME_COLUMNS.get(table, TIME_COLUMNS["daily_summary"])
    return f"""
        SELECT '{table}' AS table_name, count(*) AS row_count, count(DISTINCT symbol) AS symbol_count,
            min({time_expr}) AS first_time, max({time_expr}) AS last_time
        FROM ({_BEFORE_PURGE[table]}) WHERE coalesce({time_expr} >= {RETENTION_CUTOFFS.get(table, "NULL")}, true)
    """


TABLES_AFTER_MARKET_RUN = f"""
    WITH backlog AS MATERIALIZED ({_BACKLOG}),
    accepted AS MATERIALIZED ({closed_windows(storable_stats(LIVE_TICKS), "SELECT * FROM backlog")})
    {" UNION ALL ".join(map(_profile, _BEFORE_PURGE))}
"""

NIGHTLY_REPORT = f"""
    WITH merged AS MATERIALIZED ({MERGED_DAILY_SUMMARY}),
    trained AS (
        SELECT symbol, count(*) AS training_rows FROM merged WHERE trade_date >= {HISTORY_DATE}
        GROUP BY symbol HAVING count(*) >= 2
    )
    SELECT * FROM ({daily_report("merged")}) LEFT JOIN trained USING (symbol) WHERE trade_date = {YESTERDAY}
"""
