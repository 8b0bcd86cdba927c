"""DuckDB SQL equivalents of the ``tickloom.queries.streams`` queries."""

from tickloom.queries.common_sql import fits_column_limits, upsert, utc_date, utc_floor
from tickloom.queries.feeds_sql import LATEST_TICKS, TIMED_TICKS
from tickloom.queries.tables_sql import (
    ANOMALY_TYPE_LENGTH_CHECK,
    storable_anomalies,
    storable_stats,
)
from tickloom.queries.ticks_sql import (
    daily_bars,
    price_changes,
    window_stats,
    top_anomaly_per_window,
)
from tickloom.queries.users_sql import bound_crossings

LIVE_TICKS = "SELECT * FROM live"


def closed_windows(
    windows: str, ticks: str = TIMED_TICKS, delay_minutes: int = 1
) -> str:
    """Build SQL that filters ``windows`` over ``LIVE_TICKS`` to those closed by the final watermark of ``ticks``."""
    return f"""
        WITH live AS MATERIALIZED ({ticks})
        SELECT * FROM ({windows})
        WHERE window_end <= (SELECT max(event_time) FROM live) - INTERVAL {delay_minutes} MINUTE
    """


LANDED_MESSAGES = """
    SELECT DISTINCT seq, arrived_at, octet_length(payload) AS payload_bytes, sha256(payload) AS payload_sha256
    FROM tick_messages WHERE arrived_at >= TIMESTAMPTZ '2024-03-14 12:00:00+00'
"""

INGESTED_TICKS = upsert(
    "stock_raw_data",
    f"SELECT * EXCLUDE (seq, writes) FROM ({LATEST_TICKS})",
    "symbol, event_time",
)

LIVE_DAILY_BARS = daily_bars(LATEST_TICKS)

FIRST_CROSSINGS = f"""
    SELECT preference_id, side, user_id, symbol, bound, min(seq) AS seq,
        arg_min(event_time, seq) AS event_time, arg_min(price, seq) AS price
    FROM ({bound_crossings(TIMED_TICKS)}) GROUP BY ALL
"""

CLOSED_WINDOW_STATS = closed_windows(window_stats(LIVE_TICKS))

CLOSED_PRICE_CHANGES = closed_windows(
    price_changes(LIVE_TICKS), f"SELECT * FROM ({TIMED_TICKS}) WHERE isfinite(price)", 5
)

CLOSED_TOP_ANOMALY_PER_WINDOW = closed_windows(top_anomaly_per_window(LIVE_TICKS))

_ON_TIME_TICKS = f"""
    SELECT * FROM live
    QUALIFY coalesce(
        {utc_floor("minute", "event_time")} + INTERVAL 2 MINUTE > max(event_time) OVER (
            ORDER BY {utc_date("arrived_at")} RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING
        ),
        true
    )
"""

STATS_WITHOUT_LATE_TICKS = closed_windows(window_stats(_ON_TIME_TICKS))

STREAMED_STATISTICS_TABLE = upsert(
    "stock_analytics",
    closed_windows(storable_stats(LIVE_TICKS)),
    "window_start, symbol",
)

_PRIMARY_KEY = "window_start, window_end, symbol"

# Expected database rows after streaming. Excludes predicted_price, which requires model inference.
DATABASE_ROWS_WITHOUT_PREDICTIONS = f"""
    WITH accepted AS MATERIALIZED ({closed_windows(storable_stats(LIVE_TICKS))}),
    worst AS MATERIALIZED (FROM ({closed_windows(storable_anomalies(LIVE_TICKS))}) SEMI JOIN accepted USING ({_PRIMARY_KEY}))
    SELECT 'stock_analytics' AS table_name, symbol, window_start AS row_time, * EXCLUDE (symbol, window_start)
    FROM ({upsert("stock_analytics", "FROM accepted", _PRIMARY_KEY)}) WHERE {fits_column_limits()}
    UNION ALL BY NAME SELECT 'stock_anomalies' AS table_name, * RENAME (window_start AS row_time)
    FROM ({upsert("stock_anomalies", "FROM worst", _PRIMARY_KEY)}) WHERE {fits_column_limits()} AND {ANOMALY_TYPE_LENGTH_CHECK}
    UNION ALL BY NAME SELECT 'stock_predictions' AS table_name, symbol, event_time AS row_time FROM stock_predictions
    UNION ALL BY NAME SELECT 'stock_predictions' AS table_name, symbol, window_end AS row_time
    FROM accepted WHERE avg_price IS NOT NULL AND avg_volume IS NOT NULL
"""
