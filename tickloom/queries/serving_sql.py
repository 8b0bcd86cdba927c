"""DuckDB SQL equivalents of the ``tickloom.queries.serving`` queries."""

from tickloom.queries.common_sql import (
    HISTORY_DATE,
    LAST_DAY,
    LAST_HOUR,
    LAST_WEEK,
    utc_date,
    utc_floor,
)

SCORE_ORDER = "anomaly_score DESC NULLS LAST, window_start, symbol"

SERIES_INTRADAY = f"""
    SELECT symbol, window_start AS point_time, avg_price AS price, avg_volume AS volume
    FROM stock_analytics WHERE window_start >= {LAST_DAY} ORDER BY symbol, point_time
"""

SERIES_HOURLY = f"""
    SELECT symbol, {utc_floor("hour", "window_start")} AS point_time, avg(avg_price) AS price, avg(avg_volume) AS volume
    FROM stock_analytics WHERE window_start >= {LAST_WEEK} GROUP BY ALL ORDER BY symbol, point_time
"""

SERIES_DAILY = f"""
    SELECT symbol, trade_date AS point_date, close_price AS price, volume
    FROM daily_summary WHERE trade_date >= {HISTORY_DATE} ORDER BY symbol, point_date
"""

MARKET_OVERVIEW = """
    SELECT symbol, close_price AS price, price_change_pct
    FROM daily_summary QUALIFY rank() OVER (ORDER BY trade_date DESC) = 1 ORDER BY symbol
"""

TOP_ANOMALIES = f"""
    SELECT CAST(row_number() OVER (ORDER BY {SCORE_ORDER}) AS INT) AS score_rank,
        symbol, window_start, anomaly_score, anomaly_type
    FROM stock_anomalies WHERE window_start >= {LAST_DAY} QUALIFY score_rank <= 10
"""

TOP_ANOMALIES_PER_SYMBOL = f"""
    SELECT symbol, CAST(row_number() OVER (PARTITION BY symbol ORDER BY {SCORE_ORDER}) AS INT) AS score_rank,
        window_start, anomaly_score, anomaly_type
    FROM stock_anomalies WHERE window_start >= {LAST_DAY} QUALIFY score_rank <= 10
"""

VOLUME_COMPARISON = f"""
    SELECT symbol, count(*) AS bar_count, CAST(sum(volume) AS BIGINT) AS total_volume
    FROM daily_summary WHERE trade_date >= {HISTORY_DATE} GROUP BY symbol
"""


def daily_report(bars: str) -> str:
    return f"""
        SELECT bar.*, count(anomaly.symbol) AS anomaly_count, max(anomaly_score) AS top_score
        FROM {bars} bar LEFT JOIN stock_anomalies anomaly
            ON anomaly.symbol = bar.symbol AND {utc_date("window_start")} = trade_date
        GROUP BY ALL
    """


DAILY_REPORT = daily_report("daily_summary")

ANALYTICS_EXTRACT = f"SELECT * EXCLUDE (window_end) FROM stock_analytics WHERE window_start >= {LAST_DAY} ORDER BY ALL"

ANOMALY_EXTRACT = f"""
    SELECT * EXCLUDE (window_end, price_z_score)
    FROM stock_anomalies WHERE window_start >= {LAST_DAY} ORDER BY {SCORE_ORDER}
"""

SUMMARY_EXTRACT = (
    f"SELECT * FROM daily_summary WHERE trade_date >= {HISTORY_DATE} ORDER BY ALL"
)

DAILY_TRAINING_SLICE = f"SELECT * FROM daily_summary WHERE trade_date >= {HISTORY_DATE} ORDER BY symbol, trade_date"

RECENT_STATS_SLICE = f"""
    SELECT * EXCLUDE (window_end) FROM stock_analytics WHERE window_start >= {LAST_HOUR} ORDER BY symbol, window_start
"""

EXPORTED_STATISTICS = "SELECT * FROM stock_analytics"

DASHBOARD_SUMMARY = f"""
    WITH overview AS ({MARKET_OVERVIEW}), cards AS ({TOP_ANOMALIES_PER_SYMBOL}),
    entries AS (
        SELECT symbol, 'overview' AS panel FROM overview
        UNION ALL SELECT symbol, '1d' FROM ({SERIES_INTRADAY})
        UNION ALL SELECT symbol, '1w' FROM ({SERIES_HOURLY})
        UNION ALL SELECT symbol, '1m' FROM ({SERIES_DAILY})
        UNION ALL SELECT symbol, 'cards' FROM cards
    ),
    best AS (
        SELECT *, CAST(anomaly_score * 100 AS BIGINT) AS score_cents,
            sign(score_cents) * ((abs(score_cents) + 4 + abs(score_cents) // 10 % 2) // 10) AS score_tenths
        FROM cards WHERE score_rank = 1
    )
    SELECT symbol, '$' || price AS price_label,
        CASE WHEN price_change_pct >= 0 THEN '+' ELSE '' END || price_change_pct || '%' AS change_label,
        CASE WHEN price_change_pct >= 0 THEN 'positive' WHEN price_change_pct < 0 THEN 'negative' END AS trend,
        count(*) FILTER (panel = '1d') AS points_1d, count(*) FILTER (panel = '1w') AS points_1w,
        count(*) FILTER (panel = '1m') AS points_1m, count(*) FILTER (panel = 'cards') AS anomaly_cards,
        anomaly_type AS top_type, CAST(score_tenths * 0.1 AS VARCHAR) AS top_score_label,
        strftime(timezone('UTC', window_start), '%Y-%m-%d %H:%M') AS top_time_label
    FROM entries LEFT JOIN overview USING (symbol) LEFT JOIN best USING (symbol) GROUP BY ALL
"""

_EXTRACTS = {
    "analytics": ANALYTICS_EXTRACT,
    "anomalies": ANOMALY_EXTRACT,
    "summary": SUMMARY_EXTRACT,
}

EXPORT_MANIFEST = " UNION ALL ".join(f"""
    SELECT '{name}' AS extract_name, '{name}_20240315_150000.csv' AS file_name,
        (SELECT string_agg(column_name, ',') FROM (DESCRIBE {extract})) AS header, count(*) AS row_count
    FROM ({extract}) HAVING count(*) > 0
    """ for name, extract in _EXTRACTS.items())
