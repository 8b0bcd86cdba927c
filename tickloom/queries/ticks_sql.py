"""DuckDB SQL equivalents of the ``tickloom.queries.ticks`` queries."""

from tickloom.queries.common_sql import (
    change_in_hundredths,
    to_millionths,
    utc_date,
    utc_floor,
)
from tickloom.queries.feeds_sql import NORMALIZED_BARS

STORED_TICKS = "SELECT *, 0 AS seq FROM stock_raw_data"


def windowed_ticks(ticks: str, unit: str = "minute") -> str:
    """Build SQL that assigns each tick to a tumbling window and replaces non-finite prices with null."""
    return f"""
        SELECT symbol, event_time, seq, volume, CASE WHEN isfinite(price) THEN price END AS price,
            {utc_floor(unit, "event_time")} AS window_start, window_start + INTERVAL 1 {unit} AS window_end
        FROM ({ticks})
    """


def window_stats(ticks: str) -> str:
    return f"""
        SELECT window_start, window_end, symbol, count(*) AS tick_count, avg(price) AS avg_price,
            max(price) AS max_price, min(price) AS min_price, avg(volume) AS avg_volume,
            CASE WHEN count(price) > 1 AND min(price) = max(price) THEN 0 ELSE stddev_samp(price) END AS price_stddev
        FROM ({windowed_ticks(ticks)}) GROUP BY window_start, window_end, symbol
    """


def price_changes(ticks: str) -> str:
    return f"""
        SELECT *, CAST({change_in_hundredths("start_price", "end_price")} AS DOUBLE) / 100 AS price_change_pct
        FROM (
            SELECT opens AS window_start, opens + INTERVAL 5 MINUTE AS window_end, symbol,
                first(price ORDER BY event_time, seq) AS start_price, last(price ORDER BY event_time, seq) AS end_price
            FROM (SELECT *, window_start - to_minutes(unnest([0, 1, 2, 3, 4])) AS opens FROM ({windowed_ticks(ticks)}))
            WHERE price IS NOT NULL GROUP BY opens, symbol
        )
    """


def scored_ticks(ticks: str, unit: str = "minute") -> str:
    """Build SQL for tick z-scores. The ``beyond_two`` flag (|z| > 2) uses integer arithmetic unless it overflows."""
    return f"""
        SELECT *, distance / sqrt(CAST(spread AS DOUBLE) * n / (n - 1)) AS price_z_score,
            coalesce(try(distance * distance * (n - 1) > 4 * n * spread), abs(price_z_score) > 2) AS beyond_two,
            10 * abs(price_z_score) AS anomaly_score,
            CASE WHEN distance > 0 THEN 'Price spike' ELSE 'Price drop' END AS anomaly_type
        FROM (
            SELECT *, count(*) OVER peers AS n, n * units - sum(units) OVER peers AS distance,
                n * sum(units * units) OVER peers - sum(units) OVER peers * sum(units) OVER peers AS spread
            FROM (
                SELECT *, fine // CASE WHEN bool_and(fine % 100 = 0) OVER (PARTITION BY symbol, window_start)
                    THEN 100 ELSE 1 END AS units
                FROM (SELECT *, {to_millionths("price")} AS fine FROM ({windowed_ticks(ticks, unit)}) WHERE price IS NOT NULL)
            )
            WINDOW peers AS (PARTITION BY symbol, window_start)
        ) WHERE spread > 0
    """


def anomalous_ticks(ticks: str, unit: str = "minute") -> str:
    return f"SELECT * FROM ({scored_ticks(ticks, unit)}) WHERE beyond_two"


def top_anomaly_per_window(ticks: str) -> str:
    return f"""
        SELECT window_start, window_end, symbol, event_time, price, price_z_score, anomaly_score, anomaly_type
        FROM ({anomalous_ticks(ticks)})
        QUALIFY row_number() OVER (PARTITION BY symbol, window_start ORDER BY abs(distance) DESC, event_time, seq) = 1
    """


def daily_bars(ticks: str) -> str:
    return f"""
        SELECT {utc_date("event_time")} AS trade_date, symbol, count(*) AS tick_count,
            arg_min(price, event_time) AS open_price, arg_max(price, event_time) AS close_price,
            max(price) AS high_price, min(price) AS low_price, CAST(sum(volume) AS BIGINT) AS volume,
            (close_price - open_price) / nullif(open_price, 0) * 100 AS price_change_pct
        FROM ({windowed_ticks(ticks)}) GROUP BY trade_date, symbol
    """


WINDOW_STATS = window_stats(STORED_TICKS)

SLIDING_PRICE_CHANGE = price_changes(STORED_TICKS)

TICKS_WITH_STATS = f"""
    SELECT tick.symbol, event_time, price, volume, stats.* EXCLUDE (symbol, tick_count)
    FROM stock_raw_data tick JOIN ({WINDOW_STATS}) stats
        ON stats.symbol = tick.symbol AND window_start = {utc_floor("minute", "event_time")}
"""

ZSCORE_ANOMALIES = f"""
    SELECT symbol, event_time, window_start, window_end, price, price_z_score, anomaly_score, anomaly_type
    FROM ({anomalous_ticks(STORED_TICKS)})
"""

MOST_ABNORMAL_TICKS = f"""
    SELECT CAST(row_number() OVER (ORDER BY round(anomaly_score, 10) DESC, event_time, symbol) AS INT) AS score_rank,
        symbol, event_time, price, price_z_score, anomaly_score, anomaly_type
    FROM ({anomalous_ticks(STORED_TICKS, "day")}) QUALIFY score_rank <= 10
"""

DAILY_OHLCV = f"SELECT * EXCLUDE (tick_count) FROM ({daily_bars(STORED_TICKS)})"

DAY_OPEN_CLOSE = f"""
    SELECT tick.symbol, event_time, price, trade_date, open_price, close_price, price_change_pct
    FROM stock_raw_data tick JOIN ({DAILY_OHLCV}) bar
        ON bar.symbol = tick.symbol AND trade_date = {utc_date("event_time")}
"""

PERIOD_BARS = " UNION ALL ".join(f"""
    SELECT *, CAST(close_price - open_price AS DOUBLE) / nullif(CAST(open_price AS DOUBLE), 0) * 100 AS price_change_pct
    FROM (
        SELECT '{unit}ly' AS bar_interval, symbol, CAST(date_trunc('{unit}', bar.trade_date) AS DATE) AS period_start,
            max(trade_date) AS trade_date, count(*) AS bar_count,
            arg_min(open_price, trade_date) AS open_price, arg_max(close_price, trade_date) AS close_price,
            max(high_price) AS high_price, min(low_price) AS low_price, CAST(sum(volume) AS BIGINT) AS volume
        FROM daily_summary bar GROUP BY symbol, period_start
    )
    """ for unit in ("week", "month"))

BAR_RECONCILIATION = f"""
    WITH tick AS ({DAILY_OHLCV}),
    vendor AS (
        SELECT * FROM ({NORMALIZED_BARS}) WHERE bar_interval = 'daily'
        QUALIFY row_number() OVER (PARTITION BY symbol, trade_date ORDER BY fetched_at DESC, download_id DESC) = 1
    )
    SELECT trade_date, symbol,
        CASE WHEN vendor.symbol IS NULL THEN 'ticks' WHEN tick.symbol IS NULL THEN 'vendor' ELSE 'both' END AS found_in,
        tick.close_price AS tick_close, vendor.close_price AS vendor_close,
        (tick_close - vendor_close) / nullif(vendor_close, 0) * 100 AS close_gap_pct,
        tick.volume AS tick_volume, vendor.volume AS vendor_volume, tick_volume - vendor_volume AS volume_gap
    FROM tick FULL JOIN vendor USING (trade_date, symbol)
    WHERE trade_date IN (SELECT trade_date FROM tick INTERSECT SELECT trade_date FROM vendor)
"""
