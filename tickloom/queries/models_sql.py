"""DuckDB SQL equivalents of the ``tickloom.queries.models`` queries that do not use a forest model."""

from tickloom.queries.common_sql import (
    HISTORY_DATE,
    HISTORY_START,
    LAST_HOUR,
    snap_to_zero,
    utc_date,
    utc_midnight,
)


def _percent(numerator: str, denominator: str) -> str:
    return f"coalesce(CAST(({numerator}) * 1000000 AS BIGINT) / nullif(CAST({denominator} * 10000 AS BIGINT), 0), 0)"


def _intraday_features(condition: str) -> str:
    return f"""
        SELECT window_start, symbol, {_percent("max_price - min_price", "avg_price")} AS price_range_pct,
            coalesce(avg_volume / nullif(lag(avg_volume) OVER (PARTITION BY symbol ORDER BY window_start), 0) - 1, 0)
                AS volume_change,
            {_percent("price_stddev", "avg_price")} AS price_stddev_norm
        FROM stock_analytics WHERE {condition}
    """


def _standardize(feature: str) -> str:
    training_window = (
        "FILTER (row_set <> 'recent') OVER (PARTITION BY row_set = 'daily', symbol)"
    )
    is_constant = f"min({feature}) {training_window} = max({feature}) {training_window}"
    scale = f"CASE WHEN {is_constant} THEN 1 ELSE stddev_pop({feature}) {training_window} END"
    return snap_to_zero(f"({feature} - avg({feature}) {training_window}) / {scale}")


DAILY_FEATURES = f"""
    SELECT trade_date, symbol, coalesce(CAST(price_change_pct AS DOUBLE), 0) AS price_change_pct,
        coalesce(CAST(high_price - low_price AS DOUBLE), 0) AS price_range,
        {_percent("high_price - low_price", "open_price")} AS price_range_pct,
        coalesce(volume / nullif(lag(volume) OVER (PARTITION BY symbol ORDER BY trade_date), 0) - 1, 0) AS volume_change
    FROM daily_summary WHERE trade_date >= {HISTORY_DATE}
"""

INTRADAY_FEATURES = _intraday_features(f"window_start >= {LAST_HOUR}")

FEATURE_ROWS = f"""
    SELECT 'daily' AS row_set, {utc_midnight("trade_date")} AS row_time, symbol,
        price_change_pct AS feature_1, price_range_pct AS feature_2, volume_change AS feature_3
    FROM ({DAILY_FEATURES})
    UNION ALL SELECT 'recent', * FROM ({INTRADAY_FEATURES})
    UNION ALL SELECT 'history', *
    FROM ({_intraday_features(f"window_start >= {HISTORY_START} AND window_start < {LAST_HOUR}")})
"""

STANDARDIZED_FEATURES = f"""
    SELECT row_set, symbol, row_time,
        {_standardize("feature_1")} AS scaled_1, {_standardize("feature_2")} AS scaled_2, {_standardize("feature_3")} AS scaled_3
    FROM ({FEATURE_ROWS}) QUALIFY scaled_1 IS NOT NULL
"""

_YESTERDAYS_HISTORY = f"""
    window_start >= {HISTORY_START} - INTERVAL 24 HOUR AND window_start < {LAST_HOUR} - INTERVAL 24 HOUR
"""

LAST_HOUR_BY_YESTERDAYS_SCALERS = f"""
    WITH recent AS ({INTRADAY_FEATURES})
    SELECT window_start, symbol, training_rows, scaled_1, scaled_2, scaled_3 FROM recent LEFT JOIN (
        SELECT window_start, symbol, count(*) FILTER (row_set = 'history') OVER (PARTITION BY symbol) AS training_rows,
            {_standardize("price_range_pct")} AS scaled_1, {_standardize("volume_change")} AS scaled_2,
            {_standardize("price_stddev_norm")} AS scaled_3
        FROM (
            SELECT 'recent' AS row_set, * FROM recent
            UNION ALL SELECT 'history', * FROM ({_intraday_features(_YESTERDAYS_HISTORY)})
        ) QUALIFY training_rows >= 2
    ) USING (window_start, symbol)
"""

TRAINING_HISTORY = (
    f"SELECT * FROM stock_analytics WHERE window_start >= {HISTORY_START}"
)

PRICE_FEATURE_VECTORS = f"""
    SELECT window_start, symbol,
        [CAST(avg_price AS DOUBLE), CAST(avg_volume AS DOUBLE), coalesce(CAST(price_stddev AS DOUBLE), 0)] AS features
    FROM ({TRAINING_HISTORY}) WHERE avg_price IS NOT NULL AND avg_volume IS NOT NULL
"""

STORED_PREDICTION_ERROR = f"""
    SELECT trade_date, symbol, count(*) AS predictions, count(miss) AS paired,
        avg(miss) AS bias, avg(abs(miss)) AS mae, sqrt(avg(miss * miss)) AS rmse
    FROM (
        SELECT {utc_date("event_time")} AS trade_date, guess.symbol, predicted_price - CAST(avg_price AS DOUBLE) AS miss
        FROM (SELECT DISTINCT * FROM stock_predictions) guess
        LEFT JOIN stock_analytics actual
            ON actual.symbol = guess.symbol AND window_start = event_time - INTERVAL 1 MINUTE
        WHERE guess.symbol IS NOT NULL AND event_time IS NOT NULL AND isfinite(predicted_price)
    ) GROUP BY ALL
"""
