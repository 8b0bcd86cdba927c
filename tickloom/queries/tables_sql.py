"""DuckDB SQL equivalents of the ``tickloom.queries.tables`` queries."""

from tickloom.queries.common_sql import (
    HISTORY_DATE,
    LAST_30_DAYS,
    LAST_WEEK,
    YESTERDAY,
    to_cents,
    change_in_hundredths,
    fits_column_limits,
    to_millionths,
    rounded_ratio,
    to_stored_decimal,
    upsert,
    utc_midnight,
)
from tickloom.queries.feeds_sql import LATEST_TICKS, NORMALIZED_BARS
from tickloom.queries.ticks_sql import (
    DAILY_OHLCV,
    STORED_TICKS,
    windowed_ticks,
    top_anomaly_per_window,
)

TIME_COLUMNS = {
    "stock_raw_data": "event_time",
    "stock_analytics": "window_start",
    "stock_anomalies": "window_start",
    "stock_predictions": "event_time",
    "daily_summary": utc_midnight("trade_date"),
}
RETENTION_CUTOFFS = {
    "stock_raw_data": LAST_WEEK,
    "stock_analytics": LAST_30_DAYS,
    "stock_anomalies": LAST_30_DAYS,
    "stock_predictions": LAST_WEEK,
}


def storable_stats(ticks: str) -> str:
    """Build SQL for rounded per-minute statistics, excluding rows that exceed the table's column limits."""
    return f"""
        SELECT window_start, window_end, symbol, {to_stored_decimal("mean")} AS avg_price, {to_stored_decimal("high")} AS max_price,
            {to_stored_decimal("low")} AS min_price, CAST(mean_volume AS BIGINT) AS avg_volume,
            {to_stored_decimal("deviation", 4)} AS price_stddev
        FROM (
            SELECT window_start, window_end, symbol, CAST(count(units) AS HUGEINT) AS n,
                {rounded_ratio("sum(units)", "n * 10000")} AS mean,
                {rounded_ratio("max(units)", "10000")} AS high, {rounded_ratio("min(units)", "10000")} AS low,
                {rounded_ratio("sum(volume)", "count(volume)")} AS mean_volume,
                CASE WHEN n > 1 AND {fits_column_limits("high", "low")}
                    THEN n * sum(units * units) - sum(units) * sum(units) END AS spread,
                CAST(floor(sqrt(spread / (n * (n - 1))) / 100) AS HUGEINT) AS below,
                below + CAST(spread >= (100 * below + 50) * (100 * below + 50) * n * (n - 1) AS INT) AS deviation
            FROM (SELECT *, {to_millionths("price")} AS units FROM ({windowed_ticks(ticks)}))
            GROUP BY window_start, window_end, symbol
        ) WHERE {fits_column_limits("mean", "high", "low", "deviation")}
    """


def storable_anomalies(ticks: str) -> str:
    return f"""
        SELECT window_start, window_end, symbol,
            CAST(round(CAST(price_z_score AS DECIMAL(24, 12)), 4) AS DECIMAL(10, 4)) AS price_z_score,
            CAST(round(CAST(anomaly_score AS DECIMAL(24, 11)), 2) AS DECIMAL(10, 2)) AS anomaly_score, anomaly_type
        FROM ({top_anomaly_per_window(ticks)}) WHERE {fits_column_limits()}
    """


def storable_bars(bars: str, *extra_columns: str) -> str:
    return f"""
        SELECT trade_date, symbol, {to_stored_decimal("opened")} AS open_price, {to_stored_decimal("closed")} AS close_price,
            {to_stored_decimal("high")} AS high_price, {to_stored_decimal("low")} AS low_price, volume,
            {to_stored_decimal("change")} AS price_change_pct, {", ".join(extra_columns)}
        FROM (
            SELECT *, {to_cents("open_price")} AS opened, {to_cents("close_price")} AS closed, {to_cents("high_price")} AS high,
                {to_cents("low_price")} AS low, {change_in_hundredths("open_price", "close_price")} AS change
            FROM ({bars})
        ) WHERE {fits_column_limits("opened", "closed", "high", "low", "change")}
    """


def downloaded_bars(interval: str) -> str:
    return f"""
        SELECT * EXCLUDE (bar_interval, fetched_at, download_id)
        FROM ({storable_bars(NORMALIZED_BARS, "bar_interval", "fetched_at", "download_id")})
        WHERE bar_interval = '{interval}'
        QUALIFY row_number() OVER (PARTITION BY symbol, trade_date ORDER BY fetched_at DESC, download_id DESC) = 1
    """


def _with_outcome(
    query: str, table: str, join_key: str, compare_columns: list[str]
) -> str:
    is_unchanged = " AND ".join(
        f"merged.{name} IS NOT DISTINCT FROM held.{name}" for name in compare_columns
    )
    return f"""
        SELECT merged.*,
            CASE WHEN held.symbol IS NULL THEN 'inserted' WHEN {is_unchanged} THEN 'unchanged' ELSE 'updated' END AS outcome
        FROM ({query}) merged LEFT JOIN {table} held USING ({join_key})
    """


def _column_profile(table: str, query: str) -> str:
    return f"""
        SELECT '{table}' AS table_name, column_name,
            CASE kind WHEN 'VARCHAR' THEN 'string' ELSE lower(split_part(kind, ' ', 1)) END AS column_type,
            count(cell) AS filled_rows,
            sum(CASE WHEN kind = 'BIGINT' OR kind LIKE 'DECIMAL%' THEN CAST(cell AS DECIMAL(38, 4)) END) AS total
        FROM (SELECT column_name, column_type AS kind FROM (DESCRIBE SELECT * FROM {table}))
        LEFT JOIN (
            UNPIVOT (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM ({query})) ON COLUMNS(*) INTO NAME column_name VALUE cell
        ) USING (column_name)
        GROUP BY ALL
    """


def _count_violations(
    table: str,
    primary_key: str,
    lengths: dict[str, int],
    unique: str | None = None,
    link: tuple[str, str] | None = None,
) -> str:
    def count_duplicates(columns: str) -> str:
        all_not_null = " AND ".join(
            f"{name} IS NOT NULL" for name in columns.split(", ")
        )
        return f"count(*) FILTER ({all_not_null}) - count(DISTINCT ({columns})) FILTER ({all_not_null})"

    required = [
        *primary_key.split(", "),
        *(
            name
            for name in ("symbol", "email", "full_name", "list_name")
            if name in lengths
        ),
    ]
    rules = {
        "primary_key": count_duplicates(primary_key),
        "unique": count_duplicates(unique) if unique else "0",
        "not_null": f"count(*) FILTER ({' OR '.join(f'{name} IS NULL' for name in required)})",
        "foreign_key": (
            f"count({link[0]}) FILTER ({link[0]} NOT IN (SELECT id FROM {link[1]}))"
            if link
            else "0"
        ),
        "length": f"count(*) FILTER ({' OR '.join(f'length({name}) > {limit}' for name, limit in lengths.items())})",
    }
    return " UNION ALL ".join(
        f"SELECT '{table}' AS table_name, '{rule}' AS rule_name, count(*) AS rows_checked, {count_expr} AS violations"
        f" FROM {table}"
        for rule, count_expr in rules.items()
    )


TYPED_COLUMN_PROFILE = f"""
    {_column_profile("stock_analytics", storable_stats(STORED_TICKS))}
    UNION ALL {_column_profile("stock_anomalies", storable_anomalies(STORED_TICKS))}
    UNION ALL {_column_profile("daily_summary", storable_bars(DAILY_OHLCV))}
"""

MERGED_TICKS = _with_outcome(
    LATEST_TICKS,
    "stock_raw_data",
    "symbol, event_time",
    ["price", "volume", "bid", "ask"],
)

MERGED_ANOMALIES = f"""
    SELECT window_start, coalesce(held.window_end, found.window_end) AS window_end, symbol,
        CASE WHEN held.symbol IS NULL THEN found.price_z_score ELSE held.price_z_score END AS price_z_score,
        coalesce(found.anomaly_score, held.anomaly_score) AS anomaly_score,
        coalesce(found.anomaly_type, held.anomaly_type) AS anomaly_type
    FROM stock_anomalies held FULL JOIN ({storable_anomalies(STORED_TICKS)}) found USING (window_start, symbol)
"""

YESTERDAYS_BARS = (
    f"SELECT * FROM ({storable_bars(DAILY_OHLCV)}) WHERE trade_date = {YESTERDAY}"
)

MERGED_DAILY_SUMMARY = upsert("daily_summary", YESTERDAYS_BARS, "trade_date, symbol")

REBUILT_WINDOW_STATS = _with_outcome(
    storable_stats(STORED_TICKS),
    "stock_analytics",
    "window_start, symbol",
    ["window_end", "avg_price", "max_price", "min_price", "avg_volume", "price_stddev"],
)

BACKFILLED_DAILY_SUMMARY = upsert(
    "daily_summary", downloaded_bars("daily"), "trade_date, symbol"
)

BACKFILLED_SUMMARIES = f"""
    SELECT 'daily_summary' AS table_name, * FROM ({BACKFILLED_DAILY_SUMMARY})
    UNION ALL SELECT 'weekly_summary', * FROM ({downloaded_bars("weekly")})
"""

APPENDED_WEEKLY_HISTORY = f"""
    SELECT * EXCLUDE (download_id, bar_interval, fetched_at) FROM ({NORMALIZED_BARS}) WHERE bar_interval = 'weekly'
"""

CONSTRAINT_VIOLATIONS = " UNION ALL ".join(
    [
        _count_violations(
            "stock_analytics", "window_start, window_end, symbol", {"symbol": 10}
        ),
        _count_violations(
            "stock_anomalies",
            "window_start, window_end, symbol",
            {"symbol": 10, "anomaly_type": 50},
        ),
        _count_violations("daily_summary", "trade_date, symbol", {"symbol": 10}),
        _count_violations(
            "app_users", "id", {"email": 255, "full_name": 255}, unique="email"
        ),
        _count_violations(
            "user_preferences",
            "id",
            {"symbol": 10, "alert_price_above": 10, "alert_price_below": 10},
            unique="user_id, symbol",
            link=("user_id", "app_users"),
        ),
        _count_violations(
            "watchlists", "id", {"list_name": 255}, link=("user_id", "app_users")
        ),
        _count_violations(
            "watchlist_items", "id", {"symbol": 10}, link=("watchlist_id", "watchlists")
        ),
    ]
)

PURGE_SUMMARY = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, {cutoff} AS cutoff, count(*) AS rows_before,
        count(*) FILTER ({TIME_COLUMNS[table]} < {cutoff}) AS rows_deleted, rows_before - rows_deleted AS rows_kept,
        min({TIME_COLUMNS[table]}) FILTER ({TIME_COLUMNS[table]} >= {cutoff}) AS oldest_kept
    FROM {table}
    """ for table, cutoff in RETENTION_CUTOFFS.items())

SNAPSHOT_PROFILE = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, DATE '2024-03-15' AS snapshot_date, count(*) AS row_count,
        (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS distinct_rows,
        count(DISTINCT symbol) AS symbol_count, min({time_expr}) AS first_time, max({time_expr}) AS last_time
    FROM {table}
    """ for table, time_expr in TIME_COLUMNS.items())

SCANNED_BARS = f"SELECT * FROM daily_summary WHERE trade_date >= {HISTORY_DATE}"


def _column_audit(
    table: str,
    primary_key: str,
    numeric_columns: str,
    text_columns: str = "",
    condition: str = "true",
) -> str:
    """Build SQL for one audit row per column, over the rows the database accepts. Column lists are space-separated."""
    return " UNION ALL ".join(f"""
        SELECT '{table}' AS table_name, '{name}' AS column_name, {name in primary_key.split()} AS in_primary_key,
            count({name}) AS filled_rows, count(DISTINCT {name}) AS distinct_values,
            CAST({f"sum({name})" if name in numeric_columns.split() else "NULL"} AS DECIMAL(38, 4)) AS total,
            CASE WHEN count(*) > 0 THEN true END AS rejects_duplicates
        FROM {table} WHERE {fits_column_limits()} AND {condition}
        """ for name in f"{primary_key} {numeric_columns} {text_columns}".split())


_WINDOW_KEY = "window_start window_end symbol"
_BAR_NUMERIC_COLUMNS = (
    "open_price close_price high_price low_price volume price_change_pct"
)
ANOMALY_TYPE_LENGTH_CHECK = "coalesce(length(anomaly_type), 0) <= 50"

DATABASE_AUDIT = f"""
    {_column_audit("stock_analytics", _WINDOW_KEY, "avg_price max_price min_price avg_volume price_stddev")}
    UNION ALL {_column_audit("stock_anomalies", _WINDOW_KEY, "price_z_score anomaly_score", "anomaly_type", ANOMALY_TYPE_LENGTH_CHECK)}
    UNION ALL {_column_audit("daily_summary", "trade_date symbol", _BAR_NUMERIC_COLUMNS)}
"""
