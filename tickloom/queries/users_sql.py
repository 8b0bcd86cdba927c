"""DuckDB SQL equivalents of the ``tickloom.queries.users`` queries."""

from tickloom.queries.common_sql import LAST_DAY, PLAIN_DECIMAL
from tickloom.queries.serving_sql import SCORE_ORDER, MARKET_OVERVIEW

_BOUNDS = f"""
    SELECT id AS preference_id, side, user_id, symbol, TRY_CAST(trim(typed) AS DOUBLE) AS bound
    FROM (
        SELECT *, unnest(['above', 'below']) AS side, unnest([alert_price_above, alert_price_below]) AS typed
        FROM user_preferences
    ) WHERE regexp_full_match(typed, {PLAIN_DECIMAL})
"""

_WATCHED_SYMBOLS = """
    SELECT DISTINCT user_id, full_name, watchlist_id, list_name, symbol
    FROM app_users JOIN watchlists ON user_id = app_users.id JOIN watchlist_items ON watchlist_id = watchlists.id
"""


def bound_crossings(ticks: str) -> str:
    """Build SQL that joins each alert threshold to the ticks that breach it."""
    return f"""
        SELECT * FROM ({_BOUNDS}) JOIN ({ticks}) USING (symbol)
        WHERE isfinite(price) AND CASE side WHEN 'above' THEN price > bound ELSE price < bound END
    """


PRICE_ALERTS = f"""
    SELECT preference_id, side, user_id, symbol, bound, count(*) AS tick_count, min(event_time) AS first_time,
        arg_min(price, event_time) AS first_price, max(event_time) AS last_time
    FROM ({bound_crossings("SELECT * FROM stock_raw_data")}) GROUP BY ALL
"""

WATCHLIST_QUOTES = (
    f"SELECT * FROM ({_WATCHED_SYMBOLS}) LEFT JOIN ({MARKET_OVERVIEW}) USING (symbol)"
)

WATCHLIST_ANOMALIES = f"""
    SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY {SCORE_ORDER}) AS INT) AS score_rank,
        symbol, window_start, anomaly_score, anomaly_type
    FROM (SELECT DISTINCT user_id, symbol FROM ({_WATCHED_SYMBOLS})) JOIN stock_anomalies USING (symbol)
    WHERE window_start >= {LAST_DAY} QUALIFY score_rank <= 10
"""

LOAD_OUTCOMES = """
    WITH people AS (
        SELECT id, CASE
            WHEN too_long THEN 'too_long'
            WHEN id > min(id) OVER (PARTITION BY email, too_long) THEN 'duplicate'
            ELSE 'loaded'
        END AS outcome
        FROM (SELECT *, greatest(length(email), length(full_name)) > 255 AS too_long FROM app_users)
    ),
    members AS (SELECT id FROM people WHERE outcome = 'loaded'),
    preferences AS (
        SELECT id, CASE
            WHEN fault IS NOT NULL THEN fault
            WHEN user_id IS NOT NULL AND id > min(id) OVER (PARTITION BY user_id, symbol, fault) THEN 'duplicate'
            ELSE 'loaded'
        END AS outcome
        FROM (
            SELECT *, CASE
                WHEN greatest(length(symbol), length(alert_price_above), length(alert_price_below)) > 10 THEN 'too_long'
                WHEN user_id IS NOT NULL AND user_id NOT IN (SELECT id FROM members) THEN 'missing_parent'
            END AS fault
            FROM user_preferences
        )
    ),
    lists AS (
        SELECT id, CASE
            WHEN length(list_name) > 255 THEN 'too_long'
            WHEN user_id IS NOT NULL AND user_id NOT IN (SELECT id FROM members) THEN 'missing_parent'
            ELSE 'loaded'
        END AS outcome
        FROM watchlists
    ),
    items AS (
        SELECT id, CASE
            WHEN length(symbol) > 10 THEN 'too_long'
            WHEN watchlist_id IS NOT NULL AND watchlist_id NOT IN (SELECT id FROM lists WHERE lists.outcome = 'loaded')
                THEN 'missing_parent'
            ELSE 'loaded'
        END AS outcome
        FROM watchlist_items
    )
    SELECT 'app_users' AS table_name, * FROM people
    UNION ALL SELECT 'user_preferences', * FROM preferences
    UNION ALL SELECT 'watchlists', * FROM lists
    UNION ALL SELECT 'watchlist_items', * FROM items
"""
