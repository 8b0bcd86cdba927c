"""DuckDB SQL reference queries for ``tickloom.queries.correlations``."""

from tickloom.queries.common_sql import HISTORY_DATE, snap_to_zero

_CHANGES = "SELECT symbol, trade_date, price_change_pct AS change FROM daily_summary WHERE price_change_pct IS NOT NULL"
_RECENT_CHANGES = f"{_CHANGES} AND trade_date >= {HISTORY_DATE}"


def _correlation_matrix(changes_query: str) -> str:
    return f"""
        SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, count(*) AS common_dates, CASE
            WHEN a.symbol = b.symbol THEN 1
            WHEN min(a.change) < max(a.change) AND min(b.change) < max(b.change)
                THEN {snap_to_zero("corr(a.change, b.change)")}
        END AS correlation
        FROM ({changes_query}) a JOIN ({changes_query}) b ON a.trade_date = b.trade_date AND a.symbol <= b.symbol
        GROUP BY a.symbol, b.symbol HAVING count(*) >= 2
    """


CORRELATION_MATRIX = _correlation_matrix(_CHANGES)

STRONG_PAIRS = f"""
    SELECT * FROM ({_correlation_matrix(_RECENT_CHANGES)})
    WHERE symbol_a <> symbol_b AND common_dates >= 15 AND round(correlation, 13) >= 0.9
"""

CORRELATION_GROUPS = f"""
    WITH RECURSIVE pairs AS MATERIALIZED ({STRONG_PAIRS}),
    ties AS (SELECT symbol_a AS one, symbol_b AS another FROM pairs UNION ALL SELECT symbol_b, symbol_a FROM pairs),
    reach(symbol, reached) AS (
        SELECT symbol, symbol FROM ({_RECENT_CHANGES})
        UNION SELECT symbol, another FROM reach JOIN ties ON one = reached
    )
    SELECT symbol, min(reached) AS group_symbol, count(*) AS group_size,
        (SELECT count(*) FROM ties WHERE one = symbol) AS links
    FROM reach GROUP BY symbol
"""

WATCHLIST_CORRELATION = f"""
    WITH members AS (SELECT DISTINCT watchlist_id, symbol FROM watchlist_items),
    pairs AS (
        SELECT watchlist_id, correlation
        FROM members a JOIN members b USING (watchlist_id)
        JOIN ({CORRELATION_MATRIX}) ON symbol_a = a.symbol AND symbol_b = b.symbol AND symbol_a <> symbol_b
    )
    SELECT id AS watchlist_id, user_id, (SELECT count(*) FROM members WHERE members.watchlist_id = id) AS symbol_count,
        count(correlation) AS pair_count, {snap_to_zero("avg(correlation)")} AS avg_correlation,
        min(correlation) AS min_correlation, max(correlation) AS max_correlation
    FROM watchlists LEFT JOIN pairs ON pairs.watchlist_id = id GROUP BY id, user_id
"""
