"""DuckDB SQL reference queries for ``tickloom.queries.feeds``."""

from tickloom.queries.common_sql import PLAIN_DECIMAL, PLAIN_INTEGER

_NUMBER_TYPES = "('BIGINT', 'UBIGINT', 'DOUBLE')"
_TEXT_OR_NUMBER_TYPES = "('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE')"
_LOCAL_TIME_PATTERN = r"\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?"

_DECODED = rf"""
    WITH texts AS MATERIALIZED (SELECT *, try(decode(payload)) AS body FROM tick_messages),
    objects AS MATERIALIZED (
        SELECT *, CASE WHEN json_valid(body) AND regexp_matches(body, '^\s*\{{') THEN body END AS doc FROM texts
    )
    SELECT
        seq, arrived_at, payload, body, doc,
        CASE WHEN json_type(doc, 'symbol') IN {_TEXT_OR_NUMBER_TYPES} THEN doc ->> 'symbol' END AS symbol,
        CASE WHEN json_type(doc, 'timestamp') IN {_TEXT_OR_NUMBER_TYPES} THEN doc ->> 'timestamp' END AS timestamp_text,
        CASE WHEN json_type(doc, 'price') IN {_NUMBER_TYPES} THEN CAST(doc ->> 'price' AS DOUBLE) END AS price,
        CASE WHEN json_type(doc, 'volume') LIKE '%BIGINT' THEN TRY_CAST(doc ->> 'volume' AS BIGINT) END AS volume,
        CASE WHEN json_type(doc, 'bid') IN {_NUMBER_TYPES} THEN CAST(doc ->> 'bid' AS DOUBLE) END AS bid,
        CASE WHEN json_type(doc, 'ask') IN {_NUMBER_TYPES} THEN CAST(doc ->> 'ask' AS DOUBLE) END AS ask,
        CASE
            WHEN regexp_full_match(timestamp_text, '{_LOCAL_TIME_PATTERN}') THEN TRY_CAST(timestamp_text || 'Z' AS TIMESTAMPTZ)
            WHEN regexp_full_match(timestamp_text, '{_LOCAL_TIME_PATTERN}(Z|[+-]\d\d:\d\d)')
                THEN TRY_CAST(timestamp_text AS TIMESTAMPTZ)
        END AS event_time
    FROM objects
"""

PARSED_TICKS = f"SELECT seq, symbol, timestamp_text, price, volume, bid, ask, event_time FROM ({_DECODED})"

TIMED_TICKS = f"""
    SELECT seq, arrived_at, symbol, event_time, price, volume
    FROM ({_DECODED}) WHERE symbol IS NOT NULL AND event_time IS NOT NULL
"""

VALIDATED_TICKS = f"""
    WITH judged AS (
        SELECT *, CASE
            WHEN payload IS NOT NULL AND body IS NULL THEN 'bad_utf8'
            WHEN doc IS NULL THEN 'bad_json'
            WHEN NOT list_has_all(json_keys(doc), ['symbol', 'timestamp', 'price', 'volume', 'bid', 'ask'])
                THEN 'missing_key'
            WHEN json_type(doc, 'symbol') <> 'VARCHAR' THEN 'bad_symbol'
            WHEN event_time IS NULL THEN 'bad_timestamp'
            WHEN (price IS NULL AND json_type(doc, 'price') <> 'NULL')
                OR (volume IS NULL AND json_type(doc, 'volume') <> 'NULL')
                OR (bid IS NULL AND json_type(doc, 'bid') <> 'NULL')
                OR (ask IS NULL AND json_type(doc, 'ask') <> 'NULL') THEN 'bad_number'
        END AS reject_reason
        FROM ({_DECODED})
    )
    SELECT seq, reject_reason, symbol, event_time, price, volume, bid, ask FROM judged WHERE reject_reason IS NULL
    UNION BY NAME
    SELECT seq, reject_reason FROM judged WHERE reject_reason IS NOT NULL
"""

LATEST_TICKS = f"""
    SELECT symbol, event_time, price, volume, bid, ask, seq, count(*) OVER (PARTITION BY symbol, event_time) AS writes
    FROM ({VALIDATED_TICKS}) WHERE reject_reason IS NULL
    QUALIFY seq = max(seq) OVER (PARTITION BY symbol, event_time)
"""


def _quote_field(key: str, pattern: str, sql_type: str) -> str:
    text = f"(doc ->> '/{key}')"
    return f"""CASE WHEN json_type(doc, '/{key}') = 'VARCHAR' AND regexp_full_match({text}, {pattern})
        THEN TRY_CAST(trim({text}) AS {sql_type}) END"""


CHECKED_QUOTES = rf"""
    WITH fetches AS MATERIALIZED (
        SELECT DISTINCT *,
            CASE WHEN json_valid(response) AND regexp_matches(response, '^\s*\{{') THEN response END AS doc
        FROM vendor_quotes
    )
    SELECT
        fetch_id, symbol, fetched_at AS event_time,
        {_quote_field("05. price", PLAIN_DECIMAL, "DOUBLE")} AS price,
        {_quote_field("06. volume", PLAIN_INTEGER, "BIGINT")} AS volume,
        {_quote_field("08. bid price", PLAIN_DECIMAL, "DOUBLE")} AS bid,
        {_quote_field("09. ask price", PLAIN_DECIMAL, "DOUBLE")} AS ask,
        CASE
            WHEN response IS NULL THEN 'no_response'
            WHEN doc IS NULL THEN 'bad_json'
            WHEN NOT list_has_all(json_keys(doc), ['05. price', '06. volume', '08. bid price', '09. ask price'])
                THEN 'missing_field'
            WHEN price IS NULL OR volume IS NULL OR bid IS NULL OR ask IS NULL THEN 'bad_number'
        END AS failure
    FROM fetches
"""

PUBLISHED_QUOTES = f"SELECT symbol, event_time, price, volume, bid, ask FROM ({CHECKED_QUOTES}) WHERE failure IS NULL"

NORMALIZED_BARS = rf"""
    SELECT * FROM (
        SELECT DISTINCT
            download_id, TRY_CAST(bar_date AS DATE) AS trade_date, symbol, bar_interval, fetched_at,
            TRY_CAST(trim(bar_values[1]) AS DOUBLE) AS open_price,
            TRY_CAST(trim(bar_values[4]) AS DOUBLE) AS close_price,
            TRY_CAST(trim(bar_values[2]) AS DOUBLE) AS high_price,
            TRY_CAST(trim(bar_values[3]) AS DOUBLE) AS low_price,
            TRY_CAST(trim(bar_values[5]) AS BIGINT) AS volume,
            (close_price - open_price) / nullif(open_price, 0) * 100 AS price_change_pct
        FROM vendor_bars
        WHERE bar_interval IN ('daily', 'weekly', 'monthly')
            AND regexp_full_match(bar_date, '\d{{4}}-\d\d-\d\d')
            AND len(bar_values) = 5
            AND len(list_filter(bar_values, lambda item: regexp_full_match(item, {PLAIN_DECIMAL}))) = 5
            AND regexp_full_match(bar_values[5], {PLAIN_INTEGER})
    ) WHERE trade_date IS NOT NULL AND volume IS NOT NULL
"""
