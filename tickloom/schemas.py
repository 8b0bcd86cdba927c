"""Schemas, keys and constraints for all feeds and tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from typing import Literal


@dataclass(frozen=True)
class ForeignKey:
    """A constraint requiring ``column`` to be null or to reference the id of a row in ``parent``."""

    column: str
    parent: TableSpec


@dataclass(frozen=True, eq=False)
class TableSpec:
    """A table's schema, partitioning and constraints.

    Attributes:
        columns: ordered mapping of column name to SQL type.
        key: the columns that uniquely identify a row; empty if duplicates are allowed.
        time_column: the column used for partitioning and for lookback and retention filters.
        period: the partition granularity of ``time_column``.
        hidden: metadata columns that are stored but excluded from reads by default.
        appends_corrections: whether updates are appended (merge-on-read), deferring partition rewrites to compaction.
        max_length: maximum length in characters per string column.
        required: non-key columns that must not be null.
        unique: the columns of a secondary unique constraint; rows with a null in any of them are exempt.
    """

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...] = ()
    time_column: str | None = None
    period: Literal["day", "month"] = "day"
    hidden: Mapping[str, str] = field(default_factory=dict)
    appends_corrections: bool = False
    max_length: Mapping[str, int] = field(default_factory=dict)
    required: tuple[str, ...] = ()
    unique: tuple[str, ...] = ()
    foreign_key: ForeignKey | None = None

    @property
    def ddl(self) -> str:
        return to_ddl(self.columns)

    @property
    def primary_key(self) -> tuple[str, ...]:
        """The primary key in a relational database, which also includes ``window_end`` if the table has it."""
        return tuple(
            name
            for name in self.columns
            if name in self.key or (self.key and name == "window_end")
        )

    @property
    def is_dated(self) -> bool:
        """Whether the time column is a date rather than a timestamp."""
        return self.columns.get(self.time_column) == "date"


def to_ddl(columns: Mapping[str, str]) -> str:
    return ", ".join(f"{name} {sql_type}" for name, sql_type in columns.items())


# Precision and length limits of the stored columns.
CENTS_DECIMAL = "decimal(10,2)"
FOUR_PLACE_DECIMAL = "decimal(10,4)"
# Wide enough to encode a message's broker timestamp, partition and offset.
POSITION_DECIMAL = "decimal(38,0)"
MAX_SYMBOL_LENGTH = 10
MAX_BOUND_LENGTH = 10
MAX_TYPE_LENGTH = 50
MAX_NAME_LENGTH = 255

_WINDOW_COLUMNS = {
    "window_start": "timestamp",
    "window_end": "timestamp",
    "symbol": "string",
}
_WINDOW_KEY = ("window_start", "symbol")


def _bar_measures(price_type: str) -> dict[str, str]:
    price_columns = dict.fromkeys(
        ("open_price", "close_price", "high_price", "low_price"), price_type
    )
    return {**price_columns, "volume": "bigint", "price_change_pct": price_type}


# Raw feed schemas.

MESSAGES = TableSpec(
    "tick_messages",
    {"seq": "bigint", "arrived_at": "timestamp", "payload": "binary"},
    key=("seq",),
    time_column="arrived_at",
)
VENDOR_QUOTES = TableSpec(
    "vendor_quotes",
    {
        "fetch_id": "bigint",
        "symbol": "string",
        "fetched_at": "timestamp",
        "response": "string",
    },
    time_column="fetched_at",
)
VENDOR_BARS = TableSpec(
    "vendor_bars",
    {
        "download_id": "bigint",
        "symbol": "string",
        "bar_interval": "string",
        "fetched_at": "timestamp",
        "bar_date": "string",
        "bar_values": "array<string>",
    },
    time_column="fetched_at",
)

# Market tables.

RAW_TICKS = TableSpec(
    "stock_raw_data",
    {
        "symbol": "string",
        "event_time": "timestamp",
        "price": "double",
        "volume": "bigint",
        "bid": "double",
        "ask": "double",
    },
    key=("symbol", "event_time"),
    time_column="event_time",
    hidden={"seq": POSITION_DECIMAL},
    appends_corrections=True,
)
ANALYTICS = TableSpec(
    "stock_analytics",
    {
        **_WINDOW_COLUMNS,
        "avg_price": CENTS_DECIMAL,
        "max_price": CENTS_DECIMAL,
        "min_price": CENTS_DECIMAL,
        "avg_volume": "bigint",
        "price_stddev": FOUR_PLACE_DECIMAL,
    },
    key=_WINDOW_KEY,
    time_column="window_start",
    max_length={"symbol": MAX_SYMBOL_LENGTH},
    required=("window_end",),
)
ANOMALIES = TableSpec(
    "stock_anomalies",
    {
        **_WINDOW_COLUMNS,
        "price_z_score": FOUR_PLACE_DECIMAL,
        "anomaly_score": CENTS_DECIMAL,
        "anomaly_type": "string",
    },
    key=_WINDOW_KEY,
    time_column="window_start",
    max_length={"symbol": MAX_SYMBOL_LENGTH, "anomaly_type": MAX_TYPE_LENGTH},
    required=("window_end",),
)
PRICE_CHANGES = TableSpec(
    "stock_price_changes",
    {
        **_WINDOW_COLUMNS,
        "start_price": "double",
        "end_price": "double",
        "price_change_pct": "double",
    },
    key=_WINDOW_KEY,
    time_column="window_start",
)
PREDICTIONS = TableSpec(
    "stock_predictions",
    {"symbol": "string", "event_time": "timestamp", "predicted_price": "double"},
    time_column="event_time",
    hidden={
        "model_version": "string",
        "avg_price": "double",
        "avg_volume": "double",
        "price_stddev": "double",
    },
)
FOREST_SCORES = TableSpec(
    "forest_scores",
    {
        "window_start": "timestamp",
        "symbol": "string",
        "price_range_pct": "double",
        "volume_change": "double",
        "price_stddev_norm": "double",
        "decision": "double",
        "anomaly_score": "double",
        "anomaly_type": "string",
    },
    key=_WINDOW_KEY,
    time_column="window_start",
)
DAILY_SUMMARY = TableSpec(
    "daily_summary",
    {"trade_date": "date", "symbol": "string", **_bar_measures(CENTS_DECIMAL)},
    key=("trade_date", "symbol"),
    time_column="trade_date",
    period="month",
    max_length={"symbol": MAX_SYMBOL_LENGTH},
)
WEEKLY_SUMMARY = replace(DAILY_SUMMARY, name="weekly_summary")
WEEKLY_HISTORY = TableSpec(
    "weekly_history",
    {"trade_date": "date", "symbol": "string", **_bar_measures("double")},
    time_column="trade_date",
    period="month",
)
LIVE_BARS = TableSpec(
    "live_daily_bars",
    {
        "trade_date": "date",
        "symbol": "string",
        "tick_count": "bigint",
        **_bar_measures("double"),
    },
    key=("trade_date", "symbol"),
    time_column="trade_date",
)
LIVE_INTRADAY_BARS = TableSpec(
    "live_intraday_bars",
    {
        "window_start": "timestamp",
        "symbol": "string",
        "tick_count": "bigint",
        **_bar_measures("double"),
    },
    key=_WINDOW_KEY,
    time_column="window_start",
)
TICK_LOG = TableSpec(
    "tick_log", {**RAW_TICKS.columns, "seq": POSITION_DECIMAL}, time_column="event_time"
)
LANDED_MESSAGES = replace(
    MESSAGES, columns={**MESSAGES.columns, "seq": POSITION_DECIMAL}
)

TYPED_TABLES = (ANALYTICS, ANOMALIES, DAILY_SUMMARY)
MARKET_TABLES = (RAW_TICKS, ANALYTICS, ANOMALIES, PREDICTIONS, DAILY_SUMMARY)

# Application tables, in foreign key dependency order. Credentials are never stored in the warehouse.

USERS = TableSpec(
    "app_users",
    {
        "id": "bigint",
        "email": "string",
        "full_name": "string",
        "created_at": "timestamp",
        "updated_at": "timestamp",
    },
    key=("id",),
    max_length={"email": MAX_NAME_LENGTH, "full_name": MAX_NAME_LENGTH},
    required=("email", "full_name"),
    unique=("email",),
)
PREFERENCES = TableSpec(
    "user_preferences",
    {
        "id": "bigint",
        "user_id": "bigint",
        "symbol": "string",
        "alert_price_above": "string",
        "alert_price_below": "string",
        "created_at": "timestamp",
    },
    key=("id",),
    max_length={
        "symbol": MAX_SYMBOL_LENGTH,
        "alert_price_above": MAX_BOUND_LENGTH,
        "alert_price_below": MAX_BOUND_LENGTH,
    },
    required=("symbol",),
    unique=("user_id", "symbol"),
    foreign_key=ForeignKey("user_id", USERS),
)
WATCHLISTS = TableSpec(
    "watchlists",
    {
        "id": "bigint",
        "user_id": "bigint",
        "list_name": "string",
        "created_at": "timestamp",
    },
    key=("id",),
    max_length={"list_name": MAX_NAME_LENGTH},
    required=("list_name",),
    foreign_key=ForeignKey("user_id", USERS),
)
WATCHLIST_ITEMS = TableSpec(
    "watchlist_items",
    {
        "id": "bigint",
        "watchlist_id": "bigint",
        "symbol": "string",
        "created_at": "timestamp",
    },
    key=("id",),
    max_length={"symbol": MAX_SYMBOL_LENGTH},
    required=("symbol",),
    foreign_key=ForeignKey("watchlist_id", WATCHLISTS),
)
FIRED_ALERTS = TableSpec(
    "fired_alerts",
    {
        "preference_id": "bigint",
        "side": "string",
        "user_id": "bigint",
        "symbol": "string",
        "bound": "double",
        "seq": POSITION_DECIMAL,
        "event_time": "timestamp",
        "price": "double",
    },
    key=("preference_id", "side"),
)

APP_TABLES = (USERS, PREFERENCES, WATCHLISTS, WATCHLIST_ITEMS)

# Registry of all warehouse tables, keyed by name.
TABLES = {
    spec.name: spec
    for spec in (
        *MARKET_TABLES,
        *APP_TABLES,
        LANDED_MESSAGES,
        PRICE_CHANGES,
        FOREST_SCORES,
        WEEKLY_SUMMARY,
        WEEKLY_HISTORY,
        LIVE_BARS,
        LIVE_INTRADAY_BARS,
        TICK_LOG,
        FIRED_ALERTS,
    )
}
