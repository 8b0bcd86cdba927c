"""Per-user watchlist views. Null and unmatched foreign keys are ignored throughout."""

from datetime import datetime

from pyspark.sql import DataFrame

from tickloom.operators.serving import (
    CARD_COLUMNS,
    latest_quotes,
    rank_anomalies,
    top_anomalies_per_symbol,
)
from tickloom.plans.skew import join_lookup
from tickloom.settings import TOP_N


def list_members(items: DataFrame) -> DataFrame:
    """Return the distinct symbols in each watchlist."""
    return (
        items.filter("watchlist_id IS NOT NULL")
        .select("watchlist_id", "symbol")
        .distinct()
    )


def watchlist_quotes(
    users: DataFrame, watchlists: DataFrame, items: DataFrame, bars: DataFrame
) -> DataFrame:
    """Return each user's watchlist symbols with their quotes on the latest date, or nulls if there is no quote."""
    user_symbols = join_lookup(
        list_members(items), _join_list_owners(users, watchlists), ["watchlist_id"]
    )
    return join_lookup(user_symbols, latest_quotes(bars), ["symbol"], "left").select(
        "user_id",
        "full_name",
        "watchlist_id",
        "list_name",
        "symbol",
        "price",
        "price_change_pct",
    )


def watchlist_anomalies(
    users: DataFrame,
    watchlists: DataFrame,
    items: DataFrame,
    anomalies: DataFrame,
    as_of: datetime,
    count: int = TOP_N,
) -> DataFrame:
    """Return each user's highest-scoring anomalies of the last day among their watchlist symbols.

    A user's top N is a subset of the per-symbol top N, so only those anomalies are joined to users.
    """
    owners = _join_list_owners(users, watchlists).select("watchlist_id", "user_id")
    user_symbols = (
        join_lookup(items, owners, ["watchlist_id"])
        .select("user_id", "symbol")
        .distinct()
    )
    top_anomalies = top_anomalies_per_symbol(anomalies, as_of, count=count).drop(
        "score_rank"
    )
    return rank_anomalies(
        join_lookup(user_symbols, top_anomalies, ["symbol"]), count, per=("user_id",)
    ).select("user_id", "score_rank", "symbol", *CARD_COLUMNS)


def _join_list_owners(users: DataFrame, watchlists: DataFrame) -> DataFrame:
    owners = users.selectExpr("id AS user_id", "full_name")
    return join_lookup(
        watchlists.selectExpr("id AS watchlist_id", "user_id", "list_name"),
        owners,
        ["user_id"],
    )
