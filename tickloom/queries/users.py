"""Alerts and watchlists."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tickloom.jobs import app_tables
from tickloom.operators import alerts, watchlists
from tickloom.queries.dataset import AS_OF, read, scratch_warehouse
from tickloom.schemas import (
    ANOMALIES,
    APP_TABLES,
    DAILY_SUMMARY,
    PREFERENCES,
    RAW_TICKS,
    USERS,
    WATCHLIST_ITEMS,
    WATCHLISTS,
)


def init_app_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the application's exports into new tables and return each row's load status or rejection reason."""
    exports = {spec: read(spark, data_dir, spec) for spec in APP_TABLES}
    return app_tables.init_app_tables(exports, scratch_warehouse(spark, data_dir))


def price_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each alert threshold breached by stored ticks, with the tick count and first and last breach times."""
    return alerts.price_alerts(
        read(spark, data_dir, RAW_TICKS), read(spark, data_dir, PREFERENCES)
    )


def watchlist_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's watchlist symbols with their latest close price and percent change."""
    specs = (USERS, WATCHLISTS, WATCHLIST_ITEMS, DAILY_SUMMARY)
    return watchlists.watchlist_quotes(*(read(spark, data_dir, spec) for spec in specs))


def watchlist_anomalies(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the last day's ten highest-scoring anomalies per user, across their watchlist symbols."""
    specs = (USERS, WATCHLISTS, WATCHLIST_ITEMS, ANOMALIES)
    return watchlists.watchlist_anomalies(
        *(read(spark, data_dir, spec) for spec in specs), as_of
    )
