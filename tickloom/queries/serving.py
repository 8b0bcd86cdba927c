"""Dashboard panels, BI extracts and reports."""

from collections.abc import Mapping
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from tickloom.jobs.dashboard import Dashboard
from tickloom.jobs.exports import build_bi_extracts, export_csv
from tickloom.operators import serving, slices
from tickloom.queries.dataset import AS_OF, read, scratch_warehouse
from tickloom.schemas import ANALYTICS, ANOMALIES, DAILY_SUMMARY
from tickloom.settings import LAST_HOUR
from tickloom.sources.csv_files import read_csv
from tickloom.sources.files import Location, create_temp_dir
from tickloom.sources.periods import create_empty_df

_MANIFEST_SCHEMA = {
    "extract_name": "string",
    "file_name": "string",
    "header": "string",
    "row_count": "bigint",
}


def series_intraday(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    symbol: str | None = None,
) -> DataFrame:
    """Return the time series for the one-day chart, optionally filtered by symbol."""
    return serving.series_intraday(read(spark, data_dir, ANALYTICS), as_of, symbol)


def series_hourly(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    symbol: str | None = None,
) -> DataFrame:
    """Return the time series for the one-week chart, optionally filtered by symbol."""
    return serving.series_hourly(read(spark, data_dir, ANALYTICS), as_of, symbol)


def series_daily(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    symbol: str | None = None,
) -> DataFrame:
    """Return the time series for the one-month chart, optionally filtered by symbol."""
    return serving.series_daily(read(spark, data_dir, DAILY_SUMMARY), as_of, symbol)


def market_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the close price and percent change for each symbol with a bar on the latest stored date."""
    return serving.market_overview(read(spark, data_dir, DAILY_SUMMARY))


def top_anomalies(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the last day's ten highest-scoring anomalies across all symbols."""
    return serving.top_anomalies(read(spark, data_dir, ANOMALIES), as_of)


def top_anomalies_symbol(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    symbol: str | None = None,
) -> DataFrame:
    """Return the last day's ten highest-scoring anomalies per symbol."""
    return serving.top_anomalies_per_symbol(
        read(spark, data_dir, ANOMALIES), as_of, symbol
    )


def volume_comparison(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the total traded volume per symbol over the last 30 days."""
    return serving.volume_comparison(read(spark, data_dir, DAILY_SUMMARY), as_of)


def daily_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each daily bar with that day's anomaly count and maximum anomaly score."""
    return serving.daily_report(
        read(spark, data_dir, DAILY_SUMMARY), read(spark, data_dir, ANOMALIES)
    )


def extract_analytics(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the last day's per-minute statistics, ordered by time and symbol."""
    return serving.extract_analytics(read(spark, data_dir, ANALYTICS), as_of)


def extract_anomalies(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the last day's anomalies, ordered by descending score."""
    return serving.extract_anomalies(read(spark, data_dir, ANOMALIES), as_of)


def extract_summary(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the daily bars for the last 30 days, ordered by date and symbol."""
    return serving.extract_summary(read(spark, data_dir, DAILY_SUMMARY), as_of)


def daily_training_slice(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    symbol: str | None = None,
) -> DataFrame:
    """Return the bars used to train each symbol's daily anomaly model, ordered by symbol and date."""
    recent_df = slices.recent_bars(
        read(spark, data_dir, DAILY_SUMMARY), as_of, symbol=symbol
    )
    return recent_df.orderBy("symbol", "trade_date")


def recent_stats_slice(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    symbol: str | None = None,
) -> DataFrame:
    """Return the last hour's per-minute statistics for intraday anomaly scoring, ordered by symbol and time."""
    recent_df = slices.recent_windows(
        read(spark, data_dir, ANALYTICS), as_of, LAST_HOUR, symbol
    )
    return recent_df.drop("window_end").orderBy("symbol", "window_start")


def dashboard_refresh(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Write all dashboard panels and return a per-symbol summary of their contents."""
    warehouse = scratch_warehouse(spark, data_dir)
    dashboard = Dashboard(warehouse.root / "dashboard")
    dashboard.refresh(warehouse, as_of)
    return dashboard.summary()


def bi_export_job(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Export the three BI extracts as timestamped CSV and return a manifest with the row counts read back."""
    warehouse = scratch_warehouse(spark, data_dir)
    extracts = build_bi_extracts(warehouse, as_of)
    return _build_manifest(
        spark, extracts, export_csv(extracts, warehouse.root / "exports", as_of)
    )


def csv_export(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Export the full statistics table as timestamped CSV and return the rows read back from the export."""
    analytics_df = read(spark, data_dir, ANALYTICS)
    written = export_csv(
        {ANALYTICS.name: analytics_df}, create_temp_dir(spark, "exports"), as_of
    )
    return (
        read_csv(written[ANALYTICS.name], analytics_df.schema)
        if written
        else create_empty_df(spark, ANALYTICS.columns)
    )


def _build_manifest(
    spark: SparkSession,
    extracts: Mapping[str, DataFrame],
    written: Mapping[str, Location],
) -> DataFrame:
    entries = (
        read_csv(location, extracts[name].schema).select(
            lit(name),
            lit(location.name),
            lit(",".join(extracts[name].columns)),
            expr("count(*)"),
        )
        for name, location in written.items()
    )
    return reduce(DataFrame.union, entries, create_empty_df(spark, _MANIFEST_SCHEMA))
