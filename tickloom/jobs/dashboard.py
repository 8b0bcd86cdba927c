"""Precompute dashboard data for all symbols."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, min_by

from tickloom.functions.times import as_utc, midnight_before
from tickloom.operators import serving
from tickloom.operators.slices import filter_symbol
from tickloom.plans.parallel import run_concurrently
from tickloom.schemas import ANALYTICS, ANOMALIES, DAILY_SUMMARY
from tickloom.settings import HISTORY_DAYS, LAST_DAY, LAST_WEEK
from tickloom.sources.files import Location
from tickloom.sources.outputs import replace_partition
from tickloom.sources.warehouse import Warehouse

TIMEFRAMES = ("1d", "1w", "1m")


class Dashboard:
    """A folder of dashboard panels. Chart data is sorted by symbol, so a single-symbol query reads few files."""

    def __init__(self, folder: Location):
        self._folder = folder

    def refresh(self, warehouse: Warehouse, as_of: datetime) -> None:
        """Overwrite all panels with data for ``as_of``. The previous panels remain readable during the write."""
        analytics = warehouse.read(ANALYTICS, as_utc(as_of) - LAST_WEEK)
        anomalies = warehouse.read(ANOMALIES, as_utc(as_of) - LAST_DAY)
        bars = warehouse.read(DAILY_SUMMARY, midnight_before(as_of, HISTORY_DAYS))
        panels = {
            "overview": serving.overview_cards(
                serving.market_overview(warehouse.read(DAILY_SUMMARY))
            ),
            "anomalies": serving.anomaly_cards(
                serving.top_anomalies_per_symbol(anomalies, as_of)
            ),
            **{
                _chart_panel_name(name): serving.chart_series(
                    analytics, bars, name, as_of
                )
                for name in TIMEFRAMES
            },
        }
        write_tasks = [
            partial(replace_partition, df, self._home(name))
            for name, df in panels.items()
        ]
        run_concurrently(warehouse.spark, write_tasks)

    def overview(self) -> DataFrame:
        return self._panel("overview").orderBy("symbol")

    def chart(self, timeframe: str, symbol: str | None = None) -> DataFrame:
        return filter_symbol(self._panel(_chart_panel_name(timeframe)), symbol).orderBy(
            "symbol", "point_time"
        )

    def anomaly_cards(self, symbol: str | None = None) -> DataFrame:
        return filter_symbol(self._panel("anomalies"), symbol).orderBy(
            "symbol", "score_rank"
        )

    def summary(self) -> DataFrame:
        """Return one row per dashboard symbol with its overview labels, chart point counts and top anomaly."""
        top_anomaly_columns = {
            "top_type": "anomaly_type",
            "top_score_label": "score_label",
            "top_time_label": "time_label",
        }
        point_counts = [
            self._panel(_chart_panel_name(name))
            .groupBy("symbol")
            .agg(expr(f"count(*) AS points_{name}"))
            for name in TIMEFRAMES
        ]
        anomaly_stats = (
            self._panel("anomalies")
            .groupBy("symbol")
            .agg(
                expr("count(*) AS anomaly_cards"),
                *(
                    min_by(column, "score_rank").alias(alias)
                    for alias, column in top_anomaly_columns.items()
                ),
            )
        )
        summary_df = self._panel("overview").select(
            "symbol", "price_label", "change_label", "trend"
        )
        for panel_stats in (*point_counts, anomaly_stats):
            summary_df = summary_df.join(panel_stats, "symbol", "full")
        return summary_df.fillna(0)

    def _panel(self, name: str) -> DataFrame:
        return self._folder.spark.read.parquet(self._home(name).path)

    def _home(self, panel: str) -> Location:
        return self._folder / f"panel={panel}"


def _chart_panel_name(timeframe: str) -> str:
    return f"chart_{timeframe}"
