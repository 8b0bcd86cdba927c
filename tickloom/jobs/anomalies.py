"""Model-based anomaly detection job."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tickloom.functions.times import as_utc, format_file_timestamp, midnight_before
from tickloom.jobs.summaries import merge_anomalies
from tickloom.models import anomaly_forest
from tickloom.models.anomaly_forest import ForestStore
from tickloom.operators.features import (
    INTRADAY,
    daily_training_rows,
    intraday_training_rows,
    intraday_scoring_rows,
)
from tickloom.plans.reuse import materialize
from tickloom.schemas import ANALYTICS, ANOMALIES, DAILY_SUMMARY
from tickloom.settings import HISTORY_DAYS, LAST_HOUR
from tickloom.sources.files import Location
from tickloom.sources.outputs import write_report
from tickloom.sources.warehouse import Warehouse


def training_rows(warehouse: Warehouse, as_of: datetime) -> DataFrame:
    """Build and materialize the daily and intraday training features for every symbol."""
    since = midnight_before(as_of, HISTORY_DAYS)
    bars = warehouse.read(DAILY_SUMMARY, since)
    analytics = warehouse.read(ANALYTICS, since)
    return materialize(
        daily_training_rows(bars, as_of).unionByName(
            intraday_training_rows(analytics, as_of)
        )
    )


def train_forests(warehouse: Warehouse, as_of: datetime) -> None:
    """Train and save each symbol's daily and intraday model. Symbols with too little data are skipped."""
    ForestStore(warehouse.models).save(
        anomaly_forest.train(training_rows(warehouse, as_of))
    )


def score_windows(features: DataFrame, models: DataFrame) -> DataFrame:
    """Score and classify the intraday ``features`` of symbols that have a model."""
    return anomaly_forest.classify(
        INTRADAY.named(anomaly_forest.score(features, models))
    )


def flag_last_hour(warehouse: Warehouse, as_of: datetime) -> DataFrame:
    """Score the last hour with the saved models and merge its outliers into the anomaly table.

    Returns all scored windows. Does not read history or modify models. Symbols without a model (all of
    them, if the model store is empty) are skipped and reported at ``unscored_report_location``.
    """
    windows = warehouse.read(ANALYTICS, as_utc(as_of) - LAST_HOUR)
    features = materialize(intraday_scoring_rows(windows, as_of))
    models = ForestStore(warehouse.models).load_for(features)
    unscored_df = (
        features.groupBy("symbol")
        .agg(expr("count(*) AS windows"))
        .join(models, "symbol", "left_anti")
    )
    write_report(
        unscored_df,
        unscored_report_location(warehouse, as_of),
        "symbols without a model",
    )
    scored_df = materialize(score_windows(features, models))
    outliers = anomaly_forest.select_outliers(scored_df).join(
        windows.select(*ANALYTICS.key, "window_end"), list(ANALYTICS.key)
    )
    merge_anomalies(warehouse.table(ANOMALIES), outliers, "forests")
    return scored_df


def unscored_report_location(warehouse: Warehouse, as_of: datetime) -> Location:
    """Return the location of the ``as_of`` run's report of symbols without a model and their window counts."""
    return (
        warehouse.report("symbols_without_model")
        / f"as_of={format_file_timestamp(as_of)}"
    )


def detect_anomalies(warehouse: Warehouse, as_of: datetime) -> DataFrame:
    """Train the forest models, then score the last hour and store its outliers."""
    train_forests(warehouse, as_of)
    return flag_last_hour(warehouse, as_of)
