"""Queries for feature engineering, isolation forests and the price model."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from tickloom.functions.numbers import snap_to_zero
from tickloom.functions.times import midnight_before
from tickloom.jobs import anomalies, prices
from tickloom.models import anomaly_forest, price_model
from tickloom.models.anomaly_forest import ForestStore
from tickloom.operators import features, monitoring, slices
from tickloom.operators.zscores import SCORE_COLUMNS
from tickloom.plans.reuse import materialize
from tickloom.queries.dataset import AS_OF, read, scratch_warehouse
from tickloom.schemas import (
    ANALYTICS,
    ANOMALIES,
    CENTS_DECIMAL,
    DAILY_SUMMARY,
    PREDICTIONS,
    RAW_TICKS,
)
from tickloom.settings import HISTORY_DAYS, LAST_DAY, LAST_HOUR


def daily_features(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Compute anomaly features for the last 30 days of bars."""
    return features.daily_features(
        slices.recent_bars(read(spark, data_dir, DAILY_SUMMARY), as_of)
    )


def intraday_features(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Compute anomaly features for the last hour of one-minute windows."""
    return features.intraday_features(
        slices.recent_windows(read(spark, data_dir, ANALYTICS), as_of, LAST_HOUR)
    )


def standardize_features(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Standardize the training rows and the last hour's rows using per-symbol scalers fitted on the training data."""
    warehouse = scratch_warehouse(spark, data_dir)
    training_df = anomalies.training_rows(warehouse, as_of)
    combined_df = training_df.withColumn(
        "row_set", expr("IF(feature_set = 'daily', 'daily', 'history')")
    ).unionByName(
        features.intraday_scoring_rows(warehouse.read(ANALYTICS), as_of).withColumn(
            "row_set", lit("recent")
        )
    )
    scaled_df = features.standardize(combined_df, features.fit_scalers(training_df))
    return scaled_df.select("row_set", "symbol", "row_time", *features.SCALED)


def iforest_train(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Train and save each symbol's daily and intraday isolation forests, and score their training rows."""
    warehouse = scratch_warehouse(spark, data_dir)
    training_df = anomalies.training_rows(warehouse, as_of)
    models = anomaly_forest.train(training_df)
    ForestStore(warehouse.models).save(models)
    return anomaly_forest.score(training_df, models).selectExpr(
        *features.MODEL_KEY,
        "row_time",
        "training_rows",
        "isolation_score",
        "threshold",
        "decision < 0 AS is_outlier",
    )


def iforest_score(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Score the last hour's one-minute windows with per-symbol forests trained only on earlier windows."""
    return _score_last_hour(spark, data_dir, as_of).select(
        "window_start",
        "symbol",
        *features.INTRADAY.columns,
        "isolation_score",
        "threshold",
        "decision",
        "is_anomaly",
    )


def classify_anomalies(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Classify each isolation forest outlier from the last hour as price volatility or a volume spike."""
    outliers = _score_last_hour(spark, data_dir, as_of).filter("is_anomaly")
    return outliers.select(
        "window_start",
        "symbol",
        "price_range_pct",
        "decision",
        "anomaly_score",
        "anomaly_type",
    )


def anomaly_model_store(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Save and reload all forests, and return each with the number of training scores changed by the round trip."""
    warehouse = scratch_warehouse(spark, data_dir)
    join_keys = list(features.MODEL_KEY)
    training_df = anomalies.training_rows(warehouse, as_of)
    store = ForestStore(warehouse.models)
    trained_models = anomaly_forest.train(training_df)
    store.save(trained_models)
    loaded_models = store.load()
    baseline_scores = materialize(
        anomaly_forest.score(training_df, trained_models).selectExpr(
            *training_df.columns, "isolation_score AS before"
        )
    )
    mismatch_counts = (
        anomaly_forest.score(baseline_scores, loaded_models)
        .groupBy(*join_keys)
        .agg(expr("count_if(isolation_score <> before) AS changed_scores"))
    )
    means = (snap_to_zero(mean).alias(mean) for mean in features.MEANS)
    return loaded_models.join(mismatch_counts, join_keys).select(
        *join_keys,
        "feature_names",
        "training_rows",
        "tree_count",
        *means,
        *features.SCALES,
        "threshold",
        "changed_scores",
    )


def anomaly_detection_job(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Run the anomaly job, and return the scored windows left-joined to the updated anomaly table."""
    warehouse = scratch_warehouse(spark, data_dir, ANOMALIES)
    join_keys = list(ANOMALIES.key)
    scored_df = anomalies.detect_anomalies(warehouse, as_of).select(
        *join_keys, "price_range_pct", "decision", "is_anomaly"
    )
    return scored_df.join(
        warehouse.read(ANOMALIES, as_of - LAST_HOUR).select(*join_keys, *SCORE_COLUMNS),
        join_keys,
        "left",
    )


def saved_forest_scoring_job(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Score the last hour with the forests saved a day earlier, and return each window with any stored anomaly.

    Windows whose symbol had no model at that time have null scaled features and a null decision.
    """
    warehouse = scratch_warehouse(spark, data_dir, ANOMALIES)
    join_keys = list(ANOMALIES.key)
    analytics = warehouse.read(ANALYTICS)
    store = ForestStore(warehouse.models)
    store.save(
        anomaly_forest.train(
            materialize(features.intraday_training_rows(analytics, as_of - LAST_DAY))
        )
    )
    scored_df = anomalies.flag_last_hour(warehouse, as_of).select(
        *join_keys, "training_rows", "decision"
    )
    scaled_df = features.INTRADAY.named(
        features.standardize(
            features.intraday_scoring_rows(analytics, as_of), store.scalers()
        )
    )
    windows = slices.recent_windows(analytics, as_of, LAST_HOUR)
    for details_df in (
        scored_df,
        scaled_df,
        warehouse.read(ANOMALIES, as_of - LAST_HOUR),
    ):
        windows = windows.join(details_df, join_keys, "left")
    return windows.select(
        *join_keys, "training_rows", *features.SCALED, "decision", *SCORE_COLUMNS
    )


def training_history_scan(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Read the last 30 days of the analytics table, or return an empty DataFrame if it does not exist."""
    return scratch_warehouse(spark, data_dir).read(
        ANALYTICS, midnight_before(as_of, HISTORY_DAYS)
    )


def assemble_features(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Assemble the price model's feature vectors for the last 30 days of stored one-minute windows."""
    history = training_history_scan(spark, data_dir, as_of)
    return price_model.with_features(history).select(
        "window_start", "symbol", "features"
    )


def price_model_train(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Train and save the price model, and return each training tick with its prediction."""
    warehouse = scratch_warehouse(spark, data_dir)
    model = prices.train_price_model(warehouse, as_of)
    return price_model.predict_ticks(
        model, warehouse.read(RAW_TICKS, midnight_before(as_of, HISTORY_DAYS))
    )


def price_predict(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Train and save the price model, then load it to backfill missing predictions for stored windows."""
    warehouse = scratch_warehouse(spark, data_dir, PREDICTIONS)
    prices.train_price_model(warehouse, as_of)
    return prices.predict_missing(warehouse).selectExpr(
        "symbol",
        "window_start",
        "event_time",
        f"CAST(avg_price AS {CENTS_DECIMAL}) AS avg_price",
        "predicted_price",
    )


def price_model_metrics(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Evaluate the price model on a holdout of ticks since the start of yesterday, training only on earlier ticks."""
    ticks = read(spark, data_dir, RAW_TICKS)
    split_time = midnight_before(as_of, 1)
    training_df = slices.filter_time_range(
        ticks, RAW_TICKS, midnight_before(as_of, HISTORY_DAYS), split_time
    )
    return price_model.holdout_metrics(
        training_df, slices.filter_time_range(ticks, RAW_TICKS, split_time)
    )


def stored_prediction_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the bias and error magnitude of stored predictions per symbol and day."""
    return monitoring.prediction_error(
        read(spark, data_dir, PREDICTIONS), read(spark, data_dir, ANALYTICS)
    )


def _score_last_hour(spark: SparkSession, data_dir: str, as_of: datetime) -> DataFrame:
    analytics = read(spark, data_dir, ANALYTICS)
    models = anomaly_forest.train(
        materialize(features.intraday_training_rows(analytics, as_of))
    )
    return anomalies.score_windows(
        features.intraday_scoring_rows(analytics, as_of), models
    )
