"""Streaming isolation forest scoring of per-minute statistics."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from tickloom.models import anomaly_forest
from tickloom.models.anomaly_forest import ForestStore
from tickloom.operators.features import INTRADAY, SORT_SPAN, intraday_features
from tickloom.plans.reuse import materialize
from tickloom.schemas import to_ddl
from tickloom.sources.periods import create_empty_df
from tickloom.sources.tables import Table
from tickloom.streaming.runner import MicroBatch, Progress, start_foreach_batch

_LAST_WINDOW_COLUMNS = {
    "symbol": "string",
    "window_start": "timestamp",
    "avg_volume": "bigint",
}


def start_forest_scoring(
    window_stats: DataFrame, store: ForestStore, scores_table: Table, config: Progress
) -> StreamingQuery:
    """Score a stream of window statistics with the intraday models. Rows must arrive in ``window_start`` order.

    Each batch reloads the models for its symbols, so retrained models take effect in the next batch.

    A window's volume change depends on the symbol's previous window, which may be in an earlier batch.
    Each batch therefore saves the latest window per symbol as state under the checkpoint. Writes
    alternate between two directories, so a retried batch reads the same input state.
    """
    spark = window_stats.sparkSession
    state_paths = [
        (config.checkpoint / f"last_windows_{slot}").claim().path for slot in range(2)
    ]

    def score_batch(batch: MicroBatch) -> None:
        if batch.number:
            previous_windows = spark.read.schema(to_ddl(_LAST_WINDOW_COLUMNS)).parquet(
                state_paths[(batch.number - 1) % 2]
            )
        else:
            previous_windows = create_empty_df(spark, _LAST_WINDOW_COLUMNS)
        combined_windows = batch.rows.unionByName(
            previous_windows, allowMissingColumns=True
        )
        features = intraday_features(combined_windows, SORT_SPAN).join(
            previous_windows, ["symbol", "window_start"], "left_anti"
        )
        model_input = materialize(INTRADAY.rows(features))
        scores = INTRADAY.named(
            anomaly_forest.score(model_input, store.load_for(model_input))
        )
        scores_table.upsert(anomaly_forest.classify(scores), batch.load_id)
        latest_windows = combined_windows.groupBy("symbol").agg(
            expr("max(window_start) AS window_start"),
            expr("max_by(avg_volume, window_start) AS avg_volume"),
        )
        latest_windows.write.mode("overwrite").parquet(state_paths[batch.number % 2])

    return start_foreach_batch(window_stats, score_batch, config)
