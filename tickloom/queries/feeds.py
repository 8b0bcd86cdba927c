"""Queries that decode, validate and publish messages and vendor data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tickloom.functions.times import parse_iso
from tickloom.jobs.history import extract_valid_bars
from tickloom.jobs.ticks import (
    RESULT_TOPICS,
    collect_quotes,
    publish_results,
    publish_ticks,
)
from tickloom.operators import messages, monitoring, vendor
from tickloom.queries.dataset import read
from tickloom.schemas import MESSAGES, RAW_TICKS, VENDOR_BARS, VENDOR_QUOTES
from tickloom.sources.files import create_temp_dir
from tickloom.sources.topics import FolderTopic


def parse_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every delivered message into a tick, with nulls for unparseable fields."""
    return messages.parse_ticks(read(spark, data_dir, MESSAGES).drop("arrived_at"))


def parse_ticks_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and deduplicate messages, returning a valid tick or a rejection reason for each."""
    return (
        messages.validate_ticks(read(spark, data_dir, MESSAGES).drop("arrived_at"))
        .drop("payload")
        .distinct()
    )


def feed_health_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly volume, error and latency metrics for the tick feed."""
    return monitoring.feed_health(read(spark, data_dir, MESSAGES))


def normalize_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a tick or a failure reason for each vendor quote request."""
    return vendor.validate_quotes(read(spark, data_dir, VENDOR_QUOTES))


def normalize_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid bars from every history download, with typed columns and the price change."""
    report_location = create_temp_dir(spark, "reports") / "download_faults"
    return extract_valid_bars(
        read(spark, data_dir, VENDOR_BARS), report_location
    ).distinct()


def quote_collection_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish valid vendor quotes as tick messages, and return the decoded messages."""
    temp_dir = create_temp_dir(spark, "quotes")
    topic = FolderTopic(temp_dir / "raw-data")
    collect_quotes(
        read(spark, data_dir, VENDOR_QUOTES), topic, temp_dir / "failed_fetches"
    )
    return messages.parse_ticks(topic.read().select("payload")).select(
        *messages.TICK_COLUMNS
    )


def tick_json_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every stored tick as a JSON message, and return each message with its decoded values."""
    topic = FolderTopic(create_temp_dir(spark, "topics") / "raw-data")
    publish_ticks(read(spark, data_dir, RAW_TICKS), topic)
    parsed_df = messages.parse_ticks(
        topic.read().selectExpr("payload", "string(payload) AS message")
    )
    return parsed_df.select(
        "symbol", "event_time", "message", "timestamp_text", *messages.MEASURE_TYPES
    )


def result_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish per-minute statistics and anomalies to their topics, and return each message with its primary metric."""
    temp_dir = create_temp_dir(spark, "topics")
    topics = {name: FolderTopic(temp_dir / name) for name in RESULT_TOPICS}
    publish_results(read(spark, data_dir, RAW_TICKS), topics)

    def decode_topic(name: str, time_field: str, value_field: str) -> DataFrame:
        body_expr = f"from_json(string(payload), 'symbol STRING, {time_field} STRING, {value_field} DOUBLE') AS body"
        parsed_df = (
            topics[name]
            .read()
            .selectExpr(f"'{name}' AS topic", "string(payload) AS message", body_expr)
        )
        event_time = parse_iso(f"body.{time_field}").alias("event_time")
        return parsed_df.select(
            "topic",
            "body.symbol",
            event_time,
            "message",
            expr(f"body.{value_field} AS main_value"),
        )

    statistics = decode_topic("processed-data", "window_start", "avg_price")
    return statistics.union(decode_topic("anomalies", "event_time", "anomaly_score"))
