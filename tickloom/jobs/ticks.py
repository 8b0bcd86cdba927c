"""Tick ingestion and publishing: collect quotes, merge messages and publish to topics."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tickloom.operators.messages import (
    filter_valid_ticks,
    deduplicate_ticks,
    row_to_json,
    tick_to_json,
    validate_ticks,
)
from tickloom.operators.vendor import validate_quotes, filter_invalid, filter_valid
from tickloom.operators.windows import window_stats
from tickloom.operators.zscores import zscore_anomalies
from tickloom.plans.parallel import run_concurrently
from tickloom.plans.reuse import materialize
from tickloom.sources.files import Location
from tickloom.sources.outputs import write_report
from tickloom.sources.tables import Table
from tickloom.sources.topics import Topic

# Overwrite a stored tick only if it came from an earlier message or has no sequence number.
NEWER_MESSAGE_CONDITION = "old.seq IS NULL OR new.seq > old.seq"

RESULT_TOPICS = {"processed-data": window_stats, "anomalies": zscore_anomalies}


def collect_quotes(
    responses: DataFrame, topic: Topic, failure_report: Location
) -> None:
    """Publish one tick message per successful fetch, identified by ``fetch_id``, and report the failed fetches."""
    fetches = materialize(validate_quotes(responses))
    write_report(
        filter_invalid(fetches).select("fetch_id", "symbol", "event_time", "failure"),
        failure_report,
        "failed fetches",
    )
    topic.publish(
        filter_valid(fetches).select(
            expr("fetch_id AS message_id"), tick_to_json().alias("payload")
        )
    )


def publish_ticks(ticks: DataFrame, topic: Topic) -> None:
    """Publish stored ticks as JSON messages, for example to replay them into the raw topic."""
    topic.publish(ticks.select(tick_to_json().alias("payload")))


def publish_results(ticks: DataFrame, topics: Mapping[str, Topic]) -> None:
    """Publish minute statistics and z-score anomalies as JSON to their respective ``RESULT_TOPICS``."""

    def publish(name: str) -> None:
        result_df = RESULT_TOPICS[name](ticks)
        topics[name].publish(result_df.select(row_to_json(result_df).alias("payload")))

    run_concurrently(
        ticks.sparkSession, [partial(publish, name) for name in RESULT_TOPICS]
    )


def merge_messages(messages: DataFrame, tick_table: Table) -> DataFrame:
    """Upsert a batch of messages into the raw tick table with last-write-wins semantics.

    Returns each key's stored row with its ``seq``, its number of ``writes`` and the ``outcome``.
    """
    deduplicated_df = deduplicate_ticks(
        filter_valid_ticks(validate_ticks(messages.select("seq", "payload"))).distinct()
    )
    return tick_table.upsert_reporting(
        deduplicated_df, "ingest", when=NEWER_MESSAGE_CONDITION, notes=["writes"]
    )


def report_rejects(validated_df: DataFrame, folder: Location) -> None:
    """Write a deduplicated report of rejected messages with their rejection reasons and raw payloads."""
    rejects = validated_df.filter("reject_reason IS NOT NULL").select(
        "seq", "arrived_at", "reject_reason", "payload"
    )
    write_report(rejects.distinct(), folder, "rejected messages")
