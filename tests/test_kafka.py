"""Tests for Kafka connector usage, run against a fake data source that needs no broker."""

import json

import pytest
from pyspark.sql.datasource import (
    DataSource,
    DataSourceWriter,
    SimpleDataSourceStreamReader,
    WriterCommitMessage,
)

from tests.support import time_after_open, create_ticks_df, values
from tickloom.jobs.ticks import publish_ticks
from tickloom.operators.messages import parse_timed_ticks
from tickloom.sources.files import Location
from tickloom.sources.topics import open_topic
from tickloom.streaming.runner import Progress, start_parquet_sink, wait


@pytest.fixture
def session(spark, tmp_path, monkeypatch):
    """Return a session with a fake Kafka connector that stores one topic and the connector options in files."""
    log_path = tmp_path / "log"
    arrived_at = time_after_open()

    class FakeKafkaWriter(DataSourceWriter):
        def write(self, rows):
            log_path.write_text(json.dumps([row.asDict() for row in rows]))
            return WriterCommitMessage()

    class FakeKafkaStreamReader(SimpleDataSourceStreamReader):
        def initialOffset(self):
            return {"next": 0}

        def read(self, start):
            messages = json.loads(log_path.read_text())
            rows = [
                (row["value"].encode(), 0, offset, arrived_at)
                for offset, row in enumerate(messages)
            ]
            return iter(rows[start["next"] :]), {"next": len(rows)}

    class FakeKafkaDataSource(DataSource):
        def schema(self):
            return "value binary, partition int, offset bigint, timestamp timestamp"

        def writer(self, schema, overwrite):
            (tmp_path / "producer").write_text(json.dumps(dict(self.options)))
            return FakeKafkaWriter()

        def simpleStreamReader(self, schema):
            (tmp_path / "consumer").write_text(json.dumps(dict(self.options)))
            return FakeKafkaStreamReader()

    spark.dataSource.register(FakeKafkaDataSource)
    monkeypatch.setattr(
        "tickloom.sources.topics.KAFKA_FORMAT", FakeKafkaDataSource.name()
    )
    return spark


def test_ticks_are_published_without_keys_and_consumed_from_latest_offsets(
    session, tmp_path
):
    folder = Location(session, str(tmp_path))
    topic = open_topic(session, "kafka://broker:9092/raw", batch_limit=50)
    publish_ticks(create_ticks_df(session, [1.5, 2.5]).coalesce(1), topic)
    wait(
        start_parquet_sink(
            parse_timed_ticks(topic.stream()),
            folder / "ticks",
            Progress(folder / "checkpoint"),
        )
    )

    messages, producer_options, consumer_options = (
        json.loads((tmp_path / name).read_text())
        for name in ("log", "producer", "consumer")
    )
    assert [list(row) for row in messages] == [["value"], ["value"]]
    assert (
        producer_options.items()
        >= {"kafka.bootstrap.servers": "broker:9092", "topic": "raw"}.items()
    )
    assert (
        consumer_options.items()
        >= {
            "subscribe": "raw",
            "startingoffsets": "latest",
            "maxoffsetspertrigger": "50",
        }.items()
    )
    assert values(session.read.parquet((folder / "ticks").path), "price") == [1.5, 2.5]
