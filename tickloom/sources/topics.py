"""Message topics backed by Kafka or a directory.

Both represent a message as an envelope of ``seq`` (sequence number; higher is later), ``arrived_at`` and
``payload``. A directory topic also works for records that another service lands from a stream.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import reduce
from typing import Protocol
from urllib.parse import urlsplit
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp, expr, monotonically_increasing_id

from tickloom.schemas import MESSAGES, POSITION_DECIMAL, TableSpec, to_ddl
from tickloom.sources.files import Location
from tickloom.sources.periods import create_empty_df

KAFKA_FORMAT = "kafka"

_STORED_ENVELOPE_COLUMNS = {**MESSAGES.columns, "message_id": "bigint"}


class Topic(Protocol):
    def stream(self) -> DataFrame:
        """Return a streaming DataFrame of message envelopes."""

    def publish(self, messages: DataFrame) -> None:
        """Publish the ``payload`` of each row as one unkeyed message."""


@dataclass(frozen=True)
class FolderTopic:
    """A topic that stores envelopes in Parquet files. ``batch_bytes`` limits the bytes read per micro-batch."""

    location: Location
    batch_bytes: int | None = None

    def read(self) -> DataFrame:
        return self._held().drop("message_id")

    def stream(self) -> DataFrame:
        return stream_files(self.location, MESSAGES, self.batch_bytes)

    def publish(self, messages: DataFrame) -> None:
        """Append messages with the current timestamp and sequence numbers above the stored maximum.

        If a ``message_id`` column is present, it determines the order, and previously published IDs are skipped.
        Concurrent publishers are not supported.
        """
        existing = (
            self._held()
            if self.location.children()
            else create_empty_df(self.location.spark, _STORED_ENVELOPE_COLUMNS)
        )
        (max_seq,) = existing.selectExpr("coalesce(max(seq), 0)").first()
        if "message_id" in messages.columns:
            messages = messages.join(existing, "message_id", "left_anti").orderBy(
                "message_id"
            )
        envelope_columns = {
            "seq": monotonically_increasing_id() + (max_seq + 1),
            "arrived_at": current_timestamp(),
            "payload": expr("binary(payload)"),
        }
        self.deliver(messages.withColumns(envelope_columns))

    def deliver(self, envelopes: DataFrame) -> None:
        """Append envelopes unchanged. The write is atomic, so a running stream never sees partial output."""
        dir_name = f"delivery-{uuid4().hex}"
        staging_dir = self.location / f"_{dir_name}"
        envelopes.write.parquet(staging_dir.path)
        staging_dir.rename(dir_name)

    def _held(self) -> DataFrame:
        reader = self.location.spark.read.schema(to_ddl(_STORED_ENVELOPE_COLUMNS))
        return reader.parquet(self.location.path, recursiveFileLookup=True)


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic, consumed from its latest offsets. Requires the ``spark-sql-kafka`` package.

    ``options`` are passed to the connector, for example ``maxOffsetsPerTrigger`` or security settings. Messages
    are ordered by timestamp, so the topic should use ``LogAppendTime``. Publishing has at-least-once semantics.
    """

    spark: SparkSession
    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict)

    def stream(self) -> DataFrame:
        options = {
            "subscribe": self.name,
            "startingOffsets": "latest",
            **self._connection(),
        }
        return kafka_to_envelopes(
            self.spark.readStream.format(KAFKA_FORMAT).options(**options).load()
        )

    def publish(self, messages: DataFrame) -> None:
        writer = (
            messages.selectExpr("payload AS value")
            .write.format(KAFKA_FORMAT)
            .mode("append")
        )
        writer.options(topic=self.name, **self._connection()).save()

    def _connection(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **self.options}


def open_topic(spark: SparkSession, uri: str, batch_limit: int | None = None) -> Topic:
    """Return a Kafka topic for a ``kafka://host:port/name`` URI, or a directory topic for any other ``uri``.

    ``batch_limit`` limits the micro-batch size, in messages for Kafka and in bytes for a directory.
    """
    parsed_uri = urlsplit(uri)
    if parsed_uri.scheme != "kafka":
        return FolderTopic(Location(spark, uri), batch_limit)
    options = {"maxOffsetsPerTrigger": str(batch_limit)} if batch_limit else {}
    return KafkaTopic(spark, parsed_uri.netloc, parsed_uri.path.strip("/"), options)


def kafka_to_envelopes(records: DataFrame) -> DataFrame:
    """Convert Kafka records to message envelopes.

    Offsets are not comparable across partitions, so ``seq`` starts with the broker timestamp.
    """
    timestamp_ms_expr = "greatest(unix_millis(timestamp), 0)"
    seq_expr = f"CAST(concat({timestamp_ms_expr}, lpad(partition, 5, '0'), lpad(offset, 19, '0')) AS {POSITION_DECIMAL})"
    return records.selectExpr(
        f"{seq_expr} AS seq", "timestamp AS arrived_at", "value AS payload"
    )


def concat_feeds(*feeds: DataFrame) -> DataFrame:
    """Union envelope feeds so that each feed's ``seq`` values sort after those of the previous feed."""
    if len(feeds) == 1:
        return feeds[0]
    return reduce(
        DataFrame.unionByName,
        (
            feed.withColumn("seq", expr(f"struct({index} AS feed, seq)"))
            for index, feed in enumerate(feeds)
        ),
    )


def stream_files(
    location: Location, spec: TableSpec, batch_bytes: int | None = None
) -> DataFrame:
    """Read a Parquet directory or single file as a stream, oldest files first."""
    reader = location.spark.readStream.schema(spec.ddl).option(
        "recursiveFileLookup", True
    )
    if batch_bytes:
        reader = reader.option("maxBytesPerTrigger", batch_bytes)
    # The file source only accepts directories and glob patterns, so match a single file with a glob.
    source = (
        location.parent / f"{{{location.name}}}" if location.is_file() else location
    )
    return reader.parquet(source.path).select(*spec.columns)
