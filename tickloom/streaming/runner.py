"""Utilities for starting, awaiting and stopping streaming queries."""

import signal
import threading
import time
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace
from datetime import timedelta
from typing import Self
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tickloom.functions.times import duration_text
from tickloom.session import is_local_mode, settings_applied, get_unset_defaults
from tickloom.sources.files import Location

_STREAMING = "org.apache.spark.sql.execution.streaming"

# A query processing a backlog holds state for all of its windows at once, so keep that state off-heap.
CLUSTER_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": f"{_STREAMING}.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # With fallocate, each partition's state store preallocates megabytes of disk regardless of its size.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}
# Spark's defaults would create 200 state stores on one machine and spawn a process for each file rename.
SINGLE_PROCESS_SETTINGS = {
    "spark.sql.shuffle.partitions": "8",
    "spark.sql.streaming.checkpointFileManagerClass": (
        f"{_STREAMING}.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}

_POLL_SECONDS = 0.2
_GRACE_PERIOD = timedelta(minutes=1)


@dataclass(frozen=True)
class Progress:
    """Checkpoint location and trigger interval for a streaming query.

    If ``every`` is set, the query runs one batch per interval until stopped. Otherwise it processes
    all available data and terminates.
    """

    checkpoint: Location
    every: timedelta | None = None

    def __truediv__(self, output: str) -> Self:
        """Return a config with a separate checkpoint subdirectory for one output of a multi-output job."""
        return replace(self, checkpoint=self.checkpoint / output)


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch passed to a sink. A retried batch has the same ``number`` and ``load_id``."""

    rows: DataFrame
    number: int
    load_id: str


def get_load_id_prefix(config: Progress) -> str:
    """Return the load ID prefix shared by all batches under this checkpoint, creating it on first use."""
    return (config.checkpoint / "load_prefix").write_once(f"stream-{uuid4().hex[:12]}-")


def start_foreach_batch(
    stream: DataFrame, sink: Callable[[MicroBatch], object], config: Progress
) -> StreamingQuery:
    """Start a query that passes each batch to ``sink``, which must be idempotent and consume the entire batch."""
    prefix = get_load_id_prefix(config)
    # A stateful query disables adaptive query execution (AQE) in its session, but the sink's jobs need it.
    aqe_settings = {
        key: stream.sparkSession.conf.get(key) for key in ["spark.sql.adaptive.enabled"]
    }

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with settings_applied(batch_df.sparkSession, aqe_settings):
            sink(MicroBatch(batch_df, batch_id, f"{prefix}{batch_id}"))

    return _start_query(stream.writeStream.foreachBatch(process_batch), config)


def start_parquet_sink(
    stream: DataFrame, folder: Location, config: Progress
) -> StreamingQuery:
    """Append the stream to a Parquet directory with exactly-once semantics."""
    return _start_query(
        stream.writeStream.format("parquet").option("path", folder.path), config
    )


def wait(
    *queries: StreamingQuery, meanwhile: Callable[[], object] = lambda: None
) -> None:
    """Block until all queries terminate, calling ``meanwhile`` on each poll.

    If a query fails or the process receives SIGINT or SIGTERM, the remaining queries are stopped gracefully.
    """
    with _defer_signals() as received_signals:
        try:
            active_queries = queries
            while active_queries and not received_signals:
                meanwhile()
                active_queries = [
                    query
                    for query in active_queries
                    if not query.awaitTermination(_POLL_SECONDS)
                ]
        finally:
            stop(*queries)


def stop(*queries: StreamingQuery, grace_period: timedelta = _GRACE_PERIOD) -> None:
    """Stop queries between batches if possible. An interrupted batch is reprocessed on restart."""
    deadline = time.monotonic() + grace_period.total_seconds()
    for query in queries:
        while (
            query.isActive
            and query.status["isTriggerActive"]
            and time.monotonic() < deadline
        ):
            time.sleep(_POLL_SECONDS)
        query.stop()


def _start_query(writer: DataStreamWriter, config: Progress) -> StreamingQuery:
    trigger_options = (
        {"processingTime": duration_text(config.every)}
        if config.every is not None
        else {"availableNow": True}
    )
    spark = config.checkpoint.spark
    defaults = SINGLE_PROCESS_SETTINGS if is_local_mode(spark) else CLUSTER_SETTINGS
    with settings_applied(spark, get_unset_defaults(spark, defaults)):
        return (
            writer.option("checkpointLocation", config.checkpoint.path)
            .trigger(**trigger_options)
            .start()
        )


@contextmanager
def _defer_signals() -> Iterator[list[int]]:
    """Defer SIGINT and SIGTERM until the block exits, then re-raise the first signal received.

    A handler that raised during a JVM call would prevent a graceful shutdown of the queries.
    """
    received_signals: list[int] = []
    signums = (
        (signal.SIGINT, signal.SIGTERM)
        if threading.current_thread() is threading.main_thread()
        else ()
    )
    previous_handlers = {
        signum: signal.signal(signum, lambda sig, frame: received_signals.append(sig))
        for signum in signums
    }
    try:
        yield received_signals
    finally:
        for signum, handler in previous_handlers.items():
            signal.signal(signum, handler or signal.SIG_DFL)
    if received_signals:
        signal.raise_signal(received_signals[0])
        raise InterruptedError("the streams were stopped by a signal")
