"""Multi-batch streaming tests covering late ticks, restarts and replayed micro-batches."""

import signal
import threading
import time
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    assert_same_rows,
    time_after_open,
    create_df,
    make_message,
    create_messages_df,
    run_sql,
    values,
)
from tickloom.jobs.ticks import merge_messages
from tickloom.models import anomaly_forest
from tickloom.models.anomaly_forest import ForestStore
from tickloom.operators.features import INTRADAY, intraday_features
from tickloom.queries import streams_sql
from tickloom.queries.dataset import read
from tickloom.schemas import (
    ANALYTICS,
    ANOMALIES,
    FIRED_ALERTS,
    FOREST_SCORES,
    LANDED_MESSAGES,
    LIVE_BARS,
    MESSAGES,
    PREDICTIONS,
    PREFERENCES,
    RAW_TICKS,
    TICK_LOG,
)
from tickloom.sources.corrections import Corrections
from tickloom.sources.topics import FolderTopic, kafka_to_envelopes, stream_files
from tickloom.sources.warehouse import Warehouse
from tickloom.streaming import forest, ingest
from tickloom.streaming.runner import (
    Progress,
    start_foreach_batch,
    start_parquet_sink,
    wait,
)


@pytest.fixture
def topic(folder) -> FolderTopic:
    return FolderTopic((folder / "topic").make_folder())


@pytest.fixture
def progress(folder) -> Progress:
    return Progress(folder / "checkpoint")


def delete_last_commit(config: Progress) -> None:
    """Delete the latest checkpoint commit to simulate a crash between writing a batch and committing it."""
    commits_dir = Path(config.checkpoint.path, "commits")
    last_batch_id = max(
        int(file.name) for file in commits_dir.iterdir() if file.name.isdigit()
    )
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


def test_subscription_resumes_from_checkpoint(spark, warehouse, topic, progress):
    landing_table = warehouse.table(LANDED_MESSAGES)
    topic.deliver(
        create_messages_df(
            spark,
            make_message(1, time_after_open(-1), 1.0),
            make_message(2, time_after_open(0), 1.0),
            make_message(2, time_after_open(0), 1.0),
        )
    )
    wait(
        ingest.start_landing(
            topic.stream(), landing_table, time_after_open(0), progress
        )
    )
    delete_last_commit(progress)
    topic.deliver(
        create_messages_df(
            spark,
            make_message(2, time_after_open(0), 1.0),
            {"seq": 3, "arrived_at": time_after_open(5)},
        )
    )
    wait(
        ingest.start_landing(
            topic.stream(), landing_table, time_after_open(days=1), progress
        )
    )
    assert values(landing_table.read(), "seq", "payload") == [
        (2, make_message(2, time_after_open(0), 1.0)["payload"]),
        (3, None),
    ]


def test_ingest_result_is_independent_of_batching_and_failures(
    spark, odd_dir, folder, progress, monkeypatch
):
    warehouse = Warehouse(spark, (folder / "warehouse").path, exports=odd_dir)
    warehouse.load(RAW_TICKS)
    topic = FolderTopic(folder / "topic", batch_bytes=1)
    messages_df = read(spark, odd_dir, MESSAGES)

    def run_ingest(*buckets: int) -> None:
        for bucket in buckets:
            topic.deliver(messages_df.filter(f"pmod(hash(seq), 3) = {bucket}"))
        wait(
            ingest.start_tick_ingest(
                topic.stream(), warehouse.table(RAW_TICKS), folder / "rejects", progress
            )
        )

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="AttributeError"
    ):
        patch.delattr(Corrections, "add")
        run_ingest(2, 0)
    run_ingest()
    delete_last_commit(progress)
    run_ingest(1)
    assert_same_rows(
        warehouse.read(RAW_TICKS), run_sql(streams_sql.INGESTED_TICKS, odd_dir)
    )
    rejects_df = spark.read.parquet((folder / "rejects").path)
    assert rejects_df.select("load_id").distinct().count() == 3
    assert rejects_df.count() == rejects_df.select("seq").distinct().count()


def test_correction_lowers_previously_written_high_price(
    spark, warehouse, topic, progress
):
    def ingest_and_read_bars(*messages: dict) -> list:
        topic.deliver(create_messages_df(spark, *messages))
        wait(ingest.start_live_bars(topic.stream(), warehouse, progress))
        return values(
            warehouse.read(LIVE_BARS),
            "tick_count",
            "open_price",
            "high_price",
            "close_price",
            "volume",
        )

    spike = make_message(2, time_after_open(1), 99.0)
    assert ingest_and_read_bars(
        make_message(1, time_after_open(), 10.0),
        spike,
        make_message(3, time_after_open(minutes=90), 11.0),
    ) == [(3, 10, 99, 11, 300)]
    delete_last_commit(progress)
    assert ingest_and_read_bars(
        make_message(4, time_after_open(1), 12.0, volume=1)
    ) == [(3, 10, 12, 11, 201)]
    assert ingest_and_read_bars(
        spike, make_message(5, time_after_open(minutes=-60), 9.0)
    ) == [(4, 9, 12, 11, 301)]


def test_live_bars_skip_logged_ticks_outside_batch_time_range(
    spark, warehouse, topic, progress
):
    for hour in range(4):
        messages = [
            make_message(99 * hour + n, time_after_open(3600 * hour + n), 10.0 + hour)
            for n in range(50)
        ]
        topic.deliver(create_messages_df(spark, *messages))
        wait(ingest.start_live_bars(topic.stream(), warehouse, progress))
        # Corrupt the logged rows so reading them fails. Only the Parquet footers with their time ranges stay readable.
        for file in Path(warehouse.table(TICK_LOG).location.path).glob(
            "period=*/*.parquet"
        ):
            data = file.read_bytes()
            footer_offset = len(data) - 8 - int.from_bytes(data[-8:-4], "little")
            file.write_bytes(data[:4] + bytes(footer_offset - 4) + data[footer_offset:])
            file.with_name(f".{file.name}.crc").unlink(missing_ok=True)
    assert values(
        warehouse.read(LIVE_BARS), "tick_count", "open_price", "close_price"
    ) == [(200, 10, 13)]


def test_later_correction_wins_despite_lower_offset_in_another_partition(
    spark, warehouse
):
    for second, partition, offset, price in [
        (0, 0, 900, 10.0),
        (59, 1, 5, 11.0),
        (0, 0, 900, 10.0),
    ]:
        record = {
            "timestamp": time_after_open(second),
            "partition": partition,
            "offset": offset,
        }
        record["value"] = make_message(0, time_after_open(), price)["payload"]
        kafka_df = create_df(
            spark,
            "value binary, partition int, offset bigint, timestamp timestamp",
            [record],
        )
        merge_messages(kafka_to_envelopes(kafka_df), warehouse.table(RAW_TICKS))
    assert values(warehouse.read(RAW_TICKS), "price") == [11.0]


def test_running_forest_stream_reloads_retrained_models(spark, folder, warehouse):
    def create_analytics_df(
        start_minute: int, end_minute: int, exponent: int, symbol: str = "AAA"
    ):
        volumes = {
            time_after_open(minutes=n): 9 + n**exponent
            for n in range(start_minute, end_minute)
        }
        rows = [
            {"symbol": symbol, "window_start": start, "avg_volume": volume}
            for start, volume in volumes.items()
        ]
        return create_df(spark, ANALYTICS, rows).coalesce(1)

    store = ForestStore(warehouse.models)
    scores_table = warehouse.table(FOREST_SCORES)
    constant_df = create_analytics_df(0, 9, 0).union(
        create_analytics_df(0, 9, 0, "IDLE")
    )
    input_dir = (folder / "inbox").make_folder()
    store.save(anomaly_forest.train(INTRADAY.rows(intraday_features(constant_df))))
    config = Progress(folder / "checkpoint", every=timedelta(milliseconds=200))
    query = forest.start_forest_scoring(
        stream_files(input_dir, ANALYTICS), store, scores_table, config
    )
    try:
        FolderTopic(input_dir).deliver(create_analytics_df(10, 11, 0))
        query.processAllAvailable()
        varied_features_df = INTRADAY.rows(
            intraday_features(create_analytics_df(0, 9, 3))
        )
        store.save(anomaly_forest.train(varied_features_df))
        FolderTopic(input_dir).deliver(create_analytics_df(11, 12, 0))
        query.processAllAvailable()
    finally:
        query.stop()
    # The first model was trained on identical rows, so it scores every row exactly at its threshold.
    assert [
        decision == 0
        for _, decision in values(scores_table.read(), "window_start", "decision")
    ] == [True, False]
    assert values(store.load_for(varied_features_df), "symbol") == ["AAA"]


def test_each_alert_fires_once(spark, warehouse, topic, progress):
    preferences_df = create_df(
        spark,
        PREFERENCES,
        [
            {
                "id": 1,
                "symbol": "AAA",
                "alert_price_above": "10",
                "alert_price_below": "5",
            }
        ],
    )
    for prices in ({1: 10.0, 2: 10.5, 3: 20.0}, {4: 30.0, 5: 4.0}):
        topic.deliver(
            create_messages_df(
                spark,
                *(
                    make_message(seq, time_after_open(-seq), price)
                    for seq, price in prices.items()
                ),
            )
        )
        wait(
            ingest.start_price_alerts(
                topic.stream(), preferences_df, warehouse.table(FIRED_ALERTS), progress
            )
        )
        delete_last_commit(progress)
    assert values(warehouse.read(FIRED_ALERTS), "side", "seq", "price") == [
        ("above", 2, 10.5),
        ("below", 5, 4.0),
    ]


def test_ingest_handles_extreme_timestamps(spark, folder, warehouse, topic, progress):
    east_tz = timezone(timedelta(hours=5))
    west_tz = timezone(timedelta(hours=-5))
    event_times = [
        datetime.min.replace(tzinfo=east_tz),
        datetime(1582, 10, 10, tzinfo=east_tz),
        datetime.max.replace(tzinfo=west_tz),
    ]
    for price in (1, 2):
        messages = [
            make_message(10 * price + index, event_time, price)
            | {"arrived_at": time_after_open()}
            for index, event_time in enumerate(event_times)
        ]
        topic.deliver(create_messages_df(spark, *messages))
        wait(
            ingest.start_tick_ingest(
                topic.stream(), warehouse.table(RAW_TICKS), folder / "rejects", progress
            )
        )
    assert values(warehouse.read(RAW_TICKS), "price") == [2, 2, 2]


def test_volume_change_state_persists_across_batches_and_restarts(
    spark, folder, warehouse, progress
):
    rows = [
        {
            "symbol": symbol,
            "window_start": time_after_open(minutes=minute),
            "avg_volume": 10 + minute**2,
        }
        for symbol, minutes in {"AAA": range(9), "GAPPY": (0, 1, 8)}.items()
        for minute in minutes
    ]
    features_df = INTRADAY.rows(intraday_features(create_df(spark, ANALYTICS, rows)))
    models = anomaly_forest.train(features_df)
    input_dir = folder / "inbox"
    ForestStore(warehouse.models).save(models)
    for start in (0, 3, 6):
        batch_rows = [
            row
            for row in rows
            if time_after_open(minutes=start)
            <= row["window_start"]
            < time_after_open(minutes=start + 3)
        ]
        create_df(spark, ANALYTICS, batch_rows).write.mode("append").parquet(
            input_dir.path
        )
        store = ForestStore(warehouse.models)
        scores_table = warehouse.table(FOREST_SCORES)
        wait(
            forest.start_forest_scoring(
                stream_files(input_dir, ANALYTICS), store, scores_table, progress
            )
        )
        if start == 3:
            delete_last_commit(progress)
    expected_df = anomaly_forest.classify(
        INTRADAY.named(anomaly_forest.score(features_df, models))
    )
    assert_same_rows(
        warehouse.read(FOREST_SCORES), expected_df.select(*FOREST_SCORES.columns)
    )


def test_one_failing_stream_stops_the_others(spark, folder, topic):
    topic.deliver(create_messages_df(spark, make_message(1, time_after_open(), 1.0)))
    config = Progress(folder / "checkpoint", every=timedelta(seconds=1))
    healthy_query = start_parquet_sink(
        topic.stream(), folder / "copy", config / "healthy"
    )
    with pytest.raises(StreamingQueryException, match="ZeroDivisionError"):
        wait(
            healthy_query,
            start_foreach_batch(
                topic.stream(), lambda batch: 1 / batch.number, config / "failing"
            ),
        )
    assert not healthy_query.isActive


def test_sigterm_lets_in_flight_batch_finish(spark, topic, folder):
    events, wait_started = [], threading.Event()

    def slow_sink(batch) -> None:
        wait_started.wait(60)
        signal.raise_signal(signal.SIGTERM)
        time.sleep(1)
        events.append(batch.rows.count())

    topic.deliver(create_messages_df(spark, make_message(1, time_after_open(), 1.0)))
    previous_handler = signal.signal(
        signal.SIGTERM, lambda signum, frame: events.append("handler")
    )
    try:
        query = start_foreach_batch(
            topic.stream(),
            slow_sink,
            Progress(folder / "checkpoint", timedelta(seconds=3)),
        )
        with pytest.raises(InterruptedError):
            wait(query, meanwhile=wait_started.set)
    finally:
        signal.signal(signal.SIGTERM, previous_handler)
    assert events == [1, "handler"]
    assert (folder / "checkpoint" / "commits" / "0").exists()
