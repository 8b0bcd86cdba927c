"""Round-trip tests for CSV files, databases and topics."""

from datetime import date
from pathlib import Path

import pytest

from tests.support import (
    assert_same_rows,
    time_after_open,
    create_df,
    make_message,
    create_messages_df,
    create_ticks_df,
    values,
)
from tickloom.jobs.exports import export_csv
from tickloom.jobs.ticks import publish_ticks
from tickloom.schemas import ANOMALIES, DAILY_SUMMARY, LANDED_MESSAGES
from tickloom.sources.csv_files import read_csv
from tickloom.sources.files import StagedWrites, create_temp_dir
from tickloom.sources.topics import (
    FolderTopic,
    KafkaTopic,
    concat_feeds,
    kafka_to_envelopes,
    open_topic,
)


def test_csv_round_trip_preserves_special_strings(spark, folder):
    texts = [
        None,
        "",
        " ",
        " a ",
        "a,b",
        '"',
        '""',
        'a"b\\',
        "\\",
        "\\N",
        "#x",
        "a\nb",
        "a\r\nb",
        "\r",
        "\t",
        "null",
        "📈é",
        "\ufeffx",
    ]
    df = create_df(
        spark,
        "text string, time timestamp, last string",
        [{"text": text, "time": time_after_open(1e-6), "last": text} for text in texts]
        + [{}],
    )
    (target,) = export_csv({"texts": df}, folder, time_after_open()).values()
    assert_same_rows(read_csv(target, df.schema), df)


def test_exports_are_ordered_timestamped_and_skipped_when_empty(spark, folder):
    numbers_df = (
        spark.range(5)
        .selectExpr("id", "string(NULL) AS note")
        .repartition(3)
        .orderBy("id", ascending=False)
    )
    for as_of in (time_after_open(), time_after_open(days=1), time_after_open(days=1)):
        export_paths = export_csv(
            {"numbers": numbers_df, "nothing": numbers_df.filter("id > 9")},
            folder / "new",
            as_of,
        )
    assert sorted(path.name for path in Path(folder.path).glob("new/*.csv")) == [
        "numbers_20240314_093000.csv",
        "numbers_20240315_093000.csv",
    ]
    parts = [
        part.read_text().splitlines()
        for part in sorted(Path(export_paths["numbers"].path).glob("*.csv"))
    ]
    assert {part[0] for part in parts} == {"id,note"}
    assert [line for part in parts for line in part[1:]] == [
        "4,",
        "3,",
        "2,",
        "1,",
        "0,",
    ]


def test_export_does_not_overwrite_unrelated_file(spark, folder):
    existing_file = Path(folder.path, "numbers_20240314_093000.csv")
    existing_file.write_text("keep")
    with pytest.raises(FileExistsError):
        export_csv({"numbers": spark.range(1)}, folder, time_after_open())
    assert existing_file.read_text() == "keep"


def test_staged_writes_are_pending_only_when_complete_and_deleted_only_by_owner(folder):
    previous_run = StagedWrites(folder)
    current_run = StagedWrites(folder)
    with previous_run.new() as previous_dir, current_run.new() as current_dir:
        assert current_run.pending() == []
    with pytest.raises(ZeroDivisionError), current_run.new() as failed_dir:
        (failed_dir / "rows").write_once(str(1 / 0))
    assert {staging_dir.name for staging_dir in current_run.pending()} == {
        previous_dir.name,
        current_dir.name,
    }
    for staging_dir in current_run.pending():
        current_run.retire(staging_dir)
    assert (current_run.pending(), folder.children()) == ([], [previous_dir])


def test_publish_deduplicates_by_message_id_and_preserves_order(spark, folder):
    topic = FolderTopic(folder / "topic")

    def publish(*ids: int) -> None:
        rows = [
            {"message_id": message_id, "payload": str(message_id)} for message_id in ids
        ]
        topic.publish(create_df(spark, "message_id bigint, payload string", rows))

    publish(2, 1)
    publish_ticks(create_ticks_df(spark, [1.0, 1.0]), topic)
    publish(4, 2, 3)
    published = dict(values(topic.read(), "seq", "payload"))
    assert b"".join(payload[:1] for payload in published.values()) == b"12{{34"


def test_concat_feeds_preserves_feed_order(spark):
    feeds = create_messages_df(
        spark, make_message(9, time_after_open(1), 1.0)
    ), create_messages_df(spark, make_message(1, time_after_open(2), 1.0))
    assert [
        row.arrived_at.second for row in concat_feeds(*feeds).orderBy("seq").collect()
    ] == [1, 2]


def test_kafka_envelopes_have_unique_sequence_numbers_in_timestamp_order(spark):
    assert open_topic(spark, "kafka://a:1,b:2/raw", 50) == KafkaTopic(
        spark, "a:1,b:2", "raw", {"maxOffsetsPerTrigger": "50"}
    )
    ordered_records = [
        (0, 0, 899),
        (0, 0, 2**63 - 1),
        (0, 1, 4),
        (0, 10, 0),
        (0.001, 0, 900),
        (59, 1, 5),
    ]
    rows = [
        {
            "timestamp": time_after_open(second),
            "partition": partition,
            "offset": offset,
            "value": bytes([index]),
        }
        for index, (second, partition, offset) in enumerate(ordered_records)
    ]
    envelopes_df = kafka_to_envelopes(
        create_df(
            spark,
            "value binary, partition int, offset bigint, timestamp timestamp",
            rows,
        )
    )
    assert envelopes_df.dtypes == list(LANDED_MESSAGES.columns.items())
    assert b"".join(dict(values(envelopes_df, "seq", "payload")).values()) == bytes(
        range(len(rows))
    )


def test_temp_dirs_are_created_under_checkpoint_dir(spark):
    assert create_temp_dir(spark, "test").path.startswith(
        spark.sparkContext.getCheckpointDir()
    )
