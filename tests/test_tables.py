"""Tests for keyed tables: upserts, type coercion, retention and crash recovery."""

import math
import os
from dataclasses import replace
from datetime import timedelta
from decimal import Decimal
from functools import partial
from pathlib import Path

import pytest

from tests.support import (
    time_after_open,
    create_df,
    make_tick_rows,
    create_ticks_df,
    values,
)
from tickloom.jobs.ticks import NEWER_MESSAGE_CONDITION
from tickloom.plans.parallel import run_concurrently
from tickloom.schemas import ANOMALIES, PREDICTIONS, RAW_TICKS
from tickloom.sources.periods import PeriodPartitions
from tickloom.sources.tables import Table

UNROUNDED_ANOMALIES_SCHEMA = ANOMALIES.ddl.replace("decimal(10,4)", "double").replace(
    "decimal(10,2)", "double"
)


def list_data_files(table: Table) -> set[Path]:
    return set(Path(table.location.path).glob("period=*/*.parquet"))


def create_daily_ticks_df(spark, prices_by_day: dict[float, float]):
    return create_df(
        spark,
        RAW_TICKS,
        [
            row
            for day, price in prices_by_day.items()
            for row in make_tick_rows([price], start=time_after_open(days=day))
        ],
    )


def create_anomalies_df(spark, *rows: dict):
    return create_df(
        spark,
        UNROUNDED_ANOMALIES_SCHEMA,
        [
            {
                "window_start": time_after_open(),
                "window_end": time_after_open(60),
                **row,
            }
            for row in rows
        ],
    )


@pytest.fixture
def ticks(spark, warehouse) -> Table:
    table = warehouse.table(RAW_TICKS)
    table.upsert(
        create_daily_ticks_df(spark, {0: 1.0, 1: 2.0, 1.25: 2.5, 2: 3.0}), "load"
    )
    return table


def test_missing_table_reads_as_empty(warehouse):
    assert warehouse.read(RAW_TICKS).dtypes == list(RAW_TICKS.columns.items())
    assert warehouse.read(RAW_TICKS).isEmpty()


def test_create_preserves_existing_rows(ticks):
    assert ticks.create().read().count() == 4


def test_table_rejects_location_with_unrelated_content(spark, folder, ticks):
    existing_file = Path(folder.path, "precious.txt")
    existing_file.write_text("keep")
    with pytest.raises(FileExistsError):
        Table(RAW_TICKS, folder).upsert(create_ticks_df(spark, [1.0]), "load")
    with pytest.raises(ValueError, match="not a stock_predictions table"):
        Table(PREDICTIONS, ticks.location).delete_before(time_after_open(days=9))
    assert existing_file.exists()
    assert ticks.read().count() == 4


def test_copy_is_retryable_and_preserves_later_writes(spark, folder, warehouse):
    source = folder / "export"
    table = warehouse.table(RAW_TICKS)
    create_daily_ticks_df(spark, {0: 1.0, 1: 2.0}).write.parquet(source.path)
    table.copy_from(source)
    # Simulate a copy that crashed while moving files into the table.
    Path(table.location.path, "_copy_finished").unlink()
    min(list_data_files(table)).unlink()
    table.copy_from(source)
    table.upsert(create_daily_ticks_df(spark, {1: 5.0}), "later")
    table.copy_from(source)
    assert values(table.read(), "price") == [1.0, 5.0]


def test_time_range_read_prunes_partitions(ticks):
    filtered_df = ticks.read(time_after_open(days=1), time_after_open(days=1.25))
    assert values(filtered_df, "price") == [2.0]
    assert len(filtered_df.inputFiles()) == 1


@pytest.mark.parametrize("small_write_bytes", [0, 1 << 20])
def test_upsert_rewrites_only_partitions_with_updated_rows(
    spark, ticks, small_write_bytes, monkeypatch
):
    monkeypatch.setattr("tickloom.sources.periods.SMALL_WRITE_BYTES", small_write_bytes)
    ticks = Table(replace(RAW_TICKS, appends_corrections=False), ticks.location)
    files_before = list_data_files(ticks)
    batch_df = create_daily_ticks_df(spark, {0: 1.0, 1: None, 2.1: 4.0, 5: 5.0})
    assert ticks.upsert(batch_df, "load") == {
        "unchanged": 1,
        "updated": 1,
        "inserted": 2,
    }
    assert values(ticks.read(), "price") == [None, 1.0, 2.5, 3.0, 4.0, 5.0]
    assert [file.parent.name for file in files_before - list_data_files(ticks)] == [
        "period=2024-03-15"
    ]

    files_after = list_data_files(ticks)
    assert +ticks.upsert(batch_df, "load") == {"unchanged": 4}
    assert list_data_files(ticks) == files_after
    assert not list(Path(ticks.location.path).glob("_rewrites/*"))


def test_duplicates_and_corrections_do_not_rewrite_partitions_until_compaction(
    spark, ticks
):
    files_before = list_data_files(ticks)
    for seq, prices_by_day in enumerate([{0: 1.0, 1: 7.0}, {1: 8.0, 2: None}]):
        ticks.upsert(
            create_daily_ticks_df(spark, prices_by_day).selectExpr(
                "*", f"{seq}L AS seq"
            ),
            "load",
            when=NEWER_MESSAGE_CONDITION,
        )
    assert list_data_files(ticks) == files_before
    assert values(ticks.read(), "price") == [None, 1.0, 2.5, 8.0]

    assert [ticks.compact(until=time_after_open(days=1.5)) for _ in range(2)] == [
        {time_after_open().date(), time_after_open(days=1).date()},
        set(),
    ]
    assert values(spark.read.parquet(ticks.location.path), "price") == [
        1.0,
        2.5,
        3.0,
        8.0,
    ]
    ticks.upsert(create_daily_ticks_df(spark, {1: 9.0}), "load")
    assert values(ticks.read(), "price") == [None, 1.0, 2.5, 9.0]


def test_purge_deletes_expired_corrections_and_retains_newer_ones(spark, ticks):
    ticks.upsert(
        create_daily_ticks_df(spark, {0: 5.0, 1: 6.0, 1.25: 7.0, 2: 8.0}), "load"
    )
    assert ticks.delete_before(time_after_open(days=1.1)) == 2
    assert values(ticks.read(), "price") == [7.0, 8.0]


def test_concurrent_upserts_do_not_lose_writes(spark, warehouse):
    def write(writer_id: int) -> None:
        anomalies_df = create_anomalies_df(
            spark,
            {"symbol": "SHARED", "anomaly_score": float(writer_id)},
            {"symbol": str(writer_id)},
        )
        warehouse.table(ANOMALIES).upsert(anomalies_df, f"writer-{writer_id}")

    run_concurrently(spark, [partial(write, writer_id) for writer_id in range(4)])
    assert values(warehouse.read(ANOMALIES), "symbol") == ["0", "1", "2", "3", "SHARED"]


def test_writer_times_out_on_active_lock_and_ignores_stale_lock(
    spark, ticks, monkeypatch
):
    monkeypatch.setattr("tickloom.sources.locks.PATIENCE", timedelta(0))
    with ticks.held(), pytest.raises(TimeoutError):
        ticks.delete_before(time_after_open(days=1))
    stale_lock = Path(ticks.location.path, "_writers", "abandoned")
    stale_lock.touch()
    os.utime(stale_lock, (0, 0))
    assert ticks.delete_before(time_after_open(days=1)) == 1


def test_older_message_does_not_overwrite_newer_message(spark, ticks):
    for seq, price in ((5, 7.0), (9, 7.0), (6, 8.0)):
        ticks.upsert(
            create_ticks_df(spark, [price]).selectExpr("*", f"{seq}L AS seq"),
            "load",
            when=NEWER_MESSAGE_CONDITION,
        )
    assert values(
        ticks.read(until=time_after_open(1), hidden=True), "seq", "price"
    ) == [(9, 7.0)]


def test_values_are_rounded_or_rejected_but_never_truncated(spark, warehouse):
    scores = {
        "HALF": 1.005,
        "WIDEST": 99999999.994,
        "📈" * 10: -2.675,
        "WIDE": 99999999.995,
        "NAN": math.nan,
        "ELEVENCHARS": 1.0,
        None: 1.0,
    }
    table = warehouse.table(ANOMALIES)
    table.upsert(
        create_anomalies_df(
            spark,
            *(
                {"symbol": symbol, "anomaly_score": score}
                for symbol, score in scores.items()
            ),
        ),
        "load",
    )
    assert values(table.read(), "anomaly_score") == [
        Decimal("-2.68"),
        Decimal("1.01"),
        Decimal("99999999.99"),
    ]
    assert values(table.refused("load"), "symbol", "refusal") == [
        (None, "missing_value"),
        ("ELEVENCHARS", "too_long"),
        ("NAN", "out_of_range"),
        ("WIDE", "out_of_range"),
    ]


def test_append_is_idempotent_per_load_id(spark, warehouse):
    table = warehouse.table(PREDICTIONS)
    rows = [{"symbol": "A", "event_time": time_after_open()}] * 2 + [
        {"symbol": "A", "event_time": time_after_open(days=1)},
        {},
    ]
    table.append(create_df(spark, PREDICTIONS, rows), "first")
    table.append(create_df(spark, PREDICTIONS, rows[:1]), "second")
    table.append(create_df(spark, PREDICTIONS, rows), "second")
    table.append(create_df(spark, PREDICTIONS, []), "third")
    assert values(table.read(hidden=True), "load_id") == ["first"] * 4 + ["second"] * 4


def test_only_rows_strictly_before_the_cutoff_are_deleted(spark, warehouse):
    table = warehouse.table(PREDICTIONS)
    event_times = [
        time_after_open(days=-9),
        time_after_open(-1e-6),
        time_after_open(),
        time_after_open(),
        time_after_open(days=400),
        None,
    ]
    table.append(
        create_df(
            spark,
            PREDICTIONS,
            [{"event_time": event_time} for event_time in event_times],
        ),
        "load",
    )
    assert [
        table.delete_before(time_after_open()),
        table.delete_before(time_after_open()),
    ] == [2, 0]
    assert values(spark.read.parquet(table.location.path), "event_time") == [
        None,
        time_after_open(),
        time_after_open(),
        time_after_open(days=400),
    ]


def test_partition_rewrite_recovers_from_crash_between_delete_and_move(
    ticks, warehouse, monkeypatch
):
    def fail_during_publish(partitions, staging_dir):
        for file in list_data_files(ticks):
            if file.parent.name == "period=2024-03-15":
                file.unlink()
        raise OSError("power cut")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setattr(PeriodPartitions, "_publish", fail_during_publish)
        ticks.delete_before(time_after_open(days=1.1))
    assert values(
        warehouse.read(RAW_TICKS, since=time_after_open(days=1)), "price"
    ) == [2.5, 3.0]
    warehouse.table(RAW_TICKS).delete_before(time_after_open(days=1.1))
    assert values(ticks.read(), "price") == [2.5, 3.0]

    warehouse.table(RAW_TICKS).delete_before(time_after_open(days=1.5))
    assert values(warehouse.table(RAW_TICKS).create().read(), "price") == [3.0]
