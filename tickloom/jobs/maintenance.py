"""Retention, compaction and backups."""

from collections.abc import Iterable, Mapping
from datetime import date, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame

from tickloom.functions.times import as_utc, midnight_before
from tickloom.plans.parallel import run_concurrently
from tickloom.schemas import MARKET_TABLES, RAW_TICKS, TABLES, TableSpec
from tickloom.settings import RETENTION
from tickloom.sources.files import Location
from tickloom.sources.outputs import replace_partition
from tickloom.sources.warehouse import Warehouse

_COMPLETE = "_COMPLETE"


def purge_expired(
    warehouse: Warehouse,
    as_of: datetime,
    retention: Mapping[str, timedelta] = RETENTION,
) -> dict[str, int]:
    """Delete rows strictly older than their table's retention period and return the deleted count per table."""
    purge_tasks = {
        name: partial(
            warehouse.table(TABLES[name]).delete_before,
            as_utc(as_of) - retention_period,
        )
        for name, retention_period in retention.items()
    }
    return dict(
        zip(
            purge_tasks,
            run_concurrently(warehouse.spark, purge_tasks.values()),
            strict=True,
        )
    )


def compact_ticks(warehouse: Warehouse, as_of: datetime) -> set[date]:
    """Merge corrections into the raw tick files for days before the ``as_of`` date and return the compacted dates."""
    return warehouse.table(RAW_TICKS).compact(until=midnight_before(as_of, 0))


def back_up(
    warehouse: Warehouse,
    backups: Location,
    day: date,
    specs: Iterable[TableSpec] = MARKET_TABLES,
) -> None:
    """Write a full snapshot of each table for ``day``, overwriting any existing snapshot for that day.

    Snapshots include sequence numbers and load IDs so that a restored table can still detect replays.
    """

    def write_snapshot(spec: TableSpec) -> None:
        snapshot = _snapshot_location(backups, spec, day)
        replace_partition(warehouse.read(spec, hidden=True), snapshot)
        (snapshot / _COMPLETE).write_once("")

    run_concurrently(warehouse.spark, [partial(write_snapshot, spec) for spec in specs])


def read_snapshot(backups: Location, spec: TableSpec, day: date) -> DataFrame:
    """Read a table's snapshot for ``day``. Raises ``FileNotFoundError`` if it is missing or incomplete."""
    return backups.spark.read.parquet(
        _require_complete_snapshot(backups, spec, day).path
    ).select(*spec.columns)


def restore(
    warehouse: Warehouse,
    backups: Location,
    day: date,
    specs: Iterable[TableSpec] = MARKET_TABLES,
) -> None:
    """Restore tables from their snapshots into a warehouse that does not contain them yet."""
    copy_tasks = [
        partial(
            warehouse.table(spec).copy_from,
            _require_complete_snapshot(backups, spec, day),
        )
        for spec in specs
    ]
    run_concurrently(warehouse.spark, copy_tasks)


def _snapshot_location(backups: Location, spec: TableSpec, day: date) -> Location:
    return backups / spec.name / f"snapshot_date={day}"


def _require_complete_snapshot(
    backups: Location, spec: TableSpec, day: date
) -> Location:
    snapshot = _snapshot_location(backups, spec, day)
    if not (snapshot / _COMPLETE).exists():
        raise FileNotFoundError(f"no complete snapshot at {snapshot.path}")
    return snapshot
