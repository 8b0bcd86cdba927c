"""Typed, keyed Parquet tables partitioned by day or month.

A table is a standard partitioned Parquet dataset that any engine can read. All changes go through
Spark's writer: new keys are appended, and only partitions containing updated rows are overwritten.
Frequently corrected tables also append their updates (merge-on-read); other engines see them after compaction.
An exclusive lock serializes writers.
"""

import logging
from collections import Counter
from collections.abc import Collection, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date, datetime, timedelta
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_set,
    count_if,
    expr,
    greatest,
    least,
    lit,
    trunc,
    unix_micros,
)

from tickloom.functions.times import as_utc, floor_time, utc_date
from tickloom.operators.constraints import cast_to_schema, with_rejection_reason
from tickloom.operators.merging import OUTCOMES, resolve_upserts
from tickloom.operators.slices import in_windows, time_bound, filter_time_range
from tickloom.plans.reuse import materialize_with_metrics
from tickloom.plans.skew import fits_broadcast, estimate_total_bytes
from tickloom.schemas import TableSpec, to_ddl
from tickloom.sources.corrections import Corrections
from tickloom.sources.files import Location
from tickloom.sources.locks import exclusive
from tickloom.sources.periods import (
    PeriodPartitions,
    is_small_write,
    repartition_for_write,
)

log = logging.getLogger(__name__)

# Sentinel partition value for rows without a date or timestamp.
UNDATED_PERIOD = date.max
# A merge reads only the time buckets of this size that contain incoming rows.
_TIME_BUCKET = timedelta(minutes=10)


@dataclass(frozen=True)
class _PreparedLoad:
    """Validated rows cast to the storage schema, with metrics collected in a single pass."""

    rows: DataFrame
    count: int
    size: int
    periods: set[date]
    in_time_span: Column


class Table:
    """A partitioned Parquet table.

    In addition to the declared columns, each row has the spec's hidden columns, its ``period``, and the
    ``load_id`` of the load that last wrote it.
    """

    def __init__(self, spec: TableSpec, location: Location):
        self.spec = spec
        self.location = location
        self._spark = location.spark
        self._stored_types = {**spec.columns, **spec.hidden, "load_id": "string"}
        self._declaration = location / "_columns"
        self._folders = PeriodPartitions(location, self._stored_types)
        self._corrections = Corrections(
            location / "_corrections", self._stored_types, spec.key
        )

    def exists(self) -> bool:
        return self._declaration.exists()

    def create(self) -> Self:
        """Create the table if it does not exist, and recover any interrupted overwrite.

        A directory with unrelated content is rejected, so that a wrong path is never overwritten.
        """
        with self.held():
            return self

    @contextmanager
    def held(self) -> Iterator[None]:
        """Create or recover the table as in ``create``, and hold its write lock for the duration of the block."""
        self._declare()
        with exclusive(self.location / "_writers"):
            self._folders.recover()
            yield

    def read(
        self,
        since: datetime | None = None,
        until: datetime | None = None,
        hidden: bool = False,
    ) -> DataFrame:
        """Read the rows in the range ``[since, until)``. The result is empty if the table does not exist."""
        return filter_time_range(
            self.read_periods(self._periods_between(since, until), hidden),
            self.spec,
            since,
            until,
        )

    def read_periods(
        self, periods: Collection[date], hidden: bool = False
    ) -> DataFrame:
        """Read the given partitions. Monthly partitions are identified by their first day."""
        return self._scan(periods).selectExpr(
            *(self._stored_types if hidden else self.spec.columns)
        )

    def refused(self, load_id: str) -> DataFrame | None:
        """Return a load's rejected rows with the reason in ``refusal``, or None if it never had any."""
        report_dir = self._refusal_report(load_id)
        return (
            self._spark.read.parquet(report_dir.path) if report_dir.exists() else None
        )

    def copy_from(self, source: Location) -> None:
        """Bulk load an empty table from unpartitioned Parquet with a matching schema, skipping validation.

        Hidden columns are copied if the source has them. Rerunning with the same source retries a failed
        copy and is otherwise a no-op.
        """
        start_marker = self.location / "_copy_started"
        finish_marker = self.location / "_copy_finished"
        with self.held():
            has_partitions = bool(self._folders.present())
            if (
                has_partitions and not start_marker.exists()
            ) or start_marker.write_once(source.uri()) != source.uri():
                raise FileExistsError(
                    f"{self.location.path} has already been filled from elsewhere"
                )
            if not finish_marker.exists():
                df = self._spark.read.schema(to_ddl(self._stored_types)).parquet(
                    source.path
                )
                write = (
                    self._folders.overwrite if has_partitions else self._folders.append
                )
                write(
                    repartition_for_write(
                        df.select(*self._stored_types, self._period().alias("period")),
                        source.size(),
                    )
                )
                finish_marker.write_once("")

    def append(self, df: DataFrame, load_id: str) -> set[date]:
        """Append rows without deduplicating by key, and return the periods written.

        Rerunning with the same ``load_id`` replaces that load's earlier rows in those periods.
        """
        load = self._admit(df, load_id)
        with self.held():
            common_periods = load.periods & self._folders.present()
            existing_df = self._folders.scan(common_periods)
            is_same_load = col("load_id").eqNullSafe(load_id)
            if common_periods and not existing_df.filter(is_same_load).isEmpty():
                combined_df = existing_df.filter(~is_same_load).unionByName(load.rows)
                self._folders.overwrite(
                    repartition_for_write(
                        combined_df, load.size + self._folders.size(common_periods)
                    )
                )
            elif load.count:
                self._folders.append(repartition_for_write(load.rows, load.size))
        return load.periods

    def upsert(
        self,
        df: DataFrame,
        load_id: str,
        update_columns: Sequence[str] | None = None,
        when: str = "true",
    ) -> Counter[str]:
        """Upsert ``df``, one row per key, and return the 'inserted', 'updated' and 'unchanged' row counts.

        Values are rounded to their column types. Rows that fail validation are rejected and reported.

        Args:
            update_columns: the columns to update on a matched row; defaults to all.
            when: an SQL condition on ``old`` and ``new`` that must hold for a matched row to be updated.
        """
        load = self._admit(df, load_id)
        with self.held():
            if load.periods & self._folders.present():
                return self._merge(load, update_columns, when)[1]
            if load.count:
                self._folders.append(repartition_for_write(load.rows, load.size))
        return Counter(inserted=load.count)

    def upsert_reporting(
        self, df: DataFrame, load_id: str, when: str = "true", notes: Sequence[str] = ()
    ) -> DataFrame:
        """Like ``upsert``, but return each merged row as it is now stored, with its ``outcome``.

        ``notes`` are passthrough columns of ``df`` that appear in the result but are not stored.
        """
        load = self._admit(df, load_id, notes)
        with self.held():
            merged_df, _ = self._merge(load, None, when)
        return merged_df.selectExpr(
            *self.spec.columns, *self.spec.hidden, *notes, "outcome"
        )

    def delete_before(self, cutoff: datetime) -> int:
        """Delete the rows strictly before ``cutoff`` and return their count. Rows with a null time are retained.

        Only the partition containing the cutoff is rewritten. Earlier partitions are truncated, and later
        ones are not read.
        """
        is_expired = col(self.spec.time_column) < time_bound(self.spec, cutoff)
        with self.held():
            candidates_df = self._scan(self._periods_between(None, cutoff))
            counts = (
                candidates_df.groupBy("period")
                .agg(count_if(is_expired), count_if(~is_expired))
                .collect()
            )
            for period, expired_count, retained_count in counts:
                if expired_count and retained_count:
                    self._folders.overwrite(self._scan([period]).filter(~is_expired))
                elif expired_count:
                    self._folders.clear(period)
            self._corrections.clear(
                [period for period, expired_count, _ in counts if expired_count]
            )
        return sum(expired_count for _, expired_count, _ in counts)

    def compact(self, until: datetime | None = None) -> set[date]:
        """Merge appended corrections into partitions that start before ``until``, and return the rewritten periods."""
        with self.held():
            if periods := self._corrections.periods().intersection(
                self._periods_between(None, until)
            ):
                self._folders.overwrite(
                    repartition_for_write(
                        self._scan(periods), self._folders.size(periods)
                    )
                )
                # A failure here is safe, because applying corrections is idempotent.
                self._corrections.clear(periods)
        return periods

    def _declare(self) -> None:
        if not self.exists():
            if (
                any(
                    not child.name.startswith("_") for child in self.location.children()
                )
                and not self.exists()
            ):
                raise FileExistsError(
                    f"{self.location.path} holds files that are not a table of this library"
                )
            with exclusive(self.location / "_writers"):
                self._declaration.write_once(self.spec.ddl)
        if (stored_ddl := self._declaration.read_text()) != self.spec.ddl:
            raise ValueError(
                f"{self.location.path} is not a {self.spec.name} table; it has the columns {stored_ddl}"
            )

    def _scan(self, periods: Collection[date]) -> DataFrame:
        return self._corrections.applied_to(self._folders.scan(periods), periods)

    def _period(self) -> Column:
        spec = self.spec
        if spec.time_column is None:
            return _date_literal(UNDATED_PERIOD)
        day = col(spec.time_column) if spec.is_dated else utc_date(spec.time_column)
        period_start = coalesce(
            trunc(day, "month") if spec.period == "month" else day,
            _date_literal(UNDATED_PERIOD),
        )
        # Clamp the date: a time zone offset can push an outlier tick outside the years valid in a partition name.
        return least(
            greatest(period_start, _date_literal(date.min)), _date_literal(date.max)
        )

    def _periods_between(
        self, since: datetime | None, until: datetime | None
    ) -> list[date]:
        start_date = as_utc(since).date() if since else date.min
        start_date = (
            start_date.replace(day=1) if self.spec.period == "month" else start_date
        )
        end_date = as_utc(until - datetime.resolution).date() if until else date.max
        return [
            period
            for period in self._folders.present()
            if start_date <= period <= end_date
        ]

    def _refusal_report(self, load_id: str) -> Location:
        return self.location / "_refused" / load_id

    def _stored_form(
        self, df: DataFrame, load_id: str, notes: Sequence[str] = ()
    ) -> DataFrame:
        tagged_df = df.withColumn("load_id", lit(load_id))
        return cast_to_schema(tagged_df, self._stored_types, *notes).withColumn(
            "period", self._period()
        )

    def _admit(
        self, df: DataFrame, load_id: str, notes: Sequence[str] = ()
    ) -> _PreparedLoad:
        """Validate and materialize incoming rows, quarantining and reporting any that are rejected."""
        self._declare()
        time_expr = (
            self.spec.time_column
            if self.spec.time_column and not self.spec.is_dated
            else "timestamp(NULL)"
        )
        projected_df = df.selectExpr(
            *(name for name in df.columns if name in self._stored_types), *notes
        )
        checked_df, metrics = materialize_with_metrics(
            with_rejection_reason(projected_df, self.spec).withColumn(
                "period", self._period()
            ),
            accepted=expr("count_if(refusal IS NULL)"),
            refused=expr("count(refusal)"),
            size=estimate_total_bytes(projected_df),
            periods=_collect_periods_where("refusal IS NULL"),
            stretches=collect_set(unix_micros(floor_time(time_expr, _TIME_BUCKET))),
        )
        report_dir = self._refusal_report(load_id)
        if metrics["refused"] or report_dir.exists():
            checked_df.filter("refusal IS NOT NULL").hint("rebalance").write.mode(
                "overwrite"
            ).parquet(report_dir.claim().path)
            log.warning(
                "%s: refused %d rows, see %s",
                self.spec.name,
                metrics["refused"],
                report_dir.path,
            )
        return _PreparedLoad(
            self._stored_form(checked_df.filter("refusal IS NULL"), load_id, notes),
            metrics["accepted"],
            metrics["size"],
            _parse_dates(metrics["periods"]),
            (
                in_windows(time_expr, metrics["stretches"], _TIME_BUCKET)
                if metrics["stretches"]
                else lit(True)
            ),
        )

    def _merge(
        self, load: _PreparedLoad, update_columns: Sequence[str] | None, when: str
    ) -> tuple[DataFrame, Counter[str]]:
        """Merge a load into the table: append new keys, and apply updates as corrections or partition rewrites."""
        key_columns = list(self.spec.key)
        update_filter = "dirty AND outcome <> 'inserted'"
        columns_to_set = (
            None if update_columns is None else [*update_columns, "load_id"]
        )
        merged_df, metrics = materialize_with_metrics(
            resolve_upserts(
                load.rows,
                self._counterparts(load),
                key_columns,
                self.spec.columns,
                columns_to_set,
                when,
            ),
            **{
                outcome: expr(f"count_if(outcome = '{outcome}')")
                for outcome in OUTCOMES
            },
            grown=_collect_periods_where("outcome = 'inserted'"),
            altered=_collect_periods_where(update_filter),
            stale_size=estimate_total_bytes(
                load.rows.select(*key_columns), where=update_filter
            ),
        )
        update_periods = _parse_dates(metrics["altered"])

        def get_changes(
            periods: Collection[date], condition: str = "dirty"
        ) -> DataFrame:
            date_literals = ", ".join(f"DATE '{period}'" for period in periods)
            return merged_df.filter(
                f"{condition} AND period IN ({date_literals})"
            ).selectExpr(*self._stored_types, "period")

        if append_periods := _parse_dates(metrics["grown"]) - (
            set() if self.spec.appends_corrections else update_periods
        ):
            self._folders.append(
                repartition_for_write(
                    get_changes(append_periods, "outcome = 'inserted'"), load.size
                )
            )
        if update_periods and self.spec.appends_corrections:
            self._corrections.add(
                repartition_for_write(
                    get_changes(update_periods, update_filter), load.size
                ),
                update_periods,
            )
        elif update_periods:
            can_broadcast = fits_broadcast(self._spark, metrics["stale_size"])
            stale_keys_df = (
                merged_df.filter(update_filter)
                .select(*key_columns)
                .hint("broadcast" if can_broadcast else "merge")
            )
            retained_df = self._folders.scan(update_periods).join(
                stale_keys_df, key_columns, "left_anti"
            )
            size = self._folders.size(update_periods)
            if can_broadcast and not is_small_write(size):
                # Repartition only the changes, so the retained rows are rewritten without a shuffle.
                self._folders.overwrite(
                    retained_df.unionByName(
                        repartition_for_write(get_changes(update_periods), load.size)
                    )
                )
            else:
                self._folders.overwrite(
                    repartition_for_write(
                        retained_df.unionByName(get_changes(update_periods)),
                        load.size + size,
                    )
                )
        return merged_df, Counter({outcome: metrics[outcome] for outcome in OUTCOMES})

    def _counterparts(self, load: _PreparedLoad) -> DataFrame:
        """Return the existing rows that may match the load's keys.

        Small loads use a broadcast semi join, which avoids a shuffle and returns at most one match per incoming row.
        """
        candidates_df = self._scan(load.periods).filter(load.in_time_span)
        if fits_broadcast(self._spark, load.size):
            return broadcast(
                candidates_df.join(
                    broadcast(load.rows), list(self.spec.key), "left_semi"
                )
            )
        return candidates_df.hint("merge")


def _date_literal(day: date) -> Column:
    return expr(f"DATE '{day}'")


def _collect_periods_where(condition: str) -> Column:
    """Build an aggregate of the distinct periods with a row matching ``condition``, as strings for ``_parse_dates``."""
    return expr(f"CAST(collect_set(IF({condition}, period, NULL)) AS ARRAY<STRING>)")


def _parse_dates(date_strings: Iterable[str]) -> set[date]:
    return set(map(date.fromisoformat, date_strings))
