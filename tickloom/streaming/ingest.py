"""Streaming jobs that process every message, however late: landing, raw ticks, live bars and alerts.

All of these queries are stateless. They write to keyed tables, so duplicate messages,
batch boundaries and restarts do not affect the results.
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, expr, unix_micros
from pyspark.sql.streaming import StreamingQuery

from tickloom.functions.times import as_utc, floor_time
from tickloom.jobs.ticks import NEWER_MESSAGE_CONDITION, report_rejects
from tickloom.operators.alerts import first_crossings
from tickloom.operators.bars import daily_from_intraday, intraday_bars
from tickloom.operators.messages import (
    filter_valid_ticks,
    deduplicate_ticks,
    parse_timed_ticks,
    validate_ticks,
)
from tickloom.operators.slices import in_windows
from tickloom.plans.reuse import materialize, materialize_with_metrics
from tickloom.plans.skew import join_lookup
from tickloom.schemas import LIVE_BARS, LIVE_INTRADAY_BARS, TICK_LOG
from tickloom.sources.files import Location
from tickloom.sources.tables import Table
from tickloom.sources.warehouse import Warehouse
from tickloom.streaming.runner import MicroBatch, Progress, start_foreach_batch

INTRADAY_BAR_INTERVAL = timedelta(minutes=10)


def start_landing(
    messages: DataFrame, landing_table: Table, subscribed_at: datetime, config: Progress
) -> StreamingQuery:
    """Store each message that arrives at or after ``subscribed_at`` exactly once, preserving its raw payload.

    ``subscribed_at`` is persisted on the first run. Restarts ignore the argument and resume from the checkpoint.
    """
    saved_start_time = (config.checkpoint / "subscribed_at").write_once(
        as_utc(subscribed_at).isoformat()
    )
    return start_foreach_batch(
        messages.filter(col("arrived_at") >= datetime.fromisoformat(saved_start_time)),
        lambda batch: landing_table.upsert(
            batch.rows.distinct(), batch.load_id, when="false"
        ),
        config,
    )


def start_tick_ingest(
    messages: DataFrame, ticks_table: Table, rejects_dir: Location, config: Progress
) -> StreamingQuery:
    """Upsert valid messages into the raw tick table and report rejected messages.

    New ticks and corrections are both appended, so no batch rewrites an existing daily partition. The table
    stores each row's ``seq``, so the highest ``seq`` takes precedence regardless of arrival order.
    """

    def upsert_batch(batch: MicroBatch) -> None:
        validated = materialize(batch.rows)
        report_rejects(validated, rejects_dir / f"load_id={batch.load_id}")
        ticks_table.upsert(
            deduplicate_ticks(filter_valid_ticks(validated)),
            "ingest",
            when=NEWER_MESSAGE_CONDITION,
        )

    rejected_payload = expr("IF(reject_reason IS NULL, NULL, payload)")
    return start_foreach_batch(
        validate_ticks(messages).withColumn("payload", rejected_payload),
        upsert_batch,
        config,
    )


def start_live_bars(
    messages: DataFrame, warehouse: Warehouse, config: Progress
) -> StreamingQuery:
    """Update the live daily bars after every batch, including those for the current day.

    A correction can invalidate a high or low, which a running aggregate cannot retract, so ticks are
    written to an append-only log. Each batch recomputes the affected intraday bars from that log,
    reading only their time windows, then re-aggregates the intraday bars of those days into daily bars.
    """
    tick_log, intraday_table, daily_table = (
        warehouse.table(spec) for spec in (TICK_LOG, LIVE_INTRADAY_BARS, LIVE_BARS)
    )
    bar_start = floor_time("event_time", INTRADAY_BAR_INTERVAL)

    def update_bars(batch: MicroBatch) -> None:
        ticks, metrics = materialize_with_metrics(
            batch.rows, starts=collect_set(unix_micros(bar_start))
        )
        if affected_days := tick_log.append(ticks, batch.load_id):
            window_filter = in_windows(
                "event_time", metrics["starts"], INTRADAY_BAR_INTERVAL
            )
            logged_ticks = (
                tick_log.read_periods(affected_days)
                .filter(window_filter)
                .withColumn("window_start", bar_start)
            )
            affected_keys = ticks.select(
                bar_start.alias("window_start"), "symbol"
            ).distinct()
            deduplicated_ticks = deduplicate_ticks(
                join_lookup(
                    logged_ticks, affected_keys, intraday_table.spec.key, "left_semi"
                )
            )
            intraday_table.upsert(
                intraday_bars(deduplicated_ticks, INTRADAY_BAR_INTERVAL), "live_bars"
            )
            daily_table.upsert(
                daily_from_intraday(intraday_table.read_periods(affected_days)),
                "live_bars",
            )

    return start_foreach_batch(
        filter_valid_ticks(validate_ticks(messages)), update_bars, config
    )


def start_price_alerts(
    messages: DataFrame, preferences: DataFrame, alerts_table: Table, config: Progress
) -> StreamingQuery:
    """Record the first tick in the stream that crosses each alert threshold."""
    return start_foreach_batch(
        parse_timed_ticks(messages),
        lambda batch: alerts_table.upsert(
            first_crossings(batch.rows, preferences),
            batch.load_id,
            when="new.seq < old.seq",
        ),
        config,
    )
