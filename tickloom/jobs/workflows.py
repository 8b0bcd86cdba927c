"""The two daily workflows. Both are scheduler-agnostic and safe to retry after a failure."""

import logging
from collections.abc import Callable, Mapping
from datetime import datetime

from pyspark.sql import DataFrame

from tickloom.functions.times import as_utc, format_file_timestamp
from tickloom.jobs.anomalies import train_forests
from tickloom.jobs.history import backfill_history
from tickloom.jobs.maintenance import back_up, compact_ticks, purge_expired
from tickloom.jobs.prices import train_price_model
from tickloom.jobs.summaries import report_yesterday, summarize_yesterday
from tickloom.jobs.ticks import collect_quotes
from tickloom.schemas import MARKET_TABLES
from tickloom.sources.files import Location
from tickloom.sources.topics import FolderTopic, concat_feeds
from tickloom.sources.warehouse import Warehouse
from tickloom.streaming.analytics import start_analytics
from tickloom.streaming.runner import Progress, wait

log = logging.getLogger(__name__)


def run_daily_market(
    warehouse: Warehouse,
    downloads: DataFrame,
    responses: DataFrame,
    messages: DataFrame,
    as_of: datetime,
) -> None:
    """Backfill history, publish quotes, drain the stream, train, summarise yesterday, purge and compact.

    The stream reads ``messages`` followed by the published quotes. Yesterday's bars aggregated from ticks
    overwrite the vendor's bars, and the purge also applies to data written by this run.
    """
    quotes_topic = FolderTopic(warehouse.root / "topics" / "quotes")
    stream_config = Progress(warehouse.checkpoint("daily_market"))
    stages = {
        "check_tables": lambda: warehouse.check(*MARKET_TABLES),
        "backfill": lambda: backfill_history(downloads, warehouse),
        "collect_quotes": lambda: collect_quotes(
            responses, quotes_topic, warehouse.report("failed_fetches")
        ),
        "process_stream": lambda: wait(
            *start_analytics(
                concat_feeds(messages, quotes_topic.stream()),
                warehouse,
                as_of,
                stream_config,
            )
        ),
        "train_price_model": lambda: train_price_model(warehouse, as_of),
        "summarize": lambda: summarize_yesterday(warehouse, as_of),
        "purge": lambda: purge_expired(warehouse, as_of),
        "compact": lambda: compact_ticks(warehouse, as_of),
    }
    _run_stages(
        stages, warehouse.root / "runs" / "daily_market" / format_file_timestamp(as_of)
    )


def run_nightly_report(
    warehouse: Warehouse, backups: Location, as_of: datetime
) -> None:
    """Create missing tables, summarise yesterday, train the anomaly models, back up and report."""
    stages = {
        "create_tables": lambda: warehouse.create(*MARKET_TABLES),
        "summarize": lambda: summarize_yesterday(warehouse, as_of),
        "train_forests": lambda: train_forests(warehouse, as_of),
        "back_up": lambda: back_up(warehouse, backups, as_utc(as_of).date()),
        "report": lambda: report_yesterday(warehouse, as_of),
    }
    _run_stages(
        stages,
        warehouse.root / "runs" / "nightly_report" / format_file_timestamp(as_of),
    )


def _run_stages(
    stages: Mapping[str, Callable[[], object]], marker_folder: Location
) -> None:
    """Run the stages in order. A retry resumes at the failed stage, so each stage sees the same input."""
    for name, stage in stages.items():
        if (marker_folder / name).exists():
            log.info("stage %s is already done", name)
            continue
        log.info("stage %s starts", name)
        stage()
        (marker_folder / name).write_once("")
