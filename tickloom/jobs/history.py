"""Load price history downloaded from the vendor."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set

from tickloom.functions.times import utc_date
from tickloom.operators.bars import with_rounded_change
from tickloom.operators.constraints import with_rejection_reason
from tickloom.operators.vendor import (
    validate_bars,
    filter_invalid,
    deduplicate_bars,
    filter_valid,
)
from tickloom.plans.parallel import run_concurrently
from tickloom.plans.reuse import materialize, materialize_with_metrics
from tickloom.schemas import DAILY_SUMMARY, WEEKLY_SUMMARY
from tickloom.sources.files import Location
from tickloom.sources.outputs import write_report
from tickloom.sources.tables import Table
from tickloom.sources.warehouse import Warehouse

SUMMARY_TABLES = {"daily": DAILY_SUMMARY, "weekly": WEEKLY_SUMMARY}


def extract_valid_bars(downloads: DataFrame, report: Location) -> DataFrame:
    """Return the valid, typed bars and write dropped-row counts by download and failure reason to ``report``."""
    validated_df = materialize(validate_bars(downloads))
    failure_counts = (
        filter_invalid(validated_df)
        .groupBy("download_id", "symbol", "bar_interval", "failure")
        .count()
    )
    write_report(failure_counts, report, "download faults")
    return filter_valid(validated_df)


def backfill_history(downloads: DataFrame, warehouse: Warehouse) -> None:
    """Upsert each symbol's downloaded daily and weekly bars into the two summary tables.

    Constraints are checked before deduplication, so a rejected bar does not supersede an earlier valid download.
    """
    bars = with_rounded_change(
        extract_valid_bars(downloads, warehouse.report("download_faults"))
    )

    def upsert_bars(interval: str, table: Table) -> None:
        validated_df = with_rejection_reason(
            bars.filter(col("bar_interval") == interval), table.spec
        )
        deduplicated_df = deduplicate_bars(validated_df.filter("refusal IS NULL"))
        # Include the rejected bars so that the upsert reports them.
        table.upsert(
            deduplicated_df.unionByName(
                validated_df.filter("refusal IS NOT NULL").select(
                    *deduplicated_df.columns
                )
            ),
            "backfill",
        )

    run_concurrently(
        warehouse.spark,
        [
            partial(upsert_bars, interval, warehouse.table(spec))
            for interval, spec in SUMMARY_TABLES.items()
        ],
    )


def append_weekly_history(downloads: DataFrame, history_table: Table) -> None:
    """Append the weekly bars to an unkeyed table, one load per fetch date. Every download of a bar is kept."""
    weekly_bars = filter_valid(
        validate_bars(downloads.filter("bar_interval = 'weekly'"))
    ).distinct()
    bars, metrics = materialize_with_metrics(
        weekly_bars, days=collect_set(utc_date("fetched_at"))
    )
    for day in sorted(metrics["days"]):
        history_table.append(
            bars.filter(utc_date("fetched_at") == day), f"fetched-{day}"
        )
