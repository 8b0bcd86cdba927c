"""CSV extracts for a BI tool."""

from collections.abc import Mapping
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from tickloom.functions.times import as_utc, format_file_timestamp, midnight_before
from tickloom.operators import serving
from tickloom.plans.parallel import run_concurrently
from tickloom.schemas import ANALYTICS, ANOMALIES, DAILY_SUMMARY
from tickloom.settings import HISTORY_DAYS, LAST_DAY
from tickloom.sources.csv_files import write_csv
from tickloom.sources.files import Location
from tickloom.sources.warehouse import Warehouse


def build_bi_extracts(warehouse: Warehouse, as_of: datetime) -> dict[str, DataFrame]:
    """Return the last day's statistics and anomalies and the last 30 days' bars, each sorted for export."""
    day_cutoff = as_utc(as_of) - LAST_DAY
    history_cutoff = midnight_before(as_of, HISTORY_DAYS)
    return {
        "analytics": serving.extract_analytics(
            warehouse.read(ANALYTICS, day_cutoff), as_of
        ),
        "anomalies": serving.extract_anomalies(
            warehouse.read(ANOMALIES, day_cutoff), as_of
        ),
        "summary": serving.extract_summary(
            warehouse.read(DAILY_SUMMARY, history_cutoff), as_of
        ),
    }


def export_csv(
    extracts: Mapping[str, DataFrame], folder: Location, as_of: datetime
) -> dict[str, Location]:
    """Write each non-empty extract to ``<name>_<yyyyMMdd_HHmmss>.csv`` and return the output locations.

    All file names use the ``as_of`` timestamp. Exports with other timestamps are left unchanged.
    """

    def export(name: str) -> Location | None:
        if extracts[name].isEmpty():
            return None
        target = folder / f"{name}_{format_file_timestamp(as_of)}.csv"
        write_csv(extracts[name], target)
        return target

    folder.make_folder()
    targets = run_concurrently(
        folder.spark, [partial(export, name) for name in extracts]
    )
    return {
        name: target for name, target in zip(extracts, targets, strict=True) if target
    }
