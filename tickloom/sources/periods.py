"""A Parquet dataset that is partitioned by a date column named ``period``."""

import logging
from collections.abc import Collection, Mapping
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from tickloom.schemas import to_ddl
from tickloom.sources.files import StagedWrites, Location

log = logging.getLogger(__name__)

# Writes up to this size need at most one task per period partition.
SMALL_WRITE_BYTES = 32 << 20
_SMALL_WRITE_TASKS = 8


class PeriodPartitions:
    """Reads, appends to and overwrites whole partitions. ``column_types`` is the schema excluding ``period``."""

    def __init__(self, location: Location, column_types: Mapping[str, str]):
        self._location = location
        self._spark = location.spark
        self._types = {**column_types, "period": "date"}
        self._drafts = StagedWrites(location / "_rewrites")

    def present(self) -> set[date]:
        return set(self._homes())

    def has_rows(self, period: date) -> bool:
        """Return whether an existing partition has more than the empty file and success marker left by ``clear``."""
        file_names = [
            child.name for child in _folder(self._location, period).children()
        ]
        return sum(name.startswith("part-") for name in file_names) > (
            "_SUCCESS" in file_names
        )

    def size(self, periods: Collection[date]) -> int:
        return sum(_folder(self._location, period).size() for period in periods)

    def scan(self, periods: Collection[date]) -> DataFrame:
        """Read the given partitions without listing the files of any others."""
        base_dirs = {
            period: base_dir
            for period, base_dir in self._homes().items()
            if period in periods
        }
        dfs = [
            self._scan(
                base_dir,
                [
                    period
                    for period in sorted(base_dirs)
                    if base_dirs[period] == base_dir
                ],
            )
            for base_dir in set(base_dirs.values())
        ]
        return (
            reduce(DataFrame.union, dfs)
            if dfs
            else create_empty_df(self._spark, self._types)
        )

    def append(self, df: DataFrame) -> None:
        df.write.mode("append").partitionBy("period").parquet(self._location.path)

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the partitions that appear in ``df``, which may be derived from those same partitions.

        Spark deletes a partition's old files just before it moves the new ones in. The new data is
        therefore staged first, so that ``recover`` can complete the overwrite after a failure.
        """
        with self._drafts.new() as staging_dir:
            df.write.partitionBy("period").parquet(staging_dir.path)
        self._publish(staging_dir)

    def clear(self, period: date) -> None:
        """Truncate a partition, keeping its directory."""
        empty_df = create_empty_df(self._spark, self._types).drop("period")
        empty_df.write.mode("overwrite").parquet(_folder(self._location, period).path)

    def recover(self) -> None:
        """Complete any overwrite interrupted by a failed run. Writers must call this first."""
        for staging_dir in self._drafts.pending():
            log.warning("finishing an interrupted overwrite of %s", self._location.path)
            self._publish(staging_dir)

    def _homes(self) -> dict[date, Location]:
        """Map each period to the base directory of its current data. Pending staged writes take precedence."""
        return {
            period: path
            for path in (self._location, *self._drafts.pending())
            for period in _list_periods(path)
        }

    def _scan(self, base_dir: Location, periods: Collection[date]) -> DataFrame:
        reader = self._spark.read.schema(to_ddl(self._types)).option(
            "basePath", base_dir.path
        )
        return reader.parquet(*(_folder(base_dir, period).path for period in periods))

    def _publish(self, staging_dir: Location) -> None:
        writer = self._scan(staging_dir, _list_periods(staging_dir)).write.partitionBy(
            "period"
        )
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(
            self._location.path
        )
        self._drafts.retire(staging_dir)


def is_small_write(size: int) -> bool:
    return size <= SMALL_WRITE_BYTES


def repartition_for_write(df: DataFrame, size: int) -> DataFrame:
    """Repartition ``df`` (about ``size`` bytes) so large periods are split across tasks and small ones get one file."""
    return (
        df.repartition(_SMALL_WRITE_TASKS, "period")
        if is_small_write(size)
        else df.hint("rebalance", "period")
    )


def create_empty_df(spark: SparkSession, column_types: Mapping[str, str]) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    null_exprs = (
        f"CAST(NULL AS {sql_type}) AS {name}" for name, sql_type in column_types.items()
    )
    return spark.range(0).selectExpr(*null_exprs).filter("false")


def _folder(base_dir: Location, period: date) -> Location:
    return base_dir / f"period={period}"


def _list_periods(base_dir: Location) -> list[date]:
    name_parts = (child.name.partition("=") for child in base_dir.children())
    return [
        date.fromisoformat(value)
        for column, _, value in name_parts
        if column == "period"
    ]
