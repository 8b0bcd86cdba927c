"""Merge-on-read corrections: changed rows are appended separately to avoid rewriting a whole period partition."""

from collections.abc import Collection, Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, desc, expr, lit, row_number

from tickloom.sources.files import Location
from tickloom.sources.periods import PeriodPartitions


class Corrections:
    """Versioned updates to a table's rows. For each key, the highest ``revision`` takes precedence."""

    def __init__(
        self, location: Location, column_types: Mapping[str, str], key: Sequence[str]
    ):
        self._folders = PeriodPartitions(location, {**column_types, "revision": "int"})
        self._key = list(key)

    def periods(self) -> set[date]:
        return {
            period
            for period in self._folders.present()
            if self._folders.has_rows(period)
        }

    def add(self, updates_df: DataFrame, periods: Collection[date]) -> None:
        """Append ``updates_df`` as a new revision. All of its rows must fall within ``periods``."""
        corrected_periods = self.periods().intersection(periods)
        max_revision = (
            self._folders.scan(corrected_periods)
            .selectExpr("zeroifnull(max(revision))")
            .first()[0]
            if corrected_periods
            else 0
        )
        self._folders.append(updates_df.withColumn("revision", lit(max_revision + 1)))

    def applied_to(self, base_df: DataFrame, periods: Collection[date]) -> DataFrame:
        """Return ``base_df`` with the latest corrections for ``periods`` upserted by key."""
        if not (corrected_periods := self.periods().intersection(periods)):
            return base_df
        corrections_df = self._folders.scan(corrected_periods)
        revision_rank = row_number().over(
            Window.partitionBy(*self._key).orderBy(desc("revision"))
        )
        latest_df = (
            corrections_df.withColumn("age", revision_rank)
            .filter("age = 1")
            .select(*base_df.columns)
        )
        in_corrected_period = col("period").isin(
            *(expr(f"DATE '{period}'") for period in corrected_periods)
        )
        unchanged_df = base_df.filter(in_corrected_period).join(
            corrections_df, self._key, "left_anti"
        )
        return (
            base_df.filter(~in_corrected_period)
            .unionByName(unchanged_df)
            .unionByName(latest_df)
        )

    def clear(self, periods: Collection[date]) -> None:
        for period in self.periods().intersection(periods):
            self._folders.clear(period)
