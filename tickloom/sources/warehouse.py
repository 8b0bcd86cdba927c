"""The warehouse directory containing a deployment's tables, models, checkpoints and reports."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tickloom.operators.slices import filter_time_range
from tickloom.plans.parallel import run_concurrently
from tickloom.schemas import TableSpec
from tickloom.sources.files import Location
from tickloom.sources.tables import Table


def read_parquet(spark: SparkSession, path: str, spec: TableSpec) -> DataFrame:
    """Read a Parquet file or directory, such as a landed feed or an export, with the schema of ``spec``."""
    return spark.read.schema(spec.ddl).parquet(path).selectExpr(*spec.columns)


def get_export_path(folder: str, spec: TableSpec) -> str:
    """Return the path of a table's Parquet export within ``folder``."""
    return f"{str(folder).rstrip('/')}/{spec.name}.parquet"


class Warehouse:
    """A collection of tables, each stored at ``root/<name>``.

    ``exports`` is an optional directory of flat ``<name>.parquet`` files. They serve as a read-only
    fallback for tables missing from the warehouse and can be imported with ``load``. ``models``
    overrides the default model directory, ``root/models``.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        exports: str | None = None,
        models: str | None = None,
    ):
        self.spark = spark
        self.root = Location(spark, str(root))
        self.models = Location(spark, str(models)) if models else self.root / "models"
        self._exports = exports

    def checkpoint(self, job_name: str) -> Location:
        return self.root / "checkpoints" / job_name

    def report(self, name: str) -> Location:
        return self.root / "reports" / name

    def table(self, spec: TableSpec) -> Table:
        return Table(spec, self.root / spec.name)

    def read(
        self,
        spec: TableSpec,
        since: datetime | None = None,
        until: datetime | None = None,
        hidden: bool = False,
    ) -> DataFrame:
        """Read a table's rows in the time range ``[since, until)``.

        If the table is missing, read its export, or return an empty DataFrame if there is none.
        ``hidden`` includes the internal metadata columns, which exports do not have.
        """
        table = self.table(spec)
        if not table.exists() and (export := self._export(spec)):
            return filter_time_range(
                read_parquet(self.spark, export.path, spec), spec, since, until
            )
        return table.read(since, until, hidden)

    def create(self, *specs: TableSpec) -> None:
        """Create any missing tables, leaving existing data unchanged."""
        for spec in specs:
            self.table(spec).create()

    def check(self, *specs: TableSpec) -> None:
        """Raise an error unless all given tables are accessible and have the expected schema."""
        if missing_tables := [
            spec.name for spec in specs if not self.table(spec).exists()
        ]:
            raise FileNotFoundError(
                f"{self.root.path} lacks the tables {', '.join(missing_tables)}"
            )
        self.create(*specs)

    def load(self, *specs: TableSpec) -> None:
        """Import the available exports of the given tables. The warehouse must not already contain them."""
        copy_tasks = [
            partial(self.table(spec).copy_from, export)
            for spec in specs
            if (export := self._export(spec))
        ]
        run_concurrently(self.spark, copy_tasks)

    def _export(self, spec: TableSpec) -> Location | None:
        export = self._exports and Location(
            self.spark, get_export_path(self._exports, spec)
        )
        return export if export and export.exists() else None
