"""Intermediate tables on shared storage, and direct file I/O from tasks."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from tickloom.session import settings_applied
from tickloom.sources.files import Location, create_temp_dir


@contextmanager
def shuffles_released(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files as each write in the block finishes, instead of waiting for garbage collection."""
    with settings_applied(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    ):
        yield


def write_table(df: DataFrame, location: Location) -> DataFrame:
    """Write ``df`` as a new Parquet table and read it back. Never overwrites an existing table."""
    with shuffles_released(df.sparkSession):
        df.write.parquet(location.path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(location.path)


def materialize(df: DataFrame, folder: Location | None = None) -> DataFrame:
    """Eagerly write ``df`` under ``folder`` (default: a shared temp directory) so it survives executor loss."""
    return write_table(
        df, (folder or create_temp_dir(df.sparkSession, "rows")) / uuid4().hex
    )


@dataclass(frozen=True)
class TaskFolder:
    """A shared directory accessed from Python tasks, on any file system that Arrow supports."""

    uri: str

    def create(self, name: str) -> pa.NativeFile:
        filesystem, path = self._resolve(name)
        return filesystem.open_output_stream(path, compression=None)

    def open(self, name: str) -> pa.NativeFile:
        """Open a file for sequential or range reads."""
        filesystem, path = self._resolve(name)
        return filesystem.open_input_file(path)

    @contextmanager
    def work_file(self) -> Iterator[str]:
        """Create an empty temp file unique to this task attempt, yield its name, and delete it on exit."""
        name = f"work-{uuid4().hex}"
        self.create(name).close()
        try:
            yield name
        finally:
            filesystem, path = self._resolve(name)
            filesystem.delete_file(path)

    def _resolve(self, name: str) -> tuple[fs.FileSystem, str]:
        scheme, _, rest = f"{self.uri}/{name}".partition(":")
        return fs.FileSystem.from_uri(
            f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, safe='/:@')}"
        )
