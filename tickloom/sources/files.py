"""Utilities for small files and directories on any Hadoop-compatible file system."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import cached_property
from uuid import uuid4

from pyspark.sql import SparkSession

from tickloom.session import is_local_mode


@dataclass(frozen=True)
class Location:
    """A path or URI, such as ``/data/market`` or ``hdfs:///market``."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def name(self) -> str:
        return self.path.rstrip("/").rpartition("/")[2]

    @property
    def parent(self) -> Location:
        return Location(
            self.spark,
            self._system.makeQualified(self._hadoop_path).getParent().toString(),
        )

    def uri(self) -> str:
        return self._system.makeQualified(self._hadoop_path).toString().rstrip("/")

    def exists(self) -> bool:
        return self._system.exists(self._hadoop_path)

    def is_file(self) -> bool:
        return self._system.isFile(self._hadoop_path)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._system.getContentSummary(self._hadoop_path).getLength()

    def children(self) -> list[Location]:
        """Return the directory's entries sorted by name, or an empty list if it does not exist."""
        entries = self._system.listStatus(self._hadoop_path) if self.exists() else []
        return [
            self / name
            for name in sorted(entry.getPath().getName() for entry in entries)
        ]

    def modification_times(self) -> dict[str, datetime]:
        """Return the modification time of each directory entry, according to the file system's clock."""
        entries = self._system.listStatus(self._hadoop_path)
        return {
            e.getPath().getName(): datetime.fromtimestamp(
                e.getModificationTime() / 1000, UTC
            )
            for e in entries
        }

    def touch(self) -> None:
        """Create or truncate this file, updating its modification time."""
        self._system.create(self._hadoop_path, True).close()

    def make_folder(self) -> Location:
        self._system.mkdirs(self._hadoop_path)
        return self

    def claim(self) -> Location:
        """Mark this path as an output that later runs may overwrite. Raises FileExistsError if it has unmanaged data.

        Every overwrite outside a table calls this first, so a wrong path cannot cause data loss.
        """
        marker = self.parent / f".{self.name}.tickloom"
        if not marker.exists() and self.children():
            raise FileExistsError(
                f"{self.path} exists and was not written by this library"
            )
        marker.write_once("")
        return self

    def rename(self, name: str) -> None:
        """Rename this file or directory within its parent. The target must not exist."""
        target = self.parent / name
        if target.exists() or not self._system.rename(
            self._hadoop_path, target._hadoop_path
        ):
            raise OSError(f"could not rename {self.path} to {name}")

    def read_text(self) -> str:
        stream = self._system.open(self._hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_once(self, text: str) -> str:
        """Create the file with ``text`` if it does not exist, and return its contents.

        The text is written to a temporary file that is then renamed, so readers never see a partial write.
        """
        if self.exists():
            return self.read_text()
        temp_file = Location(self.spark, f"{self.path}.{uuid4().hex}.unfinished")
        stream = self._system.create(temp_file._hadoop_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_file.rename(self.name)
        return text

    @cached_property
    def _hadoop_path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _system(self):
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())


class StagedWrites:
    """Staging directories for writes that have yet to be published and can be recovered after a failure."""

    def __init__(self, base_dir: Location):
        self._home = base_dir
        self._made_here: set[str] = set()

    @contextmanager
    def new(self) -> Iterator[Location]:
        """Yield a new staging directory, and mark it as pending if the block succeeds."""
        staging_dir = self._home / f"draft-{uuid4().hex}"
        self._made_here.add(staging_dir.name)
        try:
            yield staging_dir
        except BaseException:
            self.retire(staging_dir)
            raise
        (staging_dir / "_COMPLETE").write_once("")

    def pending(self) -> list[Location]:
        staging_dirs = self._home.children()
        return [
            path
            for path in staging_dirs
            if (path / "_COMPLETE").exists() and not (path / "_RETIRED").exists()
        ]

    def retire(self, staging_dir: Location) -> None:
        """Mark a staging directory as no longer pending. It is deleted only if this instance created it."""
        (staging_dir / "_RETIRED").write_once("")
        if staging_dir.name in self._made_here:
            owned_dir = self._home / staging_dir.name
            # Delete the marker first, so a partially deleted directory is never treated as pending.
            owned_dir._system.delete((owned_dir / "_COMPLETE")._hadoop_path, False)
            owned_dir._system.delete(owned_dir._hadoop_path, True)
            self._made_here.remove(staging_dir.name)


@contextmanager
def passing_file(folder: Location) -> Iterator[Location]:
    """Yield an empty temporary file in ``folder``, and delete it on exit."""
    temp_file = folder / uuid4().hex
    temp_file.touch()
    try:
        yield temp_file
    finally:
        temp_file._system.delete(temp_file._hadoop_path, False)


def get_shared_dir(spark: SparkSession) -> Location:
    """Return the directory for intermediate data shared by all executors, configured by ``spark.checkpoint.dir``.

    If no checkpoint directory is set, only local mode falls back to a temporary directory.
    """
    sc = spark.sparkContext
    current_dir = sc.getCheckpointDir() or ""
    if configured_dir := spark.conf.get("spark.checkpoint.dir", None):
        if not current_dir.startswith(f"{Location(spark, configured_dir).uri()}/"):
            sc.setCheckpointDir(configured_dir)
    elif not current_dir:
        if not is_local_mode(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tickloom-"))
    return Location(spark, sc.getCheckpointDir())


def create_temp_dir(spark: SparkSession, label: str) -> Location:
    """Create a temporary directory under the shared directory. It is deleted when the application exits."""
    temp_dir = (get_shared_dir(spark) / f"{label}-{uuid4().hex}").make_folder()
    temp_dir._system.deleteOnExit(temp_dir._hadoop_path)
    return temp_dir


@contextmanager
def work_folder(spark: SparkSession, label: str) -> Iterator[Location]:
    """Yield a temporary directory under the shared directory, and delete it when the block exits."""
    temp_dir = create_temp_dir(spark, label)
    try:
        yield temp_dir
    finally:
        temp_dir._system.delete(temp_dir._hadoop_path, True)
