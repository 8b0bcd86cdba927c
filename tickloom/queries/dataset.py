"""Helpers for reading a dataset directory and creating temporary warehouses backed by it."""

from datetime import UTC, datetime
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tickloom.schemas import MESSAGES, TableSpec
from tickloom.sources.files import Location, create_temp_dir
from tickloom.sources.jdbc import Database
from tickloom.sources.topics import stream_files
from tickloom.sources.warehouse import Warehouse, get_export_path, read_parquet

# Default reference timestamp that the queries treat as "now".
AS_OF = datetime(2024, 3, 15, 15, tzinfo=UTC)


def read(spark: SparkSession, data_dir: str, spec: TableSpec) -> DataFrame:
    return read_parquet(spark, get_export_path(data_dir, spec), spec)


def message_stream(
    spark: SparkSession, data_dir: str, batch_bytes: int | None = None
) -> DataFrame:
    """Stream the dataset's messages. Without ``batch_bytes`` they form a single micro-batch, so none are late."""
    source = Location(spark, get_export_path(data_dir, MESSAGES))
    return stream_files(source, MESSAGES, batch_bytes)


def scratch_warehouse(
    spark: SparkSession, data_dir: str, *tables_to_copy: TableSpec
) -> Warehouse:
    """Create a temporary warehouse with writable copies of ``tables_to_copy``. Other tables are read in place."""
    warehouse = Warehouse(
        spark, create_temp_dir(spark, "warehouse").path, exports=data_dir
    )
    warehouse.load(*tables_to_copy)
    return warehouse


def scratch_database(spark: SparkSession) -> Database:
    """Create an empty embedded database."""
    return Database.embedded(spark, f"market_{uuid4().hex}")
