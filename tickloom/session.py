"""Spark session creation and configuration helpers."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession


def get_or_create_session(
    app_name: str = "tickloom",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session. Its defaults reduce disk usage and read I/O without affecting results."""
    builder = SparkSession.builder.appName(app_name).config(
        # Prevent micro-batch checkpoints from accumulating in long-running streams.
        map={
            "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
            **(settings or {}),
        }
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    # Unlike the INT96 default, this encoding has column statistics, which enable data skipping on time filters.
    for name, value in get_unset_defaults(
        spark, {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}
    ).items():
        spark.conf.set(name, value)
    return spark


def get_unset_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> dict[str, str]:
    """Return the entries of ``defaults`` that neither the user nor the cluster has configured."""
    return {
        name: value
        for name, value in defaults.items()
        if spark.conf.get(name, None) is None
    }


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether all tasks run in the driver JVM."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


@contextmanager
def settings_applied(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings, restoring them on exit."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
