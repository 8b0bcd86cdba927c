"""End-to-end runs of the daily market and nightly report workflows."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tickloom.jobs import summaries, workflows
from tickloom.models.anomaly_forest import ForestStore
from tickloom.operators import features, monitoring
from tickloom.queries.dataset import AS_OF, message_stream, read, scratch_warehouse
from tickloom.schemas import MARKET_TABLES, VENDOR_BARS, VENDOR_QUOTES, WEEKLY_SUMMARY


def daily_market_run(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Run the daily market workflow and profile the six resulting tables."""
    warehouse = scratch_warehouse(spark, data_dir, *MARKET_TABLES)
    bars_df, quotes_df = (
        read(spark, data_dir, feed) for feed in (VENDOR_BARS, VENDOR_QUOTES)
    )
    workflows.run_daily_market(
        warehouse, bars_df, quotes_df, message_stream(spark, data_dir), as_of
    )
    return monitoring.profile_tables(
        {
            spec: warehouse.table(spec).read()
            for spec in (*MARKET_TABLES, WEEKLY_SUMMARY)
        }
    )


def nightly_report_run(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Run the nightly workflow and return its report with the training row count for each symbol's model."""
    warehouse = scratch_warehouse(spark, data_dir, *MARKET_TABLES)
    workflows.run_nightly_report(warehouse, warehouse.root / "backups", as_of)
    report_df = spark.read.parquet(summaries.daily_report_folder(warehouse, as_of).path)
    models_df = (
        ForestStore(warehouse.models)
        .load(features.DAILY)
        .select("symbol", "training_rows")
    )
    return report_df.join(models_df, "symbol", "left").select(
        *report_df.columns, "training_rows"
    )
