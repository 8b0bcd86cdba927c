"""Command-line interface with one subcommand per job, for interactive and scheduled runs."""

import argparse
import inspect
import json
import logging
import signal
import sys
from collections.abc import Callable, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

from pyspark.sql import DataFrame

from tickloom import schemas
from tickloom.functions.times import as_utc, midnight_before
from tickloom.jobs import (
    anomalies,
    app_tables,
    exports,
    history,
    maintenance,
    prices,
    summaries,
    ticks,
    workflows,
)
from tickloom.jobs.dashboard import Dashboard
from tickloom.jobs.database import audit_tables, load_tables
from tickloom.models.anomaly_forest import ForestStore
from tickloom.models.price_model import PriceModelStore
from tickloom.operators.constraints import count_violations
from tickloom.queries.catalog import all_queries
from tickloom.session import get_or_create_session
from tickloom.settings import PRICE_MODEL_VERSION, RETENTION
from tickloom.sources.files import Location
from tickloom.sources.jdbc import Database
from tickloom.sources.topics import open_topic, stream_files
from tickloom.sources.warehouse import Warehouse, get_export_path, read_parquet
from tickloom.streaming import analytics, forest, ingest, predictions
from tickloom.streaming.runner import Progress, wait

type Job = Callable[[Warehouse, argparse.Namespace], object]


def _instant(text: str) -> datetime:
    return as_utc(datetime.fromisoformat(text))


def _seconds(text: str) -> timedelta:
    return timedelta(seconds=float(text))


def _retention(text: str) -> tuple[str, timedelta]:
    name, _, days = text.partition("=")
    if (
        name not in schemas.TABLES
        or not schemas.TABLES[name].time_column
        or float(days) < 0
    ):
        raise argparse.ArgumentTypeError(
            "expected TABLE=DAYS for a table that has a time column"
        )
    return name, timedelta(days=float(days))


_TOPIC_HELP = "a folder or kafka://host:port/topic"
_OPTIONS = {
    "--as-of": {
        "type": _instant,
        "help": "the ISO-8601 instant to take as now; by default the clock's",
    },
    "--models": {"help": "where models are kept; by default in the warehouse"},
    "--version": {"default": PRICE_MODEL_VERSION, "help": "the price model's version"},
    "--exports": {"required": True, "help": "a folder of <table>.parquet files"},
    "--downloads": {"required": True, "help": "landed history downloads, as Parquet"},
    "--responses": {"required": True, "help": "landed quote responses, as Parquet"},
    "--windows": {
        "required": True,
        "help": "a folder in which minute statistics land as Parquet",
    },
    "--source": {"required": True, "help": f"the messages: {_TOPIC_HELP}"},
    "--topic": {"required": True, "help": f"where to publish: {_TOPIC_HELP}"},
    "--topic-prefix": {
        "required": True,
        "help": "what precedes processed-data and anomalies in their addresses",
    },
    "--folder": {"required": True, "help": "where to write"},
    "--backups": {"required": True, "help": "the folder of snapshots"},
    "--checkpoint": {
        "help": "where the stream keeps its progress; by default in the warehouse"
    },
    "--every": {
        "type": _seconds,
        "metavar": "SECONDS",
        "help": "keep running at this pace; by default drain and end",
    },
    "--batch-limit": {
        "type": int,
        "help": "the most messages (Kafka) or bytes (folder) in a batch",
    },
    "--keep": {
        "type": _retention,
        "action": "append",
        "metavar": "TABLE=DAYS",
        "help": "another retention period",
    },
    "--url": {"required": True, "help": "the database's JDBC URL"},
    "--credentials": {
        "type": Path,
        "help": "a JSON file of connection properties, such as user and password",
    },
    "--no-price-changes": {
        "dest": "price_changes",
        "action": "store_false",
        "help": "skip the sliding windows",
    },
    "--table": {
        "required": True,
        "choices": [
            name
            for name, spec in schemas.TABLES.items()
            if spec.key and spec.time_column
        ],
    },
    "--days": {"type": int, "default": 1, "help": "how many days to look back"},
}
_STREAM_OPTIONS = ("--source", "--batch-limit", "--checkpoint", "--every")
_JOBS: dict[str, tuple[Job, Sequence[str]]] = {}


def _register_job(*options: str) -> Callable[[Job], Job]:
    """Register a function as a subcommand named after it, with the given ``_OPTIONS``."""

    def register(job: Job) -> Job:
        _JOBS[job.__name__.replace("_", "-")] = job, options
        return job

    return register


def _read_message_stream(warehouse: Warehouse, args: argparse.Namespace) -> DataFrame:
    return open_topic(warehouse.spark, args.source, args.batch_limit).stream()


def _build_progress(warehouse: Warehouse, args: argparse.Namespace) -> Progress:
    checkpoint_override = args.checkpoint and Location(warehouse.spark, args.checkpoint)
    return Progress(
        checkpoint_override or warehouse.checkpoint(args.command), args.every
    )


def _open_database(warehouse: Warehouse, args: argparse.Namespace) -> Database:
    return Database(
        warehouse.spark,
        args.url,
        json.loads(args.credentials.read_text()) if args.credentials else {},
    )


@_register_job()
def create_tables(warehouse, args):
    """Create any missing market and application tables."""
    warehouse.create(*schemas.MARKET_TABLES, *schemas.APP_TABLES)


@_register_job("--exports")
def import_tables(warehouse, args):
    """Populate a new warehouse's market tables from flat exports."""
    warehouse.load(*schemas.MARKET_TABLES)


@_register_job("--exports")
def load_app_tables(warehouse, args):
    """Load users, preferences and watchlists, enforcing their constraints."""
    export_dfs = {
        spec: read_parquet(warehouse.spark, get_export_path(args.exports, spec), spec)
        for spec in schemas.APP_TABLES
    }
    return (
        app_tables.init_app_tables(export_dfs, warehouse)
        .groupBy("table_name", "outcome")
        .count()
    )


@_register_job()
def check_constraints(warehouse, args):
    """Count violations of the declared constraints."""
    return count_violations(
        {
            spec: warehouse.read(spec)
            for spec in (*schemas.TYPED_TABLES, *schemas.APP_TABLES)
        }
    )


@_register_job("--downloads")
def backfill(warehouse, args):
    """Load downloaded daily and weekly history."""
    history.backfill_history(
        read_parquet(warehouse.spark, args.downloads, schemas.VENDOR_BARS), warehouse
    )


@_register_job("--responses", "--topic")
def collect_quotes(warehouse, args):
    """Publish the vendor's quotes as tick messages."""
    responses = read_parquet(warehouse.spark, args.responses, schemas.VENDOR_QUOTES)
    ticks.collect_quotes(
        responses,
        open_topic(warehouse.spark, args.topic),
        warehouse.report("failed_fetches"),
    )


@_register_job("--topic")
def publish_ticks(warehouse, args):
    """Replay the stored ticks as messages."""
    ticks.publish_ticks(
        warehouse.read(schemas.RAW_TICKS), open_topic(warehouse.spark, args.topic)
    )


@_register_job("--topic-prefix")
def publish_results(warehouse, args):
    """Publish the stored ticks' statistics and anomalies as messages."""
    topics = {
        name: open_topic(warehouse.spark, args.topic_prefix + name)
        for name in ticks.RESULT_TOPICS
    }
    ticks.publish_results(warehouse.read(schemas.RAW_TICKS), topics)


@_register_job(*_STREAM_OPTIONS, "--as-of")
def land_messages(warehouse, args):
    """Write every raw message received since the stream first started to the landing table."""
    landing_table = warehouse.table(schemas.LANDED_MESSAGES)
    wait(
        ingest.start_landing(
            _read_message_stream(warehouse, args),
            landing_table,
            args.as_of,
            _build_progress(warehouse, args),
        )
    )


@_register_job(*_STREAM_OPTIONS)
def ingest_ticks(warehouse, args):
    """Stream valid messages into the raw tick table."""
    table = warehouse.table(schemas.RAW_TICKS)
    rejects = warehouse.report("rejects")
    wait(
        ingest.start_tick_ingest(
            _read_message_stream(warehouse, args),
            table,
            rejects,
            _build_progress(warehouse, args),
        )
    )


@_register_job(*_STREAM_OPTIONS, "--as-of", "--models")
def stream_analytics(warehouse, args):
    """Stream messages into the statistics, anomaly, prediction and price-change tables."""
    wait(
        *analytics.start_analytics(
            _read_message_stream(warehouse, args),
            warehouse,
            args.as_of,
            _build_progress(warehouse, args),
        )
    )


@_register_job(
    *_STREAM_OPTIONS,
    "--as-of",
    "--models",
    "--url",
    "--credentials",
    "--no-price-changes",
)
def stream_to_database(warehouse, args):
    """Stream the outputs of stream-analytics into a relational database."""
    messages = _read_message_stream(warehouse, args)
    database = _open_database(warehouse, args)
    config = _build_progress(warehouse, args)
    wait(
        *analytics.start_database_analytics(
            messages, warehouse, database, args.as_of, config, args.price_changes
        )
    )


@_register_job(*_STREAM_OPTIONS, "--models")
def stream_predictions(warehouse, args):
    """Stream price predictions, switching to each model that refresh-price-model releases."""
    model = predictions.follow_releases(PriceModelStore(warehouse.models))
    table = warehouse.table(schemas.PREDICTIONS)
    wait(
        predictions.start_predictions(
            _read_message_stream(warehouse, args),
            model,
            table,
            _build_progress(warehouse, args),
        )
    )


@_register_job(*_STREAM_OPTIONS)
def stream_bars(warehouse, args):
    """Update daily bars from the stream."""
    wait(
        ingest.start_live_bars(
            _read_message_stream(warehouse, args),
            warehouse,
            _build_progress(warehouse, args),
        )
    )


@_register_job(*_STREAM_OPTIONS)
def stream_alerts(warehouse, args):
    """Record each price alert the first time it fires."""
    preferences = warehouse.read(schemas.PREFERENCES)
    alerts_table = warehouse.table(schemas.FIRED_ALERTS)
    wait(
        ingest.start_price_alerts(
            _read_message_stream(warehouse, args),
            preferences,
            alerts_table,
            _build_progress(warehouse, args),
        )
    )


@_register_job("--windows", "--checkpoint", "--every", "--models")
def stream_forests(warehouse, args):
    """Score incoming minute statistics with the saved forest models."""
    windows = stream_files(Location(warehouse.spark, args.windows), schemas.ANALYTICS)
    model_store = ForestStore(warehouse.models)
    scores_table = warehouse.table(schemas.FOREST_SCORES)
    wait(
        forest.start_forest_scoring(
            windows, model_store, scores_table, _build_progress(warehouse, args)
        )
    )


@_register_job("--as-of")
def summarize(warehouse, args):
    """Aggregate yesterday's raw ticks into bars and merge them into the daily table."""
    return dict(summaries.summarize_yesterday(warehouse, args.as_of))


@_register_job()
def rebuild_stats(warehouse, args):
    """Rebuild the stored minute statistics from the raw ticks."""
    return summaries.rebuild_window_stats(warehouse).groupBy("outcome").count()


@_register_job()
def store_zscores(warehouse, args):
    """Merge the raw ticks' z-score anomalies into the anomaly table."""
    return dict(summaries.store_zscore_anomalies(warehouse))


@_register_job("--as-of", "--models")
def detect_anomalies(warehouse, args):
    """Train the forest models, score the last hour and store its outliers."""
    return (
        anomalies.detect_anomalies(warehouse, args.as_of)
        .groupBy("anomaly_type")
        .count()
    )


@_register_job("--as-of", "--models")
def flag_anomalies(warehouse, args):
    """Score the last hour with the saved forest models and store its outliers."""
    return (
        anomalies.flag_last_hour(warehouse, args.as_of).groupBy("anomaly_type").count()
    )


@_register_job("--as-of", "--models", "--version")
def train_price_model(warehouse, args):
    """Train the price model and save it under the given version."""
    prices.train_price_model(warehouse, args.as_of, args.version)


@_register_job("--as-of", "--models")
def refresh_price_model(warehouse, args):
    """Train a new price model and release it to the running prediction streams."""
    prices.refresh_price_model(warehouse, args.as_of)


@_register_job("--models", "--version")
def predict_prices(warehouse, args):
    """Backfill missing predictions for the stored minute windows."""
    prices.predict_missing(warehouse, args.version)


@_register_job("--as-of", "--folder")
def refresh_dashboard(warehouse, args):
    """Write the dashboard's panels."""
    Dashboard(Location(warehouse.spark, args.folder)).refresh(warehouse, args.as_of)


@_register_job("--as-of", "--folder")
def export_extracts(warehouse, args):
    """Export the BI extracts as timestamped CSV files."""
    extracts = exports.build_bi_extracts(warehouse, args.as_of)
    targets = exports.export_csv(
        extracts, Location(warehouse.spark, args.folder), args.as_of
    )
    return {name: target.path for name, target in targets.items()}


@_register_job("--url", "--credentials")
def load_database(warehouse, args):
    """Copy the statistics, anomaly, daily and prediction tables into a relational database, and audit them."""
    database = _open_database(warehouse, args)
    specs = (*schemas.TYPED_TABLES, schemas.PREDICTIONS)
    load_tables(warehouse, database, *specs)
    return audit_tables(database, *specs)


@_register_job("--as-of", "--url", "--credentials", "--table", "--days")
def sync_database(warehouse, args):
    """Upsert a table's recent rows into a relational database."""
    spec = schemas.TABLES[args.table]
    load_tables(
        warehouse,
        _open_database(warehouse, args),
        spec,
        since=midnight_before(args.as_of, args.days),
    )


@_register_job("--as-of", "--keep")
def purge(warehouse, args):
    """Delete expired rows."""
    return maintenance.purge_expired(
        warehouse, args.as_of, RETENTION | dict(args.keep or ())
    )


@_register_job("--as-of")
def compact(warehouse, args):
    """Compact the raw tick table, merging past days' corrections into its data files."""
    return sorted(map(str, maintenance.compact_ticks(warehouse, args.as_of)))


@_register_job("--as-of", "--backups")
def back_up(warehouse, args):
    """Write a dated snapshot of the market tables."""
    maintenance.back_up(
        warehouse, Location(warehouse.spark, args.backups), args.as_of.date()
    )


@_register_job("--as-of", "--backups")
def restore(warehouse, args):
    """Restore the snapshots for the as-of date into a new warehouse."""
    maintenance.restore(
        warehouse, Location(warehouse.spark, args.backups), args.as_of.date()
    )


@_register_job("--as-of", "--downloads", "--responses", "--source", "--models")
def daily_market(warehouse, args):
    """Backfill, collect quotes, drain the stream, train, summarise, purge and compact."""
    downloads = read_parquet(warehouse.spark, args.downloads, schemas.VENDOR_BARS)
    responses = read_parquet(warehouse.spark, args.responses, schemas.VENDOR_QUOTES)
    workflows.run_daily_market(
        warehouse,
        downloads,
        responses,
        _read_message_stream(warehouse, args),
        args.as_of,
    )


@_register_job("--as-of", "--backups", "--models")
def nightly_report(warehouse, args):
    """Create tables, summarise, train the forest models, back up and report."""
    workflows.run_nightly_report(
        warehouse, Location(warehouse.spark, args.backups), args.as_of
    )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tickloom", description="Market tick analytics on Apache Spark."
    )
    parser.set_defaults(
        as_of=None, exports=None, models=None, batch_limit=None, rows=50
    )
    commands = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    commands.add_parser("queries", help="List the ready-made queries.")
    query = commands.add_parser(
        "query", help="Show a ready-made query's result for a dataset folder."
    )
    query.add_argument("name", choices=all_queries(), metavar="NAME")
    query.add_argument("dataset", help="a folder of <table>.parquet files")
    query.add_argument("--rows", type=int, default=20, help="how many rows to show")
    query.add_argument(
        "--as-of",
        type=_instant,
        help="the ISO-8601 instant to take as now, for queries that look back",
    )
    for name, (job, options) in _JOBS.items():
        command = commands.add_parser(name, help=job.__doc__, description=job.__doc__)
        command.add_argument(
            "warehouse", help="the folder or URI that holds the tables"
        )
        for option in options:
            command.add_argument(option, **_OPTIONS[option])
    return parser


def run(args: argparse.Namespace) -> None:
    if args.command == "queries":
        result = "\n".join(
            f"{name:26}{query.__doc__.splitlines()[0]}"
            for name, query in all_queries().items()
        )
    elif args.command == "query":
        query = all_queries()[args.name]
        query_kwargs = (
            {"as_of": args.as_of}
            if args.as_of and "as_of" in inspect.signature(query).parameters
            else {}
        )
        result = query(
            get_or_create_session(f"tickloom {args.name}"), args.dataset, **query_kwargs
        )
    else:
        args.as_of = args.as_of or datetime.now(UTC)
        warehouse = Warehouse(
            get_or_create_session(f"tickloom {args.command}"),
            args.warehouse,
            args.exports,
            args.models,
        )
        result = _JOBS[args.command][0](warehouse, args)
    if isinstance(result, DataFrame):
        result.show(args.rows, truncate=False)
    elif result is not None:
        print(result)


def main() -> None:
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tickloom").setLevel(logging.INFO)
    # Raise SystemExit on SIGTERM so the job can finish its last write before shutting down.
    signal.signal(signal.SIGTERM, lambda signum, frame: sys.exit(128 + signum))
    run(build_parser().parse_args())
