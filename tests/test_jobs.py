"""Tests for jobs and workflows: idempotency, partial failures and CLI invocation."""

from datetime import timedelta

import pytest

from tests.support import (
    assert_same_rows,
    time_after_open,
    create_df,
    make_message,
    create_messages_df,
    run_sql,
    create_ticks_df,
    values,
)
from tickloom import cli
from tickloom.jobs import history, maintenance, workflows
from tickloom.jobs.app_tables import init_app_tables
from tickloom.jobs.dashboard import Dashboard
from tickloom.jobs.ticks import merge_messages
from tickloom.queries import tables_sql
from tickloom.queries.catalog import all_queries
from tickloom.queries.dataset import AS_OF, read, scratch_warehouse
from tickloom.schemas import (
    APP_TABLES,
    DAILY_SUMMARY,
    MARKET_TABLES,
    PREDICTIONS,
    RAW_TICKS,
    TYPED_TABLES,
    USERS,
    VENDOR_BARS,
    VENDOR_QUOTES,
    WEEKLY_SUMMARY,
)
from tickloom.sources.warehouse import Warehouse


def get_input_files(warehouse, *specs) -> list[set[str]]:
    return [set(warehouse.read(spec).inputFiles()) for spec in specs]


def fail_once_after(monkeypatch, job_name: str) -> None:
    """Patch a workflow job to run to completion and then raise, on its first call only."""
    original_job = getattr(workflows, job_name)

    def run_then_fail(*args):
        monkeypatch.setattr(workflows, job_name, original_job)
        original_job(*args)
        raise OSError(job_name)

    monkeypatch.setattr(workflows, job_name, run_then_fail)


def test_backfill_reports_failures_and_rerun_writes_nothing(spark, odd_dir, warehouse):
    history.backfill_history(read(spark, odd_dir, VENDOR_BARS), warehouse)
    files_before = get_input_files(warehouse, DAILY_SUMMARY, WEEKLY_SUMMARY)
    history.backfill_history(read(spark, odd_dir, VENDOR_BARS), warehouse)
    assert get_input_files(warehouse, DAILY_SUMMARY, WEEKLY_SUMMARY) == files_before
    failures_df = spark.read.parquet(warehouse.report("download_faults").path)
    assert set(values(failures_df, "failure")) == {
        "failed_download",
        "unknown_interval",
        "bad_date",
        "bad_values",
    }
    assert set(
        values(warehouse.table(DAILY_SUMMARY).refused("backfill"), "refusal")
    ) == {"too_long", "out_of_range"}


def test_init_app_tables_is_idempotent_and_stores_only_loaded_rows(
    spark, odd_dir, warehouse
):
    exports = {spec: read(spark, odd_dir, spec) for spec in APP_TABLES}
    outcomes_df = init_app_tables(exports, warehouse)
    assert_same_rows(init_app_tables(exports, warehouse), outcomes_df)
    for spec, export_df in exports.items():
        loaded_df = outcomes_df.filter(
            f"table_name = '{spec.name}' AND outcome = 'loaded'"
        )
        assert_same_rows(
            warehouse.read(spec), export_df.join(loaded_df, "id", "left_semi")
        )


def test_new_user_with_existing_email_is_rejected_despite_lower_id(spark, warehouse):
    # The name and email address are fictitious.
    existing_user, new_user = (
        {"id": user_id, "email": "kim@example.com", "full_name": "Kim"}
        for user_id in (5, 1)
    )
    warehouse.table(USERS).upsert(create_df(spark, USERS, [existing_user]), "earlier")
    exports = {
        spec: create_df(spark, spec, [new_user] if spec is USERS else [])
        for spec in APP_TABLES
    }
    assert values(init_app_tables(exports, warehouse), "id", "outcome") == [
        (1, "duplicate")
    ]
    assert values(warehouse.read(USERS), "id") == [5]


def test_backup_overwrites_only_same_date_snapshot(spark, warehouse, folder):
    today = time_after_open().date()
    tomorrow = time_after_open(days=1).date()
    backup_dir = folder / "backups"
    for price, day in ((1.0, today), (2.0, tomorrow), (3.0, tomorrow)):
        warehouse.table(RAW_TICKS).upsert(create_ticks_df(spark, [price]), "load")
        maintenance.back_up(warehouse, backup_dir, day, [RAW_TICKS])
    for price, day in ((1.0, today), (3.0, tomorrow)):
        assert_same_rows(
            maintenance.read_snapshot(backup_dir, RAW_TICKS, day),
            create_ticks_df(spark, [price]),
        )
    with pytest.raises(FileExistsError):
        maintenance.restore(warehouse, backup_dir, today, [RAW_TICKS])
    with pytest.raises(FileNotFoundError):
        maintenance.read_snapshot(backup_dir, DAILY_SUMMARY, today)


def test_replay_after_restore_is_idempotent(spark, warehouse, folder):
    def ingest_batch(target: Warehouse) -> None:
        merge_messages(
            create_messages_df(spark, make_message(1, time_after_open(), 10.0)),
            target.table(RAW_TICKS),
        )
        prediction_df = create_df(
            spark, PREDICTIONS, [{"event_time": time_after_open()}]
        ).selectExpr("*", "'7' AS model_version")
        target.table(PREDICTIONS).append(prediction_df, "load")

    restored = Warehouse(spark, (folder / "restored").path)
    specs = [RAW_TICKS, PREDICTIONS]
    ingest_batch(warehouse)
    merge_messages(
        create_messages_df(spark, make_message(2, time_after_open(), 11.0)),
        warehouse.table(RAW_TICKS),
    )
    maintenance.back_up(warehouse, folder / "backups", time_after_open().date(), specs)
    maintenance.restore(restored, folder / "backups", time_after_open().date(), specs)
    ingest_batch(restored)
    assert values(restored.read(RAW_TICKS), "price") == [11.0]
    assert values(restored.read(PREDICTIONS, hidden=True), "model_version") == ["7"]


def test_refresh_replaces_previous_dashboard(spark, odd_dir, folder):
    dashboard = Dashboard(folder)
    warehouse = scratch_warehouse(spark, odd_dir)
    dashboard.refresh(warehouse, AS_OF)
    assert set(values(dashboard.chart("1d", "AAA"), "symbol")) == {"AAA"}
    assert values(dashboard.anomaly_cards("HOT"), "score_rank") == list(range(1, 11))
    dashboard.refresh(warehouse, AS_OF + timedelta(days=3))
    assert dashboard.chart("1d").isEmpty()
    assert dashboard.anomaly_cards().isEmpty()
    assert not dashboard.chart("1w", "AAA").isEmpty()


def test_market_workflow_writes_nothing_when_tables_are_missing(warehouse):
    with pytest.raises(FileNotFoundError, match="lacks the tables"):
        workflows.run_daily_market(warehouse, None, None, None, AS_OF)
    assert not warehouse.root.exists()


def test_nightly_workflow_stops_on_failure_and_backs_up_merged_bars_on_retry(
    spark, odd_dir, folder, monkeypatch
):
    warehouse = scratch_warehouse(spark, odd_dir, RAW_TICKS, DAILY_SUMMARY)
    fail_once_after(monkeypatch, "train_forests")
    with pytest.raises(OSError, match="train_forests"):
        workflows.run_nightly_report(warehouse, folder, AS_OF)
    assert not folder.children()
    workflows.run_nightly_report(warehouse, folder, AS_OF)
    snapshot_df = maintenance.read_snapshot(folder, DAILY_SUMMARY, AS_OF.date())
    assert_same_rows(snapshot_df, run_sql(tables_sql.MERGED_DAILY_SUMMARY, odd_dir))


def command(command_line: str, capsys) -> str:
    cli.run(cli.build_parser().parse_args(command_line.split()))
    return capsys.readouterr().out


def test_cli_lists_and_runs_queries(spark, odd_dir, capsys):
    assert len(command("queries", capsys).splitlines()) == len(all_queries())
    assert "HOT" in command(f"query volume_comparison {odd_dir}", capsys)
    assert "HOT" not in command(
        f"query volume_comparison {odd_dir} --as-of 2030-01-01", capsys
    )
