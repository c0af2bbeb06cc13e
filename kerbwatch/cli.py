"""Command-line interface with one subcommand per job."""

import argparse
import os
import sys
from collections.abc import Callable, Sequence
from dataclasses import fields, replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, desc, inline, lit, struct

from kerbwatch.operators.alerts import alert_digest
from kerbwatch.operators.cleaning import normalize_records
from kerbwatch.operators.filters import filter_records
from kerbwatch.plans import daily, history, takeover
from kerbwatch.plans.dashboard import refresh_dashboard
from kerbwatch.plans.notify import post_digests
from kerbwatch.plans.report import publish_pending_reports
from kerbwatch.plans.runner import PipelineRunner
from kerbwatch.runtime import session_builder
from kerbwatch.schemas import ALERT_LOG, DATED_PULLS, SELECTIONS
from kerbwatch.settings import (
    CAMERA_VIOLATIONS,
    DEFAULT_PAGE_SIZE,
    DEFAULT_ROW_LIMIT,
    AlertThresholds,
    PullFilter,
    RunSettings,
)
from kerbwatch.sources.csv_history import (
    read_run_history_csv,
    read_snapshot_csv,
    read_snapshot_lines,
)
from kerbwatch.sources.endpoint import Endpoint, read_endpoint
from kerbwatch.sources.payloads import read_json_pull
from kerbwatch.storage import folders
from kerbwatch.storage.store import ReportStore
from kerbwatch.storage.tables import Table, create_empty_df
from kerbwatch.streaming.landing import read_landing_stream
from kerbwatch.streaming.runs import DailyReportStream

# Secrets come from the environment, which keeps them out of process listings.
APP_TOKEN_ENV_VAR = "KERBWATCH_APP_TOKEN"
WEBHOOK_ENV_VAR = "KERBWATCH_WEBHOOK_URL"


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a subcommand. Return 0 on success, or 1 for invalid input data or option values."""
    options = _build_parser().parse_args(argv)
    thresholds = {
        f.name: getattr(options, f"alert_{f.name}") for f in fields(AlertThresholds)
    }
    camera_violations = tuple(options.camera_violation or CAMERA_VIOLATIONS)
    spark = (
        spark
        or session_builder().config("spark.log.level", options.log_level).getOrCreate()
    )
    store = ReportStore(spark, options.output)
    try:
        options.command(
            PipelineRunner(
                store, RunSettings(camera_violations, AlertThresholds(**thresholds))
            ),
            options,
        )
    except ValueError as error:
        print(f"kerbwatch: {error}", file=sys.stderr)
        return 1
    return 0


def _cmd_daily(runner: PipelineRunner, options: argparse.Namespace) -> None:
    """Pull, clean, check, compare, analyse and alert, then publish the report."""
    if webhook_url := os.environ.get(WEBHOOK_ENV_VAR, "").strip():
        runner = replace(
            runner,
            notify=lambda alerts: post_digests(webhook_url, alert_digest(alerts)),
        )
    limit = options.limit
    if limit is None and options.endpoint and not options.paginate:
        limit = DEFAULT_ROW_LIMIT
    pull_filter = _build_pull_filter(options, limit)
    daily.run_daily(
        runner,
        _read_source(runner, options, pull_filter),
        options.report_date,
        pull_filter,
    )
    _publish_reports(runner, options.report_date)


def _cmd_report(runner: PipelineRunner, options: argparse.Namespace) -> None:
    """Publish the report of any finished run again, and all that are missing or stale."""
    if options.report_date not in runner.store.finished_dates():
        raise ValueError(f"the run of {options.report_date} has not finished")
    runner.store.reports.mark_stale([options.report_date])
    _publish_reports(runner, options.report_date)


def _cmd_backfill(runner: PipelineRunner, options: argparse.Namespace) -> None:
    """Reload a range of issue dates and replace those days in the history."""
    pull_filter = _build_pull_filter(options)
    daily.backfill(
        runner,
        _read_source(runner, options, pull_filter),
        pull_filter,
        options.report_date,
    )


def _cmd_replay(runner: PipelineRunner, options: argparse.Namespace) -> None:
    """Redo runs from the store's raw archive, for instance under new rules."""
    published_dates = history.rerun(runner, options.report_date)
    print(f"Published {len(published_dates)} report(s).")


def _cmd_catch_up(runner: PipelineRunner, options: argparse.Namespace) -> None:
    """Run the dates of a table of pulls that are not finished yet."""
    finished_dates = history.catch_up(
        runner, runner.store.spark.read.parquet(options.pulls)
    )
    print(f"Finished {len(finished_dates)} run(s).")
    _publish_reports(runner, max(finished_dates, default=None))


def _cmd_merge(runner: PipelineRunner, options: argparse.Namespace) -> None:
    """Upsert a table of pulls into the last known state of every summons."""
    pulls = runner.store.spark.read.parquet(options.pulls)
    runner.store.current_state.merge(
        normalize_records(pulls, runner.settings.camera_violations)
    )


def _cmd_watch(runner: PipelineRunner, options: argparse.Namespace) -> None:
    """Run the daily job on pulls as they land in a folder."""
    stream = read_landing_stream(
        runner.store.spark, options.landing, DATED_PULLS, options.files_per_batch
    )
    job = DailyReportStream(runner)
    if options.interval:
        job.follow(stream, options.interval)
    else:
        job.drain(stream)


def _cmd_dashboard(runner: PipelineRunner, options: argparse.Namespace) -> None:
    """Write the dashboard's panels for the latest snapshot."""
    spark = runner.store.spark
    if options.selections:
        selections = spark.read.schema(SELECTIONS).parquet(options.selections)
    else:
        selection = struct(lit(1), lit(options.violation), lit(options.county))
        selections = spark.range(1).select(inline(array(selection.cast(SELECTIONS))))
    latest_df = runner.store.latest_snapshot.read()
    camera_violations = runner.settings.camera_violations
    snapshot = filter_records(latest_df, _build_pull_filter(options), camera_violations)
    refresh_dashboard(runner.store, selections, snapshot)["overview"].read().show()


def _cmd_adopt(runner: PipelineRunner, options: argparse.Namespace) -> None:
    """Start a new store from an earlier system's last CSV snapshot, run metrics and alert log."""
    spark = runner.store.spark
    metrics, alerts = _load_legacy_metrics_and_alerts(
        spark, options, [options.snapshot]
    )
    runner.store.adopt(metrics, alerts, read_snapshot_csv(spark, options.snapshot))


def _cmd_import(runner: PipelineRunner, options: argparse.Namespace) -> None:
    """Take over an earlier system's whole CSV history, and show how its totals agree."""
    store = runner.store
    metrics, alerts = _load_legacy_metrics_and_alerts(
        store.spark, options, options.snapshots
    )
    lines = read_snapshot_lines(store.spark, options.snapshots)
    takeover.import_history(store, lines, metrics, alerts)
    print(f"Set {store.rejected_lines.read().count()} line(s) aside.")
    takeover.reconcile(store).dropna(subset="snapshot_rows").orderBy(
        desc("report_date")
    ).show()


def _load_legacy_metrics_and_alerts(
    spark: SparkSession, options: argparse.Namespace, snapshot_paths: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Check that all input paths exist, then load the legacy run metrics and alert log."""
    for path in (options.run_metrics, options.alert_log, *snapshot_paths):
        if path and not folders.exists(spark, path):
            raise ValueError(f"{path} does not exist")
    alerts = create_empty_df(spark, ALERT_LOG)
    if options.alert_log:
        alerts = Table(spark, options.alert_log, ALERT_LOG, "csv").read()
    return read_run_history_csv(spark, options.run_metrics), alerts


def _publish_reports(runner: PipelineRunner, status_date: date | None) -> None:
    """Publish pending reports and print the run status for ``status_date``, if given."""
    publish_pending_reports(runner.store, runner.settings.anomaly_rule)
    if status_date:
        print(runner.store.reports.text("status", status_date))


def _build_pull_filter(
    options: argparse.Namespace, limit: int | None = None
) -> PullFilter:
    return PullFilter(
        options.open_only,
        options.camera_only,
        options.start_date,
        options.end_date,
        limit,
    )


def _read_source(
    runner: PipelineRunner, options: argparse.Namespace, pull_filter: PullFilter
) -> DataFrame:
    spark = runner.store.spark
    if options.input_table:
        return spark.read.parquet(options.input_table)
    if options.input_file:
        return read_json_pull(spark, options.input_file, options.report_date)
    token = os.environ.get(APP_TOKEN_ENV_VAR, "").strip() or None
    endpoint = Endpoint(options.endpoint, token, options.page_size, options.timeout)
    camera_violations = runner.settings.camera_violations
    return read_endpoint(
        spark, endpoint, options.report_date, pull_filter, camera_violations
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "kerbwatch", description="Daily reporting on parking tickets."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, handler: Callable, *parents: argparse.ArgumentParser):
        subparser = subparsers.add_parser(
            name,
            help=handler.__doc__,
            description=handler.__doc__,
            parents=[_build_common_parser(), *parents],
        )
        subparser.set_defaults(command=handler)
        return subparser

    daily_parser = add_command("daily", _cmd_daily, _build_pull_parser())
    daily_parser.add_argument(
        "--paginate", action="store_true", help="read the endpoint to its end"
    )
    daily_parser.add_argument(
        "--limit",
        type=int,
        nargs="?",
        const=DEFAULT_ROW_LIMIT,
        help="only this many of the newest records; %(const)s if no number follows",
    )
    add_command("backfill", _cmd_backfill, _build_pull_parser())
    add_command("replay", _cmd_replay).add_argument(
        "--report-date",
        type=date.fromisoformat,
        action="append",
        default=[],
        help="may be repeated; by default every archived date",
    )
    report_parser = add_command("report", _cmd_report)
    report_parser.add_argument(
        "--report-date", type=date.fromisoformat, default=date.today()
    )
    for pulls_parser in (
        add_command("catch-up", _cmd_catch_up),
        add_command("merge", _cmd_merge),
    ):
        pulls_parser.add_argument(
            "--pulls", required=True, help="Parquet table of dated raw records"
        )
    watch_parser = add_command("watch", _cmd_watch)
    watch_parser.add_argument(
        "--landing", required=True, help="folder in which Parquet pulls land"
    )
    watch_parser.add_argument(
        "--interval", help="such as '5 minutes'; without it, stop when caught up"
    )
    watch_parser.add_argument("--files-per-batch", type=int)
    dashboard_parser = add_command("dashboard", _cmd_dashboard, _build_filter_parser())
    dashboard_parser.add_argument("--selections", help="Parquet table of selections")
    dashboard_parser.add_argument(
        "--violation", action="append", default=[], help="may be repeated"
    )
    dashboard_parser.add_argument(
        "--county", action="append", default=[], help="may be repeated"
    )
    adopt_parser = add_command("adopt", _cmd_adopt)
    adopt_parser.add_argument(
        "--snapshot", required=True, help="CSV file with the last snapshot"
    )
    import_parser = add_command("import", _cmd_import)
    import_parser.add_argument(
        "--snapshots", required=True, nargs="+", help="CSV files, or their folders"
    )
    for migration_parser in (adopt_parser, import_parser):
        migration_parser.add_argument("--run-metrics", required=True, help="CSV file")
        migration_parser.add_argument(
            "--alert-log", help="CSV file, if any alert was ever raised"
        )
    return parser


def _build_common_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    parser.add_argument("--output", required=True, help="folder of the store")
    parser.add_argument(
        "--log-level", default="ERROR", help="of Spark; default %(default)s"
    )
    rules_group = parser.add_argument_group("rules")
    rules_group.add_argument(
        "--camera-violation", action="append", help="replaces the default types"
    )
    for threshold in fields(AlertThresholds):
        flag = f"--alert-{threshold.name.replace('_', '-')}"
        rules_group.add_argument(
            flag, type=float, default=threshold.default, help="default %(default)s"
        )
    return parser


def _build_filter_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    parser.add_argument(
        "--open-only", action="store_true", help="only balances above 0"
    )
    parser.add_argument(
        "--camera-only", action="store_true", help="only camera tickets"
    )
    parser.add_argument("--start-date", type=date.fromisoformat, help="first issue day")
    parser.add_argument("--end-date", type=date.fromisoformat, help="last issue day")
    return parser


def _build_pull_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False, parents=[_build_filter_parser()])
    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--input-file", nargs="+", help="JSON array files, or folders of them"
    )
    source_group.add_argument(
        "--input-table", help="Parquet table of raw records with ingest_seq"
    )
    source_group.add_argument("--endpoint", help="URL of a SODA-style JSON endpoint")
    parser.add_argument("--report-date", type=date.fromisoformat, default=date.today())
    parser.add_argument("--page-size", type=int, default=DEFAULT_PAGE_SIZE)
    parser.add_argument(
        "--timeout", type=float, default=Endpoint.timeout, help="seconds"
    )
    return parser
