"""End-to-end jobs, each run against a new store, and the reports they publish."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from kerbwatch.operators.anomalies import detect_metric_anomalies
from kerbwatch.operators.runs import report_date_in, collect_report_dates
from kerbwatch.plans import daily, history, report, takeover
from kerbwatch.plans.deliveries import run_paged_pulls, run_payload_files
from kerbwatch.plans.findings import RunFindings, summarise_runs
from kerbwatch.plans.runner import PipelineRunner
from kerbwatch.queries.inputs import (
    REPORT_DATE,
    DataFolder,
    create_empty_store,
    cast_decimals_to_double,
)
from kerbwatch.queries.sources import RECORDED_PAGE_SIZE
from kerbwatch.runtime import new_temp_path
from kerbwatch.settings import PullFilter

BACKFILL_RANGE = PullFilter(start_date=date(2025, 1, 1), end_date=date(2025, 3, 31))


def daily_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily job on the full pull and return its summary with alert and anomaly counts."""
    return _run_daily_from_stored_state(spark, data_dir, PullFilter())


def bounded_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`daily_run` on only the 50,000 most recently issued records."""
    return _run_daily_from_stored_state(spark, data_dir, PullFilter().newest())


def filtered_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`daily_run` on only the unpaid camera tickets."""
    return _run_daily_from_stored_state(
        spark, data_dir, PullFilter(open_only=True, camera_only=True)
    )


def offline_file_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily job on each date's JSON files; a malformed file fails that date's run."""
    files = DataFolder(spark, data_dir).table("payload_files")
    return cast_decimals_to_double(
        run_payload_files(PipelineRunner(create_empty_store(spark, "offline")), files)
    )


def paged_api_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive, clean, validate and store each complete pull in the recorded API pages."""
    pages = DataFolder(spark, data_dir).table("api_pages")
    return cast_decimals_to_double(
        run_paged_pulls(pages, new_temp_path(spark, "paged"), RECORDED_PAGE_SIZE)
    )


def backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill :data:`BACKFILL_RANGE` and return the stored snapshot's history by issue day."""
    data = DataFolder(spark, data_dir)
    store = create_empty_store(spark, "backfill")
    store.issue_days.replace_days(data.table("stored_snapshot"))
    daily.backfill(
        PipelineRunner(store),
        data.table("violation_records"),
        BACKFILL_RANGE,
        REPORT_DATE,
    )
    return cast_decimals_to_double(store.issue_days.read())


def replay_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild a full store by replaying the daily pulls, and return each run's summary."""
    store = create_empty_store(spark, "replay")
    history.replay(
        PipelineRunner(store), DataFolder(spark, data_dir).table("daily_pulls")
    )
    return cast_decimals_to_double(store.summaries())


def import_csv_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the CSV history and return a per-date reconciliation of snapshots and run metrics."""
    data = DataFolder(spark, data_dir)
    store = create_empty_store(spark, "import")
    snapshot_lines = data.table("snapshot_lines")
    alerts = data.table("alert_history")
    takeover.import_history(store, snapshot_lines, data.stored_metrics(), alerts)
    return cast_decimals_to_double(takeover.reconcile(store))


def daily_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the full pull's report as dated and latest versions; return the stored sections."""
    data = DataFolder(spark, data_dir)
    store = create_empty_store(spark, "report")
    store.snapshots.overwrite(data.snapshot(), [REPORT_DATE])
    findings = RunFindings.from_snapshot(
        store.snapshots.read(),
        REPORT_DATE,
        data.table("stored_snapshot"),
        data.stored_metrics(),
    )
    report.publish_reports(store, findings)
    return cast_decimals_to_double(store.reports.editions())


def status_note(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a short status note with the latest daily pull's KPIs, anomalies and failed checks."""
    data = DataFolder(spark, data_dir)
    dates = collect_report_dates(data.table("daily_pulls"))[-2:]
    summary = summarise_runs(
        data.daily_snapshots().filter(report_date_in(dates)), dates, dates[-1:]
    )
    return report.build_status_note(
        summary, detect_metric_anomalies(data.all_metrics())
    )


def _run_daily_from_stored_state(
    spark: SparkSession, data_dir: str, pull_filter: PullFilter
) -> DataFrame:
    data = DataFolder(spark, data_dir)
    store = create_empty_store(spark, "daily")
    store.adopt(data.stored_metrics(), data.table("alert_history"))
    source_df = data.table("violation_records")
    previous_snapshot = data.table("stored_snapshot")
    return cast_decimals_to_double(
        daily.run_daily(
            PipelineRunner(store),
            source_df,
            REPORT_DATE,
            pull_filter,
            previous_snapshot,
        )
    )
