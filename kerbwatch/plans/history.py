"""Jobs that rebuild the run history, reprocess past dates and catch up after an interruption."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from kerbwatch.operators.runs import (
    count_rows_per_run,
    report_date_in,
    collect_report_dates,
)
from kerbwatch.plans.report import publish_pending_reports
from kerbwatch.plans.runner import PipelineRunner
from kerbwatch.schemas import RAW_TICKET
from kerbwatch.storage.store import ReportStore


def replay(runner: PipelineRunner, pulls: DataFrame) -> None:
    """Rebuild the store from archived ``pulls``, as if their dates had been run oldest first.

    The pulls are not archived again, so they may be read from the store's own archive.
    """
    dates = collect_report_dates(pulls)
    runner.ingest(pulls, dates, archive=False)
    runner.publish(dates)


def replay_archive(runner: PipelineRunner, dates: Sequence[date] = ()) -> list[date]:
    """Reprocess ``dates`` (default: all) from the store's archive and return them.

    No other dates are read from the archive. Among the other runs, only the one immediately after
    each reprocessed date has its comparison recomputed.
    """
    archive = runner.store.raw
    archived_dates = archive.dates()
    if missing_dates := set(dates) - set(archived_dates):
        raise ValueError(f"the archive has nothing for {min(missing_dates)}")
    dates = sorted(set(dates)) or archived_dates
    runner.ingest(archive.read(dates, RAW_TICKET), dates, archive=False)
    runner.publish(dates)
    return dates


def rerun(runner: PipelineRunner, dates: Sequence[date] = ()) -> list[date]:
    """Run :func:`replay_archive`, republish the affected reports and return their dates."""
    replay_archive(runner, dates)
    return publish_pending_reports(runner.store, runner.settings.anomaly_rule)


def catch_up(runner: PipelineRunner, pulls: DataFrame) -> list[date]:
    """Process the dates in ``pulls`` that have no finished run, and return them.

    An interrupted run is reprocessed from its raw records because its partial output cannot be
    trusted. Records for finished dates are skipped.
    """
    pending_dates = sorted(
        set(collect_report_dates(pulls)) - set(runner.store.finished_dates())
    )
    runner.run(pulls.filter(report_date_in(pending_dates)), pending_dates)
    return pending_dates


def build_run_overview(store: ReportStore) -> DataFrame:
    """Return each finished run's summary with its issue-day row, anomaly and alert counts."""
    counts = count_rows_per_run(
        issue_day_rows=store.issue_days.read(),
        anomaly_count=store.results["daily_metric_anomalies"].read(),
        alert_rows=store.alert_log.read(),
    )
    return (
        store.summaries()
        .join(counts, "report_date", "left")
        .fillna(0, counts.columns[1:])
    )


def audit_store(store: ReportStore) -> DataFrame:
    """Count the rows of each stored table by report date, to detect missing or duplicate rows.

    ``previous_record_count`` comes from the summary, so it is null for an unfinished run.
    """
    counts = count_rows_per_run(
        archived_records=store.raw.read(),
        snapshot_rows=store.snapshots.read(),
        run_metric_rows=store.run_metrics.read(),
        alert_rows=store.alert_log.read(),
    )
    return counts.join(store.summaries(), "report_date", "left").select(
        "report_date",
        "archived_records",
        "snapshot_rows",
        "run_metric_rows",
        "previous_record_count",
        "alert_rows",
    )
