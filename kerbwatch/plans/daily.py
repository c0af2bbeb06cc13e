"""The daily job and the backfill job for a range of issue dates."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import size

from kerbwatch.operators.cleaning import clean_snapshot, with_report_date
from kerbwatch.operators.filters import select_pull
from kerbwatch.operators.runs import count_rows_per_run, report_date_in
from kerbwatch.plans.runner import PipelineRunner
from kerbwatch.schemas import SUMMARY
from kerbwatch.settings import PullFilter
from kerbwatch.storage.store import ReportStore


def run_daily(
    runner: PipelineRunner,
    source: DataFrame,
    report_date: date | None = None,
    pull_filter: PullFilter = PullFilter(),
    previous_snapshot: DataFrame | None = None,
) -> DataFrame:
    """Run the pipeline on the raw ``source`` records that match ``pull_filter``.

    ``report_date`` defaults to today. ``previous_snapshot`` is the comparison baseline if the store
    has no earlier run. Rerunning a date overwrites it and never compares it with itself. Returns
    the result of :func:`get_run_outcome`.
    """
    report_date = report_date or date.today()
    pull = select_pull(source, pull_filter, runner.settings.camera_violations)
    runner.run(with_report_date(pull, report_date), [report_date], previous_snapshot)
    return get_run_outcome(runner.store, report_date)


def get_run_outcome(store: ReportStore, report_date: date) -> DataFrame:
    """Return a run's stored summary with its alert and anomaly counts."""
    anomaly_counts = count_rows_per_run(
        anomaly_count=store.results["daily_metric_anomalies"].read()
    )
    return (
        store.finished_runs.read()
        .filter(report_date_in([report_date]))
        .select(*SUMMARY.names, size("alerts").cast("long").alias("alert_count"))
        .join(anomaly_counts, "report_date", "left")
        .fillna(0, subset="anomaly_count")
    )


def backfill(
    runner: PipelineRunner,
    source: DataFrame,
    pull_filter: PullFilter,
    report_date: date | None = None,
) -> None:
    """Reload the issue dates in ``pull_filter``, overwriting the stored days present in the pull.

    A backfill covers only part of the source, so it is not recorded as a run: the latest snapshot,
    run metrics and alert log are unchanged. A row limit is rejected because each day is overwritten
    in full.
    """
    if pull_filter.limit is not None:
        raise ValueError(
            "a backfill takes no row limit: it would cut the stored days short"
        )
    camera_violations = runner.settings.camera_violations
    pull = select_pull(source, pull_filter, camera_violations)
    runner.store.issue_days.replace_days(
        clean_snapshot(pull, report_date or date.today(), camera_violations)
    )
