"""Report inputs for each run: current and previous snapshots, summary and metric history."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame

from kerbwatch.operators.alerts import with_alerts
from kerbwatch.operators.cleaning import with_report_date
from kerbwatch.operators.comparison import compute_key_churn
from kerbwatch.operators.runs import (
    build_calendar_from_dates,
    report_date_in,
    upsert_runs,
    with_preceding_runs,
)
from kerbwatch.operators.summary import build_run_summaries
from kerbwatch.operators.totals import run_metrics
from kerbwatch.runtime import checkpoint
from kerbwatch.schemas import SNAPSHOT
from kerbwatch.settings import AlertThresholds
from kerbwatch.storage.store import ReportStore


@dataclass(frozen=True)
class RunFindings:
    """Report inputs for the runs on ``dates``.

    ``compared`` lists ``dates`` plus the date of each preceding run, and ``snapshots`` holds the
    tickets for all of them. ``summary`` has one row per run with its ``checks`` and ``alerts``.
    ``history`` holds the run metrics, including those of these runs.
    """

    dates: list[date]
    compared: list[date]
    snapshots: DataFrame
    summary: DataFrame
    history: DataFrame

    @classmethod
    def from_store(cls, store: ReportStore, dates: Sequence[date]) -> "RunFindings":
        """Load one or more finished runs."""
        finished_dates = store.finished_dates()
        if unfinished_dates := set(dates) - set(finished_dates):
            raise ValueError(f"the run of {min(unfinished_dates)} has not finished")
        comparison_dates = with_preceding_runs(dates, finished_dates)
        snapshots = store.snapshots.read(comparison_dates)
        previous_snapshot = store.adopted_snapshot()
        if previous_snapshot is not None and finished_dates[0] in dates:
            snapshots, comparison_dates = prepend_previous_snapshot(
                previous_snapshot, snapshots, comparison_dates
            )
        summary = store.finished_runs.read().filter(report_date_in(dates))
        return cls(
            sorted(dates),
            comparison_dates,
            snapshots,
            summary,
            store.run_metrics.read(),
        )

    @classmethod
    def from_snapshot(
        cls,
        snapshot: DataFrame,
        report_date: date,
        previous_snapshot: DataFrame,
        history: DataFrame,
        thresholds: AlertThresholds = AlertThresholds(),
    ) -> "RunFindings":
        """Compute the findings for a stored ``snapshot`` without recording a run."""
        snapshots, comparison_dates = prepend_previous_snapshot(
            previous_snapshot, snapshot, [report_date]
        )
        summary = summarise_runs(snapshots, comparison_dates, [report_date], thresholds)
        updated_history = checkpoint(upsert_runs(history, run_metrics(summary)))
        return cls([report_date], comparison_dates, snapshots, summary, updated_history)


def summarise_runs(
    snapshots: DataFrame,
    dates: Sequence[date],
    target_dates: Sequence[date],
    thresholds: AlertThresholds = AlertThresholds(),
) -> DataFrame:
    """Compute summaries, checks and alerts for ``target_dates`` among the stored ``dates``."""
    calendar = build_calendar_from_dates(snapshots.sparkSession, dates)
    churn = compute_key_churn(snapshots, calendar).filter(report_date_in(target_dates))
    summaries = build_run_summaries(snapshots, calendar, churn).filter(
        report_date_in(target_dates)
    )
    return checkpoint(with_alerts(summaries, thresholds))


def prepend_previous_snapshot(
    previous_snapshot: DataFrame, snapshots: DataFrame, dates: Sequence[date]
) -> tuple[DataFrame, list[date]]:
    """Prepend ``previous_snapshot`` as a single run dated one day before the earliest of ``dates``.

    Returns the combined snapshots and their dates.
    """
    baseline_date = min(dates) - timedelta(days=1)
    baseline = with_report_date(previous_snapshot, baseline_date).select(
        *SNAPSHOT.names
    )
    return baseline.unionByName(snapshots), [baseline_date, *dates]
