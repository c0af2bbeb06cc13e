"""Pipeline orchestration for any number of report dates in one batch.

Daily runs, historical replays and streaming batches all use :class:`PipelineRunner`. It never loops
over dates, so the number of Spark jobs does not depend on the number of runs.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame

from kerbwatch.operators.alerts import alert_rows
from kerbwatch.operators.cleaning import clean_snapshots
from kerbwatch.operators.runs import (
    report_date_in,
    with_following_runs,
    with_preceding_runs,
)
from kerbwatch.operators.totals import run_metrics
from kerbwatch.plans.findings import prepend_previous_snapshot, summarise_runs
from kerbwatch.plans.results import ResultWriter
from kerbwatch.runtime import checkpoint, run_concurrently
from kerbwatch.settings import RunSettings
from kerbwatch.storage.snapshots import sort_newest_first
from kerbwatch.storage.store import ReportStore


@dataclass(frozen=True)
class PipelineRunner:
    """Processes pulls into finished runs in ``store``. ``now`` overrides the alert timestamp.

    Every step is idempotent, and a run is marked finished only after its last write. A job can
    therefore be restarted from any point of failure, and a partially written run is never used as
    a baseline. ``notify`` receives only newly logged alerts, so it never sees duplicates.
    """

    store: ReportStore
    settings: RunSettings = RunSettings()
    now: datetime | None = None
    notify: Callable[[DataFrame], object] | None = None

    def run(
        self,
        pulls: DataFrame,
        dates: Sequence[date],
        previous_snapshot: DataFrame | None = None,
    ) -> None:
        """Ingest and publish ``dates`` from the raw ``pulls``. A date may have no records."""
        self.ingest(pulls, dates)
        self.publish(dates, previous_snapshot)

    def ingest(
        self, pulls: DataFrame, dates: Sequence[date], archive: bool = True
    ) -> None:
        """Store the raw records and snapshots for ``dates``, leaving their runs unfinished."""
        snapshots = clean_snapshots(pulls, self.settings.camera_violations)
        self.replace_snapshots(snapshots, dates, pulls if archive else None)

    def replace_snapshots(
        self,
        snapshots: DataFrame,
        dates: Sequence[date],
        pulls: DataFrame | None = None,
    ) -> None:
        """Store the cleaned ``snapshots`` for ``dates``, and archive their ``pulls`` if given.

        A replacement is fully materialised before the stored snapshot is overwritten, so a rerun on
        invalid input fails with the earlier run intact.
        """
        if not dates:
            return
        store = self.store
        rerun_dates = set(dates) & set(store.finished_dates())
        if rerun_dates or store.snapshots.parquet.locations(dates):
            snapshots = checkpoint(snapshots)
            store.issue_days.note_vacated(store.snapshots.read(dates), snapshots)
        if rerun_dates:
            store.finished_runs.replace(dates)
        steps = [lambda: store.snapshots.overwrite(snapshots, dates)]
        if pulls is not None:
            steps.append(lambda: store.raw.overwrite(pulls, dates))
        run_concurrently(store.spark, *steps)

    def publish(
        self, dates: Sequence[date], previous_snapshot: DataFrame | None = None
    ) -> None:
        """Check, compare, analyse and alert on the ingested ``dates``, then mark them finished.

        Each date is compared with the preceding finished run. If there is none, the baseline is
        ``previous_snapshot``, which defaults to the store's adopted snapshot. Failed quality checks
        do not block publishing.
        """
        if not dates:
            return
        store = self.store
        if previous_snapshot is None:
            previous_snapshot = store.adopted_snapshot()
        all_dates = sorted({*store.finished_dates(), *dates})
        affected_dates = with_following_runs(dates, all_dates)
        steps = [
            lambda: self._summarise(affected_dates, all_dates, previous_snapshot),
            lambda: store.snapshots.export_csv(dates),
            lambda: store.reports.mark_stale(affected_dates),
        ]
        if all_dates[-1] in dates:
            latest_snapshot = store.snapshots.read(all_dates[-1:])
            steps.append(
                lambda: store.latest_snapshot.overwrite(
                    sort_newest_first(latest_snapshot)
                )
            )
            steps.append(
                lambda: self._store_trends_and_days(latest_snapshot, dates, all_dates)
            )
        else:
            steps.append(lambda: self._store_issue_days(dates, all_dates))
        summaries, *_ = run_concurrently(store.spark, *steps)
        store.finished_runs.replace(affected_dates, summaries)

    def _store_trends_and_days(
        self, latest_snapshot: DataFrame, dates: Sequence[date], all_dates: list[date]
    ) -> None:
        """Write trends and issue days, reusing the trend aggregates for the per-day row counts."""
        writer = ResultWriter(self.store)
        daily_aggregates = writer.day_tallies(latest_snapshot)
        run_concurrently(
            self.store.spark,
            lambda: self._store_issue_days(
                dates, all_dates, daily_aggregates["issue_hour"]
            ),
            lambda: writer.trends(latest_snapshot, daily_aggregates),
        )

    def _store_issue_days(
        self,
        dates: Sequence[date],
        all_dates: list[date],
        latest_row_counts: DataFrame | None = None,
    ) -> None:
        candidate_dates = all_dates[all_dates.index(min(dates)) :]
        snapshots = self.store.snapshots.read(candidate_dates)
        if len(candidate_dates) == 1:
            self.store.issue_days.replace_days(snapshots, latest_row_counts)
        else:
            self.store.issue_days.apply_runs(snapshots, dates)
        self.store.issue_days.restore_vacated(
            dates, lambda: self.store.snapshots.read(all_dates)
        )

    def _summarise(
        self,
        affected_dates: list[date],
        all_dates: list[date],
        previous_snapshot: DataFrame | None,
    ) -> DataFrame:
        """Summarise the runs on ``affected_dates`` and write their metrics, anomalies and alerts."""
        store = self.store
        writer = ResultWriter(self.store)
        comparison_dates = with_preceding_runs(affected_dates, all_dates)
        snapshots = store.snapshots.read(comparison_dates)
        if previous_snapshot is not None and all_dates[0] in affected_dates:
            snapshots, comparison_dates = prepend_previous_snapshot(
                previous_snapshot, snapshots, comparison_dates
            )
        summaries = summarise_runs(
            snapshots, comparison_dates, affected_dates, self.settings.thresholds
        )

        def update_history() -> None:
            store.run_metrics.replace(affected_dates, run_metrics(summaries))
            writer.history(store.run_metrics.read(), self.settings.anomaly_rule)

        def publish_alerts() -> None:
            new_alerts = store.alert_log.append(alert_rows(summaries), self.now)
            if self.notify:
                self.notify(new_alerts)
            store.alert_log.export_csv()

        steps = [update_history, publish_alerts]
        if all_dates[-1] in affected_dates:
            steps.append(
                lambda: writer.summary(summaries.filter(report_date_in(all_dates[-1:])))
            )
        run_concurrently(store.spark, *steps)
        return summaries
