"""Streaming jobs that process daily pulls by report date.

A date's records may span several batches, and dates may arrive out of order. Each batch computes
only its changes to the deduplicated records, so shuffles scale with the batch, not the whole date.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from kerbwatch.operators.alerts import detect_change_alerts, run_changes
from kerbwatch.operators.anomalies import detect_metric_anomalies
from kerbwatch.operators.cleaning import normalize_records
from kerbwatch.operators.runs import (
    report_date_in,
    collect_report_dates,
    with_following_runs,
)
from kerbwatch.plans.report import publish_pending_reports
from kerbwatch.plans.runner import PipelineRunner
from kerbwatch.schemas import (
    ALERTS,
    ANOMALIES,
    KEY,
    LONG,
    RAW_TICKET,
    RUN_METRICS,
    SNAPSHOT,
    build_schema,
)
from kerbwatch.settings import RunSettings
from kerbwatch.storage.ledgers import SingleFileDateTable
from kerbwatch.storage.tables import VersionedTable
from kerbwatch.streaming.changes import SummonsDeduplicator, RunningTotals
from kerbwatch.streaming.landing import StreamingJob

_INGEST_COLUMNS = ("ingest_seq", "report_date")
_METRIC_FIELDS = (KEY, "amount_due", "violation")
_METRIC_COLUMNS = (KEY, "amount_due", "is_camera_violation", "report_date")


class DailyRunStream(StreamingJob):
    """Runs the full daily pipeline as pulls arrive. A late date also corrects the following run.

    Each batch only archives and cleans its records. The pipeline runs once for the changed dates,
    after the stream has caught up.
    """

    def __init__(self, runner: PipelineRunner) -> None:
        spark = runner.store.spark
        root = runner.store.root
        super().__init__(f"{root}/checkpoint")
        self._runner = runner
        self._cleaned = SummonsDeduplicator(
            spark, f"{root}/first_copies", SNAPSHOT.names
        )
        self._published = VersionedTable(
            spark, f"{root}/published_batch", build_schema(id=LONG)
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        archive = self._runner.store.raw
        dates = collect_report_dates(batch_df)
        seen_dates = collect_report_dates(
            self._cleaned.changes(dates).filter(col("batch_id") < batch_id)
        )
        # Seed dates that are new to the stream with records archived by other jobs. After a restart
        # the archive may already contain this batch, in which case the duplicates are dropped.
        archived_df = archive.read(sorted(set(dates) - set(seen_dates)), RAW_TICKET)
        records_df = archived_df.unionByName(batch_df, allowMissingColumns=True)
        camera_violations = self._runner.settings.camera_violations
        self._cleaned.add(
            normalize_records(records_df, camera_violations), batch_id, dates
        )
        archive.add_delivery(batch_df, batch_id)

    def caught_up(self) -> None:
        last_published = self._published.read().first()
        pending_df = self._cleaned.changes().filter(
            col("batch_id") > (last_published or [-1])[0]
        )
        last_batch_by_date = dict(
            pending_df.groupBy("report_date").agg(F.max("batch_id")).collect()
        )
        if not last_batch_by_date:
            return
        dates = sorted(last_batch_by_date)
        last_batch_id = max(last_batch_by_date.values())
        self._runner.replace_snapshots(self._cleaned.read(dates), dates)
        self._runner.publish(dates)
        self._published.publish(
            pending_df.sparkSession.range(
                last_batch_id, last_batch_id + 1, numPartitions=1
            )
        )


class DailyReportStream(DailyRunStream):
    """A :class:`DailyRunStream` that also maintains the per-date reports and the latest report."""

    def caught_up(self) -> None:
        super().caught_up()
        publish_pending_reports(self._runner.store, self._runner.settings.anomaly_rule)


class SnapshotStream(StreamingJob):
    """Maintains ``snapshots``, partitioned by report date, to match batch cleaning of each date."""

    def __init__(
        self, spark: SparkSession, root: str, settings: RunSettings = RunSettings()
    ) -> None:
        super().__init__(f"{root}/checkpoint", (*_INGEST_COLUMNS, *RAW_TICKET.names))
        self._settings = settings
        self.snapshots = SummonsDeduplicator(spark, f"{root}/snapshots", SNAPSHOT.names)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        records_df = normalize_records(batch_df, self._settings.camera_violations)
        self.snapshots.add(records_df, batch_id, collect_report_dates(batch_df))


class RunMetricsStream(StreamingJob):
    """Maintains ``run_metrics`` and any tables that subclasses derive from it."""

    def __init__(
        self, spark: SparkSession, root: str, settings: RunSettings = RunSettings()
    ) -> None:
        super().__init__(f"{root}/checkpoint", (*_INGEST_COLUMNS, *_METRIC_FIELDS))
        self._settings = settings
        self._counted = SummonsDeduplicator(
            spark, f"{root}/first_copies", _METRIC_COLUMNS
        )
        self.run_metrics = RunningTotals(spark, f"{root}/run_metrics", RUN_METRICS)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        if not (dates := collect_report_dates(batch_df)):
            return
        records_df = normalize_records(batch_df, self._settings.camera_violations)
        sign = col("sign")
        deltas_df = self._counted.add(records_df, batch_id, dates).select(
            "report_date",
            sign.alias("records"),
            (sign * col("amount_due")).alias("total_amount_due"),
            when(col("is_camera_violation"), sign).otherwise(0).alias("camera_records"),
        )
        self.run_metrics.add(deltas_df, batch_id)
        self.metrics_changed(dates)

    def metrics_changed(self, dates: list[date]) -> None:
        """Hook called after the metrics for ``dates`` are updated."""


class AlertStream(RunMetricsStream):
    """Maintains the active ``alerts``, correcting or removing any raised on a partial pull."""

    def __init__(
        self, spark: SparkSession, root: str, settings: RunSettings = RunSettings()
    ) -> None:
        super().__init__(spark, root, settings)
        self.alerts = SingleFileDateTable(spark, f"{root}/alerts", ALERTS)

    def metrics_changed(self, dates: list[date]) -> None:
        history_df = self.run_metrics.read()
        affected_dates = with_following_runs(dates, collect_report_dates(history_df))
        changes_df = run_changes(history_df).filter(report_date_in(affected_dates))
        self.alerts.replace(
            affected_dates, detect_change_alerts(changes_df, self._settings.thresholds)
        )


class AnomalyStream(RunMetricsStream):
    """Maintains ``anomalies``, including late-arriving runs in the baselines of later dates."""

    def __init__(
        self, spark: SparkSession, root: str, settings: RunSettings = RunSettings()
    ) -> None:
        super().__init__(spark, root, settings)
        self.anomalies = VersionedTable(spark, f"{root}/anomalies", ANOMALIES)

    def metrics_changed(self, dates: list[date]) -> None:
        history_df = self.run_metrics.read()
        self.anomalies.publish(
            detect_metric_anomalies(history_df, self._settings.anomaly_rule)
        )
