"""Streaming jobs that run until their source table is fully consumed."""

from pyspark.sql import DataFrame, SparkSession

from kerbwatch.plans.runner import PipelineRunner
from kerbwatch.queries.inputs import (
    DataFolder,
    create_empty_store,
    cast_decimals_to_double,
)
from kerbwatch.runtime import new_temp_path
from kerbwatch.streaming.payloads import PayloadIngest
from kerbwatch.streaming.runs import (
    AlertStream,
    AnomalyStream,
    DailyRunStream,
    DailyReportStream,
    SnapshotStream,
)
from kerbwatch.streaming.trend import DailyTrendStream


def incremental_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily job incrementally over the daily pulls and return each run's summary."""
    store = create_empty_store(spark, "incremental")
    DailyRunStream(PipelineRunner(store)).drain(
        DataFolder(spark, data_dir).stream("daily_pulls")
    )
    return cast_decimals_to_double(store.summaries())


def recurring_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate reports as the daily pulls arrive and return the sections of every stored report."""
    store = create_empty_store(spark, "recurring")
    DailyReportStream(PipelineRunner(store)).drain(
        DataFolder(spark, data_dir).stream("daily_pulls")
    )
    return cast_decimals_to_double(store.reports.editions())


def stream_payload_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest JSON files as they arrive and return each file's status and stored record count."""
    job = PayloadIngest(spark, new_temp_path(spark, "payload-stream"))
    job.drain(DataFolder(spark, data_dir).stream("payload_files"))
    return job.file_status()


def stream_clean_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each date's snapshot, updated incrementally as its records stream in."""
    job = SnapshotStream(spark, new_temp_path(spark, "snapshot-stream"))
    job.drain(DataFolder(spark, data_dir).stream("daily_pulls"))
    return cast_decimals_to_double(job.snapshots.read())


def stream_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the issue-day trend, updated incrementally as the full pull streams in."""
    job = DailyTrendStream(spark, new_temp_path(spark, "trend-stream"))
    job.drain(DataFolder(spark, data_dir).stream("violation_records"))
    return cast_decimals_to_double(job.trend.read())


def stream_change_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alerts that still apply after all daily pulls have been processed."""
    job = AlertStream(spark, new_temp_path(spark, "alert-stream"))
    job.drain(DataFolder(spark, data_dir).stream("daily_pulls"))
    return job.alerts.read()


def stream_metric_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the run anomalies that still apply after all daily pulls have been processed."""
    job = AnomalyStream(spark, new_temp_path(spark, "anomaly-stream"))
    job.drain(DataFolder(spark, data_dir).stream("daily_pulls"))
    return job.anomalies.read()
