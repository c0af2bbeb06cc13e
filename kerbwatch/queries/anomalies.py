"""Anomaly detection queries for runs, segments and issue days."""

from pyspark.sql import DataFrame, SparkSession

from kerbwatch.operators import anomalies
from kerbwatch.queries.inputs import ISSUE_RANGE, DataFolder


def metric_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each run's three metrics against a rolling baseline of up to 14 previous runs."""
    return anomalies.compute_metric_baselines(DataFolder(spark, data_dir).all_metrics())


def metric_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return run anomalies in record count, amount due or camera count, with severity and reason."""
    return anomalies.detect_metric_anomalies(DataFolder(spark, data_dir).all_metrics())


def recent_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 20 run anomalies for the dashboard, flagging the 10 in the report."""
    return anomalies.get_recent_anomalies(metric_anomalies(spark, data_dir))


def current_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest daily pull's anomaly count and its first three anomalies."""
    pulls = DataFolder(spark, data_dir).table("daily_pulls")
    return anomalies.get_latest_run_anomalies(metric_anomalies(spark, data_dir), pulls)


def segment_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the run anomaly rule per violation, county and agency to locate a change's source."""
    data = DataFolder(spark, data_dir)
    return anomalies.detect_segment_anomalies(data.daily_snapshots(), data.calendar())


def seasonal_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect anomalous issue days per county, relative to the same weekday in previous weeks."""
    return anomalies.detect_seasonal_anomalies(
        DataFolder(spark, data_dir).snapshot(), *ISSUE_RANGE
    )
