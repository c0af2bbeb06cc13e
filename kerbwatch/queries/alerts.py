"""Alert queries over the daily pulls."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from kerbwatch.operators import alerts
from kerbwatch.queries.inputs import DataFolder, create_empty_store
from kerbwatch.runtime import checkpoint

ALERT_CLOCK = datetime(2025, 10, 3, 6, tzinfo=UTC)


def change_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an alert per run and rule for large changes in record count or amount due."""
    return alerts.detect_change_alerts(
        alerts.run_changes(DataFolder(spark, data_dir).daily_metrics())
    )


def alert_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one notification message for each run that raised alerts."""
    return alerts.alert_digest(change_alerts(spark, data_dir))


def alert_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each rule's alerts over the full history at half, default and double thresholds."""
    return alerts.alert_backtest(
        alerts.run_changes(DataFolder(spark, data_dir).all_metrics())
    )


def append_alert_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log the daily pulls' alerts, replay them timestamped an hour later, and return the log."""
    alert_log = create_empty_store(spark, "alerts").alert_log
    alert_log.start_from(DataFolder(spark, data_dir).table("alert_history"))
    alerts_df = checkpoint(change_alerts(spark, data_dir))
    alert_log.append(alerts_df, ALERT_CLOCK)
    alert_log.append(alerts_df, ALERT_CLOCK + timedelta(hours=1))
    return alert_log.read()
