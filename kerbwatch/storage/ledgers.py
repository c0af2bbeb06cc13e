"""Tables that accumulate rows across runs."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame

from kerbwatch.operators.alerts import alert_log_rows
from kerbwatch.operators.runs import report_date_in, upsert_runs
from kerbwatch.runtime import checkpoint
from kerbwatch.schemas import ALERT_LOG
from kerbwatch.storage.tables import DualFormatExport, TableLocation, VersionedTable

_ALERT_KEY_COLUMNS = ["report_date", "alert_type", "message"]


class ReportDateTable(VersionedTable):
    """A table whose rows are replaced by report date. Each change is atomic."""

    def replace(self, dates: Sequence[date], new_rows: DataFrame | None = None) -> None:
        """Delete all rows for ``dates`` and insert ``new_rows``, if given."""
        retained_rows = self.read().filter(~report_date_in(dates))
        self.publish(
            retained_rows if new_rows is None else retained_rows.unionByName(new_rows)
        )


class SingleFileDateTable(ReportDateTable):
    """A table with only a few rows per date, small enough to store in a single file."""

    def upsert(self, runs: DataFrame) -> None:
        """Upsert one row per date, replacing any existing row for that date."""
        self.publish(upsert_runs(self.read(), runs.select(*self.schema.names)))

    def publish(self, df: DataFrame) -> None:
        super().publish(df.coalesce(1))


class AlertLog:
    """A log of all raised alerts. The Parquet copy is append-only and the CSV copy mirrors it."""

    def __init__(self, location: TableLocation) -> None:
        self._copies = DualFormatExport(location, ALERT_LOG)

    def read(self, file_format: str = "parquet") -> DataFrame:
        """Read all logged alerts."""
        return self._copies.read(file_format)

    def start_from(self, history: DataFrame) -> None:
        """Seed the log from ``history``, including duplicates, if the log is empty."""
        if self.read().isEmpty():
            self._copies.parquet.append(history)

    def append(self, alerts: DataFrame, now: datetime | None = None) -> DataFrame:
        """Append and return the ``alerts`` that are not already logged.

        Nothing is written if there are no new alerts, so replays are idempotent.
        """
        new_alerts = checkpoint(
            alerts.join(self.read(), _ALERT_KEY_COLUMNS, "left_anti")
        )
        if not new_alerts.isEmpty():
            self._copies.parquet.append(alert_log_rows(new_alerts, now).coalesce(1))
        return new_alerts

    def export_csv(self) -> None:
        """Refresh the CSV copy from the Parquet copy."""
        if self._copies.parquet.exists():
            self._copies.csv.overwrite(self.read())
