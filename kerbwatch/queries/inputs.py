"""Readers for the input tables in a data folder, and related date constants."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DecimalType

from kerbwatch import schemas
from kerbwatch.operators.cleaning import (
    clean_snapshot,
    clean_snapshots,
    normalize_records,
)
from kerbwatch.operators.runs import build_run_calendar, upsert_runs
from kerbwatch.operators.totals import compute_kpis, run_metrics
from kerbwatch.runtime import new_temp_path
from kerbwatch.sources.csv_history import parse_run_history
from kerbwatch.storage.store import ReportStore
from kerbwatch.storage.tables import Table
from kerbwatch.streaming.landing import read_landing_stream

# Report date of the full pull and the issue date range it covers.
REPORT_DATE = date(2025, 9, 1)
ISSUE_RANGE = (date(2024, 7, 1), date(2025, 8, 31))

PER_RUN = ("report_date",)

# Required source tables. Reading a missing one raises an error.
SOURCE_TABLES = {
    "violation_records": schemas.PULL,
    "daily_pulls": schemas.DATED_PULLS,
    "payload_files": schemas.PAYLOAD_FILES,
    "api_pages": schemas.PAGE_LOG,
    "facet_selections": schemas.SELECTIONS,
}
# State from previous runs. None exists before the first run, so missing tables read as empty.
STATE_TABLES = {
    "stored_snapshot": schemas.SNAPSHOT,
    "snapshot_lines": schemas.SNAPSHOT_LINES,
    "run_history": schemas.RUN_HISTORY_TEXT,
    "alert_history": schemas.ALERT_LOG,
}


class DataFolder:
    """Reader for a folder containing one ``<table>.parquet`` file or directory per table."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._path = path

    def table(self, name: str) -> DataFrame:
        """Read a table with its declared schema."""
        path = f"{self._path}/{name}.parquet"
        if name in STATE_TABLES:
            return Table(self._spark, path, STATE_TABLES[name]).read()
        return self._spark.read.schema(SOURCE_TABLES[name]).parquet(path)

    def stream(self, name: str) -> DataFrame:
        """Read a source table as a file stream."""
        return read_landing_stream(
            self._spark, f"{self._path}/{name}.parquet", SOURCE_TABLES[name]
        )

    def records(self) -> DataFrame:
        """Return the typed records of the full pull, including duplicates."""
        return normalize_records(self.table("violation_records"))

    def snapshot(self) -> DataFrame:
        """Return the cleaned snapshot of the full pull."""
        return clean_snapshot(self.table("violation_records"), REPORT_DATE)

    def daily_records(self) -> DataFrame:
        """Return the typed records of the daily pulls, including duplicates."""
        return normalize_records(self.table("daily_pulls"))

    def daily_snapshots(self) -> DataFrame:
        """Return one cleaned snapshot per daily pull."""
        return clean_snapshots(self.table("daily_pulls"))

    def calendar(self) -> DataFrame:
        """Build the run calendar from the daily pulls."""
        return build_run_calendar(self.table("daily_pulls"))

    def stored_metrics(self) -> DataFrame:
        """Read the metrics stored by previous runs."""
        return parse_run_history(self.table("run_history"))

    def daily_metrics(self) -> DataFrame:
        """Compute run metrics for the daily pulls."""
        return run_metrics(compute_kpis(self.daily_snapshots(), PER_RUN))

    def all_metrics(self) -> DataFrame:
        """Return the stored run metrics with the daily pulls' metrics upserted."""
        return upsert_runs(self.stored_metrics(), self.daily_metrics())


def create_empty_store(spark: SparkSession, label: str) -> ReportStore:
    """Create an empty report store at a new temporary path."""
    return ReportStore(spark, new_temp_path(spark, label))


def cast_decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast decimal columns to double. Apply this last so that earlier arithmetic stays exact."""
    decimal_columns = [
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    ]
    return df.withColumns({name: df[name].cast("double") for name in decimal_columns})
