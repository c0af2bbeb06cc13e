"""Table layout of an output directory."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import inline

from kerbwatch import schemas
from kerbwatch.operators.runs import collect_report_dates
from kerbwatch.runtime import run_concurrently
from kerbwatch.storage.archive import RawArchive
from kerbwatch.storage.ledgers import AlertLog, ReportDateTable, SingleFileDateTable
from kerbwatch.storage.reports import PartitionedReports
from kerbwatch.storage.snapshots import CurrentState, DatedSnapshots, IssueDayHistory
from kerbwatch.storage.tables import (
    DualFormatExport,
    TableLocation,
    Table,
    VersionedExport,
    VersionedTable,
)


class RunOutputs:
    """Output tables that every run publishes, whether or not it keeps a history.

    ``by`` names an integer column that identifies independent runs. Each run then gets its own
    partition directory under ``root``, and a single Spark job per table writes all runs.
    """

    def __init__(
        self, spark: SparkSession, root: str, by: tuple[str, ...] = ()
    ) -> None:
        make_location = partial(TableLocation, spark, root, by=by)
        self.spark = spark
        self.root = root
        self.by = by
        self.raw = RawArchive(make_location("raw"))
        self.snapshots = DatedSnapshots(make_location("snapshots"))
        self.latest_snapshot = DualFormatExport(
            make_location("latest_snapshot"), schemas.SNAPSHOT
        )
        self.results = {
            name: DualFormatExport(make_location(f"results/{name}"), schema)
            for name, schema in schemas.RESULT_TABLES.items()
        }


class ReportStore(RunOutputs):
    """Output tables for a sequence of daily runs, plus all state persisted between runs.

    A run is *finished* if and only if it has a row in ``finished_runs``, which is written last.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        self.latest_snapshot = VersionedExport(
            spark, f"{root}/latest_snapshot", schemas.SNAPSHOT
        )
        self.issue_days = IssueDayHistory(spark, f"{root}/issue_days")
        self.current_state = CurrentState(spark, f"{root}/current_state")
        self.run_metrics = SingleFileDateTable(
            spark, f"{root}/run_metrics", schemas.RUN_METRICS
        )
        self.finished_runs = SingleFileDateTable(
            spark, f"{root}/finished_runs", schemas.FINISHED_RUNS
        )
        self.invalid_files = ReportDateTable(
            spark, f"{root}/invalid_files", schemas.INVALID_FILES
        )
        self.rejected_lines = Table(
            spark, f"{root}/rejected_lines", schemas.REJECTED_LINES
        )
        self.alert_log = AlertLog(TableLocation(spark, root, "alert_log"))
        self.reports = PartitionedReports(spark, f"{root}/reports")
        self._adopted_snapshot = VersionedTable(
            spark, f"{root}/adopted_snapshot", schemas.SNAPSHOT
        )

    def adopt(
        self,
        run_metrics: DataFrame,
        alert_history: DataFrame,
        snapshot: DataFrame | None = None,
    ) -> None:
        """Import state from a legacy system without overwriting existing data.

        ``snapshot`` is the legacy system's last snapshot, the baseline for this store's first run.
        """

        def initialize_if_missing(table: VersionedTable, df: DataFrame | None) -> None:
            if df is not None and not table.exists():
                table.publish(df)

        run_concurrently(
            self.spark,
            lambda: initialize_if_missing(self.run_metrics, run_metrics),
            lambda: initialize_if_missing(self._adopted_snapshot, snapshot),
            lambda: self.alert_log.start_from(alert_history),
        )

    def adopted_snapshot(self) -> DataFrame | None:
        """Return the imported snapshot that precedes the store's first run, if any."""
        return (
            self._adopted_snapshot.read() if self._adopted_snapshot.exists() else None
        )

    def finished_dates(self) -> list[date]:
        """Return the report dates of finished runs in ascending order."""
        return (
            collect_report_dates(self.finished_runs.read())
            if self.finished_runs.exists()
            else []
        )

    def summaries(self) -> DataFrame:
        """Return the summary of each finished run."""
        return self.finished_runs.read().select(*schemas.SUMMARY.names)

    def quality_checks(self) -> DataFrame:
        """Return the six data quality check results for each finished run."""
        return self.finished_runs.read().select("report_date", inline("checks"))
