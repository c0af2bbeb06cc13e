"""Storage for published reports: one per run, plus a copy of the latest."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from kerbwatch.operators.runs import (
    build_calendar_from_dates,
    report_date_in,
    collect_report_dates,
)
from kerbwatch.runtime import checkpoint, run_concurrently
from kerbwatch.schemas import DATE, REPORT_SECTIONS, build_schema
from kerbwatch.storage import folders
from kerbwatch.storage.ledgers import SingleFileDateTable
from kerbwatch.storage.tables import Table


@dataclass(frozen=True)
class ReportBatch:
    """Full reports for ``dates``, plus updated sections and texts for the ``revised`` dates.

    Every DataFrame starts with ``report_date``, and each of ``texts`` has one more column.
    ``sections`` is read while the stored sections are overwritten, so it must be materialized.
    """

    dates: Sequence[date]
    revised: Sequence[date]
    sections: DataFrame
    texts: Mapping[str, DataFrame]
    charts: Mapping[str, DataFrame]


class PartitionedReports:
    """The parts of a report lie in ``report_date=<date>/part=<name>`` and in ``latest/<name>``.

    The dated ``sections`` are written after every other part, and a date stays marked as stale
    until then. A report that a stop has left missing or incomplete is therefore still :meth:`due`.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._path = path
        self._sections = self._dated("sections", REPORT_SECTIONS, "parquet")
        self._latest_sections = self._latest("sections", REPORT_SECTIONS, "parquet")
        self._stale = SingleFileDateTable(
            spark, f"{path}_stale", build_schema(report_date=DATE)
        )

    def sections(self, dates: Sequence[date] | None = None) -> DataFrame:
        """Read the report sections for ``dates`` (default: all)."""
        return self._sections.read(dates)

    def editions(self) -> DataFrame:
        """Read all stored sections, each tagged with its ``edition``: ``dated`` or ``latest``."""
        dated_sections = self.sections().select(lit("dated").alias("edition"), "*")
        return dated_sections.union(
            self._latest_sections.read().select(lit("latest"), "*")
        )

    def text(self, name: str, report_date: date) -> str:
        """Read the text part ``name`` published for ``report_date``."""
        path = self._part_path(name, report_date)
        return (
            self._spark.read.text(path, wholetext=True).first().value.removesuffix("\n")
        )

    def mark_stale(self, dates: Sequence[date]) -> None:
        """Mark the reports for ``dates`` as stale. Does nothing if none of them exists yet."""
        if self._sections.locations(dates):
            self._stale.replace(
                dates,
                build_calendar_from_dates(self._spark, dates).select("report_date"),
            )

    def due(self, completed_dates: Sequence[date]) -> list[date]:
        """Return the ``completed_dates`` whose report is missing or stale."""
        paths = folders.glob_paths(self._spark, self._part_path("sections", "*"))
        up_to_date = {
            date.fromisoformat(path.split("/")[-2].partition("=")[2]) for path in paths
        }
        if self._stale.exists():
            up_to_date -= set(collect_report_dates(self._stale.read()))
        return [day for day in completed_dates if day not in up_to_date]

    def publish(self, reports: ReportBatch, latest_run_date: date) -> None:
        """Write ``reports``, updating the ``latest`` copy if they include ``latest_run_date``."""
        dates = [*reports.dates, *reports.revised]
        write_text = partial(self._write, "text", dates, latest_run_date)
        write_chart = partial(self._write, "csv", reports.dates, latest_run_date)
        write_steps = [partial(write_text, *part) for part in reports.texts.items()]
        write_steps += [partial(write_chart, *part) for part in reports.charts.items()]
        if latest_run_date in dates:
            latest_sections = reports.sections.filter(
                report_date_in([latest_run_date])
            ).coalesce(1)
            write_steps.append(
                partial(self._latest_sections.overwrite, latest_sections)
            )
        run_concurrently(self._spark, *write_steps)
        self._sections.overwrite(reports.sections.repartition("report_date"))
        if self._stale.exists():
            self._stale.replace(dates)

    def _write(
        self,
        file_format: str,
        dates: Sequence[date],
        latest_run_date: date,
        name: str,
        part_df: DataFrame,
    ) -> None:
        part_df = checkpoint(part_df.repartition("report_date"))
        sorted_df = part_df.sortWithinPartitions(*part_df.columns)
        self._dated(name, part_df.schema, file_format).overwrite(sorted_df, dates)
        if latest_run_date in dates:
            latest_df = (
                part_df.filter(report_date_in([latest_run_date]))
                .drop("report_date")
                .coalesce(1)
            )
            sorted_df = latest_df.sortWithinPartitions(*latest_df.columns)
            self._latest(name, latest_df.schema, file_format).overwrite(sorted_df)

    def _part_path(self, name: str, report_date: date | str) -> str:
        return f"{self._path}/report_date={report_date}/part={name}"

    def _dated(self, name: str, schema: StructType, file_format: str) -> Table:
        partition_columns = ("report_date",)
        labels = {"part": name}
        return Table(
            self._spark,
            self._path,
            schema,
            file_format,
            partition_columns,
            labels=labels,
        )

    def _latest(self, name: str, schema: StructType, file_format: str) -> Table:
        return Table(self._spark, f"{self._path}/latest/{name}", schema, file_format)
