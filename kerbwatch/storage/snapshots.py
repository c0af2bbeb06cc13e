"""Snapshot storage: partitioned by report date, partitioned by issue day, and merged by summons."""

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    desc_nulls_last,
    lit,
    pmod,
    unix_date,
    xxhash64,
)

from kerbwatch.operators.lifecycle import upsert_latest_records
from kerbwatch.operators.runs import report_date_in
from kerbwatch.operators.skew import get_shuffle_partitions
from kerbwatch.operators.tallies import as_dated_aggregate, aggregate_tickets
from kerbwatch.runtime import checkpoint
from kerbwatch.schemas import (
    CURRENT_STATE,
    DATE,
    ISSUE_DAY_HISTORY,
    KEY,
    SNAPSHOT,
    TICKET_FIELDS,
    build_schema,
)
from kerbwatch.storage.ledgers import SingleFileDateTable
from kerbwatch.storage.tables import TableLocation, Table, VersionedTable

# After cleaning, every task holds rows for every date. Above this many dates, an extra shuffle is
# cheaper than writing the resulting small files.
_MAX_PARTITIONS_PER_TASK = 32
_RUN_DAYS_SCHEMA = build_schema(report_date=DATE, issue_day=DATE)


def sort_newest_first(
    snapshots: DataFrame, partition_columns: Sequence[str] = ()
) -> DataFrame:
    """Sort the rows of each output file under ``partition_columns``, without a shuffle.

    Rows are ordered by issue date descending, then key ascending, with nulls last. This lets
    filters on the issue date skip row groups.
    """
    sort_order = [desc_nulls_last("issue_date"), asc_nulls_last(KEY)]
    return snapshots.sortWithinPartitions(*partition_columns, *sort_order)


class DatedSnapshots:
    """Snapshots partitioned by report date, as Parquet for jobs and CSV for manual inspection."""

    def __init__(self, location: TableLocation) -> None:
        self._by = location.by
        self.parquet = location.copy(SNAPSHOT, "parquet", ("report_date",))
        # Partition columns are omitted from data files, so partition on a copy of report_date to
        # keep each CSV file self-contained.
        self.csv = location.copy(
            build_schema(SNAPSHOT, run_date=DATE), "csv", ("run_date",)
        )

    def read(self, dates: Sequence[date] | None = None) -> DataFrame:
        """Read the snapshots for ``dates`` (default: all)."""
        return self.parquet.read(dates)

    def overwrite(self, snapshots: DataFrame, dates: Sequence[date] = ()) -> None:
        """Overwrite the Parquet partitions in ``snapshots`` and clear any others in ``dates``."""
        partition_columns = self.parquet.partition_by
        if self._by or len(dates) > _MAX_PARTITIONS_PER_TASK:
            snapshots = snapshots.hint("rebalance", *partition_columns)
        self.parquet.overwrite(sort_newest_first(snapshots, partition_columns), dates)

    def export_csv(self, dates: Sequence[date] | None = None) -> None:
        """Export the stored snapshots for ``dates`` (default: all) to CSV."""
        snapshots = self.read(dates).withColumn("run_date", col("report_date"))
        self.csv.overwrite(
            sort_newest_first(snapshots, self.csv.partition_by), dates or ()
        )


class IssueDayHistory:
    """A Parquet table partitioned by issue day, each from the latest run with tickets that day."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = Table(spark, path, ISSUE_DAY_HISTORY, partition_by=("issue_day",))
        self._vacated = SingleFileDateTable(spark, f"{path}_vacated", _RUN_DAYS_SCHEMA)

    def read(self) -> DataFrame:
        """Read all stored tickets. Filtering on ``issue_day`` enables partition pruning."""
        return self._table.read()

    def replace_days(self, snapshot: DataFrame, sizes: DataFrame | None = None) -> None:
        """Overwrite each issue day partition present in ``snapshot``, skipping undated tickets.

        ``sizes`` is a stored aggregate of the snapshot with a few rows per issue day. Pass it when
        available: it saves a scan of the tickets and only affects which task writes them.
        """
        self._write(_with_issue_day(snapshot), sizes=sizes)

    def apply_runs(self, snapshots: DataFrame, dates: Sequence[date]) -> None:
        """Apply the runs for ``dates`` as if in date order, writing each partition only once.

        ``snapshots`` may include later runs that are already written. Their days are not modified.
        """
        self._write(
            _filter_to_latest_runs(_with_issue_day(snapshots)).filter(
                report_date_in(dates)
            )
        )

    def note_vacated(self, old_snapshots: DataFrame, new_snapshots: DataFrame) -> None:
        """Before reprocessing runs, record their issue days found only in ``old_snapshots``."""
        old_days, new_days = (
            _with_issue_day(df).select(*_RUN_DAYS_SCHEMA.names).distinct()
            for df in (old_snapshots, new_snapshots)
        )
        self._vacated.publish(self._vacated.read().union(old_days).subtract(new_days))

    def restore_vacated(
        self, dates: Sequence[date], load_snapshots: Callable[[], DataFrame]
    ) -> None:
        """Rebuild each issue day dropped by reprocessing ``dates`` from the latest run that has it.

        ``load_snapshots`` returns the snapshots of all runs. A partition with no tickets in any run
        is cleared, and one that has since been overwritten is left unchanged.
        """
        if not self._vacated.exists():
            return
        dropped_days_df = self._vacated.read().filter(report_date_in(dates))
        if not (candidate_days := _collect_issue_days(dropped_days_df)):
            return
        stored_tickets = self.read().filter(col("issue_day").isin(candidate_days))
        if stale_days := _collect_issue_days(
            stored_tickets.select(*_RUN_DAYS_SCHEMA.names)
            .distinct()
            .intersect(dropped_days_df)
        ):
            tickets = _with_issue_day(load_snapshots()).filter(
                col("issue_day").isin(stale_days)
            )
            self._write(_filter_to_latest_runs(checkpoint(tickets)), stale_days)
        self._vacated.replace(dates)

    def _write(
        self,
        tickets: DataFrame,
        days: Sequence[date] = (),
        sizes: DataFrame | None = None,
    ) -> None:
        """Range-partition the tickets by issue day and key, then write them.

        This yields few files per day while spreading a skewed day over many tasks. The partition
        count is fixed because opening hundreds of files is slow even when they are small. Without
        the per-day ``sizes``, Spark scans all tickets once more to sample the range bounds.
        """
        distribution_key = coalesce(KEY, xxhash64(*TICKET_FIELDS).cast("string"))
        if sizes is None:
            partitioned_df = tickets.repartitionByRange(
                get_shuffle_partitions(tickets), "issue_day", distribution_key
            )
        else:
            partitioned_df = _repartition_by_day_range(tickets, sizes, distribution_key)
        self._table.overwrite(partitioned_df, days)


class CurrentState(VersionedTable):
    """The last known state of every summons, for sources that deliver partial pulls.

    The current and previous table versions are retained.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path, CURRENT_STATE, kept=2)

    def start_from(self, snapshot: DataFrame) -> None:
        """Seed the table from a stored snapshot."""
        self.publish(snapshot.withColumn("in_latest_pull", lit(False)))

    def merge(self, records: DataFrame) -> None:
        """Upsert typed records by key. The previous version stays readable if the merge fails."""
        latest_pull_date = records.agg(F.max("report_date")).first()[0]
        self.publish(upsert_latest_records(self.read(), records, latest_pull_date))


def _with_issue_day(snapshot: DataFrame) -> DataFrame:
    tickets = snapshot.filter(col("issue_date").isNotNull())
    return tickets.withColumn("issue_day", col("issue_date").cast("date"))


def _repartition_by_day_range(
    tickets: DataFrame, sizes: DataFrame, distribution_key: Column
) -> DataFrame:
    """Repartition tickets into equal-sized ranges using cumulative row counts per issue day.

    The hash of ``distribution_key`` determines a ticket's position within its day.
    """
    num_partitions = get_shuffle_partitions(tickets)
    record_count = col("records")
    epoch_day = unix_date("issue_day")
    day_offsets = aggregate_tickets(
        as_dated_aggregate(sizes).coalesce(1), "issue_day"
    ).select(
        epoch_day.alias("day_no"),
        "records",
        (F.sum(record_count).over(Window.orderBy("issue_day")) - record_count).alias(
            "earlier"
        ),
        F.sum(record_count).over(Window.partitionBy()).alias("total"),
    )
    position = col("earlier") + pmod(xxhash64(distribution_key), record_count)
    with_partition_id = tickets.join(
        broadcast(day_offsets), epoch_day == col("day_no"), "left"
    ).select(
        *SNAPSHOT.names,
        (position * num_partitions / col("total")).cast("int").alias("part"),
    )
    return _with_issue_day(with_partition_id.repartitionById(num_partitions, "part"))


def _filter_to_latest_runs(tickets: DataFrame) -> DataFrame:
    latest_run_per_day = tickets.groupBy("issue_day").agg(
        F.max("report_date").alias("report_date")
    )
    return tickets.join(
        broadcast(latest_run_per_day), _RUN_DAYS_SCHEMA.names, "left_semi"
    )


def _collect_issue_days(df: DataFrame) -> list[date]:
    return [row.issue_day for row in df.select("issue_day").distinct().collect()]
