"""Streaming state that is updated incrementally from each batch's changes."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.types import StructType

from kerbwatch.operators.cleaning import deduplicate_records
from kerbwatch.operators.skew import broadcast_if_small
from kerbwatch.runtime import checkpoint
from kerbwatch.schemas import INT, KEY, LONG, SNAPSHOT, build_schema
from kerbwatch.storage.tables import Table, VersionedTable


class SummonsDeduplicator:
    """Tracks the earliest record per summons, storing only the snapshot ``columns`` a job needs.

    If ``columns`` includes ``report_date``, records are deduplicated and partitioned by date. The
    changelog stores each inserted record with ``sign`` 1 and retracts the one it supersedes with
    -1. Earlier batches are looked up by key and never rewritten.
    """

    def __init__(self, spark: SparkSession, path: str, columns: Sequence[str]) -> None:
        self._columns = list(columns)
        self._by = [name for name in columns if name == "report_date"]
        record_schema = StructType([SNAPSHOT[name] for name in columns])
        log_schema = build_schema(
            record_schema, ingest_seq=LONG, sign=INT, batch_id=LONG
        )
        self._log = Table(spark, path, log_schema, partition_by=(*self._by, "batch_id"))

    def add(
        self, records_df: DataFrame, batch_id: int, dates: Sequence[date] | None
    ) -> DataFrame:
        """Idempotently log and return the changes from the normalized records for ``dates``."""
        changes_df = deduplicate_records(records_df, self._by).select(
            *self._columns, "ingest_seq", lit(1).alias("sign")
        )
        if batch_id:
            history_df = self.changes(dates).filter(col("batch_id") < batch_id)
            changes_df = self._contested(
                checkpoint(changes_df), history_df.drop("batch_id")
            )
        self._log.overwrite(changes_df.withColumn("batch_id", lit(batch_id)))
        return self.changes(dates).filter(col("batch_id") == batch_id)

    def changes(self, dates: Sequence[date] | None = None) -> DataFrame:
        """Return the changelog of inserts and retractions across all batches."""
        return self._log.read(dates)

    def read(self, dates: Sequence[date] | None = None) -> DataFrame:
        """Return the deduplicated records. Shuffles only if the retractions cannot be broadcast."""
        log_df = self.changes(dates).withColumn(
            "copy", struct(*self._by, KEY, "ingest_seq")
        )
        retracted_df = broadcast_if_small(log_df.filter(col("sign") < 0).select("copy"))
        return (
            log_df.filter(col("sign") > 0)
            .join(retracted_df, "copy", "anti")
            .select(*self._columns)
        )

    def _contested(self, incoming_df: DataFrame, history_df: DataFrame) -> DataFrame:
        """Return incoming rows with a new key or lower ``ingest_seq``, plus resulting retractions.

        Filtering on the batch's key range enables file skipping. The batch's keys are then
        broadcast, unless there are too many, so only matching history rows are shuffled.
        """
        join_key = struct(*self._by, KEY)
        ingest_seq = col("ingest_seq")
        min_key, max_key = incoming_df.agg(F.min(KEY), F.max(KEY)).first()
        in_range = col(KEY).isNull() | col(KEY).between(min_key, max_key)
        batch_keys_df = broadcast_if_small(incoming_df.select(join_key.alias("wanted")))
        matched_df = history_df.filter((col("sign") > 0) & in_range).join(
            batch_keys_df, join_key == col("wanted"), "semi"
        )
        existing_df = deduplicate_records(matched_df, self._by).withColumn(
            "sign", lit(-1)
        )
        earliest = F.min(struct(ingest_seq, "sign")).over(
            Window.partitionBy(KEY, *self._by)
        )
        combined_df = incoming_df.unionByName(existing_df).withColumn(
            "changed", earliest["sign"] > 0
        )
        return combined_df.filter("changed").drop("changed")


class RunningTotals:
    """Running totals by date (the first column of ``schema``), applying each batch exactly once.

    Dates whose ``records`` have all been retracted are excluded.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType) -> None:
        self._names = schema.names
        count_field = {} if "records" in schema.names else {"records": LONG}
        self._table = VersionedTable(
            spark, path, build_schema(schema, **count_field, batch_id=LONG)
        )

    def add(self, deltas_df: DataFrame, batch_id: int) -> None:
        """Add signed deltas to the totals, unless this batch has already been applied."""
        totals_df = self._table.read()
        if not totals_df.filter(col("batch_id") == batch_id).isEmpty():
            return
        date_col, *measure_cols, _ = totals_df.columns
        combined_df = deltas_df.withColumn("batch_id", lit(batch_id)).unionByName(
            totals_df
        )
        sums = [F.sum(name).alias(name) for name in measure_cols]
        self._table.publish(
            combined_df.groupBy(date_col).agg(
                *sums, F.max("batch_id").alias("batch_id")
            )
        )

    def read(self) -> DataFrame:
        """Return the current totals."""
        return self._table.read().filter(col("records") > 0).select(*self._names)
