"""Streaming ingestion of JSON payload files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, when

from kerbwatch.runtime import checkpoint, run_concurrently
from kerbwatch.schemas import (
    DATE,
    INT,
    LONG,
    PAYLOAD_FILES,
    RAW_TICKET,
    TEXT,
    build_schema,
)
from kerbwatch.sources.payloads import validate_files, parse_payload_records
from kerbwatch.storage.tables import Table
from kerbwatch.streaming.landing import StreamingJob

_FILE_METADATA_SCHEMA = build_schema(file_id=LONG, report_date=DATE, batch_id=LONG)


class PayloadIngest(StreamingJob):
    """Loads records from valid files exactly once and quarantines invalid files with their payload.

    ``records`` is partitioned by report date. ``receipts`` tracks the load status of every file,
    including valid files that contain no records.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(f"{root}/checkpoint")
        self._spark = spark
        partition_cols = ("batch_id",)
        self.records = Table(
            spark,
            f"{root}/records",
            build_schema(_FILE_METADATA_SCHEMA, build_schema(position=INT), RAW_TICKET),
            partition_by=("report_date", *partition_cols),
        )
        self.quarantine = Table(
            spark,
            f"{root}/quarantine",
            build_schema(PAYLOAD_FILES, error=TEXT, batch_id=LONG),
            partition_by=partition_cols,
        )
        self.receipts = Table(
            spark,
            f"{root}/receipts",
            build_schema(_FILE_METADATA_SCHEMA, status=TEXT),
            partition_by=partition_cols,
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        files_df = batch_df.withColumn("batch_id", lit(batch_id))
        is_rejected = col("error").isNotNull()

        def write_validation_results() -> None:
            status_cols = {
                "status": when(is_rejected, "rejected").otherwise("loaded"),
                "payload_text": when(is_rejected, col("payload_text")),
            }
            validated_df = checkpoint(validate_files(files_df).withColumns(status_cols))
            self.quarantine.overwrite(validated_df.filter(is_rejected))
            self.receipts.overwrite(validated_df)

        records_df = parse_payload_records(files_df)
        run_concurrently(
            self._spark,
            write_validation_results,
            lambda: self.records.overwrite(records_df),
        )

    def file_status(self) -> DataFrame:
        """Return the load status and stored record count of each received file."""
        counts_df = (
            self.records.read()
            .groupBy("file_id")
            .agg(count("*").alias("stored_records"))
        )
        return (
            self.receipts.read()
            .drop("batch_id")
            .join(counts_df, "file_id", "left")
            .fillna(0)
        )
