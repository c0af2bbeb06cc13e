"""Streaming source for a landing directory, and the base class for jobs that consume it."""

import time
from abc import ABC, abstractmethod
from collections.abc import Sequence
from typing import NoReturn

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, timestamp_seconds, unix_millis
from pyspark.sql.types import StructType

from kerbwatch.storage.folders import is_file


def read_landing_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a Parquet stream from ``path``, which may be a landing directory or a single file."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source rejects a path to a single file, but accepts a glob that matches one.
    parent, separator, name = path.rstrip("/").rpartition("/")
    return reader.parquet(
        f"{parent}{separator}{{{name}}}" if is_file(spark, path) else path
    )


class StreamingJob(ABC):
    """Applies each micro-batch to stored tables and resumes from its checkpoint after a restart.

    Spark cannot prune columns through ``foreachBatch``, so a job declares the ``columns`` it reads.
    """

    def __init__(
        self, checkpoint_location: str, columns: Sequence[str] = ("*",)
    ) -> None:
        self._checkpoint = checkpoint_location
        self._columns = columns

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply a micro-batch to the tables. The last batch may be replayed after a restart."""

    def caught_up(self) -> None:
        """Hook called after all available data is processed, for work too costly per batch."""

    def drain(self, stream_df: DataFrame) -> None:
        """Process all available data, then return."""
        writer = stream_df.select(*self._columns).writeStream.foreachBatch(self.apply)
        query = writer.trigger(availableNow=True).start(
            checkpointLocation=self._checkpoint
        )
        query.awaitTermination()
        self.caught_up()

    def follow(self, stream_df: DataFrame, interval: str) -> NoReturn:
        """Poll the stream indefinitely, waiting ``interval`` (e.g. ``5 minutes``) between runs."""
        epoch_plus_interval = timestamp_seconds(lit(0)) + lit(interval).try_cast(
            "interval"
        )
        (interval_ms,) = (
            stream_df.sparkSession.range(1)
            .select(unix_millis(epoch_plus_interval))
            .first()
        )
        if interval_ms is None or interval_ms < 0:
            raise ValueError(f"{interval!r} is not an interval")
        while True:
            self.drain(stream_df)
            time.sleep(interval_ms / 1000)
