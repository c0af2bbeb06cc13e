"""The raw archive, which stores every record as ingested so that any run can be replayed."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    raise_error,
    replace,
    struct,
    to_json,
)
from pyspark.sql.types import StructType

from kerbwatch.operators.cleaning import arrival_order
from kerbwatch.schemas import DATE, INT, LONG, RAW_RECORD, TEXT, build_schema
from kerbwatch.storage import folders
from kerbwatch.storage.tables import TableLocation, Table, create_empty_df

# The fastest gzip level shrinks repetitive JSON about sevenfold, and any tool can read it.
_COMPRESSION_OPTIONS = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}
_METADATA_SCHEMA = build_schema(ingest_seq=LONG, position=INT, report_date=DATE)


class RawArchive:
    """Compressed JSON Lines, partitioned by report date.

    Each line has the form ``{"report_date": ..., "ingest_seq": ..., "record": {...}}``. The nested
    record keeps all its fields, including unknown ones, without colliding with the metadata fields.
    """

    def __init__(self, location: TableLocation) -> None:
        self._spark = location.spark
        self._place = location

    def overwrite(self, pulls: DataFrame, dates: Sequence[date] = ()) -> None:
        """Overwrite the partitions present in ``pulls`` and those listed in ``dates``."""
        self._write(pulls, self._table(), dates)

    def add_delivery(self, pulls: DataFrame, delivery_id: int) -> None:
        """Add records to their date partitions. Reusing a ``delivery_id`` replaces that batch."""
        columns = {"record_json": self._record(pulls), "delivery": lit(delivery_id)}
        self._write(pulls.withColumns(columns), self._table("delivery"), ())

    def dates(self) -> list[date]:
        """List the archived report dates, oldest first, from the partition directory names."""
        pattern = f"{self._table().path}/{'*/*/' * len(self._place.by)}report_date=*"
        partition_paths = folders.glob_paths(self._spark, pattern)
        return sorted(
            {date.fromisoformat(path.rpartition("=")[2]) for path in partition_paths}
        )

    def read(
        self, partitions: Sequence | None = None, record_schema: StructType = RAW_RECORD
    ) -> DataFrame:
        """Read the pulls in ``partitions`` (default: all) with the fields in ``record_schema``."""
        group_columns = self._place.by
        line_schema = build_schema(
            build_schema(**dict.fromkeys(group_columns, LONG)),
            _METADATA_SCHEMA,
            record=record_schema,
        )
        if paths := self._table().locations(partitions):
            # Dates written by add_delivery have an extra partition level.
            lines = self._spark.read.json(paths, line_schema, recursiveFileLookup=True)
        else:
            lines = create_empty_df(self._spark, line_schema)
        return lines.select(*group_columns, *_METADATA_SCHEMA.names, "record.*")

    def _table(self, *subpartition_columns: str) -> Table:
        schema = build_schema(
            report_date=DATE, **dict.fromkeys(subpartition_columns, LONG), line=TEXT
        )
        return self._place.table(
            schema,
            "text",
            ("report_date", *subpartition_columns),
            **_COMPRESSION_OPTIONS,
        )

    def _record(self, pulls: DataFrame) -> Column:
        """Return ``record_json`` if the column exists, else the non-metadata columns as JSON."""
        if "record_json" in pulls.columns:
            return coalesce(
                "record_json", raise_error("a record has no JSON text to archive")
            )
        metadata_columns = {*self._place.by, "report_date", *arrival_order(pulls)}
        return to_json(
            struct(*(f"`{c}`" for c in pulls.columns if c not in metadata_columns))
        )

    def _write(self, pulls: DataFrame, table: Table, dates: Sequence[date]) -> None:
        metadata_json = to_json(
            struct(*self._place.by, "report_date", *arrival_order(pulls))
        )
        line_prefix = replace(metadata_json, lit("}"), lit(',"record":'))
        line = concat(line_prefix, self._record(pulls), lit("}"))
        table.overwrite(pulls.select(*table.partition_by, line.alias("line")), dates)
